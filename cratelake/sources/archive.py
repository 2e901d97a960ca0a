"""Restore landed files from the archive tables, which store one whole file per row."""

import re
import uuid
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.sources.folders import to_absolute_uri, create_folder
from cratelake.sources.tables import load
from cratelake.workspace import new_folder_path


def restore_files(
    archive_df: DataFrame, targets: Mapping[str, str], extension: str
) -> int:
    """Write the files of each dataset in ``targets`` to its folder and return the file count.

    The executors write each body byte for byte as ``<file_id>.<extension>``. Original file names are
    not used, because Spark would skip some and treat others as globs or compressed files. Writes are
    idempotent: a task retry or a rerun writes the same bytes to the same paths.
    """
    spark = archive_df.sparkSession
    uris = {
        dataset: to_absolute_uri(spark, folder) for dataset, folder in targets.items()
    }
    for uri in uris.values():
        create_folder(spark, uri)
    file_counts_df = (
        archive_df.filter(F.col("dataset").isin(*targets))
        .select("dataset", "file_id", "body")
        .mapInArrow(partial(_write_file_contents, uris, extension), "files bigint")
    )
    return file_counts_df.agg(F.sum("files")).first()[0] or 0


def restore_dataset(
    spark: SparkSession, data_dir: str, file_format: str, dataset: str
) -> str:
    """Restore one dataset of the ``json`` or ``csv`` archive to a new working folder."""
    folder = new_folder_path(spark, dataset)
    restore_files(
        load(spark, data_dir, f"{file_format}_files"), {dataset: folder}, file_format
    )
    return folder


def _write_file_contents(
    targets: dict[str, str], extension: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    resolved_targets = {
        dataset: _resolve_arrow_filesystem(folder)
        for dataset, folder in targets.items()
    }
    for batch in batches:
        for dataset, file_id, body in zip(*batch.columns):
            filesystem, folder = resolved_targets[dataset.as_py()]
            # Readers skip hidden files, so they never see a partially written file.
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(body.as_buffer())
            filesystem.move(temp_path, f"{folder}/{file_id.as_py()}.{extension}")
        yield pa.record_batch({"files": [batch.num_rows]})


def _resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI (shared mount, HDFS, S3, GCS, Azure)."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
