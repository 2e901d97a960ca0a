"""File-based tables and the input tables that jobs load from a data folder."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratelake import schemas
from cratelake.sources.arguments import (
    Options,
    normalize_format,
    merge_options,
    require_text,
)
from cratelake.sources.readers import read_files
from cratelake.sources.writers import ROUND_TRIP_READ_OPTIONS, write_files
from cratelake.workspace import new_folder_path

INPUT_SCHEMAS = {
    "raw_clients": schemas.CLIENTS,
    "raw_addresses": schemas.ADDRESSES,
    "raw_products": schemas.PRODUCTS,
    "client_feed": schemas.CLIENT_FEED,
    "address_feed": schemas.ADDRESS_FEED,
    "product_feed": schemas.PRODUCT_FEED,
    "json_files": schemas.LANDED_FILES,
    "csv_files": schemas.LANDED_FILES,
}


@dataclass(frozen=True)
class Table:
    """A storage path with the schema, format and options shared by its readers and writers.

    Read options match this library's writers, unless the data was ``landed`` by another system.
    """

    path: str
    schema: StructType
    file_format: str = "parquet"
    options: Options = field(default_factory=dict)
    partition_by: str | Sequence[str] | None = None
    landed: bool = False

    def __post_init__(self) -> None:
        require_text(self.path, "path")

    def read(self, spark: SparkSession) -> DataFrame:
        round_trip_options = (
            None
            if self.landed
            else ROUND_TRIP_READ_OPTIONS.get(normalize_format(self.file_format))
        )
        options = merge_options(round_trip_options, self.options)
        df = read_files(spark, self.path, self.file_format, self.schema, options)
        return df.select(*self.schema.names) if self.partition_by else df

    def write(self, df: DataFrame, mode: str = "overwrite") -> None:
        projected_df = df.select(*self.schema.names)
        write_files(
            projected_df,
            self.path,
            self.file_format,
            mode,
            self.options,
            self.partition_by,
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.write(df)
        return self.read(df.sparkSession)


def get_input_table(data_dir: str, table_name: str) -> Table:
    """Return the input table stored at ``<data_dir>/<table_name>.parquet``."""
    folder = require_text(data_dir, "data folder").rstrip("/")
    return Table(f"{folder}/{table_name}.parquet", INPUT_SCHEMAS[table_name])


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return get_input_table(data_dir, table_name).read(spark)


def resolve_output_folder(
    spark: SparkSession, output_path: str | None, label: str
) -> str:
    """Return ``output_path`` if given, otherwise the path of a new working folder."""
    if output_path is None:
        return new_folder_path(spark, label)
    return require_text(output_path, "output path").rstrip("/")
