"""Read files of any format with an explicit or inferred schema."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from cratelake.errors import ReadError, summarize_error
from cratelake.functions.names import quoted
from cratelake.schemas import DATE, TEXT, build_struct
from cratelake.sources.arguments import (
    Options,
    normalize_format,
    merge_options,
    require_text,
)

# CSV has a header and allows quoted line breaks and doubled quotes. JSON is one document per file.
# In both, a value that does not match its column type becomes null; the rest of the record is kept.
READ_DEFAULTS: dict[str, Options] = {
    "csv": {"header": True, "multiline": True, "escape": '"', "inferschema": True},
    "json": {"multiline": True},
}

# These formats store their own schema and reject an explicit one, so it is applied after loading.
SELF_DESCRIBING_FORMATS = {"delta"}

CORRUPT_LINE_COLUMN = "corrupt_line"

# An ISO date, optionally followed by a time. By default, Spark also parses bare digits as a date.
DATE_PREFIX_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(\z|[T ])"


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
    options: Options | None = None,
) -> DataFrame:
    """Read a file, folder or glob on any Hadoop file system.

    ``options`` are Spark reader options and are merged over the format's defaults, so overriding
    the separator preserves the quoting rules. Without a schema, CSV and JSON need an extra pass
    over the files to infer one.

    A CSV file may mix LF and CRLF line endings, so a task loads the whole file into memory, as it
    does a JSON document. Set ``lineSep`` to stream files of any size instead.
    """
    require_text(path, "path")
    format_name = normalize_format(file_format)
    try:
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return _load(spark.read, path, format_name, parsed_schema, options)
    except Exception as error:
        raise ReadError(
            f"Cannot read {path} as {format_name}: {summarize_error(error)}"
        ) from error


def stream_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Stream files as they arrive in a folder, parsing them the same way as :func:`read_files`."""
    return _load(
        spark.readStream,
        require_text(path, "path"),
        normalize_format(file_format),
        schema,
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines, keeping any line that is not a valid JSON object in ``corrupt_line``."""
    options = {"multiLine": False, "columnNameOfCorruptRecord": CORRUPT_LINE_COLUMN}
    lines_df = read_files(
        spark,
        path,
        "json",
        build_struct(schema, **{CORRUPT_LINE_COLUMN: TEXT}),
        options,
    )
    # Spark also flags well-formed records in which a single value has the wrong type.
    is_malformed = F.json_object_keys(CORRUPT_LINE_COLUMN).isNull()
    flagged_df = lines_df.withColumn(
        CORRUPT_LINE_COLUMN, F.when(is_malformed, F.col(CORRUPT_LINE_COLUMN))
    )
    # Null out the partial results that Spark returns for some lines truncated in a nested field.
    masked_columns = {
        name: F.when(F.isnull(CORRUPT_LINE_COLUMN), F.col(quoted(name)))
        for name in schema.names
    }
    return flagged_df.withColumns(masked_columns)


def infer_json_schema(spark: SparkSession, path: str) -> StructType:
    """Infer a schema from all well-formed UTF-8 JSON documents at a path.

    The documents are passed to Spark's schema inference as a string column. Given the files
    directly, it opens small ones sequentially, at about 40 ms each.
    """
    documents_df = read_files(spark, path, "text", options={"wholeText": True}).select(
        _content_without_bom()
    )
    reader = spark.read.option("columnNameOfCorruptRecord", "_malformed_file")
    return (
        DataFrame(reader._jreader.json(_to_java_string_dataset(documents_df)), spark)
        .drop("_malformed_file")
        .schema
    )


def _load(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    format_name: str,
    schema: StructType | None,
    user_options: Options | None = None,
) -> DataFrame:
    options = merge_options(READ_DEFAULTS.get(format_name), user_options)
    reader = reader.options(**options)
    if schema and format_name in SELF_DESCRIBING_FORMATS:
        return reader.load(path, format_name).to(schema)
    if format_name not in READ_DEFAULTS:
        return reader.load(path, format_name, schema)

    strict_dates = schema is not None and "dateformat" not in options
    date_columns = (
        [field.name for field in schema if field.dataType == DATE]
        if strict_dates
        else []
    )
    read_schema = (
        build_struct(schema, **dict.fromkeys(date_columns, TEXT))
        if date_columns
        else schema
    )
    is_multiline = str(options["multiline"]).lower() == "true"
    read_as_text = is_multiline and not options.keys() & {
        "linesep",
        "encoding",
        "charset",
        "comment",
    }
    if read_as_text and format_name == "csv":
        df = _parse_csv_records(reader.text(path, wholetext=True), read_schema, options)
    elif read_as_text and any(
        "struct<" in field.dataType.simpleString() for field in schema or []
    ):
        df = _parse_json_documents(
            reader.text(path, wholetext=True), read_schema, options
        )
    else:
        df = reader.load(path, format_name, read_schema)
    date_strings = {column: F.col(quoted(column)) for column in date_columns}
    return df.withColumns(
        {
            column: F.when(
                date_string.rlike(DATE_PREFIX_PATTERN), F.substring(date_string, 1, 10)
            ).try_cast(DATE)
            for column, date_string in date_strings.items()
        }
    )


def _parse_csv_records(
    files_df: DataFrame, schema: StructType | None, options: Options
) -> DataFrame:
    """Split whole CSV files into records at unquoted line endings, then parse the fields.

    Spark's reader uses a file's first line break as its line separator, even if it is quoted.
    """
    records = F.regexp_extract_all(
        _content_without_bom(), F.lit(_build_csv_record_pattern(options)), 0
    )
    if schema is None:
        spark = files_df.sparkSession
        records_dataset = _to_java_string_dataset(files_df.select(F.explode(records)))
        schema = DataFrame(
            spark.read.options(**options)._jreader.csv(records_dataset), spark
        ).schema
    indexed_df = files_df.select(
        *_cast_partition_columns(files_df),
        F.posexplode(records).alias("_number", "_record"),
    )
    has_header = str(options["header"]).lower() == "true"
    parsed_record = F.from_csv(
        "_record", _drop_partition_fields(schema, files_df).json(), options
    )
    data_rows_df = indexed_df.filter(F.col("_number") >= int(has_header))
    return data_rows_df.select(
        F.inline(F.array(parsed_record)), *_cast_partition_columns(files_df, schema)
    )


def _build_csv_record_pattern(options: Options) -> str:
    """Build a regex for one non-empty CSV record. Quoting can only open at the start of a field."""
    separator = str(options.get("sep", options.get("delimiter", ","))).replace(
        r"\t", "\t"
    )
    quote, escape = (
        re.escape(str(options.get(key, '"')) or "\0") for key in ("quote", "escape")
    )
    escape_sequence = f"{quote}{quote}" if escape == quote else f"{escape}."
    quoted_field = f"{quote}(?:[^{quote}{escape}]++|{escape_sequence})*+{quote}"
    field_start = rf"(?<=\A|\n|{re.escape(separator)})"
    return rf"(?s)(?:[^{quote}\r\n]++|{field_start}{quoted_field}|{quote}|\r(?!\n))++"


def _parse_json_documents(
    files_df: DataFrame, schema: StructType, options: Options
) -> DataFrame:
    """Parse whole JSON files into records, returning one all-null row for each malformed file.

    Spark's reader would return partial results for a document truncated in a nested object.
    """
    content = F.col("value")
    data_schema = _drop_partition_fields(schema, files_df)
    is_malformed_object = (
        content.rlike(r"\A[ \t\r\n]*+\{") & F.json_object_keys(content).isNull()
    )
    parsed = F.when(
        ~is_malformed_object, F.from_json(content, ArrayType(data_schema), options)
    )
    records = F.when(F.forall(content, F.isnotnull), content).otherwise(
        F.array(F.lit(None).cast(data_schema))
    )
    return (
        files_df.withColumn("value", _content_without_bom())
        .filter(content.rlike(r"[^ \t\r\n]"))
        .withColumn("value", parsed)
        .select(F.inline(records), *_cast_partition_columns(files_df, schema))
    )


def _content_without_bom() -> Column:
    return F.regexp_replace("value", "\\A\N{BYTE ORDER MARK}", "")


def _cast_partition_columns(
    files_df: DataFrame, schema: StructType | None = None
) -> list[Column]:
    """Return the partition columns discovered from folder names, cast to their declared types."""
    field_types = {
        field.name: field.dataType for field in [*files_df.schema, *(schema or [])]
    }
    return [
        F.col(quoted(name)).cast(field_types[name]) for name in files_df.columns[1:]
    ]


def _drop_partition_fields(schema: StructType, files_df: DataFrame) -> StructType:
    return StructType(
        [field for field in schema if field.name not in files_df.columns[1:]]
    )


def _to_java_string_dataset(df: DataFrame) -> JavaObject:
    """Convert ``df`` to a JVM ``Dataset[String]`` for schema inference; PySpark has no wrapper."""
    return getattr(df._jdf, "as")(
        df.sparkSession._jvm.org.apache.spark.sql.Encoders.STRING()
    )
