"""CSV, JSON Lines, text and pandas I/O, configured to preserve special characters and whitespace."""

import re
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, monotonically_increasing_id, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tagtide.functions.records import JSON_OPTIONS
from tagtide.sources import schemas
from tagtide.sources.folders import Folder

# RFC 4180 quoting. Spark's defaults would escape with a backslash and trim leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_EXPORT_ENTRY_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary")
_BYTE_ORDER_MARK = "\ufeff"
_ROW_IDS_PER_PARTITION = 2**33


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader for all existing and new files; by default Spark skips new files dated over a week ago."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "365000d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write CSV with a header in each file, overwriting any previous export.

    Null is written as an empty field and an empty string as ``""``, so no string acts as a null sentinel.
    A path that contains anything but a previous export is rejected, because Spark would delete it.
    """
    if not all(
        map(_CSV_EXPORT_ENTRY_PATTERN.fullmatch, Folder(df.sparkSession, path).names())
    ):
        raise FileExistsError(f"{path} holds something other than a CSV export")
    df.write.options(sep=sep, **_CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: str = schemas.POST_SCHEMA, sep: str = ","
) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    # Spark always reads unquoted empty fields as null, as well as any string equal to nullValue.
    # A random sentinel that will not occur in the data preserves "" and \N as strings.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        sep=sep, multiLine=True, nullValue=null_sentinel, **_CSV_OPTIONS
    )
    return reader.csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per line to a new directory."""
    df.write.options(**JSON_OPTIONS).json(path)


def read_json(
    spark: SparkSession, path: str, schema: str = schemas.POST_SCHEMA
) -> DataFrame:
    """Read JSON Lines files written by :func:`write_json`."""
    return spark.read.schema(schema).options(mode="FAILFAST", **JSON_OPTIONS).json(path)


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one line per row to a new directory. ``line`` must not contain a line feed.

    Readers treat U+FEFF at the start of a file as a byte order mark (BOM). If a file's first line
    starts with that character, an extra BOM is prepended to preserve it.
    """
    is_first = monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0
    lines = df.select(line.alias("line"), is_first.alias("is_first"))
    bom = when(
        col("is_first") & col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    lines.select(concat(bom, "line")).write.option("maxRecordsPerFile", 0).text(
        path, lineSep="\n"
    )


def read_lines(spark: SparkSession, path: str, output_col: str = "line") -> DataFrame:
    """Read text files as one row per line, including empty lines."""
    return spark.read.schema(f"{output_col} string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )


def posts_from_pandas(spark: SparkSession, posts_pdf: pd.DataFrame) -> DataFrame:
    """Convert a collector's pandas DataFrame to Spark, selecting the nine post columns by name as strings."""
    string_pdf = posts_pdf[list(schemas.POST_COLUMNS)].astype("string").astype(object)
    return spark.createDataFrame(
        string_pdf.where(string_pdf.notna(), None), schemas.POST_SCHEMA
    )
