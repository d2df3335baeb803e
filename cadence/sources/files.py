"""Batch readers for files and catalog tables.

CSV is always read with the quote character doubled as its escape (the way the files are
written) and with leading and trailing white space kept, so text survives unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadence.session import table_path

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Reading only: an unquoted empty field is NULL and a quoted one ("") the empty string. Spark
# would otherwise also read "" as NULL, because its default null marker is the empty string.
CSV_READ_NULL = {"nullValue": "\u0000", "emptyValue": ""}


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet with its footer schema, or with a declared one (columns bound by name)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return read_parquet(spark, table_path(tables_dir, name), schema)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    """CSV with a header. A declared schema binds columns by position; without one, types are
    inferred (an extra pass over the data)."""
    reader = spark.read.options(**CSV_OPTIONS).options(**CSV_READ_NULL).options(**options)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_multiline(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    """CSV whose quoted fields may span lines. Such files cannot be split, so each file is read
    by one task; keep files moderate in size."""
    return read_csv(spark, path, schema, multiLine="true", **options)


def read_stream_output(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch read of a folder written by a streaming file sink.

    Reading the folder itself (not a listing of its files) makes Spark use the sink's
    ``_spark_metadata`` commit log, so files of batches that never committed are ignored.
    """
    return read_parquet(spark, path, schema)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a catalog table, by name, through SQL."""
    return spark.sql(f"SELECT * FROM {name}")
