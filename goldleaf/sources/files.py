"""Readers for landed files, and SQL over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parquet_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV with a header line. Without a schema every column is text
    (no inference pass over the data), which is what a bronze layer keeps."""
    reader = spark.read.option("header", True).option("inferSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def sql_query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` over the given frames, named in braces, e.g.
    ``sql_query(spark, "SELECT ... FROM {sales}", sales=df)``. The session's own
    views stay as they are."""
    return spark.sql(sql, **tables)
