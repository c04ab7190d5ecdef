"""The order-processing tables and the cleansed columns most jobs share.

All readers take the folder holding the tables as an argument. Derivations
are plain column expressions, so Spark folds them into the scan's stage and
pushes any filter on the raw columns into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions import (
    clean_region,
    clean_status,
    parse_amount,
    parse_decimal_amount,
    parse_ymd_date,
)
from goldleaf.sources.files import read_parquet_table

# Declared schemas of the landed tables (used where a stream must not infer).
ORDER_RAW_SCHEMA = (
    "order_id bigint, customer_id bigint, order_date string, amount string, status string, "
    "region string, ingest_ts timestamp_ntz, source_file string, note string"
)
RATE_TICK_SCHEMA = "timestamp timestamp_ntz, value bigint"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table from the folder ``base``."""
    return read_parquet_table(spark, base, name)


def order_raw(spark: SparkSession, base: str) -> DataFrame:
    """Bronze orders as landed: text amounts and dates, repeats included."""
    return table(spark, base, "order_raw")


def order_line(spark: SparkSession, base: str) -> DataFrame:
    """Order lines as landed: one row per line, repeats included."""
    return table(spark, base, "order_line")


def current_customers(spark: SparkSession, base: str) -> DataFrame:
    """Current versions of the type 2 customer dimension."""
    return table(spark, base, "customer_dim").filter(F.col("current_flag"))


def with_silver_columns(raw: DataFrame) -> DataFrame:
    """Bronze rows plus ``amount_clean`` (digits-only amount as a double) and
    ``region_clean`` (U+0020-trimmed, lower-cased region)."""
    return raw.withColumns({"amount_clean": parse_amount("amount"), "region_clean": clean_region("region")})


def regional_orders(raw: DataFrame) -> DataFrame:
    """Orders whose amount text is only digits, with ``amount`` as a double and
    ``region_clean``; the input of the window analyses."""
    return (raw.filter(F.col("amount").rlike(r"\A[0-9]+\z"))
               .withColumns({"amount": parse_amount("amount"), "region_clean": clean_region("region")}))


def typed_orders(raw: DataFrame) -> DataFrame:
    """Orders coerced to the typed schema: ``order_date`` as a real date from
    ``yyyy-M-d`` text, ``amount`` as ``decimal(10,2)`` from signed decimal text
    (NULL when unparseable or too large), status as given."""
    return raw.select(
        "order_id",
        "customer_id",
        parse_ymd_date("order_date").alias("order_date"),
        parse_decimal_amount("amount", 10, 2).alias("amount"),
        "status",
    )


def line_value(quantity: str = "quantity", price: str = "unit_price") -> F.Column:
    """Line value ``quantity * unit_price`` as a double; NULL if either is."""
    return F.col(quantity).cast("double") * F.col(price)


def cleansed_orders(raw: DataFrame) -> DataFrame:
    """Per-row silver cleansing used by batch and streaming jobs alike."""
    return raw.withColumns({
        "amount_clean": parse_amount("amount"),
        "order_date_clean": parse_ymd_date("order_date"),
        "status_clean": clean_status("status"),
        "region_clean": clean_region("region"),
    })


def is_valid_order() -> F.Column:
    """A curated silver row has a positive amount and a real order date."""
    return (F.col("amount_clean") > 0) & F.col("order_date_clean").isNotNull()
