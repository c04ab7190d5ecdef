"""Grouped reports over orders, order lines and staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions import parse_decimal_text, salary_band
from goldleaf.operators.aggregates import above_average, margin, rank_groups, rising_periods, summarize
from goldleaf.plans.inputs import (
    cleansed_orders,
    clean_status,
    is_valid_order,
    line_value,
    order_line,
    order_raw,
    table,
    with_silver_columns,
)
from goldleaf.sources.files import read_csv


def department_headcount(spark: SparkSession, base: str) -> DataFrame:
    """Headcount and mean parsed salary per department (NULL as one group)."""
    staff = table(spark, base, "staff_raw").withColumn("salary_num", parse_decimal_text("salary"))
    return summarize(staff, ["department_id"],
                     headcount=F.count(F.lit(1)), avg_salary=F.avg("salary_num"))


def category_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total line value and quantity per category text as stored."""
    lines = order_line(spark, base)
    return summarize(lines, ["category"],
                     total_sales=F.sum(line_value()), total_quantity=F.sum(F.col("quantity").cast("long")))


def region_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue of digits-only amounts and row count per cleaned region."""
    silver = with_silver_columns(order_raw(spark, base))
    return summarize(silver, ["region_clean"], revenue=F.sum("amount_clean"), orders=F.count(F.lit(1)))


def order_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per upper-cased (untrimmed) status."""
    orders = order_raw(spark, base).withColumn("status_clean", clean_status("status"))
    return summarize(orders, ["status_clean"], order_count=F.count(F.lit(1)))


def above_average_days(spark: SparkSession, base: str) -> DataFrame:
    """Ship days whose total line value beats the mean daily total."""
    lines = (order_line(spark, base).filter(F.col("ship_date").isNotNull())
             .withColumn("_value", line_value()))
    return above_average(lines, "ship_date", "_value", total="daily_total", mean="avg_daily_total")


def _category_sales(spark: SparkSession, base: str) -> DataFrame:
    lines = order_line(spark, base)
    return summarize(lines, ["category"], total_sales=F.sum(line_value()))


def category_margin(spark: SparkSession, base: str) -> DataFrame:
    """Markup of each category's sales over its cost basis, in percent."""
    # No hint: the planner broadcasts the cost list by its measured size.
    costs = table(spark, base, "category_cost")
    out = margin(_category_sales(spark, base), costs, "category", "total_sales", "cost_basis")
    return out.select("category", "total_sales", "cost_basis", "margin_percent")


def category_revenue_rank(spark: SparkSession, base: str) -> DataFrame:
    """Categories ranked by total revenue, highest first (NULL total last)."""
    ranked = rank_groups(_category_sales(spark, base), "total_sales", "category_rank")
    return ranked.select("category", "total_sales", "category_rank")


def category_rising_days(spark: SparkSession, base: str) -> DataFrame:
    """Category-days whose sales beat the category's previous day with rows."""
    lines = (order_line(spark, base).filter(F.col("ship_date").isNotNull())
             .withColumn("_value", line_value()))
    return rising_periods(lines, "category", "ship_date", "_value", total="total_sales", prev="prev_sales")


def staff_band_counts(staff: DataFrame) -> DataFrame:
    """Employees per half-open salary band (Entry / Mid / Senior), from the
    salary text parsed as a signed decimal; NULL salaries count as Senior."""
    banded = staff.withColumn("salary_num", parse_decimal_text("salary"))
    banded = banded.withColumn("level", salary_band(F.col("salary_num")))
    return summarize(banded, ["level"], employee_count=F.count(F.lit(1)))


def staff_band_report(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load a staff CSV export (header line, every column read as text) and
    count employees per salary band."""
    return staff_band_counts(read_csv(spark, csv_path))


def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per month of a customer's first valid order: how many of those customers
    order again in each later month, and their share of the cohort."""
    orders = cleansed_orders(order_raw(spark, base)).filter(is_valid_order() & F.col("customer_id").isNotNull())
    # One row per customer and month, so a busy customer is a handful of rows.
    active = orders.select("customer_id", F.trunc("order_date_clean", "month").alias("_month")).distinct()
    cohort = active.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_id")))
    since = F.months_between("_month", "cohort_month").cast("int")
    counts = cohort.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", F.col("customers") / size)
