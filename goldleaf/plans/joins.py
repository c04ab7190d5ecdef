"""Order enrichment jobs: orders with their customers, lines with their orders,
staff with their departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.operators.joins import copartitioned_join, enrich, flag_orphans, full_join, skew_join
from goldleaf.plans.inputs import current_customers, order_line, order_raw, parse_amount, table


def order_customer_join(spark: SparkSession, base: str) -> DataFrame:
    """Each order with its current customer's name and location; orders with
    a NULL or unknown customer drop out."""
    orders = order_raw(spark, base).select("order_id", "customer_id", "amount", "ingest_ts")
    return enrich(orders, current_customers(spark, base), "customer_id", "cust_id", ["name", "location"])


def order_customer_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Every order with its current customer if any, and ``is_orphan`` for
    orders with no current customer (decided by presence, not by name)."""
    orders = order_raw(spark, base).select("order_id", "customer_id", "ingest_ts")
    return flag_orphans(orders, current_customers(spark, base), "customer_id", "cust_id",
                        ["name", "location"])


def order_customer_full_join(spark: SparkSession, base: str) -> DataFrame:
    """Orders and current customers, matched or not, under one customer key."""
    orders = order_raw(spark, base).select("order_id", "customer_id", "ingest_ts")
    customers = current_customers(spark, base).select("cust_id", "name", "location")
    joined = full_join(orders, customers, "customer_id", "cust_id", "customer_id")
    return joined.select("customer_id", "order_id", "ingest_ts", "name", "location")


def order_line_copartitioned_join(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Order lines with their orders, both sides first hash-distributed by
    order id into ``n`` partitions; an order landed twice doubles its lines."""
    lines = order_line(spark, base).select("order_id", "line_no", "product_id", "quantity", "unit_price")
    orders = order_raw(spark, base).select("order_id", "customer_id", "ingest_ts")
    joined = copartitioned_join(lines, orders, "order_id", n)
    return joined.select("order_id", "line_no", "product_id", "quantity", "unit_price", "customer_id", "ingest_ts")


def hot_customer_join(spark: SparkSession, base: str) -> DataFrame:
    """Orders with every capture of their customer. One customer can hold a large
    share of the orders, so hot customers are spread over several tasks."""
    orders = order_raw(spark, base).select("order_id", "customer_id", "ingest_ts")
    captures = table(spark, base, "customer_snapshot").select("cust_id", "snapshot_ts", "location")
    joined = skew_join(orders, captures, "customer_id", "cust_id")
    return joined.select("order_id", "customer_id", "ingest_ts", "snapshot_ts", "location")


def staff_department_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each employee row with its department's name; unknown departments drop."""
    staff = table(spark, base, "staff_raw").select("employee_id", "name", "department_id")
    departments = table(spark, base, "department")
    # No hint: the planner broadcasts the department list when its measured
    # size is under the broadcast threshold, and shuffles otherwise.
    joined = staff.join(departments, "department_id", "inner")
    return joined.select("employee_id", "name", "department_name")


def customer_location_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Gold revenue per current customer location: cleansed amounts of orders
    joined to current customers, summed per location with row and customer
    counts."""
    orders = order_raw(spark, base).select("customer_id", parse_amount("amount").alias("amount_clean"))
    joined = enrich(orders, current_customers(spark, base), "customer_id", "cust_id", ["location"])
    # Distinct customers per location: count (location, customer) pairs after
    # a first aggregate, instead of a distinct-count buffer per location.
    per_customer = joined.groupBy("location", "customer_id").agg(
        F.sum("amount_clean").alias("_rev"), F.count(F.lit(1)).alias("_rows"))
    return per_customer.groupBy("location").agg(
        F.sum("_rev").alias("revenue"),
        F.sum("_rows").cast("long").alias("order_rows"),
        F.count(F.lit(1)).cast("long").alias("customers"),
    )


def customer_location_at_order(spark: SparkSession, base: str) -> DataFrame:
    """Each order with the customer version in force when it landed: the
    dimension row with ``start_ts <= ingest_ts`` and ``ingest_ts < end_ts``
    (an open version has no end). A version ends at the latest where the
    customer's next one starts, so every order has one version. Orders before
    a customer's first version, or with an unknown or NULL customer, keep
    NULL name and location.

    An equi-join on the customer plus a range condition on the version's
    validity: each customer has a handful of versions, so the join stays a
    hash/sort-merge join on the key and a hot customer is split by AQE."""
    orders = order_raw(spark, base).select("order_id", "customer_id", "ingest_ts")
    versions = table(spark, base, "customer_dim").select(
        F.col("cust_id").alias("_cust"), F.col("start_ts").alias("_start"), F.col("end_ts").alias("_end"),
        "name", "location")
    following = F.lead("_start").over(Window.partitionBy("_cust").orderBy("_start", "_end", "name", "location"))
    versions = versions.withColumn("_end", F.least("_end", following))
    in_force = ((orders["customer_id"] == versions["_cust"]) & (versions["_start"] <= orders["ingest_ts"])
                & (versions["_end"].isNull() | (orders["ingest_ts"] < versions["_end"])))
    joined = orders.join(versions, in_force, "left")
    return joined.select("order_id", "customer_id", "ingest_ts", "_start", "name", "location").withColumnRenamed(
        "_start", "version_start_ts")
