"""Customers scored by recency, frequency and revenue, and followed by the month they first bought in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.operators.ranking import values_at_shares
from loomwork.operators.retail import REVENUE_TYPE, known_customer_lines
from loomwork.worktables import WorkTables


def _purchases(lines: DataFrame) -> DataFrame:
    return known_customer_lines(lines).where("quantity > 0")


def customer_value_scores(lines: DataFrame, levels: int = 5) -> DataFrame:
    """Every known customer with a purchase, scored from 1 (worst) to ``levels`` (best) on three measures.

    ``recency_days`` run from the last purchase to the latest line of the table,
    ``n_invoices`` counts invoices with a purchase, and ``revenue`` sums all of
    the customer's lines exactly. A score is 1 plus the part of all customers
    with a strictly worse value, in ``levels`` steps, so equal values score
    alike. Scores need only the few values at which they change; those are found
    without sorting all customers in one task.
    """
    latest = lines.agg(F.to_date(F.max("invoice_date"))).first()[0]
    bought = F.col("quantity") > 0
    per_invoice = known_customer_lines(lines).groupBy("customer_id", "invoice").agg(
        F.max(F.when(bought, F.col("invoice_date"))).alias("last"),
        F.sum((F.col("price") * F.col("quantity")).cast(REVENUE_TYPE)).alias("revenue"),
    )
    customers = per_invoice.groupBy("customer_id").agg(
        F.max("last").alias("last"), F.count("last").alias("n_invoices"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue")
    )
    recency = F.datediff(F.lit(latest).cast("date"), F.to_date("last"))
    work = WorkTables(lines.sparkSession)
    customers = work.save(
        customers.where("last IS NOT NULL").select("customer_id", recency.alias("recency_days"), "n_invoices", "revenue"),
        "customer_values",
    )

    def score(measure: Column) -> Column:
        limits = values_at_shares(customers.select(measure.alias("value")), [(i, levels) for i in range(1, levels)])
        return sum(((measure > F.lit(limit)).cast("int") for limit in limits), F.lit(1))

    return customers.select(
        "customer_id",
        "recency_days",
        "n_invoices",
        F.col("revenue").cast("double").alias("revenue"),
        score(-F.col("recency_days")).alias("r"),
        score(F.col("n_invoices")).alias("f"),
        score(F.col("revenue")).alias("m"),
    )


def customer_retention(lines: DataFrame) -> DataFrame:
    """How many of each month's new customers buy again in each later month.

    Every cohort has a row for each month from its own up to the latest purchase
    of all, also for months without buyers. A customer's months are few, so
    after one row per customer and month the rest is small.
    """
    month = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    active = _purchases(lines).select("customer_id", month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counts = active.withColumn("cohort", first).groupBy("cohort", "month").agg(F.count("*").alias("n_active"))
    # One row per pair of months from here on.
    whole = Window.partitionBy(F.lit(0))
    cohorts = counts.withColumn("latest", F.max("month").over(whole)).where("month = cohort")
    grid = cohorts.select(
        "cohort", F.col("n_active").alias("n_customers"), F.explode(F.sequence("cohort", "latest")).alias("month")
    )
    n_active = F.coalesce("n_active", F.lit(0).cast("long"))
    return grid.join(counts, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort"),
        (F.col("month") - F.col("cohort")).alias("month_no"),
        "n_customers",
        n_active.alias("n_active"),
        (n_active / F.col("n_customers")).alias("retention"),
    )
