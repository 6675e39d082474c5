"""Retail queries over the ``retail_lines`` table and the yearly CSV exports.

Functions named like a query take ``(spark, folder)``, where ``folder`` holds
the input tables as Parquet. The ``*_job`` functions are the file-to-file runs:
they read yearly CSV exports, rank, write result lines, and return the rows.

The ``*_SQL`` constants state each result in plain SQL over the same tables;
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork import tables
from loomwork.operators import baskets, customers, recommend, returns, sales
from loomwork.operators import retail as ops
from loomwork.plans.common import materialize
from loomwork.sources.keyed_text import keyed_line, write_keyed_lines
from loomwork.sources.retail import scan_periods, scan_retail_csv


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.RETAIL)


def union_retail_periods(spark: SparkSession, folder: str, periods: Sequence[str] | None = None) -> DataFrame:
    return ops.union_periods(_lines(spark, folder), periods)


def known_customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ops.known_customer_lines(_lines(spark, folder))


def line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return ops.with_line_revenue(_lines(spark, folder))


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return ops.revenue_by_customer(_lines(spark, folder))


def customer_period_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return ops.customer_period_revenue(_lines(spark, folder))


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return ops.revenue_by_product(_lines(spark, folder))


def quantity_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return ops.quantity_by_product(_lines(spark, folder))


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    return ops.best_products(_lines(spark, folder))


def top_products_per_period(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ops.top_products_per_period(_lines(spark, folder), k)


def top_customers_by_invoice_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ops.top_customers_by_invoice_year(_lines(spark, folder), k)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_distinct_customers(_lines(spark, folder))


def top_customers_of_period(spark: SparkSession, folder: str, period: str = "2009-2010", k: int = 10) -> DataFrame:
    """Top customers of one export period, read from the Parquet table."""
    return ops.top_customers(ops.union_periods(_lines(spark, folder), [period]), k)


def top_customers_per_period_table(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ops.top_customers_per_period(_lines(spark, folder), k)


def best_product_by_revenue_table(spark: SparkSession, folder: str) -> DataFrame:
    return ops.best_product_by_revenue(_lines(spark, folder))


def best_product_by_quantity_table(spark: SparkSession, folder: str) -> DataFrame:
    return ops.best_product_by_quantity(_lines(spark, folder))


def customer_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    return ops.customer_revenue_change(_lines(spark, folder))


def product_cancellation_share(spark: SparkSession, folder: str) -> DataFrame:
    return ops.product_cancellation_share(_lines(spark, folder))


def match_returns_to_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return returns.match_returns_to_purchases(_lines(spark, folder))


def product_association_rules(
    spark: SparkSession, folder: str, min_support: float = 0.01, min_confidence: float = 0.3
) -> DataFrame:
    return baskets.association_rules(baskets.baskets(_lines(spark, folder)), min_support, min_confidence)


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_value_scores(_lines(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_retention(_lines(spark, folder))


def monthly_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_sales_report(_lines(spark, folder))


def forecast_product_demand(spark: SparkSession, folder: str, start: date | None = None) -> DataFrame:
    return sales.forecast_product_demand(_lines(spark, folder), start)


def recommend_products(
    spark: SparkSession, folder: str, k: int = 10, learn_from: Sequence[str] = ("2009-2010",)
) -> DataFrame:
    """New products for each customer, learnt from the purchases of the given export periods."""
    return recommend.recommend_products(ops.union_periods(_lines(spark, folder), learn_from), k)


# File-to-file jobs over the yearly CSV exports.


def _finish(result: DataFrame, line, out: str) -> DataFrame:
    rows = materialize(result, f"{out}/rows")
    write_keyed_lines(rows.select(line.alias("line")), "line", f"{out}/lines")
    return rows


def top_customers_per_period_job(spark: SparkSession, csv_paths: Sequence[str], out: str, k: int = 10) -> DataFrame:
    """Rank customers per yearly file; lines are ``revenue<TAB>[period, customer_id]``."""
    result = ops.top_customers_per_period(scan_retail_csv(spark, csv_paths), k)
    line = keyed_line(F.col("revenue"), F.array("period", "customer_id"))
    return _finish(result, line, out)


def top_customers_job(spark: SparkSession, csv_path: str | Sequence[str], out: str, k: int = 10) -> DataFrame:
    """Rank customers of one yearly file; lines are ``revenue<TAB>customer_id``."""
    result = ops.top_customers(scan_retail_csv(spark, csv_path), k)
    return _finish(result, keyed_line(F.col("revenue"), F.col("customer_id")), out)


def best_product_by_revenue_job(spark: SparkSession, csv_paths: Sequence[str], out: str) -> DataFrame:
    """Best stock code by revenue over all files; the line is ``revenue<TAB>stock_code``."""
    result = ops.best_product_by_revenue(scan_retail_csv(spark, csv_paths))
    return _finish(result, keyed_line(F.col("revenue"), F.col("stock_code")), out)


def best_product_by_quantity_job(spark: SparkSession, csv_paths: Sequence[str], out: str) -> DataFrame:
    """Best stock code by quantity over all files; the line is ``quantity<TAB>stock_code``."""
    result = ops.best_product_by_quantity(scan_retail_csv(spark, csv_paths))
    return _finish(result, keyed_line(F.col("quantity"), F.col("stock_code")), out)


# Upsert of per-file results into a kept table.

PERIOD_REVENUE_SCHEMA = "customer_id string, revenue double, period string"


def merge_period_revenue_job(spark: SparkSession, csv_paths: str | Sequence[str], table: str) -> None:
    """Replace, in the kept table at ``table``, the periods of the given export files.

    The table is partitioned by period and written with dynamic partition
    overwrite: the periods that the files are named for are replaced whole
    and all other periods stay untouched, so running a file again, or a late
    file of an earlier period, never double counts. Every
    period also gets marker rows (null customer), so a file naming no customer
    still clears its period; ``read_period_revenue`` leaves markers out.
    """
    revenue = ops.period_revenue_with_markers(scan_retail_csv(spark, csv_paths))
    revenue = revenue.unionByName(scan_periods(spark, csv_paths), allowMissingColumns=True)
    (
        revenue.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(table)
    )


def read_period_revenue(spark: SparkSession, table: str) -> DataFrame:
    rows = spark.read.schema(PERIOD_REVENUE_SCHEMA).parquet(table).where(F.col("customer_id").isNotNull())
    return rows.select("period", "customer_id", "revenue")


# Reference SQL over the tables, registered as views under their names.

_KNOWN = "customer_id IS NOT NULL AND customer_id <> ''"

UNION_RETAIL_PERIODS_SQL = "SELECT * FROM retail_lines"

KNOWN_CUSTOMER_LINES_SQL = f"SELECT * FROM retail_lines WHERE {_KNOWN}"

LINE_REVENUE_SQL = "SELECT *, CAST(price * quantity AS DECIMAL(38,3)) AS revenue FROM retail_lines"

REVENUE_BY_CUSTOMER_SQL = f"""
SELECT customer_id, CAST(sum(price * quantity) AS DOUBLE) AS revenue
FROM retail_lines WHERE {_KNOWN} GROUP BY customer_id
"""

CUSTOMER_PERIOD_REVENUE_SQL = f"""
SELECT period, customer_id, CAST(sum(price * quantity) AS DOUBLE) AS revenue
FROM retail_lines WHERE {_KNOWN} GROUP BY period, customer_id
"""

REVENUE_BY_PRODUCT_SQL = """
SELECT stock_code, CAST(sum(price * quantity) AS DOUBLE) AS revenue FROM retail_lines GROUP BY stock_code
"""

QUANTITY_BY_PRODUCT_SQL = """
SELECT stock_code, CAST(sum(quantity) AS DOUBLE) AS quantity FROM retail_lines GROUP BY stock_code
"""

BEST_PRODUCT_BY_REVENUE_SQL = """
SELECT stock_code, CAST(sum(price * quantity) AS DOUBLE) AS revenue FROM retail_lines
GROUP BY stock_code ORDER BY sum(price * quantity) DESC, stock_code LIMIT 1
"""

BEST_PRODUCT_BY_QUANTITY_SQL = """
SELECT stock_code, CAST(sum(quantity) AS DOUBLE) AS quantity FROM retail_lines
GROUP BY stock_code ORDER BY sum(quantity) DESC, stock_code LIMIT 1
"""

BEST_PRODUCTS_SQL = f"""
SELECT 'revenue' AS measure, stock_code, revenue AS value FROM ({BEST_PRODUCT_BY_REVENUE_SQL})
UNION ALL
SELECT 'quantity' AS measure, stock_code, quantity AS value FROM ({BEST_PRODUCT_BY_QUANTITY_SQL})
"""


def _ranked_sql(group: str, group_expr: str, key: str, where: str, k: int = 10) -> str:
    return f"""
SELECT {group}, CAST(rank AS INTEGER) AS rank, {key}, CAST(revenue AS DOUBLE) AS revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY revenue DESC, {key}) AS rank FROM (
    SELECT {group_expr} AS {group}, {key}, sum(price * quantity) AS revenue
    FROM retail_lines WHERE {where} GROUP BY ALL))
WHERE rank <= {k}
"""


TOP_CUSTOMERS_PER_PERIOD_SQL = _ranked_sql("period", "period", "customer_id", _KNOWN)

TOP_PRODUCTS_PER_PERIOD_SQL = _ranked_sql("period", "period", "stock_code", "TRUE")

TOP_CUSTOMERS_BY_INVOICE_YEAR_SQL = _ranked_sql(
    "year", "CAST(year(invoice_date) AS INTEGER)", "customer_id", _KNOWN
)

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, customer_id, revenue FROM ({TOP_CUSTOMERS_PER_PERIOD_SQL})
WHERE period = '2009-2010'
"""

CUSTOMER_REVENUE_CHANGE_SQL = f"""
SELECT customer_id,
       CAST(sum(CASE WHEN period = '2009-2010' THEN price * quantity ELSE 0 END) AS DOUBLE) AS revenue_before,
       CAST(sum(CASE WHEN period = '2010-2011' THEN price * quantity ELSE 0 END) AS DOUBLE) AS revenue_after,
       CAST(sum(CASE WHEN period = '2010-2011' THEN price * quantity ELSE 0 END)
          - sum(CASE WHEN period = '2009-2010' THEN price * quantity ELSE 0 END) AS DOUBLE) AS change
FROM retail_lines WHERE {_KNOWN} AND period IN ('2009-2010', '2010-2011') GROUP BY customer_id
"""

PRODUCT_CANCELLATION_SHARE_SQL = """
SELECT stock_code, CAST(sold AS BIGINT) AS units_sold, CAST(back AS BIGINT) AS units_cancelled,
       CASE WHEN sold > 0 THEN back / sold END AS cancelled_share
FROM (SELECT stock_code,
             sum(CASE WHEN NOT starts_with(invoice, 'C') AND quantity > 0 THEN quantity ELSE 0 END) AS sold,
             sum(CASE WHEN starts_with(invoice, 'C') THEN abs(quantity) ELSE 0 END) AS back
      FROM retail_lines GROUP BY stock_code)
"""

CUSTOMER_VALUE_SCORES_SQL = f"""
WITH c AS (
  SELECT customer_id,
         CAST((SELECT max(invoice_date) FROM retail_lines) AS DATE)
           - CAST(max(invoice_date) FILTER (quantity > 0) AS DATE) AS recency_days,
         count(DISTINCT invoice) FILTER (quantity > 0) AS n_invoices,
         sum(price * quantity) AS revenue
  FROM retail_lines WHERE {_KNOWN} GROUP BY customer_id HAVING count(*) FILTER (quantity > 0) > 0)
SELECT customer_id, CAST(recency_days AS INTEGER) AS recency_days, n_invoices, CAST(revenue AS DOUBLE) AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_invoices) - 1) // count(*) OVER () AS INTEGER) AS f,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS m
FROM c
"""

CUSTOMER_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
  FROM retail_lines WHERE {_KNOWN} AND quantity > 0),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS n_customers FROM cohorts GROUP BY cohort),
grid AS (
  SELECT cohort, n_customers, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(month) FROM active)))) AS month_no
  FROM sizes),
counts AS (
  SELECT cohort, date_diff('month', cohort, month) AS month_no, count(*) AS n_active
  FROM active JOIN cohorts USING (customer_id) GROUP BY ALL)
SELECT cohort, CAST(month_no AS INTEGER) AS month_no, n_customers, coalesce(n_active, 0) AS n_active,
       coalesce(n_active, 0) / n_customers AS retention
FROM grid LEFT JOIN counts USING (cohort, month_no)
"""

MONTHLY_SALES_REPORT_SQL = """
    WITH lines AS (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM retail_lines),
    products AS (
        SELECT grouping(month, country) AS level, month, country, stock_code, sum(price * quantity) AS revenue
        FROM lines GROUP BY CUBE (month, country), stock_code
    ),
    best AS (
        SELECT level, month, country, stock_code FROM products
        QUALIFY row_number() OVER (PARTITION BY level, month, country ORDER BY revenue DESC, stock_code) = 1
    ),
    report AS (
        SELECT grouping(month, country) AS level, month, country, sum(price * quantity) AS revenue,
            count(DISTINCT invoice) AS n_invoices, count(DISTINCT nullif(customer_id, '')) AS n_customers
        FROM lines GROUP BY CUBE (month, country)
    )
    SELECT r.month, r.country, CAST(r.revenue AS DOUBLE), r.n_invoices, r.n_customers, b.stock_code, CAST(y.revenue AS DOUBLE)
    FROM report r
    JOIN best b ON b.level = r.level AND b.month IS NOT DISTINCT FROM r.month AND b.country IS NOT DISTINCT FROM r.country
    LEFT JOIN report y
        ON y.level = r.level AND y.month = r.month - INTERVAL 12 MONTH AND y.country IS NOT DISTINCT FROM r.country
"""
