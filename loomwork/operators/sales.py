"""Monthly sales with subtotals, and a forecast of each product's demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.operators.retail import REVENUE_TYPE
from loomwork.worktables import WorkTables

PERIOD_DAYS = 28

# Numbers of past periods whose median may serve as the forecast.
MEMORIES = (1, 3, 6, 13, 26)


def monthly_sales_report(lines: DataFrame) -> DataFrame:
    """Sales per month and country, with totals over countries, over months and over everything.

    A null ``country`` or ``month`` marks a total. All lines count. Revenue is
    summed exactly; among products with the same revenue the smallest code is
    the best. ``revenue_year_before`` is null without a row twelve months
    earlier.

    Each line counts towards one product, one invoice and one customer. Those
    are reduced to one row each per month and country before any subtotal is
    made, so the distinct counts need no second look at the lines and a country
    with most of the lines is summed up inside the tasks first.
    """
    revenue = (F.col("price") * F.col("quantity")).cast(REVENUE_TYPE)
    nothing = F.lit(None).cast(REVENUE_TYPE)
    items = F.array(
        F.struct(F.lit("product").alias("kind"), F.col("stock_code").alias("item"), revenue.alias("revenue")),
        F.struct(F.lit("invoice").alias("kind"), F.col("invoice").alias("item"), nothing.alias("revenue")),
        F.struct(F.lit("customer").alias("kind"), F.nullif("customer_id", F.lit("")).alias("item"), nothing.alias("revenue")),
    )
    month = F.to_date(F.date_trunc("month", "invoice_date")).alias("month")
    found = lines.select(month, "country", F.inline(items)).where("item IS NOT NULL")
    found = found.groupBy("month", "country", "kind", "item").agg(F.sum("revenue").alias("revenue"))
    month, country, kind, item = (F.col(c) for c in ("month", "country", "kind", "item"))
    sets = [[month, country, kind, item], [month, kind, item], [country, kind, item], [kind, item]]
    found = found.groupingSets(sets, month, country, kind, item).agg(
        F.grouping_id().alias("level"), F.sum("revenue").alias("revenue")
    )
    best = F.min(F.when(kind == "product", F.struct((-F.col("revenue")).alias("least"), "item")))
    report = found.groupBy("level", "month", "country").agg(
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
        F.count_if(kind == "invoice").alias("n_invoices"),
        F.count_if(kind == "customer").alias("n_customers"),
        best["item"].alias("best_stock_code"),
    )
    number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("level", "country").orderBy("number").rangeBetween(-12, -12)
    before = F.when(F.col("month").isNotNull(), F.sum("revenue").over(year_before))
    return report.withColumn("number", number).select(
        "month",
        "country",
        F.col("revenue").cast("double").alias("revenue"),
        "n_invoices",
        "n_customers",
        "best_stock_code",
        before.cast("double").alias("revenue_year_before"),
    )


def _median(values: Column) -> Column:
    """Median of a non-empty array."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def forecast_product_demand(lines: DataFrame, start: dt.date | None = None) -> DataFrame:
    """Units of each product expected in the four weeks from ``start`` on.

    Without ``start`` the last four weeks of the table are forecast, which shows
    how good the forecast is. Only lines before ``start`` with a positive
    quantity are read, and products without any get no row.

    The past is cut into periods of four weeks, and the forecast is the median of
    ln(1 + units) over a number of recent periods. That number is the one of
    ``MEMORIES`` that would have forecast the latest known period best, so the
    forecast follows a moving market closely and averages out a steady one. A
    product sold in every calendar month so far is always expected to sell: its
    periods without sales don't count.
    """
    if start is None:
        latest = lines.agg(F.to_date(F.max("invoice_date"))).first()[0]
        start = latest and latest - dt.timedelta(days=PERIOD_DAYS - 1)
    first = F.lit(start).cast("date")
    sold = lines.where((F.col("quantity") > 0) & (F.col("invoice_date") < first.cast(lines.schema["invoice_date"].dataType)))
    age = F.datediff(first, F.to_date("invoice_date"))
    month = F.when(F.date_trunc("month", "invoice_date") < F.date_trunc("month", first), F.date_trunc("month", "invoice_date"))
    sold = sold.groupBy("stock_code", F.ceil(age / PERIOD_DAYS).cast("int").alias("period"), month.alias("month")).agg(
        F.sum("quantity").alias("units")
    )
    work = WorkTables(lines.sparkSession)
    sold = work.save(sold, "period_units")
    span = sold.agg(F.max("period").alias("periods"), F.count_distinct("month").alias("months")).first()
    by_period = F.map_from_entries(F.collect_list(F.struct("period", F.log1p("units"))))
    history = F.transform(
        F.sequence(F.lit(1), F.lit(max(span.periods or 0, 2))), lambda p: F.coalesce(F.try_element_at("sales", p), F.lit(0.0))
    )
    months = sold.groupBy("stock_code").agg((F.count_distinct("month") == span.months).alias("steady"))
    products = sold.groupBy("stock_code", "period").agg(F.sum("units").alias("units"))
    products = products.groupBy("stock_code").agg(by_period.alias("sales")).join(months, "stock_code")
    products = work.save(products.select("stock_code", "steady", history.alias("history")), "product_history")
    misses = products.agg(
        *[F.sum(F.abs(_median(F.slice("history", 2, n)) - F.get("history", F.lit(0)))).alias(str(n)) for n in MEMORIES]
    ).first()
    memory = min(MEMORIES, key=lambda n: misses[str(n)] or 0.0)
    usual = _median(F.slice("history", 1, memory))
    when_sold = _median(F.filter("history", lambda units: units > 0))
    return products.select(
        "stock_code", F.expm1(F.when(F.col("steady") & (usual == 0), when_sold).otherwise(usual)).alias("units")
    )
