"""Customer and product rankings over retail invoice lines.

Money stays exact: a line's revenue is ``price * quantity`` as a decimal with
three places, sums are decimal, and only the final measure is converted to
double. Rankings order on the exact sum, so two sums that round to the same
double still rank by their true values. Nothing is filtered by sign: returns,
cancellations and adjustments net off against sales.

Every aggregate here is a partial-plus-final hash aggregate, so a customer
holding a large share of all lines is summed inside each task before the
shuffle and adds only one row per task to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.operators.ranking import top_k, top_k_per_group

REVENUE_TYPE = "decimal(38,3)"


def union_periods(lines: DataFrame, periods: Sequence[str] | None = None) -> DataFrame:
    """Lines of the given export periods (all when None), repeats kept."""
    if periods is None:
        return lines
    return lines.where(F.col("period").isin(list(periods)))


def known_customer_lines(lines: DataFrame) -> DataFrame:
    """Lines that name a customer: customer_id neither null nor empty."""
    customer = F.col("customer_id")
    return lines.where(customer.isNotNull() & (customer != F.lit("")))


def with_line_revenue(lines: DataFrame) -> DataFrame:
    """Every line plus ``revenue = price * quantity``, exact to three places."""
    return lines.withColumn("revenue", (F.col("price") * F.col("quantity")).cast(REVENUE_TYPE))


def exact_revenue_by(lines: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Decimal revenue sum per group (not yet converted to double)."""
    revenue = (F.col("price") * F.col("quantity")).cast(REVENUE_TYPE)
    return lines.groupBy(*groups).agg(F.sum(revenue).alias("revenue"))


def _as_double(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.col(column).cast("double"))


def revenue_by_customer(lines: DataFrame) -> DataFrame:
    """Net revenue per known customer over all lines."""
    return _as_double(exact_revenue_by(known_customer_lines(lines), ["customer_id"]), "revenue")


def customer_period_revenue(lines: DataFrame) -> DataFrame:
    """Net revenue per known customer within each export period."""
    sums = exact_revenue_by(known_customer_lines(lines), ["period", "customer_id"])
    return _as_double(sums, "revenue").select("period", "customer_id", "revenue")


def period_revenue_with_markers(lines: DataFrame) -> DataFrame:
    """``customer_period_revenue`` plus a marker row for periods with anonymous lines.

    A marker has a null customer_id and null revenue. It stands for the
    period in an upsert that replaces whole periods, so a file whose lines
    name no customer still replaces its period. Known and anonymous lines
    are summed in the same single aggregation pass.
    """
    customer = F.col("customer_id")
    keyed = lines.withColumn("customer_id", F.when(customer.isNotNull() & (customer != F.lit("")), customer))
    sums = _as_double(exact_revenue_by(keyed, ["period", "customer_id"]), "revenue")
    return sums.select("period", "customer_id", F.when(customer.isNotNull(), F.col("revenue")).alias("revenue"))


def revenue_by_product(lines: DataFrame) -> DataFrame:
    """Net revenue per stock code, anonymous lines included."""
    return _as_double(exact_revenue_by(lines, ["stock_code"]), "revenue")


def quantity_by_product(lines: DataFrame) -> DataFrame:
    """Net quantity per stock code as a double."""
    sums = lines.groupBy("stock_code").agg(F.sum("quantity").alias("quantity"))
    return _as_double(sums, "quantity")


def top_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known customers with the highest net revenue in ``lines``."""
    sums = exact_revenue_by(known_customer_lines(lines), ["customer_id"])
    ranked = top_k(sums, [F.col("revenue").desc(), F.col("customer_id")], k)
    return ranked.select("rank", "customer_id", F.col("revenue").cast("double").alias("revenue"))


def top_customers_per_period(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per export period, the ``k`` known customers with the highest net revenue."""
    sums = exact_revenue_by(known_customer_lines(lines), ["period", "customer_id"])
    ranked = top_k_per_group(sums, ["period"], [F.col("revenue").desc(), F.col("customer_id")], k)
    return ranked.select("period", "rank", "customer_id", F.col("revenue").cast("double").alias("revenue"))


def top_customers_by_invoice_year(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per calendar year of the invoice date, the ``k`` known customers with the highest net revenue."""
    dated = known_customer_lines(lines).withColumn("year", F.year("invoice_date"))
    sums = exact_revenue_by(dated, ["year", "customer_id"])
    ranked = top_k_per_group(sums, ["year"], [F.col("revenue").desc(), F.col("customer_id")], k)
    return ranked.select("year", "rank", "customer_id", F.col("revenue").cast("double").alias("revenue"))


def top_products_per_period(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per export period, the ``k`` stock codes with the highest net revenue."""
    sums = exact_revenue_by(lines, ["period", "stock_code"])
    ranked = top_k_per_group(sums, ["period"], [F.col("revenue").desc(), F.col("stock_code")], k)
    return ranked.select("period", "rank", "stock_code", F.col("revenue").cast("double").alias("revenue"))


def best_product_by_revenue(lines: DataFrame) -> DataFrame:
    """The stock code with the highest net revenue; ties to the smallest code."""
    sums = exact_revenue_by(lines, ["stock_code"])
    best = top_k(sums, [F.col("revenue").desc(), F.col("stock_code")], 1, rank_col=None)
    return best.select("stock_code", F.col("revenue").cast("double").alias("revenue"))


def best_product_by_quantity(lines: DataFrame) -> DataFrame:
    """The stock code with the largest net quantity; ties to the smallest code."""
    sums = lines.groupBy("stock_code").agg(F.sum("quantity").alias("quantity"))
    best = top_k(sums, [F.col("quantity").desc(), F.col("stock_code")], 1, rank_col=None)
    return best.select("stock_code", F.col("quantity").cast("double").alias("quantity"))


def best_products(lines: DataFrame) -> DataFrame:
    """Best stock code by revenue and by quantity from one aggregation pass.

    One grouped sum yields both measures per code; a global aggregate then
    picks each winner as the minimum of ``(-measure, stock_code)``, which is
    the largest measure with ties to the smallest code.
    """
    revenue = (F.col("price") * F.col("quantity")).cast(REVENUE_TYPE)
    per_code = lines.groupBy("stock_code").agg(
        F.sum(revenue).alias("revenue"), F.sum("quantity").alias("quantity")
    )
    winners = per_code.agg(
        F.min(F.struct((-F.col("revenue")).alias("neg"), F.col("stock_code"))).alias("by_revenue"),
        F.min(F.struct((-F.col("quantity")).alias("neg"), F.col("stock_code"))).alias("by_quantity"),
    )
    rows = F.array(
        F.struct(
            F.lit("revenue").alias("measure"),
            F.col("by_revenue.stock_code").alias("stock_code"),
            (-F.col("by_revenue.neg")).cast("double").alias("value"),
        ),
        F.struct(
            F.lit("quantity").alias("measure"),
            F.col("by_quantity.stock_code").alias("stock_code"),
            (-F.col("by_quantity.neg")).cast("double").alias("value"),
        ),
    )
    return winners.select(F.inline(rows))


def approx_distinct_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct known customers per period and overall.

    The row with a null period covers all periods together. Sketches merge
    across tasks, so memory per group stays fixed however many lines it has.
    """
    known = known_customer_lines(lines)
    return known.rollup("period").agg(F.approx_count_distinct("customer_id", rsd).alias("n_est"))


def customer_revenue_change(lines: DataFrame, earlier: str = "2009-2010", later: str = "2010-2011") -> DataFrame:
    """Per known customer: net revenue in two export periods and the change between them.

    A customer missing from one period has 0.0 there. One grouped pass sums
    both periods side by side.
    """
    known = known_customer_lines(union_periods(lines, [earlier, later]))
    revenue = (F.col("price") * F.col("quantity")).cast(REVENUE_TYPE)
    zero = F.lit(0).cast(REVENUE_TYPE)
    sums = known.groupBy("customer_id").agg(
        F.sum(F.when(F.col("period") == earlier, revenue).otherwise(zero)).alias("before"),
        F.sum(F.when(F.col("period") == later, revenue).otherwise(zero)).alias("after"),
    )
    return sums.select(
        "customer_id",
        F.col("before").cast("double").alias("revenue_before"),
        F.col("after").cast("double").alias("revenue_after"),
        (F.col("after") - F.col("before")).cast("double").alias("change"),
    )


def product_cancellation_share(lines: DataFrame) -> DataFrame:
    """Per stock code: units sold, units cancelled, and the cancelled share of units sold.

    Cancellation lines have an invoice starting with 'C' and count by the
    absolute value of their quantity; sold units are the positive quantities
    of all other lines. The share is null when nothing was sold.
    """
    cancelled = F.col("invoice").startswith("C")
    sold = F.sum(F.when(~cancelled & (F.col("quantity") > 0), F.col("quantity")).otherwise(F.lit(0)))
    back = F.sum(F.when(cancelled, F.abs(F.col("quantity"))).otherwise(F.lit(0)))
    per_code = lines.groupBy("stock_code").agg(sold.alias("units_sold"), back.alias("units_cancelled"))
    share = F.when(F.col("units_sold") > 0, F.col("units_cancelled") / F.col("units_sold"))
    return per_code.select("stock_code", "units_sold", "units_cancelled", share.alias("cancelled_share"))
