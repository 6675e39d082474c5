"""Returned units matched to the purchases they come from, first in, first out.

Per customer and product all units lie on two axes. Purchased units are numbered
in the order they were bought. A return that finds no unit left stays unmatched;
the running maximum of returned minus purchased units counts those. The other
returned units are numbered too, and the returned unit number n is the purchased
unit number n. Each line is then an interval on the common axis, and the ends of
all intervals, sorted, cut it into pieces that belong to one purchase and one
return. So no purchase is ever paired with every return.

All steps group by customer and product, so one shuffle serves them all and a
customer with a large share of the lines is spread over as many groups as they
bought products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwork.operators.retail import known_customer_lines
from loomwork.operators.sizing import dealt

KEYS = ("customer_id", "stock_code")
# Lines that one task sorts, about.
LINES_PER_TASK = 500_000


def match_returns_to_purchases(lines: DataFrame) -> DataFrame:
    """Units given back, by return invoice and the purchase invoice that sold them.

    Lines are taken by ``invoice_date``; at equal times purchases come first,
    then the smaller invoice. A return takes the earliest units not yet returned;
    units without an earlier purchase have a null ``purchase_invoice``. Only
    lines that name a customer count, and repeated lines count each time.
    """
    bought, returned = F.greatest("quantity", F.lit(0)), F.greatest(-F.col("quantity"), F.lit(0))
    in_time = Window.partitionBy(*KEYS).orderBy("invoice_date", F.col("quantity") < 0, "invoice")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = known_customer_lines(lines).where("quantity <> 0").select(*KEYS, "invoice_date", "invoice", "quantity")
    counted = (
        dealt(moved, lines.count(), LINES_PER_TASK, *KEYS)
        .withColumn("bought", F.sum(bought).over(so_far))
        .withColumn("returned", F.sum(returned).over(so_far))
        .withColumn("missing", F.greatest(F.max(F.col("returned") - F.col("bought")).over(so_far), F.lit(0)))
        .withColumn("new_missing", F.col("missing") - F.lag("missing", 1, 0).over(in_time))
    )
    # Each purchase and each return with matched units ends at one place of the common axis.
    purchase, taken_back = F.col("quantity") > 0, -F.col("quantity") > F.col("new_missing")
    ends = counted.select(
        *KEYS,
        F.when(purchase, F.col("bought")).when(taken_back, F.col("returned") - F.col("missing")).alias("end"),
        F.when(purchase, F.col("invoice")).alias("purchase_invoice"),
        F.when(~purchase, F.col("invoice")).alias("return_invoice"),
        "new_missing",
    )
    # Read backwards, the last purchase and return seen are those that a piece belongs to.
    backwards = Window.partitionBy(*KEYS).orderBy(F.col("end").desc_nulls_last())
    pieces = ends.select(
        *KEYS,
        F.last("return_invoice", ignorenulls=True).over(backwards).alias("matched_return"),
        F.last("purchase_invoice", ignorenulls=True).over(backwards).alias("matched_purchase"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).alias("matched"),
        "return_invoice",
        "new_missing",
    )
    null = F.lit(None).cast("string")
    shares = F.array(
        F.struct(
            F.col("matched_return").alias("return_invoice"),
            F.col("matched_purchase").alias("purchase_invoice"),
            F.col("matched").alias("units"),
        ),
        F.struct(F.col("return_invoice"), null.alias("purchase_invoice"), F.col("new_missing").alias("units")),
    )
    found = pieces.select(*KEYS, F.inline(shares)).where("units > 0 AND return_invoice IS NOT NULL")
    return found.groupBy(*KEYS, "return_invoice", "purchase_invoice").agg(F.sum("units").alias("units"))
