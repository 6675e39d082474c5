"""Product recommendations learnt from purchases by factorisation.

Customers and products get non-negative factors, so that their product is high
where a purchase is likely. Scoring every product for every customer would grow
with both. Instead the products are listed once per factor, strongest first, and
a customer is offered the start of the lists of their own strongest factors, long
enough that enough products are left without those already bought.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwork.operators.ranking import top_k_per_group
from loomwork.operators.retail import known_customer_lines
from loomwork.operators.sizing import small_side
from loomwork.worktables import WorkTables

FACTORS = 12
# Lists offered to each customer.
LISTS = 3


def with_row_numbers(df: DataFrame, work: WorkTables) -> DataFrame:
    """``df`` with a column ``number`` that counts its rows from 0 without gaps, in any order."""
    placed = work.save(df.withColumn("place", F.monotonically_increasing_id()), "numbered")
    task, row = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    before, starts = 0, []
    for part in placed.groupBy(task.alias("task")).count().orderBy("task").collect():
        starts.append((part.task, before))
        before += part["count"]
    starts = df.sparkSession.createDataFrame(starts, "task long, start long")
    return placed.withColumn("task", task).join(F.broadcast(starts), "task").select(
        *df.columns, (F.col("start") + row).alias("number")
    )


def recommend_products(lines: DataFrame, k: int = 10, seed: int = 1) -> DataFrame:
    """``k`` products for every known customer that they haven't bought yet, best first.

    Learns from lines with a quantity above 0 that name a customer. A customer
    gets fewer products only when fewer are left. Products of equal score are
    ordered by their number of customers, then by code.
    """
    work = WorkTables(lines.sparkSession)
    bought = known_customer_lines(lines).where("quantity > 0").groupBy("customer_id", "stock_code")
    bought = work.save(bought.agg(F.countDistinct("invoice").alias("n")), "bought")
    if bought.isEmpty():
        return bought.selectExpr("customer_id", "int(n) AS rank", "stock_code", "double(n) AS score")
    people = with_row_numbers(bought.groupBy("customer_id").agg(F.count("*").alias("n_bought")), work)
    goods = with_row_numbers(bought.groupBy("stock_code").agg(F.count("*").alias("n_customers")), work)
    people, goods = work.save(people, "people"), work.save(goods, "goods")
    ratings = bought.join(people, "customer_id").join(goods.withColumnRenamed("number", "item"), "stock_code")
    ratings = ratings.select(F.col("number").cast("int").alias("user"), F.col("item").cast("int"), F.log1p("n").alias("rating"))
    model = ALS(
        rank=FACTORS, maxIter=8, regParam=0.05, implicitPrefs=True, alpha=10.0, nonnegative=True, seed=seed,
        userCol="user", itemCol="item", ratingCol="rating",
    ).fit(ratings)

    products = goods.join(model.itemFactors, F.col("number") == F.col("id"))
    listed = products.select("stock_code", "n_customers", "features", F.posexplode("features").alias("list", "weight"))
    strongest = [F.col("weight").desc(), F.col("n_customers").desc(), F.col("stock_code")]
    listed = listed.withColumn("place", F.row_number().over(Window.partitionBy("list").orderBy(*strongest))).drop("weight")
    listed = work.save(listed, "lists")

    tastes = F.transform("features", lambda weight, i: F.struct((-weight).alias("weight"), i.alias("list")))
    asking = people.join(model.userFactors, F.col("number") == F.col("id")).select(
        "customer_id",
        F.col("features").alias("taste"),
        F.explode(F.slice(F.array_sort(tastes), 1, LISTS)).alias("from"),
        F.sequence(F.lit(1), (F.col("n_bought") + k).cast("int")).alias("places"),
    )
    asking = asking.select("customer_id", "taste", F.col("from.list").alias("list"), F.explode("places").alias("place"))
    offered = asking.join(small_side(listed), ["list", "place"]).join(bought, ["customer_id", "stock_code"], "left_anti")
    fit = F.aggregate(F.zip_with("taste", "features", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda a, b: a + b)
    offers = offered.select("customer_id", "stock_code", "n_customers", fit.alias("score"))
    offers = offers.groupBy("customer_id", "stock_code").agg(F.max("n_customers").alias("n_customers"), F.max("score").alias("score"))
    best = [F.col("score").desc(), F.col("n_customers").desc(), F.col("stock_code")]
    return top_k_per_group(offers, ["customer_id"], best, k).select("customer_id", "rank", "stock_code", "score")
