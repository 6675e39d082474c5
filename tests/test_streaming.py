from pyspark.sql import functions as F

from loomwork.streaming import retail as retail_stream
from loomwork.streaming.results import KeyedResultTable
from tests.compare import duck, normalized, spark_rows


def test_result_table_snapshots_and_replays(spark, scratch):
    table = KeyedResultTable(scratch, ["k"], ["v"], "k string, v bigint", snapshot_every=2)
    assert table.read(spark).count() == 0
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7)], [("a", 9)], [("d", 1)]]
    for batch_id, rows in enumerate(batches):
        table.write_batch(spark.createDataFrame(rows, "k string, v bigint"), batch_id)
    # Batch 3 replayed after a restart: written again, counted once.
    table.write_batch(spark.createDataFrame(batches[3], "k string, v bigint"), 3)
    current = {r.k: r.v for r in table.read(spark).collect()}
    assert current == {"a": 9, "b": 7, "c": 5, "d": 1}
    snapshots = {r.batch_id for r in spark.read.parquet(table.snapshots).select("batch_id").distinct().collect()}
    assert snapshots == {2, 4}


def test_customer_revenue_stream_restarts(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/retail_lines.parquet")
    half = F.abs(F.xxhash64(*lines.columns)) % 2
    lines.where(half == 0).repartition(6).write.parquet(f"{scratch}/source/round=0")
    first = retail_stream.start_customer_revenue_stream(
        spark, f"{scratch}/source/round=*", f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=1
    )
    first.awaitTermination()
    lines.where(half == 1).repartition(6).write.parquet(f"{scratch}/source/round=1")
    second = retail_stream.start_customer_revenue_stream(
        spark, f"{scratch}/source/round=*", f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=1
    )
    second.awaitTermination()
    from loomwork.plans import retail

    got = normalized(spark_rows(retail_stream.current_revenue(spark, f"{scratch}/out")), 9)
    expected = normalized(duck(sf001).execute(retail.CUSTOMER_PERIOD_REVENUE_SQL).fetchall(), 9)
    assert got == expected
    top = normalized(spark_rows(retail_stream.current_top_customers(spark, f"{scratch}/out")), 9)
    assert top == normalized(duck(sf001).execute(retail.TOP_CUSTOMERS_PER_PERIOD_SQL).fetchall(), 9)
