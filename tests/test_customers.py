import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loomwork.operators import customers, recommend, returns
from loomwork.operators.ranking import values_at_shares
from loomwork.plans import retail as plans
from tests.compare import assert_same
from tests.test_retail import LINE_SCHEMA


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (plans.customer_value_scores, plans.CUSTOMER_VALUE_SCORES_SQL),
        (plans.customer_retention, plans.CUSTOMER_RETENTION_SQL),
    ],
    ids=["value_scores", "retention"],
)
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


def plain_matches(rows):
    """First-in-first-out matching with one queue of unreturned purchases per customer and product."""
    stock, found = defaultdict(list), Counter()
    for invoice, code, quantity, when, customer in sorted(rows, key=lambda r: (r[3], r[2] < 0, r[0])):
        if not customer:
            continue
        queue = stock[customer, code]
        if quantity > 0:
            queue.append([invoice, quantity])
        left = max(0, -quantity)
        while left:
            sold = queue[0] if queue else [None, left]
            units = min(left, sold[1])
            found[customer, code, invoice, sold[0]] += units
            left -= units
            sold[1] -= units
            if queue and not sold[1]:
                queue.pop(0)
    return found


def lines_of(spark, rows):
    """Retail lines from (invoice, code, quantity, time, customer)."""
    full = [(i, c, None, q, t, Decimal("1.500"), who, "UK", "y1") for i, c, q, t, who in rows]
    return spark.createDataFrame(full, LINE_SCHEMA)


def made_up_sales(dice, n):
    start = dt.datetime(2010, 1, 1)
    rows = [
        (
            f"{dice.choice(['', 'C'])}{dice.randint(1, 60)}",
            dice.choice(["P1", "p1", "P2"]),
            dice.choice([-9, -3, -2, -1, 0, 1, 2, 3, 5]),
            start + dt.timedelta(hours=dice.randint(0, 40)),
            dice.choice(["7", "7", "7", "8", "", None]),
        )
        for _ in range(n)
    ]
    return rows + rows[: n // 5]


@pytest.mark.parametrize("seed", range(3))
def test_returns_equal_a_queue_of_purchases(spark, seed):
    rows = made_up_sales(random.Random(seed), 400)
    got = {tuple(r)[:4]: r.units for r in returns.match_returns_to_purchases(lines_of(spark, rows)).collect()}
    assert got == dict(plain_matches(rows))


def test_return_before_its_purchase_stays_unmatched(spark):
    day = dt.datetime(2010, 1, 1)
    rows = [("C1", "P", -2, day, "7"), ("2", "P", 5, day + dt.timedelta(1), "7"), ("C3", "P", -1, day + dt.timedelta(2), "7")]
    got = sorted(tuple(r)[2:] for r in returns.match_returns_to_purchases(lines_of(spark, rows)).collect())
    assert got == [("C1", None, 2), ("C3", "2", 1)]


def test_returns_need_one_shuffle(spark, sf001):
    plan = plans.match_returns_to_purchases(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def plain_rules(sets, support, confidence):
    counts = Counter()
    for items in sets:
        for size in range(1, len(items) + 1):
            counts.update(combinations(sorted(items), size))
    for items, n in counts.items():
        for consequent in items if len(items) > 1 else ():
            antecedent = tuple(i for i in items if i != consequent)
            if n * support[1] >= support[0] * len(sets) and n * confidence[1] >= confidence[0] * counts[antecedent]:
                share = n / counts[antecedent]
                yield antecedent, consequent, n / len(sets), share, share / (counts[consequent,] / len(sets))


def test_values_at_shares_are_order_statistics(spark):
    dice = random.Random(3)
    for values in ([5] * 90 + list(range(10)), [dice.randint(-999, 999) for _ in range(501)], [1], [2, 2, 3]):
        table = spark.createDataFrame([(v,) for v in values], "value long")
        got = values_at_shares(table, [(i, 5) for i in range(1, 5)], bins=7)
        assert got == [sorted(values)[-(-i * len(values) // 5) - 1] for i in range(1, 5)]


def test_months_without_buyers_are_in_the_grid(spark):
    rows = [("1", "P", 1, dt.datetime(2010, 11, 3), "7"), ("2", "P", 1, dt.datetime(2011, 2, 3), "7")]
    got = sorted(tuple(r) for r in customers.customer_retention(lines_of(spark, rows + rows)).collect())
    assert got == [(dt.date(2010, 11, 1), i, 1, n, float(n)) for i, n in enumerate([1, 0, 0, 1])]


def test_no_lines(spark):
    none = lines_of(spark, [])
    for job in (
        returns.match_returns_to_purchases, customers.customer_value_scores, customers.customer_retention,
        recommend.recommend_products,
    ):
        assert job(none).collect() == []


def test_recommendations_are_new_personal_and_hit(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/retail_lines.parquet").where("quantity > 0 AND customer_id <> ''")
    pairs = lines.select("period", "customer_id", "stock_code").distinct().collect()
    before, after = defaultdict(set), set()
    for r in pairs:
        if r.period == "2009-2010":
            before[r.customer_id].add(r.stock_code)
        else:
            after.add((r.customer_id, r.stock_code))
    sold = Counter(code for codes in before.values() for code in codes)
    ranking = sorted(sold, key=lambda code: (-sold[code], code))
    popular = {who: [c for c in ranking if c not in codes][:10] for who, codes in before.items()}

    got = defaultdict(list)
    for r in plans.recommend_products(spark, sf001).orderBy("customer_id", "rank").collect():
        got[r.customer_id].append(r)
    assert got.keys() == before.keys()
    for who, rows in got.items():
        codes = [r.stock_code for r in rows]
        assert [r.rank for r in rows] == list(range(1, 1 + min(10, len(sold) - len(before[who]))))
        assert len(set(codes)) == len(codes) and not before[who] & set(codes) and set(codes) <= sold.keys()
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    places = [{code: i for i, code in enumerate(r.stock_code for r in rows)} for rows in got.values()]
    assert any(a[x] < a[y] and b[x] > b[y] for a in places[:20] for b in places[:20] for x, y in combinations(a.keys() & b, 2))

    def hits(offers):
        return sum((who, code) in after for who, codes in offers.items() for code in codes)

    assert hits({who: [r.stock_code for r in rows] for who, rows in got.items()}) >= hits(popular) / 4


def test_a_buyer_of_nearly_everything_gets_what_is_left(spark):
    day = dt.datetime(2010, 1, 1)
    rows = [("1", f"P{i}", 1, day, "all") for i in range(30)] + [("2", f"P{i}", 1, day, "few") for i in (1, 30, 31)]
    got = recommend.recommend_products(lines_of(spark, rows), k=5).groupBy("customer_id").agg(F.collect_set("stock_code").alias("codes"))
    codes = {r.customer_id: set(r.codes) for r in got.collect()}
    assert codes["all"] == {"P30", "P31"} and len(codes["few"]) == 5


def test_more_lines_are_matched_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(returns, "LINES_PER_TASK", 10)
    text = F.col("id").cast("string")
    bought = spark.range(200).select(
        text.alias("customer_id"), F.lit("p").alias("stock_code"), text.alias("invoice"), F.lit(2).alias("quantity"), F.lit(1).alias("invoice_date")
    )
    back = bought.withColumns({"quantity": F.lit(-1), "invoice_date": F.lit(2), "invoice": F.concat(F.lit("C"), "invoice")})
    found = returns.match_returns_to_purchases(bought.union(back))
    assert found.where("units = 1 AND return_invoice = 'C' || purchase_invoice").count() == 200
    assert found.select(F.spark_partition_id()).distinct().count() > 20
