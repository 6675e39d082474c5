from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loomwork.operators import retail as ops
from loomwork.plans import retail as plans
from tests.compare import assert_same

CASES = [
    (plans.union_retail_periods, plans.UNION_RETAIL_PERIODS_SQL),
    (plans.known_customer_lines, plans.KNOWN_CUSTOMER_LINES_SQL),
    (plans.line_revenue, plans.LINE_REVENUE_SQL),
    (plans.revenue_by_customer, plans.REVENUE_BY_CUSTOMER_SQL),
    (plans.customer_period_revenue, plans.CUSTOMER_PERIOD_REVENUE_SQL),
    (plans.revenue_by_product, plans.REVENUE_BY_PRODUCT_SQL),
    (plans.quantity_by_product, plans.QUANTITY_BY_PRODUCT_SQL),
    (plans.best_products, plans.BEST_PRODUCTS_SQL),
    (plans.top_products_per_period, plans.TOP_PRODUCTS_PER_PERIOD_SQL),
    (plans.top_customers_by_invoice_year, plans.TOP_CUSTOMERS_BY_INVOICE_YEAR_SQL),
    (plans.top_customers_of_period, plans.TOP_CUSTOMERS_SQL),
    (plans.top_customers_per_period_table, plans.TOP_CUSTOMERS_PER_PERIOD_SQL),
    (plans.best_product_by_revenue_table, plans.BEST_PRODUCT_BY_REVENUE_SQL),
    (plans.best_product_by_quantity_table, plans.BEST_PRODUCT_BY_QUANTITY_SQL),
    (plans.customer_revenue_change, plans.CUSTOMER_REVENUE_CHANGE_SQL),
    (plans.product_cancellation_share, plans.PRODUCT_CANCELLATION_SHARE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


LINE_SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
    "price decimal(18,3), customer_id string, country string, period string"
)


def small_lines(spark):
    import datetime as dt

    d = dt.datetime(2010, 1, 1)
    rows = [
        ("1001", "P1", "FRAME", 10, d, Decimal("2.500"), "100", "UK", "y1"),
        ("1001", "P2", "LAMP", 1, d, Decimal("40.000"), "100", "UK", "y1"),
        ("C1002", "P1", "FRAME", -2, d, Decimal("2.500"), "100", "UK", "y1"),
        ("1003", "P3", "PIN", 100, d, Decimal("0.100"), None, "FR", "y1"),
        ("1003", "P3", "PIN", 100, d, Decimal("0.100"), "", "FR", "y1"),
        ("1004", "P2", "LAMP", 2, d, Decimal("30.000"), "200", "FR", "y1"),
        ("2001", "P1", "FRAME", 4, dt.datetime(2011, 1, 3), Decimal("2.500"), "200", "FR", "y2"),
        ("2002", "P2", "LAMP", 1, dt.datetime(2011, 1, 4), Decimal("40.000"), "300", "ES", "y2"),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_small_rankings(spark):
    lines = small_lines(spark)
    per_period = {(r.period, r.rank): (r.customer_id, r.revenue) for r in ops.top_customers_per_period(lines).collect()}
    # 100 and 200 tie at 60.0 in y1; the smaller id ranks first.
    assert per_period == {
        ("y1", 1): ("100", 60.0),
        ("y1", 2): ("200", 60.0),
        ("y2", 1): ("300", 40.0),
        ("y2", 2): ("200", 10.0),
    }
    best = {r.measure: (r.stock_code, r.value) for r in ops.best_products(lines).collect()}
    assert best == {"revenue": ("P2", 140.0), "quantity": ("P3", 200.0)}
    assert ops.best_product_by_revenue(lines).collect()[0].stock_code == "P2"
    assert ops.best_product_by_quantity(lines).collect()[0].stock_code == "P3"
    counts = {r.period: r.n_est for r in ops.approx_distinct_customers(lines).collect()}
    assert counts == {"y1": 2, "y2": 2, None: 3}


def test_revenue_is_exact(spark):
    lines = small_lines(spark)
    out = ops.with_line_revenue(lines).where(F.col("invoice") == "C1002").collect()[0]
    assert out.revenue == Decimal("-5.000")


def test_per_period_plan_limits_before_shuffle(spark, sf001):
    plan = plans.top_customers_per_period_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    lines = [line for line in plan.splitlines() if "WindowGroupLimit" in line or "Exchange" in line]
    # Final limit, exchange on the period, partial limit, exchange of the partial sums.
    assert "Final" in lines[0] and "hashpartitioning(period" in lines[1] and "Partial" in lines[2]


def test_approx_distinct_within_bound(spark, odd):
    from tests.compare import duck

    exact = dict(
        duck(odd)
        .execute(
            "SELECT period, count(DISTINCT customer_id) FROM retail_lines "
            "WHERE customer_id IS NOT NULL AND customer_id <> '' GROUP BY ROLLUP (period)"
        )
        .fetchall()
    )
    got = {r.period: r.n_est for r in plans.approx_distinct_customers(spark, odd).collect()}
    assert got.keys() == exact.keys()
    for period, n in exact.items():
        assert abs(got[period] - n) <= 0.05 * n


def _write_export(folder, name, rows):
    header = '"Invoice","StockCode","Description","Quantity","InvoiceDate","Price","Customer ID","Country"'
    lines = [header] + [
        f'"{inv}","S1","item",{qty},"2010-01-04 10:00:00",{price},"{cust}","UK"' for inv, qty, price, cust in rows
    ]
    path = f"{folder}/{name}.csv"
    with open(path, "w") as out:
        out.write("\n".join(lines) + "\n")
    return path


def test_merge_period_revenue_replaces_whole_periods(spark, scratch, tmp_path):
    from loomwork.plans.retail import merge_period_revenue_job, read_period_revenue

    # Small made-up export lines: two periods, a rerun, and a late file that names no customer.
    first = _write_export(tmp_path, "2009-2010", [("1", 2, "1.50", "A"), ("2", 1, "2.25", "B"), ("3", 4, "1.00", "")])
    second = _write_export(tmp_path, "2010-2011", [("4", 3, "0.10", "A")])
    table = f"{scratch}/kept"
    for path in (first, second, first):
        merge_period_revenue_job(spark, path, table)
    got = sorted(tuple(r) for r in read_period_revenue(spark, table).collect())
    assert got == [("2009-2010", "A", 3.0), ("2009-2010", "B", 2.25), ("2010-2011", "A", 0.3)]

    late_dir = tmp_path / "late"
    late_dir.mkdir()
    anonymous = _write_export(late_dir, "2009-2010", [("9", 1, "5.00", "")])
    merge_period_revenue_job(spark, anonymous, table)
    got = sorted(tuple(r) for r in read_period_revenue(spark, table).collect())
    assert got == [("2010-2011", "A", 0.3)]
