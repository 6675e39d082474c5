import datetime as dt
import math
from decimal import Decimal

import pytest

from loomwork.operators.sales import forecast_product_demand, monthly_sales_report
from loomwork.plans import retail as plans
from tests.compare import assert_same, duck
from tests.test_retail import LINE_SCHEMA


def lines_of(spark, rows):
    """Retail lines from (invoice, code, quantity, time, customer, country), each unit at 1.5."""
    full = [(i, c, None, q, t, Decimal("1.500"), who, where, "y1") for i, c, q, t, who, where in rows]
    return spark.createDataFrame(full, LINE_SCHEMA)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(plans.monthly_sales_report(spark, folder), folder, plans.MONTHLY_SALES_REPORT_SQL)


def test_report_of_few_lines(spark):
    rows = [
        ("1", "b", 2, dt.datetime(2010, 3, 31, 23, 59), "7", "France"),
        ("1", "a", 2, dt.datetime(2010, 3, 1), "7", "France"),
        ("2", "c", 9, dt.datetime(2011, 3, 5), None, "France"),
        ("C3", "c", -9, dt.datetime(2011, 3, 6), "", "Spain"),
    ]
    got = {(r.month, r.country): tuple(r)[2:] for r in monthly_sales_report(lines_of(spark, rows)).collect()}
    before, after = dt.date(2010, 3, 1), dt.date(2011, 3, 1)
    assert got == {
        (before, "France"): (6.0, 1, 1, "a", None),
        (before, None): (6.0, 1, 1, "a", None),
        (after, "France"): (13.5, 1, 0, "c", 6.0),
        (after, "Spain"): (-13.5, 1, 0, "c", None),
        (after, None): (0.0, 2, 0, "c", 6.0),
        (None, "France"): (19.5, 2, 1, "c", None),
        (None, "Spain"): (-13.5, 1, 0, "c", None),
        (None, None): (6.0, 3, 1, "a", None),
    }
    assert monthly_sales_report(lines_of(spark, [])).count() == 0


@pytest.mark.parametrize("start", [None, dt.date(2011, 6, 15), dt.date(2010, 12, 1)])
def test_forecast_beats_the_last_four_weeks(spark, sf001, start):
    con = duck(sf001)
    got = {r.stock_code: r.units for r in plans.forecast_product_demand(spark, sf001, start).collect()}
    start = start or con.execute("SELECT max(invoice_date)::DATE - 27 FROM retail_lines").fetchone()[0]

    def units(since, days):
        sql = f"""SELECT stock_code, sum(quantity) FROM retail_lines WHERE quantity > 0
                  AND invoice_date >= DATE '{since}' AND invoice_date < DATE '{since}' + {days} GROUP BY ALL"""
        return {code: int(n) for code, n in con.execute(sql).fetchall()}

    actual, last = units(start, 28), units(start - dt.timedelta(28), 28)
    known = units(dt.date(2000, 1, 1), (start - dt.date(2000, 1, 1)).days)
    assert got.keys() == known.keys()
    assert min(got.values()) >= 0

    def error(forecast):
        return sum(abs(math.log1p(forecast.get(c, 0)) - math.log1p(actual.get(c, 0))) for c in known)

    assert error(got) <= 0.9 * error(last)


def test_forecast_of_few_lines(spark):
    day = dt.datetime(2011, 7, 1)
    # "steady" sells once in every calendar month, and so in fewer than half of the periods at one end.
    months = [dt.datetime(2011, m, d) for m, d in ((1, 31), (2, 1), (3, 31), (4, 1), (5, 31), (6, 1))]
    rows = [("1", "steady", 5, when, None, "UK") for when in months]
    rows += [("2", "once", 5, months[0], None, "UK"), ("3", "returned", -5, months[0], None, "UK")]
    rows += [("4", "later", 5, day, None, "UK")]
    got = {r.stock_code: r.units for r in forecast_product_demand(lines_of(spark, rows), day.date()).collect()}
    assert got.keys() == {"steady", "once"}
    assert got["steady"] > 0 and got["once"] == 0
    assert forecast_product_demand(lines_of(spark, [])).count() == 0
