import pytest


def test_retail_csv_rejects_bad_numbers(spark, tmp_path_factory):
    from loomwork.sources.retail import scan_retail_csv

    folder = tmp_path_factory.mktemp("csv")
    path = folder / "2010-2011.csv"
    # Made-up export with a quantity that is not a number.
    path.write_text(
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
        '1,P1,"A ""B"", C",ten,2010-01-01 10:00:00,1.50,7,UK\n'
    )
    with pytest.raises(Exception):
        scan_retail_csv(spark, str(path)).collect()


def test_retail_csv_reads_quotes_and_repeated_headers(spark, tmp_path_factory):
    from loomwork.sources.retail import scan_retail_csv

    folder = tmp_path_factory.mktemp("csv2")
    path = folder / "2009-2010.csv"
    # Made-up export: doubled quotes, an anonymous line and a repeated header line.
    path.write_text(
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
        '1001,P1,"FRAME 7"", RED",10,2009-12-01 07:45:00,2.50,100,United Kingdom\n'
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
        "1003,P3,PIN,100,2010-01-05 10:00:00,0.10,,France\n"
    )
    rows = scan_retail_csv(spark, str(path)).orderBy("invoice").collect()
    assert [(r.invoice, r.description, r.customer_id, r.period) for r in rows] == [
        ("1001", 'FRAME 7", RED', "100", "2009-2010"),
        ("1003", "PIN", None, "2009-2010"),
    ]


def test_titles_keep_unbalanced_quotes(spark, tmp_path_factory):
    from loomwork.sources.titles import scan_titles_tsv

    folder = tmp_path_factory.mktemp("tsv")
    path = folder / "titles.tsv"
    # Made-up catalog dump with an unbalanced quote and trailing spaces.
    header = "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\n"
    path.write_text(header + 'tt1\tmovie\t"The Sea  \t"The Sea  \t0\t1999\t\\N\t90\tDrama\n')
    row = scan_titles_tsv(spark, str(path)).collect()
    assert [tuple(r) for r in row] == [("tt1", "movie", '"The Sea  ', '"The Sea  ', "0", "1999", "\\N", "90", "Drama")]


def test_result_line_keeps_unusual_line_breaks(spark):
    import json

    from loomwork.sources.keyed_text import keyed_line

    text = "a\u2028b\u0085c]"
    df = spark.createDataFrame([(1, text)], "n int, item string")
    line = df.select(keyed_line(df.n, df.item).alias("line")).first().line
    assert [json.loads(part) for part in line.split("\t")] == [1, text]


def test_period_name_with_a_space_and_a_file_without_lines(spark, scratch):
    from loomwork.plans import retail
    from loomwork.sources.retail import CSV_HEADER

    # Made-up export files: one line of a customer, then the same period with a header only.
    header = ",".join(CSV_HEADER)
    line = "1,A,thing,2,2010-01-01 00:00:00,1.5,7,France"
    for folder, lines in (("first", [header, line]), ("second", [header])):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/{folder}/Year 2009+10.csv")
    table = f"{scratch}/kept"
    retail.merge_period_revenue_job(spark, f"{scratch}/first/Year 2009+10.csv", table)
    assert [tuple(r) for r in retail.read_period_revenue(spark, table).collect()] == [("Year 2009+10", "7", 3.0)]
    retail.merge_period_revenue_job(spark, f"{scratch}/second/Year 2009+10.csv", table)
    assert retail.read_period_revenue(spark, table).count() == 0


def test_periods_are_named_without_opening_files(spark, tmp_path):
    from loomwork.sources.retail import scan_periods

    (tmp_path / "a.csv").mkdir()
    for name, text in (("a.csv/part-0", "x"), ("b c.csv", "x"), ("empty.csv", "")):
        (tmp_path / name).write_text(text)
    periods = scan_periods(spark, [str(tmp_path / name) for name in ("a.csv", "b c.csv", "empty.csv")])
    assert {r.period for r in periods.collect()} == {"a", "b c"}
    plan = periods._jdf.queryExecution().executedPlan().toString()
    assert "binaryFile" in plan and "content" not in plan
