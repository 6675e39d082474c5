from loomwork.__main__ import QUERIES, main


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(QUERIES)


def test_run_writes_parquet(spark, sf001, scratch):
    assert main(["run", "best_products", "--tables", sf001, "--out", scratch]) == 0
    rows = {r.measure for r in spark.read.parquet(scratch).collect()}
    assert rows == {"revenue", "quantity"}


def test_rank_takes_files_and_parameters(spark, scratch, tmp_path, capsys):
    # Made-up invoice lines of one year, split over two files in a folder.
    header = '"Invoice","StockCode","Description","Quantity","InvoiceDate","Price","Customer ID","Country"'
    (tmp_path / "2009-2010.csv").mkdir()
    for name, rows in {"a": [("7", 2), ("8", 5)], "b": [("9", 1), ("7", 9)]}.items():
        lines = [header] + [f'"1","P{who}","x",{n},"2010-01-04 10:00:00",1.50,"{who}","UK"' for who, n in rows]
        (tmp_path / "2009-2010.csv" / f"{name}.csv").write_text("\n".join(lines) + "\n")
    assert main(["rank", "--out", scratch, "--retail", str(tmp_path / "2009-2010.csv"), "--customers", "2"]) == 0
    shown = [[cell.strip() for cell in line.split("|")[1:-1]] for line in capsys.readouterr().out.splitlines() if "|" in line]
    assert ["top_customers", "2009-2010", "1", "7", "16.5"] in shown and ["top_customers", "2009-2010", "2", "8", "7.5"] in shown
    assert len(shown) == 1 + 2 + 2
    assert spark.read.text(f"{scratch}/top_customers/lines").count() == 2
