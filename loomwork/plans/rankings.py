"""All rankings in one run, straight from export files that the caller names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators.keywords import MOVIES_AND_SHORTS, SHORTS
from loomwork.plans import keywords, retail, similarity


def rankings_from_files(
    spark: SparkSession,
    out: str,
    title_files: Sequence[str] = (),
    word_lists: DataFrame | None = None,
    retail_files: Sequence[str] = (),
    paper_files: Sequence[str] = (),
    title_types: Sequence[str] = MOVIES_AND_SHORTS,
    genre_types: Sequence[str] = SHORTS,
    n_keywords: int = 50,
    n_genre_keywords: int = 15,
    n_customers: int = 10,
    query_id: str | None = None,
) -> DataFrame:
    """Keyword, customer, product and paper rankings as rows ``task``, ``grp``, ``rank``, ``item``, ``value``.

    A task runs when its files are named: titles as tab-separated dumps (with
    ``word_lists``), invoice lines as one CSV file or folder per year, papers as
    JSON Lines. ``grp`` is the genre, or the yearly file of a customer. The
    similarity search starts from ``query_id``, by default the smallest id. Every
    task also writes its rows as ``measure<TAB>item`` lines to ``<out>/<task>/lines``.
    How the files are split and in which order they are named changes nothing.
    """
    if title_files and word_lists is None:
        raise ValueError("keyword rankings need word lists")
    found = []

    def add(task: str, rows: DataFrame, item: str, value: str, grp: str | None = None) -> None:
        rank = F.col("rank") if "rank" in rows.columns else F.lit(1)
        group = F.col(grp) if grp else F.lit(None)
        found.append(
            rows.select(
                F.lit(task).alias("task"),
                group.cast("string").alias("grp"),
                rank.cast("int").alias("rank"),
                F.col(item).alias("item"),
                F.col(value).cast("double").alias("value"),
            )
        )

    if title_files:
        top = keywords.top_title_keywords_job(
            spark, title_files, word_lists, f"{out}/top_title_keywords", n_keywords, title_types
        )
        add("top_title_keywords", top, "keyword", "n")
        top = keywords.top_genre_keywords_job(
            spark, title_files, word_lists, f"{out}/top_genre_keywords", n_genre_keywords, genre_types
        )
        add("top_genre_keywords", top, "keyword", "n", "genre")
    if retail_files:
        top = retail.top_customers_per_period_job(spark, retail_files, f"{out}/top_customers", n_customers)
        add("top_customers", top, "customer_id", "revenue", "period")
        best = retail.best_product_by_revenue_job(spark, retail_files, f"{out}/best_product_by_revenue")
        add("best_product_by_revenue", best, "stock_code", "revenue")
        best = retail.best_product_by_quantity_job(spark, retail_files, f"{out}/best_product_by_quantity")
        add("best_product_by_quantity", best, "stock_code", "quantity")
    if paper_files:
        best = similarity.most_similar_paper_job(spark, paper_files, f"{out}/most_similar_paper", query_id)
        add("most_similar_paper", best, "id", "similarity")
    if not found:
        raise ValueError("name the files of at least one task")
    return reduce(DataFrame.unionByName, found)
