"""Ranking results rendered as result lines, one text folder per job.

Each line is the measure as JSON, a tab, and the ranked item as JSON, the
line format in which the ranking jobs publish their results. The rows ``(job, rank, line)`` are
kept as Parquet next to the text folders and returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.plans import keywords, retail, similarity
from loomwork.plans.common import materialize
from loomwork.session import new_work_folder
from loomwork.sources.keyed_text import keyed_line, write_keyed_lines


def _rows(job: str, result: DataFrame, measure, item, rank=None) -> DataFrame:
    rank = F.col("rank") if rank is None else rank
    return result.select(F.lit(job).alias("job"), rank.cast("int").alias("rank"), keyed_line(measure, item).alias("line"))


def ranking_lines(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Result lines of each ranking job, keyed by job name."""
    return {
        "top_title_keywords": _rows(
            "top_title_keywords", keywords.top_title_keywords_table(spark, folder), F.col("n"), F.col("keyword")
        ),
        "top_genre_keywords": _rows(
            "top_genre_keywords",
            keywords.top_genre_keywords_table(spark, folder),
            F.col("n"),
            F.array("genre", "keyword"),
        ),
        "top_customers_per_period": _rows(
            "top_customers_per_period",
            retail.top_customers_per_period_table(spark, folder),
            F.col("revenue"),
            F.array("period", "customer_id"),
        ),
        "best_products": _rows(
            "best_products", retail.best_products(spark, folder), F.col("value"), F.col("stock_code"), F.lit(1)
        ),
        "most_similar_paper": _rows(
            "most_similar_paper",
            similarity.most_similar_paper_table(spark, folder),
            F.col("similarity"),
            F.array("id", "summary"),
            F.lit(1),
        ),
    }


def ranking_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write every ranking job's lines to its own folder and return all ``(job, rank, line)`` rows."""
    out = new_work_folder(spark, "ranking_result_lines")
    written = []
    for job, rows in ranking_lines(spark, folder).items():
        kept = materialize(rows, f"{out}/rows/{job}")
        write_keyed_lines(kept, "line", f"{out}/lines/{job}")
        written.append(kept)
    result = written[0]
    for rows in written[1:]:
        result = result.unionByName(rows)
    return result
