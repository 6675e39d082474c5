"""Standing of authors in the network of joint papers.

An author passes 85 % of their score on to their coauthors, in proportion to
the papers they share; the rest is spread over everybody. The scores solve a
linear system whose matrix has only real eigenvalues between -0.85 and 0.85.
Chebyshev steps use that: each is a join and a sum like a plain step, but the
error falls by 0.56 instead of 0.85.
"""

from __future__ import annotations

import ast
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from loomwork.worktables import WorkTables

PASSED_ON = 0.85
# Scores are settled when no step changes one by more than this share of the mean score.
SETTLED = 1e-10
STEPS_PER_CHECK = 4


@F.pandas_udf(ArrayType(StringType()))
def names_in(authors: pd.Series) -> pd.Series:
    """The distinct names in each Python literal, a list of dicts; null has none. Literals are never executed."""
    return authors.map(lambda text: sorted({a["name"] for a in ast.literal_eval(text)}) if text else [])


def _settled_scores(shares: DataFrame, people: DataFrame, base: float, mean: float, work: WorkTables) -> DataFrame:
    """Scores that solve ``score(a) = base + 0.85 * sum of score(b) * share(a, b)``."""
    scores = work.save(people.select("author", F.lit(mean).alias("score"), F.lit(mean).alias("last")), "scores")
    weight = 1.0
    for step in count(1):
        given = shares.join(scores.select(F.col("author").alias("coauthor"), "score"), "coauthor")
        given = given.groupBy("author").agg(F.sum(F.col("score") * F.col("share")).alias("given"))
        change = base + PASSED_ON * F.col("given") - F.col("last")
        after = scores.join(given, "author").select(
            "author", (weight * change + F.col("last")).alias("score"), F.col("score").alias("last")
        )
        after = work.save(after, "scores")
        work.drop(scores)
        scores = after
        weight = 1 / (1 - PASSED_ON**2 * weight / (2 if step == 1 else 4))
        if step % STEPS_PER_CHECK == 0:
            if scores.agg(F.max(F.abs(F.col("score") - F.col("last")))).first()[0] <= SETTLED * mean:
                return scores


def coauthor_ranking(papers: DataFrame) -> DataFrame:
    """``author``, ``n_papers``, ``n_coauthors`` and ``score`` of everybody named in ``author``.

    Equal names are one author, and a name counts once per paper. The scores add
    up to 1. Authors without coauthors spread their whole score over everybody;
    they all have the same score, which follows from their number alone.
    """
    work = WorkTables(papers.sparkSession)
    # Papers by the same people are counted together before people are paired.
    teams = work.save(papers.groupBy(names_in("author").alias("names")).agg(F.count("*").alias("n")), "teams")
    people = teams.select(F.explode("names").alias("author"), "n").groupBy("author").agg(F.sum("n").alias("n_papers"))
    joint = teams.select("names", F.explode("names").alias("author"), "n")
    joint = joint.select("author", F.explode("names").alias("coauthor"), "n").where("author <> coauthor")
    joint = work.save(joint.groupBy("author", "coauthor").agg(F.sum("n").alias("n")), "joint")
    partners = joint.groupBy("author").agg(F.count("*").alias("n_coauthors"), F.sum("n").alias("whole"))
    people = people.join(partners, "author", "left").fillna(0, ["n_coauthors"])
    people = work.save(people, "people")

    total, alone = people.agg(F.count("*"), F.count_if(F.col("n_coauthors") == 0)).first()
    if not total:
        return people.selectExpr("author", "n_papers", "n_coauthors", "double(n_papers) AS score")
    held_alone = alone * (1 - PASSED_ON) / total / (1 - PASSED_ON * alone / total)
    base = (1 - PASSED_ON + PASSED_ON * held_alone) / total
    ranked = people.withColumn("score", F.lit(base))
    if alone < total:
        whole = people.select(F.col("author").alias("coauthor"), "whole")
        shares = joint.join(whole, "coauthor").select("author", "coauthor", (F.col("n") / F.col("whole")).alias("share"))
        linked = people.where("n_coauthors > 0")
        scores = _settled_scores(work.save(shares, "shares"), linked, base, 1 / total, work)
        ranked = people.join(scores.select("author", "score"), "author", "left").fillna(base, ["score"])
    ranked = work.save(ranked.select("author", "n_papers", "n_coauthors", "score"), "ranking")
    work.keep_only(ranked)
    return ranked
