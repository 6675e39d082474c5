"""Topics of papers by spherical k-means over their sparse term vectors.

Centres are a table with one row per term, so neither the vocabulary nor the
papers have to fit one machine. A paper joins its terms with that table, and one
sum per topic gives its cosine with every centre. Papers with equal summaries are
one paper that weighs as much as all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.operators import similarity
from loomwork.operators.pairs import unit_vectors
from loomwork.operators.ranking import top_k_per_group
from loomwork.worktables import WorkTables

# Topics are settled when at most this share of the papers would still change theirs.
MOVING = 0.005
# A paper this close to its topic's centre is the topic's only vector.
ALONE = 1 - 1e-9


def _centres(vectors: DataFrame, topics: DataFrame, k: int) -> DataFrame:
    """``term`` and its weight in each topic's centre, the sum of the topic's unit vectors."""
    weight = F.col("unit") * F.col("copies")
    sums = [F.sum(F.when(F.col("topic") == i, weight).otherwise(0.0)).alias(f"c{i}") for i in range(k)]
    return vectors.join(topics.select("id", "topic"), "id").groupBy("term").agg(*sums)


def _nearest(vectors: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """Each paper's ``nearest`` topic, the first of equally near ones, and its ``cosine`` with that centre."""
    lengths = centres.agg(*(F.sqrt(F.sum(F.col(f"c{i}") ** 2)) for i in range(k))).first()
    cosines = [F.sum(F.col("unit") * F.col(f"c{i}")) / x if x else F.lit(-1.0) for i, x in enumerate(lengths)]
    scored = vectors.join(centres, "term").groupBy("id", "copies").agg(F.array(*cosines).alias("cosines"))
    best = F.array_max("cosines")
    nearest = (F.array_position("cosines", best) - 1).cast("int")
    return scored.select("id", "copies", nearest.alias("nearest"), best.alias("cosine"))


def _fill_empty(assigned: DataFrame, k: int, work: WorkTables) -> tuple[DataFrame, bool]:
    """Give every empty topic one of the papers farthest from their centre; true if that was needed."""
    used = {row.nearest for row in assigned.select("nearest").distinct().collect()}
    empty = [i for i in range(k) if i not in used]
    far = assigned.where(F.col("cosine") < ALONE).orderBy("cosine", "id").limit(len(empty)).collect() if empty else []
    if not far:
        return assigned, False
    moves = F.create_map(*(F.lit(x) for row, topic in zip(far, empty) for x in (row.id, topic)))
    return work.save(assigned.withColumn("nearest", F.coalesce(moves[F.col("id")], "nearest")), "topics"), True


def paper_topics(papers: DataFrame, k: int = 10, terms: int = 10) -> tuple[DataFrame, DataFrame]:
    """Divide papers into ``k`` topics by the cosine of their vectors.

    Returns two tables: ``id`` and ``topic`` of every paper whose vector isn't
    empty, and ``topic``, ``n_papers`` and ``terms``, the heaviest terms of each
    topic's centre. No topic is empty; there are fewer only if there are fewer
    different vectors. Topics change until nearly every paper is in the topic
    whose centre is nearest.
    """
    work = WorkTables(papers.sparkSession)
    keyed = similarity.paper_text(papers).select("id", F.sha2("summary", 256).alias("text"))
    first = keyed.groupBy("text").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    first = work.save(first, "texts")
    distinct = papers.join(first.select(F.col("first").alias("id")), "id", "left_semi")
    vectors = unit_vectors(similarity.paper_vectors(similarity.documents(distinct)))
    vectors = vectors.join(first.select(F.col("first").alias("id"), "copies"), "id")
    vectors = work.save(vectors.select("id", "term", "unit", "copies"), "vectors")

    seeds = vectors.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(k).collect()
    schema = "id string, topic int"
    topics = papers.sparkSession.createDataFrame([(row.id, i) for i, row in enumerate(seeds)], schema)
    complete = settled = False
    while not settled:
        centres = work.save(_centres(vectors, topics, k), "centres")
        assigned = work.save(_nearest(vectors, centres, k), "topics")
        assigned, filled = _fill_empty(assigned, k, work)
        stays = assigned.join(topics.select("id", "topic"), "id", "left").agg(
            F.sum("copies"), F.sum(F.when(F.col("nearest") == F.col("topic"), F.col("copies")))
        )
        everything, still = stays.first()
        settled = complete and not filled and (everything or 0) - (still or 0) <= MOVING * (everything or 0)
        if not settled:
            work.keep_only(first, vectors, assigned)
            topics, complete = assigned.withColumnRenamed("nearest", "topic"), True

    placed = keyed.join(first, "text").join(topics.select(F.col("id").alias("first"), "topic"), "first")
    placed = work.save(placed.select("id", "topic"), "paper_topics")
    weights = F.explode(F.array(*(F.struct(F.lit(i).alias("topic"), F.col(f"c{i}").alias("weight")) for i in range(k))))
    heavy = centres.select("term", weights.alias("of")).select("term", "of.*").where("weight > 0")
    heavy = top_k_per_group(heavy, ["topic"], [F.col("weight").desc(), F.col("term")], terms)
    heavy = heavy.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("terms"))
    sizes = placed.groupBy("topic").agg(F.count("*").alias("n_papers"))
    described = work.save(sizes.join(heavy, "topic").select("topic", "n_papers", F.col("terms.term").alias("terms")), "topic_terms")
    work.keep_only(placed, described)
    return placed, described
