"""Sentence-scoped TF-IDF vectors and cosine search over paper abstracts.

A paper's vector is built from its own sentences only. With N sentences,
``sf(t)`` of which contain term t, and ``tf(s, t)`` occurrences of t in
sentence s::

    w(s, t) = tf(s, t) * log2(N / sf(t))        zero weights dropped
    u(s, t) = w(s, t) / sqrt(sum_t w(s, t)^2)   unit length per sentence
    v(t)    = sum_s u(s, t)                     not normalized again

Similarity is ``dot(v, q) / (|v| |q|)`` rounded half away from zero to three
decimals, 0.0 when either norm is 0. Two vectors are equal when they have the
same terms and every weight differs by at most ``EQUAL_TOLERANCE``.

Partitioning: the papers are hash-partitioned by id once, moving only the
text. Every later grouping and join is keyed by id (plus sentence or term),
so Spark plans no further exchange for the whole vectorization; one long
abstract stays one task's work. The sums inside a vector are window sums,
added in sort order, so a paper's vector does not depend on partitioning or
task order, and exact copies get bit-identical vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.functions import text
from loomwork.operators.ranking import top_k
from loomwork.operators.sizing import dealt

EQUAL_TOLERANCE = 1e-12

# The query vector is joined by broadcast up to this many terms, by shuffle beyond.
QUERY_BROADCAST_LIMIT = 1_000_000

# Papers that one task turns into terms, about. Their terms take some hundred times the room of the text.
PAPERS_PER_TASK = 5_000


def paper_text(papers: DataFrame) -> DataFrame:
    """Id and summary with every line feed replaced by one space."""
    return papers.select("id", text.newlines_to_spaces(F.col("summary")).alias("summary"))


def sample_query_paper(papers: DataFrame, seed: int = 42, n: int = 1) -> DataFrame:
    """The ``n`` papers with the smallest ``md5('<seed>:<id>')``, a reproducible pick."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id")))
    keyed = papers.select("id", "title", "summary", digest.alias("_digest"))
    picked = top_k(keyed, [F.col("_digest"), F.col("id")], n)
    return picked.select("rank", "id", "title", "summary")


def documents(papers: DataFrame, partitioned: bool = True) -> DataFrame:
    """``(id, sentences, n_sentences)`` per paper, hash-partitioned by id."""
    docs = paper_text(papers).select("id", text.sentences(F.col("summary")).alias("sentences"))
    if partitioned:
        docs = dealt(docs, papers.count(), PAPERS_PER_TASK, "id")
    return docs.withColumn("n_sentences", F.size("sentences"))


def sentence_tokens(docs: DataFrame) -> DataFrame:
    """One row per term occurrence: ``(id, sentence_no, pos, term)``."""
    sentences = docs.select("id", F.posexplode("sentences").alias("sentence_no", "sentence"))
    return sentences.select(
        "id", "sentence_no", F.posexplode(text.sentence_terms(F.col("sentence"))).alias("pos", "term")
    )


def sentence_term_counts(tokens: DataFrame) -> DataFrame:
    """``tf``: occurrences of each term in each sentence."""
    return tokens.groupBy("id", "sentence_no", "term").agg(F.count("*").cast("int").alias("tf"))


def paper_vocabulary(tokens: DataFrame) -> DataFrame:
    """Per paper: each term's first sentence, sentence frequency and term id."""
    vocab = tokens.groupBy("id", "term").agg(
        F.min("sentence_no").alias("first_sentence"), F.count_distinct("sentence_no").cast("int").alias("sentence_freq")
    )
    order = Window.partitionBy("id").orderBy("first_sentence", "term")
    return vocab.select(
        "id", "term", (F.row_number().over(order) - 1).alias("term_id"), "first_sentence", "sentence_freq"
    )


def _whole(window):
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sentence_tfidf(docs: DataFrame) -> DataFrame:
    """Unit-length TF-IDF weights per sentence, the corpus being the paper's sentences.

    Sentence frequencies and sentence norms are window aggregates whose
    partitions all start with id, so the id partitioning of ``docs`` serves
    them without another exchange. A window adds its rows in sort order,
    here by term, so each norm is the same whatever order the rows came in.
    """
    tokens = docs.select("id", "n_sentences", F.posexplode("sentences").alias("sentence_no", "sentence")).select(
        "id", "n_sentences", "sentence_no", F.explode(text.sentence_terms(F.col("sentence"))).alias("term")
    )
    bow = tokens.groupBy("id", "n_sentences", "sentence_no", "term").agg(F.count("*").alias("tf"))
    per_term = Window.partitionBy("id", "term")
    weights = bow.select(
        "id",
        "sentence_no",
        "term",
        (F.col("tf") * F.log2(F.col("n_sentences") / F.count("*").over(per_term))).alias("w"),
    ).where(F.col("w") != 0)
    per_sentence = _whole(Window.partitionBy("id", "sentence_no").orderBy("term"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(per_sentence))
    return weights.select("id", "sentence_no", "term", (F.col("w") / norm).alias("weight"))


def paper_vectors(docs: DataFrame) -> DataFrame:
    """``(id, term, weight)``: sentence weights summed per term, in sentence order."""
    by_sentence = Window.partitionBy("id", "term").orderBy("sentence_no")
    summed = sentence_tfidf(docs).select(
        "id",
        "term",
        F.sum("weight").over(_whole(by_sentence)).alias("weight"),
        F.row_number().over(by_sentence).alias("_n"),
    )
    return summed.where(F.col("_n") == 1).drop("_n")


def vector_stats(vectors: DataFrame) -> DataFrame:
    """``(id, n_terms, norm)`` of every non-empty vector."""
    return vectors.groupBy("id").agg(
        F.count("*").cast("int").alias("n_terms"), F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm")
    )


def vector_norms(docs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(id, n_terms, norm)`` for every paper, 0 terms and norm 0.0 for empty vectors."""
    return (
        docs.select("id")
        .join(vector_stats(vectors), "id", "left")
        .select("id", F.coalesce("n_terms", F.lit(0)).alias("n_terms"), F.coalesce("norm", F.lit(0.0)).alias("norm"))
    )


def rounded_cosine(dot: Column, norm_a: Column, norm_b: Column) -> Column:
    """``round(dot / (norm_a * norm_b), 3)``, 0.0 when either norm is 0."""
    denominator = norm_a * norm_b
    return F.when(denominator > 0, F.round(dot / denominator, 3)).otherwise(F.lit(0.0))


class Query:
    """A query vector, its stats, and the scores of every paper against it."""

    def __init__(self, vector: DataFrame):
        self.vector = vector.select("term", F.col("weight").alias("q_weight"))
        stats = vector.agg(
            F.count("*").alias("n_terms"), F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm")
        ).first()
        self.n_terms = int(stats["n_terms"])
        self.norm = float(stats["norm"] or 0.0)

    def scores(self, docs: DataFrame, vectors: DataFrame) -> DataFrame:
        """``(id, similarity, same_vector)`` for every paper of ``docs``."""
        query = F.broadcast(self.vector) if self.n_terms <= QUERY_BROADCAST_LIMIT else self.vector
        # One pass over the vectors: the left join keeps every term for the norm.
        stats = vectors.join(query, "term", "left").groupBy("id").agg(
            F.count("*").cast("int").alias("n_terms"),
            F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
            F.sum(F.col("weight") * F.col("q_weight")).alias("dot"),
            F.count_if(F.abs(F.col("weight") - F.col("q_weight")) <= EQUAL_TOLERANCE).alias("n_equal"),
        )
        joined = docs.select("id").join(stats, "id", "left")
        n_terms = F.coalesce(F.col("n_terms"), F.lit(0))
        n_equal = F.coalesce(F.col("n_equal"), F.lit(0))
        same = (n_terms == F.lit(self.n_terms)) & (n_equal == F.lit(self.n_terms))
        norm = F.coalesce(F.col("norm"), F.lit(0.0))
        similarity = rounded_cosine(F.coalesce(F.col("dot"), F.lit(0.0)), norm, F.lit(self.norm))
        return joined.select("id", similarity.alias("similarity"), same.alias("same_vector"))


def query_of_paper(papers: DataFrame, query_id: str) -> Query:
    """The vector of the paper ``query_id``, built by the same rules as the corpus."""
    one = papers.where(F.col("id") == F.lit(query_id))
    return Query(paper_vectors(documents(one)))


def query_of_text(spark: SparkSession, query_text: str) -> Query:
    """The vector of a free text, built by the same rules as the corpus."""
    one = spark.createDataFrame([("query", query_text)], "id string, summary string")
    return Query(paper_vectors(documents(one)))


def smallest_id(papers: DataFrame) -> str | None:
    row = papers.agg(F.min("id").alias("id")).first()
    return row["id"]


def top_matches(papers: DataFrame, scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of ``scores`` with their single-line summary."""
    candidates = scores.where(~F.col("same_vector")).select("id", "similarity")
    best = top_k(candidates, [F.col("similarity").desc(), F.col("id")], k)
    return best.join(paper_text(papers), "id").select("rank", "id", "similarity", "summary")
