"""The operators applied to whole tables in one folder, with their production settings."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm import (
    bpe,
    collocations,
    exact_dedup,
    imatch,
    mixing,
    near_dedup,
    quality,
    simhash,
    token_rollup,
    toxicity,
    url_rules,
)
from loomwork.llm.storage import saved
from loomwork.session import new_work_folder
from loomwork.tables import read_table


URL_POLICY = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _share_of_ids(parts: int) -> Column:
    """A document's part of ``parts``, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a similarity of 0.85 or more."""
    return near_dedup.near_duplicate_groups(read_table(spark, sf_dir, "documents"), words=3, threshold=0.85)


def fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return imatch.fingerprint_documents(read_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by the URL policy and what follows from it."""
    return url_rules.judge_urls(read_table(spark, sf_dir, "pages"), URL_POLICY)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken of each document when sources share 150 % of all words by weights 5, 2 and 1."""
    mixed = mixing.mix_sources(read_table(spark, sf_dir, "documents"), weights=(5, 2, 1), share=1.5, ceiling=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    tagger = toxicity.train_tagger(docs, labels.where(_share_of_ids(5) != 0))
    held_out = F.coalesce(_share_of_ids(5) == 0, F.lit(False))
    return toxicity.score_toxicity(docs, tagger).select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, by a digest index that the documents enter in batches."""
    return exact_dedup.deduplicate_in_batches(read_table(spark, sf_dir, "documents"), f"digests_{uuid.uuid4().hex}")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by weakly supervised labellers."""
    return quality.score_quality(read_table(spark, sf_dir, "documents"))


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version.

    Two thirds of the documents are counted when they arrive. The others arrive
    with an estimate, four characters a token, that a later batch revises. One
    batch is committed again, as after a failure, which changes nothing.
    """
    docs = read_table(spark, sf_dir, "documents")
    docs = docs.select("text", "source", "lang", _share_of_ids(3).alias("part"), F.length("text").alias("n_chars"))
    counts = bpe.count_tokens(docs, bpe.read_definition()).withColumn("tokenizer", F.lit("word_bpe_49k"))
    counts = saved(counts, "token_counts")
    folder = new_work_folder(spark, "token_totals")
    late = F.coalesce(F.col("part") == 2, F.lit(False))
    estimated = counts.where(late).withColumn("n_tokens", F.ceil(F.col("n_chars") / 4))
    for batch, changes in (
        ("counted", token_rollup.inserts(counts.where(~late))),
        ("estimated", token_rollup.inserts(estimated)),
        ("counted", token_rollup.inserts(counts.where(~late))),
        ("revised", token_rollup.revisions(estimated, counts.where(late))),
    ):
        token_rollup.commit(changes, folder, batch)
    return token_rollup.totals(spark, folder)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document encoded and decoded again."""
    return bpe.encode_documents(read_table(spark, sf_dir, "documents"), bpe.read_definition())


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in two bits at most."""
    return simhash.simhash_groups(read_table(spark, sf_dir, "documents"), words=3)


def word_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return collocations.collocations(read_table(spark, sf_dir, "documents"))
