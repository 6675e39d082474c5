import hashlib
import os
from collections import Counter

import pytest

from loomwork.llm import bpe, queries

TEXTS = ["a b", "A b", None, "", "a b", "tail!", "a b", "été", "tail!", " "]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, TEXTS[i % 10], ["en", None][i % 2], ["x", "y", None][i % 3], "other") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def test_texts_of_earlier_batches_are_held(spark, tables):
    folder, rows = tables
    last = {text or "": i for i, text, *_ in rows}
    sizes = Counter(text or "" for _, text, *_ in rows)
    got = sorted(tuple(r) for r in queries.exact_duplicates(spark, folder).collect())
    expected = []
    for i, text, *_ in rows:
        text = text or ""
        expected.append((i, last[text], sizes[text], i == last[text], hashlib.sha256(text.encode()).hexdigest()))
    assert got == expected


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_totals_survive_repeats_and_revisions(spark, tables):
    from tokenizers import Tokenizer

    folder, rows = tables
    library = Tokenizer.from_str(bpe.read_definition())
    library.no_truncation()
    library.no_padding()
    documents, tokens = Counter(), Counter()
    for _, text, lang, source, _ in rows:
        documents[source, lang] += 1
        tokens[source, lang] += len(library.encode(text or "", add_special_tokens=False).ids)
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in queries.token_totals(spark, folder).collect()}
    assert got == {key: (documents[key], tokens[key]) for key in documents}
