import random
import re
from collections import Counter

import pytest

from loomwork.llm import collocations as module
from loomwork.llm.collocations import collocations


def plain_collocations(rows, least, top):
    """The same report by counting every phrase in dictionaries."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found = counts.setdefault(lang, Counter())
            for length in range(1, 5):
                found.update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    report = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        held = Counter()
        for phrase, a in candidates.items():
            for length in range(2, len(phrase)):
                for i in range(len(phrase) - length + 1):
                    held[phrase[i : i + length]] = max(held[phrase[i : i + length]], a)
        ranked = []
        for phrase, a in candidates.items():
            if 100 * held[phrase] >= 80 * a:
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, (l, r) = min((2_000_000 * a // sum(c), k, c) for k, c in enumerate(cuts))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            report.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(report)


def made_up_rows():
    dice = random.Random(5)
    vocabulary = ["The", "the", "of", "É", "é", "a\x00b", "\U0001f600", " ", "x", "y", "z", "New", "York", "city"]
    ends = [" ", "  ", "\t", ". ", ", ", "!", "\n", "\x0b", "\r\n", ": "]
    rows = [(None, "x x x x x x"), ("en", None), ("en", ""), ("fr", ".,;"), ("en", "new york city " * 40)]
    for _ in range(300):
        words = dice.choices(vocabulary, k=dice.randint(0, 40))
        text = "".join(w + dice.choices(ends, [30, 2, 2, 1, 1, 1, 1, 1, 1, 1])[0] for w in words)
        rows.append((dice.choice(["en", "en", "de", None]), text))
    return rows


@pytest.mark.parametrize("top", [5, 2000])
def test_report_equals_counting_every_phrase(spark, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "lang string, text string, a long, phrase string")
    got = sorted(tuple(r) for r in collocations(docs, least=12, top=top).collect())
    expected = plain_collocations(rows, 12, top)
    assert expected and got == expected


def test_small_blocks_and_a_full_filter_change_nothing(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string")
    expected = [tuple(r) for r in collocations(docs, least=12).orderBy("lang", "rank").collect()]
    monkeypatch.setattr(module, "_frequent_pairs", lambda pairs: module.np.full(module.FILTER_BITS // 8, 255, "uint8"))
    monkeypatch.setattr(module, "BLOCK_WORDS", 50)
    assert [tuple(r) for r in collocations(docs, least=12).orderBy("lang", "rank").collect()] == expected


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
