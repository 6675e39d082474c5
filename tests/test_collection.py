import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from loomwork.operators import similarity as ops
from loomwork.operators.coauthors import coauthor_ranking
from loomwork.operators.components import connected_groups
from loomwork.operators.topics import paper_topics
from loomwork.plans import similarity as plans
from loomwork.worktables import WorkTables
from tests.compare import duck


def groups_of(ids, links):
    """Smallest member of each id's group, by merging sets."""
    group = {i: {i} for i in ids}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for member in group[b]:
                group[member] = group[a]
    return {i: min(members) for i, members in group.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_copies_follow_pairs_and_equal_texts(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    links = con.execute(f"SELECT id_a, id_b FROM ({plans.SIMILAR_PAPER_PAIRS_SQL})").fetchall()
    texts = defaultdict(list)
    for paper, text in con.execute("SELECT id, replace(summary, chr(10), ' ') FROM papers").fetchall():
        texts[text].append(paper)
    links += [(ids[0], other) for ids in texts.values() for other in ids[1:]]
    expected = groups_of([i for ids in texts.values() for i in ids], links)
    sizes = Counter(expected.values())
    got = sorted(tuple(r) for r in plans.deduplicate_papers(spark, folder).collect())
    assert got == sorted((i, g, sizes[g], i == g) for i, g in expected.items())


def test_components_of_random_links(spark):
    dice = random.Random(1)
    ids = [str(i) for i in range(300)]
    links = [(dice.choice(ids), dice.choice(ids)) for _ in range(170)] + list(zip(ids[:60], ids[1:61]))
    table = spark.createDataFrame(links, "a string, b string")
    got = {r.id: r.root for r in connected_groups(table, WorkTables(spark)).collect()}
    expected = groups_of(ids, links)
    assert {i: got.get(i, i) for i in ids} == expected


def dense_scores(papers):
    names = sorted({name for paper in papers for name in paper})
    place = {name: i for i, name in enumerate(names)}
    joint = np.zeros((len(names), len(names)))
    for paper in papers:
        for a in set(paper):
            for b in set(paper) - {a}:
                joint[place[a], place[b]] += 1
    whole = joint.sum(0)
    passed = np.where(whole > 0, joint / np.where(whole > 0, whole, 1), 1 / len(names))
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    return {name: (sum(name in p for p in papers), int((joint[i] > 0).sum()), scores[i]) for name, i in place.items()}


def author_table(spark, papers):
    return spark.createDataFrame([(repr([{"name": n} for n in p]),) for p in papers] + [(None,)], "author string")


def test_author_scores_solve_the_system(spark):
    dice = random.Random(2)
    people = ["Ana O'Neil", 'Bo "B" Li', "Ünal", "ana o'neil", "Q\\n"] + [f"A{i}" for i in range(40)]
    papers = [dice.choices(people[:-6], k=dice.randint(1, 5)) for _ in range(60)] + [[p] for p in people[-6:]]
    papers += [people[:12], people[:12]]
    got = {r.author: (r.n_papers, r.n_coauthors, r.score) for r in coauthor_ranking(author_table(spark, papers)).collect()}
    expected = dense_scores(papers)
    assert got.keys() == expected.keys() and sum(x[2] for x in got.values()) == pytest.approx(1, abs=1e-9)
    for name, (n_papers, n_coauthors, score) in expected.items():
        assert got[name] == (n_papers, n_coauthors, pytest.approx(score, rel=1e-8))


def test_authors_without_coauthors_share_alike(spark):
    got = coauthor_ranking(author_table(spark, [["A"], ["B"], ["B"]])).collect()
    assert sorted((r.author, r.n_papers, r.score) for r in got) == [("A", 1, pytest.approx(0.5)), ("B", 2, pytest.approx(0.5))]
    assert coauthor_ranking(author_table(spark, [])).collect() == []


def test_author_literals_are_not_executed(spark):
    papers = spark.createDataFrame([("[{'name': str(1)}]",)], "author string")
    with pytest.raises(Exception, match="malformed node"):
        coauthor_ranking(papers)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_papers_are_in_their_nearest_topic(spark, request, which):
    papers = spark.read.parquet(f"{request.getfixturevalue(which)}/papers.parquet")
    topics, described = paper_topics(papers)
    topic = {r.id: r.topic for r in topics.collect()}
    vectors = defaultdict(dict)
    for r in ops.paper_vectors(ops.documents(papers)).collect():
        vectors[r.id][r.term] = r.weight
    assert topic.keys() == vectors.keys() and set(topic.values()) == set(range(10))
    terms = {t: i for i, t in enumerate(sorted({t for v in vectors.values() for t in v}))}
    dense = np.zeros((len(vectors), len(terms)))
    for row, vector in zip(dense, vectors.values()):
        row[[terms[t] for t in vector]] = list(vector.values())
    dense /= np.linalg.norm(dense, axis=1)[:, None]
    own = np.array([topic[i] for i in vectors])
    centres = np.array([dense[own == i].sum(0) for i in range(10)])
    cosines = dense @ (centres / np.linalg.norm(centres, axis=1)[:, None]).T
    assert (cosines.max(1) <= cosines[np.arange(len(own)), own] + 1e-6).mean() >= 0.99
    texts = defaultdict(set)
    for r in papers.select("id", "summary").collect():
        texts[r.summary].add(topic.get(r.id))
    assert all(len(found) == 1 for found in texts.values())
    assert {r.topic: r.n_papers for r in described.collect()} == Counter(topic.values())


def test_fewer_vectors_than_topics(spark):
    rows = [(str(i), "t", text) for i, text in enumerate(["Cats purr. Dogs bark.", "Stars shine. Suns burn."] * 3 + ["One."])]
    papers = spark.createDataFrame(rows, "id string, title string, summary string")
    topics, described = paper_topics(papers, k=4, terms=2)
    found = {r.id: r.topic for r in topics.collect()}
    assert len(found) == 6 and found["0"] == found["2"] != found["1"] == found["5"]
    assert sorted((r.n_papers, len(r.terms)) for r in described.collect()) == [(3, 2), (3, 2)]
    assert [t.collect() for t in paper_topics(papers.limit(0))] == [[], []]
