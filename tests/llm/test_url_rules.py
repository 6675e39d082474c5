import random

from loomwork.llm import url_rules


def judged(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in url_rules.judge_urls(pages, rules).collect()}


def test_host_starts_after_the_first_separator(spark):
    found = judged(spark, ["http://a.com/x\x00y", "x://B.com?u=http://c.com/", "://", "a\nb://D/\n#"], [])
    assert [(found[i].host, found[i].path) for i in range(4)] == [("a.com", "/x\x00y"), ("b.com", ""), ("", ""), ("d", "/\n")]


def test_the_order_and_number_of_keys_change_nothing(spark):
    dice = random.Random(1)
    rules = [("block", "bad.test", "/"), ("allow", "good.test", "/")]
    # Made-up URLs: blocked hosts always carry the key "trap", allowed ones never do.
    urls = [f"http://bad.test/{i}?trap=1" for i in range(40)] + [f"http://good.test/{i}?page=1" for i in range(40)]
    keys = [f"k{i}=1" for i in range(30)]
    for _ in range(6):
        dice.shuffle(keys)
        urls.append("http://new.test/?" + "&".join([*keys, "trap=2"]))
        urls.append("http://a.b.c.d.e.new.test/1/2/3/4?" + "&".join([*keys, "page=2"]))
    found = judged(spark, urls, rules)
    assert {found[i].verdict for i in range(80, 92, 2)} == {"block"}
    assert {found[i].verdict for i in range(81, 92, 2)} == {"allow"}


def test_rules_come_from_all_tokens_of_a_url(spark):
    common = [f"key:{i:02}" for i in range(20)]
    # Made-up token sets: only the rarest token tells blocked URLs, and only two tokens together tell the others.
    rows = [(common, "allow")] * 60 + [([*common, "key:trap"], "block")] * 5
    rows += [([*common, "key:x"], "allow")] * 9 + [([*common, "key:y"], "allow")] * 9 + [([*common, "key:x", "key:y"], "block")] * 4
    found = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string")).collect()
    blocked = {(tuple(r.tokens), r.confidence) for r in found if r.verdict == "block"}
    assert blocked == {(("key:trap",), 1.0), (("key:x", "key:y"), 1.0)}
