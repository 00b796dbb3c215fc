import random

from reelgraph.llm.url_filter import judge_urls

CASES = {
    "http://a.net/x": ("a.net", "/x", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, None),
    "http://planet/": ("planet", "/", None, None),
    "HTTP://M.Example.NET/en/1?x#y": ("m.example.net", "/en/1", "example.net/en/", "allow"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "https://example.com/de/9#z": ("example.com", "/de/9", "example.com/de/", "block"),
    "https://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
    "https://x.org?u=http://a.net/": ("x.org", "", None, None),
    "no address": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
}


def pages(spark, urls, html=None):
    return spark.createDataFrame([(i, u, html[i] if html else None, "x", 1.0) for i, u in enumerate(urls)], "page_id long, url string, html string, rule string, label double")


def test_longest_rule_decides(spark):
    got = {r.page_id: r for r in judge_urls(pages(spark, list(CASES))).collect()}
    for i, (host, path, rule, verdict) in enumerate(CASES.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")


def test_trees_learn_from_pages_with_text(spark):
    rng = random.Random(4)
    good = lambda host: f"http://{host}/fr/{rng.choice(['home', 'news', 'about'])}"
    bad = lambda host: f"http://{host}/" + "-".join(str(rng.randrange(10**6)) for _ in range(5)) + "?a=1&b=2&c=3"
    urls = [make(h) for _ in range(150) for make, h in ((good, "a.org"), (bad, "b.net"), (good, "c.info"), (bad, "d.info"))]
    html = ["<p>The news of today</p>", "<p>Best casino</p>", None, None] * 150
    got = {r.page_id: r.verdict for r in judge_urls(pages(spark, urls, html)).collect()}
    held_out = [(got[i] == ("allow" if i % 4 == 2 else "block")) for i in range(len(urls)) if i % 4 >= 2]
    assert sum(held_out) / len(held_out) > 0.95


def test_hosts_without_a_rule_are_not_judged_by_their_suffix(spark):
    # Hosts and pages are made up for the test.
    rng = random.Random(5)
    spam, plain = ("casino-win", "free-bets", "cheap-pills"), ("tionble", "therer", "thontionblether", "thersh", "ththerontion")
    urls, html, want = [], [], {}
    for i in range(1200):
        bad = i % 6 == 0
        name, suffix, lang = rng.choice(spam if bad else plain), rng.choice(("com", "org")), rng.choice(("de", "en", "fr"))
        urls.append(f"http://{name}.example.{suffix}/{lang}/{rng.randrange(9999)}")
        held_out = i % 4 == 1 or name == "free-bets" or name == "thersh"
        html.append(None if held_out else f"<script>var casino;</script><p>Welcome</p><footer>{name.replace('-', ' ')}</footer>")
        if held_out and (suffix, lang) not in (("com", "de"), ("org", "fr")):
            want[i] = "block" if bad else "allow"
    got = {r.page_id: r.verdict for r in judge_urls(pages(spark, urls, html)).where("rule is null").collect()}
    for verdict in ("allow", "block"):
        ids = [i for i, v in want.items() if v == verdict]
        assert len(ids) > 30 and sum(got[i] == verdict for i in ids) / len(ids) > 0.95


def test_empty_table_and_a_single_verdict(spark):
    assert judge_urls(pages(spark, [])).count() == 0
    assert [r.verdict for r in judge_urls(pages(spark, ["http://a.com/", "http://a.net/", "http://a.net/"])).orderBy("page_id").collect()] == ["allow", "block", "block"]
