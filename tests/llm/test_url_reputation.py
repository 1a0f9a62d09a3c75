from footfall.llm.url_reputation import host_reputation, judge_urls

CASES = {
    "http://A.Example.ORG/fr/2?x#y": ("a.example.org", "/fr/2", "org/", "allow"),
    "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "https://x.example.org/es/": ("x.example.org", "/es/", "example.org/es/", "block"),
    "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
    "http://shop.com/de/1": ("shop.com", "/de/1", "com/de/", "block"),
    "http://new.net?u=http://b.org/": ("new.net", "", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules_and_parts(spark):
    rows = [(i, u, "x") for i, u in enumerate(CASES)] * 2
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    assert len(got) == len(rows)
    urls = list(CASES)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == CASES[urls[r.page_id]], urls[r.page_id]


def test_bad_host_blocks_its_other_pages(spark):
    bad = [(f"http://spam.com/de/{i}",) for i in range(60)] + [("http://spam.com/en/1",)]
    good = [(f"http://fine.com/fr/{i}",) for i in range(60)] + [("http://fine.com/en/1",)]
    pages = spark.createDataFrame([(i, u) for i, (u,) in enumerate(bad + good)], "page_id long, url string")
    verdicts = {r.host: r.verdict for r in judge_urls(pages).filter("rule is null").collect()}
    assert verdicts == {"spam.com": "block", "fine.com": "allow"}


def test_few_outcomes_are_shrunk_to_the_domain(spark):
    rows = [(f"h{i}.bad.com", 0) for i in range(20) for _ in range(20)]
    rows += [(f"h{i}.good.com", 1) for i in range(20) for _ in range(20)]
    rows += [("new.bad.com", 1), ("new.good.com", 1), ("new.bad.com", None), (None, 1), ("", 0)]
    rated = {r["host"]: r for r in host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert rated["new.bad.com"]["n"] == 1 and None not in rated and "" not in rated
    assert rated["new.bad.com"]["mean"] < 0.6 < rated["new.good.com"]["mean"]
    assert host_reputation(spark.createDataFrame([], "host string, good int")).count() == 0
