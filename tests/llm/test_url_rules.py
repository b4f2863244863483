import itertools

from orderlens.llm.url_rules import judge_urls

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "example.com", "/en/a"),
    ("block", "net", "/es/"),
]


def slow_rule(host, path):
    fits = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    return max(fits, key=lambda r: len(r[1] + r[2]), default=None)


def test_rules_equal_checking_each(spark):
    hosts = ["com", "example.com", "www.example.com", "a.www.example.com", "badexample.com", "x.net", "org", ""]
    paths = ["", "/", "/en", "/en/", "/en/a/b", "/en/b", "/es/1", "/x/en/"]
    pages = [(i, f"HTTP://{h.upper()}{p}?q=/en/#f", h, p) for i, (h, p) in enumerate(itertools.product(hosts, paths))]
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    table = spark.createDataFrame([p[:2] for p in pages], "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, rules).collect()}
    for i, _, host, path in pages:
        rule = slow_rule(host, path)
        assert found[i] == (host, path, rule and rule[1] + rule[2], rule[0] if rule else "allow")


def test_odd_rows(spark):
    rules = spark.createDataFrame([(None, None, "/"), *RULES], "verdict string, host string, path string")
    rows = [(1, None, "x"), (2, "", "x"), (3, "no scheme", None), (4, "http://a.com/", "x"), (4, "http://a.com/", "x"), (5, "http://" + "a." * 5000 + "net" + "/es" * 5000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    found = [(r.page_id, r.host is not None, r.rule) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [(1, True, None), (2, True, None), (3, True, None), (4, True, "com/"), (4, True, "com/"), (5, True, "net/es/")]
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
