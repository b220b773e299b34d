"""Rules against plain Python, and templates on invented hosts."""

from tablefuse.llm.url_templates import judged

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def slow_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark):
    urls = [None, "", "no host", "http://EXAMPLE.com/en/1", "https://www.example.com/en/", "https://a.www.example.com/en/x?y#z", "http://m.example.com/en",
            "http://example.com", "http://example.com?u=http://a.net/es/1", "x://badexample.com/en/1", "http://a.net/es/", "http://a.net/ES/", "://net/fr/1",
            "http://net/es/#a?b", "http://ÄB.Net/fr/ä\nb", "http:///es/", "http://com.org/en/", "http://a.net//es/", "http://a.net/es/"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, "http://a.org/", "x")], "page_id bigint, url string, host string")
    got = {r.page_id: r for r in judged(df, RULES).collect()}
    assert len(got) == len(urls) + 1
    for i, url in enumerate(urls):
        host, path, rule = slow_rule(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        if rule:
            assert got[i].verdict == RULES[rule]


def test_templates_spread_the_labels_of_their_host(spark):
    # invented hosts: one where all labelled pages are bad, one where two kinds of pages differ, one without labels
    urls = [f"http://spam.net/{x}/{i}" for x in ("es", "fr", "en") for i in range(40)]
    urls += [f"http://mixed.example.com/{x}" for i in range(60) for x in (f"en/{i}", f"shop/item/{i}/photo")]
    urls += [f"http://quiet.org/en/{i}" for i in range(40)]
    got = judged(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), RULES).collect()
    by = {(r.host, r.path.split("/")[1], r.verdict) for r in got}
    assert by == {("spam.net", "es", "block"), ("spam.net", "fr", "block"), ("spam.net", "en", "block"), ("mixed.example.com", "en", "block"),
                  ("mixed.example.com", "shop", "allow"), ("quiet.org", "en", "allow")}
    templates = {r.template for r in got}
    assert len(templates) < 8 and all("17" not in t for t in templates)
    assert not {r.template for r in got if "/en/" in r.path and "mixed" in r.host} & {r.template for r in got if "/shop/" in r.path}


def test_branches_far_down_a_path_are_told_apart(spark):
    # an invented host whose kinds of pages differ only in the fourth or the seventh segment
    for way in ("a/b", "a/b/c/d/e"):
        urls = [f"http://deep.net/{x}" for i in range(40) for x in (f"es/{way}/ads/{i}", f"en/{way}/ads/{i}", f"en/{way}/help/{'abcdefgh'[i % 8]}{'ijklm'[i // 8]}")]
        got = judged(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), RULES).collect()
        assert len(got) == 120 and {("help" in r.path, r.verdict) for r in got} == {(False, "block"), (True, "allow")}


def test_single_and_few_deep_paths(spark):
    # invented: a path of 300 segments seen often, and few pages of different depth
    urls = ["http://long.org/" + "x/" * 299 + "x"] * 9 + ["http://few.org/a/b//c/d", "http://few.org/a/b", "http://few.org/a/"]
    got = {r.path: r.template for r in judged(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), RULES).collect()}
    assert got == {"/" + "x/" * 299 + "x": "/~" * 300, "/a/b//c/d": "/~/~//~/~", "/a/b": "/~/~", "/a/": "/~/"}


def test_empty_table(spark):
    assert judged(spark.createDataFrame([], "page_id bigint, url string"), RULES).collect() == []


def test_shared_segments_take_one_step(spark):
    # an invented host whose kinds of pages part only below 300 segments that all of them share
    way = "/".join(f"x{i}" for i in range(150)) + "//" + "y/" * 149
    urls = [f"http://trap.net/{x}/{way}{kind}/{i}" for i in range(40) for x, kind in (("es", "ads"), ("en", "ads"), ("en", "help"))]
    urls = [u.replace("help/", "help/page") for u in urls]
    before = spark.sparkContext.statusTracker().getJobIdsForGroup(None)
    got = judged(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), RULES).collect()
    assert len(got) == 120 and all(r.template.count("/") == r.path.count("/") and r.template.count("//") == 1 for r in got)
    assert {("help" in r.path, r.verdict) for r in got} == {(False, "block"), (True, "allow")}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - len(before) < 300
