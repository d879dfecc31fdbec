import random

import pytest
from amity.llm.url_rules import judge_urls

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("a.b.example.net", "/", "block"), ("b.example.net", "/en/x", "block"), ("Example.com", None, "allow"), (None, "/", "block"),
]


def split_url(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:]
    for c in "?#":
        path = path.split(c, 1)[0]
    return host, path


def brute(url, rules):
    host, path = split_url(url)
    fits = []
    for h, p, verdict in rules:
        h, p = (h or "").lower(), p or ""
        if h and (host == h or host.endswith("." + h)) and path.startswith(p):
            fits.append((len(h + p), verdict, p, h + p))
    best = max(fits, default=None)
    return host, path, best and best[3], best[1] if best else "allow"


@pytest.mark.parametrize("rules", [RULES, RULES[:4], []])
def test_matches_brute_force(spark, rules):
    rng = random.Random(3)
    hosts = ["net", "example.net", "a.b.example.net", "x.a.b.example.net", "badexample.net", "net-a.com", "EXAMPLE.com",
             "www.example.com", "fr.org", "org", "", "é.org", "example.net:80", "..net"]
    paths = ["", "/", "/en/", "/en/x?y=/de/", "/de/#a", "/fr/é", "?q=://a.net/", "/EN/", "#/en/"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(600)]
    urls += [None, "", "no scheme/en/", "a\nb://example.net/en/", "http://example.net/en/" + "x" * 100_000]
    urls += ["http://www.example.net/en/1"] * 300
    pages = spark.createDataFrame([(i, u, "k", "r") for i, u in enumerate(urls)], "page_id bigint, url string, key string, rules string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, table).collect()}
    assert got == {i: brute(u, rules) for i, u in enumerate(urls)}


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rules = spark.createDataFrame(RULES[:4], "host string, path string, verdict string")
    rows = [(None, "http://a.net/"), (1, "http://a.net/"), (1, "http://a.net/")]
    schema = "page_id bigint, url string"
    assert [r.verdict for r in judge_urls(spark.createDataFrame(rows, schema), rules).collect()] == ["block"] * 3
    assert judge_urls(spark.createDataFrame([], schema), rules).collect() == []
