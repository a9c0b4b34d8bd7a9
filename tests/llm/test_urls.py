"""URL verdicts against a plain search of the rules."""

from gridstar.llm.urls import judge_urls

RULES = (
    ("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"),
    ("block", "a.b.c.example.org", "/x/y/"),
)


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_verdicts_equal_brute_force(spark):
    urls = [
        f"{scheme}{host}{path}"
        for scheme in ("http://", "HTTPS://", "")
        for host in ("net", "x.NET", "example.net", "m.Example.net", "notexample.com", "example.com", "É.example.org", "z.a.b.c.example.org", "", ".net")
        for path in ("", "/", "/en/1", "/en", "/de/?q=/fr/", "?/en/", "#/", "/fr/x/../y", "//en/", "/x/y/z", "/x://y/", "/fr/\n/x")
    ] + [None, "", "http://" + "a." * 5000 + "net/" + "en/" * 5000]
    rows = [(i, u, "x") for i, u in enumerate(urls)] + [(None, "http://a.net/", "x"), (3, urls[3], "x"), (3, urls[3], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = sorted((tuple(r) for r in judge_urls(pages, RULES).collect()), key=str)
    assert got == sorted(((i, *expected(u)) for i, u, _ in rows), key=str)


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
