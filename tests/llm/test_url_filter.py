import re

from feedmatch.llm.url_filter import BLOCKED_SITES, RULES, Cascade, judge_urls, page_verdicts


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
    path = found[2] if found else ""
    under = lambda domain: host == domain or host.endswith("." + domain)
    fits = [(len(h + p), h + p, a) for a, h, p in RULES if under(h) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    return host, path, None, "block" if set(host.split(".")) & set(BLOCKED_SITES) else "allow"


def test_stored_pages_match_a_plain_reading(spark, data_root):
    folder = f"{data_root}/sf0.01"
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    rows = page_verdicts(spark, folder).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == plain(urls[r.page_id])


def test_odd_urls(spark):
    urls = [None, "", "example.org/es/", "http://EXAMPLE.org/es/1", "http://example.org", "http://example.org/es",
            "x://notexample.org/es/", "http://a.b.example.org/en/17?x=/de/", "http://com/de/", "http://.com/fr/ü#a",
            "http://a/b://example.org/es/", "http://www.casino-win.example.com/x", "http://CASINO-win.io", "http://casino-win-not.io", "http://free-bets.example.net/q", "http://notfree-bets.example.net/q",
            "http://" + "a." * 5000 + "com/de/x", "http://exa\nmple.com/fr/\n/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    rows = judge_urls(pages).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == plain(urls[r.row.page_id]), urls[r.row.page_id]
    assert judge_urls(pages.limit(0)).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = [f"key{i}" for i in range(5000)]
    listed = keys[::50]
    universe = spark.createDataFrame([(k,) for k in keys], "key string")
    cascade = Cascade(spark.createDataFrame([(k,) for k in listed + ["not in the corpus"] * 2], "name string"), universe)
    assert len(cascade.levels) > 1
    assert sorted(r.key for r in universe.where(cascade.contains(universe["key"])).collect()) == sorted(listed)
