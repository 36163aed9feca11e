"""Verdicts equal a plain loop over all rules; the token index only saves work."""

import re

from pyspark.sql import functions as F

from docframe.llm.url_rules import HOST_WORDS, SITE_RULES, host_word_rule, judge_urls, page_url_verdicts, site_rule

RULE = "rule string, verdict string, pattern string, tokens array<string>, weight int"
SITES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def judged(url, sites):
    host, path = parts(url)
    fits = []
    for site, verdict in sites.items():
        name, _, rest = site.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + rest):
            fits.append((len(site), site, verdict))
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    words = {w for w in HOST_WORDS if re.search(f"(?<![a-z0-9]){w}(?![a-z0-9])", host)}
    return host, path, None, "block" if words else "allow"


def test_verdicts_of_pages(spark, sf001, data_dir):
    for folder in (sf001, f"{data_dir}/odd"):
        pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
        found = [(r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in page_url_verdicts(spark, folder).collect()]
        key = lambda row: tuple(map(str, row))
        assert sorted(found, key=key) == sorted(((p["page_id"], *judged(p["url"], SITES)) for p in pages), key=key)


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "a://", "http://NET/", "http://net", "http://x.net?/", "http://a.b.example.net/en/x#/de/", "http://xnet/",
            "http://example.net/en", "x://y://example.com/de/", "http://q.org/fr/\nz", "http://q.org:80/fr/", "http://É.org/fr/", "http://my-casino.org/",
            "http://casinos.org/", "http://example.com/de/" + "a/" * 50_000, "http://net/", "http://net/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, token string")
    rules = spark.createDataFrame([*SITE_RULES, *map(host_word_rule, HOST_WORDS)], RULE)
    found = {r["page_id"]: (r["host"], r["path"], r["rule"] if "/" in (r["rule"] or "") else None, r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert found == {i: judged(u, SITES) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_rules_whose_last_token_goes_on_or_that_have_none(spark):
    sites = {"a.org/blog": "block", "example.com/x.y/": "block"}
    rules = spark.createDataFrame([*(site_rule(*s) for s in sites.items()), ("digits", "block", "[0-9]{5}", [], 0)], RULE)
    pages = spark.createDataFrame([(1, "http://a.org/blogs/1"), (2, "http://a.org/blo"), (3, "http://b.org/12345"), (4, "http://example.com/x.y/"),
                                   (5, "http://example.com/xay/")], "page_id int, url string")
    assert {r["page_id"] for r in judge_urls(pages, rules).where("verdict = 'block'").collect()} == {1, 3, 4}


def test_categories_of_hosts_and_paths(spark, tmp_path):
    blocked = ["http://my-pharmacy.org/", "https://m.cheap-pills.example.com/en/1", "http://ads.example.com/x", "http://tracking.example.com/", "http://roulette.example.com/",
               "http://hentai.example.com/", "http://torrents.example.com/", "http://payday-loans.example.com/", "http://a.org/blog/Buy_Viagra.html", "http://a.org/x/online-casino"]
    allowed = ["http://loads.example.com/", "http://a.org/history-of-the-casino", "http://specialist.org/online-casinova", "http://online-shop.org/casino"]
    spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id int, url string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = {r["page_id"]: r for r in page_url_verdicts(spark, str(tmp_path)).collect()}
    assert [rows[i]["verdict"] for i in range(len(rows))] == ["block"] * len(blocked) + ["allow"] * len(allowed)
    assert rows[8]["path_word"] == "buy-viagra" and rows[8]["host_word"] is None


def test_pages_of_a_frequent_url_are_spread(spark, small_splits):
    url = F.when(F.col("id") % 20 < 9, "http://hot.net/search").when(F.col("id") % 20 < 11, F.concat(F.lit("http://a.org/"), "id"))
    pages = spark.range(0, 100_000, 1, 8).select(F.col("id").alias("page_id"), url.alias("url"))
    found = judge_urls(pages, spark.createDataFrame(SITE_RULES, RULE))
    tasks = found.groupBy("host", F.spark_partition_id().alias("task")).count().groupBy("host").agg(F.sum("count"), F.max("count"))
    assert {r[0]: r[1] for r in tasks.collect()} == {"hot.net": 45_000, "a.org": 10_000, "": 45_000}
    assert max(r[2] for r in tasks.collect()) < 30_000
