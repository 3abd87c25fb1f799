"""Tests for URL filtering rules and the template tree. All URLs are synthetic."""

from pyspark.sql import functions as F

from tests.llm.support import random_words
from tillstream.llm.queries import URL_RULES, url_verdicts
from tillstream.llm.url_filter import TreeSettings, classify_urls


def collect_url_verdicts(spark, rows, rules=(), **settings):
    pages_df = spark.createDataFrame(rows, "url string, bad boolean")
    return {
        row.url: row
        for row in classify_urls(
            pages_df, F.col("bad"), rules, TreeSettings(**settings)
        ).collect()
    }


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.NET/en/x?u=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/1#/x": (
            "example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://intranet/x": ("intranet", "/x", None, "allow"),
        "x://É.org/fr/a://b\nc": ("É.org", "/fr/a://b\nc", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://h.test" + "/a1" * 30_000: ("h.test", "/a1" * 30_000, None, "allow"),
    }
    rows_by_url = collect_url_verdicts(
        spark, [(url, None) for url in cases], URL_RULES, max_depth=2
    )
    assert {
        url: (row.host, row.path, row.rule, row.verdict)
        for url, row in rows_by_url.items()
    } == cases


def test_templates_generalize_merge_and_classify_unlabeled_pages(spark):
    names = sorted(set(random_words(80)))
    rows = [
        (f"http://site.test/user/{name}/{leaf}", leaf == "ads")
        for name in names
        for leaf in ("ads", "posts")
    ]
    rows += [
        (f"http://site.test/{section}/{n}.html", False)
        for section in ("news", "blog")
        for n in range(60)
    ]
    rows += [
        (f"http://even.test/{section}/{n}", n == 0)
        for section in ("a", "b", "c")
        for n in range(20)
    ]
    rows += [(f"http://spam.test/p/{n:x}abcdef0123456789", True) for n in range(20)]
    rows += [("http://once.test/page", True)]
    unlabeled_urls = [
        "site.test/user/NEW/ads",
        "site.test/user/NEW/posts",
        "site.test/news/99.html",
        "even.test/b/77",
        "spam.test/z",
    ]
    rows_by_url = collect_url_verdicts(
        spark, rows + [(f"http://{url}", None) for url in unlabeled_urls]
    )
    assert [
        (rows_by_url[f"http://{url}"].template, rows_by_url[f"http://{url}"].verdict)
        for url in unlabeled_urls
    ] == [
        ("/user/*/ads", "block"),
        ("/user/*/posts", "allow"),
        ("/news/{n}.html", "allow"),
        ("/*/{n}", "allow"),
        ("/*", "block"),
    ]
    assert rows_by_url["http://spam.test/p/1abcdef0123456789"].template == "/*/{id}"
    assert rows_by_url["http://once.test/page"].verdict == "allow"


def test_blocks_exactly_the_spam_hosts_in_sample_corpus(spark, sample_data):
    rows = (
        url_verdicts(spark, str(sample_data / "sf0.1")).filter("rule IS NULL").collect()
    )
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert all(
        (row.verdict == "block")
        == any(word in row.host for word in ("casino", "bets", "pills"))
        for row in rows
    )
