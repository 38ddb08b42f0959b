"""Tests for URL rules and path templates. All URLs are fictitious."""

import pytest
from pyspark.sql import functions as F

from hearthledger.llm.queries import URL_RULES
from hearthledger.llm.url_filter import ALLOW, UrlRule, filter_urls
from tests.llm.support import make_noisy_df, collect_by_id


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://A.Example.COM/en/1?x=/": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "https://example.com#/en/": ("example.com", "", None, "allow"),
        "https://net/es/a://b\nc": ("net", "/es/a://b\nc", "net/es/", "block"),
        "https://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "://" + "/a" * 2000: ("", "/a" * 2000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = make_noisy_df(spark, "pages", enumerate(cases))
    actual = collect_by_id(filter_urls(pages, URL_RULES), "page_id")
    assert [actual[page_id][1:5] for page_id in sorted(actual)] == list(cases.values())


def test_handles_large_rule_table_with_skewed_host(spark):
    rules_df = spark.sql("""
        SELECT 'block' AS verdict, 'Site' || id || '.test' AS host, NULL AS path FROM range(100000)
        UNION ALL SELECT 'block', 'hot.test', '/u/' || id || '/' FROM range(100000)
        UNION ALL VALUES ('allow', 'hot.test', '/u/'), ('allow', 'hot.test', '/u/7/'),
            ('allow', 'hot.test', '/u/7/cv'), ('block', NULL, '/')
        """)
    cases = {
        "https://www.site99999.test/a": ("site99999.test/", "block"),
        "https://site100000.test/a": (None, "allow"),
        "https://hot.test/u/100000/": ("hot.test/u/", "allow"),
        "https://hot.test/u/7/x": ("hot.test/u/7/", "block"),
        "https://" + "a." * 5000 + "hot.test/u/7/cv.pdf": ("hot.test/u/7/cv", "allow"),
        None: (None, "allow"),
    }
    pages = make_noisy_df(spark, "pages", enumerate(cases))
    actual = collect_by_id(filter_urls(pages, rules_df), "page_id")
    assert [actual[page_id][3:5] for page_id in sorted(actual)] == list(cases.values())
    with pytest.raises(ValueError, match="rule for a.test"):
        filter_urls(pages, [UrlRule("deny", "a.test")])


def test_allows_all_pages_when_no_rules_or_labels_are_given(spark):
    pages = make_noisy_df(spark, "pages", [(1, "https://a.test/b")])
    assert collect_by_id(filter_urls(pages), "page_id")[1][1:5] == (
        "a.test",
        "/b",
        None,
        "allow",
    )


def test_labels_propagate_to_unlabelled_pages_with_same_template(spark):
    bad_urls = [f"a.test/user/{name}/spam" for name in "abcdefyz"]
    bad_urls += [
        f"a.test/{game}/{n}" for game in ("poker", "slots", "bingo") for n in (1, 2)
    ]
    bad_urls += ["a.test/news/0", "b.test/once/1"]
    good_urls = [f"a.test/news/{n}" for n in range(1, 30)] + [
        f"a.test/user/{n}/home" for n in "ghijkl"
    ]
    unlabelled_cases = {
        "a.test/user/new/spam": ("block", "/user/*/spam"),
        "a.test/user/vip/spam": ("allow", "/user/*/spam"),
        "a.test/user/other/home": ("allow", "/user/*/home"),
        # Two bad pages per game are too few to block, but the merged three-game template has six.
        "a.test/poker/99": ("block", "/{bingo+2}/{n}"),
        "a.test/slots/99": ("block", "/{bingo+2}/{n}"),
        "a.test/bingo/99": ("block", "/{bingo+2}/{n}"),
        "a.test/news/99": ("allow", "/news/{n}"),
        "b.test/once/2": ("allow", "/once/{n}"),
        "b.test/once/3": ("allow", "/once/{n}"),
        "c.test/poker/1": ("allow", "/*/*"),
    }
    urls = [f"https://{url}" for url in (*bad_urls, *good_urls, *unlabelled_cases)]
    page_id_col = F.col("page_id")
    n_labelled = len(bad_urls) + len(good_urls)
    verdicts_df = filter_urls(
        make_noisy_df(spark, "pages", enumerate(urls)),
        [UrlRule(ALLOW, "a.test", "/user/vip/")],
        is_bad=F.when(page_id_col < n_labelled, page_id_col < len(bad_urls)),
    )
    actual = collect_by_id(verdicts_df, "page_id")
    assert [actual[page_id][4:6] for page_id in range(n_labelled, len(urls))] == list(
        unlabelled_cases.values()
    )
    assert actual[n_labelled].purity == 9 / 11
