import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from specimill.llm import queries
from specimill.llm.bloom import BloomKeySet
from specimill.llm.urls import SiteRule, canonicalize_url, filter_urls
from tests.llm.corpora import to_multiset


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://me:pw@WWW.Example.org.:80//a/./b/../%7Ec/index.html#top": "example.org/a/~c",
        "https://example.org/A/?z=1&utm_source=feed&&a=%2f": "example.org/A?a=%2F&z=1",
        "https://example.org:8080/../100%?#x?y": "example.org:8080/100%",
        "https://example.org/": "example.org",
        "https://example.org?next=http://other/": "example.org?next=http://other/",
        "example.org/a": None,
        None: None,
    }
    assert (
        dict(
            create_urls_df(spark, expected)
            .selectExpr("url", canonicalize_url("url"))
            .collect()
        )
        == expected
    )


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    rules = [
        SiteRule("allow", "com"),
        SiteRule("block", "shop.com", "/en/"),
        SiteRule("allow", "www.shop.com", "/en/"),
    ]
    long_path = "/" + "x" * 100_000
    blocklist = [
        "http://www.bad.org/a/",
        "http://bad.org/a",
        "http://a.com/",
        None,
        "no url",
    ]
    expected = [
        (
            "https://M.Shop.com/en/1?x#y",
            "m.shop.com",
            "/en/1",
            False,
            "shop.com/en/",
            "block",
        ),
        (
            "https://www.shop.com/en/",
            "www.shop.com",
            "/en/",
            False,
            "www.shop.com/en/",
            "allow",
        ),
        ("https://myshop.com/en/", "myshop.com", "/en/", False, "com/", "allow"),
        ("https://shop.com/EN/", "shop.com", "/EN/", False, "com/", "allow"),
        ("https://shop.com:81/en/", "shop.com:81", "/en/", False, None, "allow"),
        ("https://a.com/", "a.com", "/", True, "com/", "allow"),
        ("https://a.com", "a.com", "", True, None, "block"),
        *[("https://BAD.org/a?ref=x", "bad.org", "/a", True, None, "block")] * 2,
        (f"x://É.org{long_path}\n", "É.org", f"{long_path}\n", False, None, "allow"),
        ("no url", "", "", False, None, "allow"),
        ("", "", "", False, None, "allow"),
        (None, "", "", False, None, "allow"),
    ]
    pages = create_urls_df(spark, [row[0] for row in expected])
    pages = pages.selectExpr(
        "*", "1 AS rule", "2 AS _key", "3 AS _words", "NULL AS LISTED"
    )
    actual_df = filter_urls(pages, create_urls_df(spark, blocklist), rules)
    columns = ("url", "host", "path", "listed", "rule", "verdict", "_key", "_words")
    assert to_multiset(actual_df.select(*columns)) == to_multiset(
        (*row, 2, 3) for row in expected
    )


def test_handles_empty_blocklist_and_empty_input(spark):
    urls_df = create_urls_df(spark, ["http://a.org/"])
    empty_df = create_urls_df(spark, [])
    assert filter_urls(urls_df, empty_df).first().verdict == "allow"
    assert filter_urls(empty_df, urls_df).isEmpty()


@pytest.mark.parametrize(
    ("session", "least", "most"), [("spark", 0, 0.005), ("strained", 0.9, 1)]
)
def test_bloom_filter_prunes_non_members_and_join_removes_false_positives(
    request, session, least, most
):
    df = (
        request.getfixturevalue(session)
        .range(22_000)
        .selectExpr("id", "string(id) AS name")
    )
    key_set = BloomKeySet(df.filter("id < 2000").select("name"))
    candidate_count = key_set.probe(df, "name", "passes").filter("passes").count()
    assert least <= (candidate_count - 2000) / 20_000 <= most
    counts_df = (
        key_set.mark(df, "name", "listed").groupBy("listed", df.id < 2000).count()
    )
    assert to_multiset(counts_df) == to_multiset(
        [(True, True, 2000), (False, False, 20_000)]
    )


def test_query_matches_reference_implementation(spark, tmp_path):
    rng, pages = random.Random(1), []
    hosts = [
        "example.com",
        "M.Example.com",
        "myexample.com",
        "a.net",
        "net",
        "b.org",
        "ads.b.org",
    ]
    for page_id in range(1500):
        host, query = rng.choice(hosts), rng.choice(["", "?p=1", "?p=2"])
        path = rng.choice(["", "/en", "/en/a", "/es/b", "/fr", "/EN/a"])
        raw_host_path = (
            rng.choice(["", "www."]) + host + path + rng.choice(["", "/", "/index.php"])
        )
        url = (
            f"http{'s' * (page_id % 2)}://{raw_host_path}{query or '?utm_source=x'}#top"
        )
        # The password is fake test data.
        html = "password = notreal" if page_id % 50 == 0 else rng.choice(["<p>", None])
        canonical_key = (host.lower(), path, query)
        pages.append(
            {"page_id": page_id, "url": url, "html": html, "same": repr(canonical_key)}
        )
    pages += [
        {"page_id": -1, "url": u, "html": "token:", "same": None}
        for u in (None, "a.com/")
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    blocked_keys = {
        p["same"]
        for p in pages
        if "ads." in (p["url"] or "") or "=" in (p["html"] or "")
    }

    def build_expected_row(page: dict) -> tuple:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (page["url"] or "").partition("://")[2]
        ).groups()
        host, is_blocklisted = host.lower(), page["same"] in blocked_keys
        matching_rules = [
            (len(str(rule)), str(rule), rule.verdict)
            for rule in queries.SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        _, *decision = max(
            matching_rules, default=(0, None, "block" if is_blocklisted else "allow")
        )
        return page["page_id"], host, path, *decision, is_blocklisted

    expected = list(map(build_expected_row, pages))
    assert len({row[3:5] for row in expected}) == len(queries.SITE_RULES) + 2
    assert to_multiset(queries.url_verdicts(spark, str(tmp_path))) == to_multiset(
        expected
    )
