"""Tests for URL filter verdicts against brute-force matching of every rule to every URL."""

from itertools import product

import pytest

from sparkspread.llm import queries
from sparkspread.llm.sql import URL_VERDICTS
from sparkspread.llm.url_filter import apply_url_rules
from sparkspread.operators.joins import BROADCAST_LIMIT_CONF_KEY
from sparkspread.runtime import create_small_dataframe
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import with_conflicting_columns, write_corpus

RULE_COLUMNS = "host string, path string, verdict string"


def test_parses_urls_and_applies_longest_matching_rule(spark, tmp_path):
    expected = {
        "https://WWW.Example.com/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "a://É.NET/es/\nb://c": ("É.net", "/es/\nb://c", "net/es/", "block"),
        "http://x.net:80/es/": ("x.net:80", "/es/", None, "allow"),
        "://"
        + "a." * 5_000
        + "net"
        + "/fr" * 5_000: ("a." * 5_000 + "net", "/fr" * 5_000, "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    data_dir = write_corpus(tmp_path, pages=list(enumerate(expected)) * 2)
    result_df = queries.url_verdicts(spark, data_dir)
    assert_rows_equal(
        result_df,
        [(page_id, *row) for page_id, row in enumerate(expected.values())] * 2,
    )
    assert_matches_sql(result_df, URL_VERDICTS, data_dir)


def test_sample_page_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), URL_VERDICTS, sample_dir
    )


@pytest.mark.parametrize("broadcast_limit", ["0", "10000000"])
def test_hash_prefix_collisions_do_not_affect_verdicts(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_CONF_KEY, broadcast_limit)
    hosts = [
        f"{subdomain}h{i}.org" for i in range(40) for subdomain in ("", "a.", "b.a.")
    ]
    host_paths = list(product(hosts, ["", "/", "/a", "/ab", "/a/", "/a/b/c"]))
    rules = [(*host_path, "block") for host_path in host_paths[::5]] + [
        (*host_path, "allow") for host_path in host_paths[::7]
    ]
    expected = []
    for host, path in host_paths:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        candidates = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for rule_host, path_prefix, verdict in matching_rules
        ]
        expected.append((host, path, *max(candidates, default=(None, "unknown"))[-2:]))
    pages_df = create_small_dataframe(
        spark, [(f"http://{host}{path}",) for host, path in host_paths], "url string"
    )
    invalid_rules = [(None, "/", "block"), ("org", "/", None), ("h0.or", "g/", "block")]
    rules_df = create_small_dataframe(spark, rules + invalid_rules, RULE_COLUMNS)
    result_df = apply_url_rules(
        with_conflicting_columns(pages_df, "host", "rule", "verdict", "digest"),
        rules_df,
        default="unknown",
        prefix_bytes=1,
    )
    assert_rows_equal(result_df.select("host", "path", "rule", "verdict"), expected)


def test_uses_default_verdict_when_rules_are_empty(spark):
    result_df = apply_url_rules(
        create_small_dataframe(spark, [("http://a.b/",)], "url string"),
        create_small_dataframe(spark, [], RULE_COLUMNS),
    )
    assert_rows_equal(result_df.select("rule", "verdict"), [(None, "allow")])
