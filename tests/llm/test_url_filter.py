"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from notegauge.llm import digest_array
from notegauge.llm.queries import URL_RULES
from notegauge.llm.url_filter import UrlRules, apply_url_rules
from tests.comparing import assert_rows_equal, get_physical_plan

RULES_SCHEMA = "host string, path string, verdict string"


@pytest.fixture(scope="module")
def policy(spark):
    return UrlRules.build(spark.createDataFrame(URL_RULES, RULES_SCHEMA))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, policy):
    expected = [
        (
            "https://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?a=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            "://É.example.com/de/://b.org/fr/",
            "É.example.com",
            "/de/://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        ("x\n://.org/fr/\n", ".org", "/fr/\n", "org/fr/", "allow"),
        (f"a://{'x.' * 50_000}net/", f"{'x.' * 50_000}net", "/", "net/", "block"),
        ("file:///de/", "", "/de/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = spark.createDataFrame(
        [(row[0], "old") for row in expected], "url string, verdict string"
    )
    assert_rows_equal(apply_url_rules(pages_df, policy), expected)
    assert "Exchange" not in get_physical_plan(apply_url_rules(pages_df, policy))
    assert apply_url_rules(pages_df.limit(0), policy).count() == 0


def test_multi_segment_rule_index_matches_brute_force(spark):
    rng = random.Random(0)

    def make_host_and_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "ü"], k=rng.randint(2, max_parts))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/é"], k=rng.randint(0, max_parts))
        )

    rules = [
        (*make_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    url_parts = [make_host_and_path(4) for _ in range(2000)]

    def match_rule(host: str, path: str) -> tuple:
        matches = [
            (len(h + p), len(h), h + p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[2:] if matches else (None, "block")

    index = UrlRules.build(
        spark.createDataFrame(rules, RULES_SCHEMA), segment_bytes=3000
    )
    assert len(index.verdicts.files) > 2
    pages_df = spark.createDataFrame(
        [(f"http://{host}{path}",) for host, path in url_parts], "url string"
    )
    result_df = apply_url_rules(pages_df, index, default="block").drop("url")
    assert_rows_equal(result_df, [(*parts, *match_rule(*parts)) for parts in url_parts])


def test_digest_collisions_are_resolved_by_comparing_keys():
    segment = pa.record_batch({"digest": [-4, 7, 7, 7], "key": ["w", "x", "y", "z"]})
    keys = pa.array(["z", "x", "q", "w", "w", "w"])
    digests = np.array([7, 7, 7, -4, 0, 9])
    assert digest_array.search(segment, keys, digests).tolist() == [3, 1, -1, 0, -1, -1]


def test_ignores_incomplete_rules_and_rejects_unknown_verdicts(spark):
    pages_df = spark.createDataFrame([("http://a.org/",)], "url string")
    empty_rules = UrlRules.build(
        spark.createDataFrame([(None, "/", "block"), ("org", "/", None)], RULES_SCHEMA)
    )
    assert apply_url_rules(pages_df, empty_rules).first().verdict == "allow"
    with pytest.raises(ValueError, match="deny"):
        UrlRules.build(spark.createDataFrame([("org", None, "deny")], RULES_SCHEMA))
