"""Tests for URL filtering, using hand-computed verdicts and a saturated Bloom filter."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from termweave.llm.queries import URL_RULES
from termweave.llm.url_filter import (
    apply_url_rules,
    apply_bloom_filter,
    create_url_rules,
)
from tests.llm.support import counted
from tests.support import frame, get_physical_plan, count_shuffled_rows

SCHEMA = "page_id long, url string"
# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "https://A.Example.ORG/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://a.com/de", "a.com", "/de", None, "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    (
        "x?y://É.com/fr/\nhttp://b.org/#z",
        "É.com",
        "/fr/\nhttp://b.org/",
        "com/fr/",
        "allow",
    ),
    (f"://{'a.' * 50_000}org/b", f"{'a.' * 50_000}org", "/b", "org/", "allow"),
    (f"://org/{'b' * 99_999}", "org", f"/{'b' * 99_999}", "org/", "allow"),
    ("file:///de/", "", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_handles_edge_case_urls_and_duplicate_rows(spark):
    cases = [*enumerate(CASES), (0, CASES[0]), (0, CASES[1]), (None, CASES[0])]
    pages_df = frame(spark, [(page_id, case[0]) for page_id, case in cases], SCHEMA)
    pages_df = pages_df.withColumns(
        {name: lit(0) for name in ("host", "Rule", "block")}
    )
    verdicts_df = apply_url_rules(
        pages_df, create_url_rules(spark, URL_RULES), keep=["page_id", "host", "Rule"]
    )
    assert counted(verdicts_df) == Counter(
        (page_id, *case[1:]) for page_id, case in cases
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(verdicts_df))


def test_handles_edge_case_rules_and_ties(spark):
    rules = [
        ("allow", "A.net", "/x"),
        ("block", "a.net", "/x"),
        ("allow", "b.net", None),
        ("block", "net", "/y"),
        ("allow", None, "/"),
        (None, "net", "/"),
        ("allow", "ne", "t/"),
    ]
    pages_df = frame(
        spark, enumerate(["s://a.net/x", "s://b.net/y", "s://c.net/z"]), SCHEMA
    )
    rules_df = frame(spark, rules, "verdict string, host string, path string")
    verdicts_df = apply_url_rules(pages_df, rules_df, default="block")
    assert set(counted(verdicts_df, "page_id", "rule", "verdict")) == {
        (0, "a.net/x", "block"),
        (1, "b.net", "allow"),
        (2, None, "block"),
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(22_000).selectExpr(
        "id", "concat('host', id, '.test/') AS rule"
    )
    urls_df = apply_bloom_filter(
        keys_df.selectExpr("id", "array(rule) AS forms"), keys_df.where("id < 2000"), 62
    )
    candidate_ids = [row.id for row in urls_df.collect() if row.forms]
    assert set(candidate_ids) >= set(range(2000))
    assert 2000 < len(candidate_ids) < 2100


def test_join_removes_bloom_false_positives_for_large_rule_set(spark, as_if_large):
    rules_df = spark.range(0, 900, 3).selectExpr(
        "'block' verdict", "id || '.test' host", "'/' path"
    )
    pages_df = spark.range(900).selectExpr(
        "id page_id", "'s://w.' || least(id, 600) || '.test/a' url"
    )
    blocked_df = apply_url_rules(pages_df, rules_df, max_filter_bytes=64).where(
        "verdict = 'block'"
    )
    assert sorted(row.page_id for row in blocked_df.collect()) == [
        *range(0, 600, 3),
        *range(600, 900),
    ]


def test_small_rule_set_avoids_page_shuffle_when_all_pages_match(spark, as_if_large):
    pages_df = spark.range(5000).selectExpr(
        "id page_id", "'s://w' || id || '.org/' || id url"
    )
    verdicts_df = apply_url_rules(pages_df, create_url_rules(spark, URL_RULES))
    assert count_shuffled_rows(verdicts_df, "host") == 0
    assert "blocks#" not in get_physical_plan(verdicts_df)
    assert counted(verdicts_df, "rule") == {("org/",): 5000}


def test_random_rules_match_brute_force_with_saturated_bloom_filter(spark):
    rng = random.Random(4)

    def generate_host_and_path(depth: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(2, depth)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(1, depth)))

    rules = {
        generate_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(150)
    }
    urls = [generate_host_and_path(5) for _ in range(500)]
    expected = Counter()
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected[
            page_id,
            host,
            path,
            best_match and "".join(best_match),
            rules.get(best_match, "allow"),
        ] += 1
    pages_df = frame(
        spark, enumerate(f"s://{host}{path}" for host, path in urls), SCHEMA
    )
    rows = [(verdict, *rule) for rule, verdict in rules.items()]
    rules_df = frame(spark, rows, "verdict string, host string, path string")
    assert counted(apply_url_rules(pages_df, rules_df, max_filter_bytes=64)) == expected


def test_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            frame(spark, [], SCHEMA), create_url_rules(spark, URL_RULES)
        ).count()
        == 0
    )
    unmatched_df = apply_url_rules(
        frame(spark, [(1, "s://a.org/")], SCHEMA), create_url_rules(spark, [])
    )
    assert counted(unmatched_df) == {(1, "a.org", "/", None, "allow"): 1}
