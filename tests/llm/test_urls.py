"""Tests for URL rules against brute-force matching of every rule. All URLs are synthetic."""

import re
from collections import Counter
from random import Random

import pytest

from instep.llm.queries import URL_RULES
from instep.llm.urls import ALLOW, BLOCK, apply_url_rules, rule_table
from tests.helpers import collect_row_counts, get_executed_plan
from tests.llm.corpus import table, with_conflicting_columns

RULE_SCHEMA = "verdict string, host string, path string"
VERDICT_COLUMNS = ("url", "host", "path", "rule", "verdict")

URL_CASES = [
    (
        "https://M.Example.ORG/es/7?x=/en/",
        "m.example.org",
        "/es/7",
        "example.org/es/",
        BLOCK,
    ),
    (
        "http://example.org/en/19#top",
        "example.org",
        "/en/19",
        "example.org/en/1",
        BLOCK,
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("http://example.org?to=http://example.com/de/", "example.org", "", None, ALLOW),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
    ("http://É.example.com/de/\nx", "É.example.com", "/de/\nx", "com/de/", BLOCK),
    ("x://com/de/" + "a" * 500_000, "com", "/de/" + "a" * 500_000, "com/de/", BLOCK),
    ("example.com/de/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_url_cases_with_duplicate_rows_and_conflicting_columns(spark):
    pages = with_conflicting_columns(
        table(spark, "url string", [case[:1] for case in URL_CASES * 2])
    )
    result = apply_url_rules(pages, rule_table(spark, URL_RULES))
    assert collect_row_counts(result, *VERDICT_COLUMNS) == Counter(URL_CASES * 2)
    assert sorted(result.columns) == sorted([*pages.columns, "verdict"])
    assert not re.search("Python|Arrow|Pandas|NestedLoop", get_executed_plan(result))


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_with_hash_prefix_collisions(
    spark, as_if_large, prefix_bytes
):
    rng = Random(0)

    def generate_url_parts():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [(rng.choice([ALLOW, BLOCK]), *generate_url_parts()) for _ in range(400)]
    url_parts = [generate_url_parts() for _ in range(400)] + [("a.b", "/x")] * 200

    def brute_force_match(host, path):
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[:1:-1] if matches else (None, BLOCK)

    invalid_rules = [
        (None, "a", "/"),
        ("maybe", "a", "/xxxx"),
        (ALLOW, None, "/"),
        (ALLOW, "", "/"),
    ]
    pages = table(
        spark, "url string", [(f"http://{host}{path}",) for host, path in url_parts]
    )
    result = apply_url_rules(
        pages, table(spark, RULE_SCHEMA, rules + invalid_rules), BLOCK, prefix_bytes
    )
    assert collect_row_counts(result, *VERDICT_COLUMNS[1:]) == Counter(
        (*parts, *brute_force_match(*parts)) for parts in url_parts
    )


def test_handles_empty_rules_or_pages(spark):
    pages = table(spark, "url string", [("http://example.org/",)])
    assert collect_row_counts(
        apply_url_rules(pages, rule_table(spark, [])), "rule", "verdict"
    ) == {(None, ALLOW): 1}
    assert apply_url_rules(pages.limit(0), rule_table(spark, URL_RULES)).isEmpty()
