import itertools

import pytest

from millrace.llm import queries
from millrace.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.helpers import rows

PAGES_SCHEMA = "page_id bigint, url string"
# Synthetic URLs with their expected host, path and matching rule.
CASES = [
    ("http://a.b.net/x?q=/y#z", "a.b.net", "/x", "net/"),
    ("https://WWW.Example.NET/en/1", "www.example.net", "/en/1", "example.net/en/"),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/"),
    ("https://example.net", "example.net", "", None),
    ("https://example.net?/en/", "example.net", "", None),
    ("https://example.com/de", "example.com", "/de", None),
    ("https://example.com:80/de/", "example.com:80", "/de/", None),
    ("x://net/", "net", "/", "net/"),
    ("x://planet/", "planet", "/", None),
    ("://É.org/fr/\nb://c.net/", "É.org", "/fr/\nb://c.net/", "org/fr/"),
    (
        f"x://{'a.' * 50_000}example.com/de/",
        f"{'a.' * 50_000}example.com",
        "/de/",
        "example.com/de/",
    ),
    ("example.net/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (None, "", "", None),
]


@pytest.mark.parametrize("bits_per_rule", [16, 0.1])
def test_false_positives_are_removed(table, bits_per_rule):
    rules = table(
        [(f"site{n}.example", "/", "block") for n in range(0, 4_000, 2)], RULE_SCHEMA
    )
    pages = table(
        [(n, f"http://www.site{n}.example/page") for n in range(4_000)], PAGES_SCHEMA
    )
    verdicts = rows(
        apply_url_rules(pages, rules, bits_per_rule=bits_per_rule).select(
            "page_id", "verdict"
        )
    )
    assert verdicts == list(zip(range(4_000), itertools.cycle(["block", "allow"])))


def test_tie_breaking_and_incomplete_rules(table):
    rules = [
        ("b.c", "/", "allow"),
        ("c", "/xy", "block"),
        ("D", None, "allow"),
        ("d", "", "block"),
    ]
    rules += [(None, "/", "block"), ("", "", "block"), ("e", "/", None)]
    pages = table(
        list(enumerate(["x://b.c/xy", "x://d", "x://e/", None])), PAGES_SCHEMA
    )
    result = (
        apply_url_rules(pages, table(rules, RULE_SCHEMA), default="review")
        .orderBy("page_id")
        .collect()
    )
    expected = [("b.c/", "allow"), ("d", "block"), (None, "review"), (None, "review")]
    assert [(row.rule, row.verdict) for row in result] == expected


def test_empty_tables(table):
    assert (
        rows(
            apply_url_rules(
                table([], PAGES_SCHEMA), table(queries.URL_RULES, RULE_SCHEMA)
            )
        )
        == []
    )
    unmatched = apply_url_rules(
        table([(None, "x://net/")], PAGES_SCHEMA), table([], RULE_SCHEMA)
    )
    assert rows(unmatched) == [(None, "x://net/", "net", "/", None, "allow")]
