"""All numbers, addresses and keys in this module are synthetic test data."""

import ipaddress
import itertools
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, floor, lit

from millrace.llm import queries
from millrace.llm.pseudonyms import permute, pseudonymize
from millrace.schemas import from_rows
from tests.helpers import get_data_dir, get_final_plan, rows
from tests.llm.corpus import DOCS_SCHEMA, read_generated_rows

KEY = "made-up key"
CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "4111-1111-1111-1111",
    "3782 822463 10005",
]
PHONES = [
    "+1 (212) 555-0142",
    "212-555-0142",
    "(212) 555-0142",
    "+12125550142",
    "212.555.0142",
]
OTHER_PHONES = ["+33 1 99 00 12 34", "+44 (0)20 7946 0018", "+1 (012) 555-0142"]
IBANS = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "BE68 5390 0754 7034"]
SSNS = ["078-05-1120", "665-01-0001", "667-99-9999", "899-12-3456"]
IPV4_ADDRESSES = ["192.0.2.1", "203.0.113.255"]
IPV6_ADDRESSES = [
    "2001:db8::8a2e:370:7334",
    "2001:0DB8:0:0:0:8A2E:0370:7334",
    "3fff:1::1",
]
EMAILS = [
    "Ana.Roe42@mail.example.com",
    "ana.roe42@mail.example.com",
    "josé@example.org",
]
EMAILS += ["Иван@пример.рф", "Σοφια@δοκιμη.ελ"]
DATES = {
    "1984-02-29": "%Y-%m-%d",
    "29.02.1984": "%d.%m.%Y",
    "2/29/1984": "%m/%d/%Y",
    "29/02/1984": "%d/%m/%Y",
    "February 29, 1984": "%B %d, %Y",
    "29 February 1984": "%d %B %Y",
    "29-02-1984": "%d-%m-%Y",
    "Feb 29, 1984": "%b %d, %Y",
    "29 Feb 1984": "%d %b %Y",
}
ISO_DATES = [
    str(date(1900, 1, 1) + timedelta(n)) for n in (*range(0, 73_049, 101), 73_048)
]
INVALID_PII = [
    "4111111111111112",
    "41111111111111110000000",
    "GB83 WEST 1234 5698 7654 32",
    "666-12-3456",
    "123-00-4567",
    "112-555-0142",
    "256.1.1.1",
    "1.2.3.4.5",
    "2024:01:02:10:11:12",
    "2001:db8::1::2",
    "1111 1111 1111 1111 1111",
    "Marble 12, 1984",
    "1983-02-29",
    "1850-01-01",
    "Version 2.0, id a4111111111111111",
    "at @ example.com",
]
VALID_PII = [
    *CARDS,
    *PHONES,
    *OTHER_PHONES,
    *IBANS,
    *SSNS,
    *IPV4_ADDRESSES,
    *EMAILS,
    *DATES,
]
VALID_PII += IPV6_ADDRESSES


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, str]:
    """Map each test value to its pseudonymized form when embedded in a sentence."""
    values = [*VALID_PII, *ISO_DATES, *INVALID_PII]
    docs = from_rows(
        spark, [(n, f"See {value}. End") for n, value in enumerate(values)], DOCS_SCHEMA
    )
    result = pseudonymize(docs, KEY).collect()
    counts = {values[row.doc_id]: row.n_pseudonyms for row in result}
    assert counts == {value: int(value not in INVALID_PII) for value in values}
    return {
        values[row.doc_id]: re.fullmatch(r"See (.*)\. End", row.text)[1]
        for row in result
    }


def pseudonymize_texts(table, texts: list[str]) -> list[tuple[str, int]]:
    result = pseudonymize(table(list(enumerate(texts)), DOCS_SCHEMA), KEY)
    return [(text, count) for _, text, count in sorted(result.collect())]


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(value: str) -> bool:
    terms = [
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


def get_format_signature(value: str) -> list:
    return [
        (c.isdigit(), c.isupper(), c.isascii()) if c.isalnum() else c for c in value
    ]


def test_permute_is_bijective(spark):
    fields = array(col("id") % 7, floor(col("id") / 7) % 10, floor(col("id") / 70))
    pairs = rows(
        spark.range(210).select(fields, permute(fields, lit([7, 10, 3]), lit(KEY)))
    )
    assert sorted(new for _, new in pairs) == [old for old, _ in pairs]
    assert sum(old == new for old, new in pairs) < 8


def test_replaces_only_valid_pii(replaced):
    assert [value for value in VALID_PII if replaced[value] == value] == []
    assert [replaced[value] for value in INVALID_PII] == INVALID_PII


def test_pseudonyms_preserve_format(replaced):
    for value in [*CARDS, *PHONES, *OTHER_PHONES, *IBANS, *SSNS, *EMAILS]:
        assert get_format_signature(replaced[value]) == get_format_signature(value)


def test_pseudonyms_pass_validation(replaced):
    assert all(
        passes_luhn(replaced[card]) and replaced[card][0] == card[0] for card in CARDS
    )
    for iban in (replaced[value].replace(" ", "") for value in IBANS):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    for value in SSNS:
        assert re.fullmatch(
            r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", replaced[value]
        )
    assert all(ipaddress.IPv4Address(replaced[value]) for value in IPV4_ADDRESSES)
    global_unicast = ipaddress.IPv6Network("2000::/3")
    assert all(
        ipaddress.ip_address(replaced[value]) in global_unicast
        for value in IPV6_ADDRESSES
    )
    assert re.fullmatch(r"[2-9]\d\d-[2-9]\d\d-\d{4}", replaced[PHONES[1]])
    assert all(
        1900 <= date.fromisoformat(replaced[day]).year <= 2099 for day in ISO_DATES
    )


def test_pseudonyms_match_only_for_equivalent_values(replaced):
    assert len({extract_digits(replaced[card]) for card in CARDS[:3]}) == 1
    assert len({extract_digits(replaced[phone])[-10:] for phone in PHONES}) == 1
    assert (
        len(
            {
                datetime.strptime(replaced[day], pattern)
                for day, pattern in DATES.items()
            }
        )
        == 1
    )
    assert replaced[EMAILS[0]].lower() == replaced[EMAILS[1]]
    assert (
        replaced[IPV6_ADDRESSES[0]]
        == replaced[IPV6_ADDRESSES[1]]
        != replaced[IPV6_ADDRESSES[2]]
    )
    assert len({replaced[day] for day in ISO_DATES}) == len(ISO_DATES)


@pytest.mark.parametrize("between", [" ", "和"])
def test_adjacent_values_are_pseudonymized_independently(table, replaced, between):
    pairs = list(itertools.product(VALID_PII, repeat=2))
    expected = [
        (replaced[first] + between + replaced[second], 2) for first, second in pairs
    ]
    assert pseudonymize_texts(table, [between.join(pair) for pair in pairs]) == expected


def test_detects_pii_in_surrounding_text(table, replaced):
    cases = [("请联系{}谢谢", value) for value in VALID_PII]
    cases += [
        (template, iban)
        for template in ("{} BIC ABCDBEBB", "{} 2024")
        for iban in IBANS
    ]
    cases += [
        (template, CARDS[1])
        for template in ("in 2024 {}", "{} 2027", "2023 2024 {} 2027")
    ]
    cases += [("2024-{}", CARDS[2])]
    expected = [(template.format(replaced[value]), 1) for template, value in cases]
    assert (
        pseudonymize_texts(table, [template.format(value) for template, value in cases])
        == expected
    )


def test_supports_non_breaking_space_separators(table, replaced):
    values = [*CARDS, *PHONES, *OTHER_PHONES, *IBANS]
    nbsp = "\N{NO-BREAK SPACE}"
    expected = [(replaced[value].replace(" ", nbsp), 1) for value in values]
    assert (
        pseudonymize_texts(table, [value.replace(" ", nbsp) for value in values])
        == expected
    )


def test_detects_card_after_long_numeric_prefix(table, replaced):
    prefix = "2024 " * 30_001
    assert pseudonymize_texts(table, [prefix + CARDS[1]]) == [
        (prefix + replaced[CARDS[1]], 1)
    ]


def test_respects_key_and_kinds_and_rejects_empty_key(table, replaced):
    docs = table([(1, f"{CARDS[0]} {PHONES[1]}")], DOCS_SCHEMA)
    card, phone = (
        pseudonymize(docs, "another made-up key", kinds=["card"]).first().text.split()
    )
    assert card not in (CARDS[0], replaced[CARDS[0]]) and phone == PHONES[1]
    with pytest.raises(ValueError):
        pseudonymize(docs, "")


def test_edge_case_rows(table, replaced):
    filler = f"{'a' * 100_000} {'1' * 100_000} {'b.' * 20_000} "
    pii_values = [PHONES[0], CARDS[0], EMAILS[0], IPV4_ADDRESSES[0], "1984-02-29"]
    texts = [None, "", filler + " ".join(pii_values) + "T10:00", CARDS[0], CARDS[0]]
    docs = table(
        [(None, text, 1, "x") for text in texts],
        f"{DOCS_SCHEMA}, new int, n_pseudonyms string",
    )
    long_text = filler + " ".join(replaced[value] for value in pii_values) + "T10:00"
    expected = [(None, 0), ("", 0), (long_text, 5), *[(replaced[CARDS[0]], 1)] * 2]
    assert pseudonymize(docs, KEY).collect() == [
        (None, text, 1, n) for text, n in expected
    ]
    assert rows(pseudonymize(table([], DOCS_SCHEMA), KEY)) == []


def test_replaces_only_pii_in_generated_documents(spark):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\d+\.\d+\.\d+\.\d+"
    )
    result = queries.pseudonymized_texts(spark, get_data_dir("sf0.01"))
    results_by_id = {row.doc_id: row for row in result.collect()}
    for row in read_generated_rows("documents"):
        actual, values = results_by_id[row["doc_id"]], pii_pattern.findall(row["text"])
        values = [
            value for value in values if not value.isdigit() or passes_luhn(value)
        ]
        assert actual.n_pseudonyms == len(values)
        assert not any(value in actual.text for value in values)
        assert pii_pattern.split(actual.text) == pii_pattern.split(row["text"])
    assert not re.search("Python|Arrow|Exchange", get_final_plan(result))
