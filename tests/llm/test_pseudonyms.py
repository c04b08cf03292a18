"""Tests for PII pseudonymisation. All numbers and addresses are synthetic or published examples."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from ratemill.llm import queries
from ratemill.llm.pseudonyms import pseudonymise, restore
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, get_physical_plan, collect_rows

VALID_PII = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["078-05-1120", "667-01-0001"],
    "ip": ["192.0.2.17", *(f"10.0.0.{host}" for host in range(256))],
    "phone": ["+1 (212) 555-0147", "212.555.0147", "+12125550147", "+44 20 7946 0958"],
    "email": ["Ada.L+9@mail6.example.com", "ada.l+9@mail6.example.com"],
    "date": [
        "2024-02-29",
        "2024/02/29",
        "02/29/2024",
        "29.02.2024",
        "1900-01-01",
        "2099-12-31",
    ],
}
VALID_PII["date"] += [str(date(1999, 12, 1) + timedelta(days)) for days in range(100)]
INVALID_PII = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-01-0001",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-29",
]
INVALID_PII += [
    "1899-12-31",
    "0.4111111111111111",
    "x4111111111111111",
    "me@localhost",
    "12345",
]
TEXTS = [
    *(value for values in VALID_PII.values() for value in values),
    *INVALID_PII,
    *EDGE_CASE_TEXTS,
]
TEXTS += [
    "Né le 29.02.2024, +1 (212) 555-0147 4111111111111111!! 4111111111111112",
    f"{generate_text(1, 30_000)} 192.0.2.17.",
]
ROWS = [*enumerate(TEXTS), (None, TEXTS[0]), (0, TEXTS[0])]


@pytest.fixture(scope="module")
def result(spark):
    return pseudonymise(
        documents(spark, ROWS, "row", "result", "replaced_kinds"), "made-up secret"
    ).toArrow()


@pytest.fixture(scope="module")
def new(result):
    return {
        TEXTS[doc_id]: text
        for doc_id, text, *_ in collect_rows(result)
        if doc_id is not None
    }


def shape(text):
    return re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def test_valid_pii_gets_unique_format_preserving_pseudonyms(result, new):
    kinds = {
        TEXTS[row["doc_id"] or 0]: row["replaced_kinds"] for row in result.to_pylist()
    }
    for kind, values in VALID_PII.items():
        assert len({new[value] for value in values}) == len(values)
        for value in values:
            assert (
                kinds[value] == [kind]
                and new[value] != value
                and shape(new[value]) == shape(value)
            )


def test_pseudonyms_pass_checksum_and_range_validation(new):
    for card in VALID_PII["card"]:
        luhn_terms = (
            int(digit) << position % 2
            for position, digit in enumerate(extract_digits(new[card])[::-1])
        )
        assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    iban = new[VALID_PII["iban"][0]]
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert all(ipaddress.ip_address(new[address]) for address in VALID_PII["ip"])
    assert all(
        1900 <= date.fromisoformat(new[date_str]).year <= 2099
        for date_str in VALID_PII["date"][4:]
    )


def test_pseudonyms_are_consistent_across_formats_and_documents(new):
    assert len({extract_digits(new[card]) for card in VALID_PII["card"][:2]}) == 1
    assert len({new[iban].replace(" ", "") for iban in VALID_PII["iban"]}) == 1
    assert (
        len({extract_digits(new[phone])[-10:] for phone in VALID_PII["phone"][:3]}) == 1
    )
    assert len({new[address].lower() for address in VALID_PII["email"]}) == 1
    date_formats = ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d.%m.%Y")
    assert (
        len(
            {
                datetime.strptime(new[date_str], fmt)
                for date_str, fmt in zip(VALID_PII["date"], date_formats)
            }
        )
        == 1
    )
    date_str, phone, card = (
        new[value] for value in ("29.02.2024", "+1 (212) 555-0147", "4111111111111111")
    )
    assert new[TEXTS[-2]] == f"Né le {date_str}, {phone} {card}!! 4111111111111112"
    assert new[TEXTS[-1]] == TEXTS[-1].replace("192.0.2.17", new["192.0.2.17"])


def test_preserves_non_pii_text_and_extra_columns(result, new):
    assert all(new[text] == text for text in [*INVALID_PII, *EDGE_CASE_TEXTS])
    assert collect_rows(result.select(["row", "result"])) == [("row", "result")] * len(
        ROWS
    )


def test_restore_requires_matching_secret(spark, result):
    pseudonymised = documents(spark, collect_rows(result.select(["doc_id", "text"])))
    assert_rows(restore(pseudonymised, "made-up secret").select("doc_id", "text"), ROWS)
    assert (
        restore(pseudonymised.filter("doc_id = 0"), "another").first().text != TEXTS[0]
    )


def test_accepts_empty_input_and_rejects_empty_secret(spark):
    assert pseudonymise(documents(spark, []), "made-up secret").isEmpty()
    with pytest.raises(ValueError, match="secret"):
        pseudonymise(documents(spark, []), "")


def test_sample_emails_phones_and_ips_are_replaced_without_shuffle(
    spark, sample, built_in_only
):
    pseudonymised = built_in_only(queries.pseudonymised_documents(spark, sample))
    assert "Exchange" not in get_physical_plan(pseudonymised)
    output_texts = dict(collect_rows(pseudonymised.select("doc_id", "text")))
    pii_pattern = r"\S+@\S+\.com|\(\d+\) \d+-\d+|(?:\d+\.){3}\d+"
    input_rows = read_sample_rows(sample, "documents", "doc_id", "text")
    matches = [
        (doc_id, value)
        for doc_id, text in input_rows
        for value in re.findall(pii_pattern, text)
    ]
    assert matches and not any(
        value in output_texts[doc_id] for doc_id, value in matches
    )
