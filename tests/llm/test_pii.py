"""Tests for PII pseudonymization. All personal data and keys are synthetic or published test values."""

import ipaddress
import itertools
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from placelink.llm import jobs
from placelink.llm.feistel import digit, permute
from placelink.llm.pii import pseudonymize
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    generate_text,
    with_extra_columns,
)
from tests.support import rows, session_setting

KEY = "a made-up key"


def passes_luhn(number):
    digits = re.sub(r"\D", "", number)[::-1]
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


def passes_mod_97(iban):
    normalized = iban.replace(" ", "")
    return (
        int(
            "".join(
                str(int(character, 36)) for character in normalized[4:] + normalized[:4]
            )
        )
        % 97
        == 1
    )


def format_mask(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))


VALUES = {
    "Kim.Lee+news7@mail.example.com": (
        "email",
        lambda pseudonym: pseudonym.endswith("@mail.example.com"),
    ),
    "4111111111111111": ("card", passes_luhn),
    "5555-5555-5555-4444": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "DE89 3704 0044 0532 0130 00": ("iban", passes_mod_97),
    "GB82WEST12345698765432": ("iban", passes_mod_97),
    "078-05-1120": (
        "ssn",
        lambda pseudonym: not re.search("^(000|666|9)|-00-|-0000", pseudonym),
    ),
    "+1 (013) 555-0142": ("phone", lambda pseudonym: pseudonym.startswith("+1 (")),
    "212.555.0142": ("phone", bool),
    "+44 20 7946 0958": ("phone", lambda pseudonym: pseudonym.startswith("+44 ")),
    "192.0.2.17": ("ip", ipaddress.IPv4Address),
    "1984-02-29": ("date", date.fromisoformat),
    "29.02.1984": ("date", lambda pseudonym: datetime.strptime(pseudonym, "%d.%m.%Y")),
    "02/29/1984": ("date", lambda pseudonym: datetime.strptime(pseudonym, "%m/%d/%Y")),
    "February 29, 1984": (
        "date",
        lambda pseudonym: datetime.strptime(pseudonym, "%B %d, %Y"),
    ),
    "29 February 1984": (
        "date",
        lambda pseudonym: datetime.strptime(pseudonym, "%d %B %Y"),
    ),
}


@pytest.fixture(scope="module")
def pseudonyms(docs_of):
    def pseudonymize_values(values, key=KEY):
        return [
            row.text for row in sorted(pseudonymize(docs_of(values), key).collect())
        ]

    return pseudonymize_values


@pytest.mark.parametrize("radices", [(7,), (3, 5), (10, 2, 26), (4, 4, 4, 4, 3)])
def test_feistel_network_is_reversible_permutation_of_domain(table, radices):
    domain = [list(number) for number in itertools.product(*map(range, radices))]

    def apply_feistel(values, reverse=False):
        return permute(
            F.zip_with(values, F.lit(list(radices)), digit),
            KEY,
            F.lit("tweak"),
            reverse,
        )

    permuted = table("number array<int>", zip(domain)).withColumn(
        "moved", apply_feistel("number")
    )
    results = permuted.withColumn(
        "back", apply_feistel("moved", reverse=True)
    ).collect()
    assert sorted(row.moved for row in results) == domain
    assert all(row.back == row.number for row in results)
    assert len(domain) < 100 or sum(row.moved == row.number for row in results) < 10


def test_pseudonyms_are_valid_and_preserve_format(docs_of):
    (result,) = pseudonymize(
        docs_of([" and ".join(f"({value})," for value in VALUES)]), KEY
    ).collect()
    assert result.text == " and ".join(f"({match.pseudonym})," for match in result.pii)
    for (value, (kind, is_valid)), match in zip(
        VALUES.items(), result.pii, strict=True
    ):
        assert (
            match.kind == kind
            and match.pseudonym != value
            and is_valid(match.pseudonym)
        )
        assert (
            format_mask(match.pseudonym) == format_mask(value)
            or kind == "ip"
            or "February" in value
        )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    values = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (212) 555-0142",
        "212-555-0142",
    ]
    values += ["Kim@x.example", "kim@x.example"]
    card, spaced, intl_phone, phone, upper, lower, iso, dotted = pseudonyms(
        [*values, "1984-02-09", "9.2.1984"]
    )
    assert card == spaced.replace(" ", "") and re.sub(
        r"\D", "", intl_phone
    ) == "1" + phone.replace("-", "")
    assert upper.lower() == lower and iso.split("-") == dotted.split(".")[::-1]
    assert not set(pseudonyms(values, "another made-up key")) & {
        card,
        spaced,
        intl_phone,
        phone,
        upper,
        lower,
    }


def test_date_pseudonyms_do_not_collide(pseudonyms):
    dates = [
        str(date(1900, 1, 1) + timedelta(days))
        for days in [*range(0, 73_049, 23), 73_048]
    ]
    pseudonymized = pseudonyms(dates)
    assert (
        len(set(pseudonymized)) == len(set(dates))
        and "1900" <= min(pseudonymized) < max(pseudonymized) < "2100"
    )


def test_ignores_values_that_only_resemble_pii(pseudonyms):
    texts = [
        "4111111111111112 DE88370400440532013000 666-05-1120 078-00-1120 192.0.2.256 1.2.3.4.5 1983-02-29 31.04.2001",
        "version 3.10.2, 1234567, pi 3.4111111111111111, id4111111111111111, @home, a@b, 100 200 3000, 13/13/2001",
    ]
    assert pseudonyms(texts) == texts


def test_pseudonymization_is_reversible_with_key(docs_of, sample_docs):
    all_formats = docs_of([(-1, " ".join(VALUES)), (-2, "at 2001-09-09T01:46:40Z.")])
    docs = sample_docs.select("doc_id", "text").union(all_formats)
    pseudonymized = pseudonymize(docs, KEY).collect()
    assert {row.doc_id: row.n_pii for row in pseudonymized if row.doc_id < 0} == {
        -1: len(VALUES),
        -2: 1,
    }
    restored = pseudonymize(
        docs_of([(row.doc_id, row.text) for row in pseudonymized]), KEY, reverse=True
    )
    assert rows(restored.select("doc_id", "text")) == rows(docs)


def test_job_replaces_all_pii_and_preserves_other_text(spark, sample_dir, sample_docs):
    pii_pattern = (
        r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    with session_setting(spark, jobs.PSEUDONYM_KEY_SETTING, KEY):
        results = {
            row.doc_id: row
            for row in jobs.pseudonymized_documents(spark, sample_dir).collect()
        }
    for doc in sample_docs.collect():
        values = [
            value
            for value in re.findall(pii_pattern, doc.text)
            if not value.isdigit() or passes_luhn(value)
        ]
        result = results[doc.doc_id]
        assert result.n_pii == len(values) and not any(
            value in result.text for value in values
        )
        assert re.sub(pii_pattern, "", result.text) == re.sub(pii_pattern, "", doc.text)
    assert sum(row.n_pii for row in results.values()) > 20


def test_handles_edge_case_rows(docs_of, pseudonyms):
    (pseudonym,), long_text = (
        pseudonyms(["192.0.2.17"]),
        f"{generate_text(0, 50_000)} {'7' * 100_000} {'a.' * 50_000}@",
    )
    docs = docs_of(
        [
            (1, None),
            (2, ""),
            (None, "192.0.2.17"),
            (None, "192.0.2.17"),
            (3, f"{long_text} 192.0.2.17"),
        ]
    )
    result = pseudonymize(with_extra_columns(docs, "pii"), KEY)
    expected = [
        (1, None, 0),
        (2, "", 0),
        (None, pseudonym, 1),
        (None, pseudonym, 1),
        (3, f"{long_text} {pseudonym}", 1),
    ]
    assert rows(result.select("doc_id", "text", "n_pii")) == rows(expected)
    assert_extra_columns_preserved(result)
    assert_no_python_udfs(result)
    assert pseudonymize(docs_of([]), KEY).count() == 0
    with pytest.raises(ValueError, match="key"):
        pseudonymize(docs, "")
