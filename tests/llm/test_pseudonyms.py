"""Pseudonymisation tests. All numbers, dates and addresses are synthetic or published examples."""

import ipaddress
import re
from datetime import date, datetime

import pytest

from beatbook.llm import jobs
from beatbook.llm.feistel import FeistelCipher
from beatbook.llm.pseudonyms import pseudonymise, depseudonymise, rewrite_text
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    canonicalize_rows,
    prose,
    with_conflicting_columns,
)

KEY = b"a key for tests"

VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "ssn": ["219-09-9999"],
    "ipv4": ["192.0.2.17", "203.000.113.9"],
    "date": ["1984-02-29", "02/29/1984", "29.02.1984"],
    "phone": [
        "+1 (202) 555-0143",
        "202.555.0143",
        "1-202-555-0143",
        "+44 20 7946 0958",
    ],
    "email": ["Ann.Lee+7@mail.example.com", "zoë.müller@example.org"],
}


def pseudonym(text, key=KEY):
    return rewrite_text(text, FeistelCipher(key))[0]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub(
        "[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"[0-9]|[^\0-\x7f]", "9", text))
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    ciphertexts = [
        FeistelCipher(KEY).permute(value, size, "t") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert [
        FeistelCipher(KEY, True).permute(ciphertext, size, "t")
        for ciphertext in ciphertexts
    ] == list(range(size))


@pytest.mark.parametrize(
    "kind, value", [(k, v) for k, values in VALUES.items() for v in values]
)
def test_pseudonym_changes_value_and_preserves_format(kind, value):
    text, counts = rewrite_text(f"see {value}. Then", FeistelCipher(KEY))
    assert +counts == {kind: 1}
    assert value not in text and shape(text) == shape(f"see {value}. Then")
    assert rewrite_text(text, FeistelCipher(KEY, inverse=True)) == (
        f"see {value}. Then",
        counts,
    )
    assert pseudonym(value, b"another key") != pseudonym(value)


def test_pseudonyms_pass_independent_validation():
    card_digits = [int(digit) for digit in pseudonym("4111111111111111")]
    assert (
        sum(card_digits[1::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[::2])
    ) % 10 == 0
    iban = pseudonym("DE89370400440532013000")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    for last_octet in range(256):
        ipaddress.IPv4Address(pseudonym(f"192.0.2.{last_octet}"))


def test_pseudonyms_are_consistent_across_formats():
    assert len({extract_digits(pseudonym(card)) for card in VALUES["card"][:2]}) == 1
    assert (
        len({extract_digits(pseudonym(phone))[-10:] for phone in VALUES["phone"][:3]})
        == 1
    )
    assert pseudonym("ANN@EXAMPLE.COM").lower() == pseudonym("ann@example.com")
    iso_date, us_date, dotted_date = map(pseudonym, VALUES["date"])
    assert datetime.strptime(us_date, "%m/%d/%Y") == datetime.strptime(
        dotted_date, "%d.%m.%Y"
    )
    assert datetime.strptime(us_date, "%m/%d/%Y").date() == date.fromisoformat(iso_date)


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "0.4111111111111111",
        "GB83 WEST 1234 5698 7654 32",
        "666-12-3456",
        "192.0.2.256",
        "1.2.3.4.5",
        "1985-02-29 13/45/2020 1066-10-14",
        "Version 2.0 of 2004 costs $1,299 @ home",
        pytest.param("7" * 200_000 + "@" + "a" * 200_000, id="very long"),
    ],
)
def test_values_failing_validation_are_unchanged(text):
    assert pseudonym(text) == text


@pytest.mark.parametrize(
    "before, value, after",
    [
        ("in 2024 ", "4111 1111 1111 1111", " was used"),
        ("AB12 ", "4111 1111 1111 1111", ""),
        ("", "BE68 5390 0754 7034", " BANK"),
        ("pay ", "ES91 2100 0418 4502 0005 1332", " 100 EUR"),
        ("call ", "+12025550143", " 7 days a week"),
    ],
)
def test_adjacent_words_do_not_prevent_detection(before, value, after):
    text, counts = rewrite_text(before + value + after, FeistelCipher(KEY))
    assert value not in text and counts.total() == 1
    assert text == before + pseudonym(value) + after


def test_email_at_end_of_long_word_is_pseudonymised():
    pseudonymised = pseudonym("x" * 100_000 + "ann@example.com")
    assert len(pseudonymised) == 100_015 and "ann@" not in pseudonymised


def test_pseudonymise_preserves_rows_and_round_trips(spark):
    pii_text = " and\n".join(value for values in VALUES.values() for value in values)
    long_text = f"{prose(0, 60_000)}{pii_text}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, pii_text),
        (20, pii_text),
        (None, long_text, None, None),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    pseudonymised_df = pseudonymise(df, KEY)
    expected = [(n, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS)]
    expected += [(row[0], pseudonym(row[1]), 3) for row in rows[-3:]]
    actual = pseudonymised_df.select("doc_id", "text", "n_card").collect()
    assert canonicalize_rows(actual) == canonicalize_rows(expected)
    restored = [
        row[: len(df.columns)]
        for row in depseudonymise(pseudonymised_df, KEY).collect()
    ]
    assert canonicalize_rows(restored) == canonicalize_rows(df.collect())
    assert pseudonymise(documents(spark, []), KEY).collect() == []


def test_job_reads_key_from_session_config(spark, stored, configure, caplog):
    data_dir = stored(documents=documents(spark, [(1, "192.0.2.17")]))
    assert jobs.pseudonymised_documents(spark, data_dir).first().n_ipv4 == 1
    assert "anyone can undo" in caplog.text
    configure(jobs.SECRET_CONF_KEY, KEY.decode())
    assert jobs.pseudonymised_documents(spark, data_dir).first().text == pseudonym(
        "192.0.2.17"
    )
