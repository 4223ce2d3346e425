"""Format-preserving pseudonymisation of PII such as identifiers, dates and addresses.

Values are matched by regex and validated according to their PII type. A keyed Feistel network then
maps each one to another valid value. The mapping is deterministic and one-to-one across all
documents and tasks, so it needs no shuffle or lookup table.
"""

import re
import string
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.llm.columns import text_or_empty
from beatbook.llm.feistel import FeistelCipher
from beatbook.operators.reshape import unused_name

# Only dates in this range are treated as personal data.
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Valid area, group and serial values for US social security numbers.
_SSN_FIELD_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# IPv4 octet ranges, keyed by number of digits.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_MAX_EMAIL_LENGTH = 254


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(text: str, digits: Iterable[str]) -> str:
    replacements = iter(digits)
    return re.sub("[0-9]", lambda _: next(replacements), text)


def _permute_digits(digits: str, cipher: FeistelCipher, tweak: str) -> str:
    return f"{cipher.permute(int(digits), 10 ** len(digits), tweak):0{len(digits)}}"


def _luhn_check_digit(payload: str) -> str:
    products = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(product // 10 + product % 10 for product in products) % 10)


def _pseudonymise_card(text: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a card number, keeping the leading industry digit and recomputing the checksum."""
    digits = _extract_digits(text)
    if digits[0] == "0" or _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_digits(digits[1:-1], cipher, f"card {digits[0]}")
    return _replace_digits(text, payload + _luhn_check_digit(payload))


def _pseudonymise_iban(text: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IBAN, keeping the country code and recomputing the two check digits."""

    def compute_check_digits(account: str) -> str:
        number = "".join(
            str(int(character, 36)) for character in f"{account}{country}00"
        )
        return f"{98 - int(number) % 97:02}"

    country, account = text[:2], text[4:].replace(" ", "")
    if compute_check_digits(account) != text[2:4]:
        return None
    account = "".join(
        cipher.permute_fields(
            account, list(map(_get_alphabet, account)), f"iban {country}"
        )
    )
    replacements = iter(country + compute_check_digits(account) + account)
    return re.sub("[^ ]", lambda _: next(replacements), text)


def _pseudonymise_ssn(text: str, cipher: FeistelCipher) -> str | None:
    fields = [int(part) for part in text.split("-")]
    if not all(
        value in valid_range for value, valid_range in zip(fields, _SSN_FIELD_RANGES)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_fields(fields, _SSN_FIELD_RANGES, "ssn")
    )


def _pseudonymise_phone(text: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a phone number, keeping its world zone digit.

    A North American number therefore maps to the same digits with or without its leading 1.
    """
    digits = _extract_digits(text)
    zone = digits[0] if text.startswith("+") or len(digits) == 11 else ""
    if zone == "1" and len(digits) != 11:
        return None
    return _replace_digits(
        text, zone + _permute_digits(digits[len(zone) :], cipher, f"phone {zone or 1}")
    )


def _pseudonymise_ipv4(text: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IPv4 address, keeping each octet's digit count and leading zeros."""
    parts = text.split(".")
    octets = [int(part) for part in parts]
    if max(octets) > 255:
        return None
    octets = cipher.permute_fields(
        octets, [_OCTET_RANGES[len(str(octet))] for octet in octets], "ipv4"
    )
    return ".".join(str(octet).zfill(len(part)) for octet, part in zip(octets, parts))


def _pseudonymise_date(text: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a date consistently across the three supported formats."""
    date_format = (
        "YYYY-MM-DD" if "-" in text else "MM/DD/YYYY" if "/" in text else "DD.MM.YYYY"
    )
    tokens = "YYYY", "MM", "DD"
    try:
        ordinal = date(
            *(int(text[date_format.index(token) :][: len(token)]) for token in tokens)
        ).toordinal()
    except ValueError:
        return None
    if ordinal not in _DATE_ORDINALS:
        return None
    permuted_date = date.fromordinal(
        *cipher.permute_fields([ordinal], [_DATE_ORDINALS], "date")
    )
    for token, value in zip(tokens, permuted_date.isoformat().split("-")):
        date_format = date_format.replace(token, value)
    return date_format


def _pseudonymise_email(text: str, cipher: FeistelCipher) -> str:
    """Pseudonymise an email address, keeping its top-level domain, punctuation and ASCII case."""
    stem, _, tld = text.rpartition(".")
    excess_prefix = stem[:-_MAX_EMAIL_LENGTH]
    address = stem[-_MAX_EMAIL_LENGTH:]
    lowercased = [
        character.lower() if character.isascii() else character for character in address
    ]
    permuted = cipher.permute_fields(
        lowercased, list(map(_get_alphabet, lowercased)), f"email {tld.lower()}"
    )
    case_restored = (
        new.upper() if "A" <= old <= "Z" else new for old, new in zip(address, permuted)
    )
    return f"{excess_prefix}{''.join(case_restored)}.{tld}"


def _get_alphabet(character: str) -> str:
    """Return the letters or digits in the character's Unicode category and 128-code-point block.

    A non-alphanumeric character is its own alphabet, so it never changes.
    """
    for alphabet in (string.ascii_lowercase, string.digits, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    block = map(chr, range(block_start, block_start + 128))
    return "".join(
        candidate for candidate in block if unicodedata.category(candidate) == category
    )


def _build_number_pattern(*patterns: str) -> str:
    """Build a regex that matches any of the patterns, except inside a longer number."""
    return rf"(?a:(?=[\d(+])(?<!\d)(?<!\d\.)(?:{'|'.join(patterns)})(?!\.?\d))"


# Maps each PII type to its regex and a function that returns the pseudonym, or None if invalid.
FORMATS = {
    "email": (
        r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,}",
        _pseudonymise_email,
    ),
    "iban": (
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _pseudonymise_iban,
    ),
    "card": (
        _build_number_pattern(
            r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymise_card,
    ),
    "ssn": (_build_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    "ipv4": (_build_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymise_ipv4),
    "date": (
        _build_number_pattern(
            r"\d{4}-\d\d-\d\d", r"\d\d/\d\d/\d{4}", r"\d\d\.\d\d\.\d{4}"
        ),
        _pseudonymise_date,
    ),
    "phone": (
        _build_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+[1-9](?:[ -]?\d){7,14}",
        ),
        _pseudonymise_phone,
    ),
}

_PATTERNS = {
    pii_type: re.compile(pattern) for pii_type, (pattern, _) in FORMATS.items()
}
_COMBINED_PATTERN = re.compile("|".join(pattern for pattern, _ in FORMATS.values()))
# Every match contains a digit or "@" and none spans a line break, so most lines can be skipped.
_PREFILTER_PATTERN = re.compile("[0-9@]")


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise valid :data:`FORMATS` values in ``text`` and add a count for each PII type.

    The count columns (``n_email``, ``n_card``, etc.) overwrite existing columns with those names.
    Other columns pass through unchanged, including nulls. Text length and all non-PII content are
    preserved. Values that fail validation, such as a card number with a bad check digit or
    30 February, are left unchanged.

    Null and empty texts are unchanged and get counts of 0. Long texts are scanned in full.
    Overlapping valid matches are resolved by leftmost start, then order in :data:`FORMATS`, then
    longest match. An invalid match never hides a valid one, so a card number directly after a year
    is still found. Duplicate rows get identical results, and empty input gives empty output.

    Pseudonymisation is not anonymisation: it reveals which values are equal, and anyone with the
    key can recover the originals.
    """
    return _replace_pii(documents, FeistelCipher(key))


def depseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymise` using the same key.

    A pseudonym and its adjacent digits or capital letters can happen to form another valid value.
    It is then parsed as part of that value, and is only restored correctly if processed on its own.
    """
    return _replace_pii(documents, FeistelCipher(key, inverse=True))


def rewrite_text(text: str, cipher: FeistelCipher) -> tuple[str, Counter]:
    """Return the text with valid PII values permuted, and the replacement count for each type."""
    counts = Counter()

    def rewrite_line(line: str) -> str:
        parts, last_end = [], 0
        for start, pii_type, replacement in _iter_replacements(line, cipher):
            parts += line[last_end:start], replacement
            last_end = start + len(replacement)
            counts[pii_type] += 1
        return "".join(parts) + line[last_end:]

    lines = (
        rewrite_line(line) if _PREFILTER_PATTERN.search(line) else line
        for line in text.split("\n")
    )
    return "\n".join(lines), counts


def _iter_replacements(
    line: str, cipher: FeistelCipher
) -> Iterator[tuple[int, str, str]]:
    """Yield the start offset, PII type and pseudonym of each valid value in the line."""
    position = 0
    while match := _COMBINED_PATTERN.search(line, position):
        start = match.start()
        position = start + 1
        for pii_type, value in _iter_candidate_matches(line, start):
            if replacement := FORMATS[pii_type][1](value, cipher):
                yield start, pii_type, replacement
                position = start + len(replacement)
                break


def _iter_candidate_matches(line: str, start: int) -> Iterator[tuple[str, str]]:
    """Yield the PII type and text of each candidate match at ``start``.

    A greedy match can extend into the following words, so shorter matches are yielded too.
    """
    for pii_type, pattern in _PATTERNS.items():
        end = len(line)
        while match := pattern.match(line, start, end):
            yield pii_type, match[0]
            end = start + max(match[0].rfind(" "), 0)


def _replace_pii(documents: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("The key is empty")
    fields = {"text": pa.string()} | {pii_type: pa.int64() for pii_type in FORMATS}

    @F.arrow_udf(
        "text string, " + ", ".join(f"{pii_type} long" for pii_type in FORMATS)
    )
    def rewrite(texts: pa.Array) -> pa.Array:
        def rewrite_row(text: str) -> dict | None:
            rewritten, counts = rewrite_text(text, cipher)
            return {"text": rewritten, **counts} if counts.total() else None

        rows = [rewrite_row(text.as_py()) if text.is_valid else None for text in texts]
        return pa.array(rows, pa.struct(fields))

    # Send only texts that match the prefilter to the Python UDF, and return only modified ones.
    result_col = unused_name("changed", documents)
    candidate_text = F.when(
        F.col("text").rlike(_PREFILTER_PATTERN.pattern), text_or_empty()
    )
    return (
        documents.withColumn(result_col, rewrite(candidate_text))
        .withColumn("text", F.coalesce(F.col(result_col)["text"], "text"))
        .withColumns(
            {
                f"n_{pii_type}": F.zeroifnull(F.col(result_col)[pii_type])
                for pii_type in FORMATS
            }
        )
        .drop(result_col)
    )
