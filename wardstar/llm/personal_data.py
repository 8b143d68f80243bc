"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import map_each_text
from wardstar.llm.deobfuscation import deobfuscate

_DIGIT_PATTERN = re.compile("[0-9]")


def _is_ip_address(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(candidate: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(candidate))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(candidate: str) -> bool:
    return 8 <= len(_DIGIT_PATTERN.findall(candidate)) <= 15


# Maps each PII kind to a regex, whose first group captures the candidate, and a validator. A second
# regex alternative consumes runs that cannot start a candidate, which keeps the search linear-time.
_DETECTORS = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"), _is_ip_address),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])++)"), _is_card_number),
    "phone": (re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), _is_phone_number),
}

PII_KINDS = tuple(_DETECTORS)

# Without a country code, 10 to 15 digits still count as a phone number if all were obfuscated.
_NATIONAL_NUMBER_PATTERN = re.compile(
    r"(?<![0-9+])(?<![0-9][ -])[0-9]{10,15}(?![ -]?[0-9])"
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `spans` column with the PII found in each row's full `text`. Requires no shuffle.

    Each span has a `kind`, a `start` and an exclusive `end`, in code points of the original text.
    `disguised` is true if it was detected only after normalizing homoglyphs, invisible characters,
    spelled-out digits or a written-out "at" and "dot". Spans are sorted in `PII_KINDS` order, then
    by position, and may overlap. Null or empty texts have no spans.
    """
    return_type = (
        "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    )
    spans = map_each_text(
        F.col("text"), lambda text: find_pii_spans(_decode_utf8(text)), return_type
    )
    return docs.withColumn("spans", spans)


def redact_pii(text: Column) -> Column:
    """Replace each PII span with a placeholder for its kind, such as `<email>`. Nulls are preserved."""
    return F.when(text.isNotNull(), map_each_text(text, _redact, "string"))


def find_pii_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the kind, start and end of each PII span in `text`, and whether it was obfuscated."""
    direct_spans = set(_detect(text))
    normalized = deobfuscate(text)
    spans = set(direct_spans)
    if normalized.text != text:
        spans.update(
            (kind, *normalized.source_span(*span))
            for kind, *span in _detect(normalized.text)
        )
        number_spans = (
            normalized.source_span(*m.span())
            for m in _NATIONAL_NUMBER_PATTERN.finditer(normalized.text)
        )
        spans.update(
            ("phone", *span)
            for span in number_spans
            if not _DIGIT_PATTERN.search(text, *span)
        )
    sorted_spans = sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span))
    return [(*span, span not in direct_spans) for span in sorted_spans]


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    has_digit = _DIGIT_PATTERN.search(text)
    for kind, (pattern, is_valid) in _DETECTORS.items():
        if "@" in text if kind == "email" else has_digit:
            for match in pattern.finditer(text):
                if match[1] and is_valid(match[1]):
                    yield kind, *match.span()


def _redact(content: bytes) -> str:
    text = _decode_utf8(content)
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(find_pii_spans(text), key=lambda span: span[1]):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")
