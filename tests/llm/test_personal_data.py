"""Test detection of plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.documents import documents, edge_case_rows, write_corpus
from tests.support import physical_plan, collect_sorted_rows
from wardstar.llm import queries
from wardstar.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    redact_pii,
    find_pii_spans,
)

CARD_NUMBER = "4111 1111 1111 1111"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(char) for char in candidate if char.isdigit()]
        luhn_terms = (
            digit * 2 if i % 2 else digit for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return (
                16 <= len(digits) <= 19
                and sum(d - 9 if d > 9 else d for d in luhn_terms) % 10 == 0
            )
        return kind == "email" or 8 <= len(digits) <= 15

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    matches = (
        (kind, m)
        for kind, pattern in patterns.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    fragments = [
        *"a_@..  -+()1é𝒳",
        "0",
        "255",
        "256",
        "b.c",
        "1.2",
        "+1",
        "555",
        CARD_NUMBER,
        " dot ",
        "one",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def test_plain_spans_match_reference_patterns():
    kinds = set()
    for text in random_texts(30_000):
        spans = find_pii_spans(text)
        assert [span[:3] for span in spans if not span[3]] == reference_spans(
            text
        ), text
        assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)
        kinds.update(span[0] for span in spans)
    assert kinds == set(PII_KINDS)


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "ann [at] example [dot] com"),
        ("email", "ann(AT)mail.example.org"),
        ("email", "ann dot lee at example dot com"),
        ("email", "ann  [ AT ]  example.org"),
        ("email", "made.up at gmail.example"),
        ("email", "ann @ example . com"),
        ("email", "ann_at_example_dot_com"),
        (
            "email",
            "\N{CYRILLIC SMALL LETTER A}nn\N{FULLWIDTH COMMERCIAL AT}example.com",
        ),
        ("email", f"a{ZERO_WIDTH}nn@exa{ZERO_WIDTH}{ZERO_WIDTH}mple.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "１９２．０．２．１７"),
        ("card", "Four" + " one" * 15),
        ("card", "4111 one-one-one-one 1111 𝟏𝟏𝟏𝟏"),
        ("phone", "plus one, two zero two, five five five, zero one four three"),
        ("phone", "two oh two five five five oh oh four three"),
        ("phone", "+1 202\N{EN DASH}555\N{EN DASH}٠١٤٣"),
    ],
)
def test_obfuscated_pii_spans_map_to_original_offsets(kind, disguise):
    text = ZERO_WIDTH.join(
        ["𝒳 é", " seven [dot] items; ", disguise, "; two more (at) last"]
    )
    actual = [
        (span[0], text[span[1] : span[2]], span[3]) for span in find_pii_spans(text)
    ]
    assert actual == [(kind, disguise, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at example.com at nine.",
        "No one won, so two or three left at dawn. Done.",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1 ", "a at ", "one ", "a dot ", " oh", " "]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(f"@ 1.1.1.{'9' * 5_000} dot {unit * 100_000}")
    assert time.process_time() - start_time < 10


def test_query_hashes_plain_spans_and_lists_all_spans(spark, tmp_path):
    rows = [
        *enumerate(random_texts(300)),
        *edge_case_rows(300)[:6],
        (None, CARD_NUMBER),
        (None, CARD_NUMBER),
    ]
    actual = collect_sorted_rows(
        queries.personal_data_spans(spark, write_corpus(tmp_path, rows))
    )

    def format_spans(spans) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)

    expected = []
    for doc_id, text in rows:
        plain_spans = reference_spans(text or "")
        counts = [sum(span[0] == kind for span in plain_spans) for kind in PII_KINDS]
        digest = hashlib.sha256(format_spans(plain_spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, format_spans(find_pii_spans(text or "")))
        )
    assert Counter(actual) == Counter(expected)


def test_redacts_overlapping_spans_once(spark):
    text = f"Write j\N{CYRILLIC SMALL LETTER O}e@example.com, pay with {CARD_NUMBER}."
    docs = documents(spark, [(1, text), (2, None), (3, "")])
    redacted = find_personal_data(docs).withColumn("text", redact_pii(F.col("text")))
    assert "Exchange" not in physical_plan(redacted)
    assert collect_sorted_rows(redacted, "doc_id", "text", F.size("spans")) == [
        (1, "Write <email>, pay with <card>.", 3),
        (2, None, 0),
        (3, "", 0),
    ]


def test_empty_corpus(spark, tmp_path):
    assert (
        queries.personal_data_spans(spark, write_corpus(tmp_path, [])).collect() == []
    )
