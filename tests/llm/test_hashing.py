"""Test that tokenization matches a reference regex and that hashes cover every byte of a token."""

import random
import re
import string
from itertools import pairwise

import pyarrow as pa

from wardstar.llm.batches import chunk_slices
from wardstar.llm.hashing import ngram_buckets, tokenize

PUNCTUATION = re.escape(string.punctuation.encode())
TOKEN_PATTERN = re.compile(rb"[%s]+|[^\s%s]+" % (PUNCTUATION, PUNCTUATION))


def test_hashes_are_equal_iff_tokens_are_equal():
    rng = random.Random(0)
    fragments = [*"ab\0é \n.!", "abcdefgh", "abcdefgi", "x" * 40]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))).encode()
        for _ in range(3_000)
    ]
    tokens = tokenize(texts)
    token_bytes = [
        tokens.data[start:end] for start, end in zip(tokens.starts, tokens.ends)
    ]
    assert [token_bytes[a:b] for a, b in pairwise(tokens.bounds)] == list(
        map(TOKEN_PATTERN.findall, texts)
    )
    hashes = tokens.hashes().tolist()
    assert (
        len(set(zip(token_bytes, hashes))) == len(set(token_bytes)) == len(set(hashes))
    )


def test_bigrams_never_span_two_texts():
    text_indices, _ = ngram_buckets([b"a b c", b"", b"d"], bits=20)
    assert sorted(text_indices) == [0, 0, 0, 0, 0, 2]


def test_chunk_slices_cover_each_text_exactly_once():
    texts = pa.array([b"", b"a" * 50, b"b", b"", b"c" * 9, b"d" * 9, b""])
    assert list(chunk_slices(texts, 10)) == [slice(0, 1), slice(1, 4), slice(4, 7)]
    assert list(chunk_slices(texts[:0])) == []
