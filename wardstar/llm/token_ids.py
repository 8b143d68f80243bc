"""Tokenize documents with a pretrained tokenizer into bounded-length chunks of token ids."""

import os
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardstar.llm.batches import map_text_arrays

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# Batch size in bytes of text. Each distinct word is tokenized only once per batch.
_PORTION_BYTES = 40 << 20

_LATIN1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = (
    f"^(?P<letters>[{_LATIN1_LETTERS}]+)(?P<punctuation>[[:punct:]]*)$"
)

# Sample text used to check whether a tokenizer encodes each word independently.
_PROBE_TEXT = "  The cat's HAT,\tsaid\r\n\nÉloïse  (twice)... Straße costs $12.50!! "


def tokenize_into_chunks(
    docs: DataFrame,
    max_tokens: int,
    tokenizer_file: str | None = None,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the ids into chunks of `max_tokens`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and the binary `ids`. The last chunk may be shorter. Null or empty text produces one
    chunk containing only `end_id`, and duplicate rows produce duplicate chunks.

    `tokenizer_file` is a `tokenizers` JSON file and defaults to `DEFAULT_TOKENIZER` in
    `$TOKENIZER_DIR`. It is read on the driver, so executors do not need access to it.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")

    def tokenize(texts: pa.Array) -> pa.Array:
        terminated_ids = pc.binary_join_element_wise(
            Encoder(tokenizer_json).encode(texts), _pack_ids([end_id]), b""
        )
        pa.default_memory_pool().release_unused()
        return _split_into_chunks(terminated_ids, max_tokens * ID_BYTES)

    chunks = F.posexplode(
        map_text_arrays(F.col("text"), tokenize, "array<binary>", _PORTION_BYTES)
    )
    return docs.select("doc_id", chunks.alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * max_tokens).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


class Encoder:
    """Tokenizer wrapper that produces the same ids faster, without adding special tokens.

    A tokenizer that discards whitespace encodes a word the same way in any context, and about 90%
    of words are repeats, so each distinct word is encoded once. Plain words also bypass the
    tokenizer's expensive offset tracking: their letters are normalised with a lookup table and
    passed directly to its model. Falls back to encoding full texts if the two approaches disagree
    on a probe text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._spelling = {
            ord(letter): self._respell(letter) for letter in _LATIN1_LETTERS
        }
        probe = pa.array([_PROBE_TEXT])
        self._by_word = self._word_by_word(probe) == self._as_a_whole(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each UTF-8 text."""
        return self._word_by_word(texts) if self._by_word else self._as_a_whole(texts)

    def _as_a_whole(self, texts: pa.Array) -> pa.Array:
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        )
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        return pa.array(
            [_pack_ids(encoding.ids) for encoding in encodings], pa.binary()
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
        ids = _encode_distinct_values(words.values, self._words)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _words(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        letter_ids = _encode_distinct_values(
            pc.utf8_lower(letters.fill_null("")), self._letters
        )
        remainder_ids = _encode_distinct_values(
            pc.coalesce(punctuation, words), self._as_a_whole
        )
        return pc.binary_join_element_wise(letter_ids, remainder_ids, b"")

    def _letters(self, words: pa.Array) -> pa.Array:
        normalized = (word.translate(self._spelling) for word in words.to_numpy(False))
        tokenized = map(self._tokenizer.model.tokenize, normalized)
        return pa.array(
            [_pack_ids([t.id for t in tokens]) for tokens in tokenized], pa.binary()
        )

    def _respell(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer is not None:
            letter = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        return letter


def _encode_distinct_values(
    values: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


def _split_into_chunks(values: pa.BinaryArray, chunk_bytes: int) -> pa.ListArray:
    """Split each value into chunks of at most `chunk_bytes` bytes, without copying.

    `values` must be a newly built (unsliced) array of non-empty values.
    """
    lengths = pc.binary_length(values).to_numpy()
    chunk_counts = -(-lengths // chunk_bytes)
    list_offsets = np.concatenate([[0], np.cumsum(chunk_counts)])
    chunk_indices = np.arange(list_offsets[-1]) - np.repeat(
        list_offsets[:-1], chunk_counts
    )
    starts = (
        np.repeat(np.cumsum(lengths) - lengths, chunk_counts)
        + chunk_indices * chunk_bytes
    )
    offsets = pa.py_buffer(np.append(starts, lengths.sum()).astype(np.int32))
    chunks = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, offsets, values.buffers()[2]]
    )
    return pa.ListArray.from_arrays(list_offsets, chunks)


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
