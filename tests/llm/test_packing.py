"""Test token IDs against the reference tokenizer, and packing against naive best-fit decreasing."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.documents import documents, edge_case_rows, generate_text, write_corpus
from tests.support import create_df, collect_sorted_rows
from wardstar.llm import queries
from wardstar.llm.packing import assemble_sequences, pack_pieces, plan_slots
from wardstar.llm.token_ids import DEFAULT_TOKENIZER, Encoder, tokenize_into_chunks


def read_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return loads


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_deduplicated_word_encoding_matches_reference_tokenizer(name):
    definition = read_tokenizer_definition(name)
    tokenizer = Tokenizer.from_str(definition)
    encoder = Encoder(definition)
    rng = random.Random(0)
    fragments = [
        *map(chr, range(256)),
        *"    ''..İΣ𝒳ミ",
        "'s",
        "'LL",
        "word",
        "<|endoftext|>",
        "<|END",
    ]
    fragments += ["\N{COMBINING ACUTE ACCENT}", "\N{EM SPACE}", "Été", *" " * 40]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    expected = [
        packed(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert encoder.encode(pa.array(texts).cast(pa.binary())).to_pylist() == expected


@pytest.mark.parametrize("seed", range(30))
def test_histogram_based_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 65), rng.randint(1, 20)), k=300)
    loads = Counter()
    for slots in plan_slots(Counter(lengths), 64):
        for slot_index in range(slots.end_rank - slots.first_rank):
            sequence_id = slots.first_sequence + slot_index // slots.per_sequence
            offset = (
                slots.first_offset + slot_index % slots.per_sequence * slots.slot_length
            )
            assert offset == loads[sequence_id]
            loads[sequence_id] += slots.slot_length
    assert [loads[sequence_id] for sequence_id in range(len(loads))] == best_fit_loads(
        lengths, 64
    )


def test_plan_size_does_not_grow_with_chunk_count():
    histogram = {length: 10**12 // length for length in range(1, 4097)}
    assert len(plan_slots(histogram, 4096)) < 50_000


def test_query_packs_every_token_of_every_document(spread_out, tmp_path):
    duplicates = [(doc_id, generate_text(0, 700)) for doc_id in range(100, 160)]
    rows = [
        *((doc_id, generate_text(doc_id, 17 * doc_id)) for doc_id in range(100)),
        *duplicates,
        *edge_case_rows(200),
    ]
    chunks = queries.packed_pieces(spread_out, write_corpus(tmp_path, rows)).collect()

    tokenizer = Tokenizer.from_str(read_tokenizer_definition(DEFAULT_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk_tokens = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk_tokens),
                    zlib.crc32(packed(chunk_tokens)),
                )
            )
    assert Counter(tuple(chunk[:5]) for chunk in chunks) == Counter(expected)

    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        sequences[chunk.sequence_id].append(chunk)
    loads = []
    for sequence_chunks in sequences.values():
        *offsets, load = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [chunk.offset for chunk in sequence_chunks] == offsets
        loads.append(load)
    assert loads == best_fit_loads([chunk.length for chunk in chunks], 4096)


def test_assembled_sequences_preserve_chunk_order(spark):
    chunks = tokenize_into_chunks(
        documents(spark, [(1, "a b c d e"), (2, None), (3, "f")]), 4
    )
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(DEFAULT_TOKENIZER))
    a, b, c, d, e, f = tokenizer.encode("a b c d e f").ids
    assert collect_sorted_rows(assemble_sequences(pack_pieces(chunks, 5))) == [
        (0, packed([a, b, c, d, 1]), [1, 2], [0, 4]),
        (1, packed([e, 1, f, 1]), [1, 3], [0, 2]),
    ]


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    schema = "doc_id long, piece int, length long, rank string, offset string"
    packed_df = pack_pieces(create_df(spark, schema, [(1, 0, 3, "mine", "stale")]), 4)
    assert collect_sorted_rows(packed_df, "rank", "offset", "sequence_id") == [
        ("mine", 0, 0)
    ]


@pytest.mark.parametrize("length", [None, 0, 5])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            create_df(spark, "doc_id long, piece int, length long", [(1, 0, length)]), 4
        )


def test_empty_corpus(spark, tmp_path):
    assert queries.packed_pieces(spark, write_corpus(tmp_path, [])).count() == 0
