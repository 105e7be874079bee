import json
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starshelf.llm import packing, token_records, tokens
from starshelf.llm.queries import PACKING_TOKENIZER, RECORD_TOKENIZER
from tests import support
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"ab sA.,'1\n\té×́  　\x85\x1c漢😀Σ", "'s", " a", "÷İ", "  ", "<|endoftext|>"]
)
ROWS = [
    *((i * 7 % 101, generate_text(i, i * 3)) for i in range(100)),
    *edge_case_rows(),
]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_to_lists(
    encoder: tokens.CachingEncoder, texts: list[str]
) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module", params=[RECORD_TOKENIZER, PACKING_TOKENIZER])
def both_ways(request) -> tuple[Tokenizer, tokens.CachingEncoder]:
    tokenizer_json = Path(tokens.resolve_tokenizer_path(request.param)).read_text(
        "utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), tokens.CachingEncoder(tokenizer_json)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_caching_encoder_matches_reference_tokenizer(both_ways, texts):
    tokenizer, encoder = both_ways
    assert encode_to_lists(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(both_ways, monkeypatch):
    tokenizer, encoder = both_ways
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 100)
    for seed in range(5):
        assert encode_to_lists(encoder, [generate_text(seed, 200)]) == [
            reference_token_ids(tokenizer, generate_text(seed, 200))
        ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(tokens.resolve_tokenizer_path(PACKING_TOKENIZER)).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "One,two.\nthree"
    tokenizer_json = json.dumps(config)
    assert encode_to_lists(tokens.CachingEncoder(tokenizer_json), [text]) == [
        reference_token_ids(Tokenizer.from_str(tokenizer_json), text)
    ]


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory) -> token_records.TokenRecords:
    records_dir = str(
        tmp_path_factory.mktemp("records") / "a folder with 100% odd name"
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        tokenizer_path = tokens.resolve_tokenizer_path(RECORD_TOKENIZER)
        return token_records.write_token_records(
            make_documents_df(spark, ROWS), records_dir, tokenizer_path
        )


def test_records_round_trip_in_doc_id_order(records):
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(RECORD_TOKENIZER))
    actual = sorted(records.read().collect(), key=lambda row: row.start)
    assert records.shards().count() > 1
    assert to_multiset((row.doc_id, row.ids) for row in actual) == to_multiset(
        (i, pack_token_ids(reference_token_ids(tokenizer, t))) for i, t in ROWS
    )
    assert [row.doc_id for row in actual] == sorted(
        (i for i, _ in ROWS), key=lambda i: (i is not None, i)
    )
    assert [row.start for row in actual] == np.cumsum(
        [0, *(len(row.ids) // 4 for row in actual[:-1])]
    ).tolist()


def test_read_shuffled_returns_deterministic_permutation_per_seed(records):
    first, same_seed, other_seed = (
        records.read_shuffled(seed).select("doc_id", "ids").collect()
        for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert (
        to_multiset(first)
        == to_multiset(other_seed)
        == to_multiset(records.read().select("doc_id", "ids"))
    )


def test_read_ignores_orphan_file_from_failed_task(records):
    Path(records.folder, "records", "shard-00000000-lost.rec").write_bytes(
        b"half a record"
    )
    assert records.read().count() == len(ROWS)


def test_record_framing_matches_documented_format():
    framed = token_records.frame_record(7, np.array([70_000, 1], np.uint32))
    body = struct.pack("<q?BII", 7, True, 4, 70_000, 1)
    crc = zlib.crc32(body)
    assert framed[:8] == struct.pack("<Q", len(body)) and framed[12:-4] == body
    assert framed[-4:] == struct.pack(
        "<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32
    )
    assert token_records.read_record(pa.BufferReader(framed)) == (
        7,
        pack_token_ids([70_000, 1]),
    )


def test_read_record_detects_truncation_and_bit_flips():
    framed = token_records.frame_record(7, np.array([5, 6, 1], np.uint32))
    for offset in range(len(framed)):
        for corrupted in (
            framed[:offset],
            framed[:offset] + bytes([framed[offset] ^ 1]) + framed[offset + 1 :],
        ):
            with pytest.raises(token_records.CorruptRecordError):
                token_records.read_record(pa.BufferReader(corrupted))


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_plan_patterns_matches_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 32:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    patterns = packing.plan_patterns(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.n_packs for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.n_packs)
    ) == sorted(pack_sizes)


def test_pattern_count_stays_bounded_for_trillions_of_pieces():
    patterns = packing.plan_patterns(
        {length: 10**9 + length**2 for length in range(1, 2049)}, 2048
    )
    assert len(patterns) <= 3 * 2048


def test_plan_patterns_rejects_pieces_exceeding_capacity():
    with pytest.raises(ValueError):
        packing.plan_patterns({33: 1}, 32)


def test_packed_sequences_contain_every_token_exactly_once(spark):
    tokenizer_path = tokens.resolve_tokenizer_path(PACKING_TOKENIZER)
    capacity = 256
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = [*ROWS, *[(500, generate_text(1, 20))] * 60]
    assigned_df = packing.assign_pieces_to_sequences(
        packing.tokenize_into_pieces(
            make_documents_df(spark, rows), tokenizer_path, capacity
        ),
        capacity,
    )
    tokenized_docs = [
        (doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows
    ]
    assert to_multiset(
        assigned_df.select("doc_id", "start", "doc_tokens", "ids")
    ) == to_multiset(
        (doc_id, start, len(ids), pack_token_ids(ids[start : start + capacity]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), capacity)
    )

    sequences = defaultdict(bytes)
    for piece in assigned_df.orderBy("offset").collect():
        assert (4 * piece.offset, 4 * piece.length) == (
            len(sequences[piece.sequence_id]),
            len(piece.ids),
        )
        sequences[piece.sequence_id] += piece.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 4 * capacity
    assert sum(len(ids) for _, ids in tokenized_docs) > 0.98 * capacity * len(sequences)

    for sequence in packing.assemble_sequences(
        assigned_df, capacity, pad_id=9
    ).collect():
        n_tokens = sum(sequence.lengths)
        padding = [9] * (0 if n_tokens.bit_count() == 1 else capacity - n_tokens)
        assert sequence.ids == sequences.pop(sequence.sequence_id) + pack_token_ids(
            padding
        )
    assert not sequences
