"""Character-level language model of the words in a corpus, stored as a fixed-size table of hashed n-gram counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starshelf.llm import exchange
from starshelf.llm.arrays import (
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from starshelf.llm.frames import ensure_parallelism, null_to_empty
from starshelf.llm.words import HASH_MULTIPLIER

NGRAM_ORDER = 5
TABLE_BITS = 21
# Smoothing pseudo-count given to the estimate of the next lower order.
PRIOR_WEIGHT = 4.0
UNSEEN_PROBABILITY = 1 / 128
BATCH_BYTES = 6 << 20
N_REDUCE_TASKS = 16
PUNCTUATION = ".,;:?\"'()[]"

# A history packs the last four symbols, one byte each. Words are padded with four leading spaces and one trailing.
SPACE_CODE = ord(" ")
WILDCARD_SYMBOL = 0xFF
HISTORY_MASK = (1 << 8 * (NGRAM_ORDER - 1)) - 1
WORD_START_HISTORY = int.from_bytes(b" " * (NGRAM_ORDER - 1))
COUNT_DTYPE = np.dtype([("count", "<f8"), ("slot", "<u4")])


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        flatten_strings(strings)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def code_points_to_symbols(code_points: np.ndarray) -> np.ndarray:
    return np.where(code_points < 128, code_points, 128 + code_points % 127).astype(
        np.uint64
    )


def _hash_to_slots(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ((ngrams & (1 << 8 * order) - 1) * HASH_MULTIPLIER >> 64 - TABLE_BITS).view(
        np.int64
    )


def compute_surprisal(counts: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the negative log probability of each n-gram's last symbol, interpolated over all orders."""
    probability = np.full(len(ngrams), UNSEEN_PROBABILITY)
    for order in range(1, NGRAM_ORDER + 1):
        ngram_counts = counts[_hash_to_slots(ngrams, order)]
        history_counts = counts[_hash_to_slots(ngrams | WILDCARD_SYMBOL, order)]
        probability = (
            np.minimum(ngram_counts, history_counts) + PRIOR_WEIGHT * probability
        ) / (history_counts + PRIOR_WEIGHT)
    return -np.log(probability)


def update_ngram_counts(counts: np.ndarray, texts: pa.Array) -> None:
    """Add the character n-grams of all alphabetic words to ``counts`` in place."""
    token_counts = pc.ascii_split_whitespace(texts).flatten().value_counts()
    words = pc.ascii_trim(pc.utf8_lower(token_counts.field("values")), PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(words)
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(
            " " * (NGRAM_ORDER - 1), words.filter(is_alpha), " ", ""
        )
    )
    symbols = code_points_to_symbols(code_points)
    ngrams_per_word = np.diff(offsets) - NGRAM_ORDER + 1
    ngrams = sum(
        np.roll(symbols, -step) << 8 * (NGRAM_ORDER - 1 - step)
        for step in range(NGRAM_ORDER)
    )
    frequencies = np.repeat(
        token_counts.field("counts").filter(is_alpha).to_numpy().astype(float),
        ngrams_per_word,
    )
    table = pa.table(
        {
            "gram": ngrams[concat_ranges(offsets[:-1], ngrams_per_word)],
            "uses": frequencies,
        }
    )
    totals = table.group_by("gram", use_threads=False).aggregate([("uses", "sum")])
    ngrams = totals["gram"].to_numpy()
    frequencies = totals["uses_sum"].to_numpy()
    for order in range(1, NGRAM_ORDER + 1):
        np.add.at(counts, _hash_to_slots(ngrams, order), frequencies)
        np.add.at(counts, _hash_to_slots(ngrams | WILDCARD_SYMBOL, order), frequencies)


def counts_to_table(counts: np.ndarray) -> pa.Table:
    """Return the nonzero counts as a sparse table with columns ``slot`` and ``n``."""
    slots = np.flatnonzero(counts)
    return pa.table(
        {"slot": slots.astype(np.int32), "n": counts[slots].astype(np.float32)}
    )


def counts_from_table(table: pa.Table) -> np.ndarray:
    counts = np.zeros(1 << TABLE_BITS, np.float32)
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    return counts


def fit_character_model(docs_df: DataFrame) -> np.ndarray:
    """Count n-grams over all texts. Partial counts are shuffled by slot and summed, so only one table is collected."""

    def to_sparse_counts(counts: np.ndarray) -> np.ndarray:
        slots = np.flatnonzero(counts)
        return np.rec.fromarrays([counts[slots], slots], COUNT_DTYPE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << TABLE_BITS)
        for batch in split_batches(batches, BATCH_BYTES):
            update_ngram_counts(counts, batch["text"])
        entries = to_sparse_counts(counts)
        yield exchange.pack_buckets(entries, entries["slot"] % N_REDUCE_TASKS)

    def merge_counts(partials: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << TABLE_BITS)
        for partial in partials:
            counts[partial["slot"]] += partial["count"]
        yield from counts_to_table(counts).to_batches()

    partials_df = (
        ensure_parallelism(docs_df)
        .select(null_to_empty().alias("text"))
        .mapInArrow(count_partition, exchange.PACKED_BUCKET_SCHEMA)
    )
    totals_df = exchange.reduce_buckets(
        partials_df, N_REDUCE_TASKS, COUNT_DTYPE, merge_counts, "slot int, n float"
    )
    return counts_from_table(totals_df.toArrow())
