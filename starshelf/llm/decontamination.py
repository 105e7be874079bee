"""Benchmark decontamination: BM25 retrieval over document passages, followed by n-gram overlap verification.

Benchmark items are indexed in sections. Documents are queried in passages of twice that length with
50% overlap, so every occurrence of a section is fully contained in some passage. Terms are word
bigrams, ignoring case and punctuation. A section's BM25 score is normalized by the score of its own
text, so a single threshold works for items of any length.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starshelf.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_batches,
)
from starshelf.llm.block_max_wand import BlockMaxIndex
from starshelf.llm.frames import (
    ROW_KEY_FIELD,
    select_keyed_texts,
    ensure_parallelism,
    null_to_empty,
    row_key,
    stored,
    total,
)
from starshelf.llm.words import hash_ngrams, hash_alnum_tokens
from starshelf.llm.workers import broadcast_model
from starshelf.operators.lookups import join_lookup

WORDS_PER_TERM = 2
MAX_TERMS_PER_SECTION = 64
K1, B = 1.2, 0.75
SCORE_SCALE = 1 << 20
BATCH_BYTES = 2 << 20
# Group 1 captures the question: everything through the last answer label, or else the last question mark.
QUESTION_PATTERN = r"(?is)^(.*\banswer\s*:|.*[?？]|.*)"
LEAKS_SCHEMA = f"{ROW_KEY_FIELD}, item_id bigint, bm25_share double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for retrieving and verifying leaked benchmark items.

    A passage retrieves every section whose normalized score is at least ``min_bm25_share``. A word of a
    retrieved item is covered if it is part of an n-gram of ``gram_words`` words that also occurs near the
    match in the document. The item is a leak if at least ``min_overlap`` of its question, or of the whole
    item, is covered, and at least ``min_words`` words are covered (all of them, for a shorter item). Items
    with fewer than ``gram_words`` words could match by chance and are never reported.

    Each index holds about ``index_bytes`` of items. A larger benchmark needs one corpus scan per index.
    """

    min_bm25_share: float = 0.3
    gram_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8
    index_bytes: int = 8 << 20


def normalize_benchmark(benchmark: DataFrame) -> DataFrame:
    """Return distinct ``item_id``, ``question`` and ``answer`` rows, splitting the ``text`` column if present."""
    if "text" in benchmark.columns:
        question = F.regexp_extract(null_to_empty(), QUESTION_PATTERN, 1)
        answer = F.substr(null_to_empty(), F.length(question) + 1)
    else:
        question = null_to_empty("question")
        answer = null_to_empty("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        question.alias("question"),
        answer.alias("answer"),
    )
    return items.distinct()


def _terms(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(np.diff(offsets) - WORDS_PER_TERM + 1, 0)
    return hash_ngrams(words, WORDS_PER_TERM)[concat_ranges(offsets[:-1], counts)].view(
        np.int64
    ), lengths_to_offsets(counts)


def _extract_section_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each item into the fewest possible equal-length sections and emit one row per term occurrence."""
    for batch in split_batches(batches, BATCH_BYTES):
        terms, offsets = _terms(*hash_alnum_tokens(batch["text"]))
        rows = offsets_to_parent_indices(offsets)
        sizes = np.diff(offsets)[rows]
        sections = (
            (np.arange(len(terms)) - offsets[rows])
            * -(-sizes // MAX_TERMS_PER_SECTION)
            // sizes
        )
        yield pa.record_batch(
            {"item": batch["item"].take(rows), "section": sections, "term": terms}
        )


def build_bm25_postings(items: DataFrame) -> DataFrame:
    """Compute the normalized BM25 ``impact`` per ``item``, ``section`` and ``term``, using statistics of all items."""
    texts = items.select("item", F.concat_ws(" ", "question", "answer").alias("text"))
    occurrences = texts.mapInArrow(
        _extract_section_terms, "item bigint, section bigint, term bigint"
    )
    term_counts = stored(
        occurrences.groupBy("item", "section", "term").agg(F.count("*").alias("tf"))
    )
    n_sections, n_terms = term_counts.agg(
        F.count_distinct("item", "section"), F.sum("tf")
    ).first()
    section_window = Window.partitionBy("item", "section")
    doc_freq, tf = F.count("*"), F.col("tf")
    idf = term_counts.groupBy("term").agg(
        F.log1p((n_sections - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    relative_length = F.sum(tf).over(section_window) * n_sections / (n_terms or 1)
    score = F.col("idf") * tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_length))
    impact = F.ceil(
        SCORE_SCALE * F.col("score") / F.sum("score").over(section_window)
    ).alias("impact")
    return (
        join_lookup(term_counts, idf, "term")
        .withColumn("score", score)
        .select("item", "section", "term", impact)
    )


def _count_covered_words(
    words: np.ndarray, context: np.ndarray, gram_words: int
) -> int:
    if not (n := min(gram_words, len(words))):
        return 0
    is_shared = pc.is_in(
        hash_ngrams(words, n), value_set=pa.array(hash_ngrams(context, n))
    ).to_numpy(zero_copy_only=False)
    return np.count_nonzero(np.convolve(is_shared, np.ones(n)))


class LeakFinder:
    """Executor-side index over a shard of benchmark items, which must be sorted by ``item``."""

    def __init__(self, items: pa.Table, postings: pa.Table, overlap: OverlapConfig):
        item, section, term, impact = (column.to_numpy() for column in postings.columns)
        keys, section_ids = np.unique(
            np.searchsorted(items["item"].to_numpy(), item) << 32 | section,
            return_inverse=True,
        )
        self._index = BlockMaxIndex(term, section_ids, impact)
        self._item_of = keys >> 32
        self._parts = [
            hash_alnum_tokens(items[part].combine_chunks())
            for part in ("question", "answer")
        ]
        self._ids = items["item_id"].combine_chunks()
        self._overlap = overlap

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Query every passage and map each (row, item) pair to the start offsets and scores of its matches."""
        terms, term_offsets = _terms(words, offsets)
        list_ids = self._index.lists_of(terms)
        known_positions = np.flatnonzero(list_ids >= 0)
        rows = np.searchsorted(term_offsets, known_positions, "right") - 1
        stride_index = (known_positions - term_offsets[rows]) // MAX_TERMS_PER_SECTION
        # Passages are keyed by start offset. A term belongs to the one starting in its stride and the previous one.
        passages = [
            offsets[rows] + np.maximum(stride_index - lag, 0) * MAX_TERMS_PER_SECTION
            for lag in (0, 1)
        ]
        pairs = distinct(
            np.concatenate(passages) << 32 | np.tile(list_ids[known_positions], 2)
        )
        threshold = max(math.ceil(self._overlap.min_bm25_share * SCORE_SCALE), 1)
        starts, section_ids, scores = self._index.search(
            pairs >> 32, pairs & 0xFFFFFFFF, threshold
        ).T
        candidates = defaultdict(list)
        rows = np.searchsorted(offsets, starts, "right") - 1
        for row, item, *hit in zip(rows, self._item_of[section_ids], starts, scores):
            candidates[row, item].append(hit)
        return candidates

    def _verify(self, item: int, context: np.ndarray) -> list[float | None] | None:
        """Return the question and answer overlap ratios (None for an empty part), or None if there is no leak."""
        config = self._overlap
        parts = [
            words[offsets[item] : offsets[item + 1]] for words, offsets in self._parts
        ]
        covered = [
            _count_covered_words(part, context, config.gram_words) for part in parts
        ]
        ratios = [
            n / len(part) if len(part) else None for n, part in zip(covered, parts)
        ]
        n_words = sum(map(len, parts))
        has_enough_words = sum(covered) >= max(
            config.gram_words, min(config.min_words, n_words)
        )
        return (
            ratios
            if has_enough_words
            and max(ratios[0] or 0, sum(covered) / n_words) >= config.min_overlap
            else None
        )

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words, offsets = hash_alnum_tokens(batch["text"])
        rows, items, metrics = [], [], []
        for (row, item), hits in self._retrieve(words, offsets).items():
            starts, scores = zip(*hits)
            item_length = sum(
                part_offsets[item + 1] - part_offsets[item]
                for _, part_offsets in self._parts
            )
            start = min(starts) - item_length
            end = max(starts) + 2 * MAX_TERMS_PER_SECTION + item_length
            if ratios := self._verify(
                item, words[max(start, offsets[row]) : min(end, offsets[row + 1])]
            ):
                rows.append(row)
                items.append(item)
                metrics.append((min(max(scores) / SCORE_SCALE, 1), *ratios))
        names = ("bm25_share", "question_overlap", "answer_overlap")
        metric_columns = {
            name: pa.array([values[i] for values in metrics], pa.float64())
            for i, name in enumerate(names)
        }
        keys = batch["row_key"].take(np.array(rows, int))
        ids = self._ids.take(np.array(items, int))
        return pa.record_batch({"row_key": keys, "item_id": ids, **metric_columns})


def _find_leaks_by_row_key(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    items = stored(
        normalize_benchmark(benchmark).withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    postings = build_bm25_postings(items)
    n_shards = (
        total(items, F.octet_length("question") + F.octet_length("answer") + 1)
        // overlap.index_bytes
        + 1
    )

    def search_shard(shard_id: int) -> DataFrame:
        in_shard = F.pmod(F.xxhash64("item"), n_shards) == shard_id
        tables = (
            items.filter(in_shard).toArrow().sort_by("item"),
            postings.filter(in_shard).toArrow(),
        )
        get_finder = broadcast_model(
            docs.sparkSession, lambda *args: LeakFinder(*args, overlap), *tables
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                get_finder().leaks(batch)
                for batch in split_batches(batches, BATCH_BYTES)
            )

        return stored(
            select_keyed_texts(ensure_parallelism(docs)).mapInArrow(
                search_batches, LEAKS_SCHEMA
            )
        )

    return reduce(DataFrame.union, map(search_shard, range(n_shards)))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document and leaked item: ``doc_id``, ``item_id``, ``bm25_share`` and both overlap ratios.

    ``benchmark`` must have ``item_id`` and either ``text`` or ``question`` and ``answer``. Null or empty
    texts and items never match. Duplicate items count once, while duplicate documents each get their own rows.
    """
    leaks = _find_leaks_by_row_key(docs, benchmark, overlap)
    return leaks.select("row_key.doc_id", *leaks.columns[1:])


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """For each input row, return ``doc_id``, ``contaminated``, the sorted ``item_ids`` from :func:`find_leaks`,
    and their maximum ``question_overlap`` and ``answer_overlap``, which default to 0.
    """
    overlap_cols = ["question_overlap", "answer_overlap"]
    items = F.sort_array(F.collect_set("item_id")).alias("items")
    leaks = (
        _find_leaks_by_row_key(docs, benchmark, overlap)
        .groupBy("row_key")
        .agg(items, *(F.max(c).alias(c) for c in overlap_cols))
    )
    joined = (
        docs.select(row_key().alias("row_key"))
        .join(stored(leaks), "row_key", "left")
        .fillna(0.0, overlap_cols)
    )
    item_ids = F.coalesce("items", F.array()).alias("item_ids")
    return joined.select(
        "row_key.doc_id",
        F.isnotnull("items").alias("contaminated"),
        item_ids,
        *overlap_cols,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows for which :func:`find_leaks` reports no leak, with all their columns."""
    rows = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    return rows.join(
        _find_leaks_by_row_key(docs, benchmark, overlap), "row_key", "left_anti"
    ).select("row.*")
