"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a language's labelled reference text, its exemplar.
The number of bits needed to encode those phrases as pointers into the exemplar estimates the text's cross-entropy.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starshelf.llm.arrays import flatten_strings, lengths_to_offsets
from starshelf.llm.frames import ensure_parallelism, null_to_empty
from starshelf.llm.suffix_automaton import (
    SuffixAutomaton,
    build_automaton,
    count_phrases,
    to_lanes,
)
from starshelf.llm.words import in_char_range
from starshelf.llm.workers import apply_text_udf, broadcast_model
from starshelf.operators.ranking import top_per_group
from starshelf.session import local_frame
from starshelf.sources.versions import VersionedFolder

UNDETERMINED_LANG = "und"
MIN_SCORE = 0.5
BATCH_BYTES = 4 << 20
LETTER_PATTERN = r"\p{L}"
# Per-phrase cost on top of the position bits. Without it, a tiny exemplar would win because its pointers are short.
PHRASE_LENGTH_BITS = 8
# Softmax temperature: a language that needs this many more bits than another is treated as e times less likely.
BITS_PER_LOG_ODDS = 16
PREDICTION_SCHEMA = "lang_pred string, score double"
AUTOMATA_SCHEMA = (
    "lang string, n_bytes bigint, sources binary, labels binary, targets binary"
)


@dataclass(frozen=True)
class SamplingConfig:
    """Limits on the training sample, which also bound the model size.

    For each language, ``rows_per_language`` rows are sampled by hash, and ``excerpt_chars`` are taken from the
    middle of each, up to ``exemplar_bytes`` in total. Training fails if there are more than ``max_languages``.
    """

    rows_per_language: int = 600
    excerpt_chars: int = 500
    exemplar_bytes: int = 1 << 16
    max_languages: int = 256


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse ASCII digits, punctuation and whitespace after a word into one space."""
    data, offsets = flatten_strings(pc.utf8_lower(texts))
    in_word = in_char_range(data, "a", "z") | (data >= 0x80)
    after_word = np.append(False, in_word)
    after_word[offsets] = False
    keep_mask = in_word | after_word[:-1]
    normalized = np.where(in_word, data, np.uint8(ord(" ")))
    return normalized[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


class CrossParser:
    """Executor-side classifier holding one suffix automaton per language, sorted by language name."""

    def __init__(self, languages: list[dict]):
        self._names = pa.array(
            [language["lang"] for language in languages], pa.string()
        )
        self._phrase_bits = (
            np.log2([language["n_bytes"] for language in languages])
            + PHRASE_LENGTH_BITS
        )
        self._automata = [
            SuffixAutomaton(
                *(
                    np.frombuffer(language[field_name], np.int32)
                    for field_name in SuffixAutomaton._fields
                )
            )
            for language in languages
        ]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = normalize_texts(texts)
        lanes, lane_offsets = to_lanes(data, offsets)
        phrase_counts = np.stack(
            [
                np.diff(
                    lengths_to_offsets(count_phrases(automaton, lanes))[lane_offsets]
                )
                for automaton in self._automata
            ],
            1,
        )
        bits = phrase_counts * self._phrase_bits
        best_indices = bits.argmin(1)
        text_lengths = np.maximum(np.diff(offsets), 1)
        confidence = 1 / np.exp(
            (bits.min(1, keepdims=True) - bits) / BITS_PER_LOG_ODDS
        ).sum(1)
        match_ratio = (
            1 - phrase_counts[np.arange(len(texts)), best_indices] / text_lengths
        )
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN)
        predicted_langs = pc.if_else(
            has_letter, self._names.take(best_indices), UNDETERMINED_LANG
        )
        return pa.StructArray.from_arrays(
            [predicted_langs, pc.if_else(has_letter, confidence * match_ratio, 0.0)],
            ["lang_pred", "score"],
        )


@dataclass(frozen=True)
class LanguageModel:
    automata: list[Row] = field(repr=False)
    parser: Callable[[], CrossParser]

    @classmethod
    def of(cls, automata: DataFrame) -> "LanguageModel":
        """Build a model from a table with one automaton per language and broadcast it to the executors."""
        rows = sorted(automata.collect())
        return cls(
            rows,
            broadcast_model(
                automata.sparkSession, CrossParser, [row.asDict() for row in rows]
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        return cls.of(VersionedFolder(spark, folder).current().table("automata"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the folder's next version, so that later batches can be classified without labels."""
        VersionedFolder(spark, folder).publish(
            {"automata": local_frame(spark, self.automata, AUTOMATA_SCHEMA)}
        )

    @property
    def languages(self) -> tuple[str, ...]:
        return tuple(row.lang for row in self.automata)

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct column of ``lang_pred`` and ``score``, computed over the whole text.

        The score is the top language's normalized likelihood times the fraction of bytes that continue
        a phrase, so gibberish and unknown scripts score low. Ties are broken by language name. The result
        is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED_LANG).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        get_parser = self.parser
        return apply_text_udf(
            lambda texts: get_parser().identify(texts),
            text,
            PREDICTION_SCHEMA,
            BATCH_BYTES,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for every row; see :meth:`predict`."""
        return (
            ensure_parallelism(docs)
            .select("doc_id", self.predict().alias("found"))
            .select("doc_id", "found.*")
        )

    def accepted(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        wanted: Collection[str] = (),
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score`` in a ``wanted`` language (default: any trained language)."""
        scored = ensure_parallelism(docs).select(
            F.struct("*").alias("row"), self.predict().alias("found")
        )
        is_allowed_lang = F.col("found.lang_pred").isin(
            sorted(set(wanted or self.languages) - {UNDETERMINED_LANG})
        )
        return scored.filter(
            is_allowed_lang & (F.col("found.score") >= min_score)
        ).select("row.*")


def _sample_excerpts(docs: DataFrame, config: SamplingConfig) -> DataFrame:
    """Sample each language's excerpts by lowest row hash. Only about twice the sample size is shuffled."""
    text = null_to_empty()
    excerpt_start = F.greatest(
        F.lit(1), ((F.length(text) - config.excerpt_chars) / 2).cast("int")
    )
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"),
        F.substring(text, excerpt_start, config.excerpt_chars).alias("excerpt"),
        (F.xxhash64("doc_id", text) / 2.0**64 + 0.5).alias("lot"),
    )
    excerpts = labelled.filter(F.col("excerpt").rlike(LETTER_PATTERN))
    lang_counts = (
        excerpts.groupBy("lang")
        .agg(F.approx_count_distinct("lot"))
        .take(config.max_languages + 1)
    )
    if len(lang_counts) > config.max_languages:
        raise ValueError(f"the labels name more than {config.max_languages} languages")
    with_counts = excerpts.join(
        F.broadcast(
            local_frame(docs.sparkSession, lang_counts, "lang string, n_rows bigint")
        ),
        "lang",
    )
    candidates = with_counts.filter(
        F.col("lot") * F.col("n_rows") <= 2 * config.rows_per_language
    ).distinct()
    return top_per_group(candidates, ["lang"], ["lot"], config.rows_per_language)


def fit_language_model(
    docs: DataFrame, config: SamplingConfig = SamplingConfig()
) -> LanguageModel:
    """Train on the rows that have a ``lang`` and contain a letter. Each language's automaton is built on an executor."""

    def fit_automaton(rows: pa.Table) -> pa.Table:
        data, _ = normalize_texts(
            pc.binary_join_element_wise(
                rows.sort_by("lot")["excerpt"].unique(), "", " "
            )
        )
        exemplar = data[: config.exemplar_bytes].tobytes()
        automaton_columns = {
            name: [values.tobytes()]
            for name, values in build_automaton(exemplar)._asdict().items()
        }
        return pa.table(
            {"lang": rows["lang"][:1], "n_bytes": [len(exemplar)], **automaton_columns}
        )

    return LanguageModel.of(
        _sample_excerpts(docs, config)
        .groupBy("lang")
        .applyInArrow(fit_automaton, AUTOMATA_SCHEMA)
    )
