"""Detect secrets with fixed regex patterns and a compression-based novelty score for strings near sensitive keywords.

Names and words repeat substrings of the surrounding text or of identifiers that are common in the
corpus. Primed with both, Zstandard needs few extra bytes to encode them, but nearly one byte per
character for a random key.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.frames import select_id_and_text, ensure_parallelism
from starshelf.llm.workers import apply_text_udf, broadcast_model

# Patterns reported regardless of novelty score, in tie-breaking order. Group 1 captures the secret.
BASE_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
MIN_SECRET_CHARS = 6
NOVEL_KIND = "novel"
SECRET_KINDS = (*BASE_PATTERNS, NOVEL_KIND)

# Matches credential keywords, the username in a URL, and well-known key prefixes.
SENSITIVE_KEYWORD_PATTERN = (
    r"(?i:passw|passphrase|pwd|secret|token|key|credential|bearer|authoriz|authentic|\bauth\b|signature|session)"
    r"|://[\w.-]+:|\b(?:gh[pousr]_|xox[abps]-|[sr]k[-_]|glpat-|eyJ)"
)
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# Matches identifier components, which rarely occur in random keys.
IDENTIFIER_PATTERN = r"(?<![A-Za-z0-9])(?:[A-Za-z][a-z]{2,23}(?:[A-Z][a-z]{2,15}){0,4}|[A-Z]{4,16})(?![A-Za-z0-9])"
# Identifier components common in any codebase, as a fallback for corpora too small to learn them from.
COMMON_IDENTIFIERS = """
access account address admin api application argument attribute auth authentication authorization bucket
buffer cache callback certificate change class client cluster config configuration connection content context
controller cookie create credentials current database default delete description development directory
encrypted endpoint env environment error example exception expires factory field file format function generate
get handler header here identifier index information instance interface internal key length local location
manager message method module name network number object options output parameter password path placeholder
private process production project property provider public refresh replace request required resource response
result secret security server service session set settings signature source storage string system test timeout
token type update url user username validate value variable version your
""".split()

KEYWORD_WINDOW_CHARS = 48
PREFIX_CHARS = 6
# A random key costs one byte per character until the entropy table for its 64-character alphabet is amortized.
RANDOM_BYTES_PER_CHAR = 0.75
RANDOM_OVERHEAD_BYTES = 8
BATCH_BYTES = 4 << 20
SPANS_SQL_TYPE = "array<struct<kind: string, start: bigint, end: bigint, novelty: double, match_start: bigint>>"
SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
        "match_start": pa.int64(),
    }
)


@dataclass(frozen=True)
class NoveltyConfig:
    """Settings for novelty scoring.

    A candidate is reported if its compressed size is at least ``min_novelty`` times that of a random key,
    given ``context_chars`` of context on each side and a dictionary of the corpus's ``n_identifiers``
    most frequent identifiers.
    """

    min_novelty: float = 0.8
    context_chars: int = 1000
    n_identifiers: int = 4096


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float
    match_start: int


def _find_matching_rows(texts: pa.Array, pattern: str) -> list[int]:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    ).tolist()


class SecretScanner:
    def __init__(self, identifiers: Sequence[str], settings: NoveltyConfig):
        variants = [
            form
            for name in COMMON_IDENTIFIERS
            for form in (f"{name.upper()}_", name.title(), f"-{name}-")
        ]
        # Shorter match offsets are cheaper to encode, so put the most frequent identifiers last.
        dict_text = "".join(variants) + " ".join(reversed(identifiers))
        dictionary = zstandard.ZstdCompressionDict(
            dict_text.encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        parameters = zstandard.ZstdCompressionParameters.from_level(
            16,
            source_size=4 * settings.context_chars,
            dict_size=len(dict_text),
            min_match=3,
            write_content_size=False,
        )
        dictionary.precompute_compress(compression_params=parameters)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        self._settings = settings
        # Prefix every frame with these names: a tiny frame is stored uncompressed, so its size gives no signal.
        self._opening = "_".join(COMMON_IDENTIFIERS)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes a span adds to its context, relative to a random key of the same length.

        Other occurrences of the span are removed from the context so that they don't lower the score.
        """
        window = self._settings.context_chars
        candidate = text[start:end]
        context = f"{text[end : end + window]}\n{text[max(start - window, 0) : start]}".replace(
            candidate, ""
        )
        frame = self._opening + context
        size, baseline = (
            len(self._compressor.compress(payload.encode()))
            for payload in (frame + candidate, frame)
        )
        return (size - baseline) / min(
            len(candidate),
            RANDOM_OVERHEAD_BYTES + RANDOM_BYTES_PER_CHAR * len(candidate),
        )

    def spans(self, text: str) -> list[Span]:
        spans = [
            Span(
                kind, *match.span(1), self.novelty(text, *match.span(1)), match.start()
            )
            for kind, pattern in BASE_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= MIN_SECRET_CHARS
        ]
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span.start : span.end] = True
        spans += [
            span
            for span in self._novel_spans(text)
            if not covered[span.start : span.end].all()
        ]
        return sorted(
            spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )

    def _novel_spans(self, text: str) -> Iterator[Span]:
        keyword_re = re.compile(SENSITIVE_KEYWORD_PATTERN, re.ASCII)
        last_end = None
        for match in re.finditer(CANDIDATE_PATTERN, text):
            start, end = match.span()
            is_continuation = (
                last_end is not None
                and start - last_end <= 2
                and text[start - 1] == "\n"
            )
            if is_continuation or keyword_re.search(
                text, max(start - KEYWORD_WINDOW_CHARS, 0), start + PREFIX_CHARS
            ):
                if (
                    novelty := self.novelty(text, start, end)
                ) >= self._settings.min_novelty:
                    last_end = end
                    yield Span(NOVEL_KIND, start, end, novelty, start)

    def scan(self, texts: pa.Array) -> pa.Array:
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in _find_matching_rows(
            texts, "|".join((*BASE_PATTERNS.values(), SENSITIVE_KEYWORD_PATTERN))
        ):
            spans[row] = self.spans(texts[row].as_py())
        return pa.array(spans, pa.list_(SPAN_ARROW_TYPE))


def find_common_identifiers(
    docs: DataFrame, settings: NoveltyConfig = NoveltyConfig()
) -> list[str]:
    """Return the top identifiers near sensitive keywords, ranked by document frequency.

    An identifier must occur in at least two distinct texts.
    """

    def extract_identifiers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        identifier_re = re.compile(IDENTIFIER_PATTERN)
        for batch in batches:
            rows = _find_matching_rows(batch["text"], SENSITIVE_KEYWORD_PATTERN)
            names = []
            for row in rows:
                text = batch["text"][row].as_py()
                identifiers = set()
                window_end = 0
                for match in re.finditer(SENSITIVE_KEYWORD_PATTERN, text, re.ASCII):
                    if match.start() >= window_end:
                        window_start = max(
                            match.start() - settings.context_chars, window_end
                        )
                        window_end = match.end() + settings.context_chars
                        identifiers.update(
                            identifier_re.findall(text, window_start, window_end)
                        )
                names.append(" ".join(identifiers))
            hashes = batch["text_hash"].take(pa.array(rows, pa.int64()))
            yield pa.record_batch(
                {"text_hash": hashes, "names": pa.array(names, pa.string())}
            )

    texts = select_id_and_text(ensure_parallelism(docs)).select(
        "text", F.xxhash64("text").alias("text_hash")
    )
    names_per_text = texts.mapInArrow(
        extract_identifiers, "text_hash bigint, names string"
    )
    occurrences = names_per_text.select(
        "text_hash", F.explode(F.split("names", " ")).alias("name")
    )
    is_shared = (F.min("text_hash") < F.max("text_hash")).alias("shared")
    counts = occurrences.groupBy("name").agg(F.count("*").alias("n"), is_shared)
    return [
        row.name
        for row in counts.filter("shared")
        .orderBy(F.desc("n"), "name")
        .take(settings.n_identifiers)
    ]


def find_secrets(
    docs: DataFrame, settings: NoveltyConfig = NoveltyConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``spans`` (``kind``, ``start``, ``end``, ``novelty``) for every row.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then in
    ``SECRET_KINDS`` order; spans of different kinds may overlap. A ``novel`` span is added only if the
    fixed patterns don't fully cover it. Null or empty texts have no spans. Duplicate rows and rows
    with a null id are scanned like any other.

    ``start`` is the offset of the secret itself. Each span also has ``match_start``, the offset of the
    full match, which for an assignment is the start of the keyword.
    """
    identifiers = find_common_identifiers(docs, settings)
    get_scanner = broadcast_model(
        docs.sparkSession, lambda names: SecretScanner(names, settings), identifiers
    )
    spans = apply_text_udf(
        lambda texts: get_scanner().scan(texts), "text", SPANS_SQL_TYPE, BATCH_BYTES
    )
    return select_id_and_text(ensure_parallelism(docs)).withColumn("spans", spans)


def redact_spans(text: Column, spans: Column, mask: str = "<secret>") -> Column:
    """Replace each group of overlapping spans in the text with a single ``mask``."""

    def redact(acc: Column, span: Column) -> Column:
        gap = F.substring(
            text, (acc.done + 1).cast("int"), (span.start - acc.done).cast("int")
        )
        redacted = F.when(span.start < acc.done, acc.shown).otherwise(
            F.concat(acc.shown, gap, F.lit(mask))
        )
        return F.struct(
            redacted.alias("shown"), F.greatest(acc.done, span.end).alias("done")
        )

    def finish(acc: Column) -> Column:
        return F.concat(acc.shown, F.substr(text, (acc.done + 1).cast("int")))

    return F.aggregate(
        spans,
        F.struct(F.lit("").alias("shown"), F.lit(0).cast("bigint").alias("done")),
        redact,
        finish,
    )
