"""Tokenize full documents into token ids using a ``tokenizers`` file."""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starshelf.llm.arrays import (
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
    slice_texts_by_bytes,
)
from starshelf.llm.words import LATIN_UTF8_LEAD_BYTE, is_space, in_char_range
from starshelf.llm.workers import broadcast_model

END_ID = 1
BATCH_BYTES = 4 << 20
# The character that represents a space in byte-level vocabularies.
BYTE_LEVEL_SPACE = "Ġ"
TOKENIZER_CALL_BYTES = 32 << 10
MAX_REMEMBERED_BYTES = 40 << 20
# Fixed overhead counted for each cache chunk, so that tiny chunks cannot accumulate without bound.
CHUNK_BYTES = 32 << 10

# Tokenizer steps that never cross the boundaries from `_mark_word_starts`, with the settings required for that.
WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _supports_word_caching(config: dict) -> bool:
    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return (
            config[section].get(sequence_key, [config[section]])
            if config.get(section)
            else []
        )

    def matches_any(step: dict, supported: tuple[dict, ...]) -> bool:
        return any(settings.items() <= step.items() for settings in supported)

    def is_split_safe(token: dict) -> bool:
        is_contextual = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        return not is_contextual and not any(
            c.isspace() or c in ".," for c in token["content"]
        )

    steps = get_steps("normalizer", "normalizers") + get_steps(
        "pre_tokenizer", "pretokenizers"
    )
    return (
        any(matches_any(step, WORD_PRE_TOKENIZERS) for step in steps)
        and all(
            matches_any(step, WORD_PRE_TOKENIZERS + WORD_LOCAL_STEPS) for step in steps
        )
        and all(map(is_split_safe, config["added_tokens"]))
    )


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token starts: whitespace after a visible character, and . or , after a letter."""
    after_visible = np.zeros(len(data), bool)
    after_visible[1:] = in_char_range(data[:-1], "!", "~")
    # No whitespace character has a UTF-8 lead byte in these ranges.
    after_visible[2:] |= in_char_range(data[:-2], "\xc3", "\xdf")
    after_visible[3:] |= in_char_range(data[:-3], "\xe4", "\xef")
    starts = after_visible & is_space(data)
    punct_idx = np.flatnonzero((data[2:] == ord(".")) | (data[2:] == ord(","))) + 2
    # After this lead byte, A0 to BF encode the lowercase accented letters and the division sign (B7).
    accented = (
        (data[punct_idx - 2] == LATIN_UTF8_LEAD_BYTE)
        & (data[punct_idx - 1] >= 0xA0)
        & (data[punct_idx - 1] != 0xB7)
    )
    starts[punct_idx] = in_char_range(data[punct_idx - 1], "a", "z") | accented
    return starts


def _is_plain_word(words: pa.Array) -> np.ndarray:
    """Return a mask of the words that consist of a single space followed only by letters."""
    texts = words.view(pa.string())
    is_plain = pc.and_(
        pc.starts_with(texts, " "), pc.utf8_is_alpha(pc.utf8_slice_codeunits(texts, 1))
    )
    return is_plain.to_numpy(zero_copy_only=False)


class CachingEncoder:
    """Encoder that produces the same ids as tokenizing the full text, but only tokenizes uncached words.

    Texts are passed to the tokenizer unsplit unless it is known to encode each word independently.
    """

    def __init__(self, tokenizer_json: str, end_id: int = END_ID):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._cuts_words = _supports_word_caching(config)
        self._word_end = config["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._marks_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._marks_word[token_id] = (
                token.endswith(self._word_end)
                if self._word_end
                else token[:1] == BYTE_LEVEL_SPACE
            )
        self._end_id = end_id
        self._words = pa.chunked_array([], pa.binary())
        self._ids = pa.chunked_array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the offset of each text."""
        data, offsets = flatten_strings(texts)
        is_boundary = np.append(
            _mark_word_starts(data) if self._cuts_words else np.zeros(len(data), bool),
            True,
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        starts = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return np.insert(
            ids.values.to_numpy(), starts[1:], self._end_id
        ), starts + np.arange(len(starts))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if (
            self._words.nbytes + self._ids.nbytes + self._words.num_chunks * CHUNK_BYTES
            > MAX_REMEMBERED_BYTES
        ):
            # Frequent words are cached early, so evict the newer half.
            self._remember(self._words.num_chunks // 2, [], [])
        word_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        hit_idx = word_idx[word_idx >= 0]
        is_miss = np.ones(len(words), bool)
        is_miss[hit_idx] = False
        cached_ids = self._ids.filter(word_idx >= 0)
        miss_idx = np.flatnonzero(is_miss)
        is_plain = _is_plain_word(words.take(miss_idx)) & self._cuts_words
        plain = words.take(miss_idx[is_plain])
        others = words.take(miss_idx[~is_plain])
        encoded = [
            self._ask_together(plain[batch])
            for batch in slice_texts_by_bytes(plain, TOKENIZER_CALL_BYTES)
        ]
        encoded += [
            self._ask_library(others[batch])
            for batch in slice_texts_by_bytes(others, TOKENIZER_CALL_BYTES)
        ]
        new_words = pa.concat_arrays([plain, others])
        new_ids = pa.chunked_array(encoded, self._ids.type).combine_chunks()
        if len(new_words):
            self._remember(self._words.num_chunks, [new_words], [new_ids])
        positions = np.empty(len(words), np.int64)
        positions[
            np.concatenate((hit_idx, miss_idx[is_plain], miss_idx[~is_plain]))
        ] = np.arange(len(words))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(positions)

    def _remember(
        self, n_retained_chunks: int, words: list[pa.Array], ids: list[pa.Array]
    ) -> None:
        self._words = pa.chunked_array(
            self._words.chunks[:n_retained_chunks] + words, self._words.type
        )
        self._ids = pa.chunked_array(
            self._ids.chunks[:n_retained_chunks] + ids, self._ids.type
        )

    def _ask_together(self, plain_words: pa.Array) -> pa.ListArray:
        """Encode plain words as one text (twice as fast), or separately if the tokens don't mark word boundaries."""
        data, offsets = flatten_strings(plain_words)
        ids = self._ask_library(to_binary_array(data, offsets[[0, -1]])).values
        marker_idx = np.flatnonzero(self._marks_word[ids.to_numpy()])
        boundaries = (
            np.append(0, marker_idx + 1)
            if self._word_end
            else np.append(marker_idx, len(ids))
        )
        if (
            len(marker_idx) != len(plain_words)
            or boundaries[0] != 0
            or boundaries[-1] != len(ids)
        ):
            return self._ask_library(plain_words)
        return pa.ListArray.from_arrays(boundaries.astype(np.int32), ids)

    def _ask_library(self, words: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            words.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.uint32)
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], CachingEncoder]:
    """Read the tokenizer file on the driver and broadcast it, so that executors need no local copy."""
    return broadcast_model(
        spark, CachingEncoder, Path(tokenizer_path).read_text("utf-8"), end_id
    )
