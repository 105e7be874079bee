"""Vectorized tokenization of text batches into 64-bit word hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starshelf.llm.arrays import sliding_uint64, flatten_strings, mask_to_spans, mix64

# Hashing is vectorized for words up to this many bytes; longer words are hashed individually.
SHORT_WORD_BYTES = 32
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
LATIN_UTF8_LEAD_BYTE = 0xC3


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * HASH_MULTIPLIER
    pending = slice(None)
    for offset in range(0, SHORT_WORD_BYTES, 8):
        chunk = (
            windows[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = np.flatnonzero(lengths > offset + 8)
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def _hash_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = mask_to_spans(word_mask, offsets)
    return _hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | in_char_range(data, "\t", "\r")


def hash_whitespace_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A to Z, split on ASCII whitespace, and return the token hashes and each text's offset into them."""
    data, offsets = flatten_strings(pc.ascii_lower(texts))
    return _hash_words(data, offsets, ~is_space(data))


def _normalize_word_boundaries(texts: pa.Array) -> pa.Array:
    """Replace non-ASCII punctuation with spaces and pad Han characters. Plain Latin texts skip the slow regexes."""
    data, offsets = flatten_strings(texts)
    needs_regex = np.zeros(len(texts), bool)
    lead_byte_idx = np.flatnonzero((data >= 0xC0) & (data != LATIN_UTF8_LEAD_BYTE))
    needs_regex[np.searchsorted(offsets, lead_byte_idx, "right") - 1] = True
    if not needs_regex.any():
        return texts
    cleaned = pc.replace_substring_regex(
        texts.filter(needs_regex), r"[^\p{L}\p{M}\p{N}\x00-\x7F]+", " "
    )
    return pc.replace_with_mask(
        texts, needs_regex, pc.replace_substring_regex(cleaned, r"\p{Han}", r" \0 ")
    )


def hash_alnum_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`hash_whitespace_tokens`, for case-insensitive alphanumeric runs. Each Han character is a token."""
    data, offsets = flatten_strings(_normalize_word_boundaries(pc.utf8_lower(texts)))
    sharp_s = np.flatnonzero(
        (data[:-1] == LATIN_UTF8_LEAD_BYTE) & (data[1:] == "ß".encode()[1])
    )
    data = data.copy()
    data[sharp_s] = data[sharp_s + 1] = ord("s")
    return _hash_words(
        data,
        offsets,
        in_char_range(data, "a", "z") | in_char_range(data, "0", "9") | (data >= 0x80),
    )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each n-gram of ``n`` consecutive words."""
    count = max(len(word_hashes) - n + 1, 0)
    ngrams = word_hashes[:count].copy()
    for offset in range(1, n):
        ngrams *= HASH_MULTIPLIER
        ngrams += word_hashes[offset : offset + count]
    return mix64(ngrams)
