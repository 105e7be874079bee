"""Column expressions for tokenizing comments, in scripts with or without spaces between words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matching the main CJK ideograph block first avoids the slow Unicode script lookup for most characters.
_COMMON_HAN_RANGE = r"\x{4E00}-\x{9FA5}"
HAN_PATTERN = rf"[{_COMMON_HAN_RANGE}\p{{IsHan}}]"
NON_HAN_ALNUM_PATTERN = rf"[[^{_COMMON_HAN_RANGE}]&&[\p{{L}}\p{{N}}]&&[^\p{{IsHan}}]]"
# Sentinel that tokenization never produces. Adding it once per text gives term and document counts in one pass.
EVERY_TEXT = ""


def _find_all(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), group)


def terms(text: Column) -> Column:
    """Tokenize a text into terms, including duplicates. Never returns null.

    Terms are overlapping Han character bigrams, which need no dictionary, and lowercased runs of
    two or more other letters or digits.
    """
    han_bigrams = _find_all(text, f"(?=({HAN_PATTERN}{HAN_PATTERN}))", group=1)
    words = _find_all(F.lower(text), f"{NON_HAN_ALNUM_PATTERN}{NON_HAN_ALNUM_PATTERN}+")
    return F.concat(han_bigrams, words)


def extract_alnum_runs(text: Column) -> Column:
    """Extract contiguous runs of Han characters and of other letters or digits, lowercased and in order."""
    return _find_all(F.lower(text), f"{HAN_PATTERN}+|{NON_HAN_ALNUM_PATTERN}+")


def extract_han_runs(text: Column) -> Column:
    """Extract contiguous runs of two or more Han characters."""
    return _find_all(text, f"{HAN_PATTERN}{HAN_PATTERN}+")


def extract_han_windows(text: Column, width: int) -> Column:
    """Extract a window of up to ``width`` characters starting at each Han character, truncated where its run ends."""
    return _find_all(text, f"(?=({HAN_PATTERN}{{1,{width}}}+))", group=1)


def is_han(text: Column) -> Column:
    return text.rlike(rf"\A{HAN_PATTERN}+\z")


def starts_with_han(text: Column) -> Column:
    return text.rlike(rf"\A{HAN_PATTERN}")
