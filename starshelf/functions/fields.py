"""Column expressions for parsing fields of delimited text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
INTEGER_PATTERN = r"\A[ \t]*[+-]?[0-9]+[ \t]*\z"


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit("".join(map(chr, WHITESPACE_CODE_POINTS))))


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse ASCII digits with an optional sign and padding. Return null for invalid input or on overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))
