"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.session import local_frame

SYLLABLES = {
    "north": ["ka", "ti", "ru", "mo", "sen", "ja", "ku", "ri"],
    "south": ["blé", "gno", "dou", "phi", "lè", "vo", "ça", "eu"],
    "east": ["да", "ни", "ско", "ва", "ле", "тру", "ми", "жо"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row row_key digest rank score found spans ids length start offset group node block count copy kept
    text_hash piece payload header size hash toxic lot item question answer word bits _salt _row""".split()


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"edit{seed}x{edit}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty text, duplicate rows and ids, extreme ids, unusual characters and very long text."""
    duplicate_text = generate_text(901, 120)
    null_id_text = generate_text(902, 120)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n"),
        (9003, "42 -- 17"),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9004, generate_text(903, 120)),
        (None, null_id_text),
        (9005, null_id_text.upper()),
        (None, generate_text(904, 120)),
        (None, None),
        (-(2**63), "ÉTÉ été Straße\x00 ΟΔΟΣ. İ KK é   x　 漢字, 😀  end "),
        (2**63 - 1, "it's we'll  <|endoftext|> a.b,c...\n\n d\x85 \x1c x" + "y" * 3000),
        (9006, generate_text(905, 40_000)),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a DataFrame from the rows, adding ``CONFLICTING_COLUMNS`` to expose column name collisions."""
    df = local_frame(spark, rows, schema)
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
