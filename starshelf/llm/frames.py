"""DataFrame helpers shared by the corpus operators: input preparation, row keys and materialization."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starshelf.operators.partitioning import estimate_size_bytes
from starshelf.scratch import materialize

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
ROW_KEY_FIELD = f"row_key {ROW_KEY_TYPE}"
# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 << 20
MAX_FILTER_WORDS = 1 << 20
LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def null_to_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give every core a split. Larger inputs are returned unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if estimate_size_bytes(df) < n_cores * MIN_SPLIT_BYTES
        else df
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), null_to_empty().alias("text"))


def row_key() -> Column:
    """Build a key that identifies documents even with null or duplicate ids. Only duplicate rows share a key."""
    # Match the type of a materialized key exactly, including nullability, so joins need no cast or extra shuffle.
    return F.struct("doc_id", F.xxhash64(null_to_empty())).cast(ROW_KEY_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("row_key"), null_to_empty().alias("text"))


def join_texts(keyed_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join a materialized DataFrame to its texts on ``row_key``.

    A size-bounded bitmap of the keys filters out most non-matching texts before the shuffle. Beyond tens
    of millions of keys the bitmap saturates and becomes less selective, but the result is unaffected.
    """
    n_words = min(keyed_df.count() // 4 + 1, MAX_FILTER_WORDS)
    word = F.expr(f"pmod(xxhash64(row_key) >> 6, {n_words})")
    bit = F.expr("1L << int(xxhash64(row_key) & 63)")
    bitmap = keyed_df.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    in_bitmap = (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0)
    return texts.join(F.broadcast(bitmap), in_bitmap, "left_semi").join(
        keyed_df.hint("merge"), "row_key"
    )


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per ``row_key`` in ``keys``. Duplicates are pruned map-side, before the shuffle."""
    rows = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    deduplicated = rows.withColumn("copy", row_number).filter(F.col("copy") == 1)
    return deduplicated.join(keys.select("row_key").distinct(), "row_key").select(
        "row.*"
    )


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure writes to use small Arrow batches and delete their shuffle files on completion."""
    original_conf = {name: spark.conf.get(name) for name in LOW_FOOTPRINT_CONF}
    try:
        for name, value in LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, where it survives executor loss, and read it back."""
    with frugally(df.sparkSession):
        return materialize(df)


def total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0
