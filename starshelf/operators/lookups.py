"""Skew-aware joins of large DataFrames to lookup tables that have one row per key."""

import math
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.operators.partitioning import (
    get_broadcast_threshold,
    fits_broadcast,
    hash_bucket,
    task_count,
)
from starshelf.scratch import materialize
from starshelf.session import local_frame

SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows than this are too small to cause a straggler task.
MIN_SAMPLED_ROWS = 10
MAX_HOT_KEYS = 10_000
# Salt bucket size as a fraction of an average partition, small enough that two buckets can share a task.
SALT_FRACTION = 1 / 4
# In-memory size of a term table row, excluding the term itself.
TERM_ROW_BYTES = 48


def sample_for_skew_detection(rows: DataFrame) -> DataFrame:
    """Return the sample of rows used to detect hot keys."""
    return rows.sample(SAMPLE_FRACTION, seed=1)


class Lookup:
    """Joins one DataFrame to any number of lookup tables on the same join key.

    A table within the broadcast threshold is broadcast. Otherwise both sides are shuffled with salting:
    each hot key's rows are spread over several tasks, and its lookup row is replicated to all of them.

    Inside a ``with`` block the shuffled rows are cached, so an iterative job shuffles only the lookup tables.
    """

    def __init__(
        self, rows: DataFrame, on: str | Sequence[str], sample: DataFrame | None = None
    ):
        """Pass ``sample`` to replace :func:`sample_for_skew_detection` when ``rows`` is expensive to recompute."""
        self._rows = rows
        self._keys = [on] if isinstance(on, str) else list(on)
        self._sample = sample
        self._keep_rows = False
        self._dealt_rows: DataFrame | None = None

    def __enter__(self) -> "Lookup":
        self._keep_rows = True
        return self

    def __exit__(self, *_) -> None:
        if self._dealt_rows is not None:
            self._dealt_rows.unpersist()

    def join(
        self, table: DataFrame, how: str = "inner", sized_like: DataFrame | None = None
    ) -> DataFrame:
        """Join to ``table`` with an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

        If ``table`` is not materialized, pass a materialized table with the same keys and columns as
        ``sized_like`` to estimate its size.
        """
        if fits_broadcast(table if sized_like is None else sized_like):
            return self._rows.join(F.broadcast(table), self._keys, how)
        return self._join_dealt(self._copies(table), how)

    def shuffle_join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Force a sort-merge join, for a table that may be far larger in memory than on disk."""
        return self._join_dealt(self._copies(table).hint("merge"), how)

    def _copies(self, table: DataFrame) -> DataFrame:
        exploded_salt = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias(
            "_salt"
        )
        return self._partitioned(
            self._with_salts(table).select(*table.columns, exploded_salt)
        )

    def _join_dealt(self, replicated_table: DataFrame, how: str) -> DataFrame:
        return (
            self._dealt()
            .join(replicated_table, [*self._keys, "_salt"], how)
            .drop("_salt")
        )

    @cached_property
    def _hot_keys(self) -> DataFrame:
        """Up to ``MAX_HOT_KEYS`` hot keys, with the number of salt buckets that each needs."""
        spark = self._rows.sparkSession
        sample = (
            (
                sample_for_skew_detection(self._rows)
                if self._sample is None
                else self._sample
            )
            .select(*self._keys)
            .dropna()
        )
        # The empty grouping set gives the total sample size, which sorts first.
        counts = sample.groupingSets([self._keys, []], *self._keys).count()
        top_counts = (
            counts.filter(F.col("count") >= MIN_SAMPLED_ROWS)
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        bucket_size = (
            SALT_FRACTION * top_counts[0]["count"] / task_count(spark)
            if top_counts
            else 0
        )
        hot_keys = [
            (*key, math.ceil(n / bucket_size))
            for *key, n in top_counts
            if key[0] is not None and n > bucket_size
        ]
        return local_frame(
            spark, hot_keys, sample.withColumn("_salts", F.lit(1)).schema
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self._hot_keys), self._keys, "left").fillna(
            1, ["_salts"]
        )

    def _partitioned(self, salted: DataFrame) -> DataFrame:
        return salted.repartition(task_count(salted.sparkSession), *self._keys, "_salt")

    def _dealt(self) -> DataFrame:
        if self._dealt_rows is None:
            # Null keys never match, so they can be spread over all partitions.
            has_null_key = F.greatest(F.lit(False), *map(F.isnull, self._keys))
            n_salts = F.when(
                has_null_key, task_count(self._rows.sparkSession)
            ).otherwise(F.col("_salts"))
            # Hash the source partition ID too, so that exact duplicates do not all get the same salt.
            salt = hash_bucket([*self._rows.columns, F.spark_partition_id()], n_salts)
            salted = self._with_salts(self._rows).select(
                *self._rows.columns, salt.alias("_salt")
            )
            if self._keep_rows:
                salted = (
                    self._partitioned(salted)
                    .sortWithinPartitions(*self._keys, "_salt")
                    .persist()
                )
            self._dealt_rows = salted
        return self._dealt_rows


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join rows with possibly skewed keys to a table that has one row per key; see :class:`Lookup`."""
    return Lookup(rows, on, sample).join(table, how)


def join_costly(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`join_lookup`, but computes ``rows`` only once by materializing it if skew detection is needed."""
    return join_lookup(
        rows if fits_broadcast(table) else materialize(rows), table, on, how
    )


def join_lists(
    rows: DataFrame,
    list_table: DataFrame,
    on: str,
    bytes_per_list: int,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`join_lookup`, for a materialized table of lists.

    Size is estimated from the row count, because similar lists compress too well for file size to be useful.
    """
    if list_table.count() * bytes_per_list <= get_broadcast_threshold(
        rows.sparkSession
    ):
        return rows.join(F.broadcast(list_table), on, how)
    return Lookup(rows, on).shuffle_join(list_table, how)


def _select_hot_terms(table: DataFrame) -> DataFrame | None:
    """Select the terms with the most ``uses`` that fit the broadcast threshold, using log2 buckets to avoid a sort."""
    threshold = get_broadcast_threshold(table.sparkSession)
    if threshold < 0:
        return None
    frequency_bucket = F.floor(F.log2(F.col("uses") + 1.0))
    bucket_sizes = (
        table.groupBy(frequency_bucket)
        .agg(F.sum(F.octet_length("term") + TERM_ROW_BYTES))
        .collect()
    )
    bucket_sizes.sort(reverse=True)
    hot_buckets = [
        bucket
        for (bucket, _), total in zip(
            bucket_sizes, accumulate(size for _, size in bucket_sizes)
        )
        if total <= threshold
    ]
    return (
        table.filter(frequency_bucket >= hot_buckets[-1]).drop("uses")
        if hot_buckets
        else None
    )


def join_terms(
    rows: DataFrame, table: DataFrame, on: Sequence[str] = ("term",)
) -> DataFrame:
    """Left-join term occurrences to a term table with a ``uses`` count, computing ``rows`` only once.

    A few terms make up most of any text. If the table is too large to broadcast, its most frequent
    terms are still broadcast, that join is materialized, and only the rows with rare terms are shuffled.
    """
    keys, lookup_table = list(on), table.drop("uses")
    hot_terms = None if fits_broadcast(lookup_table) else _select_hot_terms(table)
    if hot_terms is None:
        return join_costly(rows, lookup_table, keys, "left")
    joined = materialize(
        rows.join(
            F.broadcast(hot_terms.withColumn("_common", F.lit(True))), keys, "left"
        )
    )
    unmatched = joined.filter(F.isnull("_common")).select(*rows.columns)
    return (
        joined.filter("_common")
        .drop("_common")
        .unionByName(join_lookup(unmatched, lookup_table, keys, "left"))
    )
