"""DataFrame size estimation and partitioning helpers."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.session import local_frame, clone_session

# Below this much input per core, file splits alone leave cores idle.
SMALL_INPUT_BYTES_PER_CORE = 32 << 20
# Exploding text into term rows for counting and ranking takes nearly 100x its original size.
TEXT_BYTES_PER_TASK = 3 << 20
# By default AQE only splits partitions of hundreds of MB. These settings split any skewed one to about the others' size.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is accurate for stored tables and too high for most derived ones."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a large stage."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def is_small(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df)
        <= df.sparkSession.sparkContext.defaultParallelism * SMALL_INPUT_BYTES_PER_CORE
    )


def partition_count(df: DataFrame) -> int:
    """Return the partition count to use: one per core for a small DataFrame, otherwise :func:`task_count`."""
    spark = df.sparkSession
    return spark.sparkContext.defaultParallelism if is_small(df) else task_count(spark)


def text_task_count(df: DataFrame, text: str) -> int:
    """Return a task count that bounds the text per task. The text is measured because file compression ratios vary."""
    n_bytes = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(partition_count(df), math.ceil(n_bytes / TEXT_BYTES_PER_TASK))


def repartition_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """Hash-partition text rows, which are small but expensive to process, with an explicit count that AQE won't coalesce."""
    return df.repartition(text_task_count(df, text), key)


def with_shuffle_partitions(df: DataFrame, n_tasks: int) -> DataFrame:
    """Make downstream joins and aggregations use at least ``n_tasks`` shuffle partitions, if that exceeds the core count.

    Unlike a repartition, this preserves the partial aggregation that shrinks hot keys before a shuffle. The
    result belongs to a cloned session, so materialize anything derived from it and read that in the original session.
    """
    spark = df.sparkSession
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return df
    settings = {
        "spark.sql.shuffle.partitions": str(max(n_tasks, task_count(spark))),
        # AQE coalesces partitions by compressed size, which is a poor proxy for an aggregation's memory use.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    # A union inherits the session of its first DataFrame.
    return local_frame(clone_session(spark, settings), [], df.schema).union(df)


def with_skew_join(df: DataFrame, n_tasks: int) -> DataFrame:
    """Like :func:`with_shuffle_partitions`, but configure AQE to split skewed join partitions, which needs no sampling."""
    spark = df.sparkSession
    settings = {
        **SKEW_JOIN_SETTINGS,
        "spark.sql.shuffle.partitions": str(max(n_tasks, task_count(spark))),
    }
    return local_frame(clone_session(spark, settings), [], df.schema).union(df)


def force_repartition(df: DataFrame, key: str) -> DataFrame:
    """Repartition compute-heavy rows, even after a join on ``key``, where Spark would otherwise coalesce the partitions."""
    return df.repartition(partition_count(df), F.xxhash64(key))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores. A large one already has enough splits and is not shuffled."""
    if is_small(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
    return df


def hash_bucket(columns: Sequence[Column | str], n_buckets: Column) -> Column:
    """Return a deterministic bucket number, so that a retried task assigns rows to the same buckets."""
    return F.pmod(F.xxhash64(*columns), n_buckets).cast("int")
