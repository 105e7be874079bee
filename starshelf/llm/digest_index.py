"""Exact deduplication against a persistent index of text digests, implemented in pure Spark SQL."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.llm.digest_table import DigestTable
from starshelf.llm.frames import (
    filter_by_row_keys,
    ensure_parallelism,
    null_to_empty,
    row_key,
    stored,
)
from starshelf.operators.lookups import SALT_FRACTION
from starshelf.operators.partitioning import task_count


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the text after lowercasing ASCII letters only."""
    # `lower` is much faster than `translate`, but the two are only equivalent on ASCII text.
    is_ascii = F.octet_length(text) == F.length(text)
    ascii_lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(
        F.sha2(F.when(is_ascii, F.lower(text)).otherwise(ascii_lowered), 256)
    )


def _join_dedup_results(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Join rows to their results, broadcasting hot digests to avoid skew. There can only be a few of those per task."""
    skew_threshold = SALT_FRACTION * rows.count() / task_count(rows.sparkSession)
    hot_results = F.broadcast(results.filter(F.col("group_size") > skew_threshold))
    return (
        rows.join(hot_results, "digest", "left_anti")
        .join(results, "digest")
        .unionByName(rows.join(hot_results, "digest"))
    )


class DigestIndex:
    """An index with one ``digest`` and ``keep_id`` row per distinct text seen, bucketed and sorted by digest.

    Each incoming batch is shuffled into the same buckets and sort-merge joined, so the index is never
    shuffled or rewritten, regardless of its size. The bucket count is fixed when the path is first used;
    use :meth:`compacted` to rebucket an index that has outgrown it. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        self.table = DigestTable(spark, path, "keep_id BIGINT", n_buckets)

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new texts to the index and return the deduplication result for each row.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of identical texts in this batch),
        ``kept`` and ``text_sha256``. A text that is already indexed keeps its original document. Among new
        duplicates, the largest ``doc_id`` is kept, and a null id only if there is no other. Exactly one
        copy of a duplicate row is kept. Null text is treated as empty. The operation is idempotent:
        retrying a batch, e.g. after a failure, leaves the index unchanged and returns the same result.
        """
        hex_digest = F.lower(F.hex("digest")).alias("text_sha256")
        return self._decide(docs).select(
            "row_key.doc_id", "keep_id", "group_size", "kept", hex_digest
        )

    def new_documents(self, docs: DataFrame) -> DataFrame:
        """Like :meth:`add`, but return only the kept rows, with all their columns."""
        return filter_by_row_keys(docs, self._decide(docs).filter("kept"))

    def compacted(self, path: str, n_buckets: int | None = None) -> "DigestIndex":
        """Copy the index to ``path`` with one sorted file per bucket, instead of one per bucket and batch.

        ``n_buckets`` defaults to this index's bucket count. Digests already in the target are skipped,
        so an interrupted compaction can be rerun. This index is not modified.
        """
        rows = self.table.read()
        target = DigestIndex(rows.sparkSession, path, n_buckets or self.table.n_buckets)
        target.table.append(target.table.merge(rows, "left_anti"))
        return target

    def _decide(self, docs: DataFrame) -> DataFrame:
        digests = ensure_parallelism(docs).select(
            row_key().alias("row_key"), text_digest(null_to_empty()).alias("digest")
        )
        rows = stored(digests.withColumn("row", F.monotonically_increasing_id()))
        aggregated = rows.groupBy("digest").agg(
            F.max("row_key.doc_id").alias("last_id"),
            F.coalesce(F.max_by("row", "row_key.doc_id"), F.max("row")).alias(
                "last_row"
            ),
            F.count("*").alias("group_size"),
        )
        # Materialize the groups, or Spark pushes the anti-join below the aggregation and shuffles every duplicate.
        groups = stored(aggregated)
        self.table.append(
            self.table.merge(groups.select("digest", "last_id"), "left_anti")
        )
        results = stored(self.table.merge(groups, "inner"))
        is_kept = (F.col("row") == F.col("last_row")) & F.col("keep_id").eqNullSafe(
            F.col("last_id")
        )
        return _join_dedup_results(rows, results).withColumn("kept", is_kept)
