"""Content-addressed store for WARC records that deduplicates payloads and preserves headers verbatim."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.llm.digest_table import DigestTable
from starshelf.llm.frames import stored
from starshelf.llm.warc import RECORD_PARTS, sha256_digest
from starshelf.operators.lookups import SALT_FRACTION, Lookup
from starshelf.operators.ranking import top_per_group

HEADERS_SCHEMA = "header binary, http_head binary, digest binary"
MIN_HOT_KEY_RECORDS = 100


class ContentArchive:
    """Two Parquet tables under ``base_dir``: ``payloads``, bucketed by SHA-256, and ``headers`` that reference them.

    Payloads are written before their headers, so a failed job never leaves a header without
    its payload. Concurrent writers to the same directory are not supported.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, n_buckets: int | None = None
    ):
        self._spark = spark
        self._headers = f"{base_dir}/headers"
        self._payloads = DigestTable(
            spark, f"{base_dir}/payloads", "payload BINARY", n_buckets
        )

    def headers(self) -> DataFrame:
        return self._spark.read.schema(HEADERS_SCHEMA).parquet(self._headers)

    def payloads(self) -> DataFrame:
        return self._payloads.read()

    def add(self, headers_df: DataFrame, payloads_df: DataFrame) -> None:
        """Append all headers and any payloads not yet stored. A header with a null ``digest`` has no payload.

        Payload digests are computed from the bytes, never taken from header fields. Payloads are
        deduplicated before the shuffle, so a heavily duplicated page does not cause skew.
        """
        hashed_df = payloads_df.select(
            sha256_digest(F.col("payload")).alias("digest"), "payload"
        )
        deduplicated_df = top_per_group(hashed_df, ["digest"], ["digest"], 1).drop(
            "rank"
        )
        # Use a left join and filter, because Spark would push an anti-join below the deduplication.
        existing_df = (
            self.payloads().select("digest", F.lit(True).alias("known")).hint("merge")
        )
        self._payloads.append(
            deduplicated_df.join(existing_df, "digest", "left")
            .filter(F.isnull("known"))
            .drop("known")
        )
        headers_df.select("header", "http_head", "digest").write.parquet(
            self._headers, "append", compression="zstd"
        )

    def add_records(self, records_df: DataFrame) -> None:
        """Append complete records, e.g. from :func:`starshelf.llm.warc.read_warc`. Null parts are treated as empty."""
        filled_df = records_df.select(
            *(F.coalesce(part, F.lit(b"")).alias(part) for part in RECORD_PARTS)
        )
        self.add(
            filled_df.withColumn("digest", sha256_digest(F.col("payload"))), filled_df
        )

    def records(self) -> DataFrame:
        """Reconstruct all stored records byte for byte. A missing or corrupt payload fails the job."""
        headers_df = self.headers()
        integrity_error = F.raise_error(
            F.concat(F.lit("missing or damaged payload "), F.hex("digest"))
        )
        verified_payload = F.when(
            sha256_digest(F.col("payload")) == F.col("digest"), F.col("payload")
        ).otherwise(integrity_error)
        with_payload_df = self._with_payloads(
            headers_df.dropna(subset="digest")
        ).withColumn("payload", verified_payload)
        header_only_df = headers_df.filter(F.isnull("digest")).withColumn(
            "payload", F.lit(b"")
        )
        return with_payload_df.unionByName(header_only_df).select(*RECORD_PARTS)

    def _with_payloads(self, headers_df: DataFrame) -> DataFrame:
        """Join headers to payloads by bucket, replicating the payloads of hot keys to avoid skew."""
        hot_key_threshold = max(
            SALT_FRACTION * headers_df.count() / self._payloads.n_buckets,
            MIN_HOT_KEY_RECORDS,
        )
        # Safe to broadcast: the threshold allows only a few hot keys per bucket.
        hot_keys_df = F.broadcast(
            stored(
                headers_df.groupBy("digest")
                .count()
                .filter(F.col("count") > hot_key_threshold)
                .select("digest")
            )
        )
        if hot_keys_df.isEmpty():
            return self._payloads.merge(headers_df, "left")
        hot_headers_df, hot_payloads_df = (
            df.join(hot_keys_df, "digest", "left_semi")
            for df in (headers_df, self.payloads())
        )
        non_skewed_df = self._payloads.merge(
            headers_df.join(hot_keys_df, "digest", "left_anti"), "left"
        )
        return non_skewed_df.unionByName(
            Lookup(hot_headers_df, "digest").shuffle_join(hot_payloads_df, "left")
        )
