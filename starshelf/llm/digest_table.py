"""A Parquet table bucketed and sorted by digest, so it can be joined without being shuffled."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starshelf import files
from starshelf.llm.frames import frugally
from starshelf.operators.partitioning import task_count


class DigestTable:
    """A table with one row per ``digest``, plus the columns defined by the DDL string ``columns``.

    The bucket count is fixed when the path is first used. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, n_buckets: int | None = None
    ):
        self._spark, self._columns = spark, columns
        self._location = files.create_directory(spark, path)
        layout_path = f"{path}/_layout.json"
        if not files.exists(spark, layout_path):
            files.create_text(
                spark,
                layout_path,
                json.dumps({"n_buckets": n_buckets or task_count(spark)}),
            )
        self.n_buckets = int(
            json.loads(files.read_text(spark, layout_path))["n_buckets"]
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later appends."""
        with self._in_catalog() as table_name:
            return self._spark.table(table_name)

    def merge(self, df: DataFrame, how: str) -> DataFrame:
        """Repartition ``df`` by ``digest`` to match the table's buckets and sort-merge join it with the table."""
        return self.bucketed(df).join(self.read().hint("merge"), "digest", how)

    def bucketed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, "digest")

    def append(self, bucketed_df: DataFrame) -> None:
        """Append rows as one new sorted file per bucket. Their digests must not already be in the table."""
        with self._in_catalog() as table_name, frugally(self._spark):
            bucketed_df.write.insertInto(table_name)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the files as an external table, since Spark reads bucketing metadata from the catalog."""
        table_name = f"digests_{uuid.uuid4().hex}"
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, {self._columns}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
