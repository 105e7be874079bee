"""Tables that are written incrementally, for example from the micro-batches of a stream.

Each write creates a part: one version of a :class:`VersionedFolder` that holds only the new rows and
lists the earlier parts that are still active. Write cost therefore scales with the batch, not the table.
When there are more than ``MAX_PARTS`` parts, the small recent ones are compacted into one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starshelf.operators.partitioning import estimate_size_bytes
from starshelf.sources.versions import VersionedFolder

ROWS_TABLE = "rows"
MAX_PARTS = 16


class AppendTable:
    """An append-only table. Files are sorted by ``sorted_by`` to enable data skipping for filters on those columns."""

    def __init__(
        self, folder: VersionedFolder, schema: str, sorted_by: Sequence[str] = ()
    ):
        self._folder, self._sorted_by = folder, sorted_by
        self._schema = StructType.fromDDL(schema)

    def exists(self) -> bool:
        return self._folder.latest() is not None

    def has_batch(self, batch_id: int) -> bool:
        return batch_id <= self._state()[1]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._read(self._state()[0])

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Commit the rows atomically. A ``batch_id`` that was already committed is skipped."""
        parts, last_batch = self._state()
        if batch_id is not None and batch_id <= last_batch:
            return
        last_batch = last_batch if batch_id is None else batch_id
        parts = self._publish(self._instalment(rows, parts), parts, last_batch)
        if len(parts) > MAX_PARTS:
            self._compact(parts, last_batch)

    def expired_paths(self) -> list[str]:
        """Return the version paths superseded by compaction. Safe to delete once no earlier :meth:`read` is in use."""
        parts, _ = self._state()
        return [
            version.path
            for version in self._folder.newest_first()
            if version.number < parts[-1] and version.number not in parts
        ]

    def _instalment(self, rows: DataFrame, earlier_parts: list[int]) -> DataFrame:
        """Prepare incoming rows to be written as a new part."""
        return self._merged(rows)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self._sorted_by) if self._sorted_by else rows

    def _compact(self, parts: list[int], last_batch: int) -> None:
        """Compact from the first part that is no larger than all later parts combined, or else the last two parts."""
        sizes = [estimate_size_bytes(self._read([part])) for part in parts]
        start_idx = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        self._publish(
            self._merged(self._read(parts[start_idx:])), parts[:start_idx], last_batch
        )

    def _state(self) -> tuple[list[int], int]:
        latest = self._folder.latest()
        return (
            (
                [*latest.notes["earlier_parts"], latest.number],
                latest.notes["last_batch"],
            )
            if latest
            else ([], -1)
        )

    def _read(self, parts: list[int]) -> DataFrame:
        return self._folder.read(ROWS_TABLE, parts, self._schema)

    def _publish(
        self, rows: DataFrame, earlier_parts: list[int], last_batch: int
    ) -> list[int]:
        tables = {ROWS_TABLE: rows.to(self._schema)}
        return [
            *earlier_parts,
            self._folder.publish(
                tables, earlier_parts=earlier_parts, last_batch=last_batch
            ).number,
        ]


class AggregatingTable(AppendTable):
    """A table with one row per key. Writes are upserts: rows with the same key are aggregated by ``merge``.

    ``merge`` holds one aggregate expression per non-key column, aliased to that column's name. Each
    must be associative, as it is reapplied to partial results. Parts are merged on read and during
    compaction.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        schema: str,
        key: Sequence[str],
        merge: Sequence[Column],
    ):
        super().__init__(folder, schema)
        self._key, self._merge = key, merge

    def read(self) -> DataFrame:
        parts, _ = self._state()
        return self._merged(self._read(parts)) if len(parts) > 1 else self._read(parts)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._key).agg(*self._merge).select(*self._schema.names)


class UpsertTable(AggregatingTable):
    """A table with one row per key and last-write-wins upserts. Keys must be unique within each batch."""

    def __init__(self, folder: VersionedFolder, schema: str, key: Sequence[str]):
        versioned_schema = f"{schema}, instalment BIGINT"
        value_cols = [
            name
            for name in StructType.fromDDL(versioned_schema).names
            if name not in key
        ]
        super().__init__(
            folder,
            versioned_schema,
            key,
            [F.max_by(name, "instalment").alias(name) for name in value_cols],
        )

    def read(self) -> DataFrame:
        parts, _ = self._state()
        base = self._read(parts[:1])
        updates = self._read(parts[1:])
        if len(parts) < 2:
            return base.drop("instalment")
        # The base part is usually by far the largest, so filter it with an anti join instead of aggregating it.
        join_condition = [base[name].eqNullSafe(updates[name]) for name in self._key]
        unchanged = base.join(updates.select(*self._key), join_condition, "left_anti")
        return unchanged.union(
            self._merged(updates) if len(parts) > 2 else updates
        ).drop("instalment")

    def _instalment(self, rows: DataFrame, earlier_parts: list[int]) -> DataFrame:
        return rows.withColumn("instalment", F.lit(max(earlier_parts, default=0)))


def sum_aggregates(*columns: str) -> list[Column]:
    """Return ``merge`` expressions that sum the given counter columns."""
    return [F.sum(column).alias(column) for column in columns]
