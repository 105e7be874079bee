"""Structured Streaming helpers for reading tables as streams and writing micro-batches to output tables."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starshelf import files
from starshelf.scratch import materialize, short_lived_results
from starshelf.session import local_frame, is_local_master
from starshelf.sources import line_formats, schemas, text_files
from starshelf.sources.growing_tables import ROWS_TABLE, AppendTable
from starshelf.sources.inputs import Inputs
from starshelf.sources.outputs import Outputs
from starshelf.sources.versions import VersionedFolder

# Split a backlog into at least this many micro-batches so that an interruption loses only part of the work.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 1000
MIN_ROWS_PER_TASK = 20_000
POLL_SECONDS = 1
# Text file line ids are offset by batch_id times this value, so they increase across batches.
LINE_NUMBERS_PER_BATCH = 10**11
# No watermark evicts state, so keep it on disk in RocksDB. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, int], None]


class InputRewrittenError(RuntimeError):
    """Raised when rows already ingested from a single-file source have been modified or deleted."""


class StreamJob:
    """Manages the sources, checkpoint and output directory of a named streaming job."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        follow: bool,
    ):
        self.inputs = Inputs(spark, data_dir)
        self._outputs = Outputs(spark, Outputs(spark, output_dir).path(name))
        self._spark = spark
        self._follow = follow
        self._running: list[StreamingQuery] = []

    def folder(self, name: str) -> VersionedFolder:
        return self._outputs.folder(name)

    def source(self, table: str) -> DataFrame:
        """Read a table as a stream of the Parquet files that arrive in its directory."""
        path = self.inputs.path(table)
        if not files.is_directory(self._spark, path):
            path = self._cut_into_files(table)
        return self._parquet_source(path, schemas.TABLE_SCHEMAS[table])

    def relay(
        self, name: str, stream: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a batch-level transform to each micro-batch and return the results as a new stream.

        Output files are staged and moved to an intermediate directory only once the whole batch is written,
        so results are delivered exactly once, even after a restart. If the stream is stateful, ``transform``
        must evaluate its batch only once.
        """
        path = self._outputs.path(f"{name}/rows")
        staging = self.folder(f"{name}/staging")
        relay_dir = files.create_directory(self._spark, path)

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            staged = staging.latest()
            if staged and staged.notes["batch_id"] == batch_id:
                # Spark only commits the state of a replayed batch if the batch is recomputed.
                batch.write.save(format="noop", mode="append")
            else:
                # Stateful streams disable AQE. A union uses the session of its first DataFrame, which restores it.
                df = local_frame(self._spark, [], batch.schema).union(batch)
                staged = staging.publish({ROWS_TABLE: transform(df)}, batch_id=batch_id)
            files.move_files(self._spark, f"{staged.path}/{ROWS_TABLE}.parquet", path)

        self._start(stream.writeStream, publish_batch, f"{name}/checkpoint")
        if not self._follow:
            self._await_end()
        return self._parquet_source(
            relay_dir, transform(local_frame(self._spark, [], stream.schema)).schema
        )

    def quarantine(self, table: str, parsed: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently quarantine a batch's rejected lines with their reasons, and return the valid lines."""
        quarantine_table = AppendTable(
            self.folder(f"quarantine/{table}"),
            f"{schemas.TABLE_SCHEMAS[table]}, reason STRING",
        )
        quarantine_table.add(line_formats.get_rejected_lines(parsed), batch_id)
        return line_formats.accepted(parsed)

    def run(self, stream: DataFrame, write_batch: BatchWriter) -> None:
        """Run a stateless stream, passing each micro-batch and its id to ``write_batch``.

        After a restart Spark replays the last batch with the same id, which the output tables use to deduplicate writes.
        """
        self._run(stream.writeStream, write_batch)

    def run_on_lines(
        self, tables: Sequence[str], write_batch: Callable[..., None]
    ) -> None:
        """Stream Parquet or text line tables, calling ``write_batch`` with each table's new lines, then the batch id."""
        text_tables = [
            t
            for t in tables
            if self.inputs.is_text(t)
            and files.is_directory(self._spark, self.inputs.path(t))
        ]
        streams = {
            table: (
                self._text_source(table) if table in text_tables else self.source(table)
            )
            for table in tables
        }

        def get_new_lines(table: str, batch: DataFrame, batch_id: int) -> DataFrame:
            lines = batch.filter(F.col("table") == table).select(
                *streams[table].columns
            )
            if table in text_tables:
                return text_files.build_line_table(
                    table, lines, start=batch_id * LINE_NUMBERS_PER_BATCH + 1
                )
            return lines

        tagged = (
            stream.withColumn("table", F.lit(table))
            for table, stream in streams.items()
        )
        merged = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged,
        )
        self.run(
            merged,
            lambda batch, batch_id: write_batch(
                *(get_new_lines(t, batch, batch_id) for t in tables), batch_id
            ),
        )

    def run_with_state(
        self, stream: DataFrame, write_batch: BatchWriter, output_mode: str = "append"
    ) -> None:
        """Like :meth:`run`, but fully materialize each batch once, which Spark requires to commit its state."""
        self._run(
            stream.writeStream.outputMode(output_mode),
            lambda batch, batch_id: write_batch(materialize(batch), batch_id),
        )

    def _run(self, writer: DataStreamWriter, write_batch: BatchWriter) -> None:
        self._start(writer, write_batch, "checkpoint")
        self._await_end()

    def _start(
        self, writer: DataStreamWriter, write_batch: BatchWriter, checkpoint: str
    ) -> None:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with short_lived_results(batch.sparkSession):
                write_batch(batch, batch_id)

        writer = writer.foreachBatch(process_batch)
        if not self._follow:
            writer = writer.trigger(availableNow=True)
        with _use_state_store_settings(self._spark):
            self._running.append(
                writer.start(checkpointLocation=self._outputs.path(checkpoint))
            )

    def _await_end(self) -> None:
        """Wait until any of the job's queries terminates or fails, then stop them all."""
        try:
            while not any(
                query.awaitTermination(POLL_SECONDS) for query in self._running
            ):
                continue
        finally:
            while self._running:
                self._running.pop().stop()

    def _parquet_source(self, path: str, schema: StructType | str) -> DataFrame:
        return (
            self._reader(len(files.list_names(self._spark, path)))
            .schema(schema)
            .parquet(path)
        )

    def _reader(self, n_pending_files: int) -> DataStreamReader:
        files_per_batch = (
            MAX_FILES_PER_BATCH
            if self._follow
            else math.ceil(max(1, n_pending_files) / BACKLOG_BATCHES)
        )
        return self._spark.readStream.option(
            "maxFilesPerTrigger", min(files_per_batch, MAX_FILES_PER_BATCH)
        )

    def _text_source(self, table: str) -> DataFrame:
        path = self.inputs.path(table)
        pending_files = text_files.read_raw_lines(self._spark, path).inputFiles()
        return text_files.read_raw_lines(
            self._spark, path, self._reader(len(pending_files))
        )

    def _cut_into_files(self, table: str) -> str:
        """Split a single-file table into a directory of part files, since Spark can only stream directories.

        Rows added to the source file since the last run are appended to the copy.
        """
        copy_path = self._outputs.path(f"backlog/{table}/rows")
        copy_metadata = self.folder(f"backlog/{table}")
        fingerprint = self.inputs.fingerprint(table)
        previous_version = copy_metadata.latest()
        if previous_version is None or previous_version.notes["source"] != fingerprint:
            df = self.inputs.table(table)
            if files.exists(self._spark, copy_path):
                copied_df = self._spark.read.schema(df.schema).parquet(copy_path)
                if not copied_df.exceptAll(df).isEmpty():
                    raise InputRewrittenError(
                        f"Streamed rows of {table} have changed; use a new output folder"
                    )
                df = materialize(df.exceptAll(copied_df))
            rows_per_batch = math.ceil(df.count() / BACKLOG_BATCHES)
            rows_per_core = math.ceil(
                rows_per_batch / self._spark.sparkContext.defaultParallelism
            )
            rows_per_file = min(rows_per_batch, max(MIN_ROWS_PER_TASK, rows_per_core))
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                copy_path, "append"
            )
            copy_metadata.publish(source=fingerprint)
        return copy_path


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by id, however late duplicates arrive. Run the result with :meth:`StreamJob.run_with_state`.

    Spark's streaming deduplication shuffles all rows with the same id to one task, so each Arrow batch
    is deduplicated first to limit skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column], return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the config at startup, so they are only needed then."""
    defaults = dict(STATE_SETTINGS)
    if is_local_master(spark):
        # Each shuffle partition opens its own state store, and Spark's default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
