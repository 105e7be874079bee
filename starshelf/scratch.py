"""Materialization of intermediate results to shared storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from starshelf import files
from starshelf.session import is_local_master

_temp_dirs_by_context: WeakKeyDictionary[SparkContext, dict[str, str]] = (
    WeakKeyDictionary()
)
_scoped_temp_dir: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also serves Spark's own checkpoints.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_master(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="starshelf-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def _get_app_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage, creating it on first use."""
    shared_dir = get_shared_dir(spark)
    scratch_dirs = _temp_dirs_by_context.setdefault(spark.sparkContext, {})
    if shared_dir not in scratch_dirs:
        scratch_dirs[shared_dir] = files.create_temp_directory(
            spark, shared_dir, "starshelf-scratch"
        )
    return scratch_dirs[shared_dir]


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread materialized in the block, so long-running jobs do not accumulate files."""
    with files.temporary_folder(spark, _get_app_scratch_dir(spark)) as temp_dir:
        token = _scoped_temp_dir.set(temp_dir)
        try:
            yield
        finally:
            _scoped_temp_dir.reset(token)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is cleaned up with the other intermediate results."""
    return f"{_scoped_temp_dir.get() or _get_app_scratch_dir(spark)}/{uuid.uuid4().hex}"


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, in its own session or in ``reader``.

    This truncates lineage like a checkpoint. Using Parquet also preserves column pruning and gives
    downstream joins accurate size statistics.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    return (reader or spark).read.schema(frame.schema).parquet(path)
