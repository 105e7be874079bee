"""SparkSession setup and related utilities."""

import pickle
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. Jobs also run on any caller-provided session."""
    builder = SparkSession.builder.appName("starshelf").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_master(spark: SparkSession) -> bool:
    return (
        re.fullmatch(r"local(-cluster)?(\[.*])?", spark.sparkContext.master) is not None
    )


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, leaving the caller's session unchanged."""
    cloned = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in conf.items():
        cloned.conf.set(key, value)
    return cloned


def clone_session_without_aqe(spark: SparkSession) -> SparkSession:
    """Clone the session with adaptive query execution disabled, so queries are not replanned after each shuffle."""
    return clone_session(spark, {"spark.sql.adaptive.enabled": "false"})


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that it has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


class PrePickledFunction:
    """Serializes a function once for reuse in the closures of many stages. Unpickles as the original function."""

    def __init__(self, function: Callable):
        self._pickled = cloudpickle.dumps(function)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def run_concurrently(
    spark: SparkSession, func: Callable, args: Iterable, max_workers: int = 3
) -> list:
    """Map ``func`` over ``args`` in a thread pool so the Spark jobs run concurrently. Results keep input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), arg) for arg in args
        ]
        return [future.result() for future in futures]
