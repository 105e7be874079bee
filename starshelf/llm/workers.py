"""Helpers for broadcasting models and running batched UDFs on Python workers."""

import gc
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starshelf.llm.arrays import release_unused_memory, slice_texts_by_bytes
from starshelf.llm.frames import null_to_empty

Model = TypeVar("Model")


def broadcast_model(
    spark: SparkSession, factory: Callable[..., Model], *args: object
) -> Callable[[], Model]:
    """Broadcast the picklable arguments of a bounded-size model. Each Python worker builds it once and caches it."""
    broadcast = spark.sparkContext.broadcast({"parts": args})

    def get_model() -> Model:
        state = broadcast.value
        if "model" not in state:
            gc.collect()
            release_unused_memory()
            state["model"] = factory(*state["parts"])
        return state["model"]

    return get_model


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    max_bytes: int,
) -> Column:
    """Apply ``func`` to a text column in batches of about ``max_bytes``, without splitting any text."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch]) for batch in slice_texts_by_bytes(texts, max_bytes)]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter and field that uses it.
    return apply_in_batches.asNondeterministic()(null_to_empty(text))
