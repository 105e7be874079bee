"""Top-N selection, row numbering and running totals without moving a whole table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starshelf.functions.numeric import array_literal
from starshelf.scratch import materialize

Order = Sequence[Column | str]


def top_per_group(
    frame: DataFrame, group: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Keep each group's first ``n`` rows and add a 1-based ``rank``.

    Spark limits every group to ``n`` rows per task before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return frame.withColumn("rank", rank).filter(F.col("rank") <= n)


def collect_in_rank_order(column: str) -> Column:
    """Collect ``column`` from the output of :func:`top_per_group` into an array ordered by rank."""
    return F.sort_array(F.collect_list(F.struct("rank", column)))[column]


def top_rows(frame: DataFrame, sort_keys: Order, n: int) -> DataFrame:
    """Keep the first ``n`` rows in ascending order and add a 1-based ``rank``. Negate a numeric key to sort descending."""
    entry = F.struct(
        F.struct(*sort_keys).alias("key"), F.struct(*frame.columns).alias("row")
    )
    top_n = (
        frame.orderBy(*sort_keys)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    entries = top_n.select(F.posexplode("entries").alias("index", "entry"))
    return entries.select((F.col("index") + 1).alias("rank"), "entry.row.*")


def _materialize_range_partitions(frame: DataFrame, order: Order) -> DataFrame:
    """Range-partition, sort and materialize the rows. Range boundaries are sampled, so recomputing could change them."""
    ordered = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        ordered.withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _values_per_partition(partition_stats: list[Row], column: str) -> list[int]:
    values = {row["_range"]: row[column] for row in partition_stats}
    return [values.get(index, 0) for index in range(max(values, default=0) + 1)]


def add_row_numbers(
    frame: DataFrame, order: Order, output_column: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers in sort order. Only one summary row per partition is collected to the driver."""
    partitioned = _materialize_range_partitions(frame, order)
    partition_stats = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min("_row").alias("first"))
        .collect()
    )
    starts = accumulate(_values_per_partition(partition_stats, "size"), initial=start)
    offsets = [
        first_number - first_id
        for first_number, first_id in zip(
            starts, _values_per_partition(partition_stats, "first")
        )
    ]
    row_number = F.col("_row") + array_literal(offsets, "bigint")[F.col("_range")]
    return partitioned.select(*frame.columns, row_number.alias(output_column))


def add_running_totals(
    frame: DataFrame, order: Order, count_columns: Sequence[str]
) -> DataFrame:
    """For each count column ``c``, add ``c_so_far``: its cumulative sum in sort order, including the current row."""
    partitioned = _materialize_range_partitions(frame, order)
    partition_stats = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .collect()
    )
    window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def running_total(column: str) -> Column:
        offsets = array_literal(
            accumulate(_values_per_partition(partition_stats, column), initial=0),
            "bigint",
        )
        return (offsets[F.col("_range")] + F.sum(column).over(window)).alias(
            f"{column}_so_far"
        )

    return partitioned.select(*frame.columns, *map(running_total, count_columns))
