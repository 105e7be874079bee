"""Read text files as tables of numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starshelf import files
from starshelf.operators.lookups import join_lookup
from starshelf.operators.partitioning import is_small
from starshelf.operators.ranking import add_running_totals
from starshelf.scratch import materialize
from starshelf.sources import schemas
from starshelf.sources.line_formats import RATED, UNRATED

FILE_SPLIT_COLUMNS = ["file_name", "file_block_start"]


def _relative_file_name(spark: SparkSession, path: str) -> Column:
    """Return the file path relative to the table directory, so names in different subdirectories don't collide."""
    prefix_pattern = (
        rf"^[^:/]+:(//[^/]*)?(/[^/]+){{{files.get_directory_depth(spark, path)}}}/"
    )
    encoded_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def list_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of every non-empty file, without reading its contents."""
    return (
        files.list_files(spark, path)
        .filter(F.col("length") > 0)
        .select(_relative_file_name(spark, path))
    )


def read_raw_lines(
    spark: SparkSession, path: str, stream_reader: DataStreamReader | None = None
) -> DataFrame:
    """Read the lines of a UTF-8 file, or of all files under a directory, with their file names and split offsets.

    Lines may end in LF, CRLF or CR. Filtering on ``file_name`` prunes the other files from the scan.
    """
    lines = (
        (stream_reader or spark.read)
        .schema("line_text STRING")
        .option("recursiveFileLookup", True)
        .text(path)
    )
    return lines.select(
        _relative_file_name(spark, path), "_metadata.file_block_start", "line_text"
    )


def comment_kind_from_path() -> Column:
    """Derive a comment file's ``kind`` from the name of its parent directory."""
    folder_name = F.split_part("file_name", F.lit("/"), F.lit(-2))
    invalid_folder_error = F.raise_error(
        F.format_string("%s lies in neither a rated nor an unrated folder", "file_name")
    )
    return F.when(folder_name.isin(RATED, UNRATED), folder_name).otherwise(
        invalid_folder_error
    )


def build_line_table(name: str, raw_lines: DataFrame, start: int = 1) -> DataFrame:
    """Convert the output of :func:`read_raw_lines` into the named line table.

    Lines are numbered by file name and then by position, regardless of how Spark splits the files:
    positions within each split are offset by the number of lines in the preceding splits.
    """
    lines = materialize(
        raw_lines.withColumn("position", F.monotonically_increasing_id())
    )
    splits = lines.groupBy(*FILE_SPLIT_COLUMNS).agg(
        F.count("*").alias("n"), F.max("position").alias("last")
    )
    offset = F.col("n_so_far") - F.col("last") + (start - 1)
    split_offsets = add_running_totals(splits, FILE_SPLIT_COLUMNS, ["n"]).select(
        *FILE_SPLIT_COLUMNS, offset.alias("shift")
    )
    columns = {
        schemas.LINE_NUMBER_COLUMNS[name]: F.col("position") + F.col("shift"),
        "kind": comment_kind_from_path(),
    }
    table = (
        join_lookup(lines, split_offsets, FILE_SPLIT_COLUMNS)
        .withColumns(columns)
        .select(*schemas.get_column_names(name))
    )
    # Spark overestimates the size of join results. Materialize a small table so that it can be broadcast later.
    return materialize(table) if is_small(lines) else table
