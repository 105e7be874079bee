"""Jobs that validate incoming line files and export stored comments in the same format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.operators.vocabulary import MAX_VOCABULARY_SIZE
from starshelf.sources import line_formats
from starshelf.sources.inputs import Inputs
from starshelf.sources.line_formats import RATED, REJECTED, UNRATED
from starshelf.sources.outputs import Outputs


def scan_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse rating lines, quarantine invalid ones, and return every line with its parse status."""
    parsed = Inputs(spark, data_dir).rating_lines()
    Outputs(spark, output_dir).set_aside("rating_lines", parsed, strict)
    return parsed.select("line_id", "status", "user_no", "item_id", "rating")


def scan_rated_comments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse rated comment lines, quarantine invalid ones, and return every line with its parse status."""
    parsed = Inputs(spark, data_dir).comment_lines(RATED)
    Outputs(spark, output_dir).set_aside("rated_comment_lines", parsed, strict)
    return parsed.select("doc_id", "status", "user_no", "item_id", "stars", "body")


def scan_unrated_comments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse unrated comment lines, quarantine invalid ones, and return every line with its parse status."""
    parsed = Inputs(spark, data_dir).comment_lines(UNRATED)
    Outputs(spark, output_dir).set_aside("unrated_comment_lines", parsed, strict)
    return parsed.select("doc_id", "status", "user_no", "item_id", "body")


def scan_item_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the catalog to one row per item, and quarantine lines without a valid item ID."""
    valid_lines = Outputs(spark, output_dir).quarantine(
        "catalog_lines", Inputs(spark, data_dir).catalog_lines()
    )
    return line_formats.deduplicate_catalog(valid_lines)


def load_vocabulary(
    spark: SparkSession, data_dir: str, cap: int = MAX_VOCABULARY_SIZE
) -> DataFrame:
    """Load the active vocabulary: terms from the first ``cap`` lines of the curated file, with their feature indices."""
    return Inputs(spark, data_dir).vocabulary(cap)


def split_rated_unrated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored comments as rated and unrated line files, and quarantine those with a null user or item key.

    Both directories are replaced together. The output directory can be used as ``data_dir`` for the conversion jobs.
    """
    lines = line_formats.format_comments(Inputs(spark, data_dir).table("book_comments"))
    outputs = Outputs(spark, output_dir)
    reason = F.when(F.isnull("user_no"), "null_user").otherwise("null_item")
    rejected_comments = lines.filter(F.col("kind") == REJECTED).drop(
        "kind", "line_text"
    )
    outputs.replace(
        "quarantine/book_comments", rejected_comments.withColumn("reason", reason)
    )
    outputs.folder("comment_lines").publish(
        texts={
            kind: lines.filter(F.col("kind") == kind).select("line_text")
            for kind in (RATED, UNRATED)
        }
    )
    return lines.select("doc_id", "kind", "line_text")
