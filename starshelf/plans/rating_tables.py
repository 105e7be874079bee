"""Jobs that encode, upsert, audit and filter ratings before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.operators import rating_graph, ratings
from starshelf.operators import user_dictionary as dictionary
from starshelf.scratch import materialize
from starshelf.sources.growing_tables import AppendTable, UpsertTable
from starshelf.sources.inputs import Inputs
from starshelf.sources.line_formats import accepted
from starshelf.sources.outputs import Outputs


def project_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user key of every valid rating line, keeping duplicates."""
    return accepted(Inputs(spark, data_dir).rating_lines()).select("line_id", "user_no")


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential zero-based IDs to the users in the stored ratings, ordered by user key."""
    return dictionary.build(Inputs(spark, data_dir).table("book_ratings"))


def encode_users(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Encode valid rating lines with the saved model's user IDs, dropping users who are not in the model."""
    inputs = Inputs(spark, data_dir)
    model_users, _ = inputs.user_vectors(model_dir)
    return dictionary.encode(accepted(inputs.rating_lines()), model_users).select(
        "line_id", "user_id", "item_id", "rating"
    )


def prepare_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert rating lines to training ratings with integer user IDs, and publish them with the user dictionary."""
    outputs = Outputs(spark, output_dir)
    valid_lines = outputs.quarantine(
        "rating_lines", Inputs(spark, data_dir).rating_lines(), strict
    )
    user_mapping = dictionary.build(valid_lines)
    encoded = dictionary.encode(valid_lines, user_mapping).select(
        "line_id", "user_no", "user_id", "item_id", "rating"
    )
    return (
        outputs.folder("prepared_ratings")
        .publish({"user_dictionary": user_mapping, "ratings": encoded})
        .table("ratings")
    )


def extend_user_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Assign the next available IDs to new users in the stored dictionary, which is initialised from the saved model.

    The dictionary is append-only, so the model's vectors stay valid and reruns are idempotent.
    """
    inputs = Inputs(spark, data_dir)
    dictionary_table = AppendTable(
        Outputs(spark, output_dir).folder("user_dictionary"),
        "user_no STRING, user_id BIGINT, is_new BOOLEAN",
    )
    if not dictionary_table.exists():
        model_users, _ = inputs.user_vectors(model_dir)
        dictionary_table.add(model_users.withColumn("is_new", F.lit(False)))
    user_keys = (
        inputs.table("book_ratings")
        .select("user_no")
        .union(accepted(inputs.rating_lines()).select("user_no"))
    )
    new_users = dictionary.build_new_entries(dictionary_table.read(), user_keys)
    if not new_users.isEmpty():
        dictionary_table.add(new_users.withColumn("is_new", F.lit(True)))
    return dictionary_table.read()


def upsert_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert incoming rating lines into the current ratings table, and return every row with its merge outcome.

    The first run initialises the table with the latest stored rating for each user-item pair.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    valid_lines = outputs.quarantine("rating_lines", inputs.rating_lines(), strict)
    target_table = current_ratings(outputs)
    if not target_table.exists():
        target_table.add(
            ratings.latest_per_pair(
                ratings.drop_incomplete(inputs.table("book_ratings")),
                "rated_at",
                "rating_id",
            )
        )
    previous_ratings = target_table.read().withColumnRenamed(
        "rating", "previous_rating"
    )
    updates = materialize(ratings.latest_per_pair(valid_lines, "line_id"))
    target_table.add(updates)
    outcome = (
        F.when(F.isnull("previous_rating"), "inserted")
        .when(F.col("previous_rating") != F.col("rating"), "updated")
        .otherwise("unchanged")
    )
    merged = updates.join(previous_ratings, ratings.PAIR_COLUMNS, "full")
    return merged.withColumns(
        {"rating": F.coalesce("rating", "previous_rating"), "outcome": outcome}
    )


def current_ratings(outputs: Outputs) -> UpsertTable:
    """Return the table maintained by :func:`upsert_ratings`."""
    return UpsertTable(
        outputs.folder("current_ratings"),
        "user_no STRING, item_id BIGINT, rating INT",
        ratings.PAIR_COLUMNS,
    )


def audit_ratings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count nulls, duplicates, out-of-range values and unknown keys in the stored ratings."""
    inputs = Inputs(spark, data_dir)
    model = inputs.factor_model(model_dir)
    return ratings.audit(
        inputs.table("book_ratings"), inputs.catalog(), model.users, model.items
    )


def bias_baseline(
    spark: SparkSession, data_dir: str, sweeps: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit user and item biases as a baseline for evaluating factor models."""
    return rating_graph.fit_biases(
        Inputs(spark, data_dir).table("book_ratings"), sweeps, damping
    )


def dense_rating_core(
    spark: SparkSession, data_dir: str, min_degree: int = 5
) -> DataFrame:
    """Compute the k-core of the rating graph, where every user and item has enough ratings for reliable factors."""
    return rating_graph.compute_k_core(
        Inputs(spark, data_dir).table("book_ratings"), min_degree
    )
