"""Jobs that train, save and update the ALS model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.operators import als, least_squares, ratings
from starshelf.operators.factor_model import FactorModel, ALSSettings, predict
from starshelf.operators.ranking import add_row_numbers
from starshelf.scratch import materialize
from starshelf.sources import models
from starshelf.sources.inputs import Inputs
from starshelf.sources.outputs import Outputs


def als_train(
    spark: SparkSession, data_dir: str, settings: ALSSettings = ALSSettings()
) -> DataFrame:
    """Train the ALS model on the deduplicated stored ratings and return its user and item factors."""
    deduplicated = ratings.deduplicate_ratings(
        Inputs(spark, data_dir).table("book_ratings")
    )
    model = als.fit(materialize(deduplicated.select(*ratings.RATING_COLUMNS)), settings)
    return ratings.union_users_and_items(
        model.users, model.items, "n_ratings", "features"
    )


def train_and_save_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ALSSettings = ALSSettings(),
    strict: bool = False,
) -> DataFrame:
    """Train the ALS model on rating lines, save it with its keys and settings, and return the reloaded factors."""
    outputs = Outputs(spark, output_dir)
    valid_lines = outputs.quarantine(
        "rating_lines", Inputs(spark, data_dir).rating_lines(), strict
    )
    fitted_model = als.fit(valid_lines.select(*ratings.RATING_COLUMNS), settings)
    model = models.save_factor_model(fitted_model, outputs.folder("model"))
    return ratings.union_users_and_items(
        model.users, model.items, "n_ratings", "features"
    )


def load_als_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the user and item factors of the saved ALS model."""
    model = Inputs(spark, data_dir).factor_model(model_dir)
    return ratings.union_users_and_items(model.users, model.items, "features")


def save_als_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the user and item factor tables as a versioned model, and return the reloaded factors."""
    model = models.save_factor_model(
        Inputs(spark, data_dir).factor_model(),
        Outputs(spark, output_dir).folder("model"),
    )
    return ratings.union_users_and_items(model.users, model.items, "features")


def fold_in_newcomers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Fold in factors for users and books missing from the saved model, and save the extended model."""
    inputs = Inputs(spark, data_dir)
    model = inputs.factor_model(model_dir)
    new_users, new_items = als.fold_in(inputs.table("book_ratings"), model)
    models.save_factor_model(
        als.extend_model(model, new_users, new_items),
        Outputs(spark, output_dir).folder("model"),
    )
    return ratings.union_users_and_items(new_users, new_items, "n_ratings", "features")


def als_warm_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    sweeps: int = 3,
) -> DataFrame:
    """Update the saved model with ``sweeps`` ALS iterations, warm-started from its item factors.

    Each iteration is checkpointed with its training MSE. A rerun with the same output directory
    resumes from the latest checkpoint, unless the ratings or the saved model have changed since.
    """
    if sweeps < 1:
        raise ValueError("A warm start needs at least one sweep")
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    saved_items, settings = inputs.item_vectors(model_dir)
    lineage = [
        inputs.fingerprint("book_ratings"),
        min(saved_items.inputFiles(), default=None),
    ]
    checkpoint_folder = outputs.folder("warm_start_sweeps")
    checkpoint = checkpoint_folder.latest()
    if checkpoint and (
        checkpoint.notes["built_from"] != lineage
        or len(checkpoint.notes["training_mse"]) > sweeps
    ):
        checkpoint = None
    mse_history = checkpoint.notes["training_mse"] if checkpoint else []
    with least_squares.SideFitter(
        ratings.materialize_rating_counts(inputs.table("book_ratings")), settings
    ) as fitter:
        while len(mse_history) < sweeps:
            users = fitter.fit_users(
                checkpoint.table("items") if checkpoint else saved_items
            )
            items = fitter.fit_items(users)
            mse_history = [*mse_history, least_squares.compute_training_mse(items)]
            checkpoint = checkpoint_folder.publish(
                {"users": users, "items": items},
                training_mse=mse_history,
                built_from=lineage,
            )
    outputs.report("als_warm_start", training_mse=mse_history)

    users, items = (
        checkpoint.table(side).drop("squared_error") for side in ("users", "items")
    )
    unrated_items = saved_items.join(items, "item_id", "left_anti").select(
        "item_id", F.lit(0).alias("n_ratings"), "features"
    )
    updated_model = FactorModel(
        add_row_numbers(users, ["user_no"], "user_id"),
        items.unionByName(unrated_items),
        settings,
    )
    model = models.save_factor_model(updated_model, outputs.folder("model"))
    return ratings.union_users_and_items(
        model.users, model.items, "n_ratings", "features"
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ALSSettings = ALSSettings(),
    test_every: int = 5,
    strict: bool = False,
) -> DataFrame:
    """Retrain on the current ratings, and promote the candidate only if its test MSE is below the serving model's.

    The test set, held out from the candidate's training data, contains the user-item pairs whose latest
    rating line has an id divisible by ``test_every``. The serving model is the latest version of ``model``
    in the output directory, initialized from the data directory's model. The candidate is always saved
    to ``candidate_model``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    serving_folder = outputs.folder("model")
    if serving_folder.latest() is None:
        models.save_factor_model(inputs.factor_model(), serving_folder)
    valid_lines = outputs.quarantine("rating_lines", inputs.rating_lines(), strict)
    current_ratings = materialize(
        ratings.current(inputs.table("book_ratings"), valid_lines)
    )
    is_test = (F.col("line_id") % test_every).eqNullSafe(0)
    candidate = models.save_factor_model(
        als.fit(current_ratings.filter(~is_test), settings),
        outputs.folder("candidate_model"),
    )

    test_df = current_ratings.filter(is_test).select(*ratings.RATING_COLUMNS)
    for score_col, model in (
        ("old_score", models.load_factor_model(serving_folder)),
        ("new_score", candidate),
    ):
        predictions = predict(test_df, model, keep_unknown=True)
        test_df = materialize(
            predictions.select(*test_df.columns, F.col("prediction").alias(score_col))
        )
    mse_exprs = (
        F.avg(F.pow(F.col("rating") - F.col(score_col), 2))
        for score_col in ("old_score", "new_score")
    )
    n_tests, old_mse, new_mse = test_df.dropna().agg(F.count("*"), *mse_exprs).first()
    promoted = n_tests > 0 and new_mse < old_mse
    if promoted:
        models.save_factor_model(candidate, serving_folder)
    outputs.report(
        "retrain_and_promote",
        n_tests=n_tests,
        old_mse=old_mse,
        new_mse=new_mse,
        promoted=promoted,
    )
    return test_df.withColumn("promoted", F.lit(promoted))
