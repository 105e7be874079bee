"""End-to-end pipeline from raw input files to per-user recommendations, in resumable stages."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from starshelf.operators import als, catalog_reports, model_quality, ratings, top_lists
from starshelf.operators.factor_model import FactorModel, ALSSettings, predict
from starshelf.operators.lookups import join_lookup, sample_for_skew_detection
from starshelf.operators.top_lists import LIST_LENGTH
from starshelf.plans import conversion, suggestions
from starshelf.sources import line_formats, models
from starshelf.sources.inputs import Inputs
from starshelf.sources.outputs import Outputs

# Maps each stage to its output folder, in execution order.
STAGE_OUTPUTS = {
    "derive": "derived_ratings",
    "combine": "training_ratings",
    "train": "model",
    "suggest": "top_items",
}
# Maps each comment-to-rating converter to its function and the table it requires besides the comments.
CONVERTERS = {
    "nb": (conversion.rate_lines_by_keywords, "vocabulary_lines"),
    "sentiment": (conversion.rate_lines_by_sentiment, "sentiment_terms"),
}


@dataclass(frozen=True)
class Workflow:
    """A pipeline in which each stage reads the previous stage's output and stores lineage metadata with its own."""

    inputs: Inputs
    outputs: Outputs
    settings: ALSSettings
    length: int
    strict: bool
    converter: str
    with_titles: bool = True

    def derive(self, **notes) -> None:
        convert_fn, _ = CONVERTERS[self.converter]
        self.outputs.replace(
            STAGE_OUTPUTS["derive"],
            convert_fn(self.inputs, self.outputs, self.strict),
            **notes,
        )

    def combine(self, **notes) -> None:
        explicit_ratings = self.outputs.quarantine(
            "rating_lines", self.inputs.rating_lines(), self.strict
        )
        self.outputs.replace(
            STAGE_OUTPUTS["combine"],
            ratings.augment(explicit_ratings, self.result("derive")),
            **notes,
        )

    def train(self, **notes) -> None:
        model = als.fit(self.result("combine"), self.settings)
        models.save_factor_model(
            model, self.outputs.folder(STAGE_OUTPUTS["train"]), **notes
        )

    def suggest(self, **notes) -> None:
        recs = top_lists.explode_item_lists(
            top_lists.recommend_item_lists(self.model(), self.length)
        )
        if self.with_titles:
            catalog = line_formats.deduplicate_catalog(
                self.outputs.quarantine("catalog_lines", self.inputs.catalog_lines())
            )
            recs = catalog_reports.join_catalog(recs, catalog, "title")
        self.outputs.replace(STAGE_OUTPUTS["suggest"], recs, **notes)

    def model(self) -> FactorModel:
        return models.load_factor_model(self.outputs.folder(STAGE_OUTPUTS["train"]))

    def run(self, stage: str) -> None:
        getattr(self, stage)(built_from=self._ingredients(stage))

    def bring_up_to_date(self) -> None:
        for stage in STAGE_OUTPUTS:
            if not self.is_finished(stage):
                self.run(stage)

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage has an output built from the current inputs, settings and upstream versions."""
        latest = self.outputs.folder(STAGE_OUTPUTS[stage]).latest()
        return latest is not None and latest.notes.get(
            "built_from"
        ) == self._ingredients(stage)

    def result(self, stage: str) -> DataFrame:
        if stage == "train":
            model = self.model()
            return ratings.union_users_and_items(
                model.users, model.items, "n_ratings", "features"
            )
        return self.outputs.read(STAGE_OUTPUTS[stage])

    def _ingredients(self, stage: str) -> list:
        match stage:
            case "derive":
                return [
                    self.converter,
                    self.inputs.fingerprint(
                        "comment_lines", CONVERTERS[self.converter][1]
                    ),
                ]
            case "combine":
                return [
                    self._version("derive"),
                    self.inputs.fingerprint("rating_lines"),
                ]
            case "train":
                return [self._version("combine"), asdict(self.settings)]
            case _:
                catalog_fingerprint = (
                    self.inputs.fingerprint("catalog_lines")
                    if self.with_titles
                    else None
                )
                return [self._version("train"), catalog_fingerprint, self.length]

    def _version(self, stage: str) -> int:
        return self.outputs.folder(STAGE_OUTPUTS[stage]).current().number


def comments_to_top_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    settings: ALSSettings = ALSSettings(),
    length: int = LIST_LENGTH,
    strict: bool = False,
    converter: str = "nb",
) -> DataFrame:
    """Derive ratings from comments, combine them with explicit ratings, train, and recommend top-N books per user.

    Without ``stage``, run every stage that is incomplete or stale in ``output_dir`` and return the
    recommendations. With ``stage`` set to ``derive``, ``combine``, ``train`` or ``suggest``, rerun that stage
    and return its output, which invalidates the downstream stages. ``converter`` selects how comments are
    rated: by a keyword model trained on the rated comments (``nb``) or by their ``sentiment``.
    """
    if stage is not None and stage not in STAGE_OUTPUTS:
        raise ValueError(
            f"Unknown stage {stage!r}; choose from {', '.join(STAGE_OUTPUTS)}"
        )
    if converter not in CONVERTERS:
        raise ValueError(
            f"Unknown converter {converter!r}; choose from {', '.join(CONVERTERS)}"
        )
    workflow = Workflow(
        Inputs(spark, data_dir),
        Outputs(spark, output_dir),
        settings,
        length,
        strict,
        converter,
    )
    if stage:
        workflow.run(stage)
    else:
        workflow.bring_up_to_date()
    return workflow.result(stage or "suggest")


def sentiment_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_no: str = "guest",
    settings: ALSSettings = ALSSettings(),
    length: int = LIST_LENGTH,
    strict: bool = False,
) -> DataFrame:
    """Run the workflow with sentiment ratings, and return each training rating's score and rank in its user's list.

    Requires neither rated comments nor a catalog. Reports the number of converted comments and the
    training MSE, and writes the recommendations for ``user_no`` to ``response`` as JSON.
    """
    outputs = Outputs(spark, output_dir)
    workflow = Workflow(
        Inputs(spark, data_dir),
        outputs,
        settings,
        length,
        strict,
        "sentiment",
        with_titles=False,
    )
    workflow.bring_up_to_date()
    train_df = workflow.result("combine")
    ranks = workflow.result("suggest").selectExpr(*ratings.PAIR_COLUMNS, "rank")
    ranked = join_lookup(
        predict(train_df, workflow.model()),
        ranks,
        ratings.PAIR_COLUMNS,
        "left",
        sample_for_skew_detection(train_df),
    )
    scored = outputs.replace(
        "scored_ratings", ranked.select(*train_df.columns, "prediction", "rank")
    )
    n_converted = workflow.result("derive").count()
    mse = scored.agg(model_quality.mse()).first()[0]
    outputs.report("sentiment_workflow", n_converted=n_converted, training_mse=mse)
    outputs.replace(
        "response",
        suggestions.top_items_json(
            spark, data_dir, outputs.path("model"), length, user_no
        ),
    )
    return scored.withColumnsRenamed({"prediction": "score", "rank": "list_rank"})
