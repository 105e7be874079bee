"""Readers for the input tables and models in a job's data directory."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf import files
from starshelf.operators import keywords, naive_bayes
from starshelf.operators.factor_model import FactorModel, ALSSettings
from starshelf.operators.ranking import add_row_numbers
from starshelf.operators.vocabulary import MAX_VOCABULARY_SIZE
from starshelf.sources import line_formats, models, schemas, text_files
from starshelf.sources.versions import VersionedFolder

MAX_FILES_PER_INGEST = 1000


@dataclass(frozen=True)
class Inputs:
    """Provides access to the input tables under ``data_dir``.

    A table is the Parquet file or directory ``<name>.parquet``. The four line tables may instead be
    the text file ``<name>.txt`` or a directory ``<name>`` of text files, with comment files in subdirectories
    named ``rated`` and ``unrated``. A text file's ``file_name`` is its path relative to the table directory.
    """

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Resolve the path of a table, whether it is stored as Parquet or text."""
        base_path = f"{self.data_dir}/{name}"
        if not self.is_text(name):
            return f"{base_path}.parquet"
        if latest_version := VersionedFolder(self.spark, base_path).latest():
            return latest_version.path
        return base_path if files.exists(self.spark, base_path) else f"{base_path}.txt"

    def is_text(self, name: str) -> bool:
        return name in schemas.LINE_NUMBER_COLUMNS and not files.exists(
            self.spark, f"{self.data_dir}/{name}.parquet"
        )

    def table(self, name: str) -> DataFrame:
        if self.is_text(name):
            return text_files.build_line_table(
                name, text_files.read_raw_lines(self.spark, self.path(name))
            )
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            self.path(name)
        )

    def fingerprint(self, *names: str) -> dict[str, list[int]]:
        """Fingerprint the tables to detect added, removed or modified files, without reading their contents."""
        return {
            path: files.fingerprint(self.spark, path) for path in map(self.path, names)
        }

    def comment_files(self, kind: str) -> DataFrame:
        """Return the ``file_name`` of every comment file of the given kind."""
        if self.is_text("comment_lines"):
            return text_files.list_file_names(
                self.spark, self.path("comment_lines")
            ).filter(text_files.comment_kind_from_path() == kind)
        return (
            self.table("comment_lines")
            .filter(F.col("kind") == kind)
            .select("file_name")
            .distinct()
        )

    def new_comment_lines(
        self,
        kind: str,
        processed_files: DataFrame,
        files_per_batch: int = MAX_FILES_PER_INGEST,
        start: int = 1,
    ) -> Iterator[DataFrame]:
        """Yield batches of lines from the files whose ``file_name`` is not in ``processed_files``.

        For text input, processed files are not read, and new lines are numbered consecutively from ``start``.
        """
        pending_files = self.comment_files(kind).join(
            processed_files, "file_name", "left_anti"
        )
        numbered_files = add_row_numbers(pending_files, ["file_name"], "place")
        is_text = self.is_text("comment_lines")
        path = self.path("comment_lines")
        source = (
            text_files.read_raw_lines(self.spark, path)
            if is_text
            else self.table("comment_lines")
        )
        for offset in range(0, numbered_files.count(), files_per_batch):
            batch_files = numbered_files.filter(
                F.col("place").between(offset, offset + files_per_batch - 1)
            ).collect()
            lines = source.filter(
                F.col("file_name").isin([row["file_name"] for row in batch_files])
            )
            if is_text:
                lines = text_files.build_line_table("comment_lines", lines, start)
                start += lines.count()
            yield lines.filter(F.col("kind") == kind)

    def rating_lines(self) -> DataFrame:
        """Return the parsed rating lines, including malformed ones."""
        return line_formats.parse_ratings(self.table("rating_lines"))

    def comment_lines(self, kind: str | None = None) -> DataFrame:
        """Return the parsed comment lines, including malformed ones, optionally filtered by ``kind``."""
        return line_formats.parse_comments(self.table("comment_lines"), kind)

    def catalog_lines(self) -> DataFrame:
        """Return the parsed catalog lines, including malformed ones."""
        return line_formats.parse_catalog(self.table("catalog_lines"))

    def catalog(self) -> DataFrame:
        return line_formats.deduplicate_catalog(
            line_formats.accepted(self.catalog_lines())
        )

    def vocabulary(self, max_size: int = MAX_VOCABULARY_SIZE) -> DataFrame:
        return line_formats.parse_vocabulary(self.table("vocabulary_lines"), max_size)

    def term_weights(self, weights_dir: str | None = None) -> keywords.TermWeights:
        """Load term weights from ``weights_dir`` if given, otherwise fit them on the stored comments."""
        if weights_dir:
            return models.load_term_weights(VersionedFolder(self.spark, weights_dir))
        return keywords.fit_term_weights(self.table("book_comments"))

    def factor_model(self, model_dir: str | None = None) -> FactorModel:
        """Load the model from ``model_dir`` if given, otherwise from ``user_factors`` and ``item_factors``."""
        if model_dir:
            return models.load_factor_model(VersionedFolder(self.spark, model_dir))
        return FactorModel(self.table("user_factors"), self.table("item_factors"))

    def user_vectors(
        self, model_dir: str | None = None
    ) -> tuple[DataFrame, ALSSettings]:
        """Return the user factors and settings of :meth:`factor_model`, for jobs that need no item factors."""
        return self._model_half("user_factors", model_dir)

    def item_vectors(
        self, model_dir: str | None = None
    ) -> tuple[DataFrame, ALSSettings]:
        """Return the item factors and settings of :meth:`factor_model`, for jobs that need no user factors."""
        return self._model_half("item_factors", model_dir)

    def sentiment_model(
        self, model_dir: str | None = None
    ) -> naive_bayes.NaiveBayesModel:
        """Load the model or updated counts from ``model_dir``, defaulting to the pretrained ``sentiment_terms``."""
        if not model_dir:
            return naive_bayes.from_pretrained_counts(self.table("sentiment_terms"))
        version = VersionedFolder(self.spark, model_dir).current()
        if "sentiment_terms" in version.schemas:
            return naive_bayes.from_pretrained_counts(version.table("sentiment_terms"))
        return models.load_naive_bayes(version.folder)

    def lexicon(self, lexicon_dir: str | None = None) -> DataFrame:
        """Load the extended lexicon from ``lexicon_dir`` if given, otherwise the ``lexicon`` table."""
        if lexicon_dir:
            return VersionedFolder(self.spark, lexicon_dir).current().table("lexicon")
        return self.table("lexicon")

    def _model_half(
        self, name: str, model_dir: str | None
    ) -> tuple[DataFrame, ALSSettings]:
        if not model_dir:
            return self.table(name), ALSSettings()
        model = self.factor_model(model_dir)
        return (model.users if name == "user_factors" else model.items), model.settings
