"""Storage for the tables, reports and quarantined lines in a job's output directory."""

import json
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starshelf.scratch import materialize, get_shared_dir
from starshelf.sources import line_formats
from starshelf.sources.growing_tables import ROWS_TABLE
from starshelf.sources.versions import Version, VersionedFolder

log = logging.getLogger("starshelf")


class MalformedLinesError(ValueError):
    """Raised in strict mode when an input has lines that cannot be parsed."""


class Outputs:
    """Stores named results under ``output_dir``, which defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = (
            output_dir or f"{get_shared_dir(spark)}/starshelf-output-{uuid.uuid4().hex}"
        )
        log.info("Results are stored under %s", self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path(name))

    def replace(self, name: str, rows: DataFrame, **notes) -> DataFrame:
        """Publish a new version of a table and return it reloaded from storage."""
        return self.folder(name).publish({ROWS_TABLE: rows}, **notes).table(ROWS_TABLE)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table written by :meth:`replace`."""
        return self.folder(name).current().table(ROWS_TABLE)

    def report(self, name: str, **metrics) -> None:
        """Log a job's metrics and save them under ``reports``."""
        log.info("%s: %s", name, json.dumps(metrics))
        self.folder(f"reports/{name}").publish(**metrics)

    def set_aside(self, name: str, parsed: DataFrame, strict: bool = False) -> None:
        """Quarantine malformed lines with their rejection reasons. In strict mode, raise if there are any."""
        rejected_lines = self.replace(
            f"quarantine/{name}", line_formats.get_rejected_lines(parsed)
        )
        if strict and (example := rejected_lines.first()):
            raise MalformedLinesError(
                f"{name} has {rejected_lines.count()} malformed lines, such as {example.asDict()}"
            )

    def quarantine(
        self, name: str, parsed: DataFrame, strict: bool = False
    ) -> DataFrame:
        """Quarantine malformed lines and return the valid ones, materializing first to avoid parsing twice."""
        lines = materialize(line_formats.drop_valid_line_text(parsed))
        self.set_aside(name, lines, strict)
        return line_formats.accepted(lines)

    def append_rating_lines(self, ratings: DataFrame, line_sep: str = "\n") -> None:
        """Append ``user_no,item_id,rating`` lines to the ``rating_lines`` text directory.

        The format cannot escape a comma in ``user_no``, so lines that would be misparsed are counted and reported.
        """
        observation = Observation()
        has_comma = F.col("user_no").contains(line_formats.COMMA)
        observed_ratings = ratings.observe(
            observation, F.count_if(has_comma).alias("n_lines")
        )
        lines = observed_ratings.select(line_formats.format_rating_line())
        lines.write.mode("append").text(self.path("rating_lines"), lineSep=line_sep)
        if observation.get.get("n_lines"):
            self.report("user_keys_with_commas", **observation.get)

    def replace_vocabulary_lines(
        self, ranked_terms: DataFrame, name: str = "vocabulary_lines"
    ) -> Version:
        """Write ``rank, term, freq`` rows as vocabulary files that are sorted by rank when read in file name order."""
        lines = ranked_terms.orderBy("rank").select(
            line_formats.format_vocabulary_line()
        )
        return self.folder(name).publish(texts={"lines": lines})
