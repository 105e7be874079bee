"""Run a pipeline of checkpointed stages that can resume after the Spark application fails."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starshelf import files
from starshelf.llm.frames import frugally
from starshelf.scratch import short_lived_results
from starshelf.sources.growing_tables import ROWS_TABLE
from starshelf.sources.outputs import Outputs

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def resume_stages(
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    outputs: Outputs,
    extra_inputs: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Run the stages on the ``documents`` table, publish each output under its stage name, and return the last.

    Each output records its lineage: the upstream output's version and the file fingerprints of the tables
    that ``extra_inputs`` lists for its stage. A stage runs only if its output is missing or its lineage
    has changed. Its intermediate tables are dropped as soon as it finishes.
    """
    spark = outputs.spark

    def fingerprint_table(table: str) -> list:
        path = files.get_qualified_path(spark, f"{data_dir}/{table}.parquet")
        return [path, *files.fingerprint(spark, path)]

    upstream = fingerprint_table("documents")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in stages:
        lineage = [upstream, *map(fingerprint_table, extra_inputs.get(name, ()))]
        folder = outputs.folder(name)
        version = folder.latest()
        if version is None or version.notes.get("made_from") != lineage:
            with short_lived_results(spark):
                result = stage(spark, docs, data_dir)
                with frugally(spark):
                    version = folder.publish({ROWS_TABLE: result}, made_from=lineage)
        docs = version.table(ROWS_TABLE)
        upstream = [*lineage, name, version.number]
    return docs
