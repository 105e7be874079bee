"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's output."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.llm.decontamination import drop_contaminated
from starshelf.llm.digest_index import DigestIndex
from starshelf.llm.frames import stored
from starshelf.llm.jaccard_join import JaccardJoin
from starshelf.llm.language_id import fit_language_model
from starshelf.llm.queries import build_packing_report
from starshelf.llm.stages import resume_stages
from starshelf.scratch import new_scratch_path
from starshelf.sources.outputs import Outputs


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the rows with a ``lang`` label, and keep confidently classified documents.

    Drops null texts, texts without letters, gibberish and ties between languages. Without labels, the result is empty.
    """
    return fit_language_model(docs).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring ASCII case and keeping the row with the largest id."""
    return DigestIndex(spark, new_scratch_path(spark)).new_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 0.75 Jaccard similarity of five-word shingles, keeping each cluster's smallest id."""
    return JaccardJoin(docs).one_per_component()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return build_packing_report(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def resume_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``output_dir`` and skip stages that are up to date.

    A failed run resumes at the incomplete stage. Changing the benchmark reruns only the last two stages.
    """
    return resume_stages(
        STAGES,
        sf_dir,
        Outputs(spark, output_dir),
        {"benchmark_decontamination": ["benchmark"]},
    )
