import pytest

from starshelf.llm.frames import stored
from starshelf.llm.stages import resume_stages
from starshelf.sources.outputs import Outputs
from tests.llm.test_queries import write_corpus


def test_resume_reruns_only_incomplete_and_stale_stages(spark, tmp_path, output_dir):
    data_dir = write_corpus(
        tmp_path,
        documents=[(doc_id, "text") for doc_id in range(6)],
        benchmark=[(2, "item")],
    )
    calls = []
    failures = [OSError("the application was lost")]

    def filter_even_ids(spark, docs, data_dir):
        calls.append("even")
        return stored(docs).filter("doc_id % 2 = 0")

    def drop_benchmark_ids(spark, docs, data_dir):
        calls.append("unlisted")
        if failures:
            raise failures.pop()
        benchmark_df = spark.read.parquet(f"{data_dir}/benchmark.parquet")
        return docs.join(benchmark_df, docs.doc_id == benchmark_df.item_id, "left_anti")

    def resume() -> tuple[list[int], list[str]]:
        calls.clear()
        stages = [("even", filter_even_ids), ("unlisted", drop_benchmark_ids)]
        result = resume_stages(
            stages, data_dir, Outputs(spark, output_dir), {"unlisted": ["benchmark"]}
        )
        return sorted(row.doc_id for row in result.collect()), calls

    def overwrite_table(table: str, rows: list[tuple]) -> None:
        (staging_dir := tmp_path / f"new {table}").mkdir()
        write_corpus(staging_dir, **{table: rows})
        (tmp_path / f"{table}.parquet").write_bytes(
            (staging_dir / f"{table}.parquet").read_bytes()
        )

    with pytest.raises(OSError):
        resume()
    assert resume() == ([0, 4], ["unlisted"])
    assert resume() == ([0, 4], [])
    overwrite_table("benchmark", [(4, "item")])
    assert resume() == ([0, 2], ["unlisted"])
    overwrite_table("documents", [(doc_id, "text") for doc_id in range(3, 9)])
    assert resume() == ([6, 8], ["even", "unlisted"])
