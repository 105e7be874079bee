"""Streaming job that serves recommendation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.operators import top_lists
from starshelf.operators.lookups import join_lists
from starshelf.operators.top_lists import LIST_LENGTH, NUMBER_BYTES
from starshelf.scratch import materialize
from starshelf.sources.growing_tables import AppendTable
from starshelf.streaming.runner import StreamJob, deduplicate_stream


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    follow: bool = False,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Answer each request exactly once with the user's top recommendations. Unknown users get empty lists."""
    job = StreamJob("answer_requests", spark, data_dir, output_dir, follow)
    model = job.inputs.factor_model(model_dir)
    response_table = AppendTable(
        job.folder("answers"),
        "request_id BIGINT, user_no STRING, status STRING, item_ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>",
    )

    def write_batch(requests: DataFrame, batch_id: int) -> None:
        recommendations = materialize(
            top_lists.recommend_item_lists(
                model, length, users=top_lists.filter_model_users(model, requests)
            )
        )
        status = F.when(F.isnull("item_ids"), "unknown_user").otherwise("ok")
        filled_columns = {
            column: F.coalesce(column, F.array()) for column in ("item_ids", "scores")
        }
        responses = join_lists(
            requests, recommendations, "user_no", 2 * length * NUMBER_BYTES, "left"
        )
        response_table.add(
            responses.withColumns({"status": status, **filled_columns}), batch_id
        )

    job.run_with_state(
        deduplicate_stream(
            job.source("user_requests").select("request_id", "user_no"), "request_id"
        ),
        write_batch,
    )
    return response_table.read()
