"""Top-k vector search by dot product or cosine similarity.

Queries have the columns ``query, features`` and candidates ``candidate, features``, with unique keys
of any sortable type. Results have one row per query, ``query, matches, scores``, with matches ordered
by descending score and then by key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.numeric import TIE_DECIMALS, sum_counts, dot_product
from starshelf.operators.partitioning import force_repartition, repartition_if_small
from starshelf.operators.ranking import top_per_group
from starshelf.operators.vector_cells import (
    CellIndex,
    search_result_schema,
    merge_top_k_lists,
)
from starshelf.operators.vector_kernels import CandidateBlock, search_candidate_stream
from starshelf.scratch import materialize

# Vectors up to this estimated size are broadcast; the session config overrides the default.
BROADCAST_CONF_KEY = "spark.starshelf.vectorBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
# Each task returns a full top-k list per broadcast query, so it should scan many candidates to amortize that cost.
CANDIDATES_PER_TASK = 500_000


@dataclass(frozen=True)
class ApproxSearchConfig:
    """Settings for approximate search, which probes only enough cells to reach the target ``recall``.

    Scores and each query's top match remain exact.
    """

    recall: float = 0.995


def select_as_role(vectors: DataFrame, key: str, role: str) -> DataFrame:
    """Select the key column, aliased to ``role`` (``query`` or ``candidate``), and ``features``."""
    return vectors.select(F.col(key).alias(role), "features")


def estimate_vector_size(
    vectors: DataFrame, key: str, values_per_row: int
) -> tuple[int, int]:
    """Return the row count and the estimated in-memory bytes for the keys plus ``values_per_row`` numbers per row."""
    key_bytes = sum_counts(F.octet_length(F.col(key).cast("string")))
    return vectors.agg(
        F.count("*"), key_bytes + F.count("*") * 8 * values_per_row
    ).first()


def get_vector_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)))


def _with_exclusions(
    df: DataFrame,
    role: str,
    broadcast_df: DataFrame,
    broadcast_role: str,
    exclude: DataFrame,
) -> DataFrame:
    """Add an ``excluded`` column listing the keys in ``broadcast_df`` that each row must not be matched with."""
    excluded_pairs = exclude.join(
        F.broadcast(broadcast_df.select(broadcast_role)), broadcast_role, "left_semi"
    )
    exclusion_lists = excluded_pairs.groupBy(role).agg(
        F.collect_set(broadcast_role).alias("excluded")
    )
    return df.join(exclusion_lists.hint("merge"), role, "left")


def _search_broadcast_candidates(
    queries: DataFrame,
    candidates: DataFrame,
    width: int,
    k: int,
    exclude: DataFrame | None,
    decimals: int | None,
) -> DataFrame:
    """Search by broadcasting the candidates. The caller checks their size, which also bounds each exclusion list."""
    broadcast_candidates = queries.sparkSession.sparkContext.broadcast(
        candidates.toArrow()
    )
    if exclude is not None:
        queries = _with_exclusions(queries, "query", candidates, "candidate", exclude)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = CandidateBlock(broadcast_candidates.value, width)
        for batch in batches:
            yield from block.search(batch, k, decimals)

    return force_repartition(queries, "query").mapInArrow(
        search_batches, search_result_schema(queries, candidates)
    )


def _search_broadcast_queries(
    queries: DataFrame,
    candidates: DataFrame,
    n_candidates: int,
    width: int,
    k: int,
    exclude: DataFrame | None,
    decimals: int | None,
) -> DataFrame:
    """Search by broadcasting the queries and scanning the candidates once.

    The caller checks the size of the queries, which also bounds each exclusion list.
    """
    sc = queries.sparkSession.sparkContext
    broadcast_queries = sc.broadcast(queries.toArrow())
    if exclude is not None:
        candidates = _with_exclusions(
            candidates, "candidate", queries, "query", exclude
        )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search_candidate_stream(
            broadcast_queries.value, batches, width, k, decimals
        )

    n_tasks = max(sc.defaultParallelism, math.ceil(n_candidates / CANDIDATES_PER_TASK))
    partitioned = candidates.repartition(n_tasks, F.xxhash64("candidate"))
    return merge_top_k_lists(
        partitioned.mapInArrow(
            search_batches, search_result_schema(queries, candidates)
        ),
        k,
    )


def _limit_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest keys among candidates with identical vectors, since the rest can never reach the top ``k``."""
    return materialize(
        top_per_group(
            repartition_if_small(candidates, "candidate"),
            ["features"],
            ["candidate"],
            k,
        ).drop("rank")
    )


def search(
    queries: DataFrame,
    candidates: DataFrame,
    width: int,
    k: int,
    exclude: DataFrame | None = None,
    decimals: int | None = None,
    shortcut: ApproxSearchConfig | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates, excluding the ``query, candidate`` pairs in ``exclude``.

    The strategy depends on the estimated input sizes. A small candidate set is broadcast and scored by
    matrix multiplication. Otherwise the queries are broadcast if they are small enough, and failing that
    a :class:`CellIndex` is used. All three strategies return the same exact results. Passing ``shortcut``
    enables approximate search, which uses the index regardless of size.
    """
    n_candidates, n_bytes = estimate_vector_size(candidates, "candidate", width)
    approximate = shortcut is not None and n_candidates > 0
    broadcast_threshold = get_vector_broadcast_threshold(queries.sparkSession)
    if not approximate and n_bytes <= broadcast_threshold:
        return _search_broadcast_candidates(
            queries, candidates, width, k, exclude, decimals
        )
    if (
        not approximate
        and 0
        < estimate_vector_size(queries, "query", width + k)[1]
        <= broadcast_threshold
    ):
        return _search_broadcast_queries(
            queries, candidates, n_candidates, width, k, exclude, decimals
        )
    if exclude is None:
        candidates = _limit_duplicate_vectors(candidates, k)
    index = CellIndex.build(candidates, n_candidates, width, k)
    n_probes = index.probes_needed(queries, k, shortcut.recall) if approximate else None
    return index.search(queries, k, exclude, decimals, n_probes)


def normalize_vectors(vectors: DataFrame, key: str, width: int) -> DataFrame:
    """L2-normalize the vectors, dropping zero vectors."""
    with_norms = vectors.withColumn(
        "length", F.sqrt(dot_product("features", "features", width))
    ).filter(F.col("length") > 0)
    unit_vector = F.array(
        *(F.col("features")[i] / F.col("length") for i in range(width))
    )
    return with_norms.select(key, unit_vector.alias("features"))


def nearest_by_cosine(
    vectors: DataFrame,
    key: str,
    width: int,
    k: int,
    shortcut: ApproxSearchConfig | None = None,
) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours in the same DataFrame, excluding itself.

    Zero vectors are dropped because their cosine similarity is undefined.
    """
    normalized = normalize_vectors(vectors, key, width)
    queries = select_as_role(normalized, key, "query")
    candidates = select_as_role(normalized, key, "candidate")
    results = search(
        queries, candidates, width, k + 1, decimals=TIE_DECIMALS, shortcut=shortcut
    )
    neighbours = F.filter(
        F.arrays_zip("matches", "scores"),
        lambda entry: entry["matches"] != F.col("query"),
    )
    return results.withColumn("others", F.slice(neighbours, 1, k)).select(
        "query", "others.matches", "others.scores"
    )


def explode_ranked_lists(
    results: DataFrame, query_col: str, match_col: str, score_col: str = "score"
) -> DataFrame:
    """Explode search results into one row per query and ``rank``, using the given column names."""
    entries = results.select(
        "query", "scores", F.posexplode("matches").alias("index", match_col)
    )
    return entries.selectExpr(
        f"query AS {query_col}",
        "index + 1 AS rank",
        match_col,
        f"scores[index] AS {score_col}",
    )
