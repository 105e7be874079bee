"""Inverted file (IVF) index for dot-product search over candidates that do not fit in one task's memory.

Candidates are clustered into cells around k-means centroids. A query is routed only to the cells it
probes, and each task returns only its local top ``k``, so query-candidate pairs are never materialized
as rows. To bound the work per task under skew, large cells are split into slices and frequently probed
cells are replicated into lanes. Each ``(cell, slice, lane)`` combination is called a tile.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starshelf.functions.numeric import dot_product
from starshelf.operators.lookups import join_lookup
from starshelf.operators.partitioning import (
    hash_bucket,
    force_repartition,
    repartition_if_small,
    task_count,
)
from starshelf.operators.ranking import top_per_group
from starshelf.operators.vector_kernels import (
    CandidateBlock,
    top_k_columns,
    find_nearest_centroids,
    split_batch,
    to_list_array,
    to_matrix,
)
from starshelf.scratch import materialize
from starshelf.session import local_frame

MAX_CELLS = 8192
# Minimum average cell size as a multiple of k, so that probing one cell yields a useful score threshold.
LISTS_PER_CELL = 4
TRAINING_POINTS_PER_CELL = 24
KMEANS_ITERATIONS = 8
CALIBRATION_QUERIES = 512
CANDIDATES_PER_SLICE = 100_000
QUERIES_PER_LANE = 50_000
PROBES_PER_TASK = 200_000
# When ranking cells for a query, assume the best member lies this fraction of the radius beyond the centroid.
MARGIN_SCALE = 0.2
# Allows for floating-point error and score rounding in the bound used to prune cells.
BOUND_TOLERANCE = 1e-6
# Vectors whose squared norm is this close to 1 count as unit vectors; BOUND_TOLERANCE covers the difference.
UNIT_NORM_TOLERANCE = 1e-9

TILE_KEYS = ["cell", "slice", "lane"]

CellMetric = Callable[[np.ndarray], np.ndarray]


def search_result_schema(queries: DataFrame, candidates: DataFrame) -> StructType:
    """Return the search result schema: a ``query`` with its ``matches`` and their ``scores``, highest first."""
    query_type = queries.schema["query"].dataType
    candidate_type = candidates.schema["candidate"].dataType
    return StructType.fromDDL(
        f"query {query_type.simpleString()}, matches array<{candidate_type.simpleString()}>, scores array<double>"
    )


def _sample(
    vectors: DataFrame, key: str, size: int, width: int, from_the_end: bool = False
) -> np.ndarray:
    sampled = vectors.orderBy(F.xxhash64(key), ascending=not from_the_end).limit(size)
    return to_matrix(sampled.select("features").toArrow()["features"], width)


def _score_upper_bounds(
    points: np.ndarray, centres: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """For each query and cell, return the maximum score of any vector within the cell's margin of its centroid."""
    return points @ centres.T + np.linalg.norm(points, axis=1, keepdims=True) * margins


def _normalized_centroid_distances(
    points: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the Euclidean distance from each L2-normalized query to each centroid."""
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    squared_distances = points / np.where(norms > 0, norms, 1) @ (-2 * centres.T)
    squared_distances += 1 + (centres**2).sum(axis=1)
    return np.sqrt(
        np.abs(squared_distances, out=squared_distances), out=squared_distances
    )


def _train_centroids(candidates: DataFrame, n_cells: int, width: int) -> np.ndarray:
    """Fit k-means centroids on a sample whose size depends only on the number of cells."""
    points = _sample(candidates, "candidate", n_cells * TRAINING_POINTS_PER_CELL, width)
    centroids = points[:n_cells].copy()
    for _ in range(KMEANS_ITERATIONS):
        cells = find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(cells, minlength=len(centroids))[:, None]
        np.add.at(sums, cells, points)
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


@dataclass(frozen=True)
class CellIndex:
    """IVF index of materialized ``members`` (``candidate, features, cell``) with each cell's centroid, radius and size.

    ``on_sphere`` is true if all members have unit norm, in which case a query's top matches are its nearest neighbours.
    """

    members: DataFrame
    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    on_sphere: bool

    @classmethod
    def build(
        cls, candidates: DataFrame, n_candidates: int, width: int, k: int
    ) -> "CellIndex":
        """Index a non-empty DataFrame of ``candidate, features`` for top-``k`` search."""
        n_cells = min(
            MAX_CELLS,
            math.isqrt(n_candidates),
            math.ceil(n_candidates / (LISTS_PER_CELL * k)),
        )
        centroids = _train_centroids(candidates, n_cells, width)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = to_matrix(batch["features"], width)
                cells = find_nearest_centroids(points, centroids)
                distances = pa.array(np.linalg.norm(points - centroids[cells], axis=1))
                yield batch.append_column(
                    "cell", pa.array(cells, pa.int32())
                ).append_column("distance", distances)

        schema = StructType(
            candidates.schema.fields
            + StructType.fromDDL("cell int, distance double").fields
        )
        members = materialize(
            repartition_if_small(candidates, "candidate").mapInArrow(
                assign_cells, schema
            )
        )
        radii = np.zeros(len(centroids))
        sizes = np.zeros(len(centroids), np.int64)
        is_unit = (
            F.abs(dot_product("features", "features", width) - 1) < UNIT_NORM_TOLERANCE
        )
        cell_stats = (
            members.groupBy("cell")
            .agg(F.max("distance"), F.count("*"), F.every(is_unit))
            .collect()
        )
        for cell, radius, size, _ in cell_stats:
            radii[cell], sizes[cell] = radius, size
        return cls(
            members.drop("distance"),
            centroids,
            radii,
            sizes,
            all(all_unit for *_, all_unit in cell_stats),
        )

    def _measures(self) -> tuple[CellMetric, CellMetric]:
        """Return two functions that give, per query and cell, the probe priority and an upper bound on member scores.

        In high dimensions the cells' bounding balls overlap heavily. However, a member is closer to its own
        centroid than to any other, so its distance from a query is at least half the difference between the
        query's distances to that centroid and to the nearest one. For unit vectors, this lower bound on the
        distance gives an upper bound on the score.
        """
        centroids, radii = self.centres, self.radii
        if not self.on_sphere:
            priority_fn, upper_bound_fn = (
                partial(_score_upper_bounds, centres=centroids, margins=scale * radii)
                for scale in (MARGIN_SCALE, 1)
            )
            return priority_fn, upper_bound_fn

        def unit_sphere_upper_bounds(points: np.ndarray) -> np.ndarray:
            distances = _normalized_centroid_distances(points, centroids)
            min_member_distances = (
                distances - distances.min(axis=1, keepdims=True)
            ) / 2
            score_bounds = np.linalg.norm(points, axis=1, keepdims=True) * (
                1 - min_member_distances**2 / 2
            )
            return np.minimum(
                score_bounds, _score_upper_bounds(points, centroids, radii)
            )

        return (
            lambda points: -_normalized_centroid_distances(points, centroids),
            unit_sphere_upper_bounds,
        )

    def probes_needed(self, queries: DataFrame, k: int, recall: float) -> int:
        """Estimate how many of its highest-priority cells a query must probe to reach the target ``recall`` at ``k``.

        This depends on the vector distribution, so it is calibrated by scoring sample queries against all members.
        """
        width = self.centres.shape[1]
        # With shared keys, sampling in the same hash order would select the centroids' training points and overestimate recall.
        may_share_keys = (
            queries.schema["query"].dataType
            == self.members.schema["candidate"].dataType
        )
        sample_queries = _sample(
            queries, "query", CALIBRATION_QUERIES, width, from_the_end=may_share_keys
        )
        priority_fn, _ = self._measures()
        probe_depths = (
            np.argsort(
                top_k_columns(priority_fn(sample_queries), len(self.centres)), axis=1
            )
            + 1
        )

        def find_top_members(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = sample_queries @ to_matrix(batch["features"], width).T
                top_columns = top_k_columns(scores, k)
                query_idx = np.arange(len(sample_queries)).repeat(top_columns.shape[1])
                member_idx = top_columns.ravel()
                depth = probe_depths[query_idx, batch["cell"].to_numpy()[member_idx]]
                yield pa.record_batch(
                    {
                        "trial": query_idx,
                        "score": scores[query_idx, member_idx],
                        "depth": depth,
                    }
                )

        partial_top_k = repartition_if_small(self.members, "candidate").mapInArrow(
            find_top_members, "trial bigint, score double, depth bigint"
        )
        exact_top_k = top_per_group(
            partial_top_k, ["trial"], [F.desc("score"), "depth"], k
        )
        return math.ceil(exact_top_k.agg(F.percentile("depth", recall)).first()[0] or 1)

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclude: DataFrame | None,
        decimals: int | None,
        n_probes: int | None,
    ) -> DataFrame:
        """Search all cells that cannot be pruned or, for approximate search, the ``n_probes`` with highest priority.

        A first pass over the highest-priority cell gives each query a lower bound (``floor``) on its ``k``-th
        score. No member of a cell scores more than ``query . centroid + |query| * radius``, so cells whose
        upper bound is below that threshold are pruned without losing results. A cell whose upper bound reaches
        the best first-pass score (``lead``) is always searched, so the top match is always exact.
        """
        (priority_fn, upper_bound_fn), sizes = self._measures(), self.sizes
        max_cells_needed = np.searchsorted(np.sort(sizes).cumsum(), k) + 1

        def select_top_cells(points: np.ndarray, n_cells: int) -> np.ndarray:
            """Return a mask of each query's top ``n_cells`` cells, extended until they hold ``k`` members."""
            order = top_k_columns(priority_fn(points), max(n_cells, max_cells_needed))
            members_before = sizes[order].cumsum(axis=1) - sizes[order]
            probe_mask = np.zeros((len(points), len(sizes)), bool)
            np.put_along_axis(
                probe_mask,
                order,
                (np.arange(order.shape[1]) < n_cells) | (members_before < k),
                axis=1,
            )
            return probe_mask

        def select_cells_to_probe(
            points: np.ndarray, chunk: pa.RecordBatch
        ) -> np.ndarray:
            bounds = upper_bound_fn(points)
            may_reach_top_k, may_rank_first = (
                bounds >= chunk[name].to_numpy()[:, None] for name in ("floor", "lead")
            )
            return (
                may_reach_top_k & (may_rank_first | select_top_cells(points, n_probes))
                if n_probes
                else may_reach_top_k
            )

        def score_lower_bound(index: int) -> Column:
            score = F.get("scores", index)
            return F.coalesce(
                F.max(score - BOUND_TOLERANCE * (1 + F.abs(score))), F.lit(-math.inf)
            )

        first_pass = self._search(
            self._probes(queries, lambda points, _: select_top_cells(points, 1)),
            k,
            exclude,
            decimals,
        )
        thresholds = first_pass.groupBy("query").agg(
            score_lower_bound(k - 1).alias("floor"), score_lower_bound(0).alias("lead")
        )
        queries_with_thresholds = queries.join(thresholds, "query")
        return merge_top_k_lists(
            self._search(
                self._probes(queries_with_thresholds, select_cells_to_probe),
                k,
                exclude,
                decimals,
            ),
            k,
        )

    def _probes(
        self,
        queries: DataFrame,
        select_cells: Callable[[np.ndarray, pa.RecordBatch], np.ndarray],
    ) -> DataFrame:
        """Return one row per query and non-empty cell set in the query-by-cell mask from ``select_cells``."""
        width = self.centres.shape[1]
        non_empty = self.sizes > 0

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in split_batch(batch, len(non_empty)):
                    probe_mask = (
                        select_cells(to_matrix(chunk["features"], width), chunk)
                        & non_empty
                    )
                    cells = to_list_array(
                        probe_mask.sum(axis=1), probe_mask.nonzero()[1].astype(np.int32)
                    )
                    yield chunk.append_column("cells", cells)

        schema = StructType(
            queries.schema.fields + StructType.fromDDL("cells array<int>").fields
        )
        routed = materialize(
            force_repartition(queries, "query").mapInArrow(route_queries, schema)
        )
        return routed.withColumn("cell", F.explode("cells")).drop("cells")

    def _tiles(
        self, probes: DataFrame, probe_counts: list[Row]
    ) -> tuple[DataFrame, DataFrame]:
        """Salt and replicate probes and members into tiles, pairing a probe with each member of its cell exactly once."""
        tile_counts = [
            (
                cell,
                math.ceil(self.sizes[cell] / CANDIDATES_PER_SLICE),
                math.ceil(n_probes / QUERIES_PER_LANE),
            )
            for cell, n_probes in probe_counts
        ]
        grid = F.broadcast(
            local_frame(
                probes.sparkSession, tile_counts, "cell int, n_slices int, n_lanes int"
            )
        )

        def assign_tiles(
            df: DataFrame, key: str, salt_col: str, replica_col: str
        ) -> DataFrame:
            return df.join(grid, "cell").select(
                *df.columns,
                hash_bucket([key], F.col(f"n_{salt_col}s")).alias(salt_col),
                F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_col}s") - 1)).alias(
                    replica_col
                ),
            )

        return assign_tiles(probes, "query", "lane", "slice"), assign_tiles(
            self.members, "candidate", "slice", "lane"
        )

    def _search(
        self, probes: DataFrame, k: int, exclude: DataFrame | None, decimals: int | None
    ) -> DataFrame:
        """Return a partial top-``k`` list for each probe and each slice of its cell."""
        width = self.centres.shape[1]
        probe_counts = probes.groupBy("cell").count().collect()
        tiled_probes, tiled_members = self._tiles(probes, probe_counts)
        if exclude is not None:
            candidate_slices = tiled_members.filter(F.col("lane") == 0).select(
                "candidate", "cell", "slice"
            )
            exclusions = join_lookup(exclude, candidate_slices, "candidate").groupBy(
                "query", "cell", "slice"
            )
            tiled_probes = tiled_probes.join(
                exclusions.agg(F.collect_set("candidate").alias("excluded")),
                ["query", "cell", "slice"],
                "left",
            )

        def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return CandidateBlock(candidates, width).search_table(queries, k, decimals)

        n_tasks = max(
            task_count(probes.sparkSession),
            math.ceil(sum(n for _, n in probe_counts) / PROBES_PER_TASK),
        )
        tiled_probes, tiled_members = (
            df.repartition(n_tasks, *TILE_KEYS).groupBy(*TILE_KEYS)
            for df in (tiled_probes, tiled_members)
        )
        return tiled_probes.cogroup(tiled_members).applyInArrow(
            search_tile, search_result_schema(probes, self.members)
        )


def merge_top_k_lists(partial_lists: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial lists from multiple tasks into its overall top ``k``."""
    entries = partial_lists.select(
        "query", F.inline_outer(F.arrays_zip("matches", "scores"))
    )
    top_k = top_per_group(
        entries, ["query"], [F.desc_nulls_last("scores"), "matches"], k
    )
    entry = F.when(F.isnotnull("scores"), F.struct("rank", "matches", "scores"))
    merged = top_k.groupBy("query").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return merged.select("query", "entries.matches", "entries.scores")
