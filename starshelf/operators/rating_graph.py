"""Iterative algorithms on the bipartite graph of users and the books they rated."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.operators import ratings
from starshelf.operators.lookups import Lookup, join_lookup, sample_for_skew_detection
from starshelf.operators.ratings import PAIR_COLUMNS
from starshelf.scratch import materialize

ITERATIONS_PER_CHECKPOINT = 3
# Needing more pruning passes than this suggests a long chain, so later passes also search for cascading removals.
SIMPLE_PRUNING_PASSES = 2
# The cascade search covers nodes whose degree is below this multiple of the minimum degree.
LOW_DEGREE_FACTOR = 2


def fit_biases(rows: DataFrame, sweeps: int, damping: float) -> DataFrame:
    """Fit ratings as the global mean plus a user bias and a book bias, alternating between book and user updates.

    Each bias is the sum of its residuals divided by the sum of its rating count and ``damping``.
    """
    rating_counts = ratings.materialize_rating_counts(rows)
    mean = rating_counts.agg(
        F.sum(F.col("n") * F.col("rating").cast("double")) / F.sum("n")
    ).first()[0]
    global_mean = F.lit(mean).cast("double")
    residual_sum = F.sum(F.col("n") * (F.col("rating") - global_mean - F.col("bias")))
    bias_aggs = F.sum("n").alias("n_ratings"), (
        residual_sum / (F.sum("n") + damping)
    ).alias("bias")

    with Lookup(rating_counts, "item_id") as by_item, Lookup(
        rating_counts, "user_no"
    ) as by_user:
        items = initial_items = materialize(
            rating_counts.withColumn("bias", F.lit(0.0))
            .groupBy("item_id")
            .agg(*bias_aggs)
        )
        users = initial_users = materialize(
            by_item.join(items).groupBy("user_no").agg(*bias_aggs)
        )
        for remaining_sweeps in reversed(range(sweeps - 1)):
            items = (
                by_user.join(users, sized_like=initial_users)
                .groupBy("item_id")
                .agg(*bias_aggs)
            )
            if remaining_sweeps % ITERATIONS_PER_CHECKPOINT == 0:
                items = materialize(items)
            users = (
                by_item.join(items, sized_like=initial_items)
                .groupBy("user_no")
                .agg(*bias_aggs)
            )
        biases = materialize(
            ratings.union_users_and_items(users, items, "n_ratings", "bias")
        )
    return biases.withColumn("global_mean", global_mean)


def _prune_partition(
    batches: Iterator[pa.RecordBatch], min_degree: int
) -> Iterator[pa.RecordBatch]:
    """Prune a partition's edges until convergence and yield the removed ones, flagging endpoints below ``min_degree``."""
    if not (input_batches := list(batches)):
        return
    edges = pa.Table.from_batches(input_batches)
    endpoints = {
        key: edges[key].combine_chunks().dictionary_encode().indices.to_numpy()
        for key in PAIR_COLUMNS
    }
    excess_degree = {key: np.zeros(len(edges), np.int64) for key in PAIR_COLUMNS}
    for key in PAIR_COLUMNS:
        excess_degree[key][endpoints[key]] = (
            edges[f"{key}_degree"].to_numpy() - min_degree
        )
    removed = np.zeros(len(edges), bool)
    while (
        to_remove := ~removed
        & np.logical_or(
            *(excess_degree[key][endpoints[key]] < 0 for key in PAIR_COLUMNS)
        )
    ).any():
        removed |= to_remove
        for key in PAIR_COLUMNS:
            np.subtract.at(excess_degree[key], endpoints[key][to_remove], 1)
    for key in PAIR_COLUMNS:
        edges = edges.append_column(
            f"{key}_fell", pa.array(excess_degree[key][endpoints[key]] < 0)
        )
    yield from edges.filter(removed).to_batches()


def _find_cascading_removals(
    edges: DataFrame, nodes: DataFrame, min_degree: int
) -> DataFrame:
    """Find nodes that later passes would remove, by pruning chains of low-degree nodes within each partition.

    A partition sees only some of a node's removed edges, so false negatives are possible but false positives are not.
    """
    low_degree_nodes = nodes.filter(F.col("degree") < LOW_DEGREE_FACTOR * min_degree)
    candidate_edges = edges
    for key in PAIR_COLUMNS:
        degrees = low_degree_nodes.select(
            key, F.col("degree").alias(f"{key}_degree")
        ).dropna()
        candidate_edges = join_lookup(
            candidate_edges, degrees, key, sample=sample_for_skew_detection(edges)
        )
    schema = candidate_edges.withColumns(
        {f"{key}_fell": F.lit(False) for key in PAIR_COLUMNS}
    ).schema
    removed_edges = materialize(
        candidate_edges.hint("rebalance").mapInArrow(
            partial(_prune_partition, min_degree=min_degree), schema
        )
    )
    users, items = (
        removed_edges.filter(f"{key}_fell").select(
            key, F.col(f"{key}_degree").alias("degree")
        )
        for key in PAIR_COLUMNS
    )
    return users.unionByName(items, allowMissingColumns=True)


def compute_k_core(rows: DataFrame, min_degree: int) -> DataFrame:
    """Return the users and books that remain after repeatedly removing nodes with degree below ``min_degree``.

    The edges are materialized once and never rewritten. Each pass only subtracts the edges of the
    newly removed nodes from the degree table. A node is a row with one null key.
    """
    edges = materialize(ratings.distinct_pairs(ratings.drop_incomplete(rows)))
    nodes = materialize(
        edges.groupingSets([["user_no"], ["item_id"]], *PAIR_COLUMNS).agg(
            F.count("*").alias("degree")
        )
    )
    lookups = {key: Lookup(edges, key) for key in PAIR_COLUMNS}
    n_passes = 0
    while not (to_remove := nodes.filter(F.col("degree") < min_degree)).isEmpty():
        if n_passes >= SIMPLE_PRUNING_PASSES:
            to_remove = to_remove.unionByName(
                _find_cascading_removals(edges, nodes, min_degree)
            ).distinct()
        to_remove = materialize(to_remove)
        degree_updates = nodes.unionByName(
            to_remove.withColumn("degree", -F.col("degree"))
        )
        for key, other_key in (PAIR_COLUMNS, reversed(PAIR_COLUMNS)):
            removed_edges = lookups[key].join(
                to_remove.select(key).dropna(), "left_semi"
            )
            degree_updates = degree_updates.unionByName(
                removed_edges.select(other_key, F.lit(-1).alias("degree")),
                allowMissingColumns=True,
            )
        degrees = degree_updates.groupBy(*PAIR_COLUMNS).agg(
            F.sum("degree").alias("degree")
        )
        nodes = materialize(degrees.filter(F.col("degree") > 0))
        n_passes += 1
    return ratings.union_users_and_items(
        nodes.dropna(subset="user_no"), nodes.dropna(subset="item_id"), "degree"
    )
