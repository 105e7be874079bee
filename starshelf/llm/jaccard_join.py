"""An exact self-join of documents on the Jaccard similarity of their word shingles.

See :mod:`starshelf.llm.segments` for the signature scheme. Identical sets are deduplicated, and
:mod:`starshelf.llm.jaccard_screen` assigns those that may have a match to blocks. Each block is
self-joined within a task. Blocks then exchange signatures, and each set allocates its probe budget to the
posting lists that are shortest in the rest of the corpus and is sent to the blocks in those lists. A row
therefore represents a (set, block) pair, never a pair of sets, and hot signatures and groups are never capped.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starshelf.llm import exchange, jaccard_screen
from starshelf.llm.arrays import mark_run_starts
from starshelf.llm.components import find_connected_components
from starshelf.llm.frames import (
    filter_by_row_keys,
    select_keyed_texts,
    ensure_parallelism,
    stored,
    total,
)
from starshelf.llm.segments import (
    DELETION_KEY_TAG,
    BlockIndex,
    SimilarityConfig,
    select_cheapest_probes,
    build_index_entries,
    build_shingle_sets,
)
from starshelf.operators.lookups import join_lookup
from starshelf.operators.partitioning import task_count

MAX_BLOCK_WEIGHT = 200_000
# Counts of a block's members with a signature, intact and after a deletion, and their group if they all share one.
POSTING_DTYPE = np.dtype(
    [
        ("signature", "<i8"),
        ("block", "<i8"),
        ("group", "<i8"),
        ("n_whole", "<i4"),
        ("n_cut", "<i4"),
    ]
)
POSTINGS_SCHEMA = "signature bigint, block bigint, group bigint, n_whole int, n_cut int"
ALREADY_EMITTED = -1
# Deletion-only signatures never match, but above this many postings they are emitted instead of buffered.
MAX_BUFFERED_POSTINGS = 64
BLOCKS_PER_LIST = 4096
PAIRS_SCHEMA = "doc_id bigint, other_id bigint, intersection bigint, union bigint"


def _texts(table: pa.Table) -> pa.Array:
    return table["text"].combine_chunks()


def _find_cross_block_postings(
    parcels: Iterator[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    buffer = np.zeros(0, POSTING_DTYPE)
    for chunk in exchange.coalesce_chunks(parcels):
        buffer = np.concatenate((buffer, chunk))
        buffer = buffer.take(np.argsort(buffer["signature"]))
        is_run_start = mark_run_starts(buffer["signature"])
        run_ids = np.cumsum(is_run_start) - 1
        n_blocks = np.bincount(run_ids)
        n_whole = np.bincount(run_ids, buffer["n_whole"])
        is_shared = (
            (n_blocks > 1) & (n_whole > 0) | (n_blocks > MAX_BUFFERED_POSTINGS)
        )[run_ids]
        new_postings = buffer.compress(is_shared & (buffer["block"] != ALREADY_EMITTED))
        yield pa.record_batch(
            {field: new_postings[field].copy() for field in POSTING_DTYPE.names}
        )
        buffer["block"][is_shared], buffer["n_whole"][is_shared] = ALREADY_EMITTED, 1
        buffer = buffer.compress(is_run_start | ~is_shared)


def _remap_groups(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "group"), "group", "left")
    return joined.withColumn("group", F.coalesce("root", "group")).drop("root")


class JaccardJoin:
    """A Jaccard similarity self-join of ``docs``.

    Each text is lowercased (ASCII only), split on ASCII whitespace and represented by its set of word
    shingles. A text shorter than one shingle yields a single shingle of all its words. A null text or one
    without words has an empty set and matches nothing. Rows with null or duplicate ids are treated like any
    other document. ``block_weight``, in shingles, bounds task memory and does not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_weight: int = MAX_BLOCK_WEIGHT,
    ):
        self._docs = docs
        self._similarity = similarity
        self._block_weight = block_weight
        self._n_tasks = task_count(docs.sparkSession)
        texts = select_keyed_texts(ensure_parallelism(docs))
        self._rows = jaccard_screen.compute_set_stats(texts, similarity)
        self._sets = jaccard_screen.deduplicate_sets(self._rows)
        self._blocks = jaccard_screen.assign_candidate_blocks(
            texts, self._sets, similarity, block_weight
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component)."""
        return self._with_leaders().select(
            "row_key.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
        )

    def one_per_component(self) -> DataFrame:
        """Return the full row with the smallest id in each component, keeping one copy of duplicate rows."""
        return filter_by_row_keys(
            self._docs,
            stored(self._with_leaders().filter("row_key = leader").select("row_key")),
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id`` (the smallest id with the same non-empty set, or its own id)."""
        representatives = self._sets.select("digest", "first")
        joined = join_lookup(
            self._rows.select("row_key", "digest"), representatives, "digest", "left"
        )
        return joined.select(
            "row_key.doc_id",
            F.coalesce("first.row_key.doc_id", "row_key.doc_id").alias("class_id"),
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of :meth:`membership` classes once, with its intersection and union sizes."""

        def build_pairs(
            left: pa.Table, right: pa.Table, sizes: dict[str, np.ndarray]
        ) -> pa.Table:
            return pa.table(
                {"doc_id": left["doc_id"], "other_id": right["doc_id"], **sizes}
            )

        return self._report_links(
            self._blocks.withColumn("doc_id", F.col("first.row_key.doc_id")),
            build_pairs,
            PAIRS_SCHEMA,
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links`` (the number of other rows it matches, including duplicates).

        Matches are aggregated in the task that verifies them, so pairs are never materialized as rows.
        Unlike :meth:`components`, this has to verify every match between distinct sets.
        """

        def count_links(
            left: pa.Table, right: pa.Table, _: dict[str, np.ndarray]
        ) -> pa.Table:
            nodes = np.append(left["node"], right["node"])
            neighbor_counts = np.append(right["n_rows"], left["n_rows"])
            links = pa.table({"node": nodes, "n": neighbor_counts})
            return links.group_by("node", use_threads=False).aggregate([("n", "sum")])

        row_counts = stored(
            self._rows.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.count("*").alias("n_rows"))
        )
        members = self._blocks.join(row_counts.hint("merge"), "digest")
        partial_counts = self._report_links(
            members, count_links, "node bigint, n_sum bigint"
        )
        by_node = partial_counts.groupBy("node").agg(F.sum("n_sum").alias("n_others"))
        by_set = row_counts.join(
            by_node.join(self._blocks.select("node", "digest"), "node"),
            "digest",
            "left",
        )
        counts = stored(
            by_set.select(
                "digest",
                (F.col("n_rows") - 1 + F.zeroifnull("n_others")).alias("n_links"),
            )
        )
        rows = join_lookup(
            self._rows.select("row_key", "digest"), counts, "digest", "left"
        )
        return rows.select("row_key.doc_id", F.zeroifnull("n_links").alias("n_links"))

    def _report_links(
        self, blocks: DataFrame, output_fn: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Verify each matching pair once. ``output_fn`` gets both sides of a task's pairs and their overlap sizes."""
        similarity = self._similarity

        def verify(probe_rows: pa.Table, build_rows: pa.Table) -> pa.Table:
            build_sizes, build_nodes, probe_sizes, probe_nodes = (
                side[column].to_numpy()
                for side in (build_rows, probe_rows)
                for column in ("weight", "node")
            )

            def is_larger(probe_idx: int, build_idx: np.ndarray) -> np.ndarray:
                size_diff = build_sizes[build_idx] - probe_sizes[probe_idx]
                return np.where(
                    size_diff == 0,
                    build_nodes[build_idx] > probe_nodes[probe_idx],
                    size_diff > 0,
                )

            links = BlockIndex(_texts(build_rows), similarity).links(
                _texts(probe_rows), is_larger
            )
            probe_idx, build_idx, intersection, union = (
                np.array(list(links), np.int64).reshape(-1, 4).T
            )
            endpoints = probe_rows.drop_columns("text").take(
                probe_idx
            ), build_rows.drop_columns("text").take(build_idx)
            return output_fn(*endpoints, {"intersection": intersection, "union": union})

        members = stored(blocks.withColumn("group", F.col("node")))
        local_targets = members.select("node", F.col("block").alias("target"))
        return self._visit(
            members,
            self._probe(members, self._shared_subsets(members)).union(local_targets),
            verify,
            schema,
        )

    def _with_leaders(self) -> DataFrame:
        members = stored(self._merged_at_home())
        postings = self._shared_subsets(members)
        # An initial probe per group merges most large near-duplicate clusters, so members can skip their posting lists.
        roots = self._merged_by(members, self._scouts(postings))
        members = _remap_groups(members, roots)
        postings = _remap_groups(postings, roots)
        roots = self._merged_by(members, self._probe(members, postings))

        grouped = stored(
            _remap_groups(members.select("digest", "first", "group"), roots)
        )
        group_leaders = grouped.groupBy("group").agg(
            F.min("first").row_key.alias("leader")
        )
        member_leaders = join_lookup(grouped.drop("first"), group_leaders, "group")
        leader = F.coalesce("leader", "first.row_key").alias("leader")
        set_leaders = self._sets.join(member_leaders, "digest", "left").select(
            "digest", leader
        )
        rows = join_lookup(
            self._rows.select("row_key", "digest", "n_shingles"),
            set_leaders,
            "digest",
            "left",
        )
        return rows.withColumn("leader", F.coalesce("leader", "row_key"))

    def _grouped(self, df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(self._n_tasks, *keys).groupBy(*keys)

    def _merged_at_home(self) -> DataFrame:
        """Add a ``group`` column: the smallest node in each member's connected component within its block."""
        similarity = self._similarity

        def merge_within_block(members: pa.Table) -> pa.Table:
            texts = _texts(members)
            nodes = members["node"].to_numpy()
            return members.append_column(
                "group",
                [BlockIndex(texts, similarity).merge_groups(texts, nodes, nodes)[1]],
            )

        schema = self._blocks.withColumn("group", F.lit(None).cast("bigint")).schema
        return self._grouped(self._blocks, "block").applyInArrow(
            merge_within_block, schema
        )

    def _shared_subsets(self, members: DataFrame) -> DataFrame:
        """Materialize the postings of signatures found in multiple blocks. Mixed groups get one placeholder id per block."""
        similarity = self._similarity
        n_buckets = exchange.choose_bucket_count(members, 2 * total(members, "weight"))

        def build_postings(block: pa.Table) -> pa.Table:
            keys, rows = build_index_entries(
                build_shingle_sets(_texts(block), similarity), similarity
            )
            starts = np.flatnonzero(mark_run_starts(keys >> 1))
            groups = block["group"].to_numpy()[rows]
            entries = np.empty(len(starts), POSTING_DTYPE)
            entries["signature"], entries["block"] = (
                keys[starts].view(np.int64) & ~1,
                block["block"][0].as_py(),
            )
            is_single_group = np.minimum.reduceat(
                groups, starts
            ) == np.maximum.reduceat(groups, starts)
            entries["group"] = np.where(
                is_single_group, groups[starts], -1 - entries["block"]
            )
            entries["n_cut"] = np.add.reduceat(keys & DELETION_KEY_TAG, starts)
            entries["n_whole"] = np.diff(starts, append=len(keys)) - entries["n_cut"]
            return pa.table(
                exchange.pack_buckets(entries, (entries["signature"] >> 1) % n_buckets)
            )

        blocks = self._grouped(members.select("block", "group", "text"), "block")
        packed_df = blocks.applyInArrow(build_postings, exchange.PACKED_BUCKET_SCHEMA)
        return stored(
            exchange.reduce_buckets(
                packed_df,
                n_buckets,
                POSTING_DTYPE,
                _find_cross_block_postings,
                POSTINGS_SCHEMA,
            )
        )

    @staticmethod
    def _scouts(postings: DataFrame) -> DataFrame:
        """Route each group's first member to the earlier block that most often comes first in its posting lists."""
        first_block = F.min("block").over(Window.partitionBy("signature"))
        candidates = (
            postings.filter("group > 0 AND n_whole > 0")
            .withColumn("target", first_block)
            .filter("target < block")
        )
        return candidates.groupBy(F.col("group").alias("node")).agg(
            F.mode("target", deterministic=True).alias("target")
        )

    def _probe(self, members: DataFrame, postings: DataFrame) -> DataFrame:
        """Pair each ``node`` with every ``target`` block that may hold an equal-sized or larger match from another group."""
        similarity = self._similarity

        def select_probes(block: pa.Table, costs: pa.Table) -> pa.Table:
            signatures = costs["signature"].to_numpy().view(np.uint64)
            keys = np.concatenate(
                (signatures, signatures | DELETION_KEY_TAG, np.zeros(1, np.uint64))
            )
            order = np.argsort(keys, kind="stable")
            keys, sizes = (
                keys[order],
                np.concatenate((costs["n_whole"], costs["n_cut"], [0]))[order],
            )

            def get_list_sizes(query_keys: np.ndarray) -> np.ndarray:
                positions = np.searchsorted(keys, query_keys) % len(keys)
                return sizes[positions] * (keys[positions] == query_keys)

            rows, probes = select_cheapest_probes(
                build_shingle_sets(_texts(block), similarity),
                similarity,
                get_list_sizes,
            )
            hits = get_list_sizes(probes) > 0
            return (
                block.drop_columns("text")
                .take(rows[hits])
                .append_column("key", [probes[hits].view(np.int64)])
            )

        signature_window = Window.partitionBy("signature")
        group_window = Window.partitionBy("signature", "group")
        other_group_counts = [
            (F.sum(c).over(signature_window) - F.sum(c).over(group_window)).alias(c)
            for c in ("n_whole", "n_cut")
        ]
        costs = postings.select("block", "signature", *other_group_counts).filter(
            "n_whole + n_cut > 0"
        )
        blocks = self._grouped(
            members.select("node", "block", "group", "text"), "block"
        )
        probes = blocks.cogroup(self._grouped(costs, "block")).applyInArrow(
            select_probes, "node bigint, block bigint, group bigint, key bigint"
        )
        unpivot_expr = f"stack(2, signature, n_whole, signature | {DELETION_KEY_TAG}, n_cut) AS (key, n)"
        entries = postings.selectExpr("block", "group AS holder", unpivot_expr).filter(
            "n > 0"
        )
        # Collect each group's blocks into bounded arrays, so its own members can skip them before the explode.
        grouped_entries = entries.groupBy(
            "key", "holder", F.expr(f"block DIV {BLOCKS_PER_LIST}")
        )
        block_lists = grouped_entries.agg(F.collect_list("block").alias("blocks"))
        candidates = (
            probes.join(block_lists, "key")
            .filter("holder != group")
            .withColumn("target", F.explode("blocks"))
        )
        return candidates.filter("target != block").select("node", "target").distinct()

    def _visit(
        self,
        members: DataFrame,
        targets: DataFrame,
        join_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``join_fn`` to probe rows and their target block's members. Hot blocks are replicated by salting."""
        weighted_targets = stored(
            targets.join(members.select("node", "weight"), "node")
        )
        replica_counts = weighted_targets.groupBy("target").agg(
            F.ceil(F.sum("weight") / self._block_weight).alias("n_copies")
        )
        with_replica_counts = join_lookup(
            weighted_targets.drop("weight"), replica_counts, "target"
        )
        probe_rows = with_replica_counts.select(
            "node", "target", F.pmod(F.xxhash64("node"), "n_copies").alias("copy")
        )
        build_rows = (
            probe_rows.select("target", "copy")
            .distinct()
            .join(members, F.expr("target = block"))
        )
        columns = [
            column
            for column in build_rows.columns
            if column not in ("digest", "first", "block")
        ]
        sides = [
            side.select(*columns).toDF(*columns)
            for side in (probe_rows.join(members, "node"), build_rows)
        ]
        probe_side, build_side = (
            self._grouped(side, "target", "copy") for side in sides
        )
        return probe_side.cogroup(build_side).applyInArrow(join_fn, schema)

    def _merged_by(self, members: DataFrame, targets: DataFrame) -> DataFrame:
        """Probe ``targets`` and return the new ``root`` of each group that is connected to one with a smaller id."""
        similarity = self._similarity

        def merge_across_blocks(probe_rows: pa.Table, build_rows: pa.Table) -> pa.Table:
            groups = probe_rows["group"].to_numpy(), build_rows["group"].to_numpy()
            merged = BlockIndex(_texts(build_rows), similarity).merge_groups(
                _texts(probe_rows), *groups
            )
            old_groups = np.concatenate(groups)
            new_groups = np.concatenate(merged)
            return pa.table({"group": old_groups, "root": new_groups}).filter(
                old_groups != new_groups
            )

        return find_connected_components(
            self._visit(
                members, targets, merge_across_blocks, "group bigint, root bigint"
            )
        )
