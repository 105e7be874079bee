"""Training factor models by alternating least squares (Zhou et al., 2008; Hu et al., 2008)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starshelf.operators import als_blocks, ratings, user_dictionary
from starshelf.operators.factor_model import FactorModel, ALSSettings
from starshelf.operators.least_squares import SideFitter
from starshelf.operators.lookups import join_lookup, sample_for_skew_detection
from starshelf.operators.partitioning import with_shuffle_partitions
from starshelf.operators.ranking import add_row_numbers
from starshelf.scratch import materialize
from starshelf.session import (
    PrePickledFunction,
    run_concurrently,
    clone_session_without_aqe,
)

# A block must be large enough to justify a task's overhead, and small enough to fit in its memory.
MIN_BLOCK_RATINGS = 75_000
MAX_BLOCK_RATINGS = 2_000_000
# A block also holds its keys' factor vectors, which dominate memory when each key has few ratings.
MAX_BLOCK_KEYS = 500_000
# Target number of ratings per task for the joins and aggregation that precede block assignment.
RATINGS_PER_TASK = 500_000
# A block is unpacked in pages of this many ratings.
PAGE_RATINGS = 200_000
# At or above this many ratings per block, shuffling an item's partial sums is cheaper than its users' vectors.
POPULAR_RATINGS_PER_BLOCK = 32
# Ratings of such items need no shuffled vectors, so each counts as only this fraction towards the block size.
AGGREGATED_RATING_WEIGHT = 1 / 4
# A skewed key with more ratings than this fraction of a block is salted into shards of that size.
BLOCK_SIZE_FRACTION = 1 / 4
# Messages are materialized after this many sweeps, which bounds recomputation when an executor is lost.
SWEEPS_PER_JOB = 5
MESSAGE_SCHEMA = from_arrow_schema(als_blocks.MESSAGE_ARROW_SCHEMA)


class Trainer:
    """Partitions non-null ratings (``user_no, item_id, rating``) into :mod:`als_blocks`, reusable across fits.

    User factors are solved last. Up to rounding, a model depends only on the ratings and the settings:
    ``n_blocks`` only controls parallelism. Exiting the ``with`` block unpersists the blocks.
    """

    def __init__(self, rows: DataFrame, n_blocks: int | None = None):
        spark = rows.sparkSession
        count = F.count("*").alias("n_ratings")
        setup_jobs = (
            lambda: add_row_numbers(
                rows.groupBy("user_no").agg(count), ["user_no"], "id"
            ),
            lambda: materialize(rows.groupBy("item_id").agg(count)).withColumn(
                "id", F.col("item_id").cast("bigint")
            ),
            rows.count,
        )
        self.users, self.items, self.n_ratings = run_concurrently(
            spark, lambda job: job(), setup_jobs
        )
        self._n_blocks = n_blocks or self._block_count(
            spark.sparkContext.defaultParallelism
        )
        self._half_sweep = PrePickledFunction(als_blocks.half_sweep)
        # The blocks determine the partitioning of every shuffle in the sweeps, so AQE would only add latency.
        self.dealt = materialize(self._deal(rows), clone_session_without_aqe(spark))
        self._user_blocks, self._item_blocks = run_concurrently(
            spark, self._pack, [("user", "item"), ("item", "user")]
        )

    def __enter__(self) -> "Trainer":
        return self

    def __exit__(self, *_) -> None:
        for blocks in (self._user_blocks, self._item_blocks):
            blocks.unpersist()

    def fit(self, settings: ALSSettings = ALSSettings()) -> FactorModel:
        """Fit a model. Its user and item tables also include ``n_ratings`` for each key."""
        grouped_blocks = self._user_blocks.groupBy("block")
        user_messages = grouped_blocks.applyInArrow(
            lambda block: als_blocks.build_initial_messages(block, settings),
            MESSAGE_SCHEMA,
        )
        n_sweeps = max(settings.iterations, 1)
        for sweep in range(1, n_sweeps + 1):
            step = als_blocks.HalfSweep(
                settings, self._n_blocks, final=sweep == n_sweeps
            )
            item_messages = self._solve(
                self._item_blocks, user_messages, step._replace(first=sweep == 1)
            )
            if sweep % SWEEPS_PER_JOB == 0 or step.final:
                item_messages = materialize(item_messages)
            outgoing = item_messages.where("NOT is_final")
            user_messages = self._solve(
                self._user_blocks, outgoing, step._replace(goes_on=not step.final)
            )

        def join_final_factors(keys: DataFrame, messages: DataFrame) -> DataFrame:
            results = self._by_block(messages.where("is_final"), "receiver").groupBy(
                "receiver"
            )
            schema = "id BIGINT, features ARRAY<FLOAT>"
            return keys.join(
                results.applyInArrow(
                    lambda group: als_blocks.extract_final_factors(group, settings),
                    schema,
                ),
                "id",
            )

        users = join_final_factors(self.users, user_messages)
        factor_tables = (
            users.select(
                F.col("id").alias("user_id"), "user_no", "n_ratings", "features"
            ),
            join_final_factors(self.items, item_messages).select(
                "item_id", "n_ratings", "features"
            ),
        )
        return FactorModel(
            *run_concurrently(users.sparkSession, materialize, factor_tables), settings
        )

    def _block_count(self, cores: int) -> int:
        """Choose one block per core given enough ratings, or more if needed to fit ratings and vectors in memory."""
        max_blocks, min_blocks = (
            math.ceil(self.n_ratings / size)
            for size in (MIN_BLOCK_RATINGS, MAX_BLOCK_RATINGS)
        )
        n_keys = (
            self.n_ratings
            if self.n_ratings <= MAX_BLOCK_KEYS
            else max(self.users.count(), self.items.count())
        )
        if min_blocks <= cores and n_keys <= cores * MAX_BLOCK_KEYS:
            return max(min(cores, max_blocks), 2)
        weight = F.when(
            F.col("n_ratings") >= POPULAR_RATINGS_PER_BLOCK * (min_blocks + cores),
            AGGREGATED_RATING_WEIGHT,
        )
        load = self.items.agg(F.sum(F.col("n_ratings") * weight.otherwise(1))).first()[
            0
        ]
        return cores * math.ceil(
            max(load / MAX_BLOCK_RATINGS, n_keys / MAX_BLOCK_KEYS) / cores
        )

    def _deal(self, rows: DataFrame) -> DataFrame:
        """Encode ids, collapse duplicate ratings into a count ``n``, and assign each a user block and an item block.

        A popular item is solved in its ``item_home`` block, but its ratings are pre-aggregated (``is_summed``) in
        their users' blocks. Ratings of salted users are excluded from this, as no user block has their vectors.
        """
        rows = with_shuffle_partitions(
            rows, math.ceil(self.n_ratings / RATINGS_PER_TASK)
        )
        shard_size = max(
            BLOCK_SIZE_FRACTION
            * min(self.n_ratings / self._n_blocks, MAX_BLOCK_RATINGS),
            1,
        )
        n_shards = F.ceil(F.col("n_ratings") / shard_size)
        is_popular = F.col("n_ratings") >= POPULAR_RATINGS_PER_BLOCK * self._n_blocks
        n_item_shards = F.when(is_popular, 1).otherwise(n_shards).alias("item_shares")
        users = self.users.select(
            "user_no", F.col("id").alias("user"), n_shards.alias("user_shares")
        )
        items = self.items.select(
            "item_id",
            F.col("id").alias("item"),
            n_item_shards,
            is_popular.alias("is_popular"),
        )
        encoded = rows.select(*ratings.RATING_COLUMNS)
        sample = sample_for_skew_detection(rows)
        for key, lookup in (("user_no", users), ("item_id", items)):
            encoded = join_lookup(encoded, lookup, key, sample=sample).drop(key)
        block_exprs = (
            f"int(pmod(hash({side}) + pmod(hash(user, item, rating), {side}_shares), {self._n_blocks})) AS {name}"
            for side, name in (("user", "user_block"), ("item", "item_home"))
        )
        counted = encoded.groupBy(*encoded.columns).agg(F.count("*").alias("n"))
        assigned = counted.selectExpr(
            "*", *block_exprs, "is_popular AND user_shares = 1 AS is_summed"
        )
        return assigned.selectExpr(
            "*", "if(is_summed, user_block, item_home) AS item_block"
        )

    def _pack(self, sides: tuple[str, str]) -> DataFrame:
        side, other_side = sides
        rows = self.dealt if side == "user" else self.dealt.where("NOT is_summed")
        n_pages = max(math.ceil(rows.count() / self._n_blocks / PAGE_RATINGS), 1)
        projected = rows.selectExpr(
            f"{side}_block AS block",
            f"int({side}_block * {n_pages} + pmod(xxhash64({side}), {n_pages})) AS page",
            f"{side} AS key",
            f"{side}_shares > 1 AS is_split",
            f"{other_side} AS partner",
            f"{'item_home' if side == 'user' else 'user_block'} AS partner_block",
            "rating",
            "n",
            "is_summed",
        )
        pages = projected.repartitionById(self._n_blocks * n_pages, "page").groupBy(
            "page"
        )
        packed = pages.applyInArrow(als_blocks.pack, als_blocks.PAGE_SCHEMA)
        blocks = self._by_block(packed, "block").persist()
        # Populate the cache eagerly so that both sides are packed concurrently.
        blocks.select().write.format("noop").mode("append").save()
        return blocks

    def _by_block(self, df: DataFrame, column: str) -> DataFrame:
        return df.repartitionById(self._n_blocks, column)

    def _solve(
        self, blocks: DataFrame, messages: DataFrame, step: als_blocks.HalfSweep
    ) -> DataFrame:
        """Run one half-sweep on the other side's messages and return the outgoing messages of these blocks."""
        half_sweep = self._half_sweep
        cogrouped = blocks.groupBy("block").cogroup(
            self._by_block(messages, "receiver").groupBy("receiver")
        )
        return cogrouped.applyInArrow(
            lambda block, incoming: half_sweep(block, incoming, step), MESSAGE_SCHEMA
        )


def fit(rows: DataFrame, settings: ALSSettings = ALSSettings()) -> FactorModel:
    """Fit one model on ``user_no, item_id, rating``. The input is scanned several times; duplicates all count."""
    with Trainer(rows) as trainer:
        return trainer.fit(settings)


def fold_in(rows: DataFrame, model: FactorModel) -> tuple[DataFrame, DataFrame]:
    """Compute factors for new users from their ratings of known items, and for new items from known users' ratings."""
    flagged = ratings.drop_incomplete(rows).select(*ratings.RATING_COLUMNS)
    for key, factors in (("user_no", model.users), ("item_id", model.items)):
        flagged = join_lookup(
            flagged,
            factors.select(key, F.lit(True).alias(f"has_{key}")),
            key,
            "left",
            sample_for_skew_detection(rows),
        )
    flag_columns = ["has_user_no", "has_item_id"]
    one_side_known = ratings.materialize_rating_counts(
        flagged.where(F.isnull(flag_columns[0]) != F.isnull(flag_columns[1])),
        *flag_columns,
    )
    new_user_ratings = one_side_known.where("has_item_id")
    new_item_ratings = one_side_known.where("has_user_no")
    return (
        SideFitter(new_user_ratings, model.settings).fit_users(model.items),
        SideFitter(new_item_ratings, model.settings).fit_items(model.users),
    )


def extend_model(
    model: FactorModel, new_users: DataFrame, new_items: DataFrame
) -> FactorModel:
    """Return the model with new users and items appended. New users get the next free ids; nothing else changes."""
    users_with_ids = add_row_numbers(
        new_users,
        ["user_no"],
        "user_id",
        start=user_dictionary.get_next_id(model.users),
    )
    user_columns = ["user_id", "user_no", "features"]
    item_columns = ["item_id", "features"]
    return FactorModel(
        model.users.select(user_columns).unionByName(
            users_with_ids.select(user_columns)
        ),
        model.items.select(item_columns).unionByName(new_items.select(item_columns)),
        model.settings,
    )
