"""A matrix factorization model stored as two keyed tables, and scoring of user-item pairs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starshelf.functions.numeric import dot_product
from starshelf.operators.lookups import Lookup, join_lookup, sample_for_skew_detection


@dataclass(frozen=True)
class ALSSettings:
    """ALS hyperparameters. ``reg`` is multiplied by each user's or book's number of ratings."""

    rank: int = 10
    iterations: int = 10
    reg: float = 0.1
    implicit: bool = False
    seed: int = 42


@dataclass(frozen=True)
class FactorModel:
    """Factor vectors for ``users`` (``user_id, user_no, features``) and ``items`` (``item_id, features``).

    The keys are stored with the model, so a changed ratings file can never map a user to another user's vector.
    """

    users: DataFrame
    items: DataFrame
    settings: ALSSettings = ALSSettings()


def predict(
    df: DataFrame,
    model: FactorModel,
    keep_unknown: bool = False,
    by_user: Lookup | None = None,
) -> DataFrame:
    """Add ``user_id`` and the unclipped ``prediction`` to rows that have ``user_no`` and ``item_id``.

    Rows whose user or book is not in the model are dropped, or get a null prediction if ``keep_unknown`` is set.
    ``by_user`` is a reusable lookup of ``df`` on ``user_no``, so scoring with many models shuffles it only once.
    """
    how = "left" if keep_unknown else "inner"
    sample = sample_for_skew_detection(df)
    users = model.users.selectExpr("user_no", "user_id", "features AS user_features")
    items = model.items.selectExpr("item_id", "features AS item_features")
    with_users = (by_user or Lookup(df, "user_no", sample)).join(users, how)
    joined = join_lookup(with_users, items, "item_id", how, sample)
    prediction = dot_product("user_features", "item_features", model.settings.rank)
    return joined.select(*df.columns, "user_id", prediction.alias("prediction"))
