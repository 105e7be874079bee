"""Model persistence.

Each save publishes a new version, so an interrupted write never corrupts the current one. Save
functions return the model reloaded from storage.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame

from starshelf.operators.factor_model import FactorModel, ALSSettings
from starshelf.operators.keywords import TermWeights
from starshelf.operators.naive_bayes import NaiveBayesModel
from starshelf.operators.star_model import StarModel
from starshelf.sources.versions import VersionedFolder


def save_factor_model(
    model: FactorModel, folder: VersionedFolder, **notes
) -> FactorModel:
    """Save the user and item factors together with their keys and the ALS settings."""
    folder.publish(
        {"user_factors": model.users, "item_factors": model.items},
        settings=asdict(model.settings),
        **notes
    )
    return load_factor_model(folder)


def load_factor_model(folder: VersionedFolder) -> FactorModel:
    version = folder.current()
    settings = ALSSettings(**version.notes["settings"])
    return FactorModel(
        version.table("user_factors"), version.table("item_factors"), settings
    )


def save_naive_bayes(
    model: NaiveBayesModel, folder: VersionedFolder
) -> NaiveBayesModel:
    """Save the terms and prior of a trained or imported model."""
    folder.publish({"terms": model.terms}, prior=model.prior)
    return load_naive_bayes(folder)


def save_keyword_model(
    model: NaiveBayesModel, weights: TermWeights, folder: VersionedFolder
) -> NaiveBayesModel:
    """Save a model and its keyword extraction weights in one version, readable by :func:`load_term_weights`."""
    tables = {"terms": model.terms, "term_weights": weights.table}
    folder.publish(tables, prior=model.prior, n_comments=weights.n_comments)
    return load_naive_bayes(folder)


def save_word_model(
    model: NaiveBayesModel, lexicon: DataFrame, folder: VersionedFolder
) -> NaiveBayesModel:
    """Save a model and the lexicon used for word segmentation and weighting in one version."""
    folder.publish({"terms": model.terms, "lexicon": lexicon}, prior=model.prior)
    return load_naive_bayes(folder)


def load_naive_bayes(folder: VersionedFolder) -> NaiveBayesModel:
    version = folder.current()
    return NaiveBayesModel(version.table("terms"), version.notes["prior"])


def save_term_weights(weights: TermWeights, folder: VersionedFolder) -> TermWeights:
    folder.publish({"term_weights": weights.table}, n_comments=weights.n_comments)
    return load_term_weights(folder)


def load_term_weights(folder: VersionedFolder) -> TermWeights:
    version = folder.current()
    return TermWeights(version.table("term_weights"), version.notes["n_comments"])


def save_star_model(model: StarModel, folder: VersionedFolder) -> StarModel:
    folder.publish({"terms": model.terms}, levels=model.levels, shares=model.shares)
    return load_star_model(folder)


def load_star_model(folder: VersionedFolder) -> StarModel:
    version = folder.current()
    return StarModel(
        version.table("terms"), version.notes["levels"], version.notes["shares"]
    )
