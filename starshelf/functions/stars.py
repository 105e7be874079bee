"""Conversions between star fields, class labels, sentiment scores and ratings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STAR_LEVELS = (1, 2, 3, 4, 5)
MAX_RATING = STAR_LEVELS[-1]
# Raw star values that label a comment as positive.
POSITIVE_STARS = ("5",)
# Inclusive upper bounds on the sentiment score for one, two, three and four stars.
SENTIMENT_BOUNDS = (0.2, 0.4, 0.6, 0.8)


def stars_to_label(
    stars: Column, positive_stars: Sequence[str] = POSITIVE_STARS
) -> Column:
    """Return 1 if the raw star field exactly matches a positive value, 0 for other text, and null if unrated."""
    return stars.isin(*positive_stars).cast("int")


def parse_star_level(stars: Column) -> Column:
    """Parse the raw star field as an integer, or return null unless it is exactly one digit from 1 to 5."""
    return F.when(stars.isin(*map(str, STAR_LEVELS)), stars.try_cast("int"))


def label_to_rating(label: Column) -> Column:
    """Map the positive class to five stars and the negative class to one star."""
    return F.when(label == 1, MAX_RATING).otherwise(STAR_LEVELS[0])


def sentiment_to_rating(
    sentiment: Column, bounds: Sequence[float] = SENTIMENT_BOUNDS
) -> Column:
    """Bucket a sentiment score into a star level by inclusive upper bound. Return null for NaN or scores above 1."""
    buckets = zip(STAR_LEVELS, (*bounds, 1.0), strict=True)
    return F.coalesce(*(F.when(sentiment <= bound, level) for level, bound in buckets))
