"""Single-machine reference implementations for results that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping

import numpy as np

Rating = tuple[str, int, int]


def solve_ridge_vectors(
    ratings: Iterable[tuple], fixed_factors: Mapping, reg: float = 0.1
) -> dict[Hashable, tuple[int, list[float]]]:
    """Return each key's usable rating count and ridge regression vector, given ``(key, other_key, rating)`` rows."""
    samples_by_key = defaultdict(list)
    for key, other_key, rating in ratings:
        if other_key in fixed_factors:
            samples_by_key[key].append((fixed_factors[other_key], rating))
    fitted = {}
    for key, samples in samples_by_key.items():
        vectors, targets = (np.array(column, float) for column in zip(*samples))
        penalty = math.sqrt(reg * len(samples)) * np.eye(vectors.shape[1])
        solution = np.linalg.lstsq(
            np.vstack([vectors, penalty]), np.append(targets, np.zeros(len(penalty)))
        )[0]
        fitted[key] = len(samples), solution.tolist()
    return fitted


def key_by_item(ratings: Iterable[Rating]) -> list[tuple]:
    return [(item, user, rating) for user, item, rating in ratings]


def to_side_rows(users: Mapping, items: Mapping) -> list[tuple]:
    """Flatten per-user and per-item tuples into ``(side, entity, *values)`` rows."""
    sides = {"user": users, "item": items}
    return [
        (side, str(key), *values)
        for side, table in sides.items()
        for key, values in table.items()
    ]


def top_k_matches(
    query: list[float], candidates: Mapping, k: int, decimals: int = 15
) -> list[tuple]:
    """Return the top ``k`` ``(key, score)`` pairs by dot product, breaking ties by key."""
    scored = [
        (key, round(float(np.dot(query, features)), decimals))
        for key, features in candidates.items()
    ]
    return sorted(scored, key=lambda entry: (-entry[1], entry[0]))[:k]


def fit_biases(ratings: list[Rating], n_iterations: int, damping: float) -> list[tuple]:
    mean = sum(rating for _, _, rating in ratings) / len(ratings)

    def update_biases(rows: list[tuple], fixed_biases: Mapping) -> dict:
        residuals = defaultdict(list)
        for key, other_key, rating in rows:
            residuals[key].append(
                rating - mean - (fixed_biases[other_key][1] if fixed_biases else 0)
            )
        return {
            key: (len(values), sum(values) / (len(values) + damping), mean)
            for key, values in residuals.items()
        }

    users = items = {}
    for _ in range(n_iterations):
        items = update_biases(key_by_item(ratings), users)
        users = update_biases(ratings, items)
    return to_side_rows(users, items)


def k_core(edges: set[tuple[str, int]], min_degree: int) -> list[tuple]:
    while True:
        user_degrees, item_degrees = Counter(user for user, _ in edges), Counter(
            item for _, item in edges
        )
        remaining_edges = {
            (user, item)
            for user, item in edges
            if min(user_degrees[user], item_degrees[item]) >= min_degree
        }
        if remaining_edges == edges:
            return to_side_rows(
                *(
                    {key: (degree,) for key, degree in side.items()}
                    for side in (user_degrees, item_degrees)
                )
            )
        edges = remaining_edges


def top_k_jaccard(sets: Mapping[int, set], k: int, min_shared: int) -> list[tuple]:
    results = []
    for item, item_set in sets.items():
        neighbors = [
            (
                other,
                len(item_set & other_set),
                len(item_set & other_set) / len(item_set | other_set),
            )
            for other, other_set in sets.items()
            if other != item and len(item_set & other_set) >= min_shared
        ]
        ranked = sorted(neighbors, key=lambda neighbor: (-neighbor[2], neighbor[0]))
        results += [
            (item, rank, *neighbor) for rank, neighbor in enumerate(ranked[:k], 1)
        ]
    return results


def best_segmentation(text: str, frequencies: Mapping[str, int]) -> list[str]:
    """Return the most probable word segmentation of a short string by exhaustive search."""
    total = sum(frequencies.values()) or 1

    def iter_segmentations(suffix: str) -> Iterator[list[str]]:
        if not suffix:
            yield []
        for length in range(len(suffix), 0, -1):
            if length == 1 or suffix[:length] in frequencies:
                yield from (
                    [suffix[:length], *tail]
                    for tail in iter_segmentations(suffix[length:])
                )

    scored = [
        (math.fsum(math.log(frequencies.get(word, 1) / total) for word in words), words)
        for words in iter_segmentations(text)
    ]
    max_score = max(score for score, _ in scored)
    return next(words for score, words in scored if score >= max_score - 1e-9)
