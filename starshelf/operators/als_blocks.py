"""Block-partitioned ratings and the alternating least squares (ALS) half-sweep that a task runs on each block.

A block holds all ratings of its keys (users or books), solves for their factor vectors, and sends them to
the blocks on the other side that need them. A hot key is split across several blocks. Those send its partial
normal equations instead, which each receiver sums and solves. A half-sweep is therefore a single shuffle of
vectors, ratings are never reshuffled, and the assignment of keys to blocks has no effect on the model.

A popular book would need the vectors of most users. Instead, the user blocks pre-aggregate its normal
equations and send them to the book's block, which replies with its vector. The size of these messages grows
with the number of blocks, not with the number of ratings in them.

A block is serialized and solved in pages, so a task never expands more than one page of ratings at a time.
Pages and messages are read without copying, since with a large catalog they take most of a task's memory.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starshelf.operators.factor_model import ALSSettings
from starshelf.operators.vector_kernels import from_matrix

PAGE_SCHEMA = "block INT, page INT, arrays BINARY"
PAYLOAD_FIELDS = (
    "keys",
    "vectors",
    "split_keys",
    "sums",
    "background",
    "popular_keys",
    "popular_sums",
)
MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "receiver": pa.int32(),
        "sender": pa.int32(),
        "is_final": pa.bool_(),
        **dict.fromkeys(PAYLOAD_FIELDS, pa.binary()),
    }
)
# Approximate number of products computed per chunk, which bounds a task's memory usage.
PRODUCTS_PER_CHUNK = 1 << 22
# User factors are initialized to a shared vector plus noise of this scale in every dimension.
INIT_NOISE_SCALE = 0.2

Messages = Iterable[tuple[int, dict[str, np.ndarray]]]


class HalfSweep(NamedTuple):
    """Configuration of one ALS half-sweep. If ``first`` is set, the other side still has its initial factors.

    If ``final`` is set, each key is sent to a single block for :func:`extract_final_factors`. If ``goes_on``
    is set, the other side is sent the messages it needs for the next half-sweep.
    """

    settings: ALSSettings
    n_blocks: int
    first: bool = False
    final: bool = False
    goes_on: bool = True


class Ratings(NamedTuple):
    """Ratings sorted by key, in a CSR-like layout. The ratings of the key at index ``i`` start at ``offsets[i]``."""

    offsets: np.ndarray
    partner_at: np.ndarray
    values: np.ndarray
    copies: np.ndarray


class Page(NamedTuple):
    """A subset of a block's keys, with their ratings and routing. Partners are the keys on the other side.

    Each block in ``receivers`` needs the key whose index is the corresponding entry of ``needed_at``.
    ``of_popular`` repeats the ratings of the ``popular`` partners, whose partial sums go to the blocks in ``homes``.
    """

    ratings: Ratings
    of_popular: Ratings
    keys: np.ndarray
    is_split: np.ndarray
    partners: np.ndarray
    receivers: np.ndarray
    needed_at: np.ndarray
    popular: np.ndarray
    homes: np.ndarray


def _downcast(values: np.ndarray) -> np.ndarray:
    if values.dtype.kind != "i":
        return values
    return values.astype(
        np.min_scalar_type(min(int(values.min(initial=0)), ~int(values.max(initial=0))))
    )


def _group_by_key(key_idx: np.ndarray, *columns: np.ndarray) -> Ratings:
    order = np.argsort(_downcast(key_idx), kind="stable")
    return Ratings(
        np.append(0, np.bincount(key_idx).cumsum()),
        *(_downcast(column)[order] for column in columns),
    )


def _serialize_arrays(arrays: list[np.ndarray]) -> bytes:
    table = pa.table(
        {
            str(i): pa.ListArray.from_arrays([0, len(array)], array)
            for i, array in enumerate(arrays)
        }
    )
    with pa.ipc.new_stream(sink := pa.BufferOutputStream(), table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _get_value_buffers(column: pa.ChunkedArray) -> list[pa.Buffer]:
    """Return zero-copy views of a binary column's values. Indexing the column would copy them."""
    buffers = []
    for chunk in filter(len, column.cast(pa.large_binary()).chunks):
        _, offset_buffer, data = chunk.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64, chunk.offset + len(chunk) + 1)[
            chunk.offset :
        ]
        buffers += [data[start:end] for start, end in pairwise(offsets.tolist())]
    return buffers


def _deserialize_arrays(packed: pa.Buffer) -> list[np.ndarray]:
    """Deserialize the output of :func:`_serialize_arrays`. Numeric arrays are not copied."""
    return [
        column.values.to_numpy(zero_copy_only=False)
        for column in pa.ipc.open_stream(packed).read_next_batch()
    ]


def pack(rows: pa.Table) -> pa.Table:
    """Serialize the rows of a page into a single row.

    The input columns are ``block, page, key, is_split, partner, partner_block, rating, n, is_summed``.
    ``is_summed`` marks the ratings that this block pre-aggregates on behalf of their partner.
    """
    sorted_rows = rows.drop_columns(["block", "page"]).sort_by(
        [(name, "ascending") for name in ("key", "partner", "rating")]
    )
    key, is_split, partner, partner_block, rating, counts, is_summed = (
        column.to_numpy() for column in sorted_rows.columns
    )
    keys, key_starts, key_idx = np.unique(key, return_index=True, return_inverse=True)
    partners, partner_idx = np.unique(partner, return_inverse=True)
    popular_keys, first_idx, popular_idx = np.unique(
        partner[is_summed], return_index=True, return_inverse=True
    )
    routes = np.divmod(
        np.unique(
            (partner_block.astype(np.int64) * len(keys) + key_idx)[
                ~is_split & ~is_summed
            ]
        ),
        len(keys),
    )
    ratings = _group_by_key(key_idx, partner_idx, rating, counts)
    popular_ratings = _group_by_key(
        popular_idx, key_idx[is_summed], rating[is_summed], counts[is_summed]
    )
    metadata = (
        keys,
        is_split[key_starts],
        partners,
        *np.int32(routes),
        popular_keys,
        partner_block[is_summed][first_idx],
    )
    serialized = _serialize_arrays([*ratings, *popular_ratings, *metadata])
    return pa.table(
        {"block": rows["block"][:1], "page": rows["page"][:1], "arrays": [serialized]}
    )


def _deserialize_pages(packed: pa.Table) -> list[Page]:
    pages = []
    n_fields = len(Ratings._fields)
    buffers = _get_value_buffers(packed["arrays"])
    for row in np.argsort(packed["page"].to_numpy()):
        arrays = _deserialize_arrays(buffers[row])
        pages.append(
            Page(
                Ratings(*arrays[:n_fields]),
                Ratings(*arrays[n_fields : 2 * n_fields]),
                *arrays[2 * n_fields :],
            )
        )
    return pages


def initialize_factors(keys: np.ndarray, settings: ALSSettings) -> np.ndarray:
    """Return initial factor vectors that depend only on their key and the seed."""
    multipliers = np.random.default_rng(abs(settings.seed)).integers(
        1 << 63, size=(3, settings.rank), dtype=np.uint64
    )
    hashes = keys.astype(np.uint64)[:, None] + multipliers[0]
    for multiplier in multipliers | 1:
        hashes = (hashes ^ hashes >> 32) * multiplier
    return np.eye(1, settings.rank) + INIT_NOISE_SCALE * (hashes / 2.0**63 - 1)


def _normal_equation_width(settings: ALSSettings) -> int:
    """Return the number of values that :func:`_compute_normal_equations` produces per key."""
    return (settings.rank + 1) * (settings.rank + 2) // 2


def _compute_normal_equations(
    ratings: Ratings, partner_vectors: np.ndarray, settings: ALSSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of key indices with each key's weighted Gramian (upper triangle), right-hand side and rating count.

    Keys with similar rating counts are padded to the same length, so their sums are a batched matrix multiplication.
    """
    lengths, (triu_rows, triu_cols) = np.diff(ratings.offsets), np.triu_indices(
        settings.rank
    )
    length_buckets = np.ceil(3 * np.log2(lengths))
    partner_vectors = partner_vectors.astype(np.float64)
    for bucket in np.unique(length_buckets):
        bucket_idx = np.flatnonzero(length_buckets == bucket)
        positions = np.arange(lengths[bucket_idx].max())
        chunk_size = max(
            PRODUCTS_PER_CHUNK
            // (_normal_equation_width(settings) * (len(positions) + settings.rank)),
            1,
        )
        for key_idx in np.split(
            bucket_idx, range(chunk_size, len(bucket_idx), chunk_size)
        ):
            is_valid = positions < lengths[key_idx, None]
            rating_idx = ratings.offsets[key_idx, None] + positions * is_valid
            features = partner_vectors.take(ratings.partner_at[rating_idx], axis=0)
            counts = (ratings.copies[rating_idx] * is_valid).astype(np.float64)
            values = ratings.values[rating_idx]
            gramian = (
                features * (counts * values if settings.implicit else counts)[..., None]
            ).mT @ features
            rhs = (counts * values + counts * settings.implicit)[:, None] @ features
            yield key_idx, np.column_stack(
                (gramian[:, triu_rows, triu_cols], rhs[:, 0], counts.sum(1))
            )


def _solve(equations: np.ndarray, settings: ALSSettings) -> np.ndarray:
    triu_rows, triu_cols = np.triu_indices(settings.rank)
    lhs = np.empty((len(equations), settings.rank, settings.rank))
    lhs[:, triu_rows, triu_cols] = lhs[:, triu_cols, triu_rows] = equations[
        :, : len(triu_rows)
    ]
    lhs += settings.reg * equations[:, -1, None, None] * np.eye(settings.rank)
    return np.linalg.solve(lhs, equations[:, len(triu_rows) : -1, None])[..., 0].astype(
        np.float32
    )


def _compute_implicit_gramian(vectors: np.ndarray, settings: ALSSettings) -> np.ndarray:
    """Return the Gramian term that these vectors add to the normal equations of every key on the other side.

    An implicit-feedback model needs it because it counts all user-item pairs. It is zero for an explicit model.
    """
    factors = (
        vectors.astype(np.float64)
        if settings.implicit
        else np.zeros((0, settings.rank))
    )
    return np.append(
        (factors.T @ factors)[np.triu_indices(settings.rank)],
        np.zeros(settings.rank + 1),
    )


def _read_factor_messages(
    mail: pa.Table, settings: ALSSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted keys in a block's messages, their vectors, and the implicit Gramian of their whole side."""
    sender_order = np.argsort(mail["sender"].to_numpy(), kind="stable")
    width = _normal_equation_width(settings)

    def read_arrays(column: str, dtype: type) -> list[np.ndarray]:
        buffers = _get_value_buffers(mail[column])
        return [np.frombuffer(buffers[row], dtype) for row in sender_order]

    def concat_arrays(column: str, dtype: type) -> np.ndarray:
        return np.concatenate([np.zeros(0, dtype), *read_arrays(column, dtype)])

    split_keys, split_idx = np.unique(
        concat_arrays("split_keys", np.int64), return_inverse=True
    )
    partial_sums = concat_arrays("sums", np.float64).reshape(-1, 2, width)
    # Every partial sum carries the implicit Gramian its block received, which must be counted only once per key.
    equations = np.zeros((len(split_keys), width))
    equations[split_idx] = partial_sums[:, 1]
    np.add.at(equations, split_idx, partial_sums[:, 0])
    split_vectors = _solve(equations, settings)
    keys, key_idx = np.unique(
        np.append(concat_arrays("keys", np.int64), split_keys), return_inverse=True
    )
    received_vectors = [
        chunk.reshape(-1, settings.rank) for chunk in read_arrays("vectors", np.float32)
    ]
    vectors = np.empty((len(keys), settings.rank), np.float32)
    for idx, chunk in zip(
        np.split(key_idx, list(accumulate(map(len, received_vectors)))),
        [*received_vectors, split_vectors],
    ):
        vectors[idx] = chunk
    gramian = concat_arrays("background", np.float64).reshape(-1, width).sum(
        0
    ) + _compute_implicit_gramian(split_vectors, settings)
    return keys, vectors, gramian


def _aggregate_popular_sums(
    mail: pa.Table, settings: ALSSettings
) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Return this block's sorted popular keys, the totals of their partial sums, and the key indices per sender."""
    keys = np.unique(
        np.frombuffer(b"".join(mail["popular_keys"].to_pylist()), np.int64)
    )
    totals = np.zeros((len(keys), _normal_equation_width(settings)))
    idx_by_sender = {}
    sum_buffers = _get_value_buffers(mail["popular_sums"])
    for row in np.argsort(mail["sender"].to_numpy(), kind="stable"):
        if key_bytes := mail["popular_keys"][row].as_py():
            idx = idx_by_sender[mail["sender"][row].as_py()] = np.searchsorted(
                keys, np.frombuffer(key_bytes, np.int64)
            )
            totals[idx] += np.frombuffer(sum_buffers[row]).reshape(len(idx), -1)
    return keys, totals, idx_by_sender


class _SolvedBlock:
    """The factors of a block, solved from its incoming messages.

    ``keys`` lists the keys of each page in order, followed by the popular keys that are not on any page.
    Split keys have zeros in ``vectors``; ``shares`` holds their partial sums, each paired with the implicit Gramian.
    """

    def __init__(self, pages: list[Page], mail: pa.Table, step: HalfSweep):
        settings = step.settings
        self._pages = pages
        self._step = step
        partner_keys, received_vectors, gramian = _read_factor_messages(mail, settings)
        popular_keys, popular_sums, self._senders = _aggregate_popular_sums(
            mail, settings
        )
        paged_keys = np.concatenate([popular_keys[:0], *(page.keys for page in pages)])
        is_unpaged = ~np.isin(popular_keys, paged_keys)
        self._starts = np.cumsum([0, *(len(page.keys) for page in pages)])
        self.keys = np.append(paged_keys, popular_keys[is_unpaged])
        self.is_split = np.concatenate(
            [*(page.is_split for page in pages), np.zeros(is_unpaged.sum(), bool)]
        )
        is_popular = np.isin(self.keys, popular_keys)
        self._popular_at = np.flatnonzero(is_popular)[np.argsort(self.keys[is_popular])]

        self.vectors = np.zeros((len(self.keys), settings.rank), np.float32)
        partial_sums = {}
        self.vectors[len(paged_keys) :] = _solve(
            popular_sums[is_unpaged] + gramian, settings
        )
        for page, start in zip(pages, self._starts):
            if step.first:
                partner_vectors = initialize_factors(page.partners, settings)
            else:
                partner_vectors = received_vectors[
                    np.searchsorted(partner_keys, page.partners)
                ]
            for local_idx, equations in _compute_normal_equations(
                page.ratings, partner_vectors, settings
            ):
                idx, is_split = start + local_idx, page.is_split[local_idx]
                equations[is_popular[idx]] += popular_sums[
                    np.searchsorted(popular_keys, page.keys[local_idx][is_popular[idx]])
                ]
                self.vectors[idx[~is_split]] = _solve(
                    equations[~is_split] + gramian, settings
                )
                partial_sums.update(zip(idx[is_split], equations[is_split]))
        self.shares = np.array(
            [(partial_sums[idx], gramian) for idx in sorted(partial_sums)]
        )

    def to_partners(self) -> Messages:
        settings = self._step.settings
        n_blocks = self._step.n_blocks
        shared_payload = {"split_keys": self.keys[self.is_split], "sums": self.shares}
        if settings.implicit:
            shared_payload["background"] = _compute_implicit_gramian(
                self.vectors, settings
            )
        idx_by_receiver = [[np.zeros(0, np.int64)] for _ in range(n_blocks)]
        for sender, idx in self._senders.items():
            idx_by_receiver[sender].append(self._popular_at[idx])
        for page, start in zip(self._pages, self._starts):
            boundaries = np.searchsorted(page.receivers, range(1, n_blocks))
            for chunks, chunk in zip(
                idx_by_receiver, np.split(start + page.needed_at, boundaries)
            ):
                chunks.append(chunk)
        for receiver, key_idx in enumerate(map(np.concatenate, idx_by_receiver)):
            if len(key_idx) or len(self.shares) or settings.implicit:
                yield receiver, {
                    "keys": self.keys[key_idx],
                    "vectors": self.vectors[key_idx],
                    **shared_payload,
                }
        if self._pages:
            yield from _build_popular_messages(
                self._pages, np.split(self.vectors, self._starts[1:]), settings
            )

    def to_one_place(self, block_id: int) -> Messages:
        yield block_id, {
            "keys": self.keys[~self.is_split],
            "vectors": self.vectors[~self.is_split],
        }
        for key, partial_sum in zip(self.keys[self.is_split], self.shares):
            yield key % self._step.n_blocks, {"split_keys": key, "sums": partial_sum}


def _build_popular_messages(
    pages: list[Page], vectors: Iterable[np.ndarray], settings: ALSSettings
) -> Messages:
    """Yield the popular partners' normal equations summed over these pages, given the vectors of each page's keys."""
    keys = reduce(np.union1d, (page.popular for page in pages))
    receivers = np.zeros(len(keys), np.int32)
    totals = np.zeros((len(keys), _normal_equation_width(settings)))
    for page, page_vectors in zip(pages, vectors):
        idx = np.searchsorted(keys, page.popular)
        receivers[idx] = page.homes
        for local_idx, equations in _compute_normal_equations(
            page.of_popular, page_vectors, settings
        ):
            totals[idx[local_idx]] += equations
    for receiver in np.unique(receivers):
        yield receiver, {
            "popular_keys": keys[receivers == receiver],
            "popular_sums": totals[receivers == receiver],
        }


def _serialize_messages(
    sender: int, messages: Messages, is_final: bool = False
) -> pa.Table:
    defaults = {
        "sender": sender,
        "is_final": is_final,
        **dict.fromkeys(PAYLOAD_FIELDS, b""),
    }
    rows = (
        defaults
        | {"receiver": int(receiver)}
        | {name: array.tobytes() for name, array in payload.items()}
        for receiver, payload in messages
    )
    # Convert one message at a time to avoid holding two copies of all messages in memory.
    return pa.Table.from_batches(
        [pa.RecordBatch.from_pylist([row], MESSAGE_ARROW_SCHEMA) for row in rows],
        MESSAGE_ARROW_SCHEMA,
    )


def build_initial_messages(packed: pa.Table, settings: ALSSettings) -> pa.Table:
    """Build a user block's messages for the first sweep: partial sums for popular books, from its initial factors."""
    pages = _deserialize_pages(packed)
    vectors = (initialize_factors(page.keys, settings) for page in pages)
    return _serialize_messages(
        packed["block"][0].as_py(), _build_popular_messages(pages, vectors, settings)
    )


def half_sweep(packed: pa.Table, mail: pa.Table, step: HalfSweep) -> pa.Table:
    """Solve a block from its incoming messages and return its outgoing messages.

    A block that contains only popular books has no pages.
    """
    block_id = (packed["block"] if len(packed) else mail["receiver"])[0].as_py()
    block = _SolvedBlock(_deserialize_pages(packed), mail, step)
    outgoing = _serialize_messages(
        block_id, block.to_partners() if step.goes_on else []
    )
    return (
        pa.concat_tables(
            [
                outgoing,
                _serialize_messages(block_id, block.to_one_place(block_id), True),
            ]
        )
        if step.final
        else outgoing
    )


def extract_final_factors(mail: pa.Table, settings: ALSSettings) -> pa.Table:
    keys, vectors, _ = _read_factor_messages(mail, settings)
    return pa.table({"id": keys, "features": from_matrix(vectors)})
