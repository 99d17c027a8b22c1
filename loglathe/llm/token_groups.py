"""Groups in the token-group matrix. Each stores the union of several similar sets and each set's tokens within it."""

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from loglathe.llm.words import sizes_to_offsets, sorted_distinct

_COLUMNS_PER_BLOCK = 2048


@dataclass(frozen=True)
class TokenGroup:
    """A group of token sets, encoded as indices into their sorted `union`.

    `members` has one row per set: its id, number of copies, size and number of stored tokens. Tokens that
    are unique to one set count towards its size but are not stored.
    """

    union: np.ndarray
    members: np.ndarray
    packed_columns: bytes

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        copies: np.ndarray,
        sizes: np.ndarray,
        token_sets: list[np.ndarray],
    ) -> "TokenGroup":
        tokens = np.concatenate([np.sort(tokens) for tokens in token_sets])
        union = sorted_distinct(tokens)
        # Delta-encode the indices. Similar sets cover most of their union, so most deltas are 1 and compress well.
        deltas = np.diff(np.searchsorted(union, tokens), prepend=0).astype("<i4")
        members = np.column_stack([ids, copies, sizes, list(map(len, token_sets))])
        return cls(union, members, zlib.compress(deltas.tobytes(), 1))

    @classmethod
    def from_row(cls, row: dict) -> "TokenGroup":
        members = np.frombuffer(row["members"], "<i8").reshape(-1, 4)
        return cls(np.frombuffer(row["tokens"], "<i8"), members, row["columns"])

    def to_row(self) -> dict:
        union, members = (
            values.astype("<i8").tobytes() for values in (self.union, self.members)
        )
        return {"tokens": union, "members": members, "columns": self.packed_columns}

    @cached_property
    def _columns(self) -> np.ndarray:
        return np.cumsum(np.frombuffer(zlib.decompress(self.packed_columns), "<i4"))

    def qualifying(self, shared_columns: np.ndarray, percent: int) -> np.ndarray:
        """Return the indices of members with at least `percent` percent of their tokens in `shared_columns`.

        If those are the tokens shared with another group's union, only these members can match a set in that group.
        """
        _, _, sizes, stored_counts = self.members.T
        is_shared = np.zeros(len(self.union), np.int32)
        is_shared[shared_columns] = 1
        max_overlaps = np.add.reduceat(
            is_shared[self._columns],
            sizes_to_offsets(stored_counts)[:-1],
            dtype=np.int64,
        )
        return np.flatnonzero(100 * max_overlaps >= percent * sizes)

    def incidence(self, members: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the `members` by `columns` incidence matrix, with 1 where a member contains the column's token."""
        column_map = np.full(len(self.union), len(columns))
        column_map[columns] = np.arange(len(columns))
        matrix = np.zeros((len(self.members), len(columns) + 1), np.float32)
        matrix[
            np.repeat(np.arange(len(self.members)), self.members[:, 3]),
            column_map[self._columns],
        ] = 1
        return matrix[members, :-1]


def compute_prefix_bounds(
    token_sets: list[np.ndarray],
    sizes: np.ndarray,
    prefix_lengths: np.ndarray,
    percent: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a group's distinct prefix tokens, with the minimum set size and maximum candidate size for each.

    `token_sets` lists shared tokens in the same global order for all groups, and each set's prefix is its first
    `prefix_lengths` tokens. If a prefix token is the first token that two sets share, their overlap is bounded by
    the tokens from that position on. This gives an upper bound on the size of a matching candidate set.
    """
    tokens = np.concatenate(
        [token_set[:length] for token_set, length in zip(token_sets, prefix_lengths)]
    )
    remaining = np.concatenate(
        [
            len(token_set) - np.arange(length)
            for token_set, length in zip(token_sets, prefix_lengths)
        ]
    )
    set_sizes = np.repeat(sizes, prefix_lengths)
    max_candidate_sizes = (100 + percent) * remaining // percent - set_sizes
    order = np.argsort(tokens)
    tokens = tokens[order]
    starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    return (
        tokens[starts],
        np.minimum.reduceat(set_sizes[order], starts),
        np.maximum.reduceat(max_candidate_sizes[order], starts),
    )


def find_links_between(
    queries: TokenGroup, group: TokenGroup, percent: int
) -> np.ndarray:
    """Similarity-join `queries` with `group`, decompressing `group` only if a query passes the overlap bound.

    Returns one row per matched set: its id, the minimum id in its connected component, and the number of documents
    it matches. This preserves connectivity and match counts without emitting individual pairs.
    """
    _, left_columns, right_columns = np.intersect1d(
        queries.union, group.union, assume_unique=True, return_indices=True
    )
    left = queries.qualifying(left_columns, percent)
    right = group.qualifying(right_columns, percent) if len(left) else left
    if not len(right):
        return np.empty((0, 3), np.int64)
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(left_columns), _COLUMNS_PER_BLOCK):
        block = slice(start, start + _COLUMNS_PER_BLOCK)
        overlap += (
            queries.incidence(left, left_columns[block])
            @ group.incidence(right, right_columns[block]).T
        ).astype(np.int64)
    left_ids, left_copies, left_sizes, _ = queries.members[left].T
    right_ids, right_copies, right_sizes, _ = group.members[right].T
    adjacency = (100 + percent) * overlap >= percent * (
        left_sizes[:, None] + right_sizes
    )
    if queries.members[0, 0] == group.members[0, 0]:
        # In a self-join, row i and column i refer to the same set.
        np.fill_diagonal(adjacency, True)
        roots, _ = _find_min_component_ids(adjacency, left_ids, right_ids)
        rows = np.column_stack(
            [left_ids, roots, adjacency @ right_copies - left_copies]
        )
    else:
        left_roots, right_roots = _find_min_component_ids(
            adjacency, left_ids, right_ids
        )
        sides = [left_ids, left_roots, adjacency @ right_copies], [
            right_ids,
            right_roots,
            left_copies @ adjacency,
        ]
        rows = np.concatenate([np.column_stack(side) for side in sides])
    return rows[rows[:, 2] > 0]


def _find_min_component_ids(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id in the connected component of each row and column of a bipartite adjacency matrix."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right_ids = np.minimum(
            right_ids, np.where(adjacency, left_ids[:, None], sentinel).min(axis=0)
        )
        next_left_ids = np.minimum(
            left_ids, np.where(adjacency, right_ids, sentinel).min(axis=1)
        )
        if np.array_equal(next_left_ids, left_ids):
            return left_ids, right_ids
        left_ids = next_left_ids
