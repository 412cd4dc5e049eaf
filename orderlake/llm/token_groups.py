"""Group similar token sets, storing each group as its token union and a membership bitmap.

The unions form the token-group matrix of Li, Yu and Koudas, "LES3: Learning-based Exact Set
Similarity Search" (2021): a query's overlap with the union bounds its overlap with any member.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa

from orderlake.llm.arrays import run_starts

MAX_MEMBERS = 512
MAX_CELLS = 2**22

GROUP_SCHEMA = pa.schema(
    {
        "group_id": pa.int64(),
        "family": pa.int64(),
        "cluster": pa.int64(),
        "smallest": pa.int64(),
        "largest": pa.int64(),
        "probes": pa.list_(pa.int64()),
        "content": pa.struct(
            {
                **dict.fromkeys(
                    ["set_ids", "sizes", "copies", "union"], pa.list_(pa.int64())
                ),
                "bits": pa.binary(),
            }
        ),
    }
)


@dataclass(frozen=True)
class TokenSetGroup:
    """Token sets with their full sizes, document counts and membership bitmap over `union`."""

    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    bits: np.ndarray

    @classmethod
    def read(cls, content: pa.StructScalar) -> Self:
        """Deserialise a group from a value of the `content` column."""
        arrays = [
            content[name].values.to_numpy()
            for name in ("set_ids", "sizes", "copies", "union")
        ]
        bits = np.frombuffer(content["bits"].as_buffer(), np.uint8)
        return cls(*arrays, bits.reshape(len(arrays[0]), -1))

    def holds(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the 0/1 member-by-token matrix for the given indices into `union`."""
        return np.unpackbits(self.bits, axis=1).take(token_indices, axis=1)


def form_groups(
    batches: Iterable[pa.RecordBatch], max_members: int
) -> Iterator[pa.RecordBatch]:
    """Split sets into size-limited groups by (`family`, `cluster`). Input must be sorted by key."""
    members = []
    union = np.empty(0, np.int64)
    group_key = None
    for batch in batches:
        metadata = batch.drop_columns("tokens").to_pylist()
        for member, tokens in zip(metadata, batch["tokens"], strict=True):
            member["tokens"] = tokens.values.to_numpy()
            member_key = member["family"], member["cluster"]
            fits = member_key == group_key and len(members) < max_members
            new_union = _sorted_unique(
                [union, member["tokens"]] if fits else [member["tokens"]]
            )
            if members and not (
                fits and (len(members) + 1) * len(new_union) <= MAX_CELLS
            ):
                yield _build_group_row(members, union)
                members = []
                new_union = _sorted_unique([member["tokens"]])
            members.append(member)
            union, group_key = new_union, member_key
    if members:
        yield _build_group_row(members, union)


def find_similar_pairs(
    queries: TokenSetGroup, group: TokenSetGroup, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the (query, group member) pairs that meet the Jaccard threshold.

    Exact overlaps are computed only for queries whose overlap with the union allows a match.
    """
    _, query_idx, group_idx = np.intersect1d(
        queries.union, group.union, True, return_indices=True
    )
    query_bits = queries.holds(query_idx)
    max_overlap = query_bits.sum(axis=1, dtype=np.int64)
    is_candidate = _meets_jaccard_threshold(
        max_overlap,
        queries.sizes + np.maximum(max_overlap, group.sizes.min()),
        threshold,
    )
    links = np.zeros((len(queries.sizes), len(group.sizes)), bool)
    if is_candidate.any():
        overlaps = (
            query_bits[is_candidate].astype(float)
            @ group.holds(group_idx).astype(float).T
        )
        totals = queries.sizes[is_candidate, None] + group.sizes
        links[is_candidate] = _meets_jaccard_threshold(
            overlaps.astype(np.int64), totals, threshold
        )
    return links


def summarize_links(
    queries: TokenSetGroup, group: TokenSetGroup, links: np.ndarray
) -> pa.RecordBatch:
    """Aggregate the link matrix to one row per linked set.

    `n_links` is the total document count of the other sets it links to, and `root` is the id of the
    representative set of its connected component within `links`.
    """
    sentinel = np.iinfo(np.int64).max
    roots = queries.set_ids
    while True:
        group_roots = np.where(links, roots[:, None], sentinel).min(axis=0)
        new_roots = np.minimum(
            roots, np.where(links, group_roots, sentinel).min(axis=1)
        )
        if np.array_equal(new_roots, roots):
            break
        roots = new_roots
    rows = np.stack([queries.set_ids, roots, links @ group.copies])
    if queries.set_ids[0] == group.set_ids[0]:
        rows[2] -= links.diagonal() * group.copies
    else:
        rows = np.hstack(
            [rows, np.stack([group.set_ids, group_roots, queries.copies @ links])]
        )
    return pa.record_batch(
        list(rows[:, rows[2] > 0]), names=["set_id", "root", "n_links"]
    )


def _meets_jaccard_threshold(
    overlap: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _sorted_unique(arrays: list[np.ndarray]) -> np.ndarray:
    sorted_values = np.sort(np.concatenate(arrays))
    return sorted_values[run_starts(sorted_values)]


def _build_group_row(members: list[dict], union: np.ndarray) -> pa.RecordBatch:
    membership = np.zeros((len(members), len(union)), bool)
    for row, member in zip(membership, members, strict=True):
        row[np.searchsorted(union, member["tokens"])] = True
    sizes = [member["n_shingles"] for member in members]
    row = {
        "group_id": members[0]["set_id"],
        "family": members[0]["family"],
        "cluster": members[0]["cluster"],
        "smallest": min(sizes),
        "largest": max(sizes),
        "probes": _sorted_unique(
            [member["tokens"][: member["n_probes"]] for member in members]
        ),
        "content": {
            "set_ids": [member["set_id"] for member in members],
            "sizes": sizes,
            "copies": [member["copies"] for member in members],
            "union": union,
            "bits": np.packbits(membership, axis=1).tobytes(),
        },
    }
    return pa.RecordBatch.from_pylist([row], GROUP_SCHEMA)
