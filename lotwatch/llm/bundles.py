"""Near-duplicate shingle sets, delta-encoded against a reference set (their family's leader).

The intersection size of two families' leaders is computed once. The intersection size of any two
members is derived from it using only the few shingles each adds or removes relative to its leader.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwatch.llm.arrays import (
    find,
    from_lists,
    lengths_to_offsets,
    slice_by_weight,
    offsets_to_row_indices,
    row_sums,
    to_list_array,
    rebatch_by_group,
)
from lotwatch.llm.shingles import shingle_sets
from lotwatch.llm.text import BLOCK_BYTES
from lotwatch.operators.components import find_component_roots

# Bundle kinds. A family has one LEADER bundle. Each of its parts has a CLOSE bundle for members that
# meet the similarity threshold against the leader, and a DISTANT bundle for the rest.
LEADER, CLOSE, DISTANT = 0, 1, 2
BUNDLE_SCHEMA = (
    "family long, part long, kind long, leader_id long, weight long, "
    "sets struct<ids: array<long>, leader: array<long>, changes: array<long>, offsets: array<long>>"
)
_MAX_CELLS_PER_BATCH = 1 << 22


class Bundle(NamedTuple):
    ids: np.ndarray
    leader: np.ndarray  # sorted shingles
    changes: np.ndarray  # each member's symmetric difference with the leader
    offsets: np.ndarray  # member offsets into ``changes``

    def signs(self) -> np.ndarray:
        """Return 1 for each added shingle and -1 for each removed shingle."""
        return np.where(find(self.leader, self.changes) < 0, 1, -1)

    def sizes(self) -> np.ndarray:
        return len(self.leader) + row_sums(self.signs(), self.offsets)


def is_similar(
    overlap: np.ndarray, summed_sizes: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (summed_sizes - overlap)


def intersection_sizes(left: Bundle, right: Bundle) -> np.ndarray:
    """Compute exact pairwise intersection sizes between the members of ``left`` and ``right``."""
    bundles = (left, right)
    signs = (left.signs(), right.signs())
    leader_overlap = np.count_nonzero(find(left.leader, right.leader) >= 0)
    left_delta = row_sums(
        signs[0] * (find(right.leader, left.changes) >= 0), left.offsets
    )
    right_delta = row_sums(
        signs[1] * (find(left.leader, right.changes) >= 0), right.offsets
    )
    sizes = leader_overlap + left_delta[:, None] + right_delta

    # The remaining term depends only on shingles that appear in the deltas of both bundles.
    common_changes = np.intersect1d(left.changes, right.changes)
    chunk_size = max(1, _MAX_CELLS_PER_BATCH // max(sizes.shape))
    for start in range(0, len(common_changes), chunk_size):
        shingles = common_changes[start : start + chunk_size]
        matrices = []
        for bundle, sign in zip(bundles, signs):
            matrix = np.zeros((len(bundle.ids), len(shingles) + 1), np.float32)
            matrix[
                offsets_to_row_indices(bundle.offsets), find(shingles, bundle.changes)
            ] = sign
            matrices.append(matrix[:, :-1])
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes


def build_bundles(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Build bundles from texts sorted by ``family`` and ``part``. Each part must start with the family's leader."""
    for batch, group_offsets in rebatch_by_group(batches, ["family", "part"]):
        group_bytes = row_sums(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64), group_offsets
        )
        for group_slice in slice_by_weight(group_bytes, BLOCK_BYTES):
            boundaries = group_offsets[group_slice.start : group_slice.stop + 1]
            block = batch[boundaries[0] : boundaries[-1]]
            shingles, offsets = shingle_sets(block["text"], width)
            sets = np.split(shingles, offsets[1:-1])
            bundle_rows = []
            ids, families, parts = (
                block[name].to_numpy() for name in ("doc_id", "family", "part")
            )
            for start, stop in zip(
                boundaries - boundaries[0], boundaries[1:] - boundaries[0]
            ):
                for kind, bundle in _build_bundles(
                    ids[start:stop], sets[start:stop], percent
                ):
                    if kind != LEADER or parts[start] == 0:
                        bundle_rows.append(
                            (
                                families[start],
                                parts[start],
                                kind,
                                ids[start],
                                sum(map(len, bundle)),
                                bundle,
                            )
                        )

            *keys, bundles = zip(*bundle_rows)
            fields = [
                to_list_array(
                    np.concatenate(field), lengths_to_offsets(list(map(len, field)))
                )
                for field in zip(*bundles)
            ]
            columns = [
                *map(np.array, keys),
                pa.StructArray.from_arrays(fields, Bundle._fields),
            ]
            yield pa.record_batch(
                columns, ["family", "part", "kind", "leader_id", "weight", "sets"]
            )


def _build_bundles(
    ids: np.ndarray, sets: list[np.ndarray], percent: int
) -> Iterator[tuple[int, Bundle]]:
    changes = [np.setxor1d(shingles, sets[0], assume_unique=True) for shingles in sets]
    change_counts = np.array(list(map(len, changes)))
    summed_sizes = np.array(list(map(len, sets))) + len(sets[0])
    kinds = np.where(
        is_similar((summed_sizes - change_counts) // 2, summed_sizes, percent),
        CLOSE,
        DISTANT,
    )
    kinds[0] = LEADER
    for kind in np.unique(kinds):
        members = np.flatnonzero(kinds == kind)
        member_changes = np.concatenate([changes[member] for member in members])
        yield kind, Bundle(
            ids[members],
            sets[0],
            member_changes,
            lengths_to_offsets(change_counts[members]),
        )


def compare_bundles(
    batches: Iterator[pa.RecordBatch], percent: int, every_link: bool
) -> Iterator[pa.RecordBatch]:
    """Yield edges (``a``, ``b``, ``similarity``) between similar members of each row's ``left`` and ``right`` bundles.

    Unless ``every_link`` is set, the output is reduced to at most one edge per member, preserving the
    connected components, and ``similarity`` is NaN.
    """
    for batch in batches:
        edges, edge_count = [], 0
        for row_number, (left, right) in enumerate(
            zip(_unpack_bundles(batch["left"]), _unpack_bundles(batch["right"])), 1
        ):
            overlap = intersection_sizes(left, right)
            summed_sizes = left.sizes()[:, None] + right.sizes()
            similar = is_similar(overlap, summed_sizes, percent)
            x, y = np.nonzero(
                np.triu(similar, 1) if np.array_equal(left.ids, right.ids) else similar
            )
            if every_link:
                edges.append(
                    (
                        left.ids[x],
                        right.ids[y],
                        overlap[x, y] / (summed_sizes[x, y] - overlap[x, y]),
                    )
                )
            else:
                ids = np.concatenate([left.ids, right.ids])
                roots = ids[find_component_roots(x, y + len(left.ids), len(ids))]
                edges.append(
                    (
                        ids[ids != roots],
                        roots[ids != roots],
                        np.full(np.count_nonzero(ids != roots), np.nan),
                    )
                )
            edge_count += len(edges[-1][0])
            if edge_count > _MAX_CELLS_PER_BATCH // 16 or row_number == batch.num_rows:
                a, b, similarity = map(np.concatenate, zip(*edges))
                yield pa.record_batch(
                    {
                        "a": np.minimum(a, b),
                        "b": np.maximum(a, b),
                        "similarity": similarity,
                    }
                )
                edges, edge_count = [], 0


def _unpack_bundles(column: pa.StructArray) -> Iterator[Bundle]:
    fields = [
        np.split(values, offsets[1:-1])
        for values, offsets in map(from_lists, column.flatten())
    ]
    return map(Bundle, *fields)
