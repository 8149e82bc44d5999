"""Executor-side steps of the Jaccard similarity join: Voronoi partitioning and per-tile joins.

The distance between two sets is one minus their Jaccard similarity. Sets match within a radius r.
"""

from collections import namedtuple
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa

from holdings_spark.llm.batches import chunk_slices

# Most sets overlap no pivot and would be replicated to every cell. They get a separate cell around
# a virtual pivot at this distance from every set, which preserves the metric properties.
_OUTER_DISTANCE = 0.5
# Tolerance added to the radius so that rounding errors cannot drop a set on the boundary.
_EPSILON = 1e-9
_COLUMN_BATCH_SIZE = 4096

ASSIGNMENT_SCHEMA = pa.schema(
    [
        ("region", pa.string()),
        ("doc_id", pa.int64()),
        ("weight", pa.int64()),
        ("home", pa.bool_()),
        ("clan", pa.int64()),
        ("parent_work", pa.float64()),
        ("linked", pa.list_(pa.int64())),
    ]
)
EDGE_SCHEMA = pa.schema(
    [("a", pa.int64()), ("b", pa.int64()), ("similarity", pa.float64())]
)


def place_in_cells(
    threshold: Fraction, settle: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition regions into Voronoi cells. Pivots must come first in each part of a region.

    A set's home cell is that of its nearest pivot p. If it matches a set whose nearest pivot is q,
    the triangle inequality puts it at most 2r further from q than from p. The set is replicated to
    every cell within that bound.

    With ``settle``, a set is also linked to the pivots within r and, if not yet clustered, is
    assigned to the cluster (``clan``) of the first one.
    """
    parts = groupby(_iter_records(batches), attrgetter("region", "part"))
    return _to_record_batches(
        (row for _, part in parts for row in _assign_regions(part, threshold, settle)),
        ASSIGNMENT_SCHEMA,
    )


def join_tiles(
    threshold: Fraction, settle: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the matching pairs within each tile of a region.

    With ``settle``, emit only star edges that produce the same connected components.
    """
    tiles = groupby(_iter_records(batches), attrgetter("region", "low", "high"))
    return _to_record_batches(
        (edge for _, tile in tiles for edge in _join_tile([*tile], threshold, settle)),
        EDGE_SCHEMA,
    )


def _assign_regions(
    rows: Iterable, threshold: Fraction, settle: bool
) -> Iterator[dict]:
    radius = float(1 - threshold) + _EPSILON
    pivots = []
    pivot_cluster_ids = []
    center_indices = []
    for row in rows:
        shingles = np.frombuffer(row.shingles, np.uint64)
        intersection = np.array(
            [_intersection_size(shingles, pivot) for pivot in pivots], np.int64
        )
        union = (
            len(shingles)
            + np.array([len(pivot) for pivot in pivots], np.int64)
            - intersection
        )
        distances = (1 - intersection / union)[center_indices]
        matched_cluster_ids = [
            pivot_cluster_ids[i]
            for i in np.flatnonzero(_meets_threshold(intersection, union, threshold))
            if settle
        ]
        cluster_id = (
            next(iter(matched_cluster_ids), None) if row.clan is None else row.clan
        )
        if row.place is not None:
            # Two centers within 2r would have their cells fully replicated into each other.
            if (distances > 2 * radius).all():
                center_indices.append(len(pivots))
            pivots.append(shingles)
            pivot_cluster_ids.append(row.doc_id if cluster_id is None else cluster_id)
            continue

        # Cells end at the outer distance, so a set more than r beyond it has no match in the cell.
        min_distance = distances.min()
        replication_bound = min(min_distance + 2 * radius, _OUTER_DISTANCE + radius)
        cells = np.flatnonzero(distances <= replication_bound).tolist()
        cells += ["outer"] * int(min_distance >= _OUTER_DISTANCE - radius)
        home_cell = distances.argmin() if min_distance <= _OUTER_DISTANCE else "outer"
        for cell in cells:
            yield {
                "region": f"{row.region}/{cell}",
                "doc_id": row.doc_id,
                "weight": row.weight,
                "home": bool(row.home and cell == home_cell),
                "clan": cluster_id,
                "parent_work": row.work,
                "linked": sorted(set(matched_cluster_ids)) if cell == home_cell else [],
            }


def _join_tile(tile: list, threshold: Fraction, settle: bool) -> Iterator[dict]:
    shingle_sets = [np.frombuffer(row.shingles, np.uint64) for row in tile]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersection = _pairwise_intersection_sizes(shingle_sets, sizes)
    union = sizes[:, None] + sizes - intersection
    adjacency = _meets_threshold(intersection, union, threshold)
    for i, j in (
        _iter_star_edges(adjacency)
        if settle
        else zip(*np.nonzero(np.triu(adjacency, 1)))
    ):
        a, b = sorted([tile[i].doc_id, tile[j].doc_id])
        yield {"a": a, "b": b, "similarity": intersection[i, j] / union[i, j]}


def _meets_threshold(
    intersection: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return intersection * threshold.denominator >= union * threshold.numerator


def _intersection_size(shingles: np.ndarray, pivot: np.ndarray) -> int:
    return np.count_nonzero(
        pivot.take(np.searchsorted(pivot, shingles), mode="clip") == shingles
    )


def _pairwise_intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as a matrix product over shingles in two or more sets."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    _, counts = np.unique(shingles[order], return_counts=True)
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order][
        np.repeat(counts > 1, counts)
    ]
    counts = counts[counts > 1]
    intersection = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    offset = 0
    for start in range(0, len(counts), _COLUMN_BATCH_SIZE):
        batch_counts = counts[start : start + _COLUMN_BATCH_SIZE]
        incidence = np.zeros((len(shingle_sets), len(batch_counts)), np.float32)
        incidence[
            set_indices[offset : offset + batch_counts.sum()],
            np.repeat(np.arange(len(batch_counts)), batch_counts),
        ] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
        offset += batch_counts.sum()
    return intersection


def _iter_star_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield edges from the first node of each connected component to all its other nodes."""
    unvisited = np.ones(len(adjacency), bool)
    for root in range(len(adjacency)):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier:
            neighbors = np.flatnonzero(adjacency[frontier.pop()] & unvisited).tolist()
            unvisited[neighbors] = False
            frontier += neighbors
            yield from ((root, node) for node in neighbors)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        record_type = namedtuple("Record", batch.schema.names)
        for row_slice in chunk_slices(batch["shingles"]):
            yield from map(
                record_type,
                *(column.to_pylist() for column in batch[row_slice].columns),
            )


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
