"""Exact k-nearest-neighbor search using a spatial self-join.

Space is partitioned into cells with roughly equal point counts, and Spark shuffles the points by
cell. Nearby points give each point a search radius guaranteed to contain its k nearest neighbors.
The point is then replicated only to the cells within that radius, usually just its own.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.ml.geometry import squared_distances
from holdings_spark.relational.groups import top_n_per_group
from holdings_spark.relational.joins import join_lookup
from holdings_spark.sources.scratch import stage

# Cell boundaries are computed from a sample of at most MAX_CELLS * SAMPLE_PER_CELL points.
CELL_POINTS = 20_000
MAX_CELLS = 32_768
SAMPLE_PER_CELL = 32

# Within a task, each cell is split into blocks of this size for brute-force comparison.
BLOCK_POINTS = 128

# Safety factor that pads each search radius to absorb floating-point error.
_MARGIN = 1 + 1e-9


class Cut(NamedTuple):
    """An axis-aligned k-d tree split. Each child is another split or a leaf region id."""

    axis: int
    at: float
    below: "Cut | int"
    above: "Cut | int"


def nearest_neighbors(
    points_df: DataFrame, key: str, columns: Sequence[str], k: int
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each point, excluding the point itself.

    Returns ``key``, ``place``, ``peer_id`` and ``distance``. The key must be a unique bigint, and
    ties are broken by the lowest key. ``points_df`` is read more than once.
    """
    # No split can separate points with identical coordinates. Only the first k + 1 points in such a
    # group can be a neighbor of any point, and the rest all have the first k as their neighbors.
    points_df = points_df.select(F.col(key).alias("point_id"), *columns)
    capped_df = stage(
        top_n_per_group(points_df, columns, ["point_id"], k + 1).drop("place")
    )
    duplicate_groups_df = (
        capped_df.groupBy(*columns)
        .agg(F.sort_array(F.collect_list("point_id")).alias("first_ids"))
        .where(F.size("first_ids") > k)
    )
    overflow_pairs_df = (
        join_lookup(points_df, duplicate_groups_df, columns, "inner")
        .where(F.col("point_id") > F.array_max("first_ids"))
        .selectExpr(
            "point_id",
            f"explode(slice(first_ids, 1, {k})) AS peer_id",
            "0D AS distance",
        )
    )
    candidates_df = _find_neighbor_candidates(capped_df, list(columns), k).unionByName(
        overflow_pairs_df
    )
    nearest_df = top_n_per_group(
        candidates_df, ["point_id"], ["distance", "peer_id"], k
    )
    return nearest_df.selectExpr(f"point_id AS {key}", "place", "peer_id", "distance")


def _find_neighbor_candidates(
    points_df: DataFrame, columns: list[str], k: int
) -> DataFrame:
    """Return up to ``k`` candidates per point from each cell within its search radius."""
    cell_tree, n_cells = _partition_into_cells(points_df, columns, k)

    def replicate_to_cells(pdf: pd.DataFrame, radii: np.ndarray) -> pd.DataFrame:
        cell_ids, indices = zip(
            *_find_overlapping_regions(cell_tree, pdf[columns].to_numpy(), radii)
        )
        replicated_pdf = pdf.assign(radius=radii).iloc[np.concatenate(indices)]
        return replicated_pdf.assign(cell=np.repeat(cell_ids, list(map(len, indices))))

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            replicate_to_cells(batch, np.zeros(len(batch)))
            for batch in batches
            if len(batch)
        )

    def build_queries(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        return replicate_to_cells(
            cell_pdf, _compute_search_radii(cell_pdf[columns].to_numpy(), k)
        )

    def search_cell(
        query_pdf: pd.DataFrame, reference_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        pairs_pdf = pd.concat(
            _find_pairs_within_radius(query_pdf, reference_pdf, columns, k)
        )
        return (
            pairs_pdf.sort_values(["distance", "peer_id"]).groupby("point_id").head(k)
        )

    schema = (
        f"point_id long, {' double, '.join(columns)} double, radius double, cell int"
    )
    partitioned_df = stage(points_df.mapInPandas(assign_cells, schema)).repartitionById(
        n_cells, "cell"
    )
    by_cell = partitioned_df.groupBy("cell")
    queries_df = by_cell.applyInPandas(build_queries, schema).repartitionById(
        n_cells, "cell"
    )
    cogrouped = queries_df.groupBy("cell").cogroup(by_cell)
    return cogrouped.applyInPandas(
        search_cell, "point_id long, peer_id long, distance double"
    )


def _partition_into_cells(
    points_df: DataFrame, columns: list[str], k: int
) -> tuple[Cut | int, int]:
    """Return a k-d tree of cells and the cell count. Sampling only affects load balancing."""
    n_points = points_df.count()
    parallelism = points_df.sparkSession.sparkContext.defaultParallelism
    points_per_cell = min(max(n_points / parallelism, BLOCK_POINTS), CELL_POINTS)
    n_cells = min(math.ceil(n_points / points_per_cell), MAX_CELLS)
    if n_cells <= 1:
        return 0, 1
    fraction = min(n_cells * SAMPLE_PER_CELL / n_points, 1.0)
    sample = (
        points_df.select(columns)
        .sample(fraction, seed=0)
        .toArrow()
        .to_pandas()
        .to_numpy()
    )
    cell_ids = count()
    return _build_kd_tree(
        sample, SAMPLE_PER_CELL, min(k + 1, SAMPLE_PER_CELL // 4), cell_ids
    ), next(cell_ids)


def _compute_search_radii(points: np.ndarray, k: int) -> np.ndarray:
    """Bound each point's search radius by the distance to its k-th neighbor in the same block."""
    radii = np.full(len(points), np.inf)
    block_tree = _build_kd_tree(points, BLOCK_POINTS, k + 1, count())
    for _, indices in _find_overlapping_regions(
        block_tree, points, np.zeros(len(points))
    ):
        if len(indices) > k:
            sq_dists = squared_distances(points[indices], points[indices])
            radii[indices] = np.sqrt(np.partition(sq_dists, k)[:, k]) * _MARGIN
    return radii


def _find_pairs_within_radius(
    query_pdf: pd.DataFrame, reference_pdf: pd.DataFrame, columns: list[str], k: int
) -> Iterator[pd.DataFrame]:
    """Yield the nearest reference points within each query point's radius, one block at a time."""
    query_points = query_pdf[columns].to_numpy()
    radii = query_pdf["radius"].to_numpy(copy=True)
    ref_points = reference_pdf[columns].to_numpy()
    query_ids = query_pdf["point_id"].to_numpy()
    ref_ids = reference_pdf["point_id"].to_numpy()
    block_tree = _build_kd_tree(ref_points, BLOCK_POINTS, k + 1, count())
    indices_by_block = dict(
        _find_overlapping_regions(block_tree, ref_points, np.zeros(len(ref_points)))
    )
    for block_id, query_idx in _find_overlapping_regions(
        block_tree, query_points, radii
    ):
        ref_idx = indices_by_block[block_id]
        distances = np.sqrt(
            squared_distances(query_points[query_idx], ref_points[ref_idx])
        )
        if len(ref_idx) > k:
            radii[query_idx] = np.minimum(
                radii[query_idx], np.partition(distances, k)[:, k] * _MARGIN
            )
        is_not_self = query_ids[query_idx, None] != ref_ids[ref_idx]
        row_idx, col_idx = np.nonzero(
            is_not_self & (distances <= radii[query_idx, None])
        )
        yield pd.DataFrame(
            {
                "point_id": query_ids[query_idx[row_idx]],
                "peer_id": ref_ids[ref_idx[col_idx]],
                "distance": distances[row_idx, col_idx],
            }
        )


def _build_kd_tree(
    points: np.ndarray, max_size: int, min_size: int, leaf_ids: Iterator[int]
) -> Cut | int:
    """Split on the highest-variance axis, targeting ``min_size`` to ``max_size`` points per leaf."""
    if len(points) > max_size:
        for axis in np.argsort(-points.std(axis=0)):
            values = np.sort(points[:, axis])
            splits = np.flatnonzero(np.diff(values)) + 1
            splits = splits[(splits >= min_size) & (splits <= len(values) - min_size)]
            if len(splits):
                split_idx = splits[np.abs(splits - len(values) / 2).argmin()]
                low = values[split_idx - 1]
                high = values[split_idx]
                threshold = min((low + high) / 2, np.nextafter(high, low))
                halves = (
                    points[points[:, axis] <= threshold],
                    points[points[:, axis] > threshold],
                )
                return Cut(
                    axis,
                    threshold,
                    *(
                        _build_kd_tree(half, max_size, min_size, leaf_ids)
                        for half in halves
                    ),
                )
    return next(leaf_ids)


def _find_overlapping_regions(
    tree: Cut | int, points: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf region within some points' search radii, with the indices of those points."""
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if len(indices) == 0:
            continue
        if isinstance(node, int):
            yield node, indices
            continue
        offset = points[indices, node.axis] - node.at
        radius = radii[indices]
        stack += [
            (node.below, indices[offset <= radius]),
            (node.above, indices[offset > -radius]),
        ]
