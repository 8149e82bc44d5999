"""Summarize any number of points as a bounded number of compact micro-clusters.

A micro-cluster has a weight, a centroid and a spread, and these statistics can be merged exactly
(Zhang, Ramakrishnan and Livny, 1996). Every point contributes to one micro-cluster, so isolated
outliers are preserved where a random sample would likely drop them.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of new rows a task buffers before merging them into its summary.
BUFFER_ROWS = 500_000

# Partition summaries are first merged in this many groups, so no single task receives them all.
MERGE_GROUPS = 128


def build_microclusters(
    points_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    size: int | Mapping[tuple, int],
) -> DataFrame:
    """Summarize each group of points as at most ``size`` micro-clusters, configurable per group.

    Returns the ``by`` columns, the centroid coordinates in ``columns``, the ``weight`` (number of
    points) and the ``spread`` (their mean squared distance from the centroid). Groups with at most
    ``size`` points are returned unmerged.
    """
    group_cols = list(by)
    value_cols = [*columns, "weight", "spread"]

    def summarize_group(group_pdf: pd.DataFrame) -> pd.DataFrame:
        key_values = {key: group_pdf[key].iloc[0] for key in group_cols}
        max_clusters = (
            size if isinstance(size, int) else size[tuple(key_values.values())]
        )
        summary_pdf = pd.DataFrame(
            _merge_microclusters(group_pdf[value_cols].to_numpy(), max_clusters),
            columns=value_cols,
        )
        return summary_pdf.assign(**key_values)[[*group_cols, *value_cols]]

    def summarize_batches(batches: list[pd.DataFrame]) -> list[pd.DataFrame]:
        pdf = pd.concat(batches)
        groups = (
            [group_pdf for _, group_pdf in pdf.groupby(group_cols)]
            if group_cols
            else [pdf]
        )
        return [summarize_group(group_pdf) for group_pdf in groups]

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, n_new_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_new_rows += len(batch)
            if n_new_rows >= BUFFER_ROWS:
                buffer, n_new_rows = summarize_batches(buffer), 0
        if buffer:
            yield from summarize_batches(buffer)

    singletons_df = points_df.selectExpr(
        *group_cols, *columns, "1D AS weight", "0D AS spread"
    )
    return (
        singletons_df.mapInPandas(summarize_partition, singletons_df.schema)
        .repartition(*group_cols, F.spark_partition_id() % MERGE_GROUPS)
        .mapInPandas(summarize_partition, singletons_df.schema)
        .groupBy(*group_cols)
        .applyInPandas(summarize_group, singletons_df.schema)
    )


def _merge_microclusters(clusters: np.ndarray, size: int) -> np.ndarray:
    """Merge rows of (*centroid, weight, spread) into at most ``size`` such rows.

    Starting from one cell, repeatedly split the cells with the highest sum of squared errors (SSE)
    at their centroid, along the axis of greatest variance.
    """
    if len(clusters) <= size:
        return clusters
    *coords, weights, spreads = np.ascontiguousarray(clusters.T)
    coords, row_indices = np.array(coords), np.arange(len(clusters))
    cell_ids = np.zeros(len(clusters), dtype=np.intp)
    while True:
        cell_weights = np.bincount(cell_ids, weights)
        centroids = (
            np.array([np.bincount(cell_ids, weights * coord) for coord in coords])
            / cell_weights
        )
        residuals = coords - centroids[:, cell_ids]
        axis_sse = np.array(
            [np.bincount(cell_ids, weights * residual**2) for residual in residuals]
        )

        is_upper = residuals[axis_sse.argmax(axis=0)[cell_ids], row_indices] > 0
        upper_weights = np.bincount(cell_ids, weights * is_upper)
        splittable_sse = np.where(
            (0 < upper_weights) & (upper_weights < cell_weights),
            axis_sse.sum(axis=0),
            0,
        )
        cells_to_split = np.argsort(-splittable_sse)[
            : min(size - len(cell_weights), len(cell_weights) // 2 + 1)
        ]
        cells_to_split = cells_to_split[splittable_sse[cells_to_split] > 0]
        if len(cells_to_split) == 0:
            cell_spreads = (
                axis_sse.sum(axis=0) + np.bincount(cell_ids, weights * spreads)
            ) / cell_weights
            return np.column_stack([*centroids, cell_weights, cell_spreads])

        upper_cell_ids = np.arange(len(cell_weights))
        upper_cell_ids[cells_to_split] = len(cell_weights) + np.arange(
            len(cells_to_split)
        )
        cell_ids = np.where(is_upper, upper_cell_ids[cell_ids], cell_ids)
