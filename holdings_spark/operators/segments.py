"""Client segmentation: fit new segments, and evaluate and apply stored ones."""

from collections.abc import Iterable
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.functions.money import sum_or_zero
from holdings_spark.ml import kmeans
from holdings_spark.ml.geometry import (
    Centers,
    Scaler,
    centers_map,
    compute_centers,
    distance_to_own_center,
    nearest_center,
)
from holdings_spark.ml.silhouette import TOLERANCE, compute_silhouette_scores
from holdings_spark.relational.groups import top_n_per_group
from holdings_spark.schemas import CLIENT_ID, SEGMENTS, get_column_names
from holdings_spark.sources.scratch import stage

# Size, diversification, concentration and USD exposure.
FEATURES = ("aum_total", "num_activos", "pct_mayor_posicion", "pct_exposicion_usd")
SCALED_FEATURES = tuple(f"z_{feature}" for feature in FEATURES)

# Default k-means parameters and the candidate values of k to sweep.
N_SEGMENTS = 4
N_INIT = 10
SEED = 42
SEGMENT_COUNTS = range(2, 8)
REFINE_TOLERANCE = 1e-4

OUTLIERS_PER_SEGMENT = 20

_SWEEP_SCHEMA = f"""k int, segmento int, n_clients long, {" double, ".join(SCALED_FEATURES)} double,
    inercia double, silhouette double"""


def clean_features(clients: DataFrame) -> DataFrame:
    """Cast features to the segment table's types, replacing null and non-finite values with 0."""
    finite_features = {
        feature: F.expr(
            f"IF(abs(double({feature})) < double('inf'), double({feature}), 0)"
        )
        for feature in FEATURES
    }
    return clients.withColumns(
        {**finite_features, "num_activos": F.expr("int(nvl(num_activos, 0))")}
    )


def stage_client_features(client_measures: DataFrame) -> DataFrame:
    """Materialize each client's cleaned features for reuse in later passes."""
    return stage(clean_features(client_measures.select(CLIENT_ID, *FEATURES)))


def standardize_client_features(client_measures: DataFrame) -> DataFrame:
    """Return each client's features and their z-scores."""
    features = stage_client_features(client_measures)
    return Scaler.fit(features, FEATURES).transform(features)


class SegmentModel(NamedTuple):
    """Feature scaler and cluster centers used to assign clients to segments."""

    scaler: Scaler
    centers: Centers

    @classmethod
    def from_json(cls, data: dict) -> "SegmentModel":
        return cls(Scaler(data["scales"]), dict(data["centers"]))

    def to_json(self) -> dict:
        centers = [[label, list(center)] for label, center in self.centers.items()]
        return {"scales": self.scaler.scales, "centers": centers}

    def with_segment(self, clients: DataFrame) -> DataFrame:
        points = self.scaler.transform(clean_features(clients))
        return points.withColumn(
            "segmento", nearest_center(SCALED_FEATURES, self.centers)["label"]
        )

    def assign(self, clients: DataFrame) -> DataFrame:
        """Assign each client to the nearest segment and select the segment table's columns."""
        return self.with_segment(clients).select(*get_column_names(SEGMENTS))


def fit_segments(
    features: DataFrame, k: int = N_SEGMENTS, n_init: int = N_INIT, seed: int = SEED
) -> SegmentModel:
    """Cluster clients with k-means.

    Segments are numbered by ascending mean AUM so that the labels do not depend on the seed.
    The model has fewer than ``k`` segments only if there are fewer than ``k`` distinct points.
    """
    scaler = Scaler.fit(features, FEATURES)
    points = scaler.transform(features)
    if not (k := _count_distinct_points(points, at_most=k)):
        return SegmentModel(scaler, {})
    best_fit = kmeans.fit(points, SCALED_FEATURES, [k], n_init, seed)[k]
    # Round so that floating-point error does not break ties between equal means.
    return SegmentModel(
        scaler, _reindex_centers(best_fit.centers, by=best_fit.means.round(12))
    )


def sweep_k(
    points: DataFrame,
    k_values: Iterable[int] = SEGMENT_COUNTS,
    n_init: int = N_INIT,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit each k below the distinct point count; return centers, sizes, inertia and silhouette."""
    k_values = list(k_values)
    n_distinct = _count_distinct_points(points, at_most=max(k_values) + 1)
    fits = kmeans.fit(
        points, SCALED_FEATURES, [k for k in k_values if k < n_distinct], n_init, seed
    )
    if not fits:
        return points.sparkSession.createDataFrame([], _SWEEP_SCHEMA)

    centers = {
        k: _reindex_centers(fit.centers, by=fit.centers) for k, fit in fits.items()
    }
    labels = F.array(
        *(nearest_center(SCALED_FEATURES, centers[k])["label"] for k in fits)
    )
    labelled = points.select(
        *SCALED_FEATURES, F.posexplode(labels).alias("clustering", "label")
    )
    scores = compute_silhouette_scores(labelled, SCALED_FEATURES, tolerance)

    models = [
        F.struct(
            centers_map(centers[k]).alias("centers"),
            F.lit(fit.inertia).alias("inertia"),
        )
        for k, fit in fits.items()
    ]
    return scores.withColumn("model", F.array(*models)[F.col("clustering")]).selectExpr(
        "size(model.centers) AS k",
        "label AS segmento",
        "n_points AS n_clients",
        *(
            f"model.centers[label][{index}] AS {feature}"
            for index, feature in enumerate(SCALED_FEATURES)
        ),
        "model.inertia AS inercia",
        "silhouette_total AS silhouette",
    )


def summarize_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's client count and unscaled feature means, rounded to two decimals."""
    means = (F.bround(F.avg(feature), 2).alias(feature) for feature in FEATURES)
    return (
        _get_segment_members(segments)
        .groupBy("segmento")
        .agg(F.count("*").alias("n_clients"), *means)
    )


class StoredSegments:
    """A segmentation whose scaler and centers are reconstructed from a stored segment table.

    Attributes:
        points: the rows assigned to a segment, with their z-scores.
    """

    def __init__(self, segments: DataFrame):
        self._table = segments
        members = _get_segment_members(segments)
        self._scaler = Scaler.fit(members, FEATURES)
        self.points = self._scaler.transform(members)

    @cached_property
    def centers(self) -> Centers:
        return compute_centers(self.points, SCALED_FEATURES, "segmento")

    @property
    def model(self) -> SegmentModel:
        return SegmentModel(self._scaler, self.centers)

    def inertia(self) -> DataFrame:
        """Compute each segment's center and within-cluster sum of squared distances."""
        variance_sql = " + ".join(f"var_pop({feature})" for feature in SCALED_FEATURES)
        segments = self.points.groupBy("segmento").agg(
            F.count("*").alias("n_clients"),
            *(F.avg(feature).alias(feature) for feature in SCALED_FEATURES),
            F.expr(f"count(*) * ({variance_sql})").alias("inercia"),
        )
        return segments.withColumn(
            "inercia_total", segments.select(F.sum("inercia")).scalar()
        )

    def silhouette(self, tolerance: float = TOLERANCE) -> DataFrame:
        """Compute per-segment and overall silhouette scores, ranging from -1 to 1."""
        labelled = self.points.selectExpr(
            *SCALED_FEATURES, "0 AS clustering", "segmento AS label"
        )
        return compute_silhouette_scores(
            labelled, SCALED_FEATURES, tolerance
        ).selectExpr(
            "label AS segmento",
            "n_points AS n_clients",
            "silhouette",
            "silhouette_total",
        )

    def outliers(self, n: int = OUTLIERS_PER_SEGMENT) -> DataFrame:
        """Return each segment's ``n`` members farthest from its center, with their nearest segment."""
        distance = distance_to_own_center(SCALED_FEATURES, self.centers, "segmento")
        with_distance = self.points.withColumn("distance", distance)
        farthest = top_n_per_group(
            with_distance, ["segmento"], [F.desc("distance"), CLIENT_ID], n
        )
        nearest_segment = nearest_center(SCALED_FEATURES, self.centers)["label"].alias(
            "nearest_segmento"
        )
        return farthest.select(
            "segmento", "place", CLIENT_ID, "distance", nearest_segment
        )

    def refined(self, tolerance: float = REFINE_TOLERANCE) -> DataFrame:
        """Reassign members after running k-means to convergence from the stored centers."""
        centers, iterations = kmeans.refine_centers(
            self.points, SCALED_FEATURES, self.centers, tolerance
        )
        return self.points.withColumn(
            "nearest", nearest_center(SCALED_FEATURES, centers)
        ).selectExpr(
            CLIENT_ID,
            "segmento AS old_segmento",
            "nearest.label AS segmento",
            "sqrt(nearest.squared) AS distance",
            f"{iterations} AS n_rounds",
        )

    def migration(self, client_measures: DataFrame) -> DataFrame:
        """Aggregate client count and AUM by stored segment and segment based on current holdings."""
        reassigned = self.model.with_segment(
            client_measures.withColumn("exact_aum", F.col("aum_total"))
        )
        current = reassigned.selectExpr(
            CLIENT_ID, "segmento AS new_segmento", "exact_aum", "true AS is_live"
        )
        stored = self._table.selectExpr(
            CLIENT_ID, "segmento AS old_segmento", "true AS is_stored"
        )
        status = F.when(F.isnull("is_stored"), "new").when(F.isnull("is_live"), "gone")
        return (
            stored.join(current, CLIENT_ID, "full")
            .groupBy(
                status.otherwise("both").alias("status"), "old_segmento", "new_segmento"
            )
            .agg(
                F.count("*").alias("n_clients"),
                sum_or_zero("exact_aum").alias("aum_total"),
            )
        )


def _get_segment_members(segments: DataFrame) -> DataFrame:
    return clean_features(segments.filter("segmento IS NOT NULL"))


def _count_distinct_points(points: DataFrame, at_most: int) -> int:
    return points.select(*SCALED_FEATURES).distinct().limit(at_most).count()


def _reindex_centers(centers: np.ndarray, by: np.ndarray) -> Centers:
    """Renumber centers from 0 in ascending lexicographic order of the rows of ``by``."""
    return dict(enumerate(centers[np.lexsort(by.T[::-1])]))
