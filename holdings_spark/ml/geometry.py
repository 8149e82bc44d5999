"""Feature standardization, cluster centers and Euclidean distances."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centers = Mapping[int, Sequence[float]]

# Centers are embedded in the query plan as literals, so their number is limited.
MAX_CENTERS = 10_000

# Relative differences below this tolerance are treated as floating-point error.
_EPSILON = 1e-15
# Squaring huge values overflows, so they are divided by a power of two before computing moments.
_HUGE, _HUGE_UNIT = 1e100, 2.0**600


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler using the population standard deviation (MLlib uses the sample one).

    Attributes:
        scales: maps each column to a divisor and the mean and standard deviation after dividing
            by it. None for a constant column, whose z-score is 0.
    """

    scales: Mapping[str, Sequence[float] | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        def compute_stats(column: str, divisor: float) -> Column:
            value = F.col(column) / divisor
            return F.array(
                F.lit(divisor), *(f(value) for f in (F.avg, F.stddev_pop, F.min, F.max))
            )

        def compute_overflow_safe_stats(column: str) -> Column:
            is_huge = F.max(F.abs(F.col(column).cast("double"))) > _HUGE
            return F.when(is_huge, compute_stats(column, _HUGE_UNIT)).otherwise(
                compute_stats(column, 1.0)
            )

        stats = df.select(*map(compute_overflow_safe_stats, columns)).first()
        scales = {}
        for column, (divisor, mean, stddev, min_val, max_val) in zip(columns, stats):
            has_variance = stddev and max_val - min_val > _EPSILON * max(
                abs(min_val), abs(max_val)
            )
            scales[column] = (divisor, mean, stddev) if has_variance else None
        return cls(scales)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each column's z-score as ``z_<column>``."""
        return df.withColumns(
            {
                f"z_{c}": (
                    (F.col(c) / scale[0] - scale[1]) / scale[2] if scale else F.lit(0.0)
                )
                for c, scale in self.scales.items()
            }
        )


def compute_centers(
    points_df: DataFrame, columns: Sequence[str], label_col: Column | str
) -> Centers:
    """Compute the centroid for each label."""
    means = points_df.groupBy(label_col).avg(*columns).limit(MAX_CENTERS + 1).collect()
    if len(means) > MAX_CENTERS:
        raise ValueError(f"more than {MAX_CENTERS} clusters")
    return {row[0]: row[1:] for row in sorted(means)}


def nearest_center(columns: Sequence[str], centers: Centers) -> Column:
    """Return a struct of the nearest center's ``label`` and ``squared`` distance.

    Ties go to the lowest label. The result is null if there are no centers.
    """

    def build_candidate(center: Column) -> Column:
        sq_distance = _squared_distance(columns, center["value"])
        return F.struct(sq_distance.alias("squared"), center["key"].alias("label"))

    return F.array_min(
        F.transform(F.map_entries(centers_map(centers)), build_candidate)
    )


def distance_to_own_center(
    columns: Sequence[str], centers: Centers, label_col: str
) -> Column:
    """Return the distance from each point to the center assigned in ``label_col``."""
    return F.sqrt(_squared_distance(columns, centers_map(centers)[F.col(label_col)]))


def centers_map(centers: Centers) -> Column:
    """Build a literal map column from label to center coordinates."""
    entries = (
        (int(label), list(map(float, center))) for label, center in centers.items()
    )
    literals = [F.lit(item) for entry in entries for item in entry]
    return F.create_map(*literals).cast("map<int, array<double>>")


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute the pairwise squared distance matrix, with one row per point in ``points``.

    Coordinates are subtracted directly, so identical points give exactly 0.
    """
    sq_distances = np.zeros((len(points), len(other_points)))
    for coords, other_coords in zip(points.T, np.ascontiguousarray(other_points.T)):
        difference = np.subtract.outer(coords, other_coords)
        sq_distances += np.square(difference, out=difference)
    return sq_distances


def _squared_distance(columns: Sequence[str], center: Column) -> Column:
    return sum((F.col(name) - center[axis]) ** 2 for axis, name in enumerate(columns))
