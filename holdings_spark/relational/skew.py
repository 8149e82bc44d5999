"""Detect data skew: hot keys with too many rows for a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot above this row count. Only the largest keys are treated as hot, which bounds the data
# collected or broadcast; any key beyond the cap holds less than 1 / MAX_HOT_KEYS of the table.
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000


class HotKeys(NamedTuple):
    """A predicate matching rows with hot keys, and the number of tasks the largest key needs."""

    matches: Column
    slices: int


def filter_hot_keys(counts: DataFrame, count_col: str) -> DataFrame:
    """Filter a table of per-key row counts to the hot keys, keeping at most ``MAX_HOT_KEYS``."""
    return (
        counts.filter(F.col(count_col) > HOT_KEY_ROWS)
        .orderBy(F.desc(count_col))
        .limit(MAX_HOT_KEYS)
    )


def compute_hot_key_slices(df: DataFrame, key: str) -> DataFrame:
    """Return each hot value of ``key`` with the number of salt values it needs in ``_slices``."""
    hot_keys = filter_hot_keys(df.groupBy(key).count(), "count")
    return hot_keys.select(key, F.ceil(F.col("count") / HOT_KEY_ROWS).alias("_slices"))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> HotKeys | None:
    """Return the hot keys of a table, or None if it has none.

    Keys are matched by hash, so nulls need no special handling. A hash collision only causes an
    extra key to be treated as hot.

    Args:
        count_col: the row count column, if ``df`` is already aggregated to one row per key.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    counts = (
        df.selectExpr(key_hash, count_col)
        if count_col
        else df.groupBy(F.expr(key_hash)).count()
    )
    hot_key_counts = dict(
        filter_hot_keys(counts.toDF("key_hash", "n_rows"), "n_rows").collect()
    )
    if not hot_key_counts:
        return None
    is_hot = F.expr(f"{key_hash} IN ({', '.join(map(str, hot_key_counts))})")
    return HotKeys(is_hot, slices=max(hot_key_counts.values()) // HOT_KEY_ROWS + 1)
