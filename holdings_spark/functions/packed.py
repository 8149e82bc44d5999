"""Compact serialization of string columns for shuffles and sorts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATOR, _NULL = "\x1f", "\x1e"


def pack_cells(columns: Sequence[str]) -> list[Column]:
    """Pack columns into a delimited ``_line`` to avoid shuffling per-field offsets and padding.

    Rows that would not round-trip byte for byte fall back to a ``_cells`` array.
    """
    cells = F.array(*columns)
    concatenated = F.concat_ws("", *columns)
    line = F.array_join(cells, _SEPARATOR, _NULL)
    is_packable = (
        F.is_valid_utf8(line)
        & ~concatenated.contains(_SEPARATOR)
        & ~concatenated.contains(_NULL)
    )
    return [
        F.when(~is_packable, cells).alias("_cells"),
        F.when(is_packable, line).alias("_line"),
    ]


def unpack_cells(packed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the original string columns from the output of ``pack_cells``."""

    def extract_cell(i: int) -> Column:
        part = F.col("_parts")[i]
        return F.coalesce(F.when(part != _NULL, part), F.col("_cells")[i])

    split_df = packed_df.withColumn("_parts", F.split("_line", _SEPARATOR))
    cells = {column: extract_cell(i) for i, column in enumerate(columns)}
    return split_df.withColumns(cells).drop("_line", "_cells", "_parts")
