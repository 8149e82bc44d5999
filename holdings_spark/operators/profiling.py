"""Exact profiling of string-typed tables. Each function scans a table once, regardless of width."""

import itertools
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdings_spark.functions.cells import (
    INTEGER,
    NUMBER,
    nullify_missing_values,
    null_if_missing,
    parse_snapshot_date,
)
from holdings_spark.relational.groups import with_row_number
from holdings_spark.relational.joins import union_all
from holdings_spark.relational.sampling import sample_rows
from holdings_spark.schemas import DATE_PART_COLUMNS

Tables = Mapping[str, DataFrame]


def profile_each_table(
    tables: Tables, profile_table: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Profile each table and union the results, with ``table_name`` as the first column."""
    return union_all(
        profile_table(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def aggregate_per_column(
    columns: Iterable[str], build_agg_sql: Callable[[str], str]
) -> Column:
    """Build a ``columns`` array with one struct of aggregates per column, for use with ``inline``.

    Args:
        build_agg_sql: takes a quoted column name and returns the SQL for its aliased aggregates.
    """
    structs = (
        f"struct('{name}' AS column_name, {build_agg_sql(f'`{name}`')})"
        for name in columns
    )
    return F.expr(f"array({', '.join(structs)})").alias("columns")


def unpivot_non_missing_cells(tables: Tables) -> DataFrame:
    """Unpivot tables to one (``column_number``, ``cell_value``) row per non-missing cell.

    Grouping by an index is much cheaper than grouping by table and column name. Use
    ``restore_column_names`` to map it back to the names.
    """
    column_numbers = itertools.count()

    def unpivot(table: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{next(column_numbers)}, `{column}`" for column in table.columns
        )
        cells = table.selectExpr(f"stack({len(table.columns)}, {stack_args})")
        return cells.toDF("column_number", "cell_value")

    return union_all(map(unpivot, tables.values())).where(
        null_if_missing("cell_value").isNotNull()
    )


def restore_column_names(df: DataFrame, tables: Tables) -> DataFrame:
    """Replace ``column_number`` from ``unpivot_non_missing_cells`` with table and column names."""
    name_pairs = [
        (name, column) for name, table in tables.items() for column in table.columns
    ]
    name_cols = [
        F.lit(list(values))[F.col("column_number")].alias(name)
        for name, values in zip(["table_name", "column_name"], zip(*name_pairs))
    ]
    return df.select(*name_cols, "*").drop("column_number")


def row_counts(tables: Tables) -> DataFrame:
    """Count the rows in each table."""
    counts = profile_each_table(
        tables, lambda table: table.selectExpr("count(*) AS total_registros")
    )
    return counts.withColumnRenamed("table_name", "tabla")


def column_profile(tables: Tables) -> DataFrame:
    """Return the table shape, non-null and missing counts and inferred type for each column.

    As in pandas, an integer column with missing values is inferred as ``float``.
    """

    def build_agg_sql(column: str) -> str:
        # 0 for an integer, 1 for any other number or a missing value, 2 for text.
        type_rank = f"""CASE WHEN {column} RLIKE r'{INTEGER}' THEN 0
                              WHEN {column} NOT RLIKE r'{NUMBER}' THEN 2 ELSE 1 END"""
        return f"count({column}) AS non_null, max({type_rank}) AS generality"

    def profile_table(table: DataFrame) -> DataFrame:
        normalized = nullify_missing_values(table, table.columns)
        stats = normalized.agg(
            F.count("*").alias("n_rows"),
            aggregate_per_column(table.columns, build_agg_sql),
        )
        return stats.select(
            "n_rows", F.size("columns").alias("n_columns"), F.inline("columns")
        )

    return profile_each_table(tables, profile_table).selectExpr(
        "table_name",
        "column_name",
        "n_rows",
        "n_columns",
        "non_null",
        "n_rows - non_null AS n_missing",
        "decode(generality, 0, 'integer', 1, 'float', 'text') AS inferred_type",
    )


def missing_by_date(raw_histories: Tables) -> DataFrame:
    """Count rows and missing values per column and raw snapshot date (null if unparseable)."""

    def build_agg_sql(column: str) -> str:
        return f"count(*) AS n_rows, count(*) - count({column}) AS n_missing"

    def profile_table(raw_df: DataFrame) -> DataFrame:
        snapshot_date = parse_snapshot_date(*map(F.col, DATE_PART_COLUMNS)).alias(
            "fecha"
        )
        by_date = nullify_missing_values(
            raw_df.select("*", snapshot_date), raw_df.columns
        ).groupBy("fecha")
        return by_date.agg(aggregate_per_column(raw_df.columns, build_agg_sql)).select(
            "fecha", F.inline("columns")
        )

    return profile_each_table(raw_histories, profile_table)


def value_counts(tables: Tables) -> DataFrame:
    """Count occurrences of each non-missing value per column, ranked by descending frequency."""
    grouped = unpivot_non_missing_cells(tables).groupBy("column_number", "cell_value")
    counts = grouped.agg(F.count("*").alias("n_rows"))
    ranked = with_row_number(
        counts, ["column_number"], [F.desc("n_rows"), "cell_value"]
    )
    return restore_column_names(ranked, tables)


def sample_tables(tables: Tables, n: int, seed: int) -> DataFrame:
    """Sample ``n`` random rows per table and union them, filling missing columns with null."""
    return profile_each_table(tables, lambda table: sample_rows(table, n, seed))
