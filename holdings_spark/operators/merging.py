"""Merge new rows into existing tables by upsert or snapshot replacement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.errors import DataQualityError
from holdings_spark.functions.money import total
from holdings_spark.relational.joins import join_lookup, join_null_safe, union_all
from holdings_spark.schemas import CLIENT_ID
from holdings_spark.sources.scratch import stage

SNAPSHOT_KEY = (CLIENT_ID, "fecha")


def validate_unique_key(
    df: DataFrame, key: str, dataset_name: str, filled: Sequence[str] = ()
) -> None:
    """Raise ``DataQualityError`` if ``key`` is null or duplicated, or a ``filled`` column is null."""
    problem = F.when(F.isnull(key), f"a null {key}").when(
        F.count("*") > 1, f"a repeated {key}"
    )
    for column in filled:
        problem = problem.when(F.count(column) == 0, f"a null {column}")
    violation = (
        df.groupBy(key)
        .agg(problem.alias("problem"))
        .filter("problem IS NOT NULL")
        .first()
    )
    if violation:
        raise DataQualityError(
            f"{dataset_name} has {violation.problem} (at {key} {violation[key]!r})"
        )


def upsert(existing_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Upsert a batch by ``key``, replacing matching rows and inserting the rest."""
    validate_unique_key(batch_df, key, "the batch")
    return existing_df.join(batch_df, key, "left_anti").unionByName(batch_df)


def upsert_catalog(catalog_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert codes into a catalog, using the label with the highest ``id_entrega`` for each code."""
    code_col, label_col = catalog_df.columns
    latest_df = updates_df.groupBy(code_col).agg(
        F.max_by(label_col, "id_entrega").alias(label_col)
    )
    return upsert(catalog_df, latest_df, code_col)


def replace_snapshots(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge new snapshots into a history, replacing all existing rows for the same client and date."""
    # The join may require a shuffle, so restrict it to dates present in both inputs.
    overlap_keys_df = stage(
        _filter_by_dates(existing_df, new_df, "left_semi")
        .select(*SNAPSHOT_KEY)
        .distinct()
    )
    retained_df = join_lookup(
        _filter_by_dates(overlap_keys_df, existing_df, "left_semi"),
        overlap_keys_df,
        SNAPSHOT_KEY,
        "left_anti",
    )
    return (
        _filter_by_dates(overlap_keys_df, existing_df, "left_anti")
        .unionByName(retained_df)
        .unionByName(new_df)
    )


def summarize_snapshot_actions(
    existing_df: DataFrame, new_df: DataFrame, merged_df: DataFrame, amount_col: str
) -> DataFrame:
    """Return the merge action, row count and total value of each snapshot in a merged history.

    Clients are compared only on dates present in both inputs. Otherwise the date alone identifies
    a snapshot's source, which avoids shuffling its rows a second time from that input.
    """
    existing_dates_df = F.broadcast(
        existing_df.selectExpr("fecha", "true AS is_stored_date").distinct()
    )
    flagged_dfs = [
        _filter_by_dates(new_df, existing_df, "left_semi").selectExpr(
            *SNAPSHOT_KEY, "true AS was_stored"
        ),
        _filter_by_dates(existing_df, new_df, "left_semi").selectExpr(
            *SNAPSHOT_KEY, "true AS is_new"
        ),
        join_null_safe(merged_df, existing_dates_df, ["fecha"], "left").selectExpr(
            *SNAPSHOT_KEY,
            "IF(is_stored_date, NULL, true) AS is_new",
            "true AS is_merged",
            f"{amount_col} AS valor",
        ),
    ]
    action = (
        F.when(F.count("is_new") == 0, "kept")
        .when(F.count("was_stored") == 0, "added")
        .otherwise("replaced")
    )
    return (
        union_all(flagged_dfs)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            action.alias("action"),
            F.count("is_merged").alias("n_rows"),
            total("valor").alias("valor"),
        )
    )


def _filter_by_dates(reference_df: DataFrame, df: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` by the dates in ``reference_df``. Broadcasts at most one row per calendar day."""
    return join_null_safe(
        df, F.broadcast(reference_df.select("fecha").distinct()), ["fecha"], how
    )
