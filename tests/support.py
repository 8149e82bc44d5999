"""Helpers for building small tables and comparing results."""

import itertools
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdings_spark.equivalent_sql import load_sql
from holdings_spark.schemas import SCHEMAS
from holdings_spark.session import overriding
from holdings_spark.sources.folders import Folder


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is a table name or a DDL string."""
    struct_type = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, struct_type))


def write_tables(
    data_dir: Path,
    tables: Mapping[str, Iterable[Sequence]],
    exclude: Iterable[str] = (),
) -> str:
    """Write every table not in ``exclude`` as Parquet. Tables missing from ``tables`` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS.keys() - exclude:
        pq.write_table(
            make_arrow_table(tables.get(name, []), SCHEMAS[name]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def parse_csv_rows(text: str) -> list[list[str]]:
    """Parse CSV text into rows of strings. Quoting is not supported."""
    return [line.strip().split(",") for line in text.strip().splitlines()]


def peso_lot(
    client: int,
    day: date,
    amount: int | None,
    asset: str = "1007",
    asset_class: str = "FICs",
    profile: str = "1467",
    bank: str = "PN",
) -> tuple:
    """Build a row for the stored COP history table."""
    values = (asset_class, asset, amount, profile, bank, str(day.year), str(day.month))
    return (*day.isoformat().split("-"), client, *values, day)


def dollar_lot(
    client: int,
    day: date,
    amount: int | None,
    name: str | None = "Bond X",
    cusip: str | None = "C1",
    isin: str | None = "I1",
    units: int = 1,
    maturity: date | None = None,
    coupon: int | None = 0,
) -> tuple:
    """Build a row for the stored USD history table."""
    values = ("AAA", cusip, isin, name, units, amount, maturity, coupon)
    return (*day.isoformat().split("-"), client, *values, day)


@contextmanager
def stopping_before_commit(folder_name: str = "", skip: int = 0):
    """Inject a manifest write failure under ``folder_name`` and assert that the block raises."""
    original_publish = Folder.publish_text
    commit_counter = itertools.count()

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if (
            folder.path.endswith(f"{folder_name}/_commits")
            and next(commit_counter) == skip
        ):
            raise OSError("stopped for the test")
        original_publish(folder, name, text)

    with mock.patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped"
    ):
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats allow rounding error."""
    if isinstance(expected, (DataFrame, pa.Table)):
        expected_rows = collect_sorted_rows(expected)
    else:
        expected_rows = sorted(map(tuple, expected), key=_sort_key)
    actual_rows = collect_sorted_rows(actual)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"
        assert len(row) == len(expected_row)
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, data_dir: str, name: str) -> None:
    expected = run_sql(data_dir, load_sql(name))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    with overriding(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def capture_physical_plans(spark: SparkSession, job: Callable[[], object]) -> list[str]:
    """Run ``job`` and return the physical plan of every action it triggers."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.sql("SELECT 1").collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_execution_id = run_marker_query()
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        job()
    executions = map(
        status_store.execution, range(start_execution_id, run_marker_query())
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def _is_close(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, (int, float)):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (v is None, float(f"{v:.7g}") if isinstance(v, float) else v) for v in row
    )
