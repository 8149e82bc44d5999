"""Atomic multi-table commits on plain Parquet.

A job writes each of its tables to a new directory ``<table>/commit=<n>`` and writes the manifest
``_commits/<n>.json`` last. The manifest lists the directories that make up every table as of that
commit, so readers only need the latest one. Tables become visible atomically, and a failed job
leaves the previous output intact. Nothing is overwritten or deleted. Each location supports only
one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from holdings_spark.functions.packed import pack_cells, unpack_cells
from holdings_spark.schemas import CLIENT_ID, DATED_TABLES, build_empty_query
from holdings_spark.session import run_concurrently
from holdings_spark.sources.folders import Folder

# Beyond this many upserts, a table is fully compacted to keep reads cheap.
MAX_PENDING_UPSERTS = 8
# This many appended directories in one tier are compacted into one in the next tier. Directory
# count and write amplification then grow logarithmically with the number of commits.
FOLDERS_PER_TIER = 16
# Rows per sort task for date-partitioned tables (under 100 MB). Small tables use smaller
# partitions, down to the minimum, to make use of idle cores.
ROWS_PER_SORT = 400_000
MIN_ROWS_PER_SORT = 25_000


@dataclass
class Commit:
    """A set of table writes published atomically, with job-defined metadata in ``notes``.

    DataFrames returned by write methods read from the newly written files. Columns prefixed with an
    underscore are internal to the job: they are stored, but only ``Commit.read`` exposes them.

    Attributes:
        tables: the ``schema`` and ``parts`` of every table in the store. A part describes the
            directory written by one ``commit``: its compaction ``tier``, its upsert ``keys``, if
            any, and, for date-partitioned tables, its active ``dates`` and those ``replaced`` by
            later commits.
        noted: the latest commit number for each note key.
    """

    store: "Store"
    number: int
    notes: dict = field(default_factory=dict)
    tables: dict = field(default_factory=dict)
    noted: dict = field(default_factory=dict)
    database: str | None = None

    def path(self, table: str) -> str:
        return self.store.path(table, self.number)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.tables[table]["schema"])

    def parts(self, table: str) -> list[dict]:
        return self.tables.get(table, {}).get("parts", [])

    def read(self, table: str) -> DataFrame:
        """Read the rows written by this commit."""
        return self.store.spark.read.schema(self.schema(table)).parquet(
            self.path(table)
        )

    def date_folders(self, table: str) -> list[str]:
        """The partitions that this commit wrote, such as ``fecha=2024-05-15``."""
        names = Folder(self.store.spark, self.path(table)).names()
        return [name for name in names if name.startswith("fecha=")]

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the entire table with ``df``."""
        self._write(table, df, earlier=[], tier=None)
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        written_dfs = run_concurrently(
            self.store.spark, lambda item: self.replace(*item), tables.items()
        )
        return dict(zip(tables, written_dfs))

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._write(table, df, self.parts(table))

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several independent tables concurrently."""
        run_concurrently(
            self.store.spark, lambda item: self.append(*item), tables.items()
        )

    def replace_dates(self, table: str, df: DataFrame) -> None:
        """Replace the date partitions present in ``df``, leaving other partitions unchanged."""
        if _keys(self.parts(table)):
            # Rewrite the table: dropping an upserted row would expose the row it superseded.
            dates_df = df.select("fecha").distinct()
            unchanged_df = self.store.read(table).join(dates_df, "fecha", "left_anti")
            self.replace(table, df.unionByName(unchanged_df))
            return
        *existing_parts, new_part = self._write(table, df, self.parts(table))
        for part in existing_parts:
            replaced_dates = set(part["dates"]) & set(new_part["dates"])
            part["dates"] = sorted(set(part["dates"]) - replaced_dates)
            part["replaced"] += sorted(replaced_dates)
        self.tables[table]["parts"] = [
            part for part in existing_parts if part["dates"]
        ] + [new_part]

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` into the table by ``keys``, which must be unique within ``df``."""
        if _keys(self.parts(table)) not in ([], list(keys)):
            raise ValueError(f"{table} has been upserted by other keys than {keys}")
        self._write(table, df, self.parts(table), keys=keys)

    def _write(
        self,
        table: str,
        df: DataFrame,
        earlier: list,
        tier: int | None = 0,
        keys: Sequence = (),
    ) -> list[dict]:
        part = {"commit": self.number, "tier": tier, "keys": list(keys), "replaced": []}
        if table in DATED_TABLES:
            # Sorting by client lets single-client queries skip most files, row groups and pages.
            sorted_df = _sort_by_date_and_client(df)
            sorted_df.write.partitionBy("fecha").parquet(
                self.path(table), compression="zstd"
            )
            part["dates"] = self.date_folders(table)
        else:
            df.write.parquet(self.path(table), compression="zstd")
        self.tables[table] = {
            "schema": df.schema.jsonValue(),
            "parts": [*earlier, part],
        }
        return self.parts(table)

    def _compact(self, table: str) -> None:
        parts = self.parts(table)
        parts_to_compact = _select_parts_to_compact(self.parts(table))
        df = self.store._scan(table, self.schema(table), parts_to_compact)
        tier = None if _keys(parts) else parts_to_compact[0]["tier"] + 1
        self._write(
            table, df, [part for part in parts if part not in parts_to_compact], tier
        )


class Store:
    """The versioned tables under one output location.

    Args:
        database: the database in which each table is registered as a SQL view. It is saved in the
            manifest, so every later commit from any job refreshes those views.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self._manifests = Folder(spark, f"{location}/_commits")
        self._database, self._started = database, 0
        self.location = self._manifests.path.rpartition("/")[0]

    def path(self, table: str, commit_number: int) -> str:
        return f"{self.location}/{table}/commit={commit_number}"

    @contextmanager
    def commit(self, **notes) -> Iterator[Commit]:
        """Start a commit and publish it if the block exits without an error."""
        commit = self.latest() or Commit(self, 0)
        commit.number, commit.notes = self._last_started() + 1, notes
        commit.database = self._database or commit.database
        # Reserve the commit number so that later runs never reuse partially written directories.
        self._manifests.create_text(f"{commit.number}.started", "")
        yield commit
        commit.noted |= dict.fromkeys(commit.notes, commit.number)
        manifest = {
            key: getattr(commit, key)
            for key in ("notes", "tables", "noted", "database")
        }
        self._manifests.publish_text(f"{commit.number}.json", json.dumps(manifest))

        if tables_to_compact := [
            table
            for table in commit.tables
            if _select_parts_to_compact(commit.parts(table))
        ]:
            with self.commit() as compaction:
                run_concurrently(self.spark, compaction._compact, tables_to_compact)
        elif commit.database:
            self.register()

    def commits(self) -> Iterator[Commit]:
        """Yield the published commits, newest first."""
        for commit_number in range(self._last_started(), 0, -1):
            if self._manifests.contains(f"{commit_number}.json"):
                yield self._load(commit_number)

    def latest(self, note_key: str | None = None) -> Commit | None:
        """Return the latest commit, or the latest whose notes contain ``note_key`` if given."""
        latest_commit = next(self.commits(), None)
        if latest_commit is None or note_key is None or note_key in latest_commit.notes:
            return latest_commit
        return (
            self._load(latest_commit.noted[note_key])
            if note_key in latest_commit.noted
            else None
        )

    def commits_of(self, table: str) -> list[int]:
        """Return the commit numbers that make up a table, or an empty list if never written."""
        latest_commit = self.latest()
        return (
            [part["commit"] for part in latest_commit.parts(table)]
            if latest_commit
            else []
        )

    def has(self, table: str) -> bool:
        return bool(self.commits_of(table))

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot in one scan. Later commits do not affect the result."""
        latest_commit = self.latest()
        if latest_commit is None or table not in latest_commit.tables:
            raise FileNotFoundError(
                f"no table {table} was published in {self.location}"
            )
        schema = latest_commit.schema(table)
        return self._scan(table, schema, latest_commit.parts(table)).selectExpr(
            *_get_public_columns(schema)
        )

    def register(self) -> None:
        """Register the current snapshot of every table as a view in the store's database."""
        latest_commit = self.latest()
        database = self._database or latest_commit.database
        create_database_sql = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?"
        self.spark.sql(create_database_sql, [database, self.location])

        def create_view(table: str) -> None:
            query = self._query(
                table, latest_commit.schema(table), latest_commit.parts(table)
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{table} AS {query}")

        run_concurrently(self.spark, create_view, latest_commit.tables)

    def superseded(self, table: str) -> list[str]:
        """List a table's obsolete directories, including those orphaned by failed jobs."""
        active_commits = self.commits_of(table)
        folder = Folder(self.spark, f"{self.location}/{table}")
        all_commits = [int(name.removeprefix("commit=")) for name in folder.names()]
        stale_commits = [
            n
            for n in sorted(all_commits)
            if n not in active_commits and n < max(active_commits, default=0)
        ]
        return [self.path(table, commit_number) for commit_number in stale_commits]

    def _scan(self, table: str, schema: StructType, parts: list[dict]) -> DataFrame:
        paths = [
            f"{self.path(table, part['commit'])}/{partition}"
            for part in parts
            for partition in (part["dates"] if part["replaced"] else [""])
        ]
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.location}/{table}"
        )
        df = reader.parquet(*paths)
        if _keys(parts[1:]) and "commit" in df.columns:
            df = df.selectExpr("*", _build_is_current_sql(parts)).filter("_current")
        return df.drop("commit", "_current")

    def _query(self, table: str, schema: StructType, parts: list[dict]) -> str:
        """Build the SQL equivalent of ``_scan``, since views shared across sessions require SQL."""
        scans = []
        # Skip empty partitioned writes, which leave no files to infer the schema from.
        for part in (part for part in parts if part.get("dates", True)):
            path = self.path(table, part["commit"]).replace("`", "``")
            replaced_dates = ", ".join(
                f"DATE '{partition.removeprefix('fecha=')}'"
                for partition in part["replaced"]
            )
            where_clause = (
                f" WHERE fecha NOT IN ({replaced_dates})" if replaced_dates else ""
            )
            scans.append(
                f"SELECT *, {part['commit']} AS commit FROM parquet.`{path}`{where_clause}"
            )
        subquery = " UNION ALL ".join(scans) or build_empty_query(schema)
        if scans and _keys(parts[1:]):
            subquery = f"SELECT * FROM (SELECT *, {_build_is_current_sql(parts)} FROM ({subquery})) WHERE _current"
        return f"SELECT {', '.join(_get_public_columns(schema))} FROM ({subquery})"

    def _load(self, commit_number: int) -> Commit:
        return Commit(
            self,
            commit_number,
            **json.loads(self._manifests.read_text(f"{commit_number}.json")),
        )

    def _last_started(self) -> int:
        """Find the last started commit. Numbers are contiguous, so exponential search avoids a listing."""
        last, step = self._started, 1
        while self._manifests.contains(f"{last + step}.started"):
            step *= 2
        while step := step // 2:
            last += step * self._manifests.contains(f"{last + step}.started")
        self._started = last
        return last


def _sort_by_date_and_client(df: DataFrame) -> DataFrame:
    """Sort rows in balanced range partitions that fit in memory, regardless of date or client skew.

    Partitions are sized by row count because Spark measures compressed bytes, a fraction of the
    memory a sort needs, and cannot split a single map task's output for one date.
    """
    n_rows = df.count()
    n_cores = min(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_SORT
    )
    n_partitions = max(n_rows // ROWS_PER_SORT + 1, n_cores)

    sort_cols = ["fecha", CLIENT_ID]
    string_cols = [
        f.name
        for f in df.schema
        if f.dataType == StringType() and f.name not in sort_cols
    ]
    packed_df = (
        df.select("*", *pack_cells(string_cols)).drop(*string_cols)
        if string_cols
        else df
    )
    partitioned_df = packed_df.repartitionByRange(
        n_partitions, *sort_cols, F.xxhash64(*packed_df.columns)
    )
    sorted_df = partitioned_df.sortWithinPartitions(sort_cols)
    return (
        unpack_cells(sorted_df, string_cols).select(df.columns)
        if string_cols
        else sorted_df
    )


def _get_public_columns(schema: StructType) -> list[str]:
    return [f"`{name}`" for name in schema.names if not name.startswith("_")]


def _keys(parts: list[dict]) -> list[str]:
    return next((part["keys"] for part in parts if part["keys"]), [])


def _build_is_current_sql(parts: list[dict]) -> str:
    """Build the SQL for ``_current``, which is true unless a later upsert has the same key."""
    upsert_commits = ", ".join(str(part["commit"]) for part in parts if part["keys"])
    window_spec = f"PARTITION BY {', '.join(f'`{key}`' for key in _keys(parts))}"
    return f"commit >= max(IF(commit IN ({upsert_commits}), commit, 0)) OVER ({window_spec}) AS _current"


def _select_parts_to_compact(parts: list[dict]) -> list[dict]:
    """Return the parts that are due for compaction, if any."""
    if _keys(parts):
        return parts if len(parts) > MAX_PENDING_UPSERTS + 1 else []
    tier, n_parts = Counter(part["tier"] for part in parts).most_common(1)[0]
    return [
        part for part in parts if part["tier"] == tier and n_parts >= FOLDERS_PER_TIER
    ]
