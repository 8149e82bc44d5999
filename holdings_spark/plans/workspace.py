"""Input tables and output stores used by the plans."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdings_spark.operators import metrics, portfolio
from holdings_spark.schemas import (
    ASSETS,
    BANKS,
    CLIENT_ID,
    INTERNATIONAL,
    LOCAL,
    PROFILES,
)
from holdings_spark.sources.scratch import new_scratch_path
from holdings_spark.sources.store import Store
from holdings_spark.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Inputs:
    """Lazy access to the tables in a data directory and the positions derived from them."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def tables(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    def local_positions(self) -> DataFrame:
        return portfolio.local_positions(self.table(LOCAL), self.table(ASSETS))

    def international_positions(self) -> DataFrame:
        return portfolio.international_positions(self.table(INTERNATIONAL))

    def positions(self) -> DataFrame:
        return portfolio.all_positions(
            *self.tables(LOCAL, INTERNATIONAL, ASSETS).values()
        )

    def current_positions(self) -> DataFrame:
        return portfolio.current_positions(self.positions())

    def current_measures(self) -> DataFrame:
        return metrics.compute_measures(self.current_positions(), [CLIENT_ID])

    def labelled(self, positions: DataFrame) -> DataFrame:
        """Add risk profile and banking segment labels to the positions."""
        with_profile = portfolio.with_profile(positions, self.table(PROFILES))
        return portfolio.with_bank(with_profile, self.table(BANKS))


def open_output_store(
    spark: SparkSession, output: str | None, job_name: str, database: str | None = None
) -> Store:
    """Open the store at ``output``, or a new one in the cluster's shared scratch directory."""
    store = Store(spark, output or new_scratch_path(spark, job_name), database)
    log.info("%s writes to %s", job_name, store.location)
    return store
