"""Shared first steps of the jobs: raw feeds, the curated table and the demand panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandflow.operators import curate, series
from demandflow.sources.raw import read_raw
from demandflow.sources.schemas import CURATED_COLUMNS
from demandflow.sources.series_table import fingerprint, has_table, write_series_table


class Inputs:
    """Lazy DataFrames over the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    @property
    def reports(self) -> DataFrame:
        return self.raw("store_reports")

    @property
    def master(self) -> DataFrame:
        return self.raw("store_master")

    @property
    def terms(self) -> DataFrame:
        return self.raw("supply_terms")

    @property
    def positions(self) -> DataFrame:
        return self.raw("stock_positions")

    @property
    def count_history(self) -> DataFrame:
        """Stock counts over years, with the columns of ``positions``."""
        return self.raw("stock_count_history")

    @property
    def calendar(self) -> DataFrame:
        return self.raw("promo_calendar")

    @property
    def scenarios(self) -> DataFrame:
        return self.raw("scenarios")

    @property
    def valid(self) -> DataFrame:
        return curate.valid_reports(self.reports)

    @property
    def curated(self) -> DataFrame:
        """The curated table, bucketed by store.

        The first job that needs it curates the feed; later ones read the table, for as long as the
        files of the feed and the store dimension stay the same.
        """
        reports, master = self.reports, self.master
        table = f"curated_sales_{fingerprint(reports)}_{fingerprint(master)}"
        if not has_table(self.spark, table):
            write_series_table(curate.curate_sales(reports, master), table)
        return self.spark.table(table).select(*CURATED_COLUMNS)

    @property
    def sales(self) -> DataFrame:
        """Curated rows for jobs that never read the store attributes."""
        return self.curated

    @property
    def panel(self) -> DataFrame:
        return series.demand_panel(self.sales)

    @property
    def total(self) -> DataFrame:
        return series.total_series(self.sales)

    @property
    def stats(self) -> DataFrame:
        """Recent selling-day demand per store, computed on the sparse curated rows."""
        return series.demand_stats(self.sales.select("store", "ds", "sales"), value="sales")
