"""Wiring from the landed raw tables to every published table, as one lazy plan.

``PanelBuild`` reads the raw tables under a root folder and exposes each
intermediate (flood records, annual tables, daily and monthly weather, master
and feature panel).  With ``stages`` on (the default) each clean table is
written once for each state of its inputs (see :mod:`riskpanel.plans.stages`) and
read back by every later job; with it off, every table is a lazy plan from the
Parquet scans, where Catalyst prunes columns and pushes filters to the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskpanel.operators import panel, rollup
from riskpanel.plans.stages import StageStore
from riskpanel.sources import flood_api, tables, weather

PANEL_INPUTS = ["region_ref", "flood_pages", "weather_docs", "waste_records", "impact_records"]


class PanelBuild:
    """Lazy builder of the panel tables from the raw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, stages: bool = True):
        self.spark = spark
        self.root = root
        self._store = StageStore(spark) if stages else None

    def stage(self, name: str, build, inputs: list[str] = PANEL_INPUTS) -> DataFrame:
        """The stage table ``name``, written once for each state of the raw tables ``inputs``, or the lazy plan without stages."""
        return build() if self._store is None else self._store.get(name, [tables.table_path(self.root, t) for t in inputs], build)

    # Raw inputs -------------------------------------------------------------
    @cached_property
    def regions(self) -> DataFrame:
        return tables.region_ref(self.spark, self.root)

    @cached_property
    def grid_points(self) -> DataFrame:
        return tables.grid_points(self.spark, self.root)

    @cached_property
    def weather_docs(self) -> DataFrame:
        return tables.weather_docs(self.spark, self.root)

    @cached_property
    def landed_files(self) -> DataFrame:
        return tables.landed_files(self.spark, self.root)

    @cached_property
    def flood_pages(self) -> DataFrame:
        return tables.flood_pages(self.spark, self.root)

    @cached_property
    def waste_records(self) -> DataFrame:
        return tables.waste_records(self.spark, self.root)

    @cached_property
    def impact_records(self) -> DataFrame:
        return tables.impact_records(self.spark, self.root)

    # Ingest and clean tables -----------------------------------------------
    @cached_property
    def flood_summary(self) -> DataFrame:
        return self.stage("flood_summary", lambda: flood_api.page_summary(self.flood_pages), ["flood_pages"])

    @cached_property
    def flood_records(self) -> DataFrame:
        return self.stage("flood_records", lambda: flood_api.flood_records(self.flood_summary), ["flood_pages"])

    @cached_property
    def flood_annual(self) -> DataFrame:
        return self.stage("flood_annual", lambda: rollup.flood_annual(self.flood_records, self.regions), ["flood_pages", "region_ref"])

    @cached_property
    def waste_annual(self) -> DataFrame:
        return self.stage("waste_annual", lambda: rollup.waste_annual(self.waste_records, self.regions), ["waste_records", "region_ref"])

    @cached_property
    def impact_annual(self) -> DataFrame:
        return self.stage("impact_annual", lambda: rollup.impact_annual(self.impact_records, self.regions), ["impact_records", "region_ref"])

    @cached_property
    def weather_daily(self) -> DataFrame:
        return self.stage("weather_daily", lambda: weather.daily_rows(self.weather_docs), ["weather_docs"])

    @cached_property
    def weather_monthly(self) -> DataFrame:
        return self.stage("weather_monthly", lambda: rollup.weather_monthly(self.weather_daily), ["weather_docs"])

    @cached_property
    def weather_yearly(self) -> DataFrame:
        return self.stage("weather_yearly", lambda: rollup.weather_yearly(self.weather_monthly), ["weather_docs"])

    # What ingest and cleaning reject, with the reason, and what they used ----
    @cached_property
    def flood_manifest(self) -> DataFrame:
        return self.stage("flood_manifest", lambda: flood_api.ingest_manifest(self.flood_summary), ["flood_pages"])

    @cached_property
    def flood_rejects(self) -> DataFrame:
        return self.stage("flood_rejects", lambda: flood_api.rejected_sources(self.flood_summary), ["flood_pages"])

    @cached_property
    def weather_rejects(self) -> DataFrame:
        return self.stage("weather_rejects", lambda: weather.rejected_daily_docs(self.weather_docs), ["weather_docs"])

    @cached_property
    def waste_rejects(self) -> DataFrame:
        return self.stage("waste_rejects", lambda: rollup.rejected_waste_rows(self.waste_records), ["waste_records"])

    # Panel ------------------------------------------------------------------
    @cached_property
    def master_panel(self) -> DataFrame:
        return self.stage("master_panel", lambda: panel.master_panel(
            self.regions, self.flood_annual, self.weather_yearly, self.impact_annual, self.waste_annual))

    @cached_property
    def feature_panel(self) -> DataFrame:
        return self.stage("feature_panel", lambda: panel.feature_panel(self.master_panel))
