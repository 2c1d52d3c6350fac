"""Readers for the landed raw tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = [
    "region_ref", "grid_points", "weather_docs", "landed_files", "flood_pages", "waste_records",
    "impact_records",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table; Parquet keeps column pruning and filter pushdown at the scan."""
    return spark.read.parquet(table_path(root, name))


def region_ref(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "region_ref")


def grid_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grid_points")


def weather_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_docs")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def flood_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flood_pages")


def waste_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "waste_records")


def impact_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "impact_records")
