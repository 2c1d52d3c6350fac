"""Data-quality checks over the panel tables.

Each check is a one-row ``DataFrame`` of ``(check, table_name, observed, passed)``;
the report is their union, so all checks run as one job.  ``enforce`` turns a
report into a hard failure (strict mode) and is meant to run before publishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel import presets


class ValidationError(AssertionError):
    """Raised in strict mode when a check fails."""


def check_columns(df: DataFrame, required: list[str]) -> None:
    """Fails with the list of absent required columns."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def _row(check: str, table: str, observed: Column, passed) -> list[Column]:
    return [F.lit(check).alias("check"), F.lit(table).alias("table_name"),
            observed.cast("long").alias("observed"), passed.alias("passed")]


def count_distinct_check(df: DataFrame, column: str, check: str, table: str, expected: int) -> DataFrame:
    obs = F.count_distinct(F.col(column))
    return df.agg(*_row(check, table, obs, obs == expected))


def foreign_key_check(df: DataFrame, dimension: DataFrame, key: str, check: str, table: str) -> DataFrame:
    """Distinct non-null keys absent from the dimension; passes at 0."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    missing = keys.join(F.broadcast(dimension.select(key).distinct()), key, "left_anti")
    obs = F.count(F.lit(1))
    return missing.agg(*_row(check, table, obs, obs == 0))


def unique_check(df: DataFrame, keys: list[str], check: str, table: str) -> DataFrame:
    """Rows beyond the first per key, null keys included; passes at 0."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    obs = F.coalesce(F.sum(F.col("n") - 1), F.lit(0))
    return counted.agg(*_row(check, table, obs, obs == 0))


def coverage_check(df: DataFrame, column: str, year_col: str, years: tuple[int, int], check: str, table: str,
                   expected: int) -> DataFrame:
    obs = F.count_distinct(F.when(F.col(year_col).between(*years), F.col(column)))
    return df.agg(*_row(check, table, obs, obs == expected))


def not_null_check(df: DataFrame, columns: list[str], check: str, table: str) -> DataFrame:
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    obs = F.count_if(any_null)
    return df.agg(*_row(check, table, obs, obs == 0))


def column_present_check(spark_df: DataFrame, column: str, check: str, table: str) -> DataFrame:
    present = 1 if column in spark_df.columns else 0
    spark = spark_df.sparkSession
    return spark.range(1).select(*_row(check, table, F.lit(present), F.lit(present == 1)))


def not_all_null_check(df: DataFrame, column: str, year_col: str, years: tuple[int, int], check: str,
                       table: str) -> DataFrame:
    obs = F.count(F.when(F.col(year_col).between(*years), F.col(column)))
    return df.agg(*_row(check, table, obs, obs > 0))


def validation_report(regions: DataFrame, master: DataFrame, flood: DataFrame, waste: DataFrame,
                      monthly: DataFrame, features: DataFrame,
                      expected_regions: int = presets.EXPECTED_REGIONS) -> DataFrame:
    """Every output check of the panel, one row each."""
    expected = expected_regions
    code, year = "kode_kemendagri", "tahun"
    checks = [
        count_distinct_check(regions, code, "region_count", "region_ref", expected),
        foreign_key_check(master, regions, code, "foreign_key", "master_panel"),
        unique_check(master, [code, year], "unique_panel", "master_panel"),
        unique_check(flood, [code, year], "unique_flood", "flood_annual"),
        unique_check(waste, [code, year], "unique_waste", "waste_annual"),
        unique_check(monthly, [code, year, "bulan"], "unique_weather", "weather_monthly"),
        coverage_check(monthly, code, year, presets.CHECK_YEARS, "weather_coverage", "weather_monthly", expected),
        not_null_check(features, ["lat", "lon"], "lat_lon_present", "feature_panel"),
        column_present_check(features, "is_sampah_missing", "waste_flag_present", "feature_panel"),
        not_all_null_check(features, "total_hujan_tahunan_mm", year, presets.CHECK_YEARS, "rain_present",
                           "feature_panel"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def enforce(report: DataFrame) -> DataFrame:
    """Strict mode: raise if any check failed, else return the report unchanged.

    Only the failed rows (at most one per check) reach the driver.
    """
    failed = report.where(~F.col("passed")).select("check", "observed").collect()
    if failed:
        raise ValidationError("failed checks: " + ", ".join(f"{r['check']}={r['observed']}" for r in failed))
    return report
