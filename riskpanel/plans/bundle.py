"""Publish the raw and clean tables as one bundle of named datasets.

Every input is resolved (and so checked to exist) before anything is written;
then each table goes to its own dataset under the bundle folder, named with at
most 31 characters, and the report lists the rows and columns of each
published dataset as read back from storage.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel import presets
from riskpanel.plans.build import PANEL_INPUTS, PanelBuild
from riskpanel.plans.reports import validation_report
from riskpanel.session import checkpoint_dir
from riskpanel.sources.tables import table_path


def bundle_tables(b: PanelBuild) -> dict[str, DataFrame]:
    """The ten published tables by bundle name."""
    return {
        "RAW_banjir_kejadian": b.flood_records,
        "RAW_cuaca_harian": b.weather_daily,
        "RAW_dampak_bnpb": b.impact_records,
        "RAW_sampah_tahunan": b.waste_records,
        "REF_master_wilayah": b.regions,
        "CLEAN_banjir_tahunan": b.flood_annual,
        "CLEAN_cuaca_bulanan": b.weather_monthly,
        "CLEAN_dampak": b.impact_annual,
        "CLEAN_sampah_tahunan": b.waste_annual,
        "MASTER_MERGED": b.master_panel,
    }


def require_inputs(spark: SparkSession, root: str) -> None:
    """Raises unless every raw table of the panel is there."""
    conf, missing = spark.sparkContext._jsc.hadoopConfiguration(), []
    for name in PANEL_INPUTS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        if not path.getFileSystem(conf).exists(path):
            missing.append(name)
    if missing:
        raise FileNotFoundError(f"missing inputs: {', '.join(missing)}")


def publish_bundle(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Writes each table to ``out_dir/<name>``, each file in order of region, year and month.

    Nothing is replaced: writing into an existing dataset fails.
    """
    rows = []
    for name, df in tables.items():
        short = name[: presets.BUNDLE_NAME_LIMIT]
        path = f"{out_dir.rstrip('/')}/{short}"
        keys = [c for c in ("kode_kemendagri", "tahun", "bulan", "tanggal") if c in df.columns]
        (df.sortWithinPartitions(*keys) if keys else df).write.format(fmt).save(path)
        written = spark.read.format(fmt).load(path)
        rows.append(written.agg(F.lit(short).alias("name"), F.count(F.lit(1)).alias("rows"),
                                F.lit(len(written.columns)).cast("int").alias("columns")))
    return reduce(DataFrame.unionByName, rows)


def export_bundle(spark: SparkSession, root: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Publishes the ten raw and clean tables and reports each one's size.

    Fails before writing anything if a raw table is missing.  The panel's checks run
    first; ``strict`` stops on a failed one, else their report lies beside the tables.
    """
    require_inputs(spark, root)
    checks = validation_report(spark, root, strict)
    target = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/export_bundle/{uuid.uuid4().hex}"
    checks.write.parquet(f"{target.rstrip('/')}/validation_report")
    return publish_bundle(spark, bundle_tables(PanelBuild(spark, root)), target)
