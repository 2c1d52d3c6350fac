"""Builds everything from the raw tables and publishes the CSV files that dashboard and reports read."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.operators.model import tier_ordinal
from riskpanel.operators.quality import enforce
from riskpanel.plans import modeling
from riskpanel.plans.build import PanelBuild
from riskpanel.plans.bundle import require_inputs
from riskpanel.plans.reports import rejected_inputs, validation_report
from riskpanel.session import checkpoint_dir

CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# A null is an empty field, an empty text a pair of quotes.  The reader takes any field that equals
# its null value as null, so that has to be a text no field holds.
CSV_WRITE = CSV_FORMAT | {"nullValue": "", "emptyValue": '""'}
CSV_READ = CSV_FORMAT | {"nullValue": "\0", "emptyValue": ""}


def write_release_file(df: DataFrame, path: str, order: list) -> DataFrame:
    """Writes a table as CSV files that are in order, one after the other as well as within, and returns it as read back.

    Spark deals ranges of the order columns to the files, so a small table fills one and a large one has many writers.
    """
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.options(**CSV_WRITE).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**CSV_READ).csv(path)


def release_files(spark: SparkSession, root: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Publishes nine CSV files and reports each one's size and failed checks.

    Nothing is written unless every raw table is there; ``strict`` also stops on a failed
    check.  Rejected inputs and the flood ingest manifest lie beside the files.
    """
    require_inputs(spark, root)
    checks = validation_report(spark, root)
    if strict:
        enforce(checks)
    failed = {r["table_name"]: r["n"] for r in checks.where(~F.col("passed")).groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    b, panel = PanelBuild(spark, root), ("feature_panel", "master_panel")
    files = {
        "banjir_tahunan": (b.flood_annual, ("flood_annual",)),
        "cuaca_bulanan": (b.weather_monthly, ("weather_monthly",)),
        "dampak_clean": (b.impact_annual, ("impact_annual",)),
        "sampah_tahunan": (b.waste_annual, ("waste_annual",)),
        "master_merged": (b.feature_panel, panel),
        "MASTER_MERGED_CLEANED_DASHBOARD": (b.feature_panel, panel),
        "cluster_tahunan_2015_2023": (modeling.vulnerability_tiers(spark, root), ("vulnerability_tiers",)),
        "cluster_wilayah_summary": (modeling.tier_region_summary(spark, root), ("tier_region_summary",)),
        "cluster_profile": (modeling.tier_profile(spark, root), ("tier_profile",)),
    }
    own_order = {
        "cluster_wilayah_summary": [F.col("skor_kerentanan_rata2").desc_nulls_last(), F.col("kode_kemendagri")],
        "cluster_profile": [tier_ordinal(F.col("cluster_label"))],
    }
    folder = (out_dir or f"{checkpoint_dir(spark).rstrip('/')}/release/{uuid.uuid4().hex}").rstrip("/")
    rejected_inputs(spark, root).write.parquet(f"{folder}/quarantine")
    b.flood_manifest.write.json(f"{folder}/flood_ingest_manifest")
    sizes = []
    for name, (df, tables) in files.items():
        order = own_order.get(name) or [c for c in ("kode_kemendagri", "tahun", "bulan") if c in df.columns]
        written = write_release_file(df, f"{folder}/{name}.csv", order)
        sizes.append(written.agg(F.lit(name).alias("file"), F.count("*").alias("rows"), F.lit(len(written.columns)).alias("columns"),
                                 F.lit(sum(failed.get(t, 0) for t in tables)).cast("long").alias("failed_checks")))
    return reduce(DataFrame.unionByName, sizes)
