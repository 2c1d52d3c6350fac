import os
import shutil

import pytest
from pyspark.sql import functions as F

from riskpanel.functions.codes import normalize_code, whole_number
from riskpanel.functions.measures import finite_or_null
from riskpanel.operators import model
from riskpanel.operators.quality import ValidationError
from riskpanel.plans import bundle, modeling, reports
from riskpanel.plans.build import PanelBuild
from riskpanel.streaming import jobs

TABLES = ["region_ref", "grid_points", "weather_docs", "landed_files", "flood_pages", "waste_records", "impact_records"]


@pytest.fixture()
def tables(data_dir, tmp_path):
    """A copy of the smallest tables, each as a folder that can gain files."""
    for name in TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet" / "part-0.parquet")
    return str(tmp_path)


def test_tiers_do_not_change_with_partitioning(spark, data_dir):
    rows = PanelBuild(spark, f"{data_dir}/sf0.001").feature_panel
    found = []
    for parts in (1, 7):
        tiers = model.TierModel(panel=rows.repartition(parts, F.rand(parts)), starts=5).tiers()
        found.append(sorted(map(tuple, tiers.select("kode_kemendagri", "tahun", "row_id", "cluster_id_raw", "cluster_label").collect())))
    assert found[0] == found[1] and len({r[2] for r in found[0]}) == len(found[0])


def test_sweep_keeps_a_row_for_every_k(spark, data_dir):
    found = modeling.k_sweep_metrics(spark, f"{data_dir}/sf0.001", range(2, 5), starts=2).collect()
    assert [r.k for r in found] == [1, 2, 3, 4]
    assert all(a.inertia > b.inertia for a, b in zip(found, found[1:]))


def test_large_numbers_stay_exact(spark):
    rows = spark.createDataFrame([("9007199254740993",), (" 3201.0",), ("1e18",), ("x",), ("99999999999999999999",), (None,)], "t string")
    got = rows.select(whole_number("t").alias("n"), normalize_code("t").alias("c"), finite_or_null("t").alias("d")).collect()
    assert [r.n for r in got] == [9007199254740993, 3201, 10**18, None, None, None]
    assert [r.c for r in got] == ["9007199254740993", "3201", "1000000000000000000", None, "99999999999999999999", None] and got[3].d is None


def test_a_new_file_renews_only_the_stages_that_rest_on_it(spark, tables):
    first = PanelBuild(spark, tables)
    daily, waste = first.weather_daily.inputFiles(), first.waste_annual.inputFiles()
    assert PanelBuild(spark, tables).waste_annual.inputFiles() == waste
    extra = spark.read.parquet(f"{tables}/waste_records.parquet").limit(1).withColumn("id", F.lit(-1).cast("long"))
    extra.write.mode("append").parquet(f"{tables}/waste_records.parquet")
    second = PanelBuild(spark, tables)
    assert second.weather_daily.inputFiles() == daily
    assert second.waste_annual.inputFiles() != waste


def test_nothing_is_published_from_missing_inputs_or_failed_checks(spark, tables, tmp_path):
    target = tmp_path / "bundle"
    with pytest.raises(ValidationError):  # the small tables cover too few regions
        bundle.export_bundle(spark, tables, str(target), strict=True)
    assert not target.exists()
    shutil.move(f"{tables}/impact_records.parquet", f"{tables}/elsewhere")
    with pytest.raises(FileNotFoundError, match="impact_records"):
        bundle.export_bundle(spark, tables, str(target))
    assert not target.exists()


def test_monthly_stream_in_several_batches_equals_the_batch_job(spark, tables):
    path = f"{tables}/weather_docs.parquet"
    os.rename(f"{path}/part-0.parquet", f"{tables}/whole")
    docs = spark.read.parquet(f"{tables}/whole").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(3)))
    for part in range(3):
        docs.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(path)
        streamed = jobs.weather_monthly_stream(spark, tables)
        landed = spark.read.parquet(f"{jobs.job_folder(spark, 'weather_monthly', path)}/landings")
        assert landed.count() == docs.where(F.col("part") <= part).count()  # only the new file was read
    batch = reports.weather_monthly(spark, tables)
    rounded = lambda df: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*batch.columns).collect())
    assert [str(r) for r in rounded(streamed)] == [str(r) for r in rounded(batch)]


def test_a_replayed_batch_changes_nothing(spark, tables):
    before = [sorted(map(str, f(spark, tables).collect())) for f in (jobs.weather_monthly_stream, jobs.current_docs_table, jobs.flood_annual_stream)]
    for job, table in (("weather_monthly", "weather_docs"), ("weather_current_docs", "weather_docs"), ("flood_annual", "flood_pages")):
        folder = jobs.job_folder(spark, job, f"{tables}/{table}.parquet")
        for name in os.listdir(folder):
            if not name.startswith("_"):  # as if the batch had failed after it was written
                spark.read.parquet(f"{folder}/{name}").write.parquet(f"{tables}/again/{job}/{name}")
                spark.read.parquet(f"{tables}/again/{job}/{name}").write.mode("append").parquet(f"{folder}/{name}")
    after = [sorted(map(str, f(spark, tables).collect())) for f in (jobs.weather_monthly_stream, jobs.current_docs_table, jobs.flood_annual_stream)]
    assert after == before and all(before)


def test_flood_stream_in_several_batches_equals_the_batch_job(spark, tables):
    path = f"{tables}/flood_pages.parquet"
    os.rename(f"{path}/part-0.parquet", f"{tables}/whole-pages")
    pages = spark.read.parquet(f"{tables}/whole-pages").withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(5)))
    for part in range(5):
        pages.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(path)
        streamed = jobs.flood_annual_stream(spark, tables)
    batch = reports.flood_annual(spark, tables)
    assert sorted(map(str, streamed.select(*batch.columns).collect())) == sorted(map(str, batch.collect()))
