import json

from pyspark.sql import functions as F

from riskpanel.sources import files, flood_api, weather


def test_header_csv_binds_by_name_and_keeps_code_text(spark, tmp_path):
    path = tmp_path / "waste.csv"
    # Columns in a different order than usual, a zero-padded code and an unreadable number.
    path.write_text("tahun,kode_kabupaten_kota,jumlah_sampah\r\n2020,0007,12.5\r\n2021,3201,abc\r\n")
    df = files.read_header_csv(spark, str(path), {"tahun": "int", "jumlah_sampah": "double"},
                               text_columns=("kode_kabupaten_kota",))
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(2020, "0007", 12.5), (2021, "3201", None)]
    assert dict(df.dtypes) == {"tahun": "int", "kode_kabupaten_kota": "string", "jumlah_sampah": "double"}


def test_csv_and_json_sinks_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("3201", 2020, 1.5), ("3202", 2021, None)], "kode string, tahun int, v double")
    files.write_csv(df, str(tmp_path / "out_csv"))
    back = files.read_header_csv(spark, str(tmp_path / "out_csv"), {"tahun": "int", "v": "double"}, ("kode",))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    files.write_json_by(df, str(tmp_path / "out_json"), "tahun")
    again = spark.read.json(str(tmp_path / "out_json")).select("kode", F.col("tahun").cast("int"), "v")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in df.collect())


def _doc(code, point, days, precip, hourly=None):
    doc = {"latitude": -6.5, "longitude": 106.8, "generationtime_ms": 1.0, "utc_offset_seconds": 25200,
           "timezone": "Asia/Jakarta", "elevation": 200.0, "daily_units": {"time": "iso8601"},
           "daily": {"time": days, "precipitation_sum": precip, "rain_sum": precip,
                     "precipitation_hours": [1.0] * len(days), "wind_gusts_10m_max": [10.0] * len(days),
                     "et0_fao_evapotranspiration": [3.0] * len(days)},
           "metadata_wilayah": {"kode_kemendagri": code, "nama_clean": "KAB X", "nama_singkat": "X", "tipe": "KAB",
                                "latitude_request": -6.5, "longitude_request": 106.8,
                                "periode_start": days[0], "periode_end": days[-1],
                                "daily_variables_requested": [], "hourly_variables_requested": [],
                                "point_id": point}}
    if hourly:
        doc["hourly"] = hourly
    return doc


def test_weather_documents_folder_reads_into_daily_rows(spark, tmp_path):
    folder = tmp_path / "weather"
    folder.mkdir()
    hourly = {"time": ["2020-01-01T00:00", "2020-01-01T01:00"], "soil_moisture_0_to_7cm": [0.2, 0.4]}
    (folder / "3201_kab_x_p1_2020-01.json").write_text(
        json.dumps(_doc("3201", 1, ["2020-01-01", "2020-01-02"], [5.0, None], hourly), indent=2))
    (folder / "3202_kab_x_p2_2020-01.json").write_text(json.dumps(_doc("3202", 2, ["2020-01-01"], [7.0]), indent=2))
    docs = files.read_weather_documents(spark, str(folder))
    assert docs.count() == 2 and {"doc_id", "file_name", "landed_at"} <= set(docs.columns)
    rows = sorted((r["kode_kemendagri"], str(r["tanggal"]), r["precipitation_sum"], r["soil_moisture_0_to_7cm"])
                  for r in weather.daily_rows(docs).collect())
    assert rows == [("3201", "2020-01-01", 5.0, 0.30000000000000004), ("3201", "2020-01-02", None, None),
                    ("3202", "2020-01-01", 7.0, None)]


def test_api_page_files_read_into_records(spark, tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    rec = {"id": 1, "kode_provinsi": 32, "nama_provinsi": "P", "kode_kabupaten_kota": 3201.0,
           "nama_kabupaten_kota": "K", "jumlah_banjir": 4, "satuan": "KEJADIAN", "tahun": "2020"}
    (folder / "page_skip_0.json").write_text(json.dumps({"data": [rec, dict(rec, id=2)]}, indent=2))
    (folder / "page_skip_2.json").write_text(json.dumps({"data": [dict(rec, id=3)]}, indent=2))
    pages = files.read_api_pages(spark, str(folder), "floods", 2)
    assert sorted(r["page_offset"] for r in pages.collect()) == [0, 2]
    recs = flood_api.flood_records(flood_api.page_summary(pages)).collect()
    assert sorted(r["id"] for r in recs) == [1, 2, 3]
    assert {r["kode_kabupaten_kota"] for r in recs} == {"3201.0"}


def test_attach_provenance(spark):
    payloads = spark.createDataFrame([(1, 5.0), (9, 1.0)], "point_id long, value double")
    points = spark.createDataFrame([(1, "3201", -6.5, 106.8)], "point_id long, kode_kemendagri string, "
                                                               "latitude double, longitude double")
    regions = spark.createDataFrame([("3201", "KABUPATEN X", "X", "KAB")],
                                    "kode_kemendagri string, nama_clean string, nama_singkat string, tipe string")
    out = files.attach_provenance(payloads, points, regions, F.to_date(F.lit("2020-01-01")),
                                  F.to_date(F.lit("2020-01-31")))
    rows = {r["point_id"]: r["metadata_wilayah"] for r in out.collect()}
    assert rows[1]["nama_clean"] == "KABUPATEN X" and rows[1]["latitude_request"] == -6.5
    assert rows[1]["periode_end"] == "2020-01-31" and rows[1]["point_id"] == 1
    assert rows[9]["kode_kemendagri"] is None
