import json

from riskpanel.sources import flood_api


def _rec(i, code, year="2020", n=1):
    return {"id": i, "kode_provinsi": 32, "nama_provinsi": "P", "kode_kabupaten_kota": code,
            "nama_kabupaten_kota": "K", "jumlah_banjir": n, "satuan": "KEJADIAN", "tahun": year}


def _pages(spark, rows):
    schema = "page_id long, source string, page_offset long, page_limit int, fetched_at timestamp, body string"
    import datetime
    ts = datetime.datetime(2025, 1, 1)
    return spark.createDataFrame([(pid, src, off, lim, ts, body) for pid, src, off, lim, body in rows], schema)


def test_record_array_is_found_at_each_place(spark):
    rows = [
        (1, "a", 0, 5, json.dumps([_rec(1, 3201)])),
        (2, "b", 0, 5, json.dumps({"data": {"rows": [_rec(1, 3201)]}})),
        (3, "c", 0, 5, json.dumps({"data": [], "rows": [_rec(1, 3201)]})),
        (4, "d", 0, 5, json.dumps({"message": "error"})),
        (5, "e", 0, 5, json.dumps({"result": {"items": [_rec(1, 3201), _rec(2, 3202)]}})),
    ]
    got = {r["source"]: (r["array_path"], r["n_records"])
           for r in flood_api.page_summary(_pages(spark, rows)).collect()}
    assert got["a"] == (0, 1)
    assert got["b"] == (flood_api.record_array_paths().index("$.data.rows"), 1)
    # An empty top-level data array wins over a filled rows array.
    assert got["c"] == (1, 0)
    assert got["d"] == (None, None)
    assert got["e"] == (flood_api.record_array_paths().index("$.result.items"), 2)


def test_short_page_cuts_the_source_and_retries_do_not_double(spark):
    def body(recs):
        return json.dumps({"data": recs})

    rows = [
        (1, "s", 0, 2, body([_rec(1, 3201), _rec(2, 3202)])),
        (2, "s", 2, 2, body([_rec(3, "3201.0")])),
        (3, "s", 2, 2, body([_rec(3, "3201.0")])),  # retried landing of the same page
        (3, "s", 2, 2, body([_rec(3, "3201.0")])),  # listing row repeated exactly
        (4, "s", 4, 2, body([_rec(5, 3203), _rec(6, 3204)])),  # stray page after the short one
    ]
    recs = flood_api.flood_records(flood_api.page_summary(_pages(spark, rows))).collect()
    assert sorted(r["id"] for r in recs) == [1, 2, 3]
    manifest = flood_api.ingest_manifest(flood_api.page_summary(_pages(spark, rows))).collect()[0]
    assert (manifest["pages"], manifest["records"], manifest["page_limit"]) == (2, 3, 2)


def test_code_text_is_kept_as_written_and_years_parsed(spark):
    raw = '{"data": [{"id": 1, "kode_kabupaten_kota": 3201.0, "tahun": "2019", "jumlah_banjir": null}]}'
    recs = flood_api.flood_records(flood_api.page_summary(_pages(spark, [(1, "s", 0, 100, raw)]))).collect()
    assert recs[0]["kode_kabupaten_kota"] == "3201.0"
    assert recs[0]["tahun"] == 2019
    assert recs[0]["jumlah_banjir"] is None


def test_source_with_an_error_page_is_rejected_whole(spark):
    rows = [(1, "bad", 0, 2, json.dumps([_rec(1, 3201), _rec(2, 3201)])),
            (2, "bad", 2, 2, json.dumps({"message": "rate limited"})),
            (3, "ok", 0, 2, json.dumps([_rec(1, 3201)]))]
    pages = _pages(spark, rows)
    assert {r["source"] for r in flood_api.flood_records(flood_api.page_summary(pages)).collect()} == {"ok"}
    rej = flood_api.rejected_sources(flood_api.page_summary(pages)).collect()
    assert [(r["item"], r["reason"]) for r in rej] == [("bad", "no_record_array")]
