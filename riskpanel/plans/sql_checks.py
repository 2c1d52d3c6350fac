"""Reference SQL (DuckDB dialect) for jobs whose result is a plain SQL statement.

Each constant reads the raw tables as views under their own names and states
what the Spark job must return; the test suite runs both and compares them.
"""

from __future__ import annotations

from riskpanel import presets
from riskpanel.sources.flood_api import record_array_paths

# Region code of a text-or-number column: trimmed, read as a number, truncated, zero-padded to 4.
_CODE = "printf('%04d', CAST(trunc(TRY_CAST(trim(CAST({c} AS VARCHAR)) AS DOUBLE)) AS BIGINT))"

WASTE_ANNUAL_SQL = f"""
WITH w AS (
  SELECT {_CODE.format(c='kode_kabupaten_kota')} AS kode_kemendagri, tahun, satuan, jumlah_sampah
  FROM waste_records
  WHERE TRY_CAST(trim(kode_kabupaten_kota) AS DOUBLE) IS NOT NULL AND satuan IS NOT NULL
)
SELECT w.kode_kemendagri, r.nama_clean, r.tipe, CAST(w.tahun AS INTEGER) AS tahun, w.satuan,
       CAST(coalesce(sum(w.jumlah_sampah), 0) AS DOUBLE) AS jumlah_sampah_tahunan
FROM w LEFT JOIN region_ref r ON r.kode_kemendagri = w.kode_kemendagri
GROUP BY w.kode_kemendagri, r.nama_clean, r.tipe, w.tahun, w.satuan
"""

IMPACT_ANNUAL_SQL = """
WITH f AS (
  SELECT printf('%04d', CAST(round_even(kode_kabupaten * 100, 0) AS BIGINT)) AS kode_kemendagri, *
  FROM impact_records WHERE upper(jenis_bencana) = 'BANJIR'
)
SELECT f.kode_kemendagri, r.nama_clean, r.tipe, CAST(f.tahun AS INTEGER) AS tahun,
  CAST(coalesce(sum(jumlah_kejadian), 0) AS DOUBLE) AS jumlah_kejadian_bnpb,
  CAST(coalesce(sum(meninggal), 0) AS BIGINT) AS "Meninggal",
  CAST(coalesce(sum(hilang), 0) AS BIGINT) AS "Hilang",
  CAST(coalesce(sum(luka_sakit), 0) AS BIGINT) AS luka_sakit,
  CAST(coalesce(sum(menderita_mengungsi), 0) AS BIGINT) AS menderita_mengungsi,
  CAST(coalesce(sum(rumah_rusak_berat), 0) AS BIGINT) AS "Rumah Rusak Berat",
  CAST(coalesce(sum(rumah_rusak_sedang), 0) AS BIGINT) AS "Rumah Rusak Sedang",
  CAST(coalesce(sum(rumah_rusak_ringan), 0) AS BIGINT) AS "Rumah Rusak Ringan",
  CAST(coalesce(sum(rumah_terendam), 0) AS BIGINT) AS "Rumah Terendam",
  CAST(coalesce(sum(satuan_pendidikan_rusak), 0) AS BIGINT) AS "Satuan Pendidikan Rusak",
  CAST(coalesce(sum(rumah_ibadat_rusak), 0) AS BIGINT) AS "Rumah Ibadat Rusak",
  CAST(coalesce(sum(fasilitas_pelayanan_kesehatan_rusak), 0) AS BIGINT) AS "Fasilitas Pelayanan Kesehatan Rusak",
  CAST(coalesce(sum(kantor_rusak), 0) AS BIGINT) AS "Kantor Rusak",
  CAST(coalesce(sum(jembatan_rusak), 0) AS BIGINT) AS "Jembatan Rusak"
FROM f LEFT JOIN region_ref r ON r.kode_kemendagri = f.kode_kemendagri
GROUP BY f.kode_kemendagri, r.nama_clean, r.tipe, f.tahun
"""

WASTE_UNIT_CONFLICTS_SQL = f"""
WITH a AS ({WASTE_ANNUAL_SQL})
SELECT kode_kemendagri, tahun, count(*) AS units, list_sort(list(satuan)) AS satuan_list
FROM a GROUP BY kode_kemendagri, tahun HAVING count(*) >= 2
"""

YEARLY_CASUALTIES_SQL = f"""
WITH a AS ({IMPACT_ANNUAL_SQL})
SELECT tahun, CAST(sum(luka_sakit) AS BIGINT) AS luka,
       CAST(sum("Meninggal" + "Hilang") AS BIGINT) AS meninggal_hilang,
       CAST(sum(menderita_mengungsi) AS BIGINT) AS mengungsi
FROM a GROUP BY tahun
"""

HOUSING_LOSS_ESTIMATE_SQL = f"""
WITH a AS ({IMPACT_ANNUAL_SQL}),
s AS (
  SELECT tahun, CAST(60 * sum("Rumah Rusak Berat") AS BIGINT) AS rusak_berat,
         CAST(30 * sum("Rumah Rusak Sedang") AS BIGINT) AS rusak_sedang,
         CAST(15 * sum("Rumah Rusak Ringan") AS BIGINT) AS rusak_ringan,
         CAST(sum("Rumah Terendam") AS BIGINT) AS terendam
  FROM a GROUP BY tahun
)
SELECT tahun, rusak_berat + rusak_sedang + rusak_ringan + terendam AS estimasi_total,
       rusak_berat, rusak_sedang, rusak_ringan, terendam FROM s
"""

LATE_DOCUMENTS_SQL = """
WITH d AS (
  SELECT doc_id, file_name, metadata_wilayah.kode_kemendagri AS kode_kemendagri,
         TRY_CAST(metadata_wilayah.periode_end AS DATE) AS periode_end, landed_at
  FROM weather_docs
)
SELECT doc_id, file_name, kode_kemendagri, periode_end, landed_at,
       CAST(floor(epoch(landed_at - CAST(periode_end + INTERVAL 1 DAY AS TIMESTAMP)) / 86400) AS BIGINT) AS days_late
FROM d
WHERE periode_end IS NOT NULL
  AND floor(epoch(landed_at - CAST(periode_end + INTERVAL 1 DAY AS TIMESTAMP)) / 86400) > 30
"""

WEATHER_CURRENT_DOCS_SQL = """
SELECT file_name,
       arg_max(doc_id, (landed_at, doc_id)) AS doc_id,
       max(landed_at) AS landed_at,
       min(landed_at) AS first_landed_at,
       count(*) AS landings,
       arg_max(metadata_wilayah.kode_kemendagri, (landed_at, doc_id)) AS kode_kemendagri,
       arg_max(metadata_wilayah.point_id, (landed_at, doc_id)) AS point_id,
       arg_max(TRY_CAST(metadata_wilayah.periode_start AS DATE), (landed_at, doc_id)) AS periode_start
FROM weather_docs GROUP BY file_name
"""

# Index of the first JSON path holding an array, and that array.
_ARRAY_INDEX = "CASE " + " ".join(
    f"WHEN json_type(body, '{p}') = 'ARRAY' THEN {i}" for i, p in enumerate(record_array_paths())) + " END"
_ARRAY_TEXT = "CASE " + " ".join(
    f"WHEN idx = {i} THEN json_extract(body, '{p}')" for i, p in enumerate(record_array_paths())) + " END"


def _int_field(field: str, sql_type: str) -> str:
    return f"CAST(trunc(TRY_CAST(trim(json_extract_string(r, '$.{field}')) AS DOUBLE)) AS {sql_type})"


FLOOD_API_INGEST_SQL = f"""
WITH pages AS (SELECT DISTINCT page_id, source, page_offset, page_limit, body FROM flood_pages),
loc AS (SELECT *, {_ARRAY_INDEX} AS idx FROM pages),
arr AS (SELECT *, {_ARRAY_TEXT} AS recs FROM loc),
summ AS (SELECT *, json_array_length(recs) AS n FROM arr),
src AS (SELECT source, bool_or(idx IS NULL) AS bad,
               min(page_offset) FILTER (WHERE idx IS NOT NULL AND n < page_limit) AS last_offset
        FROM summ GROUP BY source),
kept AS (SELECT s.* FROM summ s JOIN src USING (source)
         WHERE NOT src.bad AND (src.last_offset IS NULL OR s.page_offset <= src.last_offset)),
rec AS (SELECT source, unnest(json_extract(recs, '$[*]')) AS r FROM kept)
SELECT DISTINCT source, {_int_field('id', 'BIGINT')} AS id, {_int_field('kode_provinsi', 'INTEGER')} AS kode_provinsi,
  json_extract_string(r, '$.nama_provinsi') AS nama_provinsi,
  json_extract_string(r, '$.kode_kabupaten_kota') AS kode_kabupaten_kota,
  json_extract_string(r, '$.nama_kabupaten_kota') AS nama_kabupaten_kota,
  {_int_field('jumlah_banjir', 'BIGINT')} AS jumlah_banjir, json_extract_string(r, '$.satuan') AS satuan,
  {_int_field('tahun', 'INTEGER')} AS tahun
FROM rec
"""

FLOOD_ANNUAL_SQL = f"""
WITH r AS ({FLOOD_API_INGEST_SQL}),
k AS (SELECT {_CODE.format(c='kode_kabupaten_kota')} AS kode_kemendagri, tahun, jumlah_banjir FROM r
      WHERE TRY_CAST(trim(kode_kabupaten_kota) AS DOUBLE) IS NOT NULL AND tahun IS NOT NULL)
SELECT k.kode_kemendagri, g.nama_clean, g.tipe, CAST(k.tahun AS INTEGER) AS tahun,
       CAST(coalesce(sum(k.jumlah_banjir), 0) AS BIGINT) AS jumlah_banjir
FROM k LEFT JOIN region_ref g ON g.kode_kemendagri = k.kode_kemendagri
GROUP BY k.kode_kemendagri, g.nama_clean, g.tipe, k.tahun
"""

WEATHER_DAILY_ROWS_SQL = """
WITH cur AS (
  SELECT * FROM weather_docs
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, doc_id DESC) = 1
), ok AS (
  SELECT * FROM cur WHERE daily.time IS NOT NULL
   AND daily.precipitation_sum IS NOT NULL AND len(daily.precipitation_sum) = len(daily.time)
   AND daily.rain_sum IS NOT NULL AND len(daily.rain_sum) = len(daily.time)
   AND daily.precipitation_hours IS NOT NULL AND len(daily.precipitation_hours) = len(daily.time)
   AND daily.wind_gusts_10m_max IS NOT NULL AND len(daily.wind_gusts_10m_max) = len(daily.time)
   AND daily.et0_fao_evapotranspiration IS NOT NULL AND len(daily.et0_fao_evapotranspiration) = len(daily.time)
), days AS (
  SELECT doc_id, metadata_wilayah.point_id AS point_id, metadata_wilayah.kode_kemendagri AS kode_kemendagri,
    metadata_wilayah.nama_clean AS nama_clean, daily.time[i] AS t,
    daily.precipitation_sum[i] AS precipitation_sum, daily.rain_sum[i] AS rain_sum,
    daily.precipitation_hours[i] AS precipitation_hours, daily.wind_gusts_10m_max[i] AS wind_gusts_10m_max,
    daily.et0_fao_evapotranspiration[i] AS et0_fao_evapotranspiration
  FROM ok, range(1, len(daily.time) + 1) AS rr(i)
), hours AS (
  SELECT doc_id, left(hourly.time[j], 10) AS day, hourly.soil_moisture_0_to_7cm[j] AS v
  FROM ok, range(1, coalesce(len(hourly.time), 0) + 1) AS rj(j)
  WHERE hourly IS NOT NULL AND hourly.time IS NOT NULL AND hourly.soil_moisture_0_to_7cm IS NOT NULL
    AND len(hourly.time) = len(hourly.soil_moisture_0_to_7cm)
), soil AS (SELECT doc_id, day, avg(v) AS s FROM hours WHERE v IS NOT NULL GROUP BY doc_id, day)
SELECT days.doc_id, point_id, kode_kemendagri, nama_clean, TRY_CAST(t AS DATE) AS tanggal, precipitation_sum,
  rain_sum, precipitation_hours, wind_gusts_10m_max, et0_fao_evapotranspiration, soil.s AS soil_moisture_0_to_7cm
FROM days LEFT JOIN soil ON days.doc_id = soil.doc_id AND days.t = soil.day
"""

WEATHER_MONTHLY_SQL = f"""
WITH d AS ({WEATHER_DAILY_ROWS_SQL})
SELECT kode_kemendagri, nama_clean, CAST(year(tanggal) AS INTEGER) AS tahun, CAST(month(tanggal) AS INTEGER) AS bulan,
  CAST(coalesce(sum(precipitation_sum), 0) AS DOUBLE) AS precipitation_sum_mm,
  CAST(coalesce(sum(rain_sum), 0) AS DOUBLE) AS rain_sum_mm,
  CAST(coalesce(sum(precipitation_hours), 0) AS DOUBLE) AS precipitation_hours_total,
  count(*) FILTER (WHERE precipitation_sum > 0) AS rainy_days,
  count(*) FILTER (WHERE precipitation_sum >= 50) AS heavy_rain_days_50mm,
  max(precipitation_sum) AS max_daily_precipitation_mm, max(wind_gusts_10m_max) AS wind_gusts_10m_max_kmh,
  avg(et0_fao_evapotranspiration) AS et0_fao_evapotranspiration_mm_avg,
  avg(soil_moisture_0_to_7cm) AS soil_moisture_0_to_7cm_avg,
  avg(CASE WHEN precipitation_sum IS NOT NULL AND precipitation_hours > 0
           THEN precipitation_sum / precipitation_hours END) AS rain_intensity_mm_per_hour_avg
FROM d WHERE kode_kemendagri IS NOT NULL AND nama_clean IS NOT NULL AND tanggal IS NOT NULL
GROUP BY kode_kemendagri, nama_clean, year(tanggal), month(tanggal)
"""

WEATHER_YEARLY_SQL = f"""
WITH m AS ({WEATHER_MONTHLY_SQL})
SELECT kode_kemendagri, tahun,
  CAST(coalesce(sum(precipitation_sum_mm), 0) AS DOUBLE) AS precipitation_sum_mm,
  CAST(coalesce(sum(rain_sum_mm), 0) AS DOUBLE) AS rain_sum_mm,
  CAST(coalesce(sum(precipitation_hours_total), 0) AS DOUBLE) AS precipitation_hours_total,
  CAST(coalesce(sum(rainy_days), 0) AS BIGINT) AS rainy_days,
  CAST(coalesce(sum(heavy_rain_days_50mm), 0) AS BIGINT) AS heavy_rain_days_50mm,
  max(max_daily_precipitation_mm) AS max_daily_precipitation_mm, max(wind_gusts_10m_max_kmh) AS wind_gusts_10m_max_kmh,
  avg(et0_fao_evapotranspiration_mm_avg) AS et0_fao_evapotranspiration_mm_avg,
  avg(soil_moisture_0_to_7cm_avg) AS soil_moisture_0_to_7cm_avg,
  avg(rain_intensity_mm_per_hour_avg) AS rain_intensity_mm_per_hour_avg
FROM m GROUP BY kode_kemendagri, tahun
"""

_IMPACT_COLS = ", ".join(f'"{c}"' for c in [
    "jumlah_kejadian_bnpb", "Meninggal", "Hilang", "luka_sakit", "menderita_mengungsi", "Rumah Rusak Berat",
    "Rumah Rusak Sedang", "Rumah Rusak Ringan", "Rumah Terendam", "Satuan Pendidikan Rusak", "Rumah Ibadat Rusak",
    "Fasilitas Pelayanan Kesehatan Rusak", "Kantor Rusak", "Jembatan Rusak"])

MASTER_PANEL_SQL = f"""
WITH f AS ({FLOOD_ANNUAL_SQL}), y AS ({WEATHER_YEARLY_SQL}), i AS ({IMPACT_ANNUAL_SQL}), w AS ({WASTE_ANNUAL_SQL}),
base AS (
  SELECT * FROM (SELECT kode_kemendagri, tahun, jumlah_banjir FROM f)
  FULL OUTER JOIN y USING (kode_kemendagri, tahun)
  FULL OUTER JOIN (SELECT kode_kemendagri, tahun, {_IMPACT_COLS} FROM i) USING (kode_kemendagri, tahun)
  FULL OUTER JOIN (SELECT kode_kemendagri, tahun, satuan, jumlah_sampah_tahunan FROM w) USING (kode_kemendagri, tahun)
)
SELECT base.kode_kemendagri, r.nama_clean, r.nama_singkat, r.tipe, r.latitude, r.longitude, r.bps_kode, base.tahun,
  jumlah_banjir, precipitation_sum_mm, rain_sum_mm, precipitation_hours_total, rainy_days, heavy_rain_days_50mm,
  max_daily_precipitation_mm, wind_gusts_10m_max_kmh, et0_fao_evapotranspiration_mm_avg, soil_moisture_0_to_7cm_avg,
  rain_intensity_mm_per_hour_avg, {_IMPACT_COLS}, satuan, jumlah_sampah_tahunan
FROM base LEFT JOIN region_ref r ON r.kode_kemendagri = base.kode_kemendagri
"""

FEATURE_PANEL_SQL = f"""
WITH m AS ({MASTER_PANEL_SQL}),
d AS (
  SELECT *,
    CASE WHEN jumlah_sampah_tahunan IS NULL THEN NULL WHEN tahun IN (2015, 2016, 2017) THEN jumlah_sampah_tahunan
         ELSE jumlah_sampah_tahunan * 365 END AS jumlah_sampah_ton_per_tahun,
    CASE WHEN jumlah_banjir IS NOT NULL AND precipitation_sum_mm > 0
         THEN jumlah_banjir / precipitation_sum_mm END AS rasio_banjir_per_hujan,
    CASE WHEN precipitation_sum_mm IS NULL THEN NULL WHEN precipitation_sum_mm < 1500 THEN 'Rendah (<1500mm)'
         WHEN precipitation_sum_mm < 2500 THEN 'Sedang (1500-2500mm)'
         WHEN precipitation_sum_mm < 4000 THEN 'Tinggi (2500-4000mm)' ELSE 'Sangat Tinggi (>4000mm)' END AS kategori_hujan,
    CASE WHEN jumlah_banjir IS NULL OR kode_kemendagri IS NULL THEN NULL
         ELSE dense_rank() OVER (PARTITION BY kode_kemendagri ORDER BY jumlah_banjir DESC NULLS LAST) END
      AS rank_banjir_di_wilayah,
    coalesce("Meninggal", 0) + coalesce("Hilang", 0) + coalesce(luka_sakit, 0) + coalesce(menderita_mengungsi, 0)
      AS total_terdampak,
    CASE WHEN jumlah_banjir > 0 THEN 1 ELSE 0 END AS is_banjir,
    CASE WHEN jumlah_banjir IS NULL THEN 'Data Null' WHEN jumlah_banjir = 0 THEN '1 - Tidak Ada Banjir'
         WHEN jumlah_banjir <= 3 THEN '2 - Frekuensi Rendah (1-3x)'
         WHEN jumlah_banjir <= 10 THEN '3 - Frekuensi Sedang (4-10x)' ELSE '4 - Frekuensi Tinggi (>10x)' END
      AS kategori_intensitas_banjir
  FROM m
)
SELECT kode_kemendagri, nama_clean, nama_singkat, tipe, latitude AS lat, longitude AS lon, bps_kode, tahun,
  jumlah_banjir, precipitation_sum_mm AS total_hujan_tahunan_mm, rain_sum_mm, precipitation_hours_total, rainy_days,
  heavy_rain_days_50mm AS total_hari_hujan_ekstrem, max_daily_precipitation_mm AS max_hujan_harian_mm,
  wind_gusts_10m_max_kmh, et0_fao_evapotranspiration_mm_avg, soil_moisture_0_to_7cm_avg AS avg_kelembaban_tanah,
  rain_intensity_mm_per_hour_avg, jumlah_kejadian_bnpb, "Meninggal" AS korban_meninggal, "Hilang" AS korban_hilang,
  luka_sakit AS korban_luka, menderita_mengungsi AS pengungsi, "Rumah Rusak Berat" AS rusak_berat,
  "Rumah Rusak Sedang" AS rusak_sedang, "Rumah Rusak Ringan" AS rusak_ringan, "Rumah Terendam",
  "Satuan Pendidikan Rusak", "Rumah Ibadat Rusak", "Fasilitas Pelayanan Kesehatan Rusak", "Kantor Rusak",
  "Jembatan Rusak", satuan, jumlah_sampah_ton_per_tahun IS NULL AS is_sampah_missing, rasio_banjir_per_hujan,
  kategori_hujan, CAST(rank_banjir_di_wilayah AS INTEGER) AS rank_banjir_di_wilayah,
  CAST(total_terdampak AS BIGINT) AS total_terdampak, jumlah_sampah_tahunan, jumlah_sampah_ton_per_tahun,
  CAST(is_banjir AS INTEGER) AS is_banjir, kategori_intensitas_banjir
FROM d
"""

PROVINCE_YEARLY_TOTALS_SQL = f"""
WITH f AS ({FLOOD_ANNUAL_SQL}), i AS ({IMPACT_ANNUAL_SQL}),
u AS (
  SELECT kode_kemendagri, tahun, jumlah_banjir, NULL::DOUBLE AS ev, NULL::BIGINT AS mg, 1 AS ff, 0 AS fi FROM f
  UNION ALL
  SELECT kode_kemendagri, tahun, NULL::BIGINT, jumlah_kejadian_bnpb, menderita_mengungsi, 0, 1 FROM i
)
SELECT left(kode_kemendagri, 2) AS provinsi, CAST(tahun AS INTEGER) AS tahun,
  count(DISTINCT kode_kemendagri) AS regions,
  CASE WHEN max(ff) = 1 THEN CAST(coalesce(sum(jumlah_banjir), 0) AS BIGINT) END AS jumlah_banjir,
  CASE WHEN max(fi) = 1 THEN CAST(coalesce(sum(ev), 0) AS DOUBLE) END AS jumlah_kejadian_bnpb,
  CASE WHEN max(fi) = 1 THEN CAST(coalesce(sum(mg), 0) AS BIGINT) END AS menderita_mengungsi
FROM u GROUP BY left(kode_kemendagri, 2), tahun
"""

YEARLY_TOTALS_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL})
SELECT tahun, CAST(coalesce(sum(jumlah_banjir), 0) AS BIGINT) AS total_banjir,
  CAST(coalesce(sum(total_terdampak), 0) AS BIGINT) AS total_terdampak,
  CAST(coalesce(sum(pengungsi), 0) AS BIGINT) AS total_pengungsi
FROM p GROUP BY tahun
"""

FLOOD_BAND_COUNTS_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL})
SELECT tahun, kategori_intensitas_banjir, count(*) AS rows FROM p GROUP BY tahun, kategori_intensitas_banjir
"""

RAIN_BAND_COUNTS_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL})
SELECT tahun, kategori_hujan, count(*) AS rows FROM p WHERE kategori_hujan IS NOT NULL GROUP BY tahun, kategori_hujan
"""

ZERO_NULL_SHARE_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL})
SELECT count(*) AS total_rows, count(*) FILTER (WHERE jumlah_banjir = 0) AS zero_rows,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE jumlah_banjir = 0) * 100.0 / count(*) END AS zero_pct,
  count(*) FILTER (WHERE jumlah_banjir IS NULL) AS null_rows,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE jumlah_banjir IS NULL) * 100.0 / count(*) END AS null_pct
FROM p
"""

TOP_FLOOD_REGIONS_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL}),
t AS (SELECT nama_clean, CAST(coalesce(sum(jumlah_banjir), 0) AS BIGINT) AS total_banjir
      FROM p WHERE nama_clean IS NOT NULL GROUP BY nama_clean)
SELECT CAST(row_number() OVER (ORDER BY total_banjir DESC, nama_clean COLLATE C) AS INTEGER) AS rnk,
  nama_clean, total_banjir
FROM t ORDER BY total_banjir DESC, nama_clean COLLATE C LIMIT 15
"""

PANEL_OVERVIEW_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL})
SELECT count(*) AS rows, 43 AS columns, count(DISTINCT kode_kemendagri) AS regions,
  CAST(min(tahun) AS INTEGER) AS min_tahun, CAST(max(tahun) AS INTEGER) AS max_tahun
FROM p
"""

WASTE_YEARLY_STATS_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL})
SELECT tahun, count(jumlah_sampah_tahunan) AS n, avg(jumlah_sampah_tahunan) AS mean,
  median(jumlah_sampah_tahunan) AS median, max(jumlah_sampah_tahunan) AS max
FROM p GROUP BY tahun
"""

UNKNOWN_REGION_CODES_SQL = f"""
WITH m AS ({MASTER_PANEL_SQL})
SELECT kode_kemendagri, count(*) AS panel_rows FROM m
WHERE kode_kemendagri IS NOT NULL AND kode_kemendagri NOT IN (SELECT kode_kemendagri FROM region_ref)
GROUP BY kode_kemendagri
"""

MONTHLY_RAIN_CLIMATOLOGY_SQL = f"""
WITH m AS ({WEATHER_MONTHLY_SQL})
SELECT kode_kemendagri, bulan, count(*) AS months, avg(precipitation_sum_mm) AS mean_precipitation_mm,
  max(max_daily_precipitation_mm) AS max_daily_precipitation_mm,
  CAST(avg(heavy_rain_days_50mm) AS DOUBLE) AS mean_heavy_days
FROM m GROUP BY kode_kemendagri, bulan
"""

WEATHER_MONTH_COVERAGE_SQL = f"""
WITH d AS ({WEATHER_DAILY_ROWS_SQL}),
c AS (SELECT kode_kemendagri, count(DISTINCT year(tanggal) * 100 + month(tanggal)) AS months_covered,
             count(DISTINCT point_id) AS points
      FROM d WHERE year(tanggal) BETWEEN 2012 AND 2023 GROUP BY kode_kemendagri)
SELECT r.kode_kemendagri, CAST(coalesce(c.months_covered, 0) AS BIGINT) AS months_covered,
  CAST(144 - coalesce(c.months_covered, 0) AS BIGINT) AS missing_months, CAST(coalesce(c.points, 0) AS BIGINT) AS points
FROM (SELECT DISTINCT kode_kemendagri FROM region_ref) r LEFT JOIN c USING (kode_kemendagri)
"""

IMPACT_TRAILING_MEANS_SQL = f"""
WITH y AS ({YEARLY_CASUALTIES_SQL})
SELECT tahun,
  avg(mengungsi) OVER w AS ma_mengungsi, avg(luka) OVER w AS ma_luka, avg(meninggal_hilang) OVER w AS ma_meninggal_hilang
FROM y WINDOW w AS (ORDER BY tahun ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

WASTE_BOX_STATS_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL}),
v AS (SELECT tahun, CASE WHEN tahun IN (2015, 2016, 2017) THEN 'ton/tahun (2015-2017)' ELSE 'ton/hari (lainnya)' END
             AS kelompok_satuan, jumlah_sampah_tahunan AS v FROM p WHERE jumlah_sampah_tahunan IS NOT NULL),
q AS (SELECT tahun, kelompok_satuan, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY tahun, kelompok_satuan)
SELECT q.tahun, q.kelompok_satuan, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v USING (tahun, kelompok_satuan)
GROUP BY q.tahun, q.kelompok_satuan, q.n, q.q1, q.median, q.q3
"""

_CURRENT_DOCS = """
  SELECT * FROM weather_docs
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, doc_id DESC) = 1
"""

SOIL_MOISTURE_DAILY_SQL = f"""
WITH cur AS ({_CURRENT_DOCS}),
h AS (
  SELECT metadata_wilayah.point_id AS point_id, metadata_wilayah.kode_kemendagri AS kode_kemendagri,
         TRY_CAST(left(hourly.time[j], 10) AS DATE) AS tanggal, hourly.soil_moisture_0_to_7cm[j] AS v
  FROM cur, range(1, coalesce(len(hourly.time), 0) + 1) AS rj(j)
  WHERE hourly IS NOT NULL AND hourly.time IS NOT NULL AND hourly.soil_moisture_0_to_7cm IS NOT NULL
    AND len(hourly.time) = len(hourly.soil_moisture_0_to_7cm)
)
SELECT point_id, tanggal, min(kode_kemendagri) AS kode_kemendagri, avg(v) AS soil_moisture_avg, count(v) AS readings
FROM h WHERE v IS NOT NULL AND tanggal IS NOT NULL AND point_id IS NOT NULL GROUP BY point_id, tanggal
"""

_FLOOD_PAGES = f"""
pages AS (SELECT DISTINCT page_id, source, page_offset, page_limit, fetched_at, body FROM flood_pages),
loc AS (SELECT *, {_ARRAY_INDEX} AS idx FROM pages),
arr AS (SELECT *, {_ARRAY_TEXT} AS recs FROM loc),
summ AS (SELECT *, json_array_length(recs) AS n FROM arr),
src AS (SELECT source, bool_or(idx IS NULL) AS bad,
               min(page_offset) FILTER (WHERE idx IS NOT NULL AND n < page_limit) AS last_offset
        FROM summ GROUP BY source),
kept AS (SELECT s.* FROM summ s JOIN src USING (source)
         WHERE NOT src.bad AND (src.last_offset IS NULL OR s.page_offset <= src.last_offset))
"""

REJECTED_INPUTS_SQL = f"""
WITH {_FLOOD_PAGES}, cur AS ({_CURRENT_DOCS})
SELECT 'flood_pages' AS table_name, source AS item, 'no_record_array' AS reason FROM src WHERE bad
UNION ALL
SELECT 'weather_docs', CAST(doc_id AS VARCHAR), 'unequal_daily_arrays' FROM cur
WHERE NOT coalesce(daily.time IS NOT NULL
   AND daily.precipitation_sum IS NOT NULL AND len(daily.precipitation_sum) = len(daily.time)
   AND daily.rain_sum IS NOT NULL AND len(daily.rain_sum) = len(daily.time)
   AND daily.precipitation_hours IS NOT NULL AND len(daily.precipitation_hours) = len(daily.time)
   AND daily.wind_gusts_10m_max IS NOT NULL AND len(daily.wind_gusts_10m_max) = len(daily.time)
   AND daily.et0_fao_evapotranspiration IS NOT NULL AND len(daily.et0_fao_evapotranspiration) = len(daily.time),
   false)
UNION ALL
SELECT DISTINCT 'waste_records', CAST(id AS VARCHAR), 'bad_code' FROM waste_records
WHERE TRY_CAST(trim(kode_kabupaten_kota) AS DOUBLE) IS NULL
"""

FLOOD_INGEST_MANIFEST_SQL = f"""
WITH {_FLOOD_PAGES}, r AS ({FLOOD_API_INGEST_SQL})
SELECT k.source, CAST(max(k.page_limit) AS INTEGER) AS page_limit,
  count(DISTINCT k.page_offset) FILTER (WHERE k.n > 0) AS pages,
  CAST(coalesce(any_value(c.records), 0) AS BIGINT) AS records, max(k.fetched_at) AS last_fetched_at,
  ['id', 'kode_provinsi', 'nama_provinsi', 'kode_kabupaten_kota', 'nama_kabupaten_kota', 'jumlah_banjir', 'satuan',
   'tahun'] AS columns
FROM kept k LEFT JOIN (SELECT source, count(*) AS records FROM r GROUP BY source) c USING (source)
GROUP BY k.source
"""

WEATHER_FETCH_WORKLIST_SQL = """
WITH req AS (
  SELECT g.point_id, g.kode_kemendagri, g.latitude, g.longitude, CAST(m AS DATE) AS start_date,
    CAST(last_day(m) AS DATE) AS end_date,
    g.kode_kemendagri || '_' || replace(replace(lower(r.nama_clean), ' ', '_'), '/', '_') || '_p'
      || CAST(g.point_id AS VARCHAR) || '_' || strftime(m, '%Y-%m') || '.json' AS file_name
  FROM grid_points g JOIN region_ref r USING (kode_kemendagri),
       generate_series(DATE '2012-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS s(m)
)
SELECT point_id, kode_kemendagri, latitude, longitude, start_date, end_date, file_name,
  ['precipitation_sum', 'rain_sum', 'precipitation_hours', 'wind_gusts_10m_max', 'et0_fao_evapotranspiration']
    AS daily_variables,
  ['soil_moisture_0_to_7cm'] AS hourly_variables
FROM req
WHERE 'landing/weather/' || file_name NOT IN (SELECT path FROM landed_files WHERE length > 0)
"""

PROVENANCE_MISMATCHES_SQL = f"""
WITH cur AS ({_CURRENT_DOCS}),
j AS (
  SELECT c.doc_id, c.file_name, c.metadata_wilayah.point_id AS point_id,
         c.metadata_wilayah.kode_kemendagri AS meta_code, c.metadata_wilayah.latitude_request AS lat_req,
         c.metadata_wilayah.longitude_request AS lon_req, g.kode_kemendagri AS gp_code, g.latitude AS gp_lat,
         g.longitude AS gp_lon, g.point_id IS NOT NULL AS found
  FROM cur c LEFT JOIN grid_points g ON g.point_id = c.metadata_wilayah.point_id
),
r AS (
  SELECT doc_id, file_name, point_id,
    CASE WHEN NOT found THEN 'unknown_point'
         WHEN meta_code IS DISTINCT FROM gp_code THEN 'code_differs'
         WHEN coalesce(abs(lat_req - gp_lat) > 1e-6, true) OR coalesce(abs(lon_req - gp_lon) > 1e-6, true)
           THEN 'location_differs' END AS reason
  FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

RAIN_FLOOD_CORRELATION_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL})
SELECT kode_kemendagri,
  regr_count(CAST(total_hari_hujan_ekstrem AS DOUBLE), CAST(jumlah_banjir AS DOUBLE)) AS n_years,
  CASE WHEN regr_count(CAST(total_hari_hujan_ekstrem AS DOUBLE), CAST(jumlah_banjir AS DOUBLE)) >= 2
        AND regr_sxx(CAST(total_hari_hujan_ekstrem AS DOUBLE), CAST(jumlah_banjir AS DOUBLE)) > 0
        AND regr_syy(CAST(total_hari_hujan_ekstrem AS DOUBLE), CAST(jumlah_banjir AS DOUBLE)) > 0
       THEN regr_sxy(CAST(total_hari_hujan_ekstrem AS DOUBLE), CAST(jumlah_banjir AS DOUBLE))
            / sqrt(regr_sxx(CAST(total_hari_hujan_ekstrem AS DOUBLE), CAST(jumlah_banjir AS DOUBLE))
                   * regr_syy(CAST(total_hari_hujan_ekstrem AS DOUBLE), CAST(jumlah_banjir AS DOUBLE))) END AS corr
FROM p WHERE kode_kemendagri IS NOT NULL GROUP BY kode_kemendagri
"""

_SKEW_COLUMNS = ["total_terdampak", "pengungsi", "Rumah Terendam"]
IMPACT_SKEWNESS_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count("{c}") AS n,
  CASE WHEN count("{c}") < 3 THEN NULL WHEN var_pop("{c}") = 0 THEN 0.0 ELSE skewness("{c}") END AS skewness
FROM p""" for c in _SKEW_COLUMNS)

_CORR_COLUMNS = ["jumlah_banjir", "total_terdampak", "pengungsi", "Rumah Terendam", "korban_meninggal", "rusak_berat"]


def _corr(a: str, b: str) -> str:
    x, y = f'CAST("{a}" AS DOUBLE)', f'CAST("{b}" AS DOUBLE)'
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


IMPACT_CORRELATION_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {_corr(a, b)} AS corr FROM p"
    for a in _CORR_COLUMNS for b in _CORR_COLUMNS)

_PANEL_COLUMNS = presets.FEATURE_PANEL_ORDER

NULL_COUNTS_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL}),
c AS (
""" + "\nUNION ALL\n".join(
    f"""  SELECT '{c}' AS column_name, {i} AS pos, count(*) FILTER (WHERE "{c}" IS NULL) AS null_count FROM p"""
    for i, c in enumerate(_PANEL_COLUMNS)) + """
)
SELECT column_name, null_count FROM c WHERE null_count > 0 ORDER BY null_count DESC, pos
"""

NULL_PATTERNS_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL})
SELECT concat(""" + ", ".join(f"""CASE WHEN "{c}" IS NULL THEN '1' ELSE '0' END""" for c in _PANEL_COLUMNS) + """)
  AS pattern, count(*) AS rows
FROM p GROUP BY pattern
"""

_TEXT_COLUMNS = {"kode_kemendagri", "nama_clean", "nama_singkat", "tipe", "bps_kode", "satuan", "is_sampah_missing",
                 "kategori_hujan", "kategori_intensitas_banjir"}
_NUMERIC_COLUMNS = [c for c in _PANEL_COLUMNS if c not in _TEXT_COLUMNS]

DESCRIBE_NUMERIC_SQL = f"""
WITH p AS MATERIALIZED ({FEATURE_PANEL_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count("{c}") AS count, avg("{c}") AS mean,
  CASE WHEN count("{c}") >= 2 THEN stddev_samp("{c}") END AS std, CAST(min("{c}") AS DOUBLE) AS min,
  quantile_cont("{c}", 0.25) AS p25, quantile_cont("{c}", 0.5) AS p50, quantile_cont("{c}", 0.75) AS p75,
  CAST(max("{c}") AS DOUBLE) AS max FROM p""" for c in _NUMERIC_COLUMNS)

MISSING_BY_YEAR_SQL = f"""
WITH p AS MATERIALIZED ({FEATURE_PANEL_SQL}),
m AS (
""" + "\nUNION ALL\n".join(
    f"""  SELECT '{c}' AS column_name, tahun, 100.0 * avg(CASE WHEN "{c}" IS NULL THEN 1.0 ELSE 0.0 END) AS null_pct
  FROM p GROUP BY tahun""" for c in _PANEL_COLUMNS) + """
)
SELECT column_name, tahun, null_pct FROM m
WHERE column_name IN (SELECT column_name FROM m GROUP BY column_name HAVING max(null_pct) > 0)
"""

_PAIRS = [(i, j) for i in range(len(_PANEL_COLUMNS)) for j in range(i + 1, len(_PANEL_COLUMNS))]

_NAME_LIST = "[" + ", ".join("'" + c.replace("'", "''") + "'" for c in _PANEL_COLUMNS) + "]"


def _mismatch(i: int, j: int) -> str:
    a, b = _PANEL_COLUMNS[i], _PANEL_COLUMNS[j]
    return f'count(*) FILTER (WHERE ("{a}" IS NULL) <> ("{b}" IS NULL)) AS "m_{i}_{j}"'


NULL_SIMILARITY_SQL = f"""
WITH p AS MATERIALIZED ({FEATURE_PANEL_SQL}),
one AS (SELECT {", ".join(_mismatch(i, j) for i, j in _PAIRS)} FROM p),
long AS (UNPIVOT one ON COLUMNS(*) INTO NAME pair VALUE mismatches)
SELECT list_extract({_NAME_LIST}, CAST(split_part(pair, '_', 2) AS INTEGER) + 1) AS column_a,
       list_extract({_NAME_LIST}, CAST(split_part(pair, '_', 3) AS INTEGER) + 1) AS column_b,
       CAST(mismatches AS BIGINT) AS mismatches, sqrt(mismatches) AS distance
FROM long
"""

FLOOD_HISTOGRAM_SQL = f"""
WITH p AS MATERIALIZED ({FEATURE_PANEL_SQL}),
v AS (SELECT 'all' AS subset, CAST(jumlah_banjir AS DOUBLE) AS v FROM p WHERE jumlah_banjir IS NOT NULL
      UNION ALL SELECT 'positive', CAST(jumlah_banjir AS DOUBLE) FROM p WHERE jumlah_banjir > 0),
s AS (SELECT subset, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN min(v) + 0.5 ELSE max(v) END AS hi FROM v GROUP BY subset),
w AS (SELECT subset, lo, hi, (hi - lo) / 30 AS w FROM s),
g AS (SELECT v.subset, v.v, w.lo, w.w, CAST(floor((v.v - w.lo) / w.w) AS INTEGER) + 1 AS b FROM v JOIN w USING (subset)),
a AS (SELECT subset, least(greatest(
        CASE WHEN v < lo + (b - 1) * w THEN b - 1 WHEN v >= lo + b * w THEN b + 1 ELSE b END, 1), 30) AS bin FROM g),
c AS (SELECT subset, bin, count(*) AS n FROM a GROUP BY subset, bin)
SELECT w.subset, CAST(e.bin AS INTEGER) AS bin, w.lo + (e.bin - 1) * w.w AS lower, w.lo + e.bin * w.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM w, range(1, 31) AS e(bin) LEFT JOIN c ON c.subset = w.subset AND c.bin = e.bin
"""

WETTEST_DAYS_TOP10_SQL = f"""
WITH d AS ({WEATHER_DAILY_ROWS_SQL}),
r AS (SELECT kode_kemendagri, tanggal, point_id, precipitation_sum,
        row_number() OVER (PARTITION BY kode_kemendagri ORDER BY precipitation_sum DESC, tanggal, point_id) AS rnk
      FROM d WHERE precipitation_sum IS NOT NULL AND kode_kemendagri IS NOT NULL)
SELECT kode_kemendagri, CAST(rnk AS INTEGER) AS rnk, tanggal, point_id, precipitation_sum FROM r WHERE rnk <= 10
"""

MODEL_FRAME_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL})
SELECT kode_kemendagri, nama_clean, CAST(tahun AS INTEGER) AS tahun, CAST(lat AS DOUBLE) AS lat,
  CAST(lon AS DOUBLE) AS lon, """ + ", ".join(f'CAST("{f}" AS DOUBLE) AS "{f}"' for f in presets.FEATURE_COLUMNS) + """
FROM p WHERE tahun BETWEEN 2015 AND 2023
"""

_Z = ", ".join(
    f'CASE WHEN s."s_{f}" = 0 THEN 0.0 ELSE (coalesce(m."{f}", d."{f}") - s."m_{f}") / s."s_{f}" END AS "z_{f}"'
    for f in presets.FEATURE_COLUMNS)

_STANDARDIZED = f"""
WITH m AS MATERIALIZED ({MODEL_FRAME_SQL}),
d AS (SELECT """ + ", ".join(f'median("{f}") AS "{f}"' for f in presets.FEATURE_COLUMNS) + """ FROM m),
s AS (SELECT """ + ", ".join(
    f'avg(coalesce(m."{f}", d."{f}")) AS "m_{f}", stddev_pop(coalesce(m."{f}", d."{f}")) AS "s_{f}"'
    for f in presets.FEATURE_COLUMNS) + """ FROM m, d),
z AS (SELECT m.kode_kemendagri, m.nama_clean, m.tahun, m.jumlah_banjir AS raw_banjir, """ + _Z + """ FROM m, d, s)
"""

STANDARDIZED_FEATURES_SQL = _STANDARDIZED + "SELECT kode_kemendagri, tahun, " + ", ".join(
    f'"z_{f}"' for f in presets.FEATURE_COLUMNS) + " FROM z"

VULNERABILITY_SCORE_SQL = _STANDARDIZED + "SELECT kode_kemendagri, nama_clean, tahun, (" + " + ".join(
    f'{presets.RISK_DIRECTIONS[f]:+d}.0 * "z_{f}"' for f in presets.FEATURE_COLUMNS) + \
    f") / {len(presets.FEATURE_COLUMNS)}.0 AS skor_kerentanan FROM z"

FLOOD_DENSITY_CURVE_SQL = f"""
WITH p AS ({FEATURE_PANEL_SQL}),
v AS (SELECT CAST(jumlah_banjir AS DOUBLE) AS v FROM p WHERE jumlah_banjir > 0),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi FROM v),
g AS (SELECT CAST(i AS INTEGER) AS point,
             CASE WHEN i = 200 THEN hi ELSE lo + (i - 1) * ((hi - lo) / 199) END AS x, n, h
      FROM s, range(1, 201) AS r(i) WHERE n >= 2 AND h > 0)
SELECT point, x, sum(exp(-((x - v) * (x - v)) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, x, n, h
"""

_BUNDLE = [
    ("RAW_banjir_kejadian", FLOOD_API_INGEST_SQL, 9), ("RAW_cuaca_harian", WEATHER_DAILY_ROWS_SQL, 11),
    ("RAW_dampak_bnpb", "SELECT * FROM impact_records", 18), ("RAW_sampah_tahunan", "SELECT * FROM waste_records", 8),
    ("REF_master_wilayah", "SELECT * FROM region_ref", 7), ("CLEAN_banjir_tahunan", FLOOD_ANNUAL_SQL, 5),
    ("CLEAN_cuaca_bulanan", WEATHER_MONTHLY_SQL, 14), ("CLEAN_dampak", IMPACT_ANNUAL_SQL, 18),
    ("CLEAN_sampah_tahunan", WASTE_ANNUAL_SQL, 6), ("MASTER_MERGED", MASTER_PANEL_SQL, 35),
]
EXPORT_BUNDLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS name, (SELECT count(*) FROM ({sql})) AS rows, {cols} AS columns"
    for name, sql, cols in _BUNDLE)

_ZF = [f'"z_{f}"' for f in presets.FEATURE_COLUMNS]


def _sq(a: str, b: str) -> str:
    return " + ".join(f"({a}.{z} - {b}.{z}) * ({a}.{z} - {b}.{z})" for z in _ZF)


BAND_CLUSTER_QUALITY_SQL = _STANDARDIZED + f""",
pts AS MATERIALIZED (
  SELECT row_number() OVER () AS rid,
    CASE WHEN raw_banjir IS NULL THEN 'Data Null' WHEN raw_banjir = 0 THEN '1 - Tidak Ada Banjir'
         WHEN raw_banjir <= 3 THEN '2 - Frekuensi Rendah (1-3x)' WHEN raw_banjir <= 10 THEN '3 - Frekuensi Sedang (4-10x)'
         ELSE '4 - Frekuensi Tinggi (>10x)' END AS g, {", ".join(_ZF)}
  FROM z
),
grp AS (SELECT g, count(*) AS n, {", ".join(f"avg({z}) AS {z}" for z in _ZF)} FROM pts GROUP BY g),
allm AS (SELECT count(*) AS n, {", ".join(f"avg({z}) AS {z}" for z in _ZF)} FROM pts),
w AS (SELECT sum({_sq("p", "c")}) AS w FROM pts p JOIN grp c USING (g)),
b AS (SELECT sum(c.n * ({_sq("c", "o")})) AS b FROM grp c, allm o),
spread AS (SELECT g, avg(sqrt({_sq("p", "c")})) AS s FROM pts p JOIN grp c USING (g) GROUP BY g),
db AS (
  SELECT avg(worst) AS db FROM (
    SELECT i.g, max(CASE WHEN sqrt({_sq("ci", "cj")}) = 0 THEN 0.0
                         ELSE (si.s + sj.s) / sqrt({_sq("ci", "cj")}) END) AS worst
    FROM grp ci JOIN spread si ON si.g = ci.g, grp cj JOIN spread sj ON sj.g = cj.g, (SELECT g FROM grp) i
    WHERE i.g = ci.g AND ci.g <> cj.g GROUP BY i.g)
),
pair AS (
  SELECT a.rid, a.g AS ga, b.g AS gb, sum(sqrt({_sq("a", "b")})) AS dsum, count(*) AS cnt
  FROM pts a JOIN pts b ON a.rid <> b.rid GROUP BY a.rid, a.g, b.g
),
per AS (
  SELECT p.rid, max(CASE WHEN q.ga = q.gb THEN q.dsum / q.cnt END) AS a,
         min(CASE WHEN q.ga <> q.gb THEN q.dsum / q.cnt END) AS b
  FROM pts p LEFT JOIN pair q ON q.rid = p.rid GROUP BY p.rid
),
sil AS (SELECT avg(CASE WHEN a IS NULL OR b IS NULL OR greatest(a, b) = 0 THEN 0.0
                        ELSE (b - a) / greatest(a, b) END) AS sil FROM per),
k AS (SELECT count(*) AS k FROM grp)
SELECT allm.n AS n, CAST(k.k AS INTEGER) AS k, w.w AS inertia,
  CASE WHEN k.k >= 2 AND k.k < allm.n THEN sil.sil END AS silhouette,
  CASE WHEN k.k >= 2 AND k.k < allm.n THEN CASE WHEN w.w = 0 THEN 1.0
       ELSE (b.b / (k.k - 1)) / (w.w / (allm.n - k.k)) END END AS calinski_harabasz,
  CASE WHEN k.k >= 2 AND k.k < allm.n THEN db.db END AS davies_bouldin
FROM allm, k, w, b, db, sil
"""

ORACLE_SQL = {
    "flood_api_ingest": FLOOD_API_INGEST_SQL,
    "flood_annual": FLOOD_ANNUAL_SQL,
    "weather_daily_rows": WEATHER_DAILY_ROWS_SQL,
    "weather_monthly": WEATHER_MONTHLY_SQL,
    "master_panel": MASTER_PANEL_SQL,
    "feature_panel": FEATURE_PANEL_SQL,
    "province_yearly_totals": PROVINCE_YEARLY_TOTALS_SQL,
    "yearly_totals": YEARLY_TOTALS_SQL,
    "flood_band_counts": FLOOD_BAND_COUNTS_SQL,
    "rain_band_counts": RAIN_BAND_COUNTS_SQL,
    "zero_null_share": ZERO_NULL_SHARE_SQL,
    "top_flood_regions": TOP_FLOOD_REGIONS_SQL,
    "panel_overview": PANEL_OVERVIEW_SQL,
    "waste_yearly_stats": WASTE_YEARLY_STATS_SQL,
    "unknown_region_codes": UNKNOWN_REGION_CODES_SQL,
    "monthly_rain_climatology": MONTHLY_RAIN_CLIMATOLOGY_SQL,
    "weather_month_coverage": WEATHER_MONTH_COVERAGE_SQL,
    "impact_trailing_means": IMPACT_TRAILING_MEANS_SQL,
    "waste_box_stats": WASTE_BOX_STATS_SQL,
    "soil_moisture_daily": SOIL_MOISTURE_DAILY_SQL,
    "rejected_inputs": REJECTED_INPUTS_SQL,
    "flood_ingest_manifest": FLOOD_INGEST_MANIFEST_SQL,
    "weather_fetch_worklist": WEATHER_FETCH_WORKLIST_SQL,
    "provenance_mismatches": PROVENANCE_MISMATCHES_SQL,
    "rain_flood_correlation": RAIN_FLOOD_CORRELATION_SQL,
    "impact_skewness": IMPACT_SKEWNESS_SQL,
    "impact_correlation": IMPACT_CORRELATION_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "null_patterns": NULL_PATTERNS_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "missing_by_year": MISSING_BY_YEAR_SQL,
    "null_similarity": NULL_SIMILARITY_SQL,
    "flood_histogram": FLOOD_HISTOGRAM_SQL,
    "wettest_days_top10": WETTEST_DAYS_TOP10_SQL,
    "weather_monthly_stream": WEATHER_MONTHLY_SQL,
    "flood_annual_stream": FLOOD_ANNUAL_SQL,
    "model_frame": MODEL_FRAME_SQL,
    "standardized_features": STANDARDIZED_FEATURES_SQL,
    "vulnerability_score": VULNERABILITY_SCORE_SQL,
    "flood_density_curve": FLOOD_DENSITY_CURVE_SQL,
    "export_bundle": EXPORT_BUNDLE_SQL,
    "band_cluster_quality": BAND_CLUSTER_QUALITY_SQL,
    "weather_yearly": WEATHER_YEARLY_SQL,
    "waste_annual": WASTE_ANNUAL_SQL,
    "impact_annual": IMPACT_ANNUAL_SQL,
    "waste_unit_conflicts": WASTE_UNIT_CONFLICTS_SQL,
    "yearly_casualties": YEARLY_CASUALTIES_SQL,
    "housing_loss_estimate": HOUSING_LOSS_ESTIMATE_SQL,
    "late_documents": LATE_DOCUMENTS_SQL,
    "weather_current_docs": WEATHER_CURRENT_DOCS_SQL,
}
