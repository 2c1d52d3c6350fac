"""Fixed vocabulary of the regional flood-vulnerability panel.

Everything here is a value that results must agree on: column names of the
published tables, band labels and thresholds, tier names and colours, and the
direction of each model feature.  Operators take these as defaults so a caller
can run the same jobs with other columns or constants.
"""

from __future__ import annotations

# Region dimension columns, in published order.
REGION_COLUMNS = [
    "kode_kemendagri", "nama_clean", "nama_singkat", "tipe", "latitude", "longitude", "bps_kode",
]

# Daily weather variables of a weather document, in request order.
DAILY_VARIABLES = [
    "precipitation_sum", "rain_sum", "precipitation_hours", "wind_gusts_10m_max",
    "et0_fao_evapotranspiration",
]
HOURLY_VARIABLES = ["soil_moisture_0_to_7cm"]

# Monthly and yearly weather measures, in published order.
WEATHER_MEASURES = [
    "precipitation_sum_mm", "rain_sum_mm", "precipitation_hours_total", "rainy_days",
    "heavy_rain_days_50mm", "max_daily_precipitation_mm", "wind_gusts_10m_max_kmh",
    "et0_fao_evapotranspiration_mm_avg", "soil_moisture_0_to_7cm_avg",
    "rain_intensity_mm_per_hour_avg",
]
HEAVY_RAIN_MM = 50.0

# Raw impact measure columns and their published names in the annual impact table.
IMPACT_EVENT_COLUMN = ("jumlah_kejadian", "jumlah_kejadian_bnpb")
IMPACT_COUNT_COLUMNS = [
    ("meninggal", "Meninggal"),
    ("hilang", "Hilang"),
    ("luka_sakit", "luka_sakit"),
    ("menderita_mengungsi", "menderita_mengungsi"),
    ("rumah_rusak_berat", "Rumah Rusak Berat"),
    ("rumah_rusak_sedang", "Rumah Rusak Sedang"),
    ("rumah_rusak_ringan", "Rumah Rusak Ringan"),
    ("rumah_terendam", "Rumah Terendam"),
    ("satuan_pendidikan_rusak", "Satuan Pendidikan Rusak"),
    ("rumah_ibadat_rusak", "Rumah Ibadat Rusak"),
    ("fasilitas_pelayanan_kesehatan_rusak", "Fasilitas Pelayanan Kesehatan Rusak"),
    ("kantor_rusak", "Kantor Rusak"),
    ("jembatan_rusak", "Jembatan Rusak"),
]
IMPACT_MEASURES = [IMPACT_EVENT_COLUMN[1]] + [name for _, name in IMPACT_COUNT_COLUMNS]
FLOOD_HAZARD = "BANJIR"

# Flood record fields of the open-data API, in published order.
FLOOD_RECORD_COLUMNS = [
    "id", "kode_provinsi", "nama_provinsi", "kode_kabupaten_kota", "nama_kabupaten_kota",
    "jumlah_banjir", "satuan", "tahun",
]

# Where a paged API response may keep its record array: the body itself, then
# top-level keys, then keys nested one level under a container, in search order.
RECORD_ARRAY_KEYS = ["data", "result", "results", "items", "records", "rows"]
RECORD_CONTAINER_KEYS = ["data", "result", "results"]
RECORD_NESTED_KEYS = ["content", "rows", "items", "records", "data"]

# Master panel renames applied by the feature step (old -> new).
FEATURE_RENAMES = {
    "latitude": "lat",
    "longitude": "lon",
    "precipitation_sum_mm": "total_hujan_tahunan_mm",
    "max_daily_precipitation_mm": "max_hujan_harian_mm",
    "heavy_rain_days_50mm": "total_hari_hujan_ekstrem",
    "soil_moisture_0_to_7cm_avg": "avg_kelembaban_tanah",
    "Meninggal": "korban_meninggal",
    "Hilang": "korban_hilang",
    "luka_sakit": "korban_luka",
    "menderita_mengungsi": "pengungsi",
    "Rumah Rusak Berat": "rusak_berat",
    "Rumah Rusak Sedang": "rusak_sedang",
    "Rumah Rusak Ringan": "rusak_ringan",
}

# Casualty columns summed into total_terdampak; an absent one counts as 0.
DAMAGE_COLUMNS = ["korban_meninggal", "korban_hilang", "korban_luka", "pengungsi"]

# Waste years whose values are already tonnes per year; other years are per day.
ANNUAL_WASTE_YEARS = [2015, 2016, 2017]
DAYS_PER_YEAR = 365

# Preferred column order of the feature panel.
FEATURE_PANEL_ORDER = [
    "kode_kemendagri", "nama_clean", "nama_singkat", "tipe", "lat", "lon", "bps_kode", "tahun",
    "jumlah_banjir", "total_hujan_tahunan_mm", "rain_sum_mm", "precipitation_hours_total",
    "rainy_days", "total_hari_hujan_ekstrem", "max_hujan_harian_mm", "wind_gusts_10m_max_kmh",
    "et0_fao_evapotranspiration_mm_avg", "avg_kelembaban_tanah", "rain_intensity_mm_per_hour_avg",
    "jumlah_kejadian_bnpb", "korban_meninggal", "korban_hilang", "korban_luka", "pengungsi",
    "rusak_berat", "rusak_sedang", "rusak_ringan", "Rumah Terendam", "Satuan Pendidikan Rusak",
    "Rumah Ibadat Rusak", "Fasilitas Pelayanan Kesehatan Rusak", "Kantor Rusak", "Jembatan Rusak",
    "satuan", "is_sampah_missing", "rasio_banjir_per_hujan",
    "kategori_hujan", "rank_banjir_di_wilayah", "total_terdampak",
    "jumlah_sampah_tahunan", "jumlah_sampah_ton_per_tahun", "is_banjir", "kategori_intensitas_banjir",
]

# Annual rainfall bands: (label, upper bound exclusive); the last band is open.
RAIN_BANDS = [
    ("Rendah (<1500mm)", 1500.0),
    ("Sedang (1500-2500mm)", 2500.0),
    ("Tinggi (2500-4000mm)", 4000.0),
    ("Sangat Tinggi (>4000mm)", None),
]

# Flood-frequency bands: label for a missing count, for zero, then (label, upper bound inclusive).
FLOOD_BAND_NULL = "Data Null"
FLOOD_BAND_ZERO = "1 - Tidak Ada Banjir"
FLOOD_BANDS = [
    ("2 - Frekuensi Rendah (1-3x)", 3.0),
    ("3 - Frekuensi Sedang (4-10x)", 10.0),
    ("4 - Frekuensi Tinggi (>10x)", None),
]

# Number of regions the region dimension is expected to hold (checked by the validation report).
EXPECTED_REGIONS = 514

# Modelling window and columns.
MODEL_YEARS = (2015, 2023)
CHECK_YEARS = (2012, 2023)
GAP_YEARS = (2008, 2026)
PANEL_SOURCES = ["flood", "weather", "impact", "waste"]
# Weather figures up to 2023 were published from what had landed before this time.
WEATHER_FREEZE = "2024-02-01 00:00:00"
IDENTITY_COLUMNS = ["kode_kemendagri", "nama_clean", "tahun", "lat", "lon"]
FEATURE_COLUMNS = [
    "jumlah_banjir",
    "jumlah_kejadian_bnpb",
    "rasio_banjir_per_hujan",
    "total_hujan_tahunan_mm",
    "rainy_days",
    "total_hari_hujan_ekstrem",
    "max_hujan_harian_mm",
    "rain_intensity_mm_per_hour_avg",
    "avg_kelembaban_tanah",
    "et0_fao_evapotranspiration_mm_avg",
    "jumlah_sampah_ton_per_tahun",
]
# Direction of each feature in the vulnerability score: +1 raises risk, -1 lowers it.
RISK_DIRECTIONS = {
    "jumlah_banjir": 1,
    "jumlah_kejadian_bnpb": 1,
    "rasio_banjir_per_hujan": 1,
    "total_hujan_tahunan_mm": 1,
    "rainy_days": 1,
    "total_hari_hujan_ekstrem": 1,
    "max_hujan_harian_mm": 1,
    "rain_intensity_mm_per_hour_avg": 1,
    "avg_kelembaban_tanah": 1,
    "et0_fao_evapotranspiration_mm_avg": -1,
    "jumlah_sampah_ton_per_tahun": 1,
}

# Vulnerability tiers, lowest first, with their map colours and descriptions.
TIER_LABELS = ["Rendah", "Sedang", "Tinggi"]
TIER_COLORS = {"Rendah": "#FEE8C8", "Sedang": "#FDBB84", "Tinggi": "#E34A33"}
TIER_DESCRIPTIONS = {
    "Rendah": "Kerentanan relatif rendah berdasarkan kombinasi banjir, hujan ekstrem, dan sampah.",
    "Sedang": "Kerentanan menengah dengan beberapa indikator risiko meningkat.",
    "Tinggi": "Kerentanan tinggi dengan kombinasi histori banjir, tekanan cuaca, dan sampah lebih berat.",
}
KMEANS_K = 3
KMEANS_SEED = 42
KMEANS_STARTS = 20
KMEANS_MAX_ITER = 300

# Weather request window and file naming.
FETCH_WINDOW = ("2012-01", "2025-12")
WEATHER_LANDING_PREFIX = "landing/weather/"

# Waste unit eras used to expose the yearly versus daily unit anomaly.
WASTE_ERA_ANNUAL = "ton/tahun (2015-2017)"
WASTE_ERA_DAILY = "ton/hari (lainnya)"

# Housing-damage weights of the loss estimate.
HOUSING_LOSS_WEIGHTS = {
    "Rumah Rusak Berat": 60,
    "Rumah Rusak Sedang": 30,
    "Rumah Rusak Ringan": 15,
    "Rumah Terendam": 1,
}

# Workbook sheet names are limited to this many characters.
BUNDLE_NAME_LIMIT = 31
