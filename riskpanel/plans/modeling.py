"""Published modelling jobs: model frame, z-scores, score, tiers, summaries, metrics, PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel import presets
from riskpanel.operators import hazard, kmeans, metrics, model
from riskpanel.operators.profile import preview_rows
from riskpanel.plans.build import PanelBuild
from riskpanel.session import materialize


def _model_rows(b: PanelBuild) -> DataFrame:
    """Model rows with a stable ``row_id``, written once per set of inputs."""
    return b.stage("model_rows", lambda: model.with_row_id(model.model_frame(b.feature_panel)))


def _tier_model(spark: SparkSession, root: str, starts: int = presets.KMEANS_STARTS) -> model.TierModel:
    return model.TierModel(rows=_model_rows(PanelBuild(spark, root)), starts=starts)


def _tier_rows(spark: SparkSession, root: str) -> tuple[DataFrame, list[str], list[str]]:
    """The tier fit's rows (z columns, score, cluster, label, colour), written once per set of inputs."""
    b = PanelBuild(spark, root)
    tm = model.TierModel(rows=_model_rows(b))
    name = f"tiers_k{tm.k}_s{tm.starts}_seed{tm.seed}"
    return b.stage(name, tm.tiers), tm.features, tm.zfeatures


def model_frame(spark: SparkSession, root: str) -> DataFrame:
    """Region-years 2015-2023 with identity and the eleven model features (nulls kept)."""
    return model.model_frame(PanelBuild(spark, root).feature_panel)


def _z_points(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Written model rows with their z-scores, and the z column names."""
    frame = _model_rows(PanelBuild(spark, root))
    return model.standardize(frame, model.feature_stats(frame)), [model.zcol(f) for f in presets.FEATURE_COLUMNS]


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Median-filled z-score of every model feature over the whole model frame."""
    z, zf = _z_points(spark, root)
    return z.select("kode_kemendagri", "tahun", *zf)


def vulnerability_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the direction-signed z-scores of each model row."""
    z, _ = _z_points(spark, root)
    return z.select("kode_kemendagri", "nama_clean", "tahun", model.vulnerability_score().alias("skor_kerentanan"))


def vulnerability_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Model rows with k-means cluster (k = 3, best of 20 starts), score, tier label and colour.

    One run also writes the region summary and the tier profile of the same fit.
    """
    tier_region_summary(spark, root)
    tier_profile(spark, root)
    tiers, features, _ = _tier_rows(spark, root)
    cols = presets.IDENTITY_COLUMNS + features + ["cluster_id_raw", "skor_kerentanan", "cluster_label",
                                                   "cluster_color"]
    return tiers.select(*[F.col(c) for c in cols])


def tier_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows of the yearly tier table, by region and year."""
    return preview_rows(vulnerability_tiers(spark, root), ["kode_kemendagri", "tahun", "jumlah_sampah_ton_per_tahun"])


def vulnerability_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of neighbouring regions with high or low vulnerability, and regions unlike their neighbours."""
    return hazard.hotspots(tier_region_summary(spark, root))


def impact_gap_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """How far a region's score and rank depend on reading missing disaster impact as typical or as none."""
    return model.gap_sensitivity(_model_rows(PanelBuild(spark, root)))


def tier_region_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per region over its tiered years: mean score, raw means and dominant tier."""
    tiers, _, _ = _tier_rows(spark, root)
    return PanelBuild(spark, root).stage("tier_region_summary", lambda: model.region_summary(tiers))


def tier_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per tier: size, mean score, mean raw features, colour, overall silhouette, description."""
    tiers, _, zf = _tier_rows(spark, root)
    return PanelBuild(spark, root).stage(
        "tier_profile", lambda: model.tier_profile(tiers, metrics.silhouette(tiers, zf, ["cluster_id_raw"])[0]))


def tier_fit(spark: SparkSession, root: str) -> DataFrame:
    """The stored fit: median, mean and deviation of each feature, and the tiers' centers."""
    b = PanelBuild(spark, root)
    return b.stage("tier_fit", lambda: model.tier_fit(_tier_rows(spark, root)[0], model.feature_stats(_model_rows(b))))


def tier_new_years(spark: SparkSession, root: str, fit_dir: str | None = None) -> DataFrame:
    """Region-years after the modelling window in the tiers of the stored fit, which isn't fitted anew.

    ``fit_dir`` names a folder with an earlier written :func:`tier_fit`, for tables that have changed since.
    """
    b = PanelBuild(spark, root)
    later = model.model_frame(b.feature_panel, years=(presets.MODEL_YEARS[1] + 1, 9999))
    if fit_dir:
        return model.place_in_tiers(later, spark.read.parquet(fit_dir))
    return b.stage("tier_new_years", lambda: model.place_in_tiers(later, tier_fit(spark, root)))


def kmeans_centroids(spark: SparkSession, root: str) -> DataFrame:
    """The tier fit's centroids in z-space with sizes and within-cluster sums of squares."""
    tiers, _, zf = _tier_rows(spark, root)
    return model.centroids(tiers, zf)


def tier_z_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean z-score per tier and feature, long form."""
    tiers, features, _ = _tier_rows(spark, root)
    return model.tier_z_profile(tiers, features)


def dominant_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Regions per dominant tier over the modelling years."""
    return model.dominant_tier_counts(model.region_summary(_tier_rows(spark, root)[0]))


def k_sweep_metrics(spark: SparkSession, root: str, ks=range(2, 9), starts: int = presets.KMEANS_STARTS) -> DataFrame:
    """Inertia, silhouette, Calinski-Harabasz and Davies-Bouldin of the best fit per k, plus k = 1.

    All (k, start) fits advance together, one Spark pass per iteration; the
    silhouettes of all k come from one block-pair pass.
    """
    z, zf = _z_points(spark, root)
    ks = list(ks)
    best = kmeans.best_per_k(kmeans.fit_many(z, zf, ks, starts, presets.KMEANS_SEED, presets.KMEANS_MAX_ITER))
    labelled = z
    for k in ks:
        if k in best:
            labelled = labelled.withColumn(f"lab_{k}", kmeans.nearest_center(zf, best[k].centers))
    labs = [f"lab_{k}" for k in ks if k in best]
    labelled = materialize(labelled.select("row_id", *zf, *labs), "sweep-labels")  # so that the nearest centers are found once
    sil = dict(zip(labs, metrics.silhouette(labelled, zf, labs))) if labs else {}
    rows = [(1, metrics.total_sum_of_squares(z, zf), None, None, None)]
    for k in ks:
        if k not in best:  # every start left a cluster empty, as with fewer distinct rows than clusters
            rows.append((k, None, None, None, None))
            continue
        # A converged fit's centers are its cluster means, so the scores follow from its sums.
        m = best[k]
        sc = metrics.scores_from_parts(m.sizes, m.inertia, m.dist_sums, m.centers)
        rows.append((k, float(sc["inertia"]), sil.get(f"lab_{k}"), sc["calinski_harabasz"], sc["davies_bouldin"]))
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double, calinski_harabasz double, "
                                       "davies_bouldin double")


def _band_points(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    z, zf = _z_points(spark, root)
    return model.band_groups(z), zf


def band_cluster_quality(spark: SparkSession, root: str) -> DataFrame:
    """How well the flood-frequency bands separate the model rows in z-space."""
    pts, zf = _band_points(spark, root)
    sc = metrics.cluster_scores(pts, zf, "band")
    sil = metrics.silhouette(pts, zf, ["band"])[0]
    return spark.createDataFrame(
        [(int(sc["n"]), int(sc["k"]), float(sc["inertia"]), sil, sc["calinski_harabasz"], sc["davies_bouldin"])],
        "n long, k int, inertia double, silhouette double, calinski_harabasz double, davies_bouldin double")


def band_silhouette_approx(spark: SparkSession, root: str, fraction: float = 0.5) -> DataFrame:
    """Mean silhouette of the flood-band grouping from a seeded sample of scored rows."""
    pts, zf = _band_points(spark, root)
    r = metrics.silhouette_sampled(pts, zf, "band", fraction)
    return spark.createDataFrame([(r["silhouette"], r["rows_scored"], r["exact"])],
                                 "silhouette double, rows_scored long, exact boolean")


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each model row's z vector on the first two principal components."""
    pts, zf = _z_points(spark, root)
    comps, _, _ = model.pca(pts, zf, 2)
    return model.pca_projection(pts, zf, comps).select("kode_kemendagri", "tahun", "pc1", "pc2")


def pca_variance(spark: SparkSession, root: str) -> DataFrame:
    """Variance explained by the first two principal components of the z-scores."""
    pts, zf = _z_points(spark, root)
    _, vals, trace = model.pca(pts, zf, 2)
    rows = [(i + 1, float(v), float(v / trace) if trace else None) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "component int, explained_variance double, explained_variance_ratio double")
