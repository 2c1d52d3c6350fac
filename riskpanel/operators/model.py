"""Vulnerability model: model frame, z-scores, score, k-means tiers and their summaries.

The model frame is one row per panel region-year in the modelling window, so
its size follows the region list and the year span, not the raw fact volume.
Statistics that parameterise the model (11 medians, means and deviations; k
centers; k tier means) are the only values that reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel import presets
from riskpanel.functions.codes import display_name, pad_code
from riskpanel.functions.measures import finite_or_null, frequency_band, label_lookup
from riskpanel.operators import kmeans
from riskpanel.operators.quality import check_columns
from riskpanel.session import materialize


def zcol(feature: str) -> str:
    return f"z_{feature}"


def model_frame(panel: DataFrame, features=presets.FEATURE_COLUMNS, identity=presets.IDENTITY_COLUMNS,
                years=presets.MODEL_YEARS) -> DataFrame:
    """Region-years of the modelling window with identity and numeric feature columns.

    Fails before anything else when a required column is absent.
    """
    check_columns(panel, list(identity) + list(features))
    rows = panel.where(F.col("tahun").between(*years))
    return rows.select(
        pad_code("kode_kemendagri").alias("kode_kemendagri"), "nama_clean",
        F.col("tahun").cast("int").alias("tahun"), F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
        *[finite_or_null(F.col(f)).alias(f) for f in features])


def feature_stats(frame: DataFrame, features=presets.FEATURE_COLUMNS) -> dict[str, dict[str, float]]:
    """Median of each feature, then mean and population deviation after median filling.

    Two small aggregates; an all-null feature is an error naming it.
    """
    med_row = frame.agg(*[F.median(f).alias(f) for f in features]).first()
    empty = [f for f in features if med_row[f] is None]
    if empty:
        raise ValueError(f"features without any value: {empty}")
    filled = frame.select(*[F.coalesce(F.col(f), F.lit(float(med_row[f]))).alias(f) for f in features])
    mom = filled.agg(*[e for f in features for e in (F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}"))]).first()
    return {f: {"median": float(med_row[f]), "mean": float(mom[f"m_{f}"]), "std": float(mom[f"s_{f}"])}
            for f in features}


def standardize(frame: DataFrame, stats: dict[str, dict[str, float]], features=presets.FEATURE_COLUMNS) -> DataFrame:
    """Adds ``z_<feature>``: median-filled value minus mean over population deviation (0 if constant)."""
    cols = {}
    for f in features:
        s = stats[f]
        filled = F.coalesce(F.col(f), F.lit(s["median"]))
        cols[zcol(f)] = F.lit(0.0) if s["std"] == 0 else (filled - F.lit(s["mean"])) / F.lit(s["std"])
    return frame.withColumns(cols)


def vulnerability_score(features=presets.FEATURE_COLUMNS, directions=presets.RISK_DIRECTIONS) -> Column:
    """Mean of direction-signed z-scores."""
    total = None
    for f in features:
        term = F.col(zcol(f)) * F.lit(float(directions.get(f, 1)))
        total = term if total is None else total + term
    return total / F.lit(float(len(features)))


def with_row_id(frame: DataFrame) -> DataFrame:
    """Adds ``row_id``, which follows from a row's region and year, whatever the partitioning.

    Rows that share both (a year with waste in two units) are told apart by their features, waste first.
    """
    keys, rest = ["kode_kemendagri", "nama_clean", "tahun"], [f for f in reversed(presets.FEATURE_COLUMNS) if f in frame.columns]
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*rest))
    return frame.withColumn("row_id", F.xxhash64(*keys, number))


def gap_sensitivity(frame: DataFrame, feature: str = "jumlah_kejadian_bnpb") -> DataFrame:
    """Each region's mean score and rank with the gaps of ``feature`` filled by its median, and with gaps taken as 0.

    Ranks count the regions whose score is higher by more than 1e-9.  There are as many rows as region codes, so
    ranking them takes one small window.
    """
    by_median = standardize(frame, feature_stats(frame)).withColumn("median", vulnerability_score())
    zero = feature_stats(frame.fillna(0.0, [feature]), [feature])[feature]
    other_z = (F.coalesce(feature, F.lit(0.0)) - zero["mean"]) / zero["std"] if zero["std"] else F.lit(0.0)
    change = (other_z - F.col(zcol(feature))) * float(presets.RISK_DIRECTIONS[feature]) / len(presets.FEATURE_COLUMNS)
    means = by_median.withColumn("zero", F.col("median") + change).groupBy("kode_kemendagri").agg(
        F.count("*").alias("years"), F.count_if(F.col(feature).isNull()).alias("gap_years"), F.avg("median").alias("score_median"), F.avg("zero").alias("score_zero"))
    ranks = [F.expr(f"1 + count(*) over (order by score_{kind} range between 1e-9D following and unbounded following)").alias(f"rank_{kind}") for kind in ("median", "zero")]
    return means.select("*", *ranks)


def stable_points(df: DataFrame) -> DataFrame:
    """The frame with its ``row_id``, written once to the shared folder so that every later pass sees the same rows."""
    return materialize(with_row_id(df), "model-rows")


class TierModel:
    """The tiering fit: standardized, scored, checkpointed model rows and their k-means partition."""

    def __init__(self, panel: DataFrame | None = None, k: int = presets.KMEANS_K,
                 starts: int = presets.KMEANS_STARTS, seed: int = presets.KMEANS_SEED,
                 max_iter: int = presets.KMEANS_MAX_ITER, features=presets.FEATURE_COLUMNS,
                 rows: DataFrame | None = None):
        self.features = list(features)
        self.zfeatures = [zcol(f) for f in self.features]
        # The model rows are written once (or passed in already written with a
        # row_id): the statistics and every later pass read them instead of
        # recomputing the panel from the raw tables.
        frame = rows if rows is not None else stable_points(model_frame(panel, self.features))
        self.stats = feature_stats(frame, self.features)
        self.points = standardize(frame, self.stats, self.features).withColumn(
            "skor_kerentanan", vulnerability_score(self.features))
        self.k, self.starts, self.seed, self.max_iter = k, starts, seed, max_iter
        self._fit = None

    @property
    def fit(self) -> kmeans.KMeansModel:
        if self._fit is None:
            models = kmeans.fit_many(self.points, self.zfeatures, [self.k], self.starts, self.seed, self.max_iter)
            best = kmeans.best_per_k(models)
            if self.k not in best:
                raise RuntimeError(f"no start gave {self.k} non-empty clusters")
            self._fit = best[self.k]
        return self._fit

    def clustered(self) -> DataFrame:
        """Model rows with ``cluster_id_raw`` from the best fit."""
        return self.points.withColumn("cluster_id_raw", kmeans.nearest_center(self.zfeatures, self.fit.centers))

    def tier_names(self, clustered: DataFrame) -> dict[int, str]:
        """Cluster id to tier label by ascending mean score (ties: smaller id)."""
        means = clustered.groupBy("cluster_id_raw").agg(F.avg("skor_kerentanan").alias("m")).collect()
        order = sorted(((r["m"], r["cluster_id_raw"]) for r in means), key=lambda t: (t[0], t[1]))
        labels = presets.TIER_LABELS
        if len(order) > len(labels):
            raise ValueError("more clusters than tier labels")
        return {cid: labels[i] for i, (_, cid) in enumerate(order)}

    def tiers(self) -> DataFrame:
        """Yearly tier table: 16 model columns, cluster id, score, tier label and colour."""
        c = self.clustered()
        names = self.tier_names(c)
        label = label_lookup("cluster_id_raw", names)
        return c.withColumn("cluster_label", label).withColumn(
            "cluster_color", label_lookup("cluster_label", presets.TIER_COLORS))

    def tier_columns(self) -> list[str]:
        return presets.IDENTITY_COLUMNS + self.features + ["cluster_id_raw", "skor_kerentanan", "cluster_label",
                                                            "cluster_color"]


def tier_fit(tiers: DataFrame, stats: dict[str, dict[str, float]], features=presets.FEATURE_COLUMNS) -> DataFrame:
    """The fit as a table, one row per feature: median, mean, deviation and each tier's mean z, lowest tier first."""
    means = {r["cluster_label"]: r for r in tiers.groupBy("cluster_label").agg(*[F.avg(zcol(f)).alias(f) for f in features]).collect()}
    rows = [(f, *(stats[f][m] for m in ("median", "mean", "std")), [means[t][f] for t in presets.TIER_LABELS]) for f in features]
    return tiers.sparkSession.createDataFrame(rows, "feature string, median double, mean double, std double, centers array<double>")


def place_in_tiers(frame: DataFrame, fit: DataFrame) -> DataFrame:
    """Scores rows with a stored fit (see :func:`tier_fit`) and gives each the nearest tier; rows don't affect each other."""
    stored = {r["feature"]: r for r in fit.collect()}  # one row per feature
    features = [f for f in presets.FEATURE_COLUMNS if f in stored]
    distances = []
    for i in range(len(presets.TIER_LABELS)):
        squares = sum((F.pow(F.col(zcol(f)) - F.lit(stored[f]["centers"][i]), 2.0) for f in features), F.lit(0.0))
        distances.append(F.struct(F.sqrt(squares).alias("distance"), F.lit(i + 1).alias("tier")))
    labels = F.array(*map(F.lit, presets.TIER_LABELS))
    placed = standardize(frame, stored, features).withColumn("nearest", F.array_min(F.array(*distances)))
    return placed.select(
        "kode_kemendagri", "nama_clean", "tahun", sum((F.col(f).isNull().cast("int") for f in features), F.lit(0)).alias("filled_features"),
        vulnerability_score(features).alias("skor_kerentanan"), F.element_at(labels, F.col("nearest.tier")).alias("cluster_label"), "nearest.distance",
    ).withColumn("cluster_color", label_lookup("cluster_label", presets.TIER_COLORS)).select(
        "kode_kemendagri", "nama_clean", "tahun", "filled_features", "skor_kerentanan", "cluster_label", "cluster_color", "distance")


def tier_ordinal(label: Column) -> Column:
    return F.array_position(F.array(*[F.lit(t) for t in presets.TIER_LABELS]), label)


def region_summary(tiers: DataFrame) -> DataFrame:
    """Per region: mean score, mean raw floods, extreme-rain days and waste, dominant tier.

    The dominant tier is the mode of the tier ordinal with ties to the lowest tier.
    """
    keys = ["kode_kemendagri", "nama_clean", "lat", "lon"]
    rows = tiers
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    labels = F.array(*[F.lit(t) for t in presets.TIER_LABELS])
    agg = rows.groupBy(*keys).agg(
        F.avg("skor_kerentanan").alias("skor_kerentanan_rata2"),
        F.avg("jumlah_banjir").alias("avg_jumlah_banjir"),
        F.avg("total_hari_hujan_ekstrem").alias("avg_total_hari_hujan_ekstrem"),
        F.avg("jumlah_sampah_ton_per_tahun").alias("avg_jumlah_sampah_ton_per_tahun"),
        F.mode(tier_ordinal(F.col("cluster_label")), deterministic=True).alias("_ord"),
    )
    dominant = F.coalesce(F.element_at(labels, F.col("_ord").cast("int")), F.lit(presets.TIER_LABELS[0]))
    return agg.withColumn("cluster_label", dominant).select(
        *keys, "skor_kerentanan_rata2", "avg_jumlah_banjir", "avg_total_hari_hujan_ekstrem",
        "avg_jumlah_sampah_ton_per_tahun", "cluster_label", F.col("cluster_label").alias("cluster_dominan"),
        label_lookup("cluster_label", presets.TIER_COLORS).alias("cluster_color"),
    ).orderBy(F.col("skor_kerentanan_rata2").desc_nulls_last(), "kode_kemendagri")


def tier_profile(tiers: DataFrame, silhouette: float | None) -> DataFrame:
    """Per tier: size, mean score, mean raw features, colour, overall silhouette, description."""
    agg = tiers.groupBy("cluster_label").agg(
        F.count(F.lit(1)).alias("jumlah_observasi"),
        F.avg("skor_kerentanan").alias("avg_skor_kerentanan"),
        F.avg("jumlah_banjir").alias("avg_jumlah_banjir"),
        F.avg("jumlah_kejadian_bnpb").alias("avg_jumlah_kejadian_bnpb"),
        F.avg("total_hujan_tahunan_mm").alias("avg_total_hujan_tahunan_mm"),
        F.avg("total_hari_hujan_ekstrem").alias("avg_total_hari_hujan_ekstrem"),
        F.avg("max_hujan_harian_mm").alias("avg_max_hujan_harian_mm"),
        F.avg("avg_kelembaban_tanah").alias("avg_kelembaban_tanah"),
        F.avg("et0_fao_evapotranspiration_mm_avg").alias("avg_et0"),
        F.avg("jumlah_sampah_ton_per_tahun").alias("avg_jumlah_sampah_ton_per_tahun"),
    )
    return agg.withColumns({
        "cluster_color": label_lookup("cluster_label", presets.TIER_COLORS),
        "silhouette_score": F.lit(silhouette).cast("double"),
        "interpretasi": label_lookup("cluster_label", presets.TIER_DESCRIPTIONS),
    }).orderBy(tier_ordinal(F.col("cluster_label")))


def centroids(tiers: DataFrame, zfeatures: list[str]) -> DataFrame:
    """Per cluster: size, within-cluster sum of squares and mean z vector (feature order)."""
    means = tiers.groupBy("cluster_id_raw").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(z).alias(z) for z in zfeatures],
        *[(F.var_pop(z) * F.count(F.lit(1))).alias(f"ss_{z}") for z in zfeatures])
    inertia = sum((F.col(f"ss_{z}") for z in zfeatures), F.lit(0.0))
    return means.select(F.col("cluster_id_raw").cast("int").alias("cluster_id"), F.col("size").cast("long"),
                        inertia.alias("inertia"), F.array(*[F.col(z) for z in zfeatures]).alias("centroid"))


def tier_z_profile(tiers: DataFrame, features: list[str]) -> DataFrame:
    """Mean z-score of each feature per tier, long form, with a display name."""
    per = tiers.groupBy("cluster_label").agg(*[F.avg(zcol(f)).alias(f) for f in features])
    long = per.select("cluster_label", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("feature_order"), F.col(f).alias("mean_z"))
        for i, f in enumerate(features)])))
    return long.select("cluster_label", tier_ordinal(F.col("cluster_label")).cast("int").alias("tier_order"),
                       "feature", "feature_order", display_name(F.col("feature")).alias("feature_label"), "mean_z")


def dominant_tier_counts(summary: DataFrame) -> DataFrame:
    """Regions per dominant tier, in tier order, absent tiers with 0."""
    counts = summary.groupBy("cluster_dominan").agg(F.count(F.lit(1)).alias("regions"))
    spark = summary.sparkSession
    tiers = spark.createDataFrame([(t, i + 1, presets.TIER_COLORS[t]) for i, t in enumerate(presets.TIER_LABELS)],
                                  "cluster_dominan string, tier_order int, cluster_color string")
    return tiers.join(counts, "cluster_dominan", "left").select(
        "cluster_dominan", "tier_order", F.coalesce(F.col("regions"), F.lit(0)).cast("long").alias("regions"),
        "cluster_color").orderBy("tier_order")


def pca(points: DataFrame, zfeatures: list[str], components: int = 2) -> tuple[np.ndarray, np.ndarray, float]:
    """Top principal components of the z vectors: (loadings, eigenvalues, trace).

    The covariance matrix (divisor n - 1, centred) is one aggregate of
    feature-count size; its eigen-decomposition runs on the driver.  Each
    component's sign makes its largest-magnitude loading positive.
    """
    d = len(zfeatures)
    exprs = [F.covar_samp(zfeatures[i], zfeatures[j]).alias(f"c_{i}_{j}") for i in range(d) for j in range(i, d)]
    row = points.agg(*exprs).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"c_{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = vecs[:, :components].T.copy()
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    return comps, vals[:components], float(np.trace(cov))


def pca_projection(points: DataFrame, zfeatures: list[str], comps: np.ndarray) -> DataFrame:
    """Centred z vectors projected on the components, as ``pc1``, ``pc2``..."""
    means = points.agg(*[F.avg(z).alias(z) for z in zfeatures]).first()
    cols = {}
    for i, comp in enumerate(comps):
        expr = None
        for z, w in zip(zfeatures, comp):
            term = (F.col(z) - F.lit(float(means[z]))) * F.lit(float(w))
            expr = term if expr is None else expr + term
        cols[f"pc{i + 1}"] = expr
    return points.withColumns(cols)


def band_groups(points: DataFrame) -> DataFrame:
    """Model rows grouped by the flood-frequency band of their raw flood count."""
    return points.withColumn("band", frequency_band("jumlah_banjir"))


def rank_within(df: DataFrame, group: str, order: Column) -> Column:
    return F.dense_rank().over(Window.partitionBy(group).orderBy(order))
