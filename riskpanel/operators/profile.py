"""Profiles of the panel: shares, histograms, densities, moments, box plots and missingness.

Charts of an exploratory notebook become the tables each one draws.  Only
results sized by a parameter or by the column count (bin edges, a bandwidth,
a 43 x 43 distance matrix) ever reach the driver; every per-row computation
is a Spark aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.functions.measures import unit_era


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def zero_null_share(df: DataFrame, column: str = "jumlah_banjir") -> DataFrame:
    """Rows, rows with a zero value and rows with no value, as counts and percentages."""
    c = _q(column)
    total = F.count(F.lit(1))
    agg = df.agg(total.alias("total_rows"), F.count_if(c == 0).alias("zero_rows"),
                 F.count_if(c.isNull()).alias("null_rows"))

    def pct(n: str) -> Column:
        return F.when(F.col("total_rows") > 0, F.col(n) * 100.0 / F.col("total_rows"))

    return agg.select("total_rows", "zero_rows", pct("zero_rows").alias("zero_pct"), "null_rows",
                      pct("null_rows").alias("null_pct"))


def histogram(df: DataFrame, column: str = "jumlah_banjir", bins: int = 30) -> DataFrame:
    """Equal-width bins over all non-null values and over positive values.

    Bin i covers [lo + (i-1)w, lo + iw); the last bin also holds the maximum.  When
    all values are equal the range is widened by 0.5 on each side.  Empty bins
    are listed with count 0; an empty subset gives no rows.
    """
    v = _q(column).cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    subsets = values.select(F.explode(F.array(
        F.lit("all"), F.when(F.col("v") > 0, F.lit("positive")))).alias("subset"), "v").where(
        F.col("subset").isNotNull())
    stats = subsets.groupBy("subset").agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    stats = stats.select(
        "subset",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mn") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    edges = stats.select("subset", "lo", "hi", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    edges = edges.withColumns({"lower": F.col("lo") + (F.col("bin") - 1) * F.col("w"),
                               "upper": F.col("lo") + F.col("bin") * F.col("w")})
    # Assign each value to a bin; the subset stats are one row per subset (two rows in all).
    assigned = subsets.join(F.broadcast(stats), "subset")
    guess = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1
    assigned = assigned.withColumn("b", guess)

    def lower_of(b: Column) -> Column:
        return F.col("lo") + (b - 1) * F.col("w")

    assigned = assigned.withColumn("b", F.when(F.col("v") < lower_of(F.col("b")), F.col("b") - 1).when(
        F.col("v") >= lower_of(F.col("b") + 1), F.col("b") + 1).otherwise(F.col("b")))
    assigned = assigned.withColumn("b", F.least(F.greatest(F.col("b"), F.lit(1)), F.lit(bins)))
    counts = assigned.groupBy("subset", F.col("b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return edges.join(counts, ["subset", "bin"], "left").select(
        "subset", F.col("bin").cast("int").alias("bin"), "lower", "upper",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def density_curve(df: DataFrame, column: str = "jumlah_banjir", points: int = 200) -> DataFrame:
    """Gaussian kernel density of the positive values on an evenly spaced grid.

    Bandwidth is the sample deviation times n^(-1/5).  Each distinct value adds its
    weighted kernel to every grid point (a generator over the grid parameter, no
    join), and the grid sums are one aggregate.
    """
    spark = df.sparkSession
    vals = df.select(_q(column).cast("double").alias("v")).where(F.col("v") > 0)
    s = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo"),
                 F.max("v").alias("hi")).first()
    n, sd, lo, hi = s["n"], s["sd"], s["lo"], s["hi"]
    empty = spark.createDataFrame([], "point int, x double, density double")
    if n is None or n < 2 or sd is None or sd == 0:
        return empty
    h = sd * n ** (-0.2)
    if h == 0:
        return empty
    step = (hi - lo) / (points - 1)
    grid_x = F.when(F.col("point") == points, F.lit(hi)).otherwise(F.lit(lo) + (F.col("point") - 1) * F.lit(step))
    vc = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    contrib = vc.select("v", "c", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")).withColumn(
        "x", grid_x)
    k = F.col("c") * F.exp(-((F.col("x") - F.col("v")) ** 2) / (2 * h * h))
    norm = n * h * math.sqrt(2 * math.pi)
    return contrib.groupBy("point", "x").agg((F.sum(k) / norm).alias("density")).select(
        F.col("point").cast("int").alias("point"), "x", "density")


def skewness(df: DataFrame, columns: list[str]) -> DataFrame:
    """Bias-corrected sample skewness per column; 0 for a constant, null below 3 values."""
    present = [c for c in columns if c in df.columns]
    exprs = []
    for c in present:
        x = _q(c).cast("double")
        n = F.count(x)
        g1 = F.skewness(x)
        val = F.when(n < 3, F.lit(None).cast("double")).when(F.var_pop(x) == 0, F.lit(0.0)).otherwise(
            g1 * F.sqrt(n * (n - 1)) / (n - 2))
        exprs.append((c, [n.cast("long"), val]))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                               F.col(f"s{i}").alias("skewness")) for i, (c, _) in enumerate(exprs)])
    one = df.agg(*[e for i, (_, (n, val)) in enumerate(exprs) for e in (n.alias(f"n{i}"), val.alias(f"s{i}"))])
    return one.select(F.inline(cells))


def box_stats(df: DataFrame, value: str, groups: list[str]) -> DataFrame:
    """Quartiles (linear interpolation), IQR, whiskers within 1.5 IQR and outlier count per group."""
    v = df.select(*[_q(g) for g in groups], _q(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    q = v.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"),
                               F.percentile("v", [0.25, 0.5, 0.75]).alias("qs"))
    q = q.select(*groups, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                 F.col("qs")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    # A value outside the fences is outside the whiskers, so one pass gives all three.
    j = v.join(q, groups)
    out = j.groupBy(*groups, "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"),
    )
    return out.select(*groups, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "iqr", "whisker_low",
                      "whisker_high", F.col("outliers").cast("long").alias("outliers"))


def waste_box_stats(panel: DataFrame) -> DataFrame:
    """Box statistics of raw waste per year and unit era."""
    d = panel.select("tahun", unit_era("tahun").alias("kelompok_satuan"), "jumlah_sampah_tahunan")
    return box_stats(d, "jumlah_sampah_tahunan", ["tahun", "kelompok_satuan"])


def null_mask(df: DataFrame) -> Column:
    """One character per column, '1' where the value is null."""
    return F.concat(*[F.when(_q(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in df.columns])


def null_patterns(df: DataFrame) -> DataFrame:
    """Rows per pattern of missing columns."""
    return df.select(null_mask(df).alias("pattern")).groupBy("pattern").agg(F.count(F.lit(1)).alias("rows"))


def null_similarity(df: DataFrame) -> DataFrame:
    """Mismatch count and Euclidean distance between every two columns' null masks.

    Computed from the distinct missingness patterns: each pattern adds its row
    count to every pair of column positions (i < j) it differs on.  Pairs are
    generated by two ``sequence`` explodes and named through one array lookup.
    """
    cols = df.columns
    n = len(cols)
    names = F.array(*[F.lit(c) for c in cols])
    pats = null_patterns(df)
    ex = pats.select("pattern", "rows", F.explode(F.sequence(F.lit(1), F.lit(n - 1))).alias("i"))
    ex = ex.select("pattern", "rows", "i", F.explode(F.sequence(F.col("i") + 1, F.lit(n))).alias("j"))
    diff = F.substring(F.col("pattern"), F.col("i"), 1) != F.substring(F.col("pattern"), F.col("j"), 1)
    per_pair = ex.groupBy("i", "j").agg(
        F.sum(F.when(diff, F.col("rows")).otherwise(F.lit(0))).cast("long").alias("mismatches"))
    return per_pair.select(
        F.element_at(names, F.col("i")).alias("column_a"), F.element_at(names, F.col("j")).alias("column_b"),
        "mismatches", F.sqrt(F.col("mismatches").cast("double")).alias("distance"))


def average_linkage_order(columns: list[str], distance: dict[tuple[str, str], float]) -> list[dict]:
    """Average-linkage merge steps over a small (columns x columns) distance matrix."""
    clusters = {i: [c] for i, c in enumerate(columns)}
    size = {i: 1 for i in clusters}
    d = {}
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if i < j:
                d[(i, j)] = distance.get((a, b), distance.get((b, a), 0.0))
    steps, next_id = [], len(columns)
    while len(clusters) > 1:
        (i, j), dist = min(d.items(), key=lambda kv: (kv[1], kv[0]))
        members = clusters[i] + clusters[j]
        steps.append({"step": len(steps) + 1, "cluster_a": i, "cluster_b": j, "merged": next_id,
                      "distance": float(dist), "size": len(members), "columns": members})
        new = {}
        for m in clusters:
            if m in (i, j):
                continue
            dim = d[(min(i, m), max(i, m))]
            djm = d[(min(j, m), max(j, m))]
            new[m] = (dim * size[i] + djm * size[j]) / (size[i] + size[j])
        d = {k: v for k, v in d.items() if i not in k and j not in k}
        for m, v in new.items():
            d[(min(m, next_id), max(m, next_id))] = v
        clusters[next_id] = members
        size[next_id] = len(members)
        del clusters[i], clusters[j]
        next_id += 1
    return steps


def null_cluster_order(df: DataFrame) -> DataFrame:
    """Average-linkage merge order of columns by the distance of their null masks.

    The 43 x 43 distance matrix is computed on Spark; only it reaches the driver
    for the (column-count sized) linkage.
    """
    sim = null_similarity(df).collect()
    dist = {(r["column_a"], r["column_b"]): r["distance"] for r in sim}
    steps = average_linkage_order(df.columns, dist)
    spark = df.sparkSession
    schema = "step int, cluster_a int, cluster_b int, merged int, distance double, size int, columns array<string>"
    return spark.createDataFrame([(s["step"], s["cluster_a"], s["cluster_b"], s["merged"], s["distance"], s["size"],
                                   s["columns"]) for s in steps], schema)


def missing_by_group(df: DataFrame, group: str = "tahun") -> DataFrame:
    """Percentage null per (column, group), for columns that are null somewhere."""
    cols = df.columns
    per = df.groupBy(_q(group).alias("_g")).agg(*[
        (F.avg(F.when(_q(c).isNull(), 1.0).otherwise(0.0)) * 100.0).alias(f"c{i}") for i, c in enumerate(cols)])
    long = per.select("_g", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"), F.col(f"c{i}").alias("null_pct"))
        for i, c in enumerate(cols)])))
    w = Window.partitionBy("column_name")
    kept = long.withColumn("_mx", F.max("null_pct").over(w)).where(F.col("_mx") > 0)
    return kept.select("column_name", F.col("_g").alias(group), "null_pct")


def null_counts(df: DataFrame) -> DataFrame:
    """Null count per column, non-zero only, largest first then column order."""
    row = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"),
                 F.when(_q(c).isNull(), 1).otherwise(0).alias("isnull"))
        for i, c in enumerate(df.columns)])))
    counts = row.groupBy("column_name", "pos").agg(F.sum("isnull").cast("long").alias("null_count"))
    return counts.where(F.col("null_count") > 0).orderBy(F.col("null_count").desc(), "pos").select(
        "column_name", "null_count")


def pearson(a: Column, b: Column) -> tuple[Column, Column]:
    """(pairwise-complete count, Pearson r) aggregate; r is null below 2 rows or for a constant."""
    n = F.regr_count(b, a)
    sxx, syy, sxy = F.regr_sxx(b, a), F.regr_syy(b, a), F.regr_sxy(b, a)
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return n, r


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered pair of columns, each on its pairwise-complete rows.

    Each unordered pair is aggregated once; (a, b) and (b, a) share the value.
    """
    aggs = []
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            _, r = pearson(_q(a).cast("double"), _q(columns[j]).cast("double"))
            aggs.append(r.alias(f"r_{i}_{j}"))
    one = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                               F.col(f"r_{min(i, j)}_{max(i, j)}").alias("corr"))
                      for i, a in enumerate(columns) for j, b in enumerate(columns)])
    return one.select(F.inline(cells))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() in ("integer", "long", "double", "short", "byte", "float")]


def describe_numeric(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of every numeric column."""
    cols = numeric_columns(df)
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"), _q(c).cast("double").alias("v"))
        for i, c in enumerate(cols)])))
    agg = long.groupBy("column_name", "pos").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"),
        F.when(F.count("v") >= 2, F.stddev_samp("v")).alias("std"), F.min("v").alias("min"),
        F.percentile("v", [0.25, 0.5, 0.75]).alias("qs"), F.max("v").alias("max"))
    return agg.select("column_name", F.col("count").cast("long").alias("count"), "mean", "std", "min",
                      F.col("qs")[0].alias("p25"), F.col("qs")[1].alias("p50"), F.col("qs")[2].alias("p75"),
                      "max")


def table_overview(df: DataFrame, code: str = "kode_kemendagri", year: str = "tahun") -> DataFrame:
    """Rows, columns, distinct codes and year range in one row."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).cast("int").alias("columns"),
                  F.count_distinct(_q(code)).alias("regions"), F.min(year).cast("int").alias("min_tahun"),
                  F.max(year).cast("int").alias("max_tahun"))


def preview_rows(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (a bounded top-n sort per task, then a merge)."""
    return df.orderBy(*[F.col(f"`{k}`").asc_nulls_last() for k in keys]).limit(n)
