"""Customer features, standardisation, k-means segments and their profiles.

Features come from one ``groupBy('user_id').agg`` over the priced fact.  The
models see only per-user rows; the driver holds scalars, k centres and a
features x features covariance matrix, never per-user data.

K-means ends at an exact fixed point (:mod:`basketlens.operators.kmeans`).  Clusters are numbered by
descending mean ``total_orders``, so labels do not depend on the solver's order.  The fitted model is a small table:
stored, it labels new customers without a refit, and batches of them move its centres.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import unit_hash
from ..functions.lineage import cut, release
from ..functions.partitions import dealt
from .kmeans import Fit, sample_rows, settle, starting_centers, with_labels

FEATURES = ["total_orders", "total_products", "avg_basket_size", "order_gap_std", "unique_products", "total_spent"]


def customer_features(fact: DataFrame, use_price: bool = True, rows: int | None = None) -> DataFrame:
    """Per user over the line fact: distinct orders, lines, lines per order, sample std of
    days_since_prior_order over lines (0 when undefined), distinct products and spend.

    One line of each order is marked, so that lines can be added up by product and no second pass has to count the orders.
    With ``rows``, the number of lines, they are dealt by user in partitions of bounded size and shuffled no more after that.
    Without it they should come by user already, as from a table stored in buckets.
    """
    days = F.col("days_since_prior_order")
    sums = {
        "total_orders": F.when((F.col("_place") == 1) & F.col("order_id").isNotNull(), 1), "total_products": F.lit(1),
        "_n": F.when(days.isNotNull(), 1), "_sum": days, "_squares": days * days,
    }
    if use_price:
        # Money in exact cents.
        sums["total_spent"] = F.coalesce(F.col("price"), F.lit(0.0)).cast("decimal(18,2)")
    place = F.row_number().over(Window.partitionBy(*([] if rows else ["user_id"]), "order_id").orderBy("order_id"))
    lines = fact.filter(F.col("user_id").isNotNull()).withColumn("_place", place)
    if rows:
        lines = dealt(lines, "user_id", rows)
    per_product = lines.groupBy("user_id", "product_id").agg(
        *[F.sum(c).alias(name) for name, c in sums.items()], F.min(days).alias("_least"), F.max(days).alias("_most")
    )
    per_user = per_product.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in sums], F.min("_least").alias("_least"), F.max("_most").alias("_most"),
        F.count("product_id").alias("unique_products"),
    )
    n = F.col("_n")
    spread = F.greatest(F.col("_squares") - F.col("_sum") * F.col("_sum") / n, F.lit(0.0)) / (n - 1)
    cols = ["user_id", "total_orders", "total_products",
            (F.col("total_products") / F.col("total_orders")).alias("avg_basket_size"),
            F.when((n > 1) & (F.col("_least") < F.col("_most")), F.sqrt(spread)).otherwise(F.lit(0.0)).alias("order_gap_std"),
            "unique_products"]
    if use_price:
        cols.append(F.col("total_spent").cast("double").alias("total_spent"))
    return per_user.select(*cols)


def standardize(df: DataFrame, cols: list[str], prefix: str = "z_") -> DataFrame:
    """Add ``prefix + col`` = (x - mean) / population std over rows; 0 for a constant column."""
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        s = F.col(f"_s_{c}")
        out = out.withColumn(f"{prefix}{c}", F.when(s > 0, (F.col(c) - F.col(f"_m_{c}")) / s).otherwise(F.lit(0.0)))
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def scaler_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """The fitted scaler: per column (mean, population std)."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def _unscaled(width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.zeros(width), np.ones(width)


def settle_centers(data: DataFrame, cols: list[str], centers: list[list[float]]) -> list[list[float]]:
    """Move ``centers`` to a fixed point of k-means: no row changes its cluster any more.  Empty clusters disappear."""
    return settle(data, cols, [Fit(np.array(centers, float), *_unscaled(len(cols)))])[0].centers.tolist()


def kmeans_fixed_point(df: DataFrame, cols: list[str], k: int, seed: int = 42) -> tuple[DataFrame, list[list[float]]]:
    """K-means labels ``_raw`` (0..m-1) at a fixed point, and the cluster means.  Fewer distinct points than k give fewer clusters."""
    data = cut(df)
    sample = sample_rows(data, cols)
    if not len(sample):
        return data.withColumn("_raw", F.lit(0)), []
    fit = settle(data, cols, [Fit(starting_centers(sample, k, seed), *_unscaled(len(cols)))])[0]
    return with_labels(data, cols, fit, "_raw"), fit.centers.tolist()


def number_by_total_orders(labelled: DataFrame, raw: str = "_raw", out: str = "cluster") -> DataFrame:
    """Renumber clusters 0.. by descending mean total_orders (ties by the raw label)."""
    order = labelled.groupBy(raw).agg(F.avg("total_orders").alias("_mo")).collect()
    ranked = sorted(order, key=lambda r: (-r["_mo"], r[raw]))
    mapping = {r[raw]: i for i, r in enumerate(ranked)}
    expr = F.lit(None).cast("int")
    for old, new in mapping.items():
        expr = F.when(F.col(raw) == old, F.lit(new)).otherwise(expr)
    return labelled.withColumn(out, expr.cast("int")).drop(raw)


def fit_segments(features: DataFrame, cols: list[str], ks: list[int], seed: int = 42) -> list[Fit]:
    """K-means over the standardised features for each k of ``ks``, all in the same passes over ``features``."""
    scaler = scaler_stats(features, cols)
    mean, std = (np.array([scaler[c][i] or 0.0 for c in cols]) for i in (0, 1))
    blank = Fit(np.zeros((0, len(cols))), mean, std)
    sample = blank.scaled(sample_rows(features, cols))
    return settle(features, cols, [replace(blank, centers=starting_centers(sample, k, seed)) for k in ks]) if len(sample) else [blank] * len(ks)


def segment_customers(features: DataFrame, k: int = 4, seed: int = 42) -> tuple[DataFrame, Fit]:
    """Cluster users by their standardised features; returns the segment table (features + cluster) and the fitted model.

    The features are written once, and every pass reads them from there.  The model's centres are in order of cluster.
    """
    cols = [c for c in FEATURES if c in features.columns]
    data = cut(features.select("user_id", *cols))
    fit = fit_segments(data, cols, [k], seed)[0]
    orders = cols.index("total_orders")
    means = fit.centers[:, orders] * fit.std[orders] + fit.mean[orders]
    order = np.argsort(-means, kind="stable")
    fit = replace(fit, centers=fit.centers[order], sizes=tuple(np.array(fit.sizes, int)[order].tolist()))
    return with_labels(data, cols, fit, "cluster"), fit


MODEL = "cluster int, customers long, features array<string>, center array<double>, mean array<double>, std array<double>"


def model_table(spark: SparkSession, fit: Fit, cols: list[str] = FEATURES) -> DataFrame:
    """The model as a table with one row for each cluster, to be stored and read back by :func:`read_model`."""
    rows = [(i, n, cols, center, fit.mean.tolist(), fit.std.tolist()) for i, (n, center) in enumerate(zip(fit.sizes, fit.centers.tolist()))]
    return spark.createDataFrame(rows, MODEL)


def read_model(table: DataFrame) -> tuple[Fit, list[str]]:
    """The fitted model of a stored table, and its features.  It has one row for each cluster."""
    rows = table.orderBy("cluster").collect()
    if not rows:
        return Fit(np.zeros((0, len(FEATURES))), *_unscaled(len(FEATURES))), FEATURES
    fit = Fit(np.array([r.center for r in rows]), np.array(rows[0].mean), np.array(rows[0].std), sizes=tuple(r.customers for r in rows))
    return fit, list(rows[0].features)


def label_customers(features: DataFrame, model: DataFrame) -> DataFrame:
    """``features`` with the ``cluster`` of the stored ``model`` whose mean is nearest, without a refit."""
    fit, cols = read_model(model)
    return with_labels(features, cols, fit, "cluster")


def move_centers(model: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored ``model`` after a batch of new customers: each centre moves to the mean of all customers that it has had.

    Old customers are not read again, and keep the labels that they were given.  The scale stays as it is.
    """
    fit, cols = read_model(model)
    new = with_labels(batch, cols, fit, "cluster").groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols])
    centers, sizes = fit.centers.copy(), list(fit.sizes)
    for r in new.filter("cluster IS NOT NULL").collect():
        mean = fit.scaled(np.array([[r[c] for c in cols]], float))[0]
        sizes[r.cluster] += r.n
        centers[r.cluster] += (mean - centers[r.cluster]) * r.n / sizes[r.cluster]
    return model_table(model.sparkSession, replace(fit, centers=centers, sizes=tuple(sizes)), cols)


def segment_migration(fact: DataFrame, segments: DataFrame, model: DataFrame) -> DataFrame:
    """Each customer's cluster before and after their latest order, both by the stored ``model``.

    ``cluster_before`` labels the features of the lines without that order; it is NULL for customers of one order.
    Every step over ``fact`` groups it by user, so none shuffles lines that are stored in buckets of users.
    """
    last = F.max(F.struct("order_number", "order_id")).over(Window.partitionBy("user_id"))["order_id"]
    lines = fact.filter(F.col("user_id").isNotNull()).withColumn("latest_order_id", last)
    latest = lines.groupBy("user_id").agg(F.first("latest_order_id").alias("latest_order_id"))
    earlier = customer_features(lines.filter("order_id != latest_order_id"))
    before = label_customers(earlier, model).select("user_id", F.col("cluster").alias("cluster_before"))
    after = segments.select("user_id", F.col("cluster").alias("cluster_after"))
    return after.join(latest, "user_id").join(before, "user_id", "left").select(
        "user_id", "latest_order_id", "cluster_before", "cluster_after", (F.col("cluster_before") != F.col("cluster_after")).alias("moved")
    )


def elbow(features: DataFrame, ks=range(2, 11), seed: int = 42) -> DataFrame:
    """``(k, wcss)``: the sum of squared distances to the cluster means for each k, from one set of passes for all."""
    cols = [c for c in FEATURES if c in features.columns]
    data = cut(features.select(*cols))
    fits = fit_segments(data, cols, list(ks), seed)
    release(data)
    return features.sparkSession.createDataFrame([(int(k), fit.wcss) for k, fit in zip(ks, fits)], "k int, wcss double")


def pca_model(z: DataFrame, zcols: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns) of the covariance of
    ``zcols``; each vector's largest-magnitude loading is positive.  The covariance
    matrix is one aggregate pass; only the small matrix reaches the driver."""
    p = len(zcols)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    row = z.agg(*[F.covar_pop(zcols[i], zcols[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((p, p))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    for j in range(p):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return np.clip(vals, 0.0, None), vecs


def components_for(vals: np.ndarray, n_components, n_users: int) -> int:
    """2, 'max' = min(8, users, features), or 'variance' = fewest reaching 95%."""
    p = len(vals)
    if n_components == "max":
        return max(1, min(8, n_users, p))
    if n_components == "variance":
        total = vals.sum()
        if total <= 0:
            return 1
        cum = np.cumsum(vals) / total
        return int(np.searchsorted(cum, 0.95 - 1e-12) + 1)
    return min(int(n_components), p)


def pca_projection(features: DataFrame, n_components=2) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    cols = [c for c in FEATURES if c in features.columns]
    z = standardize(features, cols)
    zcols = [f"z_{c}" for c in cols]
    vals, vecs = pca_model(z, zcols)
    n_users = features.count()
    m = components_for(vals, n_components, n_users)
    total = vals.sum()
    ratio = (vals / total) if total > 0 else np.zeros_like(vals)
    comps = [sum(F.col(c) * float(vecs[i, j]) for i, c in enumerate(zcols)) for j in range(m)]
    out = z.select(
        "user_id", "total_orders",
        F.array(*comps).alias("components"),
        F.array(*[F.lit(float(r)) for r in ratio[:m]]).alias("explained_ratio"),
        F.array(*[F.lit(float(r)) for r in np.cumsum(ratio)[:m]]).alias("cumulative_ratio"),
    )
    return out, vals, vecs


def cluster_on_pca(features: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    proj, _, _ = pca_projection(features, "variance")
    width = len(proj.select("explained_ratio").first()[0])
    pcols = [f"_pc{j}" for j in range(width)]
    flat = proj.select("user_id", "total_orders", *[F.col("components")[j].alias(c) for j, c in enumerate(pcols)])
    labelled, _ = kmeans_fixed_point(flat, pcols, k, seed)
    return number_by_total_orders(labelled).select("user_id", "cluster")


def compare_clusterings(a: DataFrame, b: DataFrame) -> DataFrame:
    """Contingency table of two label tables ``(user_id, cluster)`` joined on user."""
    return (
        a.select("user_id", F.col("cluster").alias("label_a"))
        .join(b.select("user_id", F.col("cluster").alias("label_b")), "user_id")
        .groupBy("label_a", "label_b")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def adjusted_rand_index(pairs: DataFrame) -> float:
    """ARI of two labellings from their contingency table ``(label_a, label_b, users)``; 1.0 for equal partitions."""
    return _rand_index([(r.label_a, r.label_b, r.users) for r in pairs.collect()])


def _rand_index(cells: list[tuple[int, int, int]]) -> float:

    def pairs(sizes) -> float:
        return sum(n * (n - 1) / 2.0 for n in sizes)

    a, b = Counter(), Counter()
    for label_a, label_b, n in cells:
        a[label_a] += n
        b[label_b] += n
    total, same = pairs([a.total()]), pairs(n for *_, n in cells)
    of_a, of_b = pairs(a.values()), pairs(b.values())
    expected = of_a * of_b / total if total else 0.0
    most = (of_a + of_b) / 2.0
    return 1.0 if most == expected else (same - expected) / (most - expected)


def cluster_stability(features: DataFrame, k: int = 4, n_iter: int = 10, sample_frac: float = 0.8, seed: int = 42) -> DataFrame:
    """Mean and population std of the ARI between refits on hash subsamples (seed + i)
    and the full fit, on the sampled users.  All refits share their passes over the features."""
    spark, cols = features.sparkSession, [c for c in FEATURES if c in features.columns]
    bits = sum((F.when(unit_hash("user_id", seed + i) < sample_frac, 1 << i).otherwise(0).cast("long") for i in range(n_iter)), F.lit(0).cast("long"))
    data = cut(features.select("user_id", *cols, bits.alias("_in")))
    base = fit_segments(data, cols, [k], seed)[0]

    def sampled(i: int, c: str) -> Column:
        return F.when(F.col("_in").bitwiseAND(F.lit(1 << i)) != 0, F.col(c))

    stats = data.agg(*[f(sampled(i, c)).alias(f"{f.__name__}_{i}_{c}") for f in (F.avg, F.stddev_pop) for i in range(n_iter) for c in cols]).first()
    sample, fits = sample_rows(data, cols), []
    for i in range(n_iter):
        mean, std = (np.array([stats[f"{f.__name__}_{i}_{c}"] or 0.0 for c in cols]) for f in (F.avg, F.stddev_pop))
        blank = Fit(np.zeros((0, len(cols))), mean, std, i)
        fits.append(replace(blank, centers=starting_centers(blank.scaled(sample), k, seed + i)) if len(sample) else blank)
    labelled = with_labels(data, cols, base, "label_a")
    for i, fit in enumerate(settle(data, cols, fits, "_in") if len(sample) else fits):
        labelled = with_labels(labelled, cols, fit, f"_refit{i}")
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("fit"), sampled(i, f"_refit{i}").alias("label_b")) for i in range(n_iter)])).alias("pair")
    counts = labelled.select("label_a", pairs).filter("pair.label_b IS NOT NULL").groupBy("pair.fit", "label_a", "pair.label_b")
    tables: dict[int, list] = {i: [] for i in range(n_iter)}
    for r in counts.agg(F.count(F.lit(1)).alias("users")).collect():
        tables[r.fit].append((r.label_a, r.label_b, r.users))
    scores = np.array([_rand_index(table) for table in tables.values()] or [np.nan])
    release(data)
    return spark.createDataFrame(
        [(int(n_iter), float(scores.mean()), float(scores.std()), float(sample_frac))],
        "iterations int, mean_ari double, std_ari double, sample_frac double",
    )


def cluster_sizes(seg: DataFrame) -> DataFrame:
    total = seg.agg(F.count(F.lit(1)).alias("_n"))
    return seg.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers")).crossJoin(F.broadcast(total)).select(
        "cluster", "customers", (F.col("customers") / F.col("_n")).alias("share")
    )


def cluster_profile(seg: DataFrame) -> DataFrame:
    cols = [c for c in FEATURES if c in seg.columns]
    return seg.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(c) for c in cols])


def label_segments(seg: DataFrame, strategies: DataFrame) -> DataFrame:
    s = F.broadcast(strategies.select("cluster", "segment_name", "discount_level", "goal"))
    return seg.select("user_id", "cluster").join(s, "cluster", "left").select(
        "user_id", "cluster", "segment_name", "discount_level", "goal"
    )


def promo_risk(seg: DataFrame, f1: str = "total_orders", f2: str = "avg_basket_size") -> DataFrame:
    from ..functions.ordering import average_rank

    scored = seg.withColumn("promo_waste_risk", F.col(f1).cast("double") * F.col(f2).cast("double"))
    per_cluster = scored.groupBy("cluster").agg(F.avg("promo_waste_risk").alias("segment_risk"))
    ranked = average_rank(per_cluster, "segment_risk", "promo_risk_rank")
    return scored.join(F.broadcast(ranked), "cluster").select(
        "user_id", "cluster", "promo_waste_risk", "segment_risk", F.col("promo_risk_rank").cast("double")
    )


def value_scores(seg: DataFrame, f1: str = "total_orders", f2: str = "avg_basket_size", f3: str = "order_gap_std") -> DataFrame:
    value = F.col(f1).cast("double") * F.col(f2).cast("double")
    return seg.select(
        "user_id", "cluster", value.alias("value_proxy"), value.alias("latent_value_proxy"),
        (1 - F.col(f3).cast("double")).alias("promo_sensitivity"),
    )


def buyer_type(features: DataFrame, threshold: int = 50) -> DataFrame:
    typed = features.withColumn(
        "buyer_type", F.when(F.col("total_orders") >= threshold, "Frequent Buyer").otherwise("Irregular Buyer")
    )
    total = typed.agg(F.count(F.lit(1)).alias("_n"))
    return typed.groupBy("buyer_type").agg(F.count(F.lit(1)).alias("customers")).crossJoin(F.broadcast(total)).select(
        "buyer_type", "customers", (F.col("customers") / F.col("_n")).alias("share")
    )


def customer_kpis(features: DataFrame) -> DataFrame:
    return features.agg(
        F.round(F.avg("avg_basket_size"), 2).alias("avg_basket_size"),
        F.round(F.avg("total_orders"), 2).alias("avg_total_orders"),
        F.round(F.avg("order_gap_std"), 2).alias("avg_order_gap_std"),
    )


def overview_kpis(seg: DataFrame, rules: DataFrame) -> DataFrame:
    a = seg.agg(F.count_distinct("user_id").alias("customers"), F.count_distinct("cluster").alias("segments"))
    b = rules.agg(F.count(F.lit(1)).alias("rules"))
    return a.crossJoin(b)


def segment_report(seg: DataFrame, strategies: DataFrame) -> DataFrame:
    sizes = cluster_sizes(seg)
    prof = cluster_profile(seg).drop("customers")
    s = F.broadcast(strategies.select("cluster", "segment_name", "discount_level", "goal"))
    cols = [c for c in FEATURES if c in seg.columns]
    return sizes.join(prof, "cluster").join(s, "cluster", "left").select(
        "cluster", "segment_name", "discount_level", "goal", "customers", "share", *cols
    )
