"""Learned models over the latest hourly rows, trained and scored with Spark ML.

Features are assembled with built-in expressions; training data stays
distributed, and is stored once, since training and scoring read it several times.  Only bounded results reach the driver: per-feature means and
deviations, and at most k cluster centroids.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.numeric import exact_mean
from climalake.functions.times import hour_number
from climalake.operators.sequences import with_halo
from climalake.session import scratch_path
from climalake.sources.lake import remove_own_folder, stage

CLIMATE_FEATURES = ["z_temp", "z_humedad", "z_viento"]


def _fit(pipe: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a pipeline and reload it from the shared scratch folder.

    A freshly fitted model keeps its training summary, which refers to the
    session and would travel with every scoring task; the reloaded model
    carries only its parameters.
    """
    path = scratch_path(train.sparkSession, "model")
    pipe.fit(train).write().save(path)
    try:
        return PipelineModel.load(path)
    finally:
        remove_own_folder(train.sparkSession, path)


def _standardised_city_climate(latest: DataFrame) -> DataFrame:
    per_city = latest.groupBy("city").agg(
        exact_mean(F.col("temperatura_c")).alias("t"),
        exact_mean(F.col("humidity_pct")).alias("h"),
        exact_mean(F.col("viento_kmh")).alias("v"),
    )
    per_city, _ = stage(per_city, "city-climate")
    stats = per_city.agg(
        *[F.avg(c).alias(f"mu_{c}") for c in "thv"], *[F.stddev_pop(c).alias(f"sd_{c}") for c in "thv"]
    ).first()
    cols = []
    for raw, name in zip("thv", CLIMATE_FEATURES):
        mu, sd = stats[f"mu_{raw}"], stats[f"sd_{raw}"]
        z = (F.col(raw) - F.lit(mu)) / F.lit(sd) if sd else F.lit(0.0)
        cols.append(z.alias(name))
    return per_city.select("city", *cols)


def _nearest(centres: list[list[float]]):
    dist = [
        sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(CLIMATE_FEATURES)) for c in centres
    ]
    best = F.least(*dist) if len(dist) > 1 else dist[0]
    expr = F.lit(len(dist) - 1)
    for j in range(len(dist) - 2, -1, -1):
        expr = F.when(dist[j] == best, F.lit(j)).otherwise(expr)
    return expr.cast("int")


def city_climate_clusters(latest: DataFrame, k: int = 4, seed: int = 7, max_rounds: int = 50) -> DataFrame:
    """Four climate types of cities by standardised mean temperature, humidity and wind.

    k-means from Spark ML gives the start; Lloyd steps then run to a fixed
    point, so every city's own centroid is its nearest one and no cluster is
    empty (a cluster left empty takes the city farthest from its centroid).
    Cities of equal climate can't be told apart: with fewer than ``k`` climates,
    some of them go to the clusters that would be empty.
    Clusters that still change after ``max_rounds`` are an error, not a result.
    """
    feats = _standardised_city_climate(latest).cache()
    wanted = min(k, feats.count())
    k = max(1, feats.select(*CLIMATE_FEATURES).distinct().limit(k).count())
    vec = VectorAssembler(inputCols=CLIMATE_FEATURES, outputCol="features")
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(vec.transform(feats))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = feats.withColumn("cluster", _nearest(centres))
    for _ in range(max_rounds):
        rows = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in CLIMATE_FEATURES]).collect()
        means = {r["cluster"]: [r[f] for f in CLIMATE_FEATURES] for r in rows}
        missing_ids = [j for j in range(k) if j not in means]
        if missing_ids:
            own = None
            for j, c in means.items():
                d = sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(CLIMATE_FEATURES))
                own = F.when(F.col("cluster") == j, d) if own is None else own.when(F.col("cluster") == j, d)
            far = (
                assigned.withColumn("_d", own)
                .orderBy(F.col("_d").desc(), "city")
                .select(*CLIMATE_FEATURES)
                .limit(len(missing_ids))
                .collect()
            )
            for j, row in zip(missing_ids, far):
                means[j] = [float(row[f]) for f in CLIMATE_FEATURES]
        new_centres = [means[j] for j in range(k)]
        reassigned = feats.withColumn("cluster", _nearest(new_centres))
        changed = reassigned.join(assigned.select("city", F.col("cluster").alias("_old")), "city").where(
            F.col("cluster") != F.col("_old")
        ).limit(1).count()
        assigned = reassigned
        if changed == 0 and not missing_ids:
            break
    else:
        if changed:
            raise RuntimeError(f"clusters still change after {max_rounds} rounds; allow more with max_rounds")
    if k < wanted:
        firsts = assigned.groupBy("cluster").agg(F.min("city").alias("city"))
        spare = assigned.join(firsts, "city", "left_anti").orderBy("city").limit(wanted - k).collect()
        for cluster, row in enumerate(spare, k):
            assigned = assigned.withColumn("cluster", F.when(F.col("city") == row["city"], cluster).otherwise(F.col("cluster")))
    return assigned.select("city", *CLIMATE_FEATURES, "cluster")


def _hour_features(hora):
    h = F.col(hora).cast("double")
    return {
        "h_sin": F.sin(h * (2 * math.pi / 24)),
        "h_cos": F.cos(h * (2 * math.pi / 24)),
        "h_sin2": F.sin(h * (4 * math.pi / 24)),
        "h_cos2": F.cos(h * (4 * math.pi / 24)),
    }


def rain_classifier(latest: DataFrame, split: str = "2024-10-01") -> DataFrame:
    """Probability that an hour is rainy from temperature, humidity, wind and hour of day.

    Logistic regression on temperature, humidity, wind, humidity squared,
    humidity times temperature and a one-hot hour of day, trained on hours
    before ``split`` and scoring every hour on or after it; the label never
    enters its own score.  Each training iteration is one distributed pass.
    """
    hours, _ = stage(latest.select(
        "city", "time_utc", "fecha", "temperatura_c", "humidity_pct", "viento_kmh",
        # An hour key that is not a number gets a bucket of its own.
        F.coalesce(F.col("hora").try_cast("int"), F.lit(24)).alias("hour_of_day"),
        (F.col("precipitacion_mm") > 0).alias("llueve"),
    ), "hours")
    base = hours.withColumns(
        {
            "label": F.col("llueve").cast("double"),
            "humidity_sq": F.col("humidity_pct") * F.col("humidity_pct") / 100.0,
            "humidity_temp": F.col("humidity_pct") * F.col("temperatura_c") / 100.0,
        }
    )
    cols = ["temperatura_c", "humidity_pct", "viento_kmh", "humidity_sq", "humidity_temp", "hour_vec"]
    pipe = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["hour_of_day"], outputCols=["hour_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=cols, outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=100),
        ]
    )
    model = _fit(pipe, base.where(F.col("fecha") < split))
    scored = model.transform(base.where(F.col("fecha") >= split))
    return scored.select(
        "city", "time_utc", "llueve", vector_to_array("probability")[1].alias("probabilidad")
    )


def next_hour_pairs(latest: DataFrame) -> DataFrame:
    """Pairs of one city's readings at consecutive clock hours, each reading looking one hour back."""
    current = ["time_utc", "fecha", "hora", "temperatura_c", "humidity_pct", "viento_kmh"]
    rows = with_halo(latest.select("city", *current, hour_number(F.col("time_utc")).alias("h")), "h", 1)
    hour_before = Window.partitionBy("city", "_bucket").orderBy("h").rangeBetween(-1, -1)
    return (
        rows.withColumn("_before", F.collect_list(F.struct(*current)).over(hour_before)).where(~F.col("_halo"))
        .select("city", (F.col("h") - 1).alias("h"), F.col("time_utc").alias("time_next"), F.col("temperatura_c").alias("real"), F.inline("_before"))
        .select("city", "h", *current, "time_next", "real")
    )


def next_hour_temperature_model(latest: DataFrame, split: str = "2024-10-01") -> DataFrame:
    """Next hour's temperature from the current reading, evaluated on later months.

    A linear model of the hour-to-hour change on the current temperature,
    humidity, wind and harmonics of the hour of day; persistence is the model
    with every weight zero, so least squares starts from it.
    """
    stored, _ = stage(next_hour_pairs(latest).drop("h", "time_utc"), "hour-pairs")
    pairs = stored.withColumns(_hour_features("hora")).withColumn(
        "delta", F.col("real") - F.col("temperatura_c")
    )
    cols = ["temperatura_c", "humidity_pct", "viento_kmh", "h_sin", "h_cos", "h_sin2", "h_cos2"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="delta", regParam=0.0),
        ]
    )
    model = _fit(pipe, pairs.where(F.col("fecha") < split))
    scored = model.transform(pairs.where(F.col("fecha") >= split))
    return scored.select(
        "city",
        F.col("time_next").alias("time_utc"),
        "real",
        (F.col("temperatura_c") + F.col("prediction")).alias("prediccion"),
    )
