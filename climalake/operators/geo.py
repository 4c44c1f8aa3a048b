"""Geographic operators: nearest configured cities and geocoding drift.

Nearest neighbours never pair every city with every other.  Cities are
placed on the unit sphere and bucketed in 3-D grids of halving cube edges;
candidates come from the cubes around a city, and a city is settled once its
k-th candidate is closer than anything outside the searched cubes can be.
Each city starts at a grid level fitted to its local density and moves to
coarser levels until settled, so the answer is exact.  Cities at identical
coordinates share a site, so duplicated points never multiply candidate
pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climalake.defaults import EARTH_RADIUS_KM
from climalake.functions.geo import haversine_km, unit_vector
from climalake.session import checkpoint_root


def geocode_drift(cities: DataFrame, metadata: DataFrame, home_country: str = "AR") -> DataFrame:
    """Distance between each city's configured and geocoded position, and whether the match is abroad."""
    meta = metadata.select(
        F.col("ciudad_nombre").alias("nombre"), "geo_id", "codigo_pais", F.col("latitud").alias("mlat"), F.col("longitud").alias("mlon")
    )
    pairs = cities.join(meta, "nombre")
    return pairs.select(
        "ciudad_id",
        "nombre",
        "geo_id",
        "codigo_pais",
        haversine_km(F.col("latitud"), F.col("longitud"), F.col("mlat"), F.col("mlon")).alias("distancia_km"),
        (F.col("codigo_pais") != F.lit(home_country)).alias("en_el_exterior"),
    )


FINEST_LEVEL = 24


def _edge(level: int) -> float:
    """Cube edge of a grid level on the unit sphere's bounding box: level 0 spans it in two cubes."""
    return 2.0 / (1 << level)


def _level_cells(level: F.Column, prefix: str) -> list[F.Column]:
    edge = F.lit(2.0) / F.pow(F.lit(2.0), level.cast("double"))
    return [F.floor(F.col(a) / edge).cast("long").alias(f"{prefix}{a}") for a in ("x", "y", "z")]


def nearest_cities(cities: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest other cities of every city by great-circle distance, ties by id.

    Cities are points on the unit sphere; chord length grows with
    great-circle distance.  A grid of cubes is kept at every level, each
    level halving the edge.  A city starts at the finest level where its own
    cube already holds k+1 cities, so in a dense cluster it starts small, and
    compares itself with the sites of the 27 cubes around its own.  Any site
    outside them is more than one edge away, so a city whose k-th candidate
    is within that distance is settled exactly; the others move one level
    coarser and try again.  Cities sharing coordinates form one site, and a
    site's ids beyond the first k+1 are never anyone's k nearest but their
    own site's, so neither duplicates nor dense places multiply candidates.
    Every round is checkpointed to cut lineage.
    """
    spark = cities.sparkSession
    checkpoint_root(spark)
    empty = "ciudad_id bigint, rango int, vecino_id bigint, distancia_km double"
    x, y, z = unit_vector(F.col("latitud"), F.col("longitud"))
    pts = cities.select("ciudad_id", "latitud", "longitud", x.alias("x"), y.alias("y"), z.alias("z"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL))).alias("lvl")
    sites = (
        pts.groupBy("latitud", "longitud", "x", "y", "z")
        .agg(F.sort_array(F.collect_list("ciudad_id")).alias("all_ids"))
        .select(
            "latitud", "longitud", "x", "y", "z",
            F.slice("all_ids", 1, k + 1).alias("ids"), F.size("all_ids").alias("n"),
        )
    )
    # One row per site and level with its cube; occupancy counts cities per cube.
    site_levels = sites.select("*", levels).select("*", *_level_cells(F.col("lvl"), "c")).checkpoint(eager=True)
    occupancy = site_levels.groupBy("lvl", "cx", "cy", "cz").agg(F.sum("n").alias("occ"))
    start = (
        site_levels.join(occupancy, ["lvl", "cx", "cy", "cz"])
        .groupBy("latitud", "longitud")
        .agg(F.coalesce(F.max(F.when(F.col("occ") >= k + 1, F.col("lvl"))), F.lit(0)).alias("lvl"))
    )
    pending = pts.join(start, ["latitud", "longitud"]).checkpoint(eager=True)
    grid = site_levels.select("lvl", "cx", "cy", "cz", "latitud", "longitud", "ids")
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    bounds = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.lit(1.0) / F.pow(F.lit(2.0), F.col("lvl").cast("double"))))
    settled = spark.createDataFrame([], empty)
    for _ in range(FINEST_LEVEL + 1):
        probes = (
            pending.select(
                F.col("ciudad_id").alias("q_id"), F.col("latitud").alias("qlat"), F.col("longitud").alias("qlon"),
                "lvl", *_level_cells(F.col("lvl"), "q"),
            )
            .withColumn("dx", F.explode(offsets))
            .withColumn("dy", F.explode(offsets))
            .withColumn("dz", F.explode(offsets))
            .select(
                "q_id", "qlat", "qlon", "lvl",
                (F.col("qx") + F.col("dx")).alias("cx"),
                (F.col("qy") + F.col("dy")).alias("cy"),
                (F.col("qz") + F.col("dz")).alias("cz"),
            )
        )
        cands = (
            probes.join(grid, ["lvl", "cx", "cy", "cz"])
            .select("q_id", "qlat", "qlon", "lvl", "latitud", "longitud", F.explode("ids").alias("vecino_id"))
            .where(F.col("vecino_id") != F.col("q_id"))
            .select(
                "q_id", "lvl", "vecino_id",
                haversine_km(F.col("qlat"), F.col("qlon"), F.col("latitud"), F.col("longitud")).alias("distancia_km"),
            )
        )
        w = Window.partitionBy("q_id").orderBy("distancia_km", "vecino_id")
        top = cands.withColumn("rango", F.row_number().over(w).cast("int")).where(F.col("rango") <= k).checkpoint(eager=True)
        ok = (
            top.groupBy("q_id", "lvl")
            .agg(F.count(F.lit(1)).alias("n"), F.max("distancia_km").alias("dk"))
            .where(((F.col("n") >= k) & (F.col("dk") <= bounds)) | (F.col("lvl") == 0))
            .select("q_id")
        )
        settled = settled.unionByName(
            top.join(ok, "q_id", "left_semi").select(F.col("q_id").alias("ciudad_id"), "rango", "vecino_id", "distancia_km")
        )
        left = pending.join(ok.withColumnRenamed("q_id", "ciudad_id"), "ciudad_id", "left_anti")
        # A city with no neighbour at all has nothing to find once the coarsest level is searched.
        left = left.where(F.col("lvl") > 0).withColumn("lvl", F.col("lvl") - 1).checkpoint(eager=True)
        if left.isEmpty():
            break
        pending = left
    return settled
