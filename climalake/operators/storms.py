"""Storms: wind alerts that are close in space and time, joined into events."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalake import defaults as D
from climalake.functions.geo import haversine_km, unit_vector
from climalake.functions.times import hour_number
from climalake.functions.weather import wind_alert
from climalake.operators.graph import components
from climalake.sources.lake import stage

CUBE = ["cx", "cy", "cz"]
SITE = ["latitud", "longitud"]


def _node(prefix: str, hour: str):
    """A cube in an hour, led by its hash."""
    keys = [F.col(prefix + c).alias(c) for c in CUBE] + [F.col(hour).alias("hour")]
    return F.struct(F.xxhash64(*keys).alias("hash"), *keys)


def _near_sites(sites: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of sites of different cubes within the radius, both ways round.

    Cubes are as wide as the radius over the root of three, so near sites are at
    most two cubes apart along each axis.
    """
    around = F.array(*[F.lit(i).cast("long") for i in range(-2, 3)])
    other = sites.select(*[F.col(c).alias(f"o_{c}") for c in SITE + CUBE])
    probes = sites
    for c in CUBE:
        probes = probes.withColumn(f"d_{c}", F.explode(around))
    probes = probes.where(" or ".join(f"d_{c} <> 0" for c in CUBE)).select(
        *SITE, *[(F.col(c) + F.col(f"d_{c}")).alias(f"o_{c}") for c in CUBE]
    )
    distance = haversine_km(*[F.col(c) for c in SITE], *[F.col(f"o_{c}") for c in SITE])
    return probes.join(other, [f"o_{c}" for c in CUBE]).where(distance <= radius_km)


def wind_storms(latest: DataFrame, radius_km: float = 100.0, alert_kmh: float = D.WIND_ALERT_KMH) -> DataFrame:
    """One row per storm: start, first city, end, cities, alert hours and strongest wind.

    Two alerts belong together when they are at most an hour and ``radius_km``
    apart, directly or through other alerts.  The globe is cut into cubes so small
    that all alerts of one cube and clock hour belong together; these groups are
    the nodes, so a dense place costs no pairs of its own alerts.  Groups of
    different cubes are linked through pairs of sites, each with its first and
    last minute in the hour, which decide whether two hours touch.
    """
    if radius_km <= 0:
        raise ValueError("the radius must be positive")
    # The margin keeps rounding from joining alerts a little beyond the radius.
    edge = 2 * math.sin(min(radius_km / (2 * D.EARTH_RADIUS_KM), math.pi / 2)) / math.sqrt(3) * (1 - 1e-9)
    axes = zip(CUBE, unit_vector(F.col("latitud"), F.col("longitud")))
    alerts, _ = stage(
        latest.where(wind_alert(F.col("viento_kmh"), alert_kmh)).select(
            "city", "time_utc", "viento_kmh", *SITE, *[F.floor(x / edge).alias(c) for c, x in axes],
            hour_number(F.col("time_utc")).alias("hour"), F.substring("time_utc", 15, 2).cast("int").alias("minute"),
        ),
        "alerts",
    )
    minutes = F.min("minute").alias("first"), F.max("minute").alias("last")
    later = [F.col(c).alias(f"o_{c}") for c in CUBE]
    touching = F.col("o_first") <= F.col("last")

    groups = alerts.groupBy(*CUBE, "hour").agg(*minutes)
    following = groups.select(*CUBE, (F.col("hour") - 1).alias("hour"), F.col("first").alias("o_first"), *later)
    within = groups.join(following, [*CUBE, "hour"]).where(touching).withColumn("o_hour", F.col("hour") + 1)

    spots = alerts.groupBy(*SITE, *CUBE, "hour").agg(*minutes)
    near = _near_sites(alerts.select(*SITE, *CUBE).distinct(), radius_km)
    reached = spots.join(near, SITE).withColumn("o_hour", F.explode(F.array("hour", F.col("hour") + 1)))
    others = spots.select(*[F.col(c).alias(f"o_{c}") for c in (*SITE, "hour", "first")])
    across = reached.join(others, ["o_latitud", "o_longitud", "o_hour"]).where((F.col("o_hour") == F.col("hour")) | touching)

    links = [x.select(_node("", "hour").alias("a"), _node("o_", "o_hour").alias("b")) for x in (within, across)]
    labels = components(links[0].unionByName(links[1]).distinct())
    storms = alerts.withColumn("node", _node("", "hour")).join(labels, "node", "left")
    start = F.min(F.struct("time_utc", "city"))
    return storms.groupBy(F.coalesce("label", "node").alias("storm")).agg(
        start["time_utc"].alias("inicio"), start["city"].alias("ciudad_inicio"), F.max("time_utc").alias("fin"),
        F.countDistinct("city").alias("ciudades"), F.count(F.lit(1)).alias("horas"), F.max("viento_kmh").alias("viento_max_kmh"),
    ).drop("storm")
