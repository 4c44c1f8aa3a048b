"""Properties: order, partitioning and time-zone independence, idempotence, rounding, plan shape."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from climalake import jobs, schemas
from climalake.functions.numeric import round_half_even_scaled
from climalake.functions.weather import wind_chill, wind_chill_formula
from climalake.operators.cleaning import dedup_keep_latest, fill_nulls, latest_hourly, rename_columns, union_batches
from climalake.operators.summaries import daily_summary
from climalake.sources import lake

from conftest import frames_equal


@pytest.fixture(scope="module")
def small(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    return jobs.table(spark, d, "clima_horario").cache(), jobs.table(spark, d, "ciudades_metadata").cache()


def test_latest_rows_ignore_order_and_partitioning(small):
    raw, _ = small
    a = latest_hourly(raw).toPandas()
    b = latest_hourly(raw.repartition(7, F.rand(3)).orderBy(F.rand(5))).toPandas()
    frames_equal(a, b, ["city", "time_utc"])


def test_fill_and_dedup_are_idempotent(small):
    raw, _ = small
    once = dedup_keep_latest(fill_nulls(rename_columns(raw)))
    twice = dedup_keep_latest(fill_nulls(once))
    frames_equal(once.toPandas(), twice.toPandas(), ["city", "time_utc"])


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(min_value=-100000, max_value=100000), min_size=1, max_size=50))
def test_summary_rounding_matches_numpy(spark, ints):
    values = [i / 1000 for i in ints]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(round_half_even_scaled(F.col("x"))).collect()]
    want = [float(np.round(v, 2)) + 0.0 for v in values]
    assert got == want


def test_wind_chill_rounding_matches_python_round(spark):
    rnd = random.Random(2)
    pts = [(round(rnd.uniform(-40, 10), 1), round(rnd.uniform(4.9, 120), 1)) for _ in range(3000)]
    df = spark.createDataFrame(pts, "t double, v double")
    got = df.select("t", "v", wind_chill(F.col("t"), F.col("v")).alias("c")).collect()
    for r in got:
        v16 = r.v ** 0.16
        want = round(13.12 + 0.6215 * r.t - 11.37 * v16 + 0.3965 * r.t * v16, 1) + 0.0
        assert r.c == want, (r.t, r.v, r.c, want)


def test_date_filter_prunes_partitions(spark, small, scratch):
    raw, _ = small
    path = f"{scratch}/raw"
    lake.append_partitioned(raw.where(F.col("fecha") <= "2024-01-05"), path)
    scan = lake.read_raw_range(spark, path, "2024-01-02", "2024-01-03")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters: ["):].split("]", 1)[0]
    assert "2024-01-02" in filters and "2024-01-03" in filters
    days = {r[0] for r in scan.select("fecha").distinct().collect()}
    source = raw.where((F.col("fecha") >= "2024-01-02") & (F.col("fecha") <= "2024-01-03"))
    assert days == {r[0] for r in source.select("fecha").distinct().collect()}
    assert scan.count() == source.count()
    assert dict(scan.dtypes)["hora"] == "string"


def test_delta_folder_is_not_read_as_parquet(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1,)], "x int").write.parquet(path)
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{path}/_delta_log")
    with pytest.raises(ValueError):
        lake.read_table(spark, path, schemas.CITIES)


def test_snapshot_with_other_schema_is_refused(spark, scratch):
    path = f"{scratch}/meta"
    row = ("A", 1, "A", 0.0, 0.0, 0.0, "Argentina", "AR", "P", "Z", 1, "t")
    lake.overwrite_snapshot(spark.createDataFrame([row], schemas.METADATA), path)
    with pytest.raises(lake.SchemaMismatch):
        lake.overwrite_snapshot(spark.createDataFrame([row], schemas.METADATA).withColumn("geo_id", F.lit("x")), path)
    assert lake.read_metadata(spark, path).count() == 1
