"""Laws of the analytic, incremental and learned reports on the given tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from climalake import jobs, schemas
from climalake.operators import models, quality
from climalake.operators.cleaning import latest_hourly, union_batches
from climalake.operators.summaries import daily_summary
from climalake.sources.responses import ingest_forecast


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    d = f"{data_dir}/odd"
    raw = jobs.table(spark, d, "clima_horario").cache()
    meta = jobs.table(spark, d, "ciudades_metadata").cache()
    new, _ = ingest_forecast(jobs.table(spark, d, "respuestas_clima"))
    return d, raw, meta, new.cache()


def test_union_keeps_every_row_and_aligns_by_name(spark, odd):
    d, raw, meta, new = odd
    out = jobs.union_batches(spark, d)
    assert out.columns == schemas.RAW_WEATHER_COLUMNS
    assert out.count() == raw.count() + new.count()
    assert out.where(F.col("hora").isNull()).count() == new.count()


def test_name_variants_laws(spark, odd):
    d, raw, meta, new = odd
    rows = quality.city_name_variants(raw).collect()
    names = {r[0] for r in raw.select("ciudad").distinct().collect() if r[0] is not None}
    seen = set()
    for r in rows:
        assert len(r.variantes) >= 2 and r.variantes == sorted(r.variantes)
        assert not seen & set(r.variantes)
        seen |= set(r.variantes)
        assert set(r.variantes) <= names
        assert r.filas == raw.where(F.col("ciudad").isin(r.variantes)).count()


def test_duplicate_metadata_cities(spark):
    def meta_row(name, gid):
        return (name, gid, name, 0.0, 0.0, 1.0, "Argentina", "AR", "P", "Z", 1, "2024-01-01")

    meta = spark.createDataFrame([meta_row("A", 2), meta_row("A", 1), meta_row("B", 3)], schemas.METADATA)
    latest = spark.createDataFrame(
        [("2024-01-01T00:00", 1.0, 1.0, 1.0, 0.0, 0.0, "A", 0.0, 0.0, "e", "2024-01-01", "00")], schemas.LATEST_HOURLY
    )
    got = [tuple(r) for r in quality.duplicate_metadata_cities(latest, meta).collect()]
    assert got == [("A", 2, [1, 2], 1)]


def test_clusters_are_a_lloyd_fixed_point(spark, data_dir):
    latest = jobs.latest_rows(spark, f"{data_dir}/sf0.01")
    out = models.city_climate_clusters(latest).toPandas()
    feats = out[models.CLIMATE_FEATURES].to_numpy()
    k = min(4, len(out))
    assert sorted(out.cluster.unique()) == list(range(k))
    centres = np.array([feats[out.cluster == j].mean(axis=0) for j in range(k)])
    d = ((feats[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(out)), out.cluster]
    assert (own <= d.min(axis=1) + 1e-6).all()


def _auc(y, p):
    r = pd.Series(p).rank().to_numpy()
    y = np.asarray(y, dtype=bool)
    n1, n0 = y.sum(), (~y).sum()
    return (r[y].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_rain_classifier_and_next_hour_model_quality(spark, data_dir):
    latest = jobs.latest_rows(spark, f"{data_dir}/sf0.01").cache()
    rain = models.rain_classifier(latest).toPandas()
    assert rain.probabilidad.between(0, 1).all()
    assert _auc(rain.llueve, rain.probabilidad) >= 0.85
    assert len(rain) == latest.where(F.col("fecha") >= "2024-10-01").count()
    nxt = models.next_hour_temperature_model(latest).toPandas()
    pairs = models.next_hour_pairs(latest).where(F.col("fecha") >= "2024-10-01").toPandas()
    assert len(nxt) == len(pairs)
    rmse = np.sqrt(((nxt.real - nxt.prediccion) ** 2).mean())
    persistence = np.sqrt(((pairs.real - pairs.temperatura_c) ** 2).mean())
    assert rmse <= persistence


def lake_table(spark, path):
    from climalake.sources import lake

    return lake.read_table(spark, path, schemas.PROCESSED_HOURLY)


def test_cities_of_equal_climate_fill_all_clusters(spark):
    rows = [(f"2024-01-01T{h:02d}:00", 10.0 * (c % 2), 50.0, 5.0, 0.0, 0.0, f"c{c}", 0.0, 0.0, "", "", "") for c in range(6) for h in range(3)]
    out = models.city_climate_clusters(spark.createDataFrame(rows, schemas.LATEST_HOURLY)).collect()
    assert len(out) == 6 and {r.cluster for r in out} == {0, 1, 2, 3}
    assert len({(r.cluster, r.z_temp) for r in out}) == 4
