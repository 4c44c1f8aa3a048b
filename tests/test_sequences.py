"""Run detection, rolling sums, interpolation and revisions against brute-force Python."""

import datetime as dt
import random
import re

import pytest

from climalake import schemas, session
from climalake.operators import cleaning, models


def hour_text(i: int) -> str:
    return (dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:00")


def latest_rows(spark, rows):
    """rows: (city, hour index, temp, wind, precip)."""
    data = [
        (hour_text(h), t, 50.0, v, p, 0.0, c, 0.0, 0.0, "2024-02-01T00:00:00", hour_text(h)[:10], hour_text(h)[11:13])
        for c, h, t, v, p in rows
    ]
    return spark.createDataFrame(data, schemas.LATEST_HOURLY)


@pytest.fixture(scope="module")
def sample(spark):
    rnd = random.Random(3)
    rows = []
    # A hot city with long history crossing day and week boundaries, a small one, and odd names.
    for city, n in [("Hot", 600), ("small", 40), (" Sin dato", 30)]:
        for h in range(n):
            if rnd.random() < 0.15:
                continue  # a missing hour breaks runs
            wind = rnd.choice([10.0, 50.0, 50.1, 70.0, 70.0])
            temp = rnd.choice([5.0, 9.9, 10.0, 15.0, 0.0])
            rows.append((city, h, temp, wind, rnd.choice([0.0, 0.0, 0.3, 1.2])))
    return rows


def brute_runs(rows, pred):
    out = {}
    by_city = {}
    for c, h, t, v, p in rows:
        by_city.setdefault(c, {})[h] = (t, v, p)
    for c, hours in by_city.items():
        run = []
        for h in sorted(hours):
            if pred(*hours[h]) and run and run[-1] == h - 1:
                run.append(h)
            elif pred(*hours[h]):
                if run:
                    out.setdefault(c, []).append(run)
                run = [h]
            else:
                if run:
                    out.setdefault(c, []).append(run)
                run = []
        if run:
            out.setdefault(c, []).append(run)
    return out, by_city


def raw_rows(spark, rows):
    """rows: (ciudad, hour index, extraction, temperature)."""
    data = [
        (hour_text(h), t, 50.0, 5.0, 0.0, 0.0, c, 0.0, 0.0, e, hour_text(h)[:10], hour_text(h)[11:13])
        for c, h, e, t in rows
    ]
    return spark.createDataFrame(data, schemas.RAW_WEATHER)


def physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_large_tables_are_sorted_in_more_parts(spark, scratch, monkeypatch):
    raw_rows(spark, [("A", h, "2024-01-01T00:00:00", 10.0) for h in range(48)]).write.parquet(f"{scratch}/raw")
    raw = spark.read.parquet(f"{scratch}/raw")
    assert "REPARTITION_BY_COL" in physical_plan(cleaning.latest_hourly(raw))
    monkeypatch.setattr(session, "SORT_TASK_BYTES", 100)
    tasks = session.sort_tasks(raw)
    assert tasks > 4
    for df in (cleaning.latest_hourly(raw), cleaning.mark_superseded(raw, "2024-10-01")):
        assert re.search(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", physical_plan(df))
        assert df.count() == 48


def test_models_compute_their_readings_once(spark):
    rows = [(c, h, float(h % 24 + n), float(h % 7), float(h % 5 == 0)) for n, c in enumerate("ABCDE") for h in range(6480, 6720)]
    for learn in (models.next_hour_temperature_model, models.rain_classifier, models.city_climate_clusters):
        computed = spark.sparkContext.accumulator(0)

        def count(batches):
            for batch in batches:
                computed.add(len(batch))
                yield batch

        assert learn(latest_rows(spark, rows).mapInPandas(count, schemas.LATEST_HOURLY)).count() > 0
        assert computed.value == len(rows)


def test_next_hours_pair_up_across_weeks(spark):
    rows = [(c, h, float(h), 5.0, 0.0) for c in "AB" for h in range(504) if h != 100]
    pairs = models.next_hour_pairs(latest_rows(spark, rows)).collect()
    assert sorted((p.city, p.time_utc, p.time_next, p.temperatura_c, p.real) for p in pairs) == [
        (c, hour_text(h), hour_text(h + 1), h, h + 1) for c in "AB" for h in range(503) if h not in (99, 100)
    ]
