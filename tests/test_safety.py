"""Writes that fail or repeat, strict input checks, and hand-worked reports."""

import pytest
from pyspark.sql import functions as F

from climalake import schemas
from climalake.functions.text import coordinate_text
from climalake.functions.times import parse_local_time
from climalake.sources import lake
from climalake.sources.fetch import fetch
from climalake.sources.responses import validate_forecast

PLAIN = "city string, v long"


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def table(spark, path, schema=PLAIN):
    return lake.read_table(spark, path, spark.createDataFrame([], schema).schema)


def test_a_failed_overwrite_leaves_the_old_rows(spark, scratch):
    path = f"{scratch}/t"
    lake.overwrite_with_schema(spark.createDataFrame([("a", 1), ("b", 2)], PLAIN), path)
    before = table(spark, path)
    broken = spark.range(100).select(
        F.lit("x").alias("city"), F.when(F.col("id") == 99, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("v")
    )
    with pytest.raises(Exception, match="broken"):
        lake.overwrite_with_schema(broken, path)
    assert rows(table(spark, path)) == [("a", 1), ("b", 2)]
    lake.overwrite_with_schema(table(spark, path).withColumn("v", F.col("v") + 1), path)
    assert rows(table(spark, path)) == [("a", 2), ("b", 3)]
    assert rows(before) == [("a", 1), ("b", 2)]


def test_upserts_touch_only_their_days(spark, scratch):
    path, schema = f"{scratch}/t", "city string, v long, fecha string"
    first = [("a", 1, "2024-07-01"), ("a", 2, "2024-07-02"), ("b", 3, "2024-07-02"), ("b", 4, "2024-07-03")]
    declared = spark.createDataFrame([], schema).schema
    lake.upsert_by_key(spark.createDataFrame(first, schema), path, ["city", "fecha"], declared, "fecha")
    def days():
        return {x for folders in lake.partition_folders(spark, path, ("fecha",)).values() for x in folders}

    before = days()
    gone = spark.createDataFrame([("b", "2024-07-03"), ("z", "2024-07-09")], "city string, fecha string")
    change = spark.createDataFrame([("a", 9, "2024-07-02")], schema)
    lake.upsert_by_key(change, path, ["city", "fecha"], declared, "fecha", replaced=gone)
    assert rows(table(spark, path, schema)) == [("a", 1, "2024-07-01"), ("a", 9, "2024-07-02"), ("b", 3, "2024-07-02")]
    assert [x.split("/")[1] for x in before & days()] == ["fecha=2024-07-01"]
    lake.upsert_by_key(change.limit(0), path, ["city", "fecha"], declared, "fecha", replaced=table(spark, path, schema).drop("v"))
    assert rows(table(spark, path, schema)) == []


# Invented response bodies, most of them damaged on purpose.
HOURLY = '"hourly": {"time": ["%s"], "temperature_2m": [%s], "relative_humidity_2m": [1], "wind_speed_10m": [1.5], "precipitation": [0], "weather_code": [null]}'
GOOD = "{" + HOURLY % ("2024-07-01T00:00", "3.5") + "}"


@pytest.mark.parametrize("body, valid", [
    (GOOD, True), (" " + GOOD + "\n", True), (GOOD.replace('"', "'"), False), (GOOD + " <html>", False), (GOOD + ", {}", False),
    (GOOD + "]</html>", False), (GOOD + "]", False), (GOOD + ',"x"]', False), ("[" + GOOD + "]", False), ("5", False), ("null", False),
    ("{" + HOURLY % ("2024-07-01T00:00", "NaN") + "}", False), ("{" + HOURLY % ("2024-07-01T00:00", '"NaN"') + "}", False),
    ("{" + HOURLY % ("2024-07-01T00:00\\n", "1") + "}", False), ("[1]", False), ("", False), (None, False),
])
def test_only_strict_json_is_valid(spark, body, valid):
    frame = spark.createDataFrame([("x", 200, body)], "nombre string, status int, body string")
    assert validate_forecast(frame).first().valido is valid


def test_small_coordinates_are_plain_decimals(spark):
    values = [0.0005, -0.0005, 0.000125, -34.6037, 0.0, 0.001, -58.0, 1.0e-10]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", coordinate_text(F.col("v")).alias("t")).collect()
    assert [r.t for r in got][:7] == ["0.0005", "-0.0005", "0.000125", "-34.6037", "0.0", "0.001", "-58.0"]
    assert all(float(r.t) == r.v and "E" not in r.t for r in got)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_times_fail(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        frame = spark.createDataFrame([("2024-07-01T05:00",), (None,)], "t string").select(parse_local_time(F.col("t")).alias("t"))
        assert [str(r.t) for r in frame.collect()] == ["2024-07-01 05:00:00", "None"]
        with pytest.raises(Exception, match="malformed time"):
            spark.createDataFrame([("2024-13-01T05:00",)], "t string").select(parse_local_time(F.col("t"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_each_answer_is_stamped_as_it_arrives(spark):
    def slow(url, timeout):
        import time

        time.sleep(0.05)
        return (200, f"{url} {timeout}") if url != "bad" else (0, "no route")

    frame = spark.createDataFrame([("a",), ("b",), ("bad",)], "url string")
    got = fetch(frame, transport=slow, timeout=15, partitions=1).collect()
    assert {r.url: (r.status, r.body) for r in got} == {"a": (200, "a 15"), "b": (200, "b 15"), "bad": (0, "no route")}
    clocks = sorted(r.fetched_at for r in got)
    assert len(set(clocks)) == 3 and all(len(c) == 26 for c in clocks)


def test_raw_table_keeps_text_partitions(spark, scratch):
    row = ("2024-07-01T07:00", 1.0, 2.0, 3.0, 4.0, 5.0, "x", 1.0, 2.0, "2024-07-01T00:00:00", "2024-07-01", "07")
    lake.append_partitioned(spark.createDataFrame([row], schemas.RAW_WEATHER), f"{scratch}/raw")
    assert rows(lake.read_raw_weather(spark, f"{scratch}/raw")) == [row]


def raw_row(city, day, hour="07"):
    return (f"{day}T{hour}:00", 1.0, 2.0, 3.0, 4.0, 5.0, city, 1.0, 2.0, f"{day}T00:00:00", day, hour)


def test_appends_to_replaced_tables_are_read(spark, scratch):
    path, keys = f"{scratch}/raw", ("fecha", "hora")

    def frame(*cities, day="2024-07-01"):
        return spark.createDataFrame([raw_row(c, day) for c in cities], schemas.RAW_WEATHER)

    def cities():
        return sorted(r.ciudad for r in lake.read_raw_weather(spark, path).collect())

    lake.append_partitioned(frame("a"), path)
    lake.append_partitioned(frame("b"), path, batch="one")
    lake.append_partitioned(frame("b"), path, batch="one")
    assert cities() == ["a", "b"] and lake.superseded_folders(spark, path, keys) == []
    lake.overwrite_with_schema(frame("c"), path, partition_by=keys)
    lake.append_partitioned(frame("d", day="2024-07-02"), path)
    lake.upsert_by_key(frame("c", day="2024-07-01"), path, ["ciudad"], schemas.RAW_WEATHER, keys)
    lake.append_partitioned(frame("e", "e"), path)
    assert cities() == ["c", "d", "e", "e"]
    old = lake.superseded_folders(spark, path, keys)
    assert len(old) == 2 and not {f"{path}/{x}" for x in old} & {x.rsplit("/", 1)[0].removeprefix("file://") for x in lake.read_raw_weather(spark, path).inputFiles()}


def test_the_second_of_two_writers_fails(spark, scratch):
    path = f"{scratch}/t"
    lake.overwrite_with_schema(spark.createDataFrame([("a", 1)], PLAIN), path)
    before = lake.listing(spark, path)
    lake.overwrite_with_schema(spark.createDataFrame([("b", 1)], PLAIN), path)
    with pytest.raises(lake.ConcurrentWrite):
        lake._switch(spark, path, before, [])
    assert rows(table(spark, path)) == [("b", 1)]


def test_compaction_merges_files_and_keeps_rows(spark, scratch):
    path = f"{scratch}/raw"
    first = [raw_row(c, day, hour) for c in "ab" for day in ("2024-07-01", "2024-07-02") for hour in ("07", "08")]
    lake.append_partitioned(spark.createDataFrame(first, schemas.RAW_WEATHER), path)
    again = [raw_row("a", "2024-07-01"), raw_row("a", "2024-07-01"), raw_row("c", "2024-07-01")]
    for row in again:
        lake.append_partitioned(spark.createDataFrame([row], schemas.RAW_WEATHER), path)
    reader = lake.read_raw_weather(spark, path)
    report = {(r.fecha, r.hora): r.archivos_antes for r in lake.compact_partitions(spark, path).collect()}
    assert report == {("2024-07-01", "07"): 4, ("2024-07-01", "08"): 1, ("2024-07-02", "07"): 1, ("2024-07-02", "08"): 1}
    assert rows(lake.read_raw_weather(spark, path)) == rows(reader) == sorted(first + again)
    after = {(r.fecha, r.hora): (r.filas, r.archivos) for r in lake.partition_files(spark, path).collect()}
    assert after[("2024-07-01", "07")] == (5, 1) and {n for _, n in after.values()} == {1}
    files = set(lake.read_raw_weather(spark, path).inputFiles())
    assert sum("version=" in f for f in files) == 1
    lake.compact_partitions(spark, path)
    assert set(lake.read_raw_weather(spark, path).inputFiles()) == files
    # A small target size spreads a partition over several files.
    lake.append_partitioned(spark.createDataFrame([raw_row(f"x{i}", "2024-07-01") for i in range(400)], schemas.RAW_WEATHER), path)
    lake.append_partitioned(spark.createDataFrame([raw_row("y", "2024-07-01")] * 2, schemas.RAW_WEATHER).repartition(2), path)
    size = {(r.fecha, r.hora): r.bytes for r in lake.partition_files(spark, path).collect()}[("2024-07-01", "07")]
    lake.compact_partitions(spark, path, target_bytes=size // 2)
    after = {(r.fecha, r.hora): (r.filas, r.archivos) for r in lake.partition_files(spark, path).collect()}
    assert after[("2024-07-01", "07")][0] == 407 and 1 <= after[("2024-07-01", "07")][1] <= 3
