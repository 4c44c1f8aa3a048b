"""Fields of landed JSON responses, and how they change from day to day."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = {bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def body_fields(body: str | None) -> list[dict[str, str]] | None:
    """Path and type of every value of a JSON object, each pair once; None when the text isn't one.

    A path joins object keys with dots and ends in ``[]`` for elements of an
    array.  Nulls have no type.
    """
    try:
        todo = [("", json.loads(body or "", parse_constant=_reject))]
    except (ValueError, RecursionError):
        return None
    if not isinstance(todo[0][1], dict):
        return None
    found = set()
    while todo:
        path, value = todo.pop()
        if path and value is not None:
            found.add((path, KINDS[type(value)]))
        if isinstance(value, dict):
            todo += [(f"{path}.{key}" if path else key, x) for key, x in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", x) for x in value]
    return [{"campo": path, "tipo": kind} for path, kind in sorted(found)]


@F.pandas_udf(T.ArrayType(T.StructType().add("campo", T.StringType()).add("tipo", T.StringType())))
def fields_of(bodies: pd.Series) -> pd.Series:
    return bodies.map(body_fields, na_action=None)


def field_changes(responses: DataFrame, flow: str) -> DataFrame:
    """Fields that appear, vanish or change type against the previous day with usable bodies.

    Each day's fields are reduced to distinct paths and types first, so the
    comparison sees a small table.
    """
    day = F.substring("fetched_at", 1, 10)
    found = responses.where("status = 200").select(day.alias("dia"), fields_of("body").alias("campos")).where("campos is not null")
    # An object without any value still makes its day count.
    typed = found.select("dia", F.explode_outer("campos").alias("c")).select("dia", "c.*").distinct()
    types = typed.groupBy("dia", "campo").agg(F.sort_array(F.collect_set("tipo")).alias("tipos"))
    days = typed.select("dia").distinct()
    days = days.select("dia", F.lag("dia").over(Window.orderBy("dia")).alias("dia_anterior")).where("dia_anterior is not null")
    none = F.array().cast("array<string>")
    named = types.where("campo is not null")
    now = named.join(days, "dia").select("dia", "dia_anterior", "campo", F.col("tipos").alias("despues"), none.alias("antes"))
    before = named.withColumnRenamed("dia", "dia_anterior").join(days, "dia_anterior").select(
        "dia", "dia_anterior", "campo", none.alias("despues"), F.col("tipos").alias("antes")
    )
    both = now.unionByName(before).groupBy("dia", "dia_anterior", "campo").agg(F.max("antes").alias("tipos_antes"), F.max("despues").alias("tipos_despues"))
    change = F.when(F.size("tipos_antes") == 0, "aparece").when(F.size("tipos_despues") == 0, "desaparece").otherwise("tipo")
    return both.where("tipos_antes <> tipos_despues").select(
        F.lit(flow).alias("flujo"), "dia", "dia_anterior", "campo", change.alias("cambio"), "tipos_antes", "tipos_despues"
    )
