"""Validating and flattening landed service responses.

A landed response is one row per request with the service's status, body
and fetch clock.  Parsing uses declared payload schemas: every measurement is
a double, and an element of the wrong type nulls its whole array, which marks
the response invalid instead of silently dropping a value.  Equal-length
arrays are checked before unnesting, so short arrays are never padded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climalake import defaults as D
from climalake import schemas

TIME_ELEMENT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``respuesta_id``; rows landed twice are identical copies."""
    return responses.dropDuplicates(["respuesta_id"])


def http_error_message(context: Column, status: Column, body: Column) -> Column:
    """``Error en <context>: HTTP <status> - <first 200 characters of body>``."""
    return F.concat(
        F.lit("Error en "),
        context,
        F.lit(": HTTP "),
        status.cast("string"),
        F.lit(" - "),
        F.substring(F.coalesce(body, F.lit("")), 1, D.ERROR_BODY_CHARS),
    )


def _context(prefix: str) -> Column:
    return F.concat(F.lit(prefix), F.coalesce(F.col("nombre"), F.lit("")))


# What the JSON standard doesn't allow.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(responses: DataFrame, fields: T.StructType, column: str) -> DataFrame:
    """Adds the body as a struct of ``fields``, null unless the whole text is one JSON object.

    The parser stops at the end of a value and ignores what follows it.  So the
    body becomes the first of two array elements; the second, its own digest, is
    only found where the body ends with the object.
    """
    digest = F.md5("body")
    text = F.concat(F.lit("["), F.col("body"), F.lit(',{"_digest":"'), digest, F.lit('"}]'))
    element = T.StructType([*fields.fields, T.StructField("_digest", T.StringType())])
    parts = F.col("_parts")
    whole = (F.size(parts) == 2) & (F.get(parts, 1)["_digest"] == digest)
    return (
        responses.withColumn("_parts", F.from_json(text, T.ArrayType(element), STRICT))
        .withColumn(column, F.when(whole, F.get(parts, 0))).drop("_parts")
    )


def is_json(body: str) -> Column:
    """True when the text of a column is one JSON value of any kind, with nothing after it."""
    parts = F.from_json(F.concat(F.lit("["), F.col(body), F.lit(',"'), F.md5(body), F.lit('"]')), "array<string>", STRICT)
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, 1) == F.md5(body)), F.lit(False))


def validate_forecast(responses: DataFrame) -> DataFrame:
    """Add ``hourly`` (parsed arrays), ``valido`` and ``mensaje`` to each response.

    A response is valid when its status is 200 and its body is a JSON object
    whose ``hourly`` object holds ``time`` and the five measures as arrays of
    equal length, every time being ``YYYY-MM-DDTHH:MM`` text and every measure
    a number or null.  ``mensaje`` is null for valid responses.
    """
    df = with_json_object(responses, schemas.FORECAST_BODY, "_body")
    df = df.withColumn("hourly", F.when(F.col("status") == 200, F.col("_body.hourly")))
    is_object, h = F.col("_body").isNotNull(), F.col("hourly")
    names = ["time"] + D.HOURLY_VARIABLES
    present = reduce(lambda a, b: a & b, [h[n].isNotNull() for n in names])
    n_time = F.size(h["time"])
    same_length = reduce(lambda a, b: a & b, [F.size(h[n]) == n_time for n in D.HOURLY_VARIABLES])
    times_ok = F.forall(h["time"], lambda x: F.coalesce(x.rlike(TIME_ELEMENT_PATTERN) & (F.length(x) == 16), F.lit(False)))
    context = _context(D.FORECAST_ERROR_CONTEXT)

    def problem(text: str) -> Column:
        return F.concat(F.lit("Error en "), context, F.lit(f": {text}"))

    mensaje = (
        F.when(F.col("status") != 200, http_error_message(context, F.col("status"), F.col("body")))
        .when(F.col("status").isNull(), problem("sin estado HTTP"))
        .when(h.isNull() & ~is_object, problem("el cuerpo no es un objeto JSON"))
        .when(h.isNull(), problem("falta el objeto hourly"))
        .when(~present, problem("falta un arreglo horario o tiene valores no numéricos"))
        .when(~same_length, problem("los arreglos horarios tienen distinto largo"))
        .when(~times_ok, problem("hay horas nulas o mal formadas"))
    )
    return df.withColumn("mensaje", mensaje).withColumn("valido", F.col("mensaje").isNull()).drop("_body")


def response_report(validated: DataFrame) -> DataFrame:
    """The validation verdict of each response, without its body."""
    return validated.select("respuesta_id", "nombre", "status", "fetched_at", "valido", "mensaje")


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Rejected responses with their reason, in the quarantine table's columns."""
    return rejected_rows(validated, ~F.col("valido"))


def rejected_rows(validated: DataFrame, rejected: Column, columns: T.StructType = schemas.QUARANTINE) -> DataFrame:
    """The rejected responses in a quarantine table's columns.

    They come out of an array that is null for the others, since a filter would
    parse the bodies again.
    """
    return validated.select(F.inline(F.when(rejected, F.array(F.struct(*columns.fieldNames())))))


def hourly_unnest(validated: DataFrame) -> DataFrame:
    """One row per array position of each valid response, measures as doubles.

    Positions are 0-based in array order, and a response yields exactly as
    many rows as its time array has elements.
    """
    h = F.col("hourly")

    def element(tm: Column, i: Column) -> Column:
        fields = [i.alias("posicion"), tm.alias("time")]
        fields += [F.get(h[n], i).alias(n) for n in D.HOURLY_VARIABLES]
        return F.struct(*fields)

    keep = [c for c in validated.columns if c not in ("hourly", "body", "mensaje", "valido")]
    # No filter on validity: it would parse the bodies again, and a null array has no rows.
    return validated.select(*keep, F.inline(F.when(F.col("valido"), F.transform(h["time"], element))))


def forecast_rows(validated: DataFrame) -> DataFrame:
    """Raw hourly weather rows from valid responses, in the raw table's columns.

    The city and coordinates come from the request, the extraction clock is
    the fetch clock, and the partition keys are cut from the time text.
    """
    rows = hourly_unnest(validated)
    return rows.select(
        "time",
        *D.HOURLY_VARIABLES,
        F.col("nombre").alias("ciudad"),
        "latitud",
        "longitud",
        F.col("fetched_at").alias("fecha_extraccion"),
        F.substring("time", 1, 10).alias("fecha"),
        F.substring("time", 12, 2).alias("hora"),
    )


def ingest_forecast(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw rows and quarantine rows of landed forecast responses, each id counted once."""
    validated = validate_forecast(distinct_responses(responses))
    return forecast_rows(validated), quarantine_rows(validated)


# --- geocoding ---------------------------------------------------------------

GEO_FIELDS = [
    ("id", "geo_id"),
    ("name", "geo_nombre"),
    ("latitude", "latitud"),
    ("longitude", "longitud"),
    ("elevation", "elevacion_m"),
    ("country", "pais"),
    ("country_code", "codigo_pais"),
    ("admin1", "provincia"),
    ("timezone", "zona_horaria"),
    ("population", "poblacion"),
]


def validate_geocoding(responses: DataFrame) -> DataFrame:
    """Add ``primero`` (first result), ``utilizable``, ``motivo`` and ``mensaje`` to each response.

    ``motivo`` says why a response gives no metadata: ``http`` for a status other
    than 200, ``json`` for a body that isn't JSON as a whole, ``sin_resultados``
    for one without a search result.  It is null for usable responses.
    """
    # Results are kept as JSON text first, so a mistyped field in one result
    # nulls that field only, not the whole array.
    df = with_json_object(responses, schemas.GEOCODING_RESULTS_TEXT, "_body")
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    first = F.when(ok, F.from_json(F.get("_body.results", F.lit(0)), schemas.GEOCODING_RESULT))
    motivo = (
        F.when(~ok, "http").when(F.col("primero").isNotNull(), None)
        .when(F.col("_body").isNotNull() | is_json("body"), "sin_resultados").otherwise("json")
    )
    context = _context(D.GEOCODING_ERROR_CONTEXT)
    mensaje = F.when(F.col("motivo") == "http", http_error_message(context, F.col("status"), F.col("body"))).when(
        F.col("motivo") == "sin_resultados", F.concat(F.lit(D.NO_METADATA), F.coalesce("nombre", F.lit("")))
    )
    return (
        df.withColumn("primero", first).withColumn("motivo", motivo).drop("_body")
        .withColumn("mensaje", mensaje).withColumn("utilizable", F.col("motivo").isNull())
    )


def geocode_first_match(validated: DataFrame) -> DataFrame:
    """One metadata row per usable response, flattened from its first result only."""
    r = F.col("primero")
    return validated.where(F.col("utilizable")).select(
        "respuesta_id",
        F.col("nombre").alias("ciudad_nombre"),
        *[r[src].alias(dst) for src, dst in GEO_FIELDS],
        F.col("fetched_at").alias("fecha_extraccion"),
    )


def newest_first_matches(validated: DataFrame) -> DataFrame:
    """City metadata from the newest usable search of each requested name.

    Newest is the greatest fetch clock as text, ties to the greater response
    id; names are exact text and a namesake abroad is kept as found.
    """
    matches = geocode_first_match(validated)
    ordered = F.struct(F.col("fecha_extraccion"), F.col("respuesta_id"))
    cols = [c for c in schemas.METADATA_COLUMNS if c != "ciudad_nombre"]
    newest = matches.groupBy("ciudad_nombre").agg(F.max_by(F.struct(*cols), ordered).alias("m"))
    return newest.select("ciudad_nombre", *[F.col(f"m.{c}").alias(c) for c in cols])


def metadata_snapshot(geocoding_responses: DataFrame) -> DataFrame:
    """Metadata snapshot from landed geocoding responses, each response id counted once."""
    return newest_first_matches(validate_geocoding(distinct_responses(geocoding_responses)))


def geocoding_rejections(validated: DataFrame) -> DataFrame:
    """Quarantine rows of geocoding responses that give no metadata, with the reason."""
    return rejected_rows(validated, ~F.col("utilizable"), schemas.METADATA_QUARANTINE)


# --- reference SQL (DuckDB) ----------------------------------------------------


def _numeric_elements_sql(m: str) -> str:
    return (
        f"list_bool_and(list_transform(json_extract(body, '$.hourly.{m}[*]'), "
        f"lambda x: json_type(x) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')))"
    )


def _same_length_sql(m: str) -> str:
    return f"json_array_length(body, '$.hourly.{m}') = json_array_length(body, '$.hourly.time')"


_ARRAYS_SQL = " AND ".join(f"json_type(body, '$.hourly.{n}') = 'ARRAY'" for n in ["time"] + D.HOURLY_VARIABLES)
_ELEMENTS_SQL = " AND ".join(
    [_same_length_sql(m) for m in D.HOURLY_VARIABLES] + [_numeric_elements_sql(m) for m in D.HOURLY_VARIABLES]
)

# Reference SQL of the validity verdict of each distinct forecast response (body kept for unnesting).
FORECAST_VALIDITY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (respuesta_id) * FROM respuestas_clima ORDER BY respuesta_id),
j AS (SELECT *, CASE WHEN status = 200 AND json_valid(body)
                THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.hourly') = 'OBJECT', false)
                ELSE false END AS obj FROM r),
k AS (SELECT *, CASE WHEN obj THEN {_ARRAYS_SQL} ELSE false END AS arrays FROM j)
SELECT respuesta_id, nombre, latitud, longitud, status, fetched_at, body,
  CASE WHEN arrays THEN coalesce({_ELEMENTS_SQL}
      AND list_bool_and(list_transform(json_extract(body, '$.hourly.time[*]'),
          lambda x: json_type(x) = 'VARCHAR' AND regexp_full_match(x->>'$', '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}'))), false)
  ELSE false END AS valido
FROM k
"""

_ELEMENT_COLUMNS_SQL = ",\n       ".join(
    f"CAST(json_extract(body, '$.hourly.{m}[' || i || ']') AS DOUBLE) AS {m}" for m in D.HOURLY_VARIABLES
)

# Reference SQL of the unnested hourly rows of valid forecast responses.
HOURLY_UNNEST_SQL = f"""
SELECT respuesta_id, CAST(i AS INTEGER) AS posicion,
       json_extract_string(body, '$.hourly.time[' || i || ']') AS time,
       {_ELEMENT_COLUMNS_SQL}
FROM ({FORECAST_VALIDITY_SQL}) v, generate_series(0, CAST(json_array_length(body, '$.hourly.time') AS BIGINT) - 1) g(i)
WHERE valido
"""

# Reference SQL of the raw hourly rows derived from landed forecast responses.
FORECAST_ROWS_SQL = f"""
SELECT u.time, u.temperature_2m, u.relative_humidity_2m, u.wind_speed_10m, u.precipitation, u.weather_code,
       v.nombre AS ciudad, v.latitud, v.longitud, v.fetched_at AS fecha_extraccion,
       substr(u.time, 1, 10) AS fecha, substr(u.time, 12, 2) AS hora
FROM ({HOURLY_UNNEST_SQL}) u JOIN ({FORECAST_VALIDITY_SQL}) v USING (respuesta_id)
"""

_GEO_COLUMNS_SQL = """
       CAST(json_extract(body, '$.results[0].id') AS BIGINT) AS geo_id,
       json_extract_string(body, '$.results[0].name') AS geo_nombre,
       CAST(json_extract(body, '$.results[0].latitude') AS DOUBLE) AS latitud,
       CAST(json_extract(body, '$.results[0].longitude') AS DOUBLE) AS longitud,
       CAST(json_extract(body, '$.results[0].elevation') AS DOUBLE) AS elevacion_m,
       json_extract_string(body, '$.results[0].country') AS pais,
       json_extract_string(body, '$.results[0].country_code') AS codigo_pais,
       json_extract_string(body, '$.results[0].admin1') AS provincia,
       json_extract_string(body, '$.results[0].timezone') AS zona_horaria,
       CAST(json_extract(body, '$.results[0].population') AS BIGINT) AS poblacion"""

# Reference SQL of the usability verdict of each distinct geocoding response.
GEOCODING_USABLE_SQL = """
SELECT respuesta_id, nombre, status, body, fetched_at,
       CASE WHEN status = 200 AND json_valid(body)
            THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.results') = 'ARRAY', false)
                 AND coalesce(json_array_length(body, '$.results') > 0, false)
            ELSE false END AS utilizable
FROM (SELECT DISTINCT ON (respuesta_id) * FROM respuestas_geo ORDER BY respuesta_id)
"""

# Reference SQL of the first result of every usable geocoding response.
GEOCODE_FIRST_MATCH_SQL = f"""
SELECT respuesta_id, nombre AS ciudad_nombre,{_GEO_COLUMNS_SQL},
       fetched_at AS fecha_extraccion
FROM ({GEOCODING_USABLE_SQL}) WHERE utilizable
"""

# Reference SQL of the metadata snapshot: newest usable search per name, first result only.
METADATA_SNAPSHOT_SQL = f"""
SELECT ciudad_nombre, geo_id, geo_nombre, latitud, longitud, elevacion_m, pais, codigo_pais, provincia,
       zona_horaria, poblacion, fecha_extraccion
FROM (SELECT *, row_number() OVER (PARTITION BY ciudad_nombre ORDER BY fecha_extraccion DESC, respuesta_id DESC) AS rn
      FROM ({GEOCODE_FIRST_MATCH_SQL}))
WHERE rn = 1
"""
