"""Declared schemas of every lake table and response payload.

Types never depend on which values happen to arrive: partition keys stay
text, measurements are doubles, counts are longs.
"""

from pyspark.sql import types as T

from climalake.defaults import HOURLY_VARIABLES


def _struct(spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()

# Configured request list.
CITIES = _struct([("ciudad_id", L), ("nombre", S), ("latitud", D), ("longitud", D)])

# Raw hourly weather as appended by every extraction; fecha and hora are the partition keys.
RAW_WEATHER = _struct(
    [("time", S)]
    + [(v, D) for v in HOURLY_VARIABLES]
    + [("ciudad", S), ("latitud", D), ("longitud", D), ("fecha_extraccion", S), ("fecha", S), ("hora", S)]
)
RAW_WEATHER_COLUMNS = RAW_WEATHER.fieldNames()
MEASURE_COLUMNS = list(HOURLY_VARIABLES)

# City metadata snapshot from the geocoder.
METADATA = _struct(
    [
        ("ciudad_nombre", S),
        ("geo_id", L),
        ("geo_nombre", S),
        ("latitud", D),
        ("longitud", D),
        ("elevacion_m", D),
        ("pais", S),
        ("codigo_pais", S),
        ("provincia", S),
        ("zona_horaria", S),
        ("poblacion", L),
        ("fecha_extraccion", S),
    ]
)
METADATA_COLUMNS = METADATA.fieldNames()

# Landed responses: one row per request, with the service's answer.
FORECAST_RESPONSES = _struct(
    [
        ("respuesta_id", L),
        ("nombre", S),
        ("latitud", D),
        ("longitud", D),
        ("url", S),
        ("status", I),
        ("body", S),
        ("fetched_at", S),
    ]
)
GEOCODING_RESPONSES = _struct(
    [("respuesta_id", L), ("nombre", S), ("url", S), ("status", I), ("body", S), ("fetched_at", S)]
)

# Forecast body: the hourly member holds parallel arrays.  Every measure is
# parsed as double so JSON integers widen and no element is silently dropped.
FORECAST_HOURLY = _struct(
    [("time", T.ArrayType(S))] + [(v, T.ArrayType(D)) for v in HOURLY_VARIABLES]
)
FORECAST_BODY = _struct([("hourly", FORECAST_HOURLY)])

# Geocoding body: an optional results array of matches.
GEOCODING_RESULT = _struct(
    [
        ("id", L),
        ("name", S),
        ("latitude", D),
        ("longitude", D),
        ("elevation", D),
        ("country", S),
        ("country_code", S),
        ("admin1", S),
        ("timezone", S),
        ("population", L),
    ]
)
GEOCODING_BODY = _struct([("results", T.ArrayType(GEOCODING_RESULT))])
GEOCODING_RESULTS_TEXT = _struct([("results", T.ArrayType(S))])

# Latest hourly rows: renamed, filled, one row per city and hour; values not yet cast.
LATEST_HOURLY = _struct(
    [
        ("time_utc", S),
        ("temperatura_c", D),
        ("humidity_pct", D),
        ("viento_kmh", D),
        ("precipitacion_mm", D),
        ("weather_code", D),
        ("city", S),
        ("latitud", D),
        ("longitud", D),
        ("fecha_extraccion", S),
        ("fecha", S),
        ("hora", S),
    ]
)

# Processed hourly table.
PROCESSED_HOURLY = _struct(
    [
        ("time_utc", S),
        ("temperatura_c", D),
        ("humidity_pct", L),
        ("viento_kmh", D),
        ("precipitacion_mm", D),
        ("weather_code", L),
        ("city", S),
        ("latitud", D),
        ("longitud", D),
        ("fecha_extraccion", S),
        ("fecha", S),
        ("hora", S),
        ("temperatura_categoria", S),
        ("alerta_viento", B),
        ("sensacion_termica_c", D),
        ("elevacion_m", D),
        ("provincia", S),
        ("zona_horaria", S),
        ("poblacion", L),
    ]
)

# Daily summary per city and local day.
DAILY_SUMMARY = _struct(
    [
        ("city", S),
        ("fecha", S),
        ("temp_max_c", D),
        ("temp_min_c", D),
        ("temp_promedio_c", D),
        ("sensacion_max_c", D),
        ("sensacion_min_c", D),
        ("humedad_promedio", D),
        ("viento_max_kmh", D),
        ("viento_promedio", D),
        ("precipitacion_total", D),
        ("horas_con_alerta", L),
        ("registros_horarios", L),
    ]
)

# Quarantine of rejected responses.
QUARANTINE = _struct(
    [("respuesta_id", L), ("nombre", S), ("status", I), ("fetched_at", S), ("mensaje", S)]
)
METADATA_HISTORY = T.StructType(
    [f for f in METADATA.fields if f.name != "fecha_extraccion"]
    + _struct([("desde", S), ("hasta", S), ("observaciones", L)]).fields
)
TEMPERATURE_SKETCHES = T.StructType(
    [*_struct([("city", S), ("fecha", S), ("filas", L)]).fields, T.StructField("resumen", T.BinaryType())]
)
SPELLS = _struct([("city", S), ("desde", S), ("hasta", S)])
SILENCES = _struct([("city", S), ("ultima_senal", S), ("reanudacion", S)])
COMPLETENESS = _struct(
    [("city", S), ("fecha", S), ("filas_crudas", L), ("horas_distintas", L), ("horas_faltantes", L), ("filas_superadas", L)]
)
METADATA_QUARANTINE = _struct(
    [("respuesta_id", L), ("nombre", S), ("status", I), ("fetched_at", S), ("motivo", S), ("mensaje", S)]
)


def same_columns(a: T.StructType, b: T.StructType) -> bool:
    """True when two schemas have the same column names and types in the same order."""
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]
