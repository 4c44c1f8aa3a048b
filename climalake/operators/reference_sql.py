"""Reference SQL (DuckDB) for reports whose results are exactly reproducible.

Each constant computes one report over views named after the lake tables
(``clima_horario``, ``ciudades_metadata``, ``ciudades``, ``respuestas_clima``,
``respuestas_geo``).  The tests run them beside the Spark operators.  Means
and sums use the same six-decimal fixing as the operators.
"""

from climalake.operators.cleaning import LATEST_HOURLY_SQL, latest_hourly_sql
from climalake.operators.summaries import DAILY_SUMMARY_SQL, PROCESSED_HOURLY_SQL, REFRESHED_HOURLY_SQL, daily_summary_sql
from climalake.sources.responses import (
    FORECAST_ROWS_SQL,
    FORECAST_VALIDITY_SQL,
    GEOCODING_USABLE_SQL,
    METADATA_SNAPSHOT_SQL,
)

_L = f"({LATEST_HOURLY_SQL})"


def _xsum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(18,6))) AS DOUBLE)"


def _xmean(x: str) -> str:
    return f"({_xsum(x)} / count(*))"


def _hour_no(t: str) -> str:
    return f"(date_diff('day', DATE '1970-01-01', CAST(substr({t}, 1, 10) AS DATE)) * 24 + CAST(substr({t}, 12, 2) AS BIGINT))"


MONTHLY_SUMMARY_SQL = f"""
WITH d AS (
  SELECT city, fecha, max(temperatura_c) tmax, min(temperatura_c) tmin,
         sum(CAST(temperatura_c AS DECIMAL(18,6))) tsum, sum(CAST(precipitacion_mm AS DECIMAL(18,6))) psum,
         count(*) FILTER (WHERE viento_kmh > 50) alerts, count(*) n
  FROM {_L} GROUP BY city, fecha)
SELECT city, substr(fecha, 1, 7) AS mes, max(tmax) AS temp_max_c, min(tmin) AS temp_min_c,
       CAST(sum(tsum) AS DOUBLE) / sum(n) AS temp_promedio_c, CAST(sum(psum) AS DOUBLE) AS precipitacion_total,
       CAST(count(*) FILTER (WHERE psum > 0) AS BIGINT) AS dias_con_lluvia,
       CAST(sum(alerts) AS BIGINT) AS horas_con_alerta, CAST(sum(n) AS BIGINT) AS horas
FROM d GROUP BY city, substr(fecha, 1, 7)
"""

PROVINCE_DAILY_SUMMARY_SQL = f"""
WITH d AS (
  SELECT city, fecha, count(*) n, sum(CAST(temperatura_c AS DECIMAL(18,6))) tsum, max(temperatura_c) tmax,
         sum(CAST(precipitacion_mm AS DECIMAL(18,6))) psum, count(*) FILTER (WHERE viento_kmh > 50) alerts
  FROM {_L} GROUP BY city, fecha)
SELECT m.provincia, d.fecha, CAST(count(DISTINCT d.city) AS BIGINT) AS ciudades, CAST(sum(n) AS BIGINT) AS horas,
       CAST(sum(tsum) AS DOUBLE) / sum(n) AS temp_promedio_c, max(tmax) AS temp_max_c,
       CAST(sum(psum) AS DOUBLE) AS precipitacion_total, CAST(sum(alerts) AS BIGINT) AS horas_con_alerta
FROM d JOIN ciudades_metadata m ON d.city = m.ciudad_nombre
WHERE m.provincia IS NOT NULL
GROUP BY m.provincia, d.fecha
"""

HOURLY_CLIMATOLOGY_SQL = f"""
SELECT city, hora, {_xmean("temperatura_c")} AS temp_media_c, {_xmean("humidity_pct")} AS humedad_media,
       {_xmean("viento_kmh")} AS viento_medio_kmh, CAST(count(*) AS BIGINT) AS dias
FROM {_L} GROUP BY city, hora
"""

WEATHER_CODE_HISTOGRAM_SQL = f"""
WITH c AS (SELECT city, CAST(trunc(weather_code) AS BIGINT) AS weather_code, CAST(count(*) AS BIGINT) AS horas
           FROM {_L} GROUP BY 1, 2)
SELECT city, weather_code, horas, horas / sum(horas) OVER (PARTITION BY city) AS proporcion FROM c
"""

WINDIEST_CITIES_PER_DAY_SQL = f"""
WITH d AS (SELECT fecha, city, max(viento_kmh) AS viento_max_kmh FROM {_L} GROUP BY fecha, city),
r AS (SELECT *, row_number() OVER (PARTITION BY fecha ORDER BY viento_max_kmh DESC, city) AS rango FROM d)
SELECT fecha, CAST(rango AS INTEGER) AS rango, city, viento_max_kmh FROM r WHERE rango <= 3
"""

CITY_RECORDS_SQL = f"""
WITH l AS {_L}, m AS (SELECT city, max(temperatura_c) a, min(temperatura_c) b, max(viento_kmh) c FROM l GROUP BY city)
SELECT m.city,
       m.a AS temp_max_c, (SELECT min(time_utc) FROM l WHERE l.city = m.city AND l.temperatura_c = m.a) AS temp_max_en,
       m.b AS temp_min_c, (SELECT min(time_utc) FROM l WHERE l.city = m.city AND l.temperatura_c = m.b) AS temp_min_en,
       m.c AS viento_max_kmh, (SELECT min(time_utc) FROM l WHERE l.city = m.city AND l.viento_kmh = m.c) AS viento_max_en
FROM m
"""

LATEST_READING_PER_CITY_SQL = f"""
SELECT city, time_utc, temperatura_c, humidity_pct, viento_kmh, precipitacion_mm, fecha_extraccion
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY time_utc DESC) rn FROM {_L}) WHERE rn = 1
"""

NULL_AUDIT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE "time" IS NULL) + count(*) FILTER (WHERE ciudad IS NULL)
       + count(*) FILTER (WHERE fecha_extraccion IS NULL) + count(*) FILTER (WHERE fecha IS NULL)
       + count(*) FILTER (WHERE hora IS NULL)
       + count(*) FILTER (WHERE temperature_2m IS NULL OR isnan(temperature_2m))
       + count(*) FILTER (WHERE relative_humidity_2m IS NULL OR isnan(relative_humidity_2m))
       + count(*) FILTER (WHERE wind_speed_10m IS NULL OR isnan(wind_speed_10m))
       + count(*) FILTER (WHERE precipitation IS NULL OR isnan(precipitation))
       + count(*) FILTER (WHERE weather_code IS NULL OR isnan(weather_code))
       + count(*) FILTER (WHERE latitud IS NULL OR isnan(latitud))
       + count(*) FILTER (WHERE longitud IS NULL OR isnan(longitud)) AS n
  FROM clima_horario)
SELECT CAST(n AS BIGINT) AS nulos_antes, CAST(n AS BIGINT) AS nulos_reemplazados, CAST(0 AS BIGINT) AS nulos_restantes FROM c
"""

HOURLY_COMPLETENESS_SQL = """
WITH h AS (SELECT coalesce(ciudad, 'Sin dato') AS city, fecha, "time", count(*) AS n
           FROM clima_horario GROUP BY 1, 2, 3)
SELECT city, fecha, CAST(sum(n) AS BIGINT) AS filas_crudas, CAST(count(*) AS BIGINT) AS horas_distintas,
       CAST(24 - count(*) AS BIGINT) AS horas_faltantes, CAST(sum(n) - count(*) AS BIGINT) AS filas_superadas
FROM h GROUP BY city, fecha
"""

EXTRACTION_LAG_PROFILE_SQL = """
WITH r AS (SELECT CAST(date_diff('day', CAST(fecha AS DATE), CAST(substr(fecha_extraccion, 1, 10) AS DATE)) AS INTEGER) AS d,
                  ciudad, fecha_extraccion FROM clima_horario)
SELECT d AS dias_retraso, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(DISTINCT (coalesce(ciudad, chr(0)), ciudad IS NULL, fecha_extraccion)) AS BIGINT) AS extracciones
FROM r GROUP BY d
"""

ORPHAN_WEATHER_CITIES_SQL = f"""
SELECT city, CAST(count(*) AS BIGINT) AS horas, min(fecha) AS primera_fecha, max(fecha) AS ultima_fecha
FROM {_L} l WHERE NOT EXISTS (SELECT 1 FROM ciudades_metadata m WHERE m.ciudad_nombre = l.city)
GROUP BY city
"""

ROLLING_24H_PRECIPITATION_SQL = f"""
SELECT city, time_utc,
       CAST(sum(CAST(precipitacion_mm AS DECIMAL(18,6))) OVER (
         PARTITION BY city ORDER BY {_hour_no("time_utc")} RANGE BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS precip_24h
FROM {_L}
"""

WIND_ALERT_EPISODES_SQL = f"""
WITH a AS (SELECT city, time_utc, viento_kmh, {_hour_no("time_utc")} AS h FROM {_L} WHERE viento_kmh > 50),
g AS (SELECT *, h - row_number() OVER (PARTITION BY city ORDER BY h) AS run FROM a)
SELECT city, arg_min(time_utc, h) AS inicio, arg_max(time_utc, h) AS fin, CAST(count(*) AS BIGINT) AS horas,
       max(viento_kmh) AS viento_max_kmh
FROM g GROUP BY city, run
"""

COLD_BAND_STREAKS_SQL = f"""
WITH a AS (SELECT city, time_utc, {_hour_no("time_utc")} AS h FROM {_L} WHERE temperatura_c < 10),
g AS (SELECT *, h - row_number() OVER (PARTITION BY city ORDER BY h) AS run FROM a),
s AS (SELECT city, count(*) AS n, min(h) AS h0, arg_min(time_utc, h) AS inicio FROM g GROUP BY city, run)
SELECT city, CAST(max(n) AS BIGINT) AS horas_max, arg_min(inicio, (-n, h0)) AS inicio, CAST(count(*) AS BIGINT) AS espacios
FROM s GROUP BY city
"""

STALE_CITIES_SQL = """
WITH last AS (SELECT ciudad AS nombre, max(fecha) AS ultima_fecha FROM clima_horario WHERE ciudad IS NOT NULL GROUP BY ciudad)
SELECT c.ciudad_id, c.nombre, l.ultima_fecha,
       CAST(date_diff('day', CAST(l.ultima_fecha AS DATE), DATE '2024-12-31') AS INTEGER) AS dias_sin_datos
FROM ciudades c LEFT JOIN last l USING (nombre)
WHERE l.ultima_fecha IS NULL OR CAST(l.ultima_fecha AS DATE) < DATE '2024-12-31' - INTERVAL 7 DAY
"""

BACKFILL_REQUESTS_SQL = """
WITH d AS (SELECT c.ciudad_id, c.nombre, c.latitud, c.longitud, CAST(CAST(g.day AS DATE) AS VARCHAR) AS fecha
           FROM ciudades c, generate_series(DATE '2024-12-01', DATE '2024-12-31', INTERVAL 1 DAY) g(day)),
p AS (SELECT DISTINCT ciudad AS nombre, fecha FROM clima_horario WHERE ciudad IS NOT NULL)
SELECT ciudad_id, nombre, fecha,
       'https://api.meteo.example/v1/forecast?latitude=' || CAST(latitud AS VARCHAR) || '&longitude=' || CAST(longitud AS VARCHAR)
       || '&hourly=temperature_2m%2Crelative_humidity_2m%2Cwind_speed_10m%2Cprecipitation%2Cweather_code&start_date='
       || fecha || '&end_date=' || fecha || '&timezone=America%2FArgentina%2FBuenos_Aires&wind_speed_unit=kmh' AS url
FROM d WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.nombre = d.nombre AND p.fecha = d.fecha)
"""

FORECAST_REVISIONS_SQL = """
WITH r AS (
  SELECT coalesce(ciudad, 'Sin dato') AS city, "time" AS time_utc, fecha_extraccion,
         coalesce(CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS t,
         coalesce(CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, 0.0) AS hu,
         coalesce(CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END, 0.0) AS v,
         coalesce(CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, 0.0) AS p,
         coalesce(CASE WHEN isnan(weather_code) THEN NULL ELSE weather_code END, 0.0) AS wc,
         latitud AS la, longitud AS lo
  FROM clima_horario),
a AS (
  SELECT city, time_utc, count(DISTINCT fecha_extraccion) AS n, min(fecha_extraccion) AS f0, max(fecha_extraccion) AS f1,
         arg_min(t, (fecha_extraccion, -t, -hu, -v, -p, -wc, -la, -lo)) AS t0,
         arg_max(t, (fecha_extraccion, t, hu, v, p, wc, la, lo)) AS t1
  FROM r GROUP BY city, time_utc)
SELECT city, time_utc, CAST(n AS BIGINT) AS extracciones, f0 AS primera_extraccion, f1 AS ultima_extraccion,
       t0 AS temp_primera, t1 AS temp_ultima, t1 - t0 AS revision_c
FROM a WHERE n >= 2
"""

_RAW_COLUMNS = (
    '"time", temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation, weather_code, '
    "ciudad, latitud, longitud, fecha_extraccion, fecha, hora"
)

UNION_BATCHES_SQL = f"""
SELECT {_RAW_COLUMNS} FROM clima_horario
UNION ALL
SELECT "time", temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation, weather_code,
       ciudad, latitud, longitud, fecha_extraccion, fecha, CAST(NULL AS VARCHAR) AS hora
FROM ({FORECAST_ROWS_SQL})
"""

APPEND_PARTITIONED_SQL = f"""
SELECT {_RAW_COLUMNS} FROM clima_horario
UNION ALL
SELECT {_RAW_COLUMNS} FROM ({FORECAST_ROWS_SQL})
"""

PARTITION_PRUNED_SCAN_SQL = f"""
SELECT {_RAW_COLUMNS} FROM clima_horario WHERE fecha >= '2024-07-01' AND fecha <= '2024-07-07'
"""

FORECAST_REQUEST_BUILD_SQL = """
SELECT ciudad_id, nombre, latitud, longitud,
       'https://api.meteo.example/v1/forecast?latitude=' || CAST(latitud AS VARCHAR) || '&longitude=' || CAST(longitud AS VARCHAR)
       || '&hourly=temperature_2m%2Crelative_humidity_2m%2Cwind_speed_10m%2Cprecipitation%2Cweather_code'
       || '&start_date=2025-01-15&end_date=2025-01-15&timezone=America%2FArgentina%2FBuenos_Aires&wind_speed_unit=kmh' AS url
FROM ciudades
"""

GEOCODE_REQUEST_BUILD_SQL = """
SELECT ciudad_id, nombre,
       'https://geocoding.meteo.example/v1/search?name=' || replace(url_encode(nombre), '%20', '+')
       || '&count=1&language=es&format=json' AS url
FROM ciudades
"""

INTERPOLATE_MISSING_TEMPERATURE_SQL = f"""
WITH r AS (
  SELECT ciudad, "time", temperature_2m AS t,
         row_number() OVER (PARTITION BY ciudad, "time"
                            ORDER BY fecha_extraccion DESC, (temperature_2m IS NULL OR isnan(temperature_2m)) ASC,
                                     temperature_2m DESC NULLS LAST) AS rn
  FROM clima_horario WHERE ciudad IS NOT NULL),
l AS (SELECT ciudad, "time", t, {_hour_no('"time"')} AS h, (t IS NULL OR isnan(t)) AS miss FROM r WHERE rn = 1),
m AS (SELECT * FROM l WHERE miss),
k AS (SELECT * FROM l WHERE NOT miss),
b AS (SELECT m.ciudad, m."time", m.h, max(k.h) AS ha, arg_max(k."time", k.h) AS antes, arg_max(k.t, k.h) AS va
      FROM m JOIN k ON k.ciudad = m.ciudad AND k.h BETWEEN m.h - 6 AND m.h - 1 GROUP BY m.ciudad, m."time", m.h),
a AS (SELECT m.ciudad, m."time", min(k.h) AS hb, arg_min(k."time", k.h) AS despues, arg_min(k.t, k.h) AS vb
      FROM m JOIN k ON k.ciudad = m.ciudad AND k.h BETWEEN m.h + 1 AND m.h + 6 GROUP BY m.ciudad, m."time")
SELECT b.ciudad, b."time", b.antes, a.despues,
       b.va + (a.vb - b.va) * (CAST(b.h - b.ha AS DOUBLE) / CAST(a.hb - b.ha AS DOUBLE)) AS temperatura_interpolada
FROM b JOIN a ON a.ciudad = b.ciudad AND a."time" = b."time"
"""

HEAVY_HITTER_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, ciudad) AS INTEGER) AS rango, ciudad, CAST(n AS DOUBLE) AS filas_aprox
FROM (SELECT ciudad, count(*) AS n FROM clima_horario WHERE ciudad IS NOT NULL GROUP BY ciudad
      ORDER BY n DESC, ciudad LIMIT 10)
"""

DUPLICATE_METADATA_CITIES_SQL = f"""
WITH d AS (SELECT ciudad_nombre, count(*) AS n, list_sort(list(geo_id)) AS ids
           FROM ciudades_metadata GROUP BY ciudad_nombre HAVING count(*) >= 2),
h AS (SELECT city, count(*) AS c FROM {_L} GROUP BY city)
SELECT d.ciudad_nombre, CAST(d.n AS BIGINT) AS filas_metadata, d.ids AS geo_ids, CAST(coalesce(h.c, 0) AS BIGINT) AS horas_afectadas
FROM d LEFT JOIN h ON h.city = d.ciudad_nombre
"""


def _fill_sql(c: str) -> str:
    return f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 0.0)"


_ORDER_FILLED = ", ".join(
    f"{_fill_sql(c)} DESC"
    for c in ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation", "weather_code", "latitud", "longitud"]
)

FORECAST_ERROR_BY_LEAD_SQL = f"""
WITH r AS (SELECT * FROM clima_horario WHERE ciudad IS NOT NULL),
f AS (SELECT ciudad, "time", fecha_extraccion AS fe, temperature_2m AS ft
      FROM (SELECT *, row_number() OVER (PARTITION BY ciudad, "time"
                                         ORDER BY fecha_extraccion DESC, {_ORDER_FILLED}, fecha DESC, hora DESC) AS rn
            FROM r) WHERE rn = 1),
u AS (SELECT r.temperature_2m AS t, f.ft,
             epoch(strptime(r."time", '%Y-%m-%dT%H:%M')) - epoch(CAST(r.fecha_extraccion AS TIMESTAMP)) AS secs
      FROM r JOIN f ON r.ciudad = f.ciudad AND r."time" = f."time"
      WHERE r.temperature_2m IS NOT NULL AND NOT isnan(r.temperature_2m) AND f.ft IS NOT NULL AND NOT isnan(f.ft)
        AND r.fecha_extraccion < f.fe)
SELECT CAST(CASE WHEN secs > 0 THEN floor(secs / 3600) ELSE 0 END AS INTEGER) AS anticipacion_h,
       CAST(count(*) AS BIGINT) AS filas,
       CAST(sum(CAST(abs(t - ft) AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS error_medio_abs
FROM u GROUP BY 1
"""

METADATA_UPSERT_SQL = f"""
WITH n AS ({METADATA_SNAPSHOT_SQL})
SELECT * FROM ciudades_metadata m WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.ciudad_nombre = m.ciudad_nombre)
UNION ALL
SELECT * FROM n
"""

EXTRACT_JOB_SQL = f"""
WITH v AS ({FORECAST_VALIDITY_SQL}),
rows AS ({FORECAST_ROWS_SQL}),
g AS ({GEOCODING_USABLE_SQL}),
s AS ({METADATA_SNAPSHOT_SQL})
SELECT 'clima' AS flujo, CAST((SELECT count(*) FROM rows) AS BIGINT) AS filas_escritas,
       CAST((SELECT count(*) FROM v WHERE NOT valido) AS BIGINT) AS respuestas_rechazadas,
       CAST((SELECT count(DISTINCT ciudad) FROM rows) AS BIGINT) AS ciudades
UNION ALL
SELECT 'ciudades', CAST((SELECT count(*) FROM s) AS BIGINT),
       CAST((SELECT count(*) FROM g WHERE NOT utilizable) AS BIGINT),
       CAST((SELECT count(DISTINCT ciudad_nombre) FROM s) AS BIGINT)
"""

WIND_ALERTS_SQL = f"""
SELECT city, time_utc, viento_kmh, fecha_extraccion FROM {_L} WHERE viento_kmh > 50
"""

STAGE_METRICS_SQL = f"""
WITH c AS (
  SELECT (SELECT count(*) FROM clima_horario) AS raw_rows,
         (SELECT count(*) FROM ciudades_metadata) AS meta_rows,
         (SELECT count(*) FROM {_L}) AS latest_rows,
         (SELECT count(*) FROM ({PROCESSED_HOURLY_SQL})) AS joined_rows,
         (SELECT count(*) FROM ({DAILY_SUMMARY_SQL})) AS summary_rows)
SELECT etapa, metrica, CAST(valor AS BIGINT) AS valor FROM c, (VALUES
  ('lectura', 'filas_clima', 1), ('lectura', 'columnas_clima', 2), ('lectura', 'filas_metadata', 3),
  ('lectura', 'columnas_metadata', 4), ('duplicados', 'eliminados', 5), ('duplicados', 'restantes', 6),
  ('join', 'filas_antes', 7), ('join', 'filas_despues', 8), ('resumen', 'filas', 9),
  ('escritura', 'filas_clima', 10), ('escritura', 'filas_resumen', 11)) AS m(etapa, metrica, i),
LATERAL (SELECT CASE i WHEN 1 THEN raw_rows WHEN 2 THEN 12 WHEN 3 THEN meta_rows WHEN 4 THEN 12
                       WHEN 5 THEN raw_rows - latest_rows WHEN 6 THEN latest_rows WHEN 7 THEN latest_rows
                       WHEN 8 THEN joined_rows WHEN 9 THEN summary_rows WHEN 10 THEN joined_rows
                       ELSE summary_rows END AS valor)
"""

_UNION_SOURCE = f"(SELECT * FROM clima_horario UNION ALL SELECT * FROM ({FORECAST_ROWS_SQL}))"

HOURLY_UPSERT_CHANGES_SQL = f"""
WITH b AS ({LATEST_HOURLY_SQL}), a AS ({latest_hourly_sql(_UNION_SOURCE)})
SELECT CASE WHEN b.city IS NULL THEN 'insert' ELSE 'update' END AS accion, a.*
FROM a LEFT JOIN b ON a.city = b.city AND a.time_utc = b.time_utc
WHERE b.city IS NULL
   OR a.temperatura_c IS DISTINCT FROM b.temperatura_c OR a.humidity_pct IS DISTINCT FROM b.humidity_pct
   OR a.viento_kmh IS DISTINCT FROM b.viento_kmh OR a.precipitacion_mm IS DISTINCT FROM b.precipitacion_mm
   OR a.weather_code IS DISTINCT FROM b.weather_code OR a.latitud IS DISTINCT FROM b.latitud
   OR a.longitud IS DISTINCT FROM b.longitud OR a.fecha_extraccion IS DISTINCT FROM b.fecha_extraccion
   OR a.fecha IS DISTINCT FROM b.fecha OR a.hora IS DISTINCT FROM b.hora
"""

INCREMENTAL_DAILY_SUMMARY_SQL = f"""
WITH t AS (SELECT DISTINCT coalesce(ciudad, 'Sin dato') AS city, fecha FROM ({FORECAST_ROWS_SQL}))
SELECT s.* FROM ({daily_summary_sql(REFRESHED_HOURLY_SQL)}) s JOIN t ON s.city = t.city AND s.fecha = t.fecha
"""
