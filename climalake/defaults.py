"""Default parameters of the weather lake.

These values fix the column names, labels and thresholds of the raw and
processed tables, so they keep the spelling the tables were first published
with.
"""

# Public forecast and geocoding endpoints the extraction talks to.
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
GEOCODING_URL = "https://geocoding-api.open-meteo.com/v1/search"

# Hourly variables requested from the forecast service, in request order.
HOURLY_VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "precipitation",
    "weather_code",
]

# Time zone of every request; times in the lake are wall-clock times of it.
REQUEST_TIME_ZONE = "America/Argentina/Buenos_Aires"
WIND_SPEED_UNIT = "kmh"
HTTP_TIMEOUT_SECONDS = 15

# Geocoding search parameters: only the best match, Spanish names, JSON.
GEOCODING_COUNT = 1
GEOCODING_LANGUAGE = "es"
GEOCODING_FORMAT = "json"

# Raw-to-processed column names, applied all at once (source: target).
RENAMES = {
    "time": "time_utc",
    "temperature_2m": "temperatura_c",
    "relative_humidity_2m": "humidity_pct",
    "wind_speed_10m": "viento_kmh",
    "precipitation": "precipitacion_mm",
    "ciudad": "city",
}

# Fill values for missing cells: numbers become 0, text becomes this label.
NUMBER_FILL = 0
TEXT_FILL = "Sin dato"

# Temperature bands: below 10 °C cold, below 20 °C mild, otherwise warm.
COLD_BELOW_C = 10.0
MILD_BELOW_C = 20.0
BAND_COLD = "Frío"
BAND_MILD = "Templado"
BAND_WARM = "Cálido"

# Wind alert: strictly above 50 km/h.
WIND_ALERT_KMH = 50.0

# Wind chill (Environment Canada) applies at or below 10 °C and strictly above 4.8 km/h.
CHILL_MAX_TEMP_C = 10.0
CHILL_MIN_WIND_KMH = 4.8

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0088

# Prefix of the error text for a rejected forecast response: "<prefix><city>: HTTP <status> - <body[:200]>".
FORECAST_ERROR_CONTEXT = "forecast/"
GEOCODING_ERROR_CONTEXT = "geocoding/"
ERROR_BODY_CHARS = 200
# Text for a city that the geocoder doesn't find: "<text><city>".
NO_METADATA = "No se encontraron metadatos para "
