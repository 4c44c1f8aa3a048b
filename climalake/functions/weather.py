"""Weather-derived expressions: temperature band, wind alert and wind chill."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from climalake import defaults as D
from climalake.functions.numeric import nan_to_null, round_half_even_decimal


def temperature_band(
    t: Column,
    cold_below: float = D.COLD_BELOW_C,
    mild_below: float = D.MILD_BELOW_C,
) -> Column:
    """'Frío' below 10 °C, 'Templado' below 20 °C, 'Cálido' otherwise.

    A missing temperature falls through to the warm band, as a chain of
    comparisons does when every comparison is false.
    """
    t = nan_to_null(t)
    return (
        F.when(t < cold_below, F.lit(D.BAND_COLD))
        .when(t < mild_below, F.lit(D.BAND_MILD))
        .otherwise(F.lit(D.BAND_WARM))
    )


def wind_alert(v: Column, threshold: float = D.WIND_ALERT_KMH) -> Column:
    """True when the wind is strictly above the threshold; missing wind is no alert."""
    return F.coalesce(nan_to_null(v) > threshold, F.lit(False))


def wind_chill_formula(t: Column, v: Column) -> Column:
    """Environment Canada wind chill index for °C and km/h, unrounded."""
    v16 = F.pow(v, F.lit(0.16))
    return F.lit(13.12) + F.lit(0.6215) * t - F.lit(11.37) * v16 + F.lit(0.3965) * t * v16


def wind_chill(
    t: Column,
    v: Column,
    max_temp: float = D.CHILL_MAX_TEMP_C,
    min_wind: float = D.CHILL_MIN_WIND_KMH,
) -> Column:
    """Apparent temperature: the wind chill to one decimal where it applies, else t.

    It applies at t <= 10 °C with wind strictly above 4.8 km/h.  Halves round
    to even on the value's shortest decimal form, and -0.0 becomes 0.0.
    """
    tn, vn = nan_to_null(t), nan_to_null(v)
    applies = F.coalesce((tn <= max_temp) & (vn > min_wind), F.lit(False))
    return F.when(applies, round_half_even_decimal(wind_chill_formula(tn, vn), 1)).otherwise(t)
