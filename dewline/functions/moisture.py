"""Psychrometric formulas for vapor pressure, humidity and dew point.

Temperatures are in °C, relative humidity in %, pressures in hPa and absolute humidity in g/m³.
Input ranges are not validated; undefined or non-finite results are returned as null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dewline.functions.numbers import finite_or_null

# Coefficients of the Magnus formula over water (Bolton 1980), used below freezing as well.
MAGNUS_PRESSURE_HPA = 6.112
MAGNUS_SLOPE = 17.67
MAGNUS_OFFSET_C = 243.5
# Ideal gas law factor for water vapor in g·K/(m³·hPa), and 0 °C in kelvin.
VAPOR_DENSITY_FACTOR = 216.7
ZERO_CELSIUS_K = 273.15


def _magnus_exponent(temp: Column) -> Column:
    return F.try_divide(MAGNUS_SLOPE * temp, MAGNUS_OFFSET_C + temp)


def _saturation_vapor_pressure(temp: Column) -> Column:
    return MAGNUS_PRESSURE_HPA * F.exp(_magnus_exponent(temp))


def _vapor_pressure(temp: Column, humidity: Column) -> Column:
    return _saturation_vapor_pressure(temp) * humidity / 100


def saturation_pressure(temp: Column) -> Column:
    """Compute the saturation vapor pressure."""
    return finite_or_null(_saturation_vapor_pressure(temp))


def vapor_pressure(temp: Column, humidity: Column) -> Column:
    """Compute the partial pressure of water vapor."""
    return finite_or_null(_vapor_pressure(temp, humidity))


def absolute_humidity(temp: Column, humidity: Column) -> Column:
    """Compute grams of water vapor per cubic metre, for comparing indoor and outdoor air."""
    temp_k = ZERO_CELSIUS_K + temp
    return finite_or_null(
        F.try_divide(VAPOR_DENSITY_FACTOR * _vapor_pressure(temp, humidity), temp_k)
    )


def relative_humidity(temp: Column, abs_humidity: Column) -> Column:
    """Convert absolute to relative humidity (the inverse of :func:`absolute_humidity`)."""
    temp_k = ZERO_CELSIUS_K + temp
    saturation_term = VAPOR_DENSITY_FACTOR * _saturation_vapor_pressure(temp)
    return finite_or_null(F.try_divide(100 * abs_humidity * temp_k, saturation_term))


def dew_point(temp: Column, humidity: Column) -> Column:
    """Compute the temperature at or below which condensation forms; null at zero humidity."""
    exponent = F.when(humidity > 0, F.ln(humidity / 100)) + _magnus_exponent(temp)
    return finite_or_null(
        F.try_divide(MAGNUS_OFFSET_C * exponent, MAGNUS_SLOPE - exponent)
    )
