"""Column expressions for validating measurements and converting units."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors to centimetres, kilograms and litres.
CENTIMETRES_PER_UNIT = {"mm": 0.1, "cm": 1.0, "m": 100.0, "in": 2.54}
KILOGRAMS_PER_UNIT = {"g": 0.001, "kg": 1.0, "lb": 0.45359237}
LITRES_PER_UNIT = {"ml": 0.001, "l": 1.0, "m3": 1000.0}


def is_positive(amount: Column) -> Column:
    """Return true for finite numbers greater than zero, and false for null and NaN."""
    return amount.isNotNull() & (amount > 0) & (amount < math.inf)


def unit_factor(unit: Column, factors: Mapping[str, float]) -> Column:
    """Look up a unit's conversion factor, ignoring case and padding. Unknown units return null."""
    factor_map = F.create_map(
        *(F.lit(item) for entry in factors.items() for item in entry)
    )
    return F.try_element_at(factor_map, F.lower(F.trim(unit)))


def convert_units(amount: Column, unit: Column, factors: Mapping[str, float]) -> Column:
    """Convert to the target unit of ``factors``. Return null if the amount or unit is invalid."""
    return F.when(
        is_positive(amount), amount.cast("double") * unit_factor(unit, factors)
    )
