"""Vehicle identification number checks."""

from __future__ import annotations

from pyspark.sql import Column

# A well-formed VIN: 17 characters, digits or upper-case letters other than I, O and Q.
WELL_FORMED_VIN = r"^[A-HJ-NPR-Z0-9]{17}\z"


def is_well_formed_vin(vin: Column) -> Column:
    return vin.rlike(WELL_FORMED_VIN)
