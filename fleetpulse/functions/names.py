"""Manufacturer names and VINs as producers mean them, whatever the case and outer spaces."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_name(name: Column | str) -> Column:
    """``name`` without outer spaces and with a-z in upper case; other letters stay."""
    return F.translate(F.trim(name), ascii_lowercase, ascii_uppercase)
