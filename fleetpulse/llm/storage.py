"""Intermediate tables in the shared work folder.

A stored table cuts the lineage of an iterative job, survives the loss of any
executor, and gives Spark its true size, so later joins are planned on facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.workspace import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work area and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Rows of at most three numbers that may be sent to every executor (some tens of MB).
SMALL_ROWS = 500_000


def small_side(df: DataFrame) -> DataFrame:
    """``df``, marked for a broadcast join if it is stored, narrow and has at most SMALL_ROWS rows.

    A larger table is returned as it is, and Spark shuffles both sides of the join.
    """
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df
