"""Readable names of encoded model inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_name(raw: str | Column) -> Column:
    """Drop everything up to the first '__'; names without '__' stay as they are.

    'cat__Fuel_Type_Bi__Fuel' -> 'Fuel_Type_Bi__Fuel'; 'intercept' -> 'intercept'.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    pos = F.instr(c, "__")
    return F.when(pos > 0, c.substr(pos + 2, F.length(c))).otherwise(c)
