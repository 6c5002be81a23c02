"""Report formatting as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_percent(
    numerator: Column, denominator: Column, digits: int = 2, missing: str = "-"
) -> Column:
    """Format ``numerator / denominator`` as a percentage text such as ``90.63%``.

    The share is rounded once, half up, in whole numbers, so 3.125% becomes
    3.13% and 12.3449998% stays 12.34%. A null or zero
    denominator, or a null numerator, gives ``missing``.
    """
    twice = denominator.cast("decimal(19,0)") * F.lit(2)
    scaled = numerator.cast("decimal(19,0)") * F.lit(200 * 10**digits) + denominator
    steps = (scaled - scaled % F.when(twice != 0, twice)) / F.when(twice != 0, twice)
    pct = steps.cast("decimal(28,0)") / F.lit(10**digits)
    text = F.concat(pct.cast(f"decimal(38,{digits})").cast("string"), F.lit("%"))
    ok = numerator.isNotNull() & denominator.isNotNull() & (denominator != 0)
    return F.when(ok, text).otherwise(F.lit(missing))
