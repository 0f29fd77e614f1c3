"""K/D ratios as exact decimals, rounded half up."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _half_up_hundredths(num: Column, den: Column) -> Column:
    """round(num / den, 2) half up, for num >= 0 and den > 0, as an integer count of hundredths.

    Computed in integers, so no intermediate decimal rounding can move a tie.
    """
    top = F.lit(200) * num.cast("long") + den.cast("long")
    bottom = F.lit(2) * den.cast("long")
    return ((top - F.pmod(top, bottom)) / bottom).cast("long")


def player_kd(kills: Column, deaths: Column) -> Column:
    """kills / max(deaths, 1), half up to 2 places, as decimal(18,2)."""
    den = F.greatest(deaths.cast("long"), F.lit(1).cast("long"))
    hundredths = _half_up_hundredths(kills, den)
    return (hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)")


def clan_kd(kills: Column, deaths: Column) -> Column:
    """kills / deaths, half up to 2 places, as decimal(20,2); null when deaths is 0."""
    den = F.when(deaths > 0, deaths.cast("long"))
    hundredths = _half_up_hundredths(kills, den)
    return (hundredths.cast("decimal(22,0)") * F.lit(Decimal("0.01"))).cast("decimal(20,2)")
