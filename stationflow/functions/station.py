"""Station-level column rules shared by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order of one station's snapshots: report time, then fetch time, then city and
# bike count, ascending with NULLs first. The trailing columns only break the
# remaining ties so that results never depend on partitioning.
SNAPSHOT_ORDER = ["timestamp", "ingestion_timestamp", "city", "free_bikes"]
SNAPSHOT_TIEBREAK = ["name", "latitude", "longitude", "empty_slots", "slots"]

# Order used where a station is the pair (city, station_id): city is part of
# the key, so it drops out of the order.
CITY_STATION_ORDER = ["timestamp", "ingestion_timestamp", "free_bikes"]


def status(free_bikes="free_bikes", empty_slots="empty_slots") -> Column:
    """'Empty' with no bikes, else 'Full' with no free docks, else 'Healthy'.

    A NULL count satisfies neither test, so both NULL gives 'Healthy'.
    """
    fb = F.col(free_bikes) if isinstance(free_bikes, str) else free_bikes
    es = F.col(empty_slots) if isinstance(empty_slots, str) else empty_slots
    return F.when(fb == 0, "Empty").when(es == 0, "Full").otherwise("Healthy")


def grid(c, digits: int = 2) -> Column:
    """Round a coordinate to ``digits`` decimals, half away from zero.

    The scaled product is taken in double precision first, so 1.005 gives 1.0
    (1.005 * 100 is 100.49999999999999).
    """
    scale = float(10 ** digits)
    x = F.col(c) if isinstance(c, str) else c
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def percent(part, whole) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double") * F.lit(100.0), w.cast("double"))


def falls_and_rises(previous: Column, current: Column) -> tuple[Column, Column]:
    """Estimated rentals (a fall in bikes) and returns (a rise) for one pair.

    A NULL current count gives 0 and 0.
    """
    rentals = F.when(previous > current, previous - current).otherwise(F.lit(0))
    returns = F.when(current > previous, current - previous).otherwise(F.lit(0))
    return rentals.cast("long"), returns.cast("long")
