"""Business labels for days, hours and rates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business calendar: day names indexed by `order_dow`, weekend days and peak hours.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
WEEKEND_DAYS = (0, 6)
PEAK_HOURS = (10, 11, 14, 15, 16, 17)

# Six-hour periods starting at midnight. Reports use the names and charts use the labels.
PERIOD_NAMES = ("Late Night", "Morning", "Afternoon", "Evening")
PERIOD_LABELS = (
    "Late Night (00-05)",
    "Morning (06-11)",
    "Afternoon (12-17)",
    "Evening (18-23)",
)
HOURS_PER_PERIOD = 6


def day_name(day: Column) -> Column:
    """Return the name of a day of the week (0 to 6), or null for any other value."""
    return F.get(F.lit(list(DAY_NAMES)), day)


def day_type(day: Column, weekend_days: Sequence[int] = WEEKEND_DAYS) -> Column:
    """Label a day as 'Weekend' or 'Weekday'. Unknown days count as weekdays."""
    return F.when(day.isin(*weekend_days), "Weekend").otherwise("Weekday")


def hour_type(hour: Column, peak_hours: Sequence[int] = PEAK_HOURS) -> Column:
    """'Peak Hours' or 'Off-Peak Hours'; unknown hours are off-peak."""
    return F.when(hour.isin(*peak_hours), "Peak Hours").otherwise("Off-Peak Hours")


def day_period(hour: Column, names: Sequence[str] = PERIOD_NAMES) -> Column:
    """Return the name of the six-hour period that contains `hour`, or null outside 0 to 23."""
    return F.get(F.lit(list(names)), F.floor(hour / HOURS_PER_PERIOD).cast("int"))


@dataclass(frozen=True)
class Tiers:
    """Named rate tiers, ordered from highest to lowest. `names` has one more entry than the thresholds in `cuts`."""

    cuts: tuple[float, ...]
    names: tuple[str, ...]

    def of(self, rate: Column) -> Column:
        """Return the tier name for `rate`. A rate equal to a threshold maps to the lower tier, and null to the lowest."""
        cases = (
            F.when(rate > threshold, name)
            for threshold, name in zip(self.cuts, self.names[:-1], strict=True)
        )
        return F.coalesce(*cases, F.lit(self.names[-1]))
