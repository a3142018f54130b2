"""Pilot configuration and the daily ridership aggregation shared by the date-based analyses."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, datediff, lit

AFFECTED = "Affected Routes"
NON_AFFECTED = "Non-Affected Routes"


@dataclass(frozen=True)
class Pilot:
    """The start date and routes of a fare-free pilot. Route ids are matched exactly."""

    # The defaults are the start date and the five routes of the 2023 pilot.
    start: date = date(2023, 9, 24)
    routes: tuple[str, ...] = ("A13", "S87", "U43", "U52", "W64")

    def has_route(self) -> Column:
        """Return whether ``route_id`` is a pilot route, or null if it is null."""
        return col("route_id").isin(*self.routes)

    def has_begun_by_text(self) -> Column:
        """Return whether the unparsed ``service_date`` is on or after the start date, using string comparison."""
        return col("service_date") >= self.start.isoformat()

    def annotate(self, days: DataFrame) -> DataFrame:
        """Add ``is_pilot``, ``day`` (offset from the start date) and ``is_post`` to the output of `route_days`."""
        day_offset = datediff("service_date", lit(self.start.isoformat()))
        return days.withColumns(
            {
                "is_pilot": self.has_route(),
                "day": day_offset,
                "is_post": day_offset >= 0,
            }
        )


DEFAULT_PILOT = Pilot()


def route_days(counts: DataFrame) -> DataFrame:
    """Aggregate non-null counts to one row per route and date, with ``riders`` as their mean.

    Rows with a null route, or whose ``service_date`` isn't a valid date in strict YYYY-MM-DD format, are dropped. With
    at most one row per route and date, downstream windows partitioned by route are bounded regardless of input size.
    """
    return (
        counts.filter(r"service_date rlike r'\A(?!0000)\d{4}-\d\d-\d\d\z'")
        .selectExpr(
            "route_id", "try_cast(service_date as date) as service_date", "riders"
        )
        .filter(
            "route_id is not null and service_date is not null and riders is not null"
        )
        .groupBy("route_id", "service_date")
        .agg(avg("riders").alias("riders"))
    )
