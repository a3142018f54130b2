"""End-to-end pipeline for the fare-free study, from CSV exports to report and chart tables."""

from pyspark.sql import SparkSession

from farelane.operators.profile import profile_summary
from farelane.ridership import periods, series
from farelane.ridership.exports import load_exports
from farelane.ridership.pilot import DEFAULT_PILOT, Pilot
from farelane.sources.scratch import materialize, scratch_scope
from farelane.sources.stored_table import StoredTable, store_tables


def run_fare_free_study(
    spark: SparkSession, source_dir: str, output_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> dict[str, StoredTable]:
    """Run the study on the exports in ``source_dir``, write its tables to ``output_dir`` and return them by name.

    The outputs are ``data_check`` (a profile of each dataset), the four route average tables, ``category_means``,
    ``daily_series``, ``tick_dates`` and ``summary``. Invalid records are written to ``rejected_records``.
    """
    with scratch_scope():
        records = load_exports(
            spark, source_dir, f"{output_dir}/rejected_records"
        ).drop("file")
        total_ridership = records.filter("dataset = 'total'")
        period_stats = materialize(
            periods.route_periods(total_ridership, pilot), "route-periods"
        )
        tables = {
            "data_check": profile_summary(records, by=["dataset"]),
            **periods.split_by_category(periods.category_averages(period_stats)),
            "category_means": periods.category_means(period_stats),
            "daily_series": series.daily_series(total_ridership, pilot),
            "tick_dates": series.tick_dates(total_ridership, pilot),
            "summary": periods.group_summary(period_stats),
        }
        return store_tables(spark, output_dir, tables)
