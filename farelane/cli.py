"""Command-line interface: ``python -m farelane <job> --help``. Jobs can be scheduled like any other Spark job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from farelane.plans.catalog import get_named_queries
from farelane.ridership.pilot import DEFAULT_PILOT, Pilot
from farelane.ridership.study import run_fare_free_study
from farelane.roads.dimension import run_road_dimension
from farelane.roads.links import LINK_ATTRIBUTES
from farelane.roads.rules import (
    DEFAULT_LENGTH_CRS,
    DEFAULT_RULES,
    WGS84_CRS,
    ChainRules,
)
from farelane.session import build_session
from farelane.shooting.study import run_shot_mix_study
from farelane.sources.shapefiles import ShapefileFolder
from farelane.sources.stored_table import StoredTable

_MAX_DISPLAY_ROWS = 30


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelane").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    options.run(build_session(f"farelane {options.job}"), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farelane")
    parser.add_argument(
        "--quiet", action="store_true", help="log only warnings and errors"
    )
    jobs = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str,
        run: Callable[[SparkSession, Namespace], None],
        source_help: str,
        output_help: str,
    ) -> ArgumentParser:
        job = jobs.add_parser(name, help=run.__doc__, description=run.__doc__)
        job.add_argument("source", help=source_help)
        job.add_argument("output", help=output_help)
        job.set_defaults(run=run)
        return job

    roads = add_job(
        "road-dimension",
        _run_road_dimension,
        "folder with the road links",
        "path of the table",
    )
    roads.add_argument(
        "--table", default="dim_road_links", help="name of the table in the catalog"
    )
    roads.add_argument(
        "--table-format",
        help="parquet, orc, delta or the like; without it, versioned Parquet folders",
    )
    roads.add_argument(
        "--source-format",
        default="shapefile",
        help="'shapefile', or any format that Spark reads",
    )
    roads.add_argument(
        "--geometry-column",
        default="geometry_wkb",
        help="WKB or WKT column, unless reading shapefiles",
    )
    roads.add_argument(
        "--source-crs", type=int, default=WGS84_CRS, help="EPSG code of the coordinates"
    )
    roads.add_argument(
        "--length-crs",
        type=int,
        default=DEFAULT_LENGTH_CRS,
        help="EPSG code of the plane for lengths",
    )
    roads.add_argument(
        "--turn-limit",
        type=float,
        default=DEFAULT_RULES.turn_limit,
        help="degrees, for unnamed links",
    )
    roads.add_argument(
        "--ignore-class",
        action="store_true",
        help="don't prefer successors of the same class",
    )
    roads.add_argument(
        "--all-cycles",
        action="store_true",
        help="give every ring road and roundabout a chain",
    )

    add_job(
        "shapefile-audit",
        _run_shapefile_audit,
        "folder with the shapefiles",
        "path of the report",
    )

    fares = add_job(
        "fare-free-study",
        _run_fare_free_study,
        "folder with the CSV exports",
        "folder for the study's tables",
    )
    fares.add_argument(
        "--start",
        type=date.fromisoformat,
        default=DEFAULT_PILOT.start,
        help="first fare-free day",
    )
    fares.add_argument(
        "--routes", nargs="+", default=DEFAULT_PILOT.routes, help="the pilot routes"
    )

    add_job(
        "shot-mix-study",
        _run_shot_mix_study,
        "folder with the season CSV files",
        "folder for the study's tables",
    )

    query = add_job(
        "query",
        _run_query,
        "folder with the landed Parquet tables",
        "path of the result",
    )
    query.add_argument(
        "--name",
        required=True,
        choices=get_named_queries(),
        metavar="NAME",
        help="one of %(choices)s",
    )
    return parser


def _run_road_dimension(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the dimension of directed road links, ordered in street chains."""
    rules = ChainRules(
        turn_limit=options.turn_limit,
        prefer_same_class=not options.ignore_class,
        all_cycles=options.all_cycles,
    )
    run_road_dimension(
        spark,
        options.source,
        options.table,
        options.output,
        options.length_crs,
        table_format=options.table_format,
        source_format=options.source_format,
        source_crs=options.source_crs,
        geometry_column=options.geometry_column,
        rules=rules,
    )


def _run_shapefile_audit(spark: SparkSession, options: Namespace) -> None:
    """Check a delivery of shapefiles before loading it."""
    StoredTable(spark, options.output).overwrite(
        ShapefileFolder(spark, options.source).audit(LINK_ATTRIBUTES)
    )


def _run_fare_free_study(spark: SparkSession, options: Namespace) -> None:
    """Compare ridership before and after a fare-free pilot."""
    tables = run_fare_free_study(
        spark,
        options.source,
        options.output,
        Pilot(options.start, tuple(options.routes)),
    )
    tables["summary"].read().show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_shot_mix_study(spark: SparkSession, options: Namespace) -> None:
    """Compare the shot mix across seasons and eras."""
    run_shot_mix_study(spark, options.source, options.output)["findings"].read().show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query and store its result."""
    result = StoredTable(spark, options.output)
    result.overwrite(get_named_queries()[options.name](spark, options.source))
    result.read().show(_MAX_DISPLAY_ROWS)
