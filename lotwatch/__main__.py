"""Command-line entry point: run the full job and print the highest-risk parcels."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from lotwatch.features.columns import PIN, PROBABILITY
from lotwatch.model.growth import BoostSettings
from lotwatch.run import run_risk_job
from lotwatch.session import create_session, new_scratch_path
from lotwatch.sources.database import Database, land_sources
from lotwatch.sources.tables import SourceFolder
from lotwatch.study import DateRange, Study

# Read database credentials from environment variables so they do not appear in the process list.
CREDENTIAL_ENV_VARS = {"user": "LOTWATCH_DB_USER", "password": "LOTWATCH_DB_PASSWORD"}

PREVIEW_COLUMNS = (
    "risk_rank",
    PIN,
    "address",
    PROBABILITY,
    "land_ratio",
    "building_age",
    "community_area",
)
PREVIEW_ROWS = 10


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lotwatch").setLevel(logging.INFO)

    spark = create_session()
    study = Study(
        city=args.city,
        snapshot_year=args.snapshot_year,
        baseline_year=args.baseline_year,
        outcome=args.outcome and DateRange(*args.outcome),
        nearby_by_area=args.nearby_by_area,
    )
    result = run_risk_job(
        _load_sources(spark, args, study),
        args.output,
        tune=args.tune,
        reuse_importance=args.reuse_importance,
        timestamp=args.timestamp,
        study=study,
        settings=BoostSettings(n_estimators=args.trees),
    )
    if args.save_model:
        result.model.save(spark, args.save_model)
    result.metrics.show(vertical=True)
    result.top_list.orderBy("risk_rank").select(*PREVIEW_COLUMNS).show(
        PREVIEW_ROWS, truncate=False
    )


def _load_sources(
    spark: SparkSession, args: argparse.Namespace, study: Study
) -> SourceFolder:
    if not args.sources.startswith("jdbc:"):
        return SourceFolder(spark, args.sources)
    return land_sources(
        spark, _build_database(args), new_scratch_path(spark, "landing"), study
    )


def _build_database(args: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    timeouts = {
        "connect_seconds": args.connect_timeout,
        "statement_seconds": args.statement_timeout,
    }
    return Database(args.sources, credentials, dict(args.table), **timeouts)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lotwatch", description="Rank a city's parcels by their risk of demolition."
    )
    add = parser.add_argument
    add("sources", help="the folder of Parquet source tables, or a JDBC address")
    add("output", help="the folder for the four output files")
    add("--tune", action="store_true", help="search for the best tree settings first")
    add(
        "--reuse-importance",
        action="store_true",
        help="skip the explanation if importances are saved",
    )
    add("--timestamp", action="store_true", help="put the start time in the file names")
    add("--city", default=Study.city, help="the city, as the roll spells it")
    add(
        "--snapshot-year",
        type=int,
        default=Study.snapshot_year,
        help="describe parcels as of this year's end",
    )
    add(
        "--baseline-year",
        type=int,
        default=Study.baseline_year,
        help="measure value changes from this year",
    )
    add(
        "--outcome",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="the days that set the label",
    )
    add(
        "--nearby-by-area",
        action="store_true",
        help="count nearby demolitions per neighbourhood",
    )
    add(
        "--trees",
        type=int,
        default=BoostSettings.n_estimators,
        help="the number of trees, unless tuning",
    )
    add("--save-model", metavar="FILE", help="also save the trained model")
    add(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "RELATION"),
        help="a table's database name",
    )
    add(
        "--connect-timeout",
        type=int,
        default=Database.connect_seconds,
        help="seconds to wait for the database",
    )
    add(
        "--statement-timeout",
        type=int,
        default=Database.statement_seconds,
        help="seconds that a statement may run",
    )
    return parser


if __name__ == "__main__":
    main()
