"""Credit-portfolio analytics on Spark."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.errors import CreditloomError, InputError
from creditloom.features.point_in_time import features_as_of
from creditloom.forecasting import reports, scenarios
from creditloom.forecasting.seasonal import forecast_horizon
from creditloom.forecasting.series import SEGMENT
from creditloom.mart.releases import current_release, export_to_database, open_mart
from creditloom.mart.tables import verify_tables
from creditloom.mart.views import check_views
from creditloom.models.boosting import REGULARISED, TREE_LIMIT, BoostingSettings
from creditloom.plans.default_model import MODEL_HISTORY, train_model
from creditloom.plans.forecast import fit_segments, own_book
from creditloom.plans.full_run import ALL_STAGES, FullRun
from creditloom.plans.intake import SOURCES, ingest_csv, ingest_exports
from creditloom.plans.load import LOANS_CLEAN
from creditloom.plans.mart import load_mart, release_revisions
from creditloom.plans.revisions import refresh_segment_risk
from creditloom.plans.scoring import run_application_scoring
from creditloom.queries.catalog import all_queries
from creditloom.session import build_session
from creditloom.sources.schemas import create_literal_df
from creditloom.sources.tables import read_table
from creditloom.streaming.inbox import FILES_PER_BATCH, Store, start_stream
from creditloom.streaming.ledger import (
    AlertStore,
    FeatureStore,
    LedgerStore,
    MonthStore,
)
from creditloom.streaming.scoring import DecisionStore, PredictionStore

SCENARIOS = {
    "velocity": scenarios.velocity_shock,
    "disbursement": scenarios.disbursement_surge,
}
LEDGER_STORES = {
    "ledger": LedgerStore,
    "months": MonthStore,
    "features": FeatureStore,
    "alerts": AlertStore,
}
REPORTS = {
    "segments": lambda book: reports.build_segment_report(reports.forecast_fact(book)),
    "fit": reports.fit_quality,
    "worst-months": reports.worst_fit_months,
    "ranking": reports.portfolio_forecast,
    "totals": reports.portfolio_totals,
}


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume the stages from raw tables to the mart."""
    full_run = FullRun(
        spark,
        args.data_dir,
        args.work_dir,
        _get_boosting_settings(args),
        args.account_links,
    )
    wanted = args.stage or ALL_STAGES
    executed = full_run.run(wanted, args.force)
    outcomes = [
        (stage, "ran" if stage in executed else "already finished") for stage in wanted
    ]
    return create_literal_df(spark, outcomes, {"stage": "string", "outcome": "string"})


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the clean ledger or loans of delivered CSV files, in place of the load stage."""
    return ingest_csv(spark, args.kind, args.csv_path, args.work_dir)


def intake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take in folders of ledger and loan exports by their headers, and account for every line."""
    folders = {"ledger": args.ledger_dir, "loans": args.loans_dir}
    files = ingest_exports(spark, folders, args.work_dir)
    refused = files.filter("not published").select("source").distinct().collect()
    if refused:
        raise InputError(f"not published: {', '.join(row.source for row in refused)}")
    return files


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and calibrate the default model on a stored master table, and show every round."""
    train_model(spark, args.work_dir, _get_boosting_settings(args))
    return MODEL_HISTORY.read(spark, args.work_dir)


def as_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give a Parquet table of loans and moments the behaviour features that were known then."""
    entries = read_table(
        spark, args.data_dir, "ledger_entries", received_at="timestamp_ntz"
    )
    links = read_table(spark, args.data_dir, "account_links")
    return features_as_of(
        spark.read.parquet(args.moments), args.moment_column, links, entries
    )


def mart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the mart from real links, bought scores and delivered forecasts."""
    return load_mart(spark, args.data_dir, args.mart_dir)


def release(spark: SparkSession, args: Namespace) -> DataFrame:
    """Release the mart of the revised loan book, and compare it with the first release."""
    return release_revisions(spark, args.data_dir, args.mart_dir)


def views(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check that the four views answer over a published mart."""
    return check_views(spark, current_release(spark, args.mart_dir))


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement over a published mart's tables and views."""
    open_mart(spark, args.mart_dir)
    return spark.sql(args.statement)


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Verify a published mart and copy its tables and views to a JDBC database."""
    verified = verify_tables(spark, current_release(spark, args.mart_dir))
    export_to_database(spark, args.mart_dir, args.jdbc_url)
    return verified


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a Parquet table of loan applications with a saved tree model."""
    applications = spark.read.parquet(args.applications)
    return run_application_scoring(applications, args.model_path, args.out_dir)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report on the forecasts that a run has stored."""
    book = _filter_by_segment(own_book(spark, args.work_dir), args.segment)
    reports.require_forecasts(book)
    return REPORTS[args.kind](book)


def what_if(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show how a run's forecasts move under a velocity shock or a disbursement surge."""
    fits = fit_segments(
        spark, args.work_dir, read_table(spark, args.data_dir, "state_regions")
    )
    horizon = forecast_horizon(_filter_by_segment(fits, args.segment), SEGMENT)
    return SCENARIOS[args.kind](horizon, args.percent)


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge loan revisions, store the segment risk view anew, and show what moved."""
    return refresh_segment_risk(spark, args.data_dir, args.store_dir)


def follow_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the clean ledger, its months, features or alerts up to date from arriving files."""
    return _stream_to_store(LEDGER_STORES[args.kind](spark, args.store_dir), args)


def follow_applications(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give each arriving loan application one stored decision."""
    return _stream_to_store(DecisionStore(spark, args.store_dir, args.model_path), args)


def follow_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the predictions of a run's clean loans current as scores arrive."""
    loans = LOANS_CLEAN.read(spark, args.work_dir)
    return _stream_to_store(PredictionStore(spark, args.store_dir, loans), args)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer one of the ready-made questions about the source tables."""
    return all_queries()[args.kind](spark, args.data_dir)


def _get_boosting_settings(args: Namespace) -> BoostingSettings:
    settings = REGULARISED if args.regularised else BoostingSettings()
    return replace(settings, max_trees=args.max_trees)


def _filter_by_segment(rows: DataFrame, segment: str | None) -> DataFrame:
    return rows.filter(col("segment_id") == segment) if segment else rows


def _stream_to_store(store: Store, args: Namespace) -> DataFrame:
    start_stream(
        store, args.inbox, args.files_per_batch, args.interval
    ).awaitTermination()
    return store.read()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="creditloom", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, *positionals: str, kinds: Sequence[str] = ()
    ) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(handler=handler)
        if kinds:
            options.add_argument(
                "kind", choices=kinds, metavar="kind", help=", ".join(kinds)
            )
        for positional in positionals:
            options.add_argument(positional)
        options.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        options.add_argument(
            "--rows", type=int, default=20, help="rows of the result to print"
        )
        return options

    staged = command(run, "data_dir", "work_dir")
    staged.add_argument(
        "--stage", action="append", choices=ALL_STAGES, help="only this stage"
    )
    staged.add_argument(
        "--force", action="store_true", help="also redo finished stages"
    )
    staged.add_argument(
        "--account-links", action="store_true", help="use links, not cohort pairs"
    )
    for training in (staged, command(train, "work_dir")):
        training.add_argument("--max-trees", type=int, default=TREE_LIMIT)
        training.add_argument(
            "--regularised", action="store_true", help="penalise leaves"
        )
    command(ingest, "csv_path", "work_dir", kinds=list(SOURCES))
    command(intake, "ledger_dir", "loans_dir", "work_dir")
    command(as_of, "data_dir", "moments", "moment_column")
    command(mart, "data_dir", "mart_dir")
    command(release, "data_dir", "mart_dir")
    command(views, "mart_dir")
    command(sql, "mart_dir", "statement")
    command(export, "mart_dir", "jdbc_url")
    command(score, "applications", "model_path", "out_dir")
    command(report, "work_dir", kinds=list(REPORTS)).add_argument("--segment")
    scenario = command(what_if, "data_dir", "work_dir", kinds=list(SCENARIOS))
    scenario.add_argument("percent", type=float, nargs="+")
    scenario.add_argument("--segment")
    command(refresh, "data_dir", "store_dir")
    for stream in (
        command(follow_ledger, "inbox", "store_dir", kinds=list(LEDGER_STORES)),
        command(follow_applications, "inbox", "store_dir", "model_path"),
        command(follow_scores, "inbox", "store_dir", "work_dir"),
    ):
        stream.add_argument(
            "--interval", help="keep running, with a batch every e.g. '1 minute'"
        )
        stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    command(query, "data_dir", kinds=list(all_queries()))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    try:
        result = args.handler(build_session(), args)
    except (CreditloomError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
    return 0
