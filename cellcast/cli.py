"""Command-line entry points of the jobs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellcast.catalog import all_queries
from cellcast.functions.grid import WORLD, Grid
from cellcast.operators.distributions import HISTOGRAM_BINS, NumericDistributions
from cellcast.operators.splits import TEST_START, TRAIN
from cellcast.operators.spreading import AttributionRule
from cellcast.plans.archive import frames, layers
from cellcast.plans.covariates import grids
from cellcast.plans.covariates.indicators import (
    BASE_YEAR,
    INDICATORS,
    read_indicator_files,
)
from cellcast.plans.events import files
from cellcast.plans.events.cleaning import (
    CAP_QUANTILE,
    audit_cleaning,
    clean_and_cap,
    read_events,
    rejected,
)
from cellcast.plans.events.store import EventStore
from cellcast.plans.heatmap.series import HeatmapSeries
from cellcast.plans.panel.bundle import BALANCING_METHODS, BundleSettings, write_bundle
from cellcast.plans.panel.features import PanelSettings
from cellcast.plans.profiling.census import profile_report, read_census
from cellcast.plans.racing.exports import LapArchive, export_season
from cellcast.plans.racing.laps import SESSION_TYPES, RaceTables
from cellcast.plans.stencil import forecast, ranking
from cellcast.plans.stencil.training import StencilSet
from cellcast.reporting import log_table
from cellcast.session import build_session
from cellcast.sources.csv import read_table_or_csv, write_csv
from cellcast.sources.files import child_path, read_all_files
from cellcast.sources.shapes import read_shapes
from cellcast.sources.tables import read_table, write_parquet
from cellcast.streaming.jobs import ingest_files

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_EVENTS_HELP = (
    "events as a Parquet table, or as CSV with a header if the path ends in .csv"
)
_DATA_HELP = "folder of <table>.parquet"
_OUTPUT_HELP = "output folder"


def _load_events(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_events(spark, args.events, args.infer_types, args.one_line_records)


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest event CSV files from a landing folder."""
    if args.new_only:
        events = ingest_files(spark, args.landing, args.output).catch_up()
    else:
        events = files.ingest(spark, args.landing, args.output).events
    log.info("%d events are stored", events.count())


def _run_clean(spark: SparkSession, args: Arguments) -> None:
    """Write the clean events and the rejected rows."""
    raw_df = _load_events(spark, args)
    write_parquet(clean_and_cap(raw_df, args.cap_quantile), args.output, "clean")
    write_parquet(rejected(raw_df), args.output, "rejected")
    log_table(log, "Cleaning audit", audit_cleaning(raw_df, args.cap_quantile))


def _run_revise(spark: SparkSession, args: Arguments) -> None:
    """Merge revisions into the event store."""
    store = EventStore(spark, args.store)
    if args.initial_events:
        store.load(read_events(spark, args.initial_events))
    store.merge(spark.read.parquet(args.revisions))
    if args.compact:
        store.compact()


def _run_bundle(spark: SparkSession, args: Arguments) -> None:
    """Write model-ready train and test sets."""
    panel_settings = PanelSettings(
        grid=Grid(*args.grid),
        cap_quantile=args.cap_quantile,
        label_edges=tuple(args.label_edges),
        test_start=args.test_start,
        cap_from_train=args.cap_from_train,
    )
    bundle_settings = BundleSettings(
        panel=panel_settings,
        balancing=args.balancing,
        components=args.components,
        embedding_dimensions=args.embedding_dimensions,
        seed=args.seed,
        next_month_labels=args.next_month_labels,
    )
    write_bundle(
        _load_events(spark, args), args.output, bundle_settings, source=args.events
    )


def _run_heatmaps(spark: SparkSession, args: Arguments) -> None:
    """Write the monthly heat maps as matrix files."""
    series = HeatmapSeries.build(
        _load_events(spark, args), Grid(*args.grid), args.attribution
    )
    series.export(args.output)
    write_parquet(series.index(), args.output, "frame_index")


def _run_covariates(spark: SparkSession, args: Arguments) -> None:
    """Write the country, GDP and density grids, raw and normalized."""
    if args.indicators:
        indicators = spark.read.parquet(args.indicators)
    else:
        indicators = read_indicator_files(
            spark, dict(zip(INDICATORS.values(), args.indicator_files))
        )
    shapes = read_shapes(spark, args.shapes, args.code_property, args.name_property)
    cells = grids.covariate_cells(shapes, indicators, args.year)
    grids.write_covariates(cells, args.output, args.year)
    grids.export_normalized(cells, args.output)


def _run_normalize_covariates(spark: SparkSession, args: Arguments) -> None:
    """Normalize GDP and density grids that are stored as matrix files."""
    grids.export_normalized(
        grids.read_covariates(spark, args.matrices, args.year), args.output
    )


def _run_rescale(spark: SparkSession, args: Arguments) -> None:
    """Split and scale the frames, and normalize the layers, of a folder of matrix files."""
    matrix_files = read_all_files(spark, args.matrices)
    frames.rescale(matrix_files, args.output)
    layers.export_normalized(layers.filter_layer_files(matrix_files), args.output)


def _run_stencil(spark: SparkSession, args: Arguments) -> None:
    """Write the neighbourhood training sets for all cells, or for one."""
    stencil = StencilSet.from_folder(spark, args.data)
    if args.cell:
        stencil.export_cell(*args.cell, args.output)
    else:
        stencil.export(args.output)


def _run_rank(spark: SparkSession, args: Arguments) -> None:
    """Rank the features of stored stencil sets and write the selections."""
    result = ranking.rank_exported(
        spark, args.sets, args.output, args.chi2_keep, args.mutual_info_keep
    )
    log_table(log, "Feature ranking", result.scores.orderBy("position"))


def _run_forecast(spark: SparkSession, args: Arguments) -> None:
    """Score the test period with a saved model, and forecast next month's heat map."""
    stencil = StencilSet.from_folder(spark, args.data)
    model = forecast.fit(stencil, stencil.frames_of(TRAIN))
    model.save(spark, child_path(args.output, "model"))
    write_parquet(
        forecast.score_test_period(stencil, model), args.output, "test_predictions"
    )
    forecast.forecast_next_month(stencil, args.output)


def _run_season(spark: SparkSession, args: Arguments) -> None:
    """Export a season's laps with weather and telemetry."""
    export_season(spark, args.data, args.season, args.session_types, args.output)


def _run_archive_laps(spark: SparkSession, args: Arguments) -> None:
    """Backfill the archive of enriched laps."""
    LapArchive(spark, args.archive).backfill(
        RaceTables.read(spark, args.data), args.parts_per_step
    )


def _run_profile(spark: SparkSession, args: Arguments) -> None:
    """Profile a census table."""
    log_table(
        log,
        "Columns",
        profile_report(read_census(spark, args.records), args.output).orderBy(
            "position"
        ),
    )


def _run_distributions(spark: SparkSession, args: Arguments) -> None:
    """Write summary statistics, moments, histograms and density curves for the given columns."""
    distributions = NumericDistributions.of(
        (
            read_table_or_csv(spark, args.table, StructType(), infer_others=True),
            args.columns,
        )
    )
    results = {
        "summary": distributions.describe(),
        "moments": distributions.moments(),
        "histograms": distributions.histograms(args.bins),
        "density_curves": distributions.density_curves(bins=args.bins),
    }
    for name, result in results.items():
        write_csv(result, args.output, f"{name}.csv")


def _run_export(spark: SparkSession, args: Arguments) -> None:
    """Export a table of a data folder as CSV with a header."""
    write_csv(
        read_table(spark, args.data, args.table), args.output, f"{args.table}.csv"
    )


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run any query on a data folder, and show or store its result."""
    result = all_queries()[args.name](spark, args.data)
    log_table(
        log,
        args.name,
        write_parquet(result, args.output, args.name) if args.output else result,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="cellcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, run: Callable[[SparkSession, Arguments], None], **path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for arg_name, help_text in path_args.items():
            command.add_argument(arg_name, help=help_text)
        if "events" in path_args:
            command.add_argument(
                "--infer-types",
                action="store_true",
                help="type further numeric CSV columns",
            )
            command.add_argument(
                "--one-line-records",
                action="store_true",
                help="the CSV has no quoted line breaks",
            )
        return command

    grid_kwargs = {
        "type": int,
        "nargs": 2,
        "default": (WORLD.rows, WORLD.cols),
        "metavar": ("ROWS", "COLS"),
    }
    defaults = BundleSettings()

    command = add_job(
        "ingest", _run_ingest, landing="folder of CSV files", output=_OUTPUT_HELP
    )
    command.add_argument(
        "--new-only",
        action="store_true",
        help="append the files that earlier such runs haven't seen",
    )

    command = add_job("clean", _run_clean, events=_EVENTS_HELP, output=_OUTPUT_HELP)
    command.add_argument("--cap-quantile", type=float, default=CAP_QUANTILE)

    command = add_job(
        "revise",
        _run_revise,
        revisions="Parquet table of revisions",
        store="folder of the event store",
    )
    command.add_argument("--initial-events", help=f"for a new store: {_EVENTS_HELP}")
    command.add_argument(
        "--compact", action="store_true", help="rewrite the stored events afterwards"
    )

    command = add_job("bundle", _run_bundle, events=_EVENTS_HELP, output=_OUTPUT_HELP)
    command.add_argument("--grid", **grid_kwargs)
    command.add_argument("--cap-quantile", type=float, default=CAP_QUANTILE)
    command.add_argument("--test-start", type=date.fromisoformat, default=TEST_START)
    command.add_argument(
        "--cap-from-train",
        action="store_true",
        help="keep the test period out of the cap",
    )
    command.add_argument(
        "--label-edges", type=float, nargs="+", default=defaults.panel.label_edges
    )
    command.add_argument(
        "--next-month-labels",
        action="store_true",
        help="label rows with the next month's class",
    )
    command.add_argument("--balancing", choices=BALANCING_METHODS)
    command.add_argument("--components", type=int, default=defaults.components)
    command.add_argument(
        "--embedding-dimensions",
        type=int,
        default=defaults.embedding_dimensions,
        help="0 for none",
    )
    command.add_argument("--seed", type=int, default=defaults.seed)

    command = add_job(
        "heatmaps", _run_heatmaps, events=_EVENTS_HELP, output=_OUTPUT_HELP
    )
    command.add_argument("--grid", **grid_kwargs)
    command.add_argument(
        "--attribution",
        type=AttributionRule,
        choices=list(AttributionRule),
        default=AttributionRule.MONTH_STARTS,
    )

    command = add_job(
        "covariates",
        _run_covariates,
        shapes="country shapes as a Parquet table or GeoJSON",
        output=_OUTPUT_HELP,
    )
    command.add_argument(
        "--code-property",
        default="country_code",
        help="where GeoJSON features keep their code",
    )
    command.add_argument(
        "--name-property",
        default="country_name",
        help="where GeoJSON features keep their name",
    )
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--indicators", help="Parquet table of both indicators")
    source_group.add_argument(
        "--indicator-files", nargs=2, metavar=("GDP_CSV", "DENSITY_CSV")
    )
    command.add_argument("--year", type=int, default=BASE_YEAR)

    command = add_job(
        "normalize-covariates",
        _run_normalize_covariates,
        matrices="folder of matrix files",
        output=_OUTPUT_HELP,
    )
    command.add_argument("--year", type=int, default=BASE_YEAR)

    add_job(
        "rescale", _run_rescale, matrices="folder of matrix files", output=_OUTPUT_HELP
    )

    command = add_job("stencil", _run_stencil, data=_DATA_HELP, output=_OUTPUT_HELP)
    command.add_argument("--cell", type=int, nargs=2, metavar=("ROW", "COL"))

    command = add_job(
        "rank", _run_rank, sets="output folder of the stencil job", output=_OUTPUT_HELP
    )
    command.add_argument("--chi2-keep", type=int, default=ranking.CHI2_TOP_K)
    command.add_argument(
        "--mutual-info-keep", type=int, default=ranking.MUTUAL_INFO_TOP_K
    )

    add_job("forecast", _run_forecast, data=_DATA_HELP, output=_OUTPUT_HELP)

    command = add_job("season", _run_season, data=_DATA_HELP)
    command.add_argument("season", type=int)
    command.add_argument("session_types", nargs="+", choices=SESSION_TYPES)
    command.add_argument("--output", default=".", help=_OUTPUT_HELP)

    command = add_job(
        "archive-laps",
        _run_archive_laps,
        data=_DATA_HELP,
        archive="folder of the archive",
    )
    command.add_argument(
        "--parts-per-step",
        type=int,
        help="how many seasons and types to make safe at a time",
    )

    command = add_job(
        "profile", _run_profile, records="Parquet table, or CSV with a header"
    )
    command.add_argument("--output", help="folder for the complete value counts")

    add_job(
        "export",
        _run_export,
        data=_DATA_HELP,
        table="name of the table",
        output=_OUTPUT_HELP,
    )

    command = add_job(
        "distributions",
        _run_distributions,
        table="Parquet table, or CSV with a header",
        output=_OUTPUT_HELP,
    )
    command.add_argument("columns", nargs="+")
    command.add_argument("--bins", type=int, default=HISTOGRAM_BINS)

    command = add_job("query", _run_query, data=_DATA_HELP)
    command.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="one of %(choices)s"
    )
    command.add_argument("--output", help=_OUTPUT_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job, logging its reports."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
