"""Forecast docked bikes per station and hour, or run any step of that forecast on its own."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from dockcast import study
from dockcast.jobs import JOBS, JOBS_BY_TOPIC
from dockcast.models.boosted import FULL_BOOSTING, QUICK_BOOSTING, STANDARD_BOOSTING
from dockcast.models.forest import FULL_FOREST, QUICK_FOREST, STANDARD_FOREST
from dockcast.operators.folds import FoldPlan
from dockcast.plans.features import (
    FEATURE_GROUPS,
    describe_features,
    load_or_build_features,
)
from dockcast.plans.ingest import ingest_csv
from dockcast.plans.submission import run_forecast
from dockcast.session import build_session
from dockcast.sources.csv_files import QUOTED_LINE_BREAKS_KEY
from dockcast.sources.inputs import Inputs
from dockcast.sources.keyed_table import LIVE_LAYOUT, Layout
from dockcast.sources.stages import Stage
from dockcast.streaming.job import read_file_stream
from dockcast.streaming.readings import DayAheadForecast, GapFill, StationState
from dockcast.streaming.trips import HourlyFlows, TripIngest

_OUTPUT_FORMATS = ("parquet", "csv")
_MAX_DISPLAY_ROWS = 64

_LEARNER_PRESETS = {
    "quick": {"boosted": QUICK_BOOSTING, "forest": QUICK_FOREST},
    "standard": {"boosted": STANDARD_BOOSTING, "forest": STANDARD_FOREST},
    "full": {"boosted": FULL_BOOSTING, "forest": FULL_FOREST},
}


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    ingest_csv(spark, options.input, options.output).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return 0


def _features(spark: SparkSession, options: argparse.Namespace) -> int:
    feature_run = load_or_build_features(
        Inputs(spark, options.input),
        options.stages,
        file_format=options.format,
        without=options.without,
        refresh_merge=options.refresh_merge,
        refresh_features=options.refresh_features,
    )
    describe_features(feature_run.table).show()
    return 0


def _forecast(spark: SparkSession, options: argparse.Namespace) -> int:
    window_kwargs = {
        "train_months": options.train_months,
        "expanding": options.expanding,
    }
    written_df = run_forecast(
        spark,
        options.input,
        options.stages,
        options.output,
        learners=[_LEARNER_PRESETS[options.settings][name] for name in options.models],
        n_seeds=options.seeds,
        learn_change=options.learn == "change",
        feedback=options.learn == "next-hour",
        lag_blur=options.lag_blur,
        plan=FoldPlan(options.first_test_month, options.folds, **window_kwargs),
        backtest_dir=options.backtest,
        refresh_merge=options.refresh_merge,
        refresh_features=options.refresh_features,
    )
    return 1 if written_df.isEmpty() else 0


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    job = JOBS[options.job]
    optional_args = {"cutoff": options.cutoff, "output_dir": options.output}
    job_kwargs = {
        name: value for name, value in optional_args.items() if value is not None
    }
    if unsupported_args := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{options.job} takes no {' or '.join(sorted(unsupported_args))}"
        )
    result_df = job(spark, options.input, **job_kwargs)
    if options.result:
        result_path = f"{options.result}/{options.job}.{options.format}"
        Stage(spark, result_path, options.format).save(result_df)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)
    return 0


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    inputs = Inputs(spark, options.input)
    out_dir = options.output
    if options.job in ("station-state", "day-ahead") and not options.input:
        raise SystemExit(f"{options.job} also needs --input")
    layout = Layout(options.partition_days, options.buckets)
    job = {
        "trips": lambda: TripIngest(spark, out_dir, layout),
        "flows": lambda: HourlyFlows(spark, out_dir, layout),
        "gap-fill": lambda: GapFill(spark, out_dir, layout),
        "station-state": lambda: StationState(spark, out_dir, inputs.stations, layout),
        "day-ahead": lambda: DayAheadForecast.from_history(
            inputs, out_dir, options.cutoff, layout
        ),
    }[options.job]()
    stream_df = read_file_stream(
        spark, options.inbox, job.source, options.format, options.files_per_batch
    )
    job.start(stream_df, options.every).awaitTermination()
    return 0


def _format_job_list() -> str:
    lines = []
    for topic, jobs in JOBS_BY_TOPIC.items():
        lines.append(f"\n{topic}:")
        lines += [
            f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dockcast", description=__doc__)
    parser.add_argument(
        "--no-quoted-line-breaks",
        action="store_true",
        help="declare that no CSV input has any, so that many tasks can read one file",
    )
    commands = parser.add_subparsers(required=True)

    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "--input", required=True, help="folder with the input tables"
    )
    stage_args = argparse.ArgumentParser(add_help=False, parents=[input_args])
    stage_args.add_argument(
        "--stages", required=True, help="folder for the panel and feature stages"
    )
    stage_args.add_argument(
        "--refresh-merge", action="store_true", help="rebuild both stages"
    )
    stage_args.add_argument(
        "--refresh-features", action="store_true", help="rebuild the features"
    )

    ingest = commands.add_parser(
        "ingest", parents=[input_args], help="turn the CSV inputs into Parquet"
    )
    ingest.add_argument("--output", required=True, help="folder for the typed tables")
    ingest.set_defaults(command=_ingest)

    features = commands.add_parser(
        "features", parents=[stage_args], help="build the feature table"
    )
    features.add_argument("--format", choices=_OUTPUT_FORMATS, default="parquet")
    features.add_argument("--without", nargs="+", choices=FEATURE_GROUPS, default=())
    features.set_defaults(command=_features)

    default_plan = study.FOLD_PLAN
    forecast = commands.add_parser(
        "forecast", parents=[stage_args], help="write the forecast files"
    )
    forecast.add_argument(
        "--output", required=True, help="folder for the forecast files"
    )
    forecast.add_argument(
        "--backtest", help="folder that keeps each fold, to resume from"
    )
    forecast.add_argument(
        "--models", nargs="+", choices=_LEARNER_PRESETS["quick"], default=["boosted"]
    )
    forecast.add_argument("--settings", choices=_LEARNER_PRESETS, default="standard")
    forecast.add_argument(
        "--seeds", type=int, default=1, help="fits to average per model"
    )
    forecast.add_argument(
        "--learn",
        choices=("change", "count", "next-hour"),
        default="change",
        help="the change since the day opened, the count, or each hour from the forecasts before",
    )
    forecast.add_argument(
        "--lag-blur", type=float, default=study.LAG_DROPOUT_RATE, help="for next-hour"
    )
    forecast.add_argument(
        "--expanding", action="store_true", help="keep the first train start"
    )
    forecast.add_argument("--folds", type=int, default=default_plan.n_folds)
    forecast.add_argument("--train-months", type=int, default=default_plan.train_months)
    forecast.add_argument(
        "--first-test-month",
        type=date.fromisoformat,
        default=default_plan.first_test_month,
    )
    forecast.set_defaults(command=_forecast)

    run = commands.add_parser(
        "run",
        parents=[input_args],
        help="run one batch job",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument("job", choices=JOBS, metavar="job", help="one of the jobs below")
    run.add_argument(
        "--cutoff", type=date.fromisoformat, help="for jobs that look back from a day"
    )
    run.add_argument(
        "--output", help="for jobs that save tables or models: folder to keep them in"
    )
    run.add_argument(
        "--result", help="folder to save the result in; otherwise it is shown"
    )
    run.add_argument(
        "--format", choices=_OUTPUT_FORMATS, default="parquet", help="of the result"
    )
    run.set_defaults(command=_run)

    stream = commands.add_parser("stream", help="keep a table current as files arrive")
    stream.add_argument(
        "job", choices=("trips", "flows", "gap-fill", "station-state", "day-ahead")
    )
    stream.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the job's tables and progress"
    )
    stream.add_argument(
        "--input", help="folder with the stations and the stored status log"
    )
    stream.add_argument(
        "--format", choices=_OUTPUT_FORMATS, default="parquet", help="of arriving files"
    )
    stream.add_argument("--cutoff", type=date.fromisoformat, default=study.CUTOFF)
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--partition-days", type=int, default=LIVE_LAYOUT.days)
    stream.add_argument(
        "--buckets", type=int, default=LIVE_LAYOUT.buckets, help="partitions per period"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.set_defaults(command=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dockcast").setLevel(logging.INFO)
    spark_conf = (
        {QUOTED_LINE_BREAKS_KEY: "false"} if options.no_quoted_line_breaks else {}
    )
    return options.command(build_session(spark_conf), options)
