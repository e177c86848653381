"""Command-line interface with one subcommand per batch or streaming job, plus ``query`` for named queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulseframe.jobs import end_to_end, evaluate, explore, ingest, prepare, score, train
from pulseframe.plans.catalog import QUERIES
from pulseframe.screening.models import load_model
from pulseframe.session import build_session
from pulseframe.sources.tables import write_table
from pulseframe.streaming import monitors, serving
from pulseframe.streaming.ingest import ingest_clean
from pulseframe.streaming.runtime import read_csv_inbox, read_inbox

JOBS = {
    "ingest": ingest.ingest,
    "explore": explore.explore,
    "quality": explore.report_quality,
    "prepare": prepare.prepare,
    "train": train.train,
    "train-prepared": train.train_prepared,
    "train-on-table": train.train_on_table,
    "train-without-leakage": train.train_without_leakage,
    "evaluate": evaluate.evaluate,
    "assess": evaluate.assess,
    "score-requests": score.score_requests,
    "score-incomplete-requests": score.score_incomplete_requests,
    "score-forms": score.score_forms,
    "score-records": score.score_records,
    "score-with-pipeline": score.score_with_pipeline,
    "train-and-score": end_to_end.train_and_score,
}

# Each stream's start function and input type: CSV, or the name of a table that arrives as Parquet files.
CSV = "CSV"
STREAMS = {
    "serve": (serving.serve, "api_requests"),
    "ingest-continuously": (ingest_clean, CSV),
    "monitor-requests": (monitors.monitor_requests, "api_requests"),
    "monitor-violations": (monitors.monitor_violations, "patients"),
    "monitor-confusion": (monitors.monitor_confusion, "holdout_scores"),
}

OPTION_HELP = {
    "source": "CSV files, or a patient_lines table whose name ends in .parquet",
    "separator": "character between the fields, by default a comma",
    "patients": "Parquet table of examination records",
    "requests": "Parquet table of logged requests",
    "forms": "Parquet table of entry forms",
    "scores": "Parquet table of held-out scores",
    "model": "model folder, or a saved_models table whose name ends in .parquet",
    "pipeline": "folder of a saved Spark ML pipeline: a scaler and a logistic classifier",
    "manifest": "JSON file that lists the pipeline's features in order",
    "table": "Parquet table with the feature columns and the label",
    "processed": "folder of the training table",
    "model_folder": "folder for the model and its reports",
    "results": "folder for the reports",
    "output": "folder for the written tables",
    "workspace": "folder for the training table, the model and the responses",
}


def _get_help_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "").replace("%", "%%")


def _run_stream(
    start: Callable[..., StreamingQuery],
    arrivals: str,
    spark: SparkSession,
    inbox: str,
    model: str | None = None,
    **options: str | None,
) -> None:
    model_kwargs = {"model": load_model(spark, model)} if model else {}
    stream_df = (
        read_csv_inbox(spark, inbox)
        if arrivals == CSV
        else read_inbox(spark, inbox, arrivals)
    )
    start(stream_df, **model_kwargs, **options).awaitTermination()


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    result_df = QUERIES[name](spark, data_dir)
    return write_table(result_df, f"{output}/{name}") if output else result_df


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands, deriving each job's options from its function signature."""
    parser = argparse.ArgumentParser(
        prog="pulseframe", description="Cardiovascular screening jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, handler: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, job in JOBS.items():
        command = add_command(name, _get_help_summary(job), job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            flag = f"--{param.name.replace('_', '-')}"
            required = param.default is param.empty
            command.add_argument(
                flag,
                required=required,
                default=param.default,
                help=OPTION_HELP[param.name],
            )

    for name, (start, input_type) in STREAMS.items():
        command = add_command(
            name, _get_help_summary(start), partial(_run_stream, start, input_type)
        )
        command.add_argument(
            "--inbox", required=True, help=f"folder in which {input_type} files arrive"
        )
        command.add_argument(
            "--output",
            required=True,
            help="folder for the written tables and the stream's progress",
        )
        command.add_argument(
            "--interval",
            help="such as '1 minute'; without it, work off the inbox and stop",
        )
        if "model" in inspect.signature(start).parameters:
            command.add_argument("--model", required=True, help=OPTION_HELP["model"])

    command = add_command(
        "query", "Run a named query over a folder of screening tables.", _run_query
    )
    command.epilog = "queries:\n" + "\n".join(
        f"  {name}: {_get_help_summary(query)}" for name, query in QUERIES.items()
    )
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument(
        "--data-dir",
        required=True,
        help="folder that holds the tables as <name>.parquet",
    )
    command.add_argument(
        "--output", help="folder in which to write the result as the table NAME"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    result_df = options.pop("run")(build_session(), **options)
    if result_df is not None:
        result_df.show(truncate=False)
