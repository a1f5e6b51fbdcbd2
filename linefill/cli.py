"""Command-line interface for running the full refresh, one of its stages or a single job."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from linefill import presets
from linefill.plans import (
    analysis,
    estimates,
    files,
    ingestion,
    lineage,
    maps,
    modelling,
    publishing,
    refresh,
    rejects,
    revisions,
    validation,
)
from linefill.session import build_session
from linefill.sources.landing import (
    append_landed_files,
    scan_landing_folder,
    scan_layer_files,
    upsert_layers,
)
from linefill.sources.tables import Inputs
from linefill.streaming import capacity, ingest, monitors
from linefill.vocabulary import RUN_TYPES

JOB_MODULES = (
    refresh,
    ingestion,
    validation,
    rejects,
    publishing,
    files,
    lineage,
    revisions,
    analysis,
    maps,
    estimates,
    modelling,
    ingest,
    capacity,
    monitors,
)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Job parameter name -> argparse settings. Each job exposes only the options that appear in its signature.
JOB_OPTIONS = {
    "output_dir": {"required": True, "help": "folder of the stored tables"},
    "stage": {"choices": refresh.STAGES, "help": "part of the refresh to run"},
    "export": {"action": "store_true", "help": "also replace the CSV exports"},
    "run_id": {"help": "the one run to process"},
    "run_type": {"choices": RUN_TYPES, "help": "how the run was started"},
    "retrieved_at": {
        "type": _parse_timestamp,
        "help": "time of the run, by default now",
    },
    "source_name": {"help": "the one feed to process"},
    "transformed_at": {
        "type": _parse_timestamp,
        "help": "time to stamp on rows, by default now",
    },
    "cutoffs": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "days to look back from",
    },
    "first_month": {"type": date.fromisoformat, "help": "first month to forecast"},
    "test_from": {
        "type": date.fromisoformat,
        "help": "first month held out for testing",
    },
    "months": {"type": int, "help": "months to forecast"},
    "places": {"type": int, "help": "length of each ranking"},
    "clusters": {"type": int, "help": "number of groups"},
    "deepest_zoom": {"type": int, "help": "last zoom to cut tiles for"},
    "loads": {"type": int, "help": "loads in which to merge the backlog"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: functions in ``JOB_MODULES`` whose first parameters are ``spark`` and ``input_dir``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    spark = spark or build_session()
    inputs = Inputs(spark, options["input_dir"])
    scan_kwargs = {name: options.get(name) for name in ("run_type", "run_id")} | {
        "ranges_path": inputs.path("file_ranges")
    }
    match options["command"]:
        case "init":
            presets.feeds(spark).write.parquet(inputs.path("feeds"))
            presets.feed_contracts(spark).write.parquet(inputs.path("feed_contracts"))
        case "land":
            append_landed_files(
                inputs,
                scan_landing_folder(inputs["feeds"], options["folder"], **scan_kwargs),
            )
        case "land_layers":
            layer_args = (
                options[name] for name in ("path", "feed_id", "role", "provider")
            )
            upsert_layers(inputs, scan_layer_files(spark, *layer_args, **scan_kwargs))
        case job_name:
            return _run_job(discover_jobs()[job_name], inputs, options)
    return 0


def _run_job(
    job: Callable[..., DataFrame], inputs: Inputs, options: Mapping[str, Any]
) -> int:
    job_kwargs = {
        name: options[name] for name in JOB_OPTIONS if options.get(name) is not None
    }
    result_df = job(inputs.spark, inputs.folder, **job_kwargs)
    if options["result_dir"]:
        result_df.write.parquet(options["result_dir"])
    else:
        result_df.show(truncate=40)
    return 1 if options["strict"] and _has_failures(result_df) else 0


def _has_failures(result_df: DataFrame) -> bool:
    failure_conditions = {
        "fatal": "fatal",
        "published": "NOT published",
        "intact": "NOT intact",
    }
    conditions = [
        condition
        for column, condition in failure_conditions.items()
        if column in result_df.columns
    ]
    return bool(conditions) and not result_df.filter(" OR ".join(conditions)).isEmpty()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linefill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input-dir", required=True, help="folder of the input tables"
        )
        return subparser

    add_command(
        "init",
        "Create the feeds and contracts of the five preset sources in a new input folder.",
    )
    land_parser = add_command(
        "land", "Add a folder of downloaded files to the landed files, as one run."
    )
    land_parser.add_argument("folder", help="folder that holds each feed's file")
    layers_parser = add_command(
        "land_layers", "Add downloaded GeoJSON files to the map layers of one line."
    )
    layers_parser.add_argument("path", help="a file, a folder or a glob")
    layers_parser.add_argument(
        "--feed-id", type=int, required=True, help="the line's throughput feed"
    )
    layers_parser.add_argument(
        "--role", choices=("corridor", "facility"), required=True
    )
    layers_parser.add_argument(
        "--provider", required=True, help="who published the layers"
    )
    for landing_parser in (land_parser, layers_parser):
        landing_parser.add_argument("--run-type", choices=RUN_TYPES, default="forced")
        landing_parser.add_argument(
            "--run-id", help="a name that no other run has, by default a random one"
        )
    for name, job in discover_jobs().items():
        subparser = add_command(name, inspect.getdoc(job))
        for parameter in inspect.signature(job).parameters:
            if parameter in JOB_OPTIONS:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **JOB_OPTIONS[parameter]
                )
        subparser.add_argument(
            "--result-dir",
            help="write the result to this new folder instead of showing its start",
        )
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="exit with 1 on anything fatal, blocked or lost",
        )
    return parser
