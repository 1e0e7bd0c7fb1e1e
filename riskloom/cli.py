"""Command line: run the five layers, or any single job. ``@FILE`` reads options from a file."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.sql import SparkSession

from riskloom.catalog import JOBS, writes_output, get_job_summary
from riskloom.errors import RiskloomError
from riskloom.plans.flow import LAYERS, MedallionPipeline, Folders
from riskloom.plans.release import CUTOFF, ChampionChallengerPipeline
from riskloom.sources import files
from riskloom.sources.schemas import DECLARED_SCHEMAS
from riskloom.sources.tables import read_parquet, write_table

log = logging.getLogger(__name__)

RESULT_FOLDER = "result"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command on the session configured by ``spark-submit`` and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except RiskloomError as error:
        is_expected = isinstance(error.__cause__, RiskloomError)
        log.error("%s", error, exc_info=None if is_expected else error.__cause__)
        return 1
    return 0


def _run_flow(options: argparse.Namespace) -> None:
    folder_overrides = {
        field.name: getattr(options, field.name) for field in fields(Folders)
    }
    folders = Folders.under(options.root, **folder_overrides)
    schemas = DECLARED_SCHEMAS if options.declared_types else None
    spark = _get_spark_session("flow")
    if options.saved_models:
        gate_kwargs = {
            "saved_models": read_parquet(spark, options.saved_models),
            "cutoff": options.cutoff,
        }
        pipeline = ChampionChallengerPipeline(
            spark, folders, schemas, options.multi_line, **gate_kwargs
        )
    else:
        pipeline = MedallionPipeline(spark, folders, schemas, options.multi_line)
    runs = (
        pipeline.resume(options.last)
        if options.resume
        else pipeline.run(options.first, options.last)
    )
    for run in runs:
        table_summary = ", ".join(
            f"{table.name} ({table.rows} rows, {table.columns} columns, {table.seconds:.1f} s)"
            for table in run.tables
        )
        print(f"{run.layer:8} {run.seconds:8.1f} s  {table_summary}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    job_kwargs = {"output_dir": options.output} if writes_output(job) else {}
    result_df = job(_get_spark_session(options.name), options.data, **job_kwargs)
    table_info = write_table(result_df, files.join(options.output, RESULT_FOLDER))
    print(f"{table_info.rows} rows in {table_info.path}")


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28} {get_job_summary(job)}")


def _get_spark_session(app_name_suffix: str) -> SparkSession:
    return SparkSession.builder.appName(f"riskloom {app_name_suffix}").getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskloom", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True)

    flow_parser = subparsers.add_parser(
        "flow", help="run the layers from raw CSV to published scores"
    )
    flow_parser.set_defaults(command=_run_flow)
    flow_parser.add_argument(
        "--root", required=True, help="folder that holds one subfolder per layer"
    )
    for name, default in asdict(Folders.under("ROOT")).items():
        flow_parser.add_argument(
            f"--{name}", metavar="DIR", help=f"instead of {default}"
        )
    start_group = flow_parser.add_mutually_exclusive_group()
    start_group.add_argument(
        "--resume", action="store_true", help="keep the layers that have finished"
    )
    start_group.add_argument(
        "--first", choices=LAYERS, default=LAYERS[0], help="layer to start with"
    )
    flow_parser.add_argument(
        "--last", choices=LAYERS, default=LAYERS[-1], help="layer to stop after"
    )
    flow_parser.add_argument(
        "--declared-types", action="store_true", help="skip type inference"
    )
    flow_parser.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in CSV fields"
    )
    gate_group = flow_parser.add_argument_group("release gate")
    gate_group.add_argument(
        "--saved-models", metavar="TABLE", help="keep its newest model unless beaten"
    )
    gate_group.add_argument(
        "--cutoff", type=int, default=CUTOFF, help="first payment second to judge on"
    )

    job_parser = subparsers.add_parser(
        "job", help="run one job on a folder of Parquet tables"
    )
    job_parser.set_defaults(command=_run_job)
    job_parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="see the command 'jobs'"
    )
    job_parser.add_argument("--data", required=True, help="folder of the input tables")
    job_parser.add_argument(
        "--output", required=True, help="folder for the result and the job's tables"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
