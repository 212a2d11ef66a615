"""Command-line interface with one subcommand per job and options derived from its keyword-only parameters."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame

from patientflow.jobs import JOBS
from patientflow.sources.crm import CrmService
from patientflow.sources.csv_files import write_csv
from patientflow.sources.database import Database
from patientflow.sources.tables import JDBC_PREFIX, Source
from patientflow.spark_session import build_session

# Read secrets from environment variables to keep them out of process listings.
DB_CREDENTIAL_ENV_VARS = {
    "user": "PATIENTFLOW_DB_USER",
    "password": "PATIENTFLOW_DB_PASSWORD",
}
CRM_TOKEN_ENV_VAR = "PATIENTFLOW_CRM_TOKEN"

# Help text for shared options. Job-specific options are documented in the job's docstring.
OPTION_HELP = {
    "target": "the folder that holds what the job stores",
    "today": "the reporting day as YYYY-MM-DD; by default the real date",
    "crm": f"the address of the service, whose token is in {CRM_TOKEN_ENV_VAR}",
    "every": "keep running and look for new rows this often, such as '5 minutes'",
    "run_id": "the run to start or resume; by default the reporting day",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("patientflow").setLevel(logging.INFO)
    job = JOBS[args.job]
    options = {param.name: getattr(args, param.name) for param in _get_job_options(job)}
    _output_result(job(build_session(args.master), _source(args), **options), args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="patientflow", description="Clinic and CRM reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--source",
            required=True,
            help="a folder of tables, a JDBC URL, or catalog:NAMESPACE",
        )
        for param in _get_job_options(job):
            _add_option(subparser, param)
        subparser.add_argument(
            "--output", help="a new folder for the rows that the job returns"
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="of the output",
        )
        subparser.add_argument(
            "--column",
            nargs=2,
            action="append",
            default=[],
            metavar=("STORED", "DECLARED"),
            help="a column that the database calls by another name",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit has set it"
        )
    return parser


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(parser: ArgumentParser, param: inspect.Parameter) -> None:
    param_type = (*get_args(param.annotation), param.annotation)[0]
    if param.name == "target":
        kwargs = {"required": True}
    elif param.name == "today":
        kwargs = {"type": date.fromisoformat, "default": date.today()}
    elif param.name == "crm":
        parser = parser.add_mutually_exclusive_group(required=True)
        parser.add_argument(
            "--replay",
            action="store_true",
            help="replay the source's responses instead",
        )
        kwargs = {"type": _create_crm_service, "metavar": "URL"}
    elif param_type is bool:
        kwargs = {"action": "store_true"}
    else:
        kwargs = {
            "type": date.fromisoformat if param_type is date else param_type,
            "default": param.default,
        }
    default_help = f"by default {param.default}" if param.default else None
    parser.add_argument(
        "--" + param.name.replace("_", "-"),
        help=OPTION_HELP.get(param.name, default_help),
        **kwargs,
    )


def _create_crm_service(url: str) -> CrmService:
    if not os.environ.get(CRM_TOKEN_ENV_VAR):
        raise SystemExit(f"Set {CRM_TOKEN_ENV_VAR} to the token of the CRM service.")
    return CrmService(url, os.environ[CRM_TOKEN_ENV_VAR])


def _source(args: Namespace) -> Source:
    if not args.source.startswith(JDBC_PREFIX):
        return args.source
    credentials = {
        name: os.environ[env_var]
        for name, env_var in DB_CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(args.source, credentials, renamed=dict(args.column))


def _output_result(result: DataFrame, args: Namespace) -> None:
    """Write or show the result. Scheduled jobs (those with a target) never show it, to keep patient data out of logs."""
    if args.output and args.format == "csv":
        write_csv(result, args.output)
    elif args.output:
        result.write.parquet(args.output)
    elif "target" not in args:
        result.show(truncate=40)
