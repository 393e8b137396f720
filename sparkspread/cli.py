"""List the jobs, import delivered files as an input table, or run a job."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from sparkspread.catalogue import get_all_jobs
from sparkspread.session import build_session
from sparkspread.sources.imports import import_table
from sparkspread.sources.outputs import OutputFolder, VerificationError
from sparkspread.sources.schemas import SCHEMAS
from sparkspread.sources.tables import SchemaError

PREVIEW_ROWS = 20


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = _setting(text)
    return name, json.loads(value)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job_fn in get_all_jobs().items():
        print(f"{name:31} {inspect.getdoc(job_fn).splitlines()[0]}")


def _import_table(options: argparse.Namespace) -> None:
    import_table(
        _create_session(options),
        options.table,
        options.source,
        options.data_dir,
        options.encoding,
    )


def _run_job(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    job_fn = get_all_jobs()[options.job]
    writes_outputs = "output_dir" in inspect.signature(job_fn).parameters
    job_kwargs = dict(options.set) | (
        {"output_dir": options.output_dir} if writes_outputs else {}
    )
    if unknown := job_kwargs.keys() - inspect.signature(job_fn).parameters.keys():
        raise SystemExit(
            f"sparkspread: {options.job} has no parameter {', '.join(sorted(unknown))}"
        )
    result = job_fn(spark, options.data_dir, **job_kwargs)
    if options.keep_result or not writes_outputs:
        result = OutputFolder(spark, options.output_dir).write(options.job, result)
    result.show(PREVIEW_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sparkspread", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparsers.add_parser(
        "list", help="show every job and what it is for"
    ).set_defaults(action=_list_jobs)

    import_parser = subparsers.add_parser(
        "import", help="turn delivered files into an input table"
    )
    import_parser.add_argument("table", choices=list(SCHEMAS))
    import_parser.add_argument("source", help="a file, or a folder of files")
    import_parser.add_argument("data_dir", help="the folder of input tables")
    import_parser.add_argument(
        "--encoding",
        default="UTF-8",
        help="of text other than settlements, which is ISO-8859-1",
    )
    import_parser.set_defaults(action=_import_table)

    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run_parser.add_argument(
        "job", choices=list(get_all_jobs()), metavar="job", help="a name from `list`"
    )
    run_parser.add_argument(
        "data_dir", help="the folder of input tables, or the text that the job reads"
    )
    run_parser.add_argument(
        "output_dir", help="where the job's outputs go, or its result if it has none"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        help="a job's parameter, as NAME=JSON",
    )
    run_parser.add_argument(
        "--keep-result",
        action="store_true",
        help="store the result beside the job's own outputs",
    )
    run_parser.set_defaults(action=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sparkspread").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except (
        AnalysisException,
        FileNotFoundError,
        SchemaError,
        VerificationError,
    ) as error:
        raise SystemExit(f"sparkspread: {error}") from error
