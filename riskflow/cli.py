"""Command-line interface for running jobs manually or from a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from riskflow.plans import JOBS
from riskflow.plans.end_to_end import score_csv_files
from riskflow.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """List the available jobs, or run one and write or preview its result."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return

    if args.command == "score-csv":
        job, options = score_csv_files, {
            "input_dir": args.input_dir,
            "output_dir": args.work_dir,
        }
    else:
        job, options = jobs[args.job], {"data_dir": args.data_dir, **dict(args.option)}
        if args.work_dir:
            options["work_dir"] = args.work_dir
    parameters = inspect.signature(job).parameters
    if unknown_options := sorted(options.keys() - parameters.keys()):
        parser.error(f"{job.__name__} takes no {', '.join(unknown_options)}")
    options |= {
        name: int(value)
        for name, value in options.items()
        if isinstance(parameters[name].default, int)
    }

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskflow").setLevel(logging.INFO)
    result = job(build_session(args.master, dict(args.conf)), **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    common_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a preview is printed",
    )

    parser = argparse.ArgumentParser(
        prog="riskflow", description="Credit-risk modelling jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument(
        "--work-dir",
        help="where the job keeps its tables, runs and models; reuse it to resume",
    )
    run_parser.add_argument(
        "--option", help="an argument of the job, such as model_uri", **key_value_kwargs
    )

    score_parser = subparsers.add_parser(
        "score-csv",
        parents=[common_parser],
        help="load, train, promote and score from CSV files",
    )
    score_parser.add_argument("input_dir", help="the folder of CSV files")
    score_parser.add_argument(
        "work_dir", help="where the tables, model and scores go; reuse it to resume"
    )
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value
