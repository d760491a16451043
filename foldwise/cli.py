"""Command-line interface. Each job's keyword-only parameters are exposed as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from foldwise.jobs import JOBS, Job
from foldwise.models.validation import Grids, build_param_grid
from foldwise.session import create_session
from foldwise.sources.schemas import SCHEMAS
from foldwise.sources.sinks import materialise_table
from foldwise.sources.tables import get_table_path


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not name or not path:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text!r}")
    return name, path


def _parse_grids(defaults: Grids, text: str) -> Grids:
    """Parse per-model parameter grid overrides from JSON and merge them with the defaults."""
    try:
        overrides = {
            name: build_param_grid(defaults[name][0], **axes)
            for name, axes in json.loads(text).items()
        }
    except (AttributeError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"not grids for {', '.join(defaults)}: {error}"
        ) from error
    return {**defaults, **overrides}


def _parse_choices(offered: Mapping, text: str) -> Mapping:
    """Select entries from ``offered`` by a comma-separated list of keys."""
    if set(names := text.split(",")) - offered.keys():
        raise argparse.ArgumentTypeError(f"choose from {','.join(offered)}")
    return {name: offered[name] for name in names}


def _get_argument_options(param: inspect.Parameter) -> dict | None:
    """Return ``add_argument`` kwargs for a job parameter, or None if its type is unsupported."""
    if param.annotation is Grids:
        return {
            "type": partial(_parse_grids, param.default),
            "help": 'such as {"knn": {"k": [5, 20]}}',
        }
    if isinstance(param.default, Mapping) and all(
        isinstance(key, str) for key in param.default
    ):
        return {
            "type": partial(_parse_choices, param.default),
            "help": ",".join(param.default),
        }
    if isinstance(param.default, bool):
        return {"action": argparse.BooleanOptionalAction}
    is_list = isinstance(param.default, tuple)
    sample_value = param.default[0] if is_list else param.default
    if not isinstance(sample_value, str | int | float | None):
        return None
    arg_type = str if isinstance(sample_value, str) else number
    return {
        "type": arg_type,
        "nargs": "+" if is_list else None,
        "help": "default: %(default)s",
    }


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> list[str]:
    param_names = []
    for name, param in inspect.signature(job).parameters.items():
        if param.kind is param.KEYWORD_ONLY and (
            options := _get_argument_options(param)
        ):
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=param.default, **options
            )
            param_names.append(name)
    return param_names


def number(text: str) -> int | float:
    """Parse a string as an int, falling back to float."""
    try:
        return int(text)
    except ValueError:
        return float(text)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foldwise", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", metavar="FOLDER", help="holds <table>.parquet per table"
        )
        subparser.add_argument(
            "--path",
            metavar="NAME=PATH",
            type=_parse_named_path,
            action="append",
            default=[],
            help="the path of one table or other named input; may be repeated",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            required=True,
            help="gets the job's files and its result",
        )
        subparser.set_defaults(job=job, settings=_add_job_arguments(subparser, job))
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    tables: Iterable[str] = SCHEMAS,
    session_settings: Mapping[str, str] | None = None,
) -> None:
    """Run the selected job and write its output to the Parquet table ``result``."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)

    inputs = {name: get_table_path(args.input, name) for name in tables if args.input}
    job_kwargs = {name: getattr(args, name) for name in args.settings}
    if "output" in inspect.signature(args.job).parameters:
        job_kwargs["output"] = args.output
    spark = create_session(settings=session_settings)
    result_df = args.job(spark, inputs | dict(args.path), **job_kwargs)
    materialise_table(result_df, args.output, "result")
