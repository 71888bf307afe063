"""Command-line interface: ``python -m watchtally list`` and ``python -m watchtally JOB FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from watchtally.functions.selectors import Selector
from watchtally.jobs import Job, all_jobs
from watchtally.plans.alerts.pacing import Pacing
from watchtally.session import build_session
from watchtally.sinks.connectors import Connector

# Maps job parameter annotations to argparse options. Parameters of other types can only be set from Python.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[str | None]": {"nargs": "*"},
    "Mapping[str, str]": {"type": json.loads, "metavar": "JSON"},
    "Mapping[str, Sequence[str] | None]": {"type": json.loads, "metavar": "JSON"},
    "Selector": {"type": Selector.from_json, "metavar": "JSON"},
    "Pacing": {"type": lambda text: Pacing(**json.loads(text)), "metavar": "JSON"},
    "Connector | None": {"type": Connector.from_file, "metavar": "JSON_FILE"},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = dict(sorted((jobs or all_jobs()).items()))
    parser = argparse.ArgumentParser(
        prog="watchtally", description="Run one job on a folder of data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    subparsers.add_parser("list", help="name all jobs")
    for name, job in jobs.items():
        _add_job_arguments(
            subparsers.add_parser(name, description=inspect.getdoc(job)), job
        )

    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("watchtally").setLevel(logging.INFO)
    master, input_dir, result_dir = (
        options.pop(name) for name in ("master", "folder", "save_result")
    )
    result_df = jobs[command](build_session(master), input_dir, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _, input_dir_param, *params = inspect.signature(job).parameters.values()
    parser.add_argument("folder", metavar=input_dir_param.name)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--save-result",
        metavar="DIR",
        help="write the result to a new folder instead of showing it",
    )
    for param in params:
        if (type_kwargs := _ARGPARSE_OPTIONS_BY_TYPE.get(param.annotation)) is not None:
            optional_kwargs = {"default": param.default, "help": "default: %(default)s"}
            base_kwargs = (
                {"required": True} if param.default is param.empty else optional_kwargs
            )
            parser.add_argument(
                "--" + param.name.replace("_", "-"), **base_kwargs, **type_kwargs
            )
