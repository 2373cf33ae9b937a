"""Command-line interface for publishing a crosswalk from a settings file or running a built-in job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from placelink.catalog import find_jobs
from placelink.logs import logger
from placelink.plans.publish import publish_crosswalk
from placelink.session import build_session
from placelink.settings import parse_settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a non-zero status on failure."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    arguments.command(arguments)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="placelink", description="Link business listings to an anchor table."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True)

    publish_parser = subparsers.add_parser(
        "publish", help="cleanse and link the feeds, and publish the crosswalk"
    )
    publish_parser.add_argument("settings", type=Path, help="a TOML file")
    publish_parser.add_argument("--states", nargs="+", help="rerun only these states")
    publish_parser.add_argument(
        "--resume", action="store_true", help="finish an interrupted run"
    )
    publish_parser.set_defaults(command=_publish)

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of the standard tables"
    )
    run_parser.add_argument("job", choices=find_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--result",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--output", help="where a job that stores tables, files or models keeps them"
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _publish(arguments: argparse.Namespace) -> None:
    settings = parse_settings(arguments.settings.read_text(encoding="utf-8"))
    settings = replace(
        settings,
        states=arguments.states or settings.states,
        resume=arguments.resume or settings.resume,
    )
    publish_crosswalk(build_session(arguments.master), settings)


def _run(arguments: argparse.Namespace) -> None:
    job = find_jobs()[arguments.job]
    requires_output = "output" in inspect.signature(job).parameters
    if arguments.output and not requires_output:
        raise SystemExit(f"{arguments.job} stores nothing, so it takes no --output")
    if requires_output and not arguments.output:
        raise SystemExit(
            f"{arguments.job} stores tables, files or models, so it needs --output"
        )
    job_kwargs = {"output": arguments.output} if arguments.output else {}
    result_df = job(build_session(arguments.master), arguments.data_dir, **job_kwargs)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in find_jobs().items()
        )
    )
