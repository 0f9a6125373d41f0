"""Command-line interface to list and run jobs, ingest deliveries and inspect a store."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from tracklake import jobs
from tracklake.plans.ingest.receiving import receive_delivery, ingest_log
from tracklake.session import build_session
from tracklake.sources.extracts import Extracts
from tracklake.sources.store import Store


def _list_jobs(_: argparse.Namespace) -> None:
    for name in jobs.__all__:
        print(f"{name:33}{inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def _run_jobs(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    for name in options.jobs:
        result_df = getattr(jobs, name)(spark, options.data, options.store)
        if options.save:
            store = Store(spark, options.data, options.store)
            store.commit({f"{name}_result": result_df})
            result_df = store.read(f"{name}_result")
        print(name)
        result_df.show(options.rows, truncate=40)


def _receive_data(options: argparse.Namespace) -> None:
    ingest_args = (
        build_session(options.master),
        options.data,
        options.store,
        options.folder,
    )
    if options.log:
        result_df = ingest_log(*ingest_args, options.log)
    else:
        result_df = (
            Extracts(receive_delivery(*ingest_args)).file_report().orderBy("file_name")
        )
    result_df.show(options.rows, truncate=40)


def _show_tables(options: argparse.Namespace) -> None:
    store = Store(build_session(options.master), options.data, options.store)
    if options.table is None:
        for name in store.written_tables():
            print(name, *store.locations(name))
    elif store.has(options.table):
        store.read(options.table).show(options.rows, truncate=40)
    else:
        raise SystemExit(f"There is no table named {options.table}.")


def _list_superseded(options: argparse.Namespace) -> None:
    for folder in Store(
        build_session(options.master), options.data, options.store
    ).superseded():
        print(folder)


def _validate_job_name(name: str) -> str:
    if name not in jobs.__all__:
        raise argparse.ArgumentTypeError(
            f"there is no job named {name}; see `tracklake list`"
        )
    return name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tracklake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser(
        "list", help="name all jobs and say what they do"
    ).set_defaults(action=_list_jobs)

    def add_command(
        name: str, action, summary: str, needs_store: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data",
            help="the snapshot folder of <table>.parquet; without it, tables start empty",
        )
        subparser.add_argument(
            "--store",
            required=needs_store,
            help="the folder that jobs write to and later jobs read",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command(
        "run",
        _run_jobs,
        "run jobs one after the other; without --store it is a dry run",
        needs_store=False,
    )
    run_parser.add_argument("jobs", nargs="+", type=_validate_job_name, metavar="job")
    run_parser.add_argument(
        "--save",
        action="store_true",
        help="keep each result in the store as <job>_result",
    )
    receive_parser = add_command(
        "receive",
        _receive_data,
        "take in a folder of CSV files as the next delivery, or new log rows",
    )
    receive_parser.add_argument("folder")
    receive_parser.add_argument(
        "--log",
        choices=["reaction_log", "request_log"],
        help="the log whose Parquet files these are",
    )
    add_command(
        "show", _show_tables, "print a table, or where all written tables lie"
    ).add_argument("table", nargs="?")
    add_command(
        "superseded",
        _list_superseded,
        "list the store's folders that are no longer in use",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.action is _run_jobs
        and options.store is None
        and (options.save or options.data is None)
    ):
        parser.error(
            "--save needs --store" if options.save else "give --data, --store or both"
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tracklake").setLevel(logging.INFO)
    options.action(options)
