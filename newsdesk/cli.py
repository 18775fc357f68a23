"""The command line: ``python -m newsdesk <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from time import sleep
from zoneinfo import ZoneInfo, available_timezones

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from newsdesk.catalog import QUERIES
from newsdesk.functions.times import day_bounds
from newsdesk.models.tagger import NameTagger
from newsdesk.operators.flat_form import flatten_list_columns
from newsdesk.operators.tagging import Gazetteer, Tagger
from newsdesk.plans.archive import run_claimed_cycles
from newsdesk.plans.load import Batch, backfill, load_increment
from newsdesk.plans.maintenance import import_legacy, retag
from newsdesk.plans.named_tables import NamedTables
from newsdesk.plans.outlet_lists import merge_outlet_lists, bootstrap_store
from newsdesk.plans.store import Store
from newsdesk.reports.volume import daily_country_report
from newsdesk.schemas import (
    ANNOTATED_HEADLINES,
    GAZETTEER,
    LANDED_POSTS,
    LEGACY_HEADLINES,
    OUTLETS,
)
from newsdesk.session import build_session
from newsdesk.sources.csv_tree import read_outlet_lists
from newsdesk.sources.dataset import repartition_small_input
from newsdesk.sources.flat_csv import write_flat_headlines
from newsdesk.sources.jdbc import Database
from newsdesk.sources.kept_files import ReadOnlyLandingFolder
from newsdesk.sources.landing import Landing, LandingFolder, read_landed
from newsdesk.sources.timelines import stream_timelines
from newsdesk.streaming.ingest import Ingest
from newsdesk.streaming.monitors import run_monitors
from newsdesk.streaming.updates import run_incremental_updates

_QUERY_OPTIONS = ("day", "zone", "terms", "trained", "training_end", "statement")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("newsdesk").setLevel(logging.INFO)
    result = args.run(spark or build_session(args.master), args)
    if result is not None:
        result.show(args.show, truncate=60)


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a store and load its outlets from CSV lists."""
    n_added = bootstrap_store(
        Store(spark, args.store), read_outlet_lists(spark, args.lists, args.quote)
    )
    print(f"{n_added} outlets added")


def _outlets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge newer CSV lists into the outlet table."""
    lists = read_outlet_lists(spark, args.lists, args.quote)
    return (
        merge_outlet_lists(_open_store(spark, args), lists).groupBy("outcome").count()
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load what has landed since the last update, then show the total and the day's report."""
    store = _open_store(spark, args)
    pause = args.every and _parse_duration(args.every)
    landed = _build_landing(spark, args)
    for update in run_incremental_updates(
        store, landed, store.outlets.read, _load_tagger(spark, args), pause
    ):
        print(f"{update.n_added} headlines added, {update.n_rejected} lines rejected")
        _show_accounts(update.accounts)
        print(f"headlines of {update.day}:")
        update.countries.orderBy("country").show(args.show)


def _cycles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the unfinished poll cycles one by one and show their country reports."""
    store = _open_store(spark, args)
    landing = _build_landing(spark, args)
    reports = run_claimed_cycles(
        store, landing, store.outlets.read(), _load_tagger(spark, args)
    )
    return reports.orderBy(desc("cycle_no"), "country")


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load all landed lines as one increment."""
    return _summarize_batch(load_increment(*_load_inputs(spark, args)))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the history of outlets that have no stored headlines."""
    return _summarize_batch(backfill(*_load_inputs(spark, args)))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the landing folder and append posts as they arrive."""
    store = _open_store(spark, args)
    tagger = _load_tagger(spark, args)
    ingest = Ingest(
        store, store.outlets.read(), tagger, args.checkpoint, _show_accounts
    )
    if not (args.archive or args.ledger):
        options = (
            {"maxFilesPerTrigger": str(args.files_per_batch)}
            if args.files_per_batch
            else {}
        )
        ingest.start(
            _read_landed_stream(spark, args, **options), args.every
        ).awaitTermination()
        return
    landing = _build_landing(spark, args, args.checkpoint, args.files_per_batch)
    ingest.work_off(landing)
    while args.every:
        sleep(_parse_duration(args.every).total_seconds())
        ingest.work_off(landing)


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep tables of daily counts, names in the news and posting bursts up to date."""
    monitors = run_monitors(_open_store(spark, args), args.every)
    print(f"the tables in {monitors.root} are up to date")
    return monitors.daily_counts.read().orderBy(desc("day"), "country")


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count one day's headlines per country."""
    store = _open_store(spark, args)
    day = args.day or datetime.now(ZoneInfo(args.zone)).date()
    headlines = store.headlines.read_around(day, args.zone)
    return daily_country_report(
        headlines, store.outlets.read(), day, args.zone
    ).orderBy("country")


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn a name tagger from hand-marked headlines and save it for later loads."""
    annotated = spark.read.schema(ANNOTATED_HEADLINES.ddl).parquet(args.examples)
    NameTagger.fit(annotated.filter(~col("held_out"))).save(args.target)


def _retag(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the stored entity lists with those that a tagger gives."""
    return (
        retag(_open_store(spark, args), _load_tagger(spark, args))
        .groupBy("changed")
        .count()
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the store's many small batches as one."""
    _open_store(spark, args).compact()


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the unknown headlines of a database table, or of its Parquet dump."""
    store = _open_store(spark, args)
    if args.source.startswith("jdbc:"):
        legacy = _open_database(spark, args.source, args).read(
            LEGACY_HEADLINES.named(args.table)
        )
    else:
        legacy = spark.read.schema(LEGACY_HEADLINES.ddl).parquet(args.source)
    report = import_legacy(store, legacy)
    print(
        f"{report.n_added} headlines added, {report.n_unreadable_lists} lists unreadable"
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the headlines, with lists as text, to CSV files or, with the outlets, to a database."""
    store = _open_store(spark, args)
    if not args.target.startswith("jdbc:"):
        write_flat_headlines(store.headlines.read(), args.target)
        return
    database = _open_database(spark, args.target, args)
    for spec, rows in [
        (OUTLETS, store.outlets.read()),
        (
            LEGACY_HEADLINES.named(args.table),
            flatten_list_columns(store.headlines.read()),
        ),
    ]:
        database.create_table(spec)
        database.append_new(rows, spec)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a named query over a store or a folder of Parquet tables."""
    query = QUERIES[args.name]
    given = {name: value for name in _QUERY_OPTIONS if (value := getattr(args, name))}
    if unknown := sorted(given.keys() - inspect.signature(query).parameters.keys()):
        raise SystemExit(f"{args.name} takes no {', '.join(unknown)}")
    return _write_or_return(query(spark, args.data, **given), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run an SQL statement on a store's tables: headlines, outlets and the jobs' records."""
    parameters = dict(parameter.partition("=")[::2] for parameter in args.set)
    with NamedTables(_open_store(spark, args)) as tables:
        return _write_or_return(tables.sql(args.statement, parameters), args)


def _write_or_return(result: DataFrame, args: argparse.Namespace) -> DataFrame | None:
    if not args.output:
        return result
    result.write.parquet(args.output)
    return None


def _show_accounts(counts: DataFrame) -> None:
    """One line for every polled account, however many there are."""
    for row in counts.orderBy("account").toLocalIterator():
        print(
            f"  {row.account}: {row.n_added} added, {row.n_rejected} of {row.n_lines} rejected"
        )


def _open_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    store = Store(spark, args.store)
    if not store.headlines.exists():
        raise SystemExit(
            f"there is no store at {args.store}; run the setup command first"
        )
    return store


def _load_tagger(spark: SparkSession, args: argparse.Namespace) -> Tagger:
    if args.trained:
        return NameTagger.load(spark, args.trained)
    return Gazetteer.index(spark.read.schema(GAZETTEER.ddl).parquet(args.gazetteer))


def _open_database(spark: SparkSession, url: str, args: argparse.Namespace) -> Database:
    lines = args.login.read_text(encoding="utf-8").splitlines() if args.login else []
    return Database(
        spark, url, dict(line.split("=", 1) for line in lines if "=" in line)
    )


def _load_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Store, DataFrame, DataFrame, Tagger]:
    store = _open_store(spark, args)
    lines = read_landed(spark, args.landed, args.format).drop("path")
    return (
        store,
        repartition_small_input(lines),
        store.outlets.read(),
        _load_tagger(spark, args),
    )


def _build_landing(
    spark: SparkSession,
    args: argparse.Namespace,
    progress: str | None = None,
    files_per_load: int | None = None,
) -> Landing:
    """By default the ledger is the store's, so that updates go on where a backlog ended."""
    if args.archive:
        return LandingFolder(
            spark, args.landed, args.archive, args.format, files_per_load
        )
    progress = progress or f"{args.store}/_landing"
    return ReadOnlyLandingFolder(
        spark, args.landed, progress, args.format, files_per_load
    )


def _read_landed_stream(
    spark: SparkSession, args: argparse.Namespace, **options: str
) -> DataFrame:
    # Spark would ignore a file that is moved in with a time a week older than the newest one's.
    options["maxFileAge"] = "36500d"
    if args.format == "timelines":
        return stream_timelines(spark, args.landed, **options)
    return (
        spark.readStream.schema(LANDED_POSTS.ddl)
        .options(**options)
        .parquet(args.landed)
    )


def _summarize_batch(batch: Batch) -> DataFrame:
    print(
        f"{batch.n_added} headlines added, {batch.delivery.n_rejected} lines rejected"
    )
    return batch.added_per_account().orderBy("n_added", ascending=False)


def _zone(name: str) -> str:
    if name not in available_timezones():
        raise argparse.ArgumentTypeError(
            f"{name} is no time zone; try one like Europe/Brussels"
        )
    return name


def _parse_duration(text: str) -> timedelta:
    if not (parts := re.fullmatch(r"(\d+) (second|minute|hour|day)s?", text)):
        raise SystemExit(f'{text} is no pause; try one like "10 seconds"')
    return timedelta(**{f"{parts[2]}s": int(parts[1])})


def _instant(day: str) -> datetime:
    return day_bounds(date.fromisoformat(day))[0]


def _build_parser() -> argparse.ArgumentParser:
    shared = [argparse.ArgumentParser(add_help=False) for _ in range(8)]
    store, lists, landed, names, table, pace, archive, output = shared
    store.add_argument("store", help="folder of the store")
    lists.add_argument(
        "lists", nargs="+", help="CSV files, or folders to search for them"
    )
    lists.add_argument(
        "--quote", default="'", help="quote character (default: %(default)s)"
    )
    landed.add_argument("landed", help="folder of landed lines")
    landed.add_argument(
        "--format", choices=["timelines", "parquet"], default="timelines"
    )
    tagger = names.add_mutually_exclusive_group(required=True)
    tagger.add_argument("--gazetteer", help="find the names in this Parquet table")
    tagger.add_argument(
        "--trained", help="find names with the tagger that train saved here"
    )
    table.add_argument(
        "--table", default="headlines", help="name of the database table"
    )
    table.add_argument(
        "--login", type=Path, help="file with lines user=... and password=..."
    )
    pace.add_argument(
        "--every",
        nargs="?",
        const="10 seconds",
        help='keep going at this pace (if none is named: "%(const)s"); otherwise catch up and stop',
    )
    archive.add_argument(
        "--archive", help="move files to this folder once they are loaded"
    )
    output.add_argument("--output", help="write the result to this new Parquet folder")

    parser = argparse.ArgumentParser(prog="newsdesk")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--show", type=int, default=40, help="number of result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(run=run)
        return added

    command(_setup, store, lists)
    command(_outlets, store, lists)
    command(_update, store, landed, names, pace, archive)
    command(_cycles, store, landed, names, archive)
    command(_load, store, landed, names)
    command(_backfill, store, landed, names)
    stream = command(_stream, store, landed, names, pace, archive)
    stream.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in such steps"
    )
    stream.add_argument(
        "--ledger",
        action="store_true",
        help="without an archive: let tasks find new files, and keep the loaded ones in a table",
    )
    command(_watch, store, pace)
    report = command(_report, store)
    report.add_argument(
        "--day", type=date.fromisoformat, help="YYYY-MM-DD (default: today)"
    )
    report.add_argument(
        "--zone", type=_zone, default="UTC", help="time zone (default: UTC)"
    )
    train = command(_train)
    train.add_argument("examples", help="Parquet table of hand-marked headlines")
    train.add_argument("target", help="new folder for the tagger")
    command(_retag, store, names)
    command(_compact, store)
    command(_import, store, table).add_argument(
        "source", help="JDBC address or Parquet path"
    )
    command(_export, store, table).add_argument(
        "target", help="JDBC address or new folder"
    )
    sql = command(_sql, store, output)
    sql.add_argument(
        "statement", help='such as "SELECT count(*) FROM headlines WHERE id > :low"'
    )
    sql.add_argument(
        "--set", action="append", default=[], metavar="NAME=TEXT", help="a parameter"
    )
    query = command(_query, output)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("data", help="folder that holds the tables")
    query.add_argument("--statement", help="for query_store_by_name")
    query.add_argument("--day", type=date.fromisoformat, help="for reports on one day")
    query.add_argument("--zone", type=_zone, help="for reports by local day or hour")
    query.add_argument(
        "--terms", nargs="+", help="for keyword_share_by_week and search_headlines"
    )
    query.add_argument(
        "--trained", help="for tag_entities_with_model: a folder that train saved"
    )
    query.add_argument(
        "--training-end", type=_instant, help="for models; YYYY-MM-DD, in UTC"
    )
    return parser
