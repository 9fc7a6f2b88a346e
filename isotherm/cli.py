"""Train the temperature model, replay readings, score the stream and keep the serving index current.

A TOPIC is a folder or kafka://SERVERS/NAME. A TABLE is a folder or a jdbc: URL. An INDEX is a folder or
elasticsearch://NODES/NAME. Write a connector option as KEY=@FILE to read a secret from a file.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from isotherm.functions.times import DateOrder, utc_midnight
from isotherm.jobs.chain import Deployment, run_in_sequence, run_live
from isotherm.jobs.delivery import MessageForwarder
from isotherm.jobs.replay import replay, replay_by_header
from isotherm.jobs.score import Scorer
from isotherm.jobs.sync import IndexSync
from isotherm.jobs.train import train
from isotherm.jobs.upkeep import expire_and_compact
from isotherm.ml.splits import TRAIN_PERCENT
from isotherm.model import DEFAULT_PENALTY
from isotherm.operators.serving import get_latest_reading
from isotherm.plans.catalogue import AREAS, get_all_plans, get_area_plans
from isotherm.runtime.session import start_session
from isotherm.schema import FEATURES, PREDICTION_SCHEMA, READING_KEY, READING_KEY_SCHEMA
from isotherm.sources.csv_files import CsvFiles
from isotherm.sources.cursor import Cursor
from isotherm.sources.index import (
    Index,
    SearchIndex,
    folder_index,
    folder_index_per_measurement,
)
from isotherm.sources.keyed_table import read_keyed_table
from isotherm.sources.model_store import load_model
from isotherm.sources.sql import PREDICTIONS_TABLE, SqlTable
from isotherm.sources.tables import BatchTable
from isotherm.sources.topics import FolderTopic, KafkaTopic, Topic, tls_options
from isotherm.streaming import alerts, intake, progress, refit, scorer, summaries
from isotherm.streaming.runner import StoppedBySignal, StreamSetup, shutdown_requests

log = logging.getLogger("isotherm")

Arguments = argparse.Namespace

STREAM_JOBS = {
    "tap": scorer.tap,
    "progress": progress.measure_decoding,
    "quarantine": intake.quarantine_rejects,
    "dedupe": intake.drop_resent,
    "index": scorer.index_by_measurement,
    "latest": summaries.latest_per_device,
    "windows": summaries.device_windows,
    "sessions": summaries.device_sessions,
    "hours": summaries.closed_hour_counts,
    "error": summaries.sliding_error,
    "alerts": alerts.error_alerts,
    "refit": refit.refit_model,
}


def _build_topic(spark: SparkSession, args: Arguments) -> Topic:
    if not args.topic.startswith("kafka://"):
        return FolderTopic(spark, args.topic, args.max_message_bytes)
    servers, _, name = args.topic.removeprefix("kafka://").partition("/")
    tls = (
        tls_options(args.truststore, args.truststore_password)
        if args.truststore
        else {}
    )
    return KafkaTopic(spark, servers, name, {**tls, **dict(args.kafka_option)})


def _table(spark: SparkSession, args: Arguments) -> BatchTable | SqlTable:
    if not args.table.startswith("jdbc:"):
        schema = (
            f"{READING_KEY_SCHEMA}, {PREDICTION_SCHEMA}"
            if args.key_columns
            else PREDICTION_SCHEMA
        )
        return BatchTable(spark, args.table, schema)
    return SqlTable(
        spark,
        args.table,
        args.table_name,
        dict(args.jdbc_option),
        connections=args.connections,
        times_as_micros=args.micros,
        replay_safe=not args.plain_append,
    )


def _build_index(spark: SparkSession, args: Arguments) -> Index:
    if not args.index.startswith("elasticsearch://"):
        return (folder_index_per_measurement if args.key_columns else folder_index)(
            spark, args.index
        )
    nodes, _, name = args.index.removeprefix("elasticsearch://").partition("/")
    return SearchIndex(nodes, name, dict(args.index_option))


def _build_stream_setup(
    args: Arguments, usual_interval: str = scorer.SCORING_INTERVAL
) -> StreamSetup:
    return StreamSetup(args.folder, None if args.once else args.every or usual_interval)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train the model from CSV files, report its held-out error and save it."""
    options = {
        name: getattr(args, name)
        for name in ("train_percent", "seed", "features", "penalty")
    }
    if train(CsvFiles(spark, args.csv), args.model, **options).model is None:
        raise ValueError(f"{args.csv} has no record to train on")


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Publish the records of CSV files as JSON messages."""
    exports = CsvFiles(spark, args.csv)
    topic = _build_topic(spark, args)
    if not args.by_header:
        replay(exports, topic, max_rows=args.max_rows, infer_types=not args.typed)
    elif args.typed or args.max_rows is not None:
        raise ValueError("--by-header goes with neither --typed nor --max-rows")
    else:
        replay_by_header(exports, topic)


def _forward(spark: SparkSession, args: Arguments) -> None:
    """Publish a Parquet message log unchanged, keeping refused messages as dead letters in FOLDER."""
    MessageForwarder(spark, args.folder).deliver(
        spark.read.parquet(args.messages), _build_topic(spark, args)
    )


def _resend(spark: SparkSession, args: Arguments) -> None:
    """Publish the dead letters that the run before left in FOLDER."""
    MessageForwarder(spark, args.folder).redeliver(_build_topic(spark, args), args.run)


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score a topic into a predictions table, keeping a checkpoint in FOLDER."""
    service = Scorer(
        args.model,
        _table(spark, args),
        args.order,
        args.key_columns,
        args.repair_slashes,
    )
    run = service.run_with_tap if args.tap else service.run
    run(_build_topic(spark, args), _build_stream_setup(args))


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Score CSV files into a predictions table as they appear, keeping a checkpoint in FOLDER."""
    Scorer(args.model, _table(spark, args), args.order, args.key_columns).run(
        CsvFiles(spark, args.csv), _build_stream_setup(args)
    )


def _sync(spark: SparkSession, args: Arguments) -> None:
    """Copy the predictions after the saved cursor into the index."""
    index = _build_index(spark, args)
    cursor = Cursor(spark, args.cursor)
    sync = IndexSync(
        index,
        cursor,
        args.tracking,
        timedelta(minutes=args.lookback),
        id_columns=args.key_columns,
    )
    table = _table(spark, args)
    if args.follow:
        with shutdown_requests() as stop:
            sync.follow(table, stop)
    else:
        sync.poll(table)


def _upkeep(spark: SparkSession, args: Arguments) -> None:
    """Fold a file table's predictions from before a UTC day into an hourly ARCHIVE, and compact the rest.

    Prints the folders that are no longer needed and can be removed.
    """
    table = _table(spark, args)
    if not isinstance(table, BatchTable):
        raise ValueError("upkeep works on file tables only")
    for folder in expire_and_compact(
        table, args.archive, utc_midnight(date.fromisoformat(args.day))
    ):
        print(folder)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write the current rows of an index or another keyed table to a new folder of plain Parquet."""
    read_keyed_table(spark, args.keyed).write.parquet(args.folder)


def _serve(spark: SparkSession, args: Arguments) -> None:
    """Print the newest reading of a Parquet table of readings as JSON."""
    newest = get_latest_reading(spark.read.parquet(args.readings)).first()
    print(json.dumps(newest and newest.asDict()))


def _chain(spark: SparkSession, args: Arguments) -> None:
    """Train, replay, score and sync in turn, with everything kept in FOLDER."""
    run_in_sequence(
        Deployment.in_folder(spark, args.folder),
        CsvFiles(spark, args.history),
        CsvFiles(spark, args.csv),
    )


def _live(spark: SparkSession, args: Arguments) -> None:
    """Replay, score and sync side by side, with everything but the model kept in FOLDER."""
    run_live(
        replace(Deployment.in_folder(spark, args.folder), model_path=args.model),
        CsvFiles(spark, args.csv),
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run one of the other streaming jobs on a topic, with its checkpoint and tables in FOLDER."""
    job, options = STREAM_JOBS[args.job], {}
    takes = inspect.signature(job).parameters
    if args.max_lateness:
        if "max_lateness" not in takes:
            raise ValueError(
                f"the {args.job} job has no windows for --max-lateness to close"
            )
        options["max_lateness"] = args.max_lateness
    if "model" in takes:
        if args.model is None:
            raise ValueError(f"the {args.job} job needs --model")
        options["model"] = load_model(spark, args.model)
    setup = (
        _build_stream_setup(args, scorer.TAP_INTERVAL)
        if job is scorer.tap
        else _build_stream_setup(args)
    )
    job(_build_topic(spark, args).stream(), setup, **options).wait()


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a plan over an archive folder, and show or save its result."""
    result = get_all_plans()[args.plan](spark, args.archive)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _format_plan_list() -> str:
    lines = []
    for area in AREAS:
        lines.append(f"\n{area}:")
        lines.extend(
            f"  {name}\n      {plan.__doc__.splitlines()[0]}"
            for name, plan in get_area_plans(area).items()
        )
    return "\n".join(lines)


def _secret(value: str) -> str:
    return Path(value[1:]).read_text().strip() if value.startswith("@") else value


def _option(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, _secret(value)


def _add_connector_option(parser: argparse.ArgumentParser, flag: str) -> None:
    parser.add_argument(
        flag,
        type=_option,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="may be repeated",
    )


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    _add_connector_option(parser, "--kafka-option")
    parser.add_argument(
        "--max-message-bytes", type=int, help="let a folder refuse longer messages"
    )
    parser.add_argument(
        "--truststore", help="connect to the brokers over TLS, trusting this store"
    )
    parser.add_argument("--truststore-password", type=_secret, metavar="@FILE")


def _add_table_options(parser: argparse.ArgumentParser) -> None:
    _add_connector_option(parser, "--jdbc-option")
    parser.add_argument("--table-name", default=PREDICTIONS_TABLE)
    parser.add_argument(
        "--connections",
        type=int,
        default=SqlTable.connections,
        help="to the database, at most",
    )
    parser.add_argument(
        "--micros",
        action="store_true",
        help="the table holds time as microseconds since 1970",
    )
    parser.add_argument(
        "--plain-append",
        action="store_true",
        help="add no batch stamp; retries may double rows",
    )
    parser.add_argument(
        "--per-measurement",
        dest="key_columns",
        action="store_const",
        const=READING_KEY,
        default=(),
        help="keep device and epoch in the table and in document ids, so that devices do not overwrite each other",
    )


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every", help=f"trigger interval (default: {scorer.SCORING_INTERVAL})"
    )
    parser.add_argument(
        "--once", action="store_true", help="handle the input that is there, then end"
    )


def _add_date_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--month-first",
        dest="order",
        action="store_const",
        const=DateOrder.MONTH_FIRST,
        default=DateOrder.DAY_FIRST,
        help="the devices write the month before the day",
    )


def _build_parser() -> argparse.ArgumentParser:
    verbatim = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "isotherm", description=__doc__, formatter_class=verbatim
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        action: Callable, positionals: str, *option_sets: Callable
    ) -> argparse.ArgumentParser:
        name = action.__name__.removeprefix("_")
        summary = action.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, formatter_class=verbatim
        )
        added.set_defaults(action=action)
        for positional in positionals.split():
            added.add_argument(positional, metavar=positional.upper())
        for add_options in option_sets:
            add_options(added)
        return added

    training = command(_train, "csv model")
    training.add_argument("--train-percent", type=int, default=TRAIN_PERCENT)
    training.add_argument("--seed", type=int)
    training.add_argument("--features", nargs="+", choices=FEATURES, default=FEATURES)
    training.add_argument("--penalty", type=float, default=DEFAULT_PENALTY)

    replaying = command(_replay, "csv topic", _add_topic_options)
    replaying.add_argument(
        "--max-rows", type=int, help="send only the first records, as a trial"
    )
    replaying.add_argument(
        "--typed",
        action="store_true",
        help="send unreadable numbers as null; infer no types",
    )
    replaying.add_argument(
        "--by-header",
        action="store_true",
        help="send the columns that each file's header names",
    )
    command(_forward, "messages topic folder", _add_topic_options)
    command(_resend, "topic folder", _add_topic_options).add_argument(
        "--run", type=int, default=2
    )

    scorer_options = (_add_table_options, _add_trigger_options, _add_date_option)
    scoring = command(
        _score, "topic model table folder", _add_topic_options, *scorer_options
    )
    scoring.add_argument(
        "--tap", action="store_true", help="also log raw and decoded messages"
    )
    scoring.add_argument(
        "--repair-slashes",
        action="store_true",
        help="for senders that escape slashes twice",
    )
    command(_watch, "csv model table folder", *scorer_options)

    syncing = command(_sync, "table index cursor", _add_table_options)
    _add_connector_option(syncing, "--index-option")
    syncing.add_argument(
        "--tracking",
        default="timestamp",
        help="cursor column; inserted_at misses no late row",
    )
    syncing.add_argument(
        "--lookback", type=float, default=0, help="minutes to reread behind the cursor"
    )
    syncing.add_argument(
        "--follow", action="store_true", help="poll every minute instead of once"
    )

    command(_upkeep, "table archive day", _add_table_options)
    command(_export, "keyed folder")
    command(_serve, "readings")
    command(_chain, "history csv folder")
    command(_live, "csv model folder")

    streaming = command(
        _stream, "topic folder", _add_topic_options, _add_trigger_options
    )
    streaming.add_argument("--job", choices=STREAM_JOBS, required=True)
    streaming.add_argument("--model", help="model folder, for the jobs that score")
    streaming.add_argument(
        "--max-lateness",
        help="like '7 days': give up on later messages, and drop older state",
    )

    running = command(_run, "")
    running.add_argument("plan", metavar="PLAN", choices=get_all_plans())
    running.add_argument("archive", metavar="ARCHIVE")
    running.add_argument(
        "--save", help="write the result as Parquet to this new folder"
    )
    running.epilog = _format_plan_list()
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status. A clean stop on a signal counts as success."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(spark or start_session(args.command), args)
    except StoppedBySignal:
        log.info("stopped on request")
    except (PySparkException, Py4JJavaError, OSError, LookupError, ValueError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0
