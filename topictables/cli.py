"""Command-line interface. Run with `python -m topictables COMMAND`, or with `spark-submit` on a cluster."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from topictables.functions.names import default_table_name
from topictables.jobs.catalog import Job, discover_jobs
from topictables.operators.codecs import (
    AVRO,
    JSON,
    Codec,
    json_object_codec,
    json_order_codec,
)
from topictables.operators.decoding import Mode
from topictables.operators.exposition import build_metric_samples
from topictables.operators.messages import (
    ORDERS_TOPIC,
    PLACED_TOPIC,
    REVENUE_TOPIC,
    SOURCE_ORDER,
    build_order_messages,
)
from topictables.settings import DEFAULT_FLUSH_POLICY, FlushPolicy, build_session
from topictables.sources.broker import KafkaSink, KafkaSource
from topictables.sources.folders import TopicFolder, TopicSource
from topictables.sources.outputs import Output, TableMessageSink
from topictables.streaming.app import build_metrics_application
from topictables.streaming.follower import RegistryFollower
from topictables.streaming.job import ForeignCheckpoint, StreamJob
from topictables.streaming.materialize import TopicMaterializer
from topictables.streaming.progress import ProgressLog
from topictables.tables.commits import CommitConflict, TableNotFound
from topictables.tables.destinations import Catalog
from topictables.tables.evolution import SchemaMismatch
from topictables.tables.table import Batch
from topictables.tables.warehouse import Warehouse
from topictables.workflows.catch_up import CatchUp
from topictables.workflows.registry import Registry, RequestRefused

BROKER_PREFIX = "kafka://"
_LOCATION_HELP = f"{BROKER_PREFIX}HOST:PORT or a folder"
_DECODERS = {mode.value: json_order_codec(mode) for mode in Mode} | {"avro": AVRO}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. User errors exit with a message instead of a traceback."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("topictables").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        CommitConflict,
        ForeignCheckpoint,
        RequestRefused,
        SchemaMismatch,
        TableNotFound,
    ) as error:
        raise SystemExit(f"topictables: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topictables")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    warehouse_args, source_args, topic_args, stream_args, display_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    catalog_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    catalog_args.add_argument(
        "--catalog",
        metavar="NAMESPACE",
        help="keep the rows in this namespace of a Spark catalog",
    )
    catalog_args.add_argument(
        "--provider",
        default="parquet",
        help="the format of catalog tables, such as iceberg",
    )
    source_args.add_argument("--source", required=True, help=_LOCATION_HELP)
    display_args.add_argument(
        "--limit", type=int, default=20, help="how many rows to show"
    )
    topic_args.add_argument("--topic", default=ORDERS_TOPIC)
    stream_args.add_argument("--checkpoint", help="by default beside the job's tables")
    stream_args.add_argument(
        "--flush-rows", type=int, default=DEFAULT_FLUSH_POLICY.rows
    )
    stream_args.add_argument(
        "--flush-seconds", type=float, default=DEFAULT_FLUSH_POLICY.seconds
    )
    stream_args.add_argument(
        "--progress", help="a folder for a table that logs every batch"
    )
    stream_args.add_argument(
        "--drain", action="store_true", help="stop once nothing is left to read"
    )

    materialize_parser = add_command(
        "materialize", _materialize, source_args, catalog_args, topic_args, stream_args
    )
    materialize_parser.add_argument("--table", help="by default named after the topic")
    payload_group = materialize_parser.add_mutually_exclusive_group()
    payload_group.add_argument(
        "--decoder",
        choices=_DECODERS,
        default=Mode.STRICT.value,
        help="how orders are read",
    )
    payload_group.add_argument(
        "--schema",
        help="for JSON other than orders, such as 'id bigint, tags array<string>'",
    )

    metrics_parser = add_command(
        "metrics", _metrics, source_args, topic_args, stream_args
    )
    metrics_parser.add_argument(
        "--state", required=True, help="a folder for window totals and progress"
    )
    metrics_parser.add_argument("--to", required=True, help=_LOCATION_HELP)

    register_parser = add_command("register", _register, warehouse_args)
    register_parser.add_argument("topic")
    register_parser.add_argument("--table", help="by default named after the topic")

    add_command("follow", _follow, source_args, catalog_args, stream_args)
    add_command("sync", _sync, source_args, catalog_args, display_args)

    list_filter_group = add_command(
        "list", _list, warehouse_args, display_args
    ).add_mutually_exclusive_group()
    list_filter_group.add_argument("--id", help="show only this registration")
    list_filter_group.add_argument(
        "--topic", help="show only the registrations of this topic"
    )

    stop_parser = add_command("stop", _stop, catalog_args, display_args)
    stop_target_group = stop_parser.add_mutually_exclusive_group(required=True)
    stop_target_group.add_argument("id", nargs="?")
    stop_target_group.add_argument(
        "--all", action="store_true", help="stop every registration"
    )
    stop_parser.add_argument(
        "--source",
        help=f"{_LOCATION_HELP} to drain from now; leave it out while `follow` runs",
    )

    query_parser = add_command("query", _query, catalog_args, display_args)
    query_parser.add_argument("table")
    query_parser.add_argument(
        "--as-of",
        type=int,
        metavar="SNAPSHOT",
        help="read the table as it was at this snapshot",
    )

    add_command("history", _history, warehouse_args, display_args).add_argument("table")
    add_command("stats", _stats, warehouse_args)
    add_command("compact", _compact, warehouse_args).add_argument("table")
    restore_parser = add_command("restore", _restore, warehouse_args)
    restore_parser.add_argument("table")
    restore_parser.add_argument("snapshot", type=int)

    publish_parser = add_command("publish", _publish, catalog_args, topic_args)
    publish_parser.add_argument("table")
    publish_parser.add_argument("--to", required=True, help=_LOCATION_HELP)
    publish_parser.add_argument(
        "--run", type=int, default=0, help="a folder takes each run number once"
    )

    run_parser = add_command("run", _run, display_args)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder with the service's tables"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        dest="parameters",
        metavar="NAME=VALUE",
        help="a parameter of the job as text, JSON or an ISO time, such as output=state/ or limit=5",
    )
    run_parser.add_argument(
        "--save",
        help="a new folder for the whole result, instead of showing its first rows",
    )

    add_command("jobs", _list_jobs)
    return parser


def _materialize(options: argparse.Namespace) -> None:
    """Stream a topic into a table."""
    warehouse = _build_warehouse(options)
    codec = (
        json_object_codec(StructType.fromDDL(options.schema))
        if options.schema
        else _DECODERS[options.decoder]
    )
    table_name = (
        options.table
        or warehouse.spark.range(1)
        .select(default_table_name(lit(options.topic)))
        .first()[0]
    )
    job = TopicMaterializer(options.topic, table_name, warehouse, codec)
    _run_stream(job, _build_source(options.source, codec), options)


def _metrics(options: argparse.Namespace) -> None:
    """Forward a topic's placed orders and publish its revenue per product and minute."""
    spark = build_session()
    sinks = (
        _build_output(spark, options.to, topic)
        for topic in (PLACED_TOPIC, REVENUE_TOPIC)
    )
    application = build_metrics_application(spark, options.state, *sinks)
    _run_stream(
        application, _build_source(options.source).subscribe(options.topic), options
    )


def _register(options: argparse.Namespace) -> None:
    """Register a topic for ingestion by `follow` or `sync`, and print the registration ID."""
    print(
        Registry(_build_warehouse(options)).register_topic(options.topic, options.table)
    )


def _follow(options: argparse.Namespace) -> None:
    """Stream all registered topics into their tables, picking up new registrations and stop requests."""
    catch_up = _build_catch_up(options)
    _run_stream(
        RegistryFollower(Registry(_build_warehouse(options)), catch_up),
        catch_up.source,
        options,
    )


def _sync(options: argparse.Namespace) -> None:
    """Bring the tables of all active registrations up to date in a single batch run."""
    Registry(_build_warehouse(options)).sync(_build_catch_up(options)).show(
        options.limit, truncate=False
    )


def _list(options: argparse.Namespace) -> None:
    """Show the registrations, newest first."""
    registry = Registry(_build_warehouse(options))
    if options.id is not None:
        registrations_df = registry.by_id(options.id)
    elif options.topic is not None:
        registrations_df = registry.by_topic(options.topic)
    else:
        registrations_df = registry.listing().orderBy("list_position")
    registrations_df.show(options.limit, truncate=False)


def _stop(options: argparse.Namespace) -> None:
    """Drain a registration's pending records and mark it as stopped."""
    registry = Registry(_build_warehouse(options))
    if options.all:
        registry.request_stop_of_all()
    else:
        registry.request_stop(options.id)
    requested_df = registry.read() if options.all else registry.by_id(options.id)
    affected_df = (
        registry.finish_stops(_build_catch_up(options))
        if options.source
        else requested_df
    )
    affected_df.show(options.limit, truncate=False)


def _query(options: argparse.Namespace) -> None:
    """Show a table's row count and a preview of its rows."""
    row_count, preview_df = _build_warehouse(options).scan(
        options.table, options.limit, options.as_of
    )
    print(f"{options.table}: {row_count:,} rows")
    preview_df.show(options.limit, truncate=False)


def _history(options: argparse.Namespace) -> None:
    """Show a table's snapshots, newest first."""
    _build_warehouse(options).history(options.table).orderBy(desc("snapshot_id")).show(
        options.limit, truncate=False
    )


def _stats(options: argparse.Namespace) -> None:
    """Print the records written, flush times and active registrations of a warehouse as Prometheus samples."""
    warehouse = _build_warehouse(options)
    for sample in (
        build_metric_samples(warehouse.flushes(), Registry(warehouse).read())
        .orderBy("line")
        .toLocalIterator()
    ):
        print(sample.line)


def _compact(options: argparse.Namespace) -> None:
    """Compact a table's small files into larger ones. Run regularly; the table's stream can keep running."""
    _build_warehouse(options).compact(options.table)


def _restore(options: argparse.Namespace) -> None:
    """Restore a table to an earlier snapshot without rewinding its stream."""
    _build_warehouse(options).restore(options.table, options.snapshot)


def _publish(options: argparse.Namespace) -> None:
    """Publish a table's orders as JSON, keyed by customer."""
    _, orders_df = _build_warehouse(options).scan(options.table)
    messages_df = build_order_messages(orders_df, lit(options.topic), "customer_id")
    sink = _build_output(orders_df.sparkSession, options.to, options.topic)
    print(
        f"published {sink.publish(messages_df, SOURCE_ORDER, Batch(options.table, options.run)):,} orders"
    )


def _run(options: argparse.Namespace) -> None:
    """Run a built-in job."""
    job = discover_jobs()[options.job]
    parameters = dict(
        _parse_job_parameter(job, assignment) for assignment in options.parameters
    )
    result_df = job(build_session(), options.data, **parameters)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.limit)


def _list_jobs(_options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _parse_job_parameter(job: Job, assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    optional_params = {
        key: param
        for key, param in inspect.signature(job).parameters.items()
        if param.default != param.empty
    }
    if name not in optional_params:
        raise SystemExit(
            f"topictables: {job.__name__} has no parameter {name!r}, only {list(optional_params)}"
        )
    if optional_params[name].annotation in (str, str | None):
        return name, raw_value
    try:
        if (
            isinstance(optional_params[name].default, datetime)
            and not raw_value.isdigit()
        ):
            timestamp = datetime.fromisoformat(raw_value)
            return name, (
                timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
            )
        return name, json.loads(raw_value)
    except ValueError as error:
        raise SystemExit(f"topictables: cannot read {raw_value!r} as {name}") from error


def _run_stream(
    job: StreamJob, source: TopicSource, options: argparse.Namespace
) -> None:
    flush_policy = FlushPolicy(options.flush_rows, options.flush_seconds)
    progress_log = (
        ProgressLog(job.spark, options.progress) if options.progress else None
    )
    job.wait_for(
        job.start(
            source,
            options.checkpoint,
            flush=flush_policy,
            progress=progress_log,
            until_drained=options.drain,
        )
    )


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    spark = build_session()
    catalog = (
        Catalog(spark, options.catalog, options.provider)
        if getattr(options, "catalog", None)
        else None
    )
    return Warehouse(spark, options.warehouse, catalog=catalog)


def _build_catch_up(options: argparse.Namespace) -> CatchUp:
    return CatchUp(_build_warehouse(options), _build_source(options.source))


def _build_source(location: str, codec: Codec = JSON) -> TopicSource:
    if location.startswith(BROKER_PREFIX):
        return KafkaSource(
            build_session(), location.removeprefix(BROKER_PREFIX), schema=codec.envelope
        )
    return TopicFolder(build_session(), location, codec.envelope)


def _build_output(spark: SparkSession, location: str, topic: str) -> Output:
    if location.startswith(BROKER_PREFIX):
        return KafkaSink(location.removeprefix(BROKER_PREFIX))
    return TableMessageSink(spark, f"{location}/{topic}")
