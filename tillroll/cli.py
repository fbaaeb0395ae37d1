"""Run the order pipeline's jobs and queries. Paths may be on any file system that the cluster shares."""

from __future__ import annotations

import hashlib
import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.conform import SchemaViolation
from tillroll.operators.envelopes import OK
from tillroll.paths import SharedPath
from tillroll.plans.cycle import RETRY_DELAY_SECONDS, run_cycle
from tillroll.plans.fetch import fetch_and_land
from tillroll.plans.history import HistoryStore
from tillroll.plans.ingest import ingest
from tillroll.plans.publish import (
    ALL_CARDS,
    STANDARD_CARDS,
    summarize_published_cards,
    publish,
)
from tillroll.plans.quarantine import repair_lines
from tillroll.plans.refresh import refresh_from_landing
from tillroll.plans.validate import validate
from tillroll.queries.registry import QUERIES
from tillroll.schemas import WAREHOUSE_TABLES
from tillroll.session import build_session
from tillroll.sources import tables
from tillroll.sources.jdbc import JdbcWarehouse
from tillroll.sources.landing import LandingZone, Retirement
from tillroll.sources.order_api import (
    DEFAULT_POLICY,
    FetchPolicy,
    fetch_responses,
    summarize_request_outcomes,
)
from tillroll.sources.warehouse import InconsistentSnapshot, Warehouse
from tillroll.streaming import lines, matching, orders, responses

Command = Callable[[SparkSession, Namespace], None]

DEFAULT_SHOW_ROWS = 50

# Maps each streaming job name to its function and source tables.
STREAMS = {
    "landing": (responses.land_responses, ["order_payloads"]),
    "product-totals": (lines.track_product_totals, ["raw_products"]),
    "department-windows": (lines.track_department_windows, ["raw_products"]),
    "order-versions": (orders.pass_on_new_versions, ["raw_orders"]),
    "shopper-profiles": (orders.track_shopper_profiles, ["raw_orders"]),
    "line-matches": (matching.match_orders_and_lines, ["raw_orders", "raw_products"]),
}

OPTIONS = {
    "--data": {"required": True, "help": "folder of the source tables"},
    "--responses": {
        "required": True,
        "help": "Parquet files of fetched responses; may be a glob",
    },
    "--json": {
        "action": "store_true",
        "help": "the responses are a folder with one JSON document per file",
    },
    "--landing": {"required": True, "help": "root of the landing zone"},
    "--adopt": {
        "action": "store_true",
        "help": "also take files that other tools put in the landing zone",
    },
    "--histories": {"required": True, "help": "folder of the lasting histories"},
    "--urls": {"required": True, "help": "text file with one URL per line"},
    "--timeout": {
        "type": float,
        "default": DEFAULT_POLICY.timeout_seconds,
        "help": "seconds per call",
    },
    "--cards": {
        "nargs": "+",
        "choices": ["all", *ALL_CARDS],
        "default": STANDARD_CARDS,
        "metavar": "CARD",
        "help": "the cards to publish, or `all` (default: the twenty standard ones)",
    },
    "--warehouse": {"required": True, "help": "folder of the warehouse's tables"},
    "--database": {
        "default": "shop",
        "help": "the warehouse's name in the catalog (default: %(default)s)",
    },
    "--retire": {
        "type": Retirement,
        "choices": list(Retirement),
        "default": Retirement.DELETE,
        "help": "what becomes of consumed files; only those that this run landed are deleted (default: %(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad row instead of putting it in quarantine",
    },
    "--pause": {
        "type": float,
        "default": RETRY_DELAY_SECONDS,
        "help": "seconds before a retry (default: %(default)s)",
    },
    "--every": {
        "nargs": "?",
        "const": "30 minutes",
        "help": "keep running at this interval (%(const)s), not once",
    },
    "--out": {"required": True, "help": "folder to write to"},
}


def fetch_command(spark: SparkSession, args: Namespace) -> None:
    """Fetch the order service URLs and store every response. Report URLs that never succeed; fail if none succeeds."""
    outcomes = summarize_request_outcomes(
        fetch_responses(_read_urls(spark, args), args.out, _build_fetch_policy(args))
    )
    _report_request_outcomes(
        outcomes.select("url", "calls", "http_status", "succeeded")
    )


def gather_command(spark: SparkSession, args: Namespace) -> None:
    """Fetch and ingest in one step, also retrying requests that return an unusable response."""
    zone = LandingZone(spark, args.landing)
    part = _get_part_name(spark, args.out)
    outcomes = fetch_and_land(
        _read_urls(spark, args), args.out, zone, _build_fetch_policy(args), part=part
    )
    _report_request_outcomes(
        outcomes.select(
            "url", "calls", "status", (F.col("status") == OK).alias("succeeded")
        )
    )


def ingest_command(spark: SparkSession, args: Namespace) -> None:
    """Write the orders and order lines from fetched responses to the landing zone."""
    print(
        json.dumps(
            ingest(
                _read_responses(spark, args),
                LandingZone(spark, args.landing),
                _get_part_name(spark, args.responses),
            )
        )
    )


def refresh_command(spark: SparkSession, args: Namespace) -> None:
    """Replace the warehouse snapshot with the pending landing zone files, then mark those files as consumed."""
    zone = LandingZone(spark, args.landing, args.adopt)
    print(
        json.dumps(
            asdict(
                refresh_from_landing(
                    zone, _create_warehouse(spark, args), args.retire, args.strict
                )
            )
        )
    )


def repair_command(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing product attributes of quarantined lines from the catalog, for the next refresh to load."""
    load_id = LandingZone(spark, args.landing).next_load_id()
    repaired = repair_lines(
        _create_warehouse(spark, args), tables.read_catalog(spark, args.data), load_id
    )
    print(json.dumps({"repaired": repaired}))


def validate_command(spark: SparkSession, args: Namespace) -> None:
    """Reconcile every stored mart with the fact tables, write out mismatched rows, and fail if there are any."""
    validation = validate(_create_warehouse(spark, args), args.out)
    print(json.dumps(validation.fact_rows))
    mart_results = validation.summary.collect()
    for result in mart_results:
        print(json.dumps(result.asDict()))
    if not all(result.consistent for result in mart_results):
        raise InconsistentSnapshot(f"the marts disagree with the facts; see {args.out}")


def cycle_command(spark: SparkSession, args: Namespace) -> None:
    """Ingest, refresh and optionally publish, with retries."""
    report = run_cycle(
        _read_responses(spark, args),
        LandingZone(spark, args.landing, args.adopt),
        _create_warehouse(spark, args),
        part=_get_part_name(spark, args.responses),
        histories=HistoryStore(spark, args.histories) if args.histories else None,
        publish_to=args.publish,
        cards=_resolve_cards(args),
        retirement=args.retire,
        strict=args.strict,
        pause_seconds=args.pause,
    )
    print(
        json.dumps(
            {
                "landed": report.landed,
                "load": asdict(report.load),
                "published": list(report.published),
            }
        )
    )


def follow_command(spark: SparkSession, args: Namespace) -> None:
    """Refresh the warehouse from the responses that have arrived since the last successful refresh."""
    response_stream = tables.stream_responses(spark, args.responses)
    responses.refresh_on_arrival(
        response_stream, _create_warehouse(spark, args), args.every
    ).awaitTermination()


def publish_command(spark: SparkSession, args: Namespace) -> None:
    """Publish the selected dashboard cards from the current snapshot."""
    summarize_published_cards(
        publish(_create_warehouse(spark, args), args.out, _resolve_cards(args))
    ).show(len(ALL_CARDS), truncate=False)


def export_command(spark: SparkSession, args: Namespace) -> None:
    """Replace the seven tables of an external SQL warehouse with the current snapshot."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    target = JdbcWarehouse(args.url, properties, args.connections)
    with _create_warehouse(spark, args).snapshot() as snapshot:
        for table in WAREHOUSE_TABLES:
            target.replace(table, snapshot[table.name])


def remember_command(spark: SparkSession, args: Namespace) -> None:
    """Add pending landing zone data to the history tables. Run this between ingest and refresh."""
    HistoryStore(spark, args.histories).remember(
        LandingZone(spark, args.landing, args.adopt).pending()
    )


def dead_parts_command(spark: SparkSession, args: Namespace) -> None:
    """List the directories that the history tables no longer reference, one per line. Nothing is deleted."""
    for path in HistoryStore(spark, args.histories).dead_parts():
        print(path)


def stream_command(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    job, sources = STREAMS[args.job]
    job(
        *(tables.stream_table(spark, args.data, name) for name in sources),
        args.out,
        args.every,
    ).awaitTermination()


def sql_command(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the current snapshot, and show or write the result."""
    with _create_warehouse(spark, args).snapshot():
        _show_or_write(spark.sql(args.statement), args)


def query_command(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against the source tables, and show or write the result."""
    _show_or_write(QUERIES[args.name](spark, args.data), args)


def build_parser() -> ArgumentParser:
    """Build the parser with one subcommand per job, using each handler's docstring as its help text."""
    parser = ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    ingest_opts = ("--responses", "--json", "--landing")
    warehouse_opts = ("--warehouse", "--database")
    fetch_opts = ("--urls", "--out", "--timeout", "--pause")
    add_command("fetch", fetch_command, *fetch_opts)
    add_command("ingest", ingest_command, *ingest_opts)
    add_command("gather", gather_command, *fetch_opts, "--landing")
    add_command(
        "refresh", refresh_command, "--landing", "--adopt", *warehouse_opts, "--strict"
    ).add_argument(
        "--retire",
        type=Retirement,
        choices=[Retirement.ARCHIVE, Retirement.KEEP],
        default=Retirement.KEEP,
        help="whether consumed files go to the zone's archive or stay where they are (default: %(default)s)",
    )
    add_command("repair", repair_command, "--data", "--landing", *warehouse_opts)
    add_command("validate", validate_command, *warehouse_opts, "--out")
    cycle = add_command(
        "cycle",
        cycle_command,
        *ingest_opts,
        "--adopt",
        *warehouse_opts,
        "--retire",
        "--strict",
        "--pause",
        "--cards",
    )
    cycle.add_argument(
        "--histories", help="folder of lasting histories to add the cycle's rows to"
    )
    cycle.add_argument("--publish", help="folder to publish the dashboard cards to")
    add_command("follow", follow_command, "--responses", *warehouse_opts, "--every")
    add_command("publish", publish_command, *warehouse_opts, "--out", "--cards")
    export = add_command("export", export_command, *warehouse_opts)
    export.add_argument("--url", required=True, help="JDBC address")
    export.add_argument(
        "--properties",
        type=Path,
        help="local JSON file of JDBC properties, such as credentials",
    )
    export.add_argument(
        "--connections",
        type=int,
        default=JdbcWarehouse.max_connections,
        help="most open at a time",
    )
    add_command("remember", remember_command, "--landing", "--adopt", "--histories")
    add_command("dead-parts", dead_parts_command, "--histories")
    add_command("stream", stream_command, "--data", "--out", "--every").add_argument(
        "job", choices=STREAMS
    )
    sql = add_command("sql", sql_command, *warehouse_opts)
    query = add_command("query", query_command, "--data")
    sql.add_argument("statement")
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those that `list` shows"
    )
    for subparser in (sql, query):
        subparser.add_argument(
            "--out", help="new folder for the whole result as Parquet"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=DEFAULT_SHOW_ROWS,
            help="rows to show (default: %(default)s)",
        )
    subparsers.add_parser("list", help="Show the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (SchemaViolation, InconsistentSnapshot) as exc:
        raise SystemExit(f"tillroll: {exc}") from exc


def _show_or_write(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


def _report_request_outcomes(outcomes: DataFrame) -> None:
    """Print each failed request and the totals. Exit with an error if no request succeeded."""
    succeeded, failed = outcomes.agg(
        F.count_if("succeeded"), F.count_if(~F.col("succeeded"))
    ).first()
    for request in (
        outcomes.filter(~F.col("succeeded")).drop("succeeded").toLocalIterator()
    ):
        print(json.dumps(request.asDict()))
    print(json.dumps({"succeeded": succeeded, "failed": failed}))
    if not succeeded:
        raise SystemExit("tillroll: no request succeeded")


def _read_urls(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.read.text(args.urls)
        .select(F.trim("value").alias("url"))
        .filter(F.col("url") != "")
    )


def _build_fetch_policy(args: Namespace) -> FetchPolicy:
    return FetchPolicy(timeout_seconds=args.timeout, pause_seconds=args.pause)


def _resolve_cards(args: Namespace) -> Sequence[str]:
    return ALL_CARDS if "all" in args.cards else args.cards


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    return (tables.read_json_responses if args.json else tables.read_stored_responses)(
        spark, args.responses
    )


def _get_part_name(spark: SparkSession, responses_path: str) -> str:
    """Hash the input path so that a rerun overwrites its own part but not other fetches in the same 30-minute batch."""
    return hashlib.sha256(
        SharedPath(spark, responses_path).qualified().encode()
    ).hexdigest()[:16]


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.warehouse)
