"""Run the shop's streaming jobs, batch jobs, catalog queries and dashboard queries."""

import argparse
import datetime
import inspect
import itertools
import json
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import (
    archive,
    audiences,
    backfills,
    collections,
    dashboard,
    erasure,
    maintenance,
    sale_search,
)
from tillstream.operators.coupons import get_top_alert_items
from tillstream.plans.catalog import (
    all_queries,
    all_tables,
    find_table,
    list_stored_tables,
)
from tillstream.session import build_session
from tillstream.sources import captures
from tillstream.sources.history import History
from tillstream.sources.store import Store
from tillstream.streaming import events, ingest, sales, watermarked
from tillstream.streaming.active_devices import start_dau_job
from tillstream.streaming.alerts import start_alert_job, start_wall_clock_alert_job
from tillstream.streaming.buyers import start_buyer_job
from tillstream.streaming.chains import CHAINS, run_chain
from tillstream.streaming.dashboard import start_dashboard_job
from tillstream.streaming.day_close import start_day_close_job
from tillstream.streaming.documents import start_document_job
from tillstream.streaming.health import build_health_report
from tillstream.streaming.mirror import start_mirror_job
from tillstream.streaming.orders import start_gmv_job
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.streaming.sessions import start_session_job
from tillstream.streaming.users import start_user_job
from tillstream.tables import ALERTS, ORDERS, SALES, USERS

STREAMING_JOBS = {
    "log-ingest": ingest.start_log_ingest,
    "change-ingest": ingest.start_change_ingest,
    "dau": start_dau_job,
    "gmv": start_gmv_job,
    "alerts": start_alert_job,
    "users": start_user_job,
    "sales": sales.start_sale_job,
    "day-close": start_day_close_job,
    "buyers": start_buyer_job,
    "wall-clock-alerts": start_wall_clock_alert_job,
    "unmatched": sales.start_unmatched_job,
    "dashboard": start_dashboard_job,
    "mirror": start_mirror_job,
    "documents": start_document_job,
    "sessions": start_session_job,
    "event-dedup": events.start_dedup_job,
    "trending-items": events.start_trending_job,
    "roaming-accounts": events.start_roaming_job,
    "window-load": events.start_window_load_job,
    "watermarked-dau": watermarked.start_watermarked_dau_job,
    "watermarked-alerts": watermarked.start_watermarked_alert_job,
    "watermarked-sales": watermarked.start_watermarked_sale_job,
}


def day(text: str) -> str:
    """Validate a date argument and normalize it to yyyy-MM-dd."""
    return datetime.date.fromisoformat(text).isoformat()


OPTIONS = {
    "job": {"choices": STREAMING_JOBS},
    "chain": {"choices": CHAINS},
    "query": {"help": "a name from the `queries` command"},
    "table": {
        "type": find_table,
        "help": "a name from the `tables` command, `rejects/JOB` or `reports/JOB`",
    },
    "--source": {
        "required": True,
        "help": "Parquet or JSON files, a folder of topics or kafka://host:port",
    },
    "--second-source": {
        "help": "the events for `sessions`, the lines for `unmatched`, the users for `buyers`"
    },
    "--data": {"required": True, "help": "the folder of input tables"},
    "--target": {"required": True, "help": "the folder of stored tables"},
    "--output": {"help": "a new folder to write the result to"},
    "--interval": {
        "type": float,
        "help": "seconds between batches; each job has its own default",
    },
    "--catch-up": {
        "action": "store_true",
        "help": "stop once all that has arrived is processed",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "an argument of the job or query",
    },
    "--tables": {
        "nargs": "+",
        "type": find_table,
        "help": "the tables to work on; all by default",
    },
    "--every": {
        "type": float,
        "help": "do it again after so many seconds, until stopped",
    },
    "--days": {
        "nargs": "+",
        "type": day,
        "help": "the days to work on; all by default",
    },
    "--date": {"required": True, "type": day, "help": "yyyy-MM-dd"},
    "--id": {"required": True, "choices": dashboard.SERIES},
    "--keyword": {"required": True},
    "--field": {"default": "hobby", "help": "the text field to search"},
    "--collections": {
        "nargs": "+",
        "default": (),
        "help": "the collections to search; all by default",
    },
    "--page": {"type": int, "default": 1},
    "--size": {"type": int, "default": 5},
    "--indexed": {
        "action": "store_true",
        "help": "use the day's token tables instead of reading every name",
    },
}

COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def command(*options: str) -> Callable:
    """Register a `(spark, args)` handler as a CLI subcommand named after the function."""

    def register(
        handler: Callable[[SparkSession, argparse.Namespace], None],
    ) -> Callable:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _arguments(function: Callable, settings: Sequence[str]) -> dict[str, str | int]:
    """Parse NAME=VALUE settings into keyword arguments, casting to int where the parameter's default is an int."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(function).parameters.items()
    }
    kwargs = {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in defaults or not isinstance(defaults[name], str | int | None):
            raise SystemExit(f"{function.__name__} has no setting {name!r}")
        kwargs[name] = int(value) if isinstance(defaults[name], int) else value
    return kwargs


def _collect_records(df: DataFrame) -> list[dict]:
    """Collect rows to the driver as dicts. Use only for results of bounded size."""
    return [row.asDict(recursive=True) for row in df.collect()]


def _print_json(result: object) -> None:
    print(json.dumps(result, ensure_ascii=False))


def _print_result(df: DataFrame) -> None:
    _print_json(_collect_records(df))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


@command(
    "job",
    "--source",
    "--second-source",
    "--target",
    "--interval",
    "--catch-up",
    "--set",
)
def stream(spark, args):
    """Run a streaming job, resuming from its last checkpoint."""
    start_job = STREAMING_JOBS[args.job]
    kwargs = _arguments(start_job, args.set)
    if args.catch_up or args.interval is not None:
        kwargs["interval_s"] = AVAILABLE_NOW if args.catch_up else args.interval
    sources = [source for source in (args.source, args.second_source) if source]
    source_params = [
        name
        for name in inspect.signature(start_job).parameters
        if name.endswith("source")
    ]
    if len(sources) != len(source_params):
        raise SystemExit(f"the {args.job} job takes {' and '.join(source_params)}")
    start_job(spark, *sources, args.target, **kwargs).awaitTermination()


@command("chain", "--source", "--target", "--catch-up")
def chain(spark, args):
    """Run all pipeline stages from a raw feed to a result table."""
    stages = run_chain(
        spark, args.chain, args.source, args.target, follow=not args.catch_up
    )
    for stage in itertools.cycle(stages):
        if stage.awaitTermination(timeout=1):
            break


@command("--source", "--target")
def health(spark, args):
    """Print a health and lag report for the five topic jobs."""
    _print_result(build_health_report(Store(spark, args.target), args.source))


@command("--data", "--target")
def load_dashboard(spark, args):
    """Load the first-launch and order tables from historical data."""
    history = History(spark, args.data)
    dashboard.load_tables(
        Store(spark, args.target), history.launches(), history.orders()
    )


@command("--data", "--target", "--days")
def backfill_alerts(spark, args):
    """Recompute coupon alerts from the event history."""
    backfills.backfill_alerts(
        Store(spark, args.target), History(spark, args.data).events(), args.days
    )


@command("--data", "--target", "--days")
def backfill_sales(spark, args):
    """Rebuild the sales table from historical data, with no join timeout."""
    backfills.backfill_sales(
        Store(spark, args.target), History(spark, args.data), args.days
    )


@command("--data", "--target")
def merge_launches(spark, args):
    """Merge launches into the stored first-launch table."""
    maintenance.merge_launches(
        Store(spark, args.target), History(spark, args.data).launches()
    )


@command("--data", "--target", "--days")
def sketch_devices(spark, args):
    """Update the active-device sketches and print the estimated number of new devices per day."""
    store = Store(spark, args.target)
    launches = History(spark, args.data).launches()
    audiences.store_channel_sketches(store, launches, args.days)
    audiences.store_audience_sketches(store, launches, args.days)
    _print_result(
        audiences.count_new_devices(store, launches, args.days).orderBy("log_date")
    )


@command("--target")
def repair_buyers(spark, args):
    """Refresh the buyer attributes of stored sales from the user table."""
    store = Store(spark, args.target)
    maintenance.repair_buyers(store, store.read(USERS))


@command("--data", "--target")
def erase_accounts(spark, args):
    """Erase accounts deleted in the change log, and list the superseded directories that must now be removed."""
    store = Store(spark, args.target)
    erasure.erase_accounts(
        store,
        erasure.deleted_accounts(History(spark, args.data).table("change_entries")),
    )
    for table in (USERS, ORDERS, SALES):
        for path in store.superseded(table):
            print(path)


@command("--source", "--target")
def order_capture(spark, args):
    """Copy captured messages in arrival order and print the source path for an ordered replay."""
    captures.order_capture(spark, args.source, args.target)
    print(f"{args.target}/{captures.ORDERED_FILES}")


@command("--source", "--target")
def compact_orders(spark, args):
    """Deduplicate an append-only order table into a new location, keeping one row per order."""
    _print_result(
        maintenance.compact_orders(Store(spark, args.source), Store(spark, args.target))
    )


@command("--target", "--days")
def replay_archive(spark, args):
    """Recover launches and events from the log archive."""
    archive.replay_archive(Store(spark, args.target), args.days)


@command("--target", "--days")
def index_sales(spark, args):
    """Rebuild the token index tables that speed up searches of closed days."""
    store = Store(spark, args.target)
    sale_search.index_sales(store, store.read(SALES, args.days), args.days)


@command("--target")
def export_sales(spark, args):
    """Export the stored sales as JSON Lines, partitioned by day."""
    store = Store(spark, args.target)
    collections.export_sales(store, store.read(SALES))


@command("--data", "--target")
def load_documents(spark, args):
    """Load existing employee documents into the collections of the `documents` job."""
    collections.load_documents(
        Store(spark, args.target), History(spark, args.data).table("staff_docs")
    )


@command("--data", "--target")
def put_documents(spark, args):
    """Upsert typed and raw JSON employee documents by ID."""
    history = History(spark, args.data)
    collections.put_documents(
        Store(spark, args.target),
        history.table("staff_docs"),
        history.table("doc_actions"),
    )


@command("--target", "--date")
def total(spark, args):
    """Print a day's active devices, new devices and revenue."""
    _print_result(
        dashboard.realtime_total(Store(spark, args.target), args.date).select(
            "id", "name", "value"
        )
    )


@command("--target", "--date", "--id")
def hours(spark, args):
    """Print the hourly series for a day and the previous day."""
    (periods,) = _collect_records(
        dashboard.realtime_hours(Store(spark, args.target), args.date, args.id)
    )
    _print_json(
        {
            name: {hour: series[hour] for hour in sorted(series, key=int)}
            for name, series in periods.items()
        }
    )


@command("--target", "--date")
def alert_items(spark, args):
    """Print a day's top ten items by alert count."""
    _print_result(
        get_top_alert_items(
            Store(spark, args.target).read(ALERTS, [args.date])
        ).orderBy("rank")
    )


@command("--target", "--date", "--keyword", "--page", "--size", "--indexed")
def search(spark, args):
    """Print one page of a day's sales that match a keyword, with the buyers' age and gender distribution."""
    request = (args.date, args.keyword, args.page, args.size)
    summary, page = sale_search.sale_detail_search(
        Store(spark, args.target), *request, args.indexed
    )
    # Page size is unbounded, so print rows incrementally instead of collecting them.
    print(
        json.dumps(*_collect_records(summary), ensure_ascii=False).removesuffix("}")
        + ', "detail": [',
        end="",
    )
    for index, sale in enumerate(page.toLocalIterator()):
        print(
            ", " * bool(index) + json.dumps(sale.asDict(), ensure_ascii=False), end=""
        )
    print("]}")


@command("--target", "--field", "--keyword", "--collections", "--size")
def search_documents(spark, args):
    """Print the employee documents that best match a keyword, with a gender facet over all matches."""
    request = (
        collections.current_documents(Store(spark, args.target)),
        args.field,
        args.keyword,
        args.collections,
    )
    results = {
        "hits": collections.search_documents(*request, args.size),
        "genders": collections.gender_facet(*request),
    }
    _print_json(
        {name: _collect_records(df.orderBy("rank")) for name, df in results.items()}
    )


@command("query", "--data", "--output", "--set")
def query(spark, args):
    """Run a catalog query over the input tables; without --output, show its first rows."""
    if args.query not in all_queries():
        raise SystemExit(f"there is no query {args.query!r}")
    query_fn = all_queries()[args.query]
    _write_or_show(
        query_fn(spark, args.data, **_arguments(query_fn, args.set)), args.output
    )


@command()
def queries(spark, args):
    """List the catalog queries."""
    for name, query_fn in sorted(all_queries().items()):
        print(f"{name}: {_summary(query_fn)}")


@command()
def tables(spark, args):
    """List the stored tables and their columns."""
    for name, table in sorted(all_tables().items()):
        print(f"{name}: {', '.join(table.schema)}")


@command("table", "--target", "--days", "--output")
def read(spark, args):
    """Export a table's current snapshot as plain Parquet; without --output, show its first rows."""
    if args.days and not args.table.partition_by:
        raise SystemExit(f"{args.table.name} is not stored by day")
    _write_or_show(Store(spark, args.target).read(args.table, args.days), args.output)


@command("--target", "--tables", "--every")
def compact(spark, args):
    """Compact each daily partition written by multiple batches into one directory; safe while jobs are running."""
    store = Store(spark, args.target)
    while True:
        for table in args.tables or list_stored_tables(store):
            store.compact(table)
        if args.every is None:
            return
        time.sleep(args.every)


@command("table", "--target")
def superseded(spark, args):
    """List a table's superseded directories, which new readers no longer use."""
    for path in Store(spark, args.target).superseded(args.table):
        print(path)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_summary(handler), description=_summary(handler)
        )
        subparser.set_defaults(run=handler, needs_spark=bool(options))
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    args.run(build_session() if args.needs_spark else None, args)
