"""Discover predefined queries and stored tables, and look them up by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstream import jobs, models, plans, streaming, tables
from tillstream.sources.files import Folder
from tillstream.sources.store import Store, Table


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every domain's `queries` module, keyed by name."""
    domains = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{domain}.queries")
        for domain in domains
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def all_tables() -> dict[str, Table]:
    """Return the tables written by jobs and models, keyed by name, excluding per-job rejects and reports."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (jobs, models, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    members = [
        member for module in (tables, *modules) for member in vars(module).values()
    ]
    return {member.name: member for member in members if isinstance(member, Table)}


def find_table(name: str) -> Table:
    """Look up a table by its directory name, such as `orders` or `rejects/gmv`."""
    job = name.partition("/")[2]
    job_tables = (
        tables.get_rejects_table(job),
        tables.get_batch_reports_table(job),
        tables.get_dedup_table(job),
        tables.get_high_water_mark_table(job),
    )
    job_tables_by_name = {table.name: table for table in job_tables}
    if table := (all_tables() | job_tables_by_name).get(name):
        return table
    raise ValueError(f"there is no table {name!r}")


def list_stored_tables(store: Store) -> list[Table]:
    """List the Parquet tables that have been written to a store, excluding its topics."""
    job_table_paths = Folder(store.spark, store.path).glob(
        "{rejects,reports,ledgers}/*"
    )
    known_tables = [
        *all_tables().values(),
        *(find_table("/".join(parts)) for parts in job_table_paths),
    ]
    return [
        table
        for table in known_tables
        if table.format == "parquet" and not store.is_new(table)
    ]
