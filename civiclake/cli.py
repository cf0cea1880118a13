"""Refresh, inspect and maintain a lakehouse, or run one of the library's jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from civiclake.analytics.annual import write_annual_report
from civiclake.jobs import all_jobs
from civiclake.maintenance.change_feeds import table_changes
from civiclake.maintenance.incremental_refresh import refresh_incrementally
from civiclake.maintenance.removals import erase_respondents, withdraw
from civiclake.operators.expectations import Expectation
from civiclake.plans.bronze import LandingZone
from civiclake.plans.catalog import catalog
from civiclake.plans.lakehouse import BRONZE, LAYERS, MONITORING, Lakehouse
from civiclake.plans.refresh import refresh
from civiclake.plans.totals import control_totals
from civiclake.quality.landing_check import landing_status
from civiclake.session import build_session
from civiclake.sources.compaction import compact
from civiclake.sources.feeds import FEEDS

_ALL_FOLDERS = (*LAYERS, MONITORING)
_ROWS_SHOWN = 50


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("civiclake").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="civiclake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler: Callable,
        *,
        needs_root: bool = True,
        outputs_rows: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, error=subparser.error)
        if needs_root:
            subparser.add_argument("root", help="the lakehouse's folder")
        if outputs_rows:
            subparser.add_argument(
                "--save", help="write all rows as Parquet to this new folder"
            )
        return subparser

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "--landing", help="the folder with one subfolder of CSV files per feed"
    )
    refresh_parser.add_argument(
        "--schemas", help="where schemas are kept (default: ROOT/schemas)"
    )
    refresh_parser.add_argument(
        "--adopt", help="a folder of FEED.parquet tables to start bronze from"
    )
    refresh_parser.add_argument(
        "--layer", action="append", choices=LAYERS, help="only this layer"
    )
    refresh_parser.add_argument(
        "--rebuild", action="store_true", help="also replace current tables"
    )
    refresh_parser.add_argument(
        "--incremental", action="store_true", help="process only new loads"
    )
    refresh_parser.add_argument(
        "--buckets", type=int, help="buckets of entities per month of a fact"
    )

    add_command("rules", _rules).add_argument(
        "file", help="JSON: {FEED: [{name, condition, action}]}"
    )
    add_command("withdraw", _withdraw).add_argument("delivery_no", type=int)
    add_command("erase", _erase).add_argument(
        "cutoff", help="the first day that keeps a respondent's data"
    )
    annual_parser = add_command("annual", _annual, outputs_rows=True)
    annual_parser.add_argument("first_year", type=int)
    annual_parser.add_argument("last_year", type=int)

    add_command("catalog", _catalog, outputs_rows=True)
    add_command("totals", _totals, outputs_rows=True)
    add_command("files", _files, outputs_rows=True).add_argument(
        "landing", help="the landing folder"
    )
    add_command("register", _register).add_argument(
        "--prefix", default="", help="for the database names"
    )
    add_command("sql", _sql, outputs_rows=True).add_argument("statement")

    changes_parser = add_command("changes", _changes, outputs_rows=True)
    changes_parser.add_argument(
        "table", help="the table's name, as the catalog lists it"
    )
    changes_parser.add_argument(
        "--since", type=int, help="the older version (default: the one before)"
    )
    changes_parser.add_argument(
        "--until", type=int, help="the newer version (default: the newest)"
    )
    changes_parser.add_argument(
        "--key", action="append", default=[], help="a column of the unique key"
    )

    add_command("compact", _compact)
    add_command("unused", _unused).add_argument(
        "--keep", type=int, default=10, help="versions to keep"
    )
    add_command("jobs", _jobs, needs_root=False)

    run_parser = add_command("run", _run, needs_root=False, outputs_rows=True)
    run_parser.add_argument("job")
    run_parser.add_argument(
        "data", help="a lakehouse, or a folder of FEED.parquet tables"
    )
    run_parser.add_argument(
        "--out", help="the lakehouse in which the job keeps its tables"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="OPTION=VALUE"
    )
    return parser


def _build_lakehouse(options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(build_session(), options.root)


def _show_or_save(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(_ROWS_SHOWN, truncate=60)


def _refresh(options: argparse.Namespace) -> None:
    """Ingest new CSV files and refresh the silver and gold layers."""
    if options.incremental and (options.layer or options.rebuild):
        options.error("--incremental goes with neither --layer nor --rebuild")
    if BRONZE in (options.layer or ()) and not options.landing:
        options.error("--layer bronze needs --landing")
    lake = _build_lakehouse(options)
    if options.buckets:
        lake.set_fact_buckets(options.buckets)
    if options.adopt:
        lake.adopt_raw_tables(options.adopt)
    schema_dir = options.schemas or lake.schema_folder
    landing = LandingZone(options.landing, schema_dir) if options.landing else None
    if options.incremental:
        refresh_incrementally(refresh(lake, landing, [BRONZE]))
    else:
        refresh(lake, landing, options.layer or LAYERS, rebuild=options.rebuild)


def _rules(options: argparse.Namespace) -> None:
    """Set custom data quality rules alongside the standard ones; the next refresh applies them."""
    feeds = {feed.name: feed for feed in FEEDS}
    config = json.loads(Path(options.file).read_text())
    if config.keys() - feeds.keys():
        options.error(f"the feeds are {sorted(feeds)}")
    rules = {
        feeds[name]: [Expectation(**spec) for spec in specs]
        for name, specs in config.items()
    }
    _build_lakehouse(options).set_rules(rules)


def _withdraw(options: argparse.Namespace) -> None:
    """Delete a delivery's rows from all three layers; its file names stay marked as ingested."""
    withdraw(_build_lakehouse(options), options.delivery_no)


def _erase(options: argparse.Namespace) -> None:
    """Erase inactive respondents' IDs and comments, and list old folders that still contain them."""
    for folder in erase_respondents(_build_lakehouse(options), options.cutoff):
        print(folder)


def _annual(options: argparse.Namespace) -> None:
    """Write the annual report by region and entity type, using only the stored fact tables."""
    report = write_annual_report(
        _build_lakehouse(options), options.first_year, options.last_year
    )
    _show_or_save(report.read(), options)


def _catalog(options: argparse.Namespace) -> None:
    """List the published tables."""
    _show_or_save(catalog(_build_lakehouse(options), _ALL_FOLDERS), options)


def _totals(options: argparse.Namespace) -> None:
    """Count rows, IDs and orphan records in the fifteen tables to reconcile the layers."""
    _show_or_save(control_totals(_build_lakehouse(options)), options)


def _files(options: argparse.Namespace) -> None:
    """Show the ingestion status of each landing file, starting with those not loaded."""
    lake = _build_lakehouse(options)
    files_df = landing_status(lake, LandingZone(options.landing, lake.schema_folder))
    _show_or_save(files_df.orderBy(files_df.status == "loaded", "path"), options)


def _register(options: argparse.Namespace) -> None:
    """Register the tables as LAYER.TABLE views in the metastore and keep them in sync."""
    _build_lakehouse(options).register_in_catalog(options.prefix)


def _changes(options: argparse.Namespace) -> None:
    """List the rows that changed between two table versions. Pass a key to identify updates."""
    tables = {
        table.name: table
        for table in _build_lakehouse(options).published_tables(_ALL_FOLDERS)
    }
    table = tables.get(options.table) or options.error(
        f"there is no table {options.table}"
    )
    latest_version = table.version().number
    end_version = latest_version if options.until is None else options.until
    start_version = end_version - 1 if options.since is None else options.since
    if not 0 <= start_version <= end_version <= latest_version:
        options.error(
            f"the versions must be in order and lie from 0 to {latest_version}"
        )
    _show_or_save(
        table_changes(table, start_version, end_version, options.key), options
    )


def _compact(options: argparse.Namespace) -> None:
    """Compact small files in all tables."""
    for table in _build_lakehouse(options).published_tables(_ALL_FOLDERS):
        print(f"{table.name}: {len(compact(table))} partitions rewritten")


def _unused(options: argparse.Namespace) -> None:
    """List the data folders not referenced by any recent table version."""
    for table in _build_lakehouse(options).published_tables(_ALL_FOLDERS):
        for folder in table.unused_folders(options.keep):
            print(folder)


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the fifteen tables."""
    lake = _build_lakehouse(options)
    lake.register_views()
    _show_or_save(lake.spark.sql(options.statement), options)


def _jobs(_options: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job_fn in all_jobs().items():
        print(f"{name:36} {job_fn.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job and show or save its result."""
    job_fn = all_jobs().get(options.job) or options.error(
        f"there is no job {options.job}"
    )
    parameters = inspect.signature(job_fn).parameters
    defaults = {
        p.name: p.default for p in parameters.values() if p.kind is p.KEYWORD_ONLY
    }
    job_kwargs = {}
    for name, _, value in (setting.partition("=") for setting in options.set):
        if name not in defaults:
            options.error(
                f"{options.job} has no option {name}; it has {sorted(defaults)}"
            )
        job_kwargs[name] = type(defaults[name])(value)
    if options.out:
        if "out_dir" not in parameters:
            options.error(f"{options.job} keeps no tables; use --save for its result")
        job_kwargs["out_dir"] = options.out
    _show_or_save(job_fn(build_session(), options.data, **job_kwargs), options)
