"""Command-line interface with one subcommand per job, callable from any scheduler."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from faunaflow.ingest.snapshots import DELIVERY_PREFIX, Snapshots
from faunaflow.lake import Lake
from faunaflow.schemas import RESOURCES
from faunaflow.session import build_session
from faunaflow.sources.catalogue import Source
from faunaflow.sources.dataset import Dataset
from faunaflow.sources.landing import scan_folder
from faunaflow.sources.web import REQUESTS_PER_SECOND, WebSource
from faunaflow.storage.folder import Folder
from faunaflow.storage.scratch import scratch_scope
from faunaflow.storage.table import MAX_LOG_BATCHES
from faunaflow.warehouse.loader import Loader
from faunaflow.warehouse.marts import MARTS
from faunaflow.warehouse.repair import Repair

MARTS_BY_NAME = {mart.name: mart for mart in MARTS}


def refresh(lake: Lake, options: argparse.Namespace) -> None:
    """Refresh the landed snapshots incrementally, or in full with --set copy=True."""
    refresher = lake.refresher(_build_source(lake, options), options.strict)
    print(refresher.refresh(dict(options.set), options.resources))


def refresh_by_key(lake: Lake, options: argparse.Namespace) -> None:
    """Append the listed creatures whose ids are not saved yet."""
    appended = lake.refresher(
        _build_source(lake, options), options.strict
    ).refresh_by_key()
    print({"creature": appended.count()})


def daily_check(lake: Lake, options: argparse.Namespace) -> None:
    """Refresh incrementally if the number of generations has drifted."""
    check = lake.refresher(_build_source(lake, options), options.strict).daily_check()
    print(check.status, check.added)


def daily_cycle(lake: Lake, options: argparse.Namespace) -> None:
    """Check, refresh, stage and load, and show what changed in the marts."""
    changes = lake.daily_cycle(
        _build_source(lake, options), options.day, options.strict
    )
    changes.orderBy("view_name", "item_name").show(options.rows, truncate=False)


def compact(lake: Lake, options: argparse.Namespace) -> None:
    """Compact the snapshots into files with equal record counts."""
    lake.snapshots.compact(options.records_per_file)


def compact_tables(lake: Lake, options: argparse.Namespace) -> None:
    """Compact the small files left in the warehouse tables by repeated loads."""
    compacted = lake.warehouse.compact(options.max_batches)
    lake.publish()
    print(compacted)


def ingest(lake: Lake, options: argparse.Namespace) -> None:
    """Stage the deliveries in the landing folder, or the files that arrive in another folder."""
    input_folder = Folder(lake.root.spark, options.folder) if options.folder else None
    lake.ingest(options.every, input_folder)


def ingest_versions(lake: Lake, options: argparse.Namespace) -> None:
    """Stage and list the new and modified files in an external folder."""
    added = lake.staging.stage_versions(Folder(lake.root.spark, options.folder))
    added.orderBy(added["version"].desc(), "filename").show(
        options.rows, truncate=False
    )


def nightly_load(lake: Lake, options: argparse.Namespace) -> None:
    """Apply the pending staged changes to the warehouse."""
    if lake.nightly_load():
        lake.publish()
        print(lake.warehouse.row_counts())


def rebuild(lake: Lake, options: argparse.Namespace) -> None:
    """Build staging and the warehouse from the current snapshots of another landing folder."""
    landing = Folder(lake.root.spark, options.landing)
    has_deliveries = any(name.startswith(DELIVERY_PREFIX) for name in landing.names())
    files = (
        Snapshots(landing).files() if has_deliveries else scan_folder(landing, "*.json")
    )
    lake.load_files(files)
    lake.publish()
    print(lake.warehouse.row_counts())


def repair(lake: Lake, options: argparse.Namespace) -> None:
    """Rewrite the warehouse tables without orphans and duplicates."""
    Repair(lake.warehouse).run()
    lake.publish()
    print(lake.warehouse.row_counts())


def run_all(lake: Lake, options: argparse.Namespace) -> None:
    """Refresh, stage, load and publish in one run."""
    lake.run_all(_build_source(lake, options), dict(options.set), options.strict)
    print(lake.warehouse.row_counts())


def report(lake: Lake, options: argparse.Namespace) -> None:
    """Show the first rows of a mart."""
    lake.publish()
    lake.catalog.read(MARTS_BY_NAME[options.mart]).show(options.rows, truncate=False)


def pending(lake: Lake, options: argparse.Namespace) -> None:
    """Show the unresolved species and type lookups of staged creatures."""
    Loader(lake.warehouse).pending_lookups().show(options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faunaflow", description=__doc__)
    parser.add_argument(
        "--root", required=True, help="the folder that holds all layers"
    )
    parser.add_argument(
        "--namespace", default="faunaflow", help="prefix of the catalog databases"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    source_jobs = (refresh, refresh_by_key, daily_check, daily_cycle, run_all)
    local_jobs = (ingest, ingest_versions, nightly_load, rebuild, report, pending)
    maintenance_jobs = (compact, compact_tables, repair)
    parsers = {}
    for job in (*source_jobs, *local_jobs, *maintenance_jobs):
        parsers[job] = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        parsers[job].set_defaults(job=job)

    for job in source_jobs:
        source_group = parsers[job].add_mutually_exclusive_group(required=True)
        source_group.add_argument("--url", help="base address of the live source")
        source_group.add_argument(
            "--mirror", help="dataset folder with an export of the source"
        )
        parsers[job].add_argument(
            "--rate",
            type=float,
            default=REQUESTS_PER_SECOND,
            help="requests per second",
        )
        parsers[job].add_argument(
            "--strict", action="store_true", help="fail on any rejected entry"
        )
    for job in (refresh, run_all):
        parsers[job].add_argument(
            "--set", action="append", type=_setting, default=[], metavar="KEY=VALUE"
        )
    for job in (daily_cycle, ingest_versions, report, pending):
        parsers[job].add_argument("--rows", type=int, default=20)
    parsers[refresh].add_argument(
        "--resources", nargs="+", choices=RESOURCES, default=RESOURCES
    )
    parsers[compact].add_argument("--records-per-file", type=int, default=500)
    parsers[compact_tables].add_argument(
        "--max-batches",
        type=int,
        default=MAX_LOG_BATCHES,
        help="leave tables with no more alone",
    )
    parsers[ingest].add_argument(
        "--every", help="keep watching at this interval, e.g. '1 minute'"
    )
    parsers[ingest].add_argument(
        "folder", nargs="?", help="an outside folder to watch instead"
    )
    parsers[ingest_versions].add_argument("folder", help="the outside folder to read")
    parsers[daily_cycle].add_argument(
        "--day", type=date.fromisoformat, help="by default today"
    )
    parsers[rebuild].add_argument("landing", help="the landing folder to read")
    parsers[report].add_argument("mart", choices=MARTS_BY_NAME)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("faunaflow").setLevel(logging.INFO)
    lake = Lake(Folder(spark or build_session(), options.root), options.namespace)
    with scratch_scope():
        options.job(lake, options)


def _build_source(lake: Lake, options: argparse.Namespace) -> Source:
    if options.mirror:
        return Dataset(lake.root.spark, options.mirror).source()
    return WebSource(
        lake.root.spark, options.url, options.rate, keep_in=lake.root / "answers"
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
