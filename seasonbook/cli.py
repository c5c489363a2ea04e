"""Run the jobs and queries on a folder of input tables."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from seasonbook.operators.comparison import YearPair
from seasonbook.operators.estimates import preview_estimates
from seasonbook.operators.sessions import DEFAULT_RULES, SessionRules
from seasonbook.plans.file_import import import_files
from seasonbook.plans.ledger_import import import_ledger_files, ledger_status
from seasonbook.plans.reporting import year_comparison, year_review
from seasonbook.plans.session_sync import sync_sessions
from seasonbook.plans.upload_replies import redeliver
from seasonbook.queries.catalog import all_queries
from seasonbook.queries.comparison import report_refresh_job
from seasonbook.queries.dataset import Dataset
from seasonbook.session import build_session
from seasonbook.stores.report_folder import ReportRun
from seasonbook.stores.sync_state import SyncState


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return
    try:
        options.run(Dataset(build_session(), options.data), options)
    except ValueError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seasonbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, run: Callable, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.add_argument("--data", required=True, help="folder of input tables")
        if needs_output:
            subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.set_defaults(run=run)
        return subparser

    importer = add_command("import", _import_responses, needs_output=False)
    importer.add_argument(
        "downloads", help="folder with a subfolder of JSON files per table"
    )
    importer.add_argument(
        "--files-per-batch", type=int, help="commit after this many files"
    )
    ledger_importer = add_command("import-ledger", _import_ledger)
    ledger_importer.add_argument("files", help="folder with athlete_id=<id>/*.json")
    review = add_command("review", _review)
    review.add_argument("years", type=int, nargs="*", help="default: all")
    compare = add_command("compare", _compare)
    compare.add_argument("years", type=int, nargs=2, help="the base year first")
    refresh = add_command("refresh", _refresh)
    refresh.add_argument(
        "years", type=int, nargs=2, help="the compared years, the base first"
    )
    sync = add_command("sync", _sync)
    sync.add_argument(
        "--start", type=date.fromisoformat, help="first day; default: a week ago"
    )
    sync.add_argument(
        "--end", type=date.fromisoformat, help="last day; needed with --start"
    )
    sync.add_argument("--dry-run", action="store_true", help="list what would be sent")
    sync.add_argument("--time-zone", default=DEFAULT_RULES.time_zone)
    sync.add_argument(
        "--athlete-settings", action="store_true", help="use own zones and weights"
    )
    add_command("redeliver", _redeliver)
    query = add_command("query", _query, needs_output=False)
    query.add_argument("name", choices=all_queries(), metavar="NAME", help="see `list`")
    query.add_argument("--output", help="new folder for the result")
    return parser


def _import_responses(data: Dataset, options: argparse.Namespace) -> None:
    """Import downloaded JSON responses into the input tables."""
    result = import_files(
        data.spark, options.downloads, data.folder, options.files_per_batch
    )
    files = result.store.journal.read_latest()
    quarantined = result.store.quarantine()
    print(
        f"imported {files.count()} new files into: {', '.join(result.sources) or 'nothing'}"
    )
    print(f"{quarantined.count()} downloads are in the quarantine")


def _import_ledger(data: Dataset, options: argparse.Namespace) -> None:
    """Import ledger files of uploaded event ids, and put athletes with an invalid file on hold."""
    state = SyncState(data.spark, options.output)
    files = import_ledger_files(state, options.files)
    statuses = ledger_status(state, files, data.table("calendar_pages"))
    for status, athlete_count in sorted(statuses.groupBy("status").count().collect()):
        print(f"{status}: {athlete_count}")
    if rejected_count := files.filter("reason IS NOT NULL").count():
        raise SystemExit(f"{rejected_count} ledger files were refused")


def _review(data: Dataset, options: argparse.Namespace) -> None:
    """Write every athlete's annual review."""
    log, exports, labels = map(
        data.table, ("activity_log", "activity_exports", "sport_labels")
    )
    _print_report_paths(
        year_review(log, exports, options.years or None, options.output, labels)
    )


def _compare(data: Dataset, options: argparse.Namespace) -> None:
    """Write every athlete's comparison of two years."""
    log, exports, labels = map(
        data.table, ("activity_log", "activity_exports", "sport_labels")
    )
    _print_report_paths(
        year_comparison(log, exports, *options.years, options.output, labels)
    )


def _print_report_paths(run: ReportRun) -> None:
    for period in run.folder.current_runs():
        print(f"{period}: {run.folder.markdown_folder(period)}")


def _sync(data: Dataset, options: argparse.Namespace) -> None:
    """Send new basketball sessions to the outbox."""
    state = SyncState(data.spark, options.output)
    entries, estimator = data.sync_inputs(state, options.dry_run)
    estimator = replace(
        estimator,
        rules=SessionRules(time_zone=options.time_zone),
        settings=data.table("athlete_settings") if options.athlete_settings else None,
    )
    run = sync_sessions(
        entries,
        estimator,
        state,
        start=options.start,
        end=options.end,
        dry_run=options.dry_run,
        earlier_ledger=data.ledger(),
    )
    if options.dry_run:
        listing = run.write_listing(state)
        preview_estimates(listing).show(truncate=False)
        folder = state.listing.folder(state.listing.last_batch())
        print(
            f"{run.sessions.count()} sessions would be sent; all are explained in {folder}"
        )
    else:
        print(f"{run.sessions.count()} sessions sent to {state.outbox.path}")


def _redeliver(data: Dataset, options: argparse.Namespace) -> None:
    """Record the service's responses, and queue the payloads of failed uploads for retry."""
    state = SyncState(data.spark, options.output)
    state.adopt(data.ledger())
    retries = redeliver(state, data.table("upload_results"))
    print(f"{retries.count()} failed uploads are on offer in {state.redeliveries.path}")


def _refresh(data: Dataset, options: argparse.Namespace) -> None:
    """Ingest new exports, and re-render only the affected reports."""
    changes = report_refresh_job(
        data.spark, data.folder, YearPair(*options.years), options.output
    )
    for outcome, report_count in sorted(changes.groupBy("outcome").count().collect()):
        print(f"{outcome}: {report_count}")


def _query(data: Dataset, options: argparse.Namespace) -> None:
    """Show a query's first rows, or write the full result to a new Parquet folder."""
    result = all_queries()[options.name](data.spark, data.folder)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
