"""The command line: ``python -m planledger <command>``, or ``spark-submit`` with the same words."""

import argparse
import getpass
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.model import UNKNOWN_ENVIRONMENT, Run
from planledger.operators.registry import Guard
from planledger.plans.directory import discover_jobs
from planledger.session import build_session
from planledger.sources.sheet_files import read_sheet
from planledger.sources.store import Snapshot, Store, StoreError, open_tables
from planledger.workflows.audit_table import AUDIT_TABLE, refresh_audit, store_audit
from planledger.workflows.builds import build_sheets
from planledger.workflows.deploy import deploy, roll_back
from planledger.workflows.intake import stage_sheet_files, submit_sheet
from planledger.workflows.release import release
from planledger.workflows.setup import OTHER_TABLES, summarize_store, set_up_store
from planledger.workflows.validation import validate_sheets

# What a command shows, and the rows whose presence makes it end with status 1.
Outcome = tuple[DataFrame, DataFrame | None]

# The options of the run command, and the parameters of a job that they fill.
_JOB_OPTIONS = {
    "into": "store_dir",
    "builds": "build_ids",
    "sheets": "sheet_ids",
    "arrivals": "arrivals_dir",
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The status is 1 if a sheet fails or a rollback is refused, 2 on misuse."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command == "jobs":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger("planledger").setLevel(logging.INFO)
    store = Store(spark or build_session(), args.store)
    try:
        shown, findings = args.handler(
            store, Run(args.user, args.at, args.environment), args
        )
    except StoreError as error:
        parser.exit(2, f"{error}\n")
    if args.output:
        shown.write.parquet(args.output)
    else:
        shown.show(args.rows, truncate=False)
    return 0 if findings is None or findings.isEmpty() else 1


def _init(store: Store, run: Run, args: argparse.Namespace) -> Outcome:
    """Set up a store with a copy of a folder's tables."""
    tables = open_tables(store.spark, args.data_dir)
    return summarize_store(set_up_store(store, tables, run, OTHER_TABLES)), None


def _submit(store: Store, run: Run, args: argparse.Namespace) -> Outcome:
    """Add one spreadsheet, exported as CSV."""
    sheet = read_sheet(store.spark, args.file)
    sheet_id = submit_sheet(
        store, sheet, run, args.file, args.build_name, args.ticket, args.notes
    )
    return (
        store.snapshot().read("import_sheets").where(F.col("sheet_id") == sheet_id),
        None,
    )


def _load(store: Store, run: Run, args: argparse.Namespace) -> Outcome:
    """Add a folder of CSV exports that carry sheet and row ids, and show the files set aside."""
    return stage_sheet_files(store, args.folder, run).read("quarantined_files"), None


def _validate(store: Store, run: Run, args: argparse.Namespace) -> Outcome:
    """Check sheets. The failures are stored as validation_errors."""
    result = validate_sheets(store, args.sheets)
    return result.read("validation_summary"), result.read("validation_errors")


def _build(store: Store, run: Run, args: argparse.Namespace) -> Outcome:
    """Turn sheets into builds. This checks their columns, but not the row rules."""
    return (
        _read_appended_rows(
            build_sheets(store, run, args.sheets, args.inherit), "build_log"
        ),
        None,
    )


def _deploy(store: Store, run: Run, args: argparse.Namespace) -> Outcome:
    """Deploy builds, by default all pending ones."""
    return _read_appended_rows(deploy(store, run, args.builds), "run_log"), None


def _rollback(store: Store, run: Run, args: argparse.Namespace) -> Outcome:
    """Roll back builds, by default all whose rollback is requested."""
    actions = _read_appended_rows(
        roll_back(store, run, args.builds, Guard[args.guard.upper()]), "run_log"
    )
    return actions, actions.where("action = 'refused'")


def _release(store: Store, run: Run, args: argparse.Namespace) -> Outcome:
    """Validate, build and deploy sheets. Why some were held back is stored as release_errors."""
    result = release(store, run, args.sheets)
    return _read_appended_rows(result, "build_log"), _read_appended_rows(
        result, "release_errors"
    )


def _audit(store: Store, run: Run, args: argparse.Namespace) -> Outcome:
    """Bring the stored audit report up to date, and count its entities by incentive type."""
    report = (store_audit if args.full else refresh_audit)(store).read(AUDIT_TABLE)
    groups = ["entity_type", "incentive_type"]
    return report.groupBy(*groups).count().orderBy(*groups), None


def _compact(store: Store, run: Run, args: argparse.Namespace) -> Outcome:
    """Rewrite a stored table into one folder."""
    draft = store.begin()
    draft.compact(args.table)
    return draft.publish().read(args.table).groupBy().count(), None


def _show(store: Store, run: Run, args: argparse.Namespace) -> Outcome:
    """Show a stored table."""
    return store.snapshot(args.version).read(args.table), None


def _run(store: Store, run: Run, args: argparse.Namespace) -> Outcome:
    """Run a named job on a store or a folder of tables, which it leaves unchanged."""
    job = discover_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    options = {"run": run} if "run" in parameters else {}
    for option, parameter in _JOB_OPTIONS.items():
        if (value := getattr(args, option)) is not None:
            if parameter not in parameters:
                raise StoreError(f"{args.job} takes no --{option}.")
            options[parameter] = value
    return job(store.spark, store.root, **options), None


def _read_appended_rows(snapshot: Snapshot, log: str) -> DataFrame:
    return snapshot.read(log).where(F.col("version") == snapshot.version)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="planledger")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the named jobs.")

    def command(
        handler: Callable[..., Outcome], *kinds: str
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        text = handler.__doc__
        sub = commands.add_parser(name, help=text, description=text)
        sub.set_defaults(handler=handler)
        sub.add_argument("store", help="the store's folder")
        for ids in kinds:
            sub.add_argument(
                f"--{ids}", type=int, nargs="+", metavar="ID", help=f"only these {ids}"
            )
        sub.add_argument(
            "--user", default=getpass.getuser(), help="the name for audit stamps"
        )
        sub.add_argument(
            "--at", type=datetime.fromisoformat, default=datetime.now(), help="run time"
        )
        sub.add_argument(
            "--environment", default=UNKNOWN_ENVIRONMENT, help="noted on new builds"
        )
        sub.add_argument(
            "--rows", type=int, default=20, help="how many result rows to show"
        )
        sub.add_argument(
            "--output", help="write the whole result to this new folder instead"
        )
        return sub

    command(_init).add_argument("data_dir", help="a folder of <table>.parquet")
    submit = command(_submit)
    submit.add_argument("file")
    for option in ("--ticket", "--build-name", "--notes"):
        submit.add_argument(option)
    command(_load).add_argument("folder")
    command(_validate, "sheets")
    command(_build, "sheets").add_argument(
        "--inherit",
        action="store_true",
        help="compare with effective instead of own values",
    )
    command(_deploy, "builds")
    command(_rollback, "builds").add_argument(
        "--guard", choices=[guard.name.lower() for guard in Guard], default="drift"
    )
    command(_release, "sheets")
    command(_audit).add_argument(
        "--full", action="store_true", help="audit every entity again"
    )
    command(_compact).add_argument("table")
    show = command(_show)
    show.add_argument("table")
    show.add_argument("--version", type=int, help="an earlier version of the store")
    run = command(_run, "builds", "sheets")
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument("--into", help="the store that the job writes to")
    run.add_argument(
        "--arrivals", help="the folder in which a stream's Parquet files arrive"
    )
    return parser
