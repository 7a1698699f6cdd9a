"""Command-line interface. See ``python -m leadtally --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from leadtally.catalog import JOBS, get_job_description
from leadtally.errors import InputError
from leadtally.operators.conform import drop_empty_columns
from leadtally.operators.periods import get_settlement_month
from leadtally.plans.finance.close import MonthCloseStore
from leadtally.plans.finance.drift import summarize_drift
from leadtally.plans.finance.ledger import get_billing_jobs
from leadtally.plans.intake.corrections import (
    APPLIED,
    get_rejected_cells,
    replay_corrections,
)
from leadtally.plans.intake.loads import HELD, StatementStore
from leadtally.plans.leads.extract import extract_sent_leads
from leadtally.plans.multichannel.archive import repair_archive
from leadtally.plans.partners import RUN_DAY_OFFSETS
from leadtally.plans.tiered.terms import TERMS as TIERED_TERMS
from leadtally.scratch import stage
from leadtally.session import build_session
from leadtally.sources.database import Database
from leadtally.sources.lake import Lake
from leadtally.sources.reports import scan_csv, write_reports
from leadtally.sources.schemas import CORRECTION_SCHEMA
from leadtally.sources.workbooks import read_landed_files
from leadtally.streaming.commission import CommissionTotals
from leadtally.streaming.dropoffs import DropoffAccruals
from leadtally.streaming.job import read_file_stream, read_table_stream
from leadtally.streaming.leads import LatestLead, LeadVolume
from leadtally.streaming.vendor import VendorIngestJob

# Streaming job name -> (job class, static lake tables, streaming source tables).
STREAMS = {
    "lead_volume": (LeadVolume, [], ["leads"]),
    "latest_lead": (LatestLead, [], ["leads"]),
    "commission_totals": (CommissionTotals, ["leads"], ["commission_claims"]),
    "dropoff_billing": (
        DropoffAccruals,
        ["applications"],
        ["application_log", "cards"],
    ),
    "vendor_workbooks": (VendorIngestJob, [], ["vendor_files"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(f"{name:32}{get_job_description(name)}" for name in JOBS))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadtally").setLevel(logging.INFO)
    try:
        args.handler(build_session(args.master), args)
    except InputError as error:
        parser.error(str(error))


def _run_batch_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.name]
    offset_days = RUN_DAY_OFFSETS.get(args.name.removeprefix("recon_"))
    if args.run_day and offset_days is None:
        raise InputError(f"{args.name} does not take a run day")
    cli_options = {
        "out_dir": args.out,
        "months": (
            get_settlement_month(args.run_day, offset_days)
            if args.run_day
            else args.month
        ),
        "jobs": args.job,
        "reopen": args.reopen,
        "reopen_stale": args.reopen_stale,
        "verify": args.verify,
        "strict": args.strict,
        "ids": scan_csv(spark, args.ids, "disputed_id bigint") if args.ids else None,
    }
    job_kwargs = {
        name: value for name, value in cli_options.items() if value is not None
    }
    if unsupported := sorted(set(job_kwargs) - set(inspect.signature(job).parameters)):
        raise InputError(f"{args.name} does not take {', '.join(unsupported)}")

    lake = Lake(spark, args.data)
    lake.check_schemas(lake.tables())
    result_df = job(spark, args.data, **job_kwargs)
    if args.save:
        write_reports({args.name: result_df}, args.save, args.format)
    else:
        (drop_empty_columns(stage(result_df)) if args.hide_empty else result_df).show(
            truncate=False
        )


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class, static_tables, streaming_tables = STREAMS[args.name]
    if static_tables and not args.data:
        raise InputError(f"{args.name} needs --data for {', '.join(static_tables)}")
    job = job_class(
        spark,
        f"{args.out}/{args.name}",
        *(Lake(spark, args.data)[table] for table in static_tables),
    )
    landing_dirs = {table: f"{args.landing}/{table}" for table in streaming_tables}
    streams = (
        (
            read_file_stream(spark, path)
            if table == "vendor_files"
            else read_table_stream(spark, path, table)
        )
        for table, path in landing_dirs.items()
    )
    job.start(*streams, every=args.every).awaitTermination()
    job.result().show(truncate=False)


def _load_statements(spark: SparkSession, args: argparse.Namespace) -> None:
    store = StatementStore(spark, args.out)
    store.load(read_landed_files(spark, args.archive))
    if args.compact:
        store.compact()
    store.deliveries().filter(f"status = '{HELD}'").show(truncate=False)


def _correct_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    store = StatementStore(spark, args.data)
    if not store.snapshot.load:
        raise InputError(f"no workbooks have been loaded into {args.data}")
    if args.corrections:
        previous_load_no = store.snapshot.load
        replay_corrections(store, scan_csv(spark, args.corrections, CORRECTION_SCHEMA))
        store.corrections().filter(
            f"load_no > {previous_load_no} AND outcome != '{APPLIED}'"
        ).show(truncate=False)
    write_reports(
        {"open_cells": get_rejected_cells(store)}, f"{args.data}/intake", replace=True
    )


def _audit_books(spark: SparkSession, args: argparse.Namespace) -> None:
    close_store = MonthCloseStore(spark, args.books)
    if close_store.is_empty:
        raise InputError(f"no close has finished in {args.books}")
    drift_df = close_store.drift(
        Lake(spark, args.data), get_billing_jobs(args.job), args.month
    )
    if args.save:
        write_reports({"drift": drift_df}, args.save)
    summarize_drift(drift_df).orderBy("job", "billing_month", "change_kind").show(
        truncate=False
    )


def _extract_leads(spark: SparkSession, args: argparse.Namespace) -> None:
    database = Database(**json.loads(args.connection.read_text(encoding="utf-8")))
    extract_sent_leads(
        spark, database, args.out, args.table, args.family, args.sent_after, args.slices
    )


def _repair_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    repair_archive(spark, args.archive)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadtally", description="Partner fee reconciliation on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and queries")

    run = commands.add_parser("run", help="run a job or query")
    run.set_defaults(handler=_run_batch_job)
    run.add_argument("name", choices=JOBS, metavar="NAME")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--out", help="folder to publish to; without it a job makes a trial run"
    )
    period = run.add_mutually_exclusive_group()
    period.add_argument(
        "--month",
        action="append",
        help="month to settle as yyyy-MM; repeatable; default: all",
    )
    period.add_argument(
        "--run-day",
        type=date.fromisoformat,
        help="settle the month that the job's offset implies",
    )
    run.add_argument(
        "--job",
        action="append",
        help="billing job for month_end_close; repeatable; default: all",
    )
    run.add_argument(
        "--reopen",
        action="store_true",
        default=None,
        help="have month_end_close redo closed months",
    )
    run.add_argument(
        "--reopen-stale",
        action="store_true",
        default=None,
        help="redo only those whose input changed",
    )
    run.add_argument(
        "--verify",
        action="store_true",
        default=None,
        help="also settle closed months on trial",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="stop at an unreadable money cell",
    )
    run.add_argument(
        "--ids", help="CSV with the header disputed_id, for trace_disputed_leads"
    )
    run.add_argument(
        "--save",
        help="folder to write the result to; without it the first rows are printed",
    )
    run.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="format for --save",
    )
    run.add_argument(
        "--hide-empty",
        action="store_true",
        help="print only the columns that hold a value",
    )

    stream = commands.add_parser("stream", help="run a streaming job")
    stream.set_defaults(handler=_run_streaming_job)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder with one subfolder per arriving table"
    )
    stream.add_argument(
        "--out", required=True, help="folder for the job's tables and checkpoint"
    )
    stream.add_argument("--data", help="folder of the fixed input tables")
    stream.add_argument(
        "--every", help='interval such as "5 minutes"; default: catch up and stop'
    )

    load = commands.add_parser(
        "load-statements", help="load the lenders' new workbooks and show held months"
    )
    load.set_defaults(handler=_load_statements)
    load.add_argument("archive", help="folder of workbooks")
    load.add_argument("--out", required=True, help="folder of the tables")
    load.add_argument(
        "--compact",
        action="store_true",
        help="then merge the small files of all loads so far",
    )

    correct = commands.add_parser(
        "correct-lines", help="apply cell corrections, and list the cells that need one"
    )
    correct.set_defaults(handler=_correct_lines)
    correct.add_argument(
        "corrections",
        nargs="?",
        help="CSV of file_name, sheet_name, row_no, column_name, value",
    )
    correct.add_argument("--data", required=True, help="folder of the loaded tables")

    audit = commands.add_parser(
        "audit-books",
        help="show what closed months would now bill otherwise; change nothing",
    )
    audit.set_defaults(handler=_audit_books)
    audit.add_argument("books", help="folder that month_end_close published to")
    audit.add_argument("--data", required=True, help="folder of the input tables")
    audit.add_argument(
        "--month",
        action="append",
        help="closed month as yyyy-MM; repeatable; default: all",
    )
    audit.add_argument(
        "--job", action="append", help="billing job; repeatable; default: all"
    )
    audit.add_argument("--save", help="folder to write the differing entries to")

    extract = commands.add_parser(
        "extract-leads", help="copy sent leads out of the operational database"
    )
    extract.set_defaults(handler=_extract_leads)
    extract.add_argument(
        "--connection",
        required=True,
        type=Path,
        help="JSON file with the JDBC url and options",
    )
    extract.add_argument("--table", default="leads")
    extract.add_argument(
        "--family", default=TIERED_TERMS.lender, help="start of the lenders' codes"
    )
    extract.add_argument(
        "--sent-after",
        type=date.fromisoformat,
        default=TIERED_TERMS.sent_after,
        help="a UTC day",
    )
    extract.add_argument("--slices", type=int, default=8, help="parallel connections")
    extract.add_argument("--out", required=True, help="folder for the copy")

    repair = commands.add_parser(
        "repair-archive", help="repair archived carrier reports in place"
    )
    repair.set_defaults(handler=_repair_archive)
    repair.add_argument("archive", help="folder of month=yyyy-MM folders")
    return parser
