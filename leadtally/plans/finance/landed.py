"""Ingest the lenders' landed workbooks and bill their statement months in a single run.

Output under ``<out_dir>/landed`` includes the loaded ``statements``, each partner's ``ledger`` and, per month and
partner, the ``status``, the ``rejected_lines`` and the ``holding_files`` that block billing.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.money import MONEY_TOTAL, total
from leadtally.functions.rules import decode
from leadtally.operators.conform import union_all
from leadtally.operators.joins import flag_present, lookup, semi_join
from leadtally.operators.periods import Months, filter_by_months, resolve_months
from leadtally.operators.summaries import summarize
from leadtally.plans.finance.dependencies import with_affected_months
from leadtally.plans.finance.ledger import LOAN_JOBS, BillingJob, build_shared_lake
from leadtally.plans.intake.loads import HELD, StatementStore
from leadtally.plans.intake.quarantine import find_unparseable_lines, warn_unparseable
from leadtally.scratch import resolve_output_folder, stage
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake
from leadtally.sources.reports import Report, publish_months
from leadtally.sources.schemas import FILES, STATEMENT_TABLES

ACCOUNT_KEYS = ["partner", "statement_month"]
REVIEW, CLEAN = "review", "clean"


def holding_files(lake: Lake) -> DataFrame:
    """Return the corrupt files in current deliveries, once for each partner and statement month they block."""
    corrupt_files = (
        lake.files_in_force()
        .filter("problem IS NOT NULL")
        .withColumn("table_name", F.explode("tables"))
    )
    blocking_files = with_affected_months(corrupt_files).withColumns(
        {"partner": _partner(), "statement_month": F.col("month_reached")}
    )
    return blocking_files.select(*ACCOUNT_KEYS, "file_name", "problem").distinct()


def compute_month_statuses(
    accounts: DataFrame, blocking_files: DataFrame, rejected_lines: DataFrame
) -> DataFrame:
    """Classify each partner's month as held (blocking files), review (unparseable lines) or clean."""
    rejection_stats = summarize(
        union_all([accounts, rejected_lines]),
        ACCOUNT_KEYS,
        rejected_lines=F.count("file_name"),
        bad_money_lines=F.count_if("bad_money"),
        rejected_fee=total("claimed_fee"),
    )
    status = (
        F.when(F.col("held"), HELD)
        .when(F.col("rejected_lines") > 0, REVIEW)
        .otherwise(CLEAN)
    )
    return (
        flag_present(rejection_stats, blocking_files, ACCOUNT_KEYS, "held")
        .withColumn("status", status)
        .drop("held")
    )


def settle_landed_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the landed workbooks, bill every loan partner's months that are not held, and return each month's status.

    Unparseable lines trigger a warning before anything is published; with ``strict``, an unparseable monetary value
    fails the run at that point. Held months have null ledger totals, and their existing ledgers are left unchanged.
    """
    source = Lake(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/landed"
    source.check_schemas(["leads", "lead_trails", "rule_book"])
    store = StatementStore(spark, f"{folder}/statements")
    store.load(source.files("lender_files"))
    lake = build_shared_lake(Lake(spark, data_dir, store.snapshot), LOAN_JOBS)

    files = filter_by_months(
        lake.snapshot.read(FILES), "statement_month", months
    ).withColumn("table_name", F.col("tables")[0])
    accounts = files.withColumn("partner", _partner()).select(*ACCOUNT_KEYS).distinct()
    blocking_files = semi_join(holding_files(lake), accounts, ACCOUNT_KEYS)
    rejected_lines = stage(
        find_unparseable_lines(lake, STATEMENT_TABLES, months).withColumn(
            "partner", _partner()
        )
    )
    statuses = stage(compute_month_statuses(accounts, blocking_files, rejected_lines))
    warn_unparseable(rejected_lines, strict=strict)

    ledgers = run_concurrently(
        spark,
        (
            partial(_publish_partner_ledger, lake, job, statuses, folder)
            for job in LOAN_JOBS
        ),
    )
    summary = stage(_with_totals(statuses, union_all(ledgers)))
    tables = {
        "status": summary,
        "rejected_lines": rejected_lines,
        "holding_files": blocking_files,
    }
    reports = {name: Report(df, split_by="partner") for name, df in tables.items()}
    publish_months(reports, folder, resolve_months(None, "statement_month", summary))
    return summary


def _partner() -> Column:
    return decode(
        "table_name",
        {table: job.partner for job in LOAN_JOBS for table in job.dated_tables},
    )


def _publish_partner_ledger(
    lake: Lake, job: BillingJob, statuses: DataFrame, folder: str
) -> DataFrame:
    """Publish and return the partner's ledger, excluding held months. Each row includes its month's status."""
    billable = statuses.filter(
        (F.col("partner") == job.partner) & (F.col("status") != HELD)
    ).select(*ACCOUNT_KEYS, "status")
    months = resolve_months(None, "statement_month", billable)
    ledger = stage(lookup(job.entries(lake, months), billable, ACCOUNT_KEYS))
    publish_months({job.partner: Report(ledger)}, f"{folder}/ledger", months)
    return ledger


def _with_totals(statuses: DataFrame, ledger: DataFrame) -> DataFrame:
    totals = summarize(
        ledger, ACCOUNT_KEYS, entries=F.count("*"), net_fee=total("net_fee")
    )
    entries, net_fee = (
        F.when(F.col("status") != HELD, F.zeroifnull(name))
        for name in ("entries", "net_fee")
    )
    return lookup(statuses, totals, ACCOUNT_KEYS).select(
        *ACCOUNT_KEYS,
        "status",
        entries.alias("entries"),
        net_fee.cast(MONEY_TOTAL).alias("net_fee"),
        "rejected_lines",
        "bad_money_lines",
        "rejected_fee",
    )
