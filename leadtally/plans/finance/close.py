"""Restartable month-end close that consolidates all billing jobs into one ledger.

The ledger is stored under ``<out_dir>/close/ledger/<job>/month=yyyy-MM``. A job's month is checkpointed under
``<out_dir>/close/progress/<job>`` only after its published rows have been read back and reconciled. Checkpointed months
are closed and are not recomputed unless reopened. Open months are fully overwritten, which discards partial writes.

Each month's input lineage is recorded under ``basis``. Every close compares it with the current inputs and reports
``stale`` closed months along with the inputs that changed. Close runs are numbered, and an interrupted run reuses its
number. With ``verify``, closed months are also recomputed as a dry run and their ``drift`` is reported per entry.
"""

import logging
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.errors import reconcile
from leadtally.functions.money import MONEY_TOTAL, total, add_vat
from leadtally.operators.conform import (
    empty_table,
    values_to_df,
    union_with_source,
    union_all,
)
from leadtally.operators.periods import Months, normalize_months
from leadtally.operators.summaries import summarize
from leadtally.plans.finance.dependencies import (
    LineageLog,
    diff_lineage,
    get_current_lineage,
)
from leadtally.plans.finance.drift import (
    DRIFT_SCHEMA,
    compute_ledger_drift,
    find_misbilled_months,
)
from leadtally.plans.finance.ledger import (
    LEDGER_SCHEMA,
    LOAN_JOBS,
    BillingJob,
    get_billing_jobs,
    build_shared_lake,
)
from leadtally.plans.intake.quarantine import report_unparseable
from leadtally.scratch import resolve_output_folder, stage
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake
from leadtally.sources.progress import Progress
from leadtally.sources.reports import Report, publish_months, scan_months
from leadtally.sources.stored import BatchStore

log = logging.getLogger(__name__)


def summarize_ledger(entries: DataFrame) -> DataFrame:
    """Aggregate entry counts and net and gross fees by job, month and direction."""
    return summarize(
        entries,
        ["job", "billing_month", "direction"],
        entries=F.count("*"),
        net_fee=total("net_fee"),
        gross_fee=add_vat(total("net_fee")),
    )


class MonthCloseStore:
    """Store for the ledgers and state of closed months under ``<out_dir>/close``."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark = spark
        self._folder = f"{out_dir}/close"
        self._closes = BatchStore(
            spark, f"{self._folder}/finished", "job string", label="close"
        )

    @property
    def is_empty(self) -> bool:
        """Whether the store has no completed close runs."""
        return self._closes.last_finished() is None

    def close(
        self,
        lake: Lake,
        jobs: Sequence[BillingJob],
        months: Months = None,
        *,
        reopen: bool = False,
        reopen_stale: bool = False,
        verify: bool = False,
    ) -> DataFrame:
        """Settle each job's open months and return the published rows for all requested months.

        ``reopen`` recomputes all requested closed months; ``reopen_stale`` recomputes only the stale ones.
        With ``verify``, a month is also stale if recomputing it would bill different entries or fees for any reason.
        """
        lake.check_schemas(sorted({table for job in jobs for table in job.tables}))
        lake, close_no = build_shared_lake(lake, jobs), self._closes.next_number()

        def close_job(job: BillingJob) -> DataFrame:
            requested = job.months(lake, months)
            lineage = get_current_lineage(lake, job, requested)
            closed = self._progress(job).closed_months() & set(requested)
            stale = (
                self._list_stale(job, lineage, closed, close_no) if closed else set()
            )
            if verify and closed:
                stale |= self._list_drift(lake, job, sorted(closed), close_no)
            reopened = closed if reopen else stale if reopen_stale else set()
            if still_stale := sorted(stale - reopened):
                log.warning(
                    "%s: input has changed since %s were closed; reopen them",
                    job.name,
                    ", ".join(still_stale),
                )
            if reopened:
                self._progress(job).record(sorted(reopened), closed=False)
            if pending := sorted(set(requested) - (closed - reopened)):
                self._settle(lake, job, pending, lineage, close_no)
            log.info(
                "%s: %d months settled, %d left closed",
                job.name,
                len(pending),
                len(requested) - len(pending),
            )
            return self.ledger(job, requested)

        ledgers = run_concurrently(
            self._spark, (partial(close_job, job) for job in jobs)
        )
        self._closes.write(
            values_to_df(self._spark, (job.name for job in jobs), "job string"),
            close_no,
        )
        return union_all(ledgers)

    def ledger(self, job: BillingJob, months: Sequence[str] | None = None) -> DataFrame:
        """Read a job's published ledger rows for the given months (default: all)."""
        folder = f"{self._folder}/ledger/{job.name}"
        return scan_months(
            self._spark, folder, LEDGER_SCHEMA, months, file_format="parquet"
        )

    def drift(
        self, lake: Lake, jobs: Sequence[BillingJob], months: Months = None
    ) -> DataFrame:
        """Recompute the given closed months (default: all) and return the entries that differ, without publishing."""
        lake.check_schemas(sorted({table for job in jobs for table in job.tables}))
        lake, requested = build_shared_lake(lake, jobs), normalize_months(months)

        def compute_job_drift(job: BillingJob) -> DataFrame:
            closed = self._progress(job).closed_months()
            return self._drift(
                lake,
                job,
                sorted(closed if requested is None else closed.intersection(requested)),
            )

        return union_all(
            run_concurrently(
                self._spark, (partial(compute_job_drift, job) for job in jobs)
            )
        )

    def loan_months(self) -> DataFrame:
        """Return the published entry count, net fee and latest input change per loan partner and statement month.

        ``close_no`` is the close run that first used the month's latest input. ``changes`` counts the inputs introduced
        in that run, and is zero for the initial close.
        """
        account_keys = ["partner", "statement_month"]
        lineage = union_with_source(
            {job.partner: self._basis_log(job).in_force() for job in LOAN_JOBS},
            "partner",
        )
        billed = lineage.withColumn("statement_month", F.col("billed_statement"))
        change_counts = summarize(
            billed, [*account_keys, "since"], changes=F.count_if(F.col("since") > 1)
        )
        months = summarize(
            change_counts,
            account_keys,
            changes=F.max_by("changes", "since"),
            close_no=F.max("since"),
        )

        ledger = union_all(map(self.ledger, LOAN_JOBS))
        totals = summarize(
            ledger, account_keys, entries=F.count("*"), net_fee=total("net_fee")
        )
        metrics = {
            "entries": F.zeroifnull("entries"),
            "net_fee": F.zeroifnull("net_fee").cast(MONEY_TOTAL),
        }
        return months.join(totals, account_keys, "left").withColumns(metrics)

    def _list_stale(
        self, job: BillingJob, lineage: DataFrame, closed: set[str], close_no: int
    ) -> set[str]:
        changes = diff_lineage(self._basis_log(job).in_force().drop("since"), lineage)
        changes = stage(changes.filter(F.col("billing_month").isin(*closed)))
        stale = [
            month for (month,) in changes.select("billing_month").distinct().collect()
        ]
        if stale:
            report = Report(changes, "billing_month")
            publish_months(
                {job.name: report}, f"{self._folder}/stale/close={close_no}", stale
            )
        return set(stale)

    def _drift(self, lake: Lake, job: BillingJob, months: list[str]) -> DataFrame:
        if not months:
            return empty_table(self._spark, DRIFT_SCHEMA)
        return stage(
            compute_ledger_drift(
                self.ledger(job, months).drop("month"), job.entries(lake, months)
            )
        )

    def _list_drift(
        self, lake: Lake, job: BillingJob, months: list[str], close_no: int
    ) -> set[str]:
        drift = self._drift(lake, job, months)
        publish_months(
            {job.name: Report(drift, "billing_month")},
            f"{self._folder}/drift/close={close_no}",
            months,
        )
        return find_misbilled_months(drift)

    def _settle(
        self,
        lake: Lake,
        job: BillingJob,
        months: list[str],
        lineage: DataFrame,
        close_no: int,
    ) -> None:
        """Compute, publish and reconcile the given months, then mark them closed.

        ``lineage`` is captured before the rows are read, so concurrent input changes show as stale on the next run.
        """
        if job in LOAN_JOBS and (
            review_reports := report_unparseable(lake, job.dated_tables, months)
        ):
            publish_months(review_reports, f"{self._folder}/review/{job.name}", months)
        entries = stage(job.entries(lake, months))
        report = Report(entries, "billing_month", file_format="parquet")
        publish_months({job.name: report}, f"{self._folder}/ledger", months)

        collect_tasks = (
            summarize_ledger(df).collect for df in (entries, self.ledger(job, months))
        )
        computed, published = run_concurrently(self._spark, collect_tasks)
        reconcile(
            f"monthly totals of the {job.name} ledger",
            sorted(computed),
            sorted(published),
        )
        self._basis_log(job).record(lineage, months, close_no)
        self._progress(job).record(months, closed=True)

    def _progress(self, job: BillingJob) -> Progress:
        return Progress(self._spark, f"{self._folder}/progress/{job.name}")

    def _basis_log(self, job: BillingJob) -> LineageLog:
        return LineageLog(self._spark, f"{self._folder}/basis/{job.name}")


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    jobs: Iterable[str] | None = None,
    *,
    reopen: bool = False,
    reopen_stale: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Close the given billing jobs and months (default: all) and return the published totals per job and month.

    ``reopen_stale`` recomputes closed months whose inputs have changed; ``reopen`` recomputes all of them.
    ``verify`` also detects changes not covered by input fingerprints, at the cost of a dry run of the closed months.
    """
    selected_jobs = get_billing_jobs(jobs)
    store = MonthCloseStore(spark, resolve_output_folder(spark, out_dir))
    ledger = store.close(
        Lake(spark, data_dir),
        selected_jobs,
        months,
        reopen=reopen,
        reopen_stale=reopen_stale,
        verify=verify,
    )
    return summarize_ledger(ledger)
