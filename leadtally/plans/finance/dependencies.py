"""Track the input lineage of each billed month so that upstream changes are detected automatically.

A month's lineage has one row per input: a current delivery for loan jobs, or the month's rows of a dated table for
card jobs. Each input has a fingerprint of its rows, which detects late-arriving branch files and corrected lines as
well as new deliveries. The lead log, the other card tables and the business rules are not scoped to a month; changes
caused by them are detected by :mod:`leadtally.plans.finance.drift`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.dates import format_month
from leadtally.operators.conform import (
    values_to_df,
    union_with_source,
    conform_to_schema,
    union_all,
)
from leadtally.operators.dedup import keep_last_by_key, latest_rows_per_key
from leadtally.operators.periods import filter_by_months, month_start, shift_months
from leadtally.operators.summaries import summarize
from leadtally.plans.finance.ledger import BillingJob
from leadtally.plans.multichannel.settlement import verdict_lookback_months
from leadtally.plans.multichannel.terms import TERMS as CHANNEL_TERMS
from leadtally.scratch import stage
from leadtally.sources.lake import Lake
from leadtally.sources.schemas import STATEMENT_TABLES
from leadtally.sources.stored import BatchStore

INPUT_COLUMNS = [
    "table_name",
    "telco",
    "statement_month",
    "delivered_at",
    "lines",
    "fingerprint",
]
INPUT_SCHEMA = """
    table_name string, telco string, statement_month date, delivered_at timestamp,
    lines bigint, fingerprint decimal(38,0)
"""
LINEAGE_SCHEMA = f"billing_month string, billed_statement date, {INPUT_SCHEMA}"


def with_affected_months(inputs: DataFrame) -> DataFrame:
    """Explode each input (table, carrier and month) into one row per affected month.

    ``month_reached`` is the first day of the affected month. Every input affects its own month, and verdicts also
    affect the next ``reach`` months through the lookback window.
    """
    lookback = F.when(
        F.col("table_name") == "lead_feedback", verdict_lookback_months()
    ).otherwise(0)
    exploded = inputs.withColumn("reach", lookback).withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), "reach"))
    )
    return exploded.withColumn(
        "month_reached", F.add_months(F.trunc("statement_month", "month"), "ahead")
    ).drop("ahead")


def get_current_lineage(lake: Lake, job: BillingJob, months: list[str]) -> DataFrame:
    """Return the inputs the job would currently use to bill the given months."""
    inputs = stage(
        union_all(
            _fingerprint_inputs(lake, table, job.month_column, months)
            for table in job.dated_tables
        )
    )
    billed = filter_by_months(inputs, "statement_month", months).selectExpr(
        "statement_month AS billed_statement",
        "trunc(statement_month, 'month') AS month_reached",
    )
    candidates = with_affected_months(inputs).join(billed.distinct(), "month_reached")
    lineage = candidates.filter("reach > 0 OR billed_statement = statement_month")
    return conform_to_schema(
        lineage.withColumn("billing_month", format_month("billed_statement")),
        LINEAGE_SCHEMA,
    )


def diff_lineage(recorded: DataFrame, current: DataFrame) -> DataFrame:
    """Return the inputs added (``new``) or removed (``gone``) since the lineage was recorded."""
    return union_with_source(
        {"new": current.subtract(recorded), "gone": recorded.subtract(current)},
        "change",
    )


class LineageLog:
    """History of the input lineage for every settlement of a job's months."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._entries = BatchStore(
            spark, folder, f"{LINEAGE_SCHEMA}, close_no int, step int", label="step"
        )

    def record(self, lineage: DataFrame, months: list[str], close_no: int) -> None:
        """Append the lineage for the given months, plus a marker row for each, since a month may have no inputs."""
        step = self._entries.next_number()
        month_lineage = lineage.filter(F.col("billing_month").isin(months))
        entries = union_all(
            [month_lineage, values_to_df(self._spark, months, "billing_month string")]
        )
        self._entries.write(
            entries.withColumns({"close_no": F.lit(close_no), "step": F.lit(step)}),
            step,
        )

    def in_force(self) -> DataFrame:
        """Return each month's latest lineage. ``since`` is the first close run that used the input for any month."""
        entries = self._entries.read().withColumn("input", F.struct(*INPUT_COLUMNS))
        latest = latest_rows_per_key(entries, ["billing_month"], "step").filter(
            "table_name IS NOT NULL"
        )
        first_seen = summarize(entries, ["input"], since=F.min("close_no"))
        return conform_to_schema(
            latest.join(first_seen, "input"), f"{LINEAGE_SCHEMA}, since int"
        )


def _fingerprint_inputs(
    lake: Lake, table: str, month_column: str, months: list[str]
) -> DataFrame:
    if table in STATEMENT_TABLES:
        lookback = CHANNEL_TERMS.lookback_months if table == "lead_feedback" else 0
        df = lake.as_delivered(table, shift_months(months, *range(-lookback, 1)))
    else:
        df = filter_by_months(lake[table], month_column, months)
        df = df.withColumn("statement_month", month_start(df, month_column))

    # Summing row hashes is independent of row order and file layout. xxhash64 skips nulls, so hash null flags too.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).alias("fingerprint")
    hashed = conform_to_schema(
        df.select("*", F.lit(table).alias("table_name"), row_hash), INPUT_SCHEMA
    )
    *statement_keys, delivery_column = INPUT_COLUMNS[:4]
    totals = summarize(
        hashed,
        [*statement_keys, delivery_column],
        lines=F.count("*"),
        fingerprint=F.sum("fingerprint"),
    )
    return keep_last_by_key(totals, statement_keys, [delivery_column])
