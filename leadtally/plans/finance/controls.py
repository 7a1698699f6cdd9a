"""Ledger-wide controls that check for duplicate billing and account for every delivered line."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.money import MONEY_TOTAL, total
from leadtally.functions.rules import apply_overrides, rule
from leadtally.operators.conform import union_with_source, union_all
from leadtally.operators.deliveries import (
    deduplicate_lines,
    is_blank,
    get_latest_delivery_lines,
    get_superseded_lines,
)
from leadtally.operators.joins import flag_present
from leadtally.operators.summaries import summarize
from leadtally.plans.commission import settlement as commission
from leadtally.plans.multichannel import settlement as multichannel
from leadtally.plans.partners import COMMISSION_LENDER, TIERED_LENDER
from leadtally.plans.tiered import claims as tiered
from leadtally.plans.tiered.settlement import read_matched_lines
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake

BILLED = "billed"


def find_duplicate_contracts(ledger: DataFrame) -> DataFrame:
    """Return contracts duplicated within a partner's ledger, with the total fee of all rows except the earliest."""
    first_entry = F.min(F.struct("statement_month", "line_id", "commission"))
    contracts = summarize(
        ledger.filter("contract_no IS NOT NULL"),
        ["partner", "contract_no"],
        entries=F.count("*"),
        months=F.size(F.collect_set("statement_month")).cast("bigint"),
        first_month=first_entry["statement_month"],
        last_month=F.max("statement_month"),
        first_line_id=first_entry["line_id"],
        excess_commission=(
            total("commission") - F.zeroifnull(first_entry["commission"])
        ).cast(MONEY_TOTAL),
    )
    return contracts.filter("entries > 1")


def commission_fates(lake: Lake) -> DataFrame:
    """Return the dispositions of the lines in the commission lender's latest deliveries."""
    latest_lines = get_latest_delivery_lines(lake["commission_claims"])
    leads = commission.sent_leads(lake["leads"])
    lines = flag_present(
        deduplicate_lines(latest_lines), leads, commission.MATCH_KEYS, "matched"
    )
    first_disposition = (
        F.when(is_blank(latest_lines), "blank")
        .when(F.col("matched"), BILLED)
        .otherwise("unmatched")
    )
    duplicate_disposition = F.when(is_blank(latest_lines), "blank").otherwise("repeat")
    dispositions = F.array(
        F.struct(first_disposition.alias("fate"), F.lit(1).alias("lines")),
        F.struct(
            duplicate_disposition.alias("fate"), (F.col("copies") - 1).alias("lines")
        ),
    )
    return lines.select("statement_month", F.inline(dispositions)).filter("lines > 0")


def channel_fates(lake: Lake) -> DataFrame:
    """Return the dispositions of the loan lines in the multichannel lender's latest deliveries."""
    loans = multichannel.add_loan_status(
        multichannel.read_loans(lake), multichannel.read_verdicts(lake)
    )
    return _with_disposition(
        loans, apply_overrides("status", [rule(BILLED, status=multichannel.BILLABLE)])
    )


def tiered_fates(lake: Lake) -> DataFrame:
    """Return the dispositions of the lines in the tiered lender's latest deliveries."""
    billed_rules = [
        rule("billed_without_lead", status=tiered.OK, lead_id=None),
        rule(BILLED, status=tiered.OK),
    ]
    return _with_disposition(
        read_matched_lines(lake), apply_overrides("status", billed_rules)
    )


def contracts_billed_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan and card contracts billed more than once, within a month or across months."""
    lake = Lake(spark, data_dir)
    columns = ["contract_no", "statement_month", "line_id", "commission"]
    ledgers = {
        COMMISSION_LENDER: commission.read_billed(lake).select(*columns),
        TIERED_LENDER: tiered.read_claims(lake).select(*columns),
    }
    return find_duplicate_contracts(union_with_source(ledgers, "partner"))


def statement_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every delivered claim line exactly once, either as billed or under its exclusion reason."""
    lake = Lake(spark, data_dir)
    readers = {
        "commission_claims": commission_fates,
        "channel_claims": channel_fates,
        "tiered_claims": tiered_fates,
    }

    def read_dispositions(table: str) -> tuple[str, DataFrame]:
        return table, union_all(
            [
                readers[table](lake),
                _with_disposition(
                    get_superseded_lines(lake[table]), F.lit("superseded")
                ),
            ]
        )

    dispositions = dict(
        run_concurrently(
            spark, (partial(read_dispositions, table) for table in readers)
        )
    )
    return summarize(
        union_with_source(dispositions, "table_name"),
        ["table_name", "statement_month", "fate"],
        lines=F.sum("lines"),
    )


def _with_disposition(lines: DataFrame, disposition: Column) -> DataFrame:
    return lines.select(
        "statement_month", disposition.alias("fate"), F.lit(1).alias("lines")
    )
