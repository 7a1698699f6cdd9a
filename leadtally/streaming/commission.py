"""Provisional monthly commission totals, updated incrementally as statement lines arrive."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.money import total
from leadtally.operators.dedup import keep_last_by_key
from leadtally.operators.deliveries import is_blank
from leadtally.operators.joins import flag_present, semi_join
from leadtally.operators.summaries import summarize
from leadtally.plans.commission.settlement import MATCH_KEYS, sent_leads
from leadtally.plans.commission.terms import TERMS, CommissionTerms
from leadtally.sources.bucketed import BucketedTable
from leadtally.sources.stored import UpsertTable
from leadtally.streaming.job import StreamingJob

DELIVERY_KEY = ("statement_month", "delivered_at")
COUNT_COLUMNS = ("lines", "matched_lines")
FEE_COLUMNS = ("claimed_fee", "matched_fee")
TOTALS_SCHEMA = """
    statement_month date, delivered_at timestamp, lines bigint, matched_lines bigint,
    claimed_fee decimal(38,4), matched_fee decimal(38,4)
"""


class CommissionTotals(StreamingJob):
    """Tracks the commission claimed in each month's latest delivery and how much matches the static ``leads`` table.

    Totals are stored per delivery, so deliveries may span micro-batches and arrive out of order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        leads: DataFrame,
        terms: CommissionTerms = TERMS,
    ) -> None:
        super().__init__(spark, folder)
        self._leads = sent_leads(leads, terms)
        self._totals = UpsertTable(
            spark, f"{folder}/totals", TOTALS_SCHEMA, _sum_by_delivery
        )

    def changes(self, claims: DataFrame) -> DataFrame:
        """Select the statement lines. Blank lines count as zero but are kept so that their delivery is recorded."""
        return claims.select(
            *DELIVERY_KEY,
            *MATCH_KEYS,
            "commission",
            (~is_blank(claims)).cast("int").alias("lines"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the micro-batch into the totals of the affected deliveries."""
        matched_leads = semi_join(
            self._send_days.around(batch_df), batch_df, MATCH_KEYS
        )
        line_metrics = flag_present(
            batch_df, matched_leads, MATCH_KEYS, "matched"
        ).selectExpr(
            *DELIVERY_KEY,
            "lines",
            "int(matched) AS matched_lines",
            "commission AS claimed_fee",
            "if(matched, commission, NULL) AS matched_fee",
        )
        self._totals.merge(line_metrics, batch_id)

    def result(self) -> DataFrame:
        """Return one row per month with the latest delivery's totals and the number of deliveries."""
        latest = keep_last_by_key(
            self._totals.read(),
            ["statement_month"],
            ["delivered_at"],
            deliveries=F.count("*"),
        )
        return latest.select(*DELIVERY_KEY, "deliveries", *COUNT_COLUMNS, *FEE_COLUMNS)

    @cached_property
    def _send_days(self) -> BucketedTable:
        """The lead log, read once per run and bucketed by ``sent_date``, since even a large batch covers few dates."""
        return BucketedTable(self._leads.select(*MATCH_KEYS), "sent_date")


def _sum_by_delivery(figures: DataFrame) -> DataFrame:
    sums = {
        **{name: F.sum(name) for name in COUNT_COLUMNS},
        **{name: total(name) for name in FEE_COLUMNS},
    }
    return summarize(figures, DELIVERY_KEY, **sums)
