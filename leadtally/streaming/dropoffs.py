"""Streaming accrual of the drop-off fee once an application has both a handoff and an issued card."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.money import MONEY
from leadtally.operators.conform import union_all
from leadtally.operators.summaries import summarize
from leadtally.plans.cards.dropoffs import get_handoffs
from leadtally.plans.cards.linking import TOKEN, filter_applications_with_card
from leadtally.plans.cards.terms import TERMS, CardTerms
from leadtally.scratch import passing_stages
from leadtally.sources.stored import UpsertTable
from leadtally.streaming.job import StreamingJob
from leadtally.streaming.keyed_ids import IdIndex

ACCRUAL_SCHEMA = "application_id bigint, lead_unique_token string, first_push_at timestamp, first_card_at timestamp"


class DropoffAccruals(StreamingJob):
    """Maintains one row per application with its earliest handoff and card events.

    The events may be months apart, so a stream-stream join would need unbounded state. Instead, a handoff sets the
    row's ``first_push_at`` and a card sets its token. The fee accrues once both are set.

    Applications are read once per run and indexed by token in the state store. A card that arrives before its
    application is retained, and counts from the first run whose input includes that application.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        applications: DataFrame,
        terms: CardTerms = TERMS,
    ) -> None:
        super().__init__(spark, folder)
        self._terms = terms
        self._by_token = IdIndex(
            filter_applications_with_card(applications),
            TOKEN,
            "application_id",
            f"{folder}/tokens",
        )
        self._accruals = UpsertTable(
            spark, f"{folder}/accruals", ACCRUAL_SCHEMA, _aggregate_first_events
        )

    def changes(self, application_log: DataFrame, cards: DataFrame) -> DataFrame:
        """Union the handoffs, keyed only by application id, with the cards, aggregated to one row per token."""
        handoffs = get_handoffs(application_log, self._terms).selectExpr(
            "application_id", "created_at AS first_push_at"
        )
        return union_all(
            [
                handoffs,
                self._by_token.follow(cards, first_card_at=F.min("smv_issued_at")),
            ]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the micro-batch. It is evaluated exactly once, even on replay, because that advances the state."""
        with passing_stages(batch_df.sparkSession) as stage_temporarily:
            staged_df = stage_temporarily(batch_df)
            cards = self._by_token.per_id(staged_df.filter(F.isnotnull(TOKEN)))
            handoffs = staged_df.filter("application_id IS NOT NULL").select(
                "application_id", "first_push_at"
            )
            self._accruals.merge(union_all([cards, handoffs]), batch_id)

    def result(self) -> DataFrame:
        """Return one row per application that has accrued the fee."""
        accrued = self._accruals.read().dropna(subset=[TOKEN, "first_push_at"])
        return accrued.withColumn("price", F.lit(self._terms.dropoff_fee).cast(MONEY))


def _aggregate_first_events(sightings: DataFrame) -> DataFrame:
    aggregations = {
        name: F.min(name) for name in (TOKEN, "first_push_at", "first_card_at")
    }
    return summarize(sightings, ["application_id"], **aggregations)
