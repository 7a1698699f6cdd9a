"""Streaming jobs that maintain tables derived from the lead log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.dates import utc_day
from leadtally.operators.conform import conform_to_schema
from leadtally.operators.dedup import keep_last_by_key
from leadtally.operators.matching import LATEST_SENT
from leadtally.operators.summaries import summarize
from leadtally.plans.leads.profile import enrich_leads, one_per_lead
from leadtally.sources.stored import UpsertTable
from leadtally.streaming.job import StreamingJob


class LeadVolume(StreamingJob):
    """Maintains daily counts of sent leads per lender, carrier and sender.

    Duplicates can arrive arbitrarily late, so the state store retains every lead id for deduplication.
    """

    KEYS = ("sent_date", "bank_code", "telco_code", "sender")
    SCHEMA = """
        sent_date date, bank_code string, telco_code string, sender string,
        leads bigint, qualified bigint, forwarded bigint
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counts = UpsertTable(
            spark, f"{folder}/counts", self.SCHEMA, self._newest_counts
        )

    def changes(self, leads: DataFrame) -> DataFrame:
        """Deduplicate sent leads and emit running counts for the groups that each micro-batch updates."""
        sent_leads = enrich_leads(leads.filter("was_sent AND sent_at IS NOT NULL"))
        return summarize(
            one_per_lead(
                sent_leads.select(
                    "lead_id", *self.KEYS, "qualified", "forwarded"
                ).fillna("unknown")
            ),
            self.KEYS,
            leads=F.count("*"),
            qualified=F.count_if("qualified"),
            forwarded=F.count_if("forwarded"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the counts that have changed."""
        if not self._counts.merge(batch_df, batch_id):
            # The state store advances only when a batch is evaluated, so force evaluation of a replayed batch.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        """Return one row per day, lender, carrier and sender."""
        return self._counts.read()

    def _newest_counts(self, versions: DataFrame) -> DataFrame:
        # Counts increase monotonically, so the maximum is the latest value.
        return summarize(
            versions,
            self.KEYS,
            **{name: F.max(name) for name in ("leads", "qualified", "forwarded")},
        )


class LatestLead(StreamingJob):
    """Maintains a lookup table of the latest sent lead per lender and phone number, for matching claims."""

    KEYS = ("bank_code", "phone_number")
    SCHEMA = """
        bank_code string, phone_number string, lead_id bigint, sent_date date, score int, bound_code string,
        first_sent_date date
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._latest = UpsertTable(
            spark, f"{folder}/latest", self.SCHEMA, self._keep_latest
        )

    def changes(self, leads: DataFrame) -> DataFrame:
        """Drop leads with a null key or ``sent_at`` and conform the rest to the lookup table's schema."""
        valid_leads = leads.dropna(subset=[*self.KEYS, "sent_at"])
        dated_leads = valid_leads.withColumns(
            {"sent_date": utc_day("sent_at"), "first_sent_date": utc_day("sent_at")}
        )
        return conform_to_schema(dated_leads, self.SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the micro-batch. A late-arriving lead never overwrites a newer one."""
        self._latest.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per lender and phone number."""
        return self._latest.read()

    def _keep_latest(self, leads: DataFrame) -> DataFrame:
        return keep_last_by_key(
            leads, self.KEYS, LATEST_SENT, first_sent_date=F.min("first_sent_date")
        )
