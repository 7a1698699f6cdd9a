"""Maintain a persistent register of the latest record for each loan contract."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.operators.conform import conform_to_schema
from leadtally.operators.dedup import keep_last_by_key
from leadtally.operators.deliveries import get_current_deliveries
from leadtally.operators.joins import broadcast_if_small
from leadtally.operators.periods import filter_by_months, resolve_months
from leadtally.scratch import resolve_output_folder
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake
from leadtally.sources.schemas import SCHEMAS
from leadtally.sources.stored import UpsertTable

STORED_SCHEMA = """
    contract_no string, line_id bigint, statement_month date, delivered_at timestamp, first_delivered_at timestamp,
    lead_id bigint, loan_amount decimal(20,4), commission decimal(20,4)
"""
RECENCY_ORDER = ("delivered_at", "line_id")


class ContractRegister:
    """Statement lines upserted by contract number. Merges are idempotent and order-independent.

    A contract's withdrawal is inferred from deliveries that omit it. The register therefore stores each contract's
    latest line per month, plus one line with a null contract number per month, so that a delivery is tracked even if
    it contains no contracts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._newest = UpsertTable(
            spark, f"{folder}/contracts", STORED_SCHEMA, _get_latest_per_month
        )
        self._set_aside = UpsertTable(
            spark,
            f"{folder}/set_aside",
            SCHEMAS["commission_claims"],
            DataFrame.distinct,
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert a batch of lines from current or superseded deliveries."""
        entries = conform_to_schema(
            lines.withColumn("first_delivered_at", F.col("delivered_at")), STORED_SCHEMA
        )
        merge_rejected = partial(
            self._set_aside.merge, lines.filter("contract_no IS NULL")
        )
        run_concurrently(
            self._spark, [partial(self._newest.merge, entries), merge_rejected]
        )

    def contracts(self) -> DataFrame:
        """Return each contract's latest line, flagged as ``withdrawn`` if no current delivery includes the contract."""
        stored = self._newest.read()
        current_deliveries = get_current_deliveries(stored).withColumnRenamed(
            "delivered_at", "in_force_at"
        )
        lines = stored.filter("contract_no IS NOT NULL").join(
            broadcast_if_small(current_deliveries), "statement_month"
        )
        return keep_last_by_key(
            lines,
            ["contract_no"],
            RECENCY_ORDER,
            first_delivered_at=F.min("first_delivered_at"),
            withdrawn=F.every(F.col("delivered_at") < F.col("in_force_at")),
        ).select(*stored.columns, "withdrawn")

    def set_aside(self) -> DataFrame:
        """Return lines rejected because they have no contract number."""
        return self._set_aside.read()


def upsert_contract_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months_per_batch: int = 6,
) -> DataFrame:
    """Upsert all deliveries into ``<out_dir>/commission/register`` in batches of months, and return the register."""
    claims = Lake(spark, data_dir)["commission_claims"]
    register = ContractRegister(
        spark, f"{resolve_output_folder(spark, out_dir)}/commission/register"
    )
    months = resolve_months(None, "delivered_at", claims)
    for start in range(0, len(months), months_per_batch):
        register.merge(
            filter_by_months(
                claims, "delivered_at", months[start : start + months_per_batch]
            )
        )
    return register.contracts()


def _get_latest_per_month(entries: DataFrame) -> DataFrame:
    keys = ["contract_no", "statement_month"]
    return keep_last_by_key(
        entries, keys, RECENCY_ORDER, first_delivered_at=F.min("first_delivered_at")
    )
