"""Detect changes in the lender's redelivered statements and republish only the affected months."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadtally.functions.money import MONEY_TOTAL, total
from leadtally.operators.conform import conform_to_schema
from leadtally.operators.dedup import keep_last_by_key
from leadtally.operators.deliveries import is_blank
from leadtally.operators.joins import broadcast_if_small, diff_by_key
from leadtally.operators.periods import filter_by_months, resolve_months
from leadtally.operators.summaries import summarize
from leadtally.scratch import resolve_output_folder
from leadtally.sources.lake import Lake
from leadtally.sources.reports import Report, publish_months, scan_months

# Only changes to these columns count as a restatement. An address correction does not.
MATERIAL_COLUMNS = (
    "lead_id",
    "sent_date",
    "product_name",
    "loan_amount",
    "commission",
    "disbursed_date",
)

PUBLISHED_SCHEMA = """
    line_id bigint, statement_month date, publish_round int, lead_id bigint, contract_no string, product_name string,
    loan_amount decimal(20,4), commission decimal(20,4), disbursed_date date, address string
"""


def find_restatements(claims: DataFrame) -> DataFrame:
    """Diff each delivery against the previous delivery for the same month, keyed by contract."""
    delivery_keys = ["statement_month", "delivered_at"]
    window = Window.partitionBy("statement_month").orderBy("delivered_at")
    adjacent_times = {
        "previous_at": F.lag("delivered_at").over(window),
        "next_at": F.lead("delivered_at").over(window),
    }
    deliveries = (
        claims.select(*delivery_keys)
        .distinct()
        .withColumns(adjacent_times)
        .dropna(how="all", subset=list(adjacent_times))
    )

    lines = claims.filter("contract_no IS NOT NULL").join(
        broadcast_if_small(deliveries), delivery_keys
    )
    contracts = keep_last_by_key(
        lines, [*delivery_keys, *adjacent_times, "contract_no"], ["line_id"]
    )
    old_contracts = contracts.filter("next_at IS NOT NULL").withColumn(
        "delivered_at", F.col("next_at")
    )
    new_contracts = contracts.filter("previous_at IS NOT NULL")
    return diff_by_key(
        old_contracts, new_contracts, [*delivery_keys, "contract_no"], MATERIAL_COLUMNS
    ).select(
        *delivery_keys,
        "contract_no",
        "change_kind",
        F.col("old.commission").alias("old_commission"),
        F.col("new.commission").alias("new_commission"),
        (F.zeroifnull("new.commission") - F.zeroifnull("old.commission"))
        .cast(MONEY_TOTAL)
        .alias("commission_change"),
    )


def publish_deliveries(
    claims: DataFrame, deliveries: DataFrame, months: list[str], folder: str
) -> None:
    """Overwrite the published detail and summary for ``months`` with the given ``deliveries``, one per statement.

    Each delivery's ``publish_round`` is stored with its rows to distinguish the original version from a restatement.
    """
    delivery_keys = ["statement_month", "delivered_at"]
    lines = filter_by_months(claims, "statement_month", months).join(
        broadcast_if_small(deliveries), delivery_keys
    )
    is_not_blank = ~is_blank(claims)
    detail = conform_to_schema(lines.filter(is_not_blank), PUBLISHED_SCHEMA)
    summary = summarize(
        lines,
        ["statement_month"],
        lines=F.count_if(is_not_blank),
        commission=total("commission"),
    )
    publish_months(
        {"detail": Report(detail), "summary": Report(summary)}, folder, months
    )


def delivery_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts that the lender added, withdrew or changed in each redelivery of a month."""
    return find_restatements(Lake(spark, data_dir)["commission_claims"])


def publish_months_replace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``<out_dir>/commission/received`` by replaying deliveries, then read back and return the detail.

    Every month is published from its first delivery. Restated months are then overwritten with their latest delivery
    twice, to simulate a retry. Neither write modifies the other months' files.
    """
    claims = Lake(spark, data_dir)["commission_claims"]
    folder = f"{resolve_output_folder(spark, out_dir)}/commission/received"
    delivery_times = summarize(
        claims,
        ["statement_month"],
        first_at=F.min("delivered_at"),
        last_at=F.max("delivered_at"),
    )
    first_deliveries = delivery_times.selectExpr(
        "statement_month", "first_at AS delivered_at", "1 AS publish_round"
    )
    publish_deliveries(
        claims,
        first_deliveries,
        resolve_months(None, "statement_month", delivery_times),
        folder,
    )

    publish_round_expr = "if(last_at > first_at, 2, 1) AS publish_round"
    latest_deliveries = delivery_times.selectExpr(
        "statement_month", "last_at AS delivered_at", publish_round_expr
    )
    restated_months = resolve_months(
        None, "statement_month", latest_deliveries.filter("publish_round = 2")
    )
    for _ in range(2):
        publish_deliveries(claims, latest_deliveries, restated_months, folder)
    return scan_months(spark, f"{folder}/detail", PUBLISHED_SCHEMA).drop("month")
