"""Bill abandoned applications (drop-offs) that were handed off to the lender and resulted in an issued card.

Output goes to ``<out_dir>/dropoff``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.dates import utc_midnight, utc_month
from leadtally.functions.money import total
from leadtally.operators.conform import conform_to_schema
from leadtally.operators.joins import lookup
from leadtally.operators.periods import Months, filter_by_months, resolve_months
from leadtally.operators.summaries import summarize
from leadtally.plans.cards.linking import (
    TOKEN,
    filter_applications_with_card,
    get_first_cards,
)
from leadtally.plans.cards.terms import TERMS, CardTerms
from leadtally.scratch import resolve_output_folder, stage
from leadtally.session import run_concurrently
from leadtally.sources.history import HistoryTable, LoadResult
from leadtally.sources.lake import Lake
from leadtally.sources.reports import Report, publish_months

log = logging.getLogger(__name__)

DETAIL_SCHEMA = """
    billing_month string, application_id bigint, lead_unique_token string, cif string, card_no string,
    smv_card_category string, smv_issued_at timestamp, mkt_channel string, has_card_active int, price decimal(20,4)
"""
HISTORY_SCHEMA = """
    billing_month string, application_id bigint, lead_unique_token string, card_no string, price decimal(20,4),
    load_no int
"""

# The columns that each duplicate check groups by.
CARD_IDENTITY = (TOKEN, "cif", "card_no")
DUPLICATE_CHECKS = {"token": (TOKEN,), "customer": ("cif",), "card": CARD_IDENTITY}


def get_handoffs(application_log: DataFrame, terms: CardTerms = TERMS) -> DataFrame:
    """Return push events that handed off an incomplete application. Completed ones have an outcome prefix in the ID."""
    transaction_id = F.col("transaction_id")
    return application_log.filter(
        "kind = 'push' AND push_type = 'push_app' AND status = 'success'"
    ).filter(
        (F.col("created_at") >= utc_midnight(terms.dropoffs_from))
        & ~transaction_id.startswith("success:")
        & ~transaction_id.startswith("failure:")
    )


def flag_dropoff(
    lake: Lake, months: list[str] | None = None, terms: CardTerms = TERMS
) -> DataFrame:
    """Add the ``dropped_off`` flag and per-card fee to applications first issued a card in ``months`` (default all)."""
    applications = filter_applications_with_card(lake["applications"]).filter(
        "first_card_issued_at IS NOT NULL"
    )
    period_applications = filter_by_months(applications, "first_card_issued_at", months)

    # Both sides have one row per application, so a plain join can reuse the partitioning of the aggregate.
    handoffs = (
        get_handoffs(lake["application_log"], terms).select("application_id").distinct()
    )
    joined = period_applications.join(
        handoffs.withColumn("dropped_off", F.lit(True)), "application_id", "left"
    )
    return joined.fillna({"dropped_off": False}).select(
        utc_month("first_card_issued_at").alias("billing_month"),
        "application_id",
        TOKEN,
        F.when(F.col("mkt_channel").contains("SMS"), F.col("mkt_channel"))
        .otherwise("DIGITAL")
        .alias("mkt_channel"),
        "has_card_active",
        "dropped_off",
        F.when(F.col("dropped_off"), terms.dropoff_fee).otherwise(0).alias("price"),
    )


def get_billed_dropoffs(flagged: DataFrame, cards: DataFrame) -> DataFrame:
    """Join drop-off applications to their first-issued cards on token, returning one row per pair."""
    return conform_to_schema(
        lookup(flagged.filter("dropped_off"), cards, [TOKEN], "inner"), DETAIL_SCHEMA
    )


def read_billed_dropoffs(lake: Lake, months: list[str] | None = None) -> DataFrame:
    """Run :func:`get_billed_dropoffs` on the lake for ``months`` (default all)."""
    return get_billed_dropoffs(
        flag_dropoff(lake, months), get_first_cards(lake["cards"])
    )


def with_card_counts(flagged: DataFrame, cards: DataFrame) -> DataFrame:
    """Add each application's count of first-issued ``cards`` and total ``fee``, pre-aggregating to avoid fan-out."""
    with_counts = lookup(
        flagged, summarize(cards, [TOKEN], cards=F.count("*")), [TOKEN], "inner"
    )
    return with_counts.withColumn("fee", F.expr("price * cards"))


def summarize_by_month(flagged: DataFrame, cards: DataFrame) -> DataFrame:
    """Return monthly total and active counts of first-issued cards and drop-offs, with the total fee."""

    def count_cards_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("cards")).otherwise(0))

    return summarize(
        with_card_counts(flagged, cards),
        ["billing_month"],
        cards=F.sum("cards"),
        active_cards=count_cards_where("has_card_active = 1"),
        dropoffs=count_cards_where("dropped_off"),
        active_dropoffs=count_cards_where("dropped_off AND has_card_active = 1"),
        fee=total("fee"),
    )


def find_duplicate_cards(flagged: DataFrame, cards: DataFrame) -> DataFrame:
    """Find tokens, customers and cards that appear in multiple (application, first-issued card) pairs in a month.

    To avoid a many-to-many join of the raw rows, both sides are counted per token and the counts are multiplied.
    """
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            *(
                F.col(column) if column in key_columns else F.lit(None).alias(column)
                for column in CARD_IDENTITY
            ),
            F.isnotnull(F.concat(*key_columns)).alias("complete"),
        )
        for name, key_columns in DUPLICATE_CHECKS.items()
    ]
    check_keys = cards.select(
        TOKEN, F.explode(F.array(*checks)).alias("checked")
    ).filter("checked.complete")
    application_counts = summarize(
        flagged,
        ["billing_month", TOKEN],
        applications=F.count("*"),
        dropoffs=F.count_if("dropped_off"),
    )
    pair_counts = summarize(
        lookup(
            summarize(check_keys, [TOKEN, "checked"], cards=F.count("*")),
            application_counts,
            [TOKEN],
            "inner",
        ),
        [
            "billing_month",
            *(f"checked.{name}" for name in ("check_name", *CARD_IDENTITY)),
        ],
        pairs=F.sum(F.expr("applications * cards")),
        applications=F.sum("applications"),
        billed_pairs=F.sum(F.expr("dropoffs * cards")),
    )
    return pair_counts.filter("pairs > 1")


def open_history(spark: SparkSession, out_dir: str) -> HistoryTable:
    """Open the billed drop-off history table under ``out_dir``. It is empty until the first load creates it."""
    return HistoryTable(
        spark,
        f"{out_dir}/dropoff/history",
        HISTORY_SCHEMA,
        ["billing_month", "application_id"],
    )


def append_to_history(history: HistoryTable, detail: DataFrame) -> LoadResult:
    """Append drop-offs whose (month, application) key is not yet in the history, then compact it if needed."""
    load_result = history.append(detail)
    log.info("drop-off history, load %d: %d rows added, %d skipped", *load_result)
    history.compact()
    return load_result


def recon_dropoff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: CardTerms = TERMS,
) -> DataFrame:
    """Publish the drop-off detail, summary and duplicate reports, append to the history, and return the detail."""
    lake = Lake(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    months = resolve_months(months, "first_card_issued_at", lake["applications"])
    flagged, cards = run_concurrently(
        spark,
        [
            lambda: stage(flag_dropoff(lake, months, terms)),
            lambda: stage(get_first_cards(lake["cards"])),
        ],
    )
    detail = get_billed_dropoffs(flagged, cards)
    tables = {
        "detail": detail,
        "summary": summarize_by_month(flagged, cards),
        "duplicates": find_duplicate_cards(flagged, cards),
    }
    publish_months(
        {name: Report(df, "billing_month") for name, df in tables.items()},
        f"{out_dir}/dropoff",
        months,
    )
    append_to_history(open_history(spark, out_dir), detail)
    return detail


def append_dropoff_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the drop-off history in overlapping batches and return it. Appends are idempotent.

    Loads the earlier months first, then all months as a catch-up, then the latest month again as a monthly run would.
    """
    detail = stage(read_billed_dropoffs(Lake(spark, data_dir)))
    history = open_history(spark, resolve_output_folder(spark, out_dir))
    is_latest = F.col("billing_month") == detail.agg(F.max("billing_month")).first()[0]
    for batch in (detail.filter(~is_latest), detail, detail.filter(is_latest)):
        append_to_history(history, batch)
    return history.read()


def dropoff_duplicate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate tokens, cards and customers among each month's first-issued cards."""
    lake = Lake(spark, data_dir)
    return find_duplicate_cards(flag_dropoff(lake), get_first_cards(lake["cards"]))


def dropoff_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each month's first-issued cards came from drop-offs, and the fees earned."""
    lake = Lake(spark, data_dir)
    return summarize_by_month(flag_dropoff(lake), get_first_cards(lake["cards"]))
