"""Parsing and pricing of the tiered lender's string-typed sheets. Does not depend on lead data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.functions import ColumnOrName
from leadtally.functions.dates import parse_day
from leadtally.functions.money import MONEY, parse_money, remove_vat
from leadtally.functions.pricing import price_tiered
from leadtally.functions.rules import decode
from leadtally.operators.conform import coerce_types, conform_to_schema
from leadtally.operators.deliveries import is_blank, get_latest_delivery_lines
from leadtally.operators.periods import Months
from leadtally.plans.tiered.terms import CARD, LOAN, TERMS, TieredTerms
from leadtally.sources.lake import Lake
from leadtally.sources.schemas import SCHEMAS

OK, BLANK = "ok", "blank"

CLAIM_COLUMNS = (
    "line_id",
    "statement_month",
    "status",
    "contract_no",
    "product_type",
    "product_detail",
    "phone_number",
    "national_id",
    "score_band",
    "disbursed_date",
    "loan_amount",
    "fee_w_vat",
    "fee_no_vat",
)


def conform_claims(lines: DataFrame, terms: TieredTerms = TERMS) -> DataFrame:
    """Add typed claim columns to loan and card lines, plus a ``status`` identifying the first invalid field.

    For cards, the amount is the negated credit limit and the fee is the contract fee, regardless of the sheet's value.
    """
    raw_cols = {
        "date": F.col("dist_date"),
        "amount": decode(
            "sheet", {"loan": F.col("disb_amt"), "card": F.col("card_limit")}
        ),
        "fee": decode(
            "sheet", {"loan": F.col("introducer_fee"), "card": str(terms.card_fee)}
        ),
    }
    parsed = coerce_types(
        lines.withColumns(raw_cols),
        {"date": parse_day, "amount": parse_money, "fee": parse_money},
    )
    product_type = decode("sheet", {"loan": LOAN, "card": CARD})
    status = F.coalesce(
        F.when(is_blank(lines), BLANK).when(product_type.isNull(), "bad_sheet"),
        F.concat(F.lit("bad_"), "unreadable"),
        F.lit(OK),
    )
    return parsed.select(
        *lines.columns,
        status.alias("status"),
        F.col("app_id_c").alias("contract_no"),
        product_type.alias("product_type"),
        F.col("date").alias("disbursed_date"),
        F.when(product_type == CARD, F.negative("amount"))
        .otherwise(F.col("amount"))
        .alias("loan_amount"),
        F.col("fee").alias("fee_w_vat"),
        remove_vat("fee").cast(MONEY).alias("fee_no_vat"),
    )


def get_quarantined_lines(conformed: DataFrame) -> DataFrame:
    """Return the unparseable lines with their raw values and status."""
    return conform_to_schema(
        conformed.filter(~F.col("status").isin(OK, BLANK)),
        f"{SCHEMAS['tiered_claims']}, status string",
    )


def gross_fee(band: ColumnOrName, terms: TieredTerms = TERMS) -> Column:
    """Look up the gross list price for a claim's product type and amount in the given band."""
    return price_tiered(terms.prices, "product_type", band, "loan_amount")


def price_claims(conformed: DataFrame, terms: TieredTerms = TERMS) -> DataFrame:
    """Return valid claims with ``fee_gross`` and net ``commission`` priced at the band claimed by the lender."""
    return (
        conformed.filter(F.col("status") == OK)
        .withColumn("fee_gross", gross_fee("score_band", terms))
        .withColumn("commission", remove_vat("fee_gross").cast(MONEY))
    )


def read_lines(lake: Lake, months: Months = None) -> DataFrame:
    """Read raw lines from the latest deliveries for the given months (default: all)."""
    return get_latest_delivery_lines(lake.statements("tiered_claims", months))


def read_claims(
    lake: Lake, months: Months = None, terms: TieredTerms = TERMS
) -> DataFrame:
    """Read, conform and price the current claims for the given months (default: all)."""
    return price_claims(conform_claims(read_lines(lake, months), terms), terms)
