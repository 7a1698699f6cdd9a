"""Summaries and statements built from the tiered lender's priced claims."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.money import (
    format_money,
    parse_money,
    safe_divide,
    total,
    remove_vat,
)
from leadtally.operators.statements import build_statement
from leadtally.operators.summaries import label_total, summarize, summarize_with_totals
from leadtally.plans.tiered.claims import read_claims
from leadtally.plans.tiered.settlement import read_matched, to_ledger
from leadtally.plans.tiered.terms import CARD
from leadtally.sources.lake import Lake
from leadtally.sources.rule_book import RuleBook


def build_product_summary(claims: DataFrame) -> DataFrame:
    """Sum recomputed and claimed fees by month and product type, with totals. VAT is removed after aggregation."""
    summary = summarize_with_totals(
        claims,
        ["statement_month"],
        ["product_type"],
        claims=F.count("*"),
        fee_gross=total("fee_gross"),
        fee_net=remove_vat(total("fee_gross")),
        claimed_gross=total("fee_w_vat"),
        claimed_net=remove_vat(total("fee_w_vat")),
        mean_fee_gross=safe_divide(total("fee_gross"), F.count("*")),
    )
    return label_total(summary, "product_type")


def build_receiver_summary(matched: DataFrame) -> DataFrame:
    """Sum fees by month, product type and receiver (the lender unit that received the lead), with totals."""
    return summarize_with_totals(
        matched,
        ["statement_month"],
        ["receiver", "product_type"],
        claims=F.count("*"),
        fee_gross=total("fee_gross"),
        fee_net=remove_vat(total("fee_gross")),
    )


def summarize_cards_by_product(claims: DataFrame) -> DataFrame:
    """Compute card counts and mean fees by month and card product.

    Claimed and recomputed fees both use the flat price, so the fee reported in the source sheet is also included.
    """
    reported_fee = parse_money(F.trim("introducer_fee"))
    return summarize(
        claims.filter(F.col("product_type") == CARD),
        ["statement_month", "product_detail"],
        cards=F.count("*"),
        mean_claimed_fee=safe_divide(total("fee_w_vat"), F.count("fee_w_vat")),
        mean_fee_gross=safe_divide(total("fee_gross"), F.count("fee_gross")),
        mean_written_fee=safe_divide(total(reported_fee), F.count(reported_fee)),
    )


def summarize_sale_mix(ledger: DataFrame) -> DataFrame:
    """Aggregate ledger claim counts and fees by month, sale type, channel and product type."""
    keys = ["statement_month", "sale_type", "channel", "product_type"]
    return summarize(
        ledger,
        keys,
        claims=F.count("*"),
        fee_gross=total("fee_gross"),
        commission=total("commission"),
    )


def build_printable_statements(claims: DataFrame) -> DataFrame:
    """Build one statement per month and product type, with numbered rows, localized formatting and no PII."""
    keys = ["statement_month", "product_type"]
    footer = {"fee_gross": total("fee_gross"), "commission": total("commission")}
    lines = claims.select(
        *keys, "line_id", "contract_no", "product_detail", "disbursed_date", *footer
    )
    return build_statement(lines, keys, ["line_id"], {"TOTAL": footer}).select(
        *keys,
        "row_no",
        "row_type",
        "contract_no",
        "product_detail",
        F.date_format("disbursed_date", "dd-MM-yyyy").alias("disbursed_text"),
        _format_amount("fee_gross").alias("gross_text"),
        _format_amount("commission").alias("net_text"),
    )


def summarize_cross_sales(claims: DataFrame, rules: RuleBook) -> DataFrame:
    """Compute monthly cross-sell metrics from customers with multiple claims. Two such claims count as one cross-sale."""
    claims_per_customer = summarize(
        rules.with_normal_phone(claims.dropna(subset=["phone_number", "national_id"])),
        ["statement_month", "normal_phone", "national_id"],
        lines=F.count("*"),
    )
    repeat_customer_claims = F.sum(
        F.when(F.col("lines") > 1, F.col("lines")).otherwise(0)
    )
    return summarize(
        claims_per_customer,
        ["statement_month"],
        claims=F.sum("lines"),
        people=F.count("*"),
        repeated_claims=repeat_customer_claims,
        cross_sales=repeat_customer_claims / 2,
        cross_sell_pct=100 * (repeat_customer_claims / 2) / F.sum("lines"),
    )


def tiered_fee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claimed and recomputed fees, gross and net, by month and product type, with monthly totals."""
    return build_product_summary(read_claims(Lake(spark, data_dir)))


def tiered_fee_by_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fees by receiver (head office or third-party sellers). Unmatched claims have a null receiver."""
    return build_receiver_summary(read_matched(Lake(spark, data_dir)))


def tiered_cards_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card counts and mean claimed, recomputed and reported fees by month and card product."""
    return summarize_cards_by_product(read_claims(Lake(spark, data_dir)))


def tiered_sale_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly breakdown of direct sales, cross-sales and unmatched claims by channel."""
    return summarize_sale_mix(to_ledger(read_matched(Lake(spark, data_dir))))


def cross_sell_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly rate at which customers take more than one product from the lender."""
    lake = Lake(spark, data_dir)
    return summarize_cross_sales(read_claims(lake), lake.rules)


def _format_amount(amount_col: str) -> Column:
    return format_money(amount_col, decimals=2, decimal_comma=True)
