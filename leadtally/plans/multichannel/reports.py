"""Reports derived from the multichannel ledger: summaries, statements, invoices and the carrier extract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.functions.dates import format_month
from leadtally.functions.money import (
    MONEY_TOTAL,
    format_money,
    total,
    vat,
    truncate_amount,
    add_vat,
)
from leadtally.functions.pricing import fee_rate, is_passed_through, list_price
from leadtally.functions.rules import evaluate_rules, decode
from leadtally.functions.words import amount_in_words
from leadtally.operators.conform import conform_to_schema
from leadtally.operators.statements import build_statement
from leadtally.operators.summaries import fee_summary, summarize
from leadtally.plans.multichannel.terms import TERMS, ChannelTerms

UNROUTED = "unrouted"

# Routes that are invoiced separately, mapped to the scheme that determines their line item format.
PER_LEAD, PER_AMOUNT = "per_lead", "per_amount"
INVOICE_SCHEMES = {"web_ruby": PER_LEAD, "web_onyx": PER_AMOUNT}

INVOICE_SCHEMA = """
    statement_month date, scheme string, row_no int, item string, quantity bigint, unit_price decimal(20,4),
    loan_amount decimal(38,4), rate decimal(9,6), fee decimal(38,4), entries bigint
"""


def statement_route(terms: ChannelTerms = TERMS) -> Column:
    """Return the route that determines which statement a ledger row appears on."""
    return evaluate_rules(terms.routes, UNROUTED)


def build_route_detail(priced: DataFrame, terms: ChannelTerms = TERMS) -> DataFrame:
    """Add the route to each ledger row and select the columns the lender reviews."""
    return priced.select(
        "statement_month",
        statement_route(terms).alias("route"),
        "lead_id",
        "batch_date",
        "score_range",
        "loan_amount",
        "disbursed_date",
        "commission",
    )


def build_fee_summaries(priced: DataFrame) -> DataFrame:
    """Build the four monthly fee summaries in a single pass by exploding each row into the summaries it belongs to."""
    is_web = F.col("channel") == "WEB"
    carrier = F.col("telco_code")
    carrier_summary = (
        F.when(is_web & (carrier == "ruby"), "web_ruby")
        .when(is_web & (carrier == "onyx"), "web_onyx")
        .when(~is_web & (carrier == "jade"), "jade")
    )
    tagged = priced.withColumn(
        "summary", F.explode(F.array(F.lit("all"), carrier_summary))
    ).filter("summary IS NOT NULL")
    group_value = F.when(
        F.col("summary") == "jade", format_month("batch_date")
    ).otherwise(F.col("score_range"))
    return fee_summary(
        tagged.withColumn("group_value", group_value),
        ["statement_month", "summary"],
        ["group_value"],
    )


def build_route_statements(priced: DataFrame, terms: ChannelTerms = TERMS) -> DataFrame:
    """Build one statement per month and route, with numbered rows and a total rounded to whole units."""
    lines = priced.select(
        "statement_month",
        statement_route(terms).alias("route"),
        "line_id",
        "lead_id",
        "batch_date",
        "loan_amount",
        "disbursed_date",
        F.col("commission").alias("fee_no_vat"),
        add_vat("commission").alias("fee_with_vat"),
    )
    footer = {
        "loan_amount": F.bround(total("loan_amount")).cast(MONEY_TOTAL),
        "fee_no_vat": F.bround(total("fee_no_vat")).cast(MONEY_TOTAL),
        "fee_with_vat": add_vat(total("fee_no_vat"), decimals=0),
    }
    return build_statement(
        lines, ["statement_month", "route"], ["lead_id", "line_id"], {"TOTAL": footer}
    ).drop("line_id")


def build_invoices(priced: DataFrame, terms: ChannelTerms = TERMS) -> DataFrame:
    """Build one invoice per month and scheme, with a line per score range followed by subtotal, VAT and total.

    A line's fee is the sum of its ledger rows. Its unit price and rate come from the same price list as those rows.
    The ``entries`` column repeats the invoice's ledger row count on every line.
    """
    invoice_keys = ["statement_month", "scheme"]
    invoiced = priced.withColumn(
        "scheme", decode(statement_route(terms), INVOICE_SCHEMES)
    ).filter("scheme IS NOT NULL")
    is_per_lead = F.col("scheme") == PER_LEAD
    is_per_amount = F.col("scheme") == PER_AMOUNT
    items = summarize(
        invoiced,
        [*invoice_keys, "sender", "telco_code", "score_range"],
        quantity=F.when(is_per_lead, F.count("*")),
        unit_price=F.when(is_per_lead, list_price(terms.prices)),
        loan_amount=F.when(is_per_amount, total("loan_amount")),
        rate=F.when(
            is_per_amount & is_passed_through(terms.prices),
            fee_rate("telco_code", terms.rates),
        ),
        fee=total("commission"),
        entries=F.count("*"),
    ).withColumnRenamed("score_range", "item")

    # Invoices have few items, so collect them into an array and explode it to avoid recomputing the ledger.
    detail_cols = ["quantity", "unit_price", "loan_amount", "rate"]
    item_array = F.collect_list(F.struct("item", *detail_cols, "fee"))
    invoices = summarize(
        items,
        invoice_keys,
        items=item_array,
        subtotal=total("fee"),
        entries=F.sum("entries"),
    )
    subtotal = F.col("subtotal")
    footer_fees = {
        "SUBTOTAL": subtotal,
        "VAT": vat(subtotal),
        "TOTAL": subtotal + vat(subtotal),
    }
    null_cols = [F.lit(None).alias(name) for name in detail_cols]
    footers = [
        F.struct(F.lit(item).alias("item"), *null_cols, fee.alias("fee"))
        for item, fee in footer_fees.items()
    ]
    rows = invoices.select(
        *invoice_keys,
        "entries",
        F.posexplode(F.concat(F.sort_array("items"), F.array(*footers)))
    )
    return conform_to_schema(
        rows.selectExpr(*invoice_keys, "entries", "pos + 1 AS row_no", "col.*"),
        INVOICE_SCHEMA,
    )


def payment_requests(invoice_rows: DataFrame) -> DataFrame:
    """Build one payment request per invoice, with the total rounded separately to whole units, in figures and words."""

    def get_item_fee(item: str) -> Column:
        return F.max(F.when(F.col("item") == item, F.col("fee")))

    requests = summarize(
        invoice_rows.withColumn(
            "period_text", F.date_format("statement_month", "MM-yyyy")
        ),
        ["statement_month", "scheme", "period_text", "entries"],
        subtotal=get_item_fee("SUBTOTAL"),
        vat=get_item_fee("VAT"),
        total=F.bround(get_item_fee("TOTAL")).cast("decimal(38,0)"),
    )
    return requests.withColumns(
        {
            "total_text": format_money("total", 0),
            "total_words": amount_in_words("total"),
        }
    )


def carrier_report(priced: DataFrame, terms: ChannelTerms = TERMS) -> DataFrame:
    """Build the carrier's extract of billed leads. It contains no PII: ``phone_number`` holds the lead id."""
    month_end = F.last_day("statement_month")
    is_reported = (F.col("telco_code") == terms.reported_carrier) & F.col(
        "product_code"
    ).isin(*terms.reported_products)
    return priced.filter(is_reported).select(
        "basis",
        "line_id",
        month_end.alias("report_date"),
        F.col("lead_id").cast("string").alias("phone_number"),
        F.col("batch_date").alias("received_date"),
        "score_range",
        F.col("telco_code").alias("telco_source"),
        month_end.alias("qualified_date"),
        F.col("qualified").cast("int"),
        F.lit(None).cast("int").alias("old_qualified"),
        F.lit("Loan paid out").alias("reason"),
        F.lit("unchanged").alias("change_qualified_reason"),
        "lead_id",
        truncate_amount("loan_amount").alias("loan_amount"),
        "disbursed_date",
    )
