"""Match the commission lender's claims to leads, correct their score bands and recompute the fees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.functions import ColumnOrName
from leadtally.functions.pricing import fee_rate, price_percent
from leadtally.functions.rules import evaluate_rules, decode
from leadtally.operators.deliveries import (
    deduplicate_lines,
    drop_blank,
    get_latest_delivery_lines,
)
from leadtally.operators.matching import match_exact, rematch_latest
from leadtally.operators.periods import Months
from leadtally.plans.commission.terms import NO_SCORE, TERMS, CommissionTerms
from leadtally.plans.leads.index import BY_ID, BY_PHONE, Leads, get_lead_lookup
from leadtally.plans.leads.profile import enrich_leads
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake

MATCH_KEYS = ("lead_id", "sent_date")


def prepare_claim_lines(claims: DataFrame) -> DataFrame:
    """Return the claim lines from the latest deliveries, with blank lines and duplicates removed."""
    return deduplicate_lines(drop_blank(get_latest_delivery_lines(claims))).drop(
        "copies"
    )


def sent_leads(leads: DataFrame, terms: CommissionTerms = TERMS) -> DataFrame:
    """Filter the lead log to this lender's leads with a non-null ``sent_at``, and enrich them for matching."""
    return enrich_leads(
        leads.filter((F.col("bank_code") == terms.lender) & F.isnotnull("sent_at"))
    )


def score_band(score: ColumnOrName, terms: CommissionTerms = TERMS) -> Column:
    """Return the band for a score, or null if the score is null."""
    return evaluate_rules(terms.score_bands, score=score)


def band_rate(band: ColumnOrName, terms: CommissionTerms = TERMS) -> Column:
    """Return the net fee rate for a band, defaulting to the standard rate if the band is unknown or null."""
    return fee_rate(band, terms.band_rates, terms.standard_rate)


def get_banded_leads(leads: DataFrame, terms: CommissionTerms = TERMS) -> DataFrame:
    """Apply :func:`sent_leads`, add the score band as ``product_code`` and select the pricing columns."""
    banded = sent_leads(leads, terms).withColumn(
        "product_code", score_band("effective_score", terms)
    )
    return banded.select(
        *MATCH_KEYS, "product_code", "channel", "phone_number", "telco_code"
    )


def match_lines(
    lines: DataFrame, leads: Leads, terms: CommissionTerms = TERMS
) -> DataFrame:
    """Join claim lines to leads on lead ID and sent date, flagging band mismatches as ``contradicted``."""
    matched = match_exact(
        lines, get_banded_leads(leads.rows, terms), MATCH_KEYS, join=leads.join
    ).withColumns(
        {
            "claimed_band": decode("product_name", terms.claimed_bands, NO_SCORE),
            "matched_lead_id": F.col("lead_id"),
            "matched_band": F.col("product_code"),
        }
    )
    return matched.withColumn(
        "contradicted", ~F.equal_null("matched_band", "claimed_band")
    )


def price_lines(
    matched: DataFrame, leads: Leads, terms: CommissionTerms = TERMS
) -> DataFrame:
    """Add the recomputed ``price`` to matched lines.

    The lender often references an earlier lead for the same person, so ``contradicted`` lines are rematched to the
    latest lead for their phone number. ``matched_lead_id`` and ``matched_band`` preserve the original match, and
    ``product_code`` is the band used for pricing.
    """
    banded = get_banded_leads(leads.rows, terms).drop("telco_code")
    return (
        rematch_latest(
            matched, banded, "phone_number", F.col("contradicted"), leads.join
        )
        .withColumnRenamed("sent_date", "batch_date")
        .withColumn("fee_level", band_rate("product_code", terms))
        .withColumn("price", price_percent("loan_amount", "fee_level"))
    )


def read_lines(lake: Lake, months: Months = None) -> tuple[DataFrame, Leads]:
    """Read the prepared claim lines for the given months (default: all) and the leads they reference, of any lender."""
    claims = lake.statements("commission_claims", months)
    lines, leads_by_id = run_concurrently(
        lake.spark,
        [
            lambda: prepare_claim_lines(claims),
            lambda: get_lead_lookup(lake, BY_ID, claims),
        ],
    )
    return lines, leads_by_id


def settle_lines(
    lake: Lake, lines: DataFrame, leads_by_id: Leads, terms: CommissionTerms = TERMS
) -> DataFrame:
    """Match and price lines, shuffling only ``leads_by_id`` and leads that share their phones, not the full log."""
    leads_by_phone = get_lead_lookup(
        lake, BY_PHONE, sent_leads(leads_by_id.rows, terms)
    )
    return price_lines(match_lines(lines, leads_by_id, terms), leads_by_phone, terms)


def read_priced(
    lake: Lake, months: Months = None, terms: CommissionTerms = TERMS
) -> DataFrame:
    """Read the claim lines for the given months (default: all) and apply :func:`settle_lines`."""
    return settle_lines(lake, *read_lines(lake, months), terms)


def read_billed(
    lake: Lake, months: Months = None, terms: CommissionTerms = TERMS
) -> DataFrame:
    """Read the same lines as :func:`read_priced`, as claimed. Band corrections do not affect the billed amounts."""
    lines, leads_by_id = read_lines(lake, months)
    return match_lines(lines, leads_by_id, terms).select(*lines.columns)
