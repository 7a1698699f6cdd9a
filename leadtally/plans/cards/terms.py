"""Contract terms for the card lender and the carriers that send its offers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from leadtally.functions.rules import Between, Contains, Rule, rule
from leadtally.plans.partners import CARD_LENDER

# The lender's flag value for applications from a carrier offer, and the internal label for that source.
CARRIER_OFFER = "GET_SMS_OFFER"
OFFER_SOURCE = "SMS WITH OFFER"


@dataclass(frozen=True)
class CardTerms:
    """Net fees and eligibility rules for issued cards, drop-offs and activations."""

    lender: str
    card_classes: Sequence[Rule]
    offer_sources: Sequence[Rule]
    issue_fees: Mapping[str, int]
    unpaid_campaign: str
    dropoff_fee: int
    dropoffs_from: date
    activation_fees: Mapping[str, int]
    gateway_carrier: str
    extract_carrier: str
    review_months: int
    exclusions_from: date
    eligible_ages: Between


TERMS = CardTerms(
    lender=CARD_LENDER,
    card_classes=(
        rule("SILVER", smv_card_category=Contains("SILVER")),
        rule("GOLD", smv_card_category=Contains("GOLD")),
    ),
    offer_sources=(
        rule(OFFER_SOURCE, mkt_channel=Contains("WITH OFFER")),
        rule("SMS WITHOUT OFFER", mkt_channel=Contains("WITHOUT OFFER")),
        rule(None, mkt_channel=None),
    ),
    issue_fees={"SILVER": 900_000, "GOLD": 900_000},
    unpaid_campaign="referral01",
    dropoff_fee=240_000,
    dropoffs_from=date(2022, 10, 1),
    activation_fees={"jade": 300_000, "ruby": 450_000, "onyx": 450_000},
    gateway_carrier="onyx",
    extract_carrier="jade",
    review_months=3,
    exclusions_from=date(2022, 9, 1),
    eligible_ages=Between(21, 64),
)
