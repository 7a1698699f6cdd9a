"""Contract terms for the tiered lender."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from leadtally.functions.rules import Above, Between, Rule, StartsWith, rule
from leadtally.plans.partners import TIERED_LENDER

LOAN, CARD = "UPL", "CC"


@dataclass(frozen=True)
class TieredTerms:
    """Lead eligibility criteria, offer mapping rules, valid score ranges per band, and gross prices."""

    lender: str
    sent_after: date
    lookback_days: int | None
    offered_products: Sequence[Rule]
    receivers: Sequence[Rule]
    loan_bands: Sequence[str]
    valid_scores: Mapping[str, Mapping[str, Between]]
    card_fee: int
    loan_prices: Sequence[Rule]
    max_unmatched_percent: int

    @property
    def prices(self) -> list[Rule]:
        """All pricing rules: the flat card fee, followed by the loan prices."""
        return [rule(self.card_fee, product=CARD), *self.loan_prices]


TERMS = TieredTerms(
    lender=TIERED_LENDER,
    sent_after=date(2021, 12, 1),
    lookback_days=180,
    offered_products=(
        rule(CARD, bound_code="CC"),
        rule(CARD, bound_code=StartsWith("CC_")),
    ),
    receivers=(
        rule("HQ", bank_code="cedar_hq"),
        rule(
            "HQ",
            bank_code="cedar",
            bound_code=("CC_ONE", "CC_PLUS", "CC_AIR", "HQ_B3", "HQ_B4", "HQ_B5"),
        ),
    ),
    loan_bands=("B03", "B04", "B05"),
    valid_scores={
        "V2": {
            "B03": Between(575, 609),
            "B04": Between(610, 644),
            "B05": Between(645),
            CARD: Between(613),
        },
        "V3": {
            "B03": Between(521, 579),
            "B04": Between(580, 650),
            "B05": Between(650),
            CARD: Between(630),
        },
        "V4": {
            "B03": Between(575, 614),
            "B04": Between(615, 684),
            "B05": Between(685),
            CARD: Between(626),
        },
    },
    card_fee=495_000,
    loan_prices=(
        rule(1_000_000, band="B03"),
        rule(1_400_000, band="B04", amount=Between(high=43_000_000)),
        rule(1_600_000, band="B04", amount=Above(43_000_000)),
        rule(1_800_000, band="B05", amount=Between(high=65_000_000)),
        rule(2_000_000, band="B05", amount=Above(65_000_000)),
    ),
    max_unmatched_percent=5,
)
