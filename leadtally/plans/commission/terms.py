"""Contract terms for the commission lender."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from leadtally.functions.rules import Between, Rule, rule
from leadtally.plans.partners import COMMISSION_LENDER

NO_SCORE = "NO-SCORE"


@dataclass(frozen=True)
class CommissionTerms:
    """The lender's code, score band rules, product-to-band mapping and net fee rates."""

    lender: str
    score_bands: Sequence[Rule]
    claimed_bands: Mapping[str, str]
    band_rates: Mapping[str, Decimal]
    standard_rate: Decimal


TERMS = CommissionTerms(
    lender=COMMISSION_LENDER,
    score_bands=(
        rule(NO_SCORE, score=Between(high=-1)),
        rule("re-check", score=Between(0, 549)),
        rule("VT60", score=Between(550, 585)),
        rule("VT47", score=Between(586, 625)),
        rule("VT37", score=Between(low=626)),
    ),
    claimed_bands={"LG37": "VT37", "LG47": "VT47", "LG60": "VT60"},
    band_rates={NO_SCORE: Decimal("0.012")},
    standard_rate=Decimal("0.05"),
)
