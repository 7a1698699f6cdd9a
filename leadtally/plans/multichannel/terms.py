"""Contract terms for the multichannel lender."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadtally.functions.pricing import PASS_THROUGH
from leadtally.functions.rules import Between, Rule, rule
from leadtally.plans.partners import CHANNEL_LENDER

OTHER = "other"


@dataclass(frozen=True)
class LoanTerms:
    """Fee rate and attribution window (in days) for a carrier whose leads are billed per loan."""

    rate: Decimal
    max_days: int
    to_whole_days: Callable[[Column], Column]


@dataclass(frozen=True)
class ChannelTerms:
    """Billing configuration: lender code, carrier terms, lead classification rules and net prices."""

    lender: str
    per_loan_carriers: Mapping[str, LoanTerms]
    per_lead_carrier: str
    lookback_months: int
    product_overrides: Sequence[Rule]
    score_groups: Mapping[str, str]
    channels: Sequence[Rule]
    senders: Sequence[Rule]
    score_ranges: Sequence[Rule]
    prices: Sequence[Rule]
    routes: Sequence[Rule]
    reported_carrier: str
    reported_products: Sequence[str]

    @property
    def rates(self) -> dict[str, Decimal]:
        """The fee rate for each per-loan carrier."""
        return {
            carrier: terms.rate for carrier, terms in self.per_loan_carriers.items()
        }


TERMS = ChannelTerms(
    lender=CHANNEL_LENDER,
    per_loan_carriers={
        "jade": LoanTerms(rate=Decimal("0.055"), max_days=90, to_whole_days=F.rint),
        "onyx": LoanTerms(rate=Decimal("0.035"), max_days=60, to_whole_days=F.floor),
    },
    per_lead_carrier="ruby",
    lookback_months=2,
    product_overrides=(rule("BR02", telco_code="jade", score=650),),
    score_groups={
        "BR00": "No Score",
        "BR01": "Medium",
        "BR02": "High score",
        "BR03": "Low",
    },
    channels=(
        rule("SMS", sender="sms"),
        rule("SMS", sender=None, channel=None),
        rule("ColdCall", sender="cold_call"),
        rule("SMS", channel="sms"),
        rule("WEB_SMS", channel="web_sms"),
        rule("WEB", sender="web", channel=None),
        rule("AGENT", sender="agent", channel=None),
    ),
    senders=(
        rule("WEB", channel="WEB"),
        rule("RUBY", channel="SMS", telco_code="ruby"),
        rule("JADE", channel="SMS", telco_code="jade"),
    ),
    score_ranges=(
        rule("[601-630]", sender="JADE", score=Between(601, 630)),
        rule("[631-649]", sender="JADE", score=Between(631, 649)),
        rule("[650+]", sender="JADE", score=Between(low=650)),
        rule("[581-600]", sender="WEB", score=Between(581, 599)),
        rule("[600-629]", sender="WEB", score=Between(600, 629)),
        rule("[630+]", sender="WEB", score=Between(low=630)),
        rule("no_score", sender="WEB", product_code="BR00"),
        rule("[600-629]", sender="RUBY", product_code="BR01"),
        rule("[630+]", sender="RUBY", product_code="BR02"),
    ),
    prices=(
        rule(PASS_THROUGH, sender="JADE"),
        rule(184_000, sender="RUBY", score_range="[600-629]"),
        rule(280_000, sender="RUBY", score_range="[630+]"),
        rule(140_000, sender="WEB", score_range="[581-600]"),
        rule(168_000, sender="WEB", score_range=("[600-629]", "[630+]")),
        rule(PASS_THROUGH, sender="WEB", score_range="no_score"),
    ),
    routes=(
        rule("jade_sms", sender="JADE"),
        rule("web_ruby", sender="WEB", telco_code="ruby"),
        rule("web_onyx", sender="WEB", telco_code="onyx"),
    ),
    reported_carrier="jade",
    reported_products=("BR01", "BR02", "BR03"),
)
