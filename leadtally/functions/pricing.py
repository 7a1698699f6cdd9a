"""Partner fee schemes: percentage, flat, tiered and mixed. Each takes its price list as data."""

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadtally.functions import ColumnOrName, as_column
from leadtally.functions.money import MONEY, MONEY_DECIMALS, RATE
from leadtally.functions.rules import Rule, evaluate_rules, decode

# Sentinel rule outcome in a mixed price list: bill the fee that the partner claimed.
PASS_THROUGH = "pass through"


def fee_rate(
    code: ColumnOrName, rates: Mapping[str, Decimal], default: Decimal | None = None
) -> Column:
    """Look up the agreed rate for a band or carrier."""
    return decode(code, rates, default).cast(RATE)


def price_percent(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Calculate the fee as a percentage of the loan amount, or null if the amount is null."""
    return F.bround(as_column(amount) * as_column(rate), MONEY_DECIMALS).cast(MONEY)


def price_flat(code: ColumnOrName, prices: Mapping[str, int]) -> Column:
    """Look up the fixed fee per event by carrier or card class, defaulting to 0 for codes without a price."""
    return decode(code, prices, 0).cast(MONEY)


def price_tiered(
    rules: Iterable[Rule],
    product: ColumnOrName,
    band: ColumnOrName,
    amount: ColumnOrName,
) -> Column:
    """Look up the fixed fee by product, score band and amount tier, defaulting to 0 if no tier matches."""
    return evaluate_rules(rules, 0, product=product, band=band, amount=amount).cast(
        MONEY
    )


def price_mixed(rules: Iterable[Rule], claimed_fee: ColumnOrName) -> Column:
    """Return the matching fixed fee, ``claimed_fee`` for a :data:`PASS_THROUGH` rule, or 0 if no rule matches."""
    return evaluate_rules(
        _resolve_pass_through_rules(rules, as_column(claimed_fee)), 0
    ).cast(MONEY)


def list_price(rules: Iterable[Rule]) -> Column:
    """Return a row's fixed fee from a mixed price list, or null if it has none."""
    return evaluate_rules(_resolve_pass_through_rules(rules, None)).cast(MONEY)


def is_passed_through(rules: Iterable[Rule]) -> Column:
    """Return whether a mixed price list bills the partner's claimed fee for a row."""
    return evaluate_rules(
        (Rule(rule.outcome == PASS_THROUGH, rule.tests) for rule in rules), False
    )


def _resolve_pass_through_rules(
    rules: Iterable[Rule], claimed_fee: Column | None
) -> list[Rule]:
    return [
        Rule(claimed_fee, rule.tests) if rule.outcome == PASS_THROUGH else rule
        for rule in rules
    ]
