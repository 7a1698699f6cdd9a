"""Exact money arithmetic, VAT and formatting. Amounts are decimals, and rounding is half-even."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadtally.functions import ColumnOrName, as_column

MONEY = "decimal(20,4)"
MONEY_TOTAL = "decimal(38,4)"
RATE = "decimal(9,6)"
MONEY_DECIMALS = 4
VAT_RATE = Decimal("0.1")


def total(amount: ColumnOrName) -> Column:
    """Return the aggregate sum of an amount column, treating nulls as 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def vat(net: ColumnOrName, decimals: int = MONEY_DECIMALS) -> Column:
    """Calculate the VAT due on a net amount."""
    return F.bround(as_column(net) * VAT_RATE, decimals).cast(MONEY_TOTAL)


def add_vat(net: ColumnOrName, decimals: int = MONEY_DECIMALS) -> Column:
    """Convert a net amount to gross by adding VAT."""
    return F.bround(as_column(net) * (1 + VAT_RATE), decimals).cast(MONEY_TOTAL)


def remove_vat(gross: ColumnOrName) -> Column:
    """Convert a gross amount to net by removing VAT."""
    return F.bround(as_column(gross) / (1 + VAT_RATE), MONEY_DECIMALS).cast(MONEY_TOTAL)


def truncate_amount(amount: ColumnOrName) -> Column:
    """Truncate an amount toward zero to an integer."""
    return as_column(amount).cast("bigint")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is null or 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def parse_money(text: ColumnOrName) -> Column:
    """Parse a plain decimal amount. Return null for thousands separators, exponents and spreadsheet errors."""
    return F.regexp_extract(text, r"^-?[0-9]{1,16}(\.[0-9]{1,4})?\z", 0).try_cast(MONEY)


def format_money(
    amount: ColumnOrName, decimals: int, *, decimal_comma: bool = False
) -> Column:
    """Format an amount as ``1,234.50``, or as ``1.234,50`` if ``decimal_comma`` is set."""
    text = F.format_number(F.bround(amount, decimals), decimals)
    return F.translate(text, ",.", ".,") if decimal_comma else text
