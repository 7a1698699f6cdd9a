"""Normalization of national ids for comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadtally.functions import ColumnOrName


def strip_leading_zeros(national_id: ColumnOrName) -> Column:
    """Strip leading zeros so an id matches one that a spreadsheet has converted to a number."""
    return F.ltrim(national_id, F.lit("0"))
