"""Reading spreadsheet cells as typed values. A cell that cannot be read is null.

Each function takes the cell's text and whether the sheet stores it as a number, which may then have an exponent or be
a date. Text must be written plainly, apart from spaces around it.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadtally.functions.dates import SECONDS_PER_DAY, utc_day
from leadtally.functions.money import MONEY, MONEY_DECIMALS

# Spreadsheet serial dates count days since this epoch; the fractional part is the time of day.
SERIAL_EPOCH = date(1899, 12, 30)
_FIRST_SECOND, _UNIX_EPOCH_SECOND, _LAST_MIDNIGHT = (
    (day - SERIAL_EPOCH).days * SECONDS_PER_DAY
    for day in (date.min, date(1970, 1, 1), date.max)
)


def cell_id(text: Column, numeric: Column) -> Column:
    """Parse a cell as an integer, accepting values exported as ``123.0``."""
    return F.regexp_extract(
        _extract_numeric_text(text, numeric), r"^(-?[0-9]+)(\.0+)?\z", 1
    ).try_cast("bigint")


def cell_number(text: Column, numeric: Column) -> Column:
    """Parse a cell as a finite double."""
    number = _extract_numeric_text(text, numeric).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def cell_money(text: Column, numeric: Column) -> Column:
    """An amount. A formula's binary noise, as in ``449999.99999999994``, is rounded away."""
    return F.bround(
        _extract_numeric_text(text, numeric).try_cast("decimal(38,21)"), MONEY_DECIMALS
    ).try_cast(MONEY)


def cell_instant(text: Column, numeric: Column) -> Column:
    """Parse a UTC timestamp from a serial date (rounded to the second) or a ``yyyy-MM-dd[ HH:mm:ss]`` string."""
    # Cast only numeric cells: each failed cast of a date string would incur the cost of an exception.
    serial_seconds = F.rint(F.when(numeric, text).try_cast("double") * SECONDS_PER_DAY)
    in_range = serial_seconds.between(
        _FIRST_SECOND, _LAST_MIDNIGHT + SECONDS_PER_DAY - 1
    )
    is_date_string = F.trim(text).rlike(
        r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
    )
    ts_from_string = F.try_to_timestamp(
        F.concat(F.trim(text), F.lit("Z")), F.lit("yyyy-MM-dd[ HH:mm:ss]X")
    )
    ts_from_serial = F.timestamp_seconds(
        serial_seconds.try_cast("bigint") - _UNIX_EPOCH_SECOND
    )
    return F.when(numeric & in_range, ts_from_serial).when(
        is_date_string, ts_from_string
    )


def cell_day(text: Column, numeric: Column) -> Column:
    """Parse a cell with :func:`cell_instant` and return its UTC date."""
    return utc_day(cell_instant(text, numeric))


def _extract_numeric_text(text: Column, numeric: Column) -> Column:
    return F.when(numeric | F.trim(text).rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), F.trim(text))


# Parser for each data type used in the statement table schemas.
CELL_PARSERS = {
    "string": lambda text, numeric: text,
    "bigint": cell_id,
    "double": cell_number,
    MONEY: cell_money,
    "date": cell_day,
    "timestamp": cell_instant,
}
