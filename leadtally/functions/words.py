"""Conversion of amounts to Vietnamese words, as required on payment requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadtally.functions import ColumnOrName, as_column

# Vietnamese digit names, and scale words for the three-digit groups from least to most significant.
DIGITS = ("không", "một", "hai", "ba", "bốn", "năm", "sáu", "bảy", "tám", "chín")
GROUP_NAMES = ("", "nghìn", "triệu", "tỷ", "nghìn tỷ")

# After a higher group, the units group (0) and thousands group (1) need filler words when below these thresholds.
FILLERS = {0: (100, "không trăm"), 1: (10, "không trăm lẻ")}

CURRENCY = "đồng"


def amount_in_words(amount: ColumnOrName) -> Column:
    """Spell out an amount rounded to whole units. Return null if it is negative or at least 10^15."""
    rounded = F.bround(as_column(amount)).try_cast("bigint")
    group_words = F.split(
        F.lit(",".join(_spell_group(value) for value in range(1000))), ","
    )
    parts = [F.when(rounded == 0, DIGITS[0])]
    for position, name in reversed(list(enumerate(GROUP_NAMES))):
        group = F.call_function("div", rounded, F.lit(1000**position)) % 1000
        if position in FILLERS:
            threshold, filler = FILLERS[position]
            parts.append(
                F.when(
                    group.between(1, threshold - 1)
                    & (rounded >= 1000 ** (position + 1)),
                    filler,
                )
            )
        parts.append(
            F.when(
                group > 0,
                F.concat_ws(
                    " ", F.get(group_words, group.cast("int")), F.lit(name or None)
                ),
            )
        )
    return F.when(
        rounded.between(0, 1000 ** len(GROUP_NAMES) - 1),
        F.concat_ws(" ", *parts, F.lit(CURRENCY)),
    )


def _spell_group(value: int) -> str:
    hundreds, tens, units = (int(digit) for digit in f"{value:03}")
    words = [DIGITS[hundreds], "trăm"] if hundreds else []
    if tens:
        words += ["mười"] if tens == 1 else [DIGITS[tens], "mươi"]
    elif hundreds and units:
        words.append("lẻ")
    if units == 5 and tens:
        words.append("lăm")
    elif units == 1 and tens > 1:
        words.append("mốt")
    elif units:
        words.append(DIGITS[units])
    return " ".join(words)
