"""Code lists and column helpers shared by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _revenue_range(lo: int, hi: int, skip_last_digit: int | None = None, skip: tuple = ()) -> list[str]:
    out = []
    for v in range(lo, hi + 1):
        if skip_last_digit is not None and v % 10 == skip_last_digit:
            continue
        if v in skip:
            continue
        out.append(f"{v:04d}")
    return out


# Room-and-board revenue codes that mark an acute inpatient stay:
# 0100, 0101; 0110-0159 except codes ending in 5; 0160, 0164, 0167, 0169;
# 0170-0174, 0179; 0190-0194, 0199; 0200-0209 except 0205; 0210-0214, 0219;
# 1000-1002.
ROOM_AND_BOARD_CODES: list[str] = (
    ["0100", "0101"]
    + _revenue_range(110, 159, skip_last_digit=5)
    + ["0160", "0164", "0167", "0169"]
    + _revenue_range(170, 174)
    + ["0179"]
    + _revenue_range(190, 194)
    + ["0199"]
    + _revenue_range(200, 209, skip=(205,))
    + _revenue_range(210, 214)
    + ["0219"]
    + _revenue_range(1000, 1002)
)

# Bill classes (first two characters of bill_type_code) of inpatient hospital bills.
INPATIENT_BILL_CLASSES = ["11", "12"]


def bill_class(col: str = "bill_type_code") -> Column:
    """First two characters of the bill type."""
    return F.substring(F.col(col), 1, 2)


def year_month(c: Column) -> Column:
    """The text YYYYMM of a date (NULL stays NULL)."""
    return F.date_format(c, "yyyyMM")


def flag(cond: Column) -> Column:
    """0/1 integer of a condition, NULL counting as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def any_true(cond: Column) -> Column:
    """Aggregate: 1 when the condition holds on some row, else 0."""
    return F.max(flag(cond))


def strip_dots(c: Column) -> Column:
    return F.regexp_replace(c, r"\.", "")


def snake(label: str) -> str:
    """Column name for a category label: lower case, spaces as underscores."""
    return label.lower().replace(" ", "_")
