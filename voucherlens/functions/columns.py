"""Scalar column functions. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str

# Accepted date layouts: (shape the whole text must have, datetime pattern).
# ISO is year-month-day with a four-digit year and one- or two-digit month and day.
ISO = (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d")
# US month/day/year, used by older sale extracts; off unless asked for.
MONTH_DAY_YEAR = (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy")

USED = "voucher_used"
UNUSED = "voucher_unused"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_date(c: ColumnOrName, layouts: Iterable[tuple[str, str]] = (ISO,)) -> Column:
    """Parse date text strictly; anything else, including impossible days such as
    2025-02-30 or 1900-01-00, a time part or padding, gives NULL (never an error).

    The regular expression pins the whole text to the layout; ``try_to_date``
    then rejects days that do not exist.
    """
    c = _col(c)
    parsed = [F.when(c.rlike(shape), F.try_to_date(c, pattern)) for shape, pattern in layouts]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def format_date(c: ColumnOrName, pattern: str) -> Column:
    """Render a date as text, e.g. ``yyyy-MM`` for a month label."""
    return F.date_format(_col(c), pattern)


def format_time(c: ColumnOrName) -> Column:
    """Time of day of a date taken as a timestamp: always ``00:00:00``, NULL for NULL."""
    return F.date_format(_col(c).cast("timestamp"), "HH:mm:ss")


def trim_key(c: ColumnOrName) -> Column:
    """Strip every leading and trailing Unicode white-space character (space, tab,
    no-break space, line breaks, ideographic space, ...); inner text is kept."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def zero_fill(c: ColumnOrName, dtype: DataType | None = None) -> Column:
    """Replace NULL with 0, keeping the column's type when it is given."""
    zero = F.lit(0) if dtype is None else F.lit(0).cast(dtype)
    return F.coalesce(_col(c), zero)


def total_discount(voucher: ColumnOrName, promo: ColumnOrName) -> Column:
    """A sale's allocation weight: its voucher discount plus its receipt's promo
    total, each missing part counted as 0, as DECIMAL(18,4)."""
    return (F.coalesce(_col(voucher), F.lit(0)) + F.coalesce(_col(promo), F.lit(0))
            ).cast("decimal(18,4)")


def safe_divide(x: ColumnOrName, y: ColumnOrName) -> Column:
    """x / y as a double; NULL when y is 0 or NULL, never an error, inf or NaN."""
    return F.try_divide(_col(x).cast("double"), _col(y).cast("double"))


def round_money(c: ColumnOrName) -> Column:
    """Round to cents with halves away from zero.

    Uses sign(x) * floor(|x| * 100 + 0.5) / 100 on doubles, which gives the same
    answer on every engine that uses IEEE doubles; adding 0.0 turns a negative
    zero (a tiny negative amount) into 0.0.
    """
    c = _col(c)
    return F.signum(c) * F.floor(F.abs(c) * 100 + F.lit(0.5)) / 100 + F.lit(0.0)


def round_decimal_money(c: ColumnOrName) -> Column:
    """Round a decimal to cents, halves away from zero, exactly."""
    return F.round(_col(c), 2)


def usage_status(transaction_id: ColumnOrName) -> Column:
    """``voucher_used`` when the joined sale has a transaction id, else ``voucher_unused``."""
    return F.when(_col(transaction_id).isNotNull(), F.lit(USED)).otherwise(F.lit(UNUSED))
