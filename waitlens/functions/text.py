"""Text cleaning and formatting as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense (tabs, no-break spaces, ...).
WHITE_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# A plain number: optional sign, digits and at most one decimal point, with at least one digit.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def ustrip(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; by default, Spark's trim removes only spaces."""
    return F.btrim(_col(col), F.lit(WHITE_SPACE))


def parse_number(col: Column | str, default: Column | None = None) -> Column:
    """Parse stripped text as a double when it is a plain number, else give ``default``.

    A plain pattern check comes first because a bare cast would also accept
    ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    text = ustrip(col)
    parsed = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return parsed if default is None else F.coalesce(parsed, default)


def whole_year(col: Column | str) -> Column:
    """A year as an int when the text is a plain number with a whole value ('2019', '2019.0')."""
    value = parse_number(col)
    return F.when(value == F.floor(value), value.try_cast("int"))


def contains_ci(col: Column | str, text: str) -> Column:
    """Case-insensitive containment where '%' and '_' in ``text`` act as wildcards."""
    return _col(col).ilike(f"%{text}%")


def one_decimal_text(col: Column | str) -> Column:
    """Fixed one-decimal text without thousands separators, halves to even, 'N/A' when missing."""
    value = _col(col).cast("decimal(38,10)")
    return F.when(value.isNull(), F.lit("N/A")).otherwise(F.bround(value, 1).cast("decimal(38,1)").cast("string"))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
