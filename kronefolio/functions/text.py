"""Cleaning and strict parsing of manually entered text.

Spark's casts are too permissive for a ledger (``NaN``, ``1e3``, a bare year as a date), so each parser validates
the format first. Malformed text parses to null; callers decide how to handle it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

PLAIN_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would only remove spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_cell(text: Column) -> Column:
    """Strip whitespace from a spreadsheet cell and convert empty strings to null."""
    return F.nullif(strip(text), F.lit(""))


def parse_date(text: Column, separator: str, padded: bool = False) -> Column:
    """Parse a valid date in year-month-day order. ``padded`` requires a two-digit month and day."""
    digits = "[0-9]{2}" if padded else "[0-9]{1,2}"
    pattern = separator.join(["(?!0000)[0-9]{4}", digits, digits])
    return F.when(
        matches(text, pattern),
        F.replace(text, F.lit(separator), F.lit("-")).try_cast("date"),
    )


def parse_decimal(text: Column, pattern: str = PLAIN_DECIMAL) -> Column:
    """Parse a decimal string as a double."""
    return F.when(matches(text, pattern), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero before the cast to preserve 64-bit precision."""
    return F.when(
        matches(text, PLAIN_DECIMAL), F.substring_index(text, ".", 1).try_cast("bigint")
    )
