"""Column expressions for cleaning and parsing landed values.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optional sign, optional exponent; no separators, no words.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A leading calendar day, optionally followed by a time (and zone) after a space or a 'T'.
LEADING_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into NULL so sums, means and comparisons skip it."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def lenient_number(c: str | Column) -> Column:
    """Vendor text to DOUBLE: a decimal number (exponent allowed), anything else NULL."""
    x = col_of(c)
    return F.when(x.rlike(DECIMAL_PATTERN), x.try_cast("double"))


def leading_date(c: str | Column) -> Column:
    """The wall-clock day at the start of a date or date-time text; zone offsets are ignored."""
    x = col_of(c)
    day = F.regexp_extract(x, LEADING_DATE_PATTERN, 1)
    return F.when(day != "", day.try_cast("date"))


def vendor_option_type(c: str | Column) -> Column:
    """'C' when the vendor's type starts with 'call' in any case, else 'P' (NULL included)."""
    x = col_of(c)
    return F.when(F.lower(x).startswith("call"), F.lit("C")).otherwise(F.lit("P"))


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and carriage returns included."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def legacy_file_key(c: str | Column) -> Column:
    """Stage file key of the earlier collector: upper-cased, '.' and '/' turned into '_'."""
    return F.translate(F.upper(col_of(c)), "./", "__")


def quoted_spot(quote_json: str | Column, symbol: str | Column) -> Column:
    """regularMarketPrice under the symbol's own key of a quote payload, NULL when unusable.

    The payload is read as a map from key to a typed JSON value.  Text that is not JSON or goes on after it,
    absent keys or fields, entries that are no object and prices that are no finite JSON number all give NULL.
    """
    # Read as an array with one more object, so that whatever follows the payload changes the array or breaks it.
    items = F.from_json(F.concat(F.lit("["), col_of(quote_json), F.lit(",{}]")), "array<map<string,variant>>")
    entry = F.try_element_at(F.when(F.size(items) == 2, items[0]), col_of(symbol))
    price = F.try_variant_get(entry, "$.regularMarketPrice", "variant")
    number = F.schema_of_variant(price).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    value = price.try_cast("double")
    return F.when(number & (F.abs(value) < float("inf")), value)  # NaN is above infinity
