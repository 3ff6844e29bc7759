"""Column expressions that turn raw CSV text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never raise, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A calendar date written yyyy-MM-dd (validity is checked by the parser).
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Surrounding white space that age parsing ignores.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"
# Day file names: health_data_<yyyyMMdd>.csv; the digits are the batch date.
DAY_FILE_PATTERN = r"^health_data_([0-9]{8})\.csv\z"
# Any delivered file name carries its batch date after health_data_.
FILE_DATE_PATTERN = r"^health_data_([0-9]{8})"

_INT_MIN = -2147483648.0
_INT_MAX = 2147483647.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_age(c: Column | str) -> Column:
    """Age in whole years from text.

    Surrounding white space is ignored; the rest must be a decimal number,
    which is truncated toward zero ('41.7' -> 41, '-3.9' -> -3).  Anything
    else, and values outside the 32-bit range, give null.
    """
    text = F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")
    number = text.try_cast("double")
    whole = F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number))
    in_range = (whole >= F.lit(_INT_MIN)) & (whole <= F.lit(_INT_MAX))
    return F.when(text.rlike(DECIMAL_PATTERN) & in_range, whole.try_cast("int"))


def parse_iso_date(c: Column | str) -> Column:
    """A date written exactly yyyy-MM-dd that exists in the calendar, else null."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"[^/]*$", 0)


def day_file_date(path: Column | str) -> Column:
    """Batch date of a day file (health_data_<yyyyMMdd>.csv), null for other files."""
    digits = F.regexp_extract(file_name(path), DAY_FILE_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def delivered_file_date(path: Column | str) -> Column:
    """Batch date of any delivered file: the eight digits after health_data_."""
    digits = F.regexp_extract(file_name(path), FILE_DATE_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def header_fields(header: Column | str) -> Column:
    """The field names of a CSV header line, split on ',' exactly."""
    return F.split(_col(header), ",", -1)


def inferred_type(values: Column | str) -> Column:
    """Aggregate: the narrowest type all non-null text values of a column fit.

    'int' when every value is an integer in 32 bits, else 'bigint' when all fit
    64 bits, else 'double' for decimal numbers, else 'date' for valid
    yyyy-MM-dd dates, else 'string'.  White space around a value makes it text;
    a column without non-null values is 'string'.
    """
    v = _col(values)
    is_integer = v.rlike(INTEGER_PATTERN)
    fits_int = is_integer & v.try_cast("int").isNotNull()
    fits_bigint = is_integer & v.try_cast("bigint").isNotNull()
    is_decimal = v.rlike(DECIMAL_PATTERN)
    is_date = parse_iso_date(v).isNotNull()

    def every(cond: Column) -> Column:
        # Nulls are skipped: count the non-null values that fail the test.
        return F.count_if(v.isNotNull() & ~cond) == 0

    return (
        F.when(F.count(v) == 0, F.lit("string"))
        .when(every(fits_int), F.lit("int"))
        .when(every(fits_bigint), F.lit("bigint"))
        .when(every(is_decimal), F.lit("double"))
        .when(every(is_date), F.lit("date"))
        .otherwise(F.lit("string"))
    )
