"""String expressions for trimming, splitting and counting, and patterns for parsing numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions import ColumnOrName

ASCII_WHITE_SPACE = " \t\n\r\x0b\x0c"

# Regex patterns for numeric fields in input feeds. 18 digits fit in a BIGINT and 9 in an INT.
LONG_DIGITS = "[0-9]{1,18}"
INT_DIGITS = "[0-9]{1,9}"
DECIMAL_NUMBER = "[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the pattern matches the entire string, including any trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def get_split_part(text: ColumnOrName, delimiter: str, index: int) -> Column:
    """Return the delimited field at the 1-based ``index``, or an empty string if out of range."""
    return F.split_part(text, F.lit(delimiter), F.lit(index))


def surname(full_name: ColumnOrName) -> Column:
    """Extract the surname from ``Surname, Title. Given names``."""
    return empty_to_null(strip(F.substring_index(full_name, ",", 1)))


def given_name(full_name: ColumnOrName) -> Column:
    """Extract the given names from ``Surname, Title. Given names``, up to the next dot or comma."""
    return empty_to_null(
        strip(get_split_part(get_split_part(full_name, ",", 2), ".", 2))
    )


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def byte_count(text: ColumnOrName) -> Column:
    """Return the length in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0))
