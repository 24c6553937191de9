"""Parse, validate and normalise the flags, numbers, codes and addresses in incident records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatledger.defaults import VIOLENT_CODES

TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def flag(text: Column) -> Column:
    """Parse a boolean, ignoring case and surrounding spaces; null if unrecognised."""
    normalised = F.lower(F.trim(text))
    return F.when(normalised.isin(*TRUE_VALUES), True).when(
        normalised.isin(*FALSE_VALUES), False
    )


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four ASCII digits; null for any other input."""
    return F.when(text.rlike(r"\A\d\d\d\d\z"), text.try_cast("int"))


def parse_record_id(text: Column) -> Column:
    """Parse an ID of 1 to 18 ASCII digits, which always fits in a BIGINT; null otherwise."""
    return F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("long"))


def is_digits(text: Column) -> Column:
    """Check whether the string is non-empty and contains only ASCII digits."""
    return text.rlike(r"\A\d+\z")


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return text.isNull() | (F.ltrim(text) == "")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def split_part(text: Column, separator: str, index: int) -> Column:
    """Split on ``separator`` and return the part at 0-based ``index``; null if empty or missing."""
    return empty_as_null(F.split_part(text, F.lit(separator), F.lit(index + 1)))


def violent_label(code: Column, codes: Sequence[str] = VIOLENT_CODES) -> Column:
    """Return 1 if the offence code exactly matches one of ``codes``, else 0 (including nulls)."""
    return F.when(code.isin(*codes), 1).otherwise(0)


def has_block_number(block: Column) -> Column:
    """Check whether the block starts with a masked house number such as ``024XX`` and a space."""
    return block.rlike(r"\A\d\d\dXX ")


def extract_street(block: Column) -> Column:
    """Extract the street after the masked house number; null if either is missing."""
    return F.when(has_block_number(block), empty_as_null(F.substr(block, F.lit(7))))


def upper_case(text: Column) -> Column:
    """Convert to upper case, using the root Unicode collation to be independent of the JVM locale.

    Collation is slow, so it is skipped in the common case of no code point at or above ``a``.
    """
    converted = F.upper(F.collate(text, "UNICODE")).cast("binary").cast("string")
    return F.when(text.rlike("[^ -`]"), converted).otherwise(text)


def normal_block(block: Column) -> Column:
    """Normalise a block address: convert to upper case, trim and collapse repeated spaces."""
    return F.regexp_replace(F.trim(upper_case(block)), "  +", " ")
