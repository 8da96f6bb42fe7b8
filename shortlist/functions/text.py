"""Text decoding and normalisation."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
)

# The Unicode White_Space characters and the four separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def decode_message(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def strip_whitespace(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` alone removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def remove_quotes(text: Column) -> Column:
    """Remove all single and double quotes, including embedded ones."""
    return translate(text, "\"'", "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digits(text: Column) -> Column:
    """Keep only the digits 0 to 9."""
    return regexp_replace(text, "[^0-9]+", "")


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens. Null returns an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def website_host(url: Column) -> Column:
    """Extract a URL's lowercase host without ``www.``, or return null if there is none."""
    normalised_url = ascii_lower(strip_whitespace(url))
    return nullif(
        regexp_extract(normalised_url, r"^(?:https?://)?(?:www\.)?([^/?#:]*)", 1),
        lit(""),
    )
