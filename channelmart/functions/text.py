"""Tokenise post text into terms, words and mentions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TERM_LENGTH = 3

# Unicode whitespace characters.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD = r"[\p{L}\p{M}\p{N}]+"
_MENTION = r"@([A-Za-z0-9_]+)"


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; by default Spark trims plain spaces only."""
    return F.btrim(text, F.lit(WHITESPACE))


def pieces(text: Column) -> Column:
    """Lowercase the text and split it on plain spaces. Tokens keep their punctuation, tabs and newlines."""
    return F.split(F.lower(text), " ")


def is_term(token: Column) -> Column:
    """Check whether a token is a term: three or more characters, and not all ASCII digits."""
    starts_with_digit = (token >= "0") & (token < ":")
    return (F.length(token) >= MIN_TERM_LENGTH) & (
        ~starts_with_digit | token.rlike("[^0-9]")
    )


def words(text: Column) -> Column:
    """Extract lowercased sequences of Unicode letters, marks and numbers. Null text gives an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)


def extract_mentions(text: Column) -> Column:
    """Extract the distinct usernames mentioned with ``@``."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_MENTION), 1))
