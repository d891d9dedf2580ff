"""Review text cleaning and tokenisation as JVM column expressions.

White space follows Python's ``str.isspace``: the Unicode White_Space property (which covers U+00A0) plus the
ASCII separators U+001C..U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = "\\s\\x{1c}-\\x{1f}"

# Everything that is not a Unicode letter or number, underscore, white space, apostrophe, colon or
# parenthesis is removed, so smileys such as ':)' survive cleaning.
REMOVED_CHARACTERS = f"(?U)[^\\p{{L}}\\p{{N}}_{WHITE_SPACE}':)(]+"

BLANK = f"(?U)^[{WHITE_SPACE}]*$"
WHITE_SPACE_RUN = f"(?U)[{WHITE_SPACE}]+"
TRIM_EDGES = f"(?U)^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"


def clean_review_text(text: Column) -> Column:
    """Delete the characters a sentiment scorer cannot use; case is kept."""
    return F.regexp_replace(text, REMOVED_CHARACTERS, "")


def is_blank(cleaned: Column) -> Column:
    """True for a missing text or one holding only white space."""
    return F.coalesce(cleaned.rlike(BLANK), F.lit(True))


def split_white_space(text: Column) -> Column:
    """Split on runs of Unicode white space, dropping empty pieces (like Python's ``str.split()``)."""
    return F.filter(F.split(text, WHITE_SPACE_RUN), lambda piece: piece != "")


def review_tokens(text: Column) -> Column:
    """Tokens a scorer sees: the cleaned text, lower-cased, split on white space."""
    return split_white_space(F.lower(clean_review_text(text)))


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` removes ASCII spaces only)."""
    return F.regexp_replace(text, TRIM_EDGES, "")


def match_key(text: Column) -> Column:
    """Lookup key: leading and trailing white space removed, then lower-cased."""
    return F.lower(strip_white_space(text))
