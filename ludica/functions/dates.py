"""Date parsing for review and catalog dates. Failures become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December")

# 'Posted November 5, 2011.' or, for posts of the current year when the feed was taken, 'Posted February 29.'
POSTED = "^Posted (" + "|".join(MONTHS) + ") ([0-9]{1,2})(?:, ([0-9]{4}))?\\.\\z"

# Catalog release dates, tried in this order; each must parse the whole text. Missing days are day 1.
RELEASE_DATE_FORMATS = ("yyyy-MM-dd", "MMM d, yyyy", "d MMM, yyyy", "MMMM d, yyyy", "MMM yyyy",
                        "MMMM yyyy", "yyyy")


def parse_posted(text: Column, default_year: int = 2016) -> Column:
    """Parse 'Posted Month D, YYYY.'; a missing year is ``default_year``; anything else is null."""
    matched = text.rlike(POSTED)
    month = F.regexp_extract(text, POSTED, 1)
    day = F.regexp_extract(text, POSTED, 2)
    year = F.regexp_extract(text, POSTED, 3)
    year = F.when(year == "", F.lit(str(default_year))).otherwise(year)
    parsed = F.try_to_date(F.concat_ws(" ", month, day, year), "MMMM d yyyy")
    return F.when(matched, parsed)


def parse_release_date(text: Column, formats: tuple[str, ...] = RELEASE_DATE_FORMATS) -> Column:
    """First format that parses the whole text, else null."""
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])
