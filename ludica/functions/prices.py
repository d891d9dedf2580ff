"""Price cleaning for catalog text and for store page amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = r"\d+(?:\.\d+)?"
NUMBER = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def clean_price(text: Column) -> Column:
    """The value of a finite number, or the first amount in a text that begins with 'Starting'; otherwise 0."""
    number = F.when(text.rlike(NUMBER), text.try_cast("double"))
    number = F.when(F.abs(number) < float("inf"), number)
    starting = F.when(text.startswith("Starting"), F.regexp_extract(text, DECIMAL, 0).try_cast("double"))
    return F.coalesce(number, starting, F.lit(0.0))
