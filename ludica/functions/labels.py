"""Label lists: HTML entity decoding and the merged, sorted genre-and-tag label set."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.functions.text import BLANK


def _unescape_list(values):
    if values is None:
        return None
    return [html.unescape(v) if isinstance(v, str) else v for v in values]


@F.pandas_udf(T.ArrayType(T.StringType()))
def unescape_list(lists: pd.Series) -> pd.Series:
    """Decode HTML entities such as '&amp;' in every element of a string list (Arrow-batched)."""
    return lists.map(_unescape_list)


def drop_blank_elements(values: Column) -> Column:
    """Remove null, empty and white-space-only elements."""
    return F.filter(values, lambda v: v.isNotNull() & ~v.rlike(BLANK))


def merge_labels(genres: Column, tags: Column) -> Column:
    """Sorted distinct union of two lists; null only when both are null; an empty list stays empty."""
    union = F.concat(F.coalesce(genres, F.array().cast("array<string>")),
                     F.coalesce(tags, F.array().cast("array<string>")))
    return F.when(genres.isNull() & tags.isNull(), F.lit(None).cast("array<string>")) \
        .otherwise(F.array_sort(F.array_distinct(union)))


def clean_label_set(genres: Column, tags: Column) -> Column:
    """Labels for profiling: the merged set without blank elements; empty when the game has none."""
    return F.coalesce(drop_blank_elements(merge_labels(genres, tags)), F.array().cast("array<string>"))


def parse_list_column(text: Column) -> Column:
    """List text such as "['Action', 'Indie']" or '["Action"]' as an array; unparsable text gives null."""
    return F.from_json(text, "array<string>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
