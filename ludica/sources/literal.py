"""Reading feeds whose lines are Python literal records.

Each line is meant to hold one Python dict literal (single quotes, ``True``/``False``/``None``, escapes such
as ``\\xa0``), which JSON readers reject. Lines are parsed on the executors in Arrow batches with the
standard library's ``ast.literal_eval`` and checked against the expected record shape. A line that does not
parse, or parses to the wrong shape, is kept aside with its text instead of failing the job.
"""

from __future__ import annotations

import ast
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.operators.joins import spread_for_python

REVIEW_FIELDS = ("funny", "posted", "last_edited", "item_id", "helpful", "recommend", "review")

REVIEW_STRUCT = T.StructType([
    T.StructField("funny", T.StringType()),
    T.StructField("posted", T.StringType()),
    T.StructField("last_edited", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("helpful", T.StringType()),
    T.StructField("recommend", T.BooleanType()),
    T.StructField("review", T.StringType()),
])

PARSED_REVIEW_LINE = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_url", T.StringType()),
    T.StructField("reviews", T.ArrayType(REVIEW_STRUCT)),
    T.StructField("line", T.StringType()),
])


def _text(value):
    """A string field as stored, or None for a missing value or one of another type."""
    if isinstance(value, str):
        try:
            value.encode("utf-8")
        except UnicodeEncodeError:
            # Lone surrogates from escapes such as '\ud800' cannot be stored as UTF-8 text.
            return value.encode("utf-8", "replace").decode("utf-8")
        return value
    return None


def _review(child: dict) -> dict:
    out = {name: _text(child.get(name)) for name in REVIEW_FIELDS if name != "recommend"}
    flag = child.get("recommend")
    out["recommend"] = flag if isinstance(flag, bool) else None
    return out


def parse_review_record(line):
    """Parse one review feed line; return ``(user_id, user_url, reviews)`` or None when rejected."""
    if not isinstance(line, str):
        return None
    try:
        record = ast.literal_eval(line)
    except Exception:  # any failure to evaluate the literal means a rejected line
        return None
    if not isinstance(record, dict):
        return None
    user_id = record.get("user_id")
    reviews = record.get("reviews")
    if not isinstance(user_id, str) or not isinstance(reviews, list):
        return None
    if not all(isinstance(child, dict) for child in reviews):
        return None
    return _text(user_id), _text(record.get("user_url")), [_review(child) for child in reviews]


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        user_ids, urls, reviews, accepted, rejected_lines = [], [], [], [], []
        for line in batch["line"]:
            parsed = parse_review_record(line)
            if parsed is None:
                accepted.append(False)
                user_ids.append(None)
                urls.append(None)
                reviews.append(None)
                rejected_lines.append(line)
            else:
                accepted.append(True)
                user_ids.append(parsed[0])
                urls.append(parsed[1])
                reviews.append(parsed[2])
                rejected_lines.append(None)
        yield pd.DataFrame({
            "line_no": batch["line_no"].to_numpy(),
            "accepted": accepted,
            "user_id": user_ids,
            "user_url": urls,
            "reviews": reviews,
            "line": rejected_lines,
        })


def parse_review_feed(feed: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """Parse every feed line into ``line_no, accepted, user_id, user_url, reviews, line``.

    ``line`` is kept only for rejected lines. The parse is a narrow, per-partition step: no shuffle, and
    each Python worker sees Arrow batches rather than single rows.
    """
    lines = feed.select(F.col(line_no_col).cast("bigint").alias("line_no"), F.col(line_col).alias("line"))
    return spread_for_python(lines).mapInPandas(_parse_batches, PARSED_REVIEW_LINE)
