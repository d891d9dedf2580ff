"""Complete reviews from feed lines that break off midway.

A broken line is the beginning of a Python dict literal. Its brackets and strings are followed up to the break; cut
back to the last complete entry and with its open brackets closed, it is a literal again and is read like any line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.operators.joins import spread_for_python
from ludica.sources.literal import REVIEW_STRUCT, parse_review_record

CLOSING = {"{": "}", "[": "]", "(": ")"}

# A whole string, a quote that begins an unfinished one, or a character that shapes a literal.
TOKEN = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|['"\[\]{}(),:]""", re.DOTALL)

SALVAGED = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("reviews", T.ArrayType(REVIEW_STRUCT)),
])


def close_literal(line: str) -> str | None:
    """The literal that ``line`` begins, without what its break left incomplete; None if it is no broken dict.

    Only entries of the dict and elements of its values are kept or dropped; a nested value is kept whole or not at all.
    """
    open_brackets: list[str] = []
    end, closing, is_value = 0, None, False
    for token in TOKEN.finditer(line):
        text, depth = token.group(), len(open_brackets)
        if depth == 0 and (text != "{" or closing is not None or line[:token.start()].strip(" \t")):
            return None
        if text in CLOSING:
            open_brackets.append(CLOSING[text])
            complete, at = len(open_brackets) <= 2, token.end()
        elif text in ("]", "}", ")"):
            if open_brackets.pop() != text:
                return None
            complete, at = len(open_brackets) <= 2, token.end()
        elif text == ",":
            complete, at = depth <= 2, token.start()
        elif text in ("'", '"'):
            break
        else:
            # A string that ends the line is a whole value, unless it is the key of an entry.
            complete, at = text != ":" and depth <= 2 and (is_value or open_brackets[-1] != "}"), token.end()
        is_value = text == ":"
        if complete:
            end, closing = at, "".join(reversed(open_brackets))
    return line[:end] + closing if closing else None


def _salvage(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for line_no, line in zip(batch["line_no"], batch["line"]):
            closed = close_literal(line) if isinstance(line, str) else None
            record = parse_review_record(closed) if closed else None
            if record and record[2]:
                rows.append((line_no, record[0], record[2]))
        yield pd.DataFrame(rows, columns=SALVAGED.names)


def salvage_reviews(rejected: DataFrame) -> DataFrame:
    """One row per review that is complete before the break of its line: line_no, review_pos and the review's fields.

    ``rejected`` has line_no and line. A line gives nothing if it breaks off before the user_id is known or a review is
    complete, holds anything but dicts as reviews, or is no beginning of a dict literal.
    """
    found = spread_for_python(rejected.select("line_no", "line")).mapInPandas(_salvage, SALVAGED)
    fields = ["item_id", "posted", "last_edited", "funny", "helpful", "recommend", "review"]
    return found.select("line_no", "user_id", F.posexplode("reviews").alias("review_pos", "r")).select(
        "line_no", "review_pos", "user_id", *[F.col(f"r.{c}") for c in fields])
