"""Reviews saved from broken lines: every possible break of made-up lines gives the reviews that end before it."""

import pytest

from ludica.sources.literal import parse_review_record
from ludica.sources.truncated import close_literal, salvage_reviews

# Made-up feed lines with brackets, quotes and escapes inside texts, and keys in another order.
LINES = [
    "{'user_id': 'u{1', 'user_url': 'x', 'reviews': [{'funny': '', 'item_id': '10', 'recommend': True, 'review': 'a ] } \\' b'},"
    " {'review': \"it's, [fine]\\\\\", 'recommend': None}, {'item_id': 5, 'review': '\\xa0end'}]}",
    "{'user_id': 'u2', 'reviews': [{'review': 'one'}, {'review': 'two', 'extra': [1, {'a': (2, 3)}]}], 'user_url': 'y'}",
    "{'reviews': [{'review': 'first'}], 'user_id': 'late', 'user_url': 'z'}",
]


@pytest.mark.parametrize("line", LINES)
def test_every_break(line):
    user, _, reviews = parse_review_record(line)
    start = line.index("[{")
    depth_ends, text, depth, quote, escaped = [], line, 0, None, False
    for i, c in enumerate(text):  # where each review's dict closes
        if quote:
            escaped, quote = (c == "\\" and not escaped), (None if c == quote and not escaped else quote)
        elif c in "'\"":
            quote = c
        elif c in "[{(":
            depth += 1
        elif c in "]})":
            depth -= 1
            if c == "}" and depth == 2 and i > start:
                depth_ends.append(i + 1)
    assert len(depth_ends) == len(reviews)
    user_known = line.index(user) + len(user) + 1
    for cut in range(len(line)):
        closed = close_literal(line[:cut])
        record = parse_review_record(closed) if closed else None
        found = record[2] if record else []
        assert found == (reviews[:sum(end <= cut for end in depth_ends)] if cut >= user_known else []), line[:cut]


def test_lines_that_give_nothing(spark):
    lines = [None, "", "NaN", "[{'review': 'x'}, ", "{'user_id': 'u', 'reviews': [{'review': 'x'}, 'text', {",
             "{\"user_id\": \"u\", \"reviews\": [{\"recommend\": true}, {", "{'user_id': 7, 'reviews': [{'review': 'x'}, ",
             "{'user_id': 'u', 'reviews': ({'review': 'x'}, ", "}{", "x {'user_id': 'u', 'reviews': [{'review': 'x'}, ",
             "{'user_id': 'u', 'reviews': [{'review': 'kept', 'recommend': 'yes'}, {'rev"]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    assert [tuple(r) for r in salvage_reviews(rows).collect()] == [(10, 0, "u", None, None, None, None, None, None, "kept")]
