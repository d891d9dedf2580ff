"""Current libraries, refreshed games and price periods on made-up exports and pages that arrive in any order."""

import datetime
import itertools

from pyspark.sql import functions as F

from ludica.plans import catalog, page_history
from ludica.streaming import keyed_table
from ludica.streaming.current_library import current_library, start_current_library_stream
from tests.test_streaming import EXPORT, land

DAYS = [datetime.datetime(2017, 1, d) for d in range(1, 9)]


def test_latest_export_wins_in_any_order(spark, work):
    def row(user, item, name, minutes, day):
        return (user, 1, "1", "x", item, name, minutes, 0, DAYS[day])

    exports = [[row("u", "10", "Old", 5, 1), row("u", "20", "Stays", 1, 1), row("v", None, None, None, 1)],
               [row("u", "010", "New", 9, 3), row("u", "010", "New", 9, 3), row("u", "10", "Tie", 7, 3)],
               [row("u", "10", "Late", 99, 2), row("u", "x", "No id", 1, 5), row("U", "10", None, None, 4)]]
    for n, order in enumerate(itertools.islice(itertools.permutations(exports), 0, 6, 2)):
        place = f"{work}/{n}"
        for k, rows in enumerate(order):  # the stream stops and starts again after every export
            land(spark, rows, EXPORT, f"{place}/landing/{k}")
            start_current_library_stream(spark, f"{place}/landing/*", f"{place}/table", f"{place}/progress").awaitTermination()
        got = {tuple(r) for r in current_library(spark, f"{place}/table").collect()}
        assert got == {("u", 10, "New", 9, DAYS[3]), ("u", 20, "Stays", 1, DAYS[1]), ("U", 10, None, None, DAYS[4])}


def test_large_buckets_are_written_in_parts(spark, work, monkeypatch):
    monkeypatch.setattr(keyed_table, "PART_ROWS", 50)
    rows = spark.range(1000).selectExpr("id", "id * 2 as n")
    table = keyed_table.KeyedTable(spark, work, rows.schema, ["id"], {"n": F.max}, buckets=1)
    table.merge(rows, 0)
    table.merge(rows.where("id < 10").selectExpr("id", "id * 3 as n"), 1)
    assert len(table.read().inputFiles()) > 10
    assert {tuple(r) for r in table.read().collect()} == {(i, i * 3 if i < 10 else i * 2) for i in range(1000)}


def page(price=None, developer=None):
    parts = [f'<div class="discount_original_price">ARS$ {price}</div>' if price else "",
             f'<div id="developers_list"><a>{developer}</a></div>' if developer else ""]
    return "<html>" + "".join(parts) + "</html>"


def test_price_periods(spark):
    first = spark.createDataFrame([("a", page("100,00"), DAYS[0]), ("b", page(), DAYS[0])],
                                  "url string, html string, fetched_at timestamp")
    later = [(1, "a", page("100,00"), DAYS[1]), (2, "a", page(), DAYS[2]), (3, "a", page("50,00"), DAYS[3]),
             (4, "a", page("70,00"), DAYS[3]), (5, "a", page("100,00"), DAYS[4]), (6, "a", page("999,00"), DAYS[0])]
    fetches = spark.createDataFrame(later, "fetch_id bigint, url string, html string, fetched_at timestamp")
    got = page_history.page_price_history(first, fetches).orderBy("valid_from").collect()
    # The later fetch of day 0 replaces the first page; of two on day 3 the larger fetch_id counts.
    assert [tuple(r) for r in got] == [("a", DAYS[0], DAYS[1], 9.99, 1), ("a", DAYS[1], DAYS[3], 1.0, 1),
                                       ("a", DAYS[3], DAYS[4], 0.7, 1), ("a", DAYS[4], None, 1.0, 1)]


def test_newer_pages_refresh_only_gaps(spark, work):
    columns = ["line_no", *catalog.FEED_FIELDS]
    rows = [dict(line_no=1, id="1", title="Known", url="a", genres=["G"], tags=["T"], price="3.5", developer=None, release_date="2014"),
            dict(line_no=2, id="2", title="Full", url="a", genres=["G"], tags=["T"], price="3.5", developer="D", release_date="2014")]
    feed = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(
        f"{c} {'bigint' if c == 'line_no' else 'array<string>' if c in ('genres', 'tags', 'specs') else 'boolean' if c == 'early_access' else 'string'}"
        for c in columns))
    first = spark.createDataFrame([("a", page("9,00", "First"), DAYS[1])], "url string, html string, fetched_at timestamp")
    later = spark.createDataFrame([(1, "a", page("9,00", "Newest"), DAYS[5]), (2, "a", page("9,00", "Older"), DAYS[3]),
                                   (3, "a", page(), DAYS[6])], "fetch_id bigint, url string, html string, fetched_at timestamp")
    fetches = page_history.all_fetches(first, later)
    games = page_history.RefreshedGames(spark, work, buckets=2)
    games.build(feed)
    assert {r.id: r.developer for r in games.read().collect()} == {1: None, 2: "D"}
    parts = [F.col("fetched_at") == DAYS[d] for d in (5, 3, 6, 1, 5)]
    for batch_id, part in enumerate(parts, start=1):
        games.merge(fetches.where(part), batch_id)
    got = {r.id: (r.title, r.developer, r.price) for r in games.read().collect()}
    assert got == {1: ("Known", "Newest", 3.5), 2: ("Full", "D", 3.5)}
