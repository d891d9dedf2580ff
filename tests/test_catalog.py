import datetime

from pyspark.sql import functions as F

from ludica.plans import catalog
from ludica.plans.backfill import build_games_table, merge_page_backfill, read_games_table

COLUMNS = ("line_no bigint, id string, title string, url string, genres array<string>, tags array<string>, "
           "price string, release_date string, developer string, publisher string, app_name string, "
           "reviews_url string, specs array<string>, early_access boolean")

# Made-up catalog records and store pages covering each repair rule.
FEED = [
    (0, "1", "One", "https://shop.example/app/1/One/", ["Action"], ["Co-op"], "9.99", "2014-07-15", "Dev",
     None, None, None, None, None),
    (1, None, None, "https://shop.example/app/2/Big__Game_Two/", ["RPG"], None, None, "Soon..", "Dev2",
     "P", None, None, None, None),
    (2, "1", "One again", "https://shop.example/app/1/One/", ["X"], ["Y"], "1.00", "2015", "D", "P", None,
     None, None, None),
    (3, None, None, None, None, None, None, None, None, None, "junk", None, None, None),
    (4, "3", " ", "https://shop.example/app/3/Three/", ["Design &amp; Illustration"], ["T"],
     "Starting at $4.49", "Jul 2014", "  ", None, None, None, None, None),
    (5, "abc", "Four", "https://shop.example/app/4/Four/", [], [], "Free To Play", "TBA", "D4", None,
     None, None, None, None),
]
PAGE_TWO = ("<div id='appHubAppName'>Page Two</div><div class='date'>Mar 1, 2013</div>"
            "<div class='glance_tags popular_tags'><a>Tag</a></div>"
            "<div class='game_purchase_action_bg'>ARS$ 1.000,00</div>")
PAGE_THREE = "<div id='appHubAppName'>Three From Page</div><div id='developers_list'><a>Dev3</a></div>"


def games_of(spark, pages):
    feed = spark.createDataFrame(FEED, COLUMNS)
    page_df = spark.createDataFrame(pages, "url string, html string")
    return feed, page_df


def test_clean_games_rules(spark):
    feed, pages = games_of(spark, [("https://shop.example/app/2/Big__Game_Two/", PAGE_TWO),
                                   ("https://shop.example/app/3/Three/", PAGE_THREE)])
    got = {r.id: r for r in catalog.clean_games(feed, pages).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].title == "One" and got[1].price == 9.99 and got[1].release_date == datetime.date(2014, 7, 15)
    # Title repaired from the url before backfill, so the page title does not replace it.
    two = got[2]
    assert two.title == "Big Game Two" and two.tags == ["Tag"] and two.price == 10.0
    assert two.release_date == datetime.date(2013, 3, 1) and two.developer == "Dev2"
    three = got[3]
    assert three.title == "Three From Page" and three.developer == "Dev3"
    assert three.genres == ["Design & Illustration"] and three.price == 4.49
    assert got[4].price == 0.0 and got[4].release_date is None and got[4].genres == []


def test_incomplete_rows_name_missing_fields(spark):
    feed, _ = games_of(spark, [])
    got = {r.id: r.missing for r in catalog.incomplete_catalog_rows(feed).collect()}
    assert got == {2: ["tags", "price", "release_date"], 3: ["title", "developer"]}


def test_sparse_rows_dropped_before_id_repair(spark):
    feed, _ = games_of(spark, [])
    kept = catalog.drop_sparse_rows(feed).select("line_no").collect()
    assert sorted(r.line_no for r in kept) == [0, 1, 2, 4, 5]


def test_backfill_merge_equals_full_build_and_is_idempotent(spark, work):
    full_pages = [("https://shop.example/app/2/Big__Game_Two/", PAGE_TWO),
                  ("https://shop.example/app/3/Three/", PAGE_THREE)]
    feed, pages = games_of(spark, full_pages)
    early = pages.filter(F.col("url").contains("/3/"))
    build_games_table(feed, early, f"{work}/games")
    before = {r.id: r for r in read_games_table(spark, f"{work}/games").collect()}
    assert before[2].price == 0.0 and before[3].developer == "Dev3"
    assert merge_page_backfill(spark, f"{work}/games", pages, f"{work}/s1") == 1
    assert merge_page_backfill(spark, f"{work}/games", pages, f"{work}/s2") == 0
    merged = read_games_table(spark, f"{work}/games")
    expected = catalog.clean_games(feed, pages)
    assert sorted(merged.collect()) == sorted(expected.collect())
