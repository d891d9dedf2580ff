from ludica.functions.pages import page_fields
from ludica.plans.catalog import extract_page_attributes

# Hand-written store pages; names, prices and markup are made up for the tests.
FULL = """<html><body>
<div class="apphub_HomeHeaderContent"><div id="appHubAppName" class="apphub_AppName"> Big Game </div></div>
<div class="release_date"><div class="subtitle">Release Date:</div><div class="date">Apr 4, 2015</div></div>
<div id="developers_list"><a href="/d/1">Dev &amp; Co</a>, <a href="/d/2">Other</a></div>
<div class="glance_tags popular_tags"><a class="app_tag">
   Co-op   </a><a class="app_tag">Horror</a><div class="app_tag add_button">+</div></div>
<span data-panel="{&quot;flow-children&quot;:&quot;row&quot;}"><a>Action</a>, <a>Design &amp; Illustration</a></span>
<div class="game_purchase_action_bg"><div class="price">
  ARS$ 1.234,50
</div></div></body></html>"""

PRICE_FILTER_FIRST = """<div class="nav"><span data-panel='{"flow-children":"row"}'><a>
Under ARS$ 70
</a></span></div><span data-panel='{"flow-children":"row"}'><a>RPG</a></span>"""

DISCOUNT = """<div class="discount_original_price">ARS$ 371,98</div>
<div class="game_purchase_action_bg">ARS$ 100,00</div>"""

FREE = """<div class="game_purchase_action_bg"><div>Free</div></div>"""

UNCLOSED = """<div id="appHubAppName">Open <b>Title</div><div class="date">2014<br>"""

ERROR = "<html><body><h2>Oops, sorry!</h2><p>An error was encountered.</p></body></html>"


def test_full_page():
    f = page_fields(FULL)
    assert f == {"title": " Big Game ", "release_date": "Apr 4, 2015", "developer": "Dev & Co",
                 "tags": ["Co-op", "Horror"], "genres": ["Action", "Design & Illustration"], "price": 12.345}


def test_price_filter_span_gives_null_genres():
    assert page_fields(PRICE_FILTER_FIRST)["genres"] is None


def test_discount_price_wins_and_words_give_zero():
    assert page_fields(DISCOUNT)["price"] == 371.98 / 100
    assert page_fields(FREE)["price"] is None
    assert page_fields('<div class="game_purchase_action_bg">ARS$ Gratis</div>')["price"] == 0.0


def test_unclosed_tags_and_error_page():
    f = page_fields(UNCLOSED)
    assert f["title"] == "Open Title" and f["release_date"] == "2014"
    assert all(v is None for v in page_fields(ERROR).values())
    assert all(v is None for v in page_fields(None).values())


def test_extract_page_attributes_job(spark):
    pages = spark.createDataFrame([("u1", FULL), ("u2", ERROR)], "url string, html string")
    rows = {r.url: r for r in extract_page_attributes(pages).collect()}
    assert rows["u1"].price == 12.345 and rows["u1"].genres == ["Action", "Design & Illustration"]
    assert rows["u2"].title is None
