"""Values that look like numbers or dates but aren't quite."""

from ludica.functions.dates import parse_posted
from ludica.functions.pages import page_fields
from ludica.functions.prices import clean_price
from ludica.plans.reviews import digits_to_long
from pyspark.sql import functions as F


def values(spark, function, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(function(F.col("t"))).collect()]


def test_prices_are_whole_finite_numbers(spark):
    assert values(spark, clean_price, ["Starting at $4.5", "Starting at $449.00", "Starting soon", "NaN", "3D", "9.99",
                                       "1.0E7", "9.99\n", "Infinity", None]) == [4.5, 449, 0, 0, 0, 9.99, 1e7, 0, 0, 0]


def test_ids_and_dates_take_no_line_break(spark):
    assert values(spark, digits_to_long, ["10", "10\n", "x10", ""]) == [10, None, None, None]
    assert values(spark, parse_posted, ["Posted May 1, 2012.\n"]) == [None]


def test_page_amount_that_is_no_number_is_zero():
    page = '<div class="game_purchase_action_bg">ARS$ {}</div>'
    assert page_fields(page.format("nan"))["price"] == 0


def test_every_finite_number_is_a_price(spark):
    prices = {".99": 0.99, "5E+2": 500.0, "1e-05": 1e-05, "-1": -1.0, "5.": 5.0, "NaN": 0.0, "1e999": 0.0, "Infinity": 0.0, "1d": 0.0}
    rows = spark.createDataFrame(list(prices.items()), "text string, price double")
    assert all(r.price == r.found for r in rows.withColumn("found", clean_price(F.col("text"))).collect())
    token = '<div class="discount_original_price">ARS$ {}</div>'
    assert [page_fields(token.format(t))["price"] for t in (",50", "5,", "Free", "1.234,50")] == [0.005, 0.05, 0.0, 12.345]
