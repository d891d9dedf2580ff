"""Column functions: text cleaning and tokens, dates, prices, label lists and store page fields."""
