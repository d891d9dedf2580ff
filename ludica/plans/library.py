"""Library export cleaning: one row per owned item with typed ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.plans.reviews import digits_to_long

USER_ITEM_COLUMNS = ["user_id", "id", "item_name", "playtime_forever"]


def clean_user_items(export: DataFrame) -> DataFrame:
    """Rows with an item, typed; exact repeats are kept as exported. A narrow map: no shuffle."""
    return export.filter(F.col("item_id").isNotNull()).select(
        "user_id", digits_to_long(F.col("item_id")).alias("id"), "item_name", "playtime_forever")
