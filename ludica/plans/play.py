"""What is played when: players at the same moment from sessions, and minutes played from repeated exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludica.plans.reviews import digits_to_long

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE


def peak_concurrent_players(sessions: DataFrame) -> DataFrame:
    """The most players an item had at one moment of each UTC day: item_id, day, players, reached_at.

    A session lasts from started_at up to, but not including, its end, and counts on every day it touches.
    Overlapping sessions of a player count once. ``reached_at`` is the first moment with that many players.
    Sessions without a positive length or a numeric item_id are ignored.
    """
    start = F.unix_micros("started_at")
    played = sessions.where("minutes > 0").select(
        digits_to_long(F.col("item_id")).alias("item_id"), "user_id", start.alias("start"),
        (start + F.col("minutes") * MINUTE).alias("end")).where("item_id is not null")
    days = F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))
    daily = played.withColumn("day", F.explode(days)).select(
        "item_id", "user_id", "day", F.greatest("start", F.col("day") * DAY).alias("start"),
        F.least("end", (F.col("day") + 1) * DAY).alias("end"))

    # Of every session, only the part after the player's earlier ones counts, so a player is there once at most.
    earlier = (Window.partitionBy("item_id", "user_id", "day").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    alone = (daily.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where(F.col("start") < F.col("end")))
    # One row per moment at which the number of players changes, however many sessions start or end then.
    changes = (alone.select("item_id", "day", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("event"))
        .groupBy("item_id", "day", "event.at").agg(F.sum("event.change").alias("change")).where("change != 0"))
    players = F.sum("change").over(Window.partitionBy("item_id", "day").orderBy("at"))
    best = changes.withColumn("players", players).groupBy("item_id", "day").agg(
        F.max(F.struct("players", (-F.col("at")).alias("before"))).alias("best"))
    return best.select("item_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "best.players",
                       F.timestamp_micros(-F.col("best.before")).alias("reached_at"))


def playtime_between_exports(exports: DataFrame) -> DataFrame:
    """Minutes played between a user's exports: user_id, item_id, from_at, to_at, minutes.

    Rows of a user that follow each other within less than a minute are one export, dated by its last row. An
    item's minutes are what its total exceeds the highest total of earlier exports by; the first export only
    sets the start. Repeated rows and the order of arrival don't matter. Rows without a total or a numeric
    item_id still show when the user was exported.
    """
    by_time = Window.partitionBy("user_id").orderBy("exported_at")
    wait = F.unix_micros(F.lead("exported_at").over(by_time)) - F.unix_micros("exported_at")
    ends = F.when(wait.isNull() | (wait >= MINUTE), F.col("exported_at"))
    times = exports.select("user_id", "exported_at").distinct().withColumn("ends", ends).select(
        "user_id", "exported_at",
        F.last("ends", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1)).alias("from_at"),
        F.first("ends", ignorenulls=True).over(by_time.rowsBetween(0, Window.unboundedFollowing)).alias("to_at"))

    item = ["user_id", "item_id"]
    totals = (exports.where("playtime_forever >= 0")
              .select("user_id", digits_to_long(F.col("item_id")).alias("item_id"), "exported_at", "playtime_forever")
              .where("item_id is not null").groupBy(*item, "exported_at").agg(F.max("playtime_forever").alias("total"))
              .join(times, ["user_id", "exported_at"])
              .groupBy(*item, "from_at", "to_at").agg(F.max("total").alias("total")))
    earlier = Window.partitionBy(*item).orderBy("to_at").rowsBetween(Window.unboundedPreceding, -1)
    minutes = F.col("total") - F.coalesce(F.max("total").over(earlier), F.lit(0))
    return totals.withColumn("minutes", minutes).where("minutes > 0 and from_at is not null").select(
        *item, "from_at", "to_at", "minutes")
