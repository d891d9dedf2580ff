"""Mixing sources to target weights by sampling whole documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.llm.ranking import rank_in_groups

WORD = r"[^\x20\x09-\x0D]+"
# A document above this share of its source's target is large: one more or less of it would be felt in the mix.
LARGE_SHARE = 1 / 50
# No source has more large documents than this.
MOST_LARGE = 10_000
# A document of this many words is halfway between the shortest and the longest in how likely the mix takes it.
HALFWAY_WORDS = 256
# A group is ranked in this many parts of the range of ranking values.
RANKING_PARTS = 1024
JOIN_PARTS = 64


def word_count(text: str = "text") -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weights: list[float], limit: float = 3.0) -> DataFrame:
    """One row per source: source, source_no, source_size and target.

    Sources take the repeating ``weights`` in code-point order, a null source last, and share the total size
    by weight. No target exceeds ``limit`` times its source's size; what is cut off is shared by weight among
    the others, until none is above its limit. ``docs`` needs source and size.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (docs.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("_weight", cycle[F.pmod("source_no", F.lit(len(weights)))])
               .withColumn("_most", limit * F.col("source_size")))
    # The sources that reach their limit are those with the lowest limit per weight. Taking them away in that
    # order raises the level (target per weight) of the rest up to the final one and never beyond it.
    before = (Window.orderBy(F.col("_most") / F.col("_weight"), "source_no")
              .rowsBetween(Window.unboundedPreceding, -1))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    return (sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .select("source", "source_no", "source_size",
                    F.least("_most", F.col("_weight") * F.col("_level")).alias("target")))


def copies_of_large(large: pd.DataFrame, limit: float) -> pd.DataFrame:
    """How many copies the mix takes of each large document of one source.

    Goes from the largest to the smallest. Each gets its share of the target to the nearest whole copy, what
    is rounded away passes on to the next, and the words left open can always be met by the documents after it.
    """
    large = large.sort_values("place")
    target, rest = large["target"].iloc[0], large["source_size"].iloc[0]
    ratio, open_words, late, copies = target / rest, target, 0.0, []
    for size in large["size"]:
        rest -= size
        least, most = np.ceil((open_words - limit * rest) / size - 1e-9), np.floor(open_words / size + 1e-9)
        taken = int(np.clip(min(max(round(ratio + late / size), least), max(most, 0)), 0, int(limit)))
        late += (ratio - taken) * size
        open_words -= taken * size
        copies.append(taken)
    return large.assign(copies=copies)[["source_no", "place", "size", "copies"]]


def _join_groups(docs: DataFrame, groups: DataFrame, group: list[str], key: list[str]) -> DataFrame:
    """``docs`` with the columns of their group's row; a large group is spread over JOIN_PARTS tasks."""
    parts = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))))
    spread = docs.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(JOIN_PARTS)).cast("int"))
    return spread.join(parts, [*group, "_part"]).drop("_part")


def pareto_copies(docs: DataFrame, group: list[str], expected: str, key: list[str], seed: int = 0,
                  size: str | None = None) -> DataFrame:
    """``docs`` with copies: a whole number with mean ``expected`` for each row, and a fixed sum in each group.

    Every document surely gets the whole part of its expected copies. The fraction left is its chance of one
    more: documents are ranked by their random odds divided by their inclusion odds, and those ranked first
    get it, as many as the fractions of the group add up to. With a column ``size``, the sum of copies times
    size is fixed instead, to half a document. The random numbers depend on ``key`` and ``seed`` only, so
    reruns agree. ``docs`` is read several times and should be a written table.
    """
    random = (F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    chance = F.col(expected) - F.floor(expected)
    amount = F.lit(1) if size is None else F.col(size)
    sums = docs.groupBy(*group).agg(F.round(F.sum(chance * amount)).alias("_more"), F.avg(chance).alias("_mean"))
    # odds(random) / odds(chance), moved from 0..infinity to 0..1, which keeps the order. The odds of the group's
    # mean chance spread the places evenly; documents without a chance follow after all others, spread as well.
    high, low = random * (1 - chance) * F.col("_mean"), (1 - random) * chance * (1 - F.col("_mean"))
    place = F.when(chance > 0, high / (high + low)).otherwise(1 + random)
    ranked = rank_in_groups(_join_groups(docs, sums, group, key).withColumn("_place", place), group,
                            F.floor(F.col("_place") * RANKING_PARTS), ["_place", *key], size)
    one_more = (chance > 0) & (F.col("_rank") + amount / 2 <= F.col("_more"))
    return (ranked.withColumn("copies", (F.floor(expected) + F.when(one_more, 1).otherwise(0)).cast("long"))
            .drop("_place", "_rank", "_more", "_mean"))


def mix(docs: DataFrame, weights: list[float], limit: float = 3.0, seed: int = 0) -> DataFrame:
    """``docs`` with source_size, target and copies: how often the mix takes each document.

    Within a source, every document has a chance of its own: longer ones are likelier to be taken, or repeated,
    than shorter ones, up to twice as likely as the average. The few documents that are large for their source
    are settled first, and the sample of the others makes up for them, so that the words meet the target.

    ``docs`` needs doc_id, source and size and should be a written table; its other columns stay, except that
    source_size, target and copies are replaced. A null source is a source of its own, repeated rows are taken
    separately, documents of size 0 add nothing to any target, and an empty table gives no rows.
    """
    docs = docs.drop("source_size", "target", "copies")
    targets = source_targets(docs, weights, limit).withColumnRenamed("source", "_source")
    placed = (docs.select(F.struct("*").alias("document"), "doc_id", "source", "size")
              .join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source"))
    is_large = (F.col("size") > LARGE_SHARE * F.col("target")) & (F.col("size") * MOST_LARGE > F.col("source_size"))

    by_size = Window.partitionBy("source_no").orderBy(F.desc("size"), "doc_id")
    large = placed.where(is_large).withColumn("place", F.row_number().over(by_size))
    settled = (large.select("source_no", "place", "size", "target", "source_size").groupBy("source_no").applyInPandas(
        lambda source: copies_of_large(source, limit), "source_no int, place int, size long, copies long"))
    given = settled.groupBy("source_no").agg(F.sum(F.col("copies") * F.col("size")).alias("given"))

    others = placed.where(~is_large)
    length = F.col("size") / (F.col("size") + HALFWAY_WORDS)
    sums = (others.groupBy("source_no").agg(F.sum("size").alias("words"), F.first("target").alias("open"),
                                            F.sum(F.col("size") * length).alias("long_words"))
            .join(given, "source_no", "left"))
    # Rounding keeps a whole number of copies whole.
    ratio = F.round((F.col("open") - F.coalesce("given", F.lit(0))) / F.nullif("words", F.lit(0)), 9)
    sums = sums.select("source_no", F.greatest(F.lit(0.0), F.least(F.lit(limit), F.coalesce(ratio, F.lit(1.0)))).alias(
        "ratio"), F.coalesce(F.col("long_words") / F.nullif("words", F.lit(0)), F.lit(0.0)).alias("mean_length"))
    # The differences from the mean add up to 0 over the words of a source, so the expected words stay the same.
    part = F.col("ratio") - F.floor("ratio")
    expected = F.col("ratio") + F.least(part, 1 - part) * (length - F.col("mean_length"))
    key = ["doc_id", "size"]
    sampled = pareto_copies(_join_groups(others, sums, ["source_no"], key).withColumn("expected", expected), ["source_no"],
                            "expected", key, seed, "size")
    result = ["document.*", "source_size", "target", "copies"]
    return (large.join(settled.drop("size"), ["source_no", "place"]).select(*result)
            .unionByName(sampled.select(*result)))
