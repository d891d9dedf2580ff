"""Approximate nearest neighbours by multiprobe hashing on random projections."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.sources.storage import materialize

# Rows of the sample that the cell width is fitted on.
SAMPLE_ROWS = 2_000
# Most vectors and most queries that meet in one group; larger buckets are searched in blocks.
BLOCK = 20_000


def probes(inside: np.ndarray, n_probes: int) -> list[np.ndarray]:
    """Steps to the cells most likely to hold neighbours of a query, its own cell first.

    ``inside`` has the query's place in its cell, 0 to 1, for each projection. A neighbouring cell is less
    likely the further away its border is; costs are the squared distances to the borders crossed.
    """
    moves = sorted([(x * x, k, -1) for k, x in enumerate(inside)]
                   + [((1 - x) ** 2, k, 1) for k, x in enumerate(inside)])
    found, waiting = [np.zeros(len(inside), np.int64)], [(moves[0][0], (0,))]
    while waiting and len(found) < n_probes:
        cost, chosen = heapq.heappop(waiting)
        if len({moves[m][1] for m in chosen}) == len(chosen):
            step = np.zeros(len(inside), np.int64)
            for m in chosen:
                step[moves[m][1]] = moves[m][2]
            found.append(step)
        last = chosen[-1]
        if last + 1 < len(moves):
            heapq.heappush(waiting, (cost - moves[last][0] + moves[last + 1][0], (*chosen[:-1], last + 1)))
            heapq.heappush(waiting, (cost + moves[last + 1][0], (*chosen, last + 1)))
    return found


class ProjectionTables:
    """Hash tables whose cells cut space along random directions, ``n_projections`` in each table."""

    def __init__(self, dimensions: int, width: float, n_tables: int, n_projections: int, seed: int):
        random = np.random.default_rng(seed)
        self.shape = (n_tables, n_projections)
        self.directions = random.standard_normal((dimensions, n_tables * n_projections)) / width
        self.shifts = random.random(n_tables * n_projections)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates in units of cells: one row per vector, then tables and projections."""
        return (vectors @ self.directions + self.shifts).reshape(-1, *self.shape)


def _cells(cells: np.ndarray) -> list[str]:
    return [",".join(map(str, cell)) for cell in cells.tolist()]


def _nearest(members: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest members of each query, ties to the smaller id, by exact distance.

    Members with the same id are one, as far away as the nearest of them.
    """
    out = []
    if len(members) and len(queries):
        members = members.sort_values("vec_id")
        ids, starts = np.unique(members["vec_id"].to_numpy(), return_index=True)
        vectors = np.stack(members["vector"])
        for query, vector in zip(queries["query_id"], queries["vector"]):
            distance = np.minimum.reduceat(np.sqrt(np.square(vectors - vector).sum(axis=1)), starts)
            distance[ids == query] = np.inf
            near = np.arange(len(ids))
            if len(ids) > 4 * k:
                near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
            near = near[np.lexsort((ids[near], distance[near]))][:k]
            near = near[np.isfinite(distance[near])]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": distance[near]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _search(members: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compare queries with the members that share their bucket, large buckets in blocks of both sides."""
    crowded = (members.groupBy("bucket").agg(F.count(F.lit(1)).alias("m"))
               .join(queries.groupBy("bucket").agg(F.count(F.lit(1)).alias("q")), "bucket")
               .where((F.col("m") > BLOCK) | (F.col("q") > BLOCK))
               .select("bucket", F.ceil(F.col("m") / BLOCK).alias("m_blocks"),
                       F.ceil(F.col("q") / BLOCK).alias("q_blocks")))
    one = F.lit(1).cast("long")

    def blocks(rows: DataFrame, id_column: str, own: str, other: str) -> DataFrame:
        # A row belongs to one block of its own side and meets every block of the other side.
        number = {own: F.pmod(F.xxhash64(id_column), F.coalesce(own, one)), other: F.explode(
            F.sequence(F.lit(0).cast("long"), F.coalesce(other, one) - 1))}
        return (rows.join(crowded, "bucket", "left").select(
            "bucket", id_column, "vector", number[own].alias(own), number[other].alias(other)))

    keys = ["bucket", "m_blocks", "q_blocks"]
    return (blocks(members, "vec_id", "m_blocks", "q_blocks").groupBy(*keys)
            .cogroup(blocks(queries, "query_id", "q_blocks", "m_blocks").groupBy(*keys))
            .applyInPandas(lambda m, q: _nearest(m, q, k), "query_id long, vec_id long, score double"))


def nearest_neighbours(vectors: DataFrame, query_ids: Column, work_dir: str, k: int = 10, n_tables: int = 4,
                       n_projections: int = 6, width: float = 2.6, n_probes: int = 32, seed: int = 7,
                       vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every row that ``query_ids`` selects: query_id, rank, vec_id, score.

    Every row is indexed in all tables. A query visits its own cell in each table and the neighbouring cells
    that most probably hold neighbours; what it finds there is ranked by exact Euclidean distance in double
    precision, ties by id. ``width`` is the side of a cell in units of the vectors' spread, fitted on
    SAMPLE_ROWS rows. Queries that find fewer than ``k`` vectors are compared with all rows.

    Vectors take no part if they are null, zero, hold null or non-finite components or differ in length from
    most of the sample. Of rows with the same id the nearest counts. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    values = F.col(vector).cast("array<double>")
    usable = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("vector"),
                             F.coalesce(query_ids, F.lit(False)).alias("is_query"))
              .where(F.col("vec_id").isNotNull()
                     & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                     & F.exists("vector", lambda x: x != 0)))
    sample = [r["vector"] for r in usable.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).collect()]
    lengths = [len(v) for v in sample]
    dimensions = max(set(lengths), key=lambda n: (lengths.count(n), n), default=0)
    usable = materialize(usable.where(F.size("vector") == dimensions), f"{work_dir}/vectors")
    spread = np.sqrt(np.var([v for v in sample if len(v) == dimensions] or [[1.0]], axis=0).sum()) or 1.0
    tables = ProjectionTables(max(1, dimensions), width * spread, n_tables, n_projections, seed)

    def index(frames):
        for frame in frames:
            cells = np.floor(tables.places(np.stack(frame["vector"]))).astype(np.int64) if len(frame) else []
            for t in range(n_tables if len(frame) else 0):
                yield pd.DataFrame({"bucket": [f"{t}:{c}" for c in _cells(cells[:, t])],
                                    "vec_id": frame["vec_id"], "vector": frame["vector"]})

    def probe(frames):
        for frame in frames:
            for query, vector in zip(frame["vec_id"], frame["vector"]):
                places = tables.places(np.asarray(vector)[None])[0]
                for t, place in enumerate(places):
                    cell = np.floor(place)
                    steps = np.stack(probes(place - cell, n_probes)) + cell.astype(np.int64)
                    yield pd.DataFrame({"bucket": [f"{t}:{c}" for c in _cells(steps)], "query_id": query,
                                        "vector": [vector] * len(steps)})

    queries = usable.where("is_query").select("vec_id", "vector")
    found = materialize(_search(usable.select("vec_id", "vector").mapInPandas(
                                    index, "bucket string, vec_id long, vector array<double>"),
                                queries.mapInPandas(probe, "bucket string, query_id long, vector array<double>"), k)
                        .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), f"{work_dir}/found")
    few = materialize(queries.join(found.groupBy("query_id").count().where(F.col("count") >= k),
                                   F.col("vec_id") == F.col("query_id"), "left_anti")
                      .select(F.lit("all").alias("bucket"), F.col("vec_id").alias("query_id"), "vector"),
                      f"{work_dir}/few")
    if not few.isEmpty():
        everything = usable.select(F.lit("all").alias("bucket"), "vec_id", "vector")
        found = (found.unionByName(_search(everything, few, k)).groupBy("query_id", "vec_id")
                 .agg(F.min("score").alias("score")))
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
