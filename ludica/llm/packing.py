"""Packing documents into training sequences of a fixed length with little padding."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.llm.ranking import rank_in_groups
from ludica.llm.tokens import encode_batches, read_definition


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Token ids of every whole text, ended by ``end_id`` and cut into pieces of at most ``capacity``.

    One row per piece: doc_id, start (the document's ids before it), length, ids (little-endian unsigned
    32-bit integers) and doc_tokens (ids of the whole document). A null text counts as an empty one;
    repeated rows give repeated pieces.
    """
    definition = read_definition(tokenizer)
    names = ["doc_id", "start", "length", "ids", "doc_tokens"]

    def cut(batches):
        for part, ids in encode_batches(definition, batches, "text", end_id):
            sizes = np.array([len(i) for i in ids])
            n_pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(ids)), n_pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * capacity
            pieces = [ids[r][s:s + capacity] for r, s in zip(row, start)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), pa.array(start, pa.int64()),
                 pa.array([len(p) for p in pieces], pa.int64()),
                 pa.array([p.tobytes() for p in pieces], pa.binary()), pa.array(sizes[row], pa.int64())], names)

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long"))


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place all lengths, longest first, each into the emptiest sequences so far.

    Works on counts: sequences with the same content form one run of sequence numbers, which is split when
    only some of them take a further piece. Returns (length, first rank, first sequence, offset, count):
    of the pieces with that length, those ranked from first rank on go to consecutive sequences. The number
    of steps depends on ``capacity``, not on how many pieces there are.
    """
    runs: list[tuple[int, int, int]] = []  # (-free, first sequence, count), emptiest first
    placed, n_sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if runs and -runs[0][0] >= length:
                free, first, count = heapq.heappop(runs)
                if count > left:
                    heapq.heappush(runs, (free, first + left, count - left))
                    count = left
            else:
                free, first, count = -capacity, n_sequences, left
                n_sequences += left
            placed.append((length, rank, first, capacity + free, count))
            if -free > length:
                heapq.heappush(runs, (free + length, first, count))
            rank, left = rank + count, left - count
    return placed


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each piece lies in the packed sequences.

    ``pieces`` needs doc_id, start and length (1 to ``capacity``) and should be a written table, as it is
    read twice; its other columns stay, except that sequence_id and offset are replaced. Pieces of one length are interchangeable, so they are ranked in as
    many groups as there are shuffle partitions and a frequent length never meets in one task.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(not 0 < n <= capacity for n in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = pieces.drop("sequence_id", "offset")
    ranked = rank_in_groups(kept.select(F.struct("*").alias("piece"), "doc_id", "start", "length"), ["length"], F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)),
                            ["doc_id", "start"])
    # At most a few rows per length, however many pieces there are.
    plan = spark.createDataFrame(shortest_pack_first(histogram, capacity),
                                 "length long, _first long, _sequence long, offset long, _count long")
    placed = ranked.join(
        F.broadcast(plan), (ranked["length"] == plan["length"]) & (F.col("_rank") >= F.col("_first"))
        & (F.col("_rank") < F.col("_first") + F.col("_count")))
    return placed.select("piece.*", (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
                         plan["offset"])
