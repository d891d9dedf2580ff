"""Token ids in compact binary files: frequent ids take one byte, the others two or more.

A file is a row of blocks, each readable by itself. A block ranks its ids by how often they occur and
stores the ranks with as many whole bytes as each needs, the byte counts apart from them::

    header    magic, documents, distinct ids, ids in all, bytes of ranks (little-endian, see HEADER)
    ids       the distinct ids, most frequent first, 4 bytes each
    documents the document ids (8 bytes each), their lengths in ids (4 bytes each), 1 byte each: has an id
    control   two bits per id: bytes of its rank less one, four ids to a byte, lowest bits first
    ranks     the ranks, least significant byte first, without gaps

Ranks are counted over all documents of the block, so writing needs one pass over the corpus.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludica.llm.files import new_file, one_task_each, open_file
from ludica.llm.tokens import encode_batches, read_definition
from ludica.sources.storage import materialize

HEADER = "<8sIIQQ"
MAGIC = b"RANKIDS1"
BLOCK_IDS = 2_000_000

# For each control byte, the byte counts of its four ranks.
RANK_BYTES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def encode_block(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One block for these documents, in their order."""
    lengths = np.array([len(i) for i in ids], dtype="<u4")
    flat = np.concatenate([*ids, np.empty(0, np.uint32)]).astype(np.uint32)
    counts = np.bincount(flat)
    used = np.flatnonzero(counts)
    table = used[np.argsort(-counts[used], kind="stable")].astype("<u4")
    rank_of = np.zeros(len(counts), dtype="<u4")
    rank_of[table] = np.arange(len(table))
    ranks = rank_of[flat]
    longest = max(1, (len(table) - 1).bit_length() + 7 >> 3)
    n_bytes = np.ones(len(ranks), np.uint8)
    for k in range(1, longest):
        n_bytes += ranks >= 1 << 8 * k
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = n_bytes - 1
    fours = padded.reshape(-1, 4)
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    data = ranks.view(np.uint8).reshape(-1, 4)[:, :longest][np.arange(longest) < n_bytes[:, None]]
    known = np.array([d is not None for d in doc_ids], dtype=np.uint8)
    return b"".join([struct.pack(HEADER, MAGIC, len(ids), len(table), len(flat), len(data)), table.tobytes(),
                     np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes(), lengths.tobytes(),
                     known.tobytes(), control.tobytes(), data.tobytes()])


def decode_block(read) -> tuple[list[int | None], np.ndarray, np.ndarray] | None:
    """The next block from ``read(n_bytes)``: document ids, their lengths and all ids; None at the end."""
    head = read(struct.calcsize(HEADER))
    if not head:
        return None
    magic, n_docs, n_table, n_ids, n_data = struct.unpack(HEADER, head)
    if magic != MAGIC:
        raise ValueError("not a block of ranked token ids")
    table = np.frombuffer(read(4 * n_table), "<u4")
    doc_ids = np.frombuffer(read(8 * n_docs), "<i8").tolist()
    lengths = np.frombuffer(read(4 * n_docs), "<u4")
    known = np.frombuffer(read(n_docs), np.uint8)
    n_bytes = RANK_BYTES[np.frombuffer(read(-(-n_ids // 4)), np.uint8)].reshape(-1)[:n_ids]
    data = np.frombuffer(read(n_data), np.uint8)
    if len(data) != n_data or n_bytes.sum(dtype=np.int64) != n_data or lengths.sum(dtype=np.int64) != n_ids:
        raise ValueError("a block of ranked token ids is cut off or damaged")
    ends = np.cumsum(n_bytes, dtype=np.int64)
    starts = ends - n_bytes
    ranks = data[starts].astype(np.uint32) if n_ids else np.empty(0, np.uint32)
    for k in range(1, int(n_bytes.max(initial=1))):
        longer = np.flatnonzero(n_bytes > k)
        ranks[longer] |= data[starts[longer] + k].astype(np.uint32) << (8 * k)
    ids = table[ranks] if n_ids else ranks
    return [d if k else None for d, k in zip(doc_ids, known)], lengths, ids


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode every whole text and write the ids to ``folder`` in ascending order of document id.

    Returns the written list of files: part (their order), file, n_documents, n_tokens. A null text counts
    as an empty one, each document ends with ``end_id``, null document ids come first, repeated rows stay
    repeated, and other columns are left out. An empty table gives no files.
    """
    definition = read_definition(tokenizer)
    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))

    def write(batches):
        path, out, waiting, n_docs, n_ids = None, None, ([], []), 0, 0
        size = 0
        for part, ids in encode_batches(definition, batches, "text", end_id):
            if out is None:
                path, out = new_file(folder, ".ids")
            waiting[0].extend(part.column(0).to_pylist())
            waiting[1].extend(ids)
            size += sum(map(len, ids))
            n_docs += len(ids)
            if size >= BLOCK_IDS:
                out.write(encode_block(*waiting))
                waiting, n_ids, size = ([], []), n_ids + size, 0
        if out is not None:
            if waiting[0]:
                out.write(encode_block(*waiting))
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "file": path,
                                               "n_documents": n_docs, "n_tokens": n_ids + size}])

    files = ordered.mapInArrow(write, "part long, file string, n_documents long, n_tokens long")
    return materialize(files, f"{folder}/files.parquet")


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of written files: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    """
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("part", "file", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_file(path) as file:
                    while block := decode_block(file.read):
                        doc_ids, lengths, ids = block
                        ends = np.cumsum(lengths, dtype=np.int64)
                        bounds = pa.array(np.concatenate([[0], ends]) * 4, pa.int64())
                        binary = pa.LargeBinaryArray.from_buffers(
                            pa.large_binary(), len(doc_ids), [None, bounds.buffers()[1], pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths, pa.int64()),
                             pa.array(lengths, pa.int64()), binary.cast(pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids"])
                        start += int(ends[-1])

    return one_task_each(placed, "part").select("file", "start").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
