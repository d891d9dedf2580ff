"""Web archives, chat formatting and neighbour search: round trips and brute force on invented rows."""

import io
import struct

import numpy as np
import zstandard
from pyspark.sql import functions as F

from ludica.llm import chat, neighbours, web_archive


def test_pages_come_back_from_archives(spark, work):
    pages = [(1, "http://a.example/ü\n", "<p>é</p>"), (2, None, "same"), (5, "u", "same"), (3, "u", "same"),
             (4, "u", None), (6, "u", ""), (None, "u", "same"), (8, "u", "x" * 300_000)]
    files = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), work)
    got = {r["record_id"]: r for r in web_archive.read_archives(files).collect()}
    assert len(got) == len(pages) and all(r["problem"] is None for r in got.values())
    for page_id, _, html in pages:
        payload = (html or "").encode()
        r = got[f"<urn:page:{'' if page_id is None else page_id}>"]
        latest = {b"same": 5, b"": 6}.get(payload, page_id)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), web_archive.base32_sha1(payload))
        assert (r["record_type"], r["refers_to"]) == (
            ("response", None) if latest == page_id else ("revisit", f"<urn:page:{latest}>"))
        assert bytes(r["payload"]) == (payload if latest == page_id else b"")


def test_small_payloads_are_never_revisits(spark, work):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    read = web_archive.read_archives(web_archive.write_archives(pages, work, least_revisit_bytes=3))
    assert {r["record_type"] for r in read.collect()} == {"response"}
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), f"{work}/none")).count() == 0


def test_damaged_records_are_reported():
    good = web_archive.page_record(1, "u", b"text", None, False, "2020-01-01T00:00:00Z")
    assert web_archive.parse_record(good)["problem"] is None
    # deliberately corrupted copies of the record
    for bad in (b"junk", good[:-5], good.replace(b"text", b"tExt"), good.replace(b"WARC-Date", b"Other")):
        assert web_archive.parse_record(bad)["problem"]
    frame = zstandard.compress(good)
    frames = list(web_archive.read_frames(io.BytesIO(frame + frame[:20])))
    assert frames[0] == (good, None) and frames[1][1]
    stored = struct.pack("<II", web_archive.DICTIONARY_FRAME, 16) + b"raw content here"
    packed = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(b"raw content here")).compress(good)
    assert [r for r, _ in web_archive.read_frames(io.BytesIO(stored + packed))] == [good]


def test_records_after_a_damaged_frame_are_read(monkeypatch):
    records = [web_archive.page_record(i, "u", bytes(range(256)) * i, None, False, "2020-01-01T00:00:00Z") for i in (1, 2, 3)]
    first, second, third = map(zstandard.compress, records)
    # deliberately corrupted frames: cut short, with a wrong block header, and without a start
    for bad in (second[:40], second[:6] + b"\xff" * 6 + second[12:], second[4:]):
        for size in (5, 1 << 16):
            monkeypatch.setattr(web_archive, "READ_BYTES", size)
            frames = list(web_archive.read_frames(io.BytesIO(first + bad + third)))
            assert [r for r, problem in frames if not problem] == [records[0], records[2]]
            assert len(frames) == 3


def test_conversations_can_be_read_back(spark):
    # made-up turns, some of which imitate the template's markers
    turns = [(1, 2, "assistant", "b|"), (1, 1, "user", "<|end|>\\"), (1, 3, "assistant", "<|begin user|>"),
             (1, 4, "user", None), (2, 1, None, "x"), (2, 1, None, "x"), (3, 1, "assistant", ""), (None, 1, "a|>\\", "é\n"),
             (1, 5, "assistant", "last")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    got = {r["conv_id"]: r for r in chat.read_conversations(chat.format_conversations(rows)).collect()}
    for conv_id in {t[0] for t in turns}:
        want = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv_id)
        assert [(t["role"], t["text"]) for t in got[conv_id]["turns"]] == [t[1:] for t in want]
        assert got[conv_id]["learned"] == "".join(text for _, role, text in want if role == "assistant")
    formatted = chat.format_conversations(rows.where("conv_id = 1")).first()["formatted"]
    assert formatted.count("<|begin assistant|>") == 2 and formatted.count("<|more|>") == 1
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_neighbours_match_brute_force(spark, work, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 300)  # crowded buckets are searched in blocks
    random = np.random.default_rng(1)
    vectors = random.standard_normal((1500, 16)) + 4 * random.standard_normal((12, 16))[random.integers(0, 12, 1500)]
    vectors[:400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] * 16), (2400, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit(1))
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0, work).collect()
    hits = 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        distance[query] = np.inf
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r[0] for r in got] == list(range(1, 11)) and all(abs(distance[i] - s) < 1e-12 for _, i, s in got)
        hits += len({i for _, i, _ in got} & set(np.lexsort((np.arange(1500), distance))[:10].tolist()))
    assert len(found) == 150 and hits >= 0.9 * 150


def test_few_vectors_are_all_found(spark, work):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-50.0, 1.0]), (2, [90.0, 9.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") == 0, f"{work}/a").collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1), (2, 2)]
    assert neighbours.nearest_neighbours(rows.limit(0), F.lit(True), f"{work}/b").count() == 0


def test_repeated_rows_take_one_place(spark, work):
    random = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(random.standard_normal((30, 4)))]
    rows = rows * 2 + [(30, rows[0][1])] * 50 + [(29, rows[0][1])]  # 29 has two vectors, the nearer one counts
    want = {}
    for i, v in rows:
        if i:
            want[i] = min(want.get(i, np.inf), float(np.linalg.norm(np.subtract(v, rows[0][1]))))
    nearest = sorted(want, key=lambda i: (want[i], i))
    # In the first table the cells hold everything, in the second one too little, so all rows are compared.
    for name, table, width in (("wide", rows, 1e3), ("few", [r for r in rows if r[0] < 12], 1e-6)):
        found = neighbours.nearest_neighbours(spark.createDataFrame(table, "vec_id long, embedding array<double>"),
                                              F.col("vec_id") == 0, f"{work}/{name}", width=width).collect()
        ids = {i for i, _ in table}
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"])] == [i for i in nearest if i in ids][:10]
