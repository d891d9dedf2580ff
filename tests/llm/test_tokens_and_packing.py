"""Token ids, token files, length histograms and packing against the tokenizer itself and plain Python."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ludica.llm import packing, token_files, token_lengths
from ludica.llm.tokens import TextEncoder, encoded_lengths, read_definition, tokenizer_file

TEXTS = [(3, "Hello, it's 12 o'clock."), (1, None), (2, ""), (7, "word " * 3000), (5, "naïve — 中文 ½ <|endoftext|>"),
         (9, "tie"), (9, "tie"), (None, "no id")]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    path = tokenizer_file(request.param)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return path, lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def docs(spark, rows=TEXTS):
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as length", "'x' as sequence_id")


def test_pieces_give_the_ids_of_whole_texts(vocabulary):
    path, encode = vocabulary
    encoder, choose = TextEncoder(read_definition(path)), random.Random(3)
    parts = [*"ab Z1²½é\xa0　\n\t.'_-<|>ßΣİ中́\x1c", "'s", "'ll", "<|endoftext|>", "  "]
    for _ in range(5000):
        text = "".join(choose.choices(parts, k=choose.randint(0, 30)))
        assert encoder.encode(text).tolist() == encode(text)


def test_files_hold_all_documents_in_order(spark, work, vocabulary):
    path, encode = vocabulary
    files = token_files.write_token_files(docs(spark), work, path, end_id=1)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    want, start = [], 0
    for doc_id, text in sorted(TEXTS, key=lambda t: (t[0] is not None, t[0] or 0)):
        ids = [*encode(text), 1]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert [(r["doc_id"], r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows] == want


def test_block_round_trip_with_long_ranks():
    ids = [np.arange(70_000, dtype=np.uint32), np.array([5, 5, 4_000_000], np.uint32), np.empty(0, np.uint32)]
    block = token_files.encode_block([1, None, 2], ids)
    at = [0]

    def read(n):
        at[0] += n
        return block[at[0] - n:at[0]]

    doc_ids, lengths, flat = token_files.decode_block(read)
    assert doc_ids == [1, None, 2] and lengths.tolist() == [70_000, 3, 0]
    assert (flat == np.concatenate(ids)).all() and token_files.decode_block(read) is None


def test_damaged_block_is_refused():
    block = token_files.encode_block([1], [np.arange(10, dtype=np.uint32)])
    import io
    with pytest.raises(ValueError):
        token_files.decode_block(io.BytesIO(block[:-1]).read)


def test_every_id_is_packed_once(spark, work, vocabulary):
    path, encode = vocabulary
    pieces = packing.cut_documents(docs(spark), path, end_id=0, capacity=64)
    pieces.write.parquet(f"{work}/pieces")
    sequences, texts = defaultdict(list), defaultdict(int)
    for r in packing.pack(spark.read.parquet(f"{work}/pieces"), capacity=64).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        texts[r["doc_id"]] += r["length"]
        if r["doc_id"] == 3:
            assert np.frombuffer(r["ids"], "<u4").tolist() == [*encode(TEXTS[0][1]), 0][r["start"]:r["start"] + 64]
    want = defaultdict(int)
    for doc_id, text in TEXTS:
        want[doc_id] += len(encode(text)) + 1
    assert texts == want
    for content in sequences.values():
        ends = [0]
        for offset, length in sorted(content):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64


def test_shortest_pack_first_fills_sequences():
    choose = random.Random(1)
    histogram = {length: choose.randint(1, 10_000) for length in range(1, 1025)}
    placed = packing.shortest_pack_first(histogram, 1024)
    tokens = sum(length * n for length, n in histogram.items())
    n_sequences = max(first + count for _, _, first, _, count in placed)
    assert sum(length * count for length, _, _, _, count in placed) == tokens
    assert tokens / (n_sequences * 1024) > 0.97 and len(placed) < 20_000


def test_histogram_answers_every_limit(spark, vocabulary):
    path, encode = vocabulary
    lengths = sorted(len(encode(text)) for _, text in TEXTS)
    histogram = token_lengths.length_histogram(encoded_lengths(docs(spark), path)).cache()
    for r in histogram.collect():
        limit = r["n_tokens"]
        assert r["n_documents"] == lengths.count(limit)
        assert r["documents_above"] == sum(n > limit for n in lengths)
        assert r["tokens_above"] == sum(n for n in lengths if n > limit)
        assert r["truncated_tokens"] == sum(min(n, limit) for n in lengths)
    assert token_lengths.truncated_total(histogram, 6).first()[0] == sum(min(n, 6) for n in lengths)
    assert token_lengths.length_quantiles(histogram, [0.5, 1.0]).first()[:] == (lengths[3], lengths[-1])


def test_empty_tables(spark, work, vocabulary):
    none = docs(spark, [])
    files = token_files.write_token_files(none, f"{work}/none", vocabulary[0], end_id=1)
    assert token_files.read_token_files(files).count() == 0
    pieces = packing.cut_documents(none, vocabulary[0], end_id=0)
    assert packing.pack(pieces).count() == 0
    assert token_lengths.length_histogram(encoded_lengths(none, vocabulary[0])).count() == 0
