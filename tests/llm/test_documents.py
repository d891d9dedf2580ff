"""Near copies, fingerprints, quality and mixing on small invented texts."""

import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from ludica.llm import fingerprints, mixing, quality, shingle_join


def shingles(text, words):
    found = (text or "").lower().split()
    return {tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1)))}


def near_texts():
    """Invented texts: families of edited copies, exact copies, a line that many share, short and empty ones."""
    choose = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = " ".join(choose.choices(vocabulary, k=15))
    texts = [None, "", " \n", "one two", "One TWO", "three"]
    for _ in range(25):
        base = choose.choices(vocabulary, k=choose.randint(10, 150))
        for _ in range(choose.randint(1, 6)):
            copy = list(base)
            for _ in range(choose.randint(0, 4)):
                copy[choose.randrange(len(copy))] = choose.choice(vocabulary)
            texts.append(" ".join(copy) + (" " + shared if choose.random() < 0.5 else ""))
    return list(enumerate(texts + texts[10:14], start=100))


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, work, monkeypatch, words, percent):
    monkeypatch.setattr(shingle_join, "BLOCK_ENTRIES", 600)  # large groups are compared in blocks
    texts = near_texts()
    sets = {i: shingles(text, words) for i, text in texts}
    group = {i: i for i, _ in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as size", "'x' as content")
    got = shingle_join.linked_documents(docs, work, words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(sets[i]), group[i]) for i in sets}
    assert len(got) == len(texts)


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_similar_sizes_have_a_band_in_common(spark, percent):
    sizes = spark.range(1, 5001).select("id", shingle_join.size_bands(F.col("id"), percent).alias("bands"))
    bands = {r["id"]: set(r["bands"]) for r in sizes.collect()}
    assert all(bands[small] & bands[large] for small in bands
               for large in {small, (small + small * 100 // percent) // 2, small * 100 // percent} if large in bands)


def test_no_documents_have_no_groups(spark, work):
    assert shingle_join.linked_documents(spark.createDataFrame([], "doc_id long, text string"), work).count() == 0


def test_fingerprints_estimate_likeness(spark):
    choose = random.Random(2)
    pairs = []
    for share in (0.0, 0.5, 0.9, 1.0):
        for n in (30, 300, 3000):
            a = [f"w{choose.randrange(10**6)}" for _ in range(n)]
            pairs.append((" ".join(a), " ".join(a[:int(n * share)] + [f"v{choose.randrange(10**6)}" for _ in range(n - int(n * share))])))
    pairs += [("", None), ("a b", "a b"), ("a b", "a c"), ("a a a a a", "a a a a a a")]
    rows = spark.createDataFrame(pairs, "a string, b string").select("*", fingerprints.likeness(
        fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))).alias("near")).collect()
    for r in rows:
        a, b = shingles(r["a"], 5), shingles(r["b"], 5)
        true = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(r["near"] - true) < 0.15 and (true < 1 or r["near"] == 1)


def plain_fingerprint(text):
    def hashed(*values):
        seed = 42
        for v in values:
            seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else v, seed)
        return seed

    def integer(i, size):
        return i.to_bytes(size, "little")

    def signed(h):
        return h - (1 << 64) if h >> 63 else h

    words = (text or "").split()
    runs = [words[k:k + 5] for k in range(len(words) - 4)] if len(words) >= 5 else [[" ".join(words)]]
    bins = {}
    for h in sorted((hashed(*run) for run in runs), reverse=True):
        bins[h >> 56] = h
    digits = []
    for i in range(256):
        tries = [i] + [hashed(integer(i, 4), integer(t, 4)) % 256 for t in range(1, 9)]
        found = next((b for b in tries if b in bins), None)
        if found is None:
            found = min(bins, key=lambda b: signed(hashed(integer(i, 4), integer(b, 8))))
        digits.append(f"{bins[found] & 255:02x}")
    return "".join(digits)


def test_fingerprints_equal_a_plain_version(spark):
    choose = random.Random(3)
    texts = [None, "", "a", "a b c d e"] + [" ".join(f"w{choose.randrange(500)}" for _ in range(n))
                                            for n in (3, 6, 9, 20, 60, 150, 400, 2000, 9000)]
    docs = spark.createDataFrame([(t, "old", 1) for t in texts], "text string, fingerprint string, used int")
    made = fingerprints.fingerprint_documents(docs)
    assert made.columns == docs.columns
    assert [r["fingerprint"] for r in made.collect()] == [plain_fingerprint(t) for t in texts]
    assert fingerprints.fingerprint_documents(docs.where("false")).count() == 0


def test_quality_holds_on_unseen_texts(spark):
    choose = random.Random(4)
    words = "the of and house green walks river under often light".split()

    def text(good):
        found = choose.choices(words, k=choose.randint(3, 200))
        return " ".join(found).capitalize() + "." if good else " | ".join(found).upper() + "!!"

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0), i % 4 == 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, held_out boolean")
    measured = quality.add_statistics(docs.withColumn("statistics", F.lit("clashing name"))).cache()
    model = quality.fit(measured.where("not held_out"), "label")
    scored = quality.score_quality(measured.where("held_out"), model).collect()
    assert sum((r["score"] >= 0.7) == r["label"] for r in scored) >= 0.98 * len(scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(quality.add_statistics(odd), model).collect())
    assert quality.keep_good(docs, model, 0.7).where("label = 0").count() == 0


def test_one_class_is_enough_to_fit(spark):
    rows = quality.add_statistics(spark.createDataFrame([("same text", 1)] * 3, "text string, label int"))
    assert quality.score_quality(rows, quality.fit(rows, "label")).first()["score"] > 0.5
    with pytest.raises(ValueError):
        quality.fit(rows.where("label = 0"), "label")


def test_mix_meets_targets(spark, work):
    choose = random.Random(6)
    rows = [(i, choose.choice(["a", "b", "c", None]) if i % 3 else "hot", int(choose.lognormvariate(5, 1.5)))
            for i in range(3000)] + [(5000, "tiny", 3), (5001, "a", 0), (5002, "a", 0), (7, "b", 40), (7, "b", 40)]
    spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("copies", F.lit(9)).write.parquet(work)
    docs = spark.read.parquet(work)
    mixed = mixing.mix(docs, [5, 2, 1]).collect()
    assert len(mixed) == len(rows) and sorted(mixed) == sorted(mixing.mix(docs, [5, 2, 1]).collect())
    taken, targets, sizes = defaultdict(int), {}, defaultdict(int)
    for r in mixed:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        targets[r["source"]] = r["target"]
        sizes[r["source"]] += r["size"]
    assert targets["tiny"] == 9 and abs(sum(targets.values()) - sum(sizes.values())) < 1e-3
    weights = dict(zip(["a", "b", "c", "hot", "tiny", None], [5, 2, 1, 5, 2, 1]))
    levels = [targets[s] / weights[s] for s in targets if targets[s] < 3 * sizes[s] - 1e-6]
    assert max(levels) - min(levels) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 0.02 * targets[s] for s in targets)


def test_pareto_copies_have_fixed_sums_and_follow_chances(spark, work):
    spark.range(4000).select(F.col("id").alias("doc_id"), F.lit(1).alias("g"),
                             F.when(F.col("id") % 2 == 0, 1.2).otherwise(0.6).alias("e")).write.parquet(work)
    got = mixing.pareto_copies(spark.read.parquet(work), ["g"], "e", ["doc_id"]).collect()
    assert sum(r["copies"] for r in got) == 3600
    even = sum(r["copies"] for r in got if r["doc_id"] % 2 == 0)
    assert abs(even - 2400) < 80 and min(r["copies"] for r in got if r["doc_id"] % 2 == 0) == 1


def test_longer_documents_of_a_source_are_likelier_to_be_taken(spark, work):
    sizes = F.element_at(F.array(F.lit(20), F.lit(200), F.lit(2000)), (F.col("id") % 3 + 1).cast("int"))
    (spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 15_000, "a").otherwise("b").alias("source"),
                                sizes.cast("long").alias("size")).write.parquet(work))
    mixed = mixing.mix(spark.read.parquet(work), [3, 1])
    # Source b gives half of its words, source a one and a half times its words.
    means = {(r["source"], r["size"]): r["mean"] for r in mixed.groupBy("source", "size").agg(
        F.avg("copies").alias("mean")).collect()}
    for source, ratio in (("a", 1.5), ("b", 0.5)):
        lengths = {size: size / (size + mixing.HALFWAY_WORDS) for size in (20, 200, 2000)}
        middle = sum(size * length for size, length in lengths.items()) / 2220
        for size, length in lengths.items():
            assert abs(means[source, size] - (ratio + 0.5 * (length - middle))) < 0.03
    assert all(abs(r["taken"] / r["target"] - 1) < 0.001 for r in mixed.groupBy("source", "target").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken")).collect())


def test_mix_keeps_columns_of_any_name(spark, work):
    names = ["documents", "document", "source_no", "place", "expected", "ratio", "words", "_rank", "a.b"]
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(5).cast("long").alias(
        "size"), *[F.concat(F.lit(n), "id").alias(n) for n in names])
    docs.write.parquet(work)
    mixed = mixing.mix(spark.read.parquet(work), [1])
    assert mixed.columns == [*docs.columns, "source_size", "target", "copies"]
    assert sorted(mixed.select(*[f"`{c}`" for c in docs.columns]).collect()) == sorted(docs.collect())


def test_groups_are_ranked_in_even_parts(spark, work, monkeypatch):
    largest, rank = {}, mixing.rank_in_groups

    def watched(rows, group, part, order, size):
        largest.update({r["g"]: r["n"] for r in rows.groupBy("g", part.alias("part")).count().groupBy("g").agg(
            F.max("count").alias("n")).collect()})
        return rank(rows, group, part, order, size)

    monkeypatch.setattr(mixing, "rank_in_groups", watched)
    expected = F.element_at(F.array(*[F.lit(e) for e in (3.0, 0.0, 1.001, 0.5, 1.999)]), F.col("g"))
    spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 5 + 1).cast("int").alias("g")).withColumn(
        "e", expected).write.parquet(work)
    got = mixing.pareto_copies(spark.read.parquet(work), ["g"], "e", ["doc_id"]).groupBy("g").agg(F.sum("copies")).collect()
    assert dict(got) == {1: 12000, 2: 0, 3: 4004, 4: 2000, 5: 7996}
    assert len(largest) == 5 and max(largest.values()) < 40


def test_empty_mix(spark, work):
    spark.createDataFrame([], "doc_id long, source string, size long").write.parquet(work)
    assert mixing.mix(spark.read.parquet(work), [1]).count() == 0
