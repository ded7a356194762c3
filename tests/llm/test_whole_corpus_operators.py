"""Manifest, spelling groups and shards against plain Python. All texts are made up for the tests."""

import collections
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tidewell.llm import manifest, shards, spelling

FIELDS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The top digest and each node's siblings, by lists."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for k, p in enumerate(at):
            proofs[k].append(("".join(runs[p // 16][:p % 16]), "".join(runs[p // 16][p % 16 + 1:])))
            at[k] = p // 16
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], proofs


def documents(spark, rows):
    return spark.createDataFrame([(*r, 0) for r in rows],
                                 "doc_id long, source string, text string, position int")


def build(docs):
    return manifest.manifest(docs.withColumn("leaf", manifest.leaf_digest(*FIELDS)), "source",
                             ["doc_id"])


def test_manifest_equals_a_tree_of_lists(spark):
    sizes = {None: 17, "": 1, "a": 300, "ä": 16, "b": 2}
    rows = [(i, source, None if i % 7 == 0 else "" if i % 7 == 1 else f"Text {i} é")
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    order = random.Random(1).sample(rows, len(rows))
    got = {r.doc_id: r for r in build(documents(spark, order)).withColumn(
        "folded", manifest.folded("leaf")).withColumn("digest", manifest.proof_digest()).collect()}
    assert len(got) == len(rows)
    tops = {s: climb([leaf(r) for r in rows if r[1] == s]) for s in sizes}
    ordered = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    root, upper = climb([tops[s][0] for s in ordered])
    for source in sizes:
        for row, proof in zip([r for r in rows if r[1] == source], tops[source][1]):
            whole = proof + upper[ordered.index(source)]
            have = got[row[0]]
            assert (have.leaf, have.subroot, have.root) == (leaf(row), tops[source][0], root)
            assert [tuple(p) for p in have.proof] == whole
            assert have.folded == root and have.digest == sha("".join(a + b for a, b in whole))


def test_manifest_detects_a_changed_row(spark):
    got = build(documents(spark, [(i, "s", f"text {i}") for i in range(40)]))
    changed = got.withColumn("other", F.when(F.col("doc_id") == 3, manifest.leaf_digest(
        "doc_id", "source", F.lit("text 4"))).otherwise(F.col("leaf")))
    wrong = changed.where(manifest.folded("other") != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [3]


def test_manifest_of_repeated_rows_one_row_and_none(spark):
    twice = build(documents(spark, [(1, "s", "x"), (1, "s", "x"), (1, "s", None)])).collect()
    assert len(twice) == 3 and len({r.root for r in twice}) == 1
    one = build(documents(spark, [(1, None, None)])).first()
    assert one.root == one.leaf == one.subroot and one.proof == []
    assert build(documents(spark, [])).count() == 0


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_groups(texts, drop_every):
    n = collections.Counter()
    for doc, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc}:{word}".encode())
            if drop_every and h % drop_every == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            n[word] += 1
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near_of = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for word, others in near_of.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[word] = best if best and n[best] >= 2 * n[word] else None

    def root(word):
        return word if form[word] is None else root(form[word])
    return {w: (form[w], root(w), n[w], len(near_of[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("small", [False, True])
def test_spelling_groups_equal_all_pairs(spark, monkeypatch, small):
    if small:  # many blocks, and trees from a sample of a few words
        monkeypatch.setattr(spelling, "BLOCK_LETTERS", 60)
        monkeypatch.setattr(spelling, "SAMPLE", 100)
    rng = random.Random(7)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 7))) for _ in range(150)]
    words += ["Ärger", "ärger", "ÀÿÖ×x", "z" * 400, "z" * 401, "naïveté"]
    texts = [(i, " ".join(rng.choice(words[:1 + i * 3]) for _ in range(80)) + "1" + words[-i % 6 - 1])
             for i in range(60)]
    texts += [(100, None), (101, ""), (102, "... 12 ab"), (103, texts[5][1]), (103, texts[5][1])]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, n int")
    for drop_every in (None, 5):
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
               for r in spelling.spelling_variants(docs, drop_every=drop_every).collect()}
        assert got == expected_groups(texts, drop_every)


def test_the_search_misses_no_pair_in_reach(monkeypatch):
    monkeypatch.setattr(spelling, "LEAF_PAIRS", 4)
    rng = random.Random(5)
    for grown in (0, 1):
        a, b = (["".join(rng.choice("abcé") for _ in range(n)) for _ in range(200)]
                for n in (6, 6 + grown))
        counts = [spelling.letter_counts(spelling.spell(x)) for x in (a, b)]
        pairs = [(int(i), int(j)) for x, y in spelling.in_reach(*counts, grown) for i, j in zip(x, y)]
        assert len(pairs) == len(set(pairs)) < 40_000
        assert {(i, j) for i in range(200) for j in range(200) if near(a[i], b[j])} <= set(pairs)


def test_spelling_of_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "short words")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.where("doc_id > 2")).count() == 0


def shard(docs, **options):
    return shards.assign_shards(docs, shards.text_size(), F.col("text"), **options).toPandas()


def check_shards(got, n_shards):
    assert set(got["shard"]) <= set(range(n_shards))
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(3)
    texts = ["x" * rng.randint(0, 900) + str(i // 3) for i in range(3000)] + ["long" * 20_000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, shard_of string")
    got = shard(docs)
    check_shards(got, 8)
    assert sorted(got["doc_id"]) == list(range(len(texts)))
    size = got["text"].str.len().add(1).groupby(got["shard"]).sum()
    assert size.max() - size.min() < 0.01 * size.mean()
    assert (got.groupby("text")["shard"].nunique() == 1).all()


def test_a_group_larger_than_a_shard_is_divided(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 2 == 0, F.lit("copy " * 9)).otherwise(F.col("id").cast("string")).alias("text"))
    got = shard(docs)
    check_shards(got, 8)
    size = got["text"].str.len().add(1).groupby(got["shard"]).sum()
    assert len(size) == 8 and size.max() < 1.15 * size.mean()


def test_shards_of_odd_tables(spark):
    schema = "doc_id long, text string"
    got = shard(spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "é")], schema), shards=3)
    check_shards(got, 3)
    assert len(got) == 4
    assert shard(spark.createDataFrame([], schema)).empty


def test_written_shards_hold_every_document(spark, tmp_path):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), F.col("id")
                                                                        .cast("int")).alias("text"))
    shards.write_shards(docs, str(tmp_path / "shards"), shards=4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.select("shard").distinct().count() == 4
    assert back.select("doc_id", "text").exceptAll(docs).isEmpty() and back.count() == 100
