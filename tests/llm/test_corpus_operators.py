"""Operators that compare documents, against brute force on small made-up corpora."""

import base64
import collections
import hashlib
import random
import re

import corpus_pipeline
from tidewell.llm import lines, near_duplicates, repeated_passages, warc
from tidewell.llm.storage import scratch_path

ODD = [(900, None), (901, ""), (902, " \n"), (903, "a"), (904, "A "), (905, "é" * 100),
       (906, "ab" * 400), (907, "word " * 2000)]


def made_up(count, seed, edit):
    pick = random.Random(seed)
    base = [[f"w{pick.randrange(400)}" for _ in range(n)] for n in (120, 60, 15)]
    rows = []
    for i in range(count):
        words = list(pick.choice(base))
        for _ in range(pick.choice([0, 0, 1, 2, 4])):
            words[pick.randrange(len(words))] = edit(pick)
        rows.append((i, " ".join(words[:len(words) // 2]) + "\n" + " ".join(words[len(words) // 2:])))
    return rows + ODD


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_near_duplicate_groups(spark):
    rows = made_up(80, 1, lambda p: f"e{p.randrange(10**6)}")
    sets, parent = {}, {i: i for i, _ in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = near_duplicates.near_duplicate_groups(table(spark, rows), 3, 90).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), root(i)) for i in sets}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        new = [i]
        for j, d in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return row[-1]


def test_edit_distance():
    pick = random.Random(2)
    for _ in range(3000):
        a, b = ("".join(pick.choices("abé", k=pick.randrange(9))) for _ in range(2))
        limit = pick.randrange(4)
        assert lines.within_edits(a, b, limit) == (distance(a, b) <= limit)


def test_lines_near_an_earlier_one_are_cut(spark):
    def near(a, b):
        if min(len(a), len(b)) >= 30 and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2:
            return True
        a, b = a.split(), b.split()
        return min(len(a), len(b)) >= 10 and abs(len(a) - len(b)) <= 1 and distance(a, b) <= 1

    rows = made_up(25, 3, lambda p: p.choice(["w1x", "w1y", "w1z", "elsewhere", "two words", ""]))
    seen, want = [], {}
    for i, text in rows:
        kept = []
        for line in [] if text is None else text.split("\n"):
            repeat = any(line == s or near(line, s) for s in seen)
            if not line.strip() or not repeat:
                kept.append(line)
            if line.strip():
                seen.append(line)
        want[i] = None if text is None else "\n".join(kept)
    out = lines.deduplicate_lines(table(spark, rows))
    assert {r.doc_id: r.text for r in out.collect()} == want


def test_one_other_word_in_a_long_line(spark):
    words = [f"word{i}" for i in range(40)]
    changed = [words[:i] + new + words[i + 1:] for i, new in
               ((0, ["replacement"]), (19, []), (39, ["something", "word39"]), (20, ["x" * 500]))]
    two = ["first"] + words[1:30] + ["another"] + words[31:]
    rows = [(i, " ".join(w), "x") for i, w in enumerate([words, *changed, two, words[:9],
                                                         ["replacement"] + words[1:9]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines_equal string")
    out = lines.deduplicate_lines(docs)
    assert {r.doc_id for r in out.collect() if r.text} == {0, 5, 6, 7}
    assert out.columns == ["doc_id", "text", "lines_equal", "lines_near"]


def test_repeated_passages_are_cut_everywhere(spark):
    rows = made_up(20, 4, lambda p: f"e{p.randrange(10**6)}")
    raw = {i: (t or "").encode() for i, t in rows}
    seen = collections.Counter(b[j:j + 200] for b in raw.values() for j in range(len(b) - 199))
    for hot_group in (10_000, 2):
        out = repeated_passages.cut_repeats(table(spark, rows), 200, hot_group).collect()
        assert len(out) == len(rows)
        for r in out:
            text = raw[r.doc_id]
            cut = bytearray(len(text))
            for j in range(len(text) - 199):
                if seen[text[j:j + 200]] > 1:
                    cut[j:j + 200] = b"\x01" * 200
            assert bytes(r.kept) == bytes(c for c, x in zip(text, cut) if not x)
            assert len(r.spans) == len(re.findall(b"\x01+", bytes(cut)))


def test_archives_round_trip(spark):
    pages = [(1, "http://a/\r\nb", None), (2, None, ""), (3, "u", "WARC/1.1\r\n\r\nx"),
             (4, "u", "WARC/1.1\r\n\r\nx"), (5, "é", "é\r\n\r\n\x00")]
    path = scratch_path(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path))
    assert captures.where("request is null or size(metadata) != 1").count() == 0
    got = {r.page_id: r for r in warc.capture_report(captures).collect()}
    for page, _, html in pages:
        body = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(body), digest)
    assert {p: r.refers_to for p, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}


def test_empty_tables(spark):
    none = table(spark, ODD).limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert lines.deduplicate_lines(none).count() == 0
    assert repeated_passages.cut_repeats(none).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    pick = random.Random(6)
    clean = [(i, "\n".join(" ".join(f"w{pick.randrange(9999)}" for _ in range(12))
                           for _ in range(8)), "x", 7) for i in range(30)]
    leak = " ".join(f"q{i}" for i in range(12))
    bad = [(50, clean[0][1], "copy", 7), (51, "short", "x", 7), (52, None, None, None),
           (53, clean[1][1].replace("w", "v") + " " + leak, "leak", 7)]
    folder = scratch_path(spark, "test-pipeline")
    schema = "doc_id long, text string, words string, n_chars long"
    spark.createDataFrame(clean + bad, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns[:4] == ["doc_id", "text", "words", "n_chars"]
    assert {r.doc_id for r in out.collect()} == {i for i, *_ in clean}
