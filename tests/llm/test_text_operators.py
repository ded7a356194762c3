"""Per-document operators against plain Python on small texts, odd ones included.

All names, numbers, addresses and insults below are made up for the tests.
"""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tidewell.llm import (decontamination, language, mixing, mixture_scores, privacy, quality,
                          toxicity)

SPACE_WORDS = r"[^\x20\x09-\x0D]+"
LATIN_WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PASSAGE = "one two three four five six seven eight nine ten eleven Twelve É13"
TEXTS = [None, "", " \n\t ", "a", "x y z x y z x\ny\n x\n\n x \ty", f"before, {PASSAGE}; after",
         PASSAGE.upper(), "one two three four five six seven eight nine", "tiny item", "#$% a|b <c>",
         "a@b.c_foo@x.y 1.2.3.4.5.6.7.8 300.1.1.1 é 4111 1111-1111 1111", "+1 (234) 555-1234. +49",
         "9" * 3000 + " a" + "." * 500, "word " * 3000, "you idiot " + " ".join(f"word{i}" for i in range(60))]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string").persist()


def test_quality_measurements(docs):
    got = {r.doc_id: r for r in quality.report(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(SPACE_WORDS, text or "")
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j in range(len(words) - 2) if runs[tuple(words[j:j + 3])] > 1
                    for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(SPACE_WORDS, x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines,
                got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))
        assert got[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert not got[14].kept and got[14].n_abuse == 1


def test_only_blanks_are_trimmed(spark):
    texts = ["far off", "ff", "f", "\fone two\f", "\x0b\f\r f \t"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars) for r in quality.report(table).collect()}
    assert got == {0: (2, 6), 1: (1, 2), 2: (1, 1), 3: (2, 6), 4: (1, 1)}


def test_one_insult_in_a_long_text_is_no_verdict(spark):
    long = " ".join(f"word{i}" for i in range(400))
    table = spark.createDataFrame([(0, f"{long} trash"), (1, f"{long}{' Trash, idiot!' * 5}")],
                                  "doc_id long, text string")
    got = {r.doc_id: (r.kept, r.n_abuse) for r in quality.report(table).collect()}
    assert got == {0: (True, 1), 1: (False, 10)}


def test_toxic_terms_are_learned_in_any_language(spark):
    # Invented words stand for a language with its own insults and everyday words.
    def text(i, toxic):
        words = [f"слово{(i * 7 + k * k) % 97}" for k in range(80)]
        return " ".join(words[:40] + (["Гадкий,", "мерзкая"] if toxic else ["trash"]) + words[40:])

    rows = [(i, text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    terms = toxicity.learn(table, table.where("doc_id < 160").select("doc_id", "toxic"))
    assert {"гадкий", "мерзка", "idiot"} <= set(terms) and "trash" not in terms
    got = quality.report(table, toxic_terms=terms).where("doc_id >= 160").collect()
    assert all((r.toxicity > r.n_words) == (r.doc_id % 4 == 0) for r in got) and len(got) == 80
    assert toxicity.learn(table, table.limit(0)) == toxicity.BUILT_IN


def test_policies_and_ablation_use_the_ledger_only(docs):
    entries = quality.ledger(docs).persist()
    n = {r.rule: r for r in quality.ablation(entries, "2024-base").collect()}
    assert set(n) == set(quality.BASE)
    assert n["too_few_words"].n_failed == entries.where("n_words < 50").count()
    assert {r.doc_id for r in quality.apply_policy(entries, "2024-base").where("kept").collect()} \
        == {14}  # the insult breaks a rule of the later policy only


def test_benchmark_hits(spark, docs):
    items = [(7, PASSAGE), (7, PASSAGE), (12, "Tiny, item!"), (3, None), (4, "..."), (5, PASSAGE)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = re.findall(LATIN_WORDS, lower(text))
        for j in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[j:j + 10])].add(str(item))
    for limit in (10**6, 0):  # broadcast, and shuffled
        got = {r.doc_id: r for r in decontamination.contamination_report(
            docs, bench, max_broadcast_rows=limit).collect()}
        for i, text in enumerate(TEXTS):
            words, hit, found = re.findall(LATIN_WORDS, lower(text)), set(), set()
            for w, ids in windows.items():
                for j in range(len(words) - len(w) + 1):
                    if tuple(words[j:j + len(w)]) == w:
                        hit |= set(range(j, j + len(w)))
                        found |= ids
            digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
            assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256,
                    got[i].contaminated) == (len(words), len(hit), len(found), digest, bool(hit))
    kept = decontamination.decontaminate(docs, bench)
    assert kept.columns == docs.columns and {5, 6, 8}.isdisjoint(
        r.doc_id for r in kept.collect()) and kept.count() == len(TEXTS) - 3
    cut = {r.doc_id: r.text for r in decontamination.decontaminate(docs, bench, "spans").collect()}
    assert cut[5] == "before, after" and cut[0] is None and cut[9] == TEXTS[9]
    empty = decontamination.contamination_report(docs, bench.limit(0))
    assert empty.where("contaminated").count() == 0 and empty.count() == len(TEXTS)


def test_personal_data_spans(docs):
    got = {r.doc_id: r for r in privacy.personal_data(docs).collect()}
    assert got[10].spans == "email:0:5,email:5:13,ip:14:21,ip:22:29,card:42:61"
    assert got[11].spans == "phone:0:17" and got[0].spans == got[12].spans == ""
    assert got[10].base_sha256 == hashlib.sha256(got[10].spans.encode()).hexdigest()
    clean = {r.doc_id: r.text for r in privacy.redact(docs, privacy.personal_data(docs)).collect()}
    assert clean[11] == "[phone]. +49" and clean[0] is None and clean[4] == TEXTS[4]


def test_loose_spellings_of_personal_data_are_found(spark):
    # Made-up numbers and addresses.
    texts = [f"call +1 (5{i % 90 + 10}) 555-{1000 + i} or mail user{i}@site{i % 7}.org, from "
             f"10.{i % 200}.100.{i % 250} with 41111111111{10000 + i}" for i in range(200)]
    texts += ["call (555) 123-4567 now", "write to name [at] site.org, please",
              "on 2024-01-05 10 of 999.999.999.999 with 1234567890123456", "sit (at) home"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in privacy.personal_data(table).where("doc_id >= 200").collect()}
    assert [got[i].spans for i in range(200, 204)] == ["phone:5:19", "email:9:27", "", ""]
    assert got[200].n_phone == got[201].n_email == 0  # not certain


def test_language_of_held_out_texts(spark):
    vocabulary = {"aa": "wer das und nicht ist", "bb": "the of and that is", "cc": "los que para una"}
    rows = [(i, " ".join(v.split()[(i * k) % 4] for k in range(1, 12)), lang)
            for i in range(60) for lang, v in vocabulary.items()]
    rows += [(900, "the", None), (901, None, "aa"), (902, "12 !", "bb"), (903, "é", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(table.where("doc_id % 4 != 2"))
    out = language.identify(table, model).collect()
    right = [r.lang_pred == row[2] for r, row in zip(out, rows) if row[0] < 900 and row[0] % 4 == 2]
    assert sum(right) >= 0.95 * len(right)
    assert [r.lang_pred for r in out[-4:-1]] == ["bb", "und", "und"] and out[-1].lang_pred != "und"
    none = language.identify(table, language.fit(table.limit(0)))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_scores_count_tokens_and_prefer_known_text(docs):
    got = {r.doc_id: r for r in mixture_scores.score_texts(docs, folds=5, held_out=1).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[i].n_tokens == len(re.findall(SPACE_WORDS, text or "")) + 1
        assert got[i].score < 0 and got[i].base_score < 0
    tokens = {i: re.findall(SPACE_WORDS, lower(t)) + [None] for i, t in enumerate(TEXTS)}
    seen = collections.Counter(w for i, g in got.items() if not g.held_out for w in tokens[i])
    total = sum(seen.values())
    for i, g in got.items():
        assert g.held_out == (zlib.crc32(str(i).encode()) % 5 == 1)
        assert (g.train_tokens, g.n_known) == (total, sum(w in seen for w in tokens[i]))
        assert g.base_score == pytest.approx(sum(math.log10(
            (seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in tokens[i]))
        assert g.bits_per_byte == pytest.approx(
            -g.score * math.log2(10) / (len((TEXTS[i] or "").encode()) + 1))


def test_scores_depend_on_the_order_of_words(spark):
    pick = random.Random(8)
    after = {f"w{i}": [f"w{pick.randrange(300)}" for _ in range(3)] for i in range(300)}

    def text(size):
        words = ["w0"]
        while len(words) < size:
            words.append(pick.choice(after[words[-1]]))
        return words

    texts = [text(120) for _ in range(900)]
    mixed = [pick.sample(t, len(t)) for t in texts]
    held_out = [i for i in range(900) if zlib.crc32(str(i).encode()) % 10 == 0]
    # The held-out texts come twice under one id: as they are, and in random order.
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(i, " ".join(mixed[i])) for i in held_out]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = mixture_scores.score_texts(docs).where("held_out").groupBy("doc_id").agg(
        F.count("score").alias("n"), F.max("score").alias("high"), F.min("score").alias("low"),
        F.max("base_score").alias("base")).collect()
    assert {r.doc_id for r in out} == set(held_out) and {r.n for r in out} == {2}
    assert all(r.high > r.low + 20 and r.high > r.base + 50 for r in out)


def test_scores_of_empty_tables_and_without_training(spark):
    docs = spark.createDataFrame([(i, "a b") for i in range(3)], "doc_id long, text string")
    assert mixture_scores.score_texts(docs.limit(0)).count() == 0
    only = mixture_scores.score_texts(docs, folds=1).collect()
    assert len(only) == 3 and {(r.n_known, r.train_tokens) for r in only} == {(0, 0)}
    assert all(r.score < 0 for r in only)


def test_rates_meet_the_targets(spark):
    rows = [(i, ("good fine words " if i % 4 else "junk ### spam ") * (5 + i % 7)) for i in range(200)]
    table = spark.createDataFrame(rows + [(500, None), (501, "")], "doc_id long, text string")
    labels = table.select("doc_id", F.expr(
        "case when doc_id >= 500 then null when doc_id % 4 = 0 then 'junk' else 'good' end")
        .alias("domain"))
    out = mixing.mix(table, labels.where("doc_id < 100"), {"good": 0.9, "junk": 0.1}).persist()
    total = out.agg(F.sum("n_tokens")).first()[0]
    good = out.agg(F.sum(F.expr("n_tokens * rate * membership['good']"))).first()[0]
    assert out.count() == 202 and abs(good / total - 0.9) < 1e-3
    assert out.where("rate < 0").count() == 0
    right = out.where("doc_id between 100 and 199 and (membership['junk'] > 0.5) = (doc_id % 4 = 0)")
    assert right.count() >= 95
    even = mixing.mix(table, labels.limit(0), {"good": 0.9, "junk": 0.1})
    assert {r.rate for r in even.collect()} == {1.0}
