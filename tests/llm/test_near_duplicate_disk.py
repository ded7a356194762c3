"""Stored steps free their shuffle files, and documents that stay are not shuffled."""

import random

from tidewell.llm import near_duplicates, storage


def test_a_stored_step_restores_the_setting_that_frees_its_shuffle_files(spark):
    before = spark.conf.get(storage.FREE_SHUFFLES, "false")
    out = storage.stored(spark.range(100).repartition(4, "id"), "test-step")
    assert out.count() == 100
    assert spark.conf.get(storage.FREE_SHUFFLES) == before


def test_documents_that_stay_are_not_shuffled(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(20)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(20, texts[4]), (21, texts[4] + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.keep_one_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_only_texts_of_chosen_documents_reach_the_join(spark):
    rows = [(i, f"text {i}") for i in range(200)] + [(None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    chosen = spark.createDataFrame([(7, 70), (150, -1)], "doc_id long, node long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = near_duplicates.texts_of(docs, chosen)
        assert sorted(map(tuple, texts.collect())) == [(-1, "text 150"), (70, "text 7")]
        plan = texts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    final = plan.split("Initial Plan")[0]
    assert final.index("SortMergeJoin") < final.index("Exchange") < final.index("MapInArrow")
