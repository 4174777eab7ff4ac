"""The corpus pipeline over a small folder of tables.  All texts are made up for the test."""

import random

import corpus_pipeline
from lapwise.llm.shared import stored

SYLLABLES = ["ba", "de", "fi", "ko", "lu", "ma", "ne", "pi", "ro", "su", "ta", "ve"]


def test_every_stage_does_its_work(spark, tmp_path):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n))
    clean = {i: text(60) for i in range(40)}
    item, line = text(40), text(12)
    docs = clean | {100: "too short", 101: None, 102: "", 103: "one two three " * 30, 200: f"other {clean[3]}", 300: f"{text(20)} {item} {text(20)}",
                    400: f"{text(40)}\n{line}\n{text(30)}", 401: f"{text(40)}\n{line}\n{text(30)}"}
    rows = [(i, t, "s") for i, t in docs.items()] + [(5, clean[5], "s")]
    for name, data, schema in (("documents", rows, "doc_id long, text string, count string"), ("benchmark", [(1, item), (2, None)], "item_id long, text string"),
                               ("labels", [], "doc_id long, quality int, toxic int")):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    left, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        left = stored(stage(spark, left, str(tmp_path)), "stage")
        kept[name] = left.collect()
    ids = {name: sorted(r.doc_id for r in rows) for name, rows in kept.items()}
    good = sorted([*clean, 5, 200, 300, 400, 401])
    assert ids["quality rules"] == good
    assert sum(line in r.text for r in kept["line dedup"]) == 1 and set(ids["line dedup"]) == set(good)
    final = sorted(set(good) - {200, 300})
    assert ids["near duplicates"] == sorted([*final, 300]) and ids["benchmark decontamination"] == final
    assert set(ids["packing"]) == set(final)
    assert all(r.asDict().keys() == {"doc_id", "text", "count"} for r in kept["benchmark decontamination"])


def test_pipeline_without_documents(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, n_chars int"), ("benchmark", "item_id long, text string"), ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
