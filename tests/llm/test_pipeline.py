"""The whole pipeline on a small invented corpus.  Its insults and credentials are made up for the test."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp):
    rng = random.Random(8)
    parts = ["ta", "ri", "mo", "ne", "su", "la", "ki", "do", "vu", "pe"]
    prose = lambda n: " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))
    items = [(i, prose(40)) for i in range(5)]
    texts = {i: prose(rng.randint(50, 300)) for i in range(400)}
    toxic = {i for i in range(400) if i % 4 == 0}
    for i in toxic:
        words = texts[i].split()
        for _ in range(5):
            words.insert(rng.randrange(len(words)), rng.choice(["graxta", "vompri", "graxsu"]))
        texts[i] = " ".join(words)
    leaked, copies = {1: 0, 5: 3}, {402: 2, 403: 3, 404: 3}
    for i, item in leaked.items():
        texts[i] = f"{texts[i]} {items[item][1]}. {prose(30)}"
    texts[7] += " password=Zx81hh20KQ1"
    texts |= {i: texts[of] for i, of in copies.items()}
    texts |= {410: "", 411: None}
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(400)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp}/labels.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp}/benchmark.parquet")

    kept, stages = docs, {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept, tmp).write.parquet(f"{tmp}/stage{k}")
        kept = spark.read.parquet(f"{tmp}/stage{k}")
        stages[name] = {r.doc_id: r.text for r in kept.collect()}
        assert kept.columns[:5] == docs.columns
    assert not toxic & stages["toxicity"].keys() and len(stages["toxicity"]) >= 300
    assert stages["toxicity"].keys() - stages["near_duplicates"].keys() == {402, 403, 404, 411}
    assert stages["near_duplicates"].keys() - stages["decontamination"].keys() == set(leaked)
    assert stages["secrets"].keys() == stages["decontamination"].keys() and stages["secrets"][7].endswith("password=[secret]")
    assert stages["mixing"].keys() <= stages["secrets"].keys()


def test_run_returns_the_mix(spark, tmp):
    spark.createDataFrame([(i, f"w{i} x y z", "en", "a", 4) for i in range(6)], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, tmp).collect()
    assert sum(len(r.text.split()) for r in rows) == 36 and all(r.n_chars == len(r.text) for r in rows)
