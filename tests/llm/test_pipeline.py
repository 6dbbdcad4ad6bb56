"""The stages from raw documents to shards, on a small folder of made-up documents."""

import random

import corpus_pipeline


def test_stages_reject_what_they_should_and_keep_the_rest(spark, scratch, monkeypatch):
    pick = random.Random(11)
    words = ["".join(pick.choices("abdeiklmnoprstu", k=pick.randint(3, 8))) for _ in range(900)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    clean = {i: text(pick.randint(30, 90)) for i in range(150)}
    # Made-up insults.
    toxic = {200 + i: f"{text(15)} {pick.choice(['zwurgle', 'quaxxhead'])} {text(15)}" for i in range(40)}
    copies = {300 + i: clean[i] for i in range(5)} | {310 + i: f"{clean[i]} {text(1)}" for i in range(5, 10)}
    question = text(20)
    leaked = {400: f"{text(30)} {question} {text(30)}"}
    texts = clean | toxic | copies | leaked | {500: None, 501: ""}
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x") for i, t in texts.items()]
    # The column shard has the name of one that the last stage adds.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, shard string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in [*clean, *toxic] if i % 4]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    monkeypatch.setattr(corpus_pipeline, "unique_subdir", lambda session, name: f"{scratch}/{name}")
    result = corpus_pipeline.run(spark, scratch)
    after = {name: spark.read.parquet(f"{scratch}/corpus/{name}") for name, _ in corpus_pipeline.STAGES}
    ids = {name: [r.doc_id for r in kept.select("doc_id").collect()] for name, kept in after.items()}

    assert sorted(ids["toxicity"]) == sorted(set(texts) - set(toxic))
    single = set(ids["near_duplicates"])
    assert len(ids["near_duplicates"]) == len(single) and single | set(copies) | set(range(10)) | {500, 501} == set(ids["toxicity"])
    assert all((i in single) != (i + (300 if i < 5 else 310) in single) for i in range(10))
    assert set(ids["decontamination"]) == single - {400}
    assert set(ids["mixing"]) <= single and all(ids["mixing"].count(i) <= 2 for i in single)
    for name in ("toxicity", "near_duplicates", "decontamination", "mixing"):
        assert after[name].columns == corpus_pipeline.COLUMNS
    shards = {(r.doc_id, r.shard) for r in result.collect()}
    assert len(shards) == len(set(ids["mixing"])) and {shard for _, shard in shards} <= set(range(40))
