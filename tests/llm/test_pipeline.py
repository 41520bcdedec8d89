"""All stages of the corpus pipeline in a row, on rows that each stage has something to do with."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_drops_the_others(spark, tmp_path):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("ba", "do", "ke", "mi", "su", "ta") for b in ("ran", "lis", "mon", "ter", "vek", "pol", "gu")]

    def prose(n):
        return " ".join(rng.choice(words) + ("." if i % 9 == 8 else "") for i in range(n)).capitalize()

    def junk(n):  # made-up junk: digits and symbols instead of sentences
        return " ".join(rng.choice(["$$$", "@@", "CLICK", "!!!", "0000", "###"]) for _ in range(n))

    item = prose(60)
    texts = {i: prose(200) for i in range(60)} | {100 + i: junk(200) for i in range(60)}
    texts |= {200: texts[0], 201: texts[1] + " one more word", 202: prose(80) + " " + item + " " + prose(80), 203: None, 204: ""}
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i < 100), 0) for i in texts if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage-{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage-{number}")
        left[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    clean = set(range(2, 60))
    assert clean <= left["quality"] and not left["quality"] & set(range(100, 160))
    assert left["quality"] - left["exact duplicates"] == {0, 203}  # of equal texts the largest id stays; null counts as empty
    assert left["exact duplicates"] - left["near duplicates"] == {201}  # of similar ones the smallest
    assert left["near duplicates"] - left["benchmark texts"] == {202}
    assert left["source mix"] <= left["benchmark texts"]
    assert corpus_pipeline.run(spark, str(tmp_path)).columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
