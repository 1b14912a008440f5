"""The corpus pipeline from end to end. All documents are made up for the test."""

import random

import corpus_pipeline


def write(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] % 5 != 0), 0) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_good_documents_arrive_once_each_in_packed_sequences(spark, tmp_path):
    rng = random.Random(5)
    good, bad = (["".join(rng.choices(letters, k=6)) for _ in range(80)] for letters in ("abcdefgh", "stuvwxyz"))
    rows = [(i, " ".join(rng.choices(good if i % 5 else bad, k=60)), "en", rng.choice("ab"), 1) for i in range(1, 400)]
    copies = [(1000 + i, rows[7 * i][1] + " ", "en", "a", 1) for i in range(20)]
    write(spark, tmp_path, [*rows, *copies, (None, None, None, None, None), (2001, "", "en", "a", 0)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id for r in docs.collect()}
    kept = {i for i in left["quality classifier"] if i and i < 400}
    assert len(kept & {i for i in range(1, 400) if i % 5}) > 300 and len([i for i in kept if i % 5 == 0]) < 8
    texts = [r.text.strip() for r in docs.where("text is not null").collect()]
    assert len(texts) == len(set(texts))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed if r.doc_id} <= left["SimHash near-dedup"] and len(packed) > 200


def test_empty_tables_give_no_sequences(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
