"""The whole corpus pipeline over small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_keeps_clean_documents(spark, sentences, tmp_path):
    clean = {i: sentences(90, i) + "." for i in range(120)}
    passage = " ".join(random.Random(0).choices(["river", "stone", "cloud", "meadow", "harbour"], k=80))
    toxic = {200 + i: " ".join(["snarkel", "grubwit", *sentences(60, 500 + i).split(), "snarkel"]) for i in range(30)}
    junk = {300 + i: sentences(60, 700 + i).upper().replace(" ", "!! ") for i in range(30)}
    copies = {400: clean[0], 401: clean[1].replace(".", " !")}
    sharing = {402: sentences(40, 801) + " " + passage, 403: passage + " " + sentences(40, 802)}
    texts = clean | toxic | junk | copies | sharing | {500: None, 501: ""}
    rows = [(i, t, None if i % 7 == 0 else "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i not in junk), int(i in toxic)) for i in texts if i % 3 or i in junk]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.schema
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.names == columns.names and [f.dataType for f in docs.schema] == [f.dataType for f in columns]
        seen.append({r["doc_id"]: r["text"] for r in docs.collect()})
    without_toxic, without_junk, without_copies, cut = seen
    assert not toxic.keys() & without_toxic.keys() and (clean | junk | sharing).keys() <= without_toxic.keys()
    assert not junk.keys() & without_junk.keys() and (clean | sharing).keys() <= without_junk.keys()
    assert not copies.keys() & without_copies.keys() and (clean | sharing).keys() <= without_copies.keys()
    assert cut.keys() == without_copies.keys() and all(cut[i] == clean[i] for i in clean)
    assert all(passage[20:-20] not in cut[i] and cut[i] for i in sharing)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == cut.keys()


def test_near_duplicates_among_repeated_rows_and_rows_without_id(spark, documents, sentences):
    a, b, c, d = (sentences(90, i) for i in range(4))
    rows = [(7, a), (7, a), (None, a + " end"), (None, b), (None, b), (None, b + " end"), (None, c), (9, d), (8, d + " end"), (5, None), (None, "")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(rows), "").collect()
    found = sorted((r["doc_id"] or 0, (r["text"] or "").removesuffix(" end")) for r in kept)
    assert found == sorted([(7, a), (0, b), (0, c), (8, d), (5, ""), (0, "")])
    cut = corpus_pipeline.cut_repeated_text(spark, spark.createDataFrame(kept, "doc_id long, text string"), "").collect()
    assert sorted(map(str, cut)) == sorted(map(str, kept))


def test_packing_keeps_large_ids_beside_rows_without_id(spark, documents):
    rows = [(2**60 + 1, "one"), (None, "two"), (3, None)]
    packed = corpus_pipeline.pack(spark, documents(rows).coalesce(1), "").collect()
    assert {r["doc_id"] for r in packed} == {2**60 + 1, None, 3}
