from __future__ import annotations

import corpus_pipeline
from airq.llm.texts import read_corpus


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    data = f"{data_root}/sf0.001"
    docs = read_corpus(spark, data, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rest = stage(spark, docs, data)
        assert rest.columns == docs.columns, name
        assert 0.7 * docs.count() <= rest.count() <= docs.count(), name


def test_odd_rows(spark, odd_docs, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs, small_dir).count() > 0
        assert stage(spark, odd_docs.limit(0), small_dir).count() == 0


def test_planted_cases_go_and_all_else_stays(spark, make_docs, prose, tmp_path):
    """One made-up case for each filter; words that stand for toxic ones are invented."""
    texts = [prose(60, i) + (" grobble snarfing" if i % 4 == 0 else "") for i in range(60)]
    passage, item = prose(60, 1000), prose(30, 1001)
    texts[5], texts[6] = f"{texts[5]}\n{passage}", f"{texts[6]}\n{passage}"
    texts[10] = texts[9] + " more"
    texts[13] += f" {item}"
    labels = [(i, 1, int(i % 4 == 0)) for i in range(48)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = dict(enumerate(texts))
    docs = make_docs(texts)
    changes = [{i: None for i in range(0, 60, 4)}, {6: texts[6].split("\n")[0]}, {10: None}, {13: None}]
    for (name, stage), change in zip(corpus_pipeline.STAGES, changes):
        docs = stage(spark, docs, str(tmp_path))
        want = {i: text for i, text in (want | change).items() if text is not None}
        assert {r["doc_id"]: r["text"].rstrip("\n") for r in docs.collect()} == want, name


def test_near_copies_with_repeated_ids_and_clashing_columns(spark, prose, small_dir):
    a, b, c = (prose(40, i) for i in range(3))
    rows = [(1, a, 7), (2, a, 7), (2, b, 7), (None, c, 7), (None, c, 7), (3, None, 7), (3, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int").selectExpr("*", "1 AS severity", "2 AS hits", "3 AS removed", "0L AS n_chars")
    kept = corpus_pipeline.drop_near_copies(spark, docs, small_dir).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "", r["place"]) for r in kept) == sorted([(1, a, 7), (2, b, 7), (0, c, 7), (3, "", 7), (3, "", 7)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rest = stage(spark, docs, small_dir)
        assert rest.columns == docs.columns
        assert {(r["severity"], r["hits"], r["removed"]) for r in rest.collect()} == {(1, 2, 3)}
