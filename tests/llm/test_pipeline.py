"""Each stage's decisions take effect, and documents without faults go through unchanged."""

import corpus_pipeline

GOOD = "The cat and the dog of this house are in a garden, with number {} on the old gate and many trees around it."


def test_stages_one_after_the_other(spark, sf0001):
    # Made-up texts, the credential included.
    rows = [(1, GOOD.format("one")), (2, GOOD.format("one").upper().lower()), (3, GOOD.format("one").lower()), (4, "too short"),
            (5, GOOD.format("two hundred and seven") + ' token = "abcdef123456"'), (6, None), (7, "$$$ ### " * 50)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 5], [3, 5], [3, 5], [3, 5]]
    text = {r.doc_id: r.text for r in docs.collect()}
    assert text == {3: rows[2][1], 5: GOOD.format("two hundred and seven") + " [secret]" + '"'}


def test_whole_run(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(ids) < spark.read.parquet(f"{sf0001}/documents.parquet").count()
