"""The corpus pipeline's stages over one small made-up corpus, each on what the one before kept."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, tmp_path):
    prose = [" ".join(f"Word{(i * 37 + j * j) % 900} is told again," for j in range(40)) + "." for i in range(24)]
    texts = dict(enumerate(prose))
    texts |= {100: prose[3].replace(" ", "  "), 101: prose[4] + " End", 102: None, 103: "", 104: " \n"}
    texts |= {200 + i: f"BUY!!! {i} $$$ >>> CLICK {i * i} <<< ### " * 20 for i in range(24)}
    rows = [(key, text, "en", "a" if key % 3 else None, len(text or "")) for key, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    labels = [(key, int(key < 100), 0) for key in texts if key < 100 or key >= 200]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    kept = {row.doc_id for row in good.collect()}
    assert set(range(24)) | {100, 101} <= kept and not kept & set(range(200, 224))

    single = corpus_pipeline.drop_copies(spark, docs.where("doc_id < 200"), str(tmp_path))
    assert {row.doc_id for row in single.collect()} & {3, 100} == {100}, "the longer of two copies stays"
    assert single.count() == 24 + 2, "empty texts are copies of each other"

    apart = corpus_pipeline.drop_near_copies(spark, single, str(tmp_path))
    assert {row.doc_id for row in apart.collect()} & {4, 101} == {4}
    assert apart.count() == single.count() - 1

    mixed = corpus_pipeline.mix(spark, apart, str(tmp_path))
    assert mixed.columns == docs.columns
    source = {row.doc_id: row.text for row in apart.collect()}
    assert mixed.count() and all(row.text in source[row.doc_id] and row.n_chars == len(row.text) for row in mixed.collect())

    encoded = corpus_pipeline.encode(spark, docs, str(tmp_path))
    assert encoded.count() == len(texts) and encoded.where(~F.col("exact")).count() == 0
