import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_pass_on_documents_and_end_in_sequences(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    assert docs.where(F.length("text") != F.col("n_chars")).count() == 0
    pieces = corpus_pipeline.run(spark, tables)
    assert pieces.select("doc_id").distinct().count() == before


def test_stages_take_odd_tables(spark):
    # The rows are made up for this test.
    clean = "A plain sentence of ordinary words that reads well. Another one follows it, and then the text ends here."
    rows = [(1, clean, None, None, 5), (2, clean, "en", "s", None), (3, None, "en", "s", 0), (4, "", None, None, 0), (2, clean, "en", "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.STAGES[2][1](spark, docs, "").collect()} == {1, 3}
    other = "Something else was written here, and no other row says anything like it at all."
    docs = spark.createDataFrame([rows[0], rows[0], (2, clean, "en", "s", 1), (2, other, "en", "s", 1)], docs.schema)
    assert sorted((r.doc_id, r.text) for r in corpus_pipeline.STAGES[2][1](spark, docs, "").collect()) == [(1, clean), (2, other)]
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), "").count() == 0
