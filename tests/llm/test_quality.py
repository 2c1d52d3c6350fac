import zlib

import numpy as np
import pyarrow as pa

from riskpanel.llm.boosted_trees import fit_trees
from riskpanel.llm.jobs import document_quality
from riskpanel.llm.quality import fit_quality, score_quality, text_statistics


def test_scores_rank_held_out_labels(spark, data_dir):
    rows = document_quality(spark, f"{data_dir}/sf0.01").toPandas()
    assert (rows.held_out == [zlib.crc32(str(i).encode()) % 5 == 0 for i in rows.doc_id]).all()
    assert rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.3)).all()
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").toPandas()
    held = rows[rows.held_out].merge(labels, on="doc_id")
    good, bad = held[held.quality == 1].score.to_numpy(), held[held.quality == 0].score.to_numpy()
    assert (good[:, None] > bad).mean() > 0.97
    assert (good >= 0.3).mean() > 0.97


def test_odd_rows(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in enumerate(odd_texts)], "doc_id long, text string, body string, score double")
    labels = spark.createDataFrame([(0, 1), (1, None), (None, 0), (5, 0), (6, 7)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels, "quality"))
    assert scored.columns == ["doc_id", "text", "body", "score"]
    rows = {r.doc_id: r.score for r in scored.collect()}
    assert len(rows) == len(odd_texts) and all(0 <= s <= 1 for s in rows.values()) and rows[0] == rows[1]
    untaught = fit_quality(docs, labels.limit(0), "quality")
    assert {r.score for r in score_quality(docs, untaught).collect()} == {0.5}
    assert score_quality(docs.limit(0), untaught).count() == 0
    assert np.isfinite(text_statistics(pa.array(odd_texts, pa.string()))).all()


def test_trees_learn_a_rule_of_two_features():
    rows = np.random.default_rng(3).random((3000, 4))
    labels = ((rows[:, 1] > 0.6) ^ (rows[:, 2] > 0.3)).astype(float)
    model = fit_trees(rows[:2000], labels[:2000])
    assert ((model.probability(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97
