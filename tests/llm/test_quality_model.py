"""The quality model: its trees, its accuracy on unseen documents, and odd tables."""

import numpy as np
from pyspark.sql import functions as F

from logweave.llm import quality_model, queries


def test_flat_trees_equal_a_walk_from_node_to_node():
    pick = np.random.default_rng(2)
    rows = pick.normal(size=(3000, 5))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 3] * rows[:, 1] > 0)).astype(float)
    model = quality_model.learn_trees(rows[:2000], labels[:2000])
    scores = model.score(rows[2000:])
    assert ((scores > 0.5) == labels[2000:]).mean() > 0.9
    for row, score in zip(model.bins(rows[2000:2050]), scores):
        total = model.start
        for on, at, leaves in zip(model.split_on, model.split_at, model.leaves):
            node = 0
            while node < len(on):
                node = 2 * node + 1 + int(row[on[node]] > at[node])
            total += leaves[node - len(on)]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12


def test_unseen_documents_are_judged_as_their_labels_say(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    got = queries.document_scores(spark, data_dir).join(queries.table(spark, data_dir, "labels"), "doc_id").where("held_out").toPandas()
    assert len(got) > 500 and ((got.score >= 0.7) == got.predicted).all()
    assert (got.predicted == got.quality).mean() > 0.97


def test_odd_texts_and_missing_labels(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id bigint, quality int")
    for known in (labels, labels.limit(0), labels.where("quality = 1")):
        model = quality_model.learn_quality(odd_documents, known, "doc_id", "quality")
        got = quality_model.score_quality(odd_documents, model)
        assert got.columns == [*odd_documents.columns, "score_"]
        assert got.where(F.col("score_").between(0, 1)).count() == odd_documents.count()
        assert quality_model.score_quality(odd_documents.limit(0), model).count() == 0
