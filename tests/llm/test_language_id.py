import os

import numpy as np
from pyspark.sql import functions as F

from searchlake.llm.language_id import (Reader, WINDOW, held_out, identify_languages, in_known_languages, learn, train,
                                        windows_of)
from tests.llm.samples import documents


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = identify_languages(docs, learn(docs)).where(held_out()).select("lang", "lang_pred").collect()
    assert len(found) > 200 and np.mean([r.lang == r.lang_pred for r in found]) > 0.97


def test_reader_equals_sliding_each_filter():
    texts = [b"ab cd" * 60, b"", b"zz top", bytes(range(1, 200))]
    model = train(texts, ["x", "y", "x", "y"])
    rows, counts = windows_of(texts)
    want = []
    for row in rows.tolist():
        hidden = [max(sum(taps[k][row[i + k]][f] for k in range(w)) for i in range(WINDOW - w + 1))
                  for w, taps in model.taps.items() for f in range(taps.shape[2])]
        scores = np.exp(np.maximum(np.array(hidden) + model.bias, 0) @ model.dense + model.dense_bias)
        want.append(scores / scores.sum())
    want = [part.mean(axis=0) for part in np.split(np.array(want), np.cumsum(counts)[:-1])]
    assert np.allclose(Reader(model).probabilities(texts), want, atol=1e-4)


def test_texts_without_a_letter_and_without_labels(spark):
    docs = documents(spark, [None, "", " 12 … \n", "é", "words", "x" * 300_000]).withColumn("score", F.lit("an own column"))
    assert learn(docs) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    assert sorted(r.doc_id for r in in_known_languages(docs).collect()) == [3, 4, 5]
    model = train([b"words", b"other"], ["a", "b"])
    found = [(r.lang_pred in "ab", r.score > 0) for r in identify_languages(docs, model).orderBy("doc_id").collect()]
    assert found == [(False, False)] * 5 + [(True, True)] * 3
    assert identify_languages(documents(spark, []), model).count() == 0
