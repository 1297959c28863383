"""The corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(4)
    a, b, c = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(3))
    table = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (2, a), (None, c + " more"), (2, c + " again")]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    found = sorted(tuple(r)[::-1] for r in exact.collect())
    assert found == sorted([(a, 1), (b, None), (c, 2), (c + " more", None), (c + " again", 2)])
    near = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.text[:480] for r in near.collect()) == sorted(t[:480] for t in (a, b, c))
