"""The quality classifier learns from labelled texts and scores odd ones."""

from barsmith.llm import classifier

# Made-up prose and noise: the noise shouts, repeats itself or is full of signs.
GOOD = "plain words w{0} in a row v{1} make up this text, with a stop at its end. " * 4
BAD = ["SHOUT W{0}!! LOUD!! V{1}!! MORE!! " * 6, "again{0} " * 30, "w{0}### in&&& v{1}$$$ row%%% " * 6]


def tables(spark, n):
    rows = [(i, (BAD[i % 3] if i % 4 == 0 else GOOD).format(i * 7 % 1013, i * 13 % 1009), int(i % 4 != 0)) for i in range(n)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    return docs, spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")


def test_held_out_accuracy(spark):
    docs, labels = tables(spark, 600)
    model = classifier.fit(docs, labels.where("doc_id < 400"), "quality")
    scored = classifier.score(docs.where("doc_id >= 400"), model).join(labels, "doc_id").collect()
    assert len(scored) == 200 and sum((r.score >= 0.3) == (r.quality == 1) for r in scored) >= 196
    left = classifier.keep_good(docs, model, 0.3)
    assert left.columns == docs.columns and 440 <= left.count() <= 460


def test_odd_rows(spark):
    docs, labels = tables(spark, 40)
    odd = spark.createDataFrame([(1, None, None), (None, "", None), (3, "x " * 200_000, None)], docs.schema)
    model = classifier.fit(docs.union(odd), labels.union(spark.createDataFrame([(5, None), (900, 1)], labels.schema)), "quality")
    scores = [r.score for r in classifier.score(odd, model).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    untrained = classifier.fit(docs, labels.limit(0), "quality")
    assert classifier.score(docs, untrained).where("score = 0.5").count() == 40
    assert classifier.score(docs.limit(0), model).count() == 0


def test_the_bound_on_training_documents_holds(spark):
    docs, labels = tables(spark, 60)
    same = [classifier.fit(docs, labels.repartition(k), "quality", most=20).weights for k in (1, 5)]
    assert (same[0] == same[1]).all()
