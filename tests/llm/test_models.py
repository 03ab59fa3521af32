"""Held-out accuracy of the classifiers, and the pipeline from end to end."""

import numpy as np

from corpus_pipeline import STAGES, run
from flightlens.llm import quality, queries, toxicity


def area(scores, good):
    """The chance that a good row scores higher than a bad one."""
    scores, good = np.asarray(scores, float), np.asarray(good, bool)
    above = scores[good][:, None] - scores[~good]
    return ((above > 0) + 0.5 * (above == 0)).mean()


def test_quality_on_held_out_documents(spark, sf01):
    labels = {r.doc_id: r.quality for r in queries.read(spark, sf01, "labels").collect()}
    rows = queries.quality_scores(spark, sf01).collect()
    assert len(rows) == queries.read(spark, sf01, "documents").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    unseen = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    truth = np.array([labels[r.doc_id] for r in unseen])
    accuracy = np.mean([r.predicted == t for r, t in zip(unseen, truth, strict=True)])
    print("quality", len(unseen), area([r.score for r in unseen], truth), accuracy, truth.mean())
    assert area([r.score for r in unseen], truth) > 0.95 and accuracy > 0.93


def test_toxicity_on_held_out_documents(spark, sf01):
    labels = {r.doc_id: r.toxic for r in queries.read(spark, sf01, "labels").collect()}
    unseen = [r for r in queries.toxicity_scores(spark, sf01).collect() if r.held_out and labels.get(r.doc_id) is not None]
    truth = np.array([labels[r.doc_id] for r in unseen], bool)
    flagged = np.array([r.toxic for r in unseen])
    print("toxic", len(unseen), truth.sum(), area([r.severity for r in unseen], truth), flagged[truth].mean(), flagged[~truth].mean())
    assert area([r.severity for r in unseen], truth) > 0.9
    assert flagged[truth].mean() > 0.75 and flagged[~truth].mean() < 0.01


def test_ordered_grades_share_weights():
    random = np.random.default_rng(0)
    rows = [np.flatnonzero(random.random(6) < 0.4) for _ in range(4000)]
    total = np.array([np.array([0, 0, 1, 2, 3, -1])[r].sum() for r in rows]) + random.logistic(size=4000)
    weights, cuts = toxicity.fit_grades(rows, np.digitize(total, [1, 3]), 6, 3)
    assert np.abs(weights - [0, 0, 1, 2, 3, -1]).max() < 0.4 and np.abs(cuts - [1, 3]).max() < 0.4


def test_few_or_no_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "ab"), (None, "some text")], "doc_id long, text string")
    assert {r.score for r in quality.score(texts, quality.fit(none)).collect()} == {0.5}
    one = spark.createDataFrame([(1, "good text", 1), (2, None, None)], "doc_id long, text string, label int")
    assert all(r.score > 0.5 for r in quality.score(texts, quality.fit(one)).collect())
    words, odds = toxicity.telling_stems(none.withColumnRenamed("label", "toxic"))
    model = toxicity.fit(none.withColumnRenamed("label", "grade"), words)
    assert len(odds) == 0 and not any(r.toxicity.toxic for r in toxicity.score(texts, model).collect())
    assert quality.score(texts.where("false"), quality.fit(none)).collect() == []


def test_pipeline(spark, sf001):
    docs = queries.read(spark, sf001, "documents")
    kept = docs
    for _, stage in STAGES[:-1]:
        before, kept = kept, stage(spark, kept, sf001).cache()
        assert kept.columns == docs.columns and 0.6 * before.count() < kept.count() <= before.count()
    result = run(spark, sf001)
    assert result.count() == kept.count() and result.where("n_tokens * 4 != octet_length(token_ids)").count() == 0
