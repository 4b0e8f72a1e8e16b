"""Language, quality and toxicity: held-out accuracy and odd rows."""

import random

from pyspark.sql import functions as F

from stayline.llm import quality, toxicity
from stayline.llm.language_id import UNDETERMINED, fit_language_model, predict_language
from tests.llm.conftest import ENGLISH, GERMAN


def _sentence(rng, words, n=30):
    return " ".join(rng.choice(words) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, _sentence(rng, (ENGLISH, GERMAN)[i % 2]), ("en", "de")[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_language_model(docs.filter("doc_id < 120"))
    scored = predict_language(docs.filter("doc_id >= 120"), model)
    assert scored.filter("lang_pred = lang AND score > 0.5 AND score <= 1").count() == 80


def test_language_of_odd_rows(spark, docs_of, odd_texts):
    docs = docs_of(odd_texts, "has_letter int, Score string")
    learned = spark.createDataFrame([(i, w, "en") for i, w in enumerate(ENGLISH)] + [(99, None, "de"), (98, "und", None)],
                                    "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in predict_language(docs, fit_language_model(learned)).collect()}
    assert [found[i].lang_pred for i in range(5)] == [UNDETERMINED] * 4 + ["en"]
    assert found[0].score == 0 and found[4].has_letter == 7 and len(found) == len(odd_texts)
    untrained = fit_language_model(learned.filter("false"))
    assert predict_language(docs, untrained).filter("lang_pred <> 'und'").isEmpty()
    assert predict_language(docs.filter("false"), untrained).isEmpty()


def test_toxicity_learns_pairs(spark):
    """Only the insult next to a group is marked; both words also stand alone."""
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        insult, group = rng.random() < 0.4, rng.random() < 0.4
        text = _sentence(rng, ENGLISH, 12) + " zorbly" * insult + " martians" * group  # made-up insult and group
        rows.append((i, text, int(insult and group)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = toxicity.fit_toxicity_model(docs.filter("doc_id < 1200"))
    scored = toxicity.score_toxicity(docs.filter("doc_id >= 1200"), model)
    assert scored.filter((F.col("score") >= 0.5).cast("int") == F.col("label")).count() >= 294
    assert len(model.terms) and model.factors.shape == (len(model.terms), toxicity.FACTORS)


def test_scores_of_odd_rows(docs_of, odd_texts):
    docs = docs_of(odd_texts, "label int, SCORE string").withColumn("label", (F.col("doc_id") % 2).cast("int"))
    for fit, score in ((toxicity.fit_toxicity_model, toxicity.score_toxicity),
                       (quality.fit_quality_model, quality.score_quality)):
        for model in (fit(docs), fit(docs.filter("false"))):
            scores = {r.doc_id: r.score for r in score(docs, model).collect()}
            assert len(scores) == len(odd_texts) and all(0 <= s <= 1 for s in scores.values())
            assert scores[0] == scores[1] and scores[4] == scores[8]
        assert score(docs.filter("false"), model).isEmpty()


def test_quality_tells_junk(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        text = _sentence(rng, ENGLISH, 40)
        rows.append((i, text if i % 3 else " ".join(w + "$$$" for w in text.split()), int(i % 3 > 0), "kept"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int, score string")
    model = quality.fit_quality_model(docs.filter("doc_id < 400"))
    kept = quality.keep_good(docs.filter("doc_id >= 400"), model, 0.3)
    assert kept.columns == docs.columns
    assert kept.filter("label = 1 AND score = 'kept'").count() == kept.count() == 134
