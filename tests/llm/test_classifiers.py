"""Held-out accuracy of the text classifiers on texts and labels made up for the test, and odd rows."""

import random

import corpus_pipeline
from gridstar.llm import language
from gridstar.llm import quality
from gridstar.llm import toxicity
from gridstar.llm.training import labelled_texts

SYLLABLES = {"en": ["the", "ing", "er", "th", "on", "wh"], "es": ["ción", "do", "ñe", "os", "lla", "que"], "de": ["sch", "ung", "ein", "ü", "keit", "ver"]}
ODD = [(None, "no id"), (9001, None), (9002, ""), (9003, "x " * 60_000), (9004, "12 !?"), (1, "twice"), (1, "twice")]


def words(rng, count, lang="en"):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(count)]


def score(spark, kind, fit, scorer, make):
    """Share of right answers on the half that isn't learned from; odd rows only need a score."""
    rng = random.Random(2)
    rows = [(i, make(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + ODD, "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300] + [(None, 1), (5, None)], f"doc_id long, {kind} int")
    model = fit(labelled_texts(docs, labels, kind, 1000))
    found = scorer(docs, model).collect()
    assert len(found) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in found)
    assert scorer(docs.limit(0), model).count() == 0
    untaught = fit(labelled_texts(docs, labels.limit(0), kind, 1000))
    assert all(0 <= r.score <= 1 for r in scorer(docs, untaught).collect())
    truth = {r[0]: r[2] for r in rows if r[0] >= 300}
    return sum((r.score >= 0.5) == truth[r.doc_id] for r in found if r.doc_id in truth) / len(truth)


def test_quality(spark):
    def make(rng, good):
        text = words(rng, 80)
        return " ".join(text) if good else " ".join(w.upper() + "!!" for w in text) if rng.random() < 0.5 else " ".join([text[0]] * 80)

    assert score(spark, "quality", quality.fit_quality, quality.score_quality, make) > 0.97


def test_toxicity(spark):
    def make(rng, toxic):
        text = words(rng, 80)
        if toxic:
            text[rng.randrange(80)] = rng.choice(["idiot,", "Scum", "loser."])
        return " ".join(text)

    assert score(spark, "toxic", toxicity.fit_toxicity, toxicity.score_toxicity, make) > 0.95


def test_language(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(words(rng, 40, lang)), lang) for i, lang in enumerate(list(SYLLABLES) * 100)]
    docs = spark.createDataFrame(rows + [(*r, None) for r in ODD], "doc_id long, text string, lang string").withColumnRenamed("doc_id", "score")
    samples = language.language_samples(docs.where("score < 150"))
    assert sorted(samples) == sorted(SYLLABLES)
    found = language.identify_languages(docs.withColumnRenamed("score", "doc_id").repartition(3), samples).collect()
    assert len(found) == len(docs.collect()) and all(0 <= r.score <= 1 for r in found)
    assert sum(r.lang_pred == r.lang for r in found if r.lang) / len(rows) > 0.97
    assert all(r.lang_pred == "und" for r in found if r.doc_id in (9001, 9002, 9004))
    assert {r.lang_pred for r in language.identify_languages(docs.limit(5), {}).collect()} == {"und"}


def test_short_texts_keep_a_language(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(words(rng, 40, lang)), lang) for i, lang in enumerate(list(SYLLABLES) * 50)]
    short = [(1000, "Ciónlla.", "es"), (1001, "Schung", None), (1002, "The thing whon.", "en"), (1003, "Ein verkeit schein!", None), (1004, "Os que lla", None)]
    docs = spark.createDataFrame(rows + short + [(1005, "12 !?", "en"), (1006, "", "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").where("doc_id >= 1000").collect()}
    assert found == {1000: "es", 1001: "de", 1002: "en", 1003: "de", 1004: "es"}


def test_long_texts_of_no_language_stay_open():
    rng = random.Random(9)
    classifier = language.CompressionClassifier({lang: " ".join(words(rng, 5000, lang)).encode() for lang in ("en", "de")})
    noise = "".join(rng.choices("bcdfgjkmpqxz", k=8000))
    assert classifier.predict(noise, 0.01)[0] == "und"
    assert classifier.predict(noise[:30], 0.01)[0] != "und"


def test_number_signs_are_no_letters():
    classifier = language.CompressionClassifier({"en": b"the thing", "es": b"os que lla"})
    assert {classifier.predict(t)[0] for t in ("½", "²³ ①", "Ⅷ", "_", "٣", None)} == {"und"}
    assert classifier.predict("½ qué")[0] == "es"


def test_every_language_gets_a_sample(spark):
    """Many copies of a text don't crowd out the others of its language, and long texts count too."""
    rng = random.Random(10)
    rows = [(" ".join(words(rng, 300, "en")), "en") for _ in range(200)]
    rows += [(" ".join(words(rng, 300, "es")), "es") for _ in range(60)] + [(" ".join(words(rng, 300, "es")), "es")] * 4000
    rows += [("1. " + "😀a" * 500 + " ".join(words(rng, 20_000, "de")), "de"), ("12 !?", "none"), (None, "none")]
    samples = language.language_samples(spark.createDataFrame(rows, "text string, lang string"))
    assert samples.keys() == {"en", "es", "de"}
    assert len(samples["en"]) == language.SAMPLE_BYTES and len(samples["es"]) > language.SAMPLE_BYTES // 2
    assert len(samples["de"]) > language.SAMPLE_BYTES // 3
    assert language.CompressionClassifier(samples).predict(" ".join(words(rng, 40, "de")))[0] == "de"
