from pyspark.sql import functions as F

from veilkit.llm.language import learn_languages, ngram_hashes, predict_language

SENTENCES = {
    "en": "the weather in the north was cold and the river had frozen over before the end of the week",
    "de": "das wetter im norden war kalt und der fluss war schon vor dem ende der woche zugefroren",
    "el": "ο καιρός στον βορρά ήταν κρύος και το ποτάμι είχε παγώσει πριν από το τέλος της εβδομάδας",
}


def test_prediction(spark):
    rows = []
    for lang, sentence in SENTENCES.items():
        words = sentence.split()
        rows += [(" ".join(words[k:] + words[:k]), lang) for k in range(len(words))]
    train = spark.createDataFrame(rows + [(None, "en"), ("", "de"), ("the the", None)], "text string, lang string")
    model = learn_languages(train)
    cases = {"The north was frozen!": "en", "Vor dem Fluss": "de", "ΤΟ ΠΟΤΆΜΙ": "el", "": "und", None: "und",
             "12 + 3 ...": "und", SENTENCES["de"] * 30_000: "de"}
    docs = spark.createDataFrame([(t, "x") for t in cases], "text string, score string")
    got = docs.select("text", predict_language(F.col("text"), model, docs).alias("p")).collect()
    assert {r.text: r.p.lang for r in got} == cases
    assert all(0 <= r.p.score <= 1 for r in got)


def test_copies_do_not_crowd_out_a_language(spark):
    words = SENTENCES["de"].split()
    rows = [(SENTENCES["en"], "en")] * 3000 + [(" ".join(words[k:] + words[:k]), "de") for k in range(len(words))]
    train = spark.createDataFrame(rows, "text string, lang string")
    model = learn_languages(train, docs_per_language=20)
    assert model.languages == ["de", "en"]
    assert model.predict("the river had frozen")[0] == "en"


def test_no_examples_and_long_texts(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    model = learn_languages(docs)
    assert model.predict("some text") == ("und", 0.0)
    long = "abcdefg " * 400_000
    parts = list(ngram_hashes(long))
    assert len(parts) > 1 and sum(map(len, parts)) == sum(1 for k in range(len(long) - 1) if long[k:k + 2].strip())
