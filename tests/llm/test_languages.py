import pytest

from orderlens.llm.languages import identify_languages, train

SENTENCES = {
    "en": "the weather was bright and they walked through the old town with their friends",
    "de": "das wetter war schön und sie gingen mit ihren freunden durch die alte stadt",
    "fr": "le temps était beau et ils marchaient dans la vieille ville avec leurs amis",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, lang) for lang, text in SENTENCES.items()] * 5 + [("?", "not a code"), (None, "en"), ("x", None)]
    return train(spark.createDataFrame(rows, "text string, lang string"))


def languages(spark, model, rows):
    texts = spark.createDataFrame(rows, "n long, text string, declared string, host string, language string")
    return {r.n: r.language for r in identify_languages(texts, model).collect()}


def test_text_markup_and_host(spark, model):
    rows = [(i, SENTENCES["de"], None, "de.example.org", None) for i in range(20)]
    rows += [(50, "sie gingen durch die stadt", "en", None, None), (51, "", "fr-CA", None, None), (52, None, None, "de.example.org", None)]
    rows += [(53, "<html><script>the the the the</script><p>avec leurs amis</p>", None, None, None)]
    found = languages(spark, model, rows)
    assert [found[i] for i in (0, 50, 51, 52, 53)] == ["de", "de", "fr", "de", "fr"]


def test_rare_languages_are_trained(spark):
    rows = [(f"{SENTENCES['en']} {i}", "en") for i in range(5000)] + [(f"{SENTENCES['fr']} {i}", "fr") for i in range(3)]
    langs, _ = train(spark.createDataFrame(rows, "text string, lang string"), max_rows=100)
    assert langs == ["en", "fr"]


def test_odd_rows(spark, model):
    rows = [(1, None, None, None, "x"), (2, "", "", "", "x"), (2, "", "", "", "x"), (3, "12 34", "zz", "..", "x"), (4, "the friends " * 50_000, None, None, "x")]
    found = languages(spark, model, rows)
    assert found[4] == "en" and set(found.values()) <= set(SENTENCES)
    empty = train(spark.createDataFrame([], "text string, lang string"))
    assert set(languages(spark, empty, rows).values()) == {None}
