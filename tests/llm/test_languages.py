import random

import pytest

from ionlake.llm.languages import Filters, fit_filters, identify, ngrams, predict

SYLLABLES = {"xa": "ka lo mi".split(), "xb": "ka str öp".split(), "xc": "zu lo ñe".split()}


def text(lang, seed, n=60):
    """Words of an invented language."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def filters(spark) -> Filters:
    rows = [(text(lang, i), lang) for lang in SYLLABLES for i in range(40 if lang == "xa" else 15)]
    rows += [(text("xa", 999) + " " + text("xb", 999, 5), "xa"), (None, "xa"), ("ok", None)]
    return fit_filters(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_texts(filters):
    assert filters.languages == ["xa", "xb", "xc"]
    for lang in SYLLABLES:
        assert all(predict(filters, text(lang, i))[0] == lang for i in range(1000, 1050))


def test_texts_without_letters_are_undetermined(filters):
    assert {predict(filters, t) for t in (None, "", "12 %%\n", "٣")} == {("und", 0.0)}
    assert predict(filters, "Ω") == ("xa", 0.0)


def test_ngrams_do_not_span_words():
    assert set(ngrams("ab cd").tolist()) == set(ngrams("AB").tolist()) | set(ngrams("cd!").tolist())


def test_columns(filters, make_docs):
    docs = make_docs([(1, text("xb", 1)), (1, text("xb", 1)), (2, None)]).selectExpr("*", "0 AS language")
    out = identify(docs, filters)
    assert out.columns == [*docs.columns, "_language"]
    assert sorted(r["_language"]["lang_pred"] for r in out.collect()) == ["und", "xb", "xb"]
    assert all(0 <= r["_language"]["score"] <= 1 for r in out.collect())


def test_nothing_to_learn_from(spark, make_docs):
    none = fit_filters(make_docs([]))
    assert identify(make_docs([(1, "text")]), none).first()["language"]["lang_pred"] == "und"
