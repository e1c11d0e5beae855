import os
from collections import Counter

import numpy as np

from orderstar.llm import language_id
from orderstar.llm.language_id import LanguageModel


def test_words_of_long_texts_are_counted_whole(monkeypatch):
    text = "Één  wörd2word, x_y! ²\n" * 300 + "z" * 500
    whole = language_id.word_counts(text)
    monkeypatch.setattr(language_id, "PIECE", 7)
    assert language_id.word_counts(text) == whole == Counter({"één": 300, "wörd": 300, "word": 300, "x": 300, "y": 300, "z" * 500: 1})
    assert language_id.word_counts(None) == language_id.word_counts("12 ²!") == Counter()


def model(spark, rows):
    docs = spark.createDataFrame([(i, t, lang, "x") for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, score string")
    return docs, language_id.train(docs)


def test_unknown_words_fall_back_to_shorter_parts(spark):
    _, m = model(spark, [("aa", "lolo lolo lipo")] * 40 + [("bb", "tekt tekt pikt lo")] * 40 + [(None, "zzz")] * 9)
    assert isinstance(m, LanguageModel) and m.languages == ["aa", "bb"]
    scores = m.word_scores(["tekt", "tektlo", "ж", "к" * 99, "lolo", "ж"])
    assert scores.argmax(axis=1).tolist()[:2] == [1, 1] and "tekt" not in m.kept and "tektlo" in m.kept
    assert np.isnan(scores[[2, 3, 5]]).all() and scores[4].argmax() == 0
    assert m.predict("lololipo")[0] == "aa"
    assert m.predict("жжж") == ("bb", 0.5)
    assert m.predict("- 12 -") == m.predict(None) == ("und", 0.0)


def test_kept_scores_are_bounded_and_do_not_change_results(spark, monkeypatch):
    _, m = model(spark, [("aa", "abcde fghij klmno")] * 5 + [("bb", "edcba jihgf onmlk")] * 5)
    words = [a + b for a in "abcdefg" for b in "hijklmno"] * 3
    whole = m.word_scores(words)
    monkeypatch.setattr(language_id, "KEPT_WORDS", 10)
    m.kept_scores = None
    assert np.array_equal(m.word_scores(words), whole) and len(m.kept) <= 10


def test_first_rows_are_those_with_the_smallest_hashes(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "string(id) as text", "if(id % 3 = 0, 'aa', if(id = 5, 'cc', 'bb')) as lang")
    got = {(r.lang, r.text) for r in language_id.first_texts(docs, rows=50).collect()}
    known = docs.where(~language_id.held_out("doc_id")).selectExpr("lang", "text", "shiftrightunsigned(xxhash64(doc_id), 1) as h").collect()
    want = set()
    for lang in ("aa", "bb", "cc"):
        want |= {(lang, r.text) for r in sorted((r for r in known if r.lang == lang), key=lambda r: r.h)[:50]}
    assert got == want


def test_nothing_learned_and_odd_rows(spark):
    docs, _ = model(spark, [(None, "word"), (None, None), (None, "word")])
    assert {(r.lang_pred, r.score) for r in language_id.predicted_languages(docs).collect()} == {("und", 0.0)}
    assert language_id.predicted_languages(docs.limit(0)).count() == 0


def test_held_out_documents_are_recognised(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = language_id.predicted_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert len(found) > 200 and (found["lang_pred"] == found["lang"]).mean() > 0.98
    assert found["score"].between(0, 1).all()
