"""Trained operators: accuracy on texts that they did not learn from. All texts are made up."""

import random

import numpy as np

from salesmart.llm import language, quality_classifier

COMMON = {
    "en": "the and of that with which have from this would their there about when".split(),
    "de": "der und die nicht mit auch sich eine auf werden wird über zwischen schon".split(),
    "fr": "les des une dans pour qui avec est sont être cette leur où après".split(),
}


def sentence(rng, lang, n=25):
    return " ".join(rng.choice(COMMON[lang]) for _ in range(n)) + "."


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang, 1) for i, lang in enumerate(list(COMMON) * 60)]
    schema = "doc_id long, text string, lang string, found int"
    new = [(i, sentence(rng, lang), None, 1) for i, lang in enumerate(list(COMMON) * 20)]
    odd = [(900, None, None, 1), (901, "", None, 1), (902, "12 %% 34", None, 1), (903, sentence(rng, "de", 40_000), None, 1), (903, "x", None, 1)]
    got = language.identify_languages(spark.createDataFrame(new + odd, schema), spark.createDataFrame(rows, schema)).collect()
    pred = [r["lang_pred"] for r in got]
    assert pred[:60] == list(COMMON) * 20 and pred[60:64] == ["und", "und", "und", "de"] and len(pred) == 65
    assert all(0 <= r["score"] <= 1 for r in got)
    none = spark.createDataFrame([], schema)
    assert language.identify_languages(none, spark.createDataFrame(rows[:9], schema)).count() == 0
    assert {r["lang_pred"] for r in language.identify_languages(spark.createDataFrame(new[:5], schema), none).collect()} == {"und"}


def test_copies_do_not_crowd_out_training_texts(spark):
    rng = random.Random(5)
    rows = [(sentence(rng, lang), lang) for lang in COMMON for _ in range(30)]
    copies = [(sentence(rng, "de"), "de")] * 5_000
    labelled = spark.createDataFrame(rows + copies, "text string, lang string")
    for most in (1, 12, 400):
        got = language.training_texts(labelled, most)
        assert len(set(got)) == len(got)
        assert [sum(lang == x for _, lang in got) for x in COMMON] == [min(most, 30), min(most, 31), min(most, 30)]
    assert set(got) == {*rows, copies[0]}
    new = spark.createDataFrame([(i, sentence(rng, lang)) for i, lang in enumerate(COMMON)], "doc_id long, text string")
    found = language.identify_languages(new, labelled, sample_rows=20).collect()
    assert [r["lang_pred"] for r in found] == list(COMMON)


def test_words_of_mixed_texts_get_their_own_language():
    rng = random.Random(2)
    field = language.train([sentence(rng, lang) for lang in COMMON for _ in range(60)], [x for x in COMMON for _ in range(60)])
    words = COMMON["en"][:8] + COMMON["de"][:8]
    chance, _ = field.chances(field.potentials(words)[None], np.ones((1, len(words)), dtype=bool))
    assert [field.languages[i] for i in chance[0].argmax(axis=1)] == ["en"] * 8 + ["de"] * 8


def test_runs_of_mixed_texts(spark):
    rng = random.Random(6)
    labelled = spark.createDataFrame([(sentence(rng, lang), lang) for lang in COMMON for _ in range(60)], "text string, lang string")
    en, de = " ".join(COMMON["en"]), " ".join(COMMON["de"]).upper()
    texts = [f"12 😀 {en}; {de}!", en, "", None, "34"]
    got = language.identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), labelled)
    runs = {r["doc_id"]: [(texts[r["doc_id"]][x.start:x.end], x.lang) for x in r["runs"]] for r in got.collect()}
    assert runs == {0: [(en, "en"), (de, "de")], 1: [(en, "en")], 2: [], 3: [], 4: []}
    assert language.placed_words("İİ ab")[1].tolist() == [0, 3]


def test_forward_backward_equals_all_paths():
    from itertools import product

    rng = np.random.default_rng(3)
    field = language.LanguageField(["a", "b", "c"])
    field.moves, scores = rng.normal(size=(3, 3)), rng.normal(size=(1, 5, 3))
    total, by_word = 0.0, np.zeros((5, 3))
    for path in product(range(3), repeat=5):
        weight = np.exp(sum(scores[0, t, s] for t, s in enumerate(path)) + sum(field.moves[a, b] for a, b in zip(path, path[1:])))
        total += weight
        by_word[range(5), path] += weight
    chance, _ = field.chances(scores, np.ones((1, 5), dtype=bool))
    assert np.allclose(chance[0], by_word / total)


def test_long_texts_are_one_chain(monkeypatch):
    rng = random.Random(9)
    field = language.train([sentence(rng, lang) for lang in COMMON for _ in range(60)], [x for x in COMMON for _ in range(60)])
    field.moves = field.moves * [[1.0, 0.7, 1.2], [0.9, 1.1, 1.0], [1.0, 0.8, 0.9]]
    texts = [" ".join(rng.choice([*COMMON[rng.choice(list(COMMON))], "qqq", "zzz"]) for _ in range(n)) for n in (300, 1, 64, 65, 0, 128, 700)]
    whole = language.predict(field, texts)
    for chain in (2, 7, 1_000):
        monkeypatch.setattr(language, "CHAIN", chain)
        other = language.predict(field, texts)
        assert np.allclose(whole["score"], other["score"]) and whole["lang_pred"].equals(other["lang_pred"])
        assert all(a.tolist() == b.tolist() for a, b in zip(whole["end"], other["end"]))
    monkeypatch.undo()
    for n in (63, 64, 65, 127, 128):  # an unknown word goes with the words before it, wherever it stands
        runs = language.predict(field, [" ".join([COMMON["de"][i % 9] for i in range(n)] + ["qqq"])]).iloc[0]
        assert runs["lang"].tolist() == ["de"]


def test_quality_of_unseen_texts(spark):
    rng = random.Random(4)

    def text(good):
        plain = sentence(rng, rng.choice(list(COMMON)), 40)
        return plain.capitalize() if good else " ".join(w + rng.choice(["$$$", "!!!", " |", " BUY NOW"]) for w in plain.split())

    rows = [(i, text(i % 2), 1) for i in range(500)]
    schema = "doc_id long, text string, label int"
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(3, 1), (5, None), (None, 1)], "doc_id long, quality int")
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", 1), (None, "x", 1)], schema)
    got = {r["doc_id"]: r for r in quality_classifier.score_quality(docs, labels).collect()}
    right = [got[i]["predicted"] == i % 2 for i in range(300, 500)]
    assert sum(right) >= 195 and len(got) == 503
    assert got[900]["score"] == got[901]["score"] and all(0 <= r["score"] <= 1 for r in got.values())
    assert quality_classifier.score_quality(docs.limit(0), labels).count() == 0
    assert {r["score"] for r in quality_classifier.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_scores_follow_words_and_their_order():
    rng = random.Random(8)
    texts = [" ".join(["red green"] * 5 if i % 2 else ["green red"] * 5) + f" w{rng.randrange(9)}" for i in range(60)]
    weights, bias = quality_classifier.train(texts, [i % 2 for i in range(60)])
    good, bad = quality_classifier.scores(["red green", "green red"], weights, bias)
    assert good > bad
    # The same sums by a plain dictionary of the n-grams' weights.
    for text in [*texts[:4], "", "Odd !! odd\nodd"]:
        at, starts, ends = quality_classifier.ngrams([text])
        table = {slot: weights[slot] for slot in at.tolist()}
        mean = sum(table[slot] for slot in at[starts[0]:ends[0]].tolist()) / max(1, ends[0] - starts[0])
        assert np.isclose(quality_classifier.scores([text], weights, bias)[0], 1 / (1 + np.exp(-(mean + bias))))
