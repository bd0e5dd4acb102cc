import itertools
import random

import numpy as np

from cinemill.llm import language_id
from tests.llm.texts import ODD_TEXTS

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "no"], "bb": ["sch", "ein", "ung", "ter", "ach"], "cc": ["ção", "lh", "os", "em", "ar"]}


def text_in(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_held_out_texts_and_switches(spark):
    rng = random.Random(9)
    rows = [(i, text_in(rng, lang, rng.randrange(5, 300)), lang, None) for i in range(150) for lang in [rng.choice("abc") * 2]]
    docs = spark.createDataFrame(rows + [(None, None, None, None), (1, "text", None, None)], SCHEMA)
    model = language_id.train(docs.where("doc_id % 4 > 0"))
    found = {r["doc_id"]: r for r in language_id.identify_languages(docs.where("doc_id % 4 = 0"), model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang, _ in rows if i % 4 == 0) >= 0.95 * len(found)
    mixed = spark.createDataFrame([(1, text_in(rng, "aa", 150) + " " + text_in(rng, "bb", 50), None, None)], SCHEMA)
    shares = language_id.identify_languages(mixed, model).first()["shares"]
    assert abs(shares["aa"] - 0.75) < 0.1 and abs(shares["bb"] - 0.25) < 0.1
    odd = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(ODD_TEXTS)], SCHEMA)
    labels = {r["doc_id"]: r for r in language_id.identify_languages(odd, model).collect()}
    assert len(labels) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in labels.values())
    assert [i for i, r in labels.items() if r["lang_pred"] == "und"] == [0, 1, 2, 4]


def test_language_of_many_copies_is_learnt(spark):
    rng = random.Random(4)
    copied = [text_in(rng, "aa", 50) for _ in range(3)] * 400
    rows = [(i, text, "aa", None) for i, text in enumerate(copied)] + [(i, text_in(rng, "bb", 50), "bb", None) for i in range(20)]
    assert language_id.train(spark.createDataFrame(rows, SCHEMA), passages_per_language=5).languages == ["aa", "bb"]


def test_nothing_to_learn_or_label(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = language_id.train(empty)
    assert language_id.identify_languages(empty, model).count() == 0
    one = spark.createDataFrame([(1, "words", None, None)], SCHEMA)
    assert language_id.identify_languages(one, model).first()["lang_pred"] == "und"


def test_word_probabilities_equal_those_over_all_label_sequences():
    rng = np.random.default_rng(3)
    scores, transitions, counts = rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), np.array([4, 0, 5])
    expected, pairs, begin = np.zeros((9, 3)), np.zeros((3, 3)), 0
    for n in counts:
        weights = {
            labels: np.exp(sum(scores[begin + i, k] for i, k in enumerate(labels)) + sum(transitions[a, b] for a, b in zip(labels, labels[1:])))
            for labels in itertools.product(range(3), repeat=int(n)) if n
        }
        for labels, weight in weights.items():
            for i, k in enumerate(labels):
                expected[begin + i, k] += weight / sum(weights.values())
            for a, b in zip(labels, labels[1:]):
                pairs[a, b] += weight / sum(weights.values())
        begin += n
    found = np.zeros((3, 3))
    assert np.allclose(language_id.forward_backward(scores, transitions, counts, found), expected)
    assert np.allclose(found, pairs)


def test_late_parts_of_long_texts_are_learnt(spark):
    rng = random.Random(6)
    rows = [(i, "7 " * 3000 + text_in(rng, lang, 400), lang, None) for i, lang in enumerate(["aa", "bb"] * 8)]
    model = language_id.train(spark.createDataFrame(rows, SCHEMA))
    new = spark.createDataFrame([(i, text_in(rng, lang, 30), lang, None) for i, lang in enumerate(["aa", "bb"] * 8)], SCHEMA)
    assert language_id.identify_languages(new, model).join(new, "doc_id").where("lang_pred <> lang").count() == 0
