import random
import re

from cinemill.llm import decontamination
from tests.llm.texts import ODD_TEXTS, sentence

DOCS, ITEMS = "doc_id long, text string, items string", "item_id string, text string, size int"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        own = words_of(text)
        if own and item is not None:
            size = min(10, len(own))
            for k in range(len(own) - size + 1):
                windows.setdefault(tuple(own[k : k + size]), set()).add(item)
    found = {}
    for i, text in docs:
        own, hit, names = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if here := windows.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= here
        found[i] = (len(own), len(hit), sorted(names))
    return found


def test_hits_equal_brute_force(spark):
    rng = random.Random(4)
    items = [(f"q{i}", sentence(rng, n)) for i, n in enumerate((3, 9, 10, 11, 25, 40, 40))]
    items += [("q20", items[4][1]), ("none", None), ("blank", "?!"), (None, sentence(rng, 12)), ("odd", ODD_TEXTS[5])]
    docs = list(enumerate(ODD_TEXTS))
    for i in range(60):
        parts = [sentence(rng, rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            quoted = words_of(rng.choice(items)[1])
            start = rng.randrange(len(quoted) or 1)
            parts += [", ".join(quoted[start : start + rng.randrange(5, 30)]).upper(), sentence(rng, rng.randrange(5))]
        docs.append((100 + i, " ".join(parts)))
    table = spark.createDataFrame([(*d, "x") for d in docs], DOCS)
    benchmark = spark.createDataFrame([(*x, 1) for x in items], ITEMS)
    found = decontamination.find_contamination(table, benchmark).withColumn("n_hit", decontamination.covered_words())
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == brute_force(docs, items)


def test_empty_tables(spark):
    docs, benchmark = spark.createDataFrame([(1, "some words", None)], DOCS), spark.createDataFrame([], ITEMS)
    assert [tuple(r) for r in decontamination.find_contamination(docs, benchmark).collect()] == [(1, 2, [], [])]
    assert decontamination.find_contamination(docs.limit(0), benchmark).count() == 0
