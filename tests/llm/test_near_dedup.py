import random
import re

import pytest

from cinemill.llm import near_dedup
from cinemill.llm.components import connected_components
from cinemill.session import SavedTables
from tests.llm.texts import ODD_TEXTS, edited, sentence

SCHEMA = "doc_id long, text string, lang string, node string"


def shingles(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Smallest id reachable from each document over links of at least 75 %."""
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def made_up_rows():
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    passage = sentence(rng, 60)
    for n in (7, 30, 60, 200, 900):
        base = sentence(rng, n)
        texts += [base, base, base.upper()]
        texts += [edited(rng, base, changes) for changes in (1, 1, n // 60, n // 40, n // 30, n // 20) for _ in range(4)]
    texts += [f"{passage} {sentence(rng, n)}" for n in (5, 10, 15, 20, 25, 40, 100) for _ in range(6)]
    chain = sentence(rng, 300).split(" ")
    texts += [" ".join(chain[k : k + 200]) for k in range(0, 100, 10)]
    # A passage of 145 shingles that many texts quote: with 48 shingles of its own, one is just 75 % alike.
    quoted = sentence(rng, 149)
    texts += [quoted, f"{quoted} {sentence(rng, 48)}"] + [f"{quoted} {sentence(rng, 100)}" for _ in range(30)]
    rng.shuffle(texts)
    return [(7 * i + 1, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("stars, cell", [(True, near_dedup.CELL_MEMBERS), (False, 7)])
def test_groups_equal_brute_force(spark, monkeypatch, stars, cell):
    monkeypatch.setattr(near_dedup, "CELL_MEMBERS", cell)
    if not stars:
        monkeypatch.setattr(near_dedup, "_star_pairs", lambda members: members.selectExpr("node AS a", "node AS b").limit(0))
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, text, None, "x") for i, text in rows], SCHEMA)
    found = near_dedup.near_duplicate_groups(docs).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == brute_force(rows)


def test_one_document_of_a_group_stays_with_all_columns(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(5, text, "en", "a"), (2, text, None, "b"), (2, text, None, "b"), (None, text, "en", "c"), (None, None, None, None), (9, "other", "en", "d")]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "node"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(2, text, None, "b"), (None, None, None, None), (9, "other", "en", "d")], key=str)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_duplicate_groups(empty).count() == 0
    assert near_dedup.drop_near_duplicates(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100)]
    star = [(1000, i) for i in range(1001, 1200)]
    links = spark.createDataFrame([*chain, *star, (5000, 5000), (7, 3)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links, SavedTables(spark)).collect()}
    assert len({roots[i] for i in range(101)}) == 1
    assert len({roots[i] for i in range(1000, 1200)}) == 1
    assert roots[0] != roots[1000] and len(roots) == 301
    assert connected_components(links.limit(0), SavedTables(spark)).count() == 0


def test_a_large_star_takes_one_round(spark):
    class Counted(SavedTables):
        saved = 0

        def save(self, *args):
            self.saved += 1
            return super().save(*args)

    tables = Counted(spark)
    links = spark.createDataFrame([(0, i) for i in range(1, 3000)], "a long, b long")
    assert connected_components(links, tables).select("root").distinct().count() == 1
    # The links, the moves and the links that are left, and the result.
    assert tables.saved == 4


def test_candidates_grow_with_a_group_and_not_with_its_square(spark, monkeypatch):
    verified, sizes = near_dedup._verified, []

    def counted(pairs, *others):
        sizes[-1] += pairs.count()
        return verified(pairs, *others)

    monkeypatch.setattr(near_dedup, "_verified", counted)
    rng = random.Random(8)
    base = sentence(rng, 300)
    for n in (150, 300):
        sizes.append(0)
        docs = spark.createDataFrame([(i, edited(rng, base, 4), None, None) for i in range(n)], SCHEMA)
        assert near_dedup.near_duplicate_groups(docs).where("kept").count() < n / 5
    assert sizes[1] < 3 * sizes[0]
