import random

from cinemill.llm import line_dedup
from tests.llm.texts import sentence

SCHEMA = "doc_id long, text string, run string"


def brute_force(rows, least):
    """Each text without the lines of every run of enough words that stands earlier."""
    lines = {i: [(n, line.strip(" ")) for n, line in enumerate(text.split("\n")) if line.split()] for i, text in rows if text}
    first, cut = {}, {i: set() for i, _ in rows}
    for final in (False, True):
        for i in sorted(lines):
            own = lines[i]
            for a in range(len(own)):
                for b in range(a + 1, len(own) + 1):
                    run = tuple(line for _, line in own[a:b])
                    if sum(len(line.split()) for line in run) < least:
                        continue
                    at = first.setdefault(run, (i, a, b))
                    if final and at != (i, a, b):
                        begin = max(a, at[2]) if at[0] == i else a
                        if begin < b:
                            cut[i] |= set(range(own[begin][0], own[b - 1][0] + 1))
    return {i: text and "\n".join(x for n, x in enumerate(text.split("\n")) if n not in cut[i]) for i, text in rows}


def test_removed_lines_equal_brute_force(spark):
    rng = random.Random(1)
    passages = [[sentence(rng, rng.choice((1, 3, 8, 20))) for _ in range(rng.randrange(1, 9))] for _ in range(6)]
    rows = [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "\n".join(["again and again"] * 30))]
    for i in range(40):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += rng.choice(passages) if rng.random() < 0.6 else [sentence(rng, 6), "", "  "]
        rows.append((i, "\n".join(parts)))
    found = line_dedup.remove_repeated_lines(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), min_words=20)
    assert found.columns == ["doc_id", "text", "run", "removed_runs"]
    assert {r["doc_id"]: r["text"] for r in found.collect()} == brute_force(rows, 20)


def test_passage_that_repeats_across_documents_goes_once(spark):
    rng = random.Random(2)
    passage = "\n".join(sentence(rng, 13) for _ in range(4))
    rows = [(i, f"own {i}\n{passage}\nend {i}", None) for i in (3, 1, 2)] + [(4, "own 4\nend 4", None), (None, None, None)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: rows[1][1], 2: "own 2\nend 2", 3: "own 3\nend 3", 4: "own 4\nend 4", None: None}


def test_empty_table(spark):
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
