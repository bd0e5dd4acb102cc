import math
import random

import pytest
from pyspark.sql import functions as F

from cinemill.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, asks, positives, negatives):
    whole = {
        i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label, _ in rows
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector)
    }
    found = set()
    for a in filter(asks, whole):
        scores = sorted((-sum(x * y for x, y in zip(whole[a][1], other)), i, label) for i, (label, other) in whole.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == whole[a][0]][:positives]:
            fitting = [(n, i) for n, i, label in scores if label != whole[a][0] and 30 * -p <= 100 * -n <= 90 * -p]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fitting[:negatives], 1)}
    return found


def made_up_vectors(n):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    near = lambda c: [float(f"{x + rng.gauss(0, 0.4):.3f}") for x in c]
    rows = [(i, near(rng.choice(centres)), rng.randrange(3), None) for i in range(n)]
    rows += [(n + i, centres[0], i % 2, "x") for i in range(60)]  # many equal vectors, so many ties
    odd = [(None, 1), ([], 1), ([None] * 6, 1), ([math.nan] * 6, 1), ([math.inf] + [0.0] * 5, 1), ([1.0] * 6, None), ([0.0] * 6, 1), ([9.0] * 6, 7)]
    return rows + [(9000 + 10 * i, vector, label, None) for i, (vector, label) in enumerate(odd)] + [(None, [1.0] * 6, 1, None)]


@pytest.mark.parametrize("size", [1 << 14, 40])
def test_negatives_equal_brute_force(spark, monkeypatch, size):
    for name in ("SLICE_VECTORS", "BLOCK_REQUESTS", "STEP"):
        monkeypatch.setattr(hard_negatives, name, size)
    monkeypatch.setattr(hard_negatives, "SAMPLE_VECTORS", 100)
    rows = made_up_vectors(500)
    found = hard_negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, positives=3, negatives=4)
    wanted = brute_force(rows, lambda i: i % 5 == 0, 3, 4)
    assert sorted(tuple(r) for r in found.collect()) == sorted(wanted)


def test_few_or_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0], 1, None), (1, [1.0, 0.0], 1, None), (2, [0.5, 0.5], 2, None)], SCHEMA)
    anchor = F.col("vec_id") == 0
    assert [tuple(r) for r in hard_negatives.mine_negatives(vectors, anchor).collect()] == [(0, 1, 1, 2, 256 * 256, 256 * 128)]
    assert hard_negatives.mine_negatives(vectors, F.lit(False)).count() == 0
    assert hard_negatives.mine_negatives(vectors.limit(0), anchor).count() == 0
