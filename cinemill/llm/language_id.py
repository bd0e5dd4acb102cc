"""Language identification with a linear-chain conditional random field over words.

Every word gets a score per language from hashed features: the byte trigrams inside it with its
beginning marked, its endings of one to three bytes, and the word itself as a lexicon entry.
Learned transition scores tie neighbouring words together, and the forward-backward algorithm
gives each word's probability for each language, so that text which switches languages is
labelled word by word.  A text's language is the one with the largest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cinemill.llm import chains, words

UNKNOWN = "und"
LOG2_FEATURES = 17
LONGEST_CHAIN = 512
#: Bound of the training sample: passages per language.  Every labelled text is cut into passages of
#: this many characters, and each of them can be chosen.
PASSAGES_PER_LANGUAGE = 400
PASSAGE_CHARACTERS = 1500
#: Training chains join pieces of this many words from different texts, so that switches occur.
PIECE_WORDS = 40
PIECES_PER_CHAIN = 6
ROUNDS = 20
#: Bytes of training text whose features are held at once, and how many such groups make one step.
FIT_BYTES = 1 << 17
GROUPS_PER_STEP = 16


@dataclass
class Model:
    """Languages, the score of each feature and of each pair of neighbouring labels."""

    languages: list[str]
    features: np.ndarray
    transitions: np.ndarray


@dataclass
class Features:
    """Feature numbers of a run of words: ``parts`` holds trigram features, those of word i from
    ``first[i]`` on; ``whole`` has one row of endings and lexicon entry per word."""

    parts: np.ndarray
    first: np.ndarray
    whole: np.ndarray
    counts: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.first):
            return np.zeros((0, weights.shape[1]), dtype=np.float32)
        total = np.add.reduceat(weights[self.parts], self.first, axis=0)
        for column in self.whole:
            total += weights[column]
        return total

    def gradient(self, per_word: np.ndarray, size: int) -> np.ndarray:
        lengths = np.diff(np.append(self.first, len(self.parts)))
        slots = np.concatenate([self.parts, *self.whole])
        values = np.concatenate([np.repeat(per_word, lengths, axis=0)] + [per_word] * len(self.whole))
        return np.stack([np.bincount(slots, values[:, k], size) for k in range(per_word.shape[1])], axis=1)


def _slot(code: np.ndarray, kind: int) -> np.ndarray:
    """Feature number of a code of at most 24 bits."""
    spread = (code.astype(np.uint32) + np.uint32(kind << 25)) * np.uint32(0x9E3779B1)
    spread ^= spread >> np.uint32(15)
    return ((spread * np.uint32(0x85EBCA77)) >> np.uint32(32 - LOG2_FEATURES)).astype(np.int32)


def word_features(column: pa.Array, size: int = words.CHUNK_BYTES) -> Iterator[tuple[int, Features]]:
    """Features of all words of the column, in groups of whole rows with the first row's number."""
    data, bounds = words.text_bytes(column)
    for first_row, last_row in words.row_chunks(bounds, size):
        part = data[bounds[first_row] : bounds[last_row]]
        own = bounds[first_row : last_row + 1] - bounds[first_row]
        starts, ends = words.word_spans(part, own, words.LETTERS_AND_DIGITS)
        lower = words.lower_case(part).astype(np.uint32)
        before = np.concatenate([[0, 0], lower]).astype(np.uint32)[: len(lower) + 2]
        one, two = before[1:-1].copy(), before[:-2].copy()
        one[starts] = 0
        two[starts] = 0
        two[np.minimum(starts + 1, len(two) - 1)] = 0
        lengths = ends - starts
        first = np.cumsum(lengths) - lengths
        inside = np.arange(int(lengths.sum())) + np.repeat(starts - first, lengths)
        last = ends - 1
        ending = np.zeros((3, len(starts)), dtype=np.uint32)
        ending[0] = lower[last]
        ending[1] = ending[0] << np.uint32(8) | np.where(lengths > 1, lower[np.maximum(last - 1, 0)], 0).astype(np.uint32)
        ending[2] = ending[1] << np.uint32(8) | np.where(lengths > 2, lower[np.maximum(last - 2, 0)], 0).astype(np.uint32)
        lexicon = (words.span_hashes(part, starts, ends) & np.uint64(0xFFFFFF)).astype(np.uint32)
        yield first_row, Features(
            parts=_slot(lower[inside] | one[inside] << np.uint32(8) | two[inside] << np.uint32(16), 0),
            first=first,
            whole=np.stack([_slot(ending[1], 1), _slot(ending[2], 2), _slot(lexicon, 3)]),
            counts=np.diff(np.searchsorted(starts, own)),
        )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, counts: np.ndarray, pairs: np.ndarray | None = None,
) -> np.ndarray:
    """Probability of each label for each word, given all words of its chain.

    ``pairs``, if given, gets the expected number of each pair of neighbouring labels added.
    """
    local = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    step = np.exp(transitions - transitions.max()).astype(local.dtype)
    start, length, _ = chains.cut_chains(counts, LONGEST_CHAIN)
    forward, backward = np.empty_like(local), np.empty_like(local)
    walk = list(chains.steps(start, length))
    for t, at in enumerate(walk):
        here = local[at] if t == 0 else (forward[at - 1] @ step) * local[at]
        forward[at] = here / here.sum(axis=1, keepdims=True)
    for t in range(len(walk) - 1, -1, -1):
        at, going_on = walk[t], len(walk[t + 1]) if t + 1 < len(walk) else 0
        backward[at[going_on:]] = 1
        if going_on:
            following = walk[t + 1]
            there = backward[following] * local[following]
            here = there @ step.T
            backward[at[:going_on]] = here / here.sum(axis=1, keepdims=True)
            if pairs is not None:
                both = forward[at[:going_on], :, None] * step * there[:, None, :]
                pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def _training_chains(texts: list[str], labels: list[int], seed: int = 0) -> tuple[pa.Array, np.ndarray]:
    """Texts that join pieces of the samples in random order, and each word's label."""
    pieces = []
    for text, label in zip(texts, labels):
        tokens = text.split()
        pieces += [(tokens[k : k + PIECE_WORDS], label) for k in range(0, len(tokens), PIECE_WORDS)]
    order = np.random.default_rng(seed).permutation(len(pieces))
    rows = [" ".join(" ".join(pieces[i][0]) for i in order[k : k + PIECES_PER_CHAIN]) for k in range(0, len(order), PIECES_PER_CHAIN)]
    sizes = [int(f.counts.sum()) for i in order for _, f in word_features(pa.array([" ".join(pieces[i][0])]))]
    return pa.array(rows, pa.string()), np.repeat([pieces[i][1] for i in order], sizes)


def fit(texts: list[str], languages: list[str]) -> Model:
    """Fit the field to labelled texts by gradient ascent on the likelihood (on the driver)."""
    names = sorted(set(languages))
    size, n = 1 << LOG2_FEATURES, len(names)
    model = Model(names, np.zeros((size, n), dtype=np.float32), np.zeros((n, n)))
    if n < 2:
        return model
    column, label = _training_chains(texts, [names.index(x) for x in languages])
    groups, at = [], 0
    for _, group in word_features(column, FIT_BYTES):
        groups.append((group, label[at : at + int(group.counts.sum())]))
        at += int(group.counts.sum())
    squares, pair_squares = np.full((size, n), 1e-6), np.full((n, n), 1e-6)
    for _ in range(ROUNDS):
        for first in range(0, len(groups), GROUPS_PER_STEP):
            slope, pairs = -0.1 * model.features.astype(np.float64), np.zeros((n, n))
            for group, own in groups[first : first + GROUPS_PER_STEP]:
                expected = np.zeros((n, n))
                error = -forward_backward(group.scores(model.features), model.transitions, group.counts, expected)
                error[np.arange(len(own)), own] += 1
                slope += group.gradient(error, size)
                inner = np.ones(len(own), dtype=bool)
                inner[words.bounds_of(group.counts)[:-1][group.counts > 0]] = False
                inner = np.flatnonzero(inner)
                pairs += np.bincount(own[inner - 1] * n + own[inner], minlength=n * n).reshape(n, n) - expected
            squares += slope**2
            pair_squares += pairs**2
            model.features += (0.3 * slope / np.sqrt(squares)).astype(np.float32)
            model.transitions += 0.3 * pairs / np.sqrt(pair_squares)
    return model


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", passages_per_language: int = PASSAGES_PER_LANGUAGE,
) -> Model:
    """Fit a model to a bounded sample of the labelled texts.

    Whole texts are cut into passages of ``PASSAGE_CHARACTERS`` characters, and from each language at
    most ``passages_per_language`` different ones are taken, chosen by hash.  Rows without text or
    language are left out.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    # Only texts for about four times the wanted number of passages are cut, however many a language has.
    share = F.lit(0.0)
    for row in labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect():
        share = F.when(F.col("lang") == row["lang"], min(1.0, 4 * passages_per_language / max(1, row["texts"]))).otherwise(share)
    chosen = labelled.where(F.shiftrightunsigned(F.xxhash64("text", F.lit(1)), 11) / float(1 << 53) < share)
    passages = chosen.select("lang", F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARACTERS}}}"), F.lit(0))).alias("text"))
    sample = (
        passages.where(F.col("text").rlike(r"\p{L}"))
        .withColumn("place", F.xxhash64("text", F.lit(2))).dropDuplicates(["lang", "place"])
        .withColumn("n", F.row_number().over(W.partitionBy("lang").orderBy("place", "text")))
        .where(F.col("n") <= passages_per_language)
        .orderBy("lang", "n").select("text", "lang").toArrow()
    )
    return fit(sample["text"].to_pylist(), sample["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score`` (the mean probability of that
    language over all words, 0 to 1) and ``shares``, the mean probability of every language.

    A null text or one without a letter is ``und`` with score 0 and no shares, and so is every
    text if the model knows no language.  Ties go to the language that sorts first.  Whole texts
    are read, in chains of at most 512 words.  Rows with equal or null ids are labelled each for
    itself; other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast((model.features, model.transitions.astype(np.float32)))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, transitions = known.value
        n = len(transitions)
        for batch in batches:
            for first, group in word_features(batch.column(1)):
                rows = len(group.counts)
                means = np.zeros((rows, n))
                if n and len(group.first):
                    given = forward_backward(group.scores(features), transitions, group.counts)
                    filled = np.flatnonzero(group.counts)
                    begins = words.bounds_of(group.counts)[:-1][filled]
                    means[filled] = np.add.reduceat(given.astype(np.float64), begins, axis=0) / group.counts[filled, None]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, rows),
                    pa.FixedSizeListArray.from_arrays(pa.array(means.ravel()), n).cast(pa.list_(pa.float64()))
                    if n else pa.array([[]] * rows, pa.list_(pa.float64())),
                ], names=["id", "means"])

    schema = words.schema_with_id(docs, id_col, "means array<double>")
    # Words with no letter, such as numbers, say nothing on their own, so such texts are emptied.
    text = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    means = docs.select(F.col(id_col).alias("id"), text.alias("text")).mapInArrow(label, schema)
    best = F.array_max("means")
    found = F.coalesce(best, F.lit(0.0)) > 0
    names = F.array(*(F.lit(x) for x in model.languages)).cast("array<string>")
    return means.select(
        F.col("id").alias(id_col),
        F.when(found, F.get(names, F.array_position("means", best).cast("int") - 1)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(found, F.least(best, F.lit(1.0))).otherwise(0.0).alias("score"),
        F.when(found, F.map_from_arrays(names, "means")).alias("shares"),
    )
