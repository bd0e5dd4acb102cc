import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinemill.llm import packing
from tests.llm.texts import ODD_TEXTS, sentence

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_each_document_whole(spark, vocabulary):
    rng = random.Random(7)
    texts = [*ODD_TEXTS, "a <|endoftext|> b", "  don't\n\n\tstop  ", sentence(rng, 3000), "é" * 5000, sentence(rng, 50)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)
    rows = packing.pack_documents(docs, vocabulary).orderBy("doc_id", "start").collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    tokenizer = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        own = [r for r in rows if r["doc_id"] == i]
        assert sum((r["ids"] for r in own), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        at = 0
        for r in own:
            assert r["start"] == at and r["offset"] == 0 and r["length"] == len(r["ids"]) <= 2048 and r["length"].bit_count() == 1
            assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes())
            at += r["length"]
        assert all(r["doc_tokens"] == at for r in own)


def test_empty_table_and_wrong_length(spark, vocabulary):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty, vocabulary).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(empty, vocabulary, max_length=1000)


def test_a_million_blanks_are_encoded_like_any_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [" " * 1_500_000 + "x", "word <|endoftext|> " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(path)
    for row in packing.pack_documents(docs, path).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("pieces")).collect():
        ids = [i for piece in row.pieces for i in piece.ids]
        assert ids == [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, packing.END_ID]
