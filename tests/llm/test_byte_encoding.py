import os
import random
import struct

import tiktoken

from cinemill.llm import byte_encoding
from cinemill.llm.packing import SPLIT_PATTERN
from cinemill.session import SavedTables


def made_up_texts():
    rng = random.Random(3)
    letters = list("aeiou stn \n\t'’é,.0123456789漢字🙂 　​") + ["the ", "'re", "<|endoftext|>"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(60)]
    return texts + [None, "", " ", "\0", "the the the", "the the the", " " * 1_500_000 + "x", "ab" * 50_000]


def test_ids_equal_the_reference_encoder_and_decode_to_the_text(spark, monkeypatch):
    monkeypatch.setattr(byte_encoding, "BLOCK_CHARACTERS", 500)
    monkeypatch.setattr(byte_encoding, "BUCKET_WORDS", 100)
    ranks = byte_encoding.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = made_up_texts()
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(texts)] + [(None, "of no id", "x"), (4, "again", "x")], "doc_id long, text string, ids string"
    )
    tables = SavedTables(spark)
    encoded = tables.save(byte_encoding.encode_texts(docs, ranks, tables))
    found = {(r.doc_id, struct.unpack(f"<{len(r.ids) // 4}i", r.ids)) for r in encoded.collect()}
    wanted = {
        # The encoder itself fails on more than a million blanks in a row.
        (i, tuple(encoder.encode_ordinary(t or "") if len(t or "") < 1_000_000 else [220] * 1_499_999 + encoder.encode_ordinary(" x")))
        for i, t in [*enumerate(texts), (None, "of no id"), (4, "again")]
    }
    assert found == wanted
    decoded = byte_encoding.decode_ids(encoded, {"decoded": byte_encoding.token_table(ranks)}).collect()
    assert sorted((bytes(r.decoded) for r in decoded)) == sorted((t or "").encode() for t in [*texts, "of no id", "again"])


def test_empty_table(spark):
    tables = SavedTables(spark)
    docs = spark.createDataFrame([], "doc_id long, text string")
    encoded = byte_encoding.encode_texts(docs, {b"a": 0}, tables)
    assert encoded.count() == 0 and byte_encoding.decode_ids(encoded, {"decoded": [b"a"]}).count() == 0
