import os
import random
from collections import Counter

import numpy as np
import sentencepiece
import tokenizers

from cinemill.llm import token_alignment
from cinemill.session import SavedTables


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts():
    rng = random.Random(4)
    words = ["the", "The", "international", "straße", "漢字", "🙂", "x1", "42", "don't", "  ", "\n", "▁", "<s>", "<|endoftext|>", "　", "."]
    texts = [rng.choice(["", " "]).join(rng.choice(words) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    return texts + [None, "", " ", "a", "the the the", "the the the", "\0", " " * 1_500_000 + "x"]


def brute_force(texts):
    """Groups and links of each text, token by token."""
    a_model = tokenizers.Tokenizer.from_file(folder("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=folder("piece_bpe_32k.model"))
    byte_of = token_alignment.byte_characters()
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_model.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = []
        for i in b_model.encode(text or ""):
            piece = b_model.id_to_piece(i)
            b.append((i, bytes.fromhex(piece[3:5]) if piece.startswith("<0x") else piece.replace("▁", " ").encode()))
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            found.append(([], [], [], []))
            continue
        groups, links, at = [], [], [0, 0]
        own, other = [], []
        end, a, b = len(whole), iter(a), iter(b)
        while min(at) < end:
            side = 0 if at[0] <= at[1] else 1
            i, t = next((a, b)[side])
            (own, other)[side].append(i)
            at[side] += len(t)
            if at[0] == at[1]:
                groups.append((own, other))
                links.append((own[-1], other[-1]))
                own, other = [], []
        found.append(([i for g in groups for i in g[0]], [i for g in groups for i in g[1]], groups, links))
    return found


def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_CHARACTERS", 100)
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 50)
    texts = made_up_texts()
    wanted = brute_force(texts)
    counts = Counter(link for *_, links in wanted for link in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    tables = SavedTables(spark)
    aligned = tables.save(token_alignment.align_tokens(docs, folder("byte_bpe_50k.json"), folder("piece_bpe_32k.model")))
    rows = {r.doc_id: r for r in token_alignment.count_links(aligned, tables).collect()}
    assert len(rows) == len(texts)
    for i, (a, b, groups, links) in enumerate(wanted):
        row = rows[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links)), texts[i]
        assert row.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)


def test_overlapping_tokens_are_paired():
    one, other = token_alignment.overlaps(np.array([2, 5, 6]), np.array([1, 5, 6]))
    assert list(zip(one.tolist(), other.tolist())) == [(0, 0), (0, 1), (1, 1), (2, 2)]


def test_blocks_of_links_are_bounded_within_a_batch():
    import pyarrow as pa

    links = [np.arange(i, i + 30, dtype="<i8").tobytes() for i in range(20)] + [None]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(21)), "links": pa.array(links, pa.binary())})
    blocks = pa.Table.from_batches(token_alignment.numbered_links([batch, batch], 50)).to_pylist()
    assert all(sum(block["counts"]) <= 60 for block in blocks)
    assert [row["doc_id"] for block in blocks for row in block["rows"]] == 2 * list(range(21))
    found = []
    for block in blocks:
        pairs = np.array(block["pairs"], dtype="<i8")[token_alignment.unpacked(block["places"])]
        found += [part.tobytes() for part in np.split(pairs, np.cumsum(block["counts"])[:-1])]
    assert found == 2 * [x or b"" for x in links]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.align_tokens(docs, folder("byte_bpe_50k.json"), folder("piece_bpe_32k.model"))
    assert token_alignment.count_links(aligned, SavedTables(spark)).count() == 0
