import random

from pyspark.sql import functions as F

import corpus_pipeline
from cinemill.session import checkpointed
from tests.llm.texts import ODD_TEXTS, edited

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, items string"
ENGLISH = "the of and a to in is was that for it with as his on be at by had not are but from or have an they which one".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat".split()


def prose(rng, words, lines=6):
    return "\n".join(" ".join(rng.choice(words) for _ in range(20)) for _ in range(lines))


def test_stages_take_out_what_they_should_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(6)
    texts = {i: prose(rng, ENGLISH if i % 2 else GERMAN) for i in range(40)}
    item = " ".join(rng.sample(ENGLISH, 15))
    texts[100] = edited(rng, texts[1].replace("\n", " "), 2)
    texts[0], texts[101] = texts[0].replace("\n", " "), edited(rng, texts[0].replace("\n", " "), 2)
    texts[102] = f"{prose(rng, ENGLISH, 2)} {item} {prose(rng, ENGLISH, 2)}"
    texts[103] = f"{prose(rng, ENGLISH, 2)}\n{texts[3]}"
    rows = [(i, text, "en" if i % 2 else "de", None, len(text), "x") for i, text in texts.items()]
    rows += [(200 + i, text, None, None, None, None) for i, text in enumerate(ODD_TEXTS)] + [(None, item, "en", None, 1, None), rows[5]]
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clashing = {name: F.lit("x") for name in ("name", "leak", "removed_runs", "id")}
    docs = first = spark.createDataFrame(rows, SCHEMA).withColumns(clashing)
    after = []
    for _, stage in corpus_pipeline.STAGES:
        docs = checkpointed(stage(spark, docs, str(tmp_path)))
        after.append(docs)
    assert all(table.columns == first.columns for table in after[:-1])
    ids = [sorted(str(r["doc_id"]) for r in table.collect()) for table in after[:-1]]
    assert set(map(str, texts)) <= set(ids[0]) and not {"200", "201", "202", "204"} & set(ids[0])
    shortened = {r["doc_id"]: r["text"] for r in after[1].collect()}[103]
    assert texts[103].startswith(shortened) and texts[3] not in shortened
    assert "101" in ids[1] and "101" not in ids[2] and "0" in ids[2] and ids[2].count("5") == 1
    assert "None" in ids[2] and not {"102", "None"} & set(ids[3])
    assert {str(i) for i in range(40)} <= set(ids[3])
    assert {str(r["doc_id"]) for r in after[4].select("doc_id").distinct().collect()} == set(ids[3])


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
