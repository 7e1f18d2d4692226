"""The corpus pipeline on a small corpus.  All texts are invented for this test."""

import os
import random
import tempfile

import pytest

import corpus_pipeline


def test_pipeline_packs_what_its_stages_keep(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    pick, folder = random.Random(9), tempfile.mkdtemp(prefix="tw-corpus-")
    text = lambda: " ".join(f"{pick.choice(['river', 'stone', 'cloud', 'lamp'])}{pick.randrange(5000)}" for _ in range(120))
    clean = {k: text() for k in range(60)}
    insults = {k: text() + " blorgish snarf blorgish" for k in range(100, 130)}
    item = text()
    copied = {200: clean[0], 201: clean[1] + " \n", 202: clean[2].replace("river", "RIVER")}  # the last is near, as letters' case doesn't count there
    odd = [(300, None), (301, ""), (None, text()), (302, clean[3] + " " + item), (5, clean[5])]
    rows = [*clean.items(), *insults.items(), *copied.items(), *odd]
    docs = [(k, t, "en", f"src{n}", len(t or ""), "extra") for n, (k, t) in enumerate(rows)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int, _row_key string").write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, 0) for k in range(50)] + [(k, 1, 1) for k in range(100, 125)] + [(None, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    # 201 has more characters than its copy, so it stays in the place of 1; the empty texts are copies of each other
    assert {r["doc_id"] for r in pieces} == {*clean, 201, 300, None} - {1}
    length = {}
    for r in pieces:
        length[r["sequence_id"]] = length.get(r["sequence_id"], 0) + r["length"]
    assert max(length.values()) <= 4096 and sum(length.values()) == sum({r["doc_id"]: r["doc_tokens"] for r in pieces}.values())
