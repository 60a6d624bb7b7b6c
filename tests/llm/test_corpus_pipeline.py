"""The stages of the corpus pipeline: what each keeps and drops, on made-up documents."""

import os
import random

import pyarrow as pa
import pytest

import corpus_pipeline
from feedforge.llm.words import slices


def test_stages(spark, tmp_path):
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choice("aeionrstlm") for _ in range(rng.randint(3, 8))) for _ in range(n))
    item, line = prose(20), "This line stands in very many documents, always the same."
    texts = [prose(80) for _ in range(20)]
    texts += [texts[0] + " more", "too short", "again and again " * 40, f"{prose(60)} {item} {prose(60)}"] + [f"{prose(70)}\n{line}" for _ in range(6)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, line_counts int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:4], [{21, 22}, set(), {20}, {23}]):
        before = {r.doc_id for r in kept.collect()}
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        assert before - {r.doc_id for r in kept.collect()} == gone
    rows = {r.doc_id: r for r in kept.collect()}
    assert sum(line in r.text for r in rows.values()) == 1 and all(r.n_chars == len(r.text) for r in rows.values())
    if "TOKENIZER_DIR" in os.environ:
        encoded = corpus_pipeline.encode_texts(spark, kept, str(tmp_path)).collect()
        assert {(r.doc_id, r.text) for r in encoded} == {(i, r.text) for i, r in rows.items()} and all(r.ids for r in encoded)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_encoding_and_decoding_share_no_task(spark, tmp_path, capsys):
    docs = spark.createDataFrame([(1, "one text"), (2, None), (None, "two texts")], "doc_id long, text string")
    encoded = corpus_pipeline.encode_texts(spark, docs, str(tmp_path))
    encoded.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert {(r.doc_id, r.text) for r in encoded.collect()} == {(1, "one text"), (2, ""), (None, "two texts")}


def test_lists_are_sliced_by_their_elements():
    batch = pa.record_batch({"ids": pa.array([[1] * 3, [2] * 3, None, [3] * 9, [4]])})
    parts = list(slices([batch], "ids", 6))
    assert [p.num_rows for p in parts] == [3, 1, 1] and pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
