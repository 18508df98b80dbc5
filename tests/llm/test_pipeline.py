"""The stages of the corpus pipeline on small invented documents whose columns bear awkward names."""

import os
import random

import pytest

import corpus_pipeline
from sealwright.llm import divergence, linechunks, phrases

AWKWARD = ["words", "common", "_name", "_slot", "_bits", "_gone", "_row", "_spans", "n_words", "n_removed", "a.b", "rest", "row", "key",
           "doc", "kept", "part", "lang_", "component_id", "fingerprint", "gone", "spans", "_classes", "name", "like`this"]
SCHEMA = "doc_id long, text string, lang string, n_chars long, " + ", ".join("`" + c.replace("`", "``") + "` string" for c in AWKWARD)


def table(spark, texts):
    rows = [(i, t, [None, "en"][(i or 0) % 2], len(t or ""), *(f"{c}-{i}" for c in AWKWARD)) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def line(rng):
    return " ".join(rng.choice("the of and to in river stone light paper ring Oslo maple".split()) + str(rng.randrange(40)) for _ in range(12))


def odd_texts():
    rng = random.Random(4)
    texts = ["\n".join(line(rng) for _ in range(8)) for _ in range(12)]
    texts += [texts[0], texts[1] + "\n" + line(rng), None, "", " \n", "word " * 5000, line(rng)]
    return [*enumerate(texts), (0, texts[0]), (None, texts[2]), (None, None)]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_of_any_name(spark, name, stage):
    docs = table(spark, odd_texts())
    after = stage(spark, docs, "")
    assert after.schema.simpleString() == docs.schema.simpleString()
    rows = after.collect()
    assert len(rows) >= (5 if name == "quality rules" else 12)
    for row in rows:
        assert row[4:] == tuple(f"{c}-{row.doc_id}" for c in AWKWARD)
        assert name == "quality rules" or row.n_chars == len(row.text or "")
    assert stage(spark, table(spark, []), "").count() == 0


@pytest.mark.parametrize("operator", [divergence.judge, linechunks.remove_repeated_chunks, phrases.remove_repeats])
def test_operators_keep_columns_of_any_name(spark, operator):
    docs = table(spark, odd_texts())
    after = operator(docs)
    new = {"n_words", "n_removed"} if operator is phrases.remove_repeats else {"n_words"} if operator is divergence.judge else set()
    assert after.count() == docs.count() and set(docs.columns) <= set(after.columns)
    for row in after.collect():
        values = dict(zip(after.columns, row))
        assert all(values[c] == f"{c}-{row.doc_id}" for c in AWKWARD if c not in new)


def test_no_line_is_lost_between_line_and_near_dedup(spark):
    rng, texts = random.Random(9), []
    for _ in range(40):  # two texts that differ in capitals, but for ten lines
        lines = [line(rng) for _ in range(60)]
        texts += ["\n".join(lines), "\n".join(lines[:10] + [x.upper() for x in lines[10:]])]
    order = rng.sample(range(len(texts)), len(texts))
    docs = table(spark, list(zip(order, texts)))
    kept = corpus_pipeline.near_dedup(spark, corpus_pipeline.line_dedup(spark, docs, ""), "").collect()
    left = {x.lower() for r in kept for x in r.text.split("\n")}
    assert len(kept) < len(texts) and left == {x.lower() for t in texts for x in t.split("\n")}


def test_near_dedup_keeps_the_smallest_id(spark):
    text = "\n".join(line(random.Random(1)) for _ in range(9))
    docs = table(spark, [(7, text), (3, text.upper()), (None, text), (9, "other words " * 30), (3, text.upper())])
    assert sorted(r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()) == [3, 9]


def test_whole_pipeline(spark, data_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 4096
    assert len({r.doc_id for r in rows}) > 50
