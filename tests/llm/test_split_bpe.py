"""Word BPE cut at forced borders against the ``tokenizers`` library, on small invented texts."""

import hashlib
import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sealwright.llm import queries, splitbpe

ODD = ["", "  ", " \n\t ", "it's 'sound' ''s !'s 12'34 I'LL", "ΣΑΣ σας İstanbul é ß", "a\x1cb a\x85b a\xa0b a b a​b \x0b c\x00d",
       "<|endoftext|> a<|startoftext|>b", "漢字かな 한국어 ١٢٣ ½ ⅷ 😀😀x", "aaaaaaa" * 80, "a" * 50_000, "word,\r\nnext\rline", "one " * 30_000]
PARTS = ["a", "e", "'", "s", "t", "re", " ", "\n", "1", ".", "é", "Σ", "ς", "́", "ñ", "漢", "!", "\x1f", "　", "\t", "ª", "İ"]


@pytest.fixture(scope="module")
def file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.tokenizer("word_bpe_49k.json")


def texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(800)]


def test_ids_and_texts_equal_those_of_the_library(spark, file):
    library = Tokenizer.from_file(file)
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(0, "again", "x"), (0, "again", "x"), (None, "no id", None), (-1, None, None)]
    found = splitbpe.decode_ids(splitbpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), file), file)
    want = [(i, e.ids, library.decode(e.ids, skip_special_tokens=False))
            for i, t, _ in rows for e in [library.encode(t or "", add_special_tokens=False)]]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.ids, r.decoded) for r in found.collect()), key=order) == sorted(want, key=order)


def test_no_token_reaches_over_a_border(file):
    with open(file) as f:
        spec = f.read()
    codec, letters = splitbpe.SplitBpe(spec), splitbpe.byte_letters()
    assert 0 < codec.joined.sum() < codec.joined.size
    tokens = [t.removesuffix("</w>") for t in json.loads(spec)["model"]["vocab"]]
    pairs = {t[i:i + 2] for t in tokens for i in range(len(t) - 1)}
    assert pairs == {letters[a] + letters[b] for a, b in np.argwhere(codec.joined)}


def test_other_tokenizers_are_refused(file):
    with pytest.raises(splitbpe.UnsupportedTokenizer):
        with open(queries.tokenizer("byte_bpe_50k.json")) as f:
            splitbpe.SplitBpe(f.read())


def test_digests_of_a_table(spark, file, scratch):
    spark.createDataFrame([(1, "The end."), (2, None), (3, "")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in queries.split_bpe_round_trip(spark, scratch).collect()}
    ids = Tokenizer.from_file(file).encode("The end.", add_special_tokens=False).ids
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (rows[1].n_tokens, rows[1].ids_sha256) == (len(ids), digest(" ".join(map(str, ids))))
    assert rows[1].decoded_sha256 == digest("the</w> end</w> .</w>")
    assert rows[2][1:] == rows[3][1:] == (0, digest(""), digest(""))


def test_empty_table(spark, file):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert splitbpe.decode_ids(splitbpe.encode_texts(empty, file), file).count() == 0
