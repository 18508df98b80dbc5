"""Operators on training data against brute-force versions, on small invented rows with odd ones among them."""

import base64
import collections
import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash

from tokenizers import Tokenizer

from sealwright.llm import (bytebpe, components, divergence, linechunks, linecrf, packing, phrases, queries, rangecoder,
                            simhash, topk, urlmodel, wordtokens)

WORDS = "the of and to in river stone über señal 漢字 light, dark. paper ring".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed=0):
    """Made-up texts: copies, shared passages, nulls, blanks, a very long text and a repeated row."""
    rng = random.Random(seed)
    text = lambda n: "\n".join(" ".join(rng.choice(WORDS) for _ in range(9)) for _ in range(n))
    shared = text(4)
    texts = [text(6), text(3) + "\n" + shared, shared + "\n" + text(5), None, "", " \n\t ", text(1500), "one", shared]
    texts += [texts[0], texts[0] + " end", "ß " * 30]
    rows = [(i, t, ["en", None, "xx"][i % 3], "s", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, shared, "en", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.tokenizer(name)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ["A b  c d e", "one", "x y", "é É a\x0bb", *(t for _, t, *_ in invented() if t and t.strip())]:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
        n = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)]
        bits = [2 * sum(h >> b & 1 for h in hashes) > len(hashes) for b in range(64)]
        assert simhash.fingerprint(text, 3) == sum(1 << b for b, on in enumerate(bits) if on)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


@pytest.mark.parametrize("part", [2048, 4])
def test_close_fingerprints_are_connected(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "BUCKET_PART", part)
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:6]:
        for _ in range(12):
            start ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(start)
    signed = np.array(sorted(prints), np.uint64).view(np.int64)
    links = simhash.close_links(spark.createDataFrame([(int(x),) for x in signed], "fingerprint long"), 3)
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    assert grouped({x: found.get(x, x) for x in signed.tolist()}) == grouped(brute_components(signed, 3))


def grouped(roots):
    groups = collections.defaultdict(set)
    for node, root in roots.items():
        groups[root].add(node)
    return set(map(frozenset, groups.values()))


def brute_components(prints, distance):
    root = {x: x for x in prints.tolist()}
    for a in prints.tolist():
        for b in prints[np.bitwise_count(prints.view(np.uint64) ^ np.int64(a).astype(np.uint64)) <= distance].tolist():
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    return root


def test_near_duplicates_of_odd_rows(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 14 and group[9] == 0 and group[3] == group[4] == group[5] == 3 and group[None] == 8
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("share", [65_536, 50])
def test_largest_products(spark, monkeypatch, share):
    monkeypatch.setattr(topk, "CANDIDATES", share)
    rng = np.random.default_rng(0)
    vectors = {i: rng.integers(-9, 9, 6).tolist() for i in range(150)}
    rows = [*vectors.items(), (7, vectors[7]), (200, None), (None, [1] * 6), (201, [None] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = collections.defaultdict(list)
    for r in topk.largest_products(table, table.where("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
    for q in range(0, 150, 10):
        assert got[q] == sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
    assert set(got) == set(range(0, 150, 10))
    assert topk.largest_products(table.limit(0), table.limit(0)).count() == 0


def test_an_id_with_many_vectors_takes_one_place(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 16)
    rng = np.random.default_rng(8)
    rows = [(int(i), rng.integers(-9, 9, 6).tolist()) for i in rng.integers(0, 30, 400)]
    rows += [(30, [90 + i] * 6) for i in range(12)]
    query = [(99, [1, 2, 3, 4, 5, 6])]
    best = collections.defaultdict(lambda: -(1 << 62))
    for i, v in rows:
        best[i] = max(best[i], int(np.dot(query[0][1], v)))
    schema = "vec_id long, vector array<long>"
    got = topk.largest_products(spark.createDataFrame(rows, schema), spark.createDataFrame(query, schema), 10).orderBy("rank")
    assert [(-r.score, r.vec_id) for r in got.collect()] == sorted((-s, i) for i, s in best.items())[:10]


def test_byte_bpe_equals_tiktoken_and_decodes(docs, empty):
    path = tokenizer("byte_bpe_50k.tiktoken")
    codec = bytebpe.ByteBpe(open(path, "rb").read())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    wanted = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(2)
    texts = ["".join(rng.choice(" \t\n\x1c\x85 aéb1's.,漢🙂-") for _ in range(rng.randrange(40))) for _ in range(500)]
    texts += ["a" * 2000 + " " * 500, "abcdefghij" * 90]
    ids, counts = codec.encode(texts)
    ends = np.cumsum(counts)
    assert [ids[e - n:e].tolist() for e, n in zip(ends, counts)] == [wanted.encode_ordinary(t) for t in texts]
    rows = bytebpe.decode_ids(bytebpe.encode_texts(docs, path), path).collect()
    assert collections.Counter(bytes(r.bytes) for r in rows) == collections.Counter((t or "").encode() for _, t, *_ in invented())
    assert bytebpe.encode_texts(empty, path).count() == 0


def test_decoding_takes_little_memory_beside_the_bytes():
    ranks = b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256))
    codec, ids = bytebpe.ByteBpe(ranks), np.arange(4_000_000, dtype=np.int32) % 256
    tracemalloc.start()
    data, lengths = codec.decode(ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert data.tobytes() == ids.astype(np.uint8).tobytes() and (lengths == 1).all()
    assert peak < 16 * len(ids)


def test_groups_of_ids_keep_all_rows():
    rows = [[1] * n for n in (3, 0, 9, 2, 2, 0, 1)]
    batch = pa.RecordBatch.from_pydict({"key": list(range(7)), "ids": rows}).slice(1)
    parts = [part.column(1).to_pylist() for part in bytebpe.id_groups(batch, most=4)]
    assert sum(parts, []) == rows[1:]
    assert all(len(part) == 1 or sum(map(len, part)) <= 4 for part in parts)


def test_pieces_of_very_unequal_length_merge_alike(monkeypatch):
    ranks = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate([*(bytes([b]) for b in range(256)), b"ab", b"abab"]))
    pieces = [b"ab" * n + b"c" for n in (1, 1, 2, 3, 50, 100, 2, 1)]
    whole = bytebpe.ByteBpe(ranks).encode_pieces(pieces)
    monkeypatch.setattr(bytebpe, "CELLS", 256)
    assert all((a == b).all() for a, b in zip(whole, bytebpe.ByteBpe(ranks).encode_pieces(pieces)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_text_encoder_equals_the_library(name):
    spec = open(tokenizer(name)).read()
    words, plain, rng = wordtokens.text_encoder(spec), Tokenizer.from_str(spec), random.Random(3)
    texts = ["".join(rng.choice(" \n\x85aéb1's.,漢Σσİ-") for _ in range(rng.randrange(30))) for _ in range(500)]
    ids, counts = words.encode(texts)
    ends = np.cumsum(counts)
    assert [ids[e - n:e].tolist() for e, n in zip(ends, counts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_quality_counts_and_guards(docs, empty):
    rows = queries.judge_quality(docs).collect()
    assert len(rows) == 14
    for r in rows:
        words = (r.text or "").encode().split()
        runs = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (r.text or "").split("\n") if x.encode().split()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(again), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r.base_failed and r.kept)
    assert divergence.judge(empty).count() == 0


def test_every_language_has_its_own_reference(spark):
    rows = [(i, " ".join([f"w{i}" if i % 2 else f"W{i}!"] * 60), f"x{i:03}") for i in range(230)]
    judged = divergence.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(judged) == 230 and max(max(r.class_distance, r.word_distance) for r in judged) < 1e-6


def test_repeated_passages_go(docs, empty):
    got = collections.Counter((r.doc_id, r.n_removed, r.text and " ".join(r.text.split())) for r in phrases.remove_repeats(docs).collect())
    named = [(i, (t or "").split()) for i, t, *_ in invented() if i is not None and t is not None]
    first = {}
    for i, words in named:
        for j in range(len(words) - 12):
            first[tuple(words[j:j + 13])] = min(i, first.get(tuple(words[j:j + 13]), i))
    for i, words in named:
        gone = {k for j in range(len(words) - 12) if first[tuple(words[j:j + 13])] < i for k in range(j, j + 13)}
        assert got[i, len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)]
    assert phrases.remove_repeats(docs).columns == [*docs.columns, "n_words", "n_removed"]
    assert phrases.remove_repeats(empty).count() == 0


def test_repeated_chunks_go_but_first_copies_stay(docs, empty):
    texts = {r.doc_id: r.text for r in linechunks.remove_repeated_chunks(docs).collect()}
    given = {i: t for i, t, *_ in invented()}
    assert all("\n".join(linechunks.chunks(t)) == t for t in given.values() if t)
    seen = {c for c in linechunks.chunks(given[0]) if linechunks._long(c)}
    assert texts[0] == given[0] and seen and not seen & set(linechunks.chunks(texts[9]))
    assert texts[3] is None and texts[6] == given[6] and texts[None] == given[None]
    assert linechunks.remove_repeated_chunks(empty).count() == 0


def test_copies_of_whole_texts_leave_nothing(spark):
    rng = random.Random(7)
    line = lambda: " ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 9)))
    texts = ["\n".join(line() + rng.choice(["", "\n", "\n  "]) for _ in range(rng.randrange(2, 30))) for _ in range(200)]
    texts += ["tea\nrice", "\n\nsoup\n\nbread\n"]
    for text in texts:
        parts = linechunks.chunks(text)
        assert "\n".join(parts) == text and all(sum(bool(x.strip()) for x in c.split("\n")) > 1 for c in parts)
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in linechunks.remove_repeated_chunks(table).collect()}
    assert got[0] == texts[0] and not any(got[i] for i in range(len(texts), 2 * len(texts)))


def test_url_rules_and_odd_urls(spark):
    urls = ["http://WWW.Example.com/en/a?b", "http://x.com", "http://a.net/fr/1#z", None, "", "no scheme", "http://o.org/en/1"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urlmodel.judge_urls(table, queries.URL_RULES).collect()}
    assert got[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow") and got[1][:3] == ("x.com", "", None)
    assert got[2] == ("a.net", "/fr/1", "net/fr/", "block") and got[3][:3] == got[5][:3] == ("", "", None)
    assert all(v[3] in ("allow", "block") for v in got.values())


def test_line_field_separates_held_out_documents():
    rng = random.Random(4)
    good = lambda: "\n".join(" ".join(rng.choice(WORDS) for _ in range(8)) for _ in range(rng.randrange(1, 9)))
    bad = lambda: "\n".join("## BUY && NOW $$ " * 3 for _ in range(rng.randrange(1, 9)))
    texts, labels = [f() for _ in range(40) for f in (good, bad)], np.array([1, 0] * 40)
    features, _, lines = linecrf.line_features(texts)
    field = linecrf.train(np.split(features, np.cumsum(lines)[:-1]), labels)
    scores = field.scores([good(), bad(), "", good(), bad()])
    assert min(scores[[0, 3]]) > 0.7 > 0.3 > max(scores[[1, 4]]) and 0 <= scores[2] <= 1


def test_token_blocks_round_trip_and_detect_damage():
    rng = np.random.default_rng(5)
    for ids in (np.zeros(0), rng.integers(0, 2**32, 999), rng.zipf(1.3, 9000) % 49408, np.full(3000, 7)):
        ids = ids.astype(np.uint32)
        assert (rangecoder.decode_block(rangecoder.encode_block(ids)) == ids).all()
    block = bytearray(rangecoder.encode_block(rng.integers(0, 99, 5000)))
    block[-400] ^= 1
    with pytest.raises(ValueError):
        rangecoder.decode_block(bytes(block))


def test_blocks_keep_their_format_with_small_tables():
    block = rangecoder.encode_block((np.arange(20000) ** 2 % 701).astype(np.uint32))
    assert zlib.crc32(block) == 1838655810  # files written earlier stay readable
    assert rangecoder._Models(49_000).two.itemsize == 4 and rangecoder._Models(1 << 31).two.itemsize == 8


def test_packing_respects_every_capacity(spark, docs):
    lengths = np.random.default_rng(6).integers(1, 100, 500)
    for rule, limits in (("norm", (100, 4, 6000)), ("dot", (100, 100, 10**6))):
        sequence, offset = packing.best_fit(lengths, np.array(limits if rule == "dot" else (100, 4, 10**4), float), np.ones(3), rule)
        for s in set(sequence.tolist()):
            own = np.flatnonzero(sequence == s)
            own = own[np.argsort(offset[own])]
            assert offset[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist()
            assert lengths[own].sum() <= 100 and len(own) <= limits[1]
    tokenizer("word_bpe_49k.json")
    rows = queries.pack_documents(docs).collect()
    used = collections.Counter()
    for r in rows:
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 4096 and len({r.doc_id for r in rows}) == 13


def test_attention_cost_decides_between_sequences_with_equal_tokens(spark):
    lengths = [2400, 1900, 1800, 800, 500, 200]  # the last fits after 2400 + 800 + 500 and after 1900 + 1800
    pieces = spark.createDataFrame([(n,) for n in lengths], "length long").coalesce(1)
    place = {r.length: r.sequence_id for r in packing.pack(pieces).collect()}
    assert place[2400] == place[800] == place[500] != place[1900] == place[1800] == place[200]


def test_token_files_keep_ids_and_order(spark, data_dir):
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    folder = f"{data_dir}/sf0.001"
    start = 0
    rows = queries.token_file_index(spark, folder).orderBy("start").collect()
    texts = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    for row, doc in zip(rows, texts, strict=True):
        ids = np.array([*plain.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_decoded_digest_is_the_texts(spark, data_dir):
    tokenizer("byte_bpe_50k.tiktoken")
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.byte_bpe_round_trip(spark, folder).collect():
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
