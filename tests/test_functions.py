import hashlib

from pyspark.sql import functions as F

from sealwright.functions import crypto, keyrefs
from sealwright.functions.json import strict_json
from sealwright.functions.paths import unsafe_reasons
from sealwright.sources.events import sequencer_order

MAP = "map<string,string>"


def refs(spark, rows):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(rows)], f"i int, m {MAP}")
    out = df.select("i", keyrefs.key_ref(F.col("m")).alias("r")).orderBy("i").collect()
    return [(r.r.label, r.r.version, r.r.spelling, r.r.ref_status) for r in out]


def test_key_ref_spellings_and_defects(spark):
    rows = [
        {"x-amz-matdesc": '{"dpKeKLabel":"core_t00","dpKeKVersion":"v1"}'},
        {"x-amz-matdesc": '{"dpKekLabel": "core_t01", "dpKekVersion": "v2"}'},
        {"dpKekLabel": "plain_t02", "dpKekVersion": "v3"},
        {"x-amz-matdesc": '{"dpKekLabel":"a_t1","dpKekVersion":"v1","dpKeKLabel":"b_t2","dpKeKVersion":"v2"}'},
        {"x-amz-matdesc": '{"dpKeKLabel": "core_t00", "dpKekVersion": "v1"}'},
        {"x-amz-matdesc": "{oops"},
        {"x-amz-matdesc": "{}", "dpKekLabel": "p_t1", "dpKekVersion": "v1"},
        {"x-amz-matdesc": "{}"},
        {"dpkeklabel": "lower_t1", "dpkekversion": "v1"},
        None,
        {"dpKekLabel": "only_label"},
        {"x-amz-matdesc": '{"dpKeKLabel":"x_t1","dpKeKVersion":2}'},
        {"x-amz-matdesc": '{"dpKeKLabel":"x_t1","dpKeKVersion":"v1",}'},
        {"x-amz-matdesc": '{"dpKeKLabel": "q\\"t", "dpKeKVersion": "v1", "note": "\\u00fc"}'},
    ]
    assert refs(spark, rows) == [
        ("core_t00", "v1", "dpKeK", "ok"),
        ("core_t01", "v2", "dpKek", "ok"),
        ("plain_t02", "v3", "plain", "ok"),
        ("b_t2", "v2", "dpKeK", "ok"),
        (None, None, None, "bad_key_ref"),
        (None, None, None, "bad_key_ref"),
        ("p_t1", "v1", "plain", "ok"),
        (None, None, None, "no_key_ref"),
        (None, None, None, "no_key_ref"),
        (None, None, None, "no_key_ref"),
        (None, None, None, "bad_key_ref"),
        (None, None, None, "bad_key_ref"),
        (None, None, None, "bad_key_ref"),
        ('q"t', "v1", "dpKeK", "ok"),
    ]


def test_canonical_matdesc_escapes_and_keeps_unicode(spark):
    row = spark.range(1).select(keyrefs.canonical_matdesc(F.lit('a"bé'), F.lit("v1")).alias("j")).first()
    assert row.j == '{"dpKeKLabel":"a\\"bé","dpKeKVersion":"v1"}'


def test_target_label(spark):
    labels = ["a_b_c", "abc", "a_b_", "core_eu_t03", "edge_t05_", None]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    got = [r.t for r in df.select(keyrefs.target_label(F.lit("new"), F.col("l")).alias("t")).collect()]
    assert got == ["new_c", "new_abc", "new_b", "new_t03", "new_t05", None]


def test_strict_json(spark):
    texts = ['{"a":"x"}', '{"a":"x"} junk', '{"a":"x",}', "{'a':'x'}", '{"a":NaN}', "", '{"a":1},{"b":2}', "[1]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ok for r in df.select(strict_json(F.col("t")).isNotNull().alias("ok")).collect()]
    assert got == [True, False, False, False, False, False, False, True]


def test_unsafe_reasons(spark):
    keys = ["/abs", "a/../b", "a//b", "dir/", "a/ b", "a/b ", "ok/.hidden/_x%/été", "a/./b", "fine name/x.gz"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [list(r.r) for r in df.select(unsafe_reasons(F.col("k")).alias("r")).collect()]
    assert got == [["absolute", "empty_segment"], ["dot_segment"], ["empty_segment"], ["folder_marker"],
                   ["edge_blank"], ["edge_blank"], [], ["dot_segment"], []]


def test_sequencer_order_matches_padded_comparison(spark):
    seqs = ["0A", "A", "00B1", "B0", "9", "10", "000", "", "0FF", "F", "0-1", "-", "01"]
    df = spark.createDataFrame([(s,) for s in seqs], "s string")
    ordered = [r.s for r in df.orderBy(sequencer_order(F.col("s")), "s").collect()]
    width = max(len(s) for s in seqs)
    expected = sorted(seqs, key=lambda s: (s.rjust(width, "0"), s))
    assert ordered == expected


def test_gcm_published_vector(spark):
    row = spark.range(1).select(crypto.gcm_encrypt(F.unhex(F.lit("00" * 16)), F.unhex(F.lit("00" * 32)),
                                                   F.unhex(F.lit("00" * 12)), F.lit("")).alias("c")).first()
    assert bytes(row.c).hex() == "00" * 12 + "cea7403d4d606b6e074ec5d3baf39d18" + "d0d1c8a799996bf0265b98b5d48ab919"


def test_envelope_round_trip_and_binding(spark):
    # Keys here are made up for the test.
    bodies = [b"", b"x", bytes(range(256)), b"a" * 17, b"same", b"same"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body binary")
    df = df.withColumn("kek", F.unhex(F.lit("11" * 32)))
    sealed = crypto.with_fresh_keys(df).withColumns(
        crypto.seal_columns(F.col("body"), F.col("kek"), F.lit("k_t1"), F.lit("v1"), F.lit(True)))
    rows = sealed.select(
        "i", "body", "content", "wrapped_key", "_dek",
        crypto.open_envelope(F.col("content"), F.col("wrapped_key"), F.col("kek"), F.lit("k_t1"), F.lit("v1")).alias("ok"),
        crypto.open_envelope(F.col("content"), F.col("wrapped_key"), F.col("kek"), F.lit("k_t1"), F.lit("v2")).alias("relabelled"),
        crypto.open_envelope(F.col("content"), F.col("wrapped_key"), F.unhex(F.lit("22" * 32)), F.lit("k_t1"), F.lit("v1")).alias("wrong"),
    ).orderBy("i").collect()
    for r in rows:
        assert bytes(r.ok) == bytes(r.body)
        assert len(r.content) == len(r.body) + crypto.ENVELOPE_OVERHEAD
        assert len(r.wrapped_key) == crypto.WRAPPED_KEY_BYTES
        assert r.relabelled is None and r.wrong is None
    assert len({bytes(r._dek) for r in rows}) == len(rows)
    assert bytes(rows[4].content) != bytes(rows[5].content)


def test_fresh_keys_differ_between_runs(spark):
    df = crypto.with_fresh_keys(spark.range(50)).select("_dek", "_iv_body")
    first = {bytes(r._dek) for r in df.collect()}
    second = {bytes(r._dek) for r in df.collect()}
    assert len(first) == 50 and not first & second


def test_md5_base64(spark):
    row = spark.range(1).select(crypto.md5_base64(F.lit(b"abc")).alias("m")).first()
    import base64
    assert row.m == base64.b64encode(hashlib.md5(b"abc").digest()).decode()


def test_trailing_text_that_closes_a_bracket_is_not_json(spark):
    texts = ['{"a":1}] junk', '{"a":1}} junk', '{"a":1}', '1, 2', ' [1] ']
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert [r.ok for r in df.select("i", strict_json(F.col("t")).isNotNull().alias("ok")).orderBy("i").collect()] == [
        False, False, True, False, True]


def test_manifest_lines_of_any_white_space_are_skipped(spark):
    from sealwright.sources.manifests import manifest_lines
    body = '{"a":1}\n\u00a0 \u2003\r\n\n{"a":2}'
    lines = manifest_lines(spark.createDataFrame([("m", body)], "path string, body string"))
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 4]
