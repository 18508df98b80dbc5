from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sealwright.functions import crypto


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.binary(max_size=2048), min_size=1, max_size=25))
def test_seal_rotate_open_returns_any_bytes(spark, bodies):
    # The two KEKs are made up for the test.
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body binary").withColumns(
        {"old": F.unhex(F.lit("0a" * 32)), "new": F.unhex(F.lit("0b" * 24))})
    sealed = crypto.with_fresh_keys(df).withColumns(
        crypto.seal_columns(F.col("body"), F.col("old"), F.lit("a_t1"), F.lit("v1"), F.lit(True))).drop("_dek")
    opened = sealed.withColumn("_plain", crypto.open_envelope(F.col("content"), F.col("wrapped_key"), F.col("old"),
                                                              F.lit("a_t1"), F.lit("v1")))
    rotated = crypto.with_fresh_keys(opened.drop("_iv_body", "_iv_key")).withColumns(
        crypto.seal_columns(F.col("_plain"), F.col("new"), F.lit("b_t1"), F.lit("v2"), F.col("_plain").isNotNull()))
    back = rotated.select("i", "body", "content", crypto.open_envelope(
        F.col("content"), F.col("wrapped_key"), F.col("new"), F.lit("b_t1"), F.lit("v2")).alias("out"),
        crypto.open_envelope(F.col("content"), F.col("wrapped_key"), F.col("old"), F.lit("a_t1"), F.lit("v1")).alias("stale"))
    for r in back.collect():
        assert bytes(r.out) == bytes(r.body)
        assert len(r.content) == len(r.body) + crypto.ENVELOPE_OVERHEAD
        assert r.stale is None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="0123456789ABCDEF-. ", max_size=12), min_size=2, max_size=40))
def test_sequencer_order_equals_zero_padded_text_order(spark, seqs):
    from sealwright.sources.events import sequencer_order
    df = spark.createDataFrame([(i, s) for i, s in enumerate(seqs)], "i int, s string")
    keys = {r.i: r.k for r in df.select("i", sequencer_order(F.col("s")).alias("k")).collect()}
    width = max(len(s) for s in seqs)
    for a in range(len(seqs)):
        for b in range(len(seqs)):
            pa, pb = seqs[a].rjust(width, "0"), seqs[b].rjust(width, "0")
            assert (tuple(keys[a]) < tuple(keys[b])) == (pa < pb)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab/. \t_%é", max_size=10), min_size=1, max_size=40))
def test_unsafe_reasons_match_plain_definition(spark, keys):
    import brute
    from sealwright.functions.paths import unsafe_reasons
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, k string")
    got = {r.i: list(r.r) for r in df.select("i", unsafe_reasons(F.col("k")).alias("r")).collect()}
    assert got == {i: brute.unsafe(k) for i, k in enumerate(keys)}
