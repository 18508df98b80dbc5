import datetime as dt


from sealwright.sources import keyring, manifests, store

K16, K24, K32 = "QUFBQUFBQUFBQUFBQUFBQQ==", "QUFBQUFBQUFBQUFBQUFBQUFBQUFBQUFB", "QUFBQUFBQUFBQUFBQUFBQUFBQUFBQUFBQUFBQUFBQUE="


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, path string, body string")


def test_validate_keyring_statuses(spark):
    # Made-up keyring documents; the key values are public test strings.
    body = ('{"a_t1": {"v1": "%s", "v2": "%s", "v3": "%s", "v4": 4096, "v5": null, "v6": "not*b64", '
            '"v7": "QUFB", "v8": " %s", "v9": "%s\\n"}, "dup_t1": {"v1": "%s", "v1": "%s"}, "flat": "x", "A_t1": {"v1 ": "%s"}}'
            % (K16, K24, K32, K32, K16, K16, K32, K16))
    d = docs(spark, [(1, "keyring/k.json", body), (2, "keyring/bad.json", '{"a": {"v1": "x"'),
                     (3, "keyring/crlf.json", '{\r\n "b_t1": {"v1": "%s"}\r\n}' % K32)])
    got = [(r.path, r.position, r.label, r.version, r.status, r.key_bytes)
           for r in keyring.validate_keyring(d).orderBy("path", "position").collect()]
    assert got == [
        ("keyring/bad.json", 0, None, None, "bad_document", None),
        ("keyring/crlf.json", 1, "b_t1", "v1", "ok", 32),
        ("keyring/k.json", 1, "a_t1", "v1", "ok", 16),
        ("keyring/k.json", 2, "a_t1", "v2", "ok", 24),
        ("keyring/k.json", 3, "a_t1", "v3", "ok", 32),
        ("keyring/k.json", 4, "a_t1", "v4", "not_text", None),
        ("keyring/k.json", 5, "a_t1", "v5", "not_text", None),
        ("keyring/k.json", 6, "a_t1", "v6", "bad_base64", None),
        ("keyring/k.json", 7, "a_t1", "v7", "bad_length", None),
        ("keyring/k.json", 8, "a_t1", "v8", "bad_base64", None),
        ("keyring/k.json", 9, "a_t1", "v9", "bad_base64", None),
        ("keyring/k.json", 10, "dup_t1", "v1", "duplicate", None),
        ("keyring/k.json", 11, "dup_t1", "v1", "duplicate", None),
        ("keyring/k.json", 12, "flat", None, "not_object", None),
        ("keyring/k.json", 13, "A_t1", "v1 ", "ok", 16),
    ]
    ring = keyring.read_keyring(d, "keyring/k.json").orderBy("label", "version").collect()
    assert [(r.label, r.version, r.key_bytes) for r in ring] == [
        ("A_t1", "v1 ", 16), ("a_t1", "v1", 16), ("a_t1", "v2", 24), ("a_t1", "v3", 32)]
    assert all(len(r.key_check) == 64 for r in ring)
    assert "kek" not in keyring.read_keyring(d, "keyring/k.json").columns


def test_read_keyring_refuses_unparsable_document(spark):
    d = docs(spark, [(1, "keyring/bad.json", '{"a": ')])
    try:
        keyring.read_keyring(d, "keyring/bad.json")
    except ValueError as exc:
        assert "does not parse" in str(exc)
    else:
        raise AssertionError("expected a refusal")


def mtable(spark, rows):
    now = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, p, now, b) for i, (p, b) in enumerate(rows)],
                                 "manifest_id long, path string, uploaded_at timestamp, body string")


def test_rotation_manifest_validation_and_rules(spark):
    good = ('{"bucket":"b1","dpKekLabel":"new","dpKekVersion":"v1","prefix":"data/","exclude":"data/x"}\r\n'
            '   \n'
            '{"prefix":"", "dpKekVersion":"v2", "dpKekLabel":"alt", "bucket":"b\\u00e9", "extra": 1}\n'
            '{"bucket":"b2","dpKekLabel":"new","dpKekVersion":"v1","prefix":"","exclude":null}\n')
    bad = ('{"bucket":"b1","dpKekLabel":"new","dpKekVersion":"v1","prefix":""}\n'
           '{"bucket":"b1","dpKekLabel":"new","dpKekVersion":"v1",}\n'
           '["not","object"]\n'
           '{"bucket":"b1","dpKekVersion":"v1","prefix":""}\n'
           '{"bucket":"b1","dpKekLabel":"n","dpKekVersion":"v1","prefix":"","exclude":5}\n')
    m = mtable(spark, [("manifests/rotate/good.jsonl", good), ("manifests/rotate/bad.jsonl", bad),
                       ("manifests/rotate/empty.jsonl", "")])
    report = [(r.path, r.line_no, r.error, r.valid)
              for r in manifests.validate_rotation_manifest(m).orderBy("path", "line_no").collect()]
    assert report == [
        ("manifests/rotate/bad.jsonl", 1, None, False),
        ("manifests/rotate/bad.jsonl", 2, "malformed", False),
        ("manifests/rotate/bad.jsonl", 3, "not_object", False),
        ("manifests/rotate/bad.jsonl", 4, "missing_dpKekLabel", False),
        ("manifests/rotate/bad.jsonl", 5, "bad_exclude", False),
        ("manifests/rotate/good.jsonl", 1, None, True),
        ("manifests/rotate/good.jsonl", 3, None, True),
        ("manifests/rotate/good.jsonl", 4, None, True),
    ]
    rules = manifests.read_rotation_rules(m, "manifests/rotate/good.jsonl").orderBy("rule_id").collect()
    assert [tuple(r) for r in rules] == [(1, "b1", "data/", "data/x", "new", "v1"), (3, "bé", "", None, "alt", "v2"),
                                         (4, "b2", "", None, "new", "v1")]
    assert manifests.read_rotation_rules(m, "manifests/rotate/bad.jsonl").count() == 0
    for path in ("manifests/rotate/bad.jsonl", "manifests/rotate/missing.jsonl"):
        try:
            manifests.read_rotation_rules(m, path, strict=True)
        except manifests.InvalidManifest:
            pass
        else:
            raise AssertionError("expected a refusal")
    assert manifests.read_rotation_rules(m, "manifests/rotate/empty.jsonl", strict=True).count() == 0


def test_latest_objects_keeps_one_row_per_key(spark, scratch):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    rows = [("b", "k1", t1, 1, b"a"), ("b", "k1", t2, 2, b"bb"), ("b", "k1", t2, 2, b"bb"),
            ("b", "k2", t1, 1, b"c"), ("b", "k2", t1, 1, b"c"), ("B", "k2", t1, 0, b""), ("b", "k2 ", t1, 1, b"d")]
    df = spark.createDataFrame(rows, "bucket string, key string, last_modified timestamp, size long, content binary")
    df.repartition(3).write.parquet(f"{scratch}/objects")
    raw = spark.read.parquet(f"{scratch}/objects")
    got = sorted((r.bucket, r.key, r.size, bytes(r.content))
                 for r in store.latest_objects(raw, ["bucket", "key", "size"], with_content=True).collect())
    assert got == [("B", "k2", 0, b""), ("b", "k1", 2, b"bb"), ("b", "k2", 1, b"c"), ("b", "k2 ", 1, b"d")]
