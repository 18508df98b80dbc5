"""Jobs without reference SQL against plain-Python versions (tests/brute.py) on small tables."""

import pytest

import brute
from sealwright import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols)) for r in df.collect()),
                  key=repr)


def test_extract_key_refs(spark, folder):
    got = rows(jobs.extract_key_refs(spark, folder))
    exp = sorted(((o["bucket"], o["key"]) + brute.key_ref(o["user_metadata"]) for o in brute.latest(folder)), key=repr)
    assert got == exp


def test_validate_keyring(spark, folder):
    assert rows(jobs.validate_keyring(spark, folder)) == sorted(brute.validate_keyring(folder), key=repr)


def test_read_keyring(spark, folder):
    import hashlib
    exp = sorted(((l, v, len(k), hashlib.sha256(k).hexdigest()) for (l, v), k in brute.keyring(folder).items()), key=repr)
    assert rows(jobs.read_keyring(spark, folder)) == exp


@pytest.mark.parametrize("kind", ["rotate", "load"])
def test_validate_manifests(spark, folder, kind):
    job = jobs.validate_rotation_manifest if kind == "rotate" else jobs.validate_load_manifest
    assert rows(job(spark, folder)) == sorted(brute.validate_manifests(folder, kind), key=repr)


def test_read_rules(spark, folder):
    assert rows(jobs.read_rotation_rules(spark, folder)) == sorted(brute.rules(folder, "rotate", brute.ROT), key=repr)
    assert rows(jobs.read_load_rules(spark, folder)) == sorted(brute.rules(folder, "load", brute.LOAD), key=repr)


def test_match_rules(spark, folder):
    m = brute.match(brute.latest(folder), brute.rules(folder, "rotate", brute.ROT), brute.OUT)
    exp = sorted(((b, k, hits[-1][0], tuple(h[0] for h in hits)) for (b, k), (_, hits) in m.items()), key=repr)
    assert rows(jobs.match_rules(spark, folder)) == exp


def test_plan_rotation(spark, folder):
    assert rows(jobs.plan_rotation(spark, folder)) == sorted(brute.plan_rotation(folder), key=repr)


def test_plan_load(spark, folder):
    assert rows(jobs.plan_load(spark, folder)) == sorted(brute.plan_load(folder), key=repr)


def test_unsafe_object_keys(spark, folder):
    exp = sorted(((o["bucket"], o["key"], o["size"], tuple(brute.unsafe(o["key"])))
                  for o in brute.latest(folder) if brute.unsafe(o["key"])), key=repr)
    assert rows(jobs.unsafe_object_keys(spark, folder)) == exp


def test_canonicalize_key_refs(spark, folder):
    exp = []
    for o in brute.latest(folder):
        l, v, sp, st = brute.key_ref(o["user_metadata"])
        if st == "ok" and sp in ("dpKek", "plain"):
            md = {k: x for k, x in dict(o["user_metadata"] or []).items()
                  if k not in ("x-amz-matdesc", "dpKekLabel", "dpKekVersion")}
            md["x-amz-matdesc"] = brute.canonical(l, v)
            exp.append((o["bucket"], o["key"], sp, tuple(sorted(md.items()))))
    got = sorted(((r.bucket, r.key, r.old_spelling, tuple(sorted(r.user_metadata.items())))
                  for r in jobs.canonicalize_key_refs(spark, folder).collect()), key=repr)
    assert got == sorted(exp, key=repr)


def _plan(folder):
    return brute.plan_rotation(folder)


def test_plan_reports(spark, folder):
    plan = _plan(folder)
    summary = {}
    for b, k, rid, sl, sv, tl, tv, key, st, size in plan:
        s = summary.setdefault((b, st), [0, 0, set()])
        s[0] += 1
        s[1] += size
        s[2].add(rid)
    exp = sorted(((b, st, n, by, len(r)) for (b, st), (n, by, r) in summary.items()), key=repr)
    assert rows(jobs.plan_summary(spark, folder)) == exp

    def band(n):
        return "empty" if n == 0 else "lt_1k" if n < 1024 else "lt_64k" if n < 65536 else "lt_1m" if n < 1048576 else "ge_1m"
    bands = {}
    for b, k, rid, sl, sv, tl, tv, key, st, size in plan:
        if st == "ok":
            x = bands.setdefault((rid, band(size)), [0, 0])
            x[0] += 1
            x[1] += size
    assert rows(jobs.plan_size_bands(spark, folder)) == sorted(((r, bd, n, by) for (r, bd), (n, by) in bands.items()), key=repr)

    missing = {}
    for b, k, rid, sl, sv, tl, tv, key, st, size in plan:
        if st in ("unknown_source_key", "unknown_target_key"):
            kind, l, v = ("source", sl, sv) if st == "unknown_source_key" else ("target", tl, tv)
            x = missing.setdefault((kind, l, v), [0, 0, set()])
            x[0] += 1
            x[1] += size
            x[2].add(rid)
    exp = sorted(((kd, l, v, n, by, tuple(sorted(r))) for (kd, l, v), (n, by, r) in missing.items()), key=repr)
    assert rows(jobs.missing_target_keys(spark, folder)) == exp


def test_derive_and_resolve(spark, folder):
    import hashlib
    ring = brute.keyring(folder)
    plan = _plan(folder)
    exp = sorted(((b, k, sl, rid, tl, tv, key) for b, k, rid, sl, sv, tl, tv, key, st, size in plan), key=repr)
    assert rows(jobs.derive_targets(spark, folder)) == exp

    def check(l, v):
        return hashlib.sha256(ring[(l, v)]).hexdigest() if (l, v) in ring else None
    exp = sorted(((b, k, sl, sv, check(sl, sv), tl, tv, check(tl, tv)) for b, k, rid, sl, sv, tl, tv, key, st, size in plan),
                 key=repr)
    assert rows(jobs.resolve_keys(spark, folder)) == exp


def test_rule_reports(spark, folder):
    objs = brute.latest(folder)
    rr = brute.rules(folder, "rotate", brute.ROT)
    m = brute.match(objs, rr, brute.OUT)
    processed = {r[0]: [0, 0] for r in rr}
    overlap = {}
    for (b, k), (o, hits) in m.items():
        for h in hits:
            processed[h[0]][0] += 1
            processed[h[0]][1] += o["size"]
        for h in hits[:-1]:
            x = overlap.setdefault((h[0], hits[-1][0]), [0, 0])
            x[0] += 1
            x[1] += o["size"]
    bucket = {r[0]: r[1] for r in rr}
    assert rows(jobs.rule_processed_counts(spark, folder)) == sorted(
        ((r, bucket[r], n, by) for r, (n, by) in processed.items()), key=repr)
    assert rows(jobs.rule_overlap_report(spark, folder)) == sorted(((a, w, n, by) for (a, w), (n, by) in overlap.items()), key=repr)
    cov = []
    for rid, b, prefix, excl, _, _ in rr:
        inb = [o for o in objs if o["bucket"] == b]
        under = [o for o in inb if o["key"].startswith(prefix)]
        ex = [o for o in under if excl is not None and o["key"].startswith(excl)]
        sk = [o for o in under if o not in ex and o["key"].startswith(brute.OUT)]
        won = sum(1 for _, hits in m.values() if hits[-1][0] == rid)
        cov.append((rid, b, len(inb), len(under), len(ex), len(sk), len(under) - len(ex) - len(sk), won))
    assert rows(jobs.rule_coverage(spark, folder)) == sorted(cov, key=repr)


def test_inventory_reports(spark, folder):
    objs = brute.latest(folder)
    ring = brute.keyring(folder)
    inv, sse, usage = {}, {}, {}
    for o in objs:
        l, v, sp, st = brute.key_ref(o["user_metadata"])
        top = o["key"].split("/", 1)[0]
        x = inv.setdefault((o["bucket"], top), [0, 0, 0, 0, 0, 0, 0])
        x[0] += 1
        x[1] += o["size"]
        x[2] = max(x[2], o["size"])
        x[3] += o["size"] == 0
        x[4] += st == "ok"
        x[5] += st == "bad_key_ref"
        x[6] += st == "no_key_ref"
        y = sse.setdefault((o["bucket"], o["sse_key_id"]), [0, 0, 0])
        y[0] += 1
        y[1] += o["size"]
        y[2] += st == "ok"
        if st == "ok":
            z = usage.setdefault((l, v), [0, 0, None, None, set()])
            z[0] += 1
            z[1] += o["size"]
            z[2] = o["last_modified"] if z[2] is None else min(z[2], o["last_modified"])
            z[3] = o["last_modified"] if z[3] is None else max(z[3], o["last_modified"])
            z[4].add(o["bucket"])
    assert rows(jobs.bucket_inventory_summary(spark, folder)) == sorted(((b, t) + tuple(x) for (b, t), x in inv.items()), key=repr)
    assert rows(jobs.sse_key_inventory(spark, folder)) == sorted(((b, s) + tuple(y) for (b, s), y in sse.items()), key=repr)
    got = [(r.label, r.version, r.objects, r.bytes, r.buckets, r.in_keyring)
           for r in jobs.key_usage_audit(spark, folder).collect()]
    exp = [(l, v, z[0], z[1], len(z[4]), (l, v) in ring) for (l, v), z in usage.items()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def test_keyring_and_manifest_diffs(spark, folder):
    import hashlib
    old, new = brute.keyring(folder, "keyring/archive/2025-11.json"), brute.keyring(folder)
    exp = []
    for p in set(old) | set(new):
        o = hashlib.sha256(old[p]).hexdigest() if p in old else None
        n = hashlib.sha256(new[p]).hexdigest() if p in new else None
        change = "added" if o is None else "removed" if n is None else "changed" if o != n else "same"
        exp.append(p + (change, o, n))
    assert rows(jobs.keyring_diff(spark, folder)) == sorted(exp, key=repr)
    a, b = brute.rules(folder, "rotate", "manifests/rotate/2025-q4.jsonl"), brute.rules(folder, "rotate", brute.ROT)

    def side(rr):
        d = {}
        for rid, bk, pf, ex, nl, nv in rr:
            d.setdefault((bk, pf, ex), []).append((rid, f"{nl}/{nv}"))
        return d
    sa, sb = side(a), side(b)
    exp = []
    for sel in set(sa) | set(sb):
        ia, ib = sorted(sa.get(sel, [])), sorted(sb.get(sel, []))
        ta, tb = (ia[-1][1] if ia else None), (ib[-1][1] if ib else None)
        change = "added" if not ia else "removed" if not ib else "retargeted" if ta != tb else "same"
        exp.append(sel + (change, tuple(r for r, _ in ia), tuple(r for r, _ in ib), ta, tb))
    assert rows(jobs.manifest_diff(spark, folder)) == sorted(exp, key=repr)


def test_key_ref_anomalies(spark, folder):
    exp = []
    for o in brute.latest(folder):
        md = o["user_metadata"]
        d = dict(md or [])
        found = []
        doc = brute.strict(d.get("x-amz-matdesc")) if "x-amz-matdesc" in d else None
        isobj = isinstance(doc, dict)
        if md is None:
            found.append("null_metadata")
        if "x-amz-matdesc" in d and not isobj:
            found.append("malformed_matdesc")
        both = isobj and "dpKeKLabel" in doc and "dpKekLabel" in doc
        if both:
            found.append("both_spellings")
            pk = (doc.get("dpKeKLabel"), doc.get("dpKeKVersion"))
            pl = (doc.get("dpKekLabel"), doc.get("dpKekVersion"))
            if pk != pl:
                found.append("spellings_disagree")
        st = brute.key_ref(md)[3]
        if st == "bad_key_ref" and not ("x-amz-matdesc" in d and not isobj):
            found.append("half_pair")
        if ("dpKekLabel" in d or "dpKekVersion" in d) and isobj and ("dpKeKLabel" in doc or "dpKekLabel" in doc):
            found.append("shadowed_plain")
        if any(k.lower() in ("dpkeklabel", "dpkekversion") and k not in ("dpKekLabel", "dpKekVersion") for k in d):
            found.append("case_variant_names")
        if found:
            exp.append((o["bucket"], o["key"], tuple(found), st))
    assert rows(jobs.key_ref_anomalies(spark, folder)) == sorted(exp, key=repr)


def test_backlog_retirable_stamp(spark, folder):
    objs = {(o["bucket"], o["key"]): o for o in brute.latest(folder)}
    plan = _plan(folder)
    ring = brute.keyring(folder)
    rr = brute.rules(folder, "rotate", brute.ROT)
    backlog = {r[0]: [0, 0, 0, 0, 0] for r in rr}
    for b, k, rid, sl, sv, tl, tv, key, st, size in plan:
        if st != "ok":
            continue
        copy = objs.get((b, key))
        x = backlog[rid]
        x[0] += 1
        if copy is not None and brute.key_ref(copy["user_metadata"])[:2] == (tl, tv) and \
                copy["last_modified"] >= objs[(b, k)]["last_modified"]:
            x[1] += 1
        elif copy is not None:
            x[2] += 1
            x[4] += size
        else:
            x[3] += 1
            x[4] += size
    assert rows(jobs.rotation_backlog(spark, folder)) == sorted(((r,) + tuple(x) for r, x in backlog.items()), key=repr)

    moved = {(b, k) for b, k, rid, sl, sv, tl, tv, key, st, size in plan if st == "ok" and (tl, tv) != (sl, sv)}
    dep = {}
    for (b, k), o in objs.items():
        l, v, _, st = brute.key_ref(o["user_metadata"])
        if st == "ok":
            x = dep.setdefault((l, v), [0, 0])
            x[0] += 1
            x[1] += (b, k) in moved
    exp = [(l, v, dep.get((l, v), [0, 0])[0], dep.get((l, v), [0, 0])[1],
            dep.get((l, v), [0, 0])[0] == dep.get((l, v), [0, 0])[1]) for (l, v) in ring]
    assert rows(jobs.retirable_key_versions(spark, folder)) == sorted(exp, key=repr)

    exp = []
    for b, k, rid, sl, sv, tl, tv, key, st, size in plan:
        if st != "ok":
            continue
        o = objs[(b, k)]
        md = {n: x for n, x in dict(o["user_metadata"] or []).items()
              if n not in ("dpKekLabel", "dpKekVersion") and not n.startswith("x-amz-")}
        md["x-amz-matdesc"] = brute.canonical(tl, tv)
        exp.append((b, key, size, "application/octet-stream", o["content_md5"], o["sse_key_id"], tuple(sorted(md.items()))))
    got = [(r.bucket, r.key, r.size, r.content_type, r.content_md5, r.sse_key_id, tuple(sorted(r.user_metadata.items())))
           for r in jobs.stamp_metadata(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def test_keyring_from_arns(spark, folder):
    import hashlib
    derived = {}
    for rid, b, p, e, arn, l, v in brute.rules(folder, "load", brute.LOAD):
        key = arn.split("/")[-1].replace("-", "").encode()
        derived.setdefault((l, v, key), []).append(rid)
    per_pair = {}
    for l, v, key in derived:
        per_pair[(l, v)] = per_pair.get((l, v), 0) + 1
    exp = [(l, v, len(key), hashlib.sha256(key).hexdigest(), tuple(sorted(r)), per_pair[(l, v)] > 1)
           for (l, v, key), r in derived.items()]
    assert rows(jobs.keyring_from_arns(spark, folder)) == sorted(exp, key=repr)


def test_approximations_within_bounds(spark, folder):
    raw = brute.table(folder, "store_objects", ["bucket", "key"])
    keys = {}
    for r in raw:
        keys.setdefault(r["bucket"], [0, set()])
        keys[r["bucket"]][0] += 1
        keys[r["bucket"]][1].add(r["key"])
    for r in jobs.approx_distinct_keys(spark, folder).collect():
        n, exact = keys[r.bucket][0], len(keys[r.bucket][1])
        assert r.rows == n
        assert abs(r.keys_estimate - exact) <= (5 if exact <= 100 else 0.05 * exact)
    sizes = {}
    for o in brute.latest(folder):
        sizes.setdefault(o["bucket"], []).append(o["size"])
    for r in jobs.approx_size_quantiles(spark, folder).collect():
        s = sorted(sizes[r.bucket])
        n = len(s)
        assert r.objects == n and r.max_size == s[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = 1 + sum(x < v for x in s), sum(x <= v for x in s)
            assert v in s and any(abs(i - q * n) <= max(1, 0.01 * n) for i in range(lo, hi + 1))


def test_key_version_rollout(spark, folder):
    import datetime as dt
    exp = {}
    for o in brute.latest(folder):
        l, v, _, st = brute.key_ref(o["user_metadata"])
        if st != "ok":
            continue
        t = o["last_modified"].astimezone(dt.timezone.utc)
        x = exp.setdefault((l, v, f"{t.year:04d}-{t.month:02d}"), [0, 0])
        x[0] += 1
        x[1] += o["size"]
    got = {}
    for r in jobs.key_version_rollout(spark, folder).collect():
        got[(r.label, r.version, r.month)] = [r.objects, r.bytes]
    assert got == exp


def test_sse_key_mismatch(spark, folder):
    rr = brute.rules(folder, "load", brute.LOAD)
    exp = []
    for o in brute.latest(folder):
        if not o["key"].startswith("encrypted/"):
            continue
        src = o["key"][len("encrypted/"):]
        hits = [r for r in rr if r[1] == o["bucket"] and brute.selects(src, r[2], r[3], "encrypted/")]
        if hits and hits[-1][4] != o["sse_key_id"]:
            exp.append((o["bucket"], o["key"], src, hits[-1][0], o["sse_key_id"], hits[-1][4], o["size"]))
    assert rows(jobs.sse_key_mismatch(spark, folder)) == sorted(exp, key=repr)
