"""Plain-Python versions of the jobs, row by row, for cross-checking on small tables."""

from __future__ import annotations

import base64
import hashlib
import json
import re

import pyarrow.parquet as pq

ROT = "manifests/rotate/current.jsonl"
LOAD = "manifests/load/current.jsonl"
KEYRING = "keyring/current.json"
OUT = "re-encrypted/"


class Dup(ValueError):
    pass


def _pairs_no_dup(pairs):
    names = [k for k, _ in pairs]
    if len(set(names)) != len(names):
        raise Dup("duplicate member")
    return dict(pairs)


def _no_constants(x):
    raise ValueError(x)


def strict(text):
    """Parsed JSON or None; duplicate member names count as not strict (as the library does)."""
    if text is None:
        return None
    try:
        return json.loads(text, object_pairs_hook=_pairs_no_dup, parse_constant=_no_constants)
    except (ValueError, TypeError):
        return None


def table(folder, name, columns=None):
    return pq.read_table(f"{folder}/{name}.parquet", columns=columns).to_pylist()


def latest(folder, columns=("bucket", "key", "last_modified", "size", "content_md5", "sse_key_id", "user_metadata")):
    best = {}
    for r in table(folder, "store_objects", list(columns)):
        k = (r["bucket"], r["key"])
        if k not in best or r["last_modified"] > best[k]["last_modified"]:
            best[k] = r
    return list(best.values())


def key_ref(md):
    md = dict(md or [])
    if "x-amz-matdesc" in md:
        doc = strict(md["x-amz-matdesc"])
        if not isinstance(doc, dict):
            return (None, None, None, "bad_key_ref")
        for lab, ver, sp in (("dpKeKLabel", "dpKeKVersion", "dpKeK"), ("dpKekLabel", "dpKekVersion", "dpKek")):
            if lab in doc:
                l, v = doc.get(lab), doc.get(ver)
                if isinstance(l, str) and isinstance(v, str):
                    return (l, v, sp, "ok")
                return (None, None, None, "bad_key_ref")
    l, v = md.get("dpKekLabel"), md.get("dpKekVersion")
    if l is not None and v is not None:
        return (l, v, "plain", "ok")
    if l is not None or v is not None:
        return (None, None, None, "bad_key_ref")
    return (None, None, None, "no_key_ref")


B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\Z")


class Obj(list):
    """A JSON object as ordered (name, value) pairs."""


def validate_keyring(folder):
    out = []
    for d in table(folder, "keyring_documents", ["path", "body"]):
        try:
            doc = json.loads(d["body"], object_pairs_hook=Obj, parse_constant=_no_constants)
        except ValueError:
            doc = None
        if not isinstance(doc, Obj):
            out.append((d["path"], 0, None, None, "bad_document", None))
            continue
        entries, pos = [], 0
        for label, versions in doc:
            if not isinstance(versions, Obj):
                pos += 1
                entries.append((pos, label, None, "not_object", None))
                continue
            for ver, val in versions:
                pos += 1
                entries.append((pos, label, ver, "value", val))
        counts = {}
        for _, l, v, kind, _ in entries:
            if kind == "value":
                counts[(l, v)] = counts.get((l, v), 0) + 1
        for pos, l, v, kind, val in entries:
            if kind == "not_object":
                out.append((d["path"], pos, l, v, "not_object", None))
            elif counts[(l, v)] > 1:
                out.append((d["path"], pos, l, v, "duplicate", None))
            elif not isinstance(val, str):
                out.append((d["path"], pos, l, v, "not_text", None))
            elif not B64.match(val):
                out.append((d["path"], pos, l, v, "bad_base64", None))
            else:
                n = len(base64.b64decode(val))
                ok = n in (16, 24, 32)
                out.append((d["path"], pos, l, v, "ok" if ok else "bad_length", n if ok else None))
    return out


def keyring(folder, path=KEYRING):
    docs = {d["path"]: d["body"] for d in table(folder, "keyring_documents", ["path", "body"])}
    values = {}
    for label, versions in json.loads(docs[path], object_pairs_hook=Obj):
        if isinstance(versions, Obj):
            for ver, val in versions:
                values[(label, ver)] = val
    return {(l, v): base64.b64decode(values[(l, v)])
            for p, _, l, v, st, _ in validate_keyring(folder) if p == path and st == "ok"}


REQUIRED = {"rotate": ("bucket", "dpKekLabel", "dpKekVersion", "prefix"),
            "load": ("loadBucket", "prefix", "keyArn", "dpKekLabel", "dpKekVersion")}


def manifest_lines(body):
    for i, line in enumerate(body.split("\n")):
        if line.endswith("\r"):
            line = line[:-1]
        if line.strip(" \t\r\n\x0b\x0c") == "":
            continue
        yield i + 1, line


def line_error(line, kind):
    doc = strict(line)
    if doc is None and line.strip() != "null":
        return "malformed", None
    if not isinstance(doc, dict):
        return "not_object", None
    for f in REQUIRED[kind]:
        if not isinstance(doc.get(f), str):
            return f"missing_{f}", doc
    if "exclude" in doc and doc["exclude"] is not None and not isinstance(doc["exclude"], str):
        return "bad_exclude", doc
    return None, doc


def validate_manifests(folder, kind):
    prefix = "manifests/rotate/" if kind == "rotate" else "manifests/load/"
    out = []
    for m in table(folder, "manifests", ["path", "body"]):
        if not m["path"].startswith(prefix):
            continue
        rows = [(n, line_error(line, kind)[0]) for n, line in manifest_lines(m["body"])]
        valid = all(e is None for _, e in rows)
        out += [(m["path"], n, e, valid) for n, e in rows]
    return out


def rules(folder, kind, path):
    body = {m["path"]: m["body"] for m in table(folder, "manifests", ["path", "body"])}[path]
    parsed = [(n,) + line_error(line, kind) for n, line in manifest_lines(body)]
    if any(e is not None for _, e, _ in parsed):
        return []
    if kind == "rotate":
        return [(n, d["bucket"], d["prefix"], d.get("exclude"), d["dpKekLabel"], d["dpKekVersion"]) for n, _, d in parsed]
    return [(n, d["loadBucket"], d["prefix"], d.get("exclude"), d["keyArn"], d["dpKekLabel"], d["dpKekVersion"])
            for n, _, d in parsed]


def selects(key, prefix, exclude, skip):
    return key.startswith(prefix) and not (exclude is not None and key.startswith(exclude)) and not key.startswith(skip)


def match(objects, rule_rows, skip):
    out = {}
    for o in objects:
        hits = [r for r in rule_rows if r[1] == o["bucket"] and selects(o["key"], r[2], r[3], skip)]
        if hits:
            out[(o["bucket"], o["key"])] = (o, sorted(hits))
    return out


def target_label(rule_label, label):
    if label is None:
        return None
    return rule_label + "_" + label.rstrip("_").split("_")[-1]


def plan_rotation(folder):
    objs = latest(folder)
    ring = keyring(folder)
    out = []
    for (b, k), (o, hits) in match(objs, rules(folder, "rotate", ROT), OUT).items():
        win = hits[-1]
        l, v, _, st = key_ref(o["user_metadata"])
        tl = target_label(win[4], l)
        tv = win[5]
        status = st if st != "ok" else ("unknown_source_key" if (l, v) not in ring else
                                        "unknown_target_key" if (tl, tv) not in ring else "ok")
        out.append((b, k, win[0], l, v, tl, tv, OUT + k, status, o["size"]))
    return out


def plan_load(folder):
    objs = latest(folder)
    ring = keyring(folder)
    listed = {(o["bucket"], o["key"]) for o in objs}
    out = []
    for (b, k), (o, hits) in match(objs, rules(folder, "load", LOAD), "encrypted/").items():
        win = hits[-1]
        status = "ok" if (win[5], win[6]) in ring else "unknown_target_key"
        out.append((b, k, win[0], win[5], win[6], "encrypted/" + k, win[4], status, (b, "encrypted/" + k) in listed,
                    o["size"]))
    return out


def unsafe(key):
    segs = key.split("/")
    inner = segs[:-1] if key.endswith("/") else segs
    reasons = []
    if key.startswith("/"):
        reasons.append("absolute")
    if any(s in (".", "..") for s in segs):
        reasons.append("dot_segment")
    if any(s == "" for s in inner):
        reasons.append("empty_segment")
    if key.endswith("/"):
        reasons.append("folder_marker")
    if any(s != s.strip() for s in segs if s):
        reasons.append("edge_blank")
    return reasons


def canonical(label, version):
    return json.dumps({"dpKeKLabel": label, "dpKeKVersion": version}, separators=(",", ":"), ensure_ascii=False)


def md5_b64(data):
    return base64.b64encode(hashlib.md5(data).digest()).decode()
