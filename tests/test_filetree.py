import hashlib
import os

from pyspark.sql import functions as F

from sealwright.sources import filetree

KEYS = ["a.txt", "empty", ".hidden", "_underscore", "dir/_x%/été.bin", "dir/sub/name with space.gz", "deep/" + "/".join("s" * 50)]
UNSAFE = ["../escape", "/abs", "trailing/", "a//b", "x/ y"]


def test_write_list_read_round_trip(spark, scratch):
    root = f"{scratch}/tree"
    bodies = {k: (k.encode() * 3 if k != "empty" else b"") for k in KEYS + UNSAFE}
    df = spark.createDataFrame([("bkt", k, v) for k, v in bodies.items()], "bucket string, key string, data binary")
    result = {r.key: r for r in filetree.write_files(df, root).collect()}
    assert all(result[k].written and result[k].path == f"bkt/{k}" for k in KEYS)
    assert all(not result[k].written and result[k].path is None for k in UNSAFE)
    assert not os.path.exists(f"{scratch}/escape")
    listing = filetree.list_files(spark, root)
    assert sorted(r.key for r in listing.collect()) == sorted(KEYS)
    read = {r.key: bytes(r.raw) for r in filetree.read_files(listing, root).collect()}
    assert read == {k: bodies[k] for k in KEYS}
    # Names ending in .gz are stored as given, not compressed.
    with open(f"{root}/bkt/dir/sub/name with space.gz", "rb") as f:
        assert hashlib.md5(f.read()).digest() == hashlib.md5(bodies["dir/sub/name with space.gz"]).digest()


def test_many_folders_share_listing_tasks():
    assert filetree.listing_tasks(23) == 23 and filetree.listing_tasks(90_000) <= 200 and filetree.listing_tasks(5_000_000) <= 5_000


def test_sealed_file_layout_round_trip(spark, scratch):
    root = f"{scratch}/sealed"
    df = spark.createDataFrame(
        [("bkt", "k1", 3, "application/octet-stream", None, "sse", {"a": "b"}, bytes(60), b"xyz" * 10)],
        "bucket string, key string, size long, content_type string, content_md5 string, sse_key_id string, "
        "user_metadata map<string,string>, wrapped_key binary, content binary")
    filetree.write_files(filetree.sealed_file_bytes(df), root).collect()
    back = filetree.parse_sealed_files(filetree.read_files(filetree.list_files(spark, root), root)).first()
    assert (back.size, back.sse_key_id, back.user_metadata) == (3, "sse", {"a": "b"})
    assert bytes(back.wrapped_key) == bytes(60) and bytes(back.content) == b"xyz" * 10


def test_metadata_from_headers_only(spark, scratch):
    root = f"{scratch}/meta"
    df = spark.createDataFrame(
        [("bkt", "k/.h", 0, "t", "md5", "sse", {"x": "1"}, bytes(60), b"")],
        "bucket string, key string, size long, content_type string, content_md5 string, sse_key_id string, "
        "user_metadata map<string,string>, wrapped_key binary, content binary")
    filetree.write_files(filetree.sealed_file_bytes(df), root).collect()
    meta = filetree.read_file_metadata(filetree.list_files(spark, root), root).first()
    assert (meta.key, meta.size, meta.content_md5, meta.user_metadata) == ("k/.h", 0, "md5", {"x": "1"})
    assert "content" not in filetree.read_file_metadata(filetree.list_files(spark, root), root).columns


def test_reads_are_cut_into_small_batches(spark, scratch, monkeypatch):
    root = f"{scratch}/chunks"
    df = spark.createDataFrame([("b", f"k{i}", bytes([i]) * (i + 1)) for i in range(40)], "bucket string, key string, data binary")
    filetree.write_files(df, root).collect()
    monkeypatch.setattr(filetree, "OUTPUT_BATCH_BYTES", 16)
    monkeypatch.setattr(filetree, "LISTING_BATCH_ROWS", 3)
    listing = filetree.list_files(spark, root)
    got = {r.key: bytes(r.raw) for r in filetree.read_files(listing, root, partitions=2).collect()}
    assert got == {f"k{i}": bytes([i]) * (i + 1) for i in range(40)}
