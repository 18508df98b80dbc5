"""Small sealed stores for tests. Keys, objects and events are made up."""

import datetime as dt

from pyspark.sql import functions as F

from sealwright.operators import envelope, metadata
from sealwright.sources import store

START = dt.datetime(2025, 1, 1)
COLUMNS = store.OBJECT_COLUMNS + ["wrapped_key"]
SCHEMA = ("bucket string, key string, version_id string, last_modified timestamp, size long, content_type string, "
          "content_md5 string, sse_key_id string, user_metadata map<string,string>, content binary")
RULES = "rule_id int, bucket string, prefix string, exclude string, new_label string, new_version string"


def keyring(spark, *pairs):
    return spark.createDataFrame([(label, version, bytes([i + 1]) * 32) for i, (label, version) in enumerate(pairs)],
                                 "label string, version string, kek binary")


def reference(label, version="v1"):
    return {"x-amz-matdesc": '{"dpKeKLabel":"%s","dpKeKVersion":"%s"}' % (label, version)}


def listing(spark, *objects):
    """Rows of a plain store from (key, body, label, hours since the start), all in bucket ``b``."""
    rows = [("b", key, f"v{hours}", START + dt.timedelta(hours=hours), len(body), None, None, "sse", reference(label) if label else {}, body)
            for key, body, label, hours in objects]
    return spark.createDataFrame(rows, SCHEMA)


def sealed(spark, path, keys, *objects):
    """The same, written to ``path`` with each body sealed under its label; read back as a table."""
    refs = metadata.extract_key_refs(listing(spark, *objects)).withColumn("_plain", F.col("content"))
    out = envelope.encrypt_objects(refs, keys)
    out.withColumn("content", F.coalesce("content", "_plain")).select(*SCHEMA_COLUMNS, "wrapped_key").write.parquet(path)
    return spark.read.parquet(path)


SCHEMA_COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]
