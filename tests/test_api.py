from pyspark.sql import functions as F

from sealwright import api
from sealwright.sources import filetree


def test_scan_and_read_table_and_tree(spark, data_dir, scratch):
    table = f"{data_dir}/sf0.001/store_objects.parquet"
    listing = api.scan_objects(spark, table, None, "")
    bodies = api.read_objects(spark, listing, table)
    assert bodies.count() == listing.count() > 0
    assert bodies.where(F.length("content") != F.col("size")).count() == 0
    root = f"{scratch}/tree"
    filetree.write_files(bodies.select("bucket", "key", F.col("content").alias("data")), root).collect()
    tree_listing = api.scan_objects(spark, root, None, "data/")
    expected = listing.where(F.col("key").startswith("data/"))
    assert tree_listing.count() == expected.count()
    meta = api.read_object_metadata(spark, table, None, "")
    assert "content" not in meta.columns and meta.count() == listing.count()
