"""Isolate hot keys so that the remaining rows can be grouped by key in a single shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUM_BUCKETS = 2**14
# A hash bucket is hot if its row count exceeds both this fraction of all rows and MIN_HOT_ROWS.
HOT_BUCKET_FRACTION = 4 / NUM_BUCKETS
MIN_HOT_ROWS = 2**10


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into (rows with regular keys, rows with potentially hot keys) without shuffling them.

    All rows with the same key, including null, go to the same output. Rows are counted in a fixed number of hash
    buckets, so shuffle and broadcast sizes do not grow with key cardinality. All keys in a hot bucket count as hot.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(NUM_BUCKETS))
    bucket_sizes = rows.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("size"))
    threshold = F.greatest(
        F.sum("size").over(Window.partitionBy()) * HOT_BUCKET_FRACTION,
        F.lit(MIN_HOT_ROWS),
    )
    hot_buckets = F.broadcast(
        bucket_sizes.withColumn("most", threshold)
        .where("size > most")
        .select("_bucket")
    )
    is_hot = bucket == F.col("_bucket")
    return rows.join(hot_buckets, is_hot, "left_anti"), rows.join(
        hot_buckets, is_hot, "left_semi"
    )
