"""Edit-distance joins that use prefix filtering to avoid comparing all pairs (Chaudhuri, Ganti and Kaushik, 2006).

One edit changes at most q of a string's q-grams. Under a global gram ordering, two strings within d edits therefore
share a gram among the first q * d + 1 of each. Only these prefix grams are used as join keys, with rare grams first.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflume.operators.joins import lookup

GRAM_LENGTH = 2


def similar_pairs(
    texts: DataFrame,
    targets: DataFrame,
    max_distance: int,
    gram_length: int = GRAM_LENGTH,
) -> DataFrame:
    """Return distinct (`text`, `target`) pairs within `max_distance`, with their `distance`. Each input has one column.

    The distance is the Levenshtein distance over the code points of the lower-cased strings.
    Nulls never match, and no pairs are missed, even for very short strings.
    """
    distance = F.levenshtein(F.lower("text"), F.lower("target"), max_distance)
    candidates = candidate_pairs(texts, targets, max_distance, gram_length)
    return candidates.withColumn("distance", distance).where("distance >= 0").distinct()


def nearest_targets(
    texts: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Return each matched `text` with its minimum `distance`, number of tied `candidates`, and `target` if unique."""
    by_distance = similar_pairs(texts, targets, max_distance).groupBy(
        "text", "distance"
    )
    candidate_counts = by_distance.agg(
        F.count("*").cast("int").alias("candidates"), F.min("target").alias("target")
    )
    nearest = candidate_counts.groupBy("text").agg(
        F.min(F.struct("distance", "candidates", "target")).alias("best")
    )
    return nearest.select("text", "best.*").withColumn(
        "target", F.when(F.col("candidates") == 1, F.col("target"))
    )


def candidate_pairs(
    texts: DataFrame, targets: DataFrame, max_distance: int, gram_length: int
) -> DataFrame:
    """Return (text, target) pairs that pass the prefix and length filters, with one row per shared prefix gram."""
    if max_distance < 0 or gram_length < 1:
        raise ValueError("the distance cannot be negative, and a gram cannot be empty")
    text_grams = _grams(texts, gram_length)
    target_grams = _grams(targets, gram_length)
    frequencies = target_grams.groupBy("gram").count()

    def select_prefix_grams(grams: DataFrame, output_column: str) -> DataFrame:
        frequency_window = Window.partitionBy("value").orderBy(
            F.asc_nulls_first("count"), F.desc("gram")
        )
        ranked = lookup(grams, frequencies, "gram").withColumn(
            "rank", F.row_number().over(frequency_window)
        )
        prefix_grams = ranked.where(
            F.col("rank") <= gram_length * max_distance + 1
        ).where("count IS NOT NULL")
        return prefix_grams.select(
            F.col("value").alias(output_column),
            "gram",
            F.length(F.lower("value")).alias("length"),
        )

    allowed_lengths = F.explode(
        F.sequence(F.col("length") - max_distance, F.col("length") + max_distance)
    )
    target_index = select_prefix_grams(target_grams, "target").withColumn(
        "length", allowed_lengths
    )
    return lookup(
        select_prefix_grams(text_grams, "text"),
        target_index,
        ["gram", "length"],
        "inner",
    ).select("text", "target")


def _grams(values: DataFrame, gram_length: int) -> DataFrame:
    """Explode each distinct `value` into its distinct q-grams plus an empty sentinel gram.

    The sentinel sorts last, so it is only part of a prefix when the edits could change all of the string's other grams.
    """
    padding = F.lit(" " * (gram_length - 1))
    padded = F.concat(padding, F.lower("value"), padding)
    grams = F.array_union(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{gram_length}}}))."), 1),
        F.array(F.lit("")),
    )
    return (
        values.toDF("value").distinct().select("value", F.explode(grams).alias("gram"))
    )
