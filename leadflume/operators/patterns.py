"""Frequent sequential pattern mining by prefix growth (Pei et al., 2001), one pattern length at a time.

A path contains a pattern if the pattern's items appear in order, with gaps allowed. Extending a pattern only requires
the end position of its earliest match, so one row is kept per path and pattern. Paths are never collected into arrays:
matches are extended by a join with later steps. A long path, such as a crawler's, contains nearly every pattern, so it
is first pruned to the steps that can end an extended match. Their number depends on the patterns, not the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.operators.joins import lookup, lookup_dimension
from leadflume.operators.ranking import with_position
from leadflume.operators.reshape import union_all
from leadflume.sources.scratch import WorkingTable, materialize

LONG_PATH_THRESHOLD = 1024


def frequent_patterns(
    steps: DataFrame, min_support: int, long_path: int = LONG_PATH_THRESHOLD
) -> DataFrame:
    """Find every `pattern`, of any length, whose `support` among marked paths is at least `min_support`.

    `steps` must have non-null `path`, `position`, `item` (also the tiebreaker) and path-level `marked` columns.
    Steps are deduplicated. Paths with more than `long_path` steps are pruned, which does not affect the result.
    The output column `paths` counts all paths containing the pattern, marked or not.
    """
    if min_support < 1:
        raise ValueError("a pattern must be required to occur")
    item_support = (
        steps.where("marked")
        .groupBy("item")
        .agg(F.count_distinct("path").alias("support"))
    )
    frequent_items = materialize(
        item_support.where(F.col("support") >= min_support).select("item")
    )
    steps = materialize(
        lookup_dimension(steps, frequent_items, "item", "left_semi").distinct()
    )
    long_paths = materialize(
        steps.groupBy("path").count().where(F.col("count") > long_path)
    )
    short_path_steps, long_path_steps = (
        lookup_dimension(steps, long_paths, "path", how)
        for how in ("left_anti", "left_semi")
    )
    all_paths_short = long_paths.isEmpty()

    working_table = WorkingTable()
    levels = []
    matches = steps.withColumn("pattern", F.array("item"))
    while True:
        match_ends = working_table.replace(
            matches.groupBy("path", "marked", "pattern").agg(
                F.min("position").alias("end")
            )
        )
        counts = match_ends.groupBy("pattern").agg(
            F.count_if("marked").alias("support"), F.count("*").alias("paths")
        )
        levels.append(materialize(counts.where(F.col("support") >= min_support)))
        if levels[-1].isEmpty():
            return union_all(levels)
        frequent_prefixes = levels[-1].select("pattern")
        if not all_paths_short:
            long_path_match_ends = lookup_dimension(
                match_ends, long_paths, "path", "left_semi"
            )
            prefix_ends = lookup_dimension(
                long_path_match_ends, frequent_prefixes, "pattern", "left_semi"
            )
            steps = short_path_steps.unionByName(
                first_steps_after(long_path_steps, prefix_ends)
            )
        matches = extend_matches(steps, match_ends, frequent_prefixes)


def first_steps_after(steps: DataFrame, match_ends: DataFrame) -> DataFrame:
    """Keep the first occurrence of each item after each of a path's `match_ends`, up to the next match end.

    No other step can be an item's earliest occurrence after a match end. Steps and match ends are numbered together
    in one distributed sort, which avoids a pairwise join.
    """
    end_markers = match_ends.selectExpr(
        "path",
        "marked",
        "end AS place",
        "element_at(pattern, -1) AS item",
        "1 AS is_end",
    )
    events = steps.selectExpr(
        "path", "marked", "position AS place", "item", "0 AS is_end"
    ).union(end_markers.distinct())
    numbered = with_position(
        events, ["place", "item", "is_end"], ["path"], F.col("is_end")
    )
    interval_steps = numbered.withColumnRenamed("position", "ends_before").where(
        "is_end = 0 AND ends_before > 0"
    )
    first_occurrences = interval_steps.groupBy(
        "path", "marked", "ends_before", "item"
    ).agg(F.min("place").alias("position"))
    return first_occurrences.drop("ends_before")


def extend_matches(
    steps: DataFrame, match_ends: DataFrame, frequent_prefixes: DataFrame
) -> DataFrame:
    """Return each step that follows a frequent prefix's match in the same path, with the extended `pattern`.

    An extended pattern can only be frequent if it is also frequent without its first item (the Apriori property),
    which prunes most steps and matches.
    """
    last_item = F.element_at("pattern", -1)
    position = F.col("position")
    end = F.col("end")
    prefix_ends = lookup_dimension(
        match_ends, frequent_prefixes, "pattern", "left_semi"
    ).drop("marked")
    candidate_steps = lookup_dimension(
        steps, frequent_prefixes.select(last_item.alias("item")), "item", "left_semi"
    )
    is_after_match = (position > end) | (
        (position == end) & (F.col("item") > last_item)
    )
    extensions = lookup(candidate_steps, prefix_ends, "path", "inner").where(
        is_after_match
    )

    extended_pattern = F.concat("pattern", F.array("item"))
    matches = extensions.withColumns(
        {
            "pattern": extended_pattern,
            "rest": F.slice(extended_pattern, 2, F.size("pattern")),
        }
    )
    return lookup_dimension(
        matches, frequent_prefixes.toDF("rest"), "rest", "left_semi"
    ).drop("rest")
