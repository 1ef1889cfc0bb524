"""Near-duplicate detection with SimHash (Charikar, 2002), grouping fingerprints by Hamming distance."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leadflume.llm.hamming import BITS, find_near_duplicate_edges
from leadflume.llm.tasks import Columns, build_text_udf_columns, sanitize_text
from leadflume.operators.components import connected_components
from leadflume.operators.joins import lookup, split_by_candidate_keys
from leadflume.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SEED = 42
HASH_BATCH_SIZE = 2**16 - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text as a signed integer, setting each bit set in over half the shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count each time. A text
    with fewer than `shingle_words` words forms a single shingle, and one with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each input row's `doc_id`, text `fingerprint` and the `component_id` of its near-duplicate group.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component forms a group. Its
    id is its smallest doc_id, or null if all its ids are null. Null, empty and blank texts have fingerprint 0 and are
    linked like any other. Sharing a doc_id does not link rows. Other columns are dropped, and empty input produces
    empty output. Long texts are not truncated and need about 20 bytes of task memory per character.

    Fingerprints are deduplicated before the search, and texts are never shuffled.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = lookup(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        "fingerprint",
    )
    return grouped.select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicate_groups` group: the one with the smallest doc_id.

    Null ids sort last. Ties are broken by text hash and then by the remaining columns. Only rows that are candidate
    duplicates have their text shuffled, and only once.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    key_counts = lookup(
        fingerprints.groupBy("identity", "fingerprint").count(),
        _find_group_representatives(fingerprints, max_distance),
        "fingerprint",
    )
    is_representative = (F.col("identity") == F.col("leader")).alias("leads")
    duplicate_keys = materialize(
        key_counts.where("count > 1 OR identity != leader").select(
            *_flatten_doc_key("identity"), is_representative
        )
    )

    key_cols = duplicate_keys.drop("leads").columns
    keyed_docs = docs.select(_doc_key(), F.struct("*").alias("row")).select(
        *_flatten_doc_key("identity"), "row"
    )
    candidates, non_candidates = split_by_candidate_keys(
        keyed_docs, duplicate_keys.select(*key_cols)
    )
    tiebreaker_cols = [
        F.col("row")[name] for name in docs.columns if name.lower() != "text"
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.to_json(F.struct(*tiebreaker_cols)))
    )
    # Spark also applies the one-row-per-key limit before the shuffle, so heavily duplicated rows do not cause skew.
    deduplicated = candidates.withColumn("place", row_number).where("place = 1")
    representatives = deduplicated.join(
        duplicate_keys.where("NOT leads"), key_cols, "left_anti"
    )
    return non_candidates.select("row.*").union(representatives.select("row.*"))


def _flatten_doc_key(key_col: str) -> list[Column]:
    """Flatten the document key into non-null columns, so a window and a join on them share one shuffle."""
    defaults = {"anonymous": F.lit(True), "doc_id": F.lit(0), "text_hash": F.lit(0)}
    return [
        F.coalesce(F.col(key_col)[name], default).alias(name)
        for name, default in defaults.items()
    ]


def _doc_key() -> Column:
    """Build a composite key that distinguishes documents with duplicate or null ids and sorts by id, nulls last."""
    fields = [
        F.isnull("doc_id").alias("anonymous"),
        "doc_id",
        F.xxhash64(sanitize_text()).alias("text_hash"),
    ]
    return F.struct(*fields).alias("identity")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    udf_cols = build_text_udf_columns(
        docs.sparkSession, partial(_simhash_batch, shingle_words), "fingerprint long"
    )
    return materialize(
        docs.select(_doc_key(), udf_cols["fingerprint"].alias("fingerprint"))
    )


def _simhash_batch(shingle_words: int, texts: pa.Array) -> Columns:
    return {
        "fingerprint": [
            simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    }


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to its smallest document key (`first`) and its group's smallest key (`leader`)."""
    min_keys = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = connected_components(
        find_near_duplicate_edges(min_keys, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = materialize(components.join(min_keys, "fingerprint"))
    representatives = lookup(
        members,
        members.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    with_representatives = min_keys.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return with_representatives.withColumn("leader", F.coalesce("leader", "first"))
