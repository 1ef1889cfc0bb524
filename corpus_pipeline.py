"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the `documents` schema, including extra columns of any name. The first stage drops null and empty texts, and the third
drops duplicate rows; nulls in other columns pass through. Very long texts are processed in full, at the memory cost
documented by each operator, and are split only during packing. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflume.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    filter_by_language,
)
from leadflume.llm.packing import tokenize_and_split, pack
from leadflume.llm.pii import pseudonymized_text
from leadflume.llm.quality_rules import fit_line_model, filter_by_quality
from leadflume.llm.queries import TOKENIZER_FILE, get_pseudonym_key, read_documents
from leadflume.llm.simhash import drop_near_duplicates
from leadflume.llm.tokens import tokenizer_path
from leadflume.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    filters: LanguageFilters | None = None,
) -> DataFrame:
    """Drop documents that match no language in `filters`, which are fitted on the `lang` column by default.

    If the corpus has no `lang` labels to fit on, only documents that contain no letters are dropped.
    """
    return filter_by_language(docs, filters or fit_language_filters(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    return filter_by_quality(docs, fit_line_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in `text` and recompute `n_chars` if present."""
    masked_docs = docs.withColumn(
        "text", pseudonymized_text(spark, get_pseudonym_key(docs))
    )
    return (
        masked_docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a sequence of at most 2,048 tokens."""
    packed = pack(tokenize_and_split(docs, tokenizer_path(TOKENIZER_FILE))).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents.parquet` in `sf_dir`. Each result is written to the shared folder and reread."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
