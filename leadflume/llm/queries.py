"""Ready-made corpus queries. Each takes a session and a folder with `documents.parquet`, and returns a DataFrame."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflume.llm import bpe
from leadflume.llm.bpe_vocabulary import Vocabulary
from leadflume.llm.language_id import fit_language_filters, identify_languages
from leadflume.llm.licenses import scan_licenses
from leadflume.llm.packing import tokenize_and_split, pack
from leadflume.llm.pii import derive_key_from_texts, pseudonymize
from leadflume.llm.quality_classifier import fit_quality_classifier, score_quality
from leadflume.llm.quality_rules import assess_quality, fit_line_model
from leadflume.llm.simhash import find_near_duplicate_groups
from leadflume.llm.token_files import read_token_documents, write_token_files
from leadflume.llm.tokens import tokenizer_path
from leadflume.sources.scratch import create_temp_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.leadflume.pseudonym.secret"

# Notice phrases whose occurrences are counted in the licence report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text` and, for language identification, `lang`."""
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def read_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read conversation turns: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(f"{input_dir}/conversations.parquet")


def get_pseudonym_key(docs: DataFrame) -> bytes:
    """Return the session's pseudonymization key. If unset, warn and derive a key from `docs` that is not persisted."""
    if key := docs.sparkSession.conf.get(PSEUDONYM_SECRET_CONF, None):
        return key.encode()
    warnings.warn(
        f"{PSEUDONYM_SECRET_CONF} is not set, so these pseudonyms link no other corpus and are final",
        stacklevel=2,
    )
    return derive_key_from_texts(docs)


def pseudonymized_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace PII with pseudonyms in each document and report the replaced spans."""
    raw_docs = read_documents(spark, input_dir)
    docs = pseudonymize(raw_docs, get_pseudonym_key(raw_docs))
    return docs.select(
        "doc_id",
        "text",
        F.size("pii_spans").cast("long").alias("n_replaced"),
        "pii_spans",
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's learned quality score. A third of `labels.parquet` is held out, to measure it by."""
    docs = read_documents(spark, input_dir)
    is_held_out = _in_fold(1, of=3)
    classifier = fit_quality_classifier(
        docs, spark.read.parquet(f"{input_dir}/labels.parquet").where(~is_held_out)
    )
    return score_quality(docs, classifier).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def stored_tokens(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = create_temp_dir(spark, "tokens")
    write_token_files(
        read_documents(spark, input_dir),
        output_dir,
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return read_token_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text statistics, line labels and whether it passes the quality rules."""
    docs = read_documents(spark, input_dir).select("doc_id", "text")
    return assess_quality(docs, fit_line_model(docs)).drop("text")


def predicted_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training for evaluation."""
    docs = read_documents(spark, input_dir)
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs, fit_language_filters(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's licences, the positions of its `BASE_PHRASES` matches and a reuse restriction `score`."""
    scanned = scan_licenses(read_documents(spark, input_dir))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    base_labels = F.array_distinct(F.flatten(base_notices["labels"]))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, "licenses")), ",").alias(
            "labels"
        ),
        F.col("restriction").alias("score"),
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, input_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the position of each document chunk."""
    chunks = tokenize_and_split(
        read_documents(spark, input_dir), tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_digests(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each text through byte-level BPE; return the token count and digests of the ids and decoded text."""
    vocabulary = Vocabulary.read(tokenizer_path(BPE_RANKS_FILE, tokenizer_dir))
    ids = F.col("ids")
    id_bytes = [
        token_id.to_bytes(4, "little") for token_id in range(len(vocabulary.pieces))
    ]
    return bpe.encode(read_documents(spark, input_dir), vocabulary).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(bpe.concatenate_pieces(ids, id_bytes), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
