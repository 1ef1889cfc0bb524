"""Small synthetic corpora for tests. Some texts are deliberately malformed."""

import random
import zlib
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from leadflume.definitions import load_statement
from leadflume.llm.queries import TOKENIZER_FILE
from leadflume.llm.tokens import tokenizer_path
from tests.support import arrow_table, make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it st".split(),
    "de": "sch ein ung ich der gen ver cht keit ü ä pf tz au ie".split(),
    "ru": "ст но то на ен ов ни ра во ко ро по ер ол".split(),
}

# Column names that collide case-insensitively with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """score Fingerprint kept n_words row identity number shard length offset ids mask state tables digests
    tie_break lang_pred notices pii_spans component_id features target quality key range odd.name""".split()


def generate_prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate synthetic prose with three sentences per line."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def generate_low_quality_text(seed: int) -> str:
    """Generate menu-like, all-caps, symbol-heavy or repetitive text, depending on the seed."""
    words = generate_prose(seed).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(word for word in words[:6] for _ in range(20)),
    ][seed % 4]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n",
    "x",
    "Two words",
    "12345 !!! 67.89",
    "it's  they'll   WE'VE \n\n trailing  ",
    "Ünïcödé ÀB 日本語のテキスト 😀👩‍👩‍👧 é  a  b\u0085c\x1cd \x00e",
    "before <|endoftext|> after",
    "same line\nsame line\n\n\nsame line\r\nsame line",
    "a" * 3001 + " " + "=" * 257,
    generate_prose(1),
    generate_prose(1),
    generate_prose(2, lang="de"),
    generate_prose(3, lang="ru"),
    generate_prose(4, 70_000),
]
# The last rows cover an exact duplicate, a duplicate id with different text, and null ids.
EDGE_CASE_ROWS = [
    *((i * 7 - 20, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(2**62, generate_prose(5))] * 2,
    (2**62, generate_prose(6)),
    (None, generate_prose(7)),
    (None, None),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return make_df(spark, "doc_id long, text string", rows)


def write_corpus(
    folder: Path,
    rows: Iterable[Sequence],
    labels: Iterable[Sequence] = (),
    extra: Sequence = (),
) -> str:
    """Write (doc_id, text, lang) documents and (doc_id, quality) labels to `folder` as Parquet and return its path.

    `extra` names additional string columns to add to the documents.
    """
    column_types = {"doc_id": LongType(), "n_chars": LongType(), "quality": LongType()}
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    fields = [
        StructField(name, column_types.get(name, StringType())) for name in columns
    ]
    schema = StructType(fields + [StructField(name, StringType()) for name in extra])
    documents = [
        (doc_id, text, lang, None, text and len(text) or None, *extra)
        for doc_id, text, lang in rows
    ]
    pq.write_table(arrow_table(schema, documents), folder / "documents.parquet")
    label_schema = StructType(
        [StructField(name, column_types[name]) for name in ("doc_id", "quality")]
    )
    pq.write_table(arrow_table(label_schema, labels), folder / "labels.parquet")
    return str(folder)


def run_reference_sql(folder: str, name: str) -> list[tuple]:
    """Run the named reference query in DuckDB against the documents in `folder` and return its rows."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE TABLE documents AS SELECT doc_id, text FROM '{folder}/documents.parquet'"
        )
        return conn.sql(load_statement(name)).fetchall()


@cache
def tokenizer(name: str = TOKENIZER_FILE) -> Tokenizer:
    """Load a reference tokenizer directly with the `tokenizers` library."""
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


def expected_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    """Return the token ids of the full text, followed by the end-of-text token id."""
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def pack_int32(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def checksum(ids: Sequence[int]) -> int:
    """Return the CRC-32 of the packed token ids."""
    return zlib.crc32(pack_int32(ids))
