"""Small synthetic datasets of chat turns for tests. Many turns are deliberately malformed."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import make_df

TURNS_DDL = "conv_id long, turn long, role string, text string"

# Column names that collide case-insensitively with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "key Part n_parts n_turns turns copies position row roles faults audit cost path family count ids".split()

EDGE_CASE_TURNS = [
    *(
        (1, i, ("user", "assistant")[i % 2], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(2, 0, "user", "The same row.")] * 7,
    (2, 1, "assistant", "The same row."),
    (3, None, "user", "Without a number?"),
    (3, None, "assistant", "Without one."),
    (4, 5, "user", "Tied, second."),
    (4, 5, "user", "Tied, first."),
    (4, None, "system", "Before all."),
    (4, 9, None, "Nobody says this."),
    (4, -2, "tool", "A result!"),
    (5, 0, "system", "Alone."),
    (6, None, None, None),
    (None, 0, "user", "Without an id?"),
    (None, 1, "assistant", "Without one. \n"),
    (2**62, 2**62, "", "Far away."),
]


def make_turns_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (conv_id, turn, role, text) rows, plus extra columns with conflicting names."""
    return make_df(spark, TURNS_DDL, rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def group_sorted_turns(rows: Iterable[Sequence]) -> dict[int | None, list[tuple]]:
    """Group (turn, role, text) tuples by conversation, matching the operators' null handling and sort order."""
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, turns in conversations.items()
    }


def generate_malformed_turns(
    seed: int, lengths: Iterable[int], first_id: int = 100
) -> list[tuple]:
    """Generate shuffled turns for conversations of the given lengths.

    The data includes gaps and ties in turn numbers, incorrect roles, and blank, truncated and duplicate texts.
    """
    rng, rows = random.Random(seed), []
    for conv_id, length in enumerate(lengths, first_id):
        turn = 0
        for position in range(length):
            turn += rng.choice([1, 1, 1, 1, 0, 3])
            role = rng.choice(
                [("user", "assistant")[position % 2]] * 6
                + ["user", "assistant", "system", "tool"]
            )
            text = f"Turn {rng.randrange(3 * length)}" + rng.choice(
                [".", ".", ".", "?", "! ", ""]
            )
            rows.append((conv_id, turn, role, rng.choice([text] * 12 + [" \t"])))
    rng.shuffle(rows)
    return rows
