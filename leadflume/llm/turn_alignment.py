"""Minimum-cost edits to make conversation roles match `(s?(ua)+)?`: system, then alternating user and assistant.

The grammar has at most one string of each length. Turns are aligned to each candidate with an edit distance table
(Wagner and Fischer, 1974), in order of their cost lower bounds. The best alignment so far prunes most other lengths
and restricts the rest to a diagonal band (Ukkonen, 1985). An `audit` is an edit script listing the operations in order:
Delete, Insert, Keep and Rerole. Ties on cost go to the lexicographically smallest edit script.

Bands widen with the number of errors, so long conversations are aligned in blocks. A block depends on the others only
through the preceding role and its own last role, and `follow` chains the alignments over all such states exactly.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate
from typing import NamedTuple

# Per-turn fault codes. Blank and duplicate turns must be deleted.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
# A state is the first letter of the most recent role, or a marker for the start or valid end of a conversation.
START, END = "^$"
INNER_STATES = START + "sua"

BLOCK_TURNS = 24


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus the penalty for retaining a truncated turn. The Keep operation itself costs nothing."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                "edits must cost something, and a truncated turn no less than nothing"
            )


class AlignmentPath(NamedTuple):
    """An alignment of turns: its cost, edit script (`audit`), output `length`, and the state after each step."""

    cost: int
    audit: str
    length: int
    states: str = ""


# Maps a step's entry state to the best path to each exit state.
TransitionFn = Callable[[str], Mapping[str, AlignmentPath]]


def align_turns(
    roles: str, faults: str, entry: str, is_last: bool, costs: EditCosts
) -> Mapping[str, AlignmentPath]:
    """Return the best path from `entry` to each state, or to `END` if `is_last`.

    `roles` and `faults` each have one character per turn.
    """
    blocks = [
        slice(start, start + BLOCK_TURNS)
        for start in range(0, max(len(roles), 1), BLOCK_TURNS)
    ]
    block_exits = [
        END if is_last and block is blocks[-1] else INNER_STATES for block in blocks
    ]
    steps = (
        partial(_align_block, roles[block], faults[block], exits, costs)
        for block, exits in zip(blocks, block_exits)
    )
    return follow(steps, entry)


def follow(steps: Iterable[TransitionFn], entry: str) -> Mapping[str, AlignmentPath]:
    """Chain consecutive steps and return the best path from `entry` to each state.

    Only a conversation's last step may end with an insertion, so no edit script of a step is a prefix of another.
    Appending later edits therefore preserves the lexicographic order used to break ties.
    """
    paths = {entry: AlignmentPath(0, "", 0)}
    for step in steps:
        next_paths = {}
        for state, (cost, edits, length, states) in paths.items():
            for next_state, segment in step(state).items():
                path = AlignmentPath(
                    cost + segment.cost,
                    edits + segment.audit,
                    length + segment.length,
                    states + next_state,
                )
                next_paths[next_state] = min(path, next_paths.get(next_state, path))
        paths = next_paths
    return paths


@lru_cache(maxsize=2**16)
def _align_block(
    roles: str, faults: str, exits: str, costs: EditCosts, entry: str
) -> Mapping[str, AlignmentPath]:
    aligner = _BlockAligner(roles, faults, costs, may_append=exits == END)
    paths = {
        state: aligner.best(_iter_target_sequences(entry, state, 2 * len(roles) + 2))
        for state in exits
    }
    return {state: path for state, path in paths.items() if path.cost < math.inf}


def _iter_target_sequences(
    entry: str, exit_state: str, max_length: int
) -> Iterator[str]:
    """Yield the valid role sequence from `entry` to `exit_state` for each length up to `max_length` that has one."""
    final_states = (START, "a") if exit_state == END else (exit_state,)
    for prefix in {START: ("", "s"), "u": ("a",)}.get(entry, ("",)):
        sequence, lengths = entry + prefix + "ua" * max_length, range(
            prefix == "s", max_length + 1
        )
        yield from (
            sequence[1 : length + 1]
            for length in lengths
            if sequence[length] in final_states
        )


class _BlockAligner:
    """Banded aligner for one block of turns. Diagonals count only usable turns, since the rest are always deleted."""

    def __init__(self, roles: str, faults: str, costs: EditCosts, may_append: bool):
        self._roles = roles
        self._costs = costs
        self._may_append = may_append
        self._staying = [
            {SOUND: 0, TRUNCATED: costs.truncated}.get(fault, math.inf)
            for fault in faults
        ]
        self._usable_before = [
            0,
            *accumulate(cost < math.inf for cost in self._staying),
        ]
        base_cost = sum(min(cost, costs.delete) for cost in self._staying)
        extra_delete_costs = sorted(
            max(costs.delete - cost, 0) for cost in self._staying if cost < math.inf
        )
        self._least_with_deletions = [
            *accumulate(extra_delete_costs, initial=base_cost),
            math.inf,
        ]

    def best(self, targets: Iterable[str]) -> AlignmentPath:
        best_path = AlignmentPath(math.inf, "", 0)
        for lower_bound, target in sorted(
            (self._least_cost(len(target), 0), target) for target in targets
        ):
            if lower_bound > best_path.cost:
                break
            best_path = min(best_path, self._align(target, 0))
            slack = 0
            while (
                next_bound := self._least_cost(len(target), slack + 1)
            ) <= best_path.cost and next_bound < math.inf:
                slack += 1
            if slack:
                best_path = min(best_path, self._align(target, slack))
        return best_path

    def _least_cost(self, length: int, slack: int) -> float:
        """Return a cost lower bound for alignments to `length` that go `slack` diagonals outside the minimal band."""
        length_diff = length - self._usable_before[-1]
        return (
            self._costs.insert * (max(length_diff, 0) + slack)
            + self._least_with_deletions[max(-length_diff, 0) + slack]
        )

    def _align(self, target: str, slack: int) -> AlignmentPath:
        """Align to `target`, filling the table backward so the backtrace runs forward and breaks ties alphabetically."""
        costs = self._costs
        n_turns = len(self._roles)
        length = len(target)
        length_diff = length - self._usable_before[-1]
        band_min = min(length_diff, 0) - slack
        band_max = max(length_diff, 0) + slack
        table = [{} for _ in range(n_turns + 1)]
        out_of_band = (math.inf, "")

        table[n_turns][length] = (0, "")
        if self._may_append:
            table[n_turns].update(
                {pos: (costs.insert * (length - pos), "I") for pos in range(length)}
            )
        for turn in reversed(range(n_turns)):
            row = table[turn]
            next_row = table[turn + 1]
            diagonal = self._usable_before[turn]
            for pos in range(
                min(diagonal + band_max, length), max(diagonal + band_min, 0) - 1, -1
            ):
                cell = (costs.delete + next_row.get(pos, out_of_band)[0], "D")
                if pos < length:
                    keep_cost = (
                        self._staying[turn] + next_row.get(pos + 1, out_of_band)[0]
                    )
                    if self._roles[turn] == target[pos]:
                        cell = min(cell, (keep_cost, "K"))
                    if target[pos] != "s":
                        insertion = (
                            costs.insert + row.get(pos + 1, out_of_band)[0],
                            "I",
                        )
                        cell = min(cell, insertion, (keep_cost + costs.rerole, "R"))
                row[pos] = cell

        cost, edits, turn, pos = table[0][0][0], "", 0, 0
        while cost < math.inf and (edit := table[turn][pos][1]):
            edits, turn, pos = edits + edit, turn + (edit != "I"), pos + (edit != "D")
        return AlignmentPath(cost, edits, length)
