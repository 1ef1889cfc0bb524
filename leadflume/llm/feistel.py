"""Keyed permutations of any finite domain, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hmac
import math
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache
from hashlib import shake_256

PASSES = 10
UNICODE_PAGE_SIZE = 128
BLOCK_CHARACTERS = 64


class Feistel:
    """A keyed permutation of `range(size)`. Each `tweak` selects an independent permutation.

    A value is split into two digits in the smallest base whose square is at least `size`. Out-of-range results are
    re-encrypted until they fall in range (cycle walking).
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._base = math.isqrt(size - 1) + 1
        self._digit_bytes = self._base.bit_length() // 8 + 1
        self._subkey = hmac.digest(key, f"{size:x}/{tweak}".encode(), "sha256")

    def encrypt(self, value: int) -> int:
        """Apply the permutation to `value`."""
        while True:
            left, right = divmod(value, self._base)
            for round_index in range(PASSES):
                left, right = right, (left + self._mix(round_index, right)) % self._base
            if (value := left * self._base + right) < self._size:
                return value

    def decrypt(self, value: int) -> int:
        """Apply the inverse permutation to `value`."""
        while True:
            left, right = divmod(value, self._base)
            for round_index in reversed(range(PASSES)):
                left, right = (right - self._mix(round_index, left)) % self._base, left
            if (value := left * self._base + right) < self._size:
                return value

    def _mix(self, round_index: int, digit: int) -> int:
        message = (
            self._subkey + bytes([round_index]) + digit.to_bytes(self._digit_bytes)
        )
        return int.from_bytes(shake_256(message).digest(self._digit_bytes + 8))


@dataclass(frozen=True)
class Cipher:
    """A format-preserving cipher that shifts a value `step` positions along a keyed cycle of all values in its format.

    Unlike the plain Feistel network, this avoids mapping a value to itself. A step of -1 reverses a step of 1.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def choices(
        self, tweak: str, values: Sequence, domains: Sequence[Sequence]
    ) -> list:
        """Permute `values` jointly as one mixed-radix number, keeping each within its domain."""
        rank, size = 0, 1
        for value, domain in zip(values, domains):
            rank += size * domain.index(value)
            size *= len(domain)
        network = Feistel(self.key, tweak, size)
        rank = network.decrypt((network.encrypt(rank) + self.step) % size)
        permuted = []
        for domain in domains:
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted

    def characters(self, tweak: str, text: str) -> str:
        """Permute a string so digits stay digits, letters keep their case and script, and other characters are unchanged.

        Long strings are processed in blocks, in a forward and a backward pass, with each block tweaked by its
        neighbour. Every block then depends on all others, and the cost is linear in the length.
        """
        if len(text) <= BLOCK_CHARACTERS:
            return "".join(self.choices(tweak, text, list(map(_get_alphabet, text))))
        starts = range(0, len(text), BLOCK_CHARACTERS)
        blocks = ["", *(text[start : start + BLOCK_CHARACTERS] for start in starts), ""]
        indices = range(1, len(blocks) - 1)
        schedule = [
            *((index, index - 1) for index in indices),
            *((index, index + 1) for index in indices[::-1]),
        ]
        for current, neighbour in schedule if self.step > 0 else reversed(schedule):
            blocks[current] = self.characters(
                f"{tweak}/{current}/{neighbour}/{blocks[neighbour].lower()}",
                blocks[current],
            )
        return "".join(blocks)


@cache
def _get_alphabet(character: str) -> str:
    """Return the letters or digits in the same Unicode category and page of code points, e.g. a to z for k."""
    if not character.isalnum():
        return character
    page_start = ord(character) // UNICODE_PAGE_SIZE * UNICODE_PAGE_SIZE
    category = unicodedata.category(character)
    return "".join(
        char
        for char in map(chr, range(page_start, page_start + UNICODE_PAGE_SIZE))
        if unicodedata.category(char) == category
    )
