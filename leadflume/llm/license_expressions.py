"""Parse SPDX license expressions such as `(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND Zlib` and score them."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

PUBLIC_DOMAIN = 0.1
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
LIMITED_USE = 0.8
RESERVED = 1.0

# License families by restriction level. Labels are assigned to a family by longest prefix match.
LICENSE_FAMILIES = {
    PUBLIC_DOMAIN: "public-domain cc0 unlicense 0bsd wtfpl",
    PERMISSIVE: "mit apache bsd isc zlib bsl python postgresql artistic cc-by odc-by",
    WEAK_COPYLEFT: "lgpl mpl epl cddl ofl",
    COPYLEFT: "gpl agpl gfdl eupl odbl cc-by-sa",
    LIMITED_USE: "cc-by-nc cc-by-nd busl sspl",
}
RESTRICTION_BY_FAMILY = {
    family: level
    for level, families in LICENSE_FAMILIES.items()
    for family in families.split()
}

# Exceptions that let a work use a copyleft library without falling under its license.
LINKING_EXCEPTIONS = (
    "classpath",
    "gcc",
    "llvm",
    "linux-syscall",
    "autoconf",
    "bison",
    "font",
    "libtool",
)

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN_PATTERN = re.compile(
    rb"[ \t]*([()]|[0-9A-Za-z](?:[0-9A-Za-z.:-]*[0-9A-Za-z])?\+?)"
)
OPEN_PARENS_PATTERN = re.compile(rb"[ \t(]*")


class MalformedExpression(ValueError):
    """Raised when an operand or parenthesis is missing or misplaced."""


@dataclass(frozen=True)
class LicenseTerms:
    """The license labels in an expression and the lowest restriction level it allows."""

    labels: frozenset[str]
    restriction: float


def normalize_license_id(identifier: str) -> str:
    """Return the short label for a license ID, e.g. `gpl-3` for GPL-3.0-or-later or `cc-by-nc` for any CC-BY-NC version."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    return re.sub(r"-\d.*" if name.startswith("cc") else r"\.0$", "", name)


def restriction_of(label: str) -> float:
    """Return the restriction level of a license label. Unknown licenses are treated as all rights reserved."""
    parts = label.split("-", 3)
    families = ("-".join(parts[:length]) for length in (3, 2, 1))
    return next(
        (
            RESTRICTION_BY_FAMILY[family]
            for family in families
            if family in RESTRICTION_BY_FAMILY
        ),
        RESERVED,
    )


def to_postfix(text: bytes, start: int = 0) -> tuple[list[str], int]:
    """Parse an expression with the shunting-yard algorithm and return its postfix tokens and end offset.

    Parsing stops at the end of the line or before anything that cannot continue the expression, such as prose or a
    comment terminator.
    """
    output = []
    operator_stack = []
    expect_operand = True
    depth = 0
    end = start
    for token, token_end in _tokenize(text, start):
        if expect_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expect_operand and token != ")" and token not in PRECEDENCE:
            output.append(token)
            expect_operand = False
        elif not expect_operand and token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expect_operand = True
        elif not expect_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
        end = token_end
    if expect_operand or depth:
        raise MalformedExpression("an operand or a closing bracket is missing")
    return output + operator_stack[::-1], end


def evaluate_postfix(postfix: list[str]) -> LicenseTerms:
    """Evaluate a postfix expression to its license labels and restriction level.

    OR takes the less restrictive operand and AND the more restrictive. WITH downgrades copyleft to weak copyleft when
    followed by a linking exception.
    """
    labels, stack = set(), []

    def resolve_level(operand: str | float) -> float:
        if isinstance(operand, float):
            return operand
        labels.add(normalize_license_id(operand))
        return restriction_of(normalize_license_id(operand))

    for token in postfix:
        if token not in PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (min if token == "or" else max)(
                    resolve_level(left), resolve_level(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            is_downgraded = resolve_level(left) == COPYLEFT and right.startswith(
                LINKING_EXCEPTIONS
            )
            stack.append(WEAK_COPYLEFT if is_downgraded else resolve_level(left))
        else:
            raise MalformedExpression("WITH joins one licence and one exception")
    restriction = resolve_level(stack.pop())
    return LicenseTerms(frozenset(labels), restriction)


def _tokenize(text: bytes, position: int) -> Iterator[tuple[str, int]]:
    """Yield lowercased tokens with their end offsets.

    An operator that is not uppercase is treated as prose, as in `MIT and is free`, and ends the expression unless a
    known license or exception name follows it.
    """
    while match := TOKEN_PATTERN.match(text, position):
        token, position = match[1].decode(), match.end()
        if (
            token.lower() in PRECEDENCE
            and not token.isupper()
            and not _known_name_follows(text, position)
        ):
            return
        yield token.lower(), position


def _known_name_follows(text: bytes, position: int) -> bool:
    next_match = TOKEN_PATTERN.match(
        text, OPEN_PARENS_PATTERN.match(text, position).end()
    )
    name = next_match[1].decode().lower() if next_match else ""
    return restriction_of(normalize_license_id(name)) < RESERVED or name.startswith(
        ("licenseref-", *LINKING_EXCEPTIONS)
    )
