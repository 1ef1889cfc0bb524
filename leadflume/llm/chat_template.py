r"""Chat template that delimits turns, with escaping to prevent text from being parsed as a delimiter.

    [SYS]Be brief.[/SYS][INST]What is <\/s>?[/INST]<s>An end mark.</s>[ROLE]tool[TEXT]42[/ROLE]

A control string inside a text is escaped with a backslash after its first character. If it already has backslashes
there, one more is added, so escaping is reversible. All other text, including backslashes, is unchanged.
"""

import re

# Opening and closing delimiters for the standard roles. Any other role is written by name between delimiters.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
BEFORE_NAME = "[ROLE]"
AFTER_NAME = "[TEXT]"
AFTER_NAMED_TEXT = "[/ROLE]"
CONTROL_STRINGS = (
    *sum(ROLE_DELIMITERS.values(), ()),
    BEFORE_NAME,
    AFTER_NAME,
    AFTER_NAMED_TEXT,
    "<|endoftext|>",
)

_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
}
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
)
_UNESCAPE_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(control[0])}\\(?=\\*{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
)


def escape(text: str) -> str:
    """Escape every control string in `text`."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse `escape` to restore the original text."""
    return _UNESCAPE_PATTERN.sub(lambda match: match[0][0], text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening delimiters, escaped text and closing delimiter."""
    opening, closing = ROLE_DELIMITERS.get(role) or (
        BEFORE_NAME + escape(role) + AFTER_NAME,
        AFTER_NAMED_TEXT,
    )
    return opening, escape(text), closing


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted turns into (role, text) pairs using only the delimiters."""
    _, *pieces = _CONTROL_PATTERN.split(formatted)
    turns, custom_role = [], None
    for delimiter, content in zip(pieces[::2], map(unescape, pieces[1::2])):
        if delimiter == BEFORE_NAME:
            custom_role = content
        elif delimiter == AFTER_NAME or delimiter in _ROLE_BY_OPENING_DELIMITER:
            turns.append(
                (_ROLE_BY_OPENING_DELIMITER.get(delimiter, custom_role), content)
            )
    return turns
