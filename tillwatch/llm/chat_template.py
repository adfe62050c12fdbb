"""A chat template that round-trips turns losslessly, even if their text contains control tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator

# Opening and closing delimiters for each role. Any other role is named between [ROLE] and [/ROLE].
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]\n"),
    "user": ("[INST]", "[/INST]\n"),
    "assistant": ("<s>", "</s>\n"),
}

# A control token is escaped by inserting a backslash after its first character. A token that already
# has backslashes there gets one more, so removing one always restores the original text.
_CONTROL_TOKEN_PATTERN = re.compile(
    r"<(?=\\*(?:/?s|\|\w+\|)>)|\[(?=\\*/?(?:SYS|INST|ROLE)\])"
)
_ESCAPED_TOKEN_PATTERN = re.compile(rf"({_CONTROL_TOKEN_PATTERN.pattern})\\")
_TURN_PATTERN = re.compile(
    r"(\[SYS\]|\[INST\]|<s>|\[ROLE\](.*?)\[/ROLE\])(.*?)(?:\[/SYS\]|\[/INST\]|</s>)\n",
    re.DOTALL,
)
_ROLE_BY_DELIMITER = {opening: role for role, (opening, _) in ROLE_DELIMITERS.items()}


def escape(text: str) -> str:
    """Escape the template's control tokens and special tokens of the form ``<|name|>``."""
    return (
        _CONTROL_TOKEN_PATTERN.sub(r"\g<0>\\", text)
        if "<" in text or "[" in text
        else text
    )


def unescape(text: str) -> str:
    return _ESCAPED_TOKEN_PATTERN.sub(r"\1", text) if "\\" in text else text


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening delimiter, escaped text and closing delimiter."""
    opening, closing = ROLE_DELIMITERS.get(role) or (
        f"[ROLE]{escape(role)}[/ROLE]",
        "</s>\n",
    )
    return opening, escape(text), closing


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each rendered turn."""
    for opening, role, text in _TURN_PATTERN.findall(formatted):
        yield _ROLE_BY_DELIMITER.get(opening) or unescape(role), unescape(text)
