"""Format conversation turns with a chat template, escaping content so it cannot be mistaken for a control string."""

import re
from collections.abc import Sequence
from typing import NamedTuple

# Special tokens from other common templates and tokenizers, which a model may also interpret as structure.
OTHER_CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
)

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str


class ChatTemplate:
    """Formats a turn as ``start``, its role, ``separator``, its text and ``end``.

    Roles and texts are escaped by inserting a backslash after the first character of every control string and
    doubling existing backslashes. This breaks up each control string and is fully reversible.
    """

    def __init__(
        self,
        start: str = "<|im_start|>",
        separator: str = "<|im_sep|>",
        end: str = "<|im_end|>",
        extra_controls: Sequence[str] = OTHER_CONTROL_STRINGS,
    ):
        controls = (start, separator, end, *extra_controls)
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string needs at least two characters and no backslash"
            )
        if any(
            marker.startswith(marker[i:])
            for marker in (separator, end)
            for i in range(1, len(marker))
        ):
            raise ValueError(
                "a marker that ends as it begins could be completed by the text before it"
            )
        self.start = start
        self.separator = separator
        self.end = end
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        self._to_escape = re.compile("|".join([r"\\", *first_char_patterns]))
        self._turn = re.compile(
            f"{re.escape(start)}(.*?){re.escape(separator)}(.*?){re.escape(end)}",
            re.DOTALL,
        )

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def parts(self, turn: Turn) -> tuple[str, str, str]:
        """Return a formatted turn as its header, escaped text and end marker."""
        return (
            self.start + self.escape(turn.role) + self.separator,
            self.escape(turn.text),
            self.end,
        )

    def parse(self, formatted: str) -> list[Turn]:
        return [
            Turn(self.unescape(role), self.unescape(text))
            for role, text in self._turn.findall(formatted)
        ]
