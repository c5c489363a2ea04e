"""ChatML template for conversation turns made up of typed content parts.

Each turn is rendered as `<|im_start|>role`, a newline, the content, `<|im_end|>` and a newline. An
attachment is rendered as a single placeholder, such as `<|image|>`, which the model's input layer
later expands into many tokens. All control tokens start with `<|`, so text is escaped by inserting
an extra backslash between `<` and `|` to prevent control token injection.
"""

import itertools
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"

_CONTROL = re.compile(r"<\|\w+\|>")
_TURN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)

Part = Mapping[str, Any]


@dataclass(frozen=True)
class MediaCosts:
    """Attachment token costs. A missing or invalid size falls back to `unsized_tokens`."""

    patch_pixels: int = 28
    max_image_side: int = 1_568
    audio_tokens_per_second: int = 25
    document_tokens_per_page: int = 256
    unsized_tokens: int = 256


class Attachment(NamedTuple):
    turn: int | None
    offset: int
    type: str
    uri: str | None
    n_tokens: int


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class ConversationFlattener:
    """Visitor that renders turns to text in order, recording loss spans and attachments."""

    def __init__(self, costs: MediaCosts):
        self.costs = costs
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[Attachment] = []
        self._pieces: list[str] = []
        self._length = 0
        self._turn, self._role = None, None

    @property
    def text(self) -> str:
        return "".join(self._pieces)

    def visit_turn(
        self, turn: int | None, role: str | None, parts: Iterable[Part | None]
    ) -> None:
        self._turn, self._role = turn, role
        handlers = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self._write(f"{TURN_START}{quote(role or '')}\n")
        for part in _merge_adjacent_text_parts(filter(None, parts)):
            handlers.get(part["type"], self.visit_other)(part)
        self._write(f"{TURN_END}\n")

    def visit_text(self, part: Part) -> None:
        start = self._length
        self._write(escape(part["text"]))
        if self._role == TRAINED_ROLE and self._length > start:
            self.loss_spans.append((start, self._length))

    def visit_image(self, part: Part) -> None:
        n_tokens = None
        sides = (part["width"], part["height"])
        if all(map(_is_valid_size, sides)):
            resized_side = min(max(sides), self.costs.max_image_side)
            divisor = self.costs.patch_pixels * max(sides)
            n_tokens = math.prod(
                math.ceil(side * resized_side / divisor) for side in sides
            )
        self._attach("image", part, n_tokens)

    def visit_audio(self, part: Part) -> None:
        self._attach(
            "audio",
            part,
            _estimate_tokens(part["seconds"], self.costs.audio_tokens_per_second),
        )

    def visit_document(self, part: Part) -> None:
        self._attach(
            "document",
            part,
            _estimate_tokens(part["pages"], self.costs.document_tokens_per_page),
        )

    def visit_other(self, part: Part) -> None:
        self._attach("attachment", part, None)

    def _attach(self, kind: str, part: Part, n_tokens: int | None) -> None:
        n_tokens = n_tokens or self.costs.unsized_tokens
        self.attachments.append(
            Attachment(self._turn, self._length, kind, part["uri"], n_tokens)
        )
        self._write(f"<|{kind}|>")

    def _write(self, chunk: str) -> None:
        self._pieces.append(chunk)
        self._length += len(chunk)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn, with placeholders removed."""
    for role, content in _TURN.findall(formatted):
        yield unquote(role), "".join(map(unescape, split_on_control_tokens(content)))


def split_on_control_tokens(formatted: str) -> list[str]:
    """Return the text segments between control tokens."""
    return _CONTROL.split(formatted)


def _merge_adjacent_text_parts(parts: Iterable[Part]) -> Iterator[Part]:
    """Merge adjacent text parts so that a control token split across them is still escaped."""
    for is_text, group in itertools.groupby(
        parts, lambda part: part["type"] in ("text", None)
    ):
        if is_text:
            yield {
                "type": "text",
                "text": "".join(part["text"] or "" for part in group),
            }
        else:
            yield from group


def _is_valid_size(value: float | None) -> bool:
    return value is not None and 0 < value < 2**31


def _estimate_tokens(size: float | None, rate: int) -> int | None:
    return math.ceil(size * rate) if _is_valid_size(size) else None
