"""Chat template for rendering conversation turns as text and parsing them back.

Each turn is wrapped in its role's markers, as in ``[INST]What is <|image|>?[/INST][ASSISTANT]A heron.</s>``. Custom
roles are named explicitly: ``[ROLE]tool[/ROLE]42[/TURN]``. Control strings in message content are escaped with a
backslash after the first character, as in ``<\\/s>``; any that already have backslashes there get one more. This
prevents marker injection, and removing one backslash restores the original text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

from feedmill.llm.content_parts import Attachment, Audio, Document, Image, Part, Text

MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASSISTANT]", "</s>"),
}
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

_TURN_MARKERS = (
    *(marker for pair in MARKERS.values() for marker in pair),
    ROLE_START,
    ROLE_END,
    TURN_END,
)
CONTROL_STRINGS = (*_TURN_MARKERS, *PLACEHOLDERS.values())

_CONTROL_SUFFIX_PATTERN = "|".join(
    re.escape(control[1:]) for control in CONTROL_STRINGS
)
_TO_ESCAPE = re.compile(rf"[<\[](?=\\*(?:{_CONTROL_SUFFIX_PATTERN}))")
# Every alternative begins with a literal, so the matcher skips to those characters instead of trying each position.
_ESCAPE_PATTERNS = [
    rf"{re.escape(prefix)}\\(?=\\*(?:{_CONTROL_SUFFIX_PATTERN}))" for prefix in "<["
]
_TO_RESTORE = re.compile(
    "|".join([*_ESCAPE_PATTERNS, *map(re.escape, PLACEHOLDERS.values())])
)
_TURN_MARKER_PATTERN = re.compile("|".join(map(re.escape, _TURN_MARKERS)))


@dataclass(frozen=True)
class MediaTokenCosts:
    """Token costs of media placeholders once a model expands them. A missing or invalid size defaults to one tile,
    one page or ``default_seconds``.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: float = 25
    default_seconds: float = 30
    tokens_per_page: int = 800

    def of_image(self, image: Image) -> int:
        tiles_x, tiles_y = (
            max(math.ceil((size or 0) / self.tile_pixels), 1)
            for size in (image.width, image.height)
        )
        return tiles_x * tiles_y * self.tokens_per_tile

    def of_audio(self, audio: Audio) -> int:
        has_valid_duration = audio.seconds is not None and 0 < audio.seconds < 1e12
        return math.ceil(
            (audio.seconds if has_valid_duration else self.default_seconds)
            * self.tokens_per_second
        )

    def of_document(self, document: Document) -> int:
        return max(document.pages or 0, 1) * self.tokens_per_page


class Transcript:
    """Visitor that renders turns into a single string while tracking loss spans, attachments and the token count.
    The count includes one token per marker, the text tokens and the token cost of each attachment.
    """

    def __init__(
        self, count_tokens: Callable[[str], int], costs: MediaTokenCosts
    ) -> None:
        self._count_tokens = count_tokens
        self._costs = costs
        self._pieces: list[str] = []
        self._pending_text: list[str] = []
        self.n_turns = self.n_chars = self.n_tokens = 0
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[dict] = []

    @property
    def text(self) -> str:
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        start_marker, end_marker = MARKERS.get(role, (ROLE_END, TURN_END))
        if role not in MARKERS:
            self._write(ROLE_START, 1)
            self.visit_text(Text(role))
        self._write(start_marker, 1)
        start = self.n_chars
        for part in parts:
            part.accept(self)
        self._write(end_marker, 1)
        if role == "assistant":
            self.loss_spans.append((start, self.n_chars - len(end_marker)))
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        # Buffer before escaping, because a control string could span adjacent text parts.
        self._pending_text.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        self._attach("image", part, self._costs.of_image(part))

    def visit_audio(self, part: Audio) -> None:
        self._attach("audio", part, self._costs.of_audio(part))

    def visit_document(self, part: Document) -> None:
        self._attach("document", part, self._costs.of_document(part))

    def _attach(self, kind: str, part: Attachment, tokens: int) -> None:
        self._write(PLACEHOLDERS[kind], tokens)
        start = self.n_chars - len(PLACEHOLDERS[kind])
        self.attachments.append(
            {
                "type": kind,
                "start": start,
                "uri": part.uri,
                "text": part.text,
                "n_tokens": tokens,
            }
        )

    def _write(self, control_string: str, tokens: int) -> None:
        text = _escape("".join(self._pending_text))
        self._pending_text.clear()
        self._pieces += text, control_string
        self.n_chars += len(text) + len(control_string)
        self.n_tokens += tokens + (self._count_tokens(text) if text else 0)


def _escape(text: str) -> str:
    """Escape each control string by inserting a backslash after its first character."""
    # Fast path: checking for single characters is much cheaper than a regex scan.
    if "<" not in text and "[" not in text:
        return text
    return _TO_ESCAPE.sub(r"\g<0>\\", text)


def restore_content(
    text: str, start: int, end: int, references: Mapping[int, str]
) -> str:
    """Unescape ``text[start:end]`` and replace each placeholder with the reference for its offset."""
    content = text[start:end]
    if "\\" not in content and "<" not in content:
        return content

    def restore_match(match: re.Match) -> str:
        return (
            match[0][0]
            if match[0].endswith("\\")
            else references[start + match.start()]
        )

    return _TO_RESTORE.sub(restore_match, content)


def parse_turns(text: str, references: Mapping[int, str]) -> Iterator[tuple[str, str]]:
    """Yield the role and restored content of each turn in a transcript."""
    roles = {end_marker: role for role, (_, end_marker) in MARKERS.items()}
    start = 0
    for marker in _TURN_MARKER_PATTERN.finditer(text):
        if marker[0] == ROLE_END:
            roles[TURN_END] = restore_content(text, start, marker.start(), references)
        elif marker[0] in roles:
            yield roles[marker[0]], restore_content(
                text, start, marker.start(), references
            )
        start = marker.end()
