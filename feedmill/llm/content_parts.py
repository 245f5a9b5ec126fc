"""Typed content parts of a chat message: text, images, audio and documents."""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Any, Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.llm.columns import to_valid_text

# A part needs only ``type`` and the fields of its class below.
PARTS_TYPE = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"

# File extension patterns by part type.
_MEDIA_EXTENSIONS = {
    "image": "png|jpe?g|gif|webp",
    "audio": "mp3|wav|ogg|flac|m4a",
    "document": "pdf|docx?|odt|pptx?|xlsx?",
}
_MEDIA_LINK_PATTERN = rf"(?i)!?\[[^\[\]\n]*+\]\(([^\s()\[]+\.(?:{'|'.join(_MEDIA_EXTENSIONS.values())}))\)"


class PartVisitor(Protocol):
    def visit_text(self, part: Text) -> None: ...

    def visit_image(self, part: Image) -> None: ...

    def visit_audio(self, part: Audio) -> None: ...

    def visit_document(self, part: Document) -> None: ...


@dataclass(frozen=True)
class Text:
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Attachment:
    """An attached file at ``uri``. ``text`` holds the message's original reference to it."""

    uri: str | None
    text: str | None


@dataclass(frozen=True)
class Image(Attachment):
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio(Attachment):
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document(Attachment):
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
_CLASSES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def typed_part(row: dict[str, Any]) -> Part:
    """Convert a struct to a typed part. Unknown types fall back to ``Document`` if ``uri`` is set, else ``Text``."""
    part_class = _CLASSES.get(row.get("type"), Document if row.get("uri") else Text)
    return part_class(*(row.get(field.name) for field in fields(part_class)))


def parse_markdown_parts(text: Column | str) -> Column:
    """Split a message into parts: Markdown links to media files become attachments, and the rest stays text."""
    text = to_valid_text(text)

    def build_part(kind: Column, content: Column, uri: Column) -> Column:
        return F.struct(kind.alias("type"), content.alias("text"), uri.alias("uri"))

    def build_pair(preceding_text: Column, link: Column) -> Column:
        kind = F.coalesce(
            *(
                F.when(link.rlike(rf"(?i)\.({extensions})\)\z"), name)
                for name, extensions in _MEDIA_EXTENSIONS.items()
            )
        )
        attachment = build_part(
            kind, link, F.regexp_extract(link, _MEDIA_LINK_PATTERN, 1)
        )
        return F.array(
            build_part(F.lit("text"), preceding_text, F.lit(None).cast("string")),
            attachment,
        )

    pairs = F.zip_with(
        F.split(text, _MEDIA_LINK_PATTERN),
        F.regexp_extract_all(text, F.lit(_MEDIA_LINK_PATTERN), 0),
        build_pair,
    )
    return F.filter(F.flatten(pairs), lambda part: part["text"] != "")
