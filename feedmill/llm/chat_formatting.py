"""Format conversations with typed content parts as training examples, and parse them back."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.llm.chat_template import (
    MediaTokenCosts,
    Transcript,
    parse_turns,
    restore_content,
)
from feedmill.llm.columns import to_valid_text
from feedmill.llm.content_parts import typed_part
from feedmill.scratch import materialize_lookup

EXAMPLES_SCHEMA = """conv_id long, block long, piece int, whole boolean, text string, n_turns long, n_tokens long,
    loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<type: string, start: long, uri: string, text: string, n_tokens: long>>"""
_DIGEST_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    n_tokens long, n_attachments long"""

_ROW_BATCH_SIZE = 64


def format_conversations(
    turns_df: DataFrame,
    count_tokens: Callable[[str], int],
    costs: MediaTokenCosts = MediaTokenCosts(),
    turns_per_block: int = 1024,
    chars_per_piece: int = 1_000_000,
) -> DataFrame:
    """Format ``(conv_id, turn, role, parts)`` rows as :data:`EXAMPLES_SCHEMA`; see :mod:`feedmill.llm.chat_template`.

    ``loss_spans`` covers only the content of assistant turns, as code point offsets. ``attachments`` lists the
    placeholders in order, and ``n_tokens`` includes their expanded token counts.

    Most conversations produce a single row, flagged as ``whole``. To limit row and task size for very large ones,
    each ``block`` of turn numbers is formatted separately, and a new ``piece`` starts after the turn that reaches
    ``chars_per_piece``. Ordering by block and piece reconstructs the conversation; turns are never split.

    Null turn numbers sort last, and ties are broken by role and content. Duplicate rows are preserved. Null roles,
    parts and texts are treated as empty. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces an empty result.
    """
    is_unnumbered = F.isnull("turn")
    block = (
        F.when(is_unnumbered, 2**63 - 1)
        .otherwise(F.expr(f"bigint(turn) div {turns_per_block}"))
        .alias("block")
    )
    turns_df = turns_df.select(
        F.col("conv_id").cast("long"),
        block,
        "turn",
        to_valid_text("role").alias("role"),
        "parts",
    )
    split_flags_df = turns_df.groupBy("conv_id").agg(
        (F.min("block") < F.max("block")).alias("divided")
    )
    sorted_df = (
        turns_df.join(
            materialize_lookup(split_flags_df.filter("divided")), "conv_id", "left"
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", is_unnumbered, "turn", "role", "parts")
    )

    def format_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, block_index, is_split), block_turns in groupby(
            rows, itemgetter("conv_id", "block", "divided")
        ):
            for piece_index, (piece, is_last) in enumerate(
                _iter_transcript_chunks(
                    block_turns, count_tokens, costs, chars_per_piece
                )
            ):
                is_whole = (
                    piece_index == 0
                    and is_last
                    and not is_split
                    and conv_id is not None
                )
                content = (
                    piece.text,
                    piece.n_turns,
                    piece.n_tokens,
                    piece.loss_spans,
                    piece.attachments,
                )
                yield conv_id, block_index, piece_index, is_whole, *content

    return _map_rows(sorted_df.drop("turn"), format_partition, EXAMPLES_SCHEMA)


def compute_conversation_digests(examples_df: DataFrame) -> DataFrame:
    """Parse formatted examples and compute a digest per conversation for validation against the source.

    ``turns_sha256`` hashes the role and content of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover all content in the loss mask. Content is unescaped, and each placeholder is replaced by its
    attachment's ``text``.

    Rows flagged as ``whole`` are hashed before the shuffle. Hashing is sequential, so all rows of a split
    conversation must stream through a single task.
    """

    def digest_whole_conversations(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            yield (
                (row["conv_id"], _compute_digest([row]), None)
                if row["whole"]
                else (row["conv_id"], None, row)
            )

    def finalize_digests(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            first_row = next(group)
            pieces = map(itemgetter("example"), chain([first_row], group))
            yield conv_id, *(
                first_row["digest"].values()
                if first_row["digest"]
                else _compute_digest(pieces)
            )

    partial_df = _map_rows(
        examples_df,
        digest_whole_conversations,
        f"conv_id long, digest struct<{_DIGEST_SCHEMA}>, example struct<{EXAMPLES_SCHEMA}>",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "example.block", "example.piece"
    )
    return _map_rows(sorted_df, finalize_digests, f"conv_id long, {_DIGEST_SCHEMA}")


def _iter_transcript_chunks(
    turns: Iterable[dict],
    count_tokens: Callable[[str], int],
    costs: MediaTokenCosts,
    chars_per_piece: int,
) -> Iterator[tuple[Transcript, bool]]:
    """Group turns into transcript chunks, yielding ``(transcript, is_last)`` pairs."""
    transcript = Transcript(count_tokens, costs)
    for turn in turns:
        if transcript.n_chars >= chars_per_piece:
            yield transcript, False
            transcript = Transcript(count_tokens, costs)
        transcript.add_turn(
            turn["role"], map(typed_part, filter(None, turn["parts"] or ()))
        )
    yield transcript, True


def _compute_digest(pieces: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = n_attachments = 0
    for piece in pieces:
        text = piece["text"]
        attachment_texts = {
            attachment["start"]: attachment["text"] or ""
            for attachment in piece["attachments"]
        }
        for role, content in parse_turns(text, attachment_texts):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in piece["loss_spans"]:
            loss_text = restore_content(
                text, span["start"], span["end"], attachment_texts
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(text)
        n_tokens += piece["n_tokens"]
        n_attachments += len(attachment_texts)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_tokens,
        n_attachments,
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator, holding only a small batch of rows as Python objects at a time."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, _ROW_BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        results = func(
            row
            for batch_slice in slices
            for row in _arrow_to_list(batch_slice.to_struct_array())
        )
        while output_rows := list(islice(results, _ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(map_batches, schema)


def _arrow_to_list(column: pa.Array) -> list:
    """Convert an Arrow array like ``to_pylist``, but column by column to avoid creating an Arrow scalar per value."""
    data_type = column.type
    if column.null_count == len(column):
        return [None] * len(column)
    if column.null_count:
        non_null_values = iter(_arrow_to_list(column.drop_null()))
        return [
            next(non_null_values) if is_valid else None
            for is_valid in _arrow_to_list(column.is_valid())
        ]
    if pa.types.is_struct(data_type) and (field_names := data_type.names):
        return [
            dict(zip(field_names, values))
            for values in zip(*map(_arrow_to_list, column.flatten()))
        ]
    if pa.types.is_list(data_type):
        elements = iter(_arrow_to_list(column.flatten()))
        return [
            list(islice(elements, length))
            for length in _arrow_to_list(column.value_lengths())
        ]
    if (
        pa.types.is_string(data_type)
        or pa.types.is_integer(data_type)
        or pa.types.is_boolean(data_type)
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
