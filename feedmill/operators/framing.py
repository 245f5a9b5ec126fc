"""Reassembly of CRLF-delimited records from network chunks ``(conn_id, seq, chunk)`` with arbitrary boundaries.

:func:`split_on_delimiters` is the cheaper option, for jobs that need only the records. :func:`frame_records` also
numbers them, at the cost of a second shuffle. Both avoid collecting a whole connection in one task, and both
deduplicate repeated chunks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.evaluation import evaluate_once, let
from feedmill.functions.text import is_blank
from feedmill.operators.running import running_max, running_sum, with_running_aggregates
from feedmill.schemas import RECORD_DELIMITER
from feedmill.scratch import materialize

# A block concatenates at most 2^11 chunks, or the boundary fragments of as many smaller blocks.
BLOCK_BITS = 11

_CR, _LF = RECORD_DELIMITER
# Maps each byte to one character and back, so string functions work on incomplete UTF-8.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def decode_record(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def split_on_delimiters(chunks: DataFrame) -> DataFrame:
    """Return one row per delimited segment: ``conn_id``, ``bytes``, ``terminated`` and ``last_seq``.

    Each non-empty connection ends in exactly one unterminated segment, which may be empty. Its ``last_seq``
    is that of the connection's last non-empty chunk; other segments end at or before their ``last_seq``.

    Adjacent chunks are concatenated into blocks. A block's inner segments are complete, so only its two boundary
    fragments are merged into a larger block. Unless ``seq`` is very sparse, most bytes are shuffled only once.
    """
    min_seq, max_seq = chunks.agg(F.min("seq"), F.max("seq")).first()
    seq_bits = 0 if min_seq is None else (max_seq - min_seq).bit_length()
    segments = F.col("pieces")
    last_index = F.size("pieces") - 1
    parts, segment_dfs = _decode_chunks(chunks), []
    for bits in range(BLOCK_BITS, seq_bits, BLOCK_BITS):
        blocks = _concat_and_split(parts, F.shiftright("seq", bits))
        inner_segments = F.slice(segments, 2, F.greatest(last_index - 1, F.lit(0)))
        segment_dfs.append(
            blocks.select("conn_id", "seq", F.explode(inner_segments), F.lit(True))
        )
        boundary_fragments = F.concat_ws(
            RECORD_DELIMITER, segments[0], F.when(last_index > 0, segments[last_index])
        )
        parts = blocks.select("conn_id", "seq", boundary_fragments.alias("data"))

    remaining = _concat_and_split(parts).select(
        "conn_id", "seq", last_index.alias("last"), F.posexplode(segments)
    )
    segment_dfs.append(
        remaining.select("conn_id", "seq", "col", F.col("pos") < F.col("last"))
    )
    all_segments = reduce(DataFrame.union, segment_dfs).toDF(
        "conn_id", "last_seq", "piece", "terminated"
    )
    return all_segments.select(
        "conn_id",
        F.encode("piece", _SINGLE_BYTE_CHARSET).alias("bytes"),
        "terminated",
        "last_seq",
    )


def _concat_and_split(parts: DataFrame, *block: Column) -> DataFrame:
    """Concatenate the parts per connection and block, and return the last ``seq`` and the delimited ``pieces``."""
    sorted_data = F.sort_array(F.collect_set(F.struct("seq", "data")))["data"]
    segments = F.split(F.array_join(sorted_data, ""), RECORD_DELIMITER)
    return parts.groupBy("conn_id", *block).agg(
        F.max("seq").alias("seq"), segments.alias("pieces")
    )


def frame_records(chunks: DataFrame) -> DataFrame:
    """Return the decoded, non-blank records: ``conn_id``, ``record_no``, ``record`` and ``terminated``.

    ``record_no`` numbers a connection's segments from 1, including blank ones. Running aggregates over
    per-chunk metadata assign each fragment to a record, and the bytes are then grouped by record.
    """
    decoded_chunks = _decode_chunks(chunks)
    fragment_index = F.col("place")
    # A delimiter split across two chunks is completed in the second; its CR is stripped from the record below.
    data = F.when(F.col("completes"), F.concat(F.lit(_CR), "data")).otherwise(
        F.col("data")
    )
    fragments = decoded_chunks.join(
        _locate_delimiters(decoded_chunks), ["conn_id", "seq"]
    ).select(
        "*", F.posexplode(F.split(data, RECORD_DELIMITER)).alias("place", "fragment")
    )
    segments = fragments.groupBy(
        "conn_id", (F.col("delimiters_before") + fragment_index + 1).alias("record_no")
    ).agg(
        F.sort_array(F.collect_set(F.struct("seq", "fragment"))).alias("fragments"),
        F.bool_or(F.col("completes") & (fragment_index == 0))
        .cast("int")
        .alias("surplus"),
        F.bool_or(fragment_index < F.col("delimiters")).alias("terminated"),
    )
    record_bytes = F.encode(
        F.array_join(F.col("fragments.fragment"), ""), _SINGLE_BYTE_CHARSET
    )
    record = decode_record(
        let(
            record_bytes,
            lambda raw: F.substring(raw, 1, F.length(raw) - F.col("surplus")),
        )
    )
    records = segments.select(
        "conn_id", "record_no", evaluate_once(record).alias("record"), "terminated"
    )
    return records.filter(~is_blank(F.col("record")))


def _locate_delimiters(chunks: DataFrame) -> DataFrame:
    """Count the ``delimiters`` ending in and before each distinct chunk, and flag if it ``completes`` a split one."""
    data = F.col("data")
    chunk_metadata = chunks.select(
        "conn_id",
        "seq",
        data.startswith(_LF).alias("starts_with_lf"),
        data.endswith(_CR).alias("ends_with_cr"),
        F.regexp_count(data, F.lit(RECORD_DELIMITER)).alias("inside"),
    )
    completes_delimiter = F.col("starts_with_lf") & F.col(
        "previous.ends_with_cr"
    ).eqNullSafe(True)
    delimiter_count = F.col("inside") + completes_delimiter.cast("int")
    with_offsets = with_running_aggregates(
        materialize(chunk_metadata.distinct()),
        {"previous": running_max(F.struct("seq", "ends_with_cr"), inclusive=False)},
        {"delimiters_before": running_sum(delimiter_count, inclusive=False)},
        order=["seq"],
        by=["conn_id"],
    )
    return with_offsets.select(
        "conn_id",
        "seq",
        completes_delimiter.alias("completes"),
        delimiter_count.alias("delimiters"),
        "delimiters_before",
    )


def _decode_chunks(chunks: DataFrame) -> DataFrame:
    """Drop empty chunks and decode the rest into ``data``, one character per byte."""
    return chunks.filter(F.length("chunk") > 0).select(
        "conn_id", "seq", F.decode("chunk", _SINGLE_BYTE_CHARSET).alias("data")
    )
