"""Trending jobs that maintain a live leaderboard of the most frequent words or hashtags in a raw feed.

Each batch parses its records once, quarantines the invalid ones, and relays the remaining texts to exact running
counts in the state store. The leaderboard is updated from the changed counts, so cost depends only on batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedmill.folders import Folder
from feedmill.functions import json_values as J
from feedmill.functions.aggregates import total
from feedmill.functions.evaluation import evaluate_once
from feedmill.functions.text import DEFAULT_RULE, WordRule, preview
from feedmill.functions.times import epoch_micros, truncate_to_hour, duration_to_micros
from feedmill.operators.feed_health import filter_successful_chunks
from feedmill.operators.framing import split_on_delimiters, decode_record
from feedmill.operators.ranking import LEADERBOARD_SIZE, format_leaderboards
from feedmill.operators.records import parse_posts, is_post, extract_hashtags
from feedmill.operators.tracking import mentions_any
from feedmill.operators.words import count_words
from feedmill.scratch import materialize
from feedmill.sinks.tables import BatchLog, KeyedTable
from feedmill.streaming.boards import Leaderboard
from feedmill.streaming.job import for_each_update
from feedmill.streaming.relay import RELAYED, RelayJob

_REJECTED, _UNFINISHED = "rejected", "unfinished"


class TrendingWords(RelayJob):
    """Maintains a live word leaderboard from a stream of raw ``(origin, payload)`` records.

    If ``keywords`` is given, only posts that mention one of them are counted. ``announce`` is called after
    every batch with the leaderboard formatted as a single line.
    """

    # The post schema fields to parse, and the schema of the stored rows.
    _fields: Sequence[str] = ("text",)
    _stored = "text string, origin string, reason string, payload string"

    def __init__(
        self,
        output: Folder,
        checkpoint: Folder,
        k: int = LEADERBOARD_SIZE,
        keywords: Sequence[str] = (),
        rule: WordRule = DEFAULT_RULE,
        announce: Callable[[str], None] | None = None,
    ):
        super().__init__(output, checkpoint, self._stored)
        self._keywords = keywords
        self._rule = rule
        self._announce = announce
        self._board = Leaderboard(output / "board", k)

    def result(self) -> DataFrame:
        """Return the latest leaderboard: ``rank``, ``word`` and ``cnt``."""
        return self._board.read()

    def rejects(self) -> DataFrame:
        """Return the records that are not valid posts: ``origin``, ``reason`` and ``payload``."""
        return (
            self._records.read()
            .filter(F.col("outcome") == _REJECTED)
            .select("origin", "reason", "payload")
        )

    def _prepare(self, records: DataFrame, batch_id: int) -> DataFrame:
        return self._sift(parse_posts(records, self._fields))

    def _follow(self, texts: DataFrame) -> DataStreamWriter:
        return for_each_update(count_words(texts, rule=self._rule), self._board.update)

    def _step(self, records: DataFrame, batch_id: int) -> None:
        super()._step(records, batch_id)
        if self._announce:
            self._announce(format_leaderboards(self._board.read()).first()["line"])

    def _counted_text(self) -> Column:
        """Return the text of a parsed post to tokenize and count."""
        return F.col("text")

    def _sift(self, parsed: DataFrame) -> DataFrame:
        """Filter posts by keyword and relay the text to count. Reject other records with their payload and reason."""
        if self._keywords:
            parsed = parsed.filter(
                ~is_post() | mentions_any(F.col("text"), self._keywords)
            )
        columns = {
            "text": F.when(is_post(), self._counted_text()),
            "payload": F.when(~is_post(), F.col("payload")),
            "outcome": F.when(is_post(), RELAYED).otherwise(_REJECTED),
        }
        return parsed.withColumns(columns)


class TrendingHashtags(TrendingWords):
    """Maintains a live leaderboard of each post's own hashtags, which must also satisfy the word rule."""

    _fields = ("text", "entities")

    def result(self) -> DataFrame:
        """Return the latest leaderboard: ``rank``, ``hashtag`` and ``cnt``."""
        return super().result().withColumnRenamed("word", "hashtag")

    def _counted_text(self) -> Column:
        return F.array_join(
            F.filter(extract_hashtags(F.col("json.entities")), self._rule.fits), " "
        )


class MonitoredTrending(TrendingWords):
    """Maintains the word leaderboard from incoming feed records, plus an audit trail and hourly metrics per feed."""

    _fields = ("text", "created_at")
    _COUNTS = ("received", "blank", "posts", "rejected", "words")

    def __init__(self, output: Folder, checkpoint: Folder, **options):
        super().__init__(output, checkpoint, **options)
        self._trail = BatchLog(
            output / "trail",
            """arrival_no bigint, feed_id bigint, received_at timestamp_ntz, payload string, created_at string,
            preview string""",
        )
        self._figures = KeyedTable(
            output / "figures",
            f"""feed_id bigint, hour_start timestamp_ntz, {", ".join(f"{name} bigint" for name in self._COUNTS)},
            latest struct<arrival_no bigint, last_created_at string, last_preview string>""",
            self._add_up,
        )

    def figures(self) -> DataFrame:
        """Return each stage's counts per feed and hour, with the creation time and preview of the latest post."""
        return (
            self._figures.read()
            .select("*", "latest.last_created_at", "latest.last_preview")
            .drop("latest")
        )

    def trail(self) -> DataFrame:
        """Return the audit trail of every raw record, with ``created_at`` and ``preview`` set for posts."""
        return self._trail.read()

    def _prepare(self, records: DataFrame, batch_id: int) -> DataFrame:
        audit_columns = {
            "created_at": F.when(
                is_post(), F.coalesce(J.as_string(F.col("json.created_at")), F.lit(""))
            ),
            "preview": F.when(is_post(), preview(F.col("text"))),
            "origin": F.format_string("feed %d, arrival %d", "feed_id", "arrival_no"),
        }
        parsed = materialize(
            parse_posts(records, self._fields).withColumns(audit_columns).drop("json")
        )
        self._trail.append(parsed, batch_id)
        self._figures.merge(self._add_up(self._measured(parsed)), batch_id)
        return self._sift(parsed)

    def _measured(self, parsed: DataFrame) -> DataFrame:
        is_blank = F.col("reason").eqNullSafe("blank")
        flags = {
            "received": F.lit(True),
            "blank": is_blank,
            "posts": is_post(),
            "rejected": ~is_blank & ~is_post(),
        }
        latest = F.struct(
            "arrival_no",
            *(F.col(name).alias(f"last_{name}") for name in ("created_at", "preview")),
        )
        return parsed.select(
            "feed_id",
            truncate_to_hour(F.col("received_at")).alias("hour_start"),
            *(flag.cast("int").alias(stage) for stage, flag in flags.items()),
            F.when(is_post(), F.size(self._rule.words(F.col("text")))).alias("words"),
            F.when(is_post(), latest).alias("latest"),
        )

    @classmethod
    def _add_up(cls, partials: DataFrame) -> DataFrame:
        sums = (total(name).alias(name) for name in cls._COUNTS)
        return partials.groupBy("feed_id", "hour_start").agg(
            *sums, F.max("latest").alias("latest")
        )


class TrendingFromWire(TrendingWords):
    """Maintains the word leaderboard from a stream of network chunks that arrive in ``seq`` order per connection.

    ``connections`` is called for every batch and returns the current table of connection attempts; an attempt
    must be in it before its chunks arrive. The bytes after a connection's last delimiter are buffered across
    batches until the record is complete. They are evicted once an entire batch is received more than ``linger``
    after the connection closed. Pass ``linger=None`` if connections do not arrive in chronological order.
    """

    _TAIL = "conn_id bigint, last_seq bigint, bytes binary"
    _stored = f"{TrendingWords._stored}, {_TAIL}"

    def __init__(
        self,
        output: Folder,
        checkpoint: Folder,
        connections: Callable[[], DataFrame],
        linger: timedelta | None = timedelta(days=1),
        **options,
    ):
        super().__init__(output, checkpoint, **options)
        self._connections = connections
        self._linger = linger

    def _prepare(self, chunks: DataFrame, batch_id: int) -> DataFrame:
        is_terminated = F.col("terminated")
        raw_bytes = F.col("bytes")
        segments = split_on_delimiters(self._after_tails(chunks, batch_id)).select(
            "conn_id",
            "last_seq",
            is_terminated,
            F.when(~is_terminated, raw_bytes).alias("bytes"),
            F.format_string(
                "connection %d, up to chunk %d", "conn_id", "last_seq"
            ).alias("origin"),
            evaluate_once(F.when(is_terminated, decode_record(raw_bytes))).alias(
                "payload"
            ),
        )
        outcome = F.when(is_terminated, F.col("outcome")).otherwise(_UNFINISHED)
        return super()._prepare(segments, batch_id).withColumn("outcome", outcome)

    def _after_tails(self, chunks: DataFrame, batch_id: int) -> DataFrame:
        """Union the new chunks of successful connections with the partial records from the previous batch."""
        connections = self._connections()
        last_seq = F.col("last_seq")
        buffered = self._part(batch_id - 1, _UNFINISHED).read(self._TAIL)
        new_chunks = filter_successful_chunks(chunks, connections).join(
            buffered.drop("bytes"), "conn_id", "left"
        )
        new_chunks = new_chunks.filter(last_seq.isNull() | (F.col("seq") > last_seq))
        if self._linger is not None:
            earliest = chunks.agg(epoch_micros(F.min("received_at"))).first()[0]
            expired = connections.filter(
                epoch_micros(F.col("closed_at")) + duration_to_micros(self._linger)
                < F.lit(earliest)
            )
            buffered = buffered.join(expired, "conn_id", "left_anti")
        return new_chunks.select("conn_id", "seq", "chunk").union(buffered)

    def _tidy(self, batch_id: int) -> None:
        if self._records.wrote(batch_id):
            self._part(batch_id, _UNFINISHED).remove()
        super()._tidy(batch_id)
