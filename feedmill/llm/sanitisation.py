"""Information-theoretic sanitisation of personal data (PII), using only Spark built-in functions.

Masking an identifier is not enough if it can be inferred from context. Following Sánchez and Batet ("C-sanitized:
a privacy model for document redaction and sanitization", 2016), each distinct identifier is a protected entity
``c``, and a term ``t`` discloses this fraction of its information content:

    PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

Probabilities are relative document frequencies. An entity found in multiple distinct texts co-occurs with every term
in those texts. For an entity found in only one text, counts cannot distinguish its owner's name from any other rare
word in that text, so co-occurrence is limited to a context window around its mentions.

In documents that mention an entity, a term above the disclosure threshold is generalised to a prefix. If the prefix
also exceeds the threshold in the corpus, the term is redacted. Documents without identifiers are left unchanged.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.evaluation import evaluate_once, let
from feedmill.llm.columns import (
    prefix_scan,
    slice_chunked_text,
    find_all,
    chunk_text,
    temp_column_name,
    to_valid_text,
)
from feedmill.llm.identifiers import DIRECT_IDENTIFIERS, TERM_CHARACTER, Detector
from feedmill.operators.combining import look_up
from feedmill.scratch import materialize_lookup, materialize, release
from feedmill.session import FORCE_SKEW_JOIN_SETTINGS, default_settings

REVEALING_TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = f"{TERM_CHARACTER}++"
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, replacement: string>>"
_MAX_STEM_CHARS = 3
# Spark map lookups are linear scans, so each text's replacements are hashed into this many maps.
_NUM_TERM_BUCKETS = 256


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for which identifiers to protect and how much a term may disclose about them.

    ``context_chars`` is the context window for entities found in only one text; it does not apply to other entities.
    By default one co-occurrence is enough, which catches a rare name next to an address seen only once, but also
    flags some harmless rare words. A higher ``min_contexts`` requires that many distinct texts, which avoids false
    positives from chance co-occurrences or duplicate texts.
    """

    detectors: Sequence[Detector] = DIRECT_IDENTIFIERS
    max_disclosure: float = 0.9
    min_contexts: int = 1
    context_chars: int = 60


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    spans: str = "spans",
    sanitised: str = "sanitised",
) -> DataFrame:
    """Add two columns: the PII ``spans`` found in ``text``, and the ``sanitised`` text with those spans replaced.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``replacement``. Spans are ordered
    by start, then by detector, with revealing terms last. Overlapping spans are merged and use the first replacement.

    All rows are preserved, and duplicate rows count as separate documents. A null text has no spans and stays null.
    Texts are never truncated. Existing columns with the output names are overwritten, and only ``text`` is scanned.
    Empty input returns an empty result.

    Rows without identifiers are never shuffled. Rows with identifiers remain in a scratch table, still unmasked,
    until the caller's ``scratch_scope`` exits.
    """
    join_key = temp_column_name("text_key")
    replacements_col = temp_column_name("terms")
    text = to_valid_text("text")
    has_pii = _has_identifier(text, policy.detectors)
    with default_settings(docs.sparkSession, FORCE_SKEW_JOIN_SETTINGS):
        pii_df = materialize(docs.filter(has_pii))
        texts_df = materialize(_find_texts_with_mentions(pii_df, policy))
        entities_df = materialize(
            _deduplicate_equivalent_entities(_explode_entities(texts_df))
        )
        disclosures_df = _score_disclosures(
            docs,
            texts_df,
            entities_df,
            policy.min_contexts,
            above=policy.max_disclosure,
        )
        revealing_terms_df = _find_revealing_terms(
            texts_df,
            entities_df,
            materialize_lookup(disclosures_df.select("entity", "term")),
        )
        replacements_df = (
            materialize_lookup(
                _build_replacements(revealing_terms_df), F.col("entries")
            )
            .drop("entries")
            .toDF(join_key, replacements_col)
        )
    release(texts_df, entities_df)

    annotated_df = pii_df.join(
        replacements_df, F.xxhash64(text) == F.col(join_key), "left"
    )
    annotated_df = annotated_df.withColumn(
        spans, _find_redaction_spans(text, F.col(replacements_col), policy.detectors)
    ).drop(join_key, replacements_col)
    non_pii_df = docs.filter(~has_pii).withColumns(
        {spans: F.array().cast(_SPANS_TYPE), sanitised: F.col("text")}
    )
    return non_pii_df.unionByName(
        annotated_df.withColumn(sanitised, _replace_spans(text, F.col(spans)))
    )


def compute_term_disclosures(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the ``disclosure`` of each hashed ``entity`` and ``term`` pair with enough contexts, for threshold tuning."""
    texts_df = materialize(_find_texts_with_mentions(docs, policy))
    return _score_disclosures(
        docs, texts_df, materialize(_explode_entities(texts_df)), policy.min_contexts
    )


def _has_identifier(text: Column, detectors: Sequence[Detector]) -> Column:
    return reduce(
        operator.or_, (detector.occurs_in(text) for detector in detectors), F.lit(False)
    )


def _generalise_term(term: Column) -> Column:
    prefix_length = F.least((F.length(term) / 2).cast("int"), F.lit(_MAX_STEM_CHARS))
    return F.concat(F.substr(term, F.lit(1), prefix_length), F.lit("*"))


def _term_bucket(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(_NUM_TERM_BUCKETS))


def _terms_and_generalisations(text: Column) -> Column:
    distinct_terms = F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )
    return let(
        distinct_terms,
        lambda terms: F.concat(
            terms, F.array_distinct(F.transform(terms, _generalise_term))
        ),
    )


def _concat_non_null_arrays(arrays: Sequence[Column]) -> Column:
    return F.flatten(F.filter(F.array(*arrays), lambda array: array.isNotNull()))


def _extract_mentions(text: Column, policy: DisclosurePolicy) -> Column:
    """Return each identifier's ``start``, its hash as ``entity``, and the complete terms around it as ``context``."""

    def detect_entities(detector: Detector) -> Column:
        def with_entity(match: Column) -> Column:
            normalised = F.regexp_replace(F.lower(match["value"]), r"[\x20()-]", "")
            return match.withField(
                "entity", F.xxhash64(F.lit(detector.kind), normalised)
            )

        return F.transform(detector.find(text), with_entity)

    def build_mention(chunks: Column, match: Column) -> Column:
        # Read one extra character on each side and drop any term that includes it, as it may be truncated.
        window_chars = policy.context_chars + 1
        before = F.lpad(
            slice_chunked_text(
                chunks,
                F.greatest(match["start"] - window_chars, F.lit(0)),
                match["start"],
            ),
            window_chars,
            " ",
        )
        after = F.rpad(
            slice_chunked_text(chunks, match["end"], match["end"] + window_chars),
            window_chars,
            " ",
        )
        context = F.regexp_replace(
            F.concat_ws(" ", before, after), rf"\A{_TERM_PATTERN}|{_TERM_PATTERN}\z", ""
        )
        return F.struct(
            match["start"].alias("start"),
            match["entity"].alias("entity"),
            context.alias("context"),
        )

    def with_contexts(matches: Column) -> Column:
        mentions = let(
            chunk_text(text),
            lambda chunks: F.transform(
                matches, lambda match: build_mention(chunks, match)
            ),
        )
        return F.when(F.size(matches) > 0, mentions)

    return let(
        _concat_non_null_arrays(
            [detect_entities(detector) for detector in policy.detectors]
        ),
        with_contexts,
    )


def _find_texts_with_mentions(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``text_key``, ``mentions``, ``copies`` and distinct ``terms`` for each distinct text with an identifier."""
    text = F.col("text")
    mentions_df = docs.select(to_valid_text("text").alias("text")).withColumn(
        "mentions", evaluate_once(_extract_mentions(text, policy))
    )
    distinct_df = (
        mentions_df.filter(F.isnotnull("mentions"))
        .groupBy(text, "mentions")
        .agg(F.count("*").alias("copies"))
    )
    return distinct_df.withColumns(
        {"text_key": F.xxhash64(text), "terms": _terms_and_generalisations(text)}
    ).drop("text")


def _explode_entities(texts_df: DataFrame) -> DataFrame:
    """Return one row per distinct text and ``entity``, with its document count ``entity_docs`` and a ``recurs`` flag.

    Entities that recur in exactly the same texts have the same ``footprint``.
    """
    entities_df = texts_df.select(
        "text_key",
        "copies",
        F.explode(F.array_distinct("mentions.entity")).alias("entity"),
    )
    is_recurring = F.count("*") > 1
    entity_stats_df = entities_df.groupBy("entity").agg(
        F.sum("copies").alias("entity_docs"),
        is_recurring.alias("recurs"),
        F.when(is_recurring, F.bit_xor("text_key"))
        .otherwise(F.col("entity"))
        .alias("footprint"),
    )
    return look_up(entities_df, entity_stats_df, "entity")


def _deduplicate_equivalent_entities(entities_df: DataFrame) -> DataFrame:
    """Deduplicate entities by ``footprint``, since the same terms reveal all of them in the same texts.

    Otherwise, two versions of a directory would produce the Cartesian product of its addresses and names.
    """
    grouped = entities_df.groupBy(
        "text_key", "copies", "entity_docs", "recurs", "footprint"
    )
    return grouped.agg(F.min("entity").alias("entity"))


def _extract_passage_terms(texts_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Return the distinct terms per ``passage``: the full text for a recurring entity, otherwise its context windows."""
    full_texts_df = texts_df.join(entities_df.filter("recurs"), "text_key", "left_semi")
    context_terms_df = (
        texts_df.select("text_key", F.inline("mentions"))
        .join(entities_df.filter(~F.col("recurs")), ["text_key", "entity"], "left_semi")
        .select(
            F.col("entity").alias("passage"),
            F.explode(_terms_and_generalisations(F.col("context"))).alias("term"),
        )
        .distinct()
    )
    return full_texts_df.select(
        F.col("text_key").alias("passage"), F.explode("terms").alias("term")
    ).unionByName(context_terms_df)


def _score_disclosures(
    docs: DataFrame,
    texts_df: DataFrame,
    entities_df: DataFrame,
    min_contexts: int,
    above: float | None = None,
) -> DataFrame:
    """Score ``entity`` and ``term`` pairs that co-occur in enough texts, keeping only scores over ``above`` if set."""
    doc_frequencies_df = (
        docs.select(
            F.explode(_terms_and_generalisations(to_valid_text("text"))).alias("term")
        )
        .groupBy(F.xxhash64("term").alias("term_key"))
        .agg(F.count("*").alias("term_docs"))
    )
    information_content = F.log(docs.count() / F.col("entity_docs"))

    def compute_disclosure(cooccurrence_col: str) -> Column:
        return F.try_divide(
            information_content + F.log(F.col(cooccurrence_col) / F.col("term_docs")),
            information_content,
        )

    def exceeds_threshold(cooccurrence_col: str) -> Column:
        return (
            F.lit(True)
            if above is None
            else compute_disclosure(cooccurrence_col) > above
        )

    passage_key = (
        F.when(F.col("recurs"), F.col("text_key"))
        .otherwise(F.col("entity"))
        .alias("passage")
    )
    return (
        _extract_passage_terms(texts_df, entities_df)
        .withColumn("term_key", F.xxhash64("term"))
        .transform(look_up, doc_frequencies_df, "term_key")
        .join(
            entities_df.select(passage_key, "entity", "entity_docs", "copies"),
            "passage",
        )
        # Prune terms that could not exceed the threshold even if they occurred in all of the entity's documents.
        .filter(exceeds_threshold("entity_docs"))
        .groupBy("entity", "term", "entity_docs", "term_docs")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("contexts"))
        .filter((F.col("contexts") >= min_contexts) & exceeds_threshold("together"))
        .select(
            "entity",
            "term",
            "contexts",
            compute_disclosure("together").alias("disclosure"),
        )
    )


def _find_revealing_terms(
    texts_df: DataFrame, entities_df: DataFrame, disclosures_df: DataFrame
) -> DataFrame:
    """Return, per ``text_key``, the terms in that text that reveal an entity it mentions.

    The join key is the term. Joining on entity would pair every text containing a common address with every rare word
    that ever co-occurs with it. A term that reveals an entity appears in few other texts, so this join stays linear.
    """
    candidates_df = texts_df.select("text_key", F.explode("terms").alias("term")).join(
        disclosures_df, "term"
    )
    return candidates_df.join(entities_df, ["text_key", "entity"], "left_semi")


def _build_replacements(revealing_terms_df: DataFrame) -> DataFrame:
    """Build each text's bucketed map of revealing terms to replacements, along with its entry count."""
    # A generalisation ends in an asterisk and is grouped with the terms it generalises.
    is_generalisation = F.col("term").endswith("*")
    generalisation = (
        F.when(is_generalisation, F.col("term"))
        .otherwise(_generalise_term(F.col("term")))
        .alias("general")
    )
    term_groups_df = revealing_terms_df.groupBy("text_key", generalisation).agg(
        F.collect_set(F.when(~is_generalisation, F.col("term"))).alias("terms"),
        F.bool_or(is_generalisation).alias("reveals"),
    )
    replacement = (
        F.when(F.col("reveals"), REDACTION_PLACEHOLDER)
        .otherwise(F.col("general"))
        .alias("replacement")
    )
    entries_df = term_groups_df.select(
        "text_key", F.explode("terms").alias("term"), replacement
    )
    buckets_df = entries_df.groupBy(
        "text_key", _term_bucket(F.col("term")).alias("shelf")
    ).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "replacement"))).alias(
            "terms"
        ),
        F.count("*").alias("entries"),
    )
    bucket_map = F.map_from_entries(F.collect_list(F.struct("shelf", "terms"))).alias(
        "shelves"
    )
    return buckets_df.groupBy("text_key").agg(
        bucket_map, F.sum("entries").alias("entries")
    )


def _find_redaction_spans(
    text: Column, replacements: Column, detectors: Sequence[Detector]
) -> Column:
    def build_spans(
        matches: Column,
        rank: int,
        kind: str,
        replace_fn: Callable[[Column], Column] | None = None,
    ) -> Column:
        return F.transform(
            matches,
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(kind).alias("kind"),
                (
                    replace_fn(match["value"])
                    if replace_fn
                    else F.lit(f"[{kind.upper()}]")
                ).alias("replacement"),
            ),
        )

    def get_replacement(term: Column) -> Column:
        return let(
            F.lower(term),
            lambda key: F.try_element_at(
                F.try_element_at(replacements, _term_bucket(key)), key
            ),
        )

    term_matches = F.when(
        replacements.isNotNull(),
        find_all(text, _TERM_PATTERN, lambda term: get_replacement(term).isNotNull()),
    )
    spans = [
        build_spans(detector.find(text), rank, detector.kind)
        for rank, detector in enumerate(detectors)
    ]
    spans.append(
        build_spans(term_matches, len(detectors), REVEALING_TERM_KIND, get_replacement)
    )
    sorted_spans = let(
        F.sort_array(_concat_non_null_arrays(spans)), _drop_covered_terms
    )
    return F.transform(sorted_spans, lambda span: span.dropFields("rank"))


def _running_max_ends(spans: Column) -> Column:
    return prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)


def _drop_covered_terms(spans: Column) -> Column:
    def should_keep(max_ends: Column, span: Column, index: Column) -> Column:
        return (span["kind"] != REVEALING_TERM_KIND) | (
            span["end"] > F.coalesce(F.get(max_ends, index - 1), F.lit(0))
        )

    return let(
        _running_max_ends(spans),
        lambda max_ends: F.filter(
            spans, lambda span, i: should_keep(max_ends, span, i)
        ),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(chunks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(
                    slice_chunked_text(chunks, prev_end, span["start"]),
                    span["replacement"],
                ),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            F.substr(text, F.array_max(max_ends) + 1),
        )

    return let(
        chunk_text(text),
        lambda chunks: let(
            _running_max_ends(spans),
            lambda max_ends: build_redacted_text(chunks, max_ends),
        ),
    )
