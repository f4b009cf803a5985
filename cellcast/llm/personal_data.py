"""Sanitise personal data (PII) and terms that could re-identify it, using only built-in Spark functions.

Regular expressions detect the protected entities: email and IP addresses, card and phone numbers. Masking an address
is not enough if a name or street that always co-occurs with it remains. Corpus-wide counts are therefore used to
estimate how much of an entity's information content ``-log p(entity)`` a term discloses, measured as their pointwise
mutual information (Sánchez and Batet, 2016). Terms that disclose too much are generalised or redacted everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.columns import evaluate_once
from cellcast.llm.corpus import select_keyed_texts, skew_safe_join, measured_for_join
from cellcast.llm.salting import with_group_aggregates
from cellcast.llm.spans import Detector, bind, detect_spans, find_matches, replace_spans
from cellcast.workspace import checkpoint, materialize_as_parquet

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[removed]"

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_LETTER = r"\p{L}\p{M}\p{N}"
_TERM = f"[{_LETTER}]++"
_ROUNDING_MARGIN = 1 + 1e-9


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    return bind(
        _extract_digits(value),
        lambda digits: F.length(digits).between(13, 19)
        & F.call_function("luhn_check", digits),
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds don't change what matches. They keep the search linear and
# prevent stack overflows on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clues=["@"],
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?+[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, clues=["+"]),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Detectors for the protected entities and thresholds for flagging a term as risky.

    A term co-occurs with an entity if both appear anywhere in the same document. It is risky if it discloses at least
    ``max_disclosure`` of the entity's information content; 1 means that it never occurs without the entity. The two
    must co-occur in at least ``min_contexts`` differently worded documents, so that duplicate texts add no evidence.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.95
    min_contexts: int = 3


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0))


def _with_entities(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    return texts.withColumn(
        "entities", evaluate_once(detect_spans(F.col("text"), policy.detectors))
    )


def _find_texts_with_entities(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Materialize one row per text that mentions an entity, with its ``document`` id, ``entities`` and ``terms``."""
    annotated = _with_entities(
        texts.select(F.monotonically_increasing_id().alias("document"), "text"), policy
    )
    entity_hashes = F.array_distinct(
        F.transform(
            "entities", lambda span: F.xxhash64(span["kind"], F.lower(span["value"]))
        )
    )
    entity_docs = annotated.filter(F.size("entities") > 0).select(
        "document",
        entity_hashes.alias("entities"),
        evaluate_once(_extract_terms(F.col("text"))).alias("terms"),
    )
    return materialize_as_parquet(
        entity_docs.withColumn("context", F.xxhash64("terms")), "mentions"
    )


def _supported_mentions(
    entity_docs: DataFrame, num_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return mentions of entities with enough contexts, plus a risky term's maximum document frequency (``widest``).

    The co-occurrence count can't exceed the entity's document count, so a term above this bound can't disclose enough.
    """
    mentions = entity_docs.select(
        "document", "context", F.explode("entities").alias("entity")
    )
    is_supported = F.count_distinct("context") >= policy.min_contexts
    supported = with_group_aggregates(
        mentions, ["entity"], "document", {"with_entity": F.count("*")}, is_supported
    )
    max_doc_frequency = F.col("with_entity") * F.pow(
        num_docs / F.col("with_entity"), 1.0 - policy.max_disclosure
    )
    return checkpoint(
        supported.withColumn("widest", max_doc_frequency * _ROUNDING_MARGIN)
    )


def _compute_disclosure_scores(
    mentions: DataFrame,
    candidate_terms: DataFrame,
    doc_frequencies: DataFrame,
    num_docs: int,
    min_contexts: int,
) -> DataFrame:
    """Compute the maximum fraction of any entity's information content that each potentially risky term discloses."""
    supported_terms = doc_frequencies.filter(F.col("with_term") >= min_contexts)
    is_rare = F.col("with_term") <= F.col("widest")
    rare_terms = (
        skew_safe_join(
            candidate_terms, supported_terms, "term", "document", F.octet_length("term")
        )
        .filter(is_rare)
        .drop("widest")
    )
    pairs = (
        rare_terms.join(mentions, "document")
        .filter(is_rare)
        .groupBy("entity", "term", "with_entity", "with_term")
    )
    cooccurrence_counts = pairs.agg(
        F.count("*").alias("together"), F.count_distinct("context").alias("contexts")
    )
    information_content = F.log(F.lit(float(num_docs)) / F.col("with_entity"))
    mutual_information = information_content + F.log(
        F.col("together") / F.col("with_term")
    )
    disclosure = F.max(F.try_divide(mutual_information, information_content)).alias(
        "disclosure"
    )
    return (
        cooccurrence_counts.filter(F.col("contexts") >= min_contexts)
        .groupBy("term")
        .agg(disclosure)
    )


def _flatten_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Flatten to rows of ``term``, ``broader`` and ``level``. Each broader term also maps to itself at level -1."""
    ancestors = taxonomy.select(
        F.lower("term").alias("term"), F.posexplode("broader").alias("level", "broader")
    ).dropna()
    ancestors = ancestors.withColumn("broader", F.lower("broader"))
    self_mappings = ancestors.select(
        F.col("broader").alias("term"), F.lit(-1).alias("level"), "broader"
    )
    return checkpoint(
        ancestors.union(self_mappings)
        .groupBy("term", "broader")
        .agg(F.min("level").alias("level"))
    )


def find_risky_terms(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return each risky ``term`` in the corpus, lowercased, with its ``disclosure`` score and ``replacement``.

    ``taxonomy`` maps a ``term`` to an array of ``broader`` terms, ordered from most specific to most general. A
    broader term is counted wherever any of its descendants occurs, and the first that isn't risky is the replacement.
    Terms without a safe broader term are redacted. An entity found in every document has no information to disclose.
    """
    texts = select_keyed_texts(docs)
    num_docs = texts.count()
    entity_docs = _find_texts_with_entities(texts, policy)
    mentions = _supported_mentions(entity_docs, num_docs, policy)
    is_risky = F.col("disclosure") >= policy.max_disclosure
    frequency_bounds = measured_for_join(
        mentions.groupBy("document").agg(F.max("widest").alias("widest"))
    )
    candidate_terms = entity_docs.join(frequency_bounds, "document").select(
        "document", "widest", F.explode("terms").alias("term")
    )
    indexed_texts = texts.withColumn("document", F.monotonically_increasing_id())
    occurrences = indexed_texts.select(
        "document", F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    doc_frequencies = occurrences.groupBy("term").agg(F.count("*").alias("with_term"))
    risky_terms = _compute_disclosure_scores(
        mentions, candidate_terms, doc_frequencies, num_docs, policy.min_contexts
    ).filter(is_risky)
    if taxonomy is None:
        return risky_terms.withColumn("replacement", F.lit(REDACTION_PLACEHOLDER))

    flat_taxonomy = _flatten_taxonomy(taxonomy)

    def generalise_terms(terms: DataFrame) -> DataFrame:
        with_broader = skew_safe_join(
            terms,
            flat_taxonomy,
            "term",
            "document",
            F.octet_length("term") + F.octet_length("broader"),
        )
        return with_broader.withColumn("term", F.col("broader")).select(*terms.columns)

    concepts = materialize_as_parquet(generalise_terms(occurrences), "concepts")
    doc_frequencies = concepts.groupBy("term").agg(
        F.count_distinct("document").alias("with_term")
    )
    concept_scores = _compute_disclosure_scores(
        mentions,
        generalise_terms(candidate_terms).distinct(),
        doc_frequencies,
        num_docs,
        policy.min_contexts,
    )
    unsafe_terms = concept_scores.filter(is_risky).union(risky_terms)
    safe_ancestors = flat_taxonomy.filter("level >= 0").join(
        unsafe_terms.select(F.col("term").alias("broader")), "broader", "left_anti"
    )
    replacements = safe_ancestors.groupBy("term").agg(
        F.min(F.struct("level", "broader"))["broader"].alias("replacement")
    )
    return risky_terms.join(replacements, "term", "left").fillna(
        {"replacement": REDACTION_PLACEHOLDER}
    )


def _with_replacement(span: Column, replacement: Column) -> Column:
    return span.dropFields("value").withField("replacement", replacement)


def _term_spans(text: Column, entities: Column, replacements: Column) -> Column:
    masked_text = replace_spans(
        text, entities, lambda _, width: F.repeat(F.lit(" "), width)
    )
    term_spans = bind(
        masked_text, lambda masked: find_matches(masked, _TERM, TERM_KIND)
    )
    with_replacements = F.transform(
        term_spans,
        lambda span: _with_replacement(
            span, F.try_element_at(replacements, F.lower(span["value"]))
        ),
    )
    return F.filter(with_replacements, lambda span: span["replacement"].isNotNull())


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the sanitised ``text`` for each row.

    A span has ``kind``, ``start``, ``end`` and ``replacement``. Entity spans come first, ordered by detector and then
    by start, and are replaced by their kind in brackets. Spans for terms from ``find_risky_terms`` follow, with the
    kind ``term``. Entities of different kinds may overlap. A null text is treated as empty and has no spans. Rows
    with null or duplicate ids are separate documents in both the counts and the result. Empty input returns no rows.
    """
    texts = select_keyed_texts(docs)
    term_bytes = F.octet_length("term") + F.octet_length("replacement")
    terms = texts.select("key", F.explode(_extract_terms(F.col("text"))).alias("term"))
    occurrences = skew_safe_join(
        terms, find_risky_terms(docs, policy, taxonomy), "term", "key", term_bytes
    )
    doc_replacements = occurrences.groupBy("key").agg(
        F.map_from_entries(F.collect_set(F.struct("term", "replacement"))).alias(
            "replacements"
        ),
        F.sum(term_bytes + 32).alias("map_bytes"),
    )
    annotated = _with_entities(
        texts.join(
            measured_for_join(doc_replacements, F.col("map_bytes")), "key", "left"
        ),
        policy,
    )

    text = F.col("text")
    entities = F.col("entities")
    replacements = F.col("replacements")
    entity_spans = F.transform(
        entities,
        lambda span: _with_replacement(span, F.format_string("[%s]", span["kind"])),
    )
    spans = F.when(replacements.isNull(), entity_spans).otherwise(
        F.concat(entity_spans, _term_spans(text, entities, replacements))
    )
    with_spans = annotated.select("doc_id", "text", evaluate_once(spans).alias("spans"))
    sanitised_text = replace_spans(
        text, F.col("spans"), lambda span, _: span["replacement"]
    )
    return with_spans.select("doc_id", "spans", sanitised_text.alias("text"))
