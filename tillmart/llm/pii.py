"""PII detection and redaction by weak supervision, using only built-in Spark functions.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates
labeler reliabilities over the whole corpus, and these are used to convert votes into soft labels.
The soft labels train the final classifier, which also uses shape and word features. It compiles to
one column expression, so detection and redaction need no shuffle and no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exp,
    explode,
    floor,
    greatest,
    left,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from tillmart.llm import weak_labels
from tillmart.llm.columns import array_literal, let, prefix_scan
from tillmart.llm.pii_labelers import (
    ENTITY_TYPES,
    LABELERS,
    find_candidate_spans,
    select_by_entity_type,
    votes,
    well_formed,
)
from tillmart.sources.scratch import materialize
from tillmart.sources.sizes import ensure_min_parallelism

# Maximum number of distinct weakly labelled spans used to fit the classifier, sampled by hash.
SAMPLE_SPANS = 20_000

# Soft label for a candidate on which all labelers abstain.
UNSUPPORTED = 0.2

# Each entity type has its own weights: a bias, one per possible vote, and one per hashed feature.
_HASHED_FEATURE_OFFSET = 1 + 3 * len(LABELERS)
_NUM_HASHED_FEATURES = 1024
_FEATURES_PER_ENTITY_TYPE = _HASHED_FEATURE_OFFSET + _NUM_HASHED_FEATURES
_MASKED_WORD_INDEX = len(ENTITY_TYPES) * _FEATURES_PER_ENTITY_TYPE


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler reliabilities and span classifier weights."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    def spans(self, text: Column) -> Column:
        """Return the PII spans in the full text, sorted by ``start``, then ``ENTITY_TYPES`` order.

        Each is a struct of ``kind``, ``start``, ``end`` (code points, exclusive), ``certain`` and
        the classifier's ``probability``. Well-formed emails, IP addresses, cards and phone numbers
        are marked certain and always included. The classifier decides the other entity types. Spans
        of different types may overlap. A null or empty text has no spans.
        """

        def score_span(span: Column) -> Column:
            logit = aggregate(
                let(votes(span), lambda span_votes: _feature_indices(span, span_votes)),
                lit(0.0),
                lambda acc, i: acc + array_literal(self.weights, "double")[i],
            )
            is_rule_based = span["kind"].isin(
                [entity.name for entity in ENTITY_TYPES if entity.certain]
            )
            certain = when(is_rule_based, well_formed(span))
            return struct(
                span["start"].alias("start"),
                _entity_type_index(span).alias("kind_no"),
                span["end"].alias("end"),
                span["kind"].alias("kind"),
                certain.alias("certain"),
                (1 / (1 + exp(-logit))).alias("probability"),
            )

        def to_output_struct(span: Column) -> Column:
            fields = [span[name].alias(name) for name in ("kind", "start", "end")]
            certain = span["certain"].isNotNull().alias("certain")
            return struct(*fields, certain, span["probability"].alias("probability"))

        scored_spans = transform(find_candidate_spans(text), score_span)
        pii_spans = F.filter(
            scored_spans,
            lambda span: coalesce(span["certain"], span["probability"] > 0.5),
        )
        return transform(sort_array(pii_spans), to_output_struct)


def fit_pii(docs: DataFrame, sample_spans: int = SAMPLE_SPANS) -> PiiModel:
    """Fit a PII model in one pass, using only the ``text`` column.

    Vote patterns are counted over all candidates, and there are at most 3 ** 6 distinct patterns.
    If there are no candidates, every labeler keeps its prior reliability.
    """
    texts = ensure_min_parallelism(docs.select("text"))
    spans = texts.select(explode(find_candidate_spans(col("text"))).alias("span"))
    labeled_spans = spans.select("span", votes(col("span")).alias("votes"))
    features = _feature_indices(col("span"), col("votes")).alias("features")
    examples = materialize(
        labeled_spans.groupBy("votes", features).count(), "pii-candidates"
    )

    pattern_counts = sorted(examples.groupBy("votes").agg(F.sum("count")).collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(LABELERS)
    )
    reliabilities = weak_labels.estimate_reliabilities(
        patterns, np.array([n for _, n in pattern_counts])
    )
    labeler_weights = weak_labels.log_odds(reliabilities)

    vote_weights = np.append(
        weak_labels.log_odds(UNSUPPORTED), np.outer(labeler_weights, [-1, 0, 1])
    )
    weights = np.append(
        np.tile(np.pad(vote_weights, (0, _NUM_HASHED_FEATURES)), len(ENTITY_TYPES)), 0
    )
    if sample := _sample_examples(examples, sample_spans):
        vote_matrix = np.array([example.votes for example in sample])
        labels = np.where(
            vote_matrix.any(axis=1),
            weak_labels.sigmoid(vote_matrix @ labeler_weights),
            UNSUPPORTED,
        )
        views = _augment_with_masking(
            np.array([example.features for example in sample]), vote_matrix
        )
        # Use the square root of the count so that heavily duplicated spans do not dominate.
        sample_weights = np.sqrt([example["count"] for example in sample])
        labels = np.tile(labels, len(views))
        sample_weights = np.tile(sample_weights, len(views))
        weights = weak_labels.fit_logistic(
            np.vstack(views), labels, sample_weights, weights
        )
    return PiiModel(
        dict(zip(LABELERS, reliabilities.tolist())), tuple(weights.round(4).tolist())
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its ``text``, keeping duplicate rows."""
    texts = ensure_min_parallelism(docs.select("doc_id", "text"))
    return texts.select("doc_id", model.spans(col("text")).alias("spans"))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with an entity type placeholder, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's type. A null text stays null, and all
    rows and other columns are preserved.
    """
    text = col("text")

    def redact_text(spans: Column) -> Column:
        # UTF-32 allows constant-time access by offset, whereas a string is scanned from the start.
        redacted = let(
            encode(make_valid_utf8(text), "UTF-32"),
            lambda encoded: _redact_spans(encoded, spans),
        )
        return when(F.size(spans) > 0, redacted).otherwise(text)

    return ensure_min_parallelism(docs).withColumn(
        "text", let(model.spans(text), redact_text)
    )


def _sample_examples(examples: DataFrame, size: int) -> list:
    """Sample up to ``size`` rows, prefiltering by hash so that not every task sends that many."""
    bucket = pmod(xxhash64("features"), lit(examples.count() + 1))
    return examples.filter(bucket < 2 * size).orderBy(bucket, "features").take(size)


def _augment_with_masking(
    features: np.ndarray, vote_matrix: np.ndarray
) -> list[np.ndarray]:
    """Return three feature views: original, votes masked, and votes and preceding word masked.

    Without masking, the votes would explain every label and the classifier would learn nothing else.
    """
    votes_masked = features.copy()
    votes_masked[:, 1 : 1 + len(LABELERS)] -= vote_matrix
    context_masked = votes_masked.copy()
    context_masked[:, -1] = _MASKED_WORD_INDEX
    return [features, votes_masked, context_masked]


def _redact_spans(encoded: Column, spans: Column) -> Column:
    def decode_slice(start: Column, end: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to keep the slice intact.
        chunk = substring(encoded, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit("\ufeff".encode("utf-32-be")), chunk), "UTF-32")

    def rebuild_text(max_ends: Column) -> Column:
        def replace_span(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            is_disjoint = span["start"] >= max_ends[i]
            return when(
                is_disjoint,
                concat(decode_slice(max_ends[i], span["start"]), placeholder),
            )

        suffix = decode_slice(
            element_at(max_ends, -1), (length(encoded) / 4).cast("int")
        )
        return concat(array_join(transform(spans, replace_span), ""), suffix)

    return let(prefix_scan(spans["end"], greatest), rebuild_text)


def _entity_type_index(span: Column) -> Column:
    return select_by_entity_type(
        span, {entity.name: lit(i) for i, entity in enumerate(ENTITY_TYPES)}
    )


def _feature_indices(span: Column, span_votes: Column) -> Column:
    """Return the weight indices of a candidate span's active features, given its votes."""
    shape = span["value"]
    for pattern, replacement in (
        (r"\p{Lu}++", "A"),
        (r"\p{Ll}++", "a"),
        ("[0-9]++", "0"),
    ):
        shape = regexp_replace(shape, pattern, replacement)
    features = [
        left(shape, lit(8)),
        floor(2 * log2(length(span["value"]))),
        regexp_extract(span["value"], r"[\p{L}\p{N}]+", 0),
        regexp_extract(lower(span["before"]), r"(\p{L}++)\P{L}*+$", 1),
    ]
    hashed_indices = [
        _HASHED_FEATURE_OFFSET
        + pmod(F.hash(lit(i), feature), lit(_NUM_HASHED_FEATURES))
        for i, feature in enumerate(features)
    ]
    vote_indices = transform(span_votes, lambda vote, i: 2 + 3 * i + vote)
    indices = concat(lit([0]), vote_indices, array(*hashed_indices))
    return let(
        _entity_type_index(span) * _FEATURES_PER_ENTITY_TYPE,
        lambda offset: transform(indices, lambda i: offset + i),
    )
