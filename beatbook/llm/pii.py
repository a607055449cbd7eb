"""Detect and mask personally identifiable information (PII) using weak supervision.

Broad patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. A single pass
aggregates the votes over the corpus. Expectation-maximisation on these counts estimates each labeler's reliability
per detector, and its posteriors train the final classifier. All text processing uses row-level DataFrame
expressions, so no text is shuffled.
"""

import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_prepend,
    col,
    concat,
    concat_ws,
    flatten,
    format_string,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from beatbook.llm import label_model
from beatbook.llm.expressions import (
    split_into_chunks,
    substring_from_chunks,
    let,
    record,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)
from beatbook.llm.pii_labelers import PII_DETECTORS, PiiDetector

CONTEXT_CHARS = 40
# Priors for the regex, gazetteer and context labelers, in that order.
PRIOR_RELIABILITIES = (0.97, 0.92, 0.88)
# Classifier features in addition to the votes: patterns matched against the span and its preceding context.
SPAN_FEATURES = (" ", r"[().-]", r"\p{L}\d|\d\p{L}", "^.{20}")
CONTEXT_FEATURES = (r"""[:=]\s*+["']?\z""", r"(?:^|[.!?\n])\s*+\z")

_N_LABELERS = len(PRIOR_RELIABILITIES)
_N_FEATURES = len(SPAN_FEATURES) + len(CONTEXT_FEATURES)
_MAX_COMBINATIONS = len(PII_DETECTORS) * 3**_N_LABELERS * 2**_N_FEATURES


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier weights, with one row per detector."""

    reliabilities: np.ndarray
    weights: np.ndarray


def _match_candidates(
    text: Column, detector_index: int, detector: PiiDetector
) -> Column:
    """Return a detector's matches with votes, or null if none. Offsets and context come from the gaps between them."""

    def build_candidates(matches: Column, gaps: Column) -> Column:
        end_offsets = prefix_scan(
            transform(matches, lambda match, i: length(gaps[i]) + length(match)),
            operator.add,
        )

        def build_candidate(end: Column, i: Column) -> Column:
            match = matches[i]
            context = right(gaps[i], lit(CONTEXT_CHARS))
            return record(
                finder=lit(detector_index),
                end=end,
                match=match,
                before=context,
                votes=detector.votes(match, context),
            )

        return transform(end_offsets, build_candidate)

    def build_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split(text, detector.pattern),
                lambda gaps: build_candidates(matches, gaps),
            ),
        )

    return let(regexp_extract_all(text, lit(detector.pattern), 0), build_if_matched)


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans: ``start``, ``finder``, ``end``, ``base``, ``votes`` (1, 0, -1) and ``features``."""
    prefilters = list(dict.fromkeys(detector.needs for detector in PII_DETECTORS))

    def run_detectors(prefilter_hits: Column) -> Column:
        candidates = [
            when(
                prefilter_hits[prefilters.index(detector.needs)],
                _match_candidates(text, i, detector),
            )
            for i, detector in enumerate(PII_DETECTORS)
        ]
        return flatten(array_compact(array(*candidates)))

    def featurize(span: Column) -> Column:
        features = [span["match"].rlike(pattern) for pattern in SPAN_FEATURES]
        features += [span["before"].rlike(pattern) for pattern in CONTEXT_FEATURES]
        return record(
            start=span["end"] - length(span["match"]),
            finder=span["finder"],
            end=span["end"],
            base=lit([detector.base for detector in PII_DETECTORS])[span["finder"]]
            & span["votes"][0].eqNullSafe(True),
            votes=transform(
                span["votes"], lambda vote: when(vote, 1).when(~vote, -1).otherwise(0)
            ),
            features=array(*features),
        )

    return transform(
        let(array(*[text.rlike(pattern) for pattern in prefilters]), run_detectors),
        featurize,
    )


def fit(documents: DataFrame) -> SpanModel:
    """Fit the model on all candidates in ``text``, including duplicate rows. Use the priors if there are none."""
    candidates = documents.select(inline(find_candidate_spans(text_or_empty())))
    vote_counts = candidates.groupBy("finder", "base", "votes", "features").count()
    vote_counts = vote_counts.orderBy(*vote_counts.columns).take(_MAX_COMBINATIONS)

    reliabilities, weights = [], []
    for detector_index in range(len(PII_DETECTORS)):
        rows = [
            [row["count"], row.base, *row.votes, *row.features]
            for row in vote_counts
            if row.finder == detector_index
        ]
        matrix = np.array(rows, float).reshape(-1, 2 + _N_LABELERS + _N_FEATURES)
        counts, is_base, votes, features = (
            matrix[:, 0],
            matrix[:, 1] > 0,
            *np.hsplit(matrix[:, 2:], [_N_LABELERS]),
        )
        reliabilities.append(
            label_model.estimate_reliabilities(
                votes, is_base, counts, PRIOR_RELIABILITIES
            )
        )
        weights.append(
            label_model.train_classifier(
                votes, features, is_base, counts, reliabilities[-1]
            )
        )
    return SpanModel(np.array(reliabilities), np.array(weights))


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the end offsets of sorted spans, with 0 prepended."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def _filter_accepted_spans(candidates: Column, model: SpanModel) -> Column:
    """Keep all base spans, plus spans accepted by the classifier that are not contained in an earlier one."""

    def is_pii(span: Column) -> Column:
        vote_flags = transform(span["votes"], lambda vote: vote > 0), transform(
            span["votes"], lambda vote: vote < 0
        )
        inputs = concat(lit([True]), *vote_flags, span["features"]).cast(
            "array<double>"
        )
        terms = zip_with(
            inputs,
            lit(model.weights.tolist())[span["finder"]],
            lambda x, weight: x * weight,
        )
        return span["base"] | (
            aggregate(terms, lit(0.0), lambda total, term: total + term) > 0
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            ),
        )

    def to_output_span(span: Column) -> Column:
        kind = lit([detector.kind for detector in PII_DETECTORS])[span["finder"]]
        return record(
            kind=kind, start=span["start"], end=span["end"], base=span["base"]
        )

    return transform(
        let(sort_array(F.filter(candidates, is_pii)), drop_nested_spans), to_output_span
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the kind of the first."""

    def apply_masks(chunks: Column, max_ends: Column) -> Column:
        def build_masked_segment(span: Column, i: Column) -> Column:
            mask = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= max_ends[i],
                concat(substring_from_chunks(chunks, max_ends[i], span["start"]), mask),
            )

        return concat_ws(
            "",
            transform(spans, build_masked_segment),
            substr(text, array_max(max_ends) + 1),
        )

    masked = let(
        split_into_chunks(text),
        lambda chunks: let(
            _running_max_end(spans), lambda max_ends: apply_masks(chunks, max_ends)
        ),
    )
    return when(size(spans) > 0, masked).otherwise(text)


def with_masked_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Scan each ``text`` in full and add ``spans`` (``kind``, ``start``, ``end``, ``base``) and ``masked_text``.

    Offsets are in code points, with ``end`` exclusive. Base spans are valid email addresses, IP addresses, card
    numbers and international phone numbers; they are always kept. Spans are sorted by start offset, then by detector
    order. Null or empty text has no spans and is left unchanged. Duplicate rows are preserved, no other column
    is read, and empty input returns an empty DataFrame.
    """
    annotated = with_struct_fields(
        documents,
        record(
            spans=_filter_accepted_spans(find_candidate_spans(text_or_empty()), model)
        ),
    )
    return annotated.withColumn("masked_text", _mask_spans(col("text"), col("spans")))
