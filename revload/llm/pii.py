"""Weakly supervised PII detection and redaction using only built-in DataFrame functions.

Patterns generate candidate spans, on which regex, gazetteer and context labelers vote. Spark counts
candidates across the corpus, grouped by votes and features. Only this aggregate is collected, and
it has at most 3**6 * 2**4 rows per kind. Expectation-maximisation estimates each labeler's
reliability and each row's soft label, and a logistic span classifier is trained on those labels.
The classifier is applied as a column expression, so detection and redaction are map-only.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.llm.corpus import integers, let, sanitize_text
from revload.llm.label_model import estimate_reliabilities, posterior, vote_weights
from revload.llm.logistic import fit_logistic, probability, sigmoid
from revload.llm.pii_labelers import BASE_KINDS, KINDS, LABELERS, PiiKind

CONTEXT_CHARS = 48
SPAN_FEATURES = ("long", "mostly_digits", "opens_sentence", "follows_colon")

# A candidate on which every labeler abstains is assumed not to be PII.
NO_VOTE_LOG_ODDS = -1.0

_SUM_BLOCK_SIZE = 128


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler reliabilities, and coefficients for the intercept, votes, span features and kinds."""

    reliabilities: dict[str, float]
    coefficients: tuple[float, ...]


def fit(docs: DataFrame) -> SpanClassifier:
    """Train on all candidates in ``text``. If there are none, labelers get equal reliability."""
    candidates = docs.select(F.explode(let(sanitize_text(), _candidates)).alias("span"))
    rows = sorted(
        candidates.groupBy("span.kind", "span.votes", "span.traits").count().collect()
    )
    counts = np.array([row["count"] for row in rows], float)
    votes = np.array([row.votes for row in rows]).reshape(len(rows), len(LABELERS))
    reliabilities = estimate_reliabilities(votes, counts)
    labels = np.where(
        votes.any(axis=1), posterior(votes, reliabilities), sigmoid(NO_VOTE_LOG_ODDS)
    )

    kind_one_hot = np.eye(len(KINDS))
    features = np.array(
        [[*row.votes, *row.traits, *kind_one_hot[row.kind]] for row in rows]
    )
    zero_prior = np.zeros(len(SPAN_FEATURES) + len(KINDS))
    prior = np.concatenate(
        [[NO_VOTE_LOG_ODDS], vote_weights(reliabilities), zero_prior]
    )
    # Log-scale the counts so that a footer repeated on a billion pages cannot dominate the fit.
    coefficients = fit_logistic(features, labels, np.log1p(counts), prior, pull=1.0)
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())), tuple(coefficients.tolist())
    )


def find(docs: DataFrame, model: SpanClassifier, threshold: float = 0.5) -> DataFrame:
    """Add the PII ``spans`` detected in ``text``, sorted by kind (in ``KINDS`` order), then start.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` as zero-based code point offsets,
    the classifier's ``probability``, and ``is_base``. Spans of base kinds are the leftmost
    non-overlapping matches that pass their rule; they are always kept, even where kinds overlap.
    Other candidates are kept if they score at least ``threshold`` and are not inside another span.

    Null and empty texts have no spans, and long texts are not truncated. All rows, including
    duplicates, and other columns pass through; an existing ``spans`` column is overwritten. Empty
    input gives empty output.
    """
    names = F.lit([kind.name for kind in KINDS])

    def to_sort_key(span: Column) -> Column:
        return F.struct(span.kind, span.start, span.end, span.probability)

    def to_output_span(span: Column) -> Column:
        return span.withField("is_base", _is_base_kind(span)).withField(
            "kind", names[span.kind]
        )

    spans = let(sanitize_text(), lambda text: _detect_spans(text, model, threshold))
    schema = "array<struct<kind: int, start: int, end: int, probability: double>>"
    sorted_spans = F.sort_array(F.transform(spans, to_sort_key).cast(schema))
    return docs.withColumn("spans", F.transform(sorted_spans, to_output_span))


def redact(docs: DataFrame, model: SpanClassifier, threshold: float = 0.5) -> DataFrame:
    """Replace each span :func:`find` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. If present, ``n_chars`` is updated
    to the new length. Rows without spans, including null texts, and other columns are unchanged.
    """
    redacted = let(
        sanitize_text(),
        lambda text: let(
            _detect_spans(text, model, threshold),
            lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)),
        ),
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.coalesce(F.length("redacted"), "row.n_chars"))
    with_redacted = docs.select(F.struct("*").alias("row"), redacted.alias("redacted"))
    return with_redacted.select(row.alias("row")).select("row.*")


def _is_base_kind(span: Column) -> Column:
    return span.kind < len(BASE_KINDS)


def _candidates(text: Column) -> Column:
    """Return each candidate's ``start``, ``end``, ``kind`` index, ``votes`` and ``traits``."""
    hints = sorted({kind.hint for kind in KINDS})

    def extract_matches(kind: PiiKind, hint_flags: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
        gaps = F.split(text, kind.pattern)
        return F.when(
            hint_flags[hints.index(kind.hint)] & text.rlike(kind.pattern),
            F.struct(values.alias("values"), gaps.alias("gaps")),
        )

    def passes_rule(found: Column) -> Column:
        rules = [
            (i, kind.rule(found.value)) for i, kind in enumerate(KINDS) if kind.rule
        ]
        return F.coalesce(
            *(F.when(found.kind == i, rule) for i, rule in rules), F.lit(True)
        )

    def featurize(found: Column) -> Column:
        value, context = found.value, found.before
        votes = [
            F.when(found.kind == i, kind.votes(value, context))
            for i, kind in enumerate(KINDS)
        ]
        span_features = F.array(
            F.length(value) >= 16,
            2 * F.regexp_count(value, F.lit("[0-9]")) > F.length(value),
            context.rlike(r"(?:^|[.!?\n])\s*+\z"),
            context.rlike(r"[:=]\W*+\z"),
        )
        return F.struct(
            found.start.alias("start"),
            (found.start + F.length(value)).alias("end"),
            found.kind.alias("kind"),
            F.coalesce(*votes).alias("votes"),
            span_features.cast("array<int>").alias("traits"),
        )

    matches_by_kind = let(
        F.array(*(text.rlike(hint) for hint in hints)),
        lambda hint_flags: F.array(
            *(extract_matches(kind, hint_flags) for kind in KINDS)
        ),
    )
    located = F.transform(matches_by_kind, _locate_matches)
    return F.transform(
        F.filter(F.flatten(F.array_compact(located)), passes_rule), featurize
    )


def _locate_matches(found: Column, kind: Column) -> Column:
    """Return matches with start offsets computed from the cumulative match and gap lengths."""
    values, gaps = found["values"], found.gaps

    def build_match(end: Column, i: Column) -> Column:
        return F.struct(
            kind.alias("kind"),
            (end - F.length(values[i])).alias("start"),
            values[i].alias("value"),
            F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
        )

    lengths = F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
    return F.when(
        found.isNotNull(), F.transform(let(lengths, _running_sums), build_match)
    )


def _running_sums(numbers: Column) -> Column:
    """Compute prefix sums within and across blocks, since each array append copies the array."""

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
        )
        offsets = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(scan(block, offset), 2, _SUM_BLOCK_SIZE),
        )

    block_starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_SUM_BLOCK_SIZE))
    blocks = F.transform(
        block_starts, lambda start: F.slice(numbers, start, _SUM_BLOCK_SIZE)
    )
    return F.flatten(let(blocks, scan_blocks))


def _detect_spans(text: Column, model: SpanClassifier, threshold: float) -> Column:
    """Return the accepted candidates, sorted by start, descending length, then kind index."""

    def score_span(span: Column) -> Column:
        features = [
            *(span.votes[i] for i in range(len(LABELERS))),
            *(span.traits[i] for i in range(len(SPAN_FEATURES))),
            *((span.kind == i).cast("int") for i in range(len(KINDS))),
        ]
        return F.struct(
            span.start.alias("start"),
            (span.start - span.end).alias("shortness"),
            span.kind.alias("kind"),
            span.end.alias("end"),
            probability(features, model.coefficients).alias("probability"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            prev_indices = integers(F.greatest(i - len(KINDS), F.lit(0)), i)
            return _is_base_kind(span) | ~F.exists(
                prev_indices, lambda j: spans[j].end >= span.end
            )

        return F.filter(spans, should_keep)

    scored = F.transform(_candidates(text), score_span)
    accepted = F.filter(
        scored, lambda span: _is_base_kind(span) | (span.probability >= threshold)
    )
    return let(F.sort_array(accepted), drop_nested_spans)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, merging overlaps.

    With starts and ends sorted independently, the text to keep runs from an end to the next start.
    """
    placeholders = F.lit([f"[{kind.name.upper()}]" for kind in KINDS])

    def build_text(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(integers(start, end), lambda pos: parts.chars[pos]), ""
            )

        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(parts.ends[i], span.start), placeholders[span.kind]
            )
            return F.when(parts.ends[i] <= span.start, segment)

        suffix = slice_text(F.element_at(parts.ends, -1), F.size(parts.chars))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    ends = F.sort_array(F.array_prepend(spans["end"], 0))
    return let(
        F.struct(F.split(text, "").alias("chars"), ends.alias("ends")), build_text
    )
