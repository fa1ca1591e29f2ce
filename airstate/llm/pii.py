"""PII detection and redaction using only column expressions, with no shuffle.

A regex finds candidate spans, a validator checks them, and context keywords adjust their score.
Matches are leftmost and non-overlapping within a kind. A match that fails validation is dropped,
and its substrings are not retried. Offsets are zero-based code points with exclusive ends. All
patterns run in linear time and constant stack space, so long runs of letters or digits are safe.

Rows are processed independently, regardless of id or duplicates. Null or empty text yields no
spans.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.llm.columns import let, prefix_scan, total, sanitize_text

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.3

# Keywords that suggest a nearby number is not PII.
_NEGATIVE_CONTEXT_PATTERN = (
    "version|build|isbn|order|invoice|serial|tracking|sku|dummy|placeholder"
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _is_valid_ipv4(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_valid_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _passes_luhn(match: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    def has_valid_checksum(digits: Column) -> Column:
        checksum = total(
            F.transform(_split_characters(F.reverse(digits)), weight_digit)
        )
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(match), has_valid_checksum)


def _passes_mod_97(match: Column) -> Column:
    def accumulate(remainder: Column, char: Column) -> Column:
        multiplier = F.when(char <= "9", 10).otherwise(100)
        return (remainder * multiplier + F.conv(char, 36, 10).cast("int")) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.reduce(_split_characters(rotated), F.lit(0), accumulate) == 1
    )


def _passes_routing_check(match: Column) -> Column:
    weights = F.lit([3, 7, 1] * 3)
    products = F.zip_with(
        _split_characters(match),
        weights,
        lambda digit, weight: digit.cast("int") * weight,
    )
    return total(products) % 10 == 0


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. Texts without the substring ``needs`` are skipped."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    needs: str = ""


_CARD_CONTEXT_PATTERN = (
    "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
)
_PHONE_CONTEXT_PATTERN = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
)

# Validated spans of these kinds are always reported, regardless of score.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.8,
        "email|mail|contact|write|courriel|correo",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ipv4,
        0.6,
        "ip|ipv4|address|host|client|login|adresse|dirección",
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", _passes_luhn, 0.65, _CARD_CONTEXT_PATTERN
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_valid_phone,
        0.6,
        _PHONE_CONTEXT_PATTERN,
        needs="+",
    ),
)

# These are reported only if they meet the minimum score and are not contained in another span.
SCORED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _passes_mod_97,
        0.85,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "embedded_card",
        r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        _passes_luhn,
        0.6,
        _CARD_CONTEXT_PATTERN,
    ),
    Recognizer(
        "area_phone",
        r"\([2-9][0-9]{2}\) ?[0-9]{3}-[0-9]{4}(?![0-9])",
        _is_valid_phone,
        0.55,
        _PHONE_CONTEXT_PATTERN,
        needs="(",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9])(?:[2-9][0-9]{2}([ .-])[0-9]{3}\1[0-9]{4}|0[1-9](?: ?[0-9]){7,10})(?![0-9])",
        _is_valid_phone,
        0.3,
        _PHONE_CONTEXT_PATTERN,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_valid_ssn,
        0.4,
        "ssn|social security|taxpayer",
        needs="-",
    ),
    Recognizer(
        "routing",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        _passes_routing_check,
        0.2,
        "routing|aba|bank",
    ),
)

BASE_KINDS = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
KINDS = [recognizer.kind for recognizer in BASE_RECOGNIZERS + SCORED_RECOGNIZERS]


def spans(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Return PII spans as ``(kind, start, end, score)``, ordered by ``KINDS`` and then start."""

    def sort_by_kind(detected: Column) -> Column:
        def filter_by_kind(kind: Column) -> Column:
            return F.filter(detected, lambda span: span.kind == kind)

        return F.flatten(F.transform(F.lit(KINDS), filter_by_kind))

    return let(
        let(
            sanitize_text(text),
            lambda sanitized: _find_sorted_spans(sanitized, min_score),
        ),
        sort_by_kind,
    )


def redacted(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Replace each PII span with ``<KIND>``. Nulls and texts without spans are unchanged.

    Overlapping spans are merged and labelled with the kind of the first.
    """

    def redact_text(sanitized: Column) -> Column:
        return let(
            _find_sorted_spans(sanitized, min_score),
            lambda detected: F.when(
                F.size(detected) > 0, _replace(sanitized, detected)
            ),
        )

    return F.coalesce(let(sanitize_text(text), redact_text), text)


def detect_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return the ``doc_id`` and PII ``spans`` of each document."""
    return docs.select("doc_id", spans("text", min_score).alias("spans"))


def redact(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Redact ``text``, keeping all rows and columns. Recompute any ``n_chars`` for changed rows."""
    new_length = F.when(F.col("clean") != F.col("row.text"), F.length("clean"))
    updates = {"text": F.col("clean"), "n_chars": F.coalesce(new_length, "row.n_chars")}
    df = docs.select(
        F.struct("*").alias("row"), redacted("text", min_score).alias("clean")
    )
    return df.select(
        [updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns]
    )


def _empty_spans() -> Column:
    return F.array().cast(_SPANS_TYPE)


def _keyword_indicator(context: Column, keywords: str) -> Column:
    return context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")


def _recognize(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's validated spans, using the gaps between matches for offsets and context."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(match: Column, i: Column, end: Column) -> Column:
            width = F.lit(CONTEXT_CHARACTERS)
            context = F.concat_ws(
                " ", F.right(gaps[i], width), F.left(gaps[i + 1], width)
            )
            score = (
                recognizer.score
                + CONTEXT_BONUS * _keyword_indicator(context, recognizer.context)
                - CONTEXT_PENALTY
                * _keyword_indicator(context, _NEGATIVE_CONTEXT_PATTERN)
            )
            score = F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2)
            span = F.struct(F.lit(recognizer.kind), end - F.length(match), end, score)
            return F.when(recognizer.confirms(match), span)

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            prefix_scan(lengths, operator.add),
            lambda ends: F.transform(
                matches, lambda match, i: build_span(match, i, ends[i])
            ),
        )

    def build_valid_spans(matches: Column) -> Column:
        detected = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(
            F.exists(matches, recognizer.confirms),
            F.array_compact(detected).cast(_SPANS_TYPE),
        )

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.coalesce(
        F.when(text.contains(recognizer.needs), let(candidates, build_valid_spans)),
        _empty_spans(),
    )


def _preceding_max_ends(sorted_spans: Column) -> Column:
    """Return the maximum end offset of all preceding spans, per span and at the end of the text."""
    return F.array_prepend(prefix_scan(sorted_spans.getField("end"), F.greatest), 0)


def _find_sorted_spans(text: Column, min_score: float) -> Column:
    """Return all reported spans sorted by start, then longest first, then base kinds first."""

    def drop_contained(sorted_spans: Column) -> Column:
        return let(
            _preceding_max_ends(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span.kind.isin(BASE_KINDS) | (span.end > max_ends[i]),
            ),
        )

    base = F.concat(*(_recognize(text, recognizer) for recognizer in BASE_RECOGNIZERS))
    scored = F.concat(
        *(_recognize(text, recognizer) for recognizer in SCORED_RECOGNIZERS)
    )
    keyed = F.transform(
        F.concat(base, F.filter(scored, lambda span: span.score >= min_score)),
        lambda span, i: F.struct(span.start, -span.end, i, span.alias("span")),
    )
    reported = let(F.sort_array(keyed).getField("span"), drop_contained)
    return F.when(text.rlike("[0-9@]"), reported).otherwise(_empty_spans())


def _replace(text: Column, sorted_spans: Column) -> Column:
    """Replace spans with labels, slicing the text as UTF-32 for constant-time offset lookups."""

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), part), "UTF-32"
            )

        def build_segment(span: Column, i: Column) -> Column:
            label = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), label),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            _preceding_max_ends(sorted_spans),
            lambda max_ends: rebuild_text(utf32, max_ends),
        ),
    )
