"""Generate candidate PII spans and extract their format and context features using only Spark SQL.

The patterns use possessive quantifiers and match only at the start of a run of their characters, so they run in
linear time with no stack growth on any input.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoal.llm.columns import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_LENGTH = 24

# Preceding keywords that suggest a value is or is not PII, and trailing units that suggest it is not.
PERSONAL_CUES = (
    "mail|contact|write|reach|call|phone|tel|fax|mobile|cell|card|visa|amex|pay|account|iban|ssn|social|passport|"
    "token|key|secret|password|bearer|ip|host|address"
)
IMPERSONAL_CUES = (
    "order|invoice|tracking|serial|isbn|sku|part|ticket|ref|version|build|commit|sha|md5|checksum|hash|uuid|"
    "timestamp|total|population|pages|score"
)
UNITS = "kg|km|ms|bytes|usd|eur|people|units|views"

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_NAME_START = r"(?<![A-Za-z0-9._%+-])"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), luhn_sum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from a regex's leftmost non-overlapping matches. Spans may overlap across generators."""

    kind: str
    pattern: str
    hint: str
    """A cheaper prefilter regex that matches every text containing a match of ``pattern``."""
    proves: Callable[[Column], Column] = lambda value: F.lit(False)
    """Format validator. A match that passes is redacted regardless of the model's prediction."""


GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|{_NAME_START})[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "[0-9]",
        lambda value: value.rlike(rf"\A(?:(?>{_OCTET})\.){{3}}{_OCTET}\z"),
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        rf"(?i){_NAME_START}[a-z0-9._%+-]++(?: ?[\[(]at[\])] ?[a-z0-9-]++(?:(?:\.|{_SPELLED_DOT})[a-z0-9-]++)++"
        rf"| at [a-z0-9-]++(?:{_SPELLED_DOT}[a-z0-9-]++)++)",
        r"(?i)[\[(]at|dot",
    ),
    CandidateGenerator(
        "ip", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])", ":"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9])",
        "[0-9]",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{3,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
        "[0-9]",
    ),
    CandidateGenerator(
        "national_id", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])", "[0-9]"
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        "[0-9]",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        "[0-9]",
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return an array of the candidate spans from all generators for a non-null text.

    Each span has ``start`` and ``end`` in code points, ``start_byte`` and ``end_byte``, ``kind`` (an index into
    ``KINDS``), ``is_proven`` (whether it passed format validation), and integer ``features``.
    """
    spans_by_hint = []
    for hint in dict.fromkeys(generator.hint for generator in GENERATORS):
        span_arrays = [
            _generate_spans(text, generator)
            for generator in GENERATORS
            if generator.hint == hint
        ]
        spans_by_hint.append(
            F.when(text.rlike(hint), F.concat(*span_arrays)).otherwise(F.array())
        )
    candidates = F.filter(
        F.concat(*spans_by_hint),
        lambda span: span["is_proven"] | (F.length(span["value"]) >= 7),
    )
    return F.transform(
        candidates,
        lambda span: span.withField("features", _extract_features(span)).dropFields(
            "value", "before", "after"
        ),
    )


def _generate_spans(text: Column, generator: CandidateGenerator) -> Column:
    """Return one generator's spans. Spark gives no match offsets, so they are summed from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(
                    matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
                ),
                operator.add,
            )

        end_offsets = F.zip_with(
            compute_end_offsets(F.length),
            compute_end_offsets(F.octet_length),
            lambda end, end_byte: F.array(end, end_byte),
        )
        return F.transform(
            end_offsets,
            lambda end, i: F.struct(
                (end[0] - F.length(matches[i])).alias("start"),
                end[0].alias("end"),
                (end[1] - F.octet_length(matches[i])).alias("start_byte"),
                end[1].alias("end_byte"),
                F.lit(KINDS.index(generator.kind)).alias("kind"),
                generator.proves(matches[i]).alias("is_proven"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_LENGTH)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_LENGTH)).alias("after"),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(
            F.split(text, generator.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_spans_or_empty
    )


def _extract_features(span: Column) -> Column:
    value = span["value"]
    before = span["before"]
    after = span["after"]
    kind_one_hot = [span["kind"] == index for index in range(len(KINDS))]
    char_counts = [
        F.regexp_count(value, F.lit(pattern))
        for pattern in ("[0-9]", "[A-Z]", "[g-z]", " ", r"\.", "-", ":")
    ]
    format_features = [
        F.length(value),
        value.rlike(r"\A[+(]"),
        value.contains("::"),
        value.rlike(r"\A(?:19|20)[0-9]{2}[ .-]"),
        _extract_digits(value).rlike(r"\A(.)\1*+\z"),
    ]
    context_features = [
        before.rlike(r"(?:\w|[0-9][ .,:-])\z"),
        after.rlike(r"\A(?:\w|[.,:-][0-9])"),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(rf"(?i)(?<![a-z])(?:{PERSONAL_CUES})(?![a-z])"),
        before.rlike(rf"(?i)(?<![a-z])(?:{IMPERSONAL_CUES})(?![a-z])"),
        after.rlike(rf"(?i)\A ?(?:{UNITS})(?![a-z])"),
    ]
    return F.array(
        *(
            feature.cast("int")
            for feature in kind_one_hot
            + char_counts
            + format_features
            + context_features
        )
    )
