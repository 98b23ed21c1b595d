"""High-recall patterns that generate candidate PII spans. Spans of different patterns may overlap.

Unbounded quantifiers are possessive and start only at the beginning of a run of their characters,
so matching takes linear time and constant stack space, even on a megabyte of digits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.operators.ordering import cumulative_sum

KINDS = ("email", "ip", "card", "phone", "ssn", "secret")

_CONTEXT_CHARACTERS = 40


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` for one PII ``kind``, run only on texts matching the ``hint`` prefilter."""

    kind: str
    hint: str
    pattern: str


_OBFUSCATED_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at | @ )"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

GENERATORS = {
    "email": CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "dotted_quad": CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
    ),
    "digit_run": CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    "dialled_number": CandidateGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    "spelled_email": CandidateGenerator(
        "email",
        r"(?i)at[\]) ]| @ ",
        rf"(?i)(?<![\w.%+-])[\w.%+-]++{_OBFUSCATED_AT_PATTERN}[a-z0-9-]++(?:{_OBFUSCATED_DOT_PATTERN}[a-z0-9-]++)++",
    ),
    "colon_groups": CandidateGenerator(
        "ip", ":", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])"
    ),
    "card_groups": CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
        r"(?![0-9])",
    ),
    "phone_groups": CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?"
        r"[0-9]{4}(?![0-9])",
    ),
    "nine_digits": CandidateGenerator(
        "ssn", "[0-9]", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    "long_token": CandidateGenerator(
        "secret", "[0-9]", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"
    ),
}


def extract_candidates(texts: DataFrame) -> DataFrame:
    """Extract each generator's leftmost, non-overlapping matches from ``text``.

    Returns ``doc_id``, ``generator``, ``kind``, ``start`` and ``end`` in code points, the ``value``
    and the context ``before`` and ``after`` it. Spans from duplicate rows are deduplicated.
    """
    text = F.col("text")
    matches = {
        name: F.when(
            text.rlike(generator.hint),
            F.regexp_extract_all(text, F.lit(generator.pattern), 0),
        )
        for name, generator in GENERATORS.items()
    }
    # Spark does not return match offsets, so sum the lengths of the matches and the gaps between them.
    match_structs = [
        F.struct(
            F.lit(name).alias("generator"),
            F.lit(generator.kind).alias("kind"),
            F.col(name).alias("value"),
            F.when(F.size(name) > 0, F.split(text, generator.pattern)).alias("gaps"),
        )
        for name, generator in GENERATORS.items()
    ]
    per_generator = texts.withColumns(matches).select(
        "doc_id", F.inline(F.array(*match_structs))
    )
    adjacent_gaps = [
        F.slice("gaps", 1 + n, F.size("value")).alias(f"gap_{n}") for n in (0, 1)
    ]
    exploded_matches = F.posexplode(F.arrays_zip("value", *adjacent_gaps)).alias(
        "number", "match"
    )
    candidates = per_generator.select(
        "doc_id", "generator", "kind", exploded_matches
    ).select(
        "doc_id",
        "generator",
        "kind",
        "number",
        "match.value",
        (F.length("match.gap_0") + F.length("match.value")).alias("advance"),
        F.right("match.gap_0", F.lit(_CONTEXT_CHARACTERS)).alias("before"),
        F.left("match.gap_1", F.lit(_CONTEXT_CHARACTERS)).alias("after"),
    )
    deduplicated = candidates.repartition("doc_id").dropDuplicates(
        ["doc_id", "generator", "number"]
    )
    end = cumulative_sum(
        "advance", Window.partitionBy("doc_id", "generator").orderBy("number")
    )
    with_offsets = deduplicated.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("value")
    )
    return with_offsets.drop("number", "advance")


def matches_strict_rule() -> Column:
    """Check whether a strict rule classifies a candidate as PII, regardless of the model score."""
    generator = F.col("generator")
    has_valid_octets = F.forall(
        F.split("value", r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return (
        F.when(generator == "dotted_quad", has_valid_octets)
        .when(generator == "digit_run", is_card_number(extract_digits()))
        .when(generator == "dialled_number", F.length(extract_digits()).between(9, 15))
        .otherwise(generator == "email")
    )


def extract_digits(value: str | Column = "value") -> Column:
    """Extract the ASCII digits from a value."""
    return F.regexp_replace(value, "[^0-9]+", "")


def is_card_number(number: Column) -> Column:
    """Check whether a digit string has a valid payment card length and Luhn check digit."""
    return F.when(
        F.length(number).between(13, 19), luhn_sum(number) % 10 == 0
    ).otherwise(False)


def luhn_sum(number: Column) -> Column:
    """Compute the Luhn sum: double every second digit from the right, then sum all resulting digits."""

    def compute_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = F.transform(F.split(F.reverse(number), ""), compute_term)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)
