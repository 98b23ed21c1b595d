"""Generates labelled sentences for training a detector when no annotated corpus is available.

All values are synthetic. In a format, ``#`` is a digit, ``%`` a hexadecimal digit, ``~`` a
lowercase letter, ``^`` any letter or digit, and ``!`` the Luhn check digit of a payment card.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.pii.candidates import extract_digits, luhn_sum
from wardcast.llm.pii.features import PII_CUES, NON_PII_CUES


class _ExampleTemplate(NamedTuple):
    """One of the ``cues`` followed by a value in one of the ``formats``; non-PII if ``kind`` is None."""

    kind: str | None
    formats: tuple[str, ...]
    cues: tuple[str, ...]


_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_letters + string.digits,
}

# Formats that are PII unless a context cue indicates otherwise.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "~~~~.~~~##@~~~~~.com",
        "~~~~~ (at) ~~~~~~ (dot) org",
        "~~~.~~~~[at]~~~~~.net",
        "~~~~## at ~~~~~ dot com",
    ),
    "ip": (
        "1##.##.1#.##",
        "2001:%%%%:%%%:%%%%:%%:%%%%:%%%%:%%%%",
        "fe80::%%%%:%%%:%%%%",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###.####.####.###!",
        "37## ###### ####!",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+1 (###) ###-####",
        "+44 ## #### ####",
    ),
    "ssn": ("###-##-####",),
    "secret": ("sk-#" + "^" * 31, "ghp_#" + "^" * 35, "xoxb-##########-" + "^" * 24),
}

# Formats that are PII only when preceded by a PII cue.
_AMBIGUOUS_FORMATS = {
    "card": ("################", "#### #### #### ####"),
    "phone": ("##########", "### ### ####", "0## #### ####"),
    "ssn": ("#########", "### ## ####"),
    "secret": ("#" + "%" * 31, "#" + "%" * 39, "%" * 63 + "#", "^" * 23 + "#"),
}

# Hard negatives: dates, times, amounts, versions, URLs, slugs and numeric tables.
_NON_PII_FORMATS = (
    "20##-0#-1#",
    "1#:3#:0#",
    "19##-20##",
    "# ### ###",
    "+#.##",
    "+## (#.#) #",
    "+#.## (#.##) ##-## ### ### ### ##",
    "+## ### ### ### ### ###",
    "#.##.3###.##",
    "978-#-####-####-#",
    "~~~~~ at ~~~~~~.com",
    "~~~~ at ~~~~.~~~~~",
    "~~~~~-~~~~~~-~~~-20##-~~~~~~",
    "~~~~~~_~~~~~_~~~~~~~_v#",
    "### ### #### ### ####",
    "#### #### #### #### #### ####",
    "~~##########~",
    "0.##########",
)

_NEUTRAL_PREFIXES = (
    "",
    "and",
    "it was",
    "see",
    "the result",
    "in",
    "value",
    "~~~~ ~~~~~~",
)
_CUE_SEPARATORS = (" ", " ", ": ", " is ", " number ", ' = "', "\n")
_SUFFIXES = ("", ".", " ~~~~ ~~~", ", ~~~~~", "\n~~~", '" ~~', " | ~~~~")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 20_000, seed: int = 42
) -> DataFrame:
    """Generate ``count`` rows of ``doc_id``, ``text`` and PII ``spans`` (at most one per row)."""

    def random_choice(options: Column, salt: str) -> Column:
        hash_value = F.xxhash64(F.lit(seed), F.lit(salt), "doc_id")
        return options[F.pmod(hash_value, F.size(options)).cast("int")]

    def fill_placeholders(pattern: Column, salt: str) -> Column:
        def sample_character(symbol: Column, position: Column) -> Column:
            alphabets = F.map_from_arrays(
                F.lit([*_ALPHABETS]), F.lit([*_ALPHABETS.values()])
            )
            alphabet = F.coalesce(F.try_element_at(alphabets, symbol), symbol)
            hash_value = F.xxhash64(F.lit(seed), F.lit(salt), "doc_id", position)
            index = F.pmod(hash_value, F.greatest(F.length(alphabet), F.lit(1))).cast(
                "int"
            )
            return F.substring(alphabet, index + 1, 1)

        return F.array_join(F.transform(F.split(pattern, ""), sample_character), "")

    templates = [
        F.struct(
            F.lit(kind).cast("string").alias("kind"),
            F.split(F.lit("|".join(formats)), r"\|").alias("formats"),
            F.split(F.lit("|".join(cues)), r"\|").alias("cues"),
        )
        for kind, formats, cues in _build_templates()
    ]
    with_template = (
        spark.range(count)
        .toDF("doc_id")
        .withColumn("scene", random_choice(F.array(*templates), "scene"))
    )
    prefix = F.concat(
        random_choice(F.col("scene.cues"), "cue"),
        random_choice(F.lit([*_CUE_SEPARATORS]), "link"),
    )
    parts = with_template.select(
        "doc_id",
        "scene.kind",
        fill_placeholders(prefix, "lead").alias("lead"),
        fill_placeholders(
            random_choice(F.col("scene.formats"), "format"), "value"
        ).alias("value"),
        fill_placeholders(random_choice(F.lit([*_SUFFIXES]), "ending"), "tail").alias(
            "tail"
        ),
    )
    check_digit = F.pmod(
        -luhn_sum(F.concat(extract_digits(), F.lit("0"))), F.lit(10)
    ).cast("string")
    start = F.length("lead").cast("long")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts.select(
        "doc_id",
        F.concat("lead", F.replace("value", F.lit("!"), check_digit), "tail").alias(
            "text"
        ),
        F.when(F.col("kind").isNotNull(), F.array(span))
        .otherwise(F.array())
        .alias("spans"),
    )


def _build_templates() -> list[_ExampleTemplate]:
    templates = [
        _ExampleTemplate(None, _NON_PII_FORMATS, cues)
        for cues in (_NEUTRAL_PREFIXES, _NEUTRAL_PREFIXES, NON_PII_CUES)
    ]
    for kind, formats in _UNAMBIGUOUS_FORMATS.items():
        # Include numeric prefixes, since the strict rules merge a preceding number into the value.
        templates.append(
            _ExampleTemplate(kind, formats, (*_NEUTRAL_PREFIXES, "#####", "~~~ ######"))
        )
        templates.append(_ExampleTemplate(kind, formats, PII_CUES[kind]))
    for kind, formats in _AMBIGUOUS_FORMATS.items():
        templates.append(_ExampleTemplate(kind, formats, PII_CUES[kind]))
        templates.append(
            _ExampleTemplate(None, formats, _NEUTRAL_PREFIXES + NON_PII_CUES)
        )
    return [
        *templates,
        _ExampleTemplate(
            None, ("###-###-####", "###.###.####", "###-##-####"), NON_PII_CUES
        ),
    ]
