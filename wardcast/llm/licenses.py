"""Detects licences using the Dice coefficient of word bigrams. Uses only DataFrame functions.

Each text is split into segments at line and sentence boundaries, and spans of consecutive segments
are compared with the templates, so a licence file, a wrapped header or a one-line notice is found
regardless of the surrounding text. Only templates that share enough bigrams with a text are
candidates. Texts are shuffled only if the candidate table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.documents import select_texts
from wardcast.llm.license_templates import TEMPLATES
from wardcast.operators.joins import broadcast_if_small
from wardcast.scratch import materialize

# Template bigrams are broadcast, so the total template size is capped.
MAX_TEMPLATE_CHARACTERS = 8_000_000

_SENTENCE_END_PATTERN = r"\n|[.!?][ \t]"
_WORD_PATTERN = r"[0-9]++(?:\.[0-9]++)*+|[\p{L}0-9]++"
# Variants of "licensed under the", which are all normalized to "licensed under".
_GRANT_PATTERN = r"(?:licen[sc]ed|released|distributed|available) under(?: the terms of)?(?: the| an?)?\b"
# A word separator in line-wrapped prose or comments. The group captures the line feed, if any.
_GAP_PATTERN = r"(?=\s)[ \t\r]*+(\n?+)[\s#*/]*+"
# A subject such as "this file is", which is ignored at the start of a span.
_SUBJECT_PATTERN = r"^\W*+(?:\w++ ){1,4}?(?:is|are) (?=licensed under\b)"
_EPSILON = 1e-9

_SEARCH_STATE_SCHEMA = (
    "struct<runs: array<struct<first: int, last: int, shared: array<bigint>, "
    "others: array<bigint>, shared_before: int>>, "
    "matches: array<struct<first: int, last: int, overlap: int, dice: double>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` and its ``dice`` score, and all ``licenses``.

    Each span of lines or sentences is matched to its most similar template, provided the score
    reaches ``min_dice`` and no stronger match for a related template overlaps it. A document's best
    match is the one with the most shared bigrams, with ties broken by licence name. A text with no
    match, including a null or empty one, gets a null ``license`` and ``dice`` and an empty
    ``licenses`` array. Duplicate rows are preserved.
    """
    texts = select_texts(docs)
    template_bigrams = F.broadcast(_template_bigrams(docs.sparkSession, templates))
    candidates = broadcast_if_small(
        materialize(_find_candidate_templates(texts, template_bigrams, min_dice))
    )
    matches = (
        _split_into_segments(texts.join(candidates, "doc_id"))
        .select("doc_id", "pieces", F.explode("templates").alias("template"))
        .join(template_bigrams, "template")
        .select(
            "doc_id", "license", "template", F.inline(_find_matching_spans(min_dice))
        )
    )
    best_per_span = (
        matches.repartition("doc_id")
        .groupBy("doc_id", "first", "last")
        .agg(_best_match_by("dice", "overlap").alias("match"))
        .select("doc_id", "first", "last", "match.*")
    )
    resolved_matches = _resolve_overlapping_matches(best_per_span, template_bigrams)
    doc_matches = resolved_matches.groupBy("doc_id").agg(
        _best_match_by("overlap", "dice").alias("match"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
    )
    licenses = F.coalesce("licenses", F.array()).alias("licenses")
    joined = texts.select("doc_id").join(doc_matches, "doc_id", "left")
    return joined.select("doc_id", "match.license", "match.dice", licenses)


def _find_candidate_templates(
    texts: DataFrame, template_bigrams: DataFrame, min_dice: float
) -> DataFrame:
    """Return, for each ``doc_id``, the ``templates`` that could match part of its text."""
    # Lower bound on the overlap needed to reach min_dice, assuming a span has no other bigrams.
    min_overlap = F.size("wanted") * (min_dice / (2 - min_dice) - _EPSILON)
    inverted_index = template_bigrams.withColumn("needed", min_overlap).select(
        "template", "needed", F.explode("wanted").alias("bigram")
    )
    return (
        texts.select(
            "doc_id", _tokenize(_normalize_grants(F.col("text"))).alias("words")
        )
        .select("doc_id", F.explode(_hash_bigrams(F.col("words"))).alias("bigram"))
        .join(F.broadcast(inverted_index), "bigram")
        .groupBy("doc_id", "template", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .groupBy("doc_id")
        .agg(F.collect_list("template").alias("templates"))
    )


def _split_into_segments(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``pieces``, an array of its lines and sentences that contain words.

    Each segment has its index ``at`` and the bigrams it contributes when ``opening`` or
    ``continuing`` a span. The latter include the bigram that links it to the previous segment.
    """

    def tokenize_segment(segment: Column) -> Column:
        return F.struct(
            _tokenize(segment).alias("all"),
            _tokenize(_strip_subject(segment)).alias("opening"),
        )

    def build_segment(tokens: Column, index: Column) -> Column:
        previous_word = F.coalesce(
            F.slice(F.get("words", index - 1)["all"], -1, 1), F.array()
        )
        return F.struct(
            index.alias("at"),
            _hash_bigrams(tokens["opening"]).alias("opening"),
            _hash_bigrams(F.concat(previous_word, tokens["all"])).alias("continuing"),
        )

    tokenized = F.transform(
        F.split(_normalize_grants(F.col("text")), _SENTENCE_END_PATTERN),
        tokenize_segment,
    )
    return (
        texts.withColumn(
            "words", F.filter(tokenized, lambda tokens: F.size(tokens["all"]) > 0)
        )
        .withColumn("pieces", F.transform("words", build_segment))
        .drop("text", "words")
    )


def _find_matching_spans(min_dice: float) -> Column:
    """Find the spans of ``pieces`` that score at least ``min_dice`` against ``wanted``, in one pass.

    Each segment extends the active spans and starts a new one. A span is pruned once it has too
    many non-template bigrams to ever match. It is emitted only if its first and last segments each
    add a template bigram, since a shorter span would otherwise score at least as high.
    """
    template_bigrams = F.col("wanted")
    max_extra_bigrams = F.size(template_bigrams) * (
        2 * (1 - min_dice) / min_dice + _EPSILON
    )

    def prune_spans(spans: Column) -> Column:
        def is_viable(span: Column, index: Column) -> Column:
            next_overlap = F.coalesce(
                F.size(F.get(spans, index + 1)["shared"]), F.lit(-1)
            )
            return (F.size(span["shared"]) > next_overlap) & (
                F.size(span["others"]) <= max_extra_bigrams
            )

        return F.filter(spans, is_viable)

    def score_span(span: Column) -> Column:
        overlap = F.size(span["shared"])
        dice = (
            2 * overlap / (overlap + F.size(span["others"]) + F.size(template_bigrams))
        )
        bounds = (span[field].alias(field) for field in ("first", "last"))
        return F.struct(*bounds, overlap.alias("overlap"), dice.alias("dice"))

    def accumulate_matches(state: Column) -> Column:
        spans = prune_spans(state["runs"])
        prior_matches = state["matches"]
        improved = F.filter(
            spans, lambda span: F.size(span["shared"]) > span["shared_before"]
        )
        new_matches = F.filter(
            F.transform(improved, score_span),
            lambda m: m["dice"] >= min_dice - _EPSILON,
        )
        return F.when(
            F.size(new_matches) > 0, F.concat(prior_matches, new_matches)
        ).otherwise(prior_matches)

    def update_state(state: Column, segment: Column) -> Column:
        def extend_span(span: Column) -> Column:
            return F.struct(
                span["first"].alias("first"),
                segment["run"]["last"].alias("last"),
                F.array_union(span["shared"], segment["shared"]).alias("shared"),
                F.array_union(span["others"], segment["others"]).alias("others"),
                F.size(span["shared"]).alias("shared_before"),
            )

        spans = F.concat(
            F.transform(prune_spans(state["runs"]), extend_span),
            F.array(segment["run"]),
        )
        return F.struct(spans.alias("runs"), accumulate_matches(state).alias("matches"))

    def split_bigrams(bigrams: Column) -> tuple[Column, Column]:
        shared = F.array_intersect(template_bigrams, bigrams)
        extra = F.array_except(bigrams, template_bigrams)
        return shared.alias("shared"), extra.alias("others")

    def compare_segment(segment: Column) -> Column:
        bounds = (segment["at"].alias(field) for field in ("first", "last"))
        span = F.struct(
            *bounds, *split_bigrams(segment["opening"]), F.lit(0).alias("shared_before")
        )
        return F.struct(span.alias("run"), *split_bigrams(segment["continuing"]))

    initial_state = F.struct(F.array(), F.array()).cast(_SEARCH_STATE_SCHEMA)
    return F.aggregate(
        F.transform("pieces", compare_segment),
        initial_state,
        update_state,
        accumulate_matches,
    )


def _resolve_overlapping_matches(
    matches: DataFrame, template_bigrams: DataFrame
) -> DataFrame:
    """Keep the strongest match among those that overlap and whose templates share a bigram.

    For example, a three-clause BSD licence starts with the clauses of the two-clause one. Ranking
    by overlap times Dice puts the full licence above both that prefix and a span extending past it.
    """
    fields = "license", "first", "last", "template", "dice", "overlap"
    ranked = F.struct((-F.col("overlap") * F.col("dice")).alias("rank"), *fields)
    by_document = (
        matches.join(template_bigrams.drop("license"), "template")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(ranked)).alias("ranked"),
            F.map_from_entries(F.collect_set(F.struct("template", "wanted"))).alias(
                "wanted"
            ),
        )
    )

    def add_if_no_conflict(accepted: Column, match: Column) -> Column:
        def conflicts_with(other: Column) -> Column:
            spans_overlap = (other["first"] <= match["last"]) & (
                match["first"] <= other["last"]
            )
            bigrams = (F.col("wanted")[m["template"]] for m in (match, other))
            return spans_overlap & F.arrays_overlap(*bigrams)

        return F.when(F.exists(accepted, conflicts_with), accepted).otherwise(
            F.concat(accepted, F.array(match))
        )

    resolved_matches = F.aggregate(
        "ranked", F.slice("ranked", 1, 0), add_if_no_conflict
    )
    return by_document.select("doc_id", F.inline(resolved_matches))


def _normalize_grants(text: Column) -> Column:
    """Lowercase the text and normalize grant phrases, moving their line feeds after the phrase."""
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    line_feeds = "".join(f"${n + 1}" for n in range(_GRANT_PATTERN.count(" ")))
    return F.regexp_replace(
        normalized,
        _GRANT_PATTERN.replace(" ", _GAP_PATTERN),
        f"licensed under{line_feeds}",
    )


def _strip_subject(text: Column) -> Column:
    return F.regexp_replace(text, _SUBJECT_PATTERN, "")


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _hash_bigrams(words: Column) -> Column:
    """Return the distinct hashes of the word bigrams."""
    n_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    left_words = F.slice(words, 1, n_bigrams)
    right_words = F.slice(words, 2, n_bigrams)
    hashes = F.zip_with(
        left_words, right_words, lambda left, right: F.xxhash64(left, right)
    )
    return F.array_distinct(hashes)


def _template_bigrams(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per ``template``, with its ``license`` and bigram hashes (``wanted``)."""
    names = [name for name, variants in templates.items() for _ in variants]
    texts = [text for variants in templates.values() for text in variants]
    if not 0 < sum(map(len, texts)) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates must hold 1 to {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    indexed = spark.tvf.posexplode(F.lit(texts)).toDF("template", "text")
    return indexed.withColumn(
        "words", _tokenize(_strip_subject(_normalize_grants(F.col("text"))))
    ).select(
        F.lit(names)[F.col("template")].alias("license"),
        "template",
        _hash_bigrams(F.col("words")).alias("wanted"),
    )


def _best_match_by(score_col: str, tiebreak_col: str) -> Column:
    sort_key = F.struct(-F.col(score_col), -F.col(tiebreak_col), "license", "template")
    return F.min_by(F.struct("license", "template", "dice", "overlap"), sort_key)
