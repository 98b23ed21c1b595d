"""Brute-force reference implementations of the text operators in pure Python."""

import math
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def distinct_ngrams(sequence, width):
    """Return distinct n-grams of size ``width``; a shorter, non-empty sequence is one n-gram."""
    count = max(len(sequence) - width + 1, bool(sequence))
    return {tuple(sequence[start : start + width]) for start in range(count)}


def find_similar_pairs(texts, width, threshold):
    shingles = {
        doc_id: distinct_ngrams(words(text), width) for doc_id, text in texts.items()
    }
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(sorted(filter(shingles.get, shingles)), 2)
    }
    return {
        pair: value
        for pair, value in similarities.items()
        if value >= Fraction(threshold)
    }


def find_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def unigram_scores(training_texts, text):
    """Return total, in-vocabulary and training token counts, and the add-0.1 log10 probability."""
    counts = Counter(
        token for doc_text in training_texts for token in [*words(doc_text), None]
    )
    tokens = [*words(text), None]
    normalizer = counts.total() + 0.1 * (len(counts) + 1)
    score = math.fsum(
        math.log10((counts[token] + 0.1) / normalizer) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), counts.total(), score


def measure_contamination(text, items, window=13):
    """Return the word count, contaminated word positions and matching benchmark item IDs."""
    doc_words = alphanumeric_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        ngrams = distinct_ngrams(item_words, window)
        length = min(len(item_words), window)
        for start in range(len(doc_words) - length + 1):
            if tuple(doc_words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        matched_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def strict_personal_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = [
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(reversed(extract_digits(value)))
        ]
        return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
