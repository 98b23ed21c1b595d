"""Tests for counting quotient filters and the exact deduplication built on them."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpora
from tests.support import assert_rows_equal, rows
from wardcast.llm.exact_dedup import find_exact_duplicates
from wardcast.llm.quotient_filter import CountingQuotientFilter

# Values at either end of the range collide on the first or last quotient, forcing runs to shift.
fingerprints = st.one_of(
    st.integers(0, 9), st.integers(0, 2**64 - 1), st.integers(2**64 - 9, 2**64 - 1)
)


@given(st.lists(st.lists(fingerprints), min_size=1))
def test_merging_filters_of_any_size_is_lossless(partitions):
    records = [
        CountingQuotientFilter.of(np.array(part, np.uint64)).to_record()
        for part in partitions
    ]
    merged = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_record, records)
    )
    actual = list(zip(*(array.tolist() for array in merged.items())))
    assert actual == sorted(
        Counter(value for part in partitions for value in part).items()
    )


@pytest.mark.parametrize("fingerprint_bits", [64, 2])
def test_handles_edge_case_rows_and_fingerprint_collisions(
    awkward_docs, fingerprint_bits
):
    expected = []
    for doc_id, text in corpora.collect_texts_by_id(corpora.EDGE_CASE_DOCS).items():
        group = [
            doc.doc_id for doc in corpora.EDGE_CASE_DOCS if (doc.text or "") == text
        ]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append((doc_id, max(group), len(group), doc_id == max(group), digest))
    assert_rows_equal(find_exact_duplicates(awkward_docs, fingerprint_bits), expected)


def test_handles_skewed_duplicate_groups(spark):
    docs = spark.range(0, 9000, 1, 4).selectExpr(
        "id doc_id", "string(id * sign(id % 3)) text"
    )
    sizes = Counter(rows(find_exact_duplicates(docs), "group_size", "kept"))
    assert sizes == {(1, True): 6000, (3000, True): 1, (3000, False): 2999}


def test_handles_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).count() == 0
