"""Tests for removing boilerplate lines that appear on many sites."""

import string
from collections import defaultdict

from tests.llm import corpora
from tests.llm.corpora import Doc
from tests.support import assert_rows_equal, rows
from wardcast.llm import jobs
from wardcast.llm.line_dedup import BoilerplateRemover


def reference_line_dedup(docs, min_sites):
    docs, sites_by_line = [doc for doc in docs if doc.doc_id is not None], defaultdict(
        set
    )
    for doc in docs:
        for line in (doc.text or "").split("\n"):
            sites_by_line[line.strip(string.whitespace)] |= {doc.source} - {None}
    sites_by_line[""].clear()
    for doc in docs:
        lines = (doc.text or "").split("\n")
        content_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(string.whitespace)]) < min_sites
        ]
        yield doc.doc_id, "\n".join(content_lines), len(lines), len(lines) - len(
            content_lines
        )


def test_job_matches_reference_line_dedup(spark, medium_data):
    expected = list(reference_line_dedup(corpora.stored(medium_data), 10))
    assert any(n_removed for *_, n_removed in expected)
    assert_rows_equal(jobs.without_boilerplate(spark, medium_data), expected)


def test_site_counts_near_threshold_are_exact(spark):
    site_counts = [5, *range(90, 111), 400]
    docs = [
        Doc(
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            source=f"site{site}",
        )
        for site in range(400)
    ]
    low_precision_remover = BoilerplateRemover(min_sites=100, precision=7)
    assert_rows_equal(
        low_precision_remover.clean(corpora.table(spark, docs)),
        reference_line_dedup(docs, 100),
    )


def test_counts_distinct_sites_not_pages(spark, nothing_is_small):
    docs = [Doc(n, f"our footer\n\n page {n}\n \tshare this\r\n") for n in range(30)]
    docs += [
        Doc(30, "share this\n" * 20_000, source=""),
        Doc(31, "our footer", source=None),
    ]
    expected = list(reference_line_dedup(docs, 2))
    assert expected[0] == (0, "our footer\n\n page 0\n", 5, 1)
    assert_rows_equal(
        BoilerplateRemover(min_sites=2).clean(corpora.table(spark, docs)), expected
    )


def test_skew_join_splits_hot_line_hash_partition(spark, shuffle_joins):
    text_expr = r"concat(repeat('accept cookies\n', 8), 'page ', id div 2) text"
    docs = spark.range(0, 4000, 1, 4).selectExpr(
        "id doc_id", text_expr, "string(id) source"
    )
    assert set(rows(BoilerplateRemover(min_sites=3).clean(docs), "n_removed")) == {(8,)}
    assert [was_split for key, was_split in shuffle_joins if key == "line_hash"] == [
        True,
        True,
    ]


def test_handles_edge_case_rows(awkward_docs):
    assert_rows_equal(
        BoilerplateRemover(min_sites=1).clean(awkward_docs),
        reference_line_dedup(corpora.EDGE_CASE_DOCS, 1),
    )


def test_handles_empty_input(no_docs):
    assert BoilerplateRemover().clean(no_docs).count() == 0
