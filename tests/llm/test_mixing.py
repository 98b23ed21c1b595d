"""Tests for source mixing and the splitting tree that assigns blocks to shards."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force, corpora
from tests.llm.corpora import Doc, generate_text
from tests.support import physical_plan, rows
from wardcast.llm import jobs
from wardcast.llm.mixing import Mixer, assign_cyclic_weights
from wardcast.llm.splitting_tree import (
    assign_blocks_to_shards,
    sample_hypergeometric,
    feistel_permute,
)
from wardcast.session import get_parallelism, create_small_df

SKEWED_DOCS = [
    Doc(n, generate_text(n, 1 + n % 30), source="aaaaaaabbbbbbbcdddde"[n % 20])
    for n in range(200)
]


def assert_usage_matches_targets(usage_df, docs):
    docs = {doc.doc_id: doc for doc in docs if doc.doc_id is not None}
    sizes, sampled_words = Counter(), Counter()
    for doc in docs.values():
        sizes[doc.source] += len(brute_force.words(doc.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}, {}
    for _ in sorted_sources:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        scale = Fraction(sizes.total() - sum(capped.values()), uncapped_weight)
        capped |= {
            src: 3 * sizes[src]
            for src in sizes
            if weights[src] * scale > 3 * sizes[src]
        }
    targets = {source: capped.get(source, weights[source] * scale) for source in sizes}

    result = usage_df.collect()
    assert sorted(row.doc_id for row in result) == sorted(docs)
    for row in result:
        _, text, _, source = docs[row.doc_id]
        assert (row["size"], row.source_size) == (
            len(brute_force.words(text)),
            sizes[source],
        )
        assert row.target == pytest.approx(float(targets[source]))
        assert 0 <= row.taken <= 3 * row["size"]
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_job_meets_per_source_word_targets(spark, medium_data):
    assert_usage_matches_targets(
        jobs.source_mix(spark, medium_data), corpora.stored(medium_data)
    )


def test_handles_edge_case_rows_and_epoch_capped_sources(awkward_docs):
    mix = Mixer().plan(awkward_docs, assign_cyclic_weights(awkward_docs, (1, 2, 3)))
    assert_usage_matches_targets(mix.usage(), corpora.EDGE_CASE_DOCS)


def test_mix_is_independent_of_partitioning(spark):
    def plan_mix(n_partitions):
        docs = corpora.table(spark, SKEWED_DOCS, n_partitions)
        return Mixer(block_words=20, shard_blocks=16).plan(
            docs, assign_cyclic_weights(docs, (1, 2, 3))
        )

    mix = plan_mix(1)
    assert_usage_matches_targets(mix.usage(), SKEWED_DOCS)
    assert rows(mix.draws) == rows(plan_mix(3).draws)
    for key in (["shard", "position"], ["doc_id", "epoch"]):
        assert max(Counter(rows(mix.draws, *key)).values()) == 1


def test_excludes_sources_with_zero_or_missing_weight(spark):
    weight_rows = [("a", 0.0), ("c", 0.5), ("z", 9.0)]
    weights_df = create_small_df(spark, weight_rows, "source string, weight double")
    docs = corpora.table(spark, SKEWED_DOCS)
    draw_counts = Counter(
        rows(Mixer(max_epochs=2).plan(docs, weights_df).apply(docs), "doc_id")
    )
    assert draw_counts == {(doc.doc_id,): 2 for doc in SKEWED_DOCS if doc.source == "c"}


@pytest.fixture(scope="module")
def three_shards(spark):
    docs = corpora.table(spark, SKEWED_DOCS)
    return docs, Mixer(block_words=20, shard_blocks=64).plan(
        docs, assign_cyclic_weights(docs, (1, 2, 3))
    )


def assert_in_training_order(mixed_df, mix):
    texts_by_id = corpora.collect_texts_by_id(SKEWED_DOCS)
    draws = sorted(rows(mix.draws, "shard", "position", "doc_id"))
    assert {shard for shard, *_ in draws} == {0, 1, 2}
    actual = [
        (row.shard, row.position, row.doc_id, row.text) for row in mixed_df.collect()
    ]
    assert actual == [(*draw, texts_by_id[draw[-1]]) for draw in draws]


def test_single_shuffle_produces_ordered_balanced_partitions(spark, three_shards):
    docs, mix = three_shards
    mixed_df = mix.apply(docs)
    assert physical_plan(mixed_df).count("- Exchange ") == 1
    assert_in_training_order(mixed_df, mix)
    word_counts = [
        n for _, n in rows(mixed_df.groupBy(F.spark_partition_id()).sum("taken"))
    ]
    assert word_counts == pytest.approx(
        [np.mean(word_counts)] * get_parallelism(spark), rel=0.25, abs=100
    )


def test_deduplicates_input_rows_with_broadcast_disabled(
    three_shards, nothing_is_small
):
    docs, mix = three_shards
    assert_in_training_order(mix.apply(docs.union(docs.filter("doc_id < 50"))), mix)


def test_handles_empty_input(no_docs):
    mix = Mixer().plan(no_docs, assign_cyclic_weights(no_docs, (1, 2)))
    assert mix.usage().count() == 0 and mix.apply(no_docs).collect() == []


def test_deep_tree_assigns_each_block_once_to_balanced_shards(spark):
    quotas = [(1, 700, 700), (2, 100, 250), (3, 900, 51), (4, 5, 0)]
    quotas_df = create_small_df(
        spark, quotas, "source_no long, n_blocks long, quota long"
    )
    assignments = rows(assign_blocks_to_shards(quotas_df, shard_blocks=7, seed=1))
    assert sorted(row[2:] for row in assignments) == [
        (source, *divmod(draw, n_blocks))
        for source, n_blocks, n in quotas
        for draw in range(n)
    ]
    slots = defaultdict(list)
    for shard, slot, *_ in assignments:
        slots[shard].append(slot)
    assert slots == {shard: list(range(7)) for shard in range(143)}
    assert (
        320
        < sum(source == 1 for shard, _, source, *_ in assignments if shard < 71)
        < 380
    )


@pytest.mark.parametrize("scale", [1, 10**10])
def test_samples_match_hypergeometric_mean_and_variance(scale):
    rng = np.random.default_rng(0)
    counts = np.array([10, 30, 0, 60]) * scale
    samples = np.array(
        [sample_hypergeometric(rng, counts, 40 * scale) for _ in range(3000)]
    )
    proportions = counts / counts.sum()
    total = 100 * scale
    assert (samples.sum(axis=1) == 40 * scale).all() and (samples <= counts).all()
    assert samples.mean(axis=0) == pytest.approx(40 * scale * proportions, rel=0.03)
    variances = 40 * scale * proportions * (1 - proportions) * 0.6 * total / (total - 1)
    assert samples.var(axis=0) == pytest.approx(variances, rel=0.1)


@given(st.integers(1, 300), st.integers(0, 2**64 - 1))
def test_feistel_permutation_is_bijective(size, key):
    permuted = feistel_permute(
        np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
    )
    assert sorted(permuted) == list(range(size))
