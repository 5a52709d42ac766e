"""Test source mixing against hand-computed targets and check the proportions of every prefix."""

import random
from collections import Counter

import pytest

from revload.definitions import load_definition
from revload.llm import mixing, queries
from revload.llm.mixing import MixConfig, named_weights, repeating_weights
from tests.llm.corpora import run_sql, table
from tests.results import assert_same_rows, collect_sorted_rows

SCHEMA = "doc_id long, source string, text string"


def corpus(doc_counts_by_source):
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return [(n, source, "five words in each\ttext") for n, source in enumerate(sources)]


def sum_by_source(allocations, column):
    totals = Counter()
    for row in allocations:
        totals[row.source] += row[column]
    return totals


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are Z 1, a 2, é 3 and null 1. Of the 600-word budget, é is capped
    # at 30. Redistribution pushes a over its cap of 240, so Z and null split the remaining 330.
    docs = table(spark, corpus({"a": 16, None: 22, "é": 2, "Z": 80}), SCHEMA)
    allocations = mixing.allocate_budget(
        docs, MixConfig(repeating_weights(1, 2, 3))
    ).collect()
    expected = {"Z": 165, "a": 240, "é": 30, None: 165}
    assert {row.source: row.target for row in allocations} == pytest.approx(expected)
    assert sum_by_source(allocations, "taken") == expected
    copies = {(row.source, row.copies) for row in allocations}
    assert copies == {("Z", 0), ("Z", 1), ("a", 3), ("é", 3), (None, 1), (None, 2)}


def test_every_prefix_preserves_source_proportions(spark):
    docs = table(spark, corpus({"web": 300, "books": 40, "spam": 20}), SCHEMA)
    config = MixConfig(named_weights({"web": 1, "books": 2}), budget_share=0.25)
    mixed_rows = mixing.mix(docs, config).collect()
    assert len(mixed_rows) == 90
    for end in range(1, 91):
        source_counts = Counter(row.source for row in mixed_rows[:end])
        assert abs(source_counts["web"] - end / 3) <= 1 and not source_counts["spam"]
    copies = {
        row.doc_id: row.copies
        for row in mixing.allocate_budget(docs, config).collect()
        if row.copies
    }
    assert Counter(row.doc_id for row in mixed_rows) == copies


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark):
    rng = random.Random(8)
    rows = [(n % 190, rng.choice("aab"), "w " * rng.randrange(9)) for n in range(200)]
    rows += [(None, "a", "no id"), (None, "a", "no id")]
    docs = table(spark, rows, SCHEMA)
    config = MixConfig(repeating_weights(1, 2))
    baseline = collect_sorted_rows(mixing.allocate_budget(docs, config))
    assert baseline == collect_sorted_rows(
        mixing.allocate_budget(table(spark, rows[::-1], SCHEMA, partitions=5), config)
    )
    assert baseline != collect_sorted_rows(
        mixing.allocate_budget(docs, MixConfig(config.weights, seed=1))
    )


def test_oversized_budget_is_capped_at_epoch_limit(spark):
    config = MixConfig(repeating_weights(1, 5), budget_share=9, epochs=2)
    allocations = mixing.allocate_budget(
        table(spark, corpus({"a": 3, "b": 1}), SCHEMA), config
    ).collect()
    assert {(row.target, row.copies) for row in allocations} == {(30, 2), (10, 2)}


def test_query_allocates_within_one_document_of_each_target(spark, books):
    result_df = queries.source_mix(spark, books["medium"])
    expected_sizes = run_sql(books["medium"], load_definition("source_sizes"))
    assert_same_rows(result_df.select("doc_id", "size", "source_size"), expected_sizes)
    allocations = result_df.collect()
    totals = sum_by_source(allocations, "taken")
    targets = {row.source: row.target for row in allocations}
    assert sum(targets.values()) == pytest.approx(
        sum_by_source(allocations, "size").total()
    )
    for source, target in targets.items():
        assert abs(totals[source] - target) <= max(
            r.size for r in allocations if r.source == source
        )
    assert all(row.taken <= 3 * row.size for row in allocations)
