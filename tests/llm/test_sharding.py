"""Test prefix sums against a Python reference, and shard balance and ordering."""

from itertools import accumulate
from random import Random

import pytest

from starloom.llm.prefix_sums import with_prefix_sums
from starloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import as_multiset, edge_case_rows, generate_text, table


def test_prefix_sums_accumulate_across_partitions(spark, many_partitions):
    input_df = spark.range(1000).selectExpr(
        "id * 37 % 1000 AS place", "id * 37 % 1000 % 7 AS value"
    )
    values = [position % 7 for position in range(1000)]
    expected = zip(range(1000), values, range(1000), accumulate(values, initial=0))
    assert as_multiset(with_prefix_sums(input_df, ["place"], "value")) == as_multiset(
        expected
    )


def test_shards_are_balanced_when_a_third_of_rows_share_one_text(
    spark, many_partitions, any_size
):
    rng = Random(11)
    hot_text = generate_text(rng, 40)
    paired_texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(300)]
    rows = [*enumerate(paired_texts * 2 + [hot_text] * 300), *edge_case_rows(300)]
    assignments = assign_shards(table(spark, rows), 5).collect()
    sizes = [len((row[1] or "").encode()) + 1 for row in rows]
    assert as_multiset((row.doc_id, row.size) for row in assignments) == as_multiset(
        zip((row[0] for row in rows), sizes)
    )
    for shard in range(5):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 5) <= max(sizes)
    text_shard_pairs = {
        (row.payload.text, row.shard)
        for row in assignments
        if row.payload.text != hot_text
    }
    assert len(text_shard_pairs) == len({text for text, _ in text_shard_pairs})


@pytest.mark.parametrize(
    ("slack", "sizes"), [(0.49, [40, 40, 40]), (0.51, [30, 60, 30])]
)
def test_group_is_split_only_when_no_group_boundary_is_within_slack(
    spark, slack, sizes
):
    # Both split points fall 10 rows (a quarter of a shard) inside a group of 30 duplicates.
    assignments_df = assign_shards(
        table(spark, list(enumerate("abcd" * 30))), 3, slack=slack
    )
    assert [
        count
        for _, count in sorted(as_multiset(assignments_df.select("shard")).items())
    ] == sizes


def test_shard_assignments_match_reference_split_points(spark):
    rng, num_shards = Random(12), 17
    texts = [
        text
        for _ in range(60)
        for text in [generate_text(rng, rng.randint(1, 9))] * rng.choice([1, 2, 9, 40])
    ]
    assignments = (
        assign_shards(table(spark, list(enumerate(texts))), num_shards, slack=0.3)
        .orderBy("shard", "slot")
        .collect()
    )
    *start_offsets, total_size = accumulate(
        (row.size for row in assignments), initial=0
    )
    ordered_texts = [row.payload.text for row in assignments]
    group_boundaries = [
        start_offsets[i]
        for i, text in enumerate(ordered_texts)
        if not i or text != ordered_texts[i - 1]
    ] + [total_size]
    assert len(group_boundaries) == len(set(texts)) + 1

    split_points = []
    for target in (total_size * shard / num_shards for shard in range(1, num_shards)):
        nearest = min(group_boundaries, key=lambda boundary: abs(boundary - target))
        split_points.append(
            nearest
            if abs(nearest - target) < 0.3 * total_size / num_shards / 2
            else target
        )
    assert 0 < len(set(split_points) & set(group_boundaries)) < len(split_points)
    expected = [
        sum(point <= start + row.size / 2 for point in split_points)
        for row, start in zip(assignments, start_offsets)
    ]
    assert [row.shard for row in assignments] == expected


def test_written_shards_preserve_all_rows_and_columns(spark, tmp_path):
    docs = table(spark, edge_case_rows())
    write_shards(docs, 40, str(tmp_path / "shards"))
    assert as_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select("document.*")
    ) == as_multiset(docs)
