from collections import Counter, defaultdict

import numpy as np

from closebook.llm.sharding import assign_shards, place_by_dot_product, write_shards
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, encode_utf8


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return list(shards.values())


def test_dot_product_placement_aligns_load_with_capacity():
    capacity = np.array([[10.0, 9, 1], [10, 1, 9]])
    loads = np.array([[1.0, 0, 5], [1, 5, 0]])
    assert place_by_dot_product(loads, capacity).tolist() == [1, 0]


def test_bytes_tokens_and_rows_are_balanced_across_shards(spark):
    rows = [
        (i, generate_text(i, 3 + i % 50 + 900 * (i % 500 == 0))) for i in range(6_000)
    ]
    shards = group_by_shard(
        assign_shards(documents(spark, rows), 8, groups_per_lane=1_000).collect()
    )
    assert len(shards) == 8
    load_metrics = [
        lambda row: row.size,
        lambda row: len(row.text.split()),
        lambda row: 1,
    ]
    for metric, max_ratio in zip(load_metrics, [1.01, 1.03, 1.05]):
        totals = [sum(map(metric, shard_rows)) for shard_rows in shards]
        assert max(totals) <= max_ratio * min(totals)


def test_oversized_group_is_not_split_and_other_shards_are_balanced(spark):
    rows = [(i, generate_text("hot" if i % 3 == 0 else i, 20)) for i in range(900)]
    shards = group_by_shard(assign_shards(documents(spark, rows), 8).collect())
    *other_shards, hot_shard = sorted(shards, key=len)
    assert {row.text for row in hot_shard} == {generate_text("hot", 20)} and len(
        hot_shard
    ) == 300
    sizes = [sum(row.size for row in shard_rows) for shard_rows in other_shards]
    assert max(sizes) <= 1.03 * min(sizes)


def test_writes_all_edge_case_rows(spark, tmp_path):
    write_shards(documents(spark, make_edge_case_rows()), str(tmp_path / "shards"), 3)
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert len(group_by_shard(rows)) == 3
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert all(
        row.size == len(encode_utf8(row.text)) + 1 and row.row == "mine" for row in rows
    )
    assert len({(encode_utf8(row.text), row.shard) for row in rows}) == len(
        {encode_utf8(r.text) for r in rows}
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
