import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import product
from struct import pack

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts, collect_by_id
from tests.support import get_query_plan
from tillwatch.llm import jobs, sharding
from tillwatch.llm.sharding import assign_shards, write_shards


def make_documents(spark, n_rows: int):
    return spark.range(n_rows).selectExpr("id AS doc_id", "string(id % 3) AS text")


def check_contiguous_shard_loads(assigned_df) -> Counter:
    assignments = sorted(assigned_df.select("shard", "slot").collect())
    loads = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    return loads


def spark_hash(*fields: bytes) -> int:
    """Return the signed XXH64 hash of the fields, chained across columns as in Spark."""
    digest = 42
    for field in fields:
        digest = xxhash.xxh64_intdigest(field, digest)
    return digest - (digest >> 63 << 64)


def reference_shard_assignments(
    rows: list[dict], key: str, capacities: list[int], virtual_nodes: int
) -> dict[int, tuple[int, int]]:
    """Assign shards by traversing the hash ring row by row. An oversubscribed shard accepts the same fraction of each arc's rows."""
    nodes = product(range(len(capacities)), range(1, virtual_nodes + 1))
    ring_positions, owners = zip(
        *sorted(
            (spark_hash(pack("<q", shard), pack("<i", node)), shard)
            for shard, node in nodes
        )
    )
    pending, shards = [], [[] for _ in capacities]
    for row in rows:
        fields = {"doc_id": pack("<q", row["doc_id"]), "text": row["text"].encode()}
        ring_index = bisect_left(ring_positions, spark_hash(fields[key])) % len(
            ring_positions
        )
        pending.append((ring_index, spark_hash(*fields.values()), row["doc_id"]))
    while pending:
        queues = defaultdict(list)
        for row in sorted(pending):
            probe_order = owners[row[0] :] + owners[: row[0]]
            queues[
                next(
                    shard
                    for shard in probe_order
                    if len(shards[shard]) < capacities[shard]
                )
            ].append(row)
        pending = []
        for shard, queue in queues.items():
            while queue:
                arc_rows = [row for row in queue if row[0] == queue[0][0]]
                n_accepted = (
                    len(arc_rows)
                    * (capacities[shard] - len(shards[shard]))
                    // len(queue)
                )
                shards[shard] += arc_rows[:n_accepted]
                pending += arc_rows[n_accepted:]
                queue = queue[len(arc_rows) :]
    return {
        row[2]: (shard, slot)
        for shard, shard_rows in enumerate(shards)
        for slot, row in enumerate(shard_rows)
    }


@pytest.mark.parametrize(
    "key, slack, capacities",
    [
        ("doc_id", 0, [143] * 6 + [142]),
        ("doc_id", 0.1, [158] * 7),
        ("text", 0.1, [158] * 7),
    ],
)
def test_shards_and_slots_match_reference(spark, key, slack, capacities):
    docs_df = make_documents(spark, 1_000)
    assigned_df = assign_shards(docs_df, 7, key, slack=slack, virtual_nodes=3)
    assert collect_by_id(assigned_df, "shard", "slot") == reference_shard_assignments(
        docs_df.collect(), key, capacities, 3
    )


@pytest.mark.parametrize(
    "n_rows, key", [(5, "doc_id"), (5_003, "doc_id"), (5_003, "text")]
)
def test_shard_loads_differ_by_at_most_one_even_with_hot_keys(spark, n_rows, key):
    loads = check_contiguous_shard_loads(
        assign_shards(make_documents(spark, n_rows), 24, key)
    )
    assert loads.total() == n_rows
    assert {loads[shard] for shard in range(24)} == {n_rows // 24, n_rows // 24 + 1}


def test_clockwise_probing_skips_only_full_shards(spark):
    assigned_df = assign_shards(
        make_documents(spark, 2_000), 8, slack=0.25, virtual_nodes=2
    )
    (ring_positions, owners), loads, n_skipped = (
        zip(*sharding._build_hash_ring(spark, 8, 2)),
        check_contiguous_shard_loads(assigned_df),
        0,
    )
    for position, shard in assigned_df.select(F.xxhash64("doc_id"), "shard").collect():
        ring_index = bisect_left(ring_positions, position)
        probe_order = owners[ring_index:] + owners[:ring_index]
        assert all(
            loads[skipped_shard] == 313
            for skipped_shard in probe_order[: probe_order.index(shard)]
        )
        n_skipped += probe_order.index(shard)
    assert n_skipped and min(loads.values()) < max(loads.values()) == 313


def test_adding_a_shard_moves_few_rows_and_repartitioning_moves_none(spark):
    docs_df = make_documents(spark, 24_000)
    before, after = (
        collect_by_id(assign_shards(docs_df, n_shards), "shard", "slot")
        for n_shards in (24, 25)
    )
    assert sum(before[doc_id][0] != after[doc_id][0] for doc_id in before) < 0.1 * len(
        before
    )
    assert (
        collect_by_id(
            assign_shards(docs_df.repartition(5, "text"), 24), "shard", "slot"
        )
        == before
    )


def test_write_shards_stores_rows_in_slot_order(spark, tmp_path):
    assigned_df = assign_shards(make_documents(spark, 300), 3)
    write_shards(assigned_df, f"{tmp_path}/shards", rows_per_file=40)
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_row_counts(stored_df, *assigned_df.columns) == collect_row_counts(
        assigned_df, "*"
    )
    slots_by_file = (
        stored_df.groupBy("_metadata.file_path").agg(F.collect_list("slot")).collect()
    )
    assert all(
        len(slots) <= 40 and slots == sorted(slots) for _, slots in slots_by_file
    )


def test_sharding_job_lists_every_document_without_python_udfs(spark, small_dir):
    manifest_df = jobs.shard_documents(spark, small_dir)
    texts = {
        doc_id: text.encode()
        for doc_id, text in collect_by_id(
            jobs.read(spark, small_dir, "documents"), "text"
        ).items()
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(manifest_df, "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert set(check_contiguous_shard_loads(manifest_df).values()) == {8, 9}
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|NestedLoop|SinglePartition",
        get_query_plan(manifest_df),
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="ring needs"):
        assign_shards(make_documents(spark, 1), 0)
