import os
import zlib

import numpy as np

from orderstar.llm import sharding


def one_by_one(key, shards):
    place, target = -1, 0
    while target < shards:
        place = target
        key = (key * 2862933555777941757 + 1) % 2**64
        target = int((place + 1) * (2**31 / ((key >> 33) + 1)))
    return place


def test_appending_a_shard_moves_keys_only_into_it():
    keys = np.random.default_rng(2).integers(0, 2**63, 20000).astype(np.uint64)
    old, new = sharding.jump(keys, 40), sharding.jump(keys, 41)
    assert old[:300].tolist() == [one_by_one(int(k), 40) for k in keys[:300]]
    moved = old != new
    assert set(new[moved]) == {40}
    assert 0.7 < moved.mean() * 41 < 1.3
    assert np.bincount(old, minlength=40).min() > 350


def test_layout_counts_every_row_once(texts):
    rows = [(i % 50, f"text {i}") for i in range(400)] + [(None, None), (None, "é")]
    got = sharding.shard_layout(texts(*rows).repartition(5)).collect()
    by_shard = {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert len({(r.doc_id, r.shard) for r in got}) == 51
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in got), key=str) == sorted(((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows), key=str)
    assert sharding.shard_layout(texts()).count() == 0


def test_written_shards_hold_the_rows(spark, texts, scratch_dir):
    sharding.write_shards(texts((1, "a"), (2, "b")), f"{scratch_dir}/shards", 4)
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == 2
    assert all(n.startswith(("shard=", "_", ".")) for n in os.listdir(f"{scratch_dir}/shards"))
