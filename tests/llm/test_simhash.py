import random

import numpy as np
import xxhash

from orderstar.llm import simhash
from orderstar.llm.components import connected_components


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in ("a b c", "b c É", "c É a")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint("A b\tC  É a") == want
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", seed=42)
    assert simhash.fingerprint(" \n") == simhash.fingerprint(None) == 0


def test_every_pair_within_the_radius_shares_a_bucket():
    rng = random.Random(3)
    for radius in (1, 2, 3, 4):
        masks = [m % 2**64 for m in simhash.covering_masks(radius)]
        for _ in range(2000):
            differing = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(differing & m == 0 for m in masks)


def test_large_buckets_are_linked_across_their_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)
    rng = random.Random(5)
    centres = [rng.getrandbits(62) for _ in range(3)]
    values = sorted({c ^ 1 << rng.randrange(62) ^ 1 << rng.randrange(62) for c in centres for _ in range(120)} | {7})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"), 3)
    got = dict(map(tuple, connected_components(links).collect()))
    fps = np.array(values)
    near = np.bitwise_count((fps[:, None] ^ fps).view(np.uint64)) <= 3
    root = np.arange(len(fps))
    while (new := np.where(near, root, len(fps)).min(axis=1)).tolist() != root.tolist():
        root = new
    assert {v: got.get(v, v) for v in values} == {v: values[r] for v, r in zip(values, root, strict=True)}


def test_chains_are_followed_to_their_smallest_member(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 60), (100, 90), (90, 60), (5, 5), (70, 70)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(41)] + [(60, 60), (90, 60), (100, 60)]


def test_groups_and_kept_rows(texts):
    base = " ".join(f"w{i}" for i in range(400))
    docs = texts((9, base), (4, base), (4, base), (7, base + " more"), (5, "something else entirely here"), (6, None), (8, ""), (None, "x y z w"))
    got = {(r.doc_id, r.component_id) for r in simhash.groups(docs).collect()}
    assert got == {(9, 4), (4, 4), (7, 4), (5, 5), (6, 6), (8, 6), (None, None)}
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [4, 5, 6, None]
    assert simhash.groups(texts()).count() == 0
