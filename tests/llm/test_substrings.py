import hashlib
import os
import random
import time

import numpy as np
from pyspark.sql import functions as F

from orderstar.llm import substrings
from orderstar.llm.tables import written


def by_brute_force(docs):
    first = {}
    for i, t in docs:
        b, key = (t or "").encode(), float("inf") if i is None else i
        for k in range(len(b) - 49):
            w = b[k : k + 50]
            first[w] = min(first.get(w, key), key)
    for i, t in docs:
        b, key = (t or "").encode(), float("inf") if i is None else i
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 49):
            if first[b[k : k + 50]] < key:
                gone[k : k + 50] = True
        kept = bytes(c for c, g in zip(b, gone, strict=False) if not g)
        yield i, len(b), int(gone.sum()), int((gone & ~np.roll(gone, 1)).sum()), hashlib.sha256(kept).hexdigest()


def made_up_documents():
    rng = random.Random(6)

    def prose(n):
        return "".join(rng.choice("abcdé  🙂") for _ in range(n))

    shared = [prose(n) for n in (44, 50, 51, 90, 400)] + ["a" * 70, "ab" * 60]
    docs = [(i, prose(rng.randrange(80)) + "".join(rng.choice(shared) + prose(rng.randrange(30)) for _ in range(rng.randrange(4)))) for i in range(120)]
    return docs + [docs[3], (3, docs[5][1]), (500, None), (501, ""), (502, "a" * 49), (None, shared[4]), (None, shared[3] + "x"), (40, shared[4] * 3)]


def test_removal_equals_a_search_of_every_window(texts):
    docs = made_up_documents()
    got = [tuple(r) for r in substrings.report(texts(*docs).repartition(3)).collect()]
    assert sorted(got, key=str) == sorted(by_brute_force(docs), key=str)
    assert substrings.report(texts()).count() == 0


def test_long_texts_are_cut_at_no_loss(monkeypatch):
    data = np.random.default_rng(1).integers(97, 101, 3000).astype(np.uint8).tobytes()
    whole = {(int(s) + k, int(h)) for _, _, start, _, n, hashes in substrings.segments([data]) for s, c, h in zip(start, n, hashes, strict=True) for k in range(c)}
    monkeypatch.setattr(substrings, "PIECE", 100)
    parts = {(int(s) + k, int(h)) for _, _, start, _, n, hashes in substrings.segments([data]) for s, c, h in zip(start, n, hashes, strict=True) for k in range(c)}
    assert whole == parts and len(whole) == 2951


def test_sampled_places_have_a_common_distance():
    for i in range(13):
        for j in range(13):
            assert {(s - i) % 13 for s in substrings.SAMPLED} & {(s - j) % 13 for s in substrings.SAMPLED}


def test_texts_keep_whole_characters(texts):
    passage = "é" * 30
    rows = substrings.keep_first_copies(texts((1, passage), (2, "x" + passage + "y"))).collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in rows} == {1: (passage, 30), 2: ("xy", 2)}


def test_texts_pass_through_python_once(texts):
    passage = "é" * 30
    rows = substrings.keep_first_copies(texts((1, passage), (2, "x" + passage + "y")))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_other_columns_stay_whatever_their_names(texts):
    passage = "é" * 30
    odd = texts((1, passage), (2, "x" + passage + "y")).selectExpr("doc_id id", "text body", "'own' kept_bytes", "7 n_spans", "'own' key", "'own' row", "'own' doc_id")
    rows = substrings.keep_first_copies(odd, "id", "body").collect()
    assert sorted(map(tuple, rows)) == [(1, passage, "own", 7, "own", "own", "own"), (2, "xy", "own", 7, "own", "own", "own")]
    cut = substrings.without_repeats(odd, "id", "body")
    assert cut.columns == ["id", "body", "key", "row", "doc_id", "kept_bytes", "n_spans"]
    assert sorted((r.id, bytes(r.kept_bytes), r.n_spans) for r in cut.collect()) == [(1, passage.encode(), 0), (2, b"xy", 1)]


def test_parts_of_the_bitmap_follow_the_size_of_the_corpus(texts, monkeypatch):
    docs = texts(*made_up_documents()).repartition(3)
    few, crowded, total = substrings.repeated_hashes(docs)
    monkeypatch.setattr(substrings, "PART_BYTES", 8)
    many, also_crowded, same_total = substrings.repeated_hashes(docs)
    assert few.any() and (few == many).all() and (crowded == also_crowded).all() and total == same_total


def test_a_short_passage_of_many_documents_is_spread_over_buckets(texts, monkeypatch):
    rng = random.Random(7)
    passage = "all rights reserved by the owners of this site"

    def around(n):
        return "".join(rng.choice("abcdefgh") for _ in range(n)) + "".join(rng.choice("xy") for _ in range(8))

    docs = [(i, around(20) + passage + around(20)[::-1]) for i in range(12000)]
    sort_bucket = substrings.sorted_bucket

    def sort_small_bucket(rows):
        windows = sum(int((np.frombuffer(sizes, "<i8") - 49).sum()) for sizes in rows["sizes"])
        assert windows < 100_000, windows
        return sort_bucket(rows)

    monkeypatch.setattr(substrings, "sorted_bucket", sort_small_bucket)
    got = [tuple(r) for r in substrings.report(texts(*docs).repartition(3)).collect()]
    expected = list(by_brute_force(docs))
    assert sorted(got) == sorted(expected)
    assert sum(removed > 0 for _, _, removed, _, _ in expected) > 1000


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f for f in files.mkString("\n").splitlines() if "shuffle_" in f}

    before = shuffled()
    made = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    assert len(written(made, "counts").collect()) == 10
    made_files = {f for f in shuffled() - before if f.endswith(".data")}
    for _ in range(100):  # they are deleted in the background
        if not any(map(os.path.exists, made_files)):
            return
        time.sleep(0.1)
    raise AssertionError(made_files)


def test_windows_have_the_same_hash_wherever_they_stand():
    data = np.random.default_rng(1).integers(97, 100, 2 * substrings.BLOCK + 200).astype(np.uint8)
    hashes = substrings.smallest_hashes(data)
    assert len(hashes) == len(data) - substrings.LENGTH + 1
    for at in [*range(0, len(hashes), 997), *range(substrings.BLOCK - 60, substrings.BLOCK + 60), len(hashes) - 1]:
        assert substrings.smallest_hashes(data[at : at + substrings.LENGTH]).tolist() == [hashes[at]]


def test_segments_cover_each_window_of_each_text_once():
    texts = [b"", b"a" * 49, b"b" * 50, b"cd" * 40, bytes(range(32, 127)) * 3]
    found = [s for _, *s in substrings.segments(texts)]
    windows = [(t, w) for text, start, _, count, _ in found for t, s, n in zip(text, start, count, strict=True) for w in range(s, s + n)]
    assert sorted(windows) == [(i, w) for i, t in enumerate(texts) for w in range(len(t) - substrings.LENGTH + 1)]
