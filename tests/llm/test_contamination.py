import hashlib
import random
import re

from pyspark.sql import functions as F

from orderstar.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_brute_force(doc, items):
    own, hit, found = words(doc), set(), set()
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        windows = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
        for k in range(len(own) - n + 1):
            if tuple(own[k : k + n]) in windows:
                hit |= set(range(k, k + n))
                found.add("" if item is None else str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_hits_equal_a_search_of_every_window(spark, texts):
    rng = random.Random(4)  # few different words, so that windows overlap, repeat and nearly match

    def line(n):
        return " ".join(rng.choice(["ab", "Cd", "É", "é", "x1", "yz"]) for _ in range(n))

    items = [(i, line(rng.choice([1, 2, 3, 5, 9, 10, 11, 14]))) for i in range(3, 30)] + [(1, None), (2, "?!"), (None, "Null id item"), (7, line(12))]
    docs = [(i, line(rng.randrange(60))) for i in range(60)] + [(3, None), (3, ""), (None, "a null, ID item: null id item")]
    docs += [(100 + i, f"{line(4)} {t}, {line(3)}") for i, (_, t) in enumerate(items)] + docs[:2] + [(999, "long " * 30000 + "null id item")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in contamination.report(texts(*docs), table).collect()]
    assert sorted(got, key=str) == sorted(((i, *by_brute_force(t, items)) for i, t in docs), key=str)
    kept = contamination.keep_clean(texts(*docs), table)
    assert kept.count() == sum(not r[-1] for r in got)


def test_empty_tables(spark, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.report(texts((1, "a b c")), none).first().contaminated is False
    assert contamination.report(texts(), none).count() == 0


def test_the_filter_grows_with_the_benchmark(spark, texts):
    items = spark.createDataFrame([(i, " ".join(f"b{i}x{k}" for k in range(1000))) for i in range(100)], "item_id long, text string")
    tokens = contamination.window_tokens(contamination.item_windows(items, 10)).select("token", "length").distinct()
    n_tokens = tokens.count()
    assert n_tokens == 100 * 998
    docs = texts(*((i, " ".join(f"d{i}x{k}" for k in range(500))) for i in range(40))).select(F.split("text", " ").alias("words"))
    passed = docs.select(F.sum(F.size(contamination.found_tokens("words", tokens)))).first()[0]
    assert passed < 0.1 * 40 * 498
    assert contamination.bitmap_size(10**6) * 64 > 10 * 10**6


def test_a_large_benchmark_is_found_whole(spark, texts):
    items = [(i, " ".join(f"b{i}x{k}" for k in range(400))) for i in range(60)]
    docs = [(i, f"own words {i} " + " ".join(t.split()[i : i + 12]) + " and more") for i, t in items] + [(100, "no such words " * 20)]
    got = contamination.report(texts(*docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_hit, r.n_items) for r in got} == {i: (12, 1) for i, _ in items} | {100: (0, 0)}
