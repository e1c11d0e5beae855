import random
import re
from collections import Counter

from pyspark.sql import functions as F

from orderstar.llm import boilerplate, licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def notices(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in found]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found}))


def test_base_phrases_equal_a_search_of_every_place(texts):
    rng = random.Random(8)
    parts = ["GNU", "general", "public", "License,", "apache", "CC", "BY-", "MİT", "mit", "license", "é", "\n"]
    docs = [(i, " ".join(rng.choice(parts) for _ in range(rng.randrange(40)))) for i in range(150)]
    docs += [(200, None), (200, None), (201, ""), (202, "Licensed under CC BY-NC 4.0."), (203, "word " * 50000 + "MIT License"), (None, "GNU General Public License, version 3.")]
    got = licences.licence_notices(texts(*docs)).collect()
    assert sorted(((r.doc_id, *r[1:6]) for r in got), key=str) == sorted(((i, *notices(t)) for i, t in docs), key=str)
    assert {r.doc_id: r.labels for r in got if r.doc_id is None or r.doc_id > 201} == {202: "cc-by,cc-by-nc", 203: "mit", None: "gpl,gpl-3.0"}
    assert all(0 <= r.score <= 1 and (r.score > 0) == (r.labels != "") for r in got)
    assert licences.licence_notices(texts()).count() == 0


def test_a_longer_notice_may_differ_after_its_phrase(texts):
    text = "Permission is hereby granted, free of charge, to any PERSON getting a copy"
    row = licences.licence_notices(texts((1, text))).first()
    assert (row.labels, row.n_base) == ("mit", 0)
    assert 0.7 < row.score < 1


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_plain_counts(texts):
    rng = random.Random(9)
    docs = [(i, "".join(rng.choice(["a", "b#", "c|", " ", " ", "\n", "\t", "é🙂", "\xa0"]) for _ in range(rng.randrange(400)))) for i in range(150)]
    docs += [(3, None), (3, None), (4, ""), (None, " \n "), (5, " ".join(f"w{i}" for i in range(40000)))]
    got = boilerplate.quality_rules(texts(*docs)).collect()
    assert sorted(((r.doc_id, *r[1:7]) for r in got), key=str) == sorted(((i, *measures(t)) for i, t in docs), key=str)
    assert boilerplate.quality_rules(texts()).count() == 0


def test_documents_of_a_site_s_common_lines_are_depleted(texts):
    own = {i: " ".join(f"{chr(200 + i)}w{chr(300 + k)}" for k in range(60)) for i in range(60)}
    common = " ".join(f"menu{k}" for k in range(300))
    docs = [(i, f"{own[i]}\n  {common.upper() if i % 2 else common}") for i in range(30)] + [(i, own[i]) for i in range(30, 60)]
    docs += [(100 + i, own[59]) for i in range(40)]  # copies of one text are no boilerplate
    got = {r.doc_id: r.kept for r in boilerplate.quality_rules(texts(*docs)).collect()}
    assert got == {i: i >= 30 for i, _ in docs}


def test_a_line_is_common_by_the_number_of_texts_on_small_and_large_hosts(texts):
    def site(first, n_texts, n_common):
        own = [" ".join(f"{chr(200 + k)}{chr(300 + i)}" for k in range(60)) for i in range(n_texts)]
        return [(first + i, text + ("\n" + "menu " * 200 if i < n_common else "")) for i, text in enumerate(own)]

    small, large, few = site(0, 12, 7), site(1000, 900, 30), site(5000, 12, 6)
    hosts = [texts(*docs).withColumn("source", F.lit(name)) for name, docs in (("small", small), ("large", large), ("few", few))]
    got = boilerplate.quality_rules(hosts[0].union(hosts[1]).union(hosts[2])).where("share_left < 1").collect()
    assert {r.doc_id for r in got} == {*range(7), *range(1000, 1030)}


def test_common_lines_are_cut_out_of_the_texts(texts):
    docs = [(i, f"Menu {i}\n\nown {chr(300 + i)}\nmenu 0\n{chr(400 + i)} own\nFooter") for i in range(8)]
    docs += [docs[0], (8, "menu 1"), (9, None), (None, "Footer\nlast\n")]
    got = [(r.doc_id, r.kept_text) for r in boilerplate.quality_rules(texts(*docs)).collect()]
    left = [(i, f"\nown {chr(300 + i)}\n{chr(400 + i)} own") for i in (0, *range(8))]
    assert sorted(got, key=str) == sorted([*left, (8, ""), (9, None), (None, "last\n")], key=str)


def test_lines_are_compared_without_any_outer_white_space(texts):
    docs = [(i, f"{chr(300 + i)}\n{before}Footer{after}") for i, (before, after) in enumerate([("", ""), ("", "\r"), ("\t", ""), (" \t", "\r"), ("\f", " "), ("", "\x0b"), ("  ", "\t\r")])]
    got = {r.doc_id: r.kept_text for r in boilerplate.quality_rules(texts(*docs)).collect()}
    assert got == {i: chr(300 + i) for i in range(7)}


def test_a_line_of_very_many_texts_is_split_over_tasks(spark, texts):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        own = F.concat(F.lit("own "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij"))
        docs = spark.range(0, 20000, 1, 8).select(F.col("id").alias("doc_id"), F.concat(own, F.lit("\nall rights reserved")).alias("text"), F.lit("site").alias("source"))
        cut = boilerplate.without_common_lines(docs)
        rows = cut.collect()
        assert len(rows) == 20000 and not any("reserved" in r.kept_text for r in rows)
        assert "SortMergeJoin(skew=true)" in cut._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
