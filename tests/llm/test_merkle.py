from hashlib import sha256

from pyspark.sql import functions as F

from orderstar.llm import merkle


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    """The top digest of a list, and each leaf's siblings before and after it, level by level."""
    nodes, paths = [(h, [i]) for i, h in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for at, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(h for h, _ in run[:at]), "".join(h for h, _ in run[at + 1 :])))
        nodes = [(hashed(*(h for h, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], paths


def expected(rows):
    """doc_id -> (leaf, subroot, root, proof), one row at a time."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0])):
        groups.setdefault(r[3], []).append((r[0], hashed(*(field(r[i]) for i in (0, 3, 2, 4, 1)))))
    tops = {s: tree([h for _, h in leaves]) for s, leaves in groups.items()}
    root, above = tree([top for top, _ in tops.values()])
    out = {}
    for (source, leaves), higher in zip(groups.items(), above, strict=True):
        top, paths = tops[source]
        for (i, h), path in zip(leaves, paths, strict=True):
            out[i] = (h, top, root, hashed(*(b + a for b, a in path + higher)))
    return out


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree int, place string"


def corpus(spark, sizes):
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            i = len(rows) * 7 % 997
            text = (None, "", "é\nb", "word\n" * 3000)[i % 4]
            rows.append((i, text, None if i % 5 == 0 else "en", source, None if i % 3 == 0 else len(text or ""), 1, "x"))
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(7)


def test_manifest_equals_one_built_row_by_row(spark):
    rows, docs = corpus(spark, {"hot": 200, None: 1, "": 3, "é": 28, "z": 10, "a": 9, "=": 2, "n4": 4, "n5": 27, "n6": 1})
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    got = {r.doc_id: r for r in merkle.manifest(docs).verify(changed).collect()}
    want = expected(rows)
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in got.items()} == want
    for i, text, *_ in rows:
        same = i % 2 == 1 or "\n" not in (text or "")
        assert got[i].verified == same == (got[i].folded_root == got[i].root)


def test_rows_that_one_side_lacks_are_not_verified(spark):
    _, docs = corpus(spark, {"a": 5})
    got = merkle.manifest(docs.where("doc_id <> 0")).verify(docs.where("doc_id <> 7")).collect()
    assert {r.doc_id: (r.verified, r.folded_root is None) for r in got} == {0: (False, True), 7: (False, True), 14: (True, False), 21: (True, False), 28: (True, False)}


def test_small_and_empty_tables(spark):
    rows, docs = corpus(spark, {"a": 1})
    (only,) = merkle.manifest(docs).verify(docs).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == hashed()
    assert merkle.manifest(docs.limit(0)).verify(docs.limit(0)).count() == 0
    repeated = docs.union(docs)
    assert [r.verified for r in merkle.manifest(repeated).verify(docs).collect()] == [True, True]
