"""Benchmark passages in documents, by a prefix-filtered join on word shingles.

A window is WINDOW consecutive words of a benchmark item, or all of a shorter item's words.  A
document that holds a window holds each of its shingles, so one of them is enough to find it: the
one that is rarest in the corpus.  These shingles are joined with the same shingles of documents;
a hit also tells where the window would begin.  Hits whose window would leave the document are
dropped, and the rest are compared word by word.

Before the join, a bitmap drops most positions of documents that cannot match, so document words
are never shuffled.  It grows with the number of benchmark shingles, up to 2 MB; beyond a million
shingles it lets more positions through, which costs time but no hit.  Only built-in functions run on the documents.

Defined cases: null and empty texts have no words and no hits; items without words are ignored; a
null item id reads as an empty string; repeated rows are judged each; empty tables give no hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.tables import written
from orderstar.llm.words import alphanumeric_words

WINDOW = 10
SHINGLE = 3
LEAST_LONGS, MOST_LONGS = 1 << 12, 1 << 18  # of the bitmap
TOKENS_A_LONG = 4


def shingle(words: str, i: Column, length: int) -> Column:
    """Hash of the ``length`` words from place ``i`` on."""
    return F.xxhash64(*(F.get(words, i + k) for k in range(length)), F.lit(length))


def shingles(words: str, length: int) -> Column:
    """(token, at) for every place at which ``length`` words begin."""
    places = F.transform(words, lambda w, i: F.struct(shingle(words, i, length).alias("token"), i.alias("at")))
    return F.slice(places, 1, F.greatest(F.size(words) - length + 1, F.lit(0)))


def bitmap_size(n_tokens: int) -> int:
    """Longs in the bitmap of so many tokens, a power of two."""
    wanted = 1 << (n_tokens // TOKENS_A_LONG).bit_length()
    return min(max(wanted, LEAST_LONGS), MOST_LONGS)


def place(token: Column, longs: int) -> tuple[Column, Column]:
    """The long of a bitmap of ``longs`` that a token falls in, and its bit there."""
    return token.bitwiseAND(longs - 1).cast("int"), F.shiftright(token, 40).bitwiseAND(63).cast("int")


def bitmap(tokens: DataFrame, longs: int) -> Column:
    """An array of ``longs`` longs in which each ``token`` has set its bit."""
    at, bit = place(F.col("token"), longs)
    own = tokens.select(at.alias("at"), bit.alias("bit")).withColumn("bits", F.expr("shiftleft(1L, bit)"))
    filled = dict.fromkeys(range(longs), 0) | {r.at: r.bits for r in own.groupBy("at").agg(F.bit_or("bits").alias("bits")).collect()}
    return F.split(F.lit(",".join(map(str, filled.values()))), ",").cast("array<bigint>")


def found_tokens(words: str, tokens: DataFrame) -> Column:
    """(token, at) for a document's shingles that the tokens' bitmap lets through; no shingle in ``tokens`` is lost.

    Documents are shingled once for each shingle length, of which there are SHINGLE at most.
    """
    count = {r.length: r.n for r in tokens.groupBy("length").agg(F.count_distinct("token").alias("n")).collect()}
    longs = bitmap_size(sum(count.values()))
    bits = bitmap(tokens, longs)

    def passes(token: Column) -> Column:
        at, bit = place(token["token"], longs)
        return F.getbit(F.get(bits, at), bit) == 1

    empty = F.array().cast("array<struct<token:bigint,at:int>>")
    return F.concat(empty, *(F.filter(shingles(words, n), passes) for n in sorted(count)))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, words) for each window of each item."""
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), alphanumeric_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = rows.where(F.size("words") > 0).withColumn("start", F.explode(starts))
    return cut.select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("words")).distinct()


def window_tokens(windows: DataFrame) -> DataFrame:
    """Every window with each of its shingles and their offsets; a window of fewer words is one shingle."""
    found = F.lit(None)
    for n in range(1, SHINGLE + 1):
        found = F.when(F.size("words") >= n, shingles("words", n)).otherwise(found)
    length = F.least(F.size("words"), F.lit(SHINGLE)).alias("length")
    return windows.select("item_id", "words", length, F.inline(found).alias("token", "offset"))


def rarest_tokens(tokens: DataFrame, docs: DataFrame) -> DataFrame:
    """Each window with the one token that the documents hold least often; the first of equals."""
    # explode() would have Spark test for empty arrays first, and split the text again for every word to do so.
    held = docs.select(F.explode_outer(found_tokens("words", tokens)["token"]).alias("token"))
    counted = held.groupBy("token").agg(F.count("*").alias("n"))
    ranked = tokens.join(counted, "token", "left").groupBy("item_id", "words", "length")
    return ranked.agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "token")).alias("t")).select("item_id", "words", "length", "t.offset", "t.token")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_key, n_words, spans, items) for each row of ``docs``.

    ``spans`` holds the places (start, end) of all windows found, ``items`` their items' ids as text.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), alphanumeric_words(F.col(text_col)).alias("words"))
    wanted = written(rarest_tokens(window_tokens(item_windows(items, window)), texts), "windows")
    reach = window - 1
    near = F.transform(
        found_tokens("words", wanted),
        lambda t: F.struct(t["token"].alias("token"), t["at"].alias("at"), F.slice("words", F.greatest(t["at"] - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("around")),
    )
    rows = texts.select("doc_id", "text_key", F.size("words").alias("n_words"), near.alias("near"))
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "candidates")
    start = F.col("at") - F.col("offset")
    pairs = rows.select("row", "n_words", F.inline("near")).join(wanted, "token")
    inside = pairs.where((start >= 0) & (start + F.size("words") <= F.col("n_words")))
    same = inside.where(F.slice("around", start - F.greatest(F.col("at") - reach, F.lit(0)) + 1, F.size("words")) == F.col("words"))
    span = F.struct(start.alias("start"), (start + F.size("words")).alias("end"))
    found = same.groupBy("row").agg(F.sort_array(F.collect_set(span)).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items"))
    return rows.drop("near").join(found, "row", "left").drop("row")


def covered(spans: str) -> Column:
    """Number of words in the union of sorted spans; null has none."""
    begin = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))

    def add(total: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], total["reach"]), F.lit(0))
        return F.struct((total["n"] + new).alias("n"), F.greatest(span["end"], total["reach"]).alias("reach"))

    return F.coalesce(F.aggregate(spans, begin, add, lambda total: total["n"]), F.lit(0).cast("long"))


def report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words and benchmark items found in each document."""
    n_hit = covered("spans")
    return contamination(docs, items).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def keep_clean(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a window of any item."""
    found = contamination(docs, items, id_col=id_col, text_col=text_col).where("spans is not null")
    found = found.select(F.col("doc_id").alias("_hit_id"), F.col("text_key").alias("_hit_key"))
    return docs.join(found, F.col(id_col).eqNullSafe(F.col("_hit_id")) & (F.xxhash64(text_col) == F.col("_hit_key")), "left_anti")
