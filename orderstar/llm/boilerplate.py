"""Quality rules on single texts, and removal of lines that recur across a host's documents.

Lines are compared without case, digits and outer white space, by hash.  A line is boilerplate
where more than COMMON_TEXTS of a host's different texts hold it, however many texts the host has;
copies of one text count once.  Such lines are cut out of the texts.  A document that has less than
KEPT_SHARE of its characters left is depleted and rejected.

Only built-in functions run on the texts.  They are read twice: first for the hashes of their lines,
which are stored, then to cut out the common ones and to measure the texts.

Defined cases: null and empty texts have no words and fail the base rules; a null host is a host
of its own; repeated rows are judged each; a table without rows gives a table without rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.tables import written
from orderstar.llm.words import WHITE_SPACE, spaced_words

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of a text's words
WINDOW = 3
COMMON_TEXTS = 6
KEPT_SHARE = 0.3


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_starts(words: str) -> Column:
    """Places, in order, at which a window of words begins that the text holds more than once."""
    windows = F.transform(words, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    return F.sort_array(F.slice(windows, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))))


def repeated_words(found: str) -> Column:
    """Number of words in repeated windows, from the sorted ``repeated_starts``."""
    same = F.filter(found, lambda x, i: (F.get(found, i + 1)["hash"].eqNullSafe(x["hash"])) | (F.get(found, F.greatest(i - 1, F.lit(0)))["hash"] == x["hash"]) & (i > 0))
    return F.sort_array(F.transform(same, lambda x: x["at"]))


def span_words(starts: str) -> Column:
    """Number of words that the windows beginning at sorted ``starts`` cover."""
    gaps = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def compared(line: Column) -> Column:
    """What two lines must share to count as the same."""
    return F.lower(F.btrim(F.regexp_replace(line, "[0-9]+", "0"), F.lit(WHITE_SPACE)))


def common_lines(rows: DataFrame) -> DataFrame:
    """Hashes of the lines that too many of a host's texts hold."""
    lines = rows.select("text_key", F.explode(F.array_distinct("lines")).alias("hash")).where("hash IS NOT NULL").distinct()
    return lines.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") > COMMON_TEXTS).select("hash")


def without_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """(doc_id, text, kept_text) of each document; ``kept_text`` lacks the lines that are common on its host."""
    host = F.col(host_col).cast("string")
    texts = docs.select(F.col(id_col).alias("doc_id"), host.alias("host"), F.col(text_col).alias("text"), F.xxhash64(host, text_col).alias("text_key"))
    hashes = F.transform(F.split("text", "\n"), lambda line: F.when(without(line, WHITE_SPACE) != "", F.xxhash64("host", compared(line))))
    rows = written(texts.select("doc_id", "text_key", hashes.alias("lines")), "lines")
    lines = rows.select(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"), F.posexplode("lines").alias("at", "hash"))
    # Joined on an expression of the hash: reusing the partitioning by the hash itself would keep
    # adaptive execution from splitting the partition of a line that very many texts hold.
    common = common_lines(rows).select(F.bitwise_not("hash").alias("common"))
    gone = lines.join(common, F.bitwise_not("hash") == F.col("common")).groupBy("of_doc", "of_text").agg(F.sort_array(F.collect_set("at")).alias("gone"))
    gone = gone.select("of_doc", "of_text", F.concat(F.array(F.lit(-1)), "gone").alias("gone"))
    joined = texts.join(gone, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text")), "left")
    joined = joined.select("doc_id", "text", "gone", F.when(F.col("gone").isNotNull(), F.split("text", "\n")).alias("lines"))
    between = F.transform("gone", lambda at, i: F.slice("lines", at + 2, F.coalesce(F.get("gone", i + 1), F.size("lines")) - at - 1))
    return joined.select("doc_id", "text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(between), "\n")).alias("kept_text"))


def filled_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: without(line, WHITE_SPACE) != "")


def characters(lines: Column | str) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + F.length(line))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measures of each document, whether it fails the base rules, whether it stays, its share of characters left, and the text left."""
    text = F.coalesce("text", F.lit(""))
    rows = without_common_lines(docs, id_col, text_col, host_col).select("doc_id", text.alias("text"), "kept_text", spaced_words(text).alias("words"))
    rows = rows.select("doc_id", "text", "kept_text", F.size("words").cast("long").alias("n_words"), repeated_starts("words").alias("windows"), filled_lines(F.col("text")).alias("lines"))
    rows = rows.withColumn("repeated", repeated_words("windows")).withColumn("size", characters("lines"))
    rows = rows.select(
        "doc_id",
        "n_words",
        F.length(without(F.col("text"), WHITE_SPACE)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        span_words("repeated").alias("n_repeat_words"),
        F.when(F.col("size") == 0, 0.0).when(F.col("kept_text") == F.col("text"), 1.0).otherwise(characters(filled_lines(F.col("kept_text"))) / F.col("size")).alias("share_left"),
        "kept_text",
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measures = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select(*measures, failed.alias("base_failed"), (~failed & (F.col("share_left") >= KEPT_SHARE)).alias("kept"), "share_left", "kept_text")
