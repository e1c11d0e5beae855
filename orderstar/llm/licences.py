"""Licence notices in texts, by a positional index of their rarest words.

A notice's index entry is its two rarest words in the corpus (its highest-IDF words), each with
its place in the notice.  Where a text holds both at the right distance, the notice may begin at
the place that they agree on.  It does if the notice's mandatory phrase stands there; the rest of
a longer notice may differ, and the share of its words that agree is the match's score.

Every place where a notice's phrase stands holds the two words at that distance, so none is
missed.  Only built-in functions run on the texts, and no text is shuffled.

Defined cases: null and empty texts have no words, no labels and score 0; repeated rows are
judged each; a table without rows gives a table without rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.words import alphanumeric_words


@dataclass(frozen=True)
class Notice:
    label: str
    phrase: str  # mandatory words, at the notice's start
    rest: str = ""  # words that usually follow

    @property
    def words(self) -> list[str]:
        return f"{self.phrase} {self.rest}".split()


BASE = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)
MORE = (
    Notice("agpl", "gnu affero general public license"),
    Notice("apache-2.0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms", "with or without modification are permitted"),
    Notice("cc-by", "creative commons attribution", "4 0 international license"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("gpl-3.0", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge", "to any person obtaining a copy of this software"),
    Notice("mpl", "mozilla public license"),
)


def word_counts(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many texts each word of the vocabulary occurs; one number a word reaches the driver."""
    held = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    counted = texts.select(F.explode_outer(held).alias("word")).where("word is not null").groupBy("word").count()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counted.collect()}


def index(notice: Notice, counts: dict[str, int]) -> list[tuple[str, int]]:
    """The two rarest words of a notice's phrase, each with its place."""
    phrase = notice.phrase.split()
    return sorted(((w, phrase.index(w)) for w in set(phrase)), key=lambda e: (counts[e[0]], e))[:2]


def notice_starts(notice: Notice, entry: list[tuple[str, int]]) -> Column:
    """The places at which a notice begins in ``words``, from the places of index words in ``hits``."""

    def starts(word: str, place: int) -> Column:
        return F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["at"] - place)

    agreed = reduce(F.array_intersect, (starts(*e) for e in entry))
    phrase = notice.phrase.split()
    expected = F.array(*map(F.lit, phrase))
    return F.filter(agreed, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(phrase)) == expected))


def agreement(notice: Notice, starts: Column) -> Column:
    """The largest share of a notice's words that stand where they should; null if it is not there."""
    words = notice.words

    def share(start: Column) -> Column:
        same = (F.when(F.get("words", start + i) == w, 1).otherwise(0) for i, w in enumerate(words))
        return sum(same, F.lit(0)) / len(words)

    return F.array_max(F.transform(starts, share))


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", base: tuple[Notice, ...] = BASE, more: tuple[Notice, ...] = MORE) -> DataFrame:
    """Words, places of ``base`` phrases, labels and score of each text; ``more`` adds labels."""
    texts = docs.select(F.col(id_col).alias("doc_id"), alphanumeric_words(F.col(text_col)).alias("words"))
    notices = [*base, *more]
    counts = word_counts(texts, sorted({w for n in notices for w in n.phrase.split()}))
    entries = [index(n, counts) for n in notices]
    indexed = sorted({w for e in entries for w, _ in e})
    # Only the places of index words go on; most texts have few.
    places = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda h: h["word"].isin(indexed))
    found = texts.select("doc_id", "words", places.alias("hits"))
    found = found.select("doc_id", "words", *(notice_starts(n, e).alias(f"n{i}") for i, (n, e) in enumerate(zip(notices, entries, strict=True))))
    own = range(len(base))
    starts = F.concat(*(f"n{i}" for i in own))

    def labels(which) -> Column:
        named = F.array(*(F.when(F.size(f"n{i}") > 0, notices[i].label) for i in which))
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(named))), ",")

    return found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(own).alias("base_labels"),
        labels(range(len(notices))).alias("labels"),
        F.coalesce(F.array_max(F.array(*(agreement(n, F.col(f"n{i}")) for i, n in enumerate(notices)))), F.lit(0.0)).alias("score"),
    )
