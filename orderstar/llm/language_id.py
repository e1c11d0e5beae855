"""Languages of whole texts from known words, with shorter and shorter character n-grams for unknown ones.

A word that the model knows scores, in each language, the logarithm of its share of that
language's words; where one language lacks it, a fixed penalty counts instead.  For an unknown
word, the n-grams of the word with its ends marked are looked up, from the longest size down, and
the first size of which any n-gram is known gives their mean score.  The language with the best mean over
all words wins.

The model learns from at most ``LEARNED_ROWS`` whole texts of each language, those with the smallest
hashes of their ids, and keeps the ``KNOWN`` most frequent words and n-grams of each size and
language; everything beyond them is scored by shorter n-grams.  This bounds the model that
tasks receive, whatever the size of the corpus.

Defined cases: a null text, or one without a letter, is ``UNDETERMINED`` with score 0, and so is every
text where nothing was learned; a text whose every character is unknown gets the language with the most
words learned; repeated rows are predicted each; rows without a language teach nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LEARNED_ROWS = 1000
KNOWN = 20_000
SIZES = (5, 4, 3, 2, 1)
WORD = 0  # the size under which whole words are kept
PENALTY = math.log(1e-7)
LONGEST_WORD = 40  # longer ones are scored by n-grams alone
PIECE = 1 << 20
TEXTS_AT_ONCE = 500
KEPT_WORDS = 100_000

WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
GAP = regex.compile(r"[^\p{L}\p{M}]")


def word_counts(text: str | None) -> Counter[str]:
    """The lower-cased words of a whole text; long texts are cut between words and counted piece by piece."""
    counts, start, text = Counter(), 0, text or ""
    while start < len(text):
        gap = GAP.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        counts.update(WORDS.findall(text[start:end].lower()))
        start = end
    return counts


def grams(word: str, size: int) -> list[str]:
    """The n-grams of a word between end marks; single characters come without the marks."""
    marked = f"^{word}$" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    languages: list[str]
    known: dict[int, dict[str, int]]  # size -> word or n-gram -> its row in ``scores``
    scores: np.ndarray  # (row, language)
    most_words: int  # the language with the most words learned
    kept: dict[str, int] = field(default_factory=dict)  # unknown word -> its row in ``kept_scores``
    kept_scores: np.ndarray | None = None

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> LanguageModel:
        """From rows (lang, size, unit, n, total)."""
        languages = sorted(counts["lang"].unique())
        units = counts[["size", "unit"]].drop_duplicates().reset_index(drop=True)
        known = {size: dict(zip(g["unit"], g.index.tolist(), strict=True)) for size, g in units.groupby("size")}
        rows = [known[size][unit] for size, unit in zip(counts["size"], counts["unit"], strict=True)]
        places = np.searchsorted(languages, counts["lang"]) if languages else []
        scores = np.full((len(units), len(languages)), PENALTY)
        scores[rows, places] = np.maximum(PENALTY, np.log(counts["n"].astype(float) / counts["total"].astype(float)))
        words = counts[counts["size"] == WORD].groupby("lang")["total"].first()
        most = languages.index(words.idxmax()) if len(words) else 0
        return cls(languages, {size: known.get(size, {}) for size in (WORD, *SIZES)}, scores, most)

    def known_grams(self, word: str) -> tuple[list[int], int]:
        """Rows of the known n-grams of the longest size that has any, and how many of that size are unknown."""
        for size in SIZES:
            rows = self.known[size]
            parts = grams(word, size)
            found = [rows[g] for g in parts if g in rows]
            if found:
                return found, len(parts) - len(found)
        return [], 0

    def backed_off(self, words: list[str]) -> np.ndarray:
        """Scores of unknown words; not a number where not even a character is known."""
        found = [self.known_grams(w) for w in words]
        out = np.full((len(words), len(self.languages)), np.nan)
        some = [i for i, (rows, _) in enumerate(found) if rows]
        if some:
            sizes = np.array([len(found[i][0]) for i in some])
            missing = np.array([found[i][1] for i in some])
            sums = np.add.reduceat(self.scores[[r for i in some for r in found[i][0]]], np.cumsum(sizes) - sizes)
            out[some] = (sums + PENALTY * missing[:, None]) / (sizes + missing)[:, None]
        return out

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One row for each word; scores of unknown words are kept for later texts."""
        rows = self.known[WORD]
        at = np.fromiter((rows.get(w, -1) for w in words), int, len(words))
        out = self.scores[at]
        unknown = np.flatnonzero(at < 0)
        for i in range(0, len(unknown), KEPT_WORDS):
            part = unknown[i : i + KEPT_WORDS]
            new = [w for j in part if (w := words[j]) not in self.kept]
            if self.kept_scores is None or len(self.kept) + len(new) > KEPT_WORDS:
                self.kept, self.kept_scores = {}, np.empty((KEPT_WORDS, len(self.languages)))
                new = [words[j] for j in part]
            start = len(self.kept)
            self.kept_scores[start : start + len(new)] = self.backed_off(new)
            self.kept.update(zip(new, range(start, start + len(new)), strict=True))
            out[part] = self.kept_scores[[self.kept[words[j]] for j in part]]
        return out

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language, and its share among all at the mean score of a word."""
        counts = word_counts(text)
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        scores = self.word_scores(list(counts))
        weights = np.fromiter(counts.values(), float, len(counts)) * ~np.isnan(scores[:, 0])
        if not weights.any():
            return self.languages[self.most_words], 1 / len(self.languages)
        means = weights @ np.nan_to_num(scores) / weights.sum()
        best = int(means.argmax())
        return self.languages[best], float(1 / np.exp(means - means[best]).sum())


def held_out(id_col: str) -> Column:
    """Whether a row is kept from learning."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def learned_counts(rows: DataFrame) -> DataFrame:
    """(lang, size, unit, n, total) of the units that the model keeps, from rows (lang, text)."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for i in range(0, len(b), TEXTS_AT_ONCE):
                for lang, texts in b.iloc[i : i + TEXTS_AT_ONCE].groupby("lang")["text"]:
                    words: Counter[str] = Counter()
                    for text in texts:
                        words.update(word_counts(text))
                    units = Counter({(WORD, w): n for w, n in words.items() if len(w) <= LONGEST_WORD})
                    for word, n in words.items():
                        for size in SIZES:
                            for gram in grams(word, size):
                                units[size, gram] += n
                    yield pd.DataFrame([(lang, size, unit, n) for (size, unit), n in units.items()], columns=["lang", "size", "unit", "n"])

    found = rows.select("lang", "text").mapInPandas(each, "lang string, size int, unit string, n long")
    counts = found.groupBy("lang", "size", "unit").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    frequent = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "unit")
    kept = counts.withColumn("at", F.row_number().over(frequent)).where(F.col("at") <= KNOWN)
    return kept.join(totals, ["lang", "size"]).drop("at")


def first_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = LEARNED_ROWS) -> DataFrame:
    """(lang, text) of at most ``rows`` rows of each language that are not held out.

    Rows come in the order of a hash of their ids.  Hashes are spread evenly, so a language's first
    rows lie below a bound that follows from its number of rows, and no others are shuffled.
    """
    order = F.shiftrightunsigned(F.xxhash64(id_col), 1).alias("_order")
    known = docs.where(~held_out(id_col)).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), order)
    sizes = known.groupBy("lang").agg(F.count("*").alias("_n"))
    near = known.join(sizes, "lang").where(F.col("_order") * F.col("_n").cast("double") < (2 * rows + 100) * 2.0**63)
    at = F.row_number().over(Window.partitionBy("lang").orderBy("_order"))
    return near.withColumn("_at", at).where(F.col("_at") <= rows).select("lang", "text")


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = LEARNED_ROWS) -> LanguageModel:
    """A model of the texts that are not held out, at most ``rows`` of each language."""
    return LanguageModel.from_counts(learned_counts(first_texts(docs, id_col, text_col, lang_col, rows)).toPandas())


def with_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for each row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = pd.DataFrame([shared.value.predict(t) for t in b["text"]], columns=["lang_pred", "score"])
            yield found.assign(doc_id=b["doc_id"].array)[["doc_id", "lang_pred", "score"]]

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(each, f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double")


def predicted_languages(docs: DataFrame) -> DataFrame:
    """The predicted language of every document, and whether its own one was kept from learning."""
    found = with_language(docs, train(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
