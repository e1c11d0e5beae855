r"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are split as the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

splits them, but without a regular expression.  Every code point becomes a symbol (letter,
digit, white space, apostrophe of a contraction, other), and each symbol is a function from
state to state.  Composing such functions is associative, so the symbols are cut into equal
runs, all runs are composed at once, the runs' start states follow from one short pass, and a
second sweep over all runs marks where pieces begin.  The pieces then go through pair
merging, whose results are kept for pieces seen again.

Defined cases: a null or empty text has no ids and decodes to no bytes; a table without rows
gives a table without rows.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOC, LETTER, DIGIT, OTHER, SHORT, LONG, SPACE, BLANK, WITHIN = range(9)  # symbols
FREE, IN_LETTERS, IN_DIGITS, IN_OTHERS, ATTACHING, IN_BLANKS, ONE_LEFT, TWO_LEFT = range(8)  # states
STATES = 8
END_OF_TEXT = "\ud800"  # a lone surrogate, which no valid text holds
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHARS_AT_ONCE = 250_000
CACHED_PIECES = 300_000
CACHED_BYTES = 48
HEAP_FROM = 128


@cache
def transitions() -> tuple[np.ndarray, np.ndarray]:
    """For each symbol and state: the next state, and whether a piece begins at the symbol."""
    after, begins = np.zeros((9, STATES), np.uint8), np.ones((9, STATES), bool)
    for symbol, run in ((LETTER, IN_LETTERS), (DIGIT, IN_DIGITS), (OTHER, IN_OTHERS), (WITHIN, IN_BLANKS)):
        after[symbol] = run
        begins[symbol, run] = False
    for symbol in (LETTER, DIGIT, OTHER):
        begins[symbol, ATTACHING] = False
    after[LETTER, TWO_LEFT], after[LETTER, ONE_LEFT] = ONE_LEFT, FREE
    begins[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    for symbol, left in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
        after[symbol] = left
        after[symbol, [IN_OTHERS, ATTACHING]] = IN_OTHERS
        begins[symbol, [IN_OTHERS, ATTACHING]] = False
    after[SPACE], after[BLANK], after[DOC] = ATTACHING, FREE, FREE
    return after, begins


@cache
def compositions() -> tuple[np.ndarray, np.ndarray]:
    """Every function that a run of symbols can be, by number, and the number after one more symbol."""
    after, _ = transitions()
    known, more = {tuple(range(STATES)): 0}, []
    queue = list(known)
    for f in queue:
        row = []
        for symbol in after:
            g = tuple(int(symbol[s]) for s in f)
            if g not in known:
                known[g] = len(known)
                queue.append(g)
            row.append(known[g])
        more.append(row)
    return np.array(queue, np.uint8), np.array(more, np.uint16)


@cache
def code_point_classes() -> np.ndarray:
    """LETTER, DIGIT, WITHIN (white space), DOC or OTHER for every code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, range(0x110000)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (f"[{WHITE_SPACE}]+", WITHIN), (END_OF_TEXT, DOC)):
        for m in regex.finditer(pattern, everything):
            classes[m.start() : m.end()] = kind
    return classes


def symbols(points: np.ndarray) -> np.ndarray:
    """The symbol of each code point; white space and apostrophes also depend on what follows."""
    out = code_point_classes()[points]
    follows = np.append(out[1:], DOC)
    last = (out == WITHIN) & (follows != WITHIN) & (follows != DOC)
    out[last] = np.where(points[last] == ord(" "), SPACE, BLANK)
    padded = np.append(points, [0, 0])
    marks = np.flatnonzero(points == ord("'"))
    one, two = padded[marks + 1], padded[marks + 2]
    out[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = np.array([ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")])
    out[marks[np.isin(one.astype(np.int64) << 21 | two, pairs)]] = LONG
    return out


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Positions at which a piece begins; each END_OF_TEXT begins one."""
    after, begins = transitions()
    functions, more = compositions()
    width = max(64, int(len(points) ** 0.5) // 2)
    runs = -(-len(points) // width)
    grid = np.full(runs * width, DOC, np.uint8)
    grid[: len(points)] = symbols(points)
    grid = np.ascontiguousarray(grid.reshape(runs, width).T)
    whole = np.zeros(runs, np.uint16)
    for row in grid:
        whole = more[whole, row]
    state, states = FREE, np.empty(runs, np.uint8)
    for i, f in enumerate(whole.tolist()):
        states[i] = state
        state = functions[f, state]
    marks = np.empty(grid.shape, bool)
    for row, mark in zip(grid, marks, strict=True):
        mark[:] = begins[row, states]
        states = after[row, states]
    return np.flatnonzero(marks.T.reshape(-1)[: len(points)])


def pieces(texts: list[str]) -> Iterator[list[bytes]]:
    """The UTF-8 pieces of each text."""
    joined = END_OF_TEXT.join(texts) + END_OF_TEXT
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    raw = joined.encode("utf-8", "surrogatepass")
    starts = piece_starts(points)
    ends = points[starts] == ord(END_OF_TEXT)
    sizes = 1 + (points >= 0x80) + (points >= 0x800).astype(np.int8) + (points >= 0x10000)
    at = (np.cumsum(sizes, dtype=np.int64) - sizes)[starts].tolist()
    first = 0
    for end in np.flatnonzero(ends).tolist():
        yield [raw[i:j] for i, j in zip(at[first:end], at[first + 1 : end + 1], strict=True)]
        first = end + 1


class PairMerger:
    """Token ids of pieces, from the ranks of a vocabulary: one "base64 rank" line per token."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.known: dict[bytes, bytes] = {}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def merged(self, piece: bytes) -> list[int]:
        """Join the neighbouring pair of lowest rank, the leftmost of equals, until none is a token."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) >= HEAP_FROM:
            return self.merged_long(piece)
        never = len(self.sizes)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [ranks.get(piece[i : i + 2], never) for i in range(len(piece) - 1)]
        while pairs and (low := min(pairs)) < never:
            i = pairs.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], never)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], never)
        return [ranks[p] for p in parts]

    def merged_long(self, piece: bytes) -> list[int]:
        """The same for long pieces: pairs wait in a heap, so time stays near linear."""
        n, ranks = len(piece), self.ranks
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not i < middle < stop or end[middle] != stop:
                continue  # one of its two parts has been joined to another since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ranks.get(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := ranks.get(piece[before[i] : stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : end[i]]])
            i = end[i]
        return out

    def encoded(self, text_pieces: list[bytes]) -> bytes:
        """The ids of one text as little-endian unsigned 32-bit integers."""
        known, out = self.known, []
        for piece in text_pieces:
            ids = known.get(piece)
            if ids is None:
                ids = np.array(self.merged(piece), "<u4").tobytes()
                if len(piece) <= CACHED_BYTES:
                    if len(known) >= CACHED_PIECES:
                        known.clear()
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def token_ends(self, ids: bytes) -> bytes:
        """Where each token ends in the text's bytes, as little-endian signed 64-bit integers."""
        return np.cumsum(self.sizes[np.frombuffer(ids, "<u4")]).astype("<i8").tobytes()

    def decoded(self, ids: bytes, ends: bytes) -> bytes:
        """The text's bytes: each token's bytes are copied to where the token lies."""
        tokens, stops = np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<i8")
        if not len(tokens):
            return b""
        sizes = self.sizes[tokens]
        shift = np.repeat(self.starts[tokens] - (stops - sizes), sizes)
        return self.flat[shift + np.arange(len(shift))].tobytes()


@cache
def merger(ranks: bytes) -> PairMerger:
    """One merger for each vocabulary and Python process, so that its cache serves all tasks there."""
    return PairMerger(ranks)


def _groups(texts: pd.Series) -> Iterator[list[str]]:
    group, chars = [], 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if chars >= CHARS_AT_ONCE:
            yield group
            group, chars = [], 0
    if group:
        yield group


def _each_text(docs: DataFrame, ranks_path: str, id_col: str, text_col: str, result: Callable[[PairMerger, bytes], tuple], schema: str) -> DataFrame:
    """doc_id and the ``result`` of each text's ids, computed where the ids are, so that a task keeps one process."""
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    columns = [c.split()[0] for c in schema.split(", ")]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = merger(ranks.value)
        for b in batches:
            at = 0
            for group in _groups(b["text"]):
                rows = pd.DataFrame([result(bpe, bpe.encoded(p)) for p in pieces(group)], columns=columns)
                rows.insert(0, "doc_id", b["doc_id"].iloc[at : at + len(rows)].array)
                at += len(rows)
                yield rows

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(each, f"doc_id {dict(rows.dtypes)['doc_id']}, {schema}")


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, ends) for each row: the ids and where each token ends, as packed integers."""
    return _each_text(docs, ranks_path, id_col, text_col, lambda bpe, ids: (ids, bpe.token_ends(ids)), "ids binary, ends binary")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, decoded) for each row of ``encode``'s result; ``decoded`` holds the text's bytes."""
    with open(ranks_path, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = merger(ranks.value)
        for b in batches:
            yield b.assign(decoded=[bpe.decoded(i, e) for i, e in zip(b["ids"], b.pop("ends"), strict=True)])

    return encoded.mapInPandas(each, f"doc_id {dict(encoded.dtypes)['doc_id']}, ids binary, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded bytes, for each document."""

    def digests(bpe: PairMerger, ids: bytes) -> tuple[int, str, str]:
        back = bpe.decoded(ids, bpe.token_ends(ids))
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back).hexdigest()

    return _each_text(docs, ranks_path, "doc_id", "text", digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
