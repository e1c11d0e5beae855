"""Token ids in length-delimited binary files, with an offset index for shuffled reads.

A record is framed as

    length of the payload      unsigned 64-bit
    masked crc32 of the length unsigned 32-bit
    payload                    one byte with the size of an id, then the ids, unsigned
    masked crc32 of the payload unsigned 32-bit

all little-endian.  Ids take two bytes where the whole vocabulary fits, else four.  Checksums are rotated by 15 bits and shifted by a constant, so that a
checksum of data which itself holds checksums stays meaningful.  Documents lie in ascending
id order within a file, and file after file.  The index is a Parquet table beside the files
with one row for each record: its file, offset, size in bytes and number of ids.

Defined cases: a null or empty text is a record with the end id alone; a null id sorts first;
a repeated row has a record for each repeat; a table without rows gives an index without rows.
"""

from __future__ import annotations

import os
import re
import string
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderstar.llm.tables import run_folder

MASK = 0xA282EAD8
CACHED_WORDS = 300_000
CACHED_CHARS = 48
SEPARATOR = "|"  # joins words that are encoded together
WORDS_AT_ONCE = 2000
LETTERS = range(0x41, 0x530)  # Latin, Greek and Cyrillic
MARKS = string.punctuation.replace("'", "")  # some tokenizers take an apostrophe and letters after it together


def masked_crc(data: bytes) -> int:
    """The data's crc32, rotated right by 15 bits and shifted by MASK."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    """The payload as a record."""
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))))


def unframed(record: bytes) -> bytes:
    """A record's payload; a ValueError if either checksum or the length is wrong."""
    size, payload = record[:8], record[12:-4]
    if struct.unpack("<QI", record[:12]) != (len(payload), masked_crc(size)) or struct.unpack("<I", record[-4:])[0] != masked_crc(payload):
        raise ValueError("damaged record")
    return payload


def packed_ids(payload: bytes) -> np.ndarray:
    """The ids in a payload."""
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1)


class Words(dict):
    """Ids by word; a word that isn't there is handed to ``learn``."""

    def __init__(self, learn: Callable[[str], bytes]):
        self.learn = learn

    def __missing__(self, word: str) -> bytes:
        return self.learn(word)


class WordCache:
    """Ids of whole texts, joined from those of their words.

    The tokenizer's pieces never span a space or line break, so each word is encoded when it is first
    looked up, and its ids are kept for later texts.  A full cache is emptied, but words still in use
    come back from what it held.

    Most tokenizers hand a run of letters to their model as one piece, changed letter by letter, and marks
    after it apart.  Such words go to the model directly.  Without that, a text's new words are encoded
    together, with a separator of a single id between them; words that hold the separator are encoded alone.
    """

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        largest = max(end_id, *self.tokenizer.get_vocab().values())
        self.kind = np.dtype("<u2" if largest < 1 << 16 else "<u4")
        self.end = np.array([end_id], self.kind).tobytes()
        self.separator = self.ids(SEPARATOR)
        self.tokenize = self.tokenizer.model.tokenize
        self.known = Words(self.learn)
        self.earlier: dict[str, bytes] = {}
        self.text: list[str] = []
        self.long: list[str] = []
        pieces = {c: self.pieces(c) for c in map(chr, LETTERS) if c.isalpha()}
        self.letters = {ord(c): p[0] for c, p in pieces.items() if len(p) == 1}
        every = "".join(map(chr, self.letters))
        marks = "".join(m for m in MARKS if self.pieces("a" + m) == self.pieces("a") + self.pieces(m))
        one_piece = every and marks and self.pieces(every) == [every.translate(self.letters)]
        self.plain = re.compile(f"([{every}]+)([{re.escape(marks)}]*)") if one_piece else None

    def pieces(self, text: str) -> list[str]:
        """What the tokenizer hands to its model."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def learn(self, word: str) -> bytes:
        """The ids of ``word``, which is then known."""
        ids = self.earlier.get(word)
        if ids is None and self.plain and (match := self.plain.fullmatch(word)):
            letters, marks = match.groups()
            width = self.kind.itemsize
            ids = b"".join([t.id.to_bytes(width, "little") for t in self.tokenize(letters.translate(self.letters))])
            if marks:
                ids += self.known[marks]
        if ids is None:
            new = [word] if self.plain else list(set(self.text).difference(self.known))
            alone = [w for w in new if SEPARATOR in w or len(self.separator) > 1]
            self.known.update((w, self.ids(w).tobytes()) for w in alone)
            self.learn_together(list(set(new).difference(alone)))
            self.long += [w for w in new if len(w) > CACHED_CHARS]
            return self.known[word]
        self.known[word] = ids
        if len(word) > CACHED_CHARS:
            self.long.append(word)
        return ids

    def learn_together(self, words: list[str]) -> None:
        """Encode ``words``, none of which holds the separator."""
        for i in range(0, len(words), WORDS_AT_ONCE):
            part = words[i : i + WORDS_AT_ONCE]
            found = self.ids(f" {SEPARATOR} ".join(part))
            stops = np.flatnonzero(found == self.separator[0]) * self.kind.itemsize
            raw = found.tobytes()
            starts = [0, *(stops + self.kind.itemsize).tolist()]
            self.known.update(zip(part, (raw[a:b] for a, b in zip(starts, [*stops.tolist(), len(raw)], strict=True)), strict=True))

    def payloads(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The payload of each text's record."""
        width = bytes([self.kind.itemsize])
        for text in texts:
            if len(self.known) > CACHED_WORDS:
                self.earlier = dict(self.known)
                self.known.clear()
            self.text = text.replace("\n", " ").split(" ")
            yield b"".join([width, *map(self.known.__getitem__, self.text), self.end])
            for word in self.long:
                del self.known[word]
            self.long.clear()


@cache
def word_cache(definition: str, end_id: int) -> WordCache:
    """One cache for each tokenizer and Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCache(definition, end_id)


def write_records(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` below ``path``: files of records in ``records/``, and the table ``index``.

    Each task writes its file under a name of its own attempt and lists that name in the
    index, so a repeated task never disturbs a file that the index names.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    folder = f"{path}/records"

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_cache(definition.value, end_id)
        part = TaskContext.get().partitionId()
        file = f"part-{part:05d}-{uuid.uuid4().hex[:12]}.rec"
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        offset = start = 0
        with store.open_output_stream(f"{root}/{file}") as out:
            for b in batches:
                rows = []
                for payload in words.payloads(t or "" for t in b["text"]):
                    record = framed(payload)
                    out.write(record)
                    n = len(payload) // words.kind.itemsize
                    rows.append((offset, len(record), n, start))
                    offset, start = offset + len(record), start + n
                index = pd.DataFrame(rows, columns=["offset", "size", "n_tokens", "start_in_file"])
                yield index.assign(doc_id=b["doc_id"].array, part=part, file=file)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, part int, file string, offset long, size long, n_tokens long, start_in_file long"
    ordered.mapInPandas(each, schema).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index with ``start``: the number of ids in all records before this one."""
    index = spark.read.parquet(f"{path}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return index.join(before, "part").withColumn("start", F.col("before") + F.col("start_in_file")).drop("before", "start_in_file")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """The rows of ``index`` with ``ids``, unsigned 32-bit integers; shuffle or filter the index first as needed."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(f"{path}/records")
        for b in batches:
            ids = pd.Series(b"", index=b.index, dtype=object)
            for file, rows in b.groupby("file"):
                with store.open_input_file(f"{root}/{file}") as f:
                    for i, offset, size in zip(rows.index, rows["offset"], rows["size"], strict=True):
                        ids[i] = packed_ids(unframed(f.read_at(size, offset))).astype("<u4").tobytes()
            yield b.assign(ids=ids)

    schema = ", ".join(f"`{c}` {kind}" for c, kind in index.dtypes)
    return index.mapInPandas(each, f"{schema}, ids binary")


def token_file_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write ``docs`` as records, read them back, and give each document's place, size and checksum."""
    path = run_folder(docs, "tokens")
    write_records(docs, path, tokenizer_path)
    back = read_records(read_index(docs.sparkSession, path), path)
    return back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
