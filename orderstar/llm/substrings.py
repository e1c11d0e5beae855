"""Removal of long substrings that an earlier document holds too, by blockwise suffix sorting.

A suffix matters here by its first LENGTH bytes, its window.  Suffixes are dealt into buckets by
the smallest hash of a shorter gram within their window, so equal windows meet in one bucket, and
neighbouring suffixes of a text mostly travel together as one segment.

1. A first pass finds which of these smallest hashes occur more than once.  A bitmap of fixed size
   holds them; suffixes whose hash is not in it have no equal anywhere and go no further.
   It also finds crowded hashes, those of many different segments: a short passage that many
   documents share gives each of them a segment of its own.  Such segments are taken apart into
   single windows, dealt by a hash of the whole window, so no bucket gets them all.
2. Buckets are sorted one at a time.  Suffixes are first ordered by the COVER - 1 bytes at either
   end of their window.  Ties are resolved by ranks computed beforehand for a sample of places: those
   whose remainder by COVER lies in a difference cover.  Any two places then have a common distance,
   below COVER, to sampled ones, whose ranks stand for all bytes in between.  So no window is ever
   copied out, and a bucket takes a few numbers for each of its bytes.
3. Each window's smallest document id goes back to all documents that hold its segment.

Defined cases: a null or empty text has nothing to remove; documents of the same id never remove
each other's text; a null id counts as larger than all others; texts shorter than LENGTH stay;
repeated rows are judged each; a table without rows gives a table without rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.tables import small_batches, written

LENGTH = 50
GRAM = 26
COVER, SAMPLED = 13, (0, 1, 3, 9)
LAST_ID = 2**63 - 1
PIECE = 1 << 20  # bytes worked on at once
BLOCK = 1 << 14  # of them hashed at once, so that the numbers stay in a processor's cache
BITMAP_BITS = 28  # the bitmap has a bit for each value of this many leading bits of a hash
FEWEST_PARTS, MOST_PARTS = 8, 20  # leading bits of a hash that name its part of the bitmap; a part is one group of rows
PART_BYTES = 1 << 25  # of text for each part
SEGMENTS_A_BUCKET = 100_000
CROWD = 8192  # different segments of one hash, counted by a sample
CROWDS = 1 << 27  # with more bytes of text than CROWD times this, a crowd is larger, so their list stays below 50 MB
ONE_IN = 64  # segments in that sample
WINDOWS = 1 << 18  # single windows worked on at once
DIGEST = np.dtype([("key", "<i8"), ("more", "<i4")])  # names a segment; 64 bits alone would collide in a large corpus


def words(data: np.ndarray, count: int) -> np.ndarray:
    """The eight bytes from each of the first ``count`` places on, as one number."""
    return np.ndarray((count,), "<u8", data, strides=(1,))


def smallest_hashes(data: np.ndarray) -> np.ndarray:
    """For each window, the smallest hash of the grams in it."""
    out = np.empty(len(data) - LENGTH + 1, np.uint64)
    for at in range(0, len(out), BLOCK):
        part = out[at : at + BLOCK]
        n = len(part) + LENGTH - GRAM
        hashes, spare = np.zeros(n, np.uint64), np.empty(n, np.uint64)
        for k, factor in ((0, 0x9E3779B97F4A7C15), (8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9), (GRAM - 8, 0xD6E8FEB86659FD93)):
            hashes ^= words(data[at + k :], n)
            hashes *= np.uint64(factor)
            hashes ^= np.right_shift(hashes, np.uint64(32), out=spare)
        width, wanted = 1, LENGTH - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            hashes, spare = np.minimum(hashes[:-step], hashes[step:], out=spare[: len(hashes) - step]), hashes
            width += step
        hashes *= np.uint64(0x9E3779B97F4A7C15)  # smallest hashes are small numbers; spread them again
        np.bitwise_xor(hashes, hashes >> np.uint64(32), out=part)
    return out


def window_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash of all bytes of the window at each place."""
    at = words(data, len(data) - 7)
    hashes = np.zeros(len(places), np.uint64)
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        hashes ^= at[places + k]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes


def segments(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """(bytes, text, start in text, start in bytes, windows, hash) of runs of windows with one smallest hash.

    Long texts come in pieces that overlap by a window less a byte, short ones together.
    """
    group, owners, offsets, size = [], [], [], 0

    def cut() -> tuple[np.ndarray, ...]:
        data = np.frombuffer(b"".join(group), np.uint8)
        lengths = np.array([len(g) for g in group])
        begins = np.cumsum(lengths) - lengths
        hashes = smallest_hashes(data)
        # Windows that reach into the next text are no windows of either.
        valid = np.ones(len(hashes), bool)
        inner = (begins[1:, None] - np.arange(1, LENGTH)).ravel()
        valid[inner] = False
        new = np.empty(len(hashes), bool)
        np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
        new[begins] = True
        new &= valid
        fresh = np.flatnonzero(new)
        piece = np.cumsum(np.bincount(np.searchsorted(fresh, begins), minlength=len(fresh))) - 1
        ends = begins + lengths - LENGTH + 1
        count = np.minimum(np.append(fresh[1:], len(hashes)), ends[piece]) - fresh
        return data, np.array(owners)[piece], fresh - (begins - np.array(offsets))[piece], fresh, count, hashes[fresh]

    for i, text in enumerate(texts):
        for at in range(0, len(text) - LENGTH + 1, PIECE):
            group.append(text[at : at + PIECE + LENGTH - 1])
            owners.append(i)
            offsets.append(at)
            size += len(group[-1])
            if size >= PIECE:
                yield cut()
                group, owners, offsets, size = [], [], [], 0
    if group:
        yield cut()


def encoded(texts: pd.Series) -> Iterator[bytes]:
    return ((t or "").encode() for t in texts)


def repeated_hashes(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """The bitmap of smallest hashes that occur more than once, the first 40 bits of crowded ones in order, and the number of segments."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    part_bits = min(MOST_PARTS, max(FEWEST_PARTS, (size // PART_BYTES).bit_length()))
    crowd = max(CROWD, size // CROWDS)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        to_part = np.uint64(40 - part_bits)
        for b in batches:
            for data, _, _, begin, count, hashes in segments(encoded(b["text"])):
                content = np.uint64(2) * window_hashes(data, begin) + window_hashes(data, begin + count - 1)
                some = np.flatnonzero(content % np.uint64(ONE_IN) == 0)
                some = some[np.argsort(hashes[some])]
                sample = hashes[some] >> np.uint64(24) << np.uint64(32) | content[some] >> np.uint64(32)
                values, count = np.unique(hashes >> np.uint64(24), return_counts=True)
                values = np.repeat(values, np.minimum(count, 2))
                part, first = np.unique(values >> to_part, return_index=True)
                ends = np.append(first, len(values))
                sample_ends = np.append(np.searchsorted(hashes[some] >> np.uint64(24) >> to_part, part), len(some))
                yield pd.DataFrame({
                    "part": part.astype(np.int64),
                    "hashes": sliced(values.astype("<u4").tobytes(), 4 * ends),
                    "sample": sliced(sample.tobytes(), 8 * sample_ends),
                    "n": np.diff(ends),
                })

    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(np.frombuffer(b"".join(rows["hashes"]), "<u4"))
        twice = values[1:][values[1:] == values[:-1]]
        bits = np.zeros(1 << BITMAP_BITS - part_bits, bool)
        bits[twice >> np.uint32(40 - BITMAP_BITS) & np.uint32(len(bits) - 1)] = True
        sampled, count = np.unique(np.unique(np.frombuffer(b"".join(rows["sample"]), "<u8")) >> np.uint64(32), return_counts=True)
        many = count >= crowd // ONE_IN
        crowded = np.uint64(key[0] >> part_bits - 8) << np.uint64(32) | sampled[many]
        n = rows["n"].sum() + ONE_IN * count[many].sum()
        return pd.DataFrame({"part": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()], "crowded": [crowded.tobytes()], "n": [n]})

    parts = docs.select("text").mapInPandas(each, "part long, hashes binary, sample binary, n long")
    joined = parts.groupBy("part").applyInPandas(join, "part long, bits binary, crowded binary, n long")
    with small_batches(docs.sparkSession):
        found = joined.toPandas()
    bitmap = np.zeros((1 << part_bits, (1 << BITMAP_BITS - part_bits) // 8), np.uint8)
    for part, bits in zip(found["part"], found["bits"], strict=True):
        bitmap[part] = np.frombuffer(bits, np.uint8)
    crowded = np.sort(np.frombuffer(b"".join(found["crowded"]), "<u8"))
    return bitmap.reshape(-1), crowded, int(found["n"].sum())


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def taken_apart(data: np.ndarray, crowded: np.ndarray, text: np.ndarray, start: np.ndarray, begin: np.ndarray, count: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The same segments, but those of crowded hashes as single windows, each with its own hash."""
    many = np.isin(hashes >> np.uint64(24), crowded)
    yield text[~many], start[~many], begin[~many], count[~many], hashes[~many]
    n = count[many]
    segment = np.repeat(np.flatnonzero(many), n)
    inside = np.arange(len(segment)) - np.repeat(np.cumsum(n) - n, n)
    for at in range(0, len(segment), WINDOWS):
        of, low = segment[at : at + WINDOWS], inside[at : at + WINDOWS]
        yield text[of], start[of] + low, begin[of] + low, np.ones_like(low), window_hashes(data, begin[of] + low)


def ranks(keys: list[np.ndarray]) -> np.ndarray:
    """The rank of each row of ``keys``; equal rows share one."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    for k in keys:
        new[1:] |= k[order[1:]] != k[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def smallest_owners(data: np.ndarray, places: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For the window at each place, the smallest owner of an equal window."""
    data = np.append(data, np.zeros(8, np.uint8))
    at = words(data, len(data) - 7)
    side, rest = COVER - 1, LENGTH - COVER + 1
    ends = ranks([at[places + k] for k in (0, side - 8, LENGTH - side, LENGTH - 8)])
    tied = np.flatnonzero(np.bincount(ends)[ends] > 1)
    out = owners.copy()
    if not len(tied):
        return out
    shifts = (np.array(SAMPLED)[:, None] - places[tied]) % COVER
    samples = np.unique(places[tied] + shifts)
    sample_ranks = ranks([at[samples + k] for k in (*range(0, rest - 8, 8), rest - 8)])
    ranked = sample_ranks[np.searchsorted(samples, places[tied] + shifts)]
    key = ((ends[tied] << 32 | ranked) << 4 | shifts if len(data) < 1 << 27 else ranks([ends[tied] + 0 * ranked, ranked, shifts])).ravel()
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    owner = np.tile(owners[tied], len(SAMPLED))[order]
    least = np.empty(len(key), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(key))))
    out[tied] = least.reshape(len(SAMPLED), -1).min(axis=0)
    return out


def unlike(keys: np.ndarray, more: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by digest and owner, and where in it each digest begins."""
    order = np.lexsort([owners, more, keys])
    return order, np.flatnonzero(np.concatenate([[True], (np.diff(keys[order]) != 0) | (np.diff(more[order]) != 0)]))


def gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all ranges, one after another."""
    at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    at += np.arange(len(at))
    return data[at]


def sliced(data: bytes, at: np.ndarray) -> list[bytes]:
    """The parts of ``data`` between neighbouring places."""
    return [data[i:j] for i, j in pairwise(at.tolist())]


def sorted_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """(segment, more, low, high, first): the smallest owner of each run of a segment's windows."""
    column = {c: np.frombuffer(b"".join(rows[c]), kind) for c, kind in (("keys", "<i8"), ("more", "<i4"), ("owners", "<i8"), ("sizes", "<i8"), ("copies", "<i8"), ("bytes", "u1"))}
    begins = np.cumsum(column["sizes"]) - column["sizes"]
    order, first = unlike(column["keys"], column["more"], column["owners"])
    copies = np.add.reduceat(column["copies"][order], first)
    one = order[first]
    sizes = column["sizes"][one]
    data = gathered(column["bytes"], begins[one], sizes)
    count = sizes - LENGTH + 1
    segment = np.repeat(np.arange(len(one)), count)
    low = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    own = column["owners"][one]
    least = smallest_owners(data, np.repeat(np.cumsum(sizes) - sizes, count) + low, own[segment])
    runs = np.flatnonzero(np.concatenate([[True], (segment[1:] != segment[:-1]) | (least[1:] != least[:-1])]))
    high = low[np.append(runs[1:], len(low)) - 1]
    of = segment[runs]
    useful = (copies[of] > 1) | (least[runs] < own[of])
    return pd.DataFrame({"segment": column["keys"][one][of], "more": column["more"][one][of], "low": low[runs], "high": high, "first": least[runs]})[useful]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, end) of byte ranges that documents with smaller ids hold; they may overlap.

    ``docs`` has the columns doc_id, text_key and text.
    """
    bitmap, crowded, total = repeated_hashes(docs)
    shared, buckets = docs.sparkSession.sparkContext.broadcast((bitmap, crowded)), max(8, total // SEGMENTS_A_BUCKET)

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for b in batches:
            ids = b["doc_id"].to_numpy(np.int64)
            text_keys = b["text_key"].to_numpy(np.int64)
            for data, *found in segments(encoded(b["text"])):
                keep = in_bitmap(shared.value[0], found[-1])
                for text, start, begin, count, hashes in taken_apart(data, shared.value[1], *(x[keep] for x in found)):
                    if not len(text):
                        continue
                    sizes = count + LENGTH - 1
                    flat = gathered(data, begin, sizes).tobytes()
                    stops = np.cumsum(sizes).tolist()
                    digests = b"".join([hashlib.blake2b(flat[i:j], digest_size=DIGEST.itemsize).digest() for i, j in zip([0, *stops], stops, strict=False)])
                    digest = np.frombuffer(digests, DIGEST)
                    yield data, ids[text], text_keys[text], start, begin, sizes, hashes, digest["key"], digest["more"]

    def by_bucket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for data, owners, _, _, begin, sizes, hashes, keys, more in repeated(batches):
            order, first = unlike(keys, more, owners)
            one, copies = order[first], np.diff(np.append(first, len(order)))
            bucket = (hashes[one] % np.uint64(buckets)).astype(np.int64)
            by = np.argsort(bucket, kind="stable")
            one, copies, bucket = one[by], copies[by], bucket[by]
            new = np.flatnonzero(np.diff(bucket, prepend=-1))
            whole = {"keys": keys[one], "more": more[one], "owners": owners[one], "sizes": sizes[one].astype("<i8"), "copies": copies.astype("<i8")}
            bytes_before = np.append(0, np.cumsum(sizes[one]))[np.append(new, len(one))]
            rows = {c: sliced(v.tobytes(), v.itemsize * np.append(new, len(one))) for c, v in whole.items()}
            yield pd.DataFrame({"bucket": bucket[new], **rows, "bytes": sliced(gathered(data, begin[one], sizes[one]).tobytes(), bytes_before)})

    def by_document(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, owners, text_keys, start, _, _, _, keys, more in repeated(batches):
            yield pd.DataFrame({"doc": owners, "text_key": text_keys, "start": start, "segment": keys, "more": more})

    # Segments hold several times the bytes they cover, so finding them twice costs less than storing them.
    ordered = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)))
    inside = ordered.mapInPandas(by_bucket, "bucket long, keys binary, more binary, owners binary, sizes binary, copies binary, bytes binary")
    sorted_buckets = inside.groupBy("bucket").applyInPandas(sorted_bucket, "segment long, more int, low long, high long, first long")
    with small_batches(docs.sparkSession):
        firsts = written(sorted_buckets, "first-owners")
    places = ordered.mapInPandas(by_document, "doc long, text_key long, start long, segment long, more int")
    hits = places.join(firsts, ["segment", "more"]).where("first < doc")
    doc_id = F.when(F.col("doc") < LAST_ID, F.col("doc")).alias("doc_id")
    spans = hits.select(doc_id, "text_key", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + LENGTH).alias("end"))
    with small_batches(docs.sparkSession):
        return written(spans, "repeated-spans")


def without(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """The text without the ranges, and how many separate runs they make."""
    if not len(starts):
        return text, 0
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(starts[1:] > reach[:-1]) + 1
    begins, stops = starts[np.append(0, apart)], reach[np.append(apart - 1, len(reach) - 1)]
    kept = [text[i:j] for i, j in zip([0, *stops.tolist()], [*begins.tolist(), len(text)], strict=True)]
    return b"".join(kept), len(begins)


def with_cuts(docs: DataFrame, id_col: str, text_col: str, as_text: bool = False) -> DataFrame:
    """(row, cut) for each row of ``docs``: ``cut`` has ``n_spans`` and ``kept_bytes``, or else ``kept_text`` without split characters."""
    kept = "kept_text" if as_text else "kept_bytes"
    text = F.col("row").getField(text_col)
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("key"))
    spans = repeated_spans(keyed.select(F.col("id").alias("doc_id"), F.col("key").alias("text_key"), text.alias("text")))
    spans = spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("s"))
    joined = keyed.join(spans, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left")

    @F.pandas_udf(f"{kept} {'string' if as_text else 'binary'}, n_spans long")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        none = np.empty(0, np.int64)
        rows = [without(t, none if s is None else np.asarray(s), none if e is None else np.asarray(e)) for t, s, e in zip(encoded(texts), starts, ends, strict=True)]
        return pd.DataFrame([(b.decode(errors="ignore"), n) for b, n in rows] if as_text else rows, columns=[kept, "n_spans"])

    return joined.select("row", cut(text, "s.start", "s.end").alias("cut"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept_bytes``, what is left of the text's UTF-8 bytes, and ``n_spans``, the runs removed.

    They take the place of columns of these names in ``docs``.
    """
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("kept_bytes", "n_spans")]
    return with_cuts(docs, id_col, text_col).select(*others, "cut.*")


def report(docs: DataFrame) -> DataFrame:
    """Bytes and runs removed from each document, and a digest of the rest."""
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    removed = (size - F.octet_length("kept_bytes")).alias("n_removed")
    cut = without_repeats(docs.select("doc_id", "text"))
    return cut.select("doc_id", size.alias("n_bytes"), removed, "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def keep_first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with repeated substrings cut out of their texts; a character that a cut splits goes too.

    ``length_col``, the number of characters, follows the text where ``docs`` has it.
    """
    old, is_cut = F.col("row").getField, F.col("cut.n_spans") > 0
    rows = with_cuts(docs, id_col, text_col, as_text=True).select("row", "cut", F.when(is_cut, F.col("cut.kept_text")).otherwise(old(text_col)).alias("text"))
    new = {length_col: F.when(is_cut, F.length("text")).otherwise(old(length_col)) if length_col in docs.columns else None, text_col: F.col("text")}
    return rows.select(*(new.get(c, old(c)).alias(c) for c in docs.columns))
