"""Remove passages that an earlier document already holds.

A byte goes if a string of WIDTH bytes that covers it also starts in a document with a
smaller id. Neighbouring strings mostly share their least 16-byte piece, so a text falls
into short runs of strings with one such piece each. Strings whose piece, with the 16 bytes
before or after it, occurs in one document only are settled at once; a bitmap of fixed size
tells them apart. The others meet by piece,
where prefix polynomial hashes give every string's hash in constant time, equal strings are
sorted together and the bytes of matches are compared to rule out collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.llm.batches import slices

WIDTH = 50
PIECE = 16
LONGEST = WIDTH - PIECE + 1
SLICE = 1_000_000
#: Bytes of text whose strings are sent on together, and that share a bucket on average.
SENT = 8_000_000
BUCKET = 4_000_000
#: Bytes or strings that are hashed and sorted, and strings that are compared, at a time.
HASHED = 1 << 18
COMPARED = 1 << 16
FILTER_BITS = 28
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xFF51AFD7ED558CCD)


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a batch's texts in one array, with each text's start and length."""
    texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"].to_pylist()]
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


class Runs(NamedTuple):
    """Runs of neighbouring strings that have the same least piece, one element per run.

    A string has 16 bytes or more on the left of its piece or else on its right. The first
    `n_left` strings of a run hold the 32 bytes that end with the piece, hashed in `left`; the
    `n_right` others hold the 32 bytes that start with it, hashed in `right`.
    """

    piece: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    n_left: np.ndarray
    n_right: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _short(values: np.ndarray) -> np.ndarray:
    """64-bit hashes cut to 32 well-mixed bits."""
    return ((values ^ (values >> np.uint64(29))) * MIXER >> np.uint64(32)).astype(np.uint32)


def string_runs(data: np.ndarray, lengths: np.ndarray) -> Runs:
    """The runs of all strings in texts that lie one after the other in `data`."""
    if len(data) < WIDTH:
        return Runs(*[np.empty(0, np.int64)] * 5, *[np.empty(0, np.uint32)] * 2)
    values, size = data.astype(np.uint64) * MIXER + FACTOR, 1
    while size < PIECE:
        values = values[:-size] * np.uint64(pow(int(FACTOR), size, 1 << 64)) + values[size:]
        size *= 2
    least = _short(values).astype(np.uint64) << np.uint64(32) | np.arange(len(values), dtype=np.uint64)
    size = 1
    while 2 * size <= LONGEST:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < LONGEST:
        least = np.minimum(least[: size - LONGEST], least[LONGEST - size :])
    owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    whole = owner[: len(least)] == owner[WIDTH - 1 :]
    cuts = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])))
    counts = np.diff(np.append(cuts, len(least)))
    first, counts = cuts[whole[cuts]], counts[whole[cuts]]
    at = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    n_left = np.clip(at - PIECE - first, 0, counts)
    step, own = np.uint64(pow(int(FACTOR), PIECE, 1 << 64)), values[at]
    before, after = values[np.maximum(at - PIECE, 0)], values[np.minimum(at + PIECE, len(values) - 1)]
    return Runs(
        (least[first] >> np.uint64(32)).astype(np.int64), owner[first].astype(np.int64), first, n_left, counts - n_left,
        _short(before * step + own), _short(own * step + after + FACTOR),
    )


def _columns_packed(*columns: np.ndarray) -> bytes:
    """Whole numbers of equal-length columns, compressed with their like bytes together."""
    numbers = np.concatenate(columns).astype("<i8")
    return zstandard.ZstdCompressor(level=1).compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes())


def _columns_unpacked(packed: bytes, n: int) -> np.ndarray:
    """The `n` columns of _columns_packed, one per row."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=np.uint8)
    return np.ascontiguousarray(raw.reshape(8, -1).T).view("<i8").reshape(n, -1)


def _shared_pieces(docs: DataFrame) -> bytes:
    """A bitmap of the hashes of widened pieces that occur in more than one document.

    A document lies in one batch, so a hash is shared if two batches have it; one that two
    documents of a batch have is sent twice. Each range of hashes gives its part of the bitmap.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = min(1 << FILTER_BITS - 3, 1 << (4 * partitions).bit_length())
    width = (1 << 32) // ranges

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for whole in batches:
            once = []
            for batch in slices(whole, most=SLICE):
                data, _, lengths = _joined(batch)
                runs = string_runs(data, lengths)
                sides = [(runs.left, runs.n_left > 0), (runs.right, runs.n_right > 0)]
                found = [k[held].astype(np.uint64) << np.uint64(32) | runs.owner[held].astype(np.uint64) for k, held in sides]
                once.append(np.unique(np.concatenate(found)))
            keys = np.sort(np.concatenate([o >> np.uint64(32) for o in once] or [np.empty(0, np.uint64)]))
            keys = keys[np.append([True, True], keys[2:] != keys[:-2])[: len(keys)]]
            cuts = np.searchsorted(keys, np.arange(ranges + 1, dtype=np.uint64) * np.uint64(width))
            rows = [
                (n, pack(np.diff(keys[a:b], prepend=np.uint64(0)).astype(np.uint32).tobytes()))
                for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
                if a < b
            ]
            columns = [pa.array([n for n, _ in rows], pa.int64()), pa.array([k for _, k in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["range", "pieces"])

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        unpack, number = zstandard.ZstdDecompressor().decompress, int(rows["range"].iloc[0])
        keys = np.sort(np.concatenate([np.cumsum(np.frombuffer(unpack(p), np.uint32), dtype=np.uint64) for p in rows["pieces"]]))
        twice = keys[1:][keys[1:] == keys[:-1]] - np.uint64(number * width)
        bits = np.zeros(width >> 32 - FILTER_BITS, dtype=bool)
        bits[twice >> np.uint64(32 - FILTER_BITS)] = True
        return pd.DataFrame({"range": [number], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    found = docs.mapInArrow(pieces, "range long, pieces binary").groupBy("range").applyInPandas(shared, "range long, bits binary")
    bitmap = bytearray((1 << FILTER_BITS) // 8)
    for row in found.toLocalIterator():
        at = row["range"] * len(row["bits"])
        bitmap[at : at + len(row["bits"])] = row["bits"]
    return bytes(bitmap)


def _string_hashes(data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hashes of all strings in texts of `counts` strings each, from prefix sums over some texts at a time."""
    ends = np.cumsum(counts + WIDTH - 1)
    longest = HASHED + LONGEST + WIDTH
    powers, inverse = (np.full(min(longest, len(data)) + 1, factor) for factor in (FACTOR, np.uint64(pow(int(FACTOR), -1, 1 << 64))))
    powers[0] = inverse[0] = 1
    powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
    hashes, text, begin = [np.empty(0, np.uint64)], 0, 0
    while text < len(counts):
        after = max(text + 1, int(np.searchsorted(ends, begin + HASHED, side="right")))
        part, own = data[begin : ends[after - 1]], counts[text:after]
        prefix = np.append(np.uint64(0), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers[: len(part)]))
        place = np.arange(own.sum()) + np.repeat(np.arange(len(own)) * (WIDTH - 1), own)
        hashes.append((prefix[place + WIDTH] - prefix[place]) * inverse[place])
        text, begin = after, int(ends[after - 1])
    return np.concatenate(hashes)


def _held_earlier(data: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether each string of the texts in `data` also lies in a text with a smaller owner.

    Equal strings are sorted together, one range of hashes after the other.
    """
    hashes = _string_hashes(data, counts)
    text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    strings = np.lib.stride_tricks.sliding_window_view(data, WIDTH)
    held = np.zeros(len(hashes), dtype=bool)
    bits = (len(hashes) // HASHED).bit_length()
    ranges = (hashes >> np.uint64(48)).astype(np.uint16) >> (16 - bits)
    for number in range(1 << bits):
        order = np.flatnonzero(ranges == number)
        if not len(order):
            continue
        order = order[np.argsort(hashes[order], kind="stable")]
        cuts = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
        sizes = np.diff(np.append(cuts, len(order)))
        own = owners[text[order]]
        later = np.flatnonzero(np.repeat(np.minimum.reduceat(own, cuts), sizes) < own)
        held[order[later]] = True
        place = order + text[order].astype(np.int64) * (WIDTH - 1)
        same = np.repeat(place[cuts], sizes)
        for some in np.array_split(later, 1 + len(later) // COMPARED):
            if not np.array_equal(strings[place[some]], strings[same[some]]):
                raise ArithmeticError("two different strings have the same hash; choose another FACTOR")
    return held


def _earlier(runs: pd.DataFrame) -> pd.DataFrame:
    """Byte ranges of strings that also start in a document with a smaller id.

    Runs with equal bytes count as one text that belongs to the least id among them. In the other
    documents all of it is repeated, so only different texts are searched for equal strings.
    """
    unpack = zstandard.ZstdDecompressor().decompress
    numbers: dict[bytes, int] = {}
    places = []
    for packed, strings in zip(runs["places"], runs["data"]):
        steps, starts, counts = _columns_unpacked(packed, 3)
        joined, ends = unpack(strings), np.cumsum(counts + WIDTH - 1)
        cuts = [0, *ends.tolist()]
        texts = [numbers.setdefault(joined[a:b], len(numbers)) for a, b in zip(cuts[:-1], cuts[1:])]
        places.append(np.stack([np.cumsum(steps), starts, np.array(texts, dtype=np.int64)]))
    ids, starts, text = np.concatenate(places, axis=1)
    counts = np.fromiter(map(len, numbers), np.int64, len(numbers)) - (WIDTH - 1)
    data = np.frombuffer(b"".join(numbers), dtype=np.uint8)
    del numbers, places
    owners = np.full(len(counts), np.iinfo(np.int64).max)
    np.minimum.at(owners, text, ids)
    held = _held_earlier(data, counts, owners)

    firsts = np.cumsum(counts) - counts
    edge = np.append(True, held[1:] != held[:-1])
    edge[firsts] = True
    begins = np.flatnonzero(edge)
    ends = np.append(begins[1:], len(held))
    begins, ends = begins[held[begins]], ends[held[begins]]
    of_text = np.searchsorted(firsts, begins, side="right") - 1

    copied = ids > owners[text]
    own = np.flatnonzero(~copied)
    low, high = (np.searchsorted(of_text, text[own], side=side) for side in ("left", "right"))
    run, n = np.repeat(own, high - low), high - low
    span = np.arange(len(run)) + np.repeat(low - np.cumsum(n) + n, n)
    shift = starts[run] - firsts[text[run]]
    return pd.DataFrame({
        "doc_id": np.append(ids[copied], ids[run]),
        "start": np.append(starts[copied], shift + begins[span]),
        "end": np.append(starts[copied] + counts[text[copied]], shift + ends[span]) + WIDTH - 1,
    })


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document what stays of it: doc_id, n_bytes, removed spans (start, end) and kept bytes.

    Null texts count as empty. `doc_id` must be unique and not null. Strings are judged on the
    texts as they came, so equal documents lose all but the first copy if they have WIDTH
    bytes; shorter texts lose nothing.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    shared = spark.sparkContext.broadcast(_shared_pieces(docs))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET)

    def open_runs(batch: pa.RecordBatch, bitmap: np.ndarray) -> Iterator[tuple[int, np.ndarray, bytes]]:
        """Per bucket the places (id, start, count) and the bytes of a batch's strings that may be repeated."""
        data, starts, lengths = _joined(batch)
        runs = string_runs(data, lengths)

        def open_strings(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
            bits = keys >> np.uint32(32 - FILTER_BITS)
            return counts * ((bitmap[bits >> np.uint32(3)] >> (bits & np.uint32(7)).astype(np.uint8)) & 1)

        n_left, n_right = open_strings(runs.left, runs.n_left), open_strings(runs.right, runs.n_right)
        counts = n_left + n_right
        kept = np.flatnonzero(counts)
        first = np.where(n_left > 0, runs.first, runs.first + runs.n_left)[kept]
        keys, owner, counts = runs.piece[kept], runs.owner[kept], counts[kept]
        bucket = (keys * 2_654_435_761 >> 16) % buckets
        order = np.argsort(bucket, kind="stable")
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)), len(order)) if len(order) else [0]
        ids, text = batch["doc_id"].to_numpy(), data.tobytes()
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = order[a:b]
            strings = b"".join(text[s : s + n + WIDTH - 1] for s, n in zip(first[own].tolist(), counts[own].tolist()))
            yield int(bucket[own[0]]), np.stack([ids[owner[own]], first[own] - starts[owner[own]], counts[own]]), strings

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(shared.value, dtype=np.uint8)
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in (part for whole in batches for part in slices(whole, most=SENT)):
            found: dict[int, list[tuple[np.ndarray, bytes]]] = {}
            for part in slices(batch, most=SLICE):
                for bucket, places, strings in open_runs(part, bitmap):
                    found.setdefault(bucket, []).append((places, strings))
            rows = []
            for bucket, parts in found.items():
                ids, starts, counts = np.concatenate([places for places, _ in parts], axis=1)
                rows.append((bucket, _columns_packed(np.diff(ids, prepend=0), starts, counts), pack(b"".join(s for _, s in parts))))
            names = ["bucket", "places", "data"]
            kinds = [pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kind) for n, kind in enumerate(kinds)], names=names)

    runs = docs.mapInArrow(candidates, "bucket long, places binary, data binary")
    ranges = runs.groupBy("bucket").applyInPandas(_earlier, "doc_id long, start long, end long")
    ranges = ranges.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in (part for whole in batches for part in slices(whole, most=SLICE)):
            texts = [pack((t or "").encode("utf-8", "surrogatepass")) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary())], names=["doc_id", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in (part for whole in batches for part in slices(whole, most=SLICE)):
            sizes, removed, kept = [], [], []
            for text, found in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist()):
                data, spans = unpack(text), []
                for span in found or []:
                    if spans and span["start"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], span["end"])
                    else:
                        spans.append(span)
                ends = [0, *[s["end"] for s in spans]]
                sizes.append(len(data))
                removed.append(spans)
                kept.append(b"".join(data[a:b] for a, b in zip(ends, [*[s["start"] for s in spans], len(data)])))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "removed", "kept"])

    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    texts = docs.mapInArrow(packed, "doc_id long, text binary")
    return texts.join(ranges, "doc_id", "left").mapInArrow(cut, schema)
