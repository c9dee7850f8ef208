"""Best-two-fit packing of tokenised documents into training sequences.

Sequences have a fixed number of tokens, so document pieces come in at most that many
lengths. The packing plan is made on the histogram of lengths: a bin pattern is filled
greedily with the longest lengths that fit, its smallest member is swapped for two waiting
lengths that fill the widened gap more tightly, and the pattern is repeated as often as the
histogram allows. The plan's size depends on the sequence length, not on the corpus; pieces
then look up their place by their number within their length.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from unitledger.llm.batches import numbered, slices, written

CACHED_WORDS = 400_000
#: Final sigma, dotted capital I and combining marks: lower case depends on what stands beside them.
KEEPS_CASE = re.compile("[\u03a3\u0130\u0300-\u036f]")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = f"{PIECES}, sequence_id long, offset long"


class WordCache:
    """Token ids of space-separated words, as bytes of little-endian unsigned 32-bit ids.

    Works for byte-level tokenizers that ignore case and white space and part letters from
    punctuation. Plain words go straight to the merges; all else goes through the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        self.letters = {byte: 256 + n for n, byte in enumerate(others)}
        self.marks = {mark: self.encode(mark) for mark in ("", ".", ",")}
        self.ids: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        """Ids of any text."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        """Ids of a lower-case word of letters only."""
        if not word.isascii():
            word = unicodedata.normalize("NFC", word).encode().decode("latin-1").translate(self.letters)
        ids = [token.id for token in self.tokenizer.model.tokenize(word)]
        return pack_ids(f"<{len(ids)}I", *ids)

    def split(self, text: str | None) -> list[str]:
        """Words of a text, in lower case where that doesn't depend on their neighbours."""
        text = (text or "").replace("\n", " ")
        return (text.lower() if text.isascii() or not KEEPS_CASE.search(text) else text).split(" ")

    def learn(self, documents: list[list[str]]) -> None:
        """Encode the words that are not known yet."""
        if len(self.ids) > CACHED_WORDS:
            self.ids = {"": b""}
        ids = self.ids
        for word in set().union(*documents).difference(ids):
            mark = word[-1] if word[-1] in ".," else ""
            stem = word[:-1] if mark else word
            # Composed letters that normalisation takes apart are not plain.
            if stem.isalpha() and stem.islower() and (stem.isascii() or unicodedata.normalize("NFC", stem).isalpha()):
                if stem not in ids:
                    ids[stem] = self.encode_word(stem)
                ids[word] = ids[stem] + self.marks[mark]
            else:
                ids[word] = self.encode(word)


@lru_cache(maxsize=1)
def word_cache(tokenizer_json: str) -> WordCache:
    """The cache of this Python process, so that a worker's later tasks find their words known."""
    return WordCache(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise whole texts, end each with `end_id` and cut those longer than `capacity`.

    The tokenizer must suit WordCache. Null and empty texts give
    one piece that holds only the end token. Repeated rows give repeated pieces.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    end = int(end_id).to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_cache(tokenizer.value)
        for batch in (part for whole in batches for part in slices(whole)):
            texts = [words.split(t) for t in batch["text"].to_pylist()]
            words.learn(texts)
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts):
                ids = b"".join(map(words.ids.__getitem__, text)) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def with_token_numbers(docs: DataFrame, tokenizer_path: str, name: str = "n_tokens") -> DataFrame:
    """Replace `text` by the number of its tokens, the end token included, in the long column `name`.

    The tokenizer must suit WordCache. Null and empty texts count one token.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in docs.columns if c != "text"]
    schema = StructType([*(docs.schema[c] for c in kept), StructField(name, LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_cache(tokenizer.value)
        for batch in (part for whole in batches for part in slices(whole)):
            texts = [words.split(t) for t in batch["text"].to_pylist()]
            words.learn(texts)
            sizes = [sum(map(len, map(words.ids.__getitem__, text))) // 4 + 1 for text in texts]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(sizes, pa.int64())], names=[*kept, name])

    return docs.mapInArrow(count, schema)


def _fill(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """One bin: longest lengths first, then the smallest member swapped for two tighter ones."""
    waiting = counts.copy()
    lengths = np.arange(capacity + 1)
    fitting = np.maximum.accumulate(np.where(waiting > 0, lengths, 0))
    held: dict[int, int] = defaultdict(int)
    gap = most = capacity
    while length := int(fitting[min(gap, most)]):
        number = int(min(gap // length, waiting[length]))
        held[length] += number
        waiting[length] -= number
        gap -= number * length
        most = length - 1
    smallest = min(held)
    if gap:
        widened = gap + smallest
        fitting = np.maximum.accumulate(np.where(waiting > 0, lengths, 0))
        first = np.flatnonzero(waiting[: widened + 1] > 0)
        second = fitting[widened - first]
        single = (second == first) & (waiting[first] < 2)
        second = np.where(single, fitting[np.maximum(first - 1, 0)], second)
        filled = np.where(second > 0, first + second, 0)
        if len(first) and filled.max() > smallest:
            best = int(filled.argmax())
            held[smallest] -= 1
            held[int(first[best])] += 1
            held[int(second[best])] += 1
    return {length: number for length, number in held.items() if number}


def packing_plan(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces: rows (length, first number, first sequence, per sequence, offset)."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, number in histogram.items():
        counts[length] = number
    placed = np.zeros(capacity + 1, dtype=np.int64)
    sequence, rows = 0, []
    while counts.any():
        held = _fill(counts, capacity)
        repeats = min(int(counts[length]) // number for length, number in held.items())
        offset = 0
        for length, number in sorted(held.items(), reverse=True):
            rows.append((length, placed[length], sequence, number, offset))
            placed[length] += repeats * number
            counts[length] -= repeats * number
            offset += length * number
        sequence += repeats
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give each piece a sequence and an offset; no sequence exceeds `capacity` tokens.

    Pieces are checkpointed once, as both the histogram and the places come from them.
    An empty table gives an empty result.
    """
    pieces = written(pieces)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(packing_plan(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, sequences, numbers, offsets = plan.value.T
        keys = (lengths << 48) | firsts
        for batch in batches:
            length, nth = (batch[c].to_numpy() for c in ("length", "nth"))
            at = np.searchsorted(keys, (length << 48) | nth, side="right") - 1
            sequence, place = np.divmod(nth - firsts[at], numbers[at])
            columns = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            columns += [pa.array(sequences[at] + sequence), pa.array(offsets[at] + place * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PLACES.split(", ")])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "nth"]
    return numbered(pieces, "length", ["doc_id", "piece"], "nth").select(columns).mapInArrow(place, PLACES)
