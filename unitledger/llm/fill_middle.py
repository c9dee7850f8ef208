"""Fill-in-the-middle training texts: a middle part is moved to the end, behind markers.

All texts of a batch are rearranged at once. Cuts are found by scanning the batch's bytes;
a difference array holds how far each part moves, its running sum gives every byte's
place in the output, and one scatter writes the bytes. Restoring finds the markers and
gathers the bytes back the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.llm.batches import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
WIDTH = 3
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Order of the parts in a rearranged text (0 prefix, 1 middle, 2 suffix), each behind its marker.
ORDERS = {PSM: (0, 2, 1), SPM: (2, 0, 1)}
MARKER_OF = (PREFIX, MIDDLE, SUFFIX)


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts, and where each text starts, with the end as last entry."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    first = int(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset]) if len(texts) else 0
    starts = np.concatenate([[0], np.cumsum(lengths)])
    data = texts.buffers()[2]
    held = np.frombuffer(data, np.uint8)[first : first + starts[-1]] if data and starts[-1] else np.empty(0, np.uint8)
    return held, starts


def _texts(held: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The inverse of `_buffer`."""
    offsets = pa.py_buffer(starts.astype(np.int64))
    return pa.LargeStringArray.from_buffers(len(starts) - 1, offsets, pa.py_buffer(held)).cast(pa.string())


def _places(begins: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Place of each of `size` bytes, if the parts beginning at `begins` move by `shifts`."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, begins, np.diff(shifts, prepend=0))
    return np.arange(size) + np.cumsum(steps[:-1])


def _cuts(held: np.ndarray, starts: np.ndarray, draws: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of units in each text, and where its middle begins and ends.

    A unit is a run of ASCII letters or any other single character.
    """
    letter = ((held | 32) >= ord("a")) & ((held | 32) <= ord("z"))
    joined = letter & np.concatenate([[False], letter[:-1]]) if len(held) else letter
    joined[starts[:-1][starts[:-1] < len(held)]] = False
    units = np.flatnonzero(~joined & ((held & 0xC0) != 0x80))
    firsts = np.searchsorted(units, starts)
    counts = np.diff(firsts)
    ends = np.append(units, len(held))
    drawn = np.sort([draw % (counts + 1) for draw in draws], axis=0)
    begin, end = (np.where(d < counts, ends[firsts[:-1] + d], starts[1:]) for d in drawn)
    return counts, begin, end


def _rearranged(held: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray, forms: np.ndarray) -> pa.Array:
    """Scatter the parts of each text to their places behind the markers."""
    lengths = np.diff(starts)
    moved = forms != PLAIN
    outputs = np.concatenate([[0], np.cumsum(lengths + np.where(moved, 3 * WIDTH, 0))])
    begins = np.stack([starts[:-1], begin, end], axis=1)
    sizes = np.stack([begin, end, starts[1:]], axis=1) - begins
    places = outputs[:-1, None] + begins - starts[:-1, None]
    out = np.empty(outputs[-1], np.uint8)
    for form, order in ORDERS.items():
        rows = forms == form
        at = outputs[:-1][rows]
        for part in order:
            out[at[:, None] + np.arange(WIDTH)] = np.frombuffer(MARKER_OF[part].encode(), np.uint8)
            places[rows, part] = at + WIDTH
            at = at + WIDTH + sizes[rows, part]
    out[_places(begins.ravel(), (places - begins).ravel(), len(held))] = held
    return _texts(out, outputs)


def _restored(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """Gather the parts behind the markers back into their first order."""
    held, starts = _buffer(outputs)
    found = {marker: pc.find_substring(pc.fill_null(outputs, "").cast(pa.binary()), marker.encode()).to_numpy(zero_copy_only=False) for marker in MARKERS}
    begins = np.repeat(starts[:-1, None], 3, axis=1)
    ends = np.repeat(starts[1:, None], 3, axis=1)
    begins[forms == PLAIN, 1:] = ends[forms == PLAIN, 1:]
    for form, order in ORDERS.items():
        rows = forms == form
        for part, after in zip(order, (*order[1:], None)):
            begins[rows, part] = starts[:-1][rows] + found[MARKER_OF[part]][rows] + WIDTH
            if after is not None:
                ends[rows, part] = starts[:-1][rows] + found[MARKER_OF[after]][rows]
    sizes = (ends - begins).ravel()
    places = np.concatenate([[0], np.cumsum(sizes)])
    sources = _places(places[:-1], begins.ravel() - places[:-1], int(places[-1]))
    return _texts(held[sources], places[::3])


def _mapped(frame: DataFrame, convert: Callable[[pa.RecordBatch], dict[str, pa.Array]], added: str, text: str) -> DataFrame:
    """Add columns computed by `convert` from slices of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            columns = dict(zip(batch.schema.names, batch.columns)) | convert(batch)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema)
    return frame.mapInArrow(run, f"{schema}, {added}")


def _draw(seed: int, number: int) -> Column:
    """The numberth 32-bit draw of a document."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed).cast("string"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Cut every text into prefix, middle and suffix and put the middle last.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars and output. The form is
    `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) or `plain` for texts left as they are:
    those drawn for it, empty and null ones, and those that hold a marker. Draws depend on seed and
    doc_id alone, so repeated rows are treated alike; a null id counts as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = (text == "") | (_draw(seed, 3) % 100 >= 100 - plain_percent)
    for marker in MARKERS:
        kept = kept | F.contains(text, F.lit(marker))
    form = F.when(kept, PLAIN).when(_draw(seed, 4) % 100 < suffix_first_percent, SPM).otherwise(PSM)
    drawn = docs.select("doc_id", text.alias("output"), form.alias("form"), _draw(seed, 1).alias("first"), _draw(seed, 2).alias("second"))

    def convert(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        held, starts = _buffer(batch["output"])
        forms = batch["form"].to_numpy(zero_copy_only=False).astype(str)
        counts, begin, end = _cuts(held, starts, (batch["first"].to_numpy(), batch["second"].to_numpy()))
        characters = np.concatenate([[0], np.cumsum((held & 0xC0) != 0x80)])
        plain = forms == PLAIN
        return {
            "output": _rearranged(held, starts, begin, end, forms),
            "n": pa.array(counts, pa.int64()),
            "prefix_chars": pa.array(characters[begin] - characters[starts[:-1]], pa.int64(), mask=plain),
            "middle_chars": pa.array(characters[end] - characters[begin], pa.int64(), mask=plain),
        }

    made = _mapped(drawn, convert, "n long, prefix_chars long, middle_chars long", "output")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")


def restore(made: DataFrame) -> DataFrame:
    """Add `restored`, the text before `fill_in_middle`, from the columns output and form alone."""

    def convert(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"restored": _restored(batch["output"], batch["form"].to_numpy(zero_copy_only=False).astype(str))}

    return _mapped(made, convert, "restored string", "output")
