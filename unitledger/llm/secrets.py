"""Find credentials in text by their form and by how little a compressor can predict them.

Three patterns report assignments of passwords and keys, access-key ids and long hexadecimal
strings. Beyond those, a string with a digit or mixed case beside a word such as "key" or "auth" is reported if
it adds nearly as many bytes to its compressed surroundings as random characters would; the
compressor is primed with common identifiers, so ordinary names in code stay cheap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from unitledger.llm.batches import slices

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile(r"[0-9]")
SENSITIVE = re.compile(r"auth|bearer|credential|key|login|passphrase|password|private|pwd|secret|signature|token", re.IGNORECASE)
KINDS = ("assign", "access", "hex", "novel")
LEAST_ASSIGNED = 6

#: Names that are common in code and settings; text that repeats them compresses well.
IDENTIFIERS = (
    "abstract array assert async await boolean break buffer callback catch char class client config connection const "
    "constructor content context continue controller count create data database default delete description double else "
    "enum error event exception export extends false file final finally float format function get handler header host "
    "http https id implements import index instance integer interface items json length list localhost long map message "
    "method module name namespace new null number object options package parameter parent password path port private "
    "process property protected public query request response result return self server service session set size source "
    "state static status string struct super switch system table target template text this throw time timestamp token "
    "true type undefined update url user username value variable version void while window "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
)
CONTEXT = 60
SURROUNDINGS = 400
#: Marginal compressed bytes per character; random hexadecimal needs 0.5, base 64 needs 0.75.
#: Strings without digits need more, and a quarter each of small and capital letters, which joined words lack.
NOVELTY = 0.6
LETTER_NOVELTY = 0.8
SPANS = "doc_id long, spans array<struct<kind:string,start:long,end:long>>"


class Novelty:
    """Measures how many compressed bytes a string adds to its surroundings."""

    def __init__(self):
        import zstandard

        primer = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=19, dict_data=primer)

    def size(self, text: str) -> int:
        return len(self.compressor.compress(text.encode("utf-8", "replace")))

    def of(self, text: str, start: int, end: int) -> float:
        """Marginal bytes per character of text[start:end]."""
        before, after = text[max(0, start - SURROUNDINGS) : start], text[end : end + SURROUNDINGS]
        return (self.size(after + before + text[start:end]) - self.size(after + before)) / (end - start)


def least_novelty(text: str) -> float:
    """The novelty from which a candidate counts as a secret; infinite for words."""
    if DIGIT.search(text):
        return NOVELTY
    mixed = min(sum(map(str.isupper, text)), sum(map(str.islower, text))) >= len(text) / 4
    return LETTER_NOVELTY if mixed else float("inf")


def secret_spans(text: str | None, novelty: Novelty) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each finding in code points, by start and then kind."""
    text = text or ""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]
    known = list(found)
    if SENSITIVE.search(text):
        for match in CANDIDATE.finditer(text):
            start, end = match.span()
            least = least_novelty(match[0])
            if least > len(match[0]) or any(a < end and start < b for _, a, b in known):
                continue
            labelled = SENSITIVE.search(text, max(0, start - CONTEXT), start) or SENSITIVE.search(text, end, end + CONTEXT)
            if labelled and novelty.of(text, start, end) >= least:
                found.append(("novel", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document its secret spans (kind, start, end); null and empty texts have none."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in (part for whole in batches for part in slices(whole)):
            spans = [
                [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text, novelty)]
                for text in batch["text"].to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(found, SPANS)
