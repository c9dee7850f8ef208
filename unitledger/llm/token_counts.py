"""Token counts of whole texts, mostly by looking whole words up in the vocabulary.

A word that is a vocabulary string need not be one token: merges may have taken another way.
So each such string is encoded once, beforehand, and those that come back as themselves
count as one token wherever they stand. Only the other words are merged, once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from unitledger.llm.batches import slices

#: Stands for a space inside vocabulary strings, and before every text.
MARK = "▁"
WORDS = re.compile(" +[^ ]*")
CACHED_CHARACTERS = 20_000_000


def whole_words(model: bytes) -> list[str]:
    """Vocabulary strings that start a word and encode alone as one token, without their mark.

    Raises ValueError if a vocabulary string goes on past a space, as words would then not be
    independent of each other.
    """
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(n) for n in range(library.get_piece_size())]
    if any(MARK in piece.lstrip(MARK) for piece in pieces):
        raise ValueError("the vocabulary joins words across spaces")
    words = [piece[1:].replace(MARK, " ") for piece in pieces if piece.startswith(MARK)]
    # A lone mark, the one before a closing space, has nothing to merge with.
    return [word for word, ids in zip(words, library.encode(words, num_threads=1)) if len(ids) == 1 or not word]


class WordCounts:
    """Tokens per word for one worker process."""

    def __init__(self, model: bytes, whole: list[str]):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        self.whole = dict.fromkeys(whole, 1)
        self.counts, self.held = dict(self.whole), 0

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text."""
        split = [self.split(text) for text in texts]
        if self.held > CACHED_CHARACTERS:
            self.counts, self.held = dict(self.whole), 0
        unknown = list(set().union(*split).difference(self.counts))
        self.held += sum(map(len, unknown))
        self.counts.update(zip(unknown, map(len, self.library.encode(unknown, num_threads=1))))
        return [sum(map(self.counts.__getitem__, words)) for words in split]

    @staticmethod
    def split(text: str | None) -> list[str]:
        """Words with all spaces before them but one."""
        if not text:
            return []
        text = f" {text}".replace(MARK, " ")
        if "  " in text or text.endswith(" "):
            return [word[1:] for word in WORDS.findall(text)]
        return text[1:].split(" ")


@lru_cache(maxsize=1)
def word_counts(model: bytes, whole: tuple[str, ...]) -> WordCounts:
    """The counts of this process, so that a worker's later tasks find their words known."""
    return WordCounts(model, list(whole))


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Count the tokens of every `text` by a sentencepiece model, without begin and end tokens.

    The model must keep texts as they are and put a space before them. Returns doc_id, n_bytes
    (UTF-8) and n_tokens, one row per row: null and empty texts have none of either, repeated
    rows are counted each, null ids stay, other columns are left out.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, tuple(whole_words(model))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_counts(*shared.value)
        for batch in (part for whole in batches for part in slices(whole)):
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            tokens = pa.array(words.count(batch["text"].to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, tokens], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
