"""Language identification of mixed-language text.

Each word is scored by the letter sequences typical of each language. The script of a word
narrows the languages that may score, and a Viterbi path over the scores with a penalty for
switching labels spans of one language. The model is learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from unitledger.llm.batches import SALTS, slices

NGRAM_BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
TRAINING_DOCUMENTS = 2_000
SCRIPT_SHARE = 0.001
UNKNOWN = "und"
SPANS = "doc_id long, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"

#: Scripts by the lead bytes of their UTF-8 ranges: ASCII and extended Latin, Greek, Cyrillic,
#: Armenian and Hebrew, Arabic, Indic and South-East Asian, Kana and Han, Hangul, all others.
SCRIPT_STARTS = [0x00, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE3, 0xEA, 0xEE]
N_SCRIPTS = len(SCRIPT_STARTS)

_SCRIPT_OF = np.searchsorted(SCRIPT_STARTS, np.arange(256), side="right").astype(np.uint8) - 1
_SCRIPT_OF[0x80:0xC0] = 0
_LETTER = re.compile(r"[^\W\d_]")
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = True


@dataclass
class LanguageModel:
    """Log-likelihood of hashed letter sequences per language, and the scripts it is written in."""

    languages: list[str]
    weights: np.ndarray  # languages x NGRAM_BUCKETS
    scripts: np.ndarray  # languages x N_SCRIPTS, whether the language uses the script


def _has_letter(text: str | None) -> bool:
    """Whether a text has a letter; signs such as fractions and raised digits are none."""
    return any(found[0].isalpha() for found in _LETTER.finditer(text or ""))


def _words(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """Letter sequences of all texts: bucket per byte, word starts and ends, word scripts, words per text."""
    encoded = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer(b"  " + b"  ".join(encoded) + b"  ", dtype=np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    clean = np.where(inside, data, 32).astype(np.uint32)
    grams = clean[:-2] * np.uint32(0x9E3779B1) ^ clean[1:-1] * np.uint32(0x85EBCA77) ^ clean[2:] * np.uint32(0xC2B2AE3D)
    buckets = (grams >> np.uint32(7)) % np.uint32(NGRAM_BUCKETS)
    offsets = np.cumsum([2, *[len(e) + 2 for e in encoded]])
    per_text = np.diff(np.searchsorted(starts, offsets))
    scripts = np.maximum.reduceat(_SCRIPT_OF[data], starts) if len(starts) else np.empty(0, np.uint8)
    return buckets, starts, ends, scripts, per_text, offsets[:-1]


def train(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from at most `per_language` whole documents of each language, chosen by hash.

    `labelled` has doc_id, text and lang; rows without text or lang are left out.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    chosen = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
    # The first of each salted part come first, so that a frequent language never meets in one task.
    for part in (["lang", F.pmod("draw", F.lit(SALTS))], ["lang"]):
        order = Window.partitionBy(*part).orderBy("draw", "doc_id")
        chosen = chosen.withColumn("nth", F.row_number().over(order)).where(f"nth <= {per_language}").drop("nth")
    sample = labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(lambda: (np.zeros(NGRAM_BUCKETS), np.zeros(N_SCRIPTS)))
        for batch in (part for whole in batches for part in slices(whole)):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                buckets, starts, ends, script, _, _ = _words([text])
                inside = np.zeros(len(buckets) + 1, dtype=np.int64)
                np.add.at(inside, starts - 1, 1)
                np.add.at(inside, np.minimum(ends - 1, len(buckets)), -1)
                counts, scripts = found[lang]
                counts += np.bincount(buckets[np.cumsum(inside)[:-1] > 0], minlength=NGRAM_BUCKETS)
                scripts += np.bincount(script, minlength=N_SCRIPTS)
        for lang, (counts, scripts) in found.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [counts.tobytes()], "scripts": [scripts.tobytes()]})

    by_language = sample.select("lang", "text").repartition("lang")
    rows = sorted(by_language.mapInArrow(counted, "lang string, counts binary, scripts binary").collect())
    if not rows:
        return LanguageModel([], np.zeros((0, NGRAM_BUCKETS), np.float32), np.zeros((0, N_SCRIPTS), bool))
    counts = np.array([np.frombuffer(r["counts"]) for r in rows]) + 0.5
    scripts = np.array([np.frombuffer(r["scripts"]) for r in rows])
    weights = np.log(counts / counts.sum(axis=1, keepdims=True))
    return LanguageModel(
        [r["lang"] for r in rows],
        (weights - weights.mean(axis=0)).astype(np.float32),
        scripts > SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True),
    )


def _word_scores(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Score of each word under each language, and whether any language uses its script.

    Languages that don't use a word's script score lowest.
    """
    buckets, starts, ends, scripts, per_text, offsets = _words(texts)
    scores = np.zeros((len(starts), len(model.languages)), dtype=np.float32)
    allowed = model.scripts.T[scripts]
    if len(starts):
        cuts = np.stack([starts - 1, np.minimum(ends - 1, len(buckets) - 1)], axis=1).ravel()
        for k, weights in enumerate(model.weights):
            scores[:, k] = np.add.reduceat(weights[buckets], cuts)[::2]
        scores[~allowed & allowed.any(axis=1, keepdims=True)] = -1e6
    return scores, per_text, starts, ends, offsets, allowed.any(axis=1)


def _paths(scores: np.ndarray, per_text: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word given its neighbours; all texts advance together, word by word."""
    order = np.argsort(-per_text, kind="stable")
    firsts = (np.cumsum(per_text) - per_text)[order]
    lengths = per_text[order]
    longest = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(longest), side="left")
    best = np.zeros((len(order), scores.shape[1]), dtype=np.float32)
    switched = np.zeros(scores.shape, dtype=bool)
    sources = np.zeros(len(scores), dtype=np.int16)
    for step in range(longest):
        n = running[step]
        now, held = firsts[:n] + step, best[:n]
        top = held.argmax(axis=1)
        jump = held[np.arange(n), top][:, None] - penalty
        switched[now] = held < jump
        sources[now] = top
        held = np.maximum(held, jump) + scores[now]
        best[:n] = held - held.max(axis=1, keepdims=True)
    path = np.zeros(len(scores), dtype=np.int16)
    state = best.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = running[step]
        now = firsts[:n] + step
        path[now] = state[:n]
        state[:n] = np.where(switched[now, state[:n]], sources[now], state[:n])
    return path


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float = SWITCH_PENALTY, spans: bool = True) -> pd.DataFrame:
    """Language, share of words in it, words in scripts of any language, and one-language spans (code points) of each text."""
    parts, at = [], 0
    while at < len(texts):
        size, end = 0, at
        while end < len(texts) and (end == at or size + len(texts[end] or "") < 500_000):
            size, end = size + len(texts[end] or ""), end + 1
        parts.append((at, end, _word_scores(texts[at:end], model)))
        at = end
    scores = np.concatenate([p[2][0] for p in parts])
    per_text = np.concatenate([p[2][1] for p in parts])
    path = _paths(scores, per_text, penalty) if model.languages else np.zeros(len(scores), np.int16)
    size = max(1, len(model.languages))
    owner = np.repeat(np.arange(len(texts)), per_text)
    counts = np.bincount(owner * size + path, minlength=len(texts) * size).reshape(-1, size)
    named = np.array([_has_letter(t) for t in texts]) & bool(model.languages)
    languages = np.array([*model.languages, UNKNOWN], dtype=object)
    found = pd.DataFrame({
        "lang_pred": languages[np.where(named, counts.argmax(axis=1), len(model.languages))],
        "score": np.where(named, counts.max(axis=1) / np.maximum(per_text, 1), 0.0),
        "n_fitting": np.bincount(owner, np.concatenate([p[2][5] for p in parts]), minlength=len(texts)),
    })
    if spans:
        found["spans"] = [[] for _ in texts]
        word = 0
        for start, end, (_, _, starts, ends, offsets, _) in parts:
            own = path[word : word + len(starts)]
            text_of = np.searchsorted(offsets, starts, side="right") - 1
            cuts = np.flatnonzero((np.diff(own) != 0) | (np.diff(text_of) != 0)) + 1
            for a, b in zip(np.append(0, cuts).tolist(), np.append(cuts, len(own)).tolist()):
                if a < b and named[start + text_of[a]]:
                    text, first = texts[start + text_of[a]], offsets[text_of[a]]
                    data = text.encode("utf-8", "replace")
                    place = [len(data[: x - first].decode("utf-8", "ignore")) for x in (starts[a], ends[b - 1])]
                    found.at[start + text_of[a], "spans"].append((*place, model.languages[own[a]]))
            word += len(starts)
    return found


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document its main language, the share of its words in it, and its one-language spans.

    Null texts and texts without a letter get `und`, score 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = label_texts(batch["text"].to_pylist(), shared.value)
            spans = [[{"start": a, "end": b, "lang": lang} for a, b, lang in row] for row in found["spans"]]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
            columns = [batch["doc_id"], pa.array(found["lang_pred"], pa.string()), pa.array(found["score"]), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(labelled, SPANS)


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Documents, with all their columns, that have letters and a word that fits a learned language.

    Texts in several languages stay, whatever the share of each. A model without languages
    rules out no text that has letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = batch["text"].to_pylist()
            if shared.value.languages and texts:
                found = label_texts(texts, shared.value, spans=False)
                yield batch.filter(pa.array((found["lang_pred"] != UNKNOWN) & (found["n_fitting"] > 0)))
            else:
                yield batch.filter(pa.array([_has_letter(t) for t in texts], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
