"""Mix sources, languages and topics to target shares by iterative proportional fitting.

The tokens that training will see are counted and summed per source, language and topic. Their weights are raked, one
dimension after the other, until all three margins meet their targets. Documents are then
sampled with probabilities proportional to the fitted weight of their cell.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.llm.batches import small, written
from unitledger.llm.packing import with_token_numbers

DIMENSIONS = ("source", "lang", "topic")


def topic(text: Column) -> Column:
    """What a text is about, by its marks: a table, terms of use, personal contacts, code or prose."""
    return (
        F.when(F.contains(text, F.lit(" | ")), "table")
        .when(text.rlike("[Ll]icen[sc]e|[Cc]opyright|LICENSE|COPYRIGHT"), "terms")
        .when(F.contains(text, F.lit("@")), "contacts")
        .when(text.rlike(r"[{};]\s*\n|\w = "), "code")
        .otherwise("prose")
    )


def tempered(totals: dict[str, float], exponent: float) -> dict[str, float]:
    """Target shares that lift small parts: each part's share to the power `exponent`, rescaled."""
    raised = {name: total**exponent for name, total in totals.items() if total > 0}
    return {name: value / sum(raised.values()) for name, value in raised.items()}


def rake(tokens: np.ndarray, members: list[np.ndarray], targets: list[np.ndarray], tolerance: float = 1e-6, rounds: int = 1_000) -> np.ndarray:
    """Weights per cell whose sums per member of each dimension meet that dimension's targets.

    `members` holds each cell's member number per dimension, `targets` the wanted shares.
    Targets that no cell can meet leave the nearest fit of the last dimension.
    """
    weights = tokens / tokens.sum()
    for _ in range(rounds):
        moved = 0.0
        for member, target in zip(members, targets):
            sums = np.bincount(member, weights, minlength=len(target))
            factor = np.divide(target, sums, out=np.ones_like(target), where=sums > 0)
            weights = weights * factor[member]
            moved = max(moved, float(np.abs(factor[sums > 0] - 1).max(initial=0)))
        if moved < tolerance:
            break
    return weights / weights.sum()


def calibrated(weights: np.ndarray, tokens: np.ndarray, keep: float) -> np.ndarray:
    """Sampling probabilities proportional to weight per token that keep a share of all tokens."""
    wanted = weights / tokens
    low, high = 0.0, 1.0 / wanted[wanted > 0].min()
    for _ in range(100):
        middle = (low + high) / 2
        kept = (np.minimum(1.0, middle * wanted) * tokens).sum()
        low, high = (middle, high) if kept < keep * tokens.sum() else (low, middle)
    return np.minimum(1.0, high * wanted)


def _counted(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, source, lang, topic and n_tokens of every document."""
    return with_token_numbers(docs.select("doc_id", "source", "lang", topic(F.col("text")).alias("topic"), "text"), tokenizer_path)


def _chances(counted: DataFrame, keep: float, exponents: dict[str, float] | None) -> DataFrame:
    """Sampling probability of each source, language and topic that occur together.

    Their sums, a row for each such cell, are raked on the driver. Null counts as an empty name.
    """
    exponents = exponents or {"source": 0.7, "lang": 0.8, "topic": 0.9}
    named = [F.coalesce(F.col(d), F.lit("")).alias(d) for d in DIMENSIONS]
    rows = sorted(counted.select(*named, "n_tokens").groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens")).collect())
    schema = "s_source string, s_lang string, s_topic string, probability double"
    if not rows:
        return counted.sparkSession.createDataFrame([], schema)
    tokens, members, targets = np.array([r["n_tokens"] for r in rows], dtype=float), [], []
    for d in DIMENSIONS:
        names, member = np.unique([r[d] for r in rows], return_inverse=True)
        totals = dict(zip(names.tolist(), np.bincount(member, tokens).tolist()))
        members.append(member)
        targets.append(np.array([*tempered(totals, exponents[d]).values()]))
    chances = calibrated(rake(tokens, members, targets), tokens, keep)
    return counted.sparkSession.createDataFrame([(*r[:3], float(p)) for r, p in zip(rows, chances)], schema)


def _drawn(rows: DataFrame, chances: DataFrame, seed: int) -> DataFrame:
    """The rows with their probability and whether the draw of their doc_id keeps them."""
    keyed = rows.select("*", *[F.coalesce(F.col(d), F.lit("")).alias(f"s_{d}") for d in DIMENSIONS])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    joined = keyed.join(small(chances), [f"s_{d}" for d in DIMENSIONS])
    return joined.select(*rows.columns, "probability", (draw < F.col("probability")).alias("kept"))


def mix(
    docs: DataFrame, tokenizer_path: str, keep: float = 0.7, exponents: dict[str, float] | None = None, seed: int = 1
) -> DataFrame:
    """Every document with its topic, tokens, sampling probability and whether it is kept.

    Returns doc_id, source, lang, topic, n_tokens, probability and kept. Targets are tempered
    token shares (`exponents` per dimension: 1 keeps a dimension as it is, 0 makes its parts
    equal), one for every member of a dimension; null counts as an empty name. Equal doc_ids are
    kept or left together. Counts are checkpointed, so that texts are tokenised once.
    """
    counted = written(_counted(docs, tokenizer_path))
    return _drawn(counted, _chances(counted, keep, exponents), seed)


def sampled(
    docs: DataFrame, tokenizer_path: str, keep: float = 0.7, exponents: dict[str, float] | None = None, seed: int = 1
) -> DataFrame:
    """The documents that the mix keeps, with their own columns."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    rows = docs.select(whole, "doc_id", "source", "lang", topic(F.col("text")).alias("topic"))
    return _drawn(rows, _chances(_counted(docs, tokenizer_path), keep, exponents), seed).where("kept").select("document.*")
