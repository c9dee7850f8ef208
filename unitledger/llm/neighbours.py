"""Nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert curves, each
with its own projection and shift. Every curve is cut into key ranges. A query looks at the
window around its key on each curve, which bounds how far its neighbours can be. Blocks of
vectors are then measured against that bound: a block whose ball lies beyond it is skipped,
all others are searched, so the result is exact also where curves keep few neighbours close.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.llm.batches import written

CURVES = 4
AXES = 4
BITS = 12
WINDOW = 256
BLOCK_ROWS = 20_000
QUERY_ROWS = 2_000
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of whole coordinates below 2 ** bits."""
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns of each level, from the largest cube to the smallest
        low = bit - 1
        for axis in range(len(x)):
            turned = (x[axis] & bit) > 0
            swapped = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swapped)
            x[axis] ^= swapped
        bit >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    parity, bit = np.zeros(x.shape[1], dtype=np.int64), 1 << (bits - 1)
    while bit > 1:
        parity ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= parity
    keys = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys on one curve: a random projection of the directions, shifted at random."""
    random = np.random.default_rng(curve)
    axes = np.linalg.qr(random.normal(size=(vectors.shape[1], min(AXES, vectors.shape[1]))))[0]
    places = vectors @ axes / np.linalg.norm(vectors, axis=1, keepdims=True)
    places = places * np.sqrt(vectors.shape[1]) / 8 + 0.5 + random.uniform(-0.1, 0.1, axes.shape[1])
    return hilbert_keys((np.clip(places, 0, 1) * ((1 << BITS) - 1)).astype(np.int64), BITS)


def _nearest(queries: pd.DataFrame, points: pd.DataFrame, k: int) -> list[pd.DataFrame]:
    """The k nearest points of each query, ties to the smaller id; distances from differences."""
    ids, vectors = points["vec_id"].to_numpy(), np.stack(points["vector"]).astype(float)
    norms, found = (vectors**2).sum(axis=1), []
    for query_id, query in zip(queries["vec_id"], queries["vector"]):
        query = np.asarray(query, dtype=float)
        rough = norms - 2 * (vectors @ query)
        own = ids == query_id
        rough[own] = np.inf
        count = min(k, len(ids) - int(own.sum()))
        if count:
            slack = 1e-9 * (1 + norms.max() + query @ query)
            near = np.flatnonzero(rough <= np.partition(rough, count - 1)[count - 1] + slack)
            scores = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], scores))[:count]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
    return found


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k nearest distinct finds of each query, ranked from 1."""
    order = "row_number() over (partition by query_id order by score, vec_id)"
    return found.distinct().withColumn("rank", F.expr(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 10) -> DataFrame:
    """The k nearest other vectors of each query: query_id, rank, vec_id, score (Euclidean).

    `vectors` has vec_id (unique) and vector; `queries` is an SQL condition on vec_id. Null
    and zero vectors, those with null or non-finite components and those not of the most
    frequent length take no part.
    """
    valid = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(
        "vec_id is not null and size(vector) > 0 and exists(vector, x -> x != 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    length = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    valid = valid.where(F.size("vector") == (length["n"] if length else 0))
    # Of equal vectors only the k + 1 smallest ids can ever be among the k nearest.
    firsts = valid.withColumn("nth", F.expr("row_number() over (partition by vector order by vec_id)"))
    firsts = firsts.where(F.col("nth") <= k + 1).drop("nth")
    valid = firsts.where(f"not ({queries})").union(valid.where(queries))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.stack(batch["vector"].to_numpy(zero_copy_only=False))
                keys = np.stack([curve_keys(values, c) for c in range(CURVES)], axis=1)
                columns = [batch["vec_id"], batch["vector"], pa.array(list(keys), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "keys"])

    points = written(
        valid.mapInArrow(keyed, "vec_id long, vector array<double>, keys array<long>").withColumn("query", F.expr(queries))
    )
    parts = max(1, points.count() // BLOCK_ROWS)
    steps = [n / parts for n in range(1, parts)] or [1.0]
    cuts = points.agg(*[F.percentile_approx(F.col("keys")[c], steps, 100 * parts) for c in range(CURVES)]).first()
    cuts = [sorted(set(c or []))[: parts - 1] for c in cuts]
    rows = points.select("vec_id", "vector", "query", F.posexplode("keys").alias("curve", "key"))

    def ranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            curve, key = batch["curve"].to_numpy(), batch["key"].to_numpy()
            part = np.zeros(len(key), dtype=np.int64)
            for c, bounds in enumerate(cuts):
                part[curve == c] = np.searchsorted(bounds, key[curve == c], side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], names=[*batch.schema.names, "part"])

    ranges = rows.mapInArrow(ranged, "vec_id long, vector array<double>, query boolean, curve int, key long, part long")

    def windowed(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["key", "vec_id"], ignore_index=True)
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        for at in np.flatnonzero(block["query"]):
            found += _nearest(block.iloc[at : at + 1], block.iloc[max(0, at - WINDOW) : at + WINDOW + 1], k)
        return pd.concat(found)

    near = written(_best(ranges.groupBy("curve", "part").applyInPandas(windowed, FOUND), k))
    bounds = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    asked = points.where("query").select("vec_id", "vector").join(bounds, "vec_id", "left")
    groups = max(1, points.where("query").count() // QUERY_ROWS)
    asked = asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)))
    blocks = ranges.where("curve = 0").select("vec_id", "vector", "part")
    blocks = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(len(cuts[0]))).cast("array<long>")))

    def completed(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asked) and len(block):
            values = np.stack(block["vector"])
            centre = values.mean(axis=0)
            radius = np.sqrt(((values - centre) ** 2).sum(axis=1).max())
            away = np.sqrt(((np.stack(asked["vector"]) - centre) ** 2).sum(axis=1)) - radius
            found += _nearest(asked[~(away > asked["bound"].to_numpy() + 1e-9)], block, k)
        return pd.concat(found)

    rest = asked.groupBy("group", "part").cogroup(blocks.groupBy("group", "part")).applyInPandas(completed, FOUND)
    return _best(near.select("query_id", "vec_id", "score").union(rest), k).select("query_id", "rank", "vec_id", "score")
