"""Shards of near-equal bytes from a k-d tree over document metadata.

The tree splits its widest dimension at the weighted median, again and again, until each
leaf holds its share of the bytes. Medians are found by histograms that Spark sums for all
nodes at once; only a fixed number of bins per node reaches the driver. Where many documents
tie on the split value, the hash of the text and then of the id decide, so equal texts stay
together. Texts whose copies are heavy are given whole to the emptiest shards first, and the tree
deals out the room that is left; only copies that fit no shard are split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.llm.batches import numbered, written

BINS = 2_048
TOLERANCE = 0.0005
HEAVY = 0.005  # share of a shard from which the copies of one text are placed before the tree is built


def _fraction(*columns: str) -> Column:
    """A hash as a number from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 12) / float(1 << 52)


def _heavy_texts(rows: DataFrame, shards: int) -> tuple[dict[float, int], list[float], float]:
    """Texts placed whole (hash to shard), the room left in each shard, and the size from which copies are heavy.

    Fewer than shards / HEAVY texts can be that heavy, so few that the driver can deal them out.
    """
    target = (rows.agg(F.sum("size").alias("size")).first()["size"] or 0) / shards
    copies = rows.groupBy(F.element_at("keys", -2).alias("text")).agg(F.sum("size").alias("size"))
    room, placed = [float(target)] * shards, {}
    for row in copies.where(F.col("size") > HEAVY * target).orderBy(F.desc("size"), "text").collect():
        emptiest = max(range(shards), key=room.__getitem__)
        if row["size"] <= room[emptiest]:
            placed[row["text"]] = emptiest
            room[emptiest] -= row["size"]
    return placed, room, HEAVY * target


def _cuts(rows: DataFrame, nodes: dict[int, dict], heavy: float) -> None:
    """Find for each node the keys where its rows divide at the wanted share of bytes.

    A cut is a list of bounds: rows below the first go left, rows equal to it are decided by
    the next. Each pass narrows the interval that holds the median to one bin.
    """
    todo = dict(nodes)
    while todo:
        table = rows.sparkSession.createDataFrame(
            [(n, s["dimension"], s["low"], s["high"], *(s["cut"] + [None, None])[:2], len(s["cut"])) for n, s in todo.items()],
            "node long, dimension int, low double, high double, tie0 double, tie1 double, tied int",
        )
        keys = F.array(F.element_at("keys", F.col("dimension") + 1), F.element_at("keys", -2), F.element_at("keys", -1))
        found = (
            rows.join(F.broadcast(table), "node")
            .withColumn("own", keys)
            .where("(tied < 1 or own[0] = tie0) and (tied < 2 or own[1] = tie1)")
            .withColumn("key", F.expr("own[tied]"))
            .where("key >= low and key <= high")
            .withColumn("bin", F.least(F.floor(F.try_divide(F.col("key") - F.col("low"), F.col("high") - F.col("low")) * BINS), F.lit(BINS - 1)))
            .withColumn("bin", F.coalesce("bin", F.lit(0)))
            .groupBy("node", "bin")
            .agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
            .orderBy("node", "bin")
            .collect()
        )
        for node, state in list(todo.items()):
            for row in (r for r in found if r["node"] == node):
                if state["left"] + row["size"] < state["wanted"]:
                    state["left"] += row["size"]
                    continue
                state["low"], state["high"] = row["low"], row["high"]
                single, tied = row["low"] == row["high"], len(state["cut"])
                fine = row["size"] <= TOLERANCE * state["total"]
                if fine or single and (tied == 2 or tied == 1 and row["size"] <= heavy):
                    nearer_left = state["wanted"] - state["left"] > row["size"] / 2
                    state["cut"].append(math.nextafter(row["high"], math.inf) if nearer_left else row["low"])
                    del todo[node]
                elif single:
                    state["cut"].append(row["low"])
                    state["low"], state["high"] = 0.0, 1.0
                break


def kd_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int) -> DataFrame:
    """Put every document into a shard: doc_id, size, text_crc32, shard, slot.

    `size` is the text's UTF-8 bytes plus 1, and shards have nearly equal sums of it.
    `dimensions` are numeric expressions over the documents; null counts as 0. Slots number a
    shard's documents from 0. Equal texts, repeated rows included, share a shard if they fit one. Null and
    empty texts are equal and have size 1; an empty table stays empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = [F.coalesce(c.cast("double"), F.lit(0.0)) for c in dimensions.values()]
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.array(*keys, F.shiftrightunsigned(F.xxhash64(text), 12) / float(1 << 52), _fraction("doc_id")).alias("keys"),
        )
    )
    placed, room, heavy = _heavy_texts(rows, shards)
    given = rows.sparkSession.createDataFrame([*placed.items()], "text double, shard int")
    dealt = rows.join(F.broadcast(given), F.element_at("keys", -2) == F.col("text"), "left").drop("text")
    rows = dealt.where("shard is null").drop("shard").withColumn("node", F.lit(0).cast("long"))
    leaves, spans = {0: (0, shards)}, None
    while any(count > 1 for _, count in leaves.values()):
        ranges = [f(F.col("keys")[d]).alias(f"{n}{d}") for d in range(len(keys)) for n, f in (("low", F.min), ("high", F.max))]
        split = {}
        for r in rows.groupBy("node").agg(F.sum("size").alias("size"), *ranges).collect():
            widths = [r[f"high{d}"] - r[f"low{d}"] for d in range(len(keys))]
            spans = spans or [width or 1.0 for width in widths]
            widest = max(range(len(keys)), key=lambda d: widths[d] / spans[d])
            start, count = leaves[r["node"]]
            if count > 1:
                left = sum(room[start : start + count // 2]) / max(sum(room[start : start + count]), 1)
                split[r["node"]] = {
                    "dimension": widest, "low": r[f"low{widest}"], "high": r[f"high{widest}"], "left": 0,
                    "total": r["size"], "wanted": r["size"] * left, "cut": [],
                }
        if not split:
            break
        _cuts(rows, split, heavy)
        table = rows.sparkSession.createDataFrame(
            [(n, s["dimension"], [float(c) for c in s["cut"]]) for n, s in split.items()],
            "node long, dimension int, cut array<double>",
        )
        own = F.array(F.element_at("keys", F.col("dimension") + 1), F.element_at("keys", -2), F.element_at("keys", -1))
        right = F.when(F.col("cut").isNull(), 0).when(F.slice(own, 1, F.size("cut")) < F.col("cut"), 0).otherwise(1)
        rows = rows.join(F.broadcast(table), "node", "left").withColumn("node", F.col("node") * 2 + right).drop("dimension", "cut")
        leaves = {
            2 * node + side: (start + side * (count // 2), (count - count // 2) if side else count // 2) if count > 1 else (start, count)
            for node, (start, count) in leaves.items()
            for side in ((0, 1) if count > 1 else (0,))
        }
    names = F.create_map(*[F.lit(x) for node, (start, _) in leaves.items() for x in (node, start)])
    columns = ["doc_id", "size", "text_crc32"]
    whole = dealt.where("shard is not null").select(*columns, "shard")
    return numbered(rows.select(*columns, names[F.col("node")].cast("int").alias("shard")).unionByName(whole), "shard", ["doc_id", "text_crc32"], "slot")
