"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. Independent trees branch them by minwise tokens: all
documents that choose the same token share a node, and nodes that are still large branch
again by their next token. Members of a small node are compared exhaustively on compact
signatures; those with a likely partner are compared again on their full sets, and only
links confirmed there count. Equal sets are joined first and take part once.

Sets whose node branched take part in more trees, as similar sets part more often on a longer
path. A node that stays large is first compared in random parts. Most of its members are then
joined; the others are compared with all members, block against block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.llm.batches import slices, small, written
from unitledger.llm.components import components

TREES = 8
LEVELS = 4
ALL_TREES = 25  # (1 - 0.8 ** LEVELS) ** ALL_TREES is below 0.2 ** TREES
SIGNATURE = 64
NODE_ROWS = 4_000
BUCKET_ROWS = 40_000
SURE = 0.2  # four standard errors of a similarity of 0.8 estimated from SIGNATURE tokens
TOKEN_BYTES = 5  # of each shingle's hash when full sets are compared
SETS = "doc_id long, n_shingles long, digest binary, signature binary, tokens array<int>"

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 2**32, ALL_TREES * LEVELS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, ALL_TREES * LEVELS, dtype=np.uint64).astype(np.uint32)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer
    words than `width` is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    size = min(width, len(words))
    joined = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for at in range(size):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + len(joined)]
    joined = np.sort(_mixed(joined))
    return joined[np.append(True, joined[1:] != joined[:-1])]


def _minwise(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each permutation, one per tree and level."""
    small_hashes = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    parts = (small_hashes[at : at + 4_096] * _FACTORS + _SHIFTS for at in range(0, len(shingles), 4_096))
    return np.min([part.min(axis=0) for part in parts], axis=0)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document the size and digest of its shingle set, a signature and its minwise tokens for all trees."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for text in batch["text"].to_pylist():
                shingles = shingle_set(text, width)
                digest = np.array([shingles.sum(), _mixed(shingles + np.uint64(1)).sum()]).tobytes()
                if len(shingles):
                    tokens = _minwise(shingles)
                    rows.append((len(shingles), digest, tokens[:SIGNATURE].astype(np.uint8).tobytes(), tokens.view(np.int32)))
                else:
                    rows.append((0, digest, None, None))
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int32()))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            names = ["doc_id", "n_shingles", "digest", "signature", "tokens"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=names)

    return docs.select("doc_id", "text").mapInArrow(described, SETS)


def _large(rows: DataFrame) -> DataFrame:
    """Nodes of more than NODE_ROWS sets, with their sizes."""
    return written(rows.groupBy("node").agg(F.count("*").alias("n_rows")).where(f"n_rows > {NODE_ROWS}"))


def tree_nodes(sets: DataFrame) -> DataFrame:
    """Every set in one node of each of its trees: (node, doc_id, signature, n_rows).

    A node of more than NODE_ROWS sets branches by the next token, and its sets take part in
    ALL_TREES trees instead of TREES. `n_rows` is the size of a node that is still as large
    after LEVELS tokens, else null.
    """

    def planted(sets: DataFrame, first: int, end: int) -> DataFrame:
        path = f"named_struct('tree', t, 'path', slice(tokens, t * {LEVELS} + 1, {LEVELS}))"
        trees = F.expr(f"inline(transform(sequence({first}, {end - 1}), t -> {path}))")
        return sets.select("doc_id", "signature", trees).withColumn("node", at_level(0))

    def at_level(level: int) -> Column:
        return F.xxhash64("tree", F.slice("path", 1, level + 1))

    rows = planted(sets, 0, TREES)
    sizes = _large(rows)
    if sizes.isEmpty():
        return rows.select("node", "doc_id", "signature", F.lit(None).cast("long").alias("n_rows"))
    inner = written(rows.join(small(sizes), "node", "left_semi"))
    branched = small(inner.select("doc_id").distinct())
    settled = rows.join(small(sizes), "node", "left_anti").withColumn("n_rows", F.lit(None).cast("long"))
    inner = written(inner.unionByName(planted(sets.join(branched, "doc_id", "left_semi"), TREES, ALL_TREES)))
    for level in range(1, LEVELS):
        deeper = F.when(F.col("n_rows").isNull(), F.col("node")).otherwise(at_level(level))
        inner = inner.join(small(_large(inner)), "node", "left").withColumn("node", deeper).drop("n_rows")
    inner = inner.join(small(_large(inner)), "node", "left")
    return settled.unionByName(inner).select("node", "doc_id", "signature", "n_rows")


def _blocks(crowded: DataFrame, joined: DataFrame) -> DataFrame:
    """Members of large nodes in blocks that bring all pairs together which are not joined yet.

    `joined` has the component of every linked set. Pairs within a node's largest component
    need no comparison, so only the members outside it meet all others.
    """
    rows = crowded.join(joined, "doc_id", "left").withColumn("joined_id", F.coalesce("joined_id", "doc_id"))
    groups = rows.groupBy("node", "joined_id").agg(F.count("*").alias("n"))
    nodes = groups.groupBy("node").agg(F.max(F.struct("n", "joined_id")).alias("most"), F.sum("n").alias("n_all"))
    n_open = (F.col("n_all") - F.col("most.n")).alias("n_open")
    nodes = written(nodes.where("n_all > most.n").select("node", F.col("most.joined_id").alias("main"), "n_all", n_open))
    rows = rows.join(small(nodes), "node")
    half = NODE_ROWS // 2

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other side."""
        counts = {side: F.ceil(F.col(side) / half) for side in (own, other)}
        block = F.pmod(F.xxhash64("doc_id", "node"), counts[own])
        rows = rows.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), counts[other] - 1)))
        return rows.select(F.xxhash64("node", "n_open", "n_all").alias("node"), "doc_id", "signature")

    return dealt(rows.where("joined_id != main"), "n_open", "n_all").unionByName(dealt(rows, "n_all", "n_open"))


def _by_node(rows: DataFrame, compare: Callable[[pd.DataFrame], list], schema: str, buckets: int) -> DataFrame:
    """Apply `compare` to each node; many nodes share one bucket, a node is never cut."""

    def each(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values(["node", "doc_id"], kind="stable")
        cuts = np.flatnonzero(np.diff(bucket["node"].to_numpy())) + 1
        found = []
        for start, end in zip(np.append(0, cuts), np.append(cuts, len(bucket))):
            if end - start > 1:
                found += compare(bucket.iloc[start:end])
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64(F.col("node"), F.lit(1)), F.lit(buckets)))
    return bucketed.groupBy("bucket").applyInPandas(each, schema)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each document with its set size and the smallest document it is linked to, also in steps.

    Returns doc_id, n_shingles, component_id. Two documents are linked if their shared
    shingles are at least `percent` hundredths of all their shingles. Null and empty texts
    link with nothing and are their own component; equal texts always share one. `doc_id`
    must be unique and not null. A linked pair is missed only if it parts in every tree: for
    pairs at 0.8 at most 0.2 ** TREES, about three in a million, however often nodes branch.
    """
    sets = written(shingle_sets(docs, width))
    worded = sets.where("n_shingles > 0")
    classes = worded.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    distinct_sets = written(worded.join(classes.select("doc_id"), "doc_id", "left_semi").select("doc_id", "signature", "tokens"))
    least = (percent / 100 - SURE) * SIGNATURE

    def likely(node: pd.DataFrame) -> list:
        """Clusters of members joined by similar signatures, each named by its members."""
        node = node.drop_duplicates("doc_id")
        tokens = np.frombuffer(b"".join(node["signature"]), dtype=np.uint8).reshape(len(node), -1)
        group = np.arange(len(node))
        for at in range(len(node) - 1):
            similar = np.count_nonzero(tokens[at + 1 :] == tokens[at], axis=1) >= least
            if similar.any():
                joined = np.append(group[at + 1 :][similar], group[at])
                group[np.isin(group, joined)] = joined.min()
        ids, found = node["doc_id"].to_numpy(), []
        for name in np.flatnonzero(np.bincount(group) > 1):
            members = ids[group == name]
            cluster = int(_mixed(members.astype(np.uint64)).sum().astype(np.int64))
            found += [(cluster, int(i)) for i in members]
        return found

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            sets = [shingle_set(t, width).view(np.uint8).reshape(-1, 8) for t in batch["text"].to_pylist()]
            packed = pa.array([s[:, -TOKEN_BYTES:].tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], packed], names=["doc_id", "shingles"])

    def confirmed(node: pd.DataFrame) -> list:
        """Links that join members of a node which no earlier link has joined."""
        sizes = (node["shingles"].str.len() // TOKEN_BYTES).to_numpy()
        raw = np.frombuffer(b"".join(node["shingles"]), dtype=np.uint8).reshape(-1, TOKEN_BYTES)
        values = np.zeros((len(raw), 8), dtype=np.uint8)
        values[:, :TOKEN_BYTES] = raw
        names, tokens = np.unique(values.view("<u8").ravel(), return_inverse=True)
        starts = np.append(0, np.cumsum(sizes)[:-1])
        common = np.bincount(tokens)[tokens]
        order = np.argsort(-np.add.reduceat(common, starts) / sizes, kind="stable")
        ids, group, found = node["doc_id"].to_numpy(), np.arange(len(node)), []
        held = np.zeros(len(names), dtype=bool)
        for at in order:
            if (group == group[at]).all():
                break
            own = tokens[starts[at] : starts[at] + sizes[at]]
            held[own] = True
            shared = np.add.reduceat(held[tokens], starts, dtype=np.int64)
            held[own] = False
            linked = 100 * shared >= percent * (sizes + sizes[at] - shared)
            for other in np.unique(group[linked & (group != group[at])]):
                member = int(np.flatnonzero(linked & (group == other))[0])
                found.append((int(ids[at]), int(ids[member])))
                group[group == other] = group[at]
        return found

    def links_within(nodes: DataFrame) -> DataFrame:
        """Links that join the members of each node as far as their full sets are alike."""
        buckets = max(1, nodes.count() // BUCKET_ROWS)
        members = written(_by_node(nodes, likely, "node long, doc_id long", buckets).distinct())
        wanted = docs.select("doc_id", "text").join(small(members.select("doc_id").distinct()), "doc_id", "left_semi")
        contents = members.join(wanted.mapInArrow(full_sets, "doc_id long, shingles binary"), "doc_id")
        return _by_node(contents, confirmed, "a long, b long", max(buckets, members.count() // NODE_ROWS))

    def joined(links: DataFrame) -> DataFrame:
        return components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("joined_id"))

    nodes = tree_nodes(distinct_sets)
    part = F.pmod(F.xxhash64("doc_id", "node"), F.ceil(F.col("n_rows") / NODE_ROWS))
    parts = F.when(F.col("n_rows").isNull(), F.col("node")).otherwise(F.xxhash64("node", part))
    links = written(links_within(nodes.select(parts.alias("node"), "doc_id", "signature")))
    linked = joined(links)
    crowded = written(nodes.where("n_rows is not null").drop("n_rows"))
    if not crowded.isEmpty():
        linked = joined(links.unionByName(links_within(_blocks(crowded, linked))))
    linked = linked.withColumnRenamed("doc_id", "first_id")
    firsts = classes.select(F.col("digest"), F.col("doc_id").alias("first_id")).join(linked, "first_id", "left")
    found = worded.select("doc_id", "n_shingles", "digest").join(
        firsts.select("digest", F.coalesce("joined_id", "first_id").alias("component_id")), "digest"
    )
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.select("doc_id", "n_shingles", "component_id").unionByName(alone)
