"""How far the sources of each language differ in the terms that they use.

Each source has a smoothed share for every term of its language. Two sources are compared by
a chi-square-like sum over all terms, also those that neither or only one of them has. Most
shares are such zero counts, so sums start from the value for them, and only occurring
terms correct it: the index leads from each term of a source to all sources that have it, whose
corrections are added up in one row of sums. No pair of occurrences is written out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from unitledger.llm.batches import slices, small, written

#: Every ASCII character but letters parts terms; capital ASCII letters become small.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
HELD_TERMS = 1_000_000
HELD_BYTES = 64_000_000
BLOCK_ROWS = (100_000, 2_000_000)
SCALE = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """Counts per lang, source and term, summed per task in bounded memory.

    Rows with a source count occurrences, rows without one the documents of the language that have
    the term. Null values count as empty. Each part of a task can give its own row for a term.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str | None], Counter] = defaultdict(Counter)
        seen = 0
        for batch in (part for whole in batches for part in slices(whole)):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
                terms = text.translate(TERM_BYTES).split()
                held[lang, source].update(terms)
                held[lang, None].update(set(terms))
                seen += len(text)
            if seen > HELD_BYTES or sum(map(len, held.values())) > HELD_TERMS:
                yield from rows(held)
                held.clear()
                seen = 0
        yield from rows(held)

    def rows(held: dict[tuple[str, str | None], Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in held.items():
            columns = [
                pa.repeat(pa.scalar(lang, pa.string()), len(counts)),
                pa.repeat(pa.scalar(source, pa.string()), len(counts)),
                pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                pa.array(counts.values(), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "number"])

    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return texts.mapInArrow(count, "lang string, source string, term string, number long")


def _share(occurrences: str, total: str) -> Column:
    """Smoothed share of a term, in billionths from 1 upwards."""
    return F.expr(f"1 + (cast({SCALE} as decimal(20, 0)) * ({occurrences} + 2)) div greatest({total} + 2 * terms, 1)")


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def row_sums(postings: pd.DataFrame, peers: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """For each peer, the sums of distances to all peers over the terms in `postings`.

    `postings` has term, source and share; `peers` has source and the share `zero` of
    terms that the source lacks.
    """
    zero = peers["zero"].to_numpy(np.int64)
    term, names = pd.factorize(postings["term"])
    order = np.argsort(term, kind="stable")
    term = term[order]
    who = pd.Index(peers["source"]).get_indexer(postings["source"])[order]
    share = postings["share"].to_numpy(np.int64)[order]
    first = np.searchsorted(term, np.arange(len(names) + 1))
    alike = pd.DataFrame({"who": who, "share": share}).value_counts().reset_index()
    others, shares, times = (alike[c].to_numpy(np.int64) for c in ("who", "share", "count"))
    for row, own_zero in enumerate(zero):
        neither = _distance(own_zero, zero)
        sums = len(names) * neither
        np.add.at(sums, others, times * (_distance(own_zero, shares) - neither[others]))
        for own, count in zip(shares[others == row], times[others == row]):
            sums += count * (_distance(own, zero) - neither)
        mine = np.flatnonzero(who == row)
        lengths = first[term[mine] + 1] - first[term[mine]]
        own = np.repeat(share[mine], lengths)
        starts = np.repeat(first[term[mine]] - np.cumsum(lengths) + lengths, lengths)
        met = starts + np.arange(len(starts))
        peer = who[met]
        both = _distance(own, share[met]) - _distance(own_zero, share[met]) - _distance(own, zero[peer]) + neither[peer]
        np.add.at(sums, peer, both)
        yield row, sums


def _pair_sums(key: tuple, postings: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
    names = peers["source"].to_numpy()
    parts = [
        pd.DataFrame({"lang": key[0], "source": names[row], "item": np.delete(names, row), "value": np.delete(sums, row)})
        for row, sums in row_sums(postings, peers)
    ]
    return pd.concat(parts)


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Terms in fewer than `least_documents` documents of a language are left out. Returns lang,
    source, part, item, value and rank. Part `pair` has each other source of the language; part
    `term` the `top_terms` terms that the source uses more than its language, by their distance.
    Ties go to the smaller item. Null values count as empty; repeated rows count each; a language
    without kept terms has distances of 0, and an empty table gives an empty result.
    """
    together = Window.partitionBy("lang", "term")
    # Tasks have summed their rows already, so one exchange by term serves both steps.
    counted = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("number").alias("number"))
    kept = written(
        counted.withColumn("documents", F.max(F.when(F.col("source").isNull(), F.col("number"))).over(together))
        .withColumn("in_lang", F.sum(F.when(F.col("source").isNotNull(), F.col("number"))).over(together))
        .where(F.col("documents") >= least_documents)
        .drop("documents")
    )
    terms = kept.where("source is null").groupBy("lang").agg(F.count("*").alias("terms"))
    kept = kept.where("source is not null").withColumnRenamed("number", "occurrences")
    groups = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"), F.count("*").alias("rows"))
    language = Window.partitionBy("lang")
    rows = F.least(F.greatest(F.lit(BLOCK_ROWS[0]), F.count("*").over(language) ** 2), F.lit(BLOCK_ROWS[1]))
    groups = written(
        groups.join(totals, ["lang", "source"], "left")
        .join(terms, "lang", "left")
        .na.fill(0)
        .withColumn("lang_total", F.sum("total").over(language))
        .withColumn("blocks", F.ceil(F.greatest(F.sum("rows").over(language), F.lit(1)) / rows).cast("int"))
        .withColumn("zero", _share("0", "total"))
        .drop("rows")
    )
    shares = kept.join(small(groups), ["lang", "source"]).withColumn("share", _share("occurrences", "total"))

    blocked = shares.select("lang", F.expr("pmod(xxhash64(term), blocks)").cast("int").alias("block"), "term", "source", "share")
    peers = groups.select("lang", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), "source", "zero")
    sums = (
        blocked.groupBy("lang", "block")
        .cogroup(peers.groupBy("lang", "block"))
        .applyInPandas(_pair_sums, "lang string, source string, item string, value long")
    )
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marking = (
        shares.withColumn("q", _share("in_lang", "lang_total"))
        .where("share > q")
        .select("lang", "source", F.col("term").alias("item"), F.expr("(share - q) * (share - q) div (share + q)").alias("value"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top_terms)
    )
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("rank", F.row_number().over(ranked))
        .withColumn("part", F.lit("pair"))
        .select(columns)
        .unionByName(marking.withColumn("part", F.lit("term")).select(columns))
    )
