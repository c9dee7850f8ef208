"""Document fingerprints from spot signatures.

Content words that follow a common word tell documents apart, while menus and other page
furniture have few common words. Each common word starts a chain: itself and the next two
content words. A fingerprint is the set of a text's chains. Texts with few common
words, in other languages or in tables, get more chains, which start where a hash of the words
says so. Two sets are compared by their Jaccard similarity; sets of which one is empty are not
intersected. Everything is built from SQL functions.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, French, German and Spanish that start chains.
ANCHORS = {
    "en": "a and are as at be by for from in is it not of on or that the this to was which with",
    "fr": "au avec dans des du elle en est et il la le les ne par pas pour que qui sur un une",
    "de": "als auf das dem den der des die ein eine im ist mit nicht sich sie und von zu",
    "es": "al como con del el es las lo los no para por se son su una y",
}
CHAIN = 2
LONGEST_RUN = 8
START = "^"
#: Texts with more words per chain than this get chains by hash: all of a short text's, one in eight of a long one's.
SPARSE = 5
SHORT = 200
SAMPLED = 8

_WORDS = sorted({word for words in ANCHORS.values() for word in words.split()})
# Grouped by first letter, so that most words are ruled out by one look.
_COMMON = "|".join(f"{first}(?:{'|'.join(word[1:] for word in words)})" for first, words in groupby(_WORDS, key=lambda w: w[0]))
_COMMON = rf"(?:\^|{_COMMON})"


def _hashed_chains(words: Column) -> Column:
    """Hashes of three words in a row, thinned out in long texts by the hash itself."""

    def chains(split: Column) -> Column:
        hashes = F.transform(split, lambda word, n: F.hash(word, F.get(split, n + 1), F.get(split, n + 2)))
        return F.filter(hashes, lambda h: (F.size(split) < SHORT) | (F.pmod(h, F.lit(SAMPLED)) == 0))

    # Inside a transform the words are split once, not again for each of them.
    return F.flatten(F.transform(F.array(F.split(F.trim(words), " ")), chains))


def spot_signatures(text: Column) -> Column:
    """Sorted distinct 32-bit hashes of a text's chains.

    The start of the text counts as a common word. At the end of a text chains may be shorter and
    keep a common word. Every text with a word has a signature; null and empty texts have none.
    """
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    marked = F.concat(F.lit(f" {START} "), F.ltrim(words), F.lit(" "))
    # Longer runs of common words count as content, so that no run is read again from each of its words.
    run = f"(?:{_COMMON} ){{0,{LONGEST_RUN}}}+"
    chain = rf"(?<= )(?=({_COMMON} {run}[^ ]++ (?:{run}[^ ]++ ){{0,{CHAIN - 1}}}))"
    chains = F.regexp_extract_all(marked, F.lit(chain), F.lit(1))

    def content(found: Column) -> Column:
        spaces = F.length(found) - F.length(F.replace(found, F.lit(" "), F.lit("")))
        return F.when(spaces > CHAIN + 1, F.regexp_replace(found, rf"(?<= ){_COMMON} ", "")).otherwise(found)

    def completed(spots: Column) -> Column:
        number = F.length(marked) - F.length(F.replace(marked, F.lit(" "), F.lit(""))) - 2
        sparse = (F.trim(words) != "") & (F.size(spots) * SPARSE < number + SPARSE)
        return F.when(sparse, F.concat(spots, _hashed_chains(words))).otherwise(spots)

    hashes = F.transform(F.array(F.transform(chains, lambda c: F.hash(content(c)))), completed)
    return F.coalesce(F.array_sort(F.array_distinct(F.flatten(hashes))), F.array().cast("array<int>"))


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two sets of signatures; two empty sets are alike."""
    more = F.greatest(F.size(left), F.size(right))
    shared = F.size(F.array_intersect(left, right))
    return (
        F.when(more == 0, 1.0)
        .when(F.least(F.size(left), F.size(right)) == 0, 0.0)
        .otherwise(shared / (F.size(left) + F.size(right) - shared))
    )


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as text, eight hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Documents with the text and signatures of the next one by doc_id; the first follows the last.

    Returns doc_id, text, signatures, next_text, next_signatures; null texts count as empty. Quantiles of the ids cut the
    table into `parts` ranges, and the first row of each is copied to the end of the one
    before it, so that no range needs another and texts move once.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    steps = [n / parts for n in range(1, parts)] or [0.5]
    found = docs.agg(F.min("doc_id").alias("first"), F.percentile_approx("doc_id", steps, 100 * parts).alias("cuts")).first()
    cuts = sorted({c for c in found["cuts"] or [] if c > found["first"]})
    bounds = F.lit([found["first"] or 0, *cuts]).cast("array<long>")
    jumps = [1 << n for n in reversed(range((len(cuts) + 1).bit_length()))]
    doc_id = F.col("doc_id")

    def stepped(at: Column, jump: Column) -> Column:
        return F.when((at + jump <= len(cuts) + 1) & (F.get(bounds, at + jump - 1) <= doc_id), at + jump).otherwise(at)

    own = F.aggregate(F.lit(jumps).cast("array<int>"), F.lit(0), stepped)
    ranged = docs.withColumn("part", own).withColumn("signatures", spot_signatures(F.col("text")))
    starts = F.get(bounds, F.col("part") - 1) == doc_id
    before = F.when(F.col("part") == 1, len(cuts) + 1).otherwise(F.col("part") - 1)
    copies = F.array_compact(F.array(F.struct("part", F.lit(0).alias("tail")), F.when(starts, F.struct(before.alias("part"), F.lit(1).alias("tail")))))
    after = F.expr("lead(struct(text, signatures)) over (partition by part order by tail, doc_id)")
    return (
        ranged.withColumn("copy", F.explode(copies))
        .select("doc_id", "text", "signatures", "copy.part", "copy.tail")
        .withColumn("after", F.coalesce(after, F.struct("text", "signatures")))
        .where("tail = 0")
        .select(
            "doc_id", "text", "signatures", F.col("after.text").alias("next_text"), F.col("after.signatures").alias("next_signatures")
        )
    )
