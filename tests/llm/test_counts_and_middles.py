"""Token counts, fill-in-the-middle texts and source distances against plain recomputation, on made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from unitledger.llm import fill_middle, source_divergence, token_counts
from unitledger.llm.corpora import PIECE_MODEL, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n long, form string, output string, term string, total long"
TEXTS = [
    None, "", " ", "  ", " a", "a ", "a  b", "a\n b\t\tc ", "▁a▁▁b", "One two, three.", "One two, three.", "don't x1y2 ABC", "Ünïcödé ñandú été",
    "語" * 50 + " の 中", "🙂🙂 <0x0A> \x00 é", "<s> <unk> </s>", "has <P> inside", "<S", "<", "<<M", "a" * 3000, "lorem ipsum  dolor " * 20_000,
    "=====\n-----\n", "　x y", "unbelievableness antidisestablishmentarianism",
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts many times over, with a null id and columns whose names the operators use inside."""
    rows = [(i if i else None, t, None, None, i, "f", "o", "t", 1) for i, t in enumerate(TEXTS * 6)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(docs, nothing):
    path = tokenizer_path(PIECE_MODEL)
    library = SentencePieceProcessor(model_file=path)
    found = {r["doc_id"] or 0: (r["n_bytes"], r["n_tokens"]) for r in token_counts.token_counts(docs, path).collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(TEXTS * 6)}
    assert token_counts.token_counts(nothing, path).count() == 0


def middle_last(doc_id: int | None, text: str) -> tuple:
    """Units, form, prefix and middle length and output of one text, cut character by character."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    begin, end = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:begin], units[begin:end], units[end:]))
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_to_the_end_and_back(docs, nothing):
    rows = fill_middle.restore(fill_middle.fill_in_middle(docs)).collect()
    texts = {i if i else None: t or "" for i, t in enumerate(TEXTS * 6)}
    found = {r["doc_id"]: (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in rows}
    assert found == {i: middle_last(i, t) for i, t in texts.items()}
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert {r["doc_id"]: r["restored"] for r in rows} == texts
    assert fill_middle.restore(fill_middle.fill_in_middle(nothing)).count() == 0


def distances(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """Every distance, term by term."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    result = set()

    def distance(p: int, q: int) -> int:
        return (p - q) * (p - q) // (p + q)

    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= least]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        for source, count in groups.items():
            own = shares(count)
            pairs = {o: sum(distance(own[t], q) for t, q in shares(c).items()) for o, c in groups.items() if o != source}
            terms = {t: distance(own[t], whole[t]) for t in kept if count[t] and own[t] > whole[t]}
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                result |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)}
    return result


def test_source_distances_match_all_terms(spark, nothing, monkeypatch):
    rows = []
    for i in range(300):
        lang, source = (("en", "de", None)[i % 3], (None, "", "a", "b", "c")[i % 5])
        rows.append((i, " ".join(f"w{chr(97 + i * j % 23)} É{chr(65 + j % (i % 7 + 1))}-Même" for j in range(i % 11)), lang, source))
    rows += [(None, None, "en", "silent"), (1000, "12 34", "en", "digits"), (1001, "rare", "xx", "p"), (1002, None, "xx", "q"), (1003, "", "alone", "p")]
    docs = spark.createDataFrame([(*r, None, "f", "o", "t", 1) for r in rows], SCHEMA)
    expected = distances(rows, 10, 5)
    assert {tuple(r) for r in source_divergence.source_divergence(docs, top_terms=5).collect()} == expected
    assert ("xx", "p", "pair", "q", 0, 1) in expected
    # Many small blocks of terms add up to the same sums.
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", (7, 7))
    assert {tuple(r) for r in source_divergence.source_divergence(docs, top_terms=5).collect()} == expected
    assert source_divergence.source_divergence(nothing).count() == 0
