"""Line dedup, source divergence and collocations on small odd tables, against brute force.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from carlot.llm import divergence, linededup, phrases

SCHEMA = "doc_id long, text string, lang string, source string, n_lines int, term string, line string, row string, n long, share long"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
WORDS = "river stone Cloud garden naïve ÉTÉ morning a1 b2 c".split()


def make_text(seed: int) -> str:
    rng = random.Random(seed)
    lines = [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 9))) for _ in range(rng.randrange(1, 12))]
    return rng.choice(["\n", ", ", "\r\n", ".\n\n"]).join(lines)


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank and very long texts, null ids and groups, repeated rows, one id with two texts, clashing columns."""
    shared = "  All rights RESERVED\t"
    texts = [make_text(i) + ("\n" + shared if i % 6 == 0 else "") for i in range(70)]
    texts += [None, "", " \t\n", "\n\n\n", "éé", "x" * 9000, "river stone " * 20_000, "all rights reserved\r\n" * 3000 + "end"]
    rows = [(i, t, ["en", "de", None][i % 3 if i % 7 else 0], [None, "", "s1", "s2"][i % 4], None, "a", "b", "c", 1, 2) for i, t in enumerate(texts)]
    rows += [rows[0]] * 12 + [(3, "all rights reserved\nother", "en", "s9", *rows[0][4:]), (None, shared, "en", "s9", *rows[0][4:])]
    return spark.createDataFrame(rows, SCHEMA)


def line_key(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


@pytest.mark.parametrize("min_documents, min_chars", [(10, 1), (3, 0), (2, 12)])
def test_common_lines_go(docs, min_documents, min_chars):
    rows = docs.collect()
    holders = defaultdict(set)
    for r in rows:
        for line in (r["text"] or "").split("\n"):
            holders[line_key(line)].add(r["doc_id"] if r["doc_id"] is not None else ("no id", r["text"]))
    common = {k for k, ids in holders.items() if len(ids) >= min_documents and len(k) >= min_chars}
    assert common
    expected = Counter()
    for r in rows:
        lines = (r["text"] or "").split("\n")
        kept = [line for line in lines if line_key(line) not in common]
        expected[r["doc_id"], "\n".join(kept), len(lines), len(lines) - len(kept), r["line"]] += 1
    got = linededup.drop_common_lines(docs, min_documents=min_documents, min_chars=min_chars)
    assert got.columns == ["doc_id", "text", "lang", "source", "term", "line", "row", "n", "share", "n_lines", "n_dropped"]
    assert Counter(tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped", "line").collect()) == expected


def plain_divergence(rows, min_documents: int, top: int) -> set[tuple]:
    holders, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for r in rows:
        lang, source = r["lang"] or "", r["source"] or ""
        terms = Counter(t.translate(LOWER) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r["text"] or ""))
        uses[lang, source].update(terms)
        holders[lang].update(terms.keys())
        sources[lang].add(source)
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in holders[lang].items() if n >= min_documents]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return [1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept]

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: shares(uses[lang, s]) for s in names}
        overall = shares(sum((uses[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum(map(apart, own[s], own[o])), o.encode()) for o in names if o != s]
            terms = [(-apart(p, q), t.encode()) for t, p, q in zip(kept, own[s], overall) if uses[lang, s][t] and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return found


@pytest.mark.parametrize("min_documents, tile_sources, tile_terms", [(10, 256, 2048), (2, 1, 3), (1000, 2, 2)])
def test_divergence_matches_brute_force(docs, monkeypatch, min_documents, tile_sources, tile_terms):
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile_sources)
    monkeypatch.setattr(divergence, "TILE_TERMS", tile_terms)
    got = [tuple(r) for r in divergence.source_divergence(docs, min_documents=min_documents, top_terms=4).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_divergence(docs.collect(), min_documents, 4)


def test_shares_are_exact_beyond_64_bits(spark):
    row = spark.createDataFrame([(10**13, 3 * 10**13, 7)], "uses long, total long, n long")
    got = row.select(divergence.share(row["uses"], row["total"], row["n"])).first()[0]
    assert got == 1 + 10**9 * (10**13 + 2) // (3 * 10**13 + 14)


def plain_collocations(rows, most_words: int, min_count: int, top: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for r in rows:
        lang = "und" if r["lang"] is None else r["lang"]
        for piece in re.split("[.,;:!?\x0A-\x0D]", (r["text"] or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, most_words + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        rows = []
        for p, a in frequent.items():
            if longer[p] and 100 * longer[p] >= 50 * a:
                continue
            score, cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        found |= {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])}
    return found


@pytest.mark.parametrize("most_words, min_count, top", [(3, 10, 2000), (4, 2, 15)])
def test_collocations_match_brute_force(docs, monkeypatch, most_words, min_count, top):
    monkeypatch.setattr(phrases, "SUMMARY_BYTES", 20_000)
    got = [tuple(r) for r in phrases.collocations(docs, most_words=most_words, min_count=min_count, top=top).collect()]
    expected = plain_collocations(docs.collect(), most_words, min_count, top)
    assert expected and len(got) == len(set(got))
    assert set(got) == expected


def test_summaries_keep_every_frequent_hash():
    """Many rare hashes overflow the summary; the frequent ones, spread over all pieces, survive."""
    rng = np.random.default_rng(3)
    frequent = np.arange(1, 40, dtype=np.uint64)
    stream = np.concatenate([np.repeat(frequent, 10), rng.integers(1 << 32, 1 << 63, 30_000, dtype=np.uint64), np.repeat(np.uint64(99), 2000)])
    rng.shuffle(stream)
    summary = phrases.Summary(len(stream) // 10 + 1)
    for piece in np.array_split(stream, 50):
        summary.add(*np.unique(piece, return_counts=True))
    left = set(summary.frequent(10).tolist())
    assert summary.taken_off > 0 and len(summary.hashes) <= summary.capacity
    assert left >= {*frequent.tolist(), 99}


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for operator in (linededup.drop_common_lines, divergence.source_divergence, phrases.collocations):
        assert operator(none).collect() == []
