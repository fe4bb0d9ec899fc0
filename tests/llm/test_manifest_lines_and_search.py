"""Manifest, line deduplication and lexical search against brute force, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.llm import lexical_search, line_dedup, manifest

SCHEMA = "doc_id long, text string, source string, rank string, path string"  # two columns with clashing names


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], SCHEMA)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def up(level: list[str]) -> list[str]:
    return [sha(*level[i:i + 3]) for i in range(0, len(level), 3)]


def siblings(level: list[str], place: int) -> str:
    out = ""
    while len(level) > 1:
        first = place - place % 3
        out += "".join(h for i, h in enumerate(level[first:first + 3], first) if i != place)
        level, place = up(level), place // 3
    return out


def root_of(level: list[str]) -> str:
    while len(level) > 1:
        level = up(level)
    return level[0]


@pytest.mark.parametrize("cell_levels", [1, 2, 5])
def test_manifest_equals_trees_built_in_one_place(spark, monkeypatch, cell_levels):
    monkeypatch.setattr(manifest, "CELL_LEVELS", cell_levels)
    sizes = {None: 3, "": 1, "a": 4, "Z": 9, "é": 10, "hot": 90}
    ids = random.Random(1).sample(range(1000), sum(sizes.values()))
    rows = [(ids.pop(), f"text {s}", s) for s, n in sizes.items() for _ in range(n)]
    docs = frame(spark, rows)
    leaves = docs.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    found = manifest.manifest(leaves).withColumn("proof", manifest.siblings_digest(F.col("path"))).withColumn(
        "again", manifest.folded(F.col("leaf"), F.col("path"))).withColumn("other", manifest.folded(F.lit("0"), F.col("path")))
    found = {r["doc_id"]: r for r in found.collect()}
    size = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, t, s in sorted(rows):
        groups[s].append((i, sha(size(i), size(s), size(t))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [root_of([h for _, h in groups[s]]) for s in names]
    assert len(found) == len(rows)
    for at, name in enumerate(names):
        level = [h for _, h in groups[name]]
        for place, (i, h) in enumerate(groups[name]):
            r = found[i]
            assert (r["leaf"], r["subroot"], r["root"], r["again"]) == (h, subroots[at], root_of(subroots), root_of(subroots))
            assert r["proof"] == sha(siblings(level, place) + siblings(subroots, at)) and r["other"] != r["root"]


def test_manifest_of_repeated_rows_and_of_none(spark):
    leaves = frame(spark, [(1, "a", "s"), (1, "a", "s"), (None, None, "s")]).withColumn("leaf", manifest.row_digest(F.col("text")))
    found = manifest.manifest(leaves).collect()
    assert len(found) == 3 and {r["root"] for r in found} == {sha(sha("-"), sha("1:a"), sha("1:a"))}
    assert not manifest.manifest(leaves.limit(0)).collect()


def without_lines(rows: list, least: int) -> dict:
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    held = defaultdict(set)
    for i, t, _ in rows:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 10:
                held[key(line)].add(i)
    return {(i, t): [line for line in (t or "").split("\n") if len(held[key(line)]) < least or i == min(held[key(line)])]
            for i, t, _ in rows}


@pytest.mark.parametrize("least", [2, 3])
def test_repeated_lines_go_except_in_the_first_document(spark, least):
    rng = random.Random(2)
    pool = ["A line of TEXT", "a line of text\r", " \ta line of text", "Été à la mer", "été à la mer", "short", "", "x" * 10,
            "😀" * 10, "x" * 9, " padded line ", "common to nearly all"]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 8))), None) for i in rng.sample(range(-50, 50), 60)]
    rows += [(100, None, None), (101, "", None), (102, "\n\n", None), (103, "\n".join(f"line number {i % 7000}" for i in range(20000)), None),
             (104, "\n".join(f"LINE number {i}" for i in range(9000)), None), rows[0], (rows[0][0], "a line of text\nmore of it", None)]
    expected = without_lines(rows, least)
    found = line_dedup.without_repeated_lines(frame(spark, rows), min_documents=least)
    texts = {(i, t): "\n".join(kept) for (i, t), kept in expected.items()}
    got = Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect())
    lines = {k: len((k[1] or "").split("\n")) for k in texts}
    assert got == Counter((i, texts[i, t], lines[i, t], lines[i, t] - len(expected[i, t])) for i, t, _ in rows)


def test_common_lines_give_the_same_result_as_rare_ones(spark, monkeypatch):
    rows = [(i, f"the same line everywhere\nonly here {i}", None) for i in range(50)]
    results = []
    for share in (1e-9, 1.0):
        monkeypatch.setattr(line_dedup, "COMMON_SHARE", share)
        results.append({r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(frame(spark, rows)).collect()})
    assert results[0] == results[1] == {i: (rows[0][1] if not i else f"only here {i}") for i in range(50)}


def test_line_deduplication_of_rows_without_id_and_of_none(spark):
    rows = [(None, "a line of text", None), (None, "a line of text\nb", None), (5, "a line of text", None)]
    found = line_dedup.without_repeated_lines(frame(spark, rows))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found.collect()) == [(0, ""), (0, "b"), (5, "a line of text")]
    assert not line_dedup.without_repeated_lines(frame(spark, rows).limit(0)).collect()


def ranking(docs: list, items: list, k: int) -> set:
    terms = lambda t: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(i, Counter(terms(t))) for i, t, _ in docs]
    n = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(w for _, c in counted for w in c)
    out = set()
    for item_id, text in items:
        scores = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                        for w in terms(text))
            if score > 0:
                scores.append((-score, i))
        out |= {(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("at_once, item_bytes", [(2_000_000, 8_000_000), (50, 300)])
def test_search_equals_brute_force(spark, monkeypatch, at_once, item_bytes):
    monkeypatch.setattr(lexical_search, "AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    rng = random.Random(3)
    pool = ["the", "The", "cat", "cats", "at", "Été", "été", "x1", "1", " ", "end\u0085", "naïve", "dog-house", "😀", "İ", *"abcdefghij"]
    docs = [(i, rng.choice([" ", "\n", ". "]).join(rng.choices(pool, k=rng.randint(0, 60))), None) for i in range(120)]
    docs += [(200, None, None), (201, "", None), (202, " .\n", None), (203, "cat " * 5000, None), (204, docs[3][1], None), (205, docs[3][1], None)]
    items = [(i, " ".join(rng.choices(pool, k=rng.randint(1, 12)))) for i in range(30)] + [(40, None), (41, "?!"), (42, "unknown")]
    table = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, rank string")
    found = [tuple(r) for r in lexical_search.search(frame(spark, docs), table, k=7).collect()]
    assert len(found) == len(set(found)) and set(found) == ranking(docs, items, 7)


def test_search_of_nothing(spark):
    docs, items = frame(spark, [(1, "a b", None)]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert not lexical_search.search(docs, items.limit(0)).collect()
    assert not lexical_search.search(docs.limit(0), items).collect()
