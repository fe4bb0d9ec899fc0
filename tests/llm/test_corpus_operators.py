"""Corpus operators against brute force, exact counts or known structure, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
import weakref
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import (
    byte_model, fingerprints, mixing, near_copies, packing, personal_data, repeated_passages, shared, toxicity, url_filter,
    vector_search,
)

DOCS = "doc_id long, text string, lang string, n_chars long, rate string"  # rate: a column with a clashing name


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts: list, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", len(t or ""), "x") for i, t in zip(ids, texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts() -> list:
    rng = random.Random(3)
    base = [words(rng, rng.randint(1, 300)) for _ in range(40)]
    return [*base, None, "", " ", "\n", "Été, l'an 2024... Ünïcode ½ 😀", base[0], base[1], words(rng, 9000), "a" * 5000]


def test_packing_keeps_every_token_and_leaves_no_gap(spark, odd_texts):
    docs = documents(spark, odd_texts)
    packed = packing.pack_documents(docs, max_tokens=256, with_ids=True)
    rows = packed.collect()
    from tokenizers import Tokenizer
    full = Tokenizer.from_file(packing.default_tokenizer())
    for i, text in enumerate(odd_texts):
        ids = [*full.encode(text or "", add_special_tokens=False).ids, 0]
        parts = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [x for r in parts for x in r["ids"]] == ids
        assert [r["start"] for r in parts] == list(range(0, len(ids), 256))
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in parts)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256 and len(ends) <= 1.02 * math.ceil(sum(ends.values()) / 256) + 1
    assert all(len(r["ids"]) == ends[r["sequence_id"]] for r in packing.sequences(packed).collect())


def test_pipeline_ends_in_whole_sequences(spark):
    texts = ["one two three", "four five", None]
    packed = corpus_pipeline.pack_sequences(spark, documents(spark, texts), "")
    from tokenizers import Tokenizer
    full = Tokenizer.from_file(packing.default_tokenizer())
    ids = [x for r in packing.sequences(packed).collect() for x in r["ids"]]
    assert sorted(ids) == sorted(x for t in texts for x in [*full.encode(t or "", add_special_tokens=False).ids, 0])


def test_plans_place_every_counted_length():
    rng = np.random.default_rng(1)
    for _ in range(20):
        counts = np.concatenate([[0], rng.integers(0, 5, 64) * (rng.random(64) < 0.4)])
        placed = Counter()
        for lengths, times in packing.plan_sequences(counts, 64):
            assert sum(lengths) <= 64
            for length in lengths:
                placed[length] += times
        assert placed == Counter({i: int(n) for i, n in enumerate(counts) if n})


def test_url_rules_and_terms(spark):
    cases = [
        ("http://WWW.Example.com/en/a?x#y", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.net/es/x", "a.net", "/es/x", "net/es/", "block"),
        ("http://a.net?u=/es/", "a.net", "", None, "allow"),
        ("http://free-porn.org/", "free-porn.org", "/", None, "block"),
        ("http://a.org/cheap/pills", "a.org", "/cheap/pills", None, "block"),
        ("http://a.org/essex/pills", "a.org", "/essex/pills", None, "allow"),
        ("no address", "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "h") for i, c in enumerate(cases)], "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r)[1:5] for r in url_filter.judge_urls(pages).collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases)}


def test_terms_count_only_between_other_signs():
    import ahocorasick

    terms = {"sex": False, "hot": False, "hot-sex": True, "xxx": True, "free-hot": False}
    automaton = ahocorasick.Automaton()
    for term, strict in terms.items():
        automaton.add_word(term, (strict, term))
    automaton.make_automaton()
    rng = random.Random(8)
    for _ in range(2000):
        url = "".join(rng.choices(["sex", "hot", "xxx", "free", "-", "/", ".", "_", "1", "é", "a"], k=rng.randint(0, 9)))
        found = [strict for term, strict in terms.items() if re.search(rf"(?<![^\W_]){term}(?![^\W_])", url)]
        assert url_filter.term_hits(automaton, url) == (found.count(True), found.count(False)), url


def test_mixing_meets_the_target_weights(spark):
    rng = random.Random(5)
    kinds = {"a": "alpha beta gamma delta", "b": "uno dos tres cuatro", "c": "eins zwei drei vier"}
    names = ["a"] * 150 + ["b"] * 60 + ["c"] * 30
    texts = [" ".join(rng.choices(kinds[k].split(), k=rng.randint(20, 60))) for k in names]
    docs = documents(spark, [*texts, None, ""])
    labelled = spark.createDataFrame([(i, k) for i, k in enumerate(names) if i % 3 == 0], "doc_id long, domain string")
    weights = {"a": 0.4, "b": 0.3, "c": 0.3}
    rows = mixing.mix(docs, labelled, weights).collect()
    total = sum(r["tokens"] for r in rows)
    for i, weight in enumerate(weights.values()):
        assert sum(r["rate"] * r["tokens"] * r["shares"][i] for r in rows) == pytest.approx(weight * total, rel=0.01)
    assert all(r["rate"] >= 0 and abs(r["copies"] - r["rate"]) < 1 for r in rows)
    assert mixing.mixed(docs, labelled, weights).columns == docs.columns


def python_spans(text: str) -> list[tuple]:
    """Personal data by the plain patterns (made-up text only)."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for kind, (name, pattern) in enumerate(plain.items()):
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if name == "ip" else True,
                    "card": 12 <= len(number) <= 19 and luhn, "phone": 9 <= len(number) <= 15}[name]
            if good:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_personal_data_matches_the_plain_patterns(spark):
    rng = random.Random(8)
    # Made-up text, dense in what the patterns look for.
    texts = ["".join(rng.choices("00123456789...@@--+ () aé😀%_", k=rng.randint(0, 90))) for _ in range(600)]
    texts += ["4111 1111-1111 1111", "call +1 (202) 555-0100 now", "1.2.3.4.5.6.7.8", "0" * 3000, None, "a@b.c_d@e.f"]
    found = personal_data.find_personal_data(documents(spark, texts), None)
    for row in found.select("doc_id", "strict").collect():
        assert [tuple(s) for s in row["strict"]] == python_spans(texts[row["doc_id"]] or ""), texts[row["doc_id"]]


def test_every_candidate_is_looked_at(spark):
    texts = ["call 06 12 34 56 78 now", "mail jane(at)example.org now"]  # made-up number and address
    everything = personal_data.Selector(((1.0, 5.0),), 0.5)
    rows = personal_data.redact(documents(spark, texts), everything).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["call <phone> now", "mail <email> now"]


def test_parts_of_long_texts_hold_the_spans_of_the_whole(spark, monkeypatch):
    """The same texts, whole and in short parts; the data in them are made up."""
    rng = random.Random(5)
    pieces = ["+33 6 12 34 56 78", "mail:", "jane.doe+x@example.org", "phone 06 12 34 56 78", "10.0.0.255", "4111 1111 1111 1111", "\n", ",",
              "jane(at)example.org", "été", "a", "(0) 12-34-56-78-90", "+", "2024-01-02", "."]
    texts = [" ".join(rng.choices(pieces, k=400)) for _ in range(8)] + ["1 2 3 " * 900, "x" * 9000, "a b" * 3000]
    everything = personal_data.Selector(((1.0, personal_data.Branch("labelled", 0.5, -5.0, 5.0)),), 0.5)
    found = []
    for size in (1_000_000, 40):
        monkeypatch.setattr(personal_data, "PARTS", personal_data.PARTS.replace(str(personal_data.PART), str(size)))
        monkeypatch.setattr(personal_data, "PART", size)
        rows = personal_data.find_personal_data(documents(spark, texts), everything, redacting=True).orderBy("doc_id")
        found.append([(r["strict"], r["selected"], r["redacted"]) for r in rows.collect()])
    assert found[0] == found[1] and all(strict and selected for strict, selected, _ in found[0][:8])


def test_other_spellings_of_personal_data_are_selected(spark):
    rng = random.Random(10)
    # Made-up addresses, phone numbers and keys, in spellings that the strict patterns know.
    def known(i: int) -> str:
        number = "".join(rng.choices("0123456789", k=7))
        return [f"{words(rng, 1)}.{i % 90}@mail.example.com", f"+1 (202) {number[:3]}-{number[3:]}",
                f"key{rng.getrandbits(60)}x"][i % 3]
    texts = [f"{words(rng, 8)} {known(i)} {words(rng, 8)}" for i in range(900)]
    selector = personal_data.fit_selector(documents(spark, texts))
    # Made-up data in other spellings, each the only one of its text.
    others = {"06 12 34 56 78": 3, "jane(at)example.org": 0, "bob[at]example.org": 0, "1 (202) 555-0100": 3}
    asked = [f"{words(rng, 4)} {value} {words(rng, 4)}" for value in others]
    found = personal_data.find_personal_data(documents(spark, asked), selector).orderBy("doc_id").collect()
    got = [[(r["text"][s["start"]:s["end"]], s["kind"]) for s in r["selected"]] for r in found]
    assert got == [[item] for item in others.items()]
    keys = documents(spark, [f"{words(rng, 4)} key{rng.getrandbits(60)}x {words(rng, 4)}" for _ in range(20)])
    assert personal_data.find_personal_data(keys, selector).where("size(selected) > 0").count() == 0


def test_redaction_replaces_spans_and_keeps_columns(spark):
    docs = documents(spark, ["mail joe.doe@example.com now", None, "nothing"])  # made-up address
    rows = personal_data.redact(docs, None)
    assert rows.columns == docs.columns
    assert [(r["text"], r["n_chars"]) for r in rows.orderBy("doc_id").collect()] == [
        ("mail <email> now", 16), (None, None), ("nothing", 7)]


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(2)
    shared = [words(rng, 12) for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [words(rng, rng.randint(0, 12)) + rng.choice(shared)[rng.randint(0, 20):] for _ in range(rng.randint(0, 4))]
        texts.append("é".join(parts))
    texts += [texts[3], texts[4], None, "", "x" * 400, "x" * 90]
    ids = [*range(10, 10 + len(texts) - 1), 12]  # the last repeats an id
    rows = repeated_passages.without_repeats(documents(spark, texts, ids), with_text=True).collect()
    data = [(i, (t or "").encode()) for i, t in zip(ids, texts)]
    first = {}
    for i, b in data:
        for k in range(len(b) - 49):
            first[b[k:k + 50]] = min(i, first.get(b[k:k + 50], i))
    expected = []
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected.append((i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    assert sum(e[2] for e in expected) > 1000
    by_window = repeated_passages.without_repeats(documents(spark, texts, ids), common=2).collect()
    assert sorted(map(tuple, by_window)) == sorted(expected)


def test_groups_of_passages_follow_the_bytes_of_text(spark):
    docs = spark.createDataFrame([(i, "é" * 500) for i in range(100)] + [(100, None)], "doc_id long, text string")
    assert repeated_passages.group_count(docs, 1000) == 100
    assert repeated_passages.group_count(docs) == repeated_passages.group_count(docs.limit(0)) > 0


def test_a_common_passage_does_not_gather_all_documents(spark):
    rng = random.Random(7)
    passage = words(rng, 40)
    texts = [f"{words(rng, 15)} {passage} {words(rng, 15)}" for _ in range(400)]
    docs = documents(spark, texts).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    shared = repeated_passages.anchor_hashes(docs, 4).groupBy("bucket").applyInArrow(
        lambda table: repeated_passages.shared_anchors(table, 50), "text_hash long, shared binary")
    shared = shared.groupBy("text_hash").agg(F.collect_list("shared").alias("shared"))
    around = repeated_passages.surroundings(docs.join(shared, "text_hash").coalesce(1), 16)
    sent = b"".join(r["entries"] for r in around.where("entries is not null").collect())
    _, sizes = np.unique(np.frombuffer(sent, repeated_passages.ENTRY)["hash"], return_counts=True)
    assert len(sizes) and sizes.max() <= 50


def test_passages_travel_in_less_than_half_their_bytes(spark):
    rng = random.Random(8)
    passage = words(rng, 40)
    docs = documents(spark, [f"{words(rng, 15)} {passage} {words(rng, 15)}" for _ in range(400)])
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    shared = repeated_passages.anchor_hashes(docs, 4).groupBy("bucket").applyInArrow(
        lambda table: repeated_passages.shared_anchors(table), "text_hash long, shared binary")
    docs = docs.join(shared.groupBy("text_hash").agg(F.collect_list("shared").alias("shared")), "text_hash").coalesce(1)
    plain, small = ([r["entries"] for r in repeated_passages.surroundings(docs, 4, *packed).where("entries is not null").orderBy(
        "bucket").collect()] for packed in ((), (repeated_passages.compressed,)))
    assert plain and sum(map(len, small)) < sum(map(len, plain)) / 2
    for one, other in zip(plain, small, strict=True):
        one, other = np.frombuffer(one, repeated_passages.ENTRY), repeated_passages.restored(other)
        assert all((one[name] == other[name]).all() for name in ("doc", "text", "at", "first", "last", "bytes"))


def test_byte_model_is_a_distribution_and_base_counts_are_exact(spark, odd_texts):
    rows = byte_model.score_texts(documents(spark, odd_texts)).collect()
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(odd_texts))}
    split = [[*re.findall(rb"[^\x20\x09-\x0d]+", (t or "").encode().lower()), b"\0"] for t in odd_texts]
    counts = Counter(w for i, ws in enumerate(split) if not held[i] for w in ws)
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        own = split[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held[r["doc_id"]], len(own), sum(counts[w] > 0 for w in own), n)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    seen, counts = np.unique(byte_model.contexts([b"the cat sat on the mat", b"the dog"])[0], return_counts=True)
    for context in (b"n the", b"xxthe", b"xxxxx"):  # known, known in part and never met
        following = (np.uint64(int.from_bytes(context, "big")) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        grams = np.union1d(seen, following)
        n = np.zeros(len(grams))
        n[np.searchsorted(grams, seen)] = counts
        logs = byte_model.log10_bytes(grams, n, byte_model.tree_top(*byte_model.root_sums(grams, n).values()))
        assert (10 ** logs[np.searchsorted(grams, following)]).sum() == pytest.approx(1, abs=1e-9)


def test_byte_model_mixes_contexts_of_all_lengths():
    """Chances of a bit against the weighting written out as a recursion over one small text."""
    text = b"abracadabra abracadabra"
    grams, counts = np.unique(byte_model.contexts([text])[0], return_counts=True)
    data = bytes(byte_model.DEPTH) + text + b"\0"

    def followers(context: bytes) -> list[int]:
        return [data[i] for i in range(byte_model.DEPTH, len(data)) if data[:i].endswith(context)]

    def bits(context: bytes, known: str) -> list[int]:
        return [int(format(b, "08b")[len(known)]) for b in followers(context) if format(b, "08b").startswith(known)]

    def own(seen: list[int]) -> float:
        chance, n = 1.0, [0, 0]
        for bit in seen:
            chance *= (n[bit] + 0.5) / (sum(n) + 1)
            n[bit] += 1
        return chance

    def mixed(context: bytes, known: str) -> float:
        seen = bits(context, known)
        if len(context) == byte_model.DEPTH or not seen:
            return own(seen)
        longer = math.prod(mixed(bytes([b]) + context, known) for b in set(data))
        return (own(seen) + longer) / 2

    def one(context: bytes, known: str, size: int) -> float:
        seen = bits(context[len(context) - size:], known)
        estimate = (sum(seen) + 0.5) / (len(seen) + 1)
        if size == byte_model.DEPTH:
            return estimate
        share = own(seen) / 2 / mixed(context[len(context) - size:], known)
        return share * estimate + (1 - share) * one(context, known, size + 1)

    logs = byte_model.log10_bytes(grams, counts, byte_model.tree_top(*byte_model.root_sums(grams, counts).values()))
    for gram, log in list(zip(grams.tolist(), logs))[::4]:
        context, byte = gram.to_bytes(6, "big")[:5], format(gram & 255, "08b")
        chance = 1.0
        for i, bit in enumerate(byte):
            p = one(context, byte[:i], 0)
            chance *= p if bit == "1" else 1 - p
        assert 10 ** log == pytest.approx(chance)


def test_fingerprints_of_edited_texts_and_radius_search(spark, odd_texts):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(documents(spark, odd_texts)).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        text, following = text or "", odd_texts[(i + 1) % len(odd_texts)] or ""
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["n_chars"] == len(text)
    assert rows[0]["fingerprint"] == rows[45]["fingerprint"]  # equal texts
    rng = random.Random(4)
    codes = [rng.getrandbits(63) for _ in range(50)]
    codes += [c ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for c in codes]
    prints = spark.createDataFrame([(c,) for c in codes], "fingerprint long")
    got = {(r["asked"], r["fingerprint"]) for r in fingerprints.within_radius(prints, prints).collect()}
    assert got == {(a, b) for a in codes for b in codes if (a ^ b).bit_count() <= 3}


def test_fingerprints_follow_the_votes_of_word_pairs(spark, odd_texts):
    def fingerprint(text: str) -> int:
        words = text.lower().replace("\n", " ").split(" ")
        codes = [xxhash.xxh64_intdigest(a.encode(), 42) for a in words]
        codes = [xxhash.xxh64_intdigest(b.encode(), code) for code, b in zip(codes, words[1:])] + codes[-1:]
        return sum(1 << bit for bit in range(64) if 2 * sum(code >> bit & 1 for code in codes) > len(codes))

    got = fingerprints.simhash(documents(spark, [t or "" for t in odd_texts]), "text", "doc_id").collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == {i: fingerprint(t or "") for i, t in enumerate(odd_texts)}


def test_ranges_of_ids_follow_their_distribution(spark):
    ids = [*range(1000), *range(10 ** 9, 10 ** 9 + 1000), 10 ** 17, -5, None]
    placed = fingerprints.in_ranges(documents(spark, ["a"] * len(ids), ids), 16).select("doc_id", "range").collect()
    sizes = Counter(r["range"] for r in placed)
    assert len(sizes) == 16 and max(sizes.values()) <= 2 * len(ids) / 16
    by_id = [r["range"] for r in sorted(placed, key=lambda r: -math.inf if r["doc_id"] is None else r["doc_id"])]
    assert by_id == sorted(by_id)


def test_near_copies_share_a_class(spark):
    rng = random.Random(6)
    base = [words(rng, 200) for _ in range(30)]
    near = [" ".join(w if k != 50 + i else "changed" for k, w in enumerate(t.split())) for i, t in enumerate(base[:10])]
    docs = documents(spark, [*base, *near, base[0], None, "", "", "one two"])
    got = {r["doc_id"]: (r["class_id"], r["first"]) for r in near_copies.near_copies(docs).collect()}
    assert all(got[30 + i] == (i, False) for i in range(10)) and got[40] == (0, False)
    assert all(got[i] == (i, True) for i in [*range(30), 41, 42, 43, 44])
    doubled = docs.unionByName(docs.where("doc_id = 5"))
    kept = near_copies.without_near_copies(doubled)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(30), 41, 42, 43, 44]


def test_every_near_pair_of_a_band_is_linked(spark, monkeypatch):
    """All texts share one band, which holds pairs, chains and single texts of one template."""
    rng = random.Random(12)
    template, texts = words(rng, 60), []
    for _ in range(12):
        own = words(rng, 60).split()
        for changed in range(rng.randint(1, 4)):  # each step of a chain is near to the one before
            texts.append(template + " " + " ".join(own))
            own[5 + 12 * changed] = f"new{changed}"
    docs = documents(spark, texts)
    rarity, signatures = near_copies.word_rarity(near_copies.split_texts(docs)), near_copies.signatures
    monkeypatch.setattr(near_copies, "signatures", lambda *a: signatures(*a).withColumn("bands", F.array(F.lit(1).cast("long"))))
    monkeypatch.setattr(near_copies, "BLOCK", 8, raising=False)
    hashes = near_copies.WordHashes()
    split = [hashes.array(near_copies.words_in(t)).astype(np.uint32).astype(np.uint64) for t in texts]
    sets = [near_copies.weighted_shingles(s, rarity) for s in split]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if near_copies.weighted_jaccard(a, b) >= 0.8:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert 12 <= len(set(group)) < len(texts) - 5
    assert {r["doc_id"]: r["class_id"] for r in near_copies.near_copies(docs).collect()} == dict(enumerate(group))


def test_toxicity_on_documents_it_has_not_seen(spark):
    rng = random.Random(9)
    bad = ["vile", "nasty", "foul", "awful"]  # stand-ins for insults
    rows = []
    for i in range(900):
        text, toxic = words(rng, 60), int(i % 5 == 0)
        rows.append((i, text + " " + " ".join(rng.choices(bad, k=3)) if toxic else text, int(i % 7 == 0), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows if r[0] < 600], "doc_id long, odd int, toxic int")
    chain = toxicity.fit_chain(docs, labels, ("odd", "toxic"))
    got = {r["doc_id"]: r["toxic_text"] for r in toxicity.score_toxicity(docs, chain, ("odd", "toxic")).collect()}
    assert sum(got[r[0]] == bool(r[3]) for r in rows[600:]) >= 295
    assert not got[900] and not got[901]


def test_words_of_another_operator_make_room():
    """Python workers are reused, so tokens remembered while packing would stay beside the next operator's words."""
    table = SimpleNamespace(columns=["text"], schema=None, mapInArrow=lambda keep, schema: keep)
    chain = toxicity.Chain(np.empty(0, np.uint64), (toxicity.Linear(np.zeros(0), np.zeros(0), -5.0),), 0.5)
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        kept = weakref.ref(shared.worker_memory(packing.WordTokens, file.read()))
    assert kept() is not None
    assert sum(part.num_rows for part in toxicity.without_toxic(table, chain)(iter([pa.record_batch({"text": ["", None]})]))) == 2
    assert kept() is None


def test_toxicity_holds_the_words_of_few_texts_at_once():
    model = toxicity.Linear(np.array([9.0]), np.zeros(0), -5.0)
    chain = toxicity.Chain(toxicity.WordHashes().array(["vile"]), (model,), 0.5)
    table = SimpleNamespace(columns=["doc_id", "text"], schema=None, mapInArrow=lambda keep, schema: keep)
    long = "some words that come again " * 1000
    batch = pa.record_batch({"doc_id": range(303), "text": [long + "vile" * (i % 3 == 0) for i in range(300)] + [None, "", "vile"]})
    tracemalloc.start()
    kept = [i for part in toxicity.without_toxic(table, chain)(iter([batch])) for i in part.column(0).to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert kept == [i for i in range(302) if i % 3 or i >= 300]
    assert peak < 3 * batch.nbytes


@pytest.mark.parametrize("spread", [1.0, 0.1])
def test_vector_search_finds_most_neighbours(spark, monkeypatch, spread):
    """Blocks are much smaller than the table, so what isn't in a window is never seen."""
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 32)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    monkeypatch.setattr(vector_search, "PAIRS", 50)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 16)) * spread + rng.standard_normal((30, 16))[rng.integers(0, 30, 1500)]
    vectors[100:400] = vectors[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (1500, None), (1501, [0.0] * 16), (1502, [float("nan")] * 16), (1503, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in vector_search.nearest(table, lambda i: i % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        assert r["score"] == pytest.approx(float(vectors[r["query_id"]] @ vectors[r["vec_id"]]))
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    right = 0
    for i in range(0, 1500, 20):
        scores = np.cumsum(vectors * vectors[i], axis=1)[:, -1]
        scores[i] = -np.inf
        assert len(got[i]) == 10 and i not in got[i]
        assert got[i] == sorted(got[i], key=lambda j: (-scores[j], j))
        right += len(set(got[i]) & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
    assert right >= 0.9 * 75 * 10


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, []).where(F.lit(True))
    labels = spark.createDataFrame([], "doc_id long, domain string")
    assert packing.pack_documents(docs).count() == 0
    assert mixing.mix(docs, labels, {"a": 1.0, "b": 1.0}).count() == 0
    assert repeated_passages.without_repeats(docs).count() == 0
    assert byte_model.score_texts(docs).count() == 0
    assert fingerprints.fingerprint_documents(docs).count() == 0
    assert near_copies.near_copies(docs).count() == 0
    assert personal_data.redact(docs, personal_data.fit_selector(docs)).count() == 0
    assert vector_search.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), lambda i: i > 0).count() == 0


def test_whole_pipeline_on_odd_documents(spark, tmp_path):
    """All stages over a small folder with repeated rows, null, empty and long texts; the insults are made up."""
    rng = random.Random(8)
    rows = [(i, f"{words(rng, 40)} {'zorg blat' if i % 5 == 0 else ''}", "en", "s", 1) for i in range(200)]
    rows += [rows[1], (300, rows[2][1], "en", "s", 1), (301, None, None, None, None), (302, "", "en", "s", 0),
             (303, words(rng, 20_000), "fr", "s", 1), (304, "write to someone@example.org now", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(150)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    stages, kept = dict(corpus_pipeline.STAGES), {}
    for name in ("toxicity", "near copies", "personal data"):
        docs = stages[name](spark, docs, str(tmp_path)).persist()
        kept[name] = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r["doc_id"] for r in kept["toxicity"]) == sorted(r[0] for r in rows if r[0] % 5 or r[0] >= 200)
    assert sorted(r["doc_id"] for r in kept["near copies"]) == sorted({r[0] for r in rows if r[0] % 5 or r[0] > 300} - {300})
    assert not any("@" in (r["text"] or "") for r in kept["personal data"])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} <= {r["doc_id"] for r in kept["personal data"]}
    assert packed.where("ids is null").count() == 0


def test_pipeline_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
