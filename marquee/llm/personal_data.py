"""Find and redact personal data: fixed patterns first, then candidates that boosted trees select.

All work on documents is made of built-in column functions. Generators with
high recall propose overlapping spans; their format and surroundings become
features, and gradient-boosted trees, written out as column expressions, score
them. The trees learn from the spans that the strict patterns confirm in a
bounded sample, as they stand and rewritten in other spellings, without seeing
what only those patterns check. What might be personal data in a spelling that
no pattern confirms is not learnt from.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import stored

KINDS = ("email", "ip", "card", "phone")
#: Patterns of each kind, possessive and anchored so that long runs cost one pass; they match as the plain forms do.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be tried at all.
HINTS = {"email": "@", "phone": "+"}
#: The ways to write the sign in an address.
AT = r"(?:@|\(at\)|\[at\])"
#: Generators of further candidates: numbers in groups, and addresses.
CANDIDATES = rf"[+(]?[0-9](?:[ ().-]{{0,2}}[0-9]){{6,40}}+|[A-Za-z0-9_.+-]++{AT}[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+"
#: What every candidate holds.
CANDIDATE_HINT = rf"[0-9]|{AT}"
CONTEXT = 12
#: Longer texts are searched part by part, as a match costs a look at what lies before it. A part ends after a
#: line, or after a space before a sign that neither numbers nor addresses go on with, so no match is cut.
PART = 4000
PARTS = rf"(?s).{{{PART},}}?(?:\n|\x20(?=[^0-9().\x20-]))|.+"
SPANS = "array<struct<start:int,kind:int,end:int>>"
SAMPLE_ROWS = 20_000


def found_spans(text: Column, pattern: str) -> Column:
    """Matches of a pattern with their places, as an array of (start, end, value), end exclusive, in code points."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)  # the text before, between and after the matches
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(spans: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(0)) + F.char_length(pair["gap"])
        span = F.struct(start.alias("start"), (start + F.char_length(pair["value"])).alias("end"), pair["value"].alias("value"))
        return F.concat(spans, F.array(span))

    return F.when(F.size(values) > 0, F.aggregate(pairs, none, add)).otherwise(none)


def span(start: Column, kind: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The Luhn check of a string of digits."""
    places = F.split(F.reverse(number), "(?!^)(?!$)")
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, "\\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        number = digits(value)
        return F.when(F.char_length(number).between(12, 19), passes_luhn(number)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits(value)).between(9, 15)
    return F.lit(True)


def strict_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind, as an array of (start, kind number, end)."""
    none = F.array().cast(SPANS)
    valid = F.filter(found_spans(text, PATTERNS[kind]), lambda s: is_valid(kind, s["value"]))
    spans = F.transform(valid, lambda s: span(s["start"], F.lit(KINDS.index(kind)), s["end"]))
    hint = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike("[0-9]")
    return F.when(hint, spans.cast(SPANS)).otherwise(none)


def format_features(value: Column, before: Column, after: Column) -> dict[str, Column]:
    """What the trees see of a candidate: counts of its characters and its surroundings, no checksums."""
    count = lambda chars: (F.char_length(value) - F.char_length(F.regexp_replace(value, f"[{chars}]", ""))).cast("double")
    number = lambda c: c.cast("double")
    return {
        "length": number(F.char_length(value)), "digits": count("0-9"), "letters": count("A-Za-z"), "dots": count("."),
        "spaces": count(" "), "dashes": count("-"), "brackets": count("()"), "at_signs": number(value.rlike(AT)),
        "longest_group": number(F.array_max(F.transform(F.split(value, "[^0-9]+"), lambda p: F.char_length(p)))),
        "joined_before": number(before.rlike("[\\p{L}0-9_]$")), "joined_after": number(after.rlike("^[\\p{L}0-9_]")),
        "dated": number(value.rlike("^(?:19|20)[0-9]{2}[.-][01][0-9][.-][0-3][0-9]")),
        "labelled": number(F.lower(before).rlike("tel|phone|call|mail|card|ip|fax|mobile")),
    }


class Branch(NamedTuple):
    """A node of a regression tree: the value of a feature decides between two further nodes or results."""

    feature: str
    limit: float
    low: Branch | float
    high: Branch | float


class Selector(NamedTuple):
    """Boosted trees with their weights, and the score from which a candidate is selected."""

    trees: tuple[tuple[float, Branch | float], ...]
    threshold: float

    def selects(self, row: Column) -> Column:
        def value(node: Branch | float) -> Column:
            if isinstance(node, Branch):
                return F.when(row[node.feature] <= node.limit, value(node.low)).otherwise(value(node.high))
            return F.lit(float(node))

        margin = sum((value(tree) * weight for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin)) >= self.threshold


def read_tree(description: str, names: list[str]) -> Branch | float:
    """A regression tree from its printed form."""
    lines = [line.strip() for line in description.splitlines()[1:] if line.strip()]

    def read(at: int) -> tuple[Branch | float, int]:
        if leaf := re.match(r"Predict: (\S+)", lines[at]):
            return float(leaf[1]), at + 1
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", lines[at]).groups()
        low, at = read(at + 1)
        high, at = read(at + 1)  # past the Else line
        return Branch(names[int(feature)], float(limit), low, high), at

    return read(0)[0]


def candidates(text: Column, lead: Column | None = None) -> Column:
    """Proposed spans with their features, as an array of structs. ``lead`` is what precedes the text, if anything."""
    lead = F.lit("") if lead is None else lead

    def describe(s: Column) -> Column:
        near = F.substring(text, F.greatest(s["start"] - CONTEXT + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT)))
        before = F.right(F.concat(lead, near), F.lit(CONTEXT))
        after = F.substring(text, s["end"] + 1, F.lit(1))
        fields = format_features(s["value"], before, after)
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), *(c.alias(n) for n, c in fields.items()))

    return F.transform(found_spans(text, CANDIDATES), describe)


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def respelled(text: Column, strict: Column) -> Column:
    """Strict spans in other spellings, each inside its real surroundings, as (text, start, end).

    Addresses get another sign, phone numbers lose their plus or country code or
    have other separators, and cards are written with dots. IP addresses have one spelling.
    """
    def rewrite(s: Column) -> Column:
        value = F.substring(text, s["start"] + 1, s["end"] - s["start"])
        before = F.substring(text, F.greatest(s["start"] - 2 * CONTEXT + 1, F.lit(1)), F.least(s["start"], F.lit(2 * CONTEXT)))
        after = F.substring(text, s["end"] + 1, F.lit(CONTEXT))
        national = F.concat(F.lit("0"), F.right(digits(value), F.lit(9)))
        forms = {
            "email": [F.regexp_replace(value, "@", "(at)"), F.regexp_replace(value, "@", "[at]")],
            "phone": [F.regexp_replace(value, "^\\+", ""), national, F.regexp_replace(national, "([0-9]{2})(?=[0-9])", "$1 "),
                      F.regexp_replace(F.regexp_replace(value, "^\\+", ""), "[^0-9]+", "-")],
            "card": [F.regexp_replace(digits(value), "([0-9]{4})(?=[0-9])", "$1.")],
        }
        values = F.array().cast("array<string>")
        for kind, others in forms.items():
            values = F.when(s["kind"] == KINDS.index(kind), F.array(*others)).otherwise(values)
        start = F.char_length(before)
        return F.transform(values, lambda v: F.struct(
            F.concat(before, v, after).alias("text"), start.alias("start"), (start + F.char_length(v)).alias("end")))

    return F.flatten(F.transform(strict, rewrite))


def ruled_out(c: Column, value: Column) -> Column:
    """Whether a candidate can't be personal data in any spelling.

    That holds for addresses without a domain, for parts of longer identifiers, for
    dates, and for numbers too short for a phone or too long for it and no card.
    """
    number = digits(value)
    return F.when(c["at_signs"] > 0, ~value.rlike(AT + ".*\\.")).otherwise(
        (c["joined_before"] + c["joined_after"] > 0) | ~c["digits"].between(9, 19)
        | (c["dated"] > 0) | ((c["digits"] > 15) & ~passes_luhn(number)))


def fit_selector(docs: DataFrame, precision: float = 0.98, sample_rows: int = SAMPLE_ROWS) -> Selector | None:
    """Trees that tell personal data from other numbers, learnt from at most ``sample_rows`` candidates.

    A candidate is a positive example where a strict pattern confirms exactly
    its span, or where it is such a span in another spelling. Negative ones are
    those that can't be personal data; the rest is left out. A third of the
    sample isn't learnt from and sets the threshold.
    Returns None where the sample lacks examples of either sort.
    """
    text = F.col("text")
    nowhere = F.lit(None).cast("int")
    whole = F.array(F.struct(text.alias("text"), nowhere.alias("start"), nowhere.alias("end")))
    spans = docs.where(text.rlike(CANDIDATE_HINT)).select(
        F.xxhash64("doc_id", "text").alias("key"), "text", F.concat(*(strict_spans(text, k) for k in KINDS)).alias("strict"))
    spans = spans.select("key", "strict", F.explode(F.concat(whole, respelled(text, F.col("strict")))).alias("t"))
    spans = spans.select("key", "strict", "t", F.explode(candidates(F.col("t.text"))).alias("c"))
    c, t = F.col("c"), F.col("t")
    confirmed = F.exists("strict", lambda o: (o["start"] == c["start"]) & (o["end"] == c["end"]))
    value = F.substring(t["text"], c["start"] + 1, c["end"] - c["start"])
    label = F.when(t["start"].isNotNull(), F.when((c["start"] == t["start"]) & (c["end"] == t["end"]), 1.0)).when(
        confirmed, 1.0).when(~overlaps(c, F.col("strict")) & ruled_out(c, value), 0.0)
    sample = spans.select("key", label.alias("label"), "c.*").where("label is not null").orderBy("key", "start").limit(sample_rows)
    sample = stored(sample, "span-sample").coalesce(2)
    names = [c for c in sample.columns if c not in ("key", "label", "start", "end")]
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) < 10:
        return None
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    held = F.pmod("key", F.lit(3)) == 0
    model = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=7).fit(rows.where(~held).cache())
    score = F.floor(vector_to_array("probability")[1] * 100) / 100  # rounded up, it would exclude its own candidates
    by_score = model.transform(rows.where(held)).groupBy(score.alias("p")).agg(F.sum("label"), F.count("label")).collect()
    threshold, hits, total = None, 0.0, 0
    for p, right, n in sorted(by_score, reverse=True):  # at most 101 rows
        hits, total = hits + right, total + n
        if hits >= precision * total and p >= 0.5:
            threshold = p
    if threshold is None:
        return None
    trees = tuple((float(w), read_tree(t.toDebugString, names)) for w, t in zip(model.treeWeights, model.trees))
    return Selector(trees, threshold)


def selected_spans(strict: Column, proposed: Column, selector: Selector | None) -> Column:
    """Candidates that the trees select and no strict span overlaps, as (start, kind number, end)."""
    none = F.array().cast(SPANS)
    if selector is None:
        return none
    scored = F.filter(proposed, selector.selects)
    fresh = F.filter(scored, lambda c: (c["dated"] == 0) & ~overlaps(c, strict))
    number = lambda c: F.when(c["at_signs"] > 0, 0).when((c["dots"] == 3) & (c["digits"] <= 12), 1).when(c["digits"] >= 12, 2).otherwise(3)
    return F.coalesce(F.transform(fresh, lambda c: span(c["start"], number(c), c["end"])), none)


def all_strict_spans(text: Column) -> Column:
    return F.array_sort(F.concat(*(strict_spans(text, k) for k in KINDS)))


def proposed_spans(text: Column, selector: Selector | None, lead: Column | None = None) -> Column:
    return F.lit(None) if selector is None else F.when(text.rlike(CANDIDATE_HINT), candidates(text, lead))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans leave one mark each."""
    names = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.concat(done["out"], kept, F.lit("<"), F.get(names, s["kind"]), F.lit(">")).alias("out"))

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), start, add, finish)).otherwise(text)


def searched_part(part: Column, selector: Selector | None, redacting: bool) -> Column:
    """The strict and the selected spans of a part, with their places in the whole text, and its redacted text if wanted."""
    def shifted(spans: Column) -> Column:
        return F.transform(spans, lambda s: span(s["start"] + part["start"], s["kind"], s["end"] + part["start"]))

    def finish(strict: Column, selected: Column) -> Column:
        text = redacted(part["text"], F.concat(strict, selected)) if redacting else F.lit(None).cast("string")
        return F.struct(shifted(strict).alias("strict"), shifted(selected).alias("selected"), text.alias("text"))

    text = part["text"]
    found = F.struct(all_strict_spans(text).alias("strict"), proposed_spans(text, selector, part["lead"]).alias("proposed"))
    return let(found, lambda f: let(selected_spans(f["strict"], f["proposed"], selector), lambda s: finish(f["strict"], s)))


def parts_of(text: Column) -> Column:
    """A long text in parts: (start, lead, text), where ``lead`` is the end of the part before."""
    texts = F.regexp_extract_all(text, F.lit(PARTS), F.lit(0))
    starts = F.aggregate(texts, F.array(F.lit(0)), lambda at, t: F.concat(at, F.array(F.element_at(at, -1) + F.char_length(t))))
    leads = F.concat(F.array(F.lit("")), F.transform(texts, lambda t: F.right(t, F.lit(CONTEXT))))
    zipped = F.arrays_zip(starts.alias("start"), leads.alias("lead"), texts.alias("text"))
    return F.filter(zipped, lambda p: p["text"].isNotNull())


def find_personal_data(docs: DataFrame, selector: Selector | None, redacting: bool = False) -> DataFrame:
    """Adds ``strict`` and ``selected``: arrays of (start, kind, end), by start and then kind.

    With ``redacting`` also adds ``redacted``, the text with every span replaced by its kind.

    Places count code points, ends are exclusive, and kinds number ``KINDS``.
    Null texts are empty and have no spans. The time a text takes grows with its
    length, except for long runs of numbers that only spaces separate.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    long = F.char_length(text) > 2 * PART
    short = F.when(long, "").otherwise(text)
    found = docs.select("*", F.when(long, F.transform(parts_of(text), lambda p: searched_part(p, selector, redacting))).alias("__parts"),
                        all_strict_spans(short).alias("__strict"), proposed_spans(short, selector).alias("__proposed"))
    found = found.select("*", selected_spans(F.col("__strict"), F.col("__proposed"), selector).alias("__selected"))
    whole = [F.coalesce(F.flatten(F.col("__parts")[name]), f"__{name}").alias(name) for name in ("strict", "selected")]
    if redacting:
        own = redacted(F.coalesce(F.col("text").cast("string"), F.lit("")), F.concat("__strict", "__selected"))
        whole.append(F.when(F.col("__parts").isNull(), own).otherwise(F.array_join(F.col("__parts")["text"], "")).alias("redacted"))
    return found.select("*", *whole).drop("__parts", "__strict", "__proposed", "__selected")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, selector: Selector | None) -> DataFrame:
    """The documents with personal data in ``text`` replaced by its kind, and ``n_chars`` (if there) brought up to date.

    Null texts stay null, and empty ones empty.
    """
    whole = docs.select(F.struct("*").alias("__row"), F.col("text").cast("string").alias("text"))
    found = find_personal_data(whole, selector, redacting=True)
    text = F.when(F.col("text").isNotNull(), F.col("redacted"))
    found = found.select("__row", text.alias("__text"))
    columns = {"text": F.col("__text"), "n_chars": F.char_length("__text").cast("long")}
    return found.select(*(columns.get(c, F.col("__row")[c]).alias(c) for c in docs.columns))
