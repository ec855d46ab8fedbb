"""Personal data spans: exact patterns, and looser candidates judged by boosted trees."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.llm.expressions import let
from edgewise.plans.lineage import materialize

KINDS = ("email", "ip", "card", "phone")
#: A match may begin where the last one ended or where no character of its first class stands before;
#: elsewhere it could only repeat a failed attempt, at a cost that grows with the square of a long run.
_FRESH = r"(?:\G|(?<![%s]))"
#: Patterns of the four kinds.  Possessive loops match the same text without deep recursion.
PATTERNS = {
    "email": _FRESH % r"A-Za-z0-9._%+-" + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _FRESH % "0-9" + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Broader patterns that propose candidates of a kind.
GENERATORS = {
    "email": _FRESH % r"\w.+-" + r"[\w.+-]++ ?(?:@|\(at\)|\[at\]) ?[\w-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]++)++",
    "ip": _FRESH % "0-9" + r"[0-9]{1,3}(?: ?(?:\.|\(\.\)|\[\.\]|\(dot\)|\[dot\]) ?[0-9]{1,3}){3}(?![0-9])",
    "card": _FRESH % "0-9" + r"[0-9]{4}(?:[ ._/-]{1,3}[0-9]{2,7}){2,4}(?![0-9])",
    "phone": _FRESH % "0-9+(" + r"[+(]{0,2}[0-9]++(?:[ ().-]{1,3}[0-9]++)++",
}
#: What a text must hold for a kind's generator to find more than the exact pattern does.
_HINTS = {
    "email": r"@|[(\[]at[)\]]",
    "ip": r"[0-9] ?[(\[](?:\.|dot)[)\]] ?[0-9]|[0-9] \. ?[0-9]",
    "card": r"[0-9]{4}(?:[._/]|[ ._/-]{2,3})[0-9]{2}",
    "phone": r"[0-9][ ().-]{1,3}[0-9]",
}
#: Words before a number that speak against personal data.
_OTHER_NUMBERS = r"\b(?:version|order|isbn|issn|id|no|nr|page|token|ref)\b"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT = 24


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: hit.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"),
    "card": lambda hit: F.length(_digits(hit)).between(14, 19) & F.call_function("luhn_check", _digits(hit)),
    "phone": lambda hit: F.length(_digits(hit)).between(10, 15),
}


def _looser_forms(hit: Column, kind: str) -> list[Column]:
    """The same address or number as people write it when no exact pattern applies."""
    if kind == "email":
        host_dots = lambda dot: F.regexp_replace(hit, r"\.(?=[^@]*$)", dot)
        return [F.regexp_replace(h, "@", at) for h, at in ((hit, " (at) "), (host_dots(" (dot) "), " (at) "), (host_dots(" [dot] "), " [at] "))]
    if kind == "ip":
        return [F.regexp_replace(hit, r"\.", dot) for dot in ("[.]", " . ", " (dot) ")]
    if kind == "card":
        return [F.regexp_replace(hit, "[^0-9]+", gap) for gap in (".", " - ", "/")]
    national = F.regexp_replace(hit, r"^\+[0-9]{1,3}[ .-]*(?=[(0-9])", "")
    plain = [F.regexp_replace(F.regexp_replace(national, "[()]", ""), "[ .-]+", gap) for gap in ("-", ".", " ")]
    return [national, *plain, F.regexp_replace(plain[0], "^([0-9]{3})-", r"($1) ")]


def _well_formed(hit: Column, kind: str) -> Column:
    """Whether a candidate's digits make a valid address or card number, or are as many as phone numbers have without a prefix."""
    if kind == "phone":
        return F.length(_digits(hit)).between(7, 15)
    if kind == "ip":
        return VALID["ip"](F.regexp_replace(hit, "[^0-9]+", "."))
    return VALID["card"](hit) if kind == "card" else F.lit(True)


def _format(hit: Column, kind: str) -> Column:
    """How a candidate is written: a phone number's digits count by number, of the others only what stands between the parts."""
    if kind == "email":
        return F.regexp_replace(F.regexp_replace(hit, r"[\w.+-]+", "a"), r"(?: ?[(\[]a[)\]] ?a)+$", " (a) a")
    return F.regexp_replace(hit, "[0-9]" if kind == "phone" else "[0-9]+", "0")


def _running_sums(values: Column, block: int = 256) -> Column:
    """Sums of an array up to each element.  Block by block, so that the work stays near-linear."""
    last = lambda array: F.coalesce(F.try_element_at(array, F.lit(-1)), F.lit(0).cast("long"))
    sums = lambda array: F.aggregate(array, F.array().cast("array<long>"), lambda acc, x: F.concat(acc, F.array(last(acc) + x)))
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(block))
    blocks = F.transform(starts, lambda i: sums(F.slice(values, i, F.lit(block))))

    def shifted(b: Column) -> Column:
        before = F.concat(F.array(F.lit(0).cast("long")), F.slice(sums(F.transform(b, lambda x: last(x))), F.lit(1), F.size(b) - 1))
        return F.flatten(F.zip_with(b, before, lambda x, offset: F.transform(x, lambda y: y + offset)))

    return let(blocks, shifted)


def _located(hits: Column, gaps: Column) -> Column:
    """Positions and surroundings of matches, from the matches and the text between them."""
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda gap, hit: (F.length(gap) + F.length(hit)).cast("long"))
    ends = let(steps, _running_sums)
    found = F.arrays_zip(hits.alias("hit"), F.slice(gaps, F.lit(1), F.size(hits)).alias("gap"), F.slice(gaps, F.lit(2), F.size(hits)).alias("next"), ends.alias("end"))
    return F.transform(
        found,
        lambda m: F.struct(
            (m["end"] - F.length(m["hit"])).alias("start"),
            m["end"].alias("end"),
            m["hit"].alias("hit"),
            F.lower(F.right(m["gap"], F.lit(CONTEXT))).alias("before"),
            F.left(m["next"], F.lit(1)).alias("after"),
        ),
    )


def _matches(text: Column, pattern: str) -> Column:
    """All matches, leftmost and non-overlapping: array of (start, end, hit, before, after), in code points."""
    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("gaps"))
    return let(both, lambda x: F.when(F.size(x["hits"]) > 0, _located(x["hits"], x["gaps"])))


_SPANS = "array<struct<start: bigint, rank: int, end: bigint>>"
_NEEDS = {"email": "@", "phone": "+"}


def base_spans(text: Column, kind: str) -> Column:
    """Valid matches of a kind's pattern as (start, rank of the kind, end)."""
    found = _matches(text, PATTERNS[kind])
    if kind in _NEEDS:
        found = F.when(F.contains(text, F.lit(_NEEDS[kind])), found)
    valid = F.filter(found, lambda m: VALID[kind](m["hit"]))
    spans = F.transform(valid, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("rank"), m["end"]))
    return F.coalesce(spans, F.array()).cast(_SPANS)


def features(m: Column) -> list[Column]:
    """Format and context of a candidate, as numbers for the trees."""
    hit, count = m["hit"], lambda pattern: F.regexp_count(m["hit"], F.lit(pattern))
    return [
        F.length(_digits(hit)),
        F.length(hit),
        count("[A-Za-z]"),
        count(r"\."),
        count("[ -]"),
        count(r"[()]"),
        F.startswith(hit, F.lit("+")).cast("int"),
        F.contains(hit, F.lit("@")).cast("int"),
        F.length(F.regexp_extract(hit, "^[^0-9]*([0-9]*)", 1)),
        F.length(F.regexp_extract(hit, "([0-9]*)$", 1)),
        m["before"].rlike(r"\b(?:tel|phone|call|fax|mobile|contact|mail|e-mail|write)\b").cast("int"),
        m["before"].rlike(_OTHER_NUMBERS).cast("int"),
        m["after"].rlike(r"\w").cast("int"),
    ]


@dataclass
class SpanJudge:
    """Boosted trees as data: score(features) is a column, so it runs inside any expression."""

    trees: list[tuple[float, object]]
    cutoffs: dict[str, float]

    def score(self, values: Column) -> Column:
        def walk(node: object) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            index, threshold, left, right = node
            return F.when(values[index] <= threshold, walk(left)).otherwise(walk(right))

        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + weight * walk(tree)
        return total


def _tree(node) -> object:
    """A trained tree's nodes as nested (feature, threshold, left, right) and leaf values."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def train_judge(docs: DataFrame, trees: int = 6, least_precision: float = 0.98) -> SpanJudge:
    """Learn to tell personal data from look-alikes by format and context.

    Candidates come from all documents.  Those of equal kind, format and features count as one weighted example, so the
    table that the trees learn from stays small.  Those that a pattern of KINDS confirms are positive
    examples, and so are their looser forms in the same place.  The others are negative ones; but a candidate in the format of
    a positive one could be personal data itself, so it counts only after words such as `order` or `version`.  However common
    loose forms are in the texts, they are thus never taught as wrong.  The trees do not see the patterns.  On a
    third of the candidates, held out, each kind gets the lowest cutoff, from the trees' own 0 upwards, at which least_precision
    of the accepted candidates are right; without such a cutoff the kind accepts none.
    """
    texts = docs.select("text", F.xxhash64("text").alias("place"))
    found = []
    for kind, generator in GENERATORS.items():
        rows = texts.select("place", F.lit(kind).alias("kind"), F.explode(_matches(F.col("text"), generator)).alias("m"))
        hit = F.col("m.hit")
        confirmed = reduce(lambda a, b: a | b, (hit.rlike(rf"\A(?:{PATTERNS[k]})\z") & VALID[k](hit) for k in KINDS))
        own = hit.rlike(rf"\A(?:{PATTERNS[kind]})\z") & VALID[kind](hit)
        looser = F.filter(F.array(*_looser_forms(hit, kind)), lambda h: h.rlike(rf"\A(?:{generator})\z") & _well_formed(h, kind))
        forms = F.when(own, F.concat(F.array(hit), looser)).otherwise(F.array(hit))
        rows = rows.select("place", "kind", "m", confirmed.alias("right"), F.explode(F.array_distinct(forms)).alias("form"))
        found.append(rows.withColumn("format", _format(F.col("form"), kind)))
    rows = reduce(DataFrame.union, found).withColumn("m", F.col("m").withField("hit", F.col("form")))
    names = [f"f{i}" for i in range(len(features(F.col("m"))))]
    held_out = F.pmod(F.xxhash64("place", "m.start"), F.lit(3)) == 0
    described = rows.select(
        "kind", "format", F.col("right").cast("double").alias("label"), held_out.alias("held_out"), F.col("m.before").rlike(_OTHER_NUMBERS).alias("other"),
        *(f.cast("double").alias(n) for f, n in zip(features(F.col("m")), names, strict=True)),
    )
    counted = materialize(described.groupBy(*described.columns).agg(F.count(F.lit(1)).cast("double").alias("n")))
    formats = counted.where("label = 1").select("kind", "format").distinct().withColumn("usual", F.lit(True))
    taught = counted.join(formats, ["kind", "format"], "left").where("label = 1 or usual is null or other")
    table = materialize(taught.groupBy("kind", "label", "held_out", *names).agg(F.sum("n").alias("n")))
    known = {r["label"] for r in table.where("not held_out").select("label").distinct().collect()}
    if known != {0.0, 1.0}:
        return SpanJudge([], {})
    ready = VectorAssembler(inputCols=names, outputCol="features").transform(table.where("not held_out"))
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=3, weightCol="n").fit(ready)
    judge = SpanJudge([(float(w), _tree(t._call_java("rootNode"))) for t, w in zip(model.trees, model.treeWeights, strict=True)], {})
    scored = table.where("held_out").select("kind", "label", "n", judge.score(F.array(*names)).alias("score"))
    ranked = scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect()
    for kind in GENERATORS:
        right = total = 0
        own = [(r["score"], r["right"], r["n"]) for r in ranked if r["kind"] == kind and r["score"] >= 0]
        for score, good, n in [*own, (0.0, 0, 0)] if own else []:
            right, total = right + good, total + n
            if right >= least_precision * total:
                judge.cutoffs[kind] = score
    return judge


def _added_spans(text: Column, base: Column, kind: str, judge: SpanJudge) -> Column:
    """Candidates of a kind that the judge accepts and that touch no base span."""
    candidates = F.when(text.rlike(_HINTS[kind]), _matches(text, GENERATORS[kind]))
    free = F.filter(candidates, lambda m: _well_formed(m["hit"], kind) & ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    described = F.transform(free, lambda m: F.struct(m["start"], m["end"], F.array(*features(m)).alias("values")))
    accepted = F.filter(described, lambda m: judge.score(m["values"]) >= judge.cutoffs[kind])
    spans = F.transform(accepted, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("rank"), m["end"]))
    return F.coalesce(spans, F.array()).cast(_SPANS)


def find_personal_data(docs: DataFrame, judge: SpanJudge | None = None) -> DataFrame:
    """Find e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

    Returns per document doc_id, base and spans, both arrays of (start, rank, end) in order; rank is the kind's
    place in KINDS, positions are code points, the end exclusive.  base holds the patterns' valid matches.  spans adds
    the candidates that the judge accepts and that touch no base span.  Null and empty texts have none.  All
    work is done on the row itself: nothing is shuffled.
    """
    judge = judge or train_judge(docs)
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select("doc_id", "text", F.array_sort(F.concat(*(base_spans(F.col("text"), k) for k in KINDS))).alias("base"))
    added = [_added_spans(F.col("text"), F.col("base"), kind, judge) for kind in judge.cutoffs]
    return found.select("doc_id", "base", F.array_sort(F.concat("base", *added)).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")
