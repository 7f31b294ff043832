"""Finding personal data, with built-in expressions only.

Fixed rules find e-mail and IP addresses, card and phone numbers.  Wider patterns propose further,
overlapping candidates, such as phone numbers without a country code or spelled-out addresses.  Gradient-boosted
trees judge them by their format and context.  The trees learn from all texts, in which
the rules' findings are the positive examples; they see nothing that the rules test for.  A threshold
set on held-out candidates selects what is reported.  The trees are applied as a column expression, so
a scan is one pass over the texts without a shuffle and without Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A match is never entered in its middle: the look-behinds and possessive repeats only save time.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Characters without which a rule or candidate pattern can't match.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CANDIDATES = {
    "number": r"(?<![0-9])(?:\([0-9]{1,5}\)[ -]?)?[0-9][0-9 ().-]{5,30}[0-9]",
    "address": r"[A-Za-z0-9._%+-]{2,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{2,64}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{2,64}+)++",
}
#: Characters of context on either side of a match.
AROUND = 16
#: Numbers that a running sum takes at a time.
CHUNK = 256
SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>"
FEATURES = {
    "length": lambda x: F.length(x.value),
    "digits": lambda x: F.length(F.regexp_replace(x.value, "[^0-9]", "")),
    "letters": lambda x: F.length(F.regexp_replace(x.value, "[^A-Za-z]", "")),
    "blanks": lambda x: F.length(F.regexp_replace(x.value, "[^ ]", "")),
    "dots": lambda x: F.length(F.regexp_replace(x.value, "[^.]", "")),
    "groups": lambda x: F.size(F.split(x.value, "[^0-9]+")),
    "named": lambda x: x.before.rlike("(?i)(?:tel|phone|call|fax|mobile|card|mail|contact|ip)[^A-Za-z]*$").cast("int"),
    "in_word": lambda x: (x.before.rlike("[A-Za-z0-9]$") | x.after.rlike("^[A-Za-z0-9]")).cast("int"),
    "near_digits": lambda x: F.length(F.regexp_replace(F.concat(x.before, x.after), "[^0-9]", "")),
}


@dataclass(frozen=True)
class Judge:
    """Boosted trees as plain values, and the score from which a candidate is reported.

    A tree is a number, or a tuple of feature number, bound, and the trees up to the bound and above it.
    """

    trees: list[tuple[float, object]]
    threshold: float

    def score(self, features: Column) -> Column:
        def value(tree: object) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            feature, bound, left, right = tree
            return F.when(features[feature] <= bound, value(left)).otherwise(value(right))

        return sum((value(tree) * weight for weight, tree in self.trees), F.lit(0.0))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is computed once; within array functions, Spark computes columns anew for each element."""
    return F.get(F.transform(F.array(value), use), 0)


def _scan(numbers: Column, combine: Callable[[Column, Column], Column], first: int) -> Column:
    """For each of an array's numbers, those up to it combined.

    Appending to an array copies it, so the numbers are taken in chunks: within each one, then over the chunks.
    """
    none = F.array().cast("array<int>")

    def scan(values: Column) -> Column:
        return F.aggregate(values, none, lambda done, x: F.concat(done, F.array(
            combine(F.coalesce(F.get(done, F.size(done) - 1), F.lit(first)), x))))

    def over_chunks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(CHUNK))
        return _let(F.transform(starts, lambda at: scan(F.slice(values, at, F.lit(CHUNK)))), lambda chunks: _let(
            scan(F.transform(chunks, lambda x: F.element_at(x, -1))), lambda totals: F.flatten(F.transform(
                chunks, lambda x, i: _let(F.coalesce(F.get(totals, i - 1), F.lit(first)), lambda before: F.transform(
                    x, lambda y: combine(before, y)))))))

    return _let(numbers, lambda values: F.when(F.size(values) == 0, none).otherwise(over_chunks(values)))


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern; their places follow from the lengths of the pieces between them."""
    pieces, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = _let(pieces, lambda found: F.arrays_zip(
        F.slice(found, F.lit(1), F.size(found) - 1).alias("before"), values.alias("value"),
        F.slice(found, F.lit(2), F.size(found) - 1).alias("after")))
    ends = lambda found: _scan(F.transform(found, lambda x: F.length(x.before) + F.length(x.value)), lambda a, b: a + b, 0)
    return _let(steps, lambda found: F.zip_with(found, ends(found), lambda x, end: F.struct(
        F.lit(kind).alias("kind"), (end - F.length(x.value)).alias("start"), end.alias("end"), x.value.alias("value"),
        F.right(x.before, F.lit(AROUND)).alias("before"), F.left(x.after, F.lit(AROUND)).alias("after"))))


def _luhn(digits: Column) -> Column:
    """Whether a string of digits ends with its right check digit."""
    def counted(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) + 1 - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + counted(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _by_rule(text: Column, kind: str) -> Column:
    needed = NEEDS[kind]
    possible = F.contains(text, F.lit(needed)) if needed else text.rlike("[0-9][ -]?[0-9]")
    found = F.filter(_matches(text, RULES[kind], kind), lambda x: _valid(kind, x.value))
    return F.when(possible, found).otherwise(F.array().cast(SPANS))


def _candidates(text: Column) -> Column:
    return F.when(text.rlike("[0-9@]|[(\\[]at"), F.concat(*(_matches(text, p, kind) for kind, p in CANDIDATES.items()))).otherwise(
        F.array().cast(SPANS))


def _features(x: Column) -> Column:
    return F.array(*(feature(x).cast("double") for feature in FEATURES.values()))


def _with_spans(rows: DataFrame, text: str, to: str) -> DataFrame:
    """Add ``to.base``, the rules' spans, and ``to.more``, the candidates by start, each with whether it ``meets`` one of them."""
    value = F.coalesce(F.col(text), F.lit(""))
    rows = rows.withColumn(to, F.struct(F.concat(*(_by_rule(value, kind) for kind in RULES)).alias("base"), _candidates(value).alias("more")))
    return rows.withColumn(to, F.struct(F.col(to).base.alias("base"), _marked(F.col(to).more, F.col(to).base).alias("more")))


def _marked(candidates: Column, spans: Column) -> Column:
    """Mark the candidates that meet a span: one that starts before them ends in them, or the next one starts in them."""
    last = F.lit(2**31 - 1)
    placed = lambda found, own: F.transform(found, lambda x: F.struct(x.start.alias("start"), F.lit(own).alias("own"), x.alias("span")))

    def mark(found: Column) -> Column:
        before = _scan(F.transform(found, lambda x: F.when(x.own, 0).otherwise(x.span.end)), F.greatest, 0)
        after = F.reverse(_scan(F.reverse(F.transform(found, lambda x: F.when(x.own, last).otherwise(x.start))), F.least, 2**31 - 1))
        return F.transform(F.filter(F.arrays_zip(found.alias("x"), before.alias("before"), after.alias("after")), lambda y: y.x.own), lambda y: F.struct(
            *(y.x.span[name].alias(name) for name in ("kind", "start", "end", "value", "before", "after")),
            ((y.before > y.x.start) | (y.after < y.x.span.end)).alias("meets")))

    return _let(F.sort_array(F.concat(placed(candidates, True), placed(spans, False))), mark)


def _as_written_otherwise(x: Column) -> Column:
    """A phone number without its country code, or an address spelled out: forms that the rules miss."""
    phone = x.before.endswith("+")
    spelled = F.replace(F.replace(x.value, F.lit("@"), F.lit(" (at) ")), F.lit("."), F.lit(" (dot) "))
    return F.struct(F.when(phone, F.regexp_replace(x.value, "^[0-9]{1,3}[ .-]+", "")).when(x.kind == "address", spelled).otherwise(x.value).alias("value"),
                    F.when(phone, F.regexp_replace(x.before, "[+]$", "")).otherwise(x.before).alias("before"), x.after.alias("after"))


def fit_judge(rows: DataFrame, text: str, precision: float = 0.99, min_held_out: int = 50) -> Judge | None:
    """Learn to judge candidates from all texts; copies of a text count once.

    Candidates that meet a rule's span are the positive examples, as they are and in forms that the rules miss.  Those of one in five texts are held out; the
    threshold is the lowest score from which on the share of positives among them is at least ``precision``,
    seen on ``min_held_out`` candidates or more.  There is no judge if the texts lack examples of either sort, or if no threshold is precise enough.
    """
    texts = rows.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
    # A plain explode would also filter on the number of candidates, and so search each text twice.
    found = _with_spans(texts, "text", "found").select(F.xxhash64("text").alias("text"), F.explode_outer("found.more").alias("x")).where("x is not null")
    seen = F.struct("x.value", "x.before", "x.after")
    forms = F.when(F.col("x.meets"), F.array(seen, _as_written_otherwise(F.col("x")))).otherwise(F.array(seen))
    found = found.select("text", "x.kind", "x.start", F.col("x.meets").cast("double").alias("label"), F.posexplode_outer(forms).alias("form_no", "form")).select(
        "text", "kind", "start", "form_no", "label", _features(F.col("form")).alias("features")).distinct()
    # Equal examples are one row with their number as its weight, so fitting takes time by the variety of formats, not by the texts.
    examples = found.groupBy("label", (F.pmod("text", F.lit(5)) == 0).alias("held_out"), "features").agg(F.count(F.lit(1)).cast("double").alias("n")).select(
        "label", "held_out", "n", "features", *(F.col("features")[i].alias(name) for i, name in enumerate(FEATURES))).cache()
    try:
        fitted = examples.where("not held_out")
        if fitted.select("label").distinct().count() < 2:
            return None
        rows_ = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(fitted.drop("features"))
        # With fewer bins than this, bounds would come from a sample of the examples.
        bins = max(32, isqrt(fitted.count()) + 1)
        model = GBTClassifier(labelCol="label", featuresCol="vector", weightCol="n", maxBins=bins, maxIter=10, maxDepth=4, seed=1).fit(rows_)
        trees = [(float(weight), _plain(tree._java_obj.rootNode())) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]
        scores = examples.where("held_out").select(Judge(trees, 0.0).score(F.col("features")).alias("score"), "label", "n")
        right = total = 0
        threshold = None
        # Few distinct scores exist: each tree has at most 16 leaves.
        for row in scores.groupBy("score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect():
            right, total = right + row["right"], total + row["n"]
            if right >= precision * total and total >= min_held_out:
                threshold = row["score"]
        return None if threshold is None else Judge(trees, threshold)
    finally:
        examples.unpersist()


def _plain(node) -> object:
    """A fitted tree of the JVM as plain values."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    return node.split().featureIndex(), float(node.split().threshold()), _plain(node.leftChild()), _plain(node.rightChild())


def with_personal_data(rows: DataFrame, text: str, judge: Judge | None, to: str = "personal") -> DataFrame:
    """Add the array ``to`` of all spans: ``kind``, ``start`` and ``end`` in characters.

    The rules' spans come first, by kind in the order of ``RULES``, then by start.  Candidates that the
    judge selects follow as kinds ``number`` and ``address``, unless they meet a span of a rule.  A null
    text has no spans; without a judge, only the rules count.
    """
    plain = lambda x: F.struct(x.kind.alias("kind"), x.start.alias("start"), x.end.alias("end"))
    if judge is None:
        value = F.coalesce(F.col(text), F.lit(""))
        return rows.withColumn(to, F.transform(F.concat(*(_by_rule(value, kind) for kind in RULES)), plain))
    found = F.col(to)
    chosen = F.filter(found.more, lambda x: ~x.meets & _let(_features(x), lambda features: judge.score(features) >= judge.threshold))
    of_kind = lambda found, kind: F.filter(found, lambda x: x.kind == kind)
    more = _let(F.transform(chosen, plain), lambda all_: F.concat(*(of_kind(all_, kind) for kind in CANDIDATES)))
    return _with_spans(rows, text, to).withColumn(to, F.concat(F.transform(found.base, plain), more))
