"""Personal data: generous patterns propose spans, boosted trees and fixed rules select those to redact.

Emails, IP addresses, card numbers and phone numbers are selected if they pass their format's own test.
Access keys, phone numbers without a country code and identity numbers are scored by gradient-boosted trees
from their format and their surroundings, and a kind's calibrated threshold selects among them.  The trees learn
from likely cases, such as a value assigned to a token's name, and then also judge those without such a
sign.  Keys with a provider's own prefix are always selected, and likely cases of a kind too rare to learn.  Everything runs as SQL expressions on whole texts, and texts
are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_dir

_LOCAL = "[A-Za-z0-9._%+-]"
#: Patterns of the kinds with a format test, in their order.  They find what the plain forms find, without
#: trying again inside a run that has failed or that belongs to an earlier match.
TESTED = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Further candidates, judged by the trees alone.
PROPOSED = {
    "key": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+",
    "local_phone": r"(?<![0-9+][\x20(.-])(?<![0-9+(])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
KINDS = [*TESTED, *PROPOSED]
#: A text without this has no candidate of the kind.
_NEEDS = {"email": "contains(text, '@')", "phone": "contains(text, '+')"}
#: Spans of a text whose offsets are summed up together.
BLOCK_SPANS = 100
#: Words beside a candidate that speak for personal data.
_CUES = r"(?i)(mail|phone|call|tel|fax|card|visa|address|login|key|token|secret|ssn|user|from|contact)"
#: All candidates of one kind and sign together weigh at most this much in the trees, so that rare kinds count beside frequent ones.
MOST_WEIGHT = 5_000
#: Distinct candidates that one task holds while trees are fitted, about this many.
TASK_VECTORS = 100_000
#: Candidates that a kind must have for a threshold of its own.
LEAST_SPANS = 30
#: Share of right decisions that a kind's threshold must reach, each made by trees that did not learn from the candidate.
PRECISION = 0.95
_SPAN = "struct<start:int,kind_no:int,end:int,value:string,before:string,after:string>"


def _sql(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def candidates(text: str = "text") -> Column:
    """Spans of every kind in ``text``: start and end in code points, end exclusive, with 20 characters around."""
    found = []
    for number, (kind, pattern) in enumerate({**TESTED, **PROPOSED}.items()):
        p = _sql(pattern)
        # Offsets are summed up in blocks, since an array that grows span by span is copied each time.
        block = f"""aggregate(slice(pairs, i, {BLOCK_SPANS}), struct(0 as at, cast(array() as array<{_SPAN}>) as spans),
            (a, x) -> struct(
                a.at + length(x.gap) + length(x.value) as at,
                concat(a.spans, array(struct(
                    a.at + length(x.gap) as start, {number} as kind_no, a.at + length(x.gap) + length(x.value) as end, x.value as value,
                    right(x.gap, 20) as before, left(x.next_gap, 20) as after))) as spans))"""
        found_at = "transform(m.found, (v, i) -> struct(v as value, m.gaps[i] as gap, m.gaps[i + 1] as next_gap))"
        spans = f"""transform(transform(array(struct(regexp_extract_all(text, {p}, 0) as found, split(text, {p}) as gaps)), m -> {found_at}), pairs ->
            aggregate(transform(sequence(1, greatest(size(pairs), 1), {BLOCK_SPANS}), i -> {block}),
                struct(0 as at, cast(array() as array<array<{_SPAN}>>) as spans),
                (a, b) -> struct(a.at + b.at as at, concat(a.spans, array(transform(b.spans, s -> struct(
                    a.at + s.start as start, s.kind_no as kind_no, a.at + s.end as end, s.value as value, s.before as before, s.after as after)))) as spans),
                a -> flatten(a.spans)))[0]"""
        needs = _NEEDS.get(kind, "text rlike '[0-9]'")
        found.append(f"if({needs}, {spans}, cast(array() as array<{_SPAN}>))")
    sql = f"concat({', '.join(found)})"
    return F.expr(sql.replace("text", text) if text != "text" else sql)


_DIGITS = "regexp_replace(c.value, '[^0-9]', '')"
_DIGIT = f"coalesce(try_cast(substring({_DIGITS}, -i, 1) as int), 0)"
#: No card number has more than 19 digits.
_LUHN = f"""(length({_DIGITS}) between 1 and 19 and aggregate(sequence(1, greatest(length({_DIGITS}), 1)), 0, (sum, i) -> sum +
    if(i % 2 = 1, {_DIGIT}, 2 * {_DIGIT} - if({_DIGIT} >= 5, 9, 0))) % 10 = 0)"""
_OCTETS = "forall(split(c.value, '[.]'), p -> length(ltrim('0', p)) <= 3 and coalesce(try_cast(ltrim('0', p) as int), 0) <= 255)"
#: Whether candidate ``c`` passes its own format's test.
PASSES = f"""case c.kind_no when 0 then true when 1 then {_OCTETS} when 2 then {_LUHN}
    when 3 then length({_DIGITS}) between 10 and 15 else false end"""
#: What assigns a value to a secret's name, such as ``token = "``.
_ASSIGNED = r"""(?i)(key|token|secret|passw(or)?d|pwd|credentials?)[A-Za-z0-9_-]*["']?[\x20]*(=>|[:=]+)[\x20]*["']?$"""
#: Parts of letters only or digits only, as in titles, dates and plain numbers.
_PLAIN_PARTS = r"^[_-]*+(?:[A-Za-z]++|[0-9]++)(?:[_-]++(?:[A-Za-z]++|[0-9]++))*+[_-]*+$"
#: Prefixes that access keys of well-known providers have.
_PREFIXED = "(c.kind_no = 4 and c.value rlike '^(AKIA|ASIA|ghp_|gho_|sk-|xox)')"
#: Likely cases, which the trees learn from; where a kind is too rare for a threshold, these are selected.
_SIGN = f"""case when c.kind_no < 4 then {PASSES}
    when c.kind_no = 4 then {_PREFIXED} or not c.value rlike {_sql(_PLAIN_PARTS)}
        and (c.before rlike {_sql(_ASSIGNED)} or c.value rlike '^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).+$')
    when c.kind_no = 5 then c.value rlike '^[(]?[2-9][0-9]{{2}}[^0-9]+[2-9]'
    else not c.value rlike '^(000|666|9)|-00-|-0000$' end"""
#: Format and surroundings of candidate ``c``, as numbers.
FEATURES = [
    "c.kind_no",
    "length(c.value)",
    f"length({_DIGITS})",
    "length(regexp_replace(c.value, '[^A-Z]', ''))",
    "length(regexp_replace(c.value, '[^a-z]', ''))",
    "length(regexp_replace(c.value, '[A-Za-z0-9]', ''))",
    "ascii(substring(c.value, 1, 1))",
    "ascii(substring(regexp_replace(c.value, '^[^0-9]*', ''), 1, 1))",
    f"if({_LUHN}, 1, 0)",
    "if(c.kind_no = 1, array_max(transform(split(c.value, '[.]'), p -> coalesce(try_cast(p as int), 999))), 0)",
    f"if(c.before rlike {_sql(_CUES)}, 1, 0)",
    "if(c.before rlike '[A-Za-z0-9]$', 1, 0)",
    "if(c.after rlike '^[A-Za-z0-9]', 1, 0)",
]


@dataclass(frozen=True)
class SpanModel:
    """The trees' summed score of candidate ``c`` as SQL, and the least score of each kind that is redacted.

    Of a kind without a threshold, the likely cases are selected.
    """

    margin: str
    threshold: dict[int, float]


def _tree_sql(lines: list[str]) -> str:
    """One tree's printed form as nested conditions."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return f"{float(line.split(':')[1])!r}D"
    number, limit = line.removeprefix("If (feature ").rstrip(")").split(" <= ")
    low = _tree_sql(lines)
    lines.pop(0)  # the matching Else
    return f"if(f[{number}] <= {float(limit)!r}D, {low}, {_tree_sql(lines)})"


def _fit_margin(vectors: DataFrame, number: int) -> str:
    """Trees fitted on at most ``number`` weighted feature vectors, as the SQL of their summed score.

    Spark looks for the limits that trees split at in 10,000 vectors or, if that is more, the square of ``maxBins``.
    With more vectors than that it would take a sample, so ``maxBins`` grows with their number.
    """
    tasks = 2 + number // TASK_VECTORS
    bins = 32 if number <= 10_000 else math.isqrt(number) + 1
    rows = vectors.groupBy("f", "kind_no", "label").agg(F.sum("weight").alias("weight")).orderBy("kind_no", "label", "f").coalesce(tasks)
    model = GBTClassifier(maxIter=8, maxDepth=3, maxBins=bins, stepSize=0.3, seed=7, weightCol="weight").fit(rows.withColumn("features", array_to_vector("f")))
    trees = [_tree_sql(t.toDebugString.splitlines()[1:]) for t in model.trees]
    return " + ".join(f"{w!r}D * {t}" for w, t in zip(model.treeWeights, trees))


def fit_spans(documents: DataFrame) -> SpanModel:
    """Trees and thresholds from every candidate in all documents.

    Equal candidates are counted and then weigh accordingly.  The thresholds come from judging each half of the
    candidates by trees that learned from the other half; the final trees learn from both.
    With too few candidates of either sign there are no trees, and only likely cases are selected.
    """
    path = run_dir(documents.sparkSession, "span-candidates")
    (
        documents.select("doc_id", F.explode(candidates()).alias("c"))
        .select(
            F.expr(f"array({', '.join(f'cast({f} as double)' for f in FEATURES)})").alias("f"),
            F.expr(f"cast({_SIGN} as double)").alias("label"),
            F.expr("c.kind_no").alias("kind_no"),
            F.pmod(F.xxhash64("doc_id", F.expr("c.start"), F.expr("c.value")), F.lit(2)).alias("half"),
        )
        .write.parquet(path)
    )
    found = documents.sparkSession.read.parquet(path).groupBy("f", "label", "kind_no", "half").count()
    by_kind = found.groupBy("kind_no", "label").agg(F.sum("count").alias("n"), F.count("*").alias("vectors")).collect()
    sizes = {(r["kind_no"], r["label"]): r["n"] for r in by_kind}
    signs = {sign: sum(n for (_, s), n in sizes.items() if s == sign) for sign in (0.0, 1.0)}
    if min(signs.values()) < 10 or found.select("half", "label").distinct().count() < 4:
        return SpanModel("0D", {})
    weights = " ".join(f"when kind_no = {k} and label = {s!r}D then {min(1.0, MOST_WEIGHT / n)!r}D" for (k, s), n in sorted(sizes.items()))
    vectors = found.withColumn("weight", F.expr(f"count * case {weights} end")).cache()
    number = sum(r["vectors"] for r in by_kind)
    halves = [_fit_margin(vectors.where(F.col("half") != half), number) for half in (0, 1)]
    margin = _fit_margin(vectors, number)
    vectors.unpersist()
    scored = found.select("kind_no", "label", "count", F.expr(f"round(if(half = 0, {halves[0]}, {halves[1]}), 3)").alias("score"))
    scored = scored.groupBy("kind_no", "score").agg(F.sum(F.col("label") * F.col("count")), F.sum("count"))
    threshold: dict[int, float] = {}
    tally: dict[int, list[float]] = {}
    last_right: dict[int, float] = {}
    by_score = sorted(scored.collect(), key=lambda r: -r[1])
    for kind, score, right, n in by_score:
        total = tally.setdefault(kind, [0.0, 0.0])
        total[0] += right
        total[1] += n
        if total[0] >= PRECISION * total[1]:
            threshold[kind] = last_right[kind] = score
        elif threshold.get(kind) == last_right.get(kind, score):
            threshold[kind] = (threshold[kind] + score) / 2  # halfway to the first score that is too low
    many = {k for k in threshold if sum(n for (kind, _), n in sizes.items() if kind == k) >= LEAST_SPANS}
    return SpanModel(margin, {k: t - 0.0005 for k, t in threshold.items() if k in many})


def with_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``documents`` with two array columns of spans (start, kind_no, end): ``tested`` and ``spans``.

    ``tested`` holds all spans that pass their format's test, ``spans`` those and, where no tested span
    lies, the further kinds' candidates that the trees select.  Both are ordered by start, then kind.  A null text has no spans.
    """
    keep = "struct(c.start as start, c.kind_no as kind_no, c.end as end)"
    cases = " ".join(f"when {k} then {t!r}D" for k, t in model.threshold.items() if k >= len(TESTED))
    limit = f"case c.kind_no {cases} end" if cases else "cast(null as double)"
    features = f"array({', '.join(f'cast({f} as double)' for f in FEATURES)})"
    chosen = f"coalesce(exists(array({features}), f -> {model.margin} >= {limit}), {_SIGN}, false)"
    return (
        documents.withColumn("_found", F.when(F.col("text").isNotNull(), candidates()))
        .withColumn("tested", F.expr(f"array_sort(transform(filter(coalesce(_found, array()), c -> {PASSES}), c -> {keep}))"))
        .withColumn(
            "spans",
            F.expr(
                f"""array_sort(concat(tested, transform(filter(coalesce(_found, array()), c -> c.kind_no >= {len(TESTED)}
                and not exists(tested, t -> t.start < c.end and c.start < t.end) and ({_PREFIXED} or {chosen})), c -> {keep})))"""
            ),
        )
        .drop("_found")
    )


def span_list(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat(array({names})[s.kind_no], ':', s.start, ':', s.end)), ',')")


def redacted(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``documents`` with every selected span of ``text`` replaced by its kind in brackets; other columns stay."""
    names = ", ".join(f"'[{k.upper()}]'" for k in KINDS)
    text = f"""if(size(spans) = 0, text, aggregate(spans, struct(0 as at, '' as out),
        (a, s) -> struct(greatest(a.at, s.end) as at, concat(a.out, if(s.start >= a.at,
            concat(substring(text, a.at + 1, s.start - a.at), array({names})[s.kind_no]), '')) as out),
        a -> concat(a.out, substring(text, a.at + 1))))"""
    own = documents.select(F.struct("*").alias("row"), F.col("text"))
    return with_spans(own, model).select(F.col("row").withField("text", F.expr(text)).alias("row")).select("row.*")
