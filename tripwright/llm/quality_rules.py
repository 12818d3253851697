"""Quality rules learnt from labelled documents as an ordered decision list.

Text statistics are built-in column expressions.  Rules are grown by
sequential covering: each rule is a conjunction of thresholds on the
statistics, extended by the condition that best separates the poor documents
it covers from the good ones, then pruned on rows held back for that.  Every
step reads counts per statistic and threshold that Spark has aggregated, never
rows.  The finished list is one conditional Spark expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.rows import keep_rows
from tripwright.session import new_work_dir

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "A-Z"
WINDOW = 5

#: Statistics that rules may test: a count, or one count as a share of another.
RULE_INPUTS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}


def _n_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules rest on, computed over the whole text.

    Words are what stands between ASCII white space.  ``n_repeat_words``
    counts the words inside five-word windows that occur at least twice in the
    text.  A null or empty text has zero of everything.
    """
    t = "_stat_"
    text, words, one, two, four, grams, placed, at = (
        F.col(t + c) for c in ("text", "words", "one", "two", "four", "grams", "placed", "at"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    out = docs.withColumn(t + "text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    out = out.withColumns({t + "lines": lines, t + "words": F.filter(
        F.split(F.btrim(text, F.lit(WHITE_SPACE)), "[ \\t-\\r]+"), lambda w: w != "")})
    # Hashes of one, two, four and then five consecutive words; zip_with pads the shorter side with null.
    joined = lambda a, b: F.xxhash64(a, b)
    out = out.withColumn(t + "one", F.transform(words, lambda w: F.xxhash64(w)))
    out = out.withColumn(t + "two", F.zip_with(one, F.slice(one, F.lit(2), F.size(one)), joined))
    out = out.withColumn(t + "four", F.zip_with(two, F.slice(two, F.lit(3), F.size(one)), joined))
    out = out.withColumn(t + "grams", F.slice(
        F.zip_with(four, F.slice(one, F.lit(5), F.size(one)), joined),
        F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))))
    # Most texts repeat no window; only the others are searched for the words concerned.
    out = out.withColumn(t + "placed", F.when(
        F.size(F.array_distinct(grams)) < F.size(grams),
        F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    out = out.withColumn(t + "at", F.sort_array(F.transform(
        F.filter(placed, lambda s, i: F.get(placed, i - 1)["h"].eqNullSafe(s["h"])
                 | F.get(placed, i + 1)["h"].eqNullSafe(s["h"])),
        lambda s: s["i"])))
    covered = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.aggregate(words, F.lit(0), lambda n, w: n + F.length(w)),
        "n_symbols": _n_of(text, SYMBOLS),
        "n_dup_lines": F.size(t + "lines") - F.size(F.array_distinct(t + "lines")),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)),
        "n_capitals": _n_of(text, CAPITALS),
        "n_lines": F.size(t + "lines"),
    }
    out = out.withColumns({k: v.cast("long") for k, v in counts.items()})
    return out.drop(*[t + c for c in ("text", "words", "lines", "one", "two", "four", "grams", "placed", "at")])


def fails_base_rules() -> Column:
    """Fewer than ten words, or more than a fifth of the words repeated."""
    n = F.col("n_words")
    return (n < 10) | (100 * F.col("n_repeat_words") > 20 * n)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return F.coalesce(value > self.threshold if self.above else value <= self.threshold, F.lit(False))

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass
class DecisionList:
    """Conjunctions in the order they were learnt; the first that holds rejects a document."""

    rules: list[tuple[Condition, ...]] = field(default_factory=list)

    def rejects(self) -> Column:
        verdict = None
        for rule in self.rules:
            holds = _all(rule)
            verdict = F.when(holds, True) if verdict is None else verdict.when(holds, True)
        return F.lit(False) if verdict is None else verdict.otherwise(False)

    def __str__(self) -> str:
        return "\n".join("reject if " + " and ".join(map(str, r)) for r in self.rules)


def _all(rule: Sequence[Condition]) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.column()
    return out


def _bin(feature: str, cuts: list[float]) -> Column:
    """Number of cuts below the value; -1 where it is null."""
    return F.when(F.col(feature).isNull(), -1).otherwise(
            F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(feature))))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition, float] | None:
    """The threshold with the highest information gain (FOIL) for the poor rows among ``rows``."""
    bins = [F.struct(F.lit(f).alias("feature"), _bin(f, c).alias("bin")) for f, c in cuts.items()]
    counted = rows.select("poor", F.explode(F.array(*bins)).alias("b")) \
        .groupBy("b.feature", "b.bin").agg(F.sum("poor").alias("poor"), F.count("*").alias("n")).collect()
    table = {f: [[0, 0] for _ in range(len(c) + 1)] for f, c in cuts.items()}
    for r in counted:
        if r["bin"] >= 0:  # -1: the statistic is null
            table[r["feature"]][r["bin"]] = [r["poor"], r["n"] - r["poor"]]
    p0, n0 = (sum(x[i] for x in next(iter(table.values()))) for i in (0, 1))
    best = None
    for f, parts in table.items():
        low_p = low_n = 0
        all_p, all_n = (sum(x[i] for x in parts) for i in (0, 1))
        for cut, (p, n) in zip(cuts[f], parts):
            low_p, low_n = low_p + p, low_n + n
            for above, a, b in ((False, low_p, low_n), (True, all_p - low_p, all_n - low_n)):
                if a and b < n0:
                    gain = a * (math.log2(a / (a + b)) - math.log2(p0 / (p0 + n0)))
                    if best is None or gain > best[1]:
                        best = (Condition(f, above, cut), gain)
    return best


def learn_decision_list(rows: DataFrame, features: Sequence[str], max_rules: int = 8, max_conditions: int = 3,
                        precision: float = 0.95, least_share: float = 0.01, thresholds: int = 64) -> DecisionList:
    """Learn rules that find the rows with ``poor = 1`` among ``rows`` (``doc_id, poor`` and the features).

    Two thirds of the rows, by a hash of the id, grow the rules, the others
    prune them.  A rule is kept if ``precision`` of the held-back rows it
    covers are poor, counting one more row of each kind so that a few rows
    prove nothing; learning ends at the first rule below that, or one that
    covers less than ``least_share`` of the poor rows.  Without rows of both
    kinds the list is empty and rejects nothing.
    """
    cuts_at = [i / thresholds for i in range(1, thresholds)]
    rows = rows.withColumn("_grow", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0)
    poor = F.col("poor") == 1
    first = rows.agg(F.count_if(poor & F.col("_grow")).alias("n"), F.count_if(~poor & F.col("_grow")).alias("good"),
                     *[F.percentile_approx(F.when(poor == side, F.col(f)), cuts_at, 2000).alias(f"{f}{int(side)}")
                       for f in features for side in (True, False)]).first()
    result, total = DecisionList(), first["n"]
    if not total or not first["good"]:
        return result
    # Thresholds lie midway between neighbouring quantiles, so that they keep a distance from either side.
    seen = {f: sorted({*(first[f + "0"] or []), *(first[f + "1"] or [])}) for f in features}
    cuts = {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in seen.items() if len(v) > 1}
    while cuts and len(result.rules) < max_rules:
        left = rows.filter(~result.rejects())
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            best = _best_condition(left.filter(F.col("_grow") & _all(rule)), cuts)
            if best is None or best[1] <= 1e-9:
                break
            rule.append(best[0])
        if not rule:
            break
        # Each shorter form of the rule, judged on the rows held back.
        judged = left.filter(~F.col("_grow")).agg(*[
            F.struct(F.count_if(_all(rule[:k]) & poor).alias("p"), F.count_if(_all(rule[:k]) & ~poor).alias("n")).alias(str(k))
            for k in range(1, len(rule) + 1)]).first()
        worth = {k: (judged[str(k)]["p"] - judged[str(k)]["n"]) / max(1, judged[str(k)]["p"] + judged[str(k)]["n"])
                 for k in range(1, len(rule) + 1)}
        sure = [k for k in worth if judged[str(k)]["p"] + 1 >= precision * (judged[str(k)]["p"] + judged[str(k)]["n"] + 2)]
        k = min(sure) if sure else max(worth, key=worth.get)
        if not sure or judged[str(k)]["p"] * 2 < least_share * total:
            break
        result.rules.append(tuple(rule[:k]))
    return result


def rule_inputs(statistics: DataFrame) -> DataFrame:
    """Add the statistics that rules may test; shares of nothing are null and fit no condition."""
    return statistics.withColumns({
        name: F.col(part).cast("double") if whole is None else F.try_divide(F.col(part), F.col(whole))
        for name, (part, whole) in RULE_INPUTS.items()})


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn from the documents that ``labels`` (``doc_id, quality``: 1 good, 0 poor) covers.

    Rows that the base rules reject anyway are left out, so the list is about
    what those rules miss.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), (1 - F.col("quality")).cast("int").alias("poor")) \
        .filter("doc_id is not null and poor in (0, 1)")
    path = new_work_dir(statistics.sparkSession, "labelled-statistics") + "/rows"
    rule_inputs(statistics.filter(~fails_base_rules())).select("doc_id", *RULE_INPUTS).join(known, "doc_id") \
        .write.parquet(path)
    return learn_decision_list(statistics.sparkSession.read.parquet(path), list(RULE_INPUTS))


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text statistics of each document, stored below the shared folder."""
    path = new_work_dir(docs.sparkSession, "text-statistics") + "/rows"
    with_text_statistics(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).drop("text").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text statistics, ``base_failed`` and ``kept`` for every document.

    ``kept`` is false where the base rules fail or the learnt list rejects.
    Null and empty texts have no words and fail; repeated input rows give
    repeated output rows; an empty table gives an empty result.
    """
    statistics = document_statistics(docs)
    learnt = learn_quality_rules(statistics, labels)
    return rule_inputs(statistics).withColumn("base_failed", fails_base_rules()) \
        .withColumn("kept", ~F.col("base_failed") & ~learnt.rejects()).drop(*RULE_INPUTS)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the learnt rules, with their own columns."""
    learnt = learn_quality_rules(document_statistics(docs), labels)
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"), "text")
    judged = rule_inputs(with_text_statistics(inner))
    return keep_rows(judged, ~fails_base_rules() & ~learnt.rejects(), ["whole"]).select("whole.*")
