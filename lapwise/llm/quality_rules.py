"""Quality rules learned from labelled documents: an ordered list of threshold rules, as one Spark expression.

Text statistics of every document come from built-in functions.  Sequential covering then learns the rules: it grows
a conjunction of thresholds, one condition at a time, on two thirds of the labelled documents, prunes it on the
rest, removes the documents that it covers, and starts on the next.  Each step is one aggregation over all labelled
documents, of which only counts by feature and quantile reach the Spark driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.llm.shared import small, stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


class Condition(NamedTuple):
    feature: str
    above: bool  # the feature is above the threshold, else at most the threshold
    threshold: float

    def column(self) -> Column:
        x = F.col(self.feature)
        return x > self.threshold if self.above else x <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = list[Condition]


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and copy of every row (doc_id, text, ...).

    Words are runs without white space; n_repeat_words counts those in windows of five words that the text has twice or
    more.  copy is a hash of the text.  A null text has none of anything.  Repeated rows give equal rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("copy"), text.alias("text"))
    words = F.array_remove(F.split(F.translate("text", SPACES, " " * len(SPACES)), " "), "")
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    rows = rows.select(
        "doc_id", "copy", F.transform(words, lambda w: F.xxhash64(w)).alias("w"), lines.alias("lines"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"))
    n = F.size("w")
    windows = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*(F.get("w", i + k) for k in range(WINDOW)))))
    rows = rows.select("doc_id", "copy", "word_chars", "n_symbols", n.cast("long").alias("n_words"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), windows.alias("h"))
    # sorted by hash, equal windows are neighbours; only texts that repeat one are sorted
    order = F.when(F.size("h") > F.size(F.array_distinct("h")), F.array_sort(F.transform("h", lambda x, i: F.struct(x.alias("h"), i.alias("i")))))
    rows = rows.withColumn("s", order).drop("h")
    twice = F.transform("s", lambda x, k: F.when(
        (x.h == F.get("s", k + 1).h) | (F.when(k > 0, F.get("s", k - 1).h) == x.h), x.i))
    rows = rows.withColumn("at", F.array_sort(F.array_compact(twice))).drop("s")
    covered = F.aggregate(F.transform("at", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("at", k + 1) - i, F.lit(WINDOW)))),
                          F.lit(0).cast("long"), lambda a, x: a + x)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "copy")


def features() -> dict[str, Column]:
    """What the rules look at, from the columns of ``text_statistics``."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words, "symbols": F.col("n_symbols") / words,
        "repeats": F.col("n_repeat_words") / words, "repeated_lines": F.col("n_dup_lines").cast("double"),
    }


def _all(rule: Rule) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.column()
    return out


def _counts(rows: DataFrame, names: list[str], cuts: int) -> dict[str, list[tuple[float, float, int, int]]]:
    """For each feature, up to ``cuts`` quantile ranges: lowest and highest value, bad and good rows."""
    marks = rows.agg(*(F.percentile_approx(x, [k / cuts for k in range(1, cuts)], 10_000).alias(x) for x in names)).first()
    if marks is None or marks[0] is None:
        return {}

    def bin_of(x: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, sorted(set(marks[x])))), lambda m: m < F.col(x)))

    bins = F.explode(F.array(*(F.struct(F.lit(x).alias("feature"), bin_of(x).alias("bin"), F.col(x).alias("v")) for x in names)))
    out: dict[str, list] = {x: [] for x in names}
    for r in rows.select("bad", bins.alias("b")).groupBy("b.feature", "b.bin").agg(
            F.min("b.v").alias("lo"), F.max("b.v").alias("hi"), F.sum(F.col("bad").cast("long")).alias("bad"), F.count("*").alias("n")).orderBy("feature", "bin").collect():
        out[r.feature].append((r.lo, r.hi, r.bad, r.n - r.bad))
    return out


def _best(counts: dict, bad: int, good: int) -> tuple[float, Condition | None]:
    """The condition with the largest information gain over a rule that covers ``bad`` and ``good``."""
    before, best = math.log2(bad / (bad + good)), (0.0, None)
    for feature, bins in counts.items():
        p = n = 0
        for (_, hi, b, g), (lo, *_) in zip(bins, bins[1:], strict=False):
            p, n = p + b, n + g
            for above, b2, g2 in ((False, p, n), (True, bad - p, good - n)):
                if b2 and (gain := b2 * (math.log2(b2 / (b2 + g2)) - before)) > best[0] + 1e-9:
                    best = gain, Condition(feature, above, (hi + lo) / 2)
    return best


def learn_rules(labelled: DataFrame, *, precision: float = 0.95, most_conditions: int = 4, least_share: float = 0.002, cuts: int = 64) -> list[Rule]:
    """Rules that find bad documents, in the order in which they were learned.

    ``labelled`` has the columns of ``text_statistics`` and ``bad`` (boolean), one row a document.  A pruned rule
    must be right for ``precision`` of what it covers in the pruning third and find at least three bad documents and
    ``least_share`` of it there; the first one that fails ends the list.  Without bad rows there are no rules.
    """
    names = list(features())
    rows = stored(labelled.where("bad is not null").select("bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prune"), *(x.alias(k) for k, x in features().items())), "labelled")
    grow, prune = rows.where("not prune"), rows.where("prune")
    least = least_share * prune.count()
    rules: list[Rule] = []
    while True:
        rule: Rule = []
        while len(rule) < most_conditions:
            counts = _counts(grow.where(_all(rule)), names, cuts)
            first = next(iter(counts.values()), [])
            bad, good = sum(x[2] for x in first), sum(x[3] for x in first)
            if not bad or not good:
                break
            _, condition = _best(counts, bad, good)
            if condition is None:
                break
            rule.append(condition)
        if not rule:
            return rules
        held = prune.agg(*(F.count_if(_all(rule[: k + 1]) & (F.col("bad") == b)).alias(f"n{k}{b}") for k in range(len(rule)) for b in (True, False))).first()
        worth = [(held[2 * k], held[2 * k + 1]) for k in range(len(rule))]
        k = max(range(len(rule)), key=lambda k: ((worth[k][0] - worth[k][1]) / max(1, sum(worth[k])), -k))
        if worth[k][0] < precision * sum(worth[k]) or worth[k][0] < max(3, least):
            return rules
        rules.append(rule[: k + 1])
        grow, prune = grow.where(~_all(rules[-1])), prune.where(~_all(rules[-1]))


def first_match(rules: list[Rule]) -> Column:
    """The text of the first rule that covers a row with the columns of ``features``; null if none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(_all(rule), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and a verdict for every row of ``docs`` (doc_id, text, ...).

    ``labels`` (doc_id, quality, ...) teaches the rules; quality 0 is bad, and of several labels for a doc_id the
    lowest counts.  base_failed: under ten words, or more than 20 % of the words in repeated five-word windows.  kept is
    false for these and for documents that a rule covers, learned on the others; ``rule`` names it.  Null texts fail; rows with
    a null or repeated doc_id are judged like any other but do not teach.  Empty labels leave only the base rule.
    """
    stats = stored(text_statistics(docs), "statistics")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    alone = stats.groupBy("doc_id").agg(F.count("*").alias("rows"), *(F.first(c).alias(c) for c in stats.columns[1:])).where("rows = 1")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rules = learn_rules(alone.where(~failed).join(known, "doc_id"))
    judged = stats.select("*", failed.alias("base_failed"), *(x.alias(k) for k, x in features().items()))
    judged = judged.withColumn("rule", first_match(rules))
    return judged.select(*stats.columns[:-1], "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule", "copy")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``judge_quality`` rejects; all their columns stay as they are."""
    bad = judge_quality(docs, labels).where("not kept").select(F.col("doc_id").alias("__doc"), F.col("copy").alias("__copy")).distinct()
    return docs.join(small(stored(bad, "rejected")), F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64(F.col("text").cast("string")) == F.col("__copy")), "left_anti")
