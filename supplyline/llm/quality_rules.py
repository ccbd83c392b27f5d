"""Readable quality rules: counts of a text, fixed limits, and a decision list learned from labels."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.llm.common import GAP, bound, words

#: Rates that the learned conditions compare with thresholds, as expressions over the counts.
RATES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_rate": "n_symbols / greatest(n_words, 1)",
    "repeat_rate": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_rate": "n_dup_lines / greatest(n_words, 1)",
    "n_words": "double(n_words)",
}
#: Thresholds tried for each rate, at even quantiles of the labelled documents.
THRESHOLDS = 15
MAX_CONDITIONS = 3
MAX_RULES = 12
#: A rule is kept if at least this share of the documents it rejects is labelled 0.
PRECISION = 0.9


def text_counts(docs: DataFrame) -> DataFrame:
    """Count what the rules look at in every whole text.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty. Returns ``doc_id``,
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words within runs of three words that occur twice or more).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = docs.select(
        "doc_id",
        F.length(F.regexp_replace(text, GAP, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        bound(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeat_words(w).alias("repeats"))).alias("w"),
    )
    return counts.select("doc_id", F.col("w.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("w.repeats").alias("n_repeat_words"))


def _repeat_words(w: Column) -> Column:
    """How many words lie in a run of three words that the text has more than once."""
    runs = bound(
        F.transform(w, lambda x: F.xxhash64(x)),
        lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))),
    )

    def repeated(r: Column) -> Column:
        ordered = F.sort_array(F.transform(r, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        same = lambda s, x, i: (F.get(s, i - 1)["run"] == x["run"]) | (F.get(s, i + 1)["run"] == x["run"])
        places = bound(ordered, lambda s: F.filter(s, lambda x, i: F.coalesce(same(s, x, i), F.lit(False))))
        covered = bound(
            F.sort_array(F.transform(places, lambda x: x["at"])),
            lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, x: a + x),
        )
        return F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered).cast("long")

    return bound(runs, repeated)


@dataclass(frozen=True)
class Condition:
    """A rate above its threshold, or at or below it."""

    rate: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{RATES[self.rate]} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a text that meets all conditions of one is rejected."""

    rules: tuple[tuple[Condition, ...], ...]

    def kept(self) -> Column:
        """The verdict as one conditional expression over the counts."""
        verdict = F
        for rule in self.rules:
            verdict = verdict.when(F.expr(" AND ".join(f"({c.sql()})" for c in rule)), False)
        return F.lit(True) if verdict is F else verdict.otherwise(True)


def learn(labelled: DataFrame) -> DecisionList:
    """Learn rules that reject label 0, by sequential covering.

    ``labelled`` has the counts of documents with their label (``quality`` 0 or 1; other rows
    are ignored). All of them count: Spark sums them into a table over threshold ranks, whose
    size depends on the number of thresholds and not on the number of documents. On two thirds
    of the documents a rule grows condition by condition, each time by the one with the best
    information gain. The last third prunes its end. Documents that an accepted rule covers
    are then set aside, and the next rule is sought. No labels give an empty list, which
    keeps everything.
    """
    names = list(RATES)
    rows = labelled.where("quality IN (0, 1)").select(
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"), (F.col("quality") == 0).cast("int").alias("bad"), *(F.expr(RATES[r]).alias(r) for r in names)
    )
    steps = [i / (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)]
    found = rows.agg(*(F.percentile_approx(r, steps, 10_000).alias(r) for r in names)).first()
    cuts = {r: sorted(set(found[r] or [])) for r in names}
    ranks = [sum(((F.col(r) > t).cast("int") for t in cuts[r]), F.lit(0)).alias(r) for r in names]
    table = rows.select("held", "bad", *ranks).groupBy("held", *names).agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
    cells = [(tuple(r[name] for name in names), r["held"], r["bad"], r["n"] - r["bad"]) for r in table]

    rules = []
    while len(rules) < MAX_RULES:
        rule = _prune(_grow([c for c in cells if not c[1]], names, cuts), [c for c in cells if c[1]], names, cuts)
        bad, good = _tally(cells, rule, names, cuts)
        if not rule or bad < PRECISION * (bad + good) or bad == 0:
            break
        rules.append(tuple(rule))
        cells = [c for c in cells if not _meets(c, rule, names, cuts)]
    return DecisionList(tuple(rules))


def _meets(cell, rule, names, cuts) -> bool:
    return all((cell[0][names.index(c.rate)] > cuts[c.rate].index(c.threshold)) == c.above for c in rule)


def _tally(cells, rule, names, cuts) -> tuple[int, int]:
    met = [c for c in cells if _meets(c, rule, names, cuts)]
    return sum(c[2] for c in met), sum(c[3] for c in met)


def _grow(cells, names, cuts) -> list[Condition]:
    rule: list[Condition] = []
    while len(rule) < MAX_CONDITIONS:
        bad, good = sum(c[2] for c in cells), sum(c[3] for c in cells)
        if not bad or not good:
            break
        best, gain = None, 0.0
        for k, name in enumerate(names):
            below = [[0, 0] for _ in range(len(cuts[name]) + 1)]
            for cell in cells:
                below[cell[0][k]][0] += cell[2]
                below[cell[0][k]][1] += cell[3]
            b = g = 0
            for rank, threshold in enumerate(cuts[name]):
                b, g = b + below[rank][0], g + below[rank][1]
                for above, p, n in ((False, b, g), (True, bad - b, good - g)):
                    value = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p else 0.0
                    if value > gain:
                        best, gain = Condition(name, above, threshold), value
        if best is None:
            break
        rule.append(best)
        cells = [c for c in cells if _meets(c, [best], names, cuts)]
    return rule


def _prune(rule, held, names, cuts) -> list[Condition]:
    """Drop conditions from the end while that makes the rule no worse on held-back documents."""

    def worth(part) -> float:
        bad, good = _tally(held, part, names, cuts)
        return (bad - good) / (bad + good) if bad + good else -1.0

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=[])


def apply_rules(counts: DataFrame, rules: DecisionList, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the counts of texts.

    A text fails the base limits if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent of them are repeated. The learned rules judge the others.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & rules.kept())
