"""Readable quality rules, learned from labelled documents.

A decision list is a sequence of rules such as "symbols_per_word >= 0.8 and
n_words < 900: drop".  The first rule that holds decides.  Sequential covering
learns them one by one: a rule grows by thresholds on one part of the rows, is
pruned on the other, and the rows that it covers are set aside.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .frames import read_table
from .labelled import id_remainder, labelled_sample
from .text_statistics import text_statistics

#: What rules can test: counts, and shares that don't depend on a text's length.
MEASURES = {
    "n_words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    measure: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<'} {self.threshold:g}"

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value >= self.threshold if self.at_least else value < self.threshold

    def holds(self, rows: np.ndarray) -> np.ndarray:
        value = rows[:, list(MEASURES).index(self.measure)]
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(rows), bool), *(c.holds(rows) for c in rule)])


def _grow(rows: np.ndarray, bad: np.ndarray, cuts: int) -> Rule:
    """Add the threshold with the largest information gain until no good row is covered or nothing is gained."""
    rule: Rule = ()
    inside = np.ones(len(rows), bool)
    while (inside & ~bad).any() and bad[inside].any():
        before, best = np.log2(bad[inside].mean()), (1e-9, None)
        for i, measure in enumerate(MEASURES):
            values = rows[inside, i]
            order = np.argsort(values, kind="stable")
            values, hits = values[order], np.append(0, np.cumsum(bad[inside][order]))
            steps = np.flatnonzero(np.diff(values)) + 1
            steps = np.unique(steps[np.linspace(0, len(steps) - 1, cuts).astype(int)]) if len(steps) > cuts else steps
            for at_least in (True, False):
                n = len(values) - steps if at_least else steps
                found = hits[-1] - hits[steps] if at_least else hits[steps]
                gain = found * (np.log2(np.maximum(found, 1e-9) / n) - before)
                if len(gain) and gain.max() > best[0]:
                    at = steps[int(gain.argmax())]
                    best = float(gain.max()), Condition(measure, at_least, float((values[at - 1] + values[at]) / 2))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(rows)
    return rule


def _worth(rule: Rule, rows: np.ndarray, bad: np.ndarray) -> float:
    """(bad - good) / all among the covered rows, -1 if there are none."""
    inside = _covered(rule, rows)
    return float(2 * bad[inside].mean() - 1) if inside.any() else -1.0


@dataclass
class DecisionList:
    """Rules in order, each naming documents to drop; documents that no rule covers are kept."""

    rules: list[Rule] = field(default_factory=list)

    def drops(self) -> Column:
        """Whether a row of ``text_statistics`` is dropped."""
        return F.coalesce(self.rule_number() > 0, F.lit(False))

    def rule_number(self) -> Column:
        """The number of the first rule that holds, from 1; null if none does."""
        whens = [(reduce(Column.__and__, (c.column() for c in rule)), i + 1) for i, rule in enumerate(self.rules)]
        return reduce(lambda so_far, when: so_far.when(*when), whens, F.when(F.lit(False), 0))

    def __str__(self) -> str:
        return "\n".join([*(f"{i + 1}. drop if {' and '.join(map(str, rule))}" for i, rule in enumerate(self.rules)), "otherwise keep"])


def learn_rules(statistics: DataFrame, *, most_rules: int = 12, least_precision: float = 0.8, cuts: int = 200) -> DecisionList:
    """Learn from rows of ``text_statistics`` with ``doc_id`` and ``label`` (1: good, 0: bad).

    The rows are gathered on the driver, so pass a bounded sample.  A third of
    them, chosen by a hash of doc_id, prunes: conditions are dropped from a rule's end
    while that doesn't lower its worth there.  Learning stops at ``most_rules`` rules,
    or when less than ``least_precision`` of the pruning rows that a rule covers are
    bad.  Without bad or without good rows there are no rules.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(3))
    found = statistics.where("label is not null").select("label", part.alias("part"), F.array(*(F.expr(x).cast("double") for x in MEASURES.values())).alias("x"))
    found = found.orderBy("x", "label", "part").collect()
    rows, bad = np.array([r.x for r in found]).reshape(-1, len(MEASURES)), np.array([r.label == 0 for r in found], bool)
    prunes = np.array([r.part == 0 for r in found], bool)
    rules = DecisionList()
    while len(rules.rules) < most_rules and bad[~prunes].any() and bad[prunes].any():
        rule = _grow(rows[~prunes], bad[~prunes], cuts)
        options = [rule[:i] for i in range(len(rule), 0, -1)]
        if not options:
            break
        rule = max(reversed(options), key=lambda x: _worth(x, rows[prunes], bad[prunes]))
        if _worth(rule, rows[prunes], bad[prunes]) < 2 * least_precision - 1:
            break
        rules.rules.append(rule)
        left = ~_covered(rule, rows)
        rows, bad, prunes = rows[left], bad[left], prunes[left]
    return rules


def base_failed() -> Column:
    """Too short, or more than half of the words repeated."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def document_rules(spark: SparkSession, data_dir: str, *, rows: int = 8000) -> DataFrame:
    """Which documents pass the base limits and the rules learned from at most ``rows`` labelled documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sample = labelled_sample(documents, read_table(spark, data_dir, "labels"), "quality", id_remainder(5) != 0, rows)
    rules = learn_rules(text_statistics(sample))
    return text_statistics(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed().alias("base_failed"), (~base_failed() & ~rules.drops()).alias("kept"), rules.rule_number().alias("dropped_by_rule")
    )
