"""Quality filtering with a short-circuiting cascade of rules.

A document is dropped if any rule rejects it, so rule order affects only the cost. Every rule is profiled on
a sample. The rule with the most rejections per second runs first, and each subsequent rule is chosen greedily
on the remaining documents (Babu et al., 2004). The sample never affects which documents are kept.
"""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.documents import Columns, map_slices, ship_library, text_or_empty
from sunledger.llm.quality_rules import DEFAULT_RULES, Rule, TextStats

SAMPLE_ROWS = 1000

log = logging.getLogger(__name__)


def order_by_rejections_per_cost(
    costs: Sequence[float], outcome_counts: Mapping[tuple[bool, ...], int]
) -> list[int]:
    """Greedily order rule indices by rejections per unit cost, ignoring documents that earlier rules reject.

    `outcome_counts` maps each tuple of per-rule verdicts to its number of sampled documents. Ties go to the
    cheaper rule.
    """
    remaining, order = list(range(len(costs))), []
    while remaining:
        rejections = {
            i: sum(count for verdicts, count in outcome_counts.items() if verdicts[i])
            for i in remaining
        }
        _, _, best = min(
            (-count / costs[i], costs[i], i) for i, count in rejections.items()
        )
        outcome_counts = {
            verdicts: count
            for verdicts, count in outcome_counts.items()
            if not verdicts[best]
        }
        remaining.remove(best)
        order.append(best)
    return order


def _profile_rule(rule: Rule, text: bytes, measures: Sequence[str]) -> tuple[bool, int]:
    """Return the rule's verdict and CPU time in nanoseconds, excluding `measures`, which are always computed."""
    stats = TextStats(text)
    for measure in measures:
        getattr(stats, measure)
    start_ns = time.thread_time_ns()
    return rule.rejects(stats), time.thread_time_ns() - start_ns


@dataclass(frozen=True)
class Cascade:
    """Quality rules in evaluation order.

    Each row is evaluated on its full text only, so duplicate rows get the same verdict and ids may be null or
    non-unique. Null text is treated as empty. Empty input leaves the rule order unchanged and returns no rows.
    """

    rules: tuple[Rule, ...] = DEFAULT_RULES
    measures: tuple[str, ...] = ()
    """Integer attributes of `TextStats` that `judge` reports for every document."""

    def tuned_on(
        self, documents: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> "Cascade":
        """Return a cascade with the rules reordered by cost and selectivity on about `sample_rows` documents."""

        def profile_rules(batch: pa.RecordBatch) -> Columns:
            profiles = [
                [_profile_rule(rule, text, self.measures) for rule in self.rules]
                for text in batch["text"].to_pylist()
            ]
            return {
                "verdicts": [[verdict for verdict, _ in row] for row in profiles],
                "nanos": [[nanos for _, nanos in row] for row in profiles],
            }

        sample = documents.sample(
            min(1.0, sample_rows / max(documents.count(), 1)), seed=0
        )
        rule_indices = range(len(self.rules))
        outcomes = (
            map_slices(
                sample, profile_rules, "verdicts array<boolean>, nanos array<long>"
            )
            .groupBy("verdicts")
            .agg(
                F.count("*").alias("n"),
                F.array(*(F.sum(F.col("nanos")[i]) for i in rule_indices)).alias(
                    "nanos"
                ),
            )
            .collect()
        )
        costs = [1 + sum(row.nanos[i] for row in outcomes) for i in rule_indices]
        order = order_by_rejections_per_cost(
            costs, {tuple(row.verdicts): row.n for row in outcomes}
        )
        log.info(
            "Quality rules run in the order %s.",
            ", ".join(self.rules[i].name for i in order),
        )
        return Cascade(tuple(self.rules[i] for i in order), self.measures)

    def first_rejection(self, stats: TextStats) -> str | None:
        """Return the name of the first rule that rejects the text, or None. Later rules are not evaluated."""
        return next((rule.name for rule in self.rules if rule.rejects(stats)), None)

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `measures`, `kept` flag and, if rejected, the rule name in `rejected_by`."""

        def evaluate_slice(batch: pa.RecordBatch) -> Columns:
            columns = {name: [] for name in (*self.measures, "rejected_by")}
            for stats in map(TextStats, batch["text"].to_pylist()):
                for measure in self.measures:
                    columns[measure].append(getattr(stats, measure))
                columns["rejected_by"].append(self.first_rejection(stats))
            return {"doc_id": batch["doc_id"], **columns}

        ddl = ", ".join(
            [
                "doc_id long",
                *(f"{measure} long" for measure in self.measures),
                "rejected_by string",
            ]
        )
        return map_slices(documents, evaluate_slice, ddl).withColumn(
            "kept", F.isnull("rejected_by")
        )

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, preserving all columns."""
        ship_library(documents.sparkSession)
        return documents.filter(self._accepts(text_or_empty().cast("binary")))

    def _accepts(self, text_col: Column) -> Column:
        @F.arrow_udf("boolean")
        def accepts(texts: pa.Array) -> pa.Array:
            return pa.array(
                (
                    self.first_rejection(TextStats(text.as_py())) is None
                    for text in texts
                ),
                pa.bool_(),
            )

        return accepts(text_col)
