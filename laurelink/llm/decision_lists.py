"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the uncovered examples by FOIL gain and pruned on the rest, as
in Cohen, "Fast effective rule induction" (ICML 1995). Each step is one Spark aggregation over all
examples, and only a histogram of bounded size is collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from math import inf, log2
from operator import and_, attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.sources.scratch import stage

# Candidate thresholds lie between bins that widen geometrically from this width at zero.
_MIN_BIN_WIDTH = 1e-4
_BINS_PER_DOUBLING = 16
# Materialize the uncovered examples at this interval so that a long rule list does not slow down every step.
_RULES_PER_REWRITE = 8


@dataclass(frozen=True)
class Condition:
    """Tests whether a statistic is strictly above or below a threshold. Null, NaN and infinity never match."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<'} {self.threshold:.15g}"

    def column(self) -> Column:
        value = _finite_or_null(self.statistic)
        return F.coalesce(
            value > self.threshold if self.above else value < self.threshold,
            F.lit(False),
        )


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class CoveringConfig:
    """Acceptance criteria: a rule must cover ``min_support`` bad examples and reach ``min_precision`` on held-out data."""

    min_precision: float = 0.9
    min_support: int = 3


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a single CASE WHEN expression that returns the text of the first matching rule, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(_rule_predicate(rule), " AND ".join(map(str, rule)))
    return case_expr


def learn_rules(
    examples_df: DataFrame,
    stat_cols: Sequence[str],
    initial_rules: Sequence[Rule] = (),
    config: CoveringConfig = CoveringConfig(),
) -> list[Rule]:
    """Extend ``initial_rules`` with rules that match the examples where ``good`` is false.

    Unlabelled examples are ignored, and no rules are added if there are no bad examples. Examples with
    identical statistics are assigned to the same fold. Ties between conditions are broken by the widest
    gap, then by the order of ``stat_cols``. Learning stops only when no acceptable rule is found; there
    is no limit on the number of rules or conditions.
    """
    labelled_df = examples_df.where(
        F.col("good").isNotNull() & first_matching_rule(initial_rules).isNull()
    )
    uncovered_df = stage(
        labelled_df.select(
            *stat_cols, "good", (F.pmod(F.xxhash64(*stat_cols), 3) > 0).alias("growing")
        )
    )
    rules = list(initial_rules)
    while (candidate := _grow_rule(uncovered_df.where("growing"), stat_cols)) and (
        rule := _prune_rule(candidate, uncovered_df, config)
    ):
        rules.append(rule)
        uncovered_df = uncovered_df.where(~_rule_predicate(rule))
        if len(rules) % _RULES_PER_REWRITE == 0:
            uncovered_df = stage(uncovered_df)
    return rules


def _finite_or_null(statistic: str) -> Column:
    value = F.col(statistic).cast("double")
    return F.when(F.abs(value) < inf, value)


def _rule_predicate(rule: Rule) -> Column:
    return reduce(and_, [condition.column() for condition in rule], F.lit(True))


def _grow_rule(examples_df: DataFrame, stat_cols: Sequence[str]) -> Rule:
    """Greedily add the highest-gain condition until no good example is covered or no condition has positive gain."""
    rule: Rule = ()
    while True:
        best = max(
            _candidate_splits(examples_df.where(_rule_predicate(rule)), stat_cols),
            key=attrgetter("gain", "gap"),
            default=None,
        )
        if best is None or best.gain <= 0:
            return rule
        rule += (best.condition,)
        if best.is_pure:
            return rule


@dataclass(frozen=True)
class _Split:
    condition: Condition
    gain: float
    gap: float
    is_pure: bool


def _candidate_splits(
    examples_df: DataFrame, stat_cols: Sequence[str]
) -> Iterator[_Split]:
    """Yield every split between adjacent histogram bins that covers at least one bad example."""
    values_df = examples_df.select(
        "good",
        F.posexplode(F.array(*map(_finite_or_null, stat_cols))).alias("place", "value"),
    )
    log_magnitude = F.log2(F.abs("value") + _MIN_BIN_WIDTH) - log2(_MIN_BIN_WIDTH)
    histogram_df = values_df.groupBy(
        "place",
        F.floor(F.signum("value") * log_magnitude * _BINS_PER_DOUBLING).alias("bin"),
    ).agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.count_if(~F.col("good")).alias("bad"),
        F.count("*").alias("size"),
    )
    for stat_idx, rows in groupby(
        sorted(histogram_df.collect(), key=attrgetter("place")), attrgetter("place")
    ):
        rows = list(rows)
        bins = sorted(
            (row for row in rows if row.bin is not None), key=attrgetter("bin")
        )
        base_rate = sum(row.bad for row in rows) / sum(row.size for row in rows)
        total_bad = sum(row.bad for row in bins)
        total_size = sum(row.size for row in bins)
        bad_below = size_below = 0
        for lower, upper in pairwise(bins):
            bad_below = bad_below + lower.bad
            size_below = size_below + lower.size
            threshold = _pick_round_threshold(lower.greatest, upper.least)
            gap = (upper.least - lower.greatest) / (
                abs(upper.least) + abs(lower.greatest)
            )
            counts_by_side = {
                True: (total_bad - bad_below, total_size - size_below),
                False: (bad_below, size_below),
            }
            for above, (bad_count, size) in counts_by_side.items():
                if bad_count:
                    gain = bad_count * log2(bad_count / size / base_rate)
                    yield _Split(
                        Condition(stat_cols[stat_idx], above, threshold),
                        gain,
                        gap,
                        bad_count == size,
                    )


def _pick_round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle third of the interval."""
    midpoint = low / 2 + high / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 6
    )


def _prune_rule(rule: Rule, examples_df: DataFrame, config: CoveringConfig) -> Rule:
    """Return the acceptable rule prefix that scores best on the pruning fold, or an empty rule if there is none."""
    is_bad = ~F.col("good")
    is_holdout = ~F.col("growing")
    prefixes = [rule[:size] for size in range(1, len(rule) + 1)]
    masks = (is_bad & is_holdout, ~is_bad & is_holdout, is_bad, ~is_bad)
    counts_df = examples_df.select(
        *[
            F.array(*[F.count_if(_rule_predicate(prefix) & mask) for mask in masks])
            for prefix in prefixes
        ]
    )
    scores = {}
    for prefix, (holdout_bad, holdout_good, total_bad, total_good) in zip(
        prefixes, counts_df.first(), strict=True
    ):
        precision = min(
            holdout_bad / max(holdout_bad + holdout_good, 1),
            total_bad / (total_bad + total_good),
        )
        if total_bad >= config.min_support and precision >= config.min_precision:
            scores[prefix] = (holdout_bad - holdout_good) / (holdout_bad + holdout_good)
    return max(scores, key=scores.get, default=())
