"""Quality rules that a person can read, learned from labelled text statistics. Built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.functions.evaluation import optimizer_barrier
from laurelink.llm.decision_lists import (
    Condition,
    CoveringConfig,
    Rule,
    first_matching_rule,
    learn_rules,
)
from laurelink.llm.selection import aggregate_quality_labels
from laurelink.llm.texts import WORD_PATTERN, text_or_empty

# Too short, or mostly repetition. These come first in every list, whatever the labels say.
BASE_RULES: tuple[Rule, ...] = (
    (Condition("n_words", False, 50),),
    (Condition("repeat_share", True, 0.5),),
)

# What rules may test besides n_words: each is the first count divided by the second, or 0 if that is 0.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

SYMBOL_PATTERN = "[#*$%&|<>]"


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``RATIOS`` and these counts for every row; all are 0 for a null or empty text.

    - ``n_words``, and ``word_chars``: the code points in them
    - ``n_symbols`` and ``n_capitals``: characters of ``SYMBOL``, and upper-case letters
    - ``n_lines``: lines that hold a word, and ``n_dup_lines``: those equal to an earlier one
    - ``n_repeat_words``: words in a run of three that occurs more than once in the text

    Rows are measured one by one without a shuffle, so null and repeated ids are just passed on.
    A text of any length is measured whole, other columns are ignored, and an empty table gives no rows.
    """
    return _with_statistics(documents, F.col("doc_id").cast("long")).select(
        F.col("carried").alias("doc_id"), "statistics.*"
    )


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    covering: CoveringConfig = CoveringConfig(),
) -> list[Rule]:
    """The base rules, then those learned from all rows of ``text_statistics`` that ``labels`` gives a ``quality``."""
    examples = statistics.join(aggregate_quality_labels(labels), "doc_id")
    return learn_rules(examples, [*RATIOS, "n_words"], BASE_RULES, covering)


def filter_by_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows that no rule rejects, with all their columns whatever these are called; none for an empty table."""
    measured = _with_statistics(documents, F.struct("*")).select(
        "carried", "statistics.*"
    )
    return measured.where(first_matching_rule(rules).isNull()).select("carried.*")


def _with_statistics(documents: DataFrame, carried: Column) -> DataFrame:
    # Each array is a projection of its own, so that it is built once and by generated code.
    parts = (
        documents.select(carried.alias("carried"), text_or_empty())
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .withColumn("windows", _sorted_trigrams(F.col("words")))
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(F.col("windows")),
    }
    counts = optimizer_barrier(
        F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])
    )
    ratios = [
        F.coalesce(F.try_divide(f"counts.{part}", f"counts.{whole}"), F.lit(0.0)).alias(
            name
        )
        for name, (part, whole) in RATIOS.items()
    ]
    counted = parts.select("carried", counts.alias("counts"))
    return counted.select("carried", F.struct("counts.*", *ratios).alias("statistics"))


def _sorted_trigrams(words: Column) -> Column:
    """Every run of three words with its place, sorted so that equal runs are neighbours."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    runs = [F.slice(words, start, count).alias(f"word_{start}") for start in (1, 2, 3)]
    return F.sort_array(
        F.arrays_zip(
            *runs, F.slice(F.sequence(F.lit(0), count), 1, count).alias("place")
        )
    )


def _count_repeated_trigram_words(windows: Column) -> Column:
    def equals_next(index: Column) -> Column:
        same = [
            windows[index][name] == windows[index + 1][name]
            for name in ("word_3", "word_2", "word_1")
        ]
        return same[0] & same[1] & same[2]

    def covered(index: Column) -> Column:
        return F.array(
            *[
                windows[index + twin]["place"] + word
                for twin in (0, 1)
                for word in (0, 1, 2)
            ]
        )

    repeats = F.filter(F.sequence(F.lit(0), F.size(windows) - 2), equals_next)
    return F.when(
        F.size(windows) > 1,
        F.size(F.array_distinct(F.flatten(F.transform(repeats, covered)))),
    ).otherwise(0)
