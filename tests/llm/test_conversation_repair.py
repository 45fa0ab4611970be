"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest

from laurelink.llm import jobs
from laurelink.llm.conversation_repair import (
    FAULT_TYPES,
    TURN_WEIGHT,
    repair_conversations,
)
from laurelink.llm.repair_paths import EditCosts
from laurelink.session import create_literal_df
from laurelink.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows

SPEAKERS = ("user", "assistant")
INSERTIONS = [
    (3 * n, "I" * n, [(role, "") for role in roles])
    for n in range(3)
    for roles in product(SPEAKERS, repeat=n)
]


def conversations(spark, rows):
    df = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return df.selectExpr(
        "*",
        *[
            f"1 AS {name}"
            for name in ("conversation", "segment", "weight", "edits", "cost")
        ],
    )


def annotate_faults(turns):
    annotated = []
    for role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        is_duplicate = any((role, text) == earlier[:2] for earlier in annotated)
        fault = (
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else None if last_char in ".!?" else "truncated"
            )
        )
        annotated.append((role, text, fault))
    return annotated


def candidate_edits(role, text, fault):
    """Return the possible edits of a turn as (cost, edit code, resulting turns) tuples."""
    penalty = 3 * (fault == "truncated")
    keep_or_relabel = [
        (penalty, "K", [(role, text)]),
        *[(3 + penalty, "R", [(speaker, text)]) for speaker in SPEAKERS],
    ]
    return [(4, "D", []), *(keep_or_relabel if fault in (None, "truncated") else [])]


def initials(turns):
    return "".join(role[:1] or " " for role, *_ in turns)


def reference_repair(turns, exhaustive=False):
    """Find the minimum-cost edit script by extending all candidates one turn at a time.

    Unless ``exhaustive``, each step keeps only the best script for each final role.
    """
    scripts = [(0, "", [])]
    for edits in [*[candidate_edits(*turn) for turn in turns], [(0, "", [])]]:
        choices = product(scripts, INSERTIONS, edits)
        extended = [
            [a + b + c for a, b, c in zip(*parts, strict=True)] for parts in choices
        ]
        scripts = [
            script
            for script in extended
            if re.fullmatch("s?(ua)*u?", initials(script[2]))
        ]
        if not exhaustive:
            scripts = list(
                {
                    initials(script[2][-1:]): script
                    for script in sorted(scripts, reverse=True)
                }.values()
            )
    return min(
        script for script in scripts if re.fullmatch("(s?(ua)+)?", initials(script[2]))
    )


def reference_reports(rows, conv_ids, exhaustive=False):
    grouped = {conv_id: [] for conv_id in conv_ids}
    reports = []
    for conv_id, turn_no, *fields in rows:
        grouped[conv_id].append(
            (
                turn_no is not None,
                turn_no,
                *[" " if field is None else field for field in fields],
            )
        )
    for conv_id, group in grouped.items():
        turns, turn_numbers = annotate_faults([row[2:] for row in sorted(group)]), {
            row[1] for row in group
        } - {None}
        cost, audit, repaired = reference_repair(turns, exhaustive)
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(turn[2] == fault for turn in turns) for fault in FAULT_TYPES
        ]
        invalid_transitions = sum(
            a + b not in ("su", "ua", "au") for a, b in pairwise(initials(turns))
        )
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest()
        reports.append(
            (conv_id, gaps, *fault_counts, invalid_transitions, cost, audit, digest)
        )
    return reports


def random_turns(rng, conv_id, num_turns):
    roles = [*SPEAKERS * 5, *["system"] * 3, "tool", "usher", "User", "ős", "", None]
    rows = []
    for index in range(num_turns):
        texts = [
            f"Turn {index}.",
            f"Turn {index}?\r\n",
            f"turn. {index}",
            "Again!",
            "again",
            " \x0b",
            None,
        ]
        turn_no = rng.choices([2 * index, index, None], [8, 2, 1])[0]
        rows.append(
            (
                conv_id,
                turn_no,
                rng.choice(roles),
                rng.choices(texts, [6, 2, 3, 2, 1, 1, 1])[0],
            )
        )
    return rows


def test_short_conversation_repairs_match_exhaustive_search(spark):
    rng = random.Random(0)
    rows = [
        row
        for conv_id in [None, *range(600)]
        for row in random_turns(rng, conv_id, rng.randint(1, 3))
    ]
    actual = collect_rows(repair_conversations(conversations(spark, rows)).report())
    assert_same_rows(
        actual, reference_reports(rows, {row[0] for row in rows}, exhaustive=True)
    )


@pytest.mark.parametrize("turns_per_segment", [1, 7, 4096])
def test_repair_is_independent_of_segment_boundaries(
    shuffling_spark, turns_per_segment
):
    rng = random.Random(1)
    rows = [
        row
        for conv_id in range(150)
        for row in random_turns(rng, conv_id, rng.randint(1, 20))
    ]
    rows += (
        random_turns(rng, None, 400) + rows[:20] + [(150, 0, "user", "long " * 400_000)]
    )
    # Whether the repair starts with the system turn is only determined by the final edits.
    rows += [(151, n, "user", "") for n in range(70)] + [
        (151, 70, "system", "Hi"),
        (151, 71, "assistant", "Yes."),
    ]
    df = conversations(shuffling_spark, rows)
    repairs = repair_conversations(df, segment_weight=turns_per_segment * TURN_WEIGHT)
    conv_ids_df = df.select("conv_id").union(shuffling_spark.range(999, 1000))
    assert_same_rows(
        collect_rows(repairs.report(conv_ids_df)),
        reference_reports(rows, {999, *(row[0] for row in rows)}),
    )
    segment_sizes_df = (
        repairs.edits().where("edit <> 'I'").groupBy("conv_id", "segment").count()
    )
    assert segment_sizes_df.selectExpr("max(count)").first()[0] <= turns_per_segment


def test_repair_respects_edit_costs(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 2, "user", "Well?"),
        (1, 3, "assistant", "So."),
    ]

    def get_repaired_turns(costs):
        return [
            row[3:]
            for row in sorted(
                repair_conversations(conversations(spark, rows), costs)
                .turns()
                .collect()
            )
        ]

    original_turns = [row[2:] for row in rows]
    assert get_repaired_turns(EditCosts()) == [
        *original_turns[:2],
        ("assistant", ""),
        *original_turns[2:],
    ]
    assert get_repaired_turns(EditCosts(delete=1)) == [
        original_turns[0],
        *original_turns[2:],
    ]
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_empty_input_returns_no_rows(spark):
    repairs = repair_conversations(conversations(spark, []))
    assert repairs.report().count() == repairs.edits().count() == 0


def test_job_returns_edits_for_every_conversation(spark, data_dir):
    rows = read_table(spark, data_dir("sf0.01"), "conversations").collect()
    audits = {}
    for edit in sorted(jobs.repair_turns(spark, data_dir("sf0.01")).collect()):
        audits[edit.conv_id] = audits.get(edit.conv_id, "") + edit.edit
    assert audits == {
        report[0]: report[-2]
        for report in reference_reports(rows, {row[0] for row in rows})
    }
