"""Repair conversations so that each has an optional system turn followed by user/assistant pairs.

Spark detects faults and groups the turns into *segments* of bounded size; the minimum-cost edit
search receives only one code per turn. Nearly every conversation fits in one segment. Longer ones
are split into several, which are searched in parallel for every pair of entry and exit states.
A small transition cost matrix per segment then determines the optimal path's boundary states.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurelink.llm.repair_paths import (
    EXPECTED_ROLES,
    EDIT_CODES,
    BOUNDARY_STATE,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    RepairLattice,
    find_boundary_states,
    compute_transition_costs,
)
from laurelink.llm.tasks import (
    ColumnBatch,
    sizes_to_offsets,
    split_balanced_slices,
    map_batches,
    map_groups,
    prepare_workers,
)
from laurelink.llm.texts import WORD_PATTERN
from laurelink.operators.groups import union_all
from laurelink.operators.lookup import lookup
from laurelink.operators.ordering import with_running_totals
from laurelink.sources.scratch import stage

# A turn's weight is its byte size plus this overhead, which bounds both a segment's text size and its turn count.
TURN_WEIGHT = 1 << 10
SEGMENT_WEIGHT = 4 << 20

FAULT_TYPES = ("blank", "duplicate", "truncated")

_TURN_BATCH_SIZE = 1 << 15
_REPORT_BATCH_SIZE = 1 << 10
_TOTAL_COLUMNS = (*FAULT_TYPES, "cost")
_REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, cost long, "
    "initials string, audit string, repaired_sha256 string"
)


@dataclass(frozen=True)
class RepairResult:
    """The ``edits`` per ``segment``, for single-segment (``whole``) and multi-segment (``split``) conversations."""

    whole: DataFrame
    split: DataFrame | None = None

    def edits(self) -> DataFrame:
        """Return one row per ``edit`` with its ``cost`` and new ``role``; ``segment`` and ``step`` give the order.

        ``turn``, ``old_role``, ``text`` and ``fault`` describe the original turn. For insertions, the text
        is empty and the other three are null. For deletions, the new role is null.
        """
        segments_df = union_all(df for df in (self.whole, self.split) if df is not None)
        steps_df = segments_df.select(
            "conv_id", "segment", F.posexplode("edits").alias("step", "made")
        )
        return steps_df.select("conv_id", "segment", "step", "made.*")

    def turns(self) -> DataFrame:
        """Return the ``role`` and ``text`` of the repaired turns; ``segment`` and ``step`` give the order."""
        return (
            self.edits()
            .where("edit <> 'D'")
            .select("conv_id", "segment", "step", "role", "text")
        )

    def report(self, expected_df: DataFrame | None = None) -> DataFrame:
        """Return one summary row per conversation, or per distinct ``conv_id`` in ``expected_df`` if given.

        Each row counts the ``gaps`` in the turn numbers, each of the ``FAULT_TYPES`` and the ``illegal`` role
        transitions. It also has the repair ``cost``, the edit codes as ``audit``, and the SHA-256 of the
        repaired ``role:text`` lines. Conversations without turns get zero counts and an empty audit.

        The digest cannot be computed in parallel, so one task reads a conversation's segments sequentially.
        """
        summaries_df = _summarize_segments(self.whole)
        if self.split is not None:
            sorted_df = (
                _summarize_segments(self.split)
                .repartition("conv_id")
                .sortWithinPartitions("conv_id", "segment")
            )
            summaries_df = summaries_df.union(sorted_df)
        legal_count = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
        illegal_count = (
            (F.length("initials") - 1 - legal_count).cast("long").alias("illegal")
        )
        columns = (
            "gaps",
            *FAULT_TYPES,
            illegal_count,
            "cost",
            "audit",
            "repaired_sha256",
        )
        reports_df = map_batches(summaries_df, _iter_reports, _REPORT_SCHEMA)
        if expected_df is None:
            return reports_df.select("conv_id", *columns)
        ids_df = expected_df.select(
            F.col("conv_id").cast("long").alias("expected")
        ).distinct()
        joined_df = ids_df.join(
            reports_df, F.col("expected").eqNullSafe(F.col("conv_id")), "left"
        )
        defaults = dict.fromkeys(("gaps", "illegal", *_TOTAL_COLUMNS), 0)
        defaults |= {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        return joined_df.select(F.col("expected").alias("conv_id"), *columns).fillna(
            defaults
        )


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_weight: int = SEGMENT_WEIGHT,
) -> RepairResult:
    """Find the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    Each turn (``conv_id``, ``turn``, ``role``, ``text``) is kept, deleted or relabelled as user or
    assistant, and empty user or assistant turns can be inserted. A turn is always deleted if it is *blank*
    or a *duplicate* of an earlier role and text. A turn that does not end in one of ``.!?`` is *truncated*
    and costs extra to keep. Ties go to the lexicographically smallest sequence of edit codes.

    Turns are ordered by number (nulls first), then by role and text; repeated rows count as duplicates.
    A null role or text becomes a single space, and rows with a null ID form one conversation. Texts and
    conversations may be of any length. Other columns are ignored, and empty input produces no rows.
    """
    prepare_workers(turns_df.sparkSession)
    normalized_df = turns_df.select(
        # Wrap the ID in a struct to make the join key null-safe.
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
        F.col("turn").cast("long"),
        *[
            F.make_valid_utf8(F.nvl(F.col(name).cast("string"), F.lit(" "))).alias(name)
            for name in ("role", "text")
        ],
    ).withColumn(
        "weight", F.octet_length("role") + F.octet_length("text") + TURN_WEIGHT
    )
    sizes_df = normalized_df.groupBy("conversation").agg(
        (F.sum("weight") > segment_weight).alias("is_long")
    )
    oversized_df = stage(sizes_df.where("is_long"))
    if oversized_df.isEmpty():
        return RepairResult(
            _compute_edits(_build_unsplit_segments(normalized_df), costs)
        )
    normalized_df = lookup(
        normalized_df, {"conversation": oversized_df}, ["turn", "text"]
    )
    split_df = _with_boundary_states(
        stage(_build_split_segments(normalized_df.where("is_long"), segment_weight)),
        costs,
    )
    return RepairResult(
        _compute_edits(
            _build_unsplit_segments(normalized_df.where("is_long IS NULL")), costs
        ),
        _compute_edits(split_df, costs),
    )


def _build_unsplit_segments(turns_df: DataFrame) -> DataFrame:
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conversation", "role", "text").orderBy("turn")
        )
        > 1
    )
    flagged_df = turns_df.repartition("conversation").withColumns(
        {"segment": F.lit(0).cast("long"), "repeats": is_duplicate}
    )
    return _aggregate_segments(flagged_df).withColumns(
        {"entry": F.lit(BOUNDARY_STATE), "exit": F.lit(BOUNDARY_STATE)}
    )


def _build_split_segments(turns_df: DataFrame, segment_weight: int) -> DataFrame:
    """Split conversations into segments by cumulative turn weight, and flag duplicates using an aggregation."""
    sort_key = F.struct(
        "turn", "role", "text", F.monotonically_increasing_id().alias("row_no")
    ).alias("place")
    cumulative_df = with_running_totals(
        stage(turns_df.select("conversation", sort_key, "weight")),
        ["conversation"],
        "place",
        "weight",
    )
    content = F.struct(
        "place.role", F.unhex(F.sha2("place.text", 256)).alias("digest")
    ).alias("content")
    cumulative_df = stage(
        cumulative_df.select("conversation", "place.*", content, "weight_before")
    )
    dedup_key = ("conversation", "content")
    first_seen_df = cumulative_df.groupBy(*dedup_key).agg(
        F.min("weight_before").alias("first"), F.count("*").alias("copies")
    )
    joined_df = lookup(
        cumulative_df, {dedup_key: first_seen_df.where("copies > 1")}, ["row_no"]
    )
    is_duplicate = F.expr("nvl(weight_before > first, false)")
    segment = F.expr(f"weight_before DIV {segment_weight}")
    return _aggregate_segments(
        joined_df.withColumns({"segment": segment, "repeats": is_duplicate})
    )


def _aggregate_segments(turns_df: DataFrame) -> DataFrame:
    """Collect each segment's sorted ``turns`` with their faults, and encode them as ``codes`` for the edit search."""
    text = F.col("text")
    fault = (
        F.when(~text.rlike(WORD_PATTERN), "blank")
        .when(F.col("repeats"), "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )

    def encode_turn(turn: Column) -> Column:
        role_code = F.when(
            F.ascii(turn["role"]) < TRUNCATED, F.ascii(turn["role"])
        ).otherwise(0)
        fault_flag = (
            F.when(turn["fault"].isNull(), 0)
            .when(turn["fault"] == "truncated", TRUNCATED)
            .otherwise(UNUSABLE)
        )
        return role_code + fault_flag

    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct("turn", "role", "text", "repeats", fault.alias("fault"))
        )
    )
    segments_df = turns_df.groupBy("conversation", "segment").agg(
        sorted_turns.alias("turns")
    )
    return segments_df.withColumn("codes", F.transform("turns", encode_turn))


def _with_boundary_states(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's ``entry`` and ``exit`` states on the optimal path.

    A single task resolves each conversation, but receives only about forty numbers per segment.
    """

    @F.arrow_udf("array<array<array<long>>>")
    def compute_segment_costs(codes: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_transition_costs(segment.values.to_numpy(), costs).tolist()
                for segment in codes
            ]
        )

    def resolve_boundaries(conversation: pa.Table) -> ColumnBatch:
        segments = conversation.sort_by("segment")
        states = find_boundary_states(segments["ways"].to_pylist())
        return {
            "conv_id": segments["conv_id"],
            "segment": segments["segment"],
            "entry": states[:-1],
            "exit": states[1:],
        }

    transitions_df = segments_df.select(
        F.col("conversation.id").alias("conv_id"),
        "segment",
        compute_segment_costs("codes").alias("ways"),
    )
    states_df = map_groups(
        transitions_df,
        ["conv_id"],
        resolve_boundaries,
        "conv_id long, segment long, entry int, exit int",
    )
    states_df = states_df.selectExpr(
        "struct(conv_id AS id) AS conversation", "segment", "entry", "exit"
    )
    return segments_df.join(states_df, ["conversation", "segment"])


def _compute_edits(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    @F.arrow_udf("array<struct<edit: long, turn: long, due: long, cost: long>>")
    def find_best_paths(
        codes: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        sizes = codes.value_lengths().to_numpy()
        paths = []
        for batch in split_balanced_slices(sizes, _TURN_BATCH_SIZE):
            lattice = RepairLattice(
                codes[batch].flatten().to_numpy(),
                sizes[batch],
                exit_states[batch].to_numpy(),
                costs,
            )
            lengths, edits = lattice.paths(entry_states[batch].to_numpy())
            steps = pa.StructArray.from_arrays(list(edits.values()), list(edits))
            paths.append(
                pa.ListArray.from_arrays(
                    sizes_to_offsets(lengths).astype(np.int32), steps
                )
            )
        return pa.concat_arrays(paths)

    def decode_step(step: Column) -> Column:
        edit = F.lit(list(EDIT_CODES))[step["edit"].cast("int")]
        turn = F.when(edit != "I", F.get("turns", step["turn"].cast("int")))
        role = F.when(edit == "K", turn["role"]).when(
            edit != "D", F.lit(list(EXPECTED_ROLES))[step["due"].cast("int")]
        )
        fields = {
            "edit": edit,
            "cost": step["cost"],
            "role": role,
            "text": F.nvl(turn["text"], F.lit("")),
        }
        fields |= {
            "turn": turn["turn"],
            "old_role": turn["role"],
            "fault": turn["fault"],
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    paths_df = segments_df.withColumn("path", find_best_paths("codes", "entry", "exit"))
    edits = F.transform("path", decode_step).alias("edits")
    return paths_df.select(F.col("conversation.id").alias("conv_id"), "segment", edits)


def _summarize_segments(segments_df: DataFrame) -> DataFrame:
    return segments_df.selectExpr(
        "conv_id",
        "segment",
        *[
            f"size(filter(edits.fault, fault -> fault = '{name}')) AS {name}"
            for name in FAULT_TYPES
        ],
        "aggregate(edits.cost, 0L, (total, cost) -> total + cost) AS cost",
        "array_compact(edits.turn) AS numbers",
        "array_join(transform(edits.old_role, role -> rpad(role, 1)), '') AS initials",
        "array_join(edits.edit, '') AS audit",
        r"binary(array_join(transform(edits, made -> concat(made.role, ':', made.text)), '\n')) AS lines",
    )


def _iter_reports(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Yield batches of reports, with one report per group of consecutive segment summaries sharing a ``conv_id``."""
    reports = []
    for conv_id, segments in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    ):
        if len(reports) == _REPORT_BATCH_SIZE:
            yield _rows_to_columns(reports)
            reports = []
        reports.append({"conv_id": conv_id, **_build_report(segments)})
    if reports:
        yield _rows_to_columns(reports)


def _rows_to_columns(rows: list[dict]) -> ColumnBatch:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _build_report(segments: Iterable[dict]) -> dict:
    totals = Counter(gaps=0)
    string_parts = {"initials": [], "audit": []}
    digest = hashlib.sha256()
    separator = b""
    prev_turn = None
    for segment in segments:
        totals.update({name: segment[name] for name in _TOTAL_COLUMNS})
        for name, parts in string_parts.items():
            parts.append(segment[name])
        for turn in segment["numbers"]:
            totals["gaps"] += 0 if prev_turn in (None, turn) else turn - prev_turn - 1
            prev_turn = turn
        if segment["lines"]:
            digest.update(separator + segment["lines"])
            separator = b"\n"
    string_fields = {name: "".join(parts) for name, parts in string_parts.items()}
    return {**totals, **string_fields, "repaired_sha256": digest.hexdigest()}
