"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document stores a segment tree whose leaves are short runs of pre-tokens and whose nodes sum
their character and token counts. An edit locates its leaves by character count; only those leaves
are re-encoded, and their ancestors are updated. The root holds the document's token count.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.llm.selection import flag_listed_keys
from laurelink.llm.tasks import (
    SLICE_BYTES,
    ColumnBatch,
    sizes_to_offsets,
    map_batches,
    map_text_slices,
    enumerate_runs,
)
from laurelink.llm.texts import select_id_and_valid_text
from laurelink.llm.tokenizing import (
    SPLIT_CONTEXT,
    WordCache,
    load_encoder,
    pre_tokenize,
)

PRE_TOKENS_PER_LEAF = 16

_TOKEN_COUNT_SCHEMA = "doc_id long, text string, tree binary, n_tokens long, token_change long, encoded_chars long"
_CHARS, _TOKENS = 0, 1
_SUM_DTYPE = np.dtype("<i4")


class TokenTree:
    """A text and its segment tree. Node n has children 2n and 2n + 1, and unused leaves are empty.

    An edited leaf is *stale* and stores its own text. The full text is only reassembled on ``refresh``.
    """

    def __init__(self, text: str, sums: np.ndarray):
        self.text, self.sums = text, sums
        self._tokens_at_first = self.tokens
        self._encoded_chars = 0
        self._stale: dict[int, str] = {}
        self._unedited = sums.copy()

    @property
    def tokens(self) -> int:
        return int(self.sums[1, _TOKENS])

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Replace a text range, merging all leaves whose content or boundaries may change into one stale leaf."""
        text_length = int(self.sums[1, _CHARS])
        start, end = (min(max(position, 0), text_length) for position in (start, end))
        first_leaf = self._leaf_at(max(start - 1 - SPLIT_CONTEXT, 0))
        last_leaf = self._leaf_at(min(end + SPLIT_CONTEXT - 1, text_length - 1))
        region = "".join(map(self._text_of, range(first_leaf, last_leaf + 1)))
        offset = _get_leaf_offset(first_leaf, self.sums)
        for leaf in range(first_leaf + 1, last_leaf + 1):
            self._add(first_leaf, self.sums[leaf].copy())
            self._add(leaf, -self.sums[leaf])
            self._stale.pop(leaf, None)
        self._add(first_leaf, np.array([len(replacement) - (end - start), 0]))
        self._stale[first_leaf] = (
            region[: start - offset] + replacement + region[end - offset :]
        )

    def stale_regions(self) -> list[str]:
        """Return the text of each stale leaf, from left to right."""
        return [self._stale[leaf] for leaf in sorted(self._stale)]

    def refresh(self, region_leaves: Iterator[np.ndarray]) -> None:
        """Replace each stale region with its new leaves from ``region_leaves``, rebuilding the tree if any do not fit."""
        self.text, overflow = self._edited_text(), {}
        for leaf in sorted(self._stale):
            new_leaves = next(region_leaves)
            self._encoded_chars += int(self.sums[leaf, _CHARS])
            if (
                leaf + len(new_leaves) > len(self.sums)
                or self.sums[leaf + 1 : leaf + len(new_leaves)].any()
            ):
                overflow[leaf] = new_leaves
            else:
                for node, sums in enumerate(
                    new_leaves if len(new_leaves) else np.zeros((1, 2), _SUM_DTYPE),
                    leaf,
                ):
                    self._add(node, sums - self.sums[node])
        if overflow:
            chunks, next_leaf = [], len(self.sums) // 2
            for leaf, new_leaves in overflow.items():
                chunks += [self.sums[next_leaf:leaf], new_leaves]
                next_leaf = leaf + 1
            self.sums = build_segment_tree(
                np.concatenate([*chunks, self.sums[next_leaf:]])
            )
        self._stale, self._unedited = {}, self.sums.copy()

    def columns(self) -> tuple:
        return (
            self.text,
            self.sums.tobytes(),
            self.tokens,
            self.tokens - self._tokens_at_first,
            self._encoded_chars,
        )

    def _leaf_at(self, position: int) -> int:
        node, char_counts = 1, self.sums[:, _CHARS]
        while 2 * node < len(char_counts):
            node *= 2
            if position >= char_counts[node] and char_counts[node + 1]:
                position -= char_counts[node]
                node += 1
        return node

    def _text_of(self, leaf: int) -> str:
        if leaf in self._stale:
            return self._stale[leaf]
        start = _get_leaf_offset(leaf, self._unedited)
        return self.text[start : start + self.sums[leaf, _CHARS]]

    def _edited_text(self) -> str:
        """Reassemble the text by interleaving the stale leaves with the unedited spans of the original."""
        parts, prev_end = [], 0
        for leaf, region in sorted(self._stale.items()):
            start = _get_leaf_offset(leaf, self.sums)
            old_start = _get_leaf_offset(leaf, self._unedited)
            parts += [self.text[old_start - (start - prev_end) : old_start], region]
            prev_end = start + len(region)
        return "".join(
            [*parts, self.text[len(self.text) - (self.sums[1, _CHARS] - prev_end) :]]
        )

    def _add(self, leaf: int, change: np.ndarray) -> None:
        self.sums[_path(leaf)] += change


def _path(leaf: int) -> list[int]:
    return [leaf >> height for height in range(leaf.bit_length())]


def _get_leaf_offset(leaf: int, sums: np.ndarray) -> int:
    return sum(sums.item(node - 1, _CHARS) for node in _path(leaf)[:-1] if node & 1)


def build_segment_tree(leaves: np.ndarray) -> np.ndarray:
    """Build the array of node sums from leaves given as (character count, token count) rows."""
    leaves = leaves[leaves[:, _CHARS] > 0]
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = np.zeros((2 * width, 2), _SUM_DTYPE)
    sums[width : width + len(leaves)] = leaves
    while width > 1:
        sums[width // 2 : width] = (
            sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
        )
        width //= 2
    return sums


def measure_leaves(
    texts: pa.Array, encoder: WordCache, leaf_size: int
) -> list[np.ndarray]:
    """Split each text evenly into leaves of about ``leaf_size`` pre-tokens and return their character and token counts."""
    words, word_offsets = pre_tokenize(texts)
    prefix_sums = np.column_stack(
        [sizes_to_offsets(pc.utf8_length(words).to_numpy()), encoder.encode(words)[1]]
    )
    word_counts = np.diff(word_offsets)
    leaf_counts = np.maximum(word_counts // leaf_size, word_counts > 0)
    text_indices, leaf_indices = enumerate_runs(leaf_counts)
    starts = np.append(
        word_offsets[text_indices]
        + leaf_indices * word_counts[text_indices] // leaf_counts[text_indices],
        len(words),
    )
    return np.split(np.diff(prefix_sums[starts], axis=0), np.cumsum(leaf_counts)[:-1])


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | Path,
    leaf_size: int = PRE_TOKENS_PER_LEAF,
) -> DataFrame:
    """Count each row's tokens and keep the state ``apply_edits`` needs. The result can be saved as a regular table.

    The output columns are ``doc_id``, ``text``, ``tree`` and ``n_tokens``, plus ``token_change`` and
    ``encoded_chars`` for the latest step. Null or empty texts have no tokens, and long texts are
    not truncated. Other columns are ignored, and empty input returns no rows.
    """
    get_encoder = load_encoder(tokenizer_file)

    def count_batch_tokens(batch: pa.RecordBatch) -> ColumnBatch:
        trees = [
            build_segment_tree(leaves)
            for leaves in measure_leaves(batch["text"], get_encoder(), leaf_size)
        ]
        char_counts, token_counts = np.array([sums[1] for sums in trees]).T
        return {
            "doc_id": batch["doc_id"],
            "text": batch["text"],
            "tree": [sums.tobytes() for sums in trees],
            "n_tokens": token_counts,
            "token_change": token_counts,
            "encoded_chars": char_counts,
        }

    return map_text_slices(
        select_id_and_valid_text(documents), count_batch_tokens, _TOKEN_COUNT_SCHEMA
    )


def apply_edits(
    counted: DataFrame,
    edits: DataFrame,
    tokenizer_file: str | Path,
    leaf_size: int = PRE_TOKENS_PER_LEAF,
) -> DataFrame:
    """Apply edits to the output of ``count_tokens`` or an earlier call, which must have used the same tokenizer.

    An edit (``doc_id``, ``edit_no``, ``start``, ``length``, ``replacement``) replaces ``length``
    code points at ``start``, a zero-based offset into the text after all lower-numbered edits.
    Edits with the same ``edit_no`` apply from right to left, so they can all refer to the same version.
    Ranges are clipped to the text, a null length is 0 and a null replacement is empty. Edits with
    a null start or an unknown document are ignored; a duplicate edit applies twice. Rows that share
    an id all receive its edits. Edits are streamed through the tasks, so there is no limit per document.

    Unedited rows stay in the JVM and are not shuffled as long as ``flag_listed_keys`` can
    broadcast the edited ids. Either input may be empty, and other columns are ignored.
    """
    edited_df, unedited_df = _split_edited_rows(counted, edits)
    return _recount_edited_documents(edited_df, edits, tokenizer_file, leaf_size).union(
        _with_zero_edit_metrics(unedited_df)
    )


def count_through_edits(
    documents: DataFrame,
    edits: DataFrame,
    tokenizer_file: str | Path,
    leaf_size: int = PRE_TOKENS_PER_LEAF,
) -> DataFrame:
    """Combine ``count_tokens`` and ``apply_edits`` for documents without stored counts. Each is fully encoded once."""
    edited_df, unedited_df = (
        count_tokens(df, tokenizer_file, leaf_size)
        for df in _split_edited_rows(documents, edits)
    )
    return _recount_edited_documents(edited_df, edits, tokenizer_file, leaf_size).union(
        _with_zero_edit_metrics(unedited_df)
    )


def summarize_edit_effects(edited_df: DataFrame) -> DataFrame:
    """Return each row's token count before and after its latest edits, and the number of re-encoded characters."""
    return edited_df.selectExpr(
        "doc_id",
        "n_tokens - token_change AS n_tokens",
        "n_tokens AS n_tokens_edited",
        "bigint(length(text)) AS n_chars_edited",
        "encoded_chars AS reencoded_chars",
    )


def _split_edited_rows(rows: DataFrame, edits: DataFrame) -> list[DataFrame]:
    flagged_df = flag_listed_keys(
        rows, F.col("doc_id").cast("long"), edits.select(F.col("doc_id").cast("long"))
    )
    return [
        flagged_df.where(condition).select("row.*")
        for condition in ("listed", "NOT listed")
    ]


def _with_zero_edit_metrics(counted: DataFrame) -> DataFrame:
    return counted.selectExpr(
        "doc_id",
        "text",
        "tree",
        "n_tokens",
        "0L AS token_change",
        "0L AS encoded_chars",
    )


def _recount_edited_documents(
    counted: DataFrame, edits: DataFrame, tokenizer_file: str | Path, leaf_size: int
) -> DataFrame:
    get_encoder = load_encoder(tokenizer_file)

    def refresh_trees(pending: list[tuple[int, TokenTree]]) -> ColumnBatch:
        regions = pa.array(
            [region for _, tree in pending for region in tree.stale_regions()],
            pa.large_string(),
        )
        region_leaves = iter(measure_leaves(regions, get_encoder(), leaf_size))
        for _, tree in pending:
            tree.refresh(region_leaves)
        column_names = [field.split()[0] for field in _TOKEN_COUNT_SCHEMA.split(",")]
        return dict(
            zip(
                column_names,
                map(
                    list, zip(*[(doc_id, *tree.columns()) for doc_id, tree in pending])
                ),
                strict=True,
            )
        )

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        pending, pending_size = [], 0
        for doc_id, tree in _iter_edited_trees(batches):
            pending.append((doc_id, tree))
            pending_size += len(tree.text) + 1024
            if pending_size >= SLICE_BYTES:
                yield refresh_trees(pending)
                pending, pending_size = [], 0
        if pending:
            yield refresh_trees(pending)

    valid_edits_df = edits.where(
        F.col("doc_id").isNotNull() & F.col("start").isNotNull()
    ).select(
        *[F.col(name).cast("long") for name in ("doc_id", "edit_no", "start")],
        F.greatest(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.make_valid_utf8(
            F.coalesce(F.col("replacement").cast("string"), F.lit(""))
        ).alias("text"),
    )
    combined_df = counted.select("doc_id", "text", "tree").unionByName(
        valid_edits_df, allowMissingColumns=True
    )
    partitioned_df = combined_df.repartition(F.coalesce("doc_id", F.xxhash64("text")))
    sort_keys = [
        "doc_id",
        F.col("tree").isNull(),
        "edit_no",
        F.desc("start"),
        F.desc("length"),
        "text",
    ]
    return map_batches(
        partitioned_df.sortWithinPartitions(*sort_keys),
        process_partition,
        _TOKEN_COUNT_SCHEMA,
    )


def _iter_edited_trees(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, TokenTree]]:
    """Yield each document's id and tree with its edits applied. Rows must be sorted so edits follow their documents."""
    for doc_id, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("doc_id")
    ):
        trees = []
        for row in rows:
            if row["tree"] is None:
                for tree in trees:
                    tree.replace(
                        row["start"], row["start"] + row["length"], row["text"]
                    )
            else:
                trees.append(
                    TokenTree(
                        row["text"],
                        np.frombuffer(row["tree"], _SUM_DTYPE).reshape(-1, 2).copy(),
                    )
                )
            if doc_id is None:
                yield doc_id, trees.pop()
        yield from ((doc_id, tree) for tree in trees)
