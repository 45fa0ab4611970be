"""Exact similarity join that uses locality-sensitive hashing (LSH) to compare only texts in the same bucket.

The similarity threshold bounds the number of unmatched characters, the *edit budget*. If two texts
differ by at most ``d`` characters, they become equal once those ``d`` characters are removed from
the alphabet. Each character gets ``d + 1`` hash bits, and each non-zero bit mask keeps the characters
whose masked bits have odd parity. For any ``d`` characters, at least one mask removes them all
(Pagh, "Locality-sensitive hashing without false negatives", SODA 2016). The subsequence that a mask
keeps determines the bucket. Unlike a substring, it depends on the whole text, so a word that is
common to many names, like 'orchestra', does not put them into one bucket.

* For larger budgets the alphabet is first hash-partitioned, so that at least one partition contains
  only a small share of the differences.
* Texts too long for further alphabet partitioning are joined on their rarest chunks (n-grams) instead.
* Skewed buckets that would still yield too many pairs are split again with a new hash seed, and any
  that remain oversized are compared in blocks. There are no false negatives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.functions.evaluation import optimizer_barrier
from laurelink.functions.similarity import similarity
from laurelink.operators.groups import union_all
from laurelink.operators.lookup import lookup
from laurelink.operators.repeats import split_shared_key_candidates
from laurelink.operators.sizing import get_shuffle_partitions, ensure_min_parallelism
from laurelink.sources.scratch import stage

MIN_THRESHOLD = 80
MAX_MASK_BITS = 7
MAX_ALPHABET_PARTS = 2
MAX_SPLITS = 3

# Up to this length, the built-in Levenshtein distance is a cheap prefilter.
SHORT_TEXT_LENGTH = 100

# The chunk width is chosen so that a similar text can miss at most this percentage of a long text's chunks. Two thirds
# of the margin are used to require multiple shared chunks, and the rest to skip the most frequent chunks.
CHUNKS_AT_RISK_PCT = 80

_MIN_CHUNKED_BUDGET = MAX_ALPHABET_PARTS * MAX_MASK_BITS
_COMPARISON_COLUMNS = ("text", "size", "parity")
# Number of bins in a long text's character histogram. Each unmatched character changes one count by one.
_LETTER_SLOTS = 32

# One bit per character, set if it occurs an odd number of times. Each unmatched character flips one bit.
_PARITY_EXPR = "aggregate(split(text, ''), 0L, (bits, letter) -> bits ^ shiftleft(1L, ascii(letter) % 64))"


@dataclass(frozen=True)
class SimilarityJoin:
    """Finds all pairs of non-empty match keys in the ``text`` column whose similarity meets the threshold.

    ``pairs_per_entry`` is the cost of adding a text to one more bucket, measured in filtered candidate
    pairs. ``block_side`` is the number of texts per side that one task compares at once.
    """

    threshold: int
    pairs_per_entry: float = 50
    block_side: int = 1000

    def __post_init__(self):
        if not MIN_THRESHOLD <= self.threshold <= 100:
            raise ValueError(
                f"the threshold must lie between {MIN_THRESHOLD} and 100, not {self.threshold}"
            )

    def between(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return the distinct pairs of similar ``left_text`` and ``right_text`` with their ``similarity``."""
        tagged_df = left.selectExpr("text", "true AS is_left").union(
            right.selectExpr("text", "false")
        )
        texts = tagged_df.groupBy("text").agg(
            F.expr("any(is_left) AS is_left"), F.expr("any(NOT is_left) AS is_right")
        )
        return self._verified(self.candidates(texts))

    def within(self, texts: DataFrame) -> DataFrame:
        """Self-join ``texts`` as in ``between``, returning each pair once with ``left_text < right_text``."""
        tagged_df = (
            texts.select("text")
            .distinct()
            .selectExpr("text", "true AS is_left", "true AS is_right")
        )
        return self._verified(
            self.candidates(tagged_df).where("left_text < right_text")
        )

    def candidates(self, texts: DataFrame) -> DataFrame:
        """Return candidate pairs that share a bucket, given distinct texts flagged ``is_left`` and ``is_right``."""
        features_df = texts.selectExpr(
            "*",
            "bigint(length(text)) AS size",
            f"{_PARITY_EXPR} AS parity",
            "0L AS bucket",
        )
        features_df = stage(features_df)
        pair_dfs, pending_df = [], features_df
        for split in range(MAX_SPLITS + 1):
            entries = self._entries_that_may_pair(pending_df, seed=split)
            skewed_buckets = stage(
                self._crowded_buckets(entries, may_split=split < MAX_SPLITS)
            )
            annotated_df = lookup(
                entries, {"bucket": skewed_buckets}, spread_by=["text"]
            )
            pair_dfs.append(
                _generate_candidate_pairs(annotated_df.where("split_again IS NOT TRUE"))
            )
            if skewed_buckets.where("split_again").isEmpty():
                break
            pending_df = stage(
                annotated_df.where("split_again").select(features_df.columns)
            )

        long_texts = features_df.where(
            self._budget(F.col("size")) >= _MIN_CHUNKED_BUDGET
        )
        if not long_texts.isEmpty():
            pair_dfs.append(self._pairs_sharing_chunks(long_texts))
        return union_all(pair_dfs)

    def _budget(self, size: Column) -> Column:
        """Return the maximum number of unmatched characters between a text of this size and a longer one."""
        return F.floor(size * (2 * (100 - self.threshold)) / self.threshold).cast("int")

    def _alphabet_parts(self, size: Column) -> Column:
        """Return the number of alphabet partitions for pairs whose shorter text has this size."""
        return (self._budget(size) / MAX_MASK_BITS).cast("int") + 1

    def _entries_that_may_pair(self, texts: DataFrame, seed: int) -> DataFrame:
        """Stage the ``_mask_entries``, pruning entries map-side if their bucket has no left text."""

        def build_entries(side_filter: str) -> DataFrame:
            return self._mask_entries(
                ensure_min_parallelism(texts.where(side_filter), "text", "bucket"), seed
            )

        left_entries = stage(build_entries("is_left"))
        if texts.where("NOT is_left").isEmpty():
            return left_entries
        right_entries, _ = split_shared_key_candidates(
            build_entries("NOT is_left"), ["bucket"], left_entries
        )
        return left_entries.union(stage(right_entries))

    def _mask_entries(self, texts: DataFrame, seed: int) -> DataFrame:
        """Hash each masked subsequence of a text into a sub-bucket; ``fan_out`` counts the text's new buckets."""
        size, parts, part, mask = map(F.col, ("size", "parts", "part", "mask"))
        budget = self._budget(size)
        min_match_size = F.ceil(size * self.threshold / (200 - self.threshold))
        min_parts = self._alphabet_parts(min_match_size)
        max_parts = F.least(self._alphabet_parts(size), F.lit(MAX_ALPHABET_PARTS))

        char_hashes = F.transform(
            F.split("text", ""), lambda char: F.hash(char, F.lit(seed))
        )
        part_hashes = F.filter(
            char_hashes,
            lambda bits: F.pmod(F.shiftright(bits, MAX_MASK_BITS), parts) == part,
        )
        num_masks = (
            F.pow(2, F.least(F.floor(budget / parts) + 1, F.lit(MAX_MASK_BITS))).cast(
                "int"
            )
            - 1
        )
        subsequence = F.filter(
            "letters", lambda bits: F.bit_count(bits.bitwiseAND(mask)) % 2 == 1
        )
        bucket = F.xxhash64(
            "bucket",
            parts,
            part,
            mask,
            F.when(budget > 0, subsequence).otherwise(F.col("letters")),
        )
        return (
            texts.where(min_parts <= MAX_ALPHABET_PARTS)
            .withColumn("parts", F.explode(F.sequence(min_parts, max_parts)))
            .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("letters", part_hashes)
            .withColumn("mask", F.explode(F.sequence(F.lit(1), num_masks)))
            .withColumns({"bucket": bucket, "fan_out": num_masks * parts})
            .select(*texts.columns, "fan_out")
        )

    def _pairs_sharing_chunks(self, texts: DataFrame) -> DataFrame:
        """Generate candidate pairs for very long texts, using surrogate IDs until the pairs are known.

        Each unmatched character affects at most one chunk of the longer text. The other text therefore contains
        at least ``spare`` of its ``budget + spare`` rarest chunks, each at roughly the same position.
        """
        texts = stage(texts.withColumn("id", F.monotonically_increasing_id()))
        entries = stage(self._chunk_entries(ensure_min_parallelism(texts, "id")))
        annotated_df = lookup(
            entries,
            {"bucket": self._crowded_buckets(entries, may_split=False)},
            spread_by=["id"],
        )
        offset = "left_place - right_place"
        max_edits = self._left_over()
        l1_distance = "aggregate(zip_with(left_letters, right_letters, (a, b) -> abs(a - b)), 0, (sum, n) -> sum + n)"
        pairs = (
            _generate_candidate_pairs(
                annotated_df, ("id", "size", "place", "spare", "letters")
            )
            .where(
                "(left_size >= right_size) = (left_spare > 0) AND left_spare * right_spare = 0"
            )
            .where(
                f"abs({offset}) + abs(left_size - right_size - ({offset})) <= {max_edits}"
            )
            .where(f"{l1_distance} <= {max_edits}")
            .groupBy("left_id", "right_id")
            .agg(F.expr("count(*) >= max(left_spare + right_spare) AS shares_enough"))
            .where("shares_enough")
        )
        text_lookups = {
            f"{side}_id": texts.selectExpr(
                *[f"{name} AS {side}_{name}" for name in ("id", *_COMPARISON_COLUMNS)]
            )
            for side in ("left", "right")
        }
        return lookup(pairs, text_lookups, list(text_lookups), costly_rows=True).drop(
            "shares_enough", *text_lookups
        )

    def _chunk_entries(self, texts: DataFrame) -> DataFrame:
        """Emit each text's rarest chunks (as the longer text of a pair) and all n-grams of that width (as the shorter).

        The bucket key combines the chunk, the join side and length band of the longer text, and a position window.
        """
        edit_pct = 2 * (100 - self.threshold)
        width = max(CHUNKS_AT_RISK_PCT // edit_pct, 1)
        band_ratio = (200 - self.threshold) / self.threshold + 1e-9
        band = f"floor(log({band_ratio}D, size))"
        budget = f"size * {edit_pct} DIV 100"
        slots = f"transform(split(text, ''), letter -> ascii(letter) % {_LETTER_SLOTS})"
        char_counts = f"transform(sequence(0, {_LETTER_SLOTS - 1}), n -> size(slots) - size(array_remove(slots, n)))"
        ngrams = stage(
            texts.withColumn("slots", F.expr(slots))
            .selectExpr(
                "id", "size", "is_left", "is_right", "text", f"{char_counts} AS letters"
            )
            .selectExpr(
                "*",
                f"posexplode(regexp_extract_all(text, '(?s)(?=(.{{{width}}}))')) AS (place, chunk)",
            )
            .drop("text")
        )
        chunks = lookup(
            ngrams.where(f"place % {width} = 0"),
            {"chunk": ngrams.groupBy("chunk").count()},
            ["id"],
        )
        longer_entries = (
            chunks.selectExpr(
                "*",
                "row_number() OVER (PARTITION BY id ORDER BY count, place) AS rarity",
            )
            .selectExpr(
                "*",
                f"ceil((size DIV {width} - {budget}) * 2 / 3) AS spare",
                f"{band} AS band",
            )
            .where(f"rarity <= {budget} + spare")
        )
        shorter_entries = ngrams.selectExpr(
            "*", "0L AS spare", f"explode(array({band}, {band} + 1)) AS band"
        )
        max_offset = f"if(spare > 0, {budget}, 0)"
        window_size = f"ceil(pow({band_ratio}D, band + 1) * {edit_pct} / 100)"
        cells = f"sequence((place - {max_offset}) DIV {window_size}, (place + {max_offset}) DIV {window_size})"
        return (
            union_all([longer_entries, shorter_entries])
            .selectExpr("*", f"explode({cells}) AS cell")
            .selectExpr(
                "*",
                "explode(filter(array(true, false), side -> if(side, is_left, is_right))) AS side",
            )
            .selectExpr(
                *(
                    "id",
                    "size",
                    "place",
                    "spare",
                    "letters",
                    "side AS is_left",
                    "NOT side AS is_right",
                    "0 AS fan_out",
                ),
                "xxhash64(chunk, side = (spare > 0), band, cell) AS bucket",
            )
        )

    def _left_over(self) -> str:
        """Return a SQL expression for the maximum number of unmatched characters in a similar pair."""
        return f"int((left_size + right_size) * {100 - self.threshold} DIV 100)"

    def _crowded_buckets(self, entries: DataFrame, may_split: bool) -> DataFrame:
        """Find skewed buckets that are cheaper to split again than to compare, or too large for one block."""
        agg_exprs = (
            "count_if(is_left) AS lefts",
            "count_if(is_right) AS rights",
            "sum(fan_out) AS new_entries",
        )
        return (
            entries.groupBy("bucket")
            .agg(*map(F.expr, agg_exprs))
            .selectExpr(
                "bucket",
                f"{may_split} AND double(lefts) * rights > new_entries * {self.pairs_per_entry} AS split_again",
                f"int(ceil(lefts / {self.block_side})) AS left_blocks",
                f"int(ceil(rights / {self.block_side})) AS right_blocks",
            )
            .where("split_again OR bigint(left_blocks) * right_blocks > 1")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Apply prefilters, cheapest first, then score the remaining pairs and keep those that meet the threshold."""
        max_edits = self._left_over()
        prefilter = (
            f"bit_count(left_parity ^ right_parity) <= {max_edits} AND abs(left_size - right_size) <= {max_edits} "
            f"AND (left_size > {SHORT_TEXT_LENGTH} OR levenshtein(left_text, right_text, {max_edits}) >= 0)"
        )
        return (
            candidates.where(prefilter)
            .select("left_text", "right_text")
            .distinct()
            .withColumn(
                "similarity",
                optimizer_barrier(similarity(F.col("left_text"), F.col("right_text"))),
            )
            .where(F.col("similarity") >= self.threshold)
        )


def _generate_candidate_pairs(
    entries: DataFrame, columns: Sequence[str] = _COMPARISON_COLUMNS
) -> DataFrame:
    """Join left and right entries per bucket, salting large buckets into a block grid by hashing ``columns[0]``."""
    join_keys = ["bucket", "left_block", "right_block"]

    def salt_side(side: str, other_side: str) -> DataFrame:
        salted_df = entries.where(f"is_{side}").selectExpr(
            "bucket",
            *[f"{name} AS {side}_{name}" for name in columns],
            f"pmod(hash({columns[0]}), nvl({side}_blocks, 1)) AS {side}_block",
            f"explode(sequence(0, nvl({other_side}_blocks, 1) - 1)) AS {other_side}_block",
        )
        # Cost depends on the number of pairs, not input bytes, so AQE must not coalesce small partitions.
        return salted_df.repartition(
            get_shuffle_partitions(entries.sparkSession), *join_keys
        )

    # Force a sort-merge join: repeated texts compress so well that the size on disk would trigger a broadcast.
    return (
        salt_side("left", "right")
        .hint("merge")
        .join(salt_side("right", "left"), join_keys)
        .drop(*join_keys)
    )
