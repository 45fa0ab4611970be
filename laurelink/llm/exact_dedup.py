"""Exact deduplication using a sharded cuckoo-filter index of text digests.

Only digests are sent to the index. A digest that its filter has never reported as a hit belongs to
a unique text, which is the common case. Texts with a hit are grouped by digest and compared
directly, so neither a filter false positive nor a digest collision can merge different texts.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.llm.cuckoo import CuckooFilter
from laurelink.llm.selection import flag_listed_keys
from laurelink.llm.tasks import ColumnBatch, map_batches, map_cogroups
from laurelink.llm.texts import select_id_and_text, text_or_empty
from laurelink.operators.groups import first_per_group
from laurelink.operators.lookup import lookup
from laurelink.operators.sizing import get_shuffle_partitions
from laurelink.session import create_literal_df
from laurelink.sources.scratch import stage

# Target number of documents per shard. An index that exceeds twice this is rebuilt with more shards.
DOCUMENTS_PER_SHARD = 250_000

_SHARD_SCHEMA = "shard long, slots binary, digests binary, hits array<binary>"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class DigestIndex:
    """An index of ``documents``, with their ids and ``digests`` and one ``shards`` row per cuckoo filter.

    Texts of any length match only if identical; null is treated as empty. Every row is indexed, even
    with a null or duplicate id, and retains its other columns. All three tables are plain DataFrames
    that can be saved for a later run. Updates return a new index without rehashing stored texts.
    """

    documents: DataFrame
    digests: DataFrame
    shards: DataFrame
    shard_count: int
    digest: Callable[[Column], Column] = sha256

    @classmethod
    def of(
        cls, documents: DataFrame, digest: Callable[[Column], Column] = sha256
    ) -> "DigestIndex":
        """Build an index from a table, which may be empty. ``digest`` hashes a text to 32 bytes."""
        spark = documents.sparkSession
        shard_count = max(
            4 * get_shuffle_partitions(spark),
            ceil(documents.count() / DOCUMENTS_PER_SHARD),
        )
        empty_shards = create_literal_df(spark, [], _SHARD_SCHEMA)
        index = cls(
            documents,
            stage(_compute_digests(documents, digest)),
            empty_shards,
            shard_count,
            digest,
        )
        return replace(
            index,
            shards=index._visit_shards(index.digests, _insert_digests, _SHARD_SCHEMA),
        )

    def insert(self, documents: DataFrame) -> "DigestIndex":
        """Add rows. Texts that are already indexed are only read if the index has to be rebuilt."""
        all_documents = self.documents.unionByName(documents, allowMissingColumns=True)
        if all_documents.count() > 2 * DOCUMENTS_PER_SHARD * self.shard_count:
            return DigestIndex.of(all_documents, self.digest)
        new_digests = stage(_compute_digests(documents, self.digest))
        shards = self._visit_shards(new_digests, _insert_digests, _SHARD_SCHEMA)
        return replace(
            self,
            documents=all_documents,
            digests=self.digests.union(new_digests),
            shards=shards,
        )

    def delete(self, ids: DataFrame) -> "DigestIndex":
        """Delete rows by ``doc_id``. A digest is removed from its filter once no remaining row has it."""
        documents, digests = (
            flag_listed_keys(table, F.col("doc_id"), ids.select("doc_id"))
            for table in (self.documents, self.digests)
        )
        deleted, retained = (
            digests.where(condition).select("row.*")
            for condition in ("listed", "NOT listed")
        )
        still_referenced = (
            _semi_join_by_hash(retained, F.col("digest"), deleted)
            .select("digest")
            .distinct()
        )
        orphaned = (
            deleted.select("digest")
            .distinct()
            .join(still_referenced, "digest", "left_anti")
        )
        retained_docs = documents.where("NOT listed").select("row.*")
        return replace(
            self,
            documents=retained_docs,
            digests=retained,
            shards=self._visit_shards(orphaned, _delete_digests, _SHARD_SCHEMA),
        )

    def unseen(self, documents: DataFrame) -> DataFrame:
        """Return the rows of ``documents`` whose text is not in the index."""
        filter_index = replace(self, shards=self.shards.select("shard", "slots"))
        hits = filter_index._visit_shards(
            _compute_digests(documents, self.digest),
            _probe_digests,
            "hits array<binary>",
        )
        matched_digests = _semi_join_by_hash(
            self.digests, F.col("digest"), _explode_hits(hits)
        )
        indexed_texts = select_id_and_text(
            _semi_join_by_hash(
                self.documents, F.col("doc_id").cast("long"), matched_digests
            )
        )
        indexed_texts = stage(
            indexed_texts.select(
                self.digest(F.col("text")).alias("digest"), "text"
            ).distinct()
        )
        flagged = self._mark_hits(documents, hits)
        joined = lookup(
            flagged.where("hit"),
            {("digest", "text"): indexed_texts.withColumn("seen", F.lit(True))},
            ["doc_id"],
        )
        return (
            flagged.where("NOT hit")
            .select("row.*")
            .union(joined.where("seen IS NULL").select("row.*"))
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``digest``, with the ``group_size`` and ``keep_id`` of its duplicate group.

        ``keep_id`` is the highest id in the group; it is null only if all ids in the group are null.
        """
        flagged = self._mark_hits(self.documents, self.shards)
        rows = stage(
            flagged.select(
                "doc_id", "digest", F.when(F.col("hit"), F.col("text")).alias("text")
            )
        )
        candidates = rows.where("text IS NOT NULL")
        unique = rows.where("text IS NULL")
        group_stats = candidates.groupBy("digest", "text").agg(
            F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id")
        )
        joined = lookup(candidates, {("digest", "text"): group_stats}, ["doc_id"]).drop(
            "text"
        )
        return unique.selectExpr(
            "doc_id", "digest", "1L AS group_size", "doc_id AS keep_id"
        ).unionByName(joined)

    def distinct_documents(self) -> DataFrame:
        """Deduplicate by text, returning the row with the highest id unchanged. Ties are broken arbitrarily."""
        flagged = self._mark_hits(self.documents, self.shards)
        order = [F.col("doc_id").isNotNull(), "doc_id"]
        deduplicated = first_per_group(
            flagged.where("hit"),
            ["digest", "text"],
            order,
            descending=True,
            columns=["row"],
        )
        return (
            flagged.where("NOT hit").select("row.*").union(deduplicated.select("row.*"))
        )

    def _visit_shards(
        self, digests: DataFrame, shard_fn: Callable[..., ColumnBatch], schema: str
    ) -> DataFrame:
        """Partition the digests by shard and apply ``shard_fn`` to each shard's digests and stored row."""
        incoming = map_batches(
            digests.select("digest"), _cap_digest_repeats, "digest binary"
        )
        incoming = incoming.withColumn(
            "shard", F.pmod(F.xxhash64("digest"), F.lit(self.shard_count))
        )
        return stage(map_cogroups(incoming, self.shards, ["shard"], shard_fn, schema))

    def _mark_hits(self, documents: DataFrame, shards: DataFrame) -> DataFrame:
        hits = _explode_hits(shards).select(F.xxhash64("digest"))
        flagged = flag_listed_keys(
            documents, F.xxhash64(self.digest(text_or_empty())), hits
        )
        texts = select_id_and_text(
            flagged.select("row.doc_id", "row.text", "row", "listed"),
            F.col("row"),
            F.col("listed"),
        )
        return texts.withColumn("digest", self.digest(F.col("text"))).withColumnRenamed(
            "listed", "hit"
        )


def _compute_digests(
    documents: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    return select_id_and_text(documents).select(
        "doc_id", digest(F.col("text")).alias("digest")
    )


def _explode_hits(shards: DataFrame) -> DataFrame:
    return shards.select(F.explode("hits").alias("digest"))


def _semi_join_by_hash(
    rows: DataFrame, value: Column, other_rows: DataFrame
) -> DataFrame:
    """Null-safe semi join on the hash of ``value``. Hash collisions may return a few extra rows."""
    return (
        flag_listed_keys(rows, F.xxhash64(value), other_rows.select(F.xxhash64(value)))
        .where("listed")
        .select("row.*")
    )


def _cap_digest_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Emit each digest at most twice per batch to reduce the shuffle; two occurrences are enough for a hit."""
    for batch in batches:
        counts = Counter(batch["digest"].to_pylist())
        yield {
            "digest": [
                *counts,
                *(digest for digest, count in counts.items() if count > 1),
            ]
        }


def _load_shard(rows: pa.Table) -> tuple[CuckooFilter, set[bytes]]:
    for row in rows.to_pylist():
        return CuckooFilter(row["slots"], row["digests"]), set(row["hits"])
    return CuckooFilter(), set()


def _serialize_shard(
    shard_rows: pa.Table, cuckoo_filter: CuckooFilter, hits: set[bytes]
) -> ColumnBatch:
    state = {
        "slots": [cuckoo_filter.slots.tobytes()],
        "digests": [bytes(cuckoo_filter.digests)],
        "hits": [sorted(hits)],
    }
    return {"shard": shard_rows["shard"][:1], **state}


def _insert_digests(offers: pa.Table, shard: pa.Table) -> ColumnBatch:
    cuckoo_filter, hits = _load_shard(shard)
    for digest in offers["digest"].to_pylist():
        if digest in cuckoo_filter:
            hits.add(digest)
        else:
            cuckoo_filter.insert(digest)
    # A false positive needs its own fingerprint, or deleting the colliding digest would cause a false negative.
    for digest in sorted(hits.difference(cuckoo_filter.stored())):
        cuckoo_filter.insert(digest)
    return _serialize_shard(offers if len(offers) else shard, cuckoo_filter, hits)


def _delete_digests(offers: pa.Table, shard: pa.Table) -> ColumnBatch:
    (cuckoo_filter, hits), to_delete = _load_shard(shard), set(
        offers["digest"].to_pylist()
    )
    cuckoo_filter.delete(to_delete)
    return _serialize_shard(shard, cuckoo_filter, hits - to_delete)


def _probe_digests(offers: pa.Table, shard: pa.Table) -> ColumnBatch:
    cuckoo_filter = CuckooFilter(*shard["slots"].to_pylist())
    return {
        "hits": [
            [
                digest
                for digest in set(offers["digest"].to_pylist())
                if digest in cuckoo_filter
            ]
        ]
    }
