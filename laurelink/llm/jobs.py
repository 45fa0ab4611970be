"""Corpus job entry points. Each takes a SparkSession and the input table directory, and returns a DataFrame.

The input tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelink.functions.evaluation import evaluate_once
from laurelink.llm.conversation_repair import repair_conversations
from laurelink.llm.decision_lists import first_matching_rule
from laurelink.llm.exact_dedup import DigestIndex
from laurelink.llm.language_model import score_documents
from laurelink.llm.lexical_search import search
from laurelink.llm.line_dedup import drop_shared_lines
from laurelink.llm.near_dedup import cluster_near_duplicates
from laurelink.llm.odd_sketches import SimilarityConfig
from laurelink.llm.packing import split_into_pieces, pack_pieces
from laurelink.llm.quality_classifier import (
    DEFAULT_SCORE_THRESHOLD,
    fit_classifier,
    quality_score,
)
from laurelink.llm.quality_rules import (
    BASE_RULES,
    learn_quality_rules,
    compute_text_statistics,
)
from laurelink.llm.selection import aggregate_quality_labels
from laurelink.llm.sentence_pieces import encode_texts
from laurelink.llm.token_counts import apply_edits, count_through_edits, count_tokens
from laurelink.llm.tokenizing import resolve_tokenizer_path
from laurelink.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    parse_host_and_path,
)
from laurelink.llm.warc import (
    ORIGINAL_PAGE_FIELD,
    PAGE_FIELD,
    read_archives,
    write_archives,
)
from laurelink.operators.lookup import lookup
from laurelink.sources.scratch import output_folder, stage
from laurelink.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the byte-level classifier, holding out one third from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, 3)
    model = fit_classifier(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), quality_score(spark, model).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DEFAULT_SCORE_THRESHOLD).cast("int")
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Cluster documents by word-shingle similarity and mark the lowest id in each cluster as kept."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words, percent),
    )
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics, learn rules from the labelled documents, and report the rule behind each rejection."""
    statistics = stage(
        compute_text_statistics(read_table(spark, data_dir, "documents"))
    )
    matched_rule = first_matching_rule(
        learn_quality_rules(statistics, read_table(spark, data_dir, "labels"))
    )
    return statistics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        first_matching_rule(BASE_RULES).isNotNull().alias("base_failed"),
        matched_rule.isNull().alias("kept"),
        matched_rule.alias("rejected_by"),
    )


def plan_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences. Each piece's token ids are replaced by a checksum in the output."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = split_into_pieces(
        read_table(spark, data_dir, "documents"),
        tokenizer_path,
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page. Labels are joined using the last number in the URL path as the ``doc_id``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        parse_host_and_path(F.col("url"))[1], r"(?<![0-9])([0-9]++)[^0-9]*+$", 1
    ).try_cast("long")
    labels = aggregate_quality_labels(read_table(spark, data_dir, "labels"))
    labelled = lookup(
        pages.withColumn("doc_id", doc_id), {"doc_id": labels}, ["page_id"]
    )
    return classify_urls(labelled, F.col("good"), URL_RULES)


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    edits_path: str | None = None,
    counts_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the tokens in every document, after applying the edits in the Parquet table at ``edits_path``, if given.

    ``counts_path`` points to a previous output of this job to update incrementally; only edited regions are re-encoded.
    """
    tokenizer_path = resolve_tokenizer_path(BPE_TOKENIZER_FILE, tokenizer_dir)
    rows = (
        spark.read.parquet(counts_path)
        if counts_path
        else read_table(spark, data_dir, "documents")
    )
    if not edits_path:
        return rows if counts_path else count_tokens(rows, tokenizer_path)
    return (apply_edits if counts_path else count_through_edits)(
        rows, spark.read.parquet(edits_path), tokenizer_path
    )


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model of the corpus, holding out one seventh from training."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), training=~_is_in_fold(2, 7)
    )
    return scores.withColumn("training", ~F.col("training")).withColumnRenamed(
        "training", "held_out"
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the highest id in each group as kept.

    If several rows in the group share that id, all of them are marked as kept.
    """
    groups = DigestIndex.of(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).groups()
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept,
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and report whether they round-trip to the original text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )
    return encoded.withColumn("n_pieces", F.size("ids").cast("long"))


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_record_bytes: int | None = None,
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, and list the archived records.

    The job fails if a record is malformed or exceeds ``max_record_bytes``. There is no size limit by default.
    """
    archive_dir = write_archives(
        read_table(spark, data_dir, "pages"),
        (output_folder(spark, output_dir) / "warc").path,
    )
    headers = F.when(F.col("error").isNull(), F.col("headers")).otherwise(
        F.raise_error(F.col("error"))
    )
    is_response = headers["warc-type"] == "response"
    declared_size = F.col("http_headers")["content-length"].cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return read_archives(spark, archive_dir, max_record_bytes or sys.maxsize).select(
        headers[PAGE_FIELD.lower()].cast("long").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        F.when(is_response, evaluate_once(F.sha1("payload"), _hex_to_base32))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers[ORIGINAL_PAGE_FIELD.lower()].cast("long").alias("refers_to"),
    )


def repair_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum-cost edits that make user and assistant turns alternate in every conversation."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).edits()


def search_documents(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Rank documents by BM25 for every benchmark item to find possible benchmark contamination."""
    return search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        size,
    )


def find_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents, and report the remaining text's SHA-256."""
    return drop_shared_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


def _is_in_fold(fold: int, fold_count: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % fold_count).eqNullSafe(fold)


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hexadecimal SHA-1 digest to RFC 4648 Base32."""
    chunks = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(
        F.concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
