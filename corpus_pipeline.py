"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a SparkSession, the previous stage's output and the input data directory. The two
quality filters are always trained on the labelled documents in that directory, regardless of which
documents they are applied to.

All stages except packing only filter rows, preserving any extra columns. Empty input produces empty
output. Null text is treated as empty and so fails the quality rules; long text is evaluated and
packed without truncation. Duplicate rows get the same filter result until exact deduplication keeps
one of them. A row with a null id is dropped in favour of an identical text with a non-null id, and
is never treated as a near duplicate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laurelink.llm.exact_dedup import DigestIndex
from laurelink.llm.jobs import END_ID, PACKING_TOKENIZER, SEQUENCE_TOKENS
from laurelink.llm.near_dedup import drop_near_duplicates
from laurelink.llm.packing import split_into_pieces, pack_pieces
from laurelink.llm.quality_classifier import fit_classifier, filter_by_quality_score
from laurelink.llm.quality_rules import (
    filter_by_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)
from laurelink.llm.selection import sample_labelled_documents
from laurelink.llm.tokenizing import resolve_tokenizer_path
from laurelink.operators.sizing import estimate_size_bytes
from laurelink.sources.files import unique_folder_name
from laurelink.sources.scratch import output_folder, scratch_scope
from laurelink.sources.tables import read_table

# Maximum number of labelled documents sampled to learn the quality rules.
RULE_EXAMPLES = 20_000


def classify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the byte-level quality classifier and drop the documents it rejects."""
    model = fit_classifier(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return filter_by_quality_score(docs, model)


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or fail a learned quality rule."""
    labels = read_table(spark, data_dir, "labels")
    training_docs = sample_labelled_documents(
        read_table(spark, data_dir, "documents"), labels, RULE_EXAMPLES
    )
    return filter_by_quality_rules(
        docs, learn_quality_rules(compute_text_statistics(training_docs), labels)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the highest id."""
    return DigestIndex.of(docs).distinct_documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near duplicates (80% five-word shingle overlap), keeping the lowest id per connected component."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences.

    Returns one row per document chunk, with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence.
    """
    chunks = split_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", classify),
    ("quality_rules", apply_rules),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet to a directory named after it, which the next stage reads.
    A stage's scratch data is deleted as soon as its output is written.

    A completion marker in ``finished`` then records the output directory, so a rerun with the same
    ``output_dir`` resumes after the last completed stage. An interrupted stage is rerun in a new
    directory and its partial output is never read. Raises ``ValueError`` if ``output_dir`` holds
    markers for a different input.
    """
    docs, output_root = read_table(spark, sf_dir, "documents"), output_folder(
        spark, output_dir
    )
    input_sizes = [
        estimate_size_bytes(table)
        for table in (docs, read_table(spark, sf_dir, "labels"))
    ]
    fingerprint = {"folder": sf_dir.rstrip("/"), "bytes": input_sizes}
    marker_dir = output_root / "finished"
    for name, stage in STAGES:
        if f"{name}.json" not in marker_dir.names():
            stage_dir = (
                f"{name}-{unique_folder_name()}"
                if name in output_root.names()
                else name
            )
            with scratch_scope(spark):
                result = stage(spark, docs, sf_dir)
                result.write.parquet((output_root / stage_dir).path)
            marker_dir.write_json(
                f"{name}.json",
                {
                    "folder": stage_dir,
                    "source": fingerprint,
                    "schema": result.schema.jsonValue(),
                },
            )
        marker = marker_dir.read_json(f"{name}.json")
        if marker["source"] != fingerprint:
            raise ValueError(
                f"{output_root.path} was begun on other input: {marker['source']}"
            )
        docs = spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
            (output_root / marker["folder"]).path
        )
    return docs
