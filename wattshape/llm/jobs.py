"""Report jobs, one per operator, over a folder's ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshape.llm import warc
from wattshape.llm.archive import NUM_VOLUMES, archive_pages, restore_records
from wattshape.llm.binary_files import list_files
from wattshape.llm.decontamination import mark_contamination
from wattshape.llm.language_id import fit_language_id_model, identify_languages
from wattshape.llm.line_dedup import remove_repeated_lines
from wattshape.llm.lm_scoring import score_documents
from wattshape.llm.near_dedup import mark_near_duplicates
from wattshape.llm.quality import assess_quality, fit_quality_model
from wattshape.llm.substring_dedup import remove_repeated_passages
from wattshape.llm.token_counts import count_tokens
from wattshape.llm.tokenization import encode_and_verify, load_piece_model
from wattshape.sources.tables import load_table, load_tables
from wattshape.sources.workspace import Workspace, new_run_folder


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    cleaned = remove_repeated_lines(load_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_removed",
        "removed_spans",
        F.col("clean_text").alias("text"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and flagged ``held_out``."""
    docs = load_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold() == 0
    )
    model = fit_language_id_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match the benchmark, with a count and digest of the matching items."""
    return mark_contamination(
        *load_tables(spark, data_dir, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and classification, using a model trained on ``labels``."""
    docs, labels = load_tables(spark, data_dir, "documents", "labels")
    return assess_quality(
        docs.select("doc_id", "text"), fit_quality_model(docs, labels)
    ).drop("text")


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and check that decoding them reproduces the text."""
    encoded = encode_and_verify(
        load_table(spark, data_dir, "documents"), load_piece_model(spark, model_path)
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def measure_token_files(
    spark: SparkSession, files_dir: str, *, separator: int = 2, dtype: str = "<u2"
) -> DataFrame:
    """Report the location and token count of each document in a folder of flat token files."""
    return count_tokens(list_files(spark, files_dir), separator, dtype)


def classify_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest document id."""
    return mark_near_duplicates(load_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "is_duplicate"
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words seen in an earlier document; report word counts and a digest of what remains."""
    cleaned = remove_repeated_passages(
        load_table(spark, data_dir, "documents"), keep_layout=False
    )
    digest = "sha2(coalesce(clean_text, ''), 256) AS kept_sha256"
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", digest, "longest_repeat"
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability. One of five folds is excluded from training and flagged ``held_out``."""
    scores = score_documents(
        load_table(spark, data_dir, "documents"), training=_assign_fold() != 1
    )
    return scores.select(
        "doc_id",
        (_assign_fold() == 1).alias("held_out"),
        *scores.drop("doc_id").columns,
    )


def archive_crawl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to a content-addressed archive, rebuild WARC files from it, and report their records.

    The outputs are kept in the ``archive`` and ``warc`` subfolders of a new run folder under ``out_dir``.
    """
    folder = new_run_folder(Workspace(spark, out_dir).root)
    archive_pages(
        load_table(spark, data_dir, "pages"), f"{folder}/archive", datetime.now(UTC)
    )
    # Restore one volume at a time so that executor disks only ever hold a fraction of the payloads.
    for volume in range(NUM_VOLUMES):
        warc.write_warc_files(
            restore_records(spark, f"{folder}/archive", [volume]),
            f"{folder}/warc/{volume}",
        )
    record_type = warc.field("WARC-Type")
    # Compute size and digest from the payload for responses. Revisits have no payload, so read both from the headers.
    size = F.when(record_type == "response", F.length("payload")).otherwise(
        warc.field("Content-Length", http=True)
    )
    digest = F.when(record_type == "response", F.sha1("payload")).otherwise(
        warc.field("WARC-Payload-Digest")
    )
    return warc.read_warc_files(spark, f"{folder}/warc").select(
        warc.field("Page-ID").cast("bigint").alias("page_id"),
        size.cast("bigint").alias("payload_bytes"),
        F.substring_index(digest, ":", -1).alias("payload_digest"),
        record_type.alias("record_type"),
        warc.field("Refers-To-Page-ID").cast("bigint").alias("refers_to"),
    )


def _assign_fold() -> Column:
    """Assign one of five folds by the CRC32 of ``doc_id``. Null ids get a null fold and are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5
