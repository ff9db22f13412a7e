"""Convert raw documents to training tokens: filter by quality, deduplicate, decontaminate and tokenize.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output folder>

The input tables are ``documents``, ``labels`` and ``benchmark``. Each stage consumes the previous stage's output,
and all but the last preserve the input schema, including extra columns. Empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshape.llm.decontamination import drop_contaminated
from wattshape.llm.line_dedup import remove_repeated_lines
from wattshape.llm.near_dedup import drop_near_duplicates
from wattshape.llm.quality import drop_low_quality, fit_quality_model
from wattshape.llm.tokenization import encode_and_verify, load_piece_model
from wattshape.session import build_session, with_shuffle_cleanup
from wattshape.sources.tables import load_table
from wattshape.sources.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with heuristic rules and a classifier trained on ``labels``. Drop null and empty texts."""
    return drop_low_quality(
        docs, fit_quality_model(docs, load_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and update ``n_chars``. Drop documents left blank by the removal."""
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    updated = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    filtered = cleaned.where(
        (F.col("n_removed") == 0) | F.col("clean_text").rlike(r"\S")
    )
    return filtered.select(
        F.when(F.col("n_removed") > 0, updated).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs and flag whether they round-trip. Null texts have no IDs."""
    return encode_and_verify(docs, load_piece_model(spark)).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as a Parquet table named after its stage."""
    workspace = Workspace(spark, out_dir)
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.table(name).replace(
            with_shuffle_cleanup(stage(spark, docs, sf_dir))
        )
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run_pipeline(build_session(), *sys.argv[1:])
