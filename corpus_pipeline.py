"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage
except the last preserves its input columns.

The first stage drops null and empty texts, and the second drops duplicate rows. Documents are not dropped
for a null id, language or source. Long texts are not truncated, extra columns pass through, and an empty
input produces an empty result. See each stage's operator for details.

To write the sequences, run ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from starloom.llm.corpus import read_corpus_table
from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.mixing import build_mixed_documents, plan_mix
from starloom.llm.packing import assemble_sequences, pack_documents
from starloom.llm.quality_rules import filter_by_quality
from starloom.llm.queries import MIX_RECIPE
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.session import build_session
from starloom.storage.files import exists
from starloom.storage.workspace import materialize_scoped, work_scope, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Texts with no words never count as duplicates."""
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def remove_shared_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and drop documents this leaves with no words."""
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    remaining = deduped.where("n_removed = 0 OR n_removed < n_words").select(
        "rest.*", "text"
    )
    return _refresh_char_count(remaining.to(docs.schema.toNullable()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. Upsampled documents are repeated with their original id."""
    return _refresh_char_count(build_mixed_documents(docs, plan_mix(docs, MIX_RECIPE)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into chunks and return each chunk with its ids and position in a 2,048-token sequence."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_shared_passages),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Only the final result is retained after the run.
    """

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, final_stage) = STAGES
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return final_stage(spark, docs, sf_dir)

    return materialize_scoped(spark, "packed-corpus", run_stages)


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a folder's documents into training sequences, one Parquet row each. No work table stays behind."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args(arguments)
    spark = build_session("corpus-pipeline")
    if exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    with work_scope(spark):
        assemble_sequences(run(spark, options.data_dir)).write.parquet(options.output)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, because the text may have been shortened."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
