"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return ``DOCUMENT_COLUMNS``; any other input columns are dropped. Every stage returns an empty
DataFrame for empty input.

Stages that process text in Python workers set a small Arrow batch size on the session, unless one is already
configured. The setting must persist after the call, because the result is evaluated lazily when it is written.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    crc32,
    explode,
    length,
    lit,
    regexp_count,
    when,
)

from launchlens.llm.bpe import ByteBpeTokenizer, encode_and_decode
from launchlens.llm.jaccard import drop_near_duplicates
from launchlens.llm.mixing import build_cyclic_weights, mix_sources
from launchlens.llm.quality import MIN_QUALITY, fit_quality_model
from launchlens.llm.substrings import remove_repeated_spans
from launchlens.llm.texts import WORD_PATTERN
from launchlens.session import SMALL_ARROW_BATCH_OPTIONS, build_session, set_defaults
from launchlens.sources.workspace import ScratchFolder, new_output_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents with a classifier trained on 75% of the labels in ``sf_dir``.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null text is scored as empty.
    """
    set_defaults(spark, SMALL_ARROW_BATCH_OPTIONS)
    is_holdout = crc32(col("doc_id").cast("string")) % 4 == 2
    train_labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~is_holdout)
    model = fit_quality_model(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), train_labels
    )
    return docs.select(*DOCUMENT_COLUMNS).filter(
        model.score(col("text")) >= MIN_QUALITY
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per cluster. Documents with no words are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id. Rows are kept even if their text becomes empty.

    Rows with no words removed, such as those with a null id or text, are unchanged.
    """
    set_defaults(spark, SMALL_ARROW_BATCH_OPTIONS)
    deduped = remove_repeated_spans(docs.select(*DOCUMENT_COLUMNS))
    n_chars = when(col("n_removed") > 0, length("kept_text")).otherwise(col("n_chars"))
    return deduped.withColumns({"text": col("kept_text"), "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def resample_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document up to three times to match the target source weights. Copies keep the original id.

    Rows with a null source are treated as a single source. Documents with no words are excluded.
    """
    mixed = mix_sources(
        docs.select(*DOCUMENT_COLUMNS),
        build_cyclic_weights(docs),
        regexp_count("text", lit(WORD_PATTERN)),
    )
    explode_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return mixed.withColumn("is_copy", explode_copies).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, with SHA-256 digests of the ids and decoded text. Null text yields no tokens."""
    set_defaults(spark, SMALL_ARROW_BATCH_OPTIONS)
    encoded = encode_and_decode(
        docs.select(*DOCUMENT_COLUMNS), ByteBpeTokenizer.from_rank_file()
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("substring_dedup", remove_duplicate_passages),
    ("source_mixing", resample_by_source_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    The final table is written to ``output``, which defaults to a path in the shared directory. Intermediate tables
    are deleted once that write completes.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *intermediate_stages, (final_stage_name, final_stage) = STAGES
    output = output or new_output_path(spark, final_stage_name)
    with ScratchFolder(spark, "corpus") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, as in ``spark-submit corpus_pipeline.py /corpus /results/tokens``."""
    parser = argparse.ArgumentParser(
        description="From raw documents to a tokenized training mix."
    )
    parser.add_argument(
        "folder", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized mix")
    args = parser.parse_args(argv)
    run(build_session(), args.folder, args.output)


if __name__ == "__main__":
    main()
