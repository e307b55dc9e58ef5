"""From raw documents to the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All but the last return the ``documents`` schema. Null text is treated as empty, rows with null or
duplicate ids are processed normally, extra columns are dropped, and empty input gives empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from forecourt.llm.byte_bpe import ByteBpe, round_trip
from forecourt.llm.columns import text_or_empty, word_count
from forecourt.llm.inputs import BYTE_VOCABULARY_FILE, read_documents, tokenizer_file
from forecourt.llm.jaccard_join import drop_near_duplicates
from forecourt.llm.mixing import cyclic_weights, mix_sources
from forecourt.llm.queries import SOURCE_WEIGHTS
from forecourt.llm.substring_dedup import remove_duplicate_substrings
from forecourt.llm.toxicity import fit_toxicity_model, score_toxicity
from forecourt.session import build_session
from forecourt.sources.tables import read_table
from forecourt.storage.scratch import materialize_and_clean_up

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    model = fit_toxicity_model(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return (
        score_toxicity(docs, model)
        .filter(col("predicted") == 0)
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per cluster. Documents with no words are kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 50+ bytes from all but their first document. Keep all rows."""
    has_removals = size("removed") > 0
    deduped_text = col("kept_bytes").cast("string")
    updated_columns = {
        "text": when(has_removals, deduped_text).otherwise(col("text")),
        "n_chars": when(has_removals, length(deduped_text)).otherwise(col("n_chars")),
    }
    return (
        remove_duplicate_substrings(docs, whole_characters=True)
        .withColumns(updated_columns)
        .select(DOCUMENT_COLUMNS)
    )


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, in mix order. Documents with no words are skipped."""
    docs = docs.select(DOCUMENT_COLUMNS)
    mix = mix_sources(docs, word_count(), cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.documents().select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids`` and ``n_tokens``, and flag lossless round trips."""
    return round_trip(
        docs, ByteBpe.from_file(tokenizer_file(BYTE_VOCABULARY_FILE))
    ).select(
        *("doc_id", "lang", "source", "token_ids"),
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == text_or_empty().cast("binary")).alias("is_lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_by_source),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, name, partial(stage, spark, docs, sf_dir)
        ).frame
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--to", required=True, help="a new folder for the encoded documents"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.to)


if __name__ == "__main__":
    main()
