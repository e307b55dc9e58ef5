"""Corpus queries over the ``documents``, ``labels`` and ``embeddings`` tables in a data directory.

Tokenizer files are read from the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, sha2, size

from forecourt.llm.byte_bpe import ByteBpe, round_trip
from forecourt.llm.columns import in_fold, word_count
from forecourt.llm.context_mixing import fit_context_model, score_texts
from forecourt.llm.embedding_dedup import link_embeddings
from forecourt.llm.inputs import (
    BYTE_VOCABULARY_FILE,
    WORD_TOKENIZER_FILE,
    read_documents,
    tokenizer_file,
)
from forecourt.llm.jaccard_join import jaccard_join
from forecourt.llm.language_id import fit_language_model, identify_languages
from forecourt.llm.mixing import cyclic_weights, mix_sources
from forecourt.llm.quality_rules import BASE_RULES, MEASURES, apply_rules
from forecourt.llm.substring_dedup import remove_duplicate_substrings
from forecourt.llm.token_records import (
    TextEncoder,
    read_token_records,
    write_token_records,
)
from forecourt.llm.toxicity import fit_toxicity_model, score_toxicity
from forecourt.llm.unigram import fit_unigram_model, score_unigrams
from forecourt.sources.tables import read_table
from forecourt.storage.scratch import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 2


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and connected component at cosine similarity >= 0.95."""
    clustered = link_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count and cluster at Jaccard >= 0.8 on five-word shingles."""
    return jaccard_join(_read_texts(spark, data_dir)).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    model = fit_language_model(docs.filter(~col("held_out")))
    predictions = identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score texts with unigram and context-mixing models, holding out a seventh from training."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", in_fold(7, 2))
    train_docs = docs.filter(~col("held_out"))
    unigram_model = fit_unigram_model(train_docs)
    return score_unigrams(
        score_texts(docs, fit_context_model(train_docs)), unigram_model
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return per-document statistics."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return remove_duplicate_substrings(_read_texts(spark, data_dir), length=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each text's byte-level BPE token ids and of the decoded bytes."""
    vocabulary = ByteBpe.from_file(tokenizer_file(BYTE_VOCABULARY_FILE))
    return round_trip(_read_texts(spark, data_dir), vocabulary, packed=True).select(
        "doc_id",
        expr("length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's measures, with flags for failing any base rule and passing all rules."""
    base_failed = expr(" OR ".join(BASE_RULES.values())).alias("base_failed")
    return apply_rules(_read_texts(spark, data_dir)).select(
        "doc_id", *MEASURES, base_failed, "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix of up to three epochs."""
    docs = read_documents(spark, data_dir)
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    mix = mix_sources(
        doc_sizes, col("size"), cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    )
    return mix.tally().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back token records, returning each document's offset, length and checksum."""
    path = scratch_path(spark, "token-records")
    encoder = TextEncoder(tokenizer_file(WORD_TOKENIZER_FILE), by_word=True)
    write_token_records(_read_texts(spark, data_dir), encoder, END_ID, path)
    return read_token_records(spark, path, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
