"""Document and tokenizer inputs for the named corpus queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import estimated_bytes
from forecourt.sources.tables import read_table

BYTE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# A Parquet file up to this size often has a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning for parallelism if it is a single small file."""
    docs = read_table(spark, data_dir, "documents")
    if estimated_bytes(docs) <= _ROW_GROUP_BYTES and len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
