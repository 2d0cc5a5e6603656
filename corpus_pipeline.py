"""Turn raw documents into the token files of a training mix, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder of the other
tables.  All stages but the last return documents with their columns; the last one returns the index of
the token files that it wrote.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, mixing, ngram_join, quality, token_files
from tallyhouse.llm.tables import keep
from tallyhouse.session import scratch_folder

END_ID = 2


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out short, repetitive and odd texts."""
    return quality.good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.first_of_group(docs, length=5, percent=80)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin each source to its share of the mix."""
    return mixing.mix_sources(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the texts as token files and return where each document starts in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = token_files.write_token_files(docs, scratch_folder(spark, "tokens"), tokenizer, END_ID)
    return token_files.read_token_files(parts, tokenizer, END_ID).select("doc_id", "start", "n_tokens")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
