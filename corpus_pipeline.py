"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each is a function of the session, the
documents that the stage before has kept, and the folder of tables; its result
is written as Parquet and read again as the next one's documents.  All but the
last return the columns of ``documents``.

    documents without text of good quality go     drop_low_quality
    one document of each near-duplicate group stays    drop_near_copies
    repeated passages are cut out of the texts    cut_repeated_passages
    documents with benchmark passages go    drop_benchmark_leaks
    the rest becomes training sequences    pack_sequences
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.decontamination import decontaminate
from cardwatch.llm.packing import pack_documents
from cardwatch.llm.quality_cascade import filter_quality
from cardwatch.llm.simhash import drop_near_duplicates
from cardwatch.llm.substring_dedup import remove_repeated_passages
from cardwatch.llm.tables import written
from cardwatch.llm.tokens import tokenizer_path
from cardwatch.sources.tables import scan_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that no quality rule rejects."""
    return filter_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere too.  Texts
    without any stay as they are, line ends included."""
    cut = remove_repeated_passages(docs.select("doc_id", "text", F.struct("*").alias("own")), length=35)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = []
    for name in docs.columns:
        own = F.col(f"own.`{name}`")
        columns.append(F.when(F.col("n_removed") > 0, changed[name]).otherwise(own).alias(name) if name in changed else own)
    return cut.select(*columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that share no 10 consecutive words with the benchmark."""
    return decontaminate(docs, scan_table(spark, sf_dir, "benchmark"), width=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of up to 1024."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("drop_low_quality", drop_low_quality),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeated_passages", cut_repeated_passages),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
