"""Jobs that apply the operators to a folder of Parquet tables.

Each takes the session and the folder and returns a DataFrame.  They read
``documents`` (``doc_id``, ``text``), ``pages`` (``page_id``, ``url``,
``html``), ``benchmark`` (``item_id``, ``text``), ``conversations``
(``conv_id``, ``turn``, ``role``, ``text``) and ``embeddings`` (``vec_id``,
``embedding``, ``label``).  Tokenizer files come from the
folder in TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import new_run_dir
from cardwatch.llm.chat_format import render_conversations
from cardwatch.llm.decontamination import contamination
from cardwatch.llm.hard_negatives import hard_negatives
from cardwatch.llm.packing import pack_documents
from cardwatch.llm.quality_cascade import quality_report
from cardwatch.llm.ranked_search import ranked_search
from cardwatch.llm.simhash import near_duplicates
from cardwatch.llm.substring_dedup import remove_repeated_passages
from cardwatch.llm.suffix_dedup import remove_repeated_strings
from cardwatch.llm.tables import written
from cardwatch.llm.token_counts import count_tokens
from cardwatch.llm.tokens import tokenizer_path
from cardwatch.llm.url_filter import judge_urls
from cardwatch.llm.warc import read_archives, write_archives
from cardwatch.llm.wavelet import read_token_files, write_token_files
from cardwatch.sources.tables import scan_table


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the URL model."""
    judged = judge_urls(scan_table(spark, tables_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "probability")


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that
    occur elsewhere too."""
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = remove_repeated_passages(documents, length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def rendered_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged conversation that isn't the beginning of another, as text."""
    return render_conversations(scan_table(spark, tables_dir, "conversations"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document's text and whether the quality rules keep it."""
    return quality_report(scan_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint of 4-word shingles and its group of
    near duplicates, linked at 4 or fewer differing bits."""
    return near_duplicates(scan_table(spark, tables_dir, "documents"), shingle_words=4, distance=4)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 10 or more words of a
    benchmark item, and which items these are."""
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination(documents, scan_table(spark, tables_dir, "benchmark"), width=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        "items_sha256",
        "contaminated",
        "longest_match",
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise all documents into wavelet-matrix files and report each
    document's place and checksum from them."""
    documents = scan_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "token_files")
    files = write_token_files(documents, folder, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_files(written(files, "token_file_list"))


def web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all pages in WARC files, equal payloads once, and list the records
    that these files hold."""
    pages = scan_table(spark, tables_dir, "pages")
    archives = written(write_archives(pages, new_run_dir(spark, "archives"), min_bytes=0), "archive_list")
    records = read_archives(archives)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents' tokens into training sequences of up to 1024."""
    documents = scan_table(spark, tables_dir, "documents")
    return pack_documents(documents, tokenizer_path("byte_bpe_50k.json"), end_id=0)


def string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes or more that
    occur elsewhere too."""
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = remove_repeated_strings(documents, length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def best_documents_of_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit the words of each benchmark item best."""
    found = ranked_search(scan_table(spark, tables_dir, "documents"), scan_table(spark, tables_dir, "benchmark"), k=10)
    return found.select("item_id", "rank", "doc_id", "score")


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector and its five best positives.  Every
    seventh vector counts under the next label, as a check on wrong labels."""
    embeddings = scan_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(embeddings.withColumn("label", label), is_anchor=F.col("vec_id") % 100 == 0)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, and whether these are more than 2048."""
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(documents, tokenizer_path("word_bpe_49k.json"), limit=2048)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
