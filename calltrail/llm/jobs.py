"""Runnable jobs over the tables ``documents``, ``pages``, ``labels`` and ``benchmark`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.llm.article_text import extract_articles
from calltrail.llm.byte_bpe import encode_texts, read_ranks
from calltrail.llm.byte_shards import shard_by_bytes
from calltrail.llm.decontamination import flag_contaminated
from calltrail.llm.jaccard_join import similar_groups
from calltrail.llm.line_cleaning import quality_verdicts
from calltrail.llm.suffix_dedup import remove_repeats
from calltrail.llm.token_blocks import read_token_segments, write_token_segments
from calltrail.llm.toxicity_chain import train_toxicity_chain
from calltrail.llm.url_rules import mine_url_rules, url_verdicts
from calltrail.session import run_dir

#: Hosts and paths that are always let through or always blocked.
LISTED_URLS = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
               ("net/es/", "block"), ("net/fr/", "block")]


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line statistics of every document, and whether the line rules leave enough of it."""
    judged = quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "n_lines", "n_failed_lines")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low quality and toxicity of every document, predicted one after the other from the labelled documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = train_toxicity_chain(documents.join(labels, "doc_id"), ["low_quality", "toxic"])
    return chain.score(documents).drop("text")


def document_byte_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as counts and digests."""
    ranks = read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_texts(documents, ranks, decoded="decoded")
    return coded.select("doc_id", F.expr("cast(octet_length(token_ids) / 4 as long)").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_articles(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their word runs."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a digest of the rest."""
    cleaned = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return flag_contaminated(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("text")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents in order, read the files back, and describe each document in them."""
    with open(_tokenizer_file("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = f"{run_dir(spark, 'token-segments')}/ids"
    write_token_segments(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer, end_id=2)
    return read_token_segments(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Deal all documents to shards of nearly equal bytes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"))
    return shard_by_bytes(documents, "doc_id", "size", shards).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url: listed rules first, then combinations mined from labelled urls.

    A page's url ends in the number of its document, whose labels it inherits;
    toxic documents and those of low quality count as blocked.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    document = F.expr("try_cast(regexp_extract(url, '://[^/?#]*/[^/?#]*/([0-9]+)', 1) as long)")
    labelled = pages.select("url", document.alias("doc_id")).join(labels, "doc_id").select(
        "url", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked"))
    return url_verdicts(pages, LISTED_URLS, mine_url_rules(labelled)).select("page_id", "host", "path", "rule", "verdict")
