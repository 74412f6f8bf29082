"""Named corpus jobs over a folder of input tables: each takes (spark, base_dir).

``base_dir`` holds ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` as Parquet.
Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.llm import (
    lexical_search,
    line_dedup,
    main_text,
    mixing,
    neighbours,
    packing,
    quality,
    shingle_join,
    spelling,
    tokencount,
    tokenfiles,
    web_archive,
)
from slotledger.sources.workspace import fresh_run_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return neighbours.near_duplicates(_table(spark, base_dir, "embeddings"))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text.main_texts(_table(spark, base_dir, "pages"))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to WARC files; returns their merged index.

    The table has no capture times, so pages count as captured one second apart by id.
    """
    captured_at = F.timestamp_seconds(F.coalesce("page_id", F.lit(0)))
    return web_archive.archive_pages(_table(spark, base_dir, "pages"), fresh_run_dir(spark, "archives"), captured_at)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 percent alike."""
    return shingle_join.similar_documents(_table(spark, base_dir, "documents"))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a 5:2:1 mix of the sources takes each document."""
    return mixing.mix_sources(_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens per document, and whether it exceeds 4096 tokens."""
    return tokencount.count_tokens(_table(spark, base_dir, "documents"), _vocabulary("piece_bpe_32k.model"))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document placed in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule features and the keep-or-reject verdict per document."""
    return quality.judge_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def write_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files, then list the documents read back."""
    folder = fresh_run_dir(spark, "token-files")
    tokenfiles.write_token_files(_table(spark, base_dir, "documents"), _vocabulary("byte_bpe_50k.json"), folder)
    return tokenfiles.read_token_files(spark, folder)


def group_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words of the corpus, each with the more usual word it is a variant of.

    The texts have few misspellings, so one word in 31 per document loses a letter first.
    """
    return spelling.group_spellings(_table(spark, base_dir, "documents"))


def rank_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def drop_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many lines it loses to other documents, and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
