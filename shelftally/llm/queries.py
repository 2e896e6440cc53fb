"""Entry points, ``function(spark, data_dir)``, that run each operator with production settings.

Large outputs (texts, token ids) are replaced by a digest in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from shelftally.llm.decontamination import contamination_report
from shelftally.llm.language import LanguageModel, identify_languages
from shelftally.llm.near_duplicates import near_duplicate_classes
from shelftally.llm.packing import pack_documents
from shelftally.llm.pages.extraction import extract_main_text
from shelftally.llm.quality import quality_report
from shelftally.llm.secret_scan import PATTERN_KINDS, scan_secrets
from shelftally.llm.substrings import remove_repeated_passages
from shelftally.llm.token_counts import count_tokens
from shelftally.llm.token_store import TokenStore
from shelftally.llm.tokenizer import TokenizerFile
from shelftally.session import create_scratch_folder
from shelftally.sources.inputs import read_input

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_LIMIT = 1024
STORE_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it passes the filters."""
    return quality_report(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def length_bucket_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences of up to 2,048 tokens and assign each a batch and slot."""
    docs = read_input(spark, data_dir, "documents")
    return pack_documents(docs, TokenizerFile.read(COUNTING_TOKENIZER))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_input(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = LanguageModel.fit(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        _format_spans(col("spans"), "lang").alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    docs = read_input(spark, data_dir, "documents")
    counts = count_tokens(docs, TokenizerFile.read(COUNTING_TOKENIZER))
    over_limit = (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint in hex, and the least id among its near duplicates."""
    docs = read_input(spark, data_dir, "documents")
    clusters = near_duplicate_classes(docs, shingle_words=3, max_distance=3)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scan_secrets(
        read_input(spark, data_dir, "documents"), with_names=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(_format_spans(filter_spans(*PATTERN_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document matches benchmark items, how many, and how closely."""
    docs = read_input(spark, data_dir, "documents")
    return contamination_report(docs, read_input(spark, data_dir, "benchmark"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_input(spark, data_dir, "pages"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read them back and summarize each document."""
    store = TokenStore.write(
        read_input(spark, data_dir, "documents"),
        f"{create_scratch_folder(spark)}/shards",
        TokenizerFile.read(STORE_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return word counts and a digest of each remaining text."""
    cleaned = remove_repeated_passages(
        read_input(spark, data_dir, "documents"), window=35
    )
    # Skip single spaces: they make up most of the whitespace and are already normalized.
    normalized_text = trim(regexp_replace("text", r"\s(?:\s+|(?<!\x20))", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return array_join(entries, ",")
