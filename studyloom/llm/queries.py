"""Run the corpus operators with production settings on a directory of Parquet tables.

Each query returns a compact summary of its operator's output, with digests in place of
texts and token ids, so that two runs can be compared row by row.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm.decontamination import find_benchmark_items
from studyloom.llm.embedding_dedup import group_near_duplicate_vectors
from studyloom.llm.language_id import fit_languages, identify_languages
from studyloom.llm.packing import tokenize_and_split, pack_best_fit
from studyloom.llm.secret_scan import DETECTION_RULES, find_secrets
from studyloom.llm.simhash import group_near_duplicates
from studyloom.llm.substring_dedup import remove_repeated_windows
from studyloom.llm.suffix_dedup import remove_repeats
from studyloom.llm.token_alignment import align_tokens, score_links
from studyloom.llm.token_files import read_token_files, write_token_files
from studyloom.llm.tokenizer_pair import TokenizerPair
from studyloom.llm.toxicity import fit_toxicity, score_toxicity
from studyloom.llm.url_filter import filter_urls, build_rule_table
from studyloom.runtime.lineage import new_temp_path, pin_as_table

# Allow/block rules, each matching a host (including subdomains) and a path prefix.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
TOXICITY_THRESHOLD = 0.3
VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
REPEAT_BYTES = 100
MIN_COSINE = 0.93
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
WINDOW_WORDS = 13
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# DuckDB SQL equivalent of `window_removal`.
WINDOW_REMOVAL_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(max(text), ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id),
windows AS (
    SELECT doc_id, place, word, string_agg(word, ' ') OVER ahead AS passage,
           count(*) OVER ahead = {WINDOW_WORDS} AS is_whole
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND {WINDOW_WORDS - 1} FOLLOWING)),
judged AS (
    SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS {WINDOW_WORDS - 1} PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(concat(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed))) AS kept_sha256
FROM (SELECT doc_id FROM split) LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def held_out() -> Column:
    """Return a boolean column marking the 25% of documents held out from training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias(
        "held_out"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, with the matching rule or alias."""
    return filter_urls(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and flagged spans."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", predicted, "spans"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate benchmark items in each document. Uncontaminated documents are omitted."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, items)


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents, split them at the sequence length, and checksum each piece's ids."""
    pieces = tokenize_and_split(
        docs, vocabulary_path(tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = checksummed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_best_fit(pieces.drop("ids"), SEQUENCE_TOKENS)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus the spans of all findings.

    Spans are formatted as `kind:start:end` and cover the full match, so the span of an assignment
    starts at its key.
    """
    docs = read_table(spark, data_dir, "documents")
    rule_order = F.array_position(
        F.lit([rule.name for rule in DETECTION_RULES]), F.col("kind")
    )
    span_text = F.concat_ws(":", "kind", "match_start", "end").alias("text")
    span = F.struct("match_start", rule_order, span_text)

    def concat_spans(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, span)))["text"], ","
        )

    counts = (
        F.count_if(F.col("kind") == rule.name).alias(f"n_{rule.name}")
        for rule in DETECTION_RULES
        if rule.strong
    )
    findings = (
        docs.select("doc_id")
        .dropna()
        .unionByName(find_secrets(docs), allowMissingColumns=True)
    )
    return findings.groupBy("doc_id").agg(
        *counts,
        F.sha2(concat_spans(F.col("strong")), 256).alias("base_sha256"),
        concat_spans(F.isnotnull("kind")).alias("spans"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate earlier text, and hash the remaining text."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and return a summary row per document."""
    output_dir = output_dir or new_temp_path(spark)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, vocabulary_path(tokenizer_dir), END_ID)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each embedding within its label."""
    return group_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, cosine similarity and rejection flag."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, fit_languages(docs.where(~held_out()))).select(
        "doc_id",
        held_out(),
        F.col("language").alias("lang_pred"),
        F.col("similarity").alias("score"),
        "rejected",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier document, and hash the remainder."""
    deduped = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), WINDOW_WORDS
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two vocabularies and return group and link statistics."""
    pair = TokenizerPair(
        *(vocabulary_path(tokenizer_dir, name) for name in ALIGNED_VOCABULARIES)
    )
    aligned = align_tokens(read_table(spark, data_dir, "documents"), pair)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = pin_as_table(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return aligned.join(score_links(aligned).hint("merge"), "doc_id").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
