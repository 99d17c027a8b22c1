"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, crc32, lit, regexp_extract, sha2

from loglathe.llm.corpus import in_fold, whole_text
from loglathe.llm.decontamination import flag_contaminated
from loglathe.llm.jaccard_join import cluster_by_jaccard
from loglathe.llm.language_id import identify_language, train_language_model
from loglathe.llm.line_dedup import drop_repeated_lines
from loglathe.llm.packing import pack_documents
from loglathe.llm.quality_classifier import classify_quality
from loglathe.llm.quality_rules import BASE_RULES, apply_quality_rules
from loglathe.llm.token_files import TokenCorpus
from loglathe.llm.tokenizer import SharedTokenizer
from loglathe.llm.toxicity import score_toxicity, train_toxicity_model
from loglathe.llm.url_filter import apply_url_rules
from loglathe.plans.lineage import scratch_folder
from loglathe.sources.tables import read_table

SQL_FOLDER = Path(__file__).parent / "sql"

TOKEN_FILE_END_ID = 2
PACKING_END_ID = 1

URL_RULES = [
    {"host": "org", "path": "/", "verdict": "allow"},
    {"host": "example.org", "path": "/es/", "verdict": "block"},
    {"host": "example.org", "path": "/en/1", "verdict": "block"},
    {"host": "com", "path": "/fr/", "verdict": "allow"},
    {"host": "com", "path": "/de/", "verdict": "block"},
]


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are `held_out` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(3, 1)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def round_trip_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    corpus = TokenCorpus(spark, scratch_folder(spark, "tokens"))
    corpus.write(
        read_table(spark, data_dir, "documents"),
        SharedTokenizer(spark),
        TOKEN_FILE_END_ID,
    )
    return corpus.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for one fifth of the documents are `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(5, 0))
    )
    return score_toxicity(docs, model).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", "predicted"
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive (`base_failed`), and failed rules."""
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents"), language="lang"
    )
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", "failed_rules"
    )


def compute_packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), SharedTokenizer(spark), PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for one fifth of the documents are `held_out` from training.

    Pages are joined to documents on the id at the end of the URL path.
    """
    url_doc_id = regexp_extract(
        "url", r"^[^?#]*/(\d+)(?:\.html|/)?(?:[?#]|$)", 1
    ).try_cast("long")
    pages = read_table(spark, data_dir, "pages").withColumn("doc_id", url_doc_id)
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(5, 0))
    scores, _ = classify_quality(
        read_table(spark, data_dir, "documents"), labels, pages
    )
    return scores.select(
        "doc_id",
        "kept",
        "score",
        "content_score",
        "metadata_score",
        in_fold(5, 0).alias("held_out"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule from `URL_RULES`."""
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return each document's line counts and cleaned text hash."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2(whole_text(), 256).alias("kept_sha256")
    )
