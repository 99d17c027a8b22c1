"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All stages but the
last return documents and preserve every input column, regardless of its name. Empty input produces empty output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, struct

from loglathe.llm.corpus import whole_text
from loglathe.llm.decontamination import drop_contaminated
from loglathe.llm.jaccard_join import drop_near_duplicates
from loglathe.llm.language_id import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from loglathe.llm.packing import pack_documents
from loglathe.llm.quality_rules import apply_quality_rules
from loglathe.llm.queries import PACKING_END_ID
from loglathe.llm.tokenizer import SharedTokenizer
from loglathe.plans.lineage import scratch_folder
from loglathe.sources.tables import read_table

_log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no known language, regardless of length.

    If no fitted `model` is given, one is trained on the rows with a non-null `lang`. A null `lang` is filled with
    the prediction, and duplicate rows are kept or dropped together. If the model has no languages, classification
    is impossible: a warning is logged and every document that contains a letter is kept.
    """
    model = model or train_language_model(docs)
    if not len(model.languages):
        _log.warning(
            "no document has a language to learn from, so none is dropped for its language; pass a model"
        )
        return docs.filter(whole_text().rlike(r"\p{L}"))
    accepted_df = identify_language(_wrap_rows(docs), model).filter("NOT rejected")
    document_with_lang = col("document").withField(
        "lang", coalesce("lang", "lang_pred")
    )
    return accepted_df.select(document_with_lang.alias("document")).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Each row is evaluated independently on its full text.
    """
    return (
        apply_quality_rules(_wrap_rows(docs), language="lang")
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of duplicate rows and exact or near-duplicate texts.

    Texts are compared without truncation. Null and empty texts never count as duplicates, and null IDs sort last.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table anywhere in their text, regardless of length.

    Null and empty texts never match, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk with its IDs and position.

    A null or empty text yields only the end token, and a very long one spans multiple sequences. Duplicate rows
    are all packed, and rows with the same ID are ordered by text hash.
    """
    return pack_documents(docs, SharedTokenizer(spark), PACKING_END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared scratch directory."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside `text` and `lang` to avoid collisions with columns added by operators."""
    return docs.select(struct("*").alias("document"), "text", "lang")
