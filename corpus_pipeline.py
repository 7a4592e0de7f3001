"""Turn raw documents into packed training sequences: filter, deduplicate, pack.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All but the last preserve their input columns, whatever their names. Every stage processes full texts
of any length, treats a null `doc_id` as a valid id, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm import settings
from faretrail.llm.language import train_language_profiles
from faretrail.llm.near_duplicates import drop_near_duplicates
from faretrail.llm.packing import tokenize_and_split, pack_pieces
from faretrail.llm.quality import train_quality_model
from faretrail.llm.substrings import remove_repeats
from faretrail.llm.tables import read_documents, read_labels
from faretrail.llm.tokenizer import read_tokenizer
from faretrail.scratch import LoopState


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents, labelled or not, that match a language profile trained on the `lang` column.

    Null texts and texts with no letters are dropped. If no profile can be trained, all others are kept.
    """
    profiles = train_language_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(
        profiles.identify(F.col("text")).score >= settings.MIN_LANGUAGE_SCORE
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as at least as likely to be good as poor. Keep all if there are no labels.

    Null text is scored as an empty string, and duplicate rows are either all kept or all dropped.
    """
    model = train_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    return docs.where(model.score(F.col("text")) >= settings.MIN_QUALITY)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest `doc_id`, per group of exact or near duplicates. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that duplicate earlier text, update `n_chars` and drop documents that become empty.

    Null and empty texts pass through unchanged, and duplicate rows get the same result.
    """
    cleaned = remove_repeats(docs).where("removed_words = 0 OR text <> ''")
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("removed_words") > 0, length).otherwise(
                F.col("original.n_chars")
            ),
        )
    return cleaned.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its tokens and its position in a packed sequence.

    Null or empty text yields only the end-of-text token, and duplicate rows are packed separately.
    """
    tokenizer = read_tokenizer(settings.TOKENIZER_FILE)
    chunks = tokenize_and_split(
        docs, tokenizer, settings.SEQUENCE_TOKENS, settings.END_OF_TEXT_ID
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("tokens")), settings.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    state = LoopState("corpus")
    for _, stage in STAGES:
        docs = state.replace(stage(spark, docs, sf_dir))
    return docs
