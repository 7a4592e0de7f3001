"""Corpus queries. Each one takes a Spark session and a folder of input tables and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.alignment import alignment_scores, build_link_index
from faretrail.llm.chunk_encoding import encode_documents
from faretrail.llm.exact_search import quantize_vectors, top_inner_products
from faretrail.llm.graph_search import search_with_target_recall
from faretrail.llm.infilling import fill_in_middle, restore_text
from faretrail.llm.language import train_language_profiles
from faretrail.llm.licenses import train_license_scanner, scan_licenses
from faretrail.llm.minhash import MinHashScheme
from faretrail.llm.near_duplicates import near_duplicate_groups
from faretrail.llm.neighbour_graph import build_graph
from faretrail.llm.packing import tokenize_and_split, pack_pieces
from faretrail.llm.quality import train_quality_model
from faretrail.llm.settings import (
    ALIGNED_TOKENIZER_FILES,
    END_OF_TEXT_ID,
    MIN_QUALITY,
    MIN_TOXICITY,
    SEQUENCE_TOKENS,
    TOKENIZER_FILE,
)
from faretrail.llm.substrings import remove_repeats
from faretrail.llm.tables import read_documents, read_labels, read_pages, read_vectors
from faretrail.llm.token_groups import TokenizerPair
from faretrail.llm.tokenizer import read_tokenizer
from faretrail.llm.toxicity import train_toxicity_model
from faretrail.llm.warc import read_archive, resolve_revisits, write_archive
from faretrail.scratch import new_scratch_path


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and supporting examples, holding out a quarter of the labels."""
    documents = read_documents(spark, folder)
    held_out = _in_fold(2, 4)
    model = train_toxicity_model(
        documents, read_labels(spark, folder, "toxic").where(~held_out)
    )
    scored = documents.select(
        "doc_id",
        held_out.alias("held_out"),
        model.judge(F.col("text")).alias("verdict"),
    )
    predicted = (F.col("verdict.score") >= MIN_TOXICITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "verdict.score", predicted, "verdict.evidence"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep in each group."""
    groups = near_duplicate_groups(
        read_documents(spark, folder), MinHashScheme(threshold=0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate paragraphs and passages, returning each document's remaining text and removed spans."""
    cleaned = remove_repeats(read_documents(spark, folder))
    return cleaned.select("original.doc_id", "text", "removed_words", "removals")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from profile training."""
    documents = read_documents(spark, folder)
    held_out = _in_fold(0, 5)
    prediction = train_language_profiles(documents.where(~held_out)).identify(
        F.col("text")
    )
    classified = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return classified.select(
        "doc_id", "held_out", F.col("guess.language").alias("lang_pred"), "guess.score"
    )


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact top 10 other embeddings by inner product for every 100th embedding, quantized to 1/1024."""
    vectors = quantize_vectors(read_vectors(spark, folder), scale=1024)
    return top_inner_products(
        vectors.where("id % 100 = 0"), vectors, count=10
    ).withColumnRenamed("id", "vec_id")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token IDs."""
    pieces = tokenize_and_split(
        read_documents(spark, folder),
        read_tokenizer(TOKENIZER_FILE),
        SEQUENCE_TOKENS,
        END_OF_TEXT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"),
        SEQUENCE_TOKENS,
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    encoded = encode_documents(
        read_documents(spark, folder), read_tokenizer(TOKENIZER_FILE), round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return five approximate nearest neighbours by cosine similarity for every 50th embedding, using graph search."""
    vectors = read_vectors(spark, folder)
    search_result = search_with_target_recall(
        build_graph(vectors), vectors.where("id % 50 = 0"), count=5
    )
    return search_result.rows.withColumnRenamed("id", "vec_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license families and the paragraphs that declare them."""
    documents = read_documents(spark, folder)
    return scan_licenses(documents, train_license_scanner(documents))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a third of the labels."""
    documents = read_documents(spark, folder)
    held_out = _in_fold(1, 3)
    model = train_quality_model(
        documents, read_labels(spark, folder, "quality").where(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a WARC archive with deduplicated payloads and read each page's record back."""
    archive_path = new_scratch_path(spark, "archive")
    write_archive(read_pages(spark, folder), archive_path)
    size = F.length("payload").cast("long").alias("payload_bytes")
    digest = F.sha1("payload").alias("payload_digest")
    records = resolve_revisits(read_archive(spark, archive_path), size, digest)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    restored = restore_text(F.col("output"), F.col("form"))
    digests = {
        "output_sha256": F.sha2("output", 256),
        "restored_sha256": F.sha2(restored, 256),
    }
    return (
        fill_in_middle(read_documents(spark, folder))
        .withColumns(digests)
        .drop("output")
    )


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizers' output for each document and score the alignment links by corpus frequency."""
    digest = F.expr("IF(groups = '', '', sha2(groups, 256)) AS groups_sha256")
    index = build_link_index(
        read_documents(spark, folder),
        TokenizerPair.read(*ALIGNED_TOKENIZER_FILES),
        digest,
    )
    return alignment_scores(index).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


QUERIES = {
    query.__name__: query
    for query in (
        toxicity_scores,
        near_duplicates,
        texts_without_repeats,
        document_languages,
        largest_inner_products,
        packed_pieces,
        token_digests,
        nearest_embeddings,
        document_licenses,
        quality_scores,
        archived_pages,
        infilling_digests,
        token_alignments,
    )
}
