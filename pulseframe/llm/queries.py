"""Queries that run each operator on a full table in a corpus directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.bpe import round_trip
from pulseframe.llm.embedding_dedup import find_near_duplicate_vectors
from pulseframe.llm.language import fit_language_model, identify_languages
from pulseframe.llm.neighbours import find_nearest_neighbours
from pulseframe.llm.packing import pack_documents
from pulseframe.llm.quality import fit_quality_model, grade_documents
from pulseframe.llm.simhash import find_near_duplicate_groups
from pulseframe.llm.style_tree import extract_main_text
from pulseframe.llm.suffix_dedup import remove_repeats
from pulseframe.llm.tables import CLEAN_GRADE, read_corpus_table, read_ratings
from pulseframe.llm.token_counts import count_tokens
from pulseframe.llm.vocabularies import tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

NEIGHBOURS = 20
QUERY_INTERVAL = 20


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = round_trip(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER)
    )
    return tokenized.selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it is kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    graded = grade_documents(
        docs, fit_quality_model(docs, read_ratings(spark, data_dir)), CLEAN_GRADE
    )
    return graded.select(
        "doc_id", "expected_grade", "tail_probability", F.col("selected").alias("kept")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of matches at cosine similarity 0.9 or higher, and its connected component."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 100 bytes or more, returning per-document counts and a digest of the remainder."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path(PIECE_TOKENIZER)
    )
    return token_counts.select("doc_id", "n_tokens")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of up to 2,048 tokens."""
    return pack_for_training(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents with the training tokenizer and add a CRC32 checksum of each chunk's token ids."""
    chunks = pack_documents(
        docs, tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return chunks.select(
        *chunks.columns[:3], F.crc32("ids").alias("ids_crc32"), *chunks.columns[3:]
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking pairs within Hamming distance 2."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "kept",
    )


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % QUERY_INTERVAL == 0), NEIGHBOURS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
