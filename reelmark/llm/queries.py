"""Queries that run the text operators on a folder of tables, each taking ``(spark, folder)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.llm import byte_bpe
from reelmark.llm.example_pages import LABELLED_PAGES_SCHEMA, generate_example_pages
from reelmark.llm.jaccard import cluster_near_duplicates
from reelmark.llm.language import LanguageModel, train_language_model
from reelmark.llm.main_text import main_text, train_block_classifier
from reelmark.llm.packing import pack_documents
from reelmark.llm.quality import MIN_ACCEPTED_SCORE, QualityModel, train_quality_model
from reelmark.llm.secret_scan import PATTERNS, RANDOM, find_secrets
from reelmark.llm.top_k import quantize, top_k_search
from reelmark.llm.vocabulary import get_tokenizer_path
from reelmark.runtime.session import local_frame

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and cluster at a Jaccard threshold of 0.8."""
    return cluster_near_duplicates(read_corpus_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 inner-product matches for every 50th vector, quantized in steps of 1/256."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("embedding"))
    return top_k_search(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each piece with a checksum."""
    documents = read_corpus_table(spark, folder, "documents")
    pieces = pack_documents(
        documents, get_tokenizer_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Insert the CRC-32 of each packed piece's token ids after the ``length`` column."""
    columns = pieces.columns
    index = columns.index("length") + 1
    return pieces.select(
        *columns[:index], F.crc32("ids").alias("ids_crc32"), *columns[index:]
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return digests of the ids and of the decoded bytes."""
    ranks_path = get_tokenizer_path(BYTE_RANKS_FILE)
    documents = read_corpus_table(spark, folder, "documents")
    encoded = documents.select(
        "doc_id", byte_bpe.encode("text", ranks_path).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_bpe.decode("ids", ranks_path), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page using a decision tree trained on the example pages."""
    classifier = train_block_classifier(
        local_frame(spark, generate_example_pages(), LABELLED_PAGES_SCHEMA)
    )
    pages = read_corpus_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text("html", classifier).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def fit_corpus_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality model on the labelled documents, excluding the 20% holdout set."""
    labels = read_corpus_table(spark, folder, "labels").where(~_is_quality_holdout())
    return train_quality_model(read_corpus_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document and flag those in the holdout set."""
    score = (
        fit_corpus_quality_model(spark, folder).assess("text")["score"].alias("score")
    )
    documents = read_corpus_table(spark, folder, "documents")
    scored = documents.select("doc_id", _is_quality_holdout().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_ACCEPTED_SCORE).cast("int")
    )


def fit_corpus_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Train the language identification model on the documents, excluding the 25% holdout set."""
    documents = read_corpus_table(spark, folder, "documents")
    return train_language_model(documents.where(~_is_language_holdout()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the languages of every document and flag the documents in the holdout set."""
    prediction = (
        fit_corpus_language_model(spark, folder).identify("text").alias("found")
    )
    documents = read_corpus_table(spark, folder, "documents").select(
        "doc_id", prediction
    )
    return documents.select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.to_json("found.shares").alias("shares"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's pattern-based secrets, plus all its spans."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    scanned = find_secrets(documents, whole_matches=True)

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM)
    return scanned.select(
        "doc_id",
        *(count_spans(kind) for kind in PATTERNS if kind != RANDOM),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _is_quality_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _is_language_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
