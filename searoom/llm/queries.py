"""Predefined corpus jobs that run each operator on a full dataset table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.functions.columns import holds
from searoom.llm import neighbours, warc
from searoom.llm.decontamination import flag_contamination
from searoom.llm.line_dedup import drop_boilerplate_lines
from searoom.llm.lm_scoring import score_texts
from searoom.llm.ngram_counts import count_ngrams
from searoom.llm.packing import tokenize_into_pieces, pack_pieces
from searoom.llm.simhash import find_near_duplicate_groups
from searoom.llm.substring_dedup import drop_repeated_passages
from searoom.llm.token_counts import count_tokens
from searoom.llm.toxicity import SeverityModel, score_severity, train_severity
from searoom.sources.tables import read_table
from searoom.storage.scratch import scratch_folder

# Tokenizer files, relative to TOKENIZER_DIR.
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in `output`, with duplicates as revisit records, and read them back."""
    output = output or scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), output)
    return warc.page_records(warc.read_chunks(spark, output))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with different numbers, names and units."""
    return flag_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model trained on 90% of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = holds(F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
    counts = count_ngrams(docs.filter(~held_out))
    return score_texts(docs, counts).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.search(
        neighbours.build_index(embeddings), queries, NUM_NEIGHBOURS
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-site boilerplate lines from each document, using the source column as the site."""
    cleaned = drop_boilerplate_lines(
        _read_documents(spark, data_dir), host="source", page_id="doc_id"
    )
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected toxicity severity (0 = clean, 1 = mild, 2 = severe)."""
    docs = _read_documents(spark, data_dir)
    return score_severity(
        docs, train_severity_model(docs, read_table(spark, data_dir, "labels"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = COUNTING_TOKENIZER
) -> DataFrame:
    """Count each document's bytes and tokens, and the characters that fit within the token limit."""
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer, [TOKEN_LIMIT])
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        over_limit,
        F.col("fit_chars")[0].alias("fit_chars"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, and return word counts and a digest of the remaining text."""
    cleaned = drop_repeated_passages(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack the documents into training sequences and return the position of each piece."""
    return build_packing_manifest(_read_documents(spark, data_dir), tokenizer)


def train_severity_model(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Train a three-level severity model from binary toxicity labels."""
    return train_severity(docs, labels, "toxic", refine=True)


def build_packing_manifest(
    docs: DataFrame, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
