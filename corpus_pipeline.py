"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. The first four preserve the input schema, including
extra columns, and the last returns each chunk's position in the packed sequences. Null, empty, long and
duplicate rows are handled as documented by each stage's operator. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.llm.decontamination import decontaminate
from searoom.llm.line_dedup import drop_boilerplate_lines
from searoom.llm.queries import build_packing_manifest, train_severity_model
from searoom.llm.simhash import drop_near_duplicates
from searoom.llm.toxicity import drop_toxic
from searoom.session import build_session
from searoom.sources.tables import read_table
from searoom.storage.folders import Folder, TemporaryFolder
from searoom.storage.scratch import scratch_folder, scratch_scope

_SOURCE_FILE = "_source.txt"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the dataset's labelled documents."""
    model = train_severity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute n_chars for modified documents."""
    pages = docs.select("doc_id", "source", "text", F.struct("*").alias("doc"))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("doc.n_chars")
    )
    updated_doc = (
        F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    cleaned = drop_boilerplate_lines(pages, host="source", page_id="doc_id")
    return cleaned.select(updated_doc.alias("doc")).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into as few sequences as possible."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the dataset's documents, checkpointing each result as Parquet.

    Results are staged and then moved into `output` (or a scratch folder) once fully written. A rerun
    with the same folder resumes after the last completed stage, so the dataset must not change between
    runs. Raises ValueError if the folder was initialised from a different dataset.
    """
    output_dir = Folder(spark, output or scratch_folder(spark, "pipeline"))
    source_path = Folder(spark, sf_dir).path
    if not output_dir.has(_SOURCE_FILE):
        output_dir.create_text(_SOURCE_FILE, source_path)
    if output_dir.read_text(_SOURCE_FILE) != source_path:
        raise ValueError(f"{output_dir.path} holds results of another data set")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_dir.has(name):
            staging_dir = TemporaryFolder(output_dir, "_draft")
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet((staging_dir / name).path)
            staging_dir.move(name, output_dir)
            staging_dir.remove()
        docs = spark.read.parquet((output_dir / name).path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder of the data set's Parquet tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a folder for each stage's result; a rerun resumes there",
    )
    arguments = parser.parse_args(argv)
    run(build_session("corpus-pipeline"), arguments.data, arguments.output)


if __name__ == "__main__":
    main()
