"""Prepare training tokens from a raw corpus: remove toxicity, near duplicates, repeated passages and benchmark leaks.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Its result is written to
Parquet and read back, so an executor loss or restart recomputes at most one stage. Every stage except the last
preserves its input columns, regardless of their names. Null and empty texts pass through, long texts are processed in
full, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED --py-files leaseframe.zip corpus_pipeline.py CORPUS OUTPUT
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseframe.folders import resolve_output_folder, releasing_intermediates
from leaseframe.llm.decontamination import Decontaminator
from leaseframe.llm.near_duplicates import NearDuplicateDetector
from leaseframe.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    train_toxicity_model,
    get_vocabulary_path,
)
from leaseframe.llm.repeats import RepeatedPassageDetector
from leaseframe.llm.tokenization import Tokenizer
from leaseframe.session import build_session, trim_driver_native_memory

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_driver_cleanup(apply: Stage) -> Stage:
    """Wrap a stage so that native driver memory left by earlier stages is released before it runs."""

    @wraps(apply)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        trim_driver_native_memory(spark)
        return apply(spark, docs, sf_dir)

    return wrapper


@_with_driver_cleanup
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    All documents are kept if there are no toxic labels. A long text gets the score of its most toxic window, a score
    equal to the threshold counts as toxic, and duplicate rows are kept or dropped together.
    """
    scored_docs = train_toxicity_model(spark, sf_dir).score(docs, keep_rows=True)
    return scored_docs.filter(F.col("score") < TOXICITY_THRESHOLD).select("document.*")


@_with_driver_cleanup
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold.

    Duplicate rows collapse to one. Ties on id and text go to the row whose other columns sort first as JSON.
    """
    return NearDuplicateDetector(shingle_words=5, threshold=0.8).deduplicate(docs)


@_with_driver_cleanup
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that appear in an earlier document, and update `n_chars` to match.

    Documents left empty are dropped. Rows with the same id, including duplicate rows, are not deduplicated against
    each other.
    """
    return RepeatedPassageDetector(min_bytes=50).remove(docs, length_column="n_chars")


@_with_driver_cleanup
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text contains any benchmark item. Duplicate rows are kept or dropped together."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).remove(docs)


@_with_driver_cleanup
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and untruncated `token_ids` for each document. Duplicate rows are preserved."""
    return Tokenizer.for_corpus(docs, get_vocabulary_path()).encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the final result.

    Each stage writes to a subdirectory of `output`, which defaults to a new directory in shared storage. Rerunning
    with the same `output` skips completed stages, and fails if that directory was used for a different corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_folder = resolve_output_folder(spark, output, "corpus")
    output_folder.reserve_for_choices(f"corpus {str(sf_dir).rstrip('/')}")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_folder = output_folder / f"{stage_number}-{name}"
        if not stage_folder.exists():
            with releasing_intermediates(spark), stage_folder.publishing() as path:
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(stage_folder.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
