"""Standard corpus queries that run each operator with its production settings over the full corpus tables.

The corpus directory contains the Parquet tables `documents`, `labels`, `benchmark` and `embeddings`. Trained operators
hold out one fold of the documents and flag it in the output, so their accuracy can be evaluated from the result.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseframe.llm import filter_audit
from leaseframe.llm.decontamination import Decontaminator
from leaseframe.llm.language_id import LanguageProfiles
from leaseframe.llm.licenses import scan_licenses
from leaseframe.llm.lm_scoring import LanguageModel
from leaseframe.llm.near_duplicates import NearDuplicateDetector
from leaseframe.llm.quality import score_quality
from leaseframe.llm.repeats import RepeatedPassageDetector
from leaseframe.llm.rows import assign_fold
from leaseframe.llm.search import top_inner_products
from leaseframe.llm.substrings import RepeatedSubstrings
from leaseframe.llm.tokenization import Tokenizer
from leaseframe.llm.toxicity import ToxicityModel
from leaseframe.llm.vectors import quantize
from leaseframe.llm.whitening import Whitening, squared_deviation

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
VOCABULARY_FILE = "word_bpe_49k.json"
QUANTIZATION_ZERO_POINT = 1_000_000


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def get_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production vocabulary in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def train_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out one of five folds."""
    return ToxicityModel.fit(
        read_table(spark, corpus_dir, "documents"),
        _read_training_labels(spark, corpus_dir, "toxic"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    labels = _read_training_labels(spark, corpus_dir, "quality")
    return _with_prediction(
        score_quality(read_table(spark, corpus_dir, "documents"), labels),
        QUALITY_THRESHOLD,
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and a similarity of at least 0.8."""
    return NearDuplicateDetector(shingle_words=4, threshold=0.8).groups(
        read_table(spark, corpus_dir, "documents")
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match."""
    return Decontaminator(read_table(spark, corpus_dir, "benchmark")).flag(
        read_table(spark, corpus_dir, "documents")
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the licenses declared in each document, with the position and wording of each match."""
    return scan_licenses(read_table(spark, corpus_dir, "documents"))


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th embedding, after quantizing to steps of 1/1024."""
    vectors = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(
        vectors,
        vectors.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"),
        k=10,
    )


def token_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, corpus_dir, "documents")
    tokenizer = Tokenizer.for_corpus(docs, get_vocabulary_path(tokenizer_dir))
    return tokenizer.round_trip(docs).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    return _with_prediction(
        train_toxicity_model(spark, corpus_dir).score(
            read_table(spark, corpus_dir, "documents")
        ),
        TOXICITY_THRESHOLD,
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with a language model and a unigram baseline, both trained on 90% of the corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = assign_fold(10) == 0
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "bits_per_byte",
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify each document's language, using profiles trained on two thirds of the corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = assign_fold(3) == 1
    predictions = LanguageProfiles.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "distance"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes in passages of 50+ bytes that occur in an earlier document, and hash the rest."""
    return (
        RepeatedPassageDetector(min_bytes=50)
        .find(read_table(spark, corpus_dir, "documents"))
        .selectExpr(
            "doc_id",
            "n_bytes",
            "n_bytes - length(kept) AS n_removed",
            "bigint(size(spans)) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def filter_order_steps(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report what five cleaning filters remove per language at each step, for all 120 filter orderings.

    The filters reject texts with fewer than 200 words (A), under 50% distinct words (B), over 3% capital letters (C)
    or any of the characters #$%&*| (D), and exact duplicates of an earlier text (E).
    """
    filters = {
        "A": filter_audit.is_too_short(min_words=200),
        "B": filter_audit.is_too_repetitive(min_percent=50),
        "C": filter_audit.has_too_many_capitals(max_percent=3),
        "D": filter_audit.contains_any("#$%&*|"),
        "E": filter_audit.ExactDuplicateFilter(),
    }
    loss_conditions = {
        "good_lost": F.col("quality") == 1,
        "toxic_lost": F.col("toxic") == 1,
    }
    audit = filter_audit.FilterAudit(filters, "lang", loss_conditions)
    return audit.steps(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "labels"),
    ).drop("filter")


def repeated_substrings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in 50-word sequences that occur in an earlier document, and hash the rest."""
    results = RepeatedSubstrings(min_words=50).find(
        read_table(spark, corpus_dir, "documents"), single_spaced=True
    )
    return results.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Whiten each embedding using up to 32 principal components, and include diagnostics for auditing the fit.

    Elements are quantized to steps of 1/64 and offset by `QUANTIZATION_ZERO_POINT`. Missing elements of shorter
    embeddings are treated as zero.
    """
    quantized = quantize("embedding", scale=64, offset=QUANTIZATION_ZERO_POINT).alias(
        "vector"
    )
    vectors = read_table(spark, corpus_dir, "embeddings").select("vec_id", quantized)
    model = Whitening.fit(vectors, components=32, fill=QUANTIZATION_ZERO_POINT)
    whitened = model.transform(
        vectors.withColumn(
            "deviation", squared_deviation(vectors, QUANTIZATION_ZERO_POINT)
        )
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def _is_label_held_out() -> Column:
    return assign_fold(5) == 0


def _read_training_labels(
    spark: SparkSession, corpus_dir: str, label_column: str
) -> DataFrame:
    return (
        read_table(spark, corpus_dir, "labels")
        .filter(~_is_label_held_out())
        .select("doc_id", F.col(label_column).alias("label"))
    )


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_label_held_out().alias("held_out"), "score", predicted
    )
