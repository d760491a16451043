"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenisation.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema. Null text is treated as empty but left null, ids may be null or duplicated, and empty input
produces empty output. See the individual operators for how they handle these cases.
"""

from pyspark.sql import DataFrame, SparkSession

from foldwise.llm import queries
from foldwise.llm.decontamination import drop_contaminated
from foldwise.llm.exact_dedup import drop_exact_duplicates
from foldwise.llm.near_dedup import Similarity, drop_near_duplicates
from foldwise.llm.quality import drop_low_quality
from foldwise.runtime import resolve_output_folder
from foldwise.sources.sinks import materialise_table
from foldwise.sources.tables import Inputs


def quality(spark: SparkSession, docs: DataFrame, sf_dir: Inputs) -> DataFrame:
    """Train a quality classifier on ``labels`` and drop documents that score below 0.5."""
    return drop_low_quality(docs, queries.train_quality_model(docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: Inputs) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: Inputs) -> DataFrame:
    """Drop near-duplicates (80% similar 5-word shingles), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: Inputs) -> DataFrame:
    """Drop documents that contain half of a ``benchmark`` item or share a word 13-gram with one."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: Inputs) -> DataFrame:
    """Tokenise each document and check that the token ids decode to the original text."""
    return queries.tokenise(docs, sf_dir)


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: Inputs, output: str | None = None) -> DataFrame:
    """Run the stages in order on ``documents``, materialising each output under its stage name."""
    output_dir = resolve_output_folder(spark, output)
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
