"""Sample labelled documents for classifier training without shuffling the remaining text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.frames import null_to_empty, stage
from foldwise.runtime import create_small_dataframe

MAX_SAMPLE_DOCUMENTS = 500_000


def compute_mean_labels(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the mean ``label`` for each ``doc_id`` in ``docs``, ignoring null ids and labels."""
    valid_labels = labels.select(labels["doc_id"].cast("long"), "label").dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    return mean_labels.join(
        docs.select(docs["doc_id"].cast("long")), "doc_id", "left_semi"
    )


def sample_ids(
    targets: DataFrame, n_documents: int, seed: int
) -> list[tuple[int, float]]:
    """Sample up to ``n_documents`` rows of ``compute_mean_labels`` output by id hash."""
    if n_documents > MAX_SAMPLE_DOCUMENTS:
        raise ValueError(f"a sample can have at most {MAX_SAMPLE_DOCUMENTS} documents")
    return (
        targets.orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(n_documents).collect()
    )


def sample_texts(
    docs: DataFrame, sampled_ids: list[tuple[int, float]], max_bytes: int, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and full ``text`` for sampled ids, up to ``max_bytes`` in total.

    The ids are broadcast, so the corpus is scanned once and not shuffled. If an id has several
    texts, the lexicographic maximum is used. Texts that exceed the remaining budget are skipped.
    """
    spark = docs.sparkSession
    texts = docs.select(docs["doc_id"].cast("long"), null_to_empty("text"))
    ids = F.broadcast(
        create_small_dataframe(spark, sampled_ids, "doc_id long, label double")
    )
    candidates = stage(
        texts.join(ids, "doc_id").filter(F.octet_length("text") <= max_bytes)
    )
    sizes = candidates.groupBy("doc_id").agg(F.max(F.octet_length("text")))
    selected = []
    for _, doc_id, size in sorted(
        sizes.select(F.xxhash64("doc_id", F.lit(~seed)), "*").collect()
    ):
        if size <= max_bytes:
            max_bytes -= size
            selected.append((doc_id,))
    sample = candidates.join(
        F.broadcast(create_small_dataframe(spark, selected, "doc_id long")), "doc_id"
    )
    n_partitions = spark.sparkContext.defaultParallelism
    by_id = sample.repartition(n_partitions, "doc_id").groupBy("doc_id", "label")
    return by_id.agg(F.max("text").alias("text"))
