"""Jobs that run each corpus operator on its full input table with production settings."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import pieces, warc
from foldwise.llm.attention import AttentionModel
from foldwise.llm.chat import format_chats
from foldwise.llm.collocations import find_collocations
from foldwise.llm.decontamination import LONG_MATCH_WORDS, find_leaks
from foldwise.llm.exact_dedup import find_exact_duplicates
from foldwise.llm.frames import array_literal, null_to_empty
from foldwise.llm.main_text import extract_main_text
from foldwise.llm.near_dedup import Similarity, find_near_duplicates
from foldwise.llm.pii import find_personal_data, fit_tagger
from foldwise.llm.pii_patterns import PATTERN_KINDS
from foldwise.llm.quality import fit_quality, score_quality
from foldwise.llm.sharding import assign_shards, write_shards
from foldwise.llm.toxicity import fit_toxicity, identity_gaps, score_toxicity
from foldwise.llm.toxicity_model import ToxicityModel
from foldwise.llm.whitening import Whitening, fit_whitening, quantise_embeddings, whiten
from foldwise.runtime import resolve_output_folder
from foldwise.sources.model_store import ModelStore
from foldwise.sources.sinks import write_report
from foldwise.sources.tables import Inputs, get_optional_path, get_table_path

TABLES = ("documents", "labels", "benchmark", "pages", "conversations", "embeddings")
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, inputs: Inputs, table_name: str) -> DataFrame:
    """Read one of the corpus ``TABLES`` from Parquet."""
    return spark.read.parquet(get_table_path(inputs, table_name))


def _load_or_fit_model[M](
    spark: SparkSession,
    inputs: Inputs,
    output: str | None,
    name: str,
    fit_fn: Callable[[], M],
) -> M:
    """Load the model from a previous run's output, given as the input ``name``.

    If that input is absent, fit a new model and save it to ``output`` when set.
    """
    if previous_output := get_optional_path(inputs, name):
        return ModelStore(spark, f"{previous_output}/{name}").load()
    model = fit_fn()
    if output is not None:
        ModelStore(spark, f"{output}/{name}").save(model)
    return model


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_model(docs_df: DataFrame, inputs: Inputs) -> AttentionModel:
    """Train the quality classifier on the documents that are not held out."""
    labels_df = read(docs_df.sparkSession, inputs, "labels").filter(~is_held_out())
    return fit_quality(
        docs_df, labels_df.select("doc_id", F.col("quality").alias("label"))
    )


def tokenise(docs_df: DataFrame, inputs: Inputs, n_best: int = 4) -> DataFrame:
    """Encode the documents and record in ``round_trip`` whether decoding restores each text.

    Uses the ``piece_model`` input, falling back to the default model in ``TOKENIZER_DIR``.
    """
    path = get_optional_path(inputs, "piece_model")
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the input piece_model, or set TOKENIZER_DIR")
    path = (
        path
        or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve() / DEFAULT_PIECE_MODEL}"
    )
    return pieces.encode(
        docs_df, pieces.load_vocabulary(docs_df.sparkSession, path), n_best
    )


def personal_data(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect PII in each document and return counts and ``kind:start:end`` spans."""

    def format_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        matches = F.filter("pattern_spans", lambda span: span.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    docs_df = read(spark, inputs, "documents")
    return find_personal_data(docs_df, fit_tagger(docs_df)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def exact_copies(
    spark: SparkSession, inputs: Inputs, *, keep: str = "largest"
) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read(spark, inputs, "documents"), keep)


def chat_texts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Render conversations with their training spans, skipping prefixes of longer conversations."""
    return format_chats(read(spark, inputs, "conversations"))


def benchmark_leaks(
    spark: SparkSession,
    inputs: Inputs,
    *,
    min_match: int = 4,
    percent: int = 50,
    long_match: int = LONG_MATCH_WORDS,
) -> DataFrame:
    """Report which benchmark items each document contains, and where."""
    docs_df, benchmark_df = (
        read(spark, inputs, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs_df, benchmark_df, min_match, percent, long_match)


def document_shards(
    spark: SparkSession, inputs: Inputs, output: str | None = None, *, shards: int = 16
) -> DataFrame:
    """Assign documents to shards balanced by row count, and write them to ``output`` if set.

    Identical texts share a shard until it is full. Without ``output``, the text is not shuffled.
    """
    docs_df = read(spark, inputs, "documents")
    text = null_to_empty("text")
    size = (F.octet_length(text).cast("long") + 1).alias("size")
    metadata_cols = ["doc_id", size, F.crc32(text).alias("text_crc32")]
    shard_key = F.xxhash64(text)
    if output is None:
        assigned_df = assign_shards(
            docs_df.select(*metadata_cols, shard_key.alias("key")), "key", shards
        )
    else:
        written_df = write_shards(assign_shards(docs_df, shard_key, shards), output)
        assigned_df = written_df.select(*metadata_cols, "shard", "slot", "home_shard")
    return assigned_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def quality_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score the quality of every document, with a third of the labels held out."""
    docs_df = read(spark, inputs, "documents")
    return score_quality(docs_df, train_quality_model(docs_df, inputs)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("attention").alias("n_passages"),
    )


def main_texts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the main content of every web page."""
    texts_df = extract_main_text(read(spark, inputs, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "n_shared_lines")


def piece_ids(spark: SparkSession, inputs: Inputs, *, n_best: int = 4) -> DataFrame:
    """Encode each document into its n-best SentencePiece segmentations and check the round trip."""
    return tokenise(read(spark, inputs, "documents"), inputs, n_best)


def archived_pages(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write each page as a WARC record, then read the records back and return their metadata."""
    archive_dir = f"{resolve_output_folder(spark, output)}/archives"
    warc.write_archives(read(spark, inputs, "pages"), archive_dir)
    records_df = warc.resolve_records(warc.read_chunks(spark, archive_dir))
    return records_df.drop("url", "record_id", "archive")


def near_copies(
    spark: SparkSession, inputs: Inputs, *, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Map each document to the smallest id in its connected component of near-duplicates."""
    docs_df = read(spark, inputs, "documents")
    return find_near_duplicates(docs_df, Similarity(shingle_words, percent)).drop(
        "text_sha256"
    )


def phrase_collocations(
    spark: SparkSession,
    inputs: Inputs,
    *,
    max_words: int = 3,
    min_count: int = 10,
    absorbed_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """Rank the collocations in each language by association strength."""
    docs_df = read(spark, inputs, "documents")
    return find_collocations(docs_df, max_words, min_count, absorbed_percent, top)


def toxicity_scores(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Score the toxicity of every document, with a fifth of the labels held out.

    If ``output`` is set, the fitted model and an identity-term bias report are saved there. Pass
    that folder as the ``toxicity_model`` input to reuse the model on new documents without labels.
    """
    docs_df = read(spark, inputs, "documents")
    held_out = F.crc32(F.expr("string(doc_id)")) % 5 == 0

    def fit_model() -> ToxicityModel:
        labels_df = read(spark, inputs, "labels").filter(~held_out)
        return fit_toxicity(docs_df, labels_df.selectExpr("doc_id", "toxic AS label"))

    model = _load_or_fit_model(spark, inputs, output, "toxicity_model", fit_model)
    if output is not None:
        write_report(identity_gaps(docs_df, model), output, "identity_gaps")
    return score_toxicity(docs_df, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "sentence_score",
    )


def whitened_embeddings(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    n_components: int = 4,
    scale: int = 256,
) -> DataFrame:
    """Whiten each valid embedding and return one row for each of its leading components.

    If ``output`` is set, the fitted model is saved there. Pass that folder as the
    ``whitening_model`` input to project new embeddings into the same space. The saved model's
    settings then override ``scale`` and ``n_components``.
    """
    embeddings_df = read(spark, inputs, "embeddings")

    def fit_model() -> tuple[int, Whitening]:
        return scale, fit_whitening(
            quantise_embeddings(embeddings_df, scale), n_components
        )

    fitted_scale, model = _load_or_fit_model(
        spark, inputs, output, "whitening_model", fit_model
    )
    quantised_df = quantise_embeddings(embeddings_df, fitted_scale)
    exploded = F.posexplode("whitened").alias("place", "value")
    components_df = whiten(quantised_df, model).select("vec_id", "deviation", exploded)
    return components_df.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.centre.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(array_literal(model.explained.tolist(), "double"), "place").alias(
            "explained"
        ),
        F.lit(model.identity_error).alias("identity_error"),
    )


JOBS = {
    job.__name__: job
    for job in (
        personal_data,
        exact_copies,
        chat_texts,
        benchmark_leaks,
        document_shards,
        quality_scores,
        main_texts,
        piece_ids,
        archived_pages,
        near_copies,
        phrase_collocations,
        toxicity_scores,
        whitened_embeddings,
    )
}
