"""Document quality classifier that uses attention pooling over all passages."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from foldwise.arrays import batch_udf
from foldwise.llm.attention import AttentionModel
from foldwise.llm.batches import (
    Columns,
    select_document_texts,
    limit_arrow_batch_size,
    to_list_array,
    map_batches,
)
from foldwise.llm.frames import digest, null_to_empty
from foldwise.llm.labelled import sample_ids, compute_mean_labels, sample_texts
from foldwise.llm.passages import PASSAGE_WORDS, N_STYLE_FEATURES, PassageBags
from foldwise.llm.words import sizes_to_offsets

# Round scores so floating-point noise in matrix products does not score identical texts differently.
_SCORE_DECIMALS = 9


def _extract_features(batch: pa.RecordBatch) -> Columns:
    bags = PassageBags.of(batch["text"])
    return {
        "n_passages": np.diff(bags.bounds),
        "style": to_list_array(bags.bounds * N_STYLE_FEATURES, bags.style.ravel()),
        "slots": to_list_array(bags.bounds * PASSAGE_WORDS, bags.slots.ravel()),
    }


def fit_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 5000,
    max_bytes: int = 32 << 20,
    steps: int = 300,
    seed: int = 0,
) -> AttentionModel:
    """Fit the classifier on documents that have a ``label`` of 0 or 1 in ``labels_df``.

    Training uses a sample of whole documents, capped at ``max_documents`` and ``max_bytes`` of
    text. Null labels and ids are ignored, and conflicting labels for an id are averaged. If there
    are no labelled documents, the model scores every text 0.5.
    """
    sampled_ids = sample_ids(
        compute_mean_labels(labels_df, docs_df), max_documents, seed
    )
    sample_df = sample_texts(docs_df, sampled_ids, max_bytes, seed)
    schema = "order binary, label double, n_passages long, style array<double>, slots array<short>"
    features_df = map_batches(
        sample_df.withColumn("order", digest("text")), _extract_features, schema
    )
    table = features_df.toArrow().sort_by(
        [("order", "ascending"), ("label", "ascending")]
    )
    if not table.num_rows:
        return AttentionModel.untrained(seed)
    bags = PassageBags(
        pc.list_flatten(table["style"]).to_numpy().reshape(-1, N_STYLE_FEATURES),
        pc.list_flatten(table["slots"]).to_numpy().reshape(-1, PASSAGE_WORDS),
        sizes_to_offsets(table["n_passages"].to_numpy()),
    )
    return AttentionModel.fit(bags, table["label"].to_numpy(), steps, seed)


def _score_batch(batch: pa.RecordBatch, model: Broadcast) -> Columns:
    bags = PassageBags.of(batch["text"])
    predictions = model.value.read(bags)
    return {
        "score": predictions.scores.round(_SCORE_DECIMALS),
        "attention": to_list_array(
            bags.bounds, predictions.attention.astype(np.float32)
        ),
    }


def score_quality(docs_df: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and per-passage ``attention`` for each row.

    The score depends only on the full text, so ids may be null or duplicated and other columns are
    ignored. A null or empty text counts as one empty passage. Long texts are not truncated, so
    memory use grows with text length. Empty input produces an empty result.
    """
    score_fn = partial(
        _score_batch, model=docs_df.sparkSession.sparkContext.broadcast(model)
    )
    schema = "doc_id long, score double, attention array<float>"
    return map_batches(select_document_texts(docs_df), score_fn, schema)


def drop_low_quality(
    docs_df: DataFrame, model: AttentionModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, preserving all columns.

    Rows are scored inside the filter, so this takes one scan and no join regardless of selectivity.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def meets_threshold(texts: pa.Array) -> pa.Array:
        return pa.array(
            _score_batch(pa.record_batch({"text": texts}), broadcast_model)["score"]
            >= threshold
        )

    limit_arrow_batch_size(docs_df.sparkSession)
    return docs_df.filter(batch_udf(meets_threshold, "boolean")(null_to_empty("text")))
