"""Document toxicity scoring that avoids treating identity mentions as abuse.

Spark samples the documents, selects the features (cues) associated with toxic labels and generates
counterfactual sentences. Only feature indices, not texts, are collected to the driver for gradient
descent. Scoring takes a single scan.
"""

from collections.abc import Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import batch_udf
from foldwise.llm.batches import (
    Batches,
    Columns,
    select_document_texts,
    limit_arrow_batch_size,
    to_list_array,
    map_batches,
    map_partitions,
)
from foldwise.llm.counterfactuals import IDENTITY_TERMS, IdentityTermSwapper
from foldwise.llm.disguises import deobfuscate
from foldwise.llm.frames import null_to_empty, stage
from foldwise.llm.labelled import sample_ids, compute_mean_labels, sample_texts
from foldwise.llm.toxicity_model import (
    Cues,
    SparseCueMatrix,
    Objective,
    ToxicityModel,
    distinct_pairs,
)

# Minimum G statistic of association with toxic labels for a candidate cue (p-value of 1 in 4,000).
MIN_EVIDENCE = 12
SWAP_BATCH_SIZE = 4096


def _count_cues(batch: pa.RecordBatch) -> Columns:
    """Compute each cue's document frequency in a batch, overall and among toxic documents."""
    cues = Cues.of(batch["text"])
    hashes, text_idx = distinct_pairs(cues.hash, cues.text[cues.word])
    hashes, cue_idx = np.unique(hashes, return_inverse=True)
    toxic_counts = np.bincount(cue_idx, batch["label"].to_numpy()[text_idx])
    return {
        "cue": hashes,
        "n": np.bincount(cue_idx),
        "toxic": toxic_counts.astype(float),
    }


def _select_predictive_cues(
    sample: DataFrame, toxic_rate: float, max_cues: int
) -> np.ndarray:
    """Return the sorted hashes of the cues most over-represented in toxic documents, by G-test."""

    def g_term(count_expr: str, expected_rate: float) -> str:
        return f"IF({count_expr} > 0, ({count_expr}) * ln(({count_expr}) / n / {expected_rate!r}D), 0)"

    g_statistic = (
        f"2 * ({g_term('toxic', toxic_rate)} + {g_term('n - toxic', 1 - toxic_rate)})"
    )
    top_cues = (
        map_batches(sample, _count_cues, "cue long, n long, toxic double")
        .groupBy("cue")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .withColumn("evidence", F.expr(g_statistic))
        .filter(f"toxic > {toxic_rate!r}D * n AND evidence >= {MIN_EVIDENCE}")
        .orderBy(F.desc("evidence"), "cue")
        .limit(max_cues)
    )
    return np.sort(top_cues.toArrow()["cue"].to_numpy())


def _extract_features(
    batch: pa.RecordBatch, known: np.ndarray, swaps: IdentityTermSwapper, max_swaps: int
) -> Columns:
    """Return each document's known cue indices, and those each identity swap removes or adds."""

    def get_cue_indices(texts: pa.Array) -> pa.Array:
        cues = Cues.of(texts)
        word_idx, cue_idx = cues.among(known)
        text_idx, cue_idx = distinct_pairs(cues.text[word_idx], cue_idx)
        return to_list_array(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), cue_idx
        )

    changes = []
    for text in deobfuscate(batch["text"]).to_pylist():
        sentences = [sentence for pair in swaps.pairs(text) for sentence in pair]
        cue_sets = map(
            frozenset,
            get_cue_indices(pa.array(sentences)).to_pylist() if sentences else [],
        )
        diffs = dict.fromkeys(
            (old - new, new - old) for old, new in zip(cue_sets, cue_sets) if old != new
        )
        changes.append([tuple(map(sorted, diff)) for diff in diffs][:max_swaps])
    return {"cues": get_cue_indices(batch["text"]), "changes": changes}


def _entries(
    columns: Sequence[tuple[pa.Array, float]], row_weights: np.ndarray
) -> SparseCueMatrix:
    """Build a sparse matrix from (list column of cue indices, entry value) pairs."""
    rows = [pc.list_parent_indices(cue_lists).to_numpy() for cue_lists, _ in columns]
    values = [
        np.full(len(idx), value) for idx, (_, value) in zip(rows, columns, strict=True)
    ]
    cues = [pc.list_flatten(cue_lists).to_numpy() for cue_lists, _ in columns]
    return SparseCueMatrix(*map(np.concatenate, (rows, cues, values)), row_weights)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 5.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    penalty: float = 0.1,
    max_documents: int = 10_000,
    max_bytes: int = 24 << 20,
    max_swaps: int = 64,
    max_cues: int = 50_000,
    max_steps: int = 2000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the classifier to the documents for which ``labels`` has a ``label`` of 0 or 1.

    ``fairness`` weights the counterfactual loss for swapping ``identity_terms``; 0 disables it.
    ``penalty`` is the regularisation strength, which keeps weights sparse and small. The sample is
    capped at ``max_documents`` whole documents and ``max_bytes`` of text. Toxic documents are rare,
    so they are oversampled to up to half the sample, and sample weights restore the class prior.
    Each document contributes at most ``max_swaps`` distinct swaps, and the model has at most
    ``max_cues`` cues.

    Null labels and ids are ignored, and conflicting labels for an id are averaged. With only one
    class, all texts get the same score, close to that class. With no labels, the score is 0.5.
    """
    targets = stage(compute_mean_labels(labels, docs))
    n_labelled, n_toxic = targets.selectExpr(
        "count(*)", "zeroifnull(sum(label))"
    ).first()
    strata = (
        targets.filter(condition) for condition in ("label >= 0.5", "label < 0.5")
    )
    id_rows = [
        row
        for stratum in strata
        for row in sample_ids(stratum, max_documents // 2, seed)
    ]
    sample = sample_texts(docs, id_rows, max_bytes, seed)
    toxic_rate = sample.agg(F.avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        odds = (n_toxic + 1) / (n_labelled - n_toxic + 1)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(odds)))

    cues = _select_predictive_cues(sample, toxic_rate, max_cues)
    swapper = IdentityTermSwapper(identity_terms)
    featurise = partial(
        _extract_features, known=cues, swaps=swapper, max_swaps=max_swaps
    )
    changes_type = "array<struct<lost: array<long>, gained: array<long>>>"
    schema = f"doc_id long, label double, cues array<long>, changes {changes_type}"
    features = (
        map_batches(sample, featurise, schema)
        .toArrow()
        .sort_by("doc_id")
        .combine_chunks()
    )

    y = features["label"].to_numpy()
    prior = n_toxic / n_labelled
    sample_weights = y * prior / toxic_rate + (1 - y) * (1 - prior) / (1 - toxic_rate)
    bias = to_list_array(
        np.arange(len(features) + 1), np.full(len(features), len(cues))
    )
    removed, added = pc.list_flatten(features["changes"].chunk(0)).flatten()
    objective = Objective(
        _entries([(features["cues"].chunk(0), 1.0), (bias, 1.0)], sample_weights),
        y,
        _entries(
            [(removed, 1.0), (added, -1.0)], np.full(len(removed), float(fairness))
        ),
        np.append(np.full(len(cues), penalty), 0),
    )
    weights, (bias,) = np.split(objective.minimum(max_steps), [-1])
    return ToxicityModel(cues[weights > 0], weights[weights > 0], float(bias))


def _score_batch(batch: pa.RecordBatch, model: Broadcast) -> Columns:
    return dict(
        zip(("score", "sentence_score"), model.value.read(batch["text"]), strict=True)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, its ``score`` from 0 to 1 and its highest ``sentence_score``.

    Scores depend only on the full text, so ids may be null or duplicated, identical texts get
    identical scores and other columns are ignored. A null or empty text gets the model's minimum
    score. Long texts are not truncated, so memory use grows with text length. Empty input gives an
    empty result.
    """
    score_batch = partial(
        _score_batch, model=docs.sparkSession.sparkContext.broadcast(model)
    )
    schema = "doc_id long, score double, sentence_score double"
    return map_batches(select_document_texts(docs), score_batch, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, with all their columns."""
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def is_non_toxic(texts: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.read(texts)[0] < threshold)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(batch_udf(is_non_toxic, "boolean")(null_to_empty("text")))


def identity_gaps(
    docs: DataFrame,
    model: ToxicityModel,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    threshold: float = 0.5,
) -> DataFrame:
    """Measure how sensitive the model's predictions on a corpus are to identity terms.

    Each sentence with an identity term is scored on its own, before and after swapping its terms.
    For each ``term`` found, the result has ``n_swaps``, the mean score decrease (``mean_gap``), the
    maximum absolute change (``largest_gap``) and the number of swaps that cross ``threshold``
    (``n_flips``). No labels are needed.

    A sentence with several terms counts towards each, and rows are not deduplicated. Null and empty
    texts contribute nothing, long texts are not truncated, and other columns are ignored. The
    result is empty if the input is empty or contains no identity terms.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    swapper = IdentityTermSwapper(identity_terms)

    def score_pairs(batches: Batches) -> Batches:
        for batch in batches:
            texts = deobfuscate(batch["text"]).to_pylist()
            pairs = (pair for text in texts for pair in swapper.pairs(text))
            for pair_batch in batched(pairs, SWAP_BATCH_SIZE):
                sentences, swapped = zip(*pair_batch, strict=True)
                old, new = (
                    model_bc.value.read(pa.array(side))[0]
                    for side in (sentences, swapped)
                )
                terms = list(map(swapper.terms, sentences))
                yield pa.record_batch({"terms": terms, "old": old, "new": new})

    schema = "terms array<string>, old double, new double"
    old = F.col("old")
    new = F.col("new")
    return (
        map_partitions(select_document_texts(docs), score_pairs, schema)
        .withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(
            F.count("*").alias("n_swaps"),
            F.avg(old - new).alias("mean_gap"),
            F.max(F.abs(old - new)).alias("largest_gap"),
            F.count_if((old >= threshold) != (new >= threshold)).alias("n_flips"),
        )
    )
