"""Test the attention model against finite differences and held-out labels, using synthetic text."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pytest import approx

from foldwise.arrays import batch_udf
from foldwise.llm import frames, labelled, queries
from foldwise.llm.attention import AttentionModel
from foldwise.llm.batches import BATCH_BYTES, limit_arrow_batch_size
from foldwise.llm.frames import sample_training_documents
from foldwise.llm.labelled import sample_ids, compute_mean_labels, sample_texts
from foldwise.llm.passages import PassageBags
from foldwise.llm.quality import drop_low_quality, score_quality
from foldwise.runtime import create_small_dataframe
from tests.llm.support import documents, to_sorted_tuples, generate_prose, words


def test_gradient_matches_finite_differences():
    bags = PassageBags.of(
        pa.array([generate_prose(0, 200), "", generate_prose(1, 70).upper()])
    )
    labels = np.array([1, 0, 0])
    rng = np.random.default_rng(0)
    model = AttentionModel.untrained(0)
    for value in model.weights.values():
        value[...] = rng.normal(0, 0.5, value.shape)

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.read(bags).scores)).mean()

    base_loss = compute_loss()
    for name, gradient in model.gradient(bags, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape) * (gradient != 0)
        model.weights[name] += step
        assert (
            compute_loss() - base_loss == approx((gradient * step).sum(), rel=1e-3) != 0
        ), name
        model.weights[name] -= step


def test_scores_match_reference_implementation():
    texts = [generate_prose(0, 200), "", generate_prose(1, 64), generate_prose(2, 65)]
    rng = np.random.default_rng(0)
    model = AttentionModel.untrained(0)
    w = model.weights
    for value in w.values():
        value[...] = rng.normal(0, 0.5, value.shape)
    w["words"][0] = 0

    def compute_reference_score(text):
        tokens = re.findall(r"\S+\s*", text)
        encodings = []
        attention_weights = []
        n_passages = max(math.ceil(len(tokens) / 64), 1)
        for n in range(n_passages):
            passage = tokens[
                n * len(tokens) // n_passages : (n + 1) * len(tokens) // n_passages
            ]
            style = PassageBags.of(pa.array(["".join(passage)])).style[0]
            embedded = sum(
                w["words"][PassageBags.of(pa.array([word])).slots[0, 0]]
                for word in passage
            )
            encodings.append(np.tanh(style @ w["style"] + embedded / 64 + w["offset"]))
            gated = np.tanh(encodings[-1] @ w["content"]) / (
                1 + np.exp(-encodings[-1] @ w["gate"])
            )
            attention_weights.append(np.exp(gated @ w["attention"]))
        pooled = np.average(encodings, axis=0, weights=attention_weights)
        return 1 / (1 + np.exp(-pooled @ w["score"] - w["bias"][0]))

    assert model.read(PassageBags.of(pa.array(texts))).scores == approx(
        list(map(compute_reference_score, texts))
    )


def test_labelled_sample_respects_limits_without_shuffling_unsampled_text(
    spark, monkeypatch
):
    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    docs = documents(spark, [(n, "x" * (10 if n % 2 else 10_000)) for n in range(400)])
    labels = spark.range(-600_000, 400).selectExpr("id AS doc_id", "id % 2 AS label")
    plans = []
    sampled_ids = sample_ids(compute_mean_labels(labels, docs), 30, seed=0)
    monkeypatch.setattr(labelled, "stage", capture_plan)
    assert sample_texts(docs, sampled_ids, 10**9, seed=0).count() == 30
    assert [
        len(row.text) for row in sample_texts(docs, sampled_ids, 55, seed=0).collect()
    ] == [10] * 5
    assert (
        "BroadcastHashJoin" in plans[0] and "Exchange hashpartitioning" not in plans[0]
    )
    assert score_quality(docs.limit(0), AttentionModel.untrained(0)).collect() == []


def test_attention_identifies_single_low_quality_passage():
    def generate_text(seed):
        tokens = words(seed, 640)
        start = 64 * (seed // 2 % 10)
        if seed % 2:
            tokens[start : start + 64] = [
                f"{word.upper()}$$$" for word in tokens[start : start + 64]
            ]
        return " ".join(tokens)

    bags = PassageBags.of(pa.array(map(generate_text, range(200))))
    labels = 1 - np.arange(200) % 2
    model = AttentionModel.fit(
        bags.take(np.arange(140)), labels[:140], steps=80, seed=0
    )
    predictions = model.read(bags.take(np.arange(140, 200)))
    assert list(predictions.scores >= 0.5) == list(labels[140:] == 1)
    assert (
        list(predictions.attention.reshape(60, 10).argmax(axis=1)[1::2])
        == list(range(10)) * 3
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    def generate_repetitive_text(seed):
        return " ".join(word for word in words(seed, 8) for _ in range(20))

    quality = {n: int(random.Random(n).random() < 0.8) for n in range(150)}
    rows = [
        (n, generate_prose(n, 20 + 3 * n) if label else generate_repetitive_text(n))
        for n, label in quality.items()
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (202, generate_prose(0, 300_000)),
        (None, rows[0][1]),
        rows[0],
    ]
    documents(spark, rows + edge_cases).write.parquet(f"{tmp_path}/documents")
    held_out_ids = {n for n in quality if zlib.crc32(str(n).encode()) % 3 == 1}

    def score_with_labels(name, labels):
        labels_df = create_small_dataframe(
            spark, [*labels, (None, 1), (200, None)], "doc_id BIGINT, quality INT"
        )
        labels_df.write.parquet(f"{tmp_path}/{name}")
        inputs = {"documents": f"{tmp_path}/documents", "labels": f"{tmp_path}/{name}"}
        return queries.quality_scores(spark, inputs).collect()

    actual = score_with_labels("true", quality.items())
    by_id = {row.doc_id: row for row in actual}
    assert len(actual) == 155 and all(0 <= row.score <= 1 for row in actual)
    assert {n for n in quality if by_id[n].held_out} == held_out_ids
    assert [by_id[n].predicted for n in held_out_ids] == [
        quality[n] for n in held_out_ids
    ]
    assert by_id[200].score == by_id[201].score and by_id[None].score == by_id[0].score
    assert by_id[202].predicted == 1
    flipped = score_with_labels(
        "flipped", [(n, label ^ (n in held_out_ids)) for n, label in quality.items()]
    )
    assert to_sorted_tuples(flipped) == to_sorted_tuples(actual)


def test_drop_low_quality_matches_scores_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    texts = [
        generate_prose(n, 100) if n % 2 else " | ".join(words(n, 100))
        for n in range(40)
    ]
    model = AttentionModel.fit(
        PassageBags.of(pa.array(texts)), np.arange(40) % 2, steps=50, seed=0
    )
    edge_cases = [
        (40, None),
        (41, ""),
        (None, texts[0]),
        (None, texts[1]),
        (1, texts[1]),
    ]
    docs = documents(spark, [*enumerate(texts), *edge_cases])
    expected_ids = (
        score_quality(docs, model).filter("score >= 0.5").select("doc_id").collect()
    )

    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes and 22 <= len(expected_ids) <= 24
    assert to_sorted_tuples(
        row[:1] for row in filtered_df.collect()
    ) == to_sorted_tuples(expected_ids)
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_batch_udf_receives_size_limited_batches(spark):
    def get_batch_size(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    limit_arrow_batch_size(spark)
    texts = spark.range(0, 100, numPartitions=1).selectExpr(
        "repeat(id % 10, 100000) AS text"
    )
    sizes = texts.select(batch_udf(get_batch_size, "long")("text")).collect()
    assert max(sizes)[0] < 2 * BATCH_BYTES


def test_training_sample_respects_row_and_size_limits(spark):
    docs = documents(spark, [(n, "x" * (10 if n % 2 else 10_000)) for n in range(400)])
    docs = docs.select("doc_id", "text")
    assert sample_training_documents(docs, 30, 10**9, seed=0).count() == 30
    assert {
        len(row.text)
        for row in sample_training_documents(docs, 30, 500, seed=0).collect()
    } == {10}
