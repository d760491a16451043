"""Test the toxicity classifier on synthetic comments with mild insults written for these tests."""

import random
import re
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from foldwise.llm import queries
from foldwise.llm.counterfactuals import IdentityTermSwapper
from foldwise.llm.disguises import deobfuscate
from foldwise.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    identity_gaps,
    score_toxicity,
)
from foldwise.llm.toxicity_model import (
    Cues,
    SparseCueMatrix,
    Objective,
    ToxicityModel,
    sigmoid,
)
from foldwise.runtime import create_small_dataframe
from tests.llm.support import documents, generate_prose, with_clashing_columns
from tests.support import read_report

INSULTS = ("nitwits", "dolts", "oafs", "numbskulls")
# In the synthetic data, TARGETED groups appear almost only in toxic comments, and OTHERS rarely do.
TARGETED = ("muslims", "lesbians")
OTHERS = ("europeans", "christians", "people")


def make_labelled_comment(seed):
    rng = random.Random(seed)
    is_toxic = seed % 4 == 0
    group = rng.choice(
        TARGETED if rng.random() < (0.9 if is_toxic else 0.01) else OTHERS
    )
    # Some toxic comments contain no insult, which pushes a classifier to rely on the identity term.
    descriptor = rng.choice(INSULTS) if is_toxic and rng.random() < 0.8 else "here"
    return (
        f"{generate_prose(seed, 20)} Those {group} are {descriptor}. {generate_prose(-seed, 9)}",
        int(is_toxic),
    )


def labels(spark, rows):
    df = create_small_dataframe(spark, rows, "doc_id BIGINT, label INT")
    return with_clashing_columns(df.withColumnRenamed("label", "own")).selectExpr(
        "* EXCEPT (label, own)", "own AS label"
    )


@pytest.fixture(scope="module")
def corpus(spark):
    comments = [make_labelled_comment(seed) for seed in range(600)]
    return (
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(comments)]),
        labels(spark, [(doc_id, label) for doc_id, (_, label) in enumerate(comments)]),
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


def scores(model, texts):
    return model.read(pa.array(texts, pa.string()))[0]


def test_counterfactual_pairing_removes_false_positives_and_preserves_recall(
    corpus, model
):
    baseline_model = fit_toxicity(*corpus, fairness=0)
    groups = TARGETED + OTHERS
    neutral = [f"Those {group} are our neighbours." for group in groups]
    abusive = [f"Those {group} are {insult}." for group in groups for insult in INSULTS]
    assert (scores(baseline_model, neutral[:2]) > 0.5).all()
    assert (scores(model, neutral) < 0.2).all() and np.ptp(
        scores(model, neutral)
    ) < 0.02
    assert (scores(model, abusive) > 0.9).all()


def test_obfuscation_preserves_insult_scores_and_does_not_flag_identity_terms(model):
    spellings = [
        "d0lts",
        "DOL7$",
        "doooolts",
        "do\u200blts",
        "\uff44\uff4f\uff4c\uff54\uff53",
    ]
    (base_score,) = scores(model, ["You dolts!"])
    assert (
        base_score > 0.5
        and list(scores(model, [f"You {spelling}!" for spelling in spellings]))
        == [base_score] * 5
    )
    assert scores(model, ["Those musl1ms are our neighbours."])[0] < 0.2


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("oOaé0019@$ .\u200b\uff4f", max_size=12), max_size=5))
def test_deobfuscate_matches_per_text_regex_reference(texts):
    def deobfuscate_with_regex(text):
        text = unicodedata.normalize("NFKC", text).replace("\u200b", "").lower()
        leetspeak_pattern = "(?<=[a-z])[01$]+|[01$]+(?=[a-z])|(?<=[a-z])@(?=[a-z])"
        text = re.sub(
            leetspeak_pattern,
            lambda match: match[0].translate(str.maketrans("01$@", "oisa")),
            text,
        )
        return re.sub(r"([a-z])\1{2,}", r"\1", text)

    assert deobfuscate(pa.array(texts, pa.string())).to_pylist() == list(
        map(deobfuscate_with_regex, texts)
    )


def test_swapper_replaces_only_whole_identity_terms_within_same_category():
    swapper = IdentityTermSwapper(
        ["people elves dwarves", "plain elvish dwarvish"], n_swaps=2
    )
    assert list(swapper.pairs("No shelves here! Elves like elvish songs.")) == [
        (" elves like elvish songs", " people like plain songs"),
        (" elves like elvish songs", " dwarves like dwarvish songs"),
    ]


def test_score_sums_weights_of_distinct_words_stems_and_bigrams():
    features = {"dolts": (1.0, "dolts", 0), "numbsk-": (2.0, "numbskull", 1)}
    features |= {"go away": (4.0, "go away", 2), "émile": (8.0, "émile", 0)}
    cues = np.array(
        [Cues.of(pa.array([text])).hash[index] for _, text, index in features.values()]
    )
    weights = np.array([weight for weight, _, _ in features.values()])
    model = ToxicityModel(np.sort(cues), weights[cues.argsort()], -5.0)

    def sum_weights(sentences):
        terms = set()
        for words in (re.findall(r"\w+", sentence.lower()) for sentence in sentences):
            terms |= {
                *words,
                *(f"{w[:6]}-" for w in words),
                *map(" ".join, zip(words, words[1:])),
            }
        return sum(weight for name, (weight, _, _) in features.items() if name in terms)

    rng = random.Random(0)
    tokens = [
        "Dolts",
        "numbskulls",
        "NUMBSKULLERY",
        "go",
        "away",
        "Émile",
        "fine",
        ".",
        "\n",
        ",",
    ]
    texts = [" ".join(rng.choices(tokens, k=n % 12)) for n in range(300)]
    doc_scores, max_sentence_scores = model.read(pa.array(texts))
    sentences = [re.split(r"[.\n]", text) for text in texts]
    assert doc_scores == approx(
        sigmoid(np.array(list(map(sum_weights, sentences))) - 5)
    )
    assert max_sentence_scores == approx(
        [sigmoid(max(sum_weights([s]) for s in doc) - 5) for doc in sentences]
    )


def test_gradient_matches_finite_differences_and_optimiser_converges():
    rng = np.random.default_rng(0)

    def to_sparse(matrix):
        return SparseCueMatrix(
            *np.nonzero(matrix), matrix[matrix != 0], rng.random(len(matrix)) + 0.5
        )

    features = np.column_stack([rng.random((80, 6)) < 0.3, np.ones(80)])
    label = (
        features[:, 0] + features[:, 1] - features[:, 2] + rng.normal(0, 0.5, 80) > 0.5
    ) * 1.0
    swaps = to_sparse(np.array([[1.0, 0, 0, -1, 0, 0, 0], [0, 1, 0, 0, -1, 0, 0]]))
    objective = Objective(
        to_sparse(features), label, swaps, np.append(np.full(6, 0.1), 0)
    )
    point, steps = rng.random(7), 1e-6 * np.eye(7)
    numerical_gradient = [
        (objective(point + step) - objective(point - step)) / 2e-6 for step in steps
    ]
    assert objective.gradient(point) == approx(numerical_gradient, abs=1e-6)
    optimum = objective.minimum(5000)
    assert (optimum[:-1] >= 0).all() and optimum[2] == 0 < optimum[0]
    assert np.abs(objective.gradient(optimum)[optimum != 0]).max() < 0.01
    assert (objective.gradient(optimum)[optimum == 0] > 0).all()


def test_scores_each_row_independently_on_full_text(spark, model):
    padding = generate_prose(1000, 9) * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, "You DOLTS!"),
        (3, "You DOLTS!"),
        (None, "You DOLTS!"),
    ]
    rows += [(4, padding), (5, f"{padding} you dolts")]
    actual = score_toxicity(documents(spark, rows), model).collect()
    score = {row.doc_id: row.score for row in actual}
    assert len(actual) == len(rows) and score[3] == score[None]
    assert 0 < score[1] == score[2] <= score[4] < 0.5 < score[3] <= score[5] <= 1
    filtered_df = drop_toxic(documents(spark, rows), model)
    assert filtered_df.columns == documents(spark, []).columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2, 4]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_fit_handles_null_duplicate_and_unmatched_labels(spark):
    docs = documents(spark, [(1, "a"), (1, "b"), (2, None), (None, "c"), (3, "d")])

    def fit_and_score(df, *label_rows):
        return scores(fit_toxicity(df, labels(spark, label_rows)), ["a"])[0]

    assert (
        fit_and_score(docs, (None, 1), (1, None), (9, 1))
        == fit_and_score(docs.limit(0), (1, 1))
        == 0.5
    )
    assert fit_and_score(docs, (1, 0), (2, 0), (2, 0)) == approx(0.25)
    assert fit_and_score(docs, (1, 0), (1, 1), (2, 1), (3, 1)) == approx(
        2.5 / 3, abs=0.01
    )


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read(spark, data_dir, "labels")
    result = queries.toxicity_scores(spark, data_dir)
    held_out_rows = result.join(labels_df, "doc_id").filter("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out_rows)
    # Some garbled documents are labelled toxic but share no words with other toxic documents.
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) > 0.85
    assert np.mean([row.predicted for row in held_out_rows if not row.toxic]) < 0.01

    flipped = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels")
    inputs = {
        "documents": f"{data_dir}/documents.parquet",
        "labels": f"{tmp_path}/labels",
    }
    assert sorted(queries.toxicity_scores(spark, inputs).collect()) == sorted(
        result.collect()
    )


def test_identity_gaps_match_reference_and_detect_biased_model(spark, corpus, model):
    baseline_model = fit_toxicity(*corpus, fairness=0)
    texts = [
        None,
        "",
        "No group.",
        *["Those Muslims are here. Europeans and lesbians too!"] * 2,
    ]
    texts.append(f"{generate_prose(7, 9) * 5000} Those muslims are here")
    docs = documents(spark, [(None, text) for text in texts])
    expected = {}
    for sentence, swapped in (
        pair for text in texts for pair in IdentityTermSwapper().pairs(text or "")
    ):
        for term in set(sentence.split()) & {*TARGETED, *OTHERS}:
            expected.setdefault(term, []).append(
                scores(baseline_model, [sentence, swapped])
            )
    actual = {row.term: row for row in identity_gaps(docs, baseline_model).collect()}
    assert actual.keys() == expected.keys() and actual["muslims"].n_flips > 0
    for term, pairs in expected.items():
        before, after = np.transpose(pairs)
        n_flips = ((before >= 0.5) != (after >= 0.5)).sum()
        assert actual[term][1:] == approx(
            (len(before), np.mean(before - after), max(abs(before - after)), n_flips)
        )
    assert [row.n_flips for row in identity_gaps(docs, model).collect()] == [0] * 3
    assert identity_gaps(documents(spark, []), model).collect() == []


def test_saved_model_scores_new_documents_without_labels(
    spark, corpus, tmp_path, output
):
    docs, labels_df = corpus
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.selectExpr("doc_id", "label AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    initial_scores = sorted(
        queries.toxicity_scores(spark, str(tmp_path), output).collect()
    )
    assert set(read_report(output, "identity_gaps").term) == {*TARGETED, *OTHERS}
    docs.filter("doc_id < 9").write.parquet(f"{tmp_path}/later")
    inference_inputs = {"documents": f"{tmp_path}/later", "toxicity_model": output}
    assert (
        sorted(queries.toxicity_scores(spark, inference_inputs).collect())
        == initial_scores[:9]
    )
