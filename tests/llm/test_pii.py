"""Tests for PII patterns, belief propagation and the CRF tagger. All PII here is fictitious."""

import hashlib
import re
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from foldwise.llm import queries, skip_chain
from foldwise.llm.pii import find_personal_data, fit_to_examples, redact
from foldwise.llm.pii_examples import generate_weak_examples
from foldwise.llm.pii_graph import WordGraph
from foldwise.llm.pii_patterns import Span, pattern_spans
from foldwise.llm.skip_chain import (
    EDGE_FAMILIES,
    SKIP_FAMILIES,
    Edges,
    Graph,
    SkipChainCRF,
    propagate,
)
from tests.llm import brute_force
from tests.llm.support import documents, generate_prose, words

TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    "_",
    "+",
    " ",
    "(",
    "0",
    "1",
    "256",
    "4242424242",
    "b.c",
    "1.2",
]
# Synthetic sentences with names in angle brackets. Only the first ten contain a context cue.
HELD_OUT_SENTENCES = (
    "The results were sent to Dr. <Amara Nwosu> on Tuesday, and <Nwosu> replied at once.",
    "Dear <Tobias>, thank you for the parcel from Leeds.",
    "Patient: <Ingrid Halvorsen>, admitted with a sprained wrist.",
    "For tickets, please contact <Priya Raman> at the front desk.",
    "Yesterday Mrs. <Whitcombe> sold the farm; <Whitcombe> had owned it since May.",
    "Hello, my name is <Kenji Morita> and I live in Osaka.",
    "The lease was signed by <Olu Adeyemi> in March.",
    "Gestern hat Frau <Brandstetter> den Vertrag unterschrieben.",
    "Author: <Lucia Ferraro>. Published in Turin.",
    "Hi <Marek>, could you look at the draft?",
    "<Tomasz Wieczorek> scored twice in the second half.",
    "According to <Helen Achterberg>, the bridge is safe.",
    "I had lunch with <Samir> and <Noor> on Friday.",
    "The prize went to <Yuki Tanabe> of Kyoto.",
    "Photo by <Declan Moriarty>.",
    "Witness <Carla Benavides> saw nothing unusual.",
    "Ask <Fatima> about the keys.",
    "From: <Gregor Lindqvist>",
    "thanks <jonas> for the ride",
    "my neighbour <edith palmer> waters the plants",
)


@pytest.fixture(scope="module")
def tagger():
    return fit_to_examples(
        generate_weak_examples([generate_prose(n, 150) for n in range(200)], seed=0)
    )


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_brute_force(text):
    assert pattern_spans(text) == brute_force.pattern_spans(text)


@pytest.mark.parametrize("closing, tolerance", [([], 1e-9), ([(0, 3)], 0.02)])
def test_marginals_match_exact_enumeration(closing, tolerance):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4, 3))
    pairs_by_family = {"spaced": [(0, 1), (1, 2), (2, 3)], "same": closing}
    potentials = {
        family: np.exp(rng.normal(0, 0.7, (3, 3))) for family in pairs_by_family
    }
    exact = np.zeros((4, 3))
    for labels in product(range(3), repeat=4):
        factors = [
            potentials[f][labels[a], labels[b]]
            for f, pairs in pairs_by_family.items()
            for a, b in pairs
        ]
        exact[range(4), labels] += np.exp(scores[range(4), labels].sum()) * np.prod(
            factors
        )
    edges = [
        Edges(family, *np.array(pairs, int).reshape(-1, 2).T)
        for family, pairs in pairs_by_family.items()
    ]
    marginals, _ = propagate(scores, edges, potentials, settled=1 + 1e-12)
    assert marginals == approx(exact / exact[0].sum(), abs=tolerance)


def test_skip_edges_improve_held_out_recall(tagger):
    held_out = generate_weak_examples(
        [generate_prose(n, 150) for n in range(1000, 1100)], seed=1
    )[:100]
    texts, spans = zip(*held_out, strict=True)
    word_graph = WordGraph(pa.array(texts))
    labels = word_graph.labels(spans)
    chain_edges = [
        edges for edges in word_graph.graph.edges if edges.family not in SKIP_FAMILIES
    ]
    preds = tagger.marginals(word_graph.graph).argmax(axis=1)
    chain_preds = tagger.marginals(word_graph.graph._replace(edges=chain_edges)).argmax(
        axis=1
    )
    assert (
        np.mean((preds == labels)[labels > 0]) > 0.95
        and np.mean((preds == labels)[preds > 0]) > 0.95
    )
    assert np.mean((chain_preds == labels)[labels > 0]) < 0.85


def test_cue_propagates_to_distant_mentions_only_within_document(spark, tagger):
    filler = generate_prose(7, 30_000)
    tail = "Okafor left Paris, and OKAFOR came back to Paris."
    redacted_tail = "[name] left Paris, and [name] came back to Paris."
    cases = {
        f"😀 We met Dr. Okafor here. {filler} {tail}": f"😀 We met Dr. [name] here. {filler} {redacted_tail}",
        tail: tail,
        "Patient: John Smith. Contact Jane Doe at 9.": "Patient: [name]. Contact [name] at 9.",
        "my name is Ana Müller"
        + " so Müller" * 300: "my name is [name]"
        + " so [name]" * 300,
        'token = "9fce0b2d0ae5" and 9fce0b2d0ae5': 'token = "[secret]" and [secret]',
        "é a@b.example, 10.0.0.1 or 4242 4242 4242 4242.": "é [email], [ip] or [card].",
        "see 4242424242424243 and 1.2.3.400 here": "see 4242424242424243 and 1.2.3.400 here",
        "Kalo " * 500: "Kalo " * 500,
        "": "",
    }
    long_text = "a" * 300_000 + " @ " + "7" * 300_000
    docs_df = documents(spark, [*enumerate(cases), (None, None), (None, long_text)])
    pii_df = find_personal_data(docs_df, tagger)
    assert pii_df.where("doc_id IS NULL").select("pattern_spans").collect() == [
        ([],),
        ([],),
    ]
    redacted_df = pii_df.join(docs_df, "doc_id").select(
        "doc_id", redact(F.col("text"), F.col("spans"))
    )
    assert [text[:99] + text[-99:] for _, text in sorted(redacted_df.collect())] == [
        text[:99] + text[-99:] for text in cases.values()
    ]


def test_tags_lowercase_and_two_letter_mentions(spark, tagger):
    # The names and the password are fictitious.
    cases = {
        "We met Dr. Okafor here, and okafor left.": "We met Dr. [name] here, and [name] left.",
        "we met dr. okafor, and then okafor left.": "we met dr. [name], and then [name] left.",
        "password: sunshine, so type sunshine in": "password: [secret], so type [secret] in",
        "We met Dr. Li here, and then Li left.": "We met Dr. [name] here, and then [name] left.",
    }
    negative_cases = [
        "then okafor and Li left in the sunshine",
        "the key was lost, and a name came up",
    ]
    docs_df = documents(spark, list(enumerate([*cases, *negative_cases])))
    pii_df = find_personal_data(docs_df, tagger).join(docs_df, "doc_id")
    redacted_df = pii_df.select("doc_id", redact(F.col("text"), F.col("spans")))
    assert [text for _, text in sorted(redacted_df.collect())] == [
        *cases.values(),
        *negative_cases,
    ]


def test_recall_on_held_out_lowercase_and_two_letter_words(spark, tagger):
    held_out = generate_weak_examples(
        [generate_prose(n, 150) for n in range(1000, 1300)], seed=1
    )[:300]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(held_out)])
    lowercase_hits, two_letter_hits = [], []
    for row in find_personal_data(docs_df, tagger).collect():
        text, spans = held_out[row.doc_id]
        for kind, start, end in set(spans) - set(pattern_spans(text)):
            for word in re.compile(r"\b[A-Za-z]+\b").finditer(text, start, end):
                hit = any(
                    s.kind == kind and s.start <= word.start() < s.end
                    for s in row.spans
                )
                lowercase_hits += [hit] * word[0].islower()
                two_letter_hits += [hit] * (len(word[0]) == 2)
    assert min(len(lowercase_hits), len(two_letter_hits)) > 50
    assert np.mean(lowercase_hits) > 0.8 and np.mean(two_letter_hits) > 0.8


def test_recall_on_out_of_distribution_sentences(spark, tagger):
    docs_df = documents(
        spark,
        [(n, re.sub("[<>]", "", text)) for n, text in enumerate(HELD_OUT_SENTENCES)],
    )
    pii_df = find_personal_data(docs_df, tagger).join(docs_df, "doc_id")
    redacted_rows = sorted(
        pii_df.select("doc_id", redact(F.col("text"), F.col("spans"))).collect()
    )
    is_correct = [
        text == re.sub("<.*?>", "[name]", HELD_OUT_SENTENCES[n])
        for n, text in redacted_rows
    ]
    assert sum(is_correct[:10]) >= 8


def test_every_word_option_learns_new_cue_from_annotations(spark):
    def make_example(seed):
        prefix = f"{generate_prose(seed, 18).lower()} the witness "
        name = f"zz{words(seed, 1)[0]}"
        return f"{prefix}{name} spoke", [Span("name", len(prefix), len(prefix + name))]

    examples = [make_example(seed) for seed in range(200)]
    docs_df = documents(spark, [(1, "later the witness okafor spoke, and okafor left")])
    for every_word, expected in (
        (False, []),
        (True, [("name", 18, 24), ("name", 36, 42)]),
    ):
        model = fit_to_examples(examples, every_word=every_word)
        assert find_personal_data(docs_df, model).first().spans == expected


def test_gradient_matches_finite_differences_of_exact_loss(monkeypatch):
    rng = np.random.default_rng(0)
    labels = (0, 1, 1, 2)
    pairs_by_family = {"spaced": [(0, 1)], "joined": [(1, 2)], "same": [(1, 3)]}
    edges = [
        Edges(family, *np.array(pairs).T) for family, pairs in pairs_by_family.items()
    ]
    graph = Graph(rng.integers(1, 6, (4, 2)), edges)
    weights = {family: rng.normal(size=(3, 3)) for family in EDGE_FAMILIES}
    crf = SkipChainCRF(
        pd.Index(range(1, 6)), weights | {"features": rng.normal(size=(6, 3))}
    )

    def compute_loss():
        def score(tags):
            edge_scores = (
                crf.weights[f][tags[a], tags[b]]
                for f in pairs_by_family
                for a, b in pairs_by_family[f]
            )
            return crf.weights["features"][graph.features.T - 1, tags].sum() + sum(
                edge_scores
            )

        return np.logaddexp.reduce(
            list(map(score, product(range(3), repeat=4)))
        ) - score(labels)

    monkeypatch.setattr(skip_chain, "propagate", partial(propagate, settled=1 + 1e-12))
    initial_loss = compute_loss()
    for name, grad in crf.gradient(graph, np.array(labels)).items():
        step = 1e-6 * rng.normal(size=grad.shape) * (grad != 0)
        crf.weights[name] += step
        assert (compute_loss() - initial_loss) / 4 == approx(
            (grad * step).sum(), rel=1e-3, abs=1e-13
        ), name
        crf.weights[name] -= step


def test_warns_when_belief_propagation_does_not_converge(monkeypatch):
    monkeypatch.setattr(skip_chain, "MAX_SWEEPS", 1)
    edges = [Edges("same", np.array([0]), np.array([1]))]
    with pytest.warns(RuntimeWarning, match="still change"):
        propagate(np.array([[5.0, 0], [0, 0]]), edges, {"same": np.eye(2) + 0.01})


def test_sample_documents_keep_pattern_spans_without_false_positives(spark, sample):
    texts = dict(
        queries.read(spark, sample, "documents").select("doc_id", "text").collect()
    )
    actual = queries.personal_data(spark, sample).collect()
    assert len(actual) == len(texts)
    for row in actual:
        text = texts[row.doc_id]
        expected_spans = [
            ":".join(map(str, span)) for span in brute_force.pattern_spans(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert sum(row[1:5]) == len(expected_spans) and set(expected_spans) <= set(
            row.spans.split(",")
        )
        assert row.spans.count("secret") == text.lower().count('token = "')
        assert "name" not in row.spans


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.personal_data(spark, str(tmp_path)).collect() == []
