"""PII detection using pattern matching and a skip-chain conditional random field (CRF).

Patterns detect fixed-format values. The CRF adds context-dependent entities, such as a name after
a title or a credential after "token =", and propagates the label to every other mention of the
same word in the document, regardless of distance.
"""

import random
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.batches import Columns, select_document_texts, map_batches
from foldwise.llm.frames import null_to_empty, sample_training_documents
from foldwise.llm.pii_examples import Example, generate_weak_examples
from foldwise.llm.pii_graph import N_LABELS, WordGraph
from foldwise.llm.pii_patterns import Span, sort_spans, pattern_spans
from foldwise.llm.skip_chain import SkipChainCRF

EXAMPLES_PER_STEP = 48
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class PiiTagger(SkipChainCRF):
    """A CRF for PII tagging. ``every_word`` records whether it was fitted with a node per word."""

    every_word: bool = False


def fit_to_examples(
    examples: list[Example], epochs: int = 12, every_word: bool = False
) -> PiiTagger:
    """Fit the CRF to texts with labelled spans."""
    graphs = []
    for batch in batched(examples, EXAMPLES_PER_STEP):
        texts, spans = zip(*batch, strict=True)
        word_graph = WordGraph(pa.array(texts), spans, every_word)
        graphs.append((word_graph.graph, word_graph.labels(spans)))
    return replace(PiiTagger.fit(graphs, N_LABELS, epochs), every_word=every_word)


def fit_tagger(
    docs: DataFrame,
    annotated: DataFrame | None = None,
    max_documents: int = 600,
    max_bytes: int = 2 << 20,
    seed: int = 0,
    every_word: bool = False,
) -> PiiTagger:
    """Fit the CRF with weak supervision on a sample of the corpus, which may be empty.

    ``annotated`` adds documents with manually labelled ``spans``. Each of the two samples is
    limited to ``max_documents`` whole documents and ``max_bytes`` of text.

    By default, a plain lowercase word can be tagged only after a built-in cue or as a repeat of a
    tagged word. ``every_word`` removes this restriction so that any cue can be learned from
    annotations, but makes tagging several times more expensive.
    """

    def collect_sample(df: DataFrame, *columns: str) -> list:
        selected = df.select("doc_id", null_to_empty("text"), *columns)
        sampled_rows = sample_training_documents(
            selected, max_documents, max_bytes, seed
        ).collect()
        return sorted(sampled_rows, key=lambda row: row.text)

    examples = generate_weak_examples([row.text for row in collect_sample(docs)], seed)
    for row in [] if annotated is None else collect_sample(annotated, "spans"):
        annotated_spans = [
            Span(span.kind, span.start, span.end) for span in row.spans or ()
        ]
        examples.append((row.text, annotated_spans + pattern_spans(row.text)))
    random.Random(seed).shuffle(examples)
    return fit_to_examples(examples, every_word=every_word)


def _tag_batch(batch: pa.RecordBatch, tagger: Broadcast, confidence: float) -> Columns:
    def predict_labels(word_graph: WordGraph) -> np.ndarray:
        marginals = tagger.value.marginals(word_graph.graph)
        return marginals.argmax(axis=1) * (marginals.max(axis=1) >= confidence)

    word_graph = WordGraph(batch["text"], every_word=tagger.value.every_word)
    crf_spans = word_graph.added_spans(predict_labels(word_graph))
    # Label repeated mentions in a second pass so that uses of "will" cannot outweigh "Dr. Will".
    tagged_rows = [row for row, spans in enumerate(crf_spans) if spans]
    if tagged_rows and not tagger.value.every_word:
        first_pass_spans = [crf_spans[row] for row in tagged_rows]
        expanded_graph = WordGraph(batch["text"].take(tagged_rows), first_pass_spans)
        if expanded_graph.echoes.any():
            labels = np.where(
                expanded_graph.echoes,
                predict_labels(expanded_graph),
                expanded_graph.labels(first_pass_spans),
            )
            for row, spans in zip(
                tagged_rows, expanded_graph.added_spans(labels), strict=True
            ):
                crf_spans[row] = spans
    pairs = zip(word_graph.patterns, crf_spans, strict=True)
    return {
        "pattern_spans": word_graph.patterns,
        "spans": [sort_spans(a + b) for a, b in pairs],
    }


def find_personal_data(
    docs: DataFrame, tagger: PiiTagger, confidence: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``pattern_spans`` and all ``spans``, sorted by position, for each row.

    A span is ``kind``, ``start`` and ``end`` in code points, end exclusive. The CRF never removes
    a pattern match. It adds words whose predicted kind has probability at least ``confidence``.

    Rows are tagged independently, so ids may be null or duplicated, and other columns are ignored.
    A null or empty text has no spans. A very long text is processed as a single graph, so memory
    grows with length. Empty input gives an empty result.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    tag_fn = partial(_tag_batch, tagger=broadcast_tagger, confidence=confidence)
    schema = f"doc_id long, pattern_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"
    return map_batches(select_document_texts(docs), tag_fn, schema)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc.at + 1, span.start - acc.at)
        segment = F.when(
            span.start >= acc.at,
            F.concat(preceding_text, F.lit("["), span.kind, F.lit("]")),
        )
        redacted = F.concat_ws("", acc.done, segment)
        return F.struct(
            redacted.alias("done"), F.greatest(acc.at, span.end).alias("at")
        )

    initial = F.struct(F.lit(""), F.lit(0)).cast("struct<done: string, at: long>")
    return F.aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc.done, F.substr(text, acc.at + 1)),
    )
