"""SentencePiece encoding and decoding, with N-best segmentation over each full text.

If two adjacent bytes never occur together in a vocabulary piece, every segmentation has a boundary
between them. A text's lattice thus splits into a chain of small units, and each distinct unit is
scored once per batch. Only the N - 1 units with the smallest gap between their best and second-best
scores can differ among a text's N best paths, so the backward search covers only those units and
remains exact.
"""

from functools import partial
from itertools import islice, pairwise
from posixpath import split

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.arrays import batch_udf
from foldwise.files import HadoopDirectory
from foldwise.functions import ColumnOrName
from foldwise.llm.batches import (
    Columns,
    select_document_texts,
    to_list_array,
    map_batches,
)
from foldwise.llm.lattice import Lattice
from foldwise.llm.vocabulary import IMPOSSIBLE_SCORE, SCORE_SCALE, Vocabulary
from foldwise.llm.words import sizes_to_offsets, from_utf8_buffers, to_utf8_buffers

MAX_MODEL_BYTES = 64 << 20
_EDITS_TYPE = "array<struct<start: long, length: long, ids: array<int>>>"
_ENCODED_SCHEMA = (
    "doc_id long, text_sha256 string, n_tokens long, score double, ids array<int>, "
    f"alternatives array<struct<score: double, edits: {_EDITS_TYPE}>>, round_trip boolean"
)


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a model file from any Spark-accessible file system and broadcast its vocabulary."""
    directory, filename = split(path)
    model = HadoopDirectory(spark, directory or ".").read(filename)
    if len(model) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} has more than {MAX_MODEL_BYTES} bytes")
    return spark.sparkContext.broadcast(Vocabulary.of(model))


def _pretokenise(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no piece can span; return the units and per-text unit offsets."""
    data, offsets = to_utf8_buffers(
        pa.array(vocabulary.normalise(texts.to_pylist()), pa.large_string())
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.bound_pairs[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_buffers(data, boundaries), np.searchsorted(boundaries, offsets)


def _find_alternative_segmentations(
    lattice: Lattice, units: np.ndarray, token_offsets: np.ndarray, score: int, n: int
):
    """Return a text's ``n`` next-best segmentations as scores and edits to the best one."""
    score_gaps = lattice.regrets[units]
    candidates = (
        np.argpartition(score_gaps, n - 1)[:n]
        if n < len(units)
        else np.arange(len(units))
    )
    candidates = np.sort(candidates[score_gaps[candidates] < -IMPOSSIBLE_SCORE])
    if not len(candidates):
        return []
    (best_score, best_ids), *alternatives = islice(
        lattice.best_first(units[candidates]), n + 1
    )
    starts = token_offsets[candidates].tolist()

    def compute_edits(ids: list[list[int]]) -> list[tuple]:
        aligned = zip(starts, best_ids, ids, strict=True)
        return [(start, len(old), new) for start, old, new in aligned if new != old]

    return [
        ((score + alt_score - best_score) / SCORE_SCALE, compute_edits(ids))
        for alt_score, ids in alternatives
    ]


def _spell(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten()
    out_of_range = pc.or_(
        pc.less(ids, 0), pc.greater_equal(ids, len(vocabulary.surfaces))
    )
    surfaces = vocabulary.surfaces.take(
        pc.if_else(out_of_range, vocabulary.unknown, ids)
    ).fill_null(b"")
    grouped = to_list_array(
        sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()), surfaces
    )
    joined = pc.binary_join(grouped, b"").to_pylist()
    texts = [
        text.decode(errors="replace").removeprefix(vocabulary.prefix) for text in joined
    ]
    return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))


def _encode_batch(batch: pa.RecordBatch, vocabulary: Broadcast, n_best: int) -> Columns:
    unit_texts, doc_offsets = _pretokenise(batch["text"], vocabulary.value)
    encoded = unit_texts.dictionary_encode()
    lattice = Lattice(vocabulary.value, encoded.dictionary)
    units = encoded.indices.to_numpy()
    ids = lattice.ids.take(encoded.indices)
    token_offsets = ids.offsets.to_numpy()
    scores = np.diff(sizes_to_offsets(lattice.scores[units])[doc_offsets])
    alternatives = [
        _find_alternative_segmentations(
            lattice,
            units[start:end],
            token_offsets[start:end] - token_offsets[start],
            score,
            n_best - 1,
        )
        for (start, end), score in zip(
            pairwise(doc_offsets.tolist()), scores.tolist(), strict=True
        )
    ]
    best_ids = to_list_array(token_offsets[doc_offsets], ids.values)
    return {
        "n_tokens": np.diff(token_offsets[doc_offsets]),
        "score": scores / SCORE_SCALE,
        "ids": best_ids,
        "alternatives": alternatives,
        # Decoding in a separate step would double the number of Python workers per task.
        "round_trip": pc.equal(_spell(best_ids, vocabulary.value), batch["text"]),
    }


def encode(docs: DataFrame, vocabulary: Broadcast, n_best: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_sha256``, and the best ``ids``, ``n_tokens`` and ``score`` per row.

    A segmentation's score is the sum of its pieces' log probabilities, so with a BPE model the best
    one may differ from the result of applying its merges. ``alternatives`` holds up to
    ``n_best - 1`` next-best segmentations as edits to ``ids``; ``explode_segmentations`` expands
    them. Ties are broken in favour of the segmentation whose later pieces are shorter.
    ``round_trip`` indicates whether decoding ``ids`` reproduces the text.

    Rows are encoded independently, so document ids may be null or duplicated. A null or empty text
    has no tokens, and empty input gives an empty result.
    Other columns are ignored. Very long texts are encoded in full, so memory grows with length.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    texts = select_document_texts(docs).withColumn("text_sha256", F.sha2("text", 256))
    return map_batches(
        texts,
        partial(_encode_batch, vocabulary=vocabulary, n_best=n_best),
        _ENCODED_SCHEMA,
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Return one row per segmentation: ``doc_id``, 0-based ``rank``, ``score`` and full ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit.start + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit.start), edit.ids, suffix)

    best_path = F.struct("score", F.array().cast(_EDITS_TYPE).alias("edits"))
    ranked_paths = F.posexplode(F.array_prepend("alternatives", best_path)).alias(
        "rank", "path"
    )
    edited_ids = F.aggregate(F.reverse("path.edits"), "ids", apply_edit)
    return encoded.select("doc_id", "ids", ranked_paths).select(
        "doc_id", "rank", "path.score", edited_ids.alias("ids")
    )


def decode(ids: ColumnOrName, vocabulary: Broadcast) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Null ids and control pieces are skipped. Unknown pieces, out-of-range ids and invalid UTF-8
    bytes become the replacement character.
    """
    return batch_udf(lambda id_lists: _spell(id_lists, vocabulary.value), "string")(ids)
