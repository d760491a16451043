"""Conversions between Arrow vector columns and NumPy matrices."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from foldwise.runtime import ship_package

# Vectors that fit in uint8 use only ``bytes``. Others also set ``doubles``, which takes precedence.
COMPACT_VECTOR = "struct<bytes:binary,doubles:array<double>>"


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Wrap a function as an Arrow UDF and ship the package to the executors."""
    ship_package(SparkSession.active())
    return F.arrow_udf(func, return_type)


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors or byte strings as matrix rows. Null elements become NaN."""
    if pa.types.is_struct(vectors.type):
        return _decode_compact_vectors(*vectors.flatten())
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        combined = pa.concat_arrays(pa.chunked_array(vectors).chunks)
        values = np.frombuffer(
            combined.buffers()[2], np.uint8, combined.total_values_length
        )
    else:
        values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to a binary column, which Spark transfers faster than arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def encode_compact_vectors(matrix: np.ndarray) -> pa.Array:
    """Losslessly encode each matrix row as a ``COMPACT_VECTOR``."""
    with np.errstate(invalid="ignore"):
        byte_matrix = matrix.astype(np.uint8)
    needs_doubles = (byte_matrix != matrix).any(axis=1)
    offsets = np.append(0, needs_doubles).cumsum(dtype=np.int32) * matrix.shape[1]
    doubles = pa.ListArray.from_arrays(offsets, matrix[needs_doubles].ravel())
    return pa.StructArray.from_arrays(
        [matrix_to_binary(byte_matrix), doubles], ["bytes", "doubles"]
    )


def _decode_compact_vectors(byte_vectors: pa.Array, doubles: pa.Array) -> np.ndarray:
    matrix = vectors_to_matrix(byte_vectors)
    double_indices = np.flatnonzero(pc.list_value_length(doubles).to_numpy())
    if len(double_indices):
        matrix = matrix.astype(float)
        matrix[double_indices] = vectors_to_matrix(doubles.take(double_indices))
    return matrix


def to_compact_vector(vector: str) -> Column:
    """Encode a vector column as ``COMPACT_VECTOR``, which tree models can train and predict on."""

    def convert(vectors: pa.Array) -> pa.Array:
        return encode_compact_vectors(vectors_to_matrix(vectors))

    return batch_udf(convert, COMPACT_VECTOR)(vector)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def row_products(matrix: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ other``. Unlike with BLAS, rounding does not depend on row position."""
    return np.einsum("ij,j...->i...", matrix, other)
