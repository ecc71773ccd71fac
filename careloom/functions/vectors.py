"""Vector utilities: validation of stored embeddings, and model-free embeddings using feature hashing."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_size, arrow_udf, lit

from careloom.functions.expressions import ColumnOrName


def squared_norm(vector: ColumnOrName) -> Column:
    """Return the squared L2 norm in double precision; null if the vector or any element is null."""
    return aggregate(
        vector, lit(0.0), lambda acc, value: acc + value.cast("double") * value
    )


def is_valid_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Check whether a vector has exactly ``dimensions`` finite values that are not all zero."""
    float_info = np.finfo(np.float64)
    has_valid_norm = squared_norm(vector).between(
        float(float_info.tiny), float(float_info.max)
    )
    return (array_size(vector) == dimensions) & has_valid_norm


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray, null_mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array, with nulls where ``null_mask`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if null_mask is None else pa.array(null_mask)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def hashed_embedding(terms: ColumnOrName, dimensions: int = 64) -> Column:
    """Embed a token array as ``struct<norm, embedding>`` using signed feature hashing (Weinberger et al., 2009).

    The first four bytes of a token's MD5 determine its bucket and sign. ``embedding`` is L2-normalized, or null
    if the norm is zero. An Arrow UDF is used so that each distinct token is hashed only once per batch.
    """

    def embed(term_lists: pa.Array) -> pa.Array:
        encoded = term_lists.flatten().dictionary_encode()
        digests = (
            hashlib.md5(term.encode(), usedforsecurity=False)
            for term in encoded.dictionary.to_pylist()
        )
        hashes = np.frombuffer(
            b"".join(digest.digest()[:4] for digest in digests), ">u4"
        ).astype(np.int64)
        quotients, buckets = np.divmod(hashes, dimensions)
        term_ids = encoded.indices.to_numpy()
        row_indices = np.repeat(
            np.arange(len(term_lists)),
            term_lists.value_lengths().fill_null(0).to_numpy(),
        )
        flat_indices = row_indices * dimensions + buckets[term_ids]
        sums = np.bincount(
            flat_indices,
            (1.0 - 2.0 * (quotients % 2))[term_ids],
            len(term_lists) * dimensions,
        )
        sums = sums.reshape(len(term_lists), dimensions)
        norms = np.linalg.norm(sums, axis=1)
        return pa.StructArray.from_arrays(
            [norms, as_vectors(normalize_rows(sums), norms == 0)], ["norm", "embedding"]
        )

    return arrow_udf(embed, "norm double, embedding array<double>")(terms)
