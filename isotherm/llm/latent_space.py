"""Latent semantic analysis of short passages: hashed TF-IDF, reduced by a distributed randomised SVD."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from isotherm.llm.documents import scratch_tables
from isotherm.llm.tasks import (
    Columns,
    map_slices,
    slice_by_bytes,
    sum_arrays,
    sum_by_partition,
)
from isotherm.llm.words import Words, normalise_texts, cumulative_offsets

PASSAGE_WORDS = 16

_PASSAGES_PER_CHUNK = 2048
_PASSAGES_PER_ROW = 32

# Each SVD task returns a full term matrix, so its input should be much larger than that: up to about 100 MB of text.
_ROWS_PER_TASK = 1 << 15


class Passages:
    """A batch of texts split into passages of `PASSAGE_WORDS` words, starting every `stride` words.

    The last passage is aligned to the end of its text. A shorter text becomes one passage, padded with the reserved
    term id 0.
    """

    def __init__(self, texts: pa.Array, num_terms: int, stride: int = PASSAGE_WORDS):
        self.words = Words(normalise_texts(texts))
        self.word_terms = (
            ((self.words.hashes >> 32) * np.uint64(num_terms - 1) >> 32) + 1
        ).astype(np.int32)
        last_starts = np.maximum(self.words.counts - PASSAGE_WORDS, 0)
        passage_counts = np.where(
            self.words.counts > 0, -(-last_starts // stride) + 1, 0
        )
        self.owners = np.repeat(np.arange(len(passage_counts)), passage_counts)
        index_in_text = (
            np.arange(len(self.owners))
            - cumulative_offsets(passage_counts)[self.owners]
        )
        self.starts = self.words.bounds[self.owners] + np.minimum(
            index_in_text * stride, last_starts[self.owners]
        )

    def slabs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield bounded chunks as (index of the first passage, term ids with one row per passage)."""
        for offset in range(0, len(self.starts), _PASSAGES_PER_CHUNK):
            chunk = slice(offset, offset + _PASSAGES_PER_CHUNK)
            positions = self.starts[chunk, None] + np.arange(PASSAGE_WORDS)
            in_bounds = positions < self.words.bounds[self.owners[chunk] + 1, None]
            yield offset, self.word_terms.take(positions, mode="clip") * in_bounds


def _sparse_dense_product(matrix: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    """Multiply the sparse passage-by-term count matrix by a dense matrix."""
    total = matrix.take(term_ids[:, 0], axis=0)
    for column in term_ids.T[1:]:
        total += matrix.take(column, axis=0)
    return total


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return (
        matrix
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-12)[:, None]
    )


@dataclass(frozen=True)
class LatentSpace:
    """The passage-level IDF and the latent vector of each hashed term. Each vector's norm is the term's IDF."""

    idf: np.ndarray
    term_vectors: np.ndarray

    @classmethod
    def of(cls, idf: np.ndarray, singular_vectors: np.ndarray) -> "LatentSpace":
        """Build the space from singular vectors, rescaling each term vector to its IDF.

        Truncation would otherwise shrink rare terms, which identify a passage best.
        """
        return cls(
            idf, (_normalise_rows(singular_vectors) * idf[:, None]).astype(np.float32)
        )

    def embed(self, term_ids: np.ndarray) -> np.ndarray:
        """Embed passages as unit vectors, so that dot products are cosine similarities."""
        return _normalise_rows(_sparse_dense_product(self.term_vectors, term_ids))


def compute_passage_idf(texts: DataFrame, num_terms: int) -> tuple[np.ndarray, int]:
    """Return the IDF of each hashed term over all passages, and the total passage count."""

    def count_terms(batch: pa.RecordBatch) -> np.ndarray:
        passages = Passages(batch["text"], num_terms)
        counts = np.zeros(num_terms)
        for _, chunk in passages.slabs():
            chunk.sort(axis=1)
            counts += np.bincount(
                chunk[np.diff(chunk, axis=1, prepend=0) != 0], minlength=num_terms
            )
        counts[0] = len(passages.starts)
        return counts

    # The padding term is counted as present in every passage and gets zero weight.
    counts = sum_arrays(texts, count_terms, (num_terms,))
    idf = np.log((counts[0] + 2) / (counts + 1))
    idf[0] = 0
    return idf, int(counts[0])


def _packed_dtype(num_terms: int) -> np.dtype:
    return np.dtype(
        [
            ("terms", np.min_scalar_type(num_terms), PASSAGE_WORDS),
            ("weight", np.float32),
        ]
    )


def _pack_passages(texts: DataFrame, num_terms: int) -> DataFrame:
    """Serialise each passage's term ids and its text's `weight` to binary, several passages per row."""

    def pack(batch: pa.RecordBatch) -> Iterator[Columns]:
        passages = Passages(batch["text"], num_terms)
        weights = batch["weight"].to_numpy()[passages.owners]
        for offset, chunk in passages.slabs():
            packed = np.empty(len(chunk), _packed_dtype(num_terms))
            packed["terms"], packed["weight"] = (
                chunk,
                weights[offset : offset + len(chunk)],
            )
            starts = range(0, len(chunk), _PASSAGES_PER_ROW)
            yield [
                [
                    packed[start : start + _PASSAGES_PER_ROW].tobytes()
                    for start in starts
                ]
            ]

    return map_slices(texts, pack, "packed binary")


def _unpack_chunks(
    rows: pa.Array, num_terms: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Deserialise packed passages into bounded chunks of (term ids with one column per passage, weights)."""
    passages = np.frombuffer(b"".join(rows.to_pylist()), _packed_dtype(num_terms))
    for offset in range(0, len(passages), _PASSAGES_PER_CHUNK):
        chunk = passages[offset : offset + _PASSAGES_PER_CHUNK]
        yield chunk["terms"].T.astype(np.intp, order="C"), chunk["weight"]


def _sum_projections(
    passages: DataFrame,
    idf: np.ndarray,
    basis: np.ndarray,
    accumulate: Callable[..., None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate packed passages in one pass, calling `accumulate(total, term_ids, projected, norms)` on each chunk.

    `projected` has one column per TF-IDF passage, holding its projection onto the basis. Dividing a passage by its
    entry in `norms` gives a row of the matrix A: a unit vector times the square root of its weight.
    """
    broadcast_basis = passages.sparkSession.sparkContext.broadcast(
        (basis * idf[:, None]).astype(np.float32)
    )

    def sum_slice(rows: pa.Array) -> np.ndarray:
        total = np.zeros(shape, np.float32)
        for term_ids, weights in _unpack_chunks(rows, len(idf)):
            term_freqs = (term_ids[:, None] == term_ids).sum(axis=0, dtype=np.uint8)
            norms = np.sqrt((term_freqs * idf[term_ids] ** 2).sum(axis=0) / weights)
            accumulate(
                total,
                term_ids,
                _sparse_dense_product(broadcast_basis.value, term_ids.T).T,
                norms,
            )
        return total

    def iter_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            sum_slice(batch["packed"][part])
            for batch in batches
            for part in slice_by_bytes(batch["packed"])
        )

    try:
        return sum_by_partition(passages, iter_partial_sums, shape)
    finally:
        broadcast_basis.destroy()


def _gram_product(
    passages: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis`, where A is the matrix of weighted TF-IDF passages."""

    def accumulate(
        total: np.ndarray,
        term_ids: np.ndarray,
        projected: np.ndarray,
        norms: np.ndarray,
    ) -> None:
        # Without the cast, the values keep the unpickled dtype of the broadcast, and `add.at` is ten times slower.
        for sums, values in zip(
            total, (projected / norms**2).astype(np.float32, order="C")
        ):
            np.add.at(sums, term_ids.ravel(), np.tile(values, PASSAGE_WORDS))

    return (
        _sum_projections(passages, idf, basis, accumulate, basis.shape[::-1]).T
        * idf[:, None]
    )


def _projected_gram(
    passages: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute the small Gram matrix of `A @ basis`, which needs no per-term aggregation."""

    def accumulate(
        total: np.ndarray, _: np.ndarray, projected: np.ndarray, norms: np.ndarray
    ) -> None:
        normalised = projected / norms
        total += normalised @ normalised.T

    return _sum_projections(
        passages, idf, basis, accumulate, (basis.shape[1],) * 2
    ).astype(float)


def _orthonormalise(matrix: np.ndarray) -> np.ndarray:
    """Compute an orthonormal basis for a tall matrix's columns from their small Gram matrix."""
    matrix = matrix.astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    is_nonzero = eigenvalues > 1e-10 * eigenvalues.max(initial=0)
    return matrix @ (eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]))


def randomised_svd(
    texts: DataFrame,
    idf: np.ndarray,
    rank: int,
    *,
    weight_column: str | None = None,
    oversampling: int = 8,
    power_steps: int = 1,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading singular values and right singular vectors of the passage matrix (Halko et al., 2011).

    The texts are read once and their passages materialized as term ids. Each step is one distributed pass over them.
    Only matrices of up to `len(idf)` by `rank + oversampling` are collected. Weights must be positive and act as
    frequency weights: a text with weight w counts w times.
    """
    spark = texts.sparkSession
    weight = col(weight_column) if weight_column else lit(1)
    weighted = texts.select("text", weight.cast("float").alias("weight"))
    basis = _orthonormalise(
        np.random.default_rng(seed).standard_normal((len(idf), rank + oversampling))
    )
    with scratch_tables(spark, "passages") as store:
        passages, cores = (
            store(_pack_passages(weighted, len(idf))),
            spark.sparkContext.defaultParallelism,
        )
        passages = passages.coalesce(
            cores * (passages.count() // (cores * _ROWS_PER_TASK) + 1)
        )
        for _ in range(power_steps):
            basis = _orthonormalise(_gram_product(passages, idf, basis))
        eigenvalues, eigenvectors = np.linalg.eigh(
            _projected_gram(passages, idf, basis)
        )
    top_indices = np.argsort(-eigenvalues)[:rank]
    return (
        np.sqrt(np.maximum(eigenvalues[top_indices], 0)),
        basis @ eigenvectors[:, top_indices],
    )
