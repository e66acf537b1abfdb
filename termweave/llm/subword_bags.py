"""A bag-of-subwords text classifier, based on Joulin et al. (2017) and Bojanowski et al. (2017).

A word is represented by its own embedding and those of its character n-grams, all in one hashed
table. A text is the average of its words, and a linear softmax layer on that average predicts the
class. A misspelt word shares most n-grams with the correct one, so it gets a similar embedding even
if it never appeared in training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termweave.llm.ragged import RaggedArray, ragged_arange
from termweave.llm.segments import Segments, is_between, is_whitespace, lowercase_masked
from termweave.llm.tasks import CHUNK_BYTES, iter_bounded_slices

_NGRAM_LENGTHS = (3, 4, 5, 6, 8)
# Word delimiters. Other punctuation, as in "id!ot" or "sc*m", is kept and affects only some n-grams.
_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:?"()[]'))
# The 64-bit golden ratio constant, used as a multiplier for bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_STEP = 2**16
# Zero vectors averaged into every text as smoothing, so a single word cannot dominate a short text.
_NEUTRAL_WORDS = 16
# G-test critical values for subword-class dependence at the 1% and 0.01% significance levels.
_LEAST_EVIDENCE, _SURE_EVIDENCE = 6.63, 15.1
_EMBEDDING_RATE = 0.3
_OUTPUT_RATE = 0.03
_BIAS_RATE = 0.1


@dataclass(frozen=True)
class SubwordClassifier:
    """A softmax classifier with ``embeddings`` for selected hash ``buckets``; all others are zero."""

    bucket_bits: int
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        population_counts: np.ndarray,
        dimensions: int = 16,
        n_steps: int = 80,
        bucket_bits: int = 21,
        seed: int = 0,
    ) -> SubwordClassifier:
        """Jointly train the embeddings and softmax layer with full-batch Adam on the log loss.

        ``population_counts`` holds the per-class row counts of the data the texts were sampled
        from, and sets the prior. With examples of fewer than two classes, only the prior is learned.
        """
        class_counts = np.bincount(labels, minlength=len(population_counts))
        bags = SubwordBags.of(texts, bucket_bits)
        buckets, rates = _learning_rates(
            bags.document_counts(labels, len(class_counts)), class_counts
        )
        normal = np.random.default_rng(seed).normal
        model = cls(
            bucket_bits,
            buckets,
            embeddings=normal(0, 0.01, (len(buckets), dimensions)),
            output=normal(0, 1 / dimensions, (dimensions, len(class_counts))),
            bias=np.log(class_counts + 0.5),
        )
        if len(buckets):
            model._descend(
                bags.restricted(buckets),
                np.eye(len(class_counts))[labels],
                rates,
                n_steps,
            )
        model.bias[:] += np.log((population_counts + 0.5) / (class_counts + 0.5))
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict probabilities, one row per text and one column per class; null counts as empty."""
        return self._softmax(
            SubwordBags.of(texts, self.bucket_bits).restricted(self.buckets)
        )

    def _softmax(self, bags: SubwordBags) -> np.ndarray:
        # Averaging is linear, so it can be applied after the output layer, where it is cheaper.
        logits = bags.average(self.embeddings @ self.output) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _descend(
        self, bags: SubwordBags, targets: np.ndarray, rates: np.ndarray, n_steps: int
    ) -> None:
        weights = self.embeddings, self.output, self.bias
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            logit_grads = (self._softmax(bags) - targets) / len(targets)
            bucket_grads = bags.spread(logit_grads)
            grads = (
                bucket_grads @ self.output.T,
                self.embeddings.T @ bucket_grads,
                logit_grads.sum(axis=0),
            )
            for i, rate in enumerate(
                [_EMBEDDING_RATE * rates[:, None], _OUTPUT_RATE, _BIAS_RATE]
            ):
                first_moments[i] += (
                    (grads[i] - first_moments[i]) * 0.2 / (1 - 0.8**step)
                )
                second_moments[i] += (
                    (grads[i] ** 2 - second_moments[i]) * 0.1 / (1 - 0.9**step)
                )
                decayed_rate = rate * min(1, 2 - 2 * step / n_steps)
                weights[i][:] -= (
                    decayed_rate
                    * first_moments[i]
                    / (np.sqrt(second_moments[i]) + 1e-12)
                )


@dataclass(frozen=True)
class AveragingMatrix:
    """A sparse matrix whose row i sums input rows ``members[i]`` and divides by ``divisors[i]``."""

    members: RaggedArray
    divisors: np.ndarray
    n_columns: int

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        sums = [
            self.members.with_values(column[self.members.values]).sums()
            for column in matrix.T
        ]
        return np.stack(sums, axis=1) / self.divisors[:, None]

    def apply_transposed(self, matrix: np.ndarray) -> np.ndarray:
        column_weights = (
            np.repeat(column / self.divisors, self.members.lengths)
            for column in matrix.T
        )
        sums = [
            np.bincount(self.members.values, weights, self.n_columns)
            for weights in column_weights
        ]
        return np.stack(sums, axis=1)

    def restricted(self, columns: np.ndarray) -> AveragingMatrix:
        """Select and reindex ``columns``. Divisors are kept, so omitted input rows count as zero."""
        index_map = np.full(self.n_columns, -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        members = index_map[self.members.values]
        keep_indices = np.flatnonzero(members >= 0)
        offsets = np.searchsorted(keep_indices, self.members.offsets)
        return AveragingMatrix(
            RaggedArray(members[keep_indices], offsets), self.divisors, len(columns)
        )


@dataclass(frozen=True)
class SubwordBags:
    """Represents texts as averages of words, and distinct words as averages of hashed subwords."""

    texts: AveragingMatrix
    words: AveragingMatrix

    @classmethod
    def of(cls, texts: pa.Array, bucket_bits: int) -> SubwordBags:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        parts = [
            _words(texts[a:b]) for a, b in iter_bounded_slices(sizes, CHUNK_BYTES)
        ] or [_words(texts)]
        encoded = [
            pa.DictionaryArray.from_arrays(part.codes.values, part.distinct)
            for part in parts
        ]
        words = pa.chunked_array(encoded).combine_chunks()
        lengths = np.concatenate([part.codes.lengths for part in parts])
        codes = RaggedArray.of_lengths(words.indices.to_numpy(), lengths)
        subwords = _hash_subwords(words.dictionary, bucket_bits)
        return cls(
            AveragingMatrix(codes, lengths + _NEUTRAL_WORDS, len(subwords)),
            AveragingMatrix(subwords, subwords.lengths, 2**bucket_bits),
        )

    def restricted(self, buckets: np.ndarray) -> SubwordBags:
        """Reindex the bags for an embedding table that contains only ``buckets``."""
        words = self.words.restricted(buckets)
        keep_indices = np.flatnonzero(words.members.lengths)
        members = RaggedArray.of_lengths(
            words.members.values, words.members.lengths[keep_indices]
        )
        words = AveragingMatrix(members, words.divisors[keep_indices], len(buckets))
        return SubwordBags(self.texts.restricted(keep_indices), words)

    def average(self, bucket_vectors: np.ndarray) -> np.ndarray:
        """Average the per-bucket vectors into one vector per text."""
        return self.texts.apply(self.words.apply(bucket_vectors))

    def spread(self, text_grads: np.ndarray) -> np.ndarray:
        """Backpropagate per-text gradients to the buckets, using the transpose of ``average``."""
        return self.words.apply_transposed(self.texts.apply_transposed(text_grads))

    def document_counts(self, labels: np.ndarray, n_classes: int) -> np.ndarray:
        """Return the document frequency of each bucket, indexed by class and bucket."""
        counts = np.zeros((n_classes, self.words.n_columns), np.int32)
        subwords = self.words.members.to_binary()
        for codes, label in zip(self.texts.members, labels):
            counts[
                label,
                RaggedArray.of_binary(subwords.take(np.unique(codes)), np.int32).values,
            ] += 1
        return counts


def _learning_rates(
    doc_counts: np.ndarray, class_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the buckets to embed with a G-test, and return them with their learning rates.

    Only a few words in hundreds determine the class, while rare subwords are enough to overfit any
    sample. So the rate grows with the strength and significance of a subword's class association.
    """
    buckets = np.flatnonzero(doc_counts.sum(axis=0) > 1)
    doc_counts = doc_counts[class_counts > 0][:, buckets]
    class_fractions = class_counts[class_counts > 0, None] / class_counts.sum()
    expected = class_fractions * doc_counts.sum(axis=0)
    g_statistic = 2 * (doc_counts * np.log(np.maximum(doc_counts, 1) / expected)).sum(
        axis=0
    )
    log_lifts = np.log(
        (doc_counts + 2 * class_fractions) / (expected + 2 * class_fractions)
    )
    effect_size = log_lifts.max(axis=0, initial=0) - log_lifts.min(axis=0, initial=0)
    rates = effect_size / (1 + (_SURE_EVIDENCE / np.maximum(g_statistic, 1)) ** 4)
    return (
        buckets[g_statistic >= _LEAST_EVIDENCE],
        rates[g_statistic >= _LEAST_EVIDENCE],
    )


def _words(texts: pa.Array) -> Segments:
    raw = RaggedArray.of_binary(texts)
    data = lowercase_masked(raw.values, is_between(raw.values, "A", "Z"))
    is_delimiter = is_whitespace(data) | _PUNCTUATION.take(data)
    return Segments.cut(raw.with_values(data), np.zeros(len(data), bool), is_delimiter)


def _hash_subwords(words: pa.Array, bucket_bits: int) -> RaggedArray:
    """Hash each word and its character n-grams into buckets, with a space padding both ends."""
    buckets = [np.empty(0, np.int32)]
    lengths = [np.empty(0, np.int64)]
    for start, stop in iter_bounded_slices(
        pc.binary_length(words).to_numpy(), _BYTES_PER_STEP
    ):
        padded = b" " + b"  ".join(words[start:stop].to_pylist()) + b" "
        code_points = np.frombuffer(
            padded.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
        )
        word_starts = np.flatnonzero(code_points == ord(" "))[::2]
        positions = ragged_arange(np.diff(word_starts, append=len(code_points)))
        n_remaining = np.repeat(positions.lengths, positions.lengths) - positions.values
        code_points = code_points.astype(np.uint64)
        hashes = np.zeros((len(code_points), 1 + len(_NGRAM_LENGTHS)), np.uint64)
        positional_hashes = _mix_hash(
            code_points << 32 | positions.values.view(np.uint64)
        )
        hashes[word_starts, 0] = positions.with_values(positional_hashes).sums()
        ngram_hashes = code_points
        for length in range(2, max(_NGRAM_LENGTHS) + 1):
            ngram_hashes = ngram_hashes * _HASH_MULTIPLIER + np.roll(
                code_points, 1 - length
            )
            if length in _NGRAM_LENGTHS:
                hashes[:, 1 + _NGRAM_LENGTHS.index(length)] = ngram_hashes
        is_valid = np.stack(
            [positions.values == 0, *(n_remaining >= n for n in _NGRAM_LENGTHS)], axis=1
        )
        valid_indices = np.flatnonzero(is_valid)
        buckets.append(
            (_mix_hash(hashes.take(valid_indices)) >> 64 - bucket_bits).astype(np.int32)
        )
        lengths.append(
            np.diff(np.searchsorted(valid_indices, positions.offsets * hashes.shape[1]))
        )
    return RaggedArray.of_lengths(np.concatenate(buckets), np.concatenate(lengths))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ values >> 32) * _HASH_MULTIPLIER
