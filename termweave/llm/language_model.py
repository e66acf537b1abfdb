"""Score texts with a causal self-attention model trained on the whole corpus.

The model uses a two-level hierarchical softmax. The network in ``attention`` predicts the next
subword's class, and corpus counts give the subword's probability within that class. Frequent
subwords get their own classes, so little accuracy is lost, and each token costs tens of
exponentials instead of tens of thousands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct, when

from termweave.llm.attention import (
    Adam,
    ForwardPass,
    Weights,
    WindowBatch,
    flatten_weights,
    init_weights,
    unflatten_weights,
    iter_window_batches,
)
from termweave.llm.ragged import RaggedArray
from termweave.llm.subwords import BroadcastTokenizer
from termweave.llm.tasks import (
    Columns,
    chunks,
    map_batches,
    map_column,
    quote_identifiers,
    shared,
    exclude_column_names,
)
from termweave.scaling import checkpoint, scratch_table

# One learning rate per phase. The single epoch is split into phases covering 1/64, 3/64, 12/64 and
# 48/64 of the texts. Early phases are short so that tasks sync their weights before they diverge.
_LEARNING_RATES = (0.02, 0.015, 0.008, 0.004)
_TOKENS_PER_STEP = 2048
_TOKENS_PER_SCORING_BATCH = 3072
_MIN_TOKENS_PER_TASK = 2**20
# Additive smoothing, so that unseen subwords have a non-zero probability.
_PSEUDO_COUNT = 0.05


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. The defaults train at about a million tokens per second per core."""

    width: int = 8
    n_classes: int = 32
    window: int = 16
    overlap: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.window:
            raise ValueError("the overlap must be shorter than the window")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its last token id, just past the tokenizer's vocabulary, is end-of-text."""

    shape: ModelConfig
    weights: Weights
    token_class: np.ndarray
    share_of_class: np.ndarray

    def log10_probabilities(self, tokens: RaggedArray) -> np.ndarray:
        """Sum the log10 token probabilities of each row, including its end-of-text token."""
        totals = tokens.with_values(
            np.log10(self.share_of_class).take(tokens.values)
        ).sums()
        for batch in self._windows(tokens, self.shape.overlap):
            forward = ForwardPass(self.weights, batch.inputs)
            class_probs = forward.probabilities(self._classes(batch.targets))
            np.add.at(
                totals,
                batch.row,
                (np.log10(class_probs) * batch.scored).sum(1, dtype=float),
            )
        return totals

    def learn(
        self, tokens: RaggedArray, optimiser: Adam, learning_rate: float, seed: int
    ) -> None:
        """Train the optimiser's weights for one pass over ``tokens``, in shuffled order."""
        for batch in self._windows(tokens, 0, np.random.default_rng(seed)):
            forward = ForwardPass(optimiser.weights, batch.inputs)
            optimiser.step(
                *forward.gradients(self._classes(batch.targets), batch.scored),
                learning_rate,
            )

    def _classes(self, tokens: np.ndarray) -> np.ndarray:
        return self.token_class.take(tokens)

    def _windows(
        self,
        tokens: RaggedArray,
        overlap: int,
        shuffle_rng: np.random.Generator | None = None,
    ) -> Iterator[WindowBatch]:
        # Force an odd count, or all rows of an activation would compete for the same cache lines.
        n_windows = (
            _TOKENS_PER_STEP if shuffle_rng else _TOKENS_PER_SCORING_BATCH
        ) // self.shape.window | 1
        return iter_window_batches(
            tokens, self.shape.window, overlap, n_windows, shuffle_rng
        )


def train_and_score(
    docs: DataFrame,
    tokenizer_path: str,
    is_training: Column,
    keep: Sequence[str] = ("doc_id",),
    config: ModelConfig = ModelConfig(),
    seed: int = 0,
) -> tuple[LanguageModel, DataFrame]:
    """Train on every token of the ``is_training`` rows, then score all rows as in ``score_texts``.

    Texts are tokenized once for both steps. In each phase, every task starts from the shared
    weights and trains on its own partition. The updates are then averaged, so scores depend
    slightly on the partitioning. With no training rows, token probabilities are roughly uniform.
    All ids of a text are held in memory at once, but its windows are processed in bounded batches.
    """
    subwords = BroadcastTokenizer.load(docs.sparkSession, tokenizer_path)
    with _materialize_tokens(
        docs, subwords, is_training, exclude_column_names(keep, ["score"])
    ) as tokens_df:
        train_df = tokens_df.where("phase >= 0")
        model = _init_model(subwords.count_ids(train_df), config, seed)
        for phase, n_tokens in sorted(
            train_df.groupBy("phase").sum("n_tokens").collect()
        ):
            phase_df = tokens_df.where(f"phase = {phase}").select("tokens")
            model = _train_phase(
                model, phase_df, n_tokens, subwords.dtype, _LEARNING_RATES[phase], seed
            )
        to_token_ids = partial(RaggedArray.of_binary, dtype=subwords.dtype)
        scores_df = checkpoint(
            _score_rows(tokens_df, "tokens", to_token_ids, model, ["kept"])
        )
    return model, scores_df.select("kept.*", "score")


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``score``, the log10 probability of each whole text.

    Windows overlap to provide context, but each token is scored only once. Null or empty text is
    scored as just the end-of-text token. Rows are independent, so null ids and duplicates pass
    through. Other columns are ignored, and empty input gives empty output.
    """
    subwords = BroadcastTokenizer.load(docs.sparkSession, tokenizer_path)

    def to_token_ids(texts: pa.Array) -> RaggedArray:
        return subwords.encoder().encode(texts, subwords.n_ids)

    return _score_rows(docs, "text", to_token_ids, model, keep)


def _score_rows(
    df: DataFrame,
    input_col: str,
    to_token_ids: Callable[[pa.Array], RaggedArray],
    model: LanguageModel,
    keep: Sequence[str],
) -> DataFrame:
    get_model = shared(df.sparkSession, model)

    def score_batch(values: pa.Array) -> Columns:
        return [get_model().log10_probabilities(to_token_ids(values))]

    return map_column(df, input_col, score_batch, "score double", keep)


def _materialize_tokens(
    docs: DataFrame,
    subwords: BroadcastTokenizer,
    is_training: Column,
    keep: Sequence[str],
) -> AbstractContextManager[DataFrame]:
    """Write token ids to a scratch table partitioned by ``phase`` (-1 for non-training rows)."""
    bucket_expr = f"pmod(xxhash64(text), {4 ** (len(_LEARNING_RATES) - 1)})"
    phase = expr(f"int(length(bin(2 * {bucket_expr})) div 2)")
    input_df = docs.select(
        struct(*quote_identifiers(keep)).alias("kept"),
        when(is_training, phase).otherwise(-1).alias("phase"),
        "text",
    )
    return scratch_table(
        subwords.tokenize(input_df, subwords.n_ids, ["kept", "phase"]), "phase"
    )


def _init_model(counts: np.ndarray, config: ModelConfig, seed: int) -> LanguageModel:
    """Initialize a model, binning tokens into classes by descending frequency.

    Each class takes an equal share of the probability mass left by the earlier classes.
    """
    token_probs = (counts + _PSEUDO_COUNT) / (counts + _PSEUDO_COUNT).sum()
    ids_by_frequency = np.argsort(-token_probs, kind="stable")
    cumulative_probs = np.concatenate([[0], np.cumsum(token_probs[ids_by_frequency])])
    token_class = np.zeros(len(counts), np.int64)
    class_start = 0
    for n_remaining in range(config.n_classes, 1, -1):
        class_start = np.searchsorted(
            cumulative_probs,
            cumulative_probs[class_start]
            + (1 - cumulative_probs[class_start]) / n_remaining,
        )
        class_start = min(class_start, len(counts))
        token_class[ids_by_frequency[class_start:]] += 1
    class_probs = np.bincount(token_class, token_probs)
    weights = init_weights(len(counts), class_probs, config.width, config.window, seed)
    return LanguageModel(
        config, weights, token_class, token_probs / class_probs[token_class]
    )


def _train_phase(
    model: LanguageModel,
    tokens_df: DataFrame,
    n_tokens: int,
    dtype: np.dtype,
    learning_rate: float,
    seed: int,
) -> LanguageModel:
    """Train one phase and average the per-task weight deltas, weighted by token count.

    The deltas are aggregated in Spark, so the driver collects only one model's worth of values.
    """
    get_model = shared(tokens_df.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        initial_model = get_model()
        optimiser, n_seen = Adam(initial_model.weights), 0
        for chunk in chunks(batches, "tokens"):
            tokens = RaggedArray.of_binary(chunk["tokens"], dtype)
            initial_model.learn(tokens, optimiser, learning_rate, seed + n_seen)
            n_seen += len(tokens.values)
        delta = (optimiser.flat - flatten_weights(initial_model.weights)) * (
            n_seen / n_tokens
        )
        yield np.flatnonzero(delta), delta[delta != 0]

    coalesced_df = tokens_df.coalesce(max(1, n_tokens // _MIN_TOKENS_PER_TASK))
    deltas_df = map_batches(coalesced_df, train_partition, "place long, change double")
    total_deltas = (
        deltas_df.groupBy("place").agg(expr("sum(change) AS change")).toArrow()
    )
    flat_weights = flatten_weights(model.weights)
    flat_weights[total_deltas["place"].to_numpy()] += total_deltas["change"].to_numpy()
    return replace(model, weights=unflatten_weights(flat_weights, model.weights))
