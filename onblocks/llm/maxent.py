"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

The softmax is factored: P(word | history) = P(class | history) * P(cell | class, history) * P(word | cell). The most
frequent words each get a dedicated cell. The rest are bucketed into shared cells by prefix and weighted by their exact
counts. Both softmaxes add hashed n-gram and skip-gram features to the unigram log-probabilities, so the untrained model
is the smoothed unigram model, and the trained one is a distribution over the same vocabulary plus one unknown word.
The cell count and weight table scale with the training data, with the table capped by the broadcast size limit.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    inline,
    lit,
    posexplode,
)

from onblocks.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    lengths_to_offsets,
    iter_chunk_ranges,
    hash_words,
    mix64,
    concat_ranges,
    find_run_offsets,
    count_values,
)
from onblocks.llm.corpus import materialize, releasing_shuffles, text_bytes
from onblocks.llm.packs import PACK_BYTES, Pack, PackedCorpus, merge_partial_counts

SMOOTHING = 0.1

# Minimum and maximum softmax width. The width is both the number of classes and the number of cells per class.
WIDTH, MAX_WIDTH = 32, 128
# The low byte of a token's key is its prefix hash, which selects its shared cell.
_SHARED_CELLS = 256
_END_OF_TEXT = np.uint64(0)

# (input kind, token lags) for each feature: word bigram, word trigram, cell bigram and cell skip-gram.
FEATURES = (("word", (1,)), ("word", (1, 2)), ("cell", (1,)), ("cell", (2,)))

_BATCH_TOKENS = 2048
# Batches are processed in blocks of this size, which fit in the CPU cache regardless of model width.
_BLOCK_BYTES = 96 * 2**10
_CACHE_LINE_BYTES = 64
_SHORT_RUN = 4
_SHUFFLE_BUFFER_BYTES = 2**20
# A training task needs enough text to justify the cost of its update, but too much makes a retry slow.
_MIN_LEARNER_BYTES, _MAX_LEARNER_BYTES = 4 * 2**20, 512 * 2**20
_WEIGHT_SLICES = 256
_TOKENS_PER_ROW = 512

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class TrainingConfig:
    """Weight table size limits and training hyperparameters.

    The table starts at 2**`table_bits` rows and doubles with the training token count as long as its broadcast fits in
    `max_weight_bytes`. Weights are averaged across tasks `rounds` times during a single epoch.
    """

    table_bits: int = 17
    rounds: int = 3
    learning_rate: float = 0.3
    max_weight_bytes: int = 128 * 2**20

    def first_weights(self, n_tokens: int, width: int) -> np.ndarray:
        """Return a zero-initialized weight table sized for `n_tokens` training tokens."""
        n_rows = 2**self.table_bits
        row_bytes = width * np.dtype(np.float16).itemsize
        while (
            n_rows * _TOKENS_PER_ROW < n_tokens
            and 2 * n_rows * row_bytes <= self.max_weight_bytes
        ):
            n_rows *= 2
        return np.zeros((n_rows, width), np.float16)


@dataclass(frozen=True)
class Vocabulary:
    """A bounded-size summary of the corpus-wide word counts. The full counts stay on the cluster."""

    frequent: np.ndarray
    cell_mass: np.ndarray
    n_tokens: int

    @property
    def width(self) -> int:
        """The number of classes, which is also the number of cells per class."""
        return math.isqrt(len(self.cell_mass))

    @property
    def first_shared(self) -> int:
        """The index of the first shared cell, which also holds the unknown word."""
        return len(self.cell_mass) - _SHARED_CELLS

    def cells(self, tokens: np.ndarray) -> np.ndarray:
        """Return the cell index of each token."""
        rank = (
            pc.index_in(tokens, value_set=pa.array(self.frequent))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(rank >= 0, rank, self.first_shared + _spelling_bucket(tokens))


class Model:
    """A task-local copy of the weights, used to train on and score sparse token batches.

    Each token involves two softmax predictions ("choices"): its class, and its cell within that class. Each choice
    looks up one weight row per feature.
    """

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray):
        self.weights = _allocate_aligned_rows(*weights.shape)
        self.weights[:] = weights
        self._shift = np.uint64(65 - len(weights).bit_length())
        self._width = vocabulary.width
        self._row = np.dtype((np.void, 4 * vocabulary.width))
        mass = vocabulary.cell_mass.reshape(vocabulary.width, -1) + 1e-30
        # Row 0 is the prior over classes, followed by one prior over cells for each class.
        priors = np.vstack(
            [mass.sum(axis=1) / mass.sum(), mass / mass.sum(axis=1, keepdims=True)]
        )
        self._priors = np.log(priors).astype(np.float32)
        self._block = _BLOCK_BYTES // self._row.itemsize
        # Reusable scratch buffers. `take` only avoids an intermediate copy when given a mode such as "clip".
        self._sums, self._read = (
            _allocate_aligned_rows(len(FEATURES) * self._block, self._width)
            for _ in range(2)
        )
        self._gradient = _allocate_aligned_rows(0, self._width)

    def log_probabilities(self, features: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return log10 P(cell | history) for each token in a batch."""
        rows, prior_ids, targets = self._choices(features, cells)
        target_odds, totals = np.empty((2, len(prior_ids)), np.float32)
        for block in _iter_slices(0, len(prior_ids), self._block):
            odds, totals[block] = self._odds(rows[:, block], prior_ids[block])
            target_odds[block] = odds.take(targets[block] - block.start * self._width)
        return np.log10(
            (target_odds / totals).reshape(2, -1).prod(axis=0, dtype=np.float64)
        )

    def learn(
        self,
        features: np.ndarray,
        cells: np.ndarray,
        visits: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Take one gradient step on a batch. As in AdaGrad, a row's step size decays with its count in `visits`.

        Most rows are read by only one choice and are updated immediately, while still in the CPU cache. The rest are
        updated at the end of the batch, so that every gradient is computed from the weights before the step.
        """
        rows, prior_ids, targets = self._choices(features, cells)
        lookups = _WeightLookups(rows, visits, learning_rate)
        if len(self._gradient) < len(prior_ids):
            self._gradient = _allocate_aligned_rows(len(prior_ids), self._width)
        gradient = self._gradient
        for block, single_use_rows, choices, step_sizes in lookups.lone(self._block):
            odds, totals = self._odds(rows[:, block], prior_ids[block])
            np.divide(odds, totals[:, None], out=gradient[block])
            gradient.ravel()[targets[block]] -= 1
            change = gradient.take(choices, 0, self._sums[: len(choices)], "clip")
            change *= step_sizes[:, None]
            self._move(single_use_rows, change)
        for shared_rows, change in lookups.shared(gradient, len(self._read)):
            self._move(shared_rows, change)

    def _choices(
        self, features: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each choice's weight rows, prior index and flat target index. Class choices come first."""
        classes = cells // self._width
        hashes = np.concatenate(
            [features, features + (classes + 1).astype(np.uint64) * GOLDEN_GAMMA],
            axis=1,
        )
        hashes >>= self._shift
        prior_ids = np.concatenate([np.zeros(len(cells), np.int64), classes + 1])
        targets = np.concatenate([classes, cells - classes * self._width])
        return (
            hashes.view(np.int64),
            prior_ids,
            targets + np.arange(len(targets)) * self._width,
        )

    def _odds(
        self, rows: np.ndarray, prior_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unnormalized probabilities and softmax denominator for each choice in a block."""
        odds = self.weights.take(rows[0], 0, self._sums[: len(prior_ids)], "clip")
        buffer = self._read[: len(prior_ids)]
        for feature_rows in rows[1:]:
            odds += self.weights.take(feature_rows, 0, buffer, "clip")
        odds += self._priors.take(prior_ids, 0, buffer, "clip")
        np.exp(odds.clip(-50, 30, out=odds), out=odds)
        return odds, np.einsum("ij->i", odds)

    def _move(self, rows: np.ndarray, change: np.ndarray) -> None:
        change += self.weights.take(rows, 0, self._read[: len(rows)], "clip")
        self.weights.view(self._row).put(rows, change.view(self._row))


class _WeightLookups:
    """A batch's weight lookups grouped by row and softmax, with a step size per group. Increments `visits` in place."""

    def __init__(self, rows: np.ndarray, visits: np.ndarray, learning_rate: float):
        self._n_choices = rows.shape[1]
        rows, self._choices = _sort_pairs(rows, np.arange(self._n_choices))
        offsets = find_run_offsets(rows, self._choices < self._n_choices // 2)
        self._rows = rows.take(offsets[:-1])
        self._starts = offsets[:-1]
        self._uses = offsets[1:] - offsets[:-1]
        # If both softmaxes read a row, count the class softmax's visits first, then the cell softmax's.
        is_repeat = np.concatenate(
            [[False], self._rows[1:] == self._rows[:-1], [False]]
        )
        self._again, self._lone = is_repeat[:-1], (self._uses == 1) & ~(
            is_repeat[:-1] | is_repeat[1:]
        )
        total_visits = visits.take(self._rows) + self._uses
        total_visits[self._again] += self._uses[is_repeat[1:]]
        np.add.at(visits, self._rows, self._uses)
        # The second term prevents overshooting when one row dominates the batch.
        self._steps = (
            -1 / (np.sqrt(total_visits) / learning_rate + self._uses)
        ).astype(np.float32)

    def lone(
        self, size: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block of `size` choices with its single-use rows, their choice indices and their step sizes."""
        runs = np.flatnonzero(self._lone)
        choices, runs = _sort_pairs(self._choices.take(self._starts.take(runs)), runs)
        rows = self._rows.take(runs)
        step_sizes = self._steps.take(runs)
        offsets = choices.searchsorted(
            np.arange(0, self._n_choices + size, size)
        ).tolist()
        for block, (start, stop) in zip(
            _iter_slices(0, self._n_choices, size), pairwise(offsets)
        ):
            yield block, rows[start:stop], choices[start:stop], step_sizes[start:stop]

    def shared(
        self, gradient: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the rows read more than once and their updates, at most `size` distinct rows at a time."""
        for runs in (
            np.flatnonzero(~(self._lone | self._again)),
            np.flatnonzero(self._again),
        ):
            run_lengths, runs = _sort_pairs(self._uses.take(runs), runs)
            for block in _iter_slices(0, len(runs), size):
                choices = self._choices.take(
                    concat_ranges(self._starts.take(runs[block]), run_lengths[block])
                )
                change = _sum_gradients_by_run(
                    gradient, choices, run_lengths[block], size // 2
                )
                change *= self._steps.take(runs[block])[:, None]
                yield self._rows.take(runs[block]), change


def score_texts(
    documents: DataFrame,
    held_out: Column,
    config: TrainingConfig = TrainingConfig(),
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score all rows.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. Each output row has
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and the text's log10
    probability under the unigram model (`base_score`) and the trained model (`score`).

    A null text is treated as empty and so has one token. A null `held_out` is treated as false. Duplicate rows are
    counted and scored separately. With no training rows, every token is unknown and all scores are 0. Other columns
    are ignored. Words are identified by hash, and `score` varies slightly with the input partitioning.
    """
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = documents.select(
        col("doc_id").cast("long"), held_out, text_bytes().alias("text")
    )
    corpus = PackedCorpus(texts, pack_bytes)
    count_stages = corpus.tallies(_count_training_tokens)
    count_stages[-1] = materialize(count_stages[-1])
    vocabulary = build_vocabulary(count_stages[-1])
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        train(corpus, vocabulary, config)
    )
    scores = corpus.map_with_totals(
        count_stages, _make_score_fn(broadcast_weights, vocabulary), _SCORES_SCHEMA
    )
    train_tokens = lit(vocabulary.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def tokenize(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash key of every token and the token offsets of each text."""
    keys = [np.empty(0, np.uint64)]
    lengths = [np.empty(0, np.int64)]
    for chunk in texts.chunks():
        hashes, prefixes, offsets = hash_words(chunk)
        word_keys = (hashes & ~np.uint64(0xFF)) | (
            prefixes * GOLDEN_GAMMA >> np.uint64(56)
        )
        keys.append(np.insert(word_keys, offsets[1:], _END_OF_TEXT))
        lengths.append(np.diff(offsets) + 1)
    return np.concatenate(keys), lengths_to_offsets(np.concatenate(lengths))


def hash_context_features(
    tokens: np.ndarray, cells: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return hashes with one row per entry in FEATURES and one column per token. Context never spans two texts."""
    features = np.empty((len(FEATURES), len(tokens)), np.uint64)
    inputs = {"word": tokens, "cell": (cells + 1).astype(np.uint64)}
    position = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    for feature_idx, (kind, lags) in enumerate(FEATURES):
        hashes = np.full(len(tokens), feature_idx + 1, np.uint64)
        for lag in lags:
            hashes = hashes * GOLDEN_GAMMA + np.roll(inputs[kind], lag) * (
                position >= lag
            )
        features[feature_idx] = mix64(hashes)
    return features


def choose_softmax_width(n_tokens: int, n_words: int) -> int:
    """Return the smallest supported width with min(n_words, sqrt(n_tokens) / 2) dedicated cells, up to MAX_WIDTH."""
    n_cells = min(n_words, math.isqrt(n_tokens) // 2) + _SHARED_CELLS
    return next(
        (width for width in range(WIDTH, MAX_WIDTH, 8) if width * width >= n_cells),
        MAX_WIDTH,
    )


def build_vocabulary(partial_counts: DataFrame) -> Vocabulary:
    """Aggregate partial word counts into the most frequent words and the smoothed mass of each cell."""

    def summarize_hash_range(range_counts: pa.Table) -> pa.Table:
        words, counts, *_ = merge_partial_counts(range_counts)
        words = words[counts > 0]
        counts = counts[counts > 0]
        top = np.lexsort((words.view(np.int64), -counts))[
            : MAX_WIDTH * MAX_WIDTH - _SHARED_CELLS
        ]
        cells = _spelling_bucket(words)
        token_counts = np.zeros(_SHARED_CELLS, np.int64)
        np.add.at(token_counts, cells, counts)
        columns = (
            words[top].view(np.int64),
            counts[top],
            token_counts,
            np.bincount(cells, minlength=_SHARED_CELLS),
        )
        return pa.table(
            [[column] for column in columns], ["words", "counts", "tokens", "distinct"]
        )

    schema = "words array<long>, counts array<long>, tokens array<long>, distinct array<long>"
    summaries = materialize(
        partial_counts.groupBy("hash_range").applyInArrow(summarize_hash_range, schema)
    )
    by_cell = summaries.select(
        posexplode(arrays_zip("tokens", "distinct")).alias("cell", "sums")
    ).groupBy("cell")
    bucket_totals = np.zeros((2, _SHARED_CELLS), np.int64)
    for cell, *sums in by_cell.agg(
        F.sum("sums.tokens"), F.sum("sums.distinct")
    ).collect():
        bucket_totals[:, cell] = sums

    n_dedicated_cells = (
        choose_softmax_width(*bucket_totals.sum(axis=1).tolist()) ** 2 - _SHARED_CELLS
    )
    candidates = summaries.select(inline(arrays_zip("words", "counts")))
    top_words = candidates.orderBy(desc("counts"), "words").take(n_dedicated_cells)
    token_counts, distinct_counts = np.pad(
        bucket_totals, ((0, 0), (n_dedicated_cells, 0))
    )
    frequent = np.array([row.words for row in top_words], np.int64).view(np.uint64)
    for dedicated_cell, (shared_cell, row) in enumerate(
        zip(n_dedicated_cells + _spelling_bucket(frequent), top_words)
    ):
        token_counts[[dedicated_cell, shared_cell]] += row.counts, -row.counts
        distinct_counts[[dedicated_cell, shared_cell]] += 1, -1
    distinct_counts[n_dedicated_cells] += 1
    return Vocabulary(
        frequent, token_counts + SMOOTHING * distinct_counts, int(token_counts.sum())
    )


def train(
    corpus: PackedCorpus, vocabulary: Vocabulary, config: TrainingConfig
) -> np.ndarray:
    """Train for one epoch and return the weights. In each round, every task takes gradient steps on its own shard.

    Updates are shuffled by weight table slice and averaged per row, weighted by visit count. Only that bounded-size
    average is collected to the driver for the next broadcast.
    """
    spark = corpus.packs.sparkSession
    n_tasks = min(
        spark.sparkContext.defaultParallelism, corpus.n_bytes // _MIN_LEARNER_BYTES + 1
    )
    n_tasks = max(n_tasks, corpus.n_bytes // _MAX_LEARNER_BYTES)
    weights = config.first_weights(vocabulary.n_tokens, vocabulary.width)
    visits = np.zeros(len(weights), np.int64)
    schema = "slice long, visits binary, change binary"
    for round_idx in range(config.rounds):
        broadcast_state = spark.sparkContext.broadcast((weights, visits // n_tasks))
        train_fn = _make_train_fn(broadcast_state, vocabulary, config, round_idx)
        with releasing_shuffles(spark):
            updates = corpus.packs.coalesce(n_tasks).mapInArrow(train_fn, schema)
            averaged = (
                updates.groupBy("slice")
                .applyInArrow(_average_updates, schema)
                .collect()
            )
        broadcast_state.destroy()
        for row in averaged:
            weights.reshape(_WEIGHT_SLICES, -1)[row.slice] += np.frombuffer(
                row.change, np.float16
            )
            visits.reshape(_WEIGHT_SLICES, -1)[row.slice] += np.frombuffer(
                row.visits, np.int64
            )
    return weights


def _make_train_fn(
    broadcast_state, vocabulary: Vocabulary, config: TrainingConfig, round_idx: int
):
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, initial_visits = broadcast_state.value
        model = Model(vocabulary, weights)
        visits = initial_visits.copy()
        rng = np.random.default_rng(round_idx)
        for pack in (pack for batch in batches for pack in Pack.each_of(batch)):
            in_round = (
                pack.number + np.arange(len(pack.texts))
            ) % config.rounds == round_idx
            for texts in pack.texts.where(in_round & ~pack.column("held_out")).chunks(
                _SHUFFLE_BUFFER_BYTES
            ):
                tokens, offsets = tokenize(texts)
                cells = vocabulary.cells(tokens)
                features = hash_context_features(tokens, cells, offsets)
                order = rng.permutation(len(tokens))
                for start in range(0, len(order), _BATCH_TOKENS):
                    batch = order[start : start + _BATCH_TOKENS]
                    model.learn(
                        features.take(batch, axis=1),
                        cells[batch],
                        visits,
                        config.learning_rate,
                    )
        model.weights -= weights
        slices = zip(
            np.split(visits - initial_visits, _WEIGHT_SLICES),
            np.split(model.weights, _WEIGHT_SLICES),
        )
        yield from (
            _build_slice_row(slice_id, *deltas)
            for slice_id, deltas in enumerate(slices)
        )

    return train_partition


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slice_id, total_visits, weighted_sum = None, 0, 0
    for row in (row for batch in batches for row in batch.to_struct_array()):
        slice_id = row["slice"].as_py()
        visits = np.frombuffer(row["visits"].as_buffer(), np.int64)
        total_visits += visits
        weighted_sum += (
            np.frombuffer(row["change"].as_buffer(), np.float16).reshape(
                len(visits), -1
            )
            * visits[:, None]
        )
    yield _build_slice_row(
        slice_id, total_visits, weighted_sum / np.maximum(total_visits, 1)[:, None]
    )


def _build_slice_row(
    slice_id: int, visits: np.ndarray, change: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "slice": [slice_id],
            "visits": [visits.tobytes()],
            "change": [change.astype(np.float16).tobytes()],
        }
    )


def _sum_gradients_by_run(
    gradient: np.ndarray, choices: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """Sum the gradients in each run of choices. `lengths` must be ascending; long runs are chunked by `size`."""
    sums = np.empty((len(lengths), gradient.shape[1]), np.float32)
    offsets = lengths_to_offsets(lengths)
    splits = lengths.searchsorted(np.arange(_SHORT_RUN + 1), "right").tolist()
    # `reduceat` is slow on short runs, so stack and sum them instead. Add the first term last to match its rounding.
    for length, (start, stop) in enumerate(pairwise(splits), 1):
        if start < stop:
            stacked = (
                choices[offsets[start] : offsets[stop]]
                .reshape(-1, length)
                .T[[*range(1, length), 0]]
            )
            np.add.reduce(gradient.take(stacked, axis=0), out=sums[start:stop])
    long_sums = sums[splits[-1] :]
    choices = choices[offsets[splits[-1]] :]
    offsets = lengths_to_offsets(lengths[splits[-1] :])
    for start, stop in iter_chunk_ranges(offsets, size):
        # Viewing each pair of floats as one complex number halves the work.
        terms = gradient.take(choices[offsets[start] : offsets[stop]], axis=0).view(
            np.complex64
        )
        long_sums[start:stop] = np.add.reduceat(
            terms, offsets[start:stop] - offsets[start]
        ).view(np.float32)
    return sums


def _allocate_aligned_rows(n_rows: int, width: int) -> np.ndarray:
    """Allocate a cache-line-aligned float32 matrix, so that each row spans as few cache lines as possible."""
    buffer = np.empty(4 * n_rows * width + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        (n_rows, width), np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )


def _iter_slices(start: int, stop: int, size: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    )


def _sort_pairs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs by key, then by value. All keys and values must be below 2**31."""
    pairs = (keys << 32 | values).ravel()
    pairs.sort()
    return pairs >> 32, pairs & 0xFFFFFFFF


def _spelling_bucket(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64(0xFF)).view(np.int64)


def _count_training_tokens(pack: Pack) -> tuple[np.ndarray, np.ndarray]:
    """Return a pack's distinct tokens and their training counts. Tokens found only in held-out texts count as 0."""
    tokens, offsets = tokenize(pack.texts)
    words, counts = count_values(tokens)
    held_out_words, held_out_counts = count_values(
        tokens[np.repeat(pack.column("held_out"), np.diff(offsets))]
    )
    counts[np.searchsorted(words, held_out_words)] -= held_out_counts
    return words, counts


def _make_score_fn(weights, vocabulary: Vocabulary):
    """Return a pack scorer that builds its model once per task, as setup cost scales with the weights, not the pack."""
    model = None

    def score(pack: Pack, word_counts: np.ndarray) -> pa.Table:
        nonlocal model
        model = model or Model(vocabulary, weights.value)
        return _score_pack(pack, word_counts, vocabulary, model)

    return score


def _score_pack(
    pack: Pack, word_counts: np.ndarray, vocabulary: Vocabulary, model: Model
) -> pa.Table:
    tokens, offsets = tokenize(pack.texts)
    words = count_values(tokens)[0]
    word_cells = vocabulary.cells(words)
    word_indices = pc.index_in(tokens, value_set=pa.array(words)).to_numpy()
    sums = []
    for start, stop in iter_chunk_ranges(offsets, 128 * _BATCH_TOKENS):
        chunk = slice(offsets[start], offsets[stop])
        chunk_offsets = offsets[start : stop + 1] - offsets[start]
        counts = word_counts.take(word_indices[chunk])
        cells = word_cells.take(word_indices[chunk])
        features = hash_context_features(tokens[chunk], cells, chunk_offsets)
        # Tokens that follow the same word share many weight rows, so score them together for cache locality.
        order = np.argsort(np.roll(cells, 1).astype(np.uint16), kind="stable")
        cells[counts == 0] = vocabulary.first_shared
        cell_log_probs = np.empty(len(cells))
        for batch in (
            order[batch_slice]
            for batch_slice in _iter_slices(0, len(order), 4 * _BATCH_TOKENS)
        ):
            cell_log_probs[batch] = model.log_probabilities(
                features.take(batch, axis=1), cells.take(batch)
            )
        log_mass = np.log10(counts + SMOOTHING)
        base_log_probs = log_mass - np.log10(vocabulary.cell_mass.sum())
        log_probs = cell_log_probs + log_mass - np.log10(vocabulary.cell_mass[cells])
        sums.append(
            np.add.reduceat(
                np.stack([counts > 0, base_log_probs, log_probs]),
                chunk_offsets[:-1],
                axis=1,
            )
        )
    n_known, base_score, score = np.concatenate(sums, axis=1)
    return pa.table(
        {
            "doc_id": pack.about.field("doc_id"),
            "held_out": pack.about.field("held_out"),
            "n_tokens": np.diff(offsets),
            "n_known": n_known.astype(np.int64),
            "base_score": base_score,
            "score": score,
        }
    )
