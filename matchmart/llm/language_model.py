"""Document scoring with a hidden Markov language model trained on the corpus itself.

A hidden state emits a symbol, and the symbol emits a word. Each frequent word has a dedicated
symbol. Any other word, seen or unseen, is emitted by its suffix bucket's symbol, in proportion to
its add-one smoothed count. This bounds the size of the HMM while still giving every word its own
probability. The full vocabulary remains a distributed table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.documents import select_texts, use_small_batches
from matchmart.llm.hidden_markov import HiddenMarkovModel
from matchmart.llm.ragged import Ragged, bounded_batches, group_batches, concat_ranges
from matchmart.llm.words import Words
from matchmart.operators.aggregates import sum_by, aggregate_by
from matchmart.operators.joins import lookup_required
from matchmart.sources.scratch import materialize, materialize_with_metrics

_END_TOKEN = 0
_ENDING_BYTES, _ENDINGS = 3, 2048
# Limits on the words that get a dedicated symbol, and on those looked up in-task instead of by a
# join. For a limit N, a word must account for at least 1/N of all tokens, so at most N qualify.
_MAX_WORD_SYMBOLS = 60_000
_MAX_WORDS_IN_TASKS = 1 << 22
_MIN_SYMBOL_COUNT = 20
# Pseudocount added to every symbol, split across the states in proportion to their occupancy.
_SMOOTHING = 1.0
# Logarithms are summed as fixed-point integers in this unit, so sums don't depend on row order.
_LOG_UNIT = 2.0**-30


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    states: int = 16,
    passes: int = 5,
    training_window: int = 256,
) -> DataFrame:
    """Train on the documents where ``training`` is true (default: all) and score every document.

    Each text is tokenised into words, with A to Z lower-cased, plus one end token. Baum-Welch runs
    ``passes`` iterations over all training tokens, in sequences of up to ``training_window``.
    Scoring treats each text as a single sequence. The result has one row per input row:

    - ``doc_id``, and ``held_out``, which is true if the document was excluded from training;
    - ``n_tokens``, of which ``n_known`` occur in the ``train_tokens`` training tokens;
    - ``base_score``, the text's unigram log10 probability, with add-one smoothing;
    - ``score``, its log10 probability under the model, and its ``perplexity`` per token.

    A null or empty text consists of the end token only, and a null ``training`` flag holds the row
    out. Duplicate rows and null ids are treated like any other row. Without training rows, all
    suffix buckets are equally likely. Empty input returns an empty result.
    """
    use_small_batches(docs.sparkSession)
    is_training = F.lit(True) if training is None else training.eqNullSafe(True)
    texts = select_texts(docs, is_training.alias("trains"))
    word_counts = texts.where("trains").mapInArrow(
        _count_words, "word long, ending int, n long"
    )
    vocabulary, totals = materialize_with_metrics(
        aggregate_by(word_counts, ["word"], ending="max(ending)", n="sum(n)"),
        tokens="coalesce(sum(n), 0)",
        words="count(*)",
    )
    alphabet = _build_alphabet(vocabulary, totals["tokens"])
    encoded = materialize(
        texts.mapInArrow(
            alphabet.encode,
            "doc_id long, trains boolean, symbols binary, "
            "n_known long, log_counts double, rare_words array<long>",
        ).withColumn("row_id", F.monotonically_increasing_id())
    )
    model = _train(
        encoded.where("trains"), alphabet.masses, states, passes, training_window
    )

    scored = encoded.drop("rare_words").mapInArrow(
        partial(_score, model=model, masses=alphabet.masses),
        "doc_id long, trains boolean, n_known long, log_counts double, row_id long, "
        "n_tokens long, log_per_count double",
    )
    rare_words = encoded.selectExpr("row_id", "explode(rare_words) AS word")
    rare_word_stats = aggregate_by(
        lookup_required(rare_words, vocabulary, ["word"]),
        ["row_id"],
        n_rare="count(*)",
        rare_logs=f"sum(bigint(rint(log10(n + 1) / {_LOG_UNIT!r}D))) * {_LOG_UNIT!r}D",
    )
    log_counts = "log_counts + coalesce(rare_logs, 0)"
    log_total = math.log10(totals["tokens"] + totals["words"] + 1)
    return scored.join(rare_word_stats, "row_id", "left").selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known + coalesce(n_rare, 0) AS n_known",
        f"{totals['tokens']}L AS train_tokens",
        f"{log_counts} - n_tokens * {log_total!r}D AS base_score",
        f"{log_counts} + log_per_count AS score",
        f"pow(10, -({log_counts} + log_per_count) / n_tokens) AS perplexity",
    )


def _tokens(batch: pa.RecordBatch) -> tuple[Ragged, np.ndarray]:
    """Return each text's token hashes and each token's suffix symbol."""
    words = Words.of(batch["text"])
    suffixes = words.endings(_ENDING_BYTES)
    suffixes = suffixes.holding(suffixes.values.astype(np.uint16) % _ENDINGS)
    return words.hashes().padded(_END_TOKEN), suffixes.padded(_ENDINGS).values


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in group_batches(bounded_batches(batches, "text"), 1 << 23):
        tokenized = [_tokens(batch) for batch in group]
        codes, words = pd.factorize(
            np.concatenate([tokens.values for tokens, _ in tokenized])
        )
        suffixes = np.empty(len(words), np.int32)
        suffixes[codes] = np.concatenate(
            [batch_suffixes for _, batch_suffixes in tokenized]
        )
        yield pa.record_batch(
            {"word": words.view(np.int64), "ending": suffixes, "n": np.bincount(codes)}
        )


@dataclass(frozen=True)
class _Alphabet:
    """The frequent ``words``, by descending count, and each symbol's total smoothed count."""

    words: np.ndarray
    counts: np.ndarray
    masses: np.ndarray

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode texts as symbols, with totals for frequent words and a list of rare words."""
        index = pd.Index(self.words)
        # A missing word has position -1, which selects the appended zero.
        log_counts = np.append(np.log10(self.counts + 1), 0)
        for batch in bounded_batches(batches, "text"):
            tokens, suffixes = _tokens(batch)
            positions = index.get_indexer(tokens.values)
            word_ids = positions + _ENDINGS + 1
            symbols = np.where(
                (positions >= 0) & (word_ids < len(self.masses)), word_ids, suffixes
            )
            rare_tokens = tokens.where(positions < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "trains": batch["trains"],
                    "symbols": tokens.holding(symbols.astype(np.uint16)).to_bytes(),
                    "n_known": tokens.lengths - rare_tokens.lengths,
                    "log_counts": tokens.holding(log_counts[positions]).sums(),
                    "rare_words": rare_tokens.to_lists(),
                }
            )


def _build_alphabet(vocabulary: DataFrame, n_tokens: int) -> _Alphabet:
    min_symbol_count = max(math.ceil(n_tokens / _MAX_WORD_SYMBOLS), _MIN_SYMBOL_COUNT)
    frequent_words = vocabulary.where(
        F.col("n") >= math.ceil(n_tokens / _MAX_WORDS_IN_TASKS)
    )
    frequent_words = frequent_words.toArrow().sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    counts = frequent_words["n"].to_numpy()

    # Reserve one count per suffix bucket for out-of-vocabulary words.
    suffix_masses = np.ones(_ENDINGS + 1)
    bucketed_words = vocabulary.where(F.col("n") < min_symbol_count)
    for suffix, mass in aggregate_by(
        bucketed_words, ["ending"], mass="sum(n + 1)"
    ).collect():
        suffix_masses[suffix] += mass
    masses = np.concatenate((suffix_masses, counts[counts >= min_symbol_count] + 1))
    return _Alphabet(frequent_words["word"].to_numpy().view(np.uint64), counts, masses)


def _train(
    encoded: DataFrame, masses: np.ndarray, states: int, passes: int, window: int
) -> HiddenMarkovModel:
    """Train the HMM with Baum-Welch, computing expected counts per task and summing them in Spark.

    States are initialised with high self-transition probabilities and randomly perturbed
    emissions, so that they quickly separate the corpus's languages and styles.
    """
    noise = np.random.default_rng(0).lognormal(sigma=0.5, size=(len(masses), states))
    self_transitions = np.eye(states) * 100 * states
    model = _m_step(
        np.vstack((np.ones(states), self_transitions, noise * masses[:, None])), masses
    )
    columns = [f"state_{state}" for state in range(states)]
    schema = ", ".join(["line long", *(f"{column} double" for column in columns)])
    for _ in range(passes):
        e_step = partial(_e_step, model=model, window=window, columns=columns)
        summed = sum_by(
            encoded.select("symbols").mapInArrow(e_step, schema), ["line"], *columns
        )
        counts = summed.toArrow().sort_by("line")
        if not len(counts):
            return HiddenMarkovModel(
                np.ones(1), np.ones((1, 1)), masses[:, None] / masses.sum()
            )
        model = _m_step(np.column_stack([counts[column] for column in columns]), masses)
    return model


def _e_step(
    batches: Iterator[pa.RecordBatch],
    model: HiddenMarkovModel,
    window: int,
    columns: list[str],
) -> Iterator[pa.RecordBatch]:
    def compute_expected_counts(batch: pa.RecordBatch) -> np.ndarray:
        docs = Ragged.of_bytes(batch["symbols"], np.uint16)
        n_windows = -(-docs.lengths // window)
        starts = np.repeat(docs.offsets[:-1], n_windows) + window * concat_ranges(
            0, n_windows
        )
        return model.expected_counts(
            Ragged(docs.values, np.append(starts, len(docs.values)))
        )

    counts = sum(
        map(compute_expected_counts, bounded_batches(batches, "symbols", 1 << 18))
    )
    if np.ndim(counts):
        # Round to multiples of a power of two so the sum across tasks is order-independent.
        by_state = np.rint(counts.T * 1024) / 1024
        yield pa.record_batch(
            {"line": np.arange(len(counts)), **dict(zip(columns, by_state))}
        )


def _m_step(counts: np.ndarray, masses: np.ndarray) -> HiddenMarkovModel:
    """Estimate the model from expected counts, rescaling each symbol's total to its mass."""
    transitions, emissions = np.split(counts, [1 + counts.shape[1]])
    transitions = (transitions + 1) / (transitions + 1).sum(axis=1, keepdims=True)
    occupancy = emissions.sum(axis=0) + 1
    emissions = emissions + _SMOOTHING * occupancy / occupancy.sum()
    emissions *= (masses / emissions.sum(axis=1))[:, None]
    return HiddenMarkovModel(
        transitions[0], transitions[1:], emissions / emissions.sum(axis=0)
    )


def _score(
    batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel, masses: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace ``symbols`` with the token count and the log likelihood per smoothed word count."""
    scaled = HiddenMarkovModel(
        model.initial, model.transitions, model.emissions / masses[:, None]
    )
    for batch in bounded_batches(batches, "symbols", 1 << 22):
        docs = Ragged.of_bytes(batch["symbols"], np.uint16)
        yield (
            batch.drop_columns("symbols")
            .append_column("n_tokens", pa.array(docs.lengths))
            .append_column("log_per_count", pa.array(scaled.log10_likelihoods(docs)))
        )
