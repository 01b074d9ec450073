"""A sentence classifier trained on document-level labels with multiple-instance learning.

A sentence's score is a logistic function of its cue weights, where a cue is a word or stem feature.
A document is positive if any sentence is, or with a small `leak` probability that accounts for
unmodeled causes:

    P(document) = 1 - (1 - leak) * product of (1 - P(sentence))

Weights are non-negative, and a sentence with no weighted cues scores exactly 0. Benign text of any
length therefore cannot mask an offending sentence or accumulate into a false positive.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockcast.llm.tasks import to_list_array, sizes_to_offsets
from dockcast.llm.words import normalize_words, split_words

ASSESSMENT_SCHEMA = "struct<score: double, sentences: array<struct<start: bigint, end: bigint, score: double>>>"
CUE_OCCURRENCES_SCHEMA = "array<struct<sentence: int, cue: int>>"

_STEM_LENGTHS = (4, 5, 6)
# Logistic intercept. A low value makes weak cues contribute more together than separately.
_BASE_LOGIT = -4.0
_STEPS = 400
_STEP_SIZE = 0.3
_STEPS_TO_PRUNING = 100
_DROPOUT_RATE = 0.5
_LEAK_EM_ITERATIONS = 100


class _Sentences(NamedTuple):
    """Flattened sentences of a text batch. `first[i]` is the index of text `i`'s first sentence."""

    texts: pa.Array
    first: np.ndarray


def _split_sentences(texts: pa.Array) -> _Sentences:
    """Split texts after each newline, and after a space that follows `.`, `!` or `?`."""
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    is_boundary = data == ord("\n")
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_boundary[1:] |= is_terminator[:-1] & (data[1:] == ord(" "))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:] = is_boundary
    is_start[text_offsets - text_offsets[0]] = True
    offsets = np.flatnonzero(is_start).astype(np.int32)
    sentences = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return _Sentences(
        sentences, np.searchsorted(offsets, text_offsets - text_offsets[0])
    )


def _extract_cues(vocabulary: pa.Array) -> list[pa.Array]:
    """Return one array per cue type (whole word, or stem like `idio-`), null where not applicable."""
    words = normalize_words(vocabulary)
    lengths = pc.utf8_length(words)
    cues = [pc.if_else(pc.greater(lengths, 0), words, None)]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "-", ""
        )
        cues.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return cues


def _find_cue_occurrences(
    sentences: _Sentences, cues: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and cue index of every occurrence of `cues`, in text order."""
    words = split_words(sentences.texts)
    cue_ids = np.array(
        [
            pc.index_in(word_cues, cues).fill_null(-1)
            for word_cues in _extract_cues(words.vocabulary)
        ]
    )
    positions = np.flatnonzero((cue_ids >= 0).any(axis=0)[words.codes])
    matches = cue_ids.T[words.codes[positions]]
    sentence_idx = np.searchsorted(words.offsets, positions, "right") - 1
    return np.repeat(sentence_idx, (matches >= 0).sum(axis=1)), matches[
        matches >= 0
    ].astype(np.int64)


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return `-log(1 - P(sentence))`, which is additive under the noisy-OR model."""
    return np.logaddexp(0, _BASE_LOGIT + evidence) - np.logaddexp(0, _BASE_LOGIT)


@dataclass(frozen=True)
class NoisyOrModel:
    """The non-zero cue weights and the leak probability. Both are JSON-serializable."""

    weights: dict[str, float]
    leak: float

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return each text's score and offending sentence spans as `ASSESSMENT_SCHEMA`.

        Spans are code point offsets. A sentence is flagged if it scores at least 0.5, or is the
        highest-scoring sentence of a text that scores at least 0.5.
        """
        sentences = _split_sentences(texts)
        sentence_idx, cue_idx = _find_cue_occurrences(
            sentences, pa.array(list(self.weights), pa.string())
        )
        weights = np.fromiter(self.weights.values(), float)
        hazard = _hazard(
            np.bincount(sentence_idx, weights[cue_idx], len(sentences.texts))
        )
        text_idx = np.repeat(np.arange(len(texts)), np.diff(sentences.first))
        scores = 1 - (1 - self.leak) * np.exp(
            -np.bincount(text_idx, hazard, len(texts))
        )

        max_hazard = np.zeros(len(texts))
        np.maximum.at(max_hazard, text_idx, hazard)
        thresholds = np.where(scores >= 0.5, np.minimum(max_hazard, np.log(2)), np.inf)
        offending = np.flatnonzero((hazard > 0) & (hazard >= thresholds[text_idx]))
        offsets = sizes_to_offsets(pc.utf8_length(sentences.texts).to_numpy())
        starts = offsets[offending] - offsets[sentences.first[text_idx[offending]]]
        lengths = pc.utf8_length(
            pc.ascii_rtrim_whitespace(sentences.texts.take(offending))
        )
        spans = pa.StructArray.from_arrays(
            [starts, starts + lengths.to_numpy(), -np.expm1(-hazard[offending])],
            ["start", "end", "score"],
        )
        spans_per_text = to_list_array(
            spans, np.searchsorted(offending, sentences.first)
        )
        return pa.StructArray.from_arrays(
            [scores, spans_per_text], ["score", "sentences"]
        )


def cue_counts(texts: pa.Array) -> pa.Table:
    """Return the document frequency (`count`) of each `cue` in `texts`."""
    words, tables = split_words(texts), []
    text_idx = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    for word_cues in _extract_cues(words.vocabulary):
        encoded = word_cues.dictionary_encode(null_encoding="encode")
        pairs = np.sort(
            encoded.indices.to_numpy().astype(np.int64)[words.codes] * len(texts)
            + text_idx
        )
        distinct_pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        counts = np.bincount(
            distinct_pairs // len(texts), minlength=len(encoded.dictionary)
        )
        tables.append(pa.table({"cue": encoded.dictionary, "count": counts}))
    return pa.concat_tables(tables).drop_null()


def cue_places(cues: list[str], texts: pa.Array) -> pa.Array:
    """Return each text's (sentence index, cue index) occurrences as `CUE_OCCURRENCES_SCHEMA`."""
    sentences = _split_sentences(texts)
    sentence_idx, cue_idx = _find_cue_occurrences(
        sentences, pa.array(cues, pa.string())
    )
    offsets = np.searchsorted(sentence_idx, sentences.first)
    sentence_idx -= np.repeat(sentences.first[:-1], np.diff(offsets))
    return to_list_array(
        pa.StructArray.from_arrays([sentence_idx, cue_idx], ["sentence", "cue"]),
        offsets,
    )


def fit_noisy_or(
    texts: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalties: dict[str, float],
) -> NoisyOrModel:
    """Fit the model by maximizing the weighted log-likelihood with a per-cue L1 penalty.

    `texts` holds the output of `cue_places` for the cues in `l1_penalties`, not raw text.

    Each step applies dropout to a random half of the sentences in positive texts. Otherwise the
    most common insults would explain every label, and texts with only rarer ones would be missed.

    Optimization uses Adam with cue weights clipped at zero. Cues with zero weight after the first
    quarter of the steps (nearly all of them) are pruned. Empty input gives a model that always
    scores 0.
    """
    if not len(texts):
        return NoisyOrModel({}, 0.0)
    sentence_idx, cue_idx = (field.to_numpy() for field in texts.flatten().flatten())
    sentence_keys, sentence_idx = np.unique(
        texts.value_parent_indices().to_numpy() << 32 | sentence_idx,
        return_inverse=True,
    )
    text_idx = sentence_keys >> 32

    # The last parameter is the leak's logit; a pseudocount of 0.5 per class keeps it finite.
    params = np.append(np.zeros(len(l1_penalties)), _BASE_LOGIT)
    penalty = np.fromiter(l1_penalties.values(), float)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    rng = np.random.RandomState(0)
    for step in range(1, _STEPS + 1):
        keep_mask = ~labels[text_idx] | (
            rng.uniform(size=len(text_idx)) >= _DROPOUT_RATE
        )
        evidence = np.bincount(sentence_idx, params[cue_idx], len(text_idx)) * keep_mask
        hazard = np.bincount(text_idx, _hazard(evidence), len(texts)) + np.logaddexp(
            0, params[-1]
        )
        text_grad = sample_weights * np.where(
            labels, np.exp(-hazard) / np.expm1(-hazard), 1
        )
        sentence_grad = (
            text_grad[text_idx] * _sigmoid(_BASE_LOGIT + evidence) * keep_mask
        )
        gradient = np.append(
            np.bincount(cue_idx, sentence_grad[sentence_idx], len(l1_penalties))
            + penalty,
            (text_grad.sum() + 1) * _sigmoid(params[-1]) - 0.5,
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        params -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        params[:-1] = np.maximum(params[:-1], 0)
        if step == _STEPS_TO_PRUNING:
            is_active = params[cue_idx] > 0
            sentence_idx = sentence_idx[is_active]
            cue_idx = cue_idx[is_active]
            sentence_keys, sentence_idx = np.unique(sentence_idx, return_inverse=True)
            text_idx = text_idx[sentence_keys]
    weights = {
        name: weight
        for name, weight in zip(l1_penalties, params.tolist())
        if weight > 0
    }
    evidence = np.bincount(sentence_idx, params[cue_idx], len(text_idx))
    hazard = np.bincount(text_idx, _hazard(evidence), len(texts))
    return NoisyOrModel(weights, _fit_leak(hazard, labels, sample_weights))


def _fit_leak(
    hazard: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> float:
    """Estimate the leak probability without dropout, using expectation maximization."""
    leak, survival_prob = 0.5, np.exp(-hazard[labels])
    for _ in range(_LEAK_EM_ITERATIONS):
        expected_leaks = sample_weights[labels] @ (
            leak / (1 - (1 - leak) * survival_prob)
        )
        leak = (expected_leaks + 0.5) / (sample_weights.sum() + 1)
    return float(leak)


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))
