"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel of two sentences is the sum of the subsequence kernel over their word pairs. With
Nystroem landmarks, a sentence's margin therefore decomposes into a sum of per-word scores, which
each task only needs to compute once per distinct word. Clean sentences never offset toxic ones.
Adjacent tokens that concatenate to a learned insult are scored as that insult.

The model is trained on a bounded sample, with either sentence-level or document-level labels.
All sentences in a clean document are labelled clean. Sentences in a toxic document are labelled
toxic if they contain words significantly associated with the toxic label.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from random import Random
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64
from pyspark.sql.types import DoubleType

from tillhouse.llm.arrays import (
    SPACE_BYTE,
    HASH_MULTIPLIER,
    TextBatch,
    WordBatch,
    lengths_to_offsets,
    run_start_mask,
    hash_segments,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
    iter_slices,
)
from tillhouse.llm.documents import make_text_udf
from tillhouse.llm.string_kernel import Landmarks, fit_svm
from tillhouse.operators.joins import column

# Sentences and words that exceed these limits are split into chunks.
SENTENCE_WORDS, WORD_BYTES = 16, 256
# Length of the character n-grams whose per-label counts identify candidate insults.
CLUE_LENGTH = 5
# Minimum toxic-label odds ratios for a suspect word: observed, and at the lower confidence bound.
SEEN_ODDS, SURE_ODDS = 10, 3
SENTENCES_PER_LABEL = 3000
SVM_COST = 3.0
# Scales a margin to log-odds, so that margins of +1 and -1 score 0.98 and 0.02.
SIGMOID_SLOPE = 4.0
CACHE_BITS = 21


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted SVM parameters. A sentence's margin is ``bias`` plus its weighted landmark kernels.

    A text is toxic if the sum of its positive sentence margins reaches ``threshold``.
    """

    landmarks: Sequence[str] = ()
    weights: Sequence[float] = ()
    bias: float = -1.0
    threshold: float = 0.0


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, where 0.5 or higher means toxic.

    Texts are never truncated. Null texts and texts without words score as an empty sentence, and
    identical texts get identical scores. Empty input returns an empty result. An existing
    ``score`` column is overwritten; all other columns are preserved.
    """
    score_udf = make_text_udf(docs.sparkSession, _Scorer(model), DoubleType())
    return docs.withColumn("score", score_udf(column(text_col)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 6_000_000,
    landmarks: int = 768,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit on a seeded sample of whole texts, capped per label by ``sample_rows`` and ``sample_bytes``.

    ``labels`` holds the id and a 0/1 label. Rows with a null id, label or text are dropped, and
    texts are deduplicated. An id with conflicting labels is treated as toxic. Without toxic
    examples, the model classifies every text as clean.
    """
    labelled_ids_df = (
        labels.select(
            column(id_col).alias("id"), column(label_col).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select(column(id_col).alias("id")), "id", "left_semi")
        .orderBy(xxhash64("id", lit(seed)), "id")
    )
    sampled_ids_df = labelled_ids_df.filter("toxic").limit(sample_rows)
    sampled_ids_df = sampled_ids_df.union(
        labelled_ids_df.filter("NOT toxic").limit(sample_rows)
    )
    sample_window = Window.partitionBy("toxic").orderBy(xxhash64("text", lit(seed)))
    sample_df = (
        docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
        .join(broadcast(sampled_ids_df), "id")
        .filter(octet_length("text") <= sample_bytes)
        .select("toxic", "text")
        .distinct()
        .withColumn("bytes", F.sum(octet_length("text")).over(sample_window))
        .filter(col("bytes") <= sample_bytes)
    )

    def fit_on_executor(table: pa.Table) -> pa.Table:
        table = table.sort_by([("toxic", "ascending"), ("text", "ascending")])
        model = fit_sample(table["text"], table["toxic"].to_numpy(), landmarks)
        return pa.table({"model": [json.dumps(asdict(model))]})

    model_rows = (
        sample_df.groupBy().applyInArrow(fit_on_executor, "model string").collect()
    )
    return (
        ToxicityModel(**json.loads(model_rows[0].model))
        if model_rows
        else ToxicityModel()
    )


def fit_sample(texts: pa.Array, is_toxic: np.ndarray, landmarks: int) -> ToxicityModel:
    """Fit the SVM with two rounds of hard negative mining over clean words and sentences.

    Up to half of the landmarks are suspect words; the rest are the hard negative words.
    """
    sentences, word_ids, vocab, is_first = _tokenize_sample(texts)
    in_toxic_doc = is_toxic[sentences.text]
    toxic_counts, total_counts = _count_words(
        word_ids, is_first, in_toxic_doc.repeat(sentences.sizes)
    )
    if not toxic_counts.any():
        return ToxicityModel()

    suspect_ids = _suspects(vocab, toxic_counts, total_counts)
    offsets = lengths_to_offsets(sentences.sizes)

    def decode_sentences(sentence_ids: np.ndarray) -> list[list[str]]:
        return [
            [vocab[i] for i in word_ids[offsets[n] : offsets[n + 1]]]
            for n in sentence_ids
        ]

    has_suspect = sentences.total(np.isin(word_ids, suspect_ids)) > 0
    toxic_ids = np.flatnonzero(in_toxic_doc & has_suspect)
    positives = decode_sentences(
        toxic_ids[:: len(toxic_ids) // SENTENCES_PER_LABEL + 1]
    )
    _obfuscate_suspect_words(positives[3::4], {vocab[i] for i in suspect_ids})
    clean_ids = np.flatnonzero(~in_toxic_doc)
    sentence_hashes = sentences.total(
        mix64(np.arange(len(vocab), dtype=np.uint64) + 1)[word_ids]
    )
    clean_ids = clean_ids[np.unique(sentence_hashes[clean_ids], return_index=True)[1]]
    suspect_ids = suspect_ids[: max(landmarks // 2, 1)]
    clean_word_ids = np.setdiff1d(
        np.flatnonzero(total_counts > toxic_counts), suspect_ids, assume_unique=True
    )

    basis = Landmarks([vocab[i] for i in suspect_ids])
    word_scores = basis.kernel(vocab, np.ones(len(suspect_ids), np.float32))
    # Clean sentences are sorted by hash, so taking the first ones gives a random sample.
    hard_word_ids, hard_sentence_ids = (
        np.empty(0, int),
        clean_ids[: SENTENCES_PER_LABEL // 3],
    )
    for _ in range(2):
        margins = sentences.total(word_scores[word_ids])
        # Keep one sentence per top-scoring word so a common word cannot dominate the negatives.
        max_word_scores = np.maximum.reduceat(word_scores[word_ids], offsets[:-1])
        ranked_ids = clean_ids[np.argsort(-margins[clean_ids], kind="stable")]
        candidate_ids = ranked_ids[
            np.unique(max_word_scores[ranked_ids], return_index=True)[1]
        ]
        hard_word_ids = _append_top_n(
            hard_word_ids, clean_word_ids, word_scores, landmarks // 4
        )
        hard_sentence_ids = _append_top_n(
            hard_sentence_ids, candidate_ids, margins, SENTENCES_PER_LABEL // 3
        )

        basis = Landmarks([vocab[i] for i in (*suspect_ids, *hard_word_ids)])
        examples = positives + decode_sentences(hard_sentence_ids)
        whitening = basis.whitening()
        features = basis.sentence_kernel(examples) @ whitening
        coefficients, bias = fit_svm(
            features, np.arange(len(examples)) < len(positives), SVM_COST
        )
        weights = whitening @ coefficients
        word_scores = basis.kernel(vocab, weights)
    threshold = _select_threshold(
        sentences.evidence(word_scores[word_ids], bias), is_toxic
    )
    return ToxicityModel(basis.words, weights.tolist(), bias, threshold)


class SentenceIndex(NamedTuple):
    """Maps a flat word array to sentences, and each sentence to one of ``text_count`` texts."""

    sizes: np.ndarray
    text: np.ndarray
    text_count: int

    def total(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values, lengths_to_offsets(self.sizes)[:-1])

    def evidence(self, word_scores: np.ndarray, bias: float) -> np.ndarray:
        """Return each text's sum of positive margins, or its maximum margin if none is positive."""
        margins = self.total(word_scores) + bias
        max_margins = np.full(self.text_count, bias)
        max_margins[self.text] = -np.inf
        np.maximum.at(max_margins, self.text, margins)
        return np.minimum(max_margins, 0) + np.bincount(
            self.text, np.maximum(margins, 0), len(max_margins)
        )


class InsultLexicon:
    """Insults that are matched even when split by whitespace, as in ``stu pid``."""

    def __init__(self, words: Sequence[str]):
        def hash_words(tokens: Sequence[str]) -> np.ndarray:
            batch = TextBatch.of(pa.array(tokens, pa.string()))
            return batch.words(batch.lowered()).hashes

        self._wholes = hash_words(words)
        self._beginnings = hash_words(
            [word[:end] for word in words for end in range(1, len(word))]
        )

    def rejoin(
        self, words: WordBatch, chars: np.ndarray, breaks: np.ndarray
    ) -> WordBatch:
        """Merge consecutive ``words`` that form an insult, without crossing sentence ``breaks``."""
        packed = np.pad(chars[chars != SPACE_BYTE], (0, 8))
        offsets = lengths_to_offsets(words.ends - words.starts)
        continues_sentence = np.ones(len(offsets), bool)
        continues_sentence[words.starts.searchsorted(breaks)] = False
        ends = words.ends.copy()
        hashes = words.hashes.copy()
        is_fragment = np.zeros(len(hashes), bool)
        run_starts = np.flatnonzero(np.isin(hashes, self._beginnings))
        step = 1
        while len(run_starts := run_starts[continues_sentence[run_starts + step]]):
            run_hashes = hash_segments(
                packed,
                offsets[run_starts],
                offsets[run_starts + step + 1] - offsets[run_starts],
            )
            is_match = np.isin(run_hashes, self._wholes)
            matches = run_starts[is_match]
            ends[matches], hashes[matches] = (
                words.ends[matches + step],
                run_hashes[is_match],
            )
            is_fragment[matches[:, None] + 1 + np.arange(step)] = True
            run_starts = run_starts[np.isin(run_hashes, self._beginnings)]
            step = step + 1
        keep_idx = np.flatnonzero(~is_fragment | (ends > words.ends))
        return WordBatch(
            words.starts[keep_idx],
            ends[keep_idx],
            hashes[keep_idx],
            keep_idx.searchsorted(words.bounds),
        )


def tokenize_sentences(
    texts: pa.Array, lexicon: InsultLexicon | None = None
) -> tuple[SentenceIndex, np.ndarray, Callable]:
    """Return the sentence index, the word hashes and a function that decodes words by position.

    Words are deduplicated within each sentence. ``i.d.i.o.t`` and ``i d i o t`` each become a
    single token, as do the fragments of any word in ``lexicon``.
    """
    batch = TextBatch.of(texts)
    raw = np.frombuffer(batch.data, np.uint8)
    chars = batch.folded()
    is_whitespace = batch.lowered() == SPACE_BYTE
    is_letter = chars != SPACE_BYTE
    is_terminator = (raw == ord(".")) | (raw == ord("!")) | (raw == ord("?"))
    breaks = np.flatnonzero(
        (raw == ord("\n")) | is_whitespace & np.roll(is_terminator, 1)
    )
    is_isolated = is_letter & np.roll(is_whitespace, 1) & ~np.roll(is_letter, -1)
    spaced_starts = np.flatnonzero(
        is_isolated[:-6] & is_isolated[2:-4] & is_isolated[4:-2] & is_isolated[6:]
    )
    gaps = (spaced_starts[:, None] + [1, 3, 5]).ravel()
    keep_mask = is_letter | is_whitespace
    keep_mask[gaps[raw[gaps] == SPACE_BYTE]] = False

    dropped_idx = np.flatnonzero(~keep_mask)
    chars = chars[keep_mask]
    cleaned = TextBatch(
        chars.tobytes(), batch.bounds - dropped_idx.searchsorted(batch.bounds)
    )
    words = cleaned.words(chars, longest=WORD_BYTES)
    breaks = breaks - dropped_idx.searchsorted(breaks)
    if lexicon:
        words = lexicon.rejoin(words, chars, breaks)
    ends = words.starts.searchsorted(breaks)
    sentence_ids = (
        np.cumsum(concat_ranges(0, np.diff(ends, prepend=0)) % SENTENCE_WORDS == 0) - 1
    )
    dedup_keys = words.hashes + sentence_ids.view(np.uint64)
    is_duplicate = np.zeros(len(dedup_keys), bool)
    for lag in range(1, SENTENCE_WORDS):
        is_duplicate[lag:] |= dedup_keys[lag:] == dedup_keys[:-lag]
    unique_idx = np.flatnonzero(~is_duplicate)

    def decode_words(indices: np.ndarray) -> list[str]:
        spans = map(
            slice,
            words.starts[unique_idx[indices]].tolist(),
            words.ends[unique_idx[indices]].tolist(),
        )
        return [
            cleaned.data[span].replace(b" ", b"").decode(errors="replace")
            for span in spans
        ]

    text_ids = (
        words.bounds.searchsorted(np.flatnonzero(run_start_mask(sentence_ids)), "right")
        - 1
    )
    return (
        SentenceIndex(np.bincount(sentence_ids[unique_idx]), text_ids, len(texts)),
        words.hashes[unique_idx],
        decode_words,
    )


class _Scorer:
    """Scores batches of texts within a task, using a fixed-size cache of word scores."""

    def __init__(self, model: ToxicityModel):
        self.model, self.landmarks = model, None

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if self.landmarks is None:
            self.landmarks = Landmarks(self.model.landmarks)
            self.known = np.zeros(1 << CACHE_BITS, np.uint64)
            self.values = np.zeros(1 << CACHE_BITS)
            words = self.landmarks.words
            margins = (
                self.landmarks.kernel(words, np.array(self.model.weights))
                + self.model.bias
            )
            self.insults = InsultLexicon(
                [word for word, margin in zip(words, margins) if margin > 0]
            )
        sentences, hashes, decode_words = tokenize_sentences(texts, self.insults)
        slots = (hashes >> 64 - CACHE_BITS).view(np.int64)
        word_scores = self.values[slots]
        misses = np.flatnonzero(self.known[slots] != hashes)
        _, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_scores = self.landmarks.kernel(
            decode_words(misses[first_idx]), np.array(self.model.weights)
        )
        # Round away floating-point noise: summation order depends on which words share a batch.
        word_scores[misses] = new_scores.round(7)[inverse]
        self.known[slots[misses]], self.values[slots[misses]] = (
            hashes[misses],
            word_scores[misses],
        )
        decision_values = (
            sentences.evidence(word_scores, self.model.bias) - self.model.threshold
        )
        return 0.5 + 0.5 * np.tanh(SIGMOID_SLOPE / 2 * decision_values)


def _tokenize_sample(
    texts: pa.Array,
) -> tuple[SentenceIndex, np.ndarray, list[str], np.ndarray]:
    """Return the sentence index, word ids, vocabulary and a mask of first occurrences per text."""
    word_to_id: dict[str, int] = {}
    batches = [(np.empty(0, np.int32),) * 3 + (np.empty(0, bool),)]
    for batch_slice in iter_slices(texts):
        (sizes, text_ids, _), hashes, decode_words = tokenize_sentences(
            texts[batch_slice]
        )
        _, first_idx, word_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        is_first = np.zeros(len(word_ids), bool)
        is_first[
            np.unique(
                text_ids.repeat(sizes) * len(word_ids) + word_ids, return_index=True
            )[1]
        ] = True
        vocab_ids = [
            word_to_id.setdefault(word, len(word_to_id))
            for word in decode_words(first_idx)
        ]
        batches.append(
            (
                sizes,
                text_ids + batch_slice.start,
                np.array(vocab_ids, np.int32)[word_ids],
                is_first,
            )
        )
    sizes, text_ids, word_ids, is_first = map(np.concatenate, zip(*batches))
    return (
        SentenceIndex(sizes, text_ids, len(texts)),
        word_ids,
        list(word_to_id),
        is_first,
    )


def _count_words(
    word_ids: np.ndarray, is_first: np.ndarray, is_toxic: np.ndarray
) -> tuple:
    """Count each word's occurrences in toxic texts and in all texts.

    A word counts at most once per text and per preceding word, so near-duplicates add nothing.
    """
    bigram_keys = (word_ids * 2 + is_toxic)[is_first].astype(np.int64) << 32 | np.roll(
        word_ids, 1
    )[is_first]
    bigram_keys.sort()
    counts = np.bincount(
        bigram_keys[run_start_mask(bigram_keys)] >> 32,
        minlength=2 * word_ids.max(initial=-1) + 2,
    )
    return counts[1::2], counts[0::2] + counts[1::2]


def _suspects(
    vocab: list[str], toxic_counts: np.ndarray, total_counts: np.ndarray
) -> np.ndarray:
    """Return the ids of words significantly associated with the toxic label, most frequent first.

    The test uses the Wilson lower bound for the word or any of its n-grams. If the sample is too
    small for any word to pass, it falls back to the words closest to passing.
    """

    def wilson_lower_bound(
        positives: np.ndarray, total: np.ndarray, z: float = 3.0
    ) -> np.ndarray:
        spread = z * np.sqrt(positives * (total - positives) / total + z * z / 4)
        return (positives + z * z / 2 - spread) / (total + z * z)

    padded_text = "".join(f" {word} " for word in vocab)
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    word_ids = lengths_to_segment_ids(
        np.array([len(word) + 2 for word in vocab])
    ).astype(np.int32)
    within_word = word_ids[CLUE_LENGTH - 1 :] == word_ids[: 1 - CLUE_LENGTH]
    word_ids = word_ids[: len(within_word)][within_word]
    ngram_hashes = np.zeros(within_word.sum(), np.uint64)
    for offset in range(CLUE_LENGTH):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += code_points[offset : offset + len(within_word)][within_word]
    sorted_hashes = np.sort(ngram_hashes)
    ngram_ids = sorted_hashes[run_start_mask(sorted_hashes)].searchsorted(ngram_hashes)
    del code_points, ngram_hashes, sorted_hashes
    ngram_bounds = wilson_lower_bound(
        np.bincount(ngram_ids, toxic_counts[word_ids]),
        np.bincount(ngram_ids, total_counts[word_ids]),
    )
    lower_bounds = wilson_lower_bound(toxic_counts, total_counts)
    np.maximum.at(lower_bounds, word_ids, ngram_bounds[ngram_ids])
    base_rate = toxic_counts.sum() / (total_counts.sum() + 1)
    min_rate, min_bound = (
        odds * base_rate / (1 + (odds - 1) * base_rate)
        for odds in (SEEN_ODDS, SURE_ODDS)
    )
    toxic_rates = toxic_counts / total_counts
    lower_bounds[toxic_rates < min(min_rate, toxic_rates.max())] = 0
    suspect_ids = np.flatnonzero(
        lower_bounds >= min(min_bound, 0.8 * lower_bounds.max())
    )
    return suspect_ids[np.argsort(-toxic_counts[suspect_ids], kind="stable")]


def _obfuscate_suspect_words(
    sentences: list[list[str]], suspect_words: set[str]
) -> None:
    """Insert a random letter into each suspect word, in place, for robustness to obfuscation."""
    rng = Random(0)
    for words in sentences:
        for i, word in enumerate(words):
            if word in suspect_words:
                insert_pos = rng.randint(1, len(word))
                words[i] = (
                    word[:insert_pos] + rng.choice(ascii_lowercase) + word[insert_pos:]
                )


def _select_threshold(text_scores: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the lowest threshold whose sample error rate is within 0.001 of the minimum."""
    candidates = np.linspace(0, 4, 41)
    error_rates = ((text_scores >= candidates[:, None]) != is_toxic).mean(axis=1)
    return float(candidates[(error_rates <= error_rates.min() + 0.001).argmax()])


def _append_top_n(
    selected: np.ndarray, candidates: np.ndarray, scores: np.ndarray, n: int
) -> np.ndarray:
    remaining = np.setdiff1d(candidates, selected, assume_unique=True)
    return np.concatenate(
        [selected, remaining[np.argsort(-scores[remaining], kind="stable")[:n]]]
    )
