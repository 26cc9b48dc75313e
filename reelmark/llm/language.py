"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over hashed byte trigrams, counted over all labelled
texts. Each word is assumed to come from one language, and expectation-maximisation estimates the
mixture weights. Languages are then added in descending order of weight if they raise the
log-likelihood by more than a penalty. An extra component models text in unknown languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from reelmark.llm.documents import sanitize_text
from reelmark.llm.words import LOWER_CASE, find_words
from reelmark.llm.workers import ship_library, sliced_udf, slices

UNDETERMINED = "und"
TRIGRAM_BITS = 16
PREDICTION_SCHEMA = "struct<lang: string, score: double, shares: map<string, double>>"

_BUCKETS = 1 << TRIGRAM_BITS
_EM_STEPS = 10
# Floor on a word's relative likelihood, so a name or loanword cannot rule out a language.
_MIN_LIKELIHOOD = 1e-3
# Lowercase ASCII letters, keep non-ASCII bytes, and map all other bytes to spaces.
_LETTERS = np.array(
    [
        LOWER_CASE[byte] if byte > 127 or chr(byte).isalpha() else ord(" ")
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities, with one row per language and a final uniform row for unknown text.

    Each language selected for a document costs ``penalty`` times the log of the document's word count.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    penalty: float = 2.0

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the full text's primary ``lang``, ``score`` and language ``shares``.

        The score is the primary language's share of the words, times the probability that it fits
        better than the unselected languages. Ties are broken alphabetically. Returns ``und`` with
        score 0 if the text is null or has no letters, or if the model has no languages.
        """
        return sliced_udf(self._identify, PREDICTION_SCHEMA, 1 << 18)(
            sanitize_text(text)
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        num_langs = len(self.languages)
        is_scorable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & (
            num_langs > 0
        )
        primary_langs = np.full(len(texts), num_langs)
        scores = np.zeros(len(texts))
        shares = np.zeros((len(texts), num_langs))
        if is_scorable.any():
            mixtures = _Mixtures(*self._word_likelihoods(texts.filter(is_scorable)))
            weights, log_liks = mixtures.choose_sets(self.penalty)
            best_langs = np.lexsort(
                (-log_liks[:num_langs], -weights[:num_langs]), axis=0
            )[0]
            best_idx = best_langs, np.arange(len(best_langs))
            unselected_odds = np.where(
                weights == 0, np.exp(np.minimum(log_liks - log_liks[best_idx], 50)), 0
            )
            primary_langs[is_scorable], shares[is_scorable] = best_langs, weights[
                :num_langs
            ].T.round(6)
            scores[is_scorable] = np.minimum(
                weights[best_idx] / (1 + unselected_odds.sum(axis=0)), 1
            ).round(6)
        names = pa.array([*self.languages, UNDETERMINED])
        rows, columns = np.nonzero(shares)
        offsets = lengths_to_offsets(np.count_nonzero(shares, axis=1)).astype(np.int32)
        shares_by_lang = pa.MapArray.from_arrays(
            offsets, names.take(columns), shares[rows, columns]
        )
        fields = [names.take(primary_langs), scores, shares_by_lang]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "shares"])

    def _word_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return word likelihoods relative to the best component, and the word count of each text."""
        trigrams, word_counts = _hash_trigrams(texts)
        log_liks = [
            np.add.reduceat(row.take(trigrams.values), trigrams.offsets[:-1])
            for row in self.log_probabilities
        ]
        # Divide by 3 because each byte appears in three trigrams, so they are not independent.
        log_ratios = (log_liks - np.max(log_liks, axis=0)) / 3
        return (
            np.exp(np.maximum(log_ratios, np.float32(np.log(_MIN_LIKELIHOOD)))),
            word_counts,
        )


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_languages: int = 256,
) -> LanguageModel:
    """Train a trigram model on the full text of every document with a language label.

    The model has a fixed size per language, and exceeding ``max_languages`` raises ``ValueError``.
    Null texts are treated as empty, duplicate rows are all counted, and other columns are ignored.
    """
    ship_library()
    labelled = docs.select(F.col(lang_col).cast("string"), sanitize_text(text_col))
    labelled = labelled.toDF("lang", "text").where(F.isnotnull("lang"))
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"{lang_col} names more than {max_languages} languages")
    partial_counts = labelled.mapInArrow(
        _count_trigrams, "lang string, bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages) + 1, _BUCKETS))
    counts[pc.index_in(totals["lang"], languages), totals["bucket"]] = totals["count"]
    # Witten-Bell smoothing: the probability of an unseen trigram grows with the distinct count.
    unseen_mass = np.count_nonzero(counts, axis=1, keepdims=True) + 1
    smoothed = (counts + unseen_mass / _BUCKETS) / (
        counts.sum(axis=1, keepdims=True) + unseen_mass
    )
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(smoothed).astype(np.float32)
    )


@dataclass(frozen=True)
class _Mixtures:
    """Word likelihoods, one row per component, for concatenated texts of at least one word each."""

    likelihoods: np.ndarray
    word_counts: np.ndarray

    def choose_sets(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights of each text's best mixture and the text's log-likelihood per component."""
        num_components = len(self.likelihoods)
        text_indices = np.arange(len(self.word_counts))
        full_weights, upper_bound = self._fit(
            np.ones((num_components, len(text_indices)))
        )
        ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
        component_log_liks = self._per_text(np.log(self.likelihoods))
        weights = np.zeros_like(component_log_liks)
        weights[component_log_liks.argmax(axis=0), text_indices] = 1
        best_scores = component_log_liks.max(axis=0)
        cost = penalty * np.log1p(self.word_counts)
        for num_extra in range(1, num_components):
            candidates = np.flatnonzero(upper_bound - num_extra * cost > best_scores)
            if not len(candidates):
                break
            fitted, log_liks = self._take(candidates)._fit(
                ranks[:, candidates] <= num_extra
            )
            scores = log_liks - num_extra * cost[candidates]
            improved = scores > best_scores[candidates]
            best_scores[candidates[improved]], weights[:, candidates[improved]] = (
                scores[improved],
                fitted[:, improved],
            )
        return weights, component_log_liks

    def _fit(self, component_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fit the selected components with EM and return the mixture weights and log-likelihood."""
        weights = component_mask / component_mask.sum(axis=0)
        for _ in range(_EM_STEPS):
            joint = np.repeat(weights.astype(np.float32), self.word_counts, axis=1)
            joint *= self.likelihoods
            marginal = joint.sum(axis=0)
            joint /= marginal
            weights = self._per_text(joint) / self.word_counts
        return weights, self._per_text(np.log(marginal))

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, lengths_to_offsets(self.word_counts)[:-1], axis=-1
        ).astype(float)

    def _take(self, text_indices: np.ndarray) -> "_Mixtures":
        word_indices = concat_ranges(
            lengths_to_offsets(self.word_counts)[text_indices],
            self.word_counts[text_indices],
        )
        return _Mixtures(
            self.likelihoods.take(word_indices, axis=1), self.word_counts[text_indices]
        )


def _hash_trigrams(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the hash bucket of the trigram centred on each word byte, and word counts per text."""
    data, offsets = Ragged.of_bytes(texts)
    padded = Ragged(
        np.insert(_LETTERS[data], offsets, ord(" ")), offsets + np.arange(len(offsets))
    )
    starts, ends, word_offsets = find_words(padded)
    bytes_u32 = padded.values.astype(np.uint32)
    codes = (bytes_u32[:-2] << 16 | bytes_u32[1:-1] << 8 | bytes_u32[2:])[
        padded.values[1:-1] != ord(" ")
    ]
    buckets = (codes * np.uint32(0x9E3779B1) >> 32 - TRIGRAM_BITS).astype(np.intp)
    return Ragged(buckets, lengths_to_offsets(ends - starts)), np.diff(word_offsets)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch["lang"].unique():
            counts = counts_by_lang.setdefault(
                lang.as_py(), np.zeros(_BUCKETS, np.int64)
            )
            for chunk in slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                counts += np.bincount(
                    _hash_trigrams(chunk)[0].values, minlength=_BUCKETS
                )
    for lang, counts in counts_by_lang.items():
        buckets = np.flatnonzero(counts)
        langs = pa.repeat(lang, len(buckets))
        yield pa.record_batch(
            {"lang": langs, "bucket": buckets, "count": counts[buckets]}
        )
