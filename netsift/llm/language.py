"""Language identification for multilingual texts (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed character n-grams, which gives every word a likelihood per
language. A text is a mixture in which each word comes from one language. Expectation-maximisation (EM) estimates the
proportions, and a language is selected only if it improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.llm.arrays import lengths_to_offsets, slice_texts_by_size, to_list_array
from netsift.operators.batches import Batches, make_arrow_udf, map_batches
from netsift.runtime import (
    collect_bounded,
    repartition_small_input,
    materialize_to_parquet,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
LANGUAGE_RESULT_SCHEMA = "struct<lang:string, score:double, n_words:bigint, mixture:array<struct<lang:string, share:double>>>"

_HASH_BITS = 16
_MAX_NGRAM_ORDER = 4
_SMOOTHING = 0.01
# Floor on a word's relative likelihood, which limits how much a single word can penalize a language.
_MIN_LIKELIHOOD = 1e-5
_EM_STEPS = 15
_TEXT_BYTES_PER_BATCH = 2 * 2**20
_WORD_CELL_BUDGET = 2**25


def _build_vocabulary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words as lowercased, space-delimited code points, plus each token's word id and text index."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    words = tokens.flatten().dictionary_encode()
    joined = pc.binary_join(
        to_list_array(words.dictionary.cast(pa.binary()), [0, len(words.dictionary)]),
        b" ",
    )[0]
    padded = f" {joined.as_py().decode(errors='replace').lower()} "
    text_idx = np.repeat(np.arange(len(texts)), tokens.value_lengths())
    return (
        np.frombuffer(padded.encode("utf-32-le"), "<u4"),
        np.asarray(words.indices),
        text_idx,
    )


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word ids and hashes of all letter n-grams, one order at a time. Either end may be a word boundary."""
    is_letter = np.char.isalpha(code_points.view("<U1"))
    symbols = np.where(is_letter, code_points, ord(" "))
    word_ids = np.cumsum(code_points == ord(" ")) - 1
    hashes = np.ones(len(symbols), np.uint32)
    has_valid_interior = np.ones(len(symbols), dtype=bool)
    for offset in range(min(_MAX_NGRAM_ORDER, len(symbols))):
        n = len(symbols) - offset
        hashes = (hashes[:n] + symbols[offset:]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        if offset < 2:
            starts = np.flatnonzero(is_letter[:n] | is_letter[offset:])
        else:
            has_valid_interior = has_valid_interior[:n] & is_letter[offset - 1 : -1]
            starts = np.flatnonzero(has_valid_interior)
        yield word_ids[starts], (hashes[starts] >> (32 - _HASH_BITS)).astype(np.intp)


def _count_ngrams(batches: Batches) -> Batches:
    counts_by_lang = defaultdict(lambda: np.zeros(2**_HASH_BITS))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in slice_texts_by_size(texts, _TEXT_BYTES_PER_BATCH):
                code_points, token_ids, _ = _build_vocabulary(texts[chunk])
                word_counts = np.bincount(token_ids)
                for word_ids, ngram_hashes in _hash_ngrams(code_points):
                    counts_by_lang[lang.as_py()] += np.bincount(
                        ngram_hashes, word_counts[word_ids], 2**_HASH_BITS
                    )
    for lang, counts in counts_by_lang.items():
        seen = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(seen)),
                "ngram": seen,
                "n": counts[seen].astype(np.int64),
            }
        )


def _estimate_mixtures(
    likelihoods: np.ndarray, n_words: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run batched EM over the allowed languages. Return the proportions (languages x texts) and log-likelihoods."""
    starts = lengths_to_offsets(n_words)[:-1]
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for step in range(_EM_STEPS + 1):
        joint = np.repeat(shares, n_words, axis=1)
        joint *= likelihoods
        marginal = joint.sum(axis=0)
        if step < _EM_STEPS:
            joint /= marginal
            # Clamp near-zero shares to avoid slow subnormal arithmetic.
            shares = (
                np.maximum(np.add.reduceat(joint, starts, axis=1) / n_words, 1e-12)
                * allowed
            ).astype(np.float32)
    return shares / shares.sum(axis=0, dtype=np.float64), np.add.reduceat(
        np.log(marginal), starts, dtype=np.float64
    )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Character n-gram log-probabilities for each language (256 KB per language).

    Each additional language must improve the log-likelihood by ``penalty * ln(1 + words) + penalty_per_word * words``.
    The second term prevents foreign-looking words from accumulating into a false positive in long texts.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    penalty: float = 2.0
    penalty_per_word: float = 0.02

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit on the full text of every row with a non-null ``lang``. Languages whose texts have no letters are skipped."""
        labelled = repartition_small_input(docs.where(F.isnotnull("lang"))).select(
            F.col("lang").cast("string"), "text"
        )
        partial_counts = map_batches(
            labelled, _count_ngrams, "lang string, ngram bigint, n bigint"
        )
        ngram_counts = materialize_to_parquet(
            partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
        )
        lang_rows = collect_bounded(
            ngram_counts.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
        languages = sorted(row.lang for row in lang_rows)
        table = ngram_counts.toArrow()
        counts = np.zeros((len(languages), 2**_HASH_BITS))
        lang_idx = pc.index_in(table["lang"], pa.array(languages, pa.string()))
        counts[np.asarray(lang_idx), np.asarray(table["ngram"])] = np.asarray(
            table["n"]
        )
        lang_totals = counts.sum(axis=1)
        smoothed = (1 - _SMOOTHING) * counts / lang_totals[
            :, None
        ] + _SMOOTHING / 2**_HASH_BITS
        return cls(
            tuple(languages),
            np.log(lang_totals / lang_totals.sum()),
            np.log(smoothed).astype(np.float32),
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``score``, ``n_words`` and ``mixture`` that depends only on the row's full text.

        ``mixture`` lists the selected languages by descending share of words, and ``lang`` is the first of them.
        ``score`` is its share times its posterior probability against the unselected languages. Ties are broken by
        language name. Null texts and texts without letters get ``und`` with score 0, as does every text if the model
        has no languages.
        """
        return make_arrow_udf(self._identify_all, LANGUAGE_RESULT_SCHEMA)(text)

    def _identify_all(self, texts: pa.Array) -> pa.Array:
        max_bytes = min(
            _TEXT_BYTES_PER_BATCH, _WORD_CELL_BUDGET // max(1, len(self.languages))
        )
        return pa.concat_arrays(
            [
                self._identify(texts[chunk])
                for chunk in slice_texts_by_size(texts, max_bytes)
            ]
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        likelihoods, n_words = self._word_likelihoods(texts)
        labels = pa.array([UNDETERMINED, *self.languages])
        shares = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        if likelihoods.size:
            mixtures, scores[n_words > 0] = self._mixtures(
                likelihoods, n_words[n_words > 0]
            )
            shares[n_words > 0, 1:] = mixtures.T
        order = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        components = pa.StructArray.from_arrays(
            [labels.take(order[shares > 0]), shares[shares > 0]], ["lang", "share"]
        )
        columns = [
            labels.take(order[:, 0]),
            scores,
            n_words,
            to_list_array(components, lengths_to_offsets((shares > 0).sum(axis=1))),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang", "score", "n_words", "mixture"]
        )

    def _word_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return likelihoods (languages x words) relative to each word's best language, and the word count per text.

        Words that contain no letters are ignored.
        """
        code_points, token_ids, text_idx = _build_vocabulary(texts)
        vocab_size = token_ids.max() + 1
        log_likelihoods = np.zeros((len(self.languages), vocab_size))
        has_letter = np.zeros(vocab_size, dtype=bool)
        for word_ids, ngram_hashes in _hash_ngrams(code_points):
            has_letter[word_ids] = True
            for row, log_probabilities in zip(log_likelihoods, self.log_probabilities):
                row += np.bincount(
                    word_ids, log_probabilities[ngram_hashes], vocab_size
                )
        # Every n-gram order covers the same characters, so average their log-likelihoods to avoid overcounting.
        relative = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=0, initial=-np.inf))
            / _MAX_NGRAM_ORDER
        )
        token_mask = has_letter[token_ids]
        likelihoods = (
            np.maximum(relative, _MIN_LIKELIHOOD)
            .astype(np.float32)
            .take(token_ids[token_mask], axis=1)
        )
        return likelihoods, np.bincount(text_idx[token_mask], minlength=len(texts))

    def _mixtures(
        self, likelihoods: np.ndarray, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select languages greedily: start with the best one, then try the rest by descending unconstrained share."""
        text_idx = np.arange(len(n_words))
        monolingual_loglik = np.add.reduceat(
            np.log(likelihoods),
            lengths_to_offsets(n_words)[:-1],
            axis=1,
            dtype=np.float64,
        )
        log_posterior = monolingual_loglik + self.log_priors[:, None]
        shares = np.zeros(monolingual_loglik.shape)
        shares[log_posterior.argmax(axis=0), text_idx] = 1
        loglik = (shares * monolingual_loglik).sum(axis=0)
        unconstrained_shares, max_loglik = _estimate_mixtures(
            likelihoods, n_words, np.ones(monolingual_loglik.shape, dtype=bool)
        )
        min_gain = self.penalty * np.log1p(n_words) + self.penalty_per_word * n_words
        for candidate in np.argsort(-unconstrained_shares, axis=0, kind="stable"):
            can_improve = (max_loglik - loglik > min_gain) & (
                shares[candidate, text_idx] == 0
            )
            if can_improve.any():
                active_idx = text_idx[can_improve]
                allowed = shares > 0
                allowed[candidate, text_idx] = True
                active_likelihoods = likelihoods.compress(
                    np.repeat(can_improve, n_words), axis=1
                )
                new_shares, new_loglik = _estimate_mixtures(
                    active_likelihoods, n_words[active_idx], allowed[:, active_idx]
                )
                accepted = new_loglik - loglik[active_idx] > min_gain[active_idx]
                shares[:, active_idx[accepted]], loglik[active_idx[accepted]] = (
                    new_shares[:, accepted],
                    new_loglik[accepted],
                )
        top_idx = shares.argmax(axis=0), text_idx
        unselected_log_posterior = np.logaddexp.reduce(
            np.where(shares > 0, -np.inf, log_posterior), axis=0
        )
        return shares, np.minimum(
            shares[top_idx]
            * np.exp(
                -np.logaddexp(0, unselected_log_posterior - log_posterior[top_idx])
            ),
            1,
        )
