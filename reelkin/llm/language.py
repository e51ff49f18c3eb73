"""Language identification with a per-document mixture model.

Each word is assumed to come from one language, with a likelihood given by its character n-grams.
Expectation-maximisation (EM) estimates each document's mixture weights. A language is included
only if it raises the log-likelihood by more than a penalty. A background component with a uniform
n-gram distribution accounts for words in unknown languages.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelkin.llm.arrays import lengths_to_offsets
from reelkin.llm.files import Batches
from reelkin.llm.texts import (
    TokenizedTexts,
    text_chunks,
    text_slices,
    use_small_batches,
)

UNDETERMINED = "und"

# The model uses 256 KiB per language, so this keeps its broadcast within 64 MiB.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_N_BUCKETS = 2**_BUCKET_BITS
_SMOOTHING = 0.1
_EM_TOLERANCE = 1e-3

# Floor on a word's relative likelihood, since names and loanwords can occur in any language.
_MIN_LIKELIHOOD_RATIO = 1e-4

# The 32-bit golden ratio, an odd multiplier for hashing.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)

_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """The sorted ``languages``, each with a row of ``log_likelihoods`` by n-gram bucket."""

    languages: list[str]
    log_likelihoods: np.ndarray


def _ngram_buckets(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each letter's unigram, forward bigram and centred trigram."""
    positions = np.flatnonzero(words.codes != 0)
    hashed = np.uint32(0)
    for shift in (0, 1, -1):
        hashed = (
            hashed ^ (hashed >> 15) ^ words.codes.take(positions + shift)
        ) * _GOLDEN_RATIO_32
        yield (hashed >> (32 - _BUCKET_BITS)).astype(np.intp)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit a character n-gram model on ``text`` and ``lang``, ignoring rows where either is null.

    Counts are pre-aggregated per partition, so a dominant language does not cause skew.
    """
    use_small_batches(labelled.sparkSession)
    texts = labelled.select(col("text").cast("string"), col("lang").cast("string"))
    texts = texts.where(col("lang").isNotNull())
    labels = sorted(
        row.lang for row in texts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")

    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros(len(labels) * _N_BUCKETS, np.int64)
        offset_by_label = {
            label: index * _N_BUCKETS for index, label in enumerate(labels)
        }
        for chunk in text_chunks(batches):
            words = TokenizedTexts(chunk["text"], with_digits=False)
            offset_by_text = np.array(
                [offset_by_label[label] for label in chunk["lang"].to_pylist()]
            )
            offset_by_letter = np.repeat(
                offset_by_text[words.owners], words.ends - words.starts
            )
            for buckets in _ngram_buckets(words):
                np.add.at(counts, offset_by_letter + buckets, 1)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        texts.mapInArrow(count_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(labels), _N_BUCKETS))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    observed = np.flatnonzero(counts.any(axis=1))
    smoothed = counts[observed] + _SMOOTHING
    log_likelihoods = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        [labels[i] for i in observed], log_likelihoods.astype(np.float32)
    )


def word_likelihoods(words: TokenizedTexts, log_likelihoods: np.ndarray) -> np.ndarray:
    """Return likelihoods relative to each word's maximum: a row per language, then background."""
    lengths = words.ends - words.starts
    ngrams = list(_ngram_buckets(words))
    starts = lengths_to_offsets(lengths)[:-1]
    # All n-gram orders cover the same letters, so average their log-likelihoods instead of summing.
    scores = [
        np.add.reduceat(sum(log_probs.take(buckets) for buckets in ngrams), starts)
        / len(ngrams)
        for log_probs in log_likelihoods
    ]
    scores = np.array([*scores, -math.log(_N_BUCKETS) * lengths])
    return np.exp(
        np.maximum(scores - scores.max(axis=0), math.log(_MIN_LIKELIHOOD_RATIO))
    )


def estimate_proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit one mixture weight per row with EM, and return the weights and the log-likelihood."""
    n_components, n_words = likelihoods.shape
    weights = np.full(n_components, 1 / n_components)
    delta = n_components - 1
    while delta > _EM_TOLERANCE:
        updated = weights * (likelihoods @ (1 / (weights @ likelihoods))) / n_words
        weights, delta = updated, np.abs(updated - weights).max()
    return weights, np.log(weights @ likelihoods).sum()


def select_mixture(likelihoods: np.ndarray, penalty: float) -> dict[int, float]:
    """Select a document's components by penalised likelihood and return their weights by row.

    Components are added in descending order of their weight in the full mixture. Its likelihood is
    an upper bound for any subset, so the search stops once that bound cannot offset the penalty.
    """
    full_weights, upper_bound = estimate_proportions(likelihoods)
    order = np.argsort(-full_weights, kind="stable")
    cost = penalty * math.log1p(likelihoods.shape[1])
    best, best_score = {}, -math.inf
    for size in range(1, len(order) + 1):
        if upper_bound - size * cost <= best_score:
            break
        weights, log_likelihood = estimate_proportions(likelihoods[order[:size]])
        if (score := log_likelihood - size * cost) > best_score:
            best = dict(zip(order.tolist(), weights.tolist(), strict=False))
            best_score = score
    return best


def _predict(likelihoods: np.ndarray, labels: list[str], penalty: float) -> tuple:
    if not labels or not likelihoods.size:
        return UNDETERMINED, 0.0, []
    mixture = select_mixture(likelihoods, penalty)
    detected = [
        (labels[i], min(weight, 1.0))
        for i, weight in mixture.items()
        if i < len(labels)
    ]
    if not detected:
        return labels[np.log(likelihoods[:-1]).sum(axis=1).argmax()], 0.0, []
    detected.sort(key=lambda item: (-item[1], item[0]))
    return *detected[0], detected


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Add each full text's ``languages``, the top one as ``lang_pred`` and its share as ``score``.

    Shares are proportions of the words, and sum to less than 1 if the background is selected.
    A text assigned only to the background gets its most likely language with score 0. A text that
    is null or has no letters, and any text under an empty model, gets ``und`` with score 0. Ties go
    to the language that sorts first. Existing columns with these three names are replaced.

    Args:
        documents: Rows with a ``text`` column. Each is scored independently, without a shuffle.
        model: A model from :func:`fit_languages`.
        penalty: Log-likelihood penalty per additional language, in multiples of the log word count.
    """
    use_small_batches(documents.sparkSession)
    labels = model.languages
    schema = StructType.fromDDL(_PREDICTION_SCHEMA)
    broadcast = documents.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def predict(texts: pa.Array) -> pa.Array:
        predictions = []
        for text_slice in text_slices(texts):
            words = TokenizedTexts(texts[text_slice], with_digits=False)
            per_text = np.split(
                word_likelihoods(words, broadcast.value), words.offsets[1:-1], axis=1
            )
            predictions += [
                _predict(likelihoods, labels, penalty) for likelihoods in per_text
            ]
        return pa.array(predictions, arrow_type)

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for a later filter.
    prediction = predict.asNondeterministic()(col("text").cast("string"))
    predicted = documents.withColumn("languages", prediction)
    return predicted.withColumns(
        {name: col("languages")[name] for name in schema.names}
    )
