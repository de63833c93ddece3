"""Rank documents by quality, learned from pairwise preferences (Bradley and Terry, 1952).

A document's merit (its latent quality score) is a weighted sum of its text features. The
probability that it is preferred to another is the logistic function of their merit difference.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from newsloom.llm.batches import as_bytes, split_words, batched_text_udf
from newsloom.llm.documents import text_or_empty, with_derived_columns

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    "\n",
    ".,",
    "!?",
    "#$%&*+<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_TABLE = np.array(
    [[chr(code) in chars for chars in _CHARACTER_CLASSES] for code in range(256)]
)

# Smoothing terms added to ratio denominators so that short texts don't produce extreme values.
_EXTRA_BYTES, _EXTRA_WORDS = 48, 8

# Histogram bin width and absolute clipping bound for merits.
_MERIT_STEP, _MERIT_BOUND = 0.01, 200.0

_QUANTILES = np.linspace(0, 1, 1001)
_PAIRINGS_PER_DOCUMENT = 16


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_rate: float | None = None,
    max_pairs: int = 20_000,
) -> DataFrame:
    """Fit a ranking to ``labels`` (``doc_id``, ``quality`` 0 or 1) and flag low-quality documents.

    Adds ``merit``, ``score`` (the probability of being preferred to a document at the threshold)
    and ``accepted`` (``score >= 0.5``). The threshold is the ``reject_rate`` quantile of all
    document merits. It defaults to the quantile, in steps of 0.001, that best matches the labels.
    The ranking is fitted on at most ``max_pairs`` pairs, and its features use only the text.

    A null text is scored as an empty string. Identical texts get identical scores, so ties are
    accepted or rejected together. Null labels, labels with a null or unknown id, and conflicting
    labels with no majority are ignored. With no labels, every document is accepted. Empty input
    returns no rows. Output columns overwrite existing columns of the same name.
    """
    weights = fit_ranking(docs, preferences_from_labels(labels, max_pairs), max_pairs)
    merits = docs.select("doc_id", merit(weights).alias("merit"))
    threshold = quantile_threshold(merits, labels, reject_rate)

    def build_output_columns(doc_merit: Column) -> dict[str, Column]:
        score = 1 / (1 + exp(threshold - doc_merit))
        return {"merit": doc_merit, "score": score, "accepted": score >= 0.5}

    return with_derived_columns(docs, merit(weights), build_output_columns)


def preferences_from_labels(labels: DataFrame, max_pairs: int = 20_000) -> DataFrame:
    """Sample up to ``max_pairs`` pairs of a positive ``winner`` and a negative ``loser``.

    Documents are hashed into buckets over several rounds, and one document of each class is picked
    per bucket. Using an aggregation avoids cross joining or sorting the labels.
    """
    majority_labels = _majority_labels(labels)
    minority_class_size = min(
        majority_labels.agg(count_if("good"), count_if(~col("good"))).first()
    )
    n_rounds = min(_PAIRINGS_PER_DOCUMENT, max_pairs)
    n_buckets = max(1, min(minority_class_size, max_pairs // n_rounds))
    sample_hash = xxhash64("deal", "doc_id")
    return (
        majority_labels.withColumn("deal", explode(lit(list(range(n_rounds)))))
        .groupBy("deal", pmod(sample_hash, lit(n_buckets)))
        .agg(
            min_by("doc_id", when(col("good"), sample_hash)).alias("winner"),
            min_by("doc_id", when(~col("good"), sample_hash)).alias("loser"),
        )
        .select("winner", "loser")
        .dropna()
    )


def fit_ranking(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    l2_penalty: float = 1e-3,
) -> list[float]:
    """Fit feature weights that maximise the likelihood of each ``winner`` beating its ``loser``.

    If there are more than ``max_pairs`` id pairs, a deterministic sample is used to bound the data
    that is broadcast and collected. Pairs with an unknown id are ignored. If several texts share
    an id, the one with the smallest hash is used.
    """
    valid_pairs = preferences.select("winner", "loser").dropna()
    pairs = valid_pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs).toArrow()
    paired_ids = docs.sparkSession.createDataFrame(pairs, valid_pairs.schema).select(
        explode(array("winner", "loser")).alias("doc_id")
    )
    features_udf = batched_text_udf(
        lambda texts: text_features(texts).tolist(), "array<double>"
    )
    features = dict(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(paired_ids), "doc_id", "left_semi")
        .select(
            "doc_id",
            features_udf("text").alias("features"),
            xxhash64("text").alias("lot"),
        )
        .groupBy("doc_id")
        .agg(min_by("features", "lot"))
        .collect()
    )
    differences = [
        np.subtract(features[pair["winner"]], features[pair["loser"]])
        for pair in pairs.to_pylist()
        if pair["winner"] in features and pair["loser"] in features
    ]
    if not differences:
        return [0.0] * text_features(pa.array([""])).shape[1]
    return _minimise_logistic_loss(np.array(differences), l2_penalty).tolist()


def merit(weights: Sequence[float]) -> Column:
    """Compute the merit of the ``text`` column using the fitted feature weights."""
    merit_udf = batched_text_udf(
        lambda texts: pa.array(
            (text_features(texts) * weights)
            .sum(axis=1)
            .clip(-_MERIT_BOUND, _MERIT_BOUND)
        ),
        "double",
    )
    return merit_udf(text_or_empty())


def quantile_threshold(
    merits: DataFrame, labels: DataFrame, reject_rate: float | None = None
) -> float:
    """Return the ``merit`` threshold at the ``reject_rate`` quantile, as closely as ties allow.

    Uses an exact histogram of all merits with a bounded number of bins. If ``reject_rate`` is
    None, picks the quantile with the fewest misclassified labels, breaking ties by widest margin.
    """
    binned = merits.groupBy(
        "doc_id", floor(col("merit") / _MERIT_STEP).alias("step")
    ).count()
    histogram = (
        binned.join(_majority_labels(labels), "doc_id", "left")
        .groupBy("step")
        .agg(F.sum("count"), count_if("good"), count_if(~col("good")))
        .collect()
    )
    if not histogram:
        return 0.0
    bins, *counts = np.array(sorted(histogram)).T
    # Split n rejects the first n bins.
    rejected, positives, negatives = (np.r_[0, np.cumsum(count)] for count in counts)
    lower = np.r_[bins[0] - 1, bins + 1]
    upper = np.r_[bins, bins[-1] + 2]
    quantiles = _QUANTILES if reject_rate is None else [reject_rate]
    splits = sorted(
        {int(np.abs(rejected - q * rejected[-1]).argmin()) for q in quantiles}
    )
    best_split = min(
        splits, key=lambda i: (positives[i] - negatives[i], lower[i] - upper[i])
    )
    return float(lower[best_split] + upper[best_split]) / 2 * _MERIT_STEP


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix of character, word and repetition features with one row per text."""
    byte_arrays = [np.frombuffer(text, np.uint8) for text in as_bytes(texts)]
    byte_counts = np.array([np.bincount(text, minlength=256) for text in byte_arrays])
    char_ratios = (
        byte_counts
        @ _BYTE_CLASS_TABLE
        / (byte_counts.sum(axis=1)[:, None] + _EXTRA_BYTES)
    )

    words, row_indices, word_counts = split_words(pc.ascii_lower(texts))
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    lengths = pc.binary_length(words).to_numpy()
    is_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)

    def word_ratio(word_rows: np.ndarray) -> np.ndarray:
        return np.bincount(word_rows, minlength=len(texts)) / (
            word_counts + _EXTRA_WORDS
        )

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        starts = np.flatnonzero(
            row_indices[: len(row_indices) - n + 1] == row_indices[n - 1 :]
        )
        hashes = np.zeros(len(starts), np.int64)
        for offset in range(n):
            hashes = (hashes + word_ids[starts + offset]) * 0x2545F4914F6CDD1D
        keys = np.sort(row_indices[starts] << 42 | hashes >> 22 & (1 << 42) - 1)
        return word_ratio(keys[1:][np.diff(keys) == 0] >> 42)

    return np.column_stack(
        [
            char_ratios,
            word_ratio(row_indices[is_alpha & (lengths <= 3)]),
            word_ratio(row_indices[lengths > 20]),
            word_ratio(
                row_indices[1:][(np.diff(word_ids) == 0) & (np.diff(row_indices) == 0)]
            ),
            duplicate_ngram_ratio(1),
            duplicate_ngram_ratio(3),
            np.log1p(word_counts),
        ]
    )


def _majority_labels(labels: DataFrame) -> DataFrame:
    """Return the majority label of each ``doc_id`` as the boolean ``good``, dropping ties."""
    votes = labels.select("doc_id", col("quality").cast("double")).dropna()
    means = votes.groupBy("doc_id").agg(avg("quality").alias("mean"))
    return means.filter(col("mean") != 0.5).select(
        "doc_id", (col("mean") > 0.5).alias("good")
    )


def _minimise_logistic_loss(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise mean log(1 + exp(-weights . difference)) plus an L2 penalty by Newton's method."""
    scale = np.sqrt(np.mean(differences**2, axis=0)) + 0.01
    scaled = differences / scale
    weights = np.zeros(len(scale))
    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = l2_penalty * weights - error_prob @ scaled / len(scaled)
        hessian = (scaled.T * error_prob * (1 - error_prob)) @ scaled / len(scaled)
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(scale)), gradient)
        weights -= step / max(1.0, np.linalg.norm(step))
        if np.abs(step).max() < 1e-9:
            break
    return weights / scale
