"""Score documents by the likelihood of their subword lattice.

Subword pieces never span whitespace, so a text's lattice is the concatenation of its word
lattices. The forward algorithm therefore runs once per distinct word in the corpus, and a
document's log probability is the sum over its tokens: its words followed by an end-of-sequence
(EOS) token, represented by the empty string.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
)

from newsloom.llm.batches import (
    as_bytes,
    as_lists,
    as_struct,
    slice_by_size,
    split_words,
    batched_text_udf,
)
from newsloom.llm.documents import document_key, text_or_empty, join_document_results
from newsloom.llm.lattice import PieceModel, piece_weights
from newsloom.operators.groups import find_skewed_keys, salted_join
from newsloom.scratch import materialize
from newsloom.session import session_defaults

# Maximum token length in the lookup table sent to every task, which bounds the table's size.
_SHORT_TOKEN_BYTES = 64

_COUNT_BATCH_BYTES = 4 << 20

# Keep batches small: a task holds the texts and their rare tokens in both Python and the JVM.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": _COUNT_BATCH_BYTES}


def load_vocabulary(path: str) -> PieceModel:
    """Load pieces and scores from a SentencePiece model file. Executors never read the file."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in range(len(processor))
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    return PieceModel(piece_weights(scores))


def score_documents(
    docs: DataFrame,
    vocabulary: PieceModel,
    training: Column,
    corpus_share: float = 0.5,
    max_common_tokens: int = 1 << 17,
) -> DataFrame:
    """Add ``score``: the log10 probability of the text, marginalised over all segmentations.

    Text is ASCII-lowercased and split on ASCII whitespace. Pieces come from ``vocabulary``. Their
    weights are interpolated with their expected frequencies in the rows where ``training`` is
    true. ``corpus_share`` is the weight given to those frequencies; 0 uses only the vocabulary.

    ``base_score`` is a baseline: the log10 probability under an add-one-smoothed unigram model of
    whole tokens in the training rows. ``n_tokens`` is the document's token count, ``n_known`` the
    number of those seen in training, and ``train_tokens`` the total training token count. Values
    for up to ``max_common_tokens`` frequent tokens are sent to every task and the rest are joined;
    this limit doesn't affect the result.

    A null or empty text contains only the EOS token. Duplicate rows each count in training, ids
    may be null or non-unique, and a null ``training`` is treated as false. Empty input returns no
    rows. Output columns overwrite existing columns of the same name.
    """
    if not 0 <= corpus_share < 1:
        raise ValueError("corpus_share must be at least 0 and less than 1")
    with session_defaults(docs.sparkSession, _SMALL_BATCH_CONF):
        counts = materialize(token_counts(docs, training))
        token_scores, n_train_tokens = _score_tokens(counts, vocabulary, corpus_share)
        sums = _sum_token_values(
            docs, token_scores, ["n_known", "base_score", "score"], max_common_tokens
        )
    return join_document_results(
        docs,
        document_key(),
        sums,
        lambda result: {
            "n_tokens": result["n_tokens"],
            "n_known": F.round(result["n_known"]).cast("long"),
            "train_tokens": lit(n_train_tokens).cast("long"),
            "base_score": result["base_score"],
            "score": result["score"],
        },
    )


def token_counts(docs: DataFrame, training: Column) -> DataFrame:
    """Count each ``token`` in all rows (``occurrences``) and in training rows (``trained``)."""
    texts = docs.select(
        text_or_empty().alias("text"), training.eqNullSafe(True).alias("training")
    )
    return (
        texts.mapInArrow(
            _count_tokens, "token string, occurrences bigint, trained bigint"
        )
        .groupBy("token")
        .agg(
            F.sum("occurrences").alias("occurrences"), F.sum("trained").alias("trained")
        )
    )


def _score_tokens(
    counts: DataFrame, vocabulary: PieceModel, corpus_share: float
) -> tuple[DataFrame, int]:
    """Return the per-token values to sum for each document, and the training token count."""
    train_counts = counts.filter(col("trained") > 0)
    total, n_distinct = train_counts.agg(
        coalesce(F.sum("trained"), lit(0)), count("*")
    ).first()
    model = vocabulary
    if corpus_share:
        model = vocabulary.blended_with(
            _expected_counts(train_counts, vocabulary), corpus_share
        )

    log_likelihood_udf = batched_text_udf(
        lambda tokens: pa.array(model.log_likelihoods(as_bytes(tokens)) / np.log(10)),
        "double",
    )
    score_columns = {
        "n_known": (col("trained") > 0).cast("double"),
        "base_score": log10((col("trained") + 1) / (total + n_distinct + 1)),
        "score": log_likelihood_udf("token"),
    }
    return materialize(counts.withColumns(score_columns)), total


def _tokenize_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens in the batch, including one EOS per text, and each token's row index."""
    words = split_words(pc.ascii_lower(texts))
    eos_tokens = pa.array([""] * len(texts), words.values.type)
    return (
        pa.concat_arrays([words.values, eos_tokens]),
        np.r_[words.owners, np.arange(len(texts))],
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _COUNT_BATCH_BYTES
        ):
            tokens, row_indices = _tokenize_batch(batch["text"][rows])
            encoded = tokens.dictionary_encode()
            token_ids = encoded.indices.to_numpy()
            n_distinct = len(encoded.dictionary)
            in_training = batch["training"][rows].to_numpy(zero_copy_only=False)[
                row_indices
            ]
            yield pa.record_batch(
                {
                    "token": encoded.dictionary,
                    "occurrences": np.bincount(token_ids, minlength=n_distinct),
                    "trained": np.bincount(
                        token_ids[in_training], minlength=n_distinct
                    ),
                }
            )


def _expected_counts(train_counts: DataFrame, model: PieceModel) -> np.ndarray:
    """Compute expected piece counts over the training tokens. Collects at most a row per piece."""
    vocab_size = len(model.probabilities)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size)
        for batch in batches:
            counts += model.expected_counts(
                as_bytes(batch["token"]), batch["trained"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts = train_counts.select("token", "trained").mapInArrow(
        count_pieces, "piece bigint, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), vocab_size
    )


def _sum_token_values(
    docs: DataFrame,
    token_scores: DataFrame,
    value_columns: Sequence[str],
    max_common_tokens: int,
) -> DataFrame:
    """Return ``n_tokens`` and the sums of ``value_columns`` over the tokens of each ``doc``."""
    short_tokens = token_scores.filter(octet_length("token") <= _SHORT_TOKEN_BYTES)
    threshold = _frequency_threshold(short_tokens, max_common_tokens)
    common = (
        short_tokens.filter(col("occurrences") > threshold)
        .select("token", *value_columns)
        .toArrow()
    )
    fields = "".join(f"{name}: double, " for name in value_columns)
    sum_common_udf = batched_text_udf(
        partial(_sum_common_tokens, common.combine_chunks()),
        f"struct<n_tokens: bigint, {fields}rare: array<string>>",
    )
    partial_sums = docs.select(
        document_key(), sum_common_udf(text_or_empty()).alias("sums")
    )
    common_sums = materialize(partial_sums.select("doc", "sums.*"))

    is_rare = (col("occurrences") <= threshold) | (
        octet_length("token") > _SHORT_TOKEN_BYTES
    )
    rare_tokens = token_scores.filter(is_rare)
    rare_values = salted_join(
        common_sums.select("doc", explode("rare").alias("token")),
        rare_tokens.select("token", *value_columns),
        "token",
        ["doc"],
        find_skewed_keys(rare_tokens.select("token", "occurrences")),
        "inner",
    )
    terms = common_sums.drop("rare").unionByName(
        rare_values.drop("token"), allowMissingColumns=True
    )
    rows_per_doc = count("n_tokens")
    return terms.groupBy("doc").agg(
        F.max("n_tokens").alias("n_tokens"),
        *[(F.sum(name) / rows_per_doc).alias(name) for name in value_columns],
    )


def _frequency_threshold(counts: DataFrame, token_budget: int) -> int:
    """Use a coarse histogram to find a frequency that at most ``token_budget`` tokens exceed."""
    bins = counts.groupBy(floor(4 * log2("occurrences")))
    histogram = bins.agg(count("*"), F.max("occurrences")).collect()
    for _, bin_count, max_occurrences in sorted(histogram, reverse=True):
        token_budget -= bin_count
        if token_budget < 0:
            return max_occurrences
    return 0


def _sum_common_tokens(common: pa.Table, texts: pa.Array) -> pa.Array:
    tokens, row_indices = _tokenize_batch(texts)
    lookup_indices = pc.index_in(tokens, common["token"]).fill_null(-1).to_numpy()
    hits = np.flatnonzero(lookup_indices >= 0)
    misses = np.flatnonzero(lookup_indices < 0)
    misses = misses[np.argsort(row_indices[misses], kind="stable")]
    sums = {
        name: np.bincount(
            row_indices[hits], common[name].to_numpy()[lookup_indices[hits]], len(texts)
        )
        for name in common.column_names[1:]
    }
    return as_struct(
        n_tokens=np.bincount(row_indices, minlength=len(texts)),
        **sums,
        rare=as_lists(tokens.take(misses), row_indices[misses], len(texts)),
    )
