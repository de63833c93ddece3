"""Weakly supervised named entity recognition (NER) that also works on caseless text.

Training labels come from capitalisation in mixed-case text, and from bylines for caseless scripts,
so no annotated data is needed. A classifier learns BIO tags (begins, continues, outside) using only
lower-cased words and their neighbours. It can therefore also tag words where case is uninformative:
in all-caps headlines, at the start of a sentence and in caseless scripts.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    element_at,
    explode,
    get,
    initcap,
    lit,
    ln,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import BooleanType

from newsloom.operators.groups import salted_lookup
from newsloom.schemas import DOUBLE, INT, STRING, STRING_ARRAY, record
from newsloom.scratch import checkpoint_rows, materialize

# Pickle this module by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TAGS = OUTSIDE, BEGINS, CONTINUES = "outside", "begins", "continues"

# Features extracted for each word. Each template is hashed into its own bucket range, which
# caps the model at 1.3 million rows regardless of the training set size.
FEATURE_TEMPLATES = (
    ("word",),
    ("before",),
    ("after",),
    ("before", "word"),
    ("word", "after"),
)
BUCKETS_PER_FEATURE = 2**18
SMOOTHING = 0.2

_LOG_ODDS = record(begins=DOUBLE, continues=DOUBLE)

# Matches a word in a cased script, a run of one caseless script, or any other single character. A
# capital after three or more lower-case letters starts a new token, to handle missing spaces.
_TOKEN_PATTERN = (
    r"\p{LC}[\p{Ll}\p{M}]{3,}|\p{LC}[\p{LC}\p{M}]*"
    r"|\p{IsHan}+|\p{IsHiragana}+|[\p{IsKatakana}ー]+|[\p{Lo}\p{Lm}][\p{Lo}\p{Lm}\p{M}]*"
    r"|[^\p{Zs}]"
)

# Token shape codes.
_LOWER = "a"
_TITLE = "T"
_CAPITALS = "A"
_CASELESS = "c"
_STOP = "."
_OTHER = "-"
_NAME_SHAPES = (_TITLE, _CAPITALS, _CASELESS)


def train_entity_model(articles: DataFrame, model_path: str) -> DataFrame:
    """Train on title, description and author, save the model and apply it to the articles.

    Returns the same output as :func:`extract_entities`.
    """
    tokenized = checkpoint_rows(_tokenize_articles(articles, "author"))
    words = _words(tokenized)
    bylines = (
        tokenized.select("author")
        .distinct()
        .select(_pieces(col("author")).alias("parts"))
    )
    bylines = materialize(bylines.filter(size("parts") > 0))
    _fit(_build_training_examples(words, bylines), model_path)
    mentions = checkpoint_rows(_extract_mentions(words, model_path))
    _find_organisation_suffixes(mentions, bylines).write.parquet(
        f"{model_path}/designators"
    )
    return _described(mentions, model_path)


def extract_entities(articles: DataFrame, model_path: str) -> DataFrame:
    """Extract entities from title and description using a saved model.

    Returns one row per ``id`` and ``entity``. ``kind`` is ``person`` or ``organisation``.
    ``caseless_mentions`` counts the ``mentions`` written in all caps or in a caseless script.
    """
    return _described(
        _extract_mentions(_words(_tokenize_articles(articles)), model_path), model_path
    )


def _pieces(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _token_shape(piece: Column) -> Column:
    # Fast path: classify the most common tokens without a regex; "{" is the character after "z".
    return (
        when((piece >= "a") & (piece < "{"), _LOWER)
        .when(piece.isin(*".\n!?:>"), _STOP)
        .when(piece == ",", _OTHER)
        .when(piece.rlike(r"^\p{Ll}"), _LOWER)
        .when(piece.rlike(r"^\p{LC}.*\p{Ll}"), _TITLE)
        .when(piece.rlike(r"^\p{LC}"), _CAPITALS)
        .when(piece.rlike(r"^\p{L}"), _CASELESS)
        .otherwise(_OTHER)
    )


def _tokenize_articles(articles: DataFrame, *columns: str) -> DataFrame:
    """Return each text's tokens and shapes, padded with newlines so every word has neighbours."""
    pad = lit("")
    tokens = _pieces(concat_ws("\n", pad, pad, "title", "description", pad)).alias(
        "pieces"
    )
    shapes = transform("pieces", _token_shape)
    return articles.select("id", *columns, tokens).withColumn("shapes", shapes)


def _words(tokenized: DataFrame) -> DataFrame:
    """Explode to one row per ``written`` word, with its lower-cased context window and shapes."""

    def get_at_offset(column: str, offset: int) -> Column:
        return get(column, col("at") + offset)

    # Project the neighbours immediately, so exploded rows don't each carry the full token array.
    # Use an outer explode, or Spark infers a filter that tokenizes the text a second time.
    return (
        tokenized.select(
            "id", "pieces", "shapes", posexplode_outer("shapes").alias("at", "shape")
        )
        .filter(~col("shape").isin(_STOP, _OTHER))
        .select(
            "id",
            "at",
            get_at_offset("pieces", 0).alias("written"),
            lower(get_at_offset("pieces", -1)).alias("before"),
            lower(get_at_offset("pieces", 0)).alias("word"),
            lower(get_at_offset("pieces", 1)).alias("after"),
            get_at_offset("shapes", -2).alias("shape_two_before"),
            get_at_offset("shapes", -1).alias("shape_before"),
            "shape",
            get_at_offset("shapes", 1).alias("shape_after"),
        )
    )


def _hashed_features() -> list[Column]:
    """Return a word's case-insensitive hashed features; null if the neighbour used isn't a word.

    Capitalisation can't show whether a sentence starts with an entity, so sentence boundaries
    must not become features.
    """
    is_word = {
        side: ~col(f"shape_{side}").isin(_STOP, _OTHER) for side in ("before", "after")
    }
    features = []
    for i, template in enumerate(FEATURE_TEMPLATES):
        feature = i * BUCKETS_PER_FEATURE + pmod(F.hash(*template), BUCKETS_PER_FEATURE)
        for side in is_word.keys() & template:
            feature = when(is_word[side], feature)
        features.append(feature)
    return features


def _build_training_examples(words: DataFrame, bylines: DataFrame) -> DataFrame:
    """Derive weak labels from capitalisation and bylines, dropping ambiguous words."""
    byline_tags = materialize(
        bylines.select(posexplode("parts").alias("place", "written"))
        .filter(_token_shape(col("written")) == _CASELESS)
        .groupBy("written")
        .agg(when(F.min("place") == 0, BEGINS).otherwise(CONTINUES).alias("byline_tag"))
    )
    shape, prev_shape, prev2_shape = map(
        col, ("shape", "shape_before", "shape_two_before")
    )
    next_is_title = col("shape_after") == _TITLE
    # A sentence's first word is always capitalised, and a long run may be two adjacent entities.
    is_ambiguous = (prev2_shape == _STOP) | ((prev2_shape == _TITLE) & next_is_title)
    capitalised_tag = when(prev_shape == _TITLE, when(~is_ambiguous, CONTINUES)).when(
        prev_shape != _STOP, when(next_is_title, BEGINS).otherwise(OUTSIDE)
    )
    tag = (
        when(shape == _LOWER, OUTSIDE)
        .when(shape == _TITLE, capitalised_tag)
        .when(shape == _CASELESS, coalesce("byline_tag", lit(OUTSIDE)))
    )
    caseless = salted_lookup(
        words.filter(shape == _CASELESS), byline_tags, "written", ["id", "at"]
    )
    all_words = caseless.unionByName(
        words.filter(shape != _CASELESS), allowMissingColumns=True
    )
    return all_words.withColumn("tag", tag).dropna(subset="tag")


def _fit(examples: DataFrame, model_path: str) -> None:
    """Fit naive Bayes and save tag priors and feature weights as log odds against ``outside``.

    Counts are divided by their tag's prior before smoothing. Plain additive smoothing would bias
    every infrequent feature towards the rare tags.
    """
    counts = materialize(
        examples.select("tag", explode(array(*_hashed_features())).alias("clue"))
        .dropna(subset="clue")
        .groupBy("clue")
        .agg(*[count_if(col("tag") == tag).alias(tag) for tag in TAGS])
    )
    # Every example has exactly one feature from the first template.
    sums = (
        counts.filter(col("clue") < BUCKETS_PER_FEATURE).agg(*map(F.sum, TAGS)).first()
    )
    tag_counts = [(count or 0) + 1 for count in sums]
    tag_probs = {tag: count / sum(tag_counts) for tag, count in zip(TAGS, tag_counts)}
    scaled = {tag: col(tag) / tag_probs[tag] + SMOOTHING for tag in TAGS}

    weights = [ln(scaled[tag] / scaled[OUTSIDE]).alias(tag) for tag in _LOG_ODDS.names]
    counts.select("clue", *weights).write.parquet(f"{model_path}/evidence")
    priors = [
        lit(math.log(tag_probs[tag] / tag_probs[OUTSIDE])).alias(tag)
        for tag in _LOG_ODDS.names
    ]
    examples.sparkSession.range(0, 1, 1, 1).select(*priors).write.parquet(
        f"{model_path}/priors"
    )


def _score_words(words: DataFrame, model_path: str) -> DataFrame:
    """Score candidate words with the log odds that each ``begins`` or ``continues`` an entity.

    ``completes`` is the ``continues`` score without its prior. It applies when the previous word
    began an entity, which must then continue.
    """
    spark = words.sparkSession
    priors = spark.read.schema(_LOG_ODDS).parquet(f"{model_path}/priors").first()
    saved_weights = spark.read.schema(record(_LOG_ODDS, clue=INT)).parquet(
        f"{model_path}/evidence"
    )
    # Safe to broadcast: the size is bounded by the number of hash buckets.
    weights = broadcast(
        saved_weights.select("clue", struct(*_LOG_ODDS.names).alias("adds"))
    )

    def add_weight(score_col: str, tag: str) -> Column:
        return col(score_col) + coalesce(col("adds")[tag], lit(0.0))

    initial_scores = {
        name: lit(odds) for name, odds in (priors.asDict() | {"completes": 0.0}).items()
    }
    score_updates = {tag: add_weight(tag, tag) for tag in _LOG_ODDS.names}
    score_updates["completes"] = add_weight("completes", CONTINUES)
    shape, prev_shape, next_shape = map(col, ("shape", "shape_before", "shape_after"))
    is_candidate = (
        prev_shape.isin(*_NAME_SHAPES)
        | next_shape.isin(*_NAME_SHAPES)
        | (shape == _CASELESS)
    )
    scored = words.filter(shape.isin(*_NAME_SHAPES) & is_candidate).withColumns(
        initial_scores
    )
    for feature in _hashed_features():
        joined = scored.withColumn("clue", feature).join(weights, "clue", "left")
        scored = joined.withColumns(score_updates).drop("clue", "adds")
    return scored


def _extract_mentions(words: DataFrame, model_path: str) -> DataFrame:
    """Return one row per entity mention. Unambiguous capitalisation overrides the model.

    Words are never shuffled, so each text's rows stay contiguous and in order.
    """
    shape = col("shape")
    prev_shape = col("shape_before")
    candidates = _score_words(words, model_path).select(
        "id",
        when(shape == _CAPITALS, initcap("written"))
        .otherwise(col("written"))
        .alias("part"),
        prev_shape.isin(*_NAME_SHAPES).alias("adjoins"),
        (shape == _TITLE).alias("titled"),
        ((shape == _TITLE) & (prev_shape != _STOP)).alias("certain"),
        ((shape == _CASELESS) & (col("begins") > 0)).alias("unspaced"),
        "begins",
        "continues",
        "completes",
    )
    schema = record(
        id=words.schema["id"].dataType, parts=STRING_ARRAY, caseless=BooleanType()
    )
    return candidates.mapInArrow(_decode_mention_batches, schema)


def _decode_mention_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Decode mentions per batch, buffering the last run of adjacent words until it is complete."""
    pending = []
    for batch in batches:
        run_starts = np.flatnonzero(~_numbers(batch, "adjoins"))
        last_run_start = int(run_starts[-1]) if len(run_starts) else 0
        if len(run_starts) and (pending or last_run_start):
            yield _decode_mentions(
                pa.concat_batches([*pending, batch.slice(0, last_run_start)])
            )
            pending = []
        pending.append(batch.slice(last_run_start))
    if pending:
        yield _decode_mentions(pa.concat_batches(pending))


def _decode_mentions(words: pa.RecordBatch) -> pa.RecordBatch:
    """Group scored words into entity mentions.

    An entity's first two words are scored jointly, so a high score can offset a low one.
    """
    is_adjacent, begins, continues = (
        _numbers(words, x) for x in ("adjoins", "begins", "continues")
    )
    # is_adjacent is false for the first word, so np.roll's wraparound has no effect.
    starts_pair = np.roll(is_adjacent, -1) & (
        begins + np.roll(_numbers(words, "completes"), -1) > 0
    )
    is_likely = np.maximum(begins, continues) > 0
    is_entity = (
        _numbers(words, "certain")
        | is_likely
        | starts_pair
        | (is_adjacent & np.roll(starts_pair, 1))
    )
    is_continuation = is_adjacent & np.roll(is_entity, 1) & (continues >= begins)

    entity_words = words.filter(is_entity)
    starts = np.flatnonzero(~is_continuation[is_entity])
    offsets = np.append(starts, len(entity_words)).astype("int32")
    mentions = {
        "id": entity_words["id"].take(starts),
        "parts": pa.ListArray.from_arrays(offsets, entity_words["part"]),
        "caseless": ~np.logical_or.reduceat(_numbers(entity_words, "titled"), starts),
    }
    # Require multiple words, except in scripts that can write a full name without spaces.
    unspaced = np.logical_or.reduceat(_numbers(entity_words, "unspaced"), starts)
    return pa.record_batch(mentions).filter((np.diff(offsets) > 1) | unspaced)


def _numbers(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].to_numpy(zero_copy_only=False)


def _find_organisation_suffixes(mentions: DataFrame, bylines: DataFrame) -> DataFrame:
    """Find words such as "Institute" that end many distinct entities but few author names."""

    def count_suffixes(df: DataFrame, count_col: str) -> DataFrame:
        suffix = element_at("parts", -1).alias("ending")
        return (
            df.select("parts")
            .distinct()
            .groupBy(suffix)
            .agg(F.count("*").alias(count_col))
        )

    suffix_counts = count_suffixes(mentions, "names")
    share = col("names") / suffix_counts.agg(F.sum("names")).scalar()
    expected_authors = share * bylines.agg(F.count("*")).scalar()
    return (
        suffix_counts.join(count_suffixes(bylines, "authors"), "ending", "left")
        .filter(expected_authors >= 5 * (coalesce("authors", lit(0)) + 1))
        .select("ending")
    )


def _described(mentions: DataFrame, model_path: str) -> DataFrame:
    reader = mentions.sparkSession.read.schema(record(ending=STRING))
    org_suffixes = reader.parquet(f"{model_path}/designators")
    entity_type = when(col("ending").isNull(), "person").otherwise("organisation")
    return (
        mentions.join(org_suffixes, element_at("parts", -1) == col("ending"), "left")
        .groupBy(
            "id", array_join("parts", " ").alias("entity"), entity_type.alias("kind")
        )
        .agg(
            F.count("*").alias("mentions"),
            count_if("caseless").alias("caseless_mentions"),
        )
    )
