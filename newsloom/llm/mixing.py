"""Mix sources to target weights using Poisson resampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from newsloom.llm.documents import text_or_empty, join_document_results
from newsloom.operators.groups import find_skewed_keys
from newsloom.scratch import materialize

# Broadcast the per-source CDF tables up to this total number of 8-byte entries.
BROADCAST_ENTRIES = 2_000_000

# Copies of a document are generated in blocks of this size so they can be spread across tasks.
COPIES_PER_TASK = 256


def temperature_weights(
    docs: DataFrame, exponent: float = 0.5, size: Column | None = None
) -> DataFrame:
    """Compute a ``weight`` for each ``source`` as its size raised to ``exponent``.

    An exponent of 1 keeps the original proportions, and 0 weights all sources equally. See
    ``mix_sources`` for ``size``.
    """
    return docs.groupBy("source").agg(
        F.pow(_total_size(size), exponent).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so each ``source`` appears in proportion to its ``weight``.

    The expected output size is ``epochs`` times the corpus size, measured in documents or by
    ``size`` (e.g. a token count). This determines each source's sampling ``rate``. A document's
    number of ``copies`` is drawn from the inverse Poisson CDF using a hash of seed, id and text,
    so it is deterministic across task retries and clusters. Each zero-based ``copy`` gets a
    ``shuffle_key`` that sets its partition and its order within it. This gives a uniform global
    shuffle without the extra scan a global sort would need.

    A null source is treated as a separate source. Sources without a positive weight or size are
    excluded, weights for missing sources are ignored, and duplicate weights are summed. Null and
    empty texts are sampled normally. Rows with the same id and text each produce the same number
    of copies. Empty input returns no rows. The four output columns overwrite existing columns of
    the same name.
    """
    if epochs <= 0:
        raise ValueError("epochs must be positive")
    cdf_tables = materialize(
        _with_poisson_cdf(_sampling_rates(docs, weights, epochs, size))
    )
    n_entries, max_rate = cdf_tables.agg(
        F.sum(F.size("cumulative")), F.max("rate")
    ).first()
    can_broadcast = (n_entries or 0) <= BROADCAST_ENTRIES
    sample_hash = xxhash64(lit(seed), "doc_id", text_or_empty())

    def sample_copy_count(cdf: Column) -> dict[str, Column]:
        uniform = shiftrightunsigned("shuffle_key", 11) / float(1 << 53)
        cdf_index = F.size(F.filter(cdf["cumulative"], lambda prob: prob <= uniform))
        return {"rate": cdf["rate"], "copies": cdf["fewest"] + cdf_index}

    sampled = join_document_results(
        docs.withColumn("shuffle_key", sample_hash),
        _source_key(),
        broadcast(cdf_tables) if can_broadcast else cdf_tables,
        sample_copy_count,
        popular=(
            None
            if can_broadcast
            else find_skewed_keys(cdf_tables.select("source", "rows"))
        ),
        spread_by=["shuffle_key"],
    )
    copies = _explode_copies(sampled.filter(col("copies") > 0), max_rate or 0)
    keyed = copies.withColumn("shuffle_key", xxhash64("shuffle_key", "copy"))
    return keyed.repartition("shuffle_key").sortWithinPartitions("shuffle_key")


def _source_key() -> Column:
    return struct(col("source").cast("string").alias("name")).alias("source")


def _total_size(size: Column | None) -> Column:
    return F.count("*") if size is None else F.sum(size)


def _sampling_rates(
    docs: DataFrame, weights: DataFrame, epochs: float, size: Column | None
) -> DataFrame:
    source_sizes = materialize(
        docs.groupBy(_source_key()).agg(
            F.count("*").alias("rows"), _total_size(size).alias("size")
        )
    )
    valid_weights = weights.filter(nanvl(col("weight").cast("double"), lit(0.0)) > 0)
    target_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_sources = source_sizes.filter(col("size") > 0).join(
        target_weights, "source"
    )
    target_fraction = col("weight") / weighted_sources.agg(F.sum("weight")).scalar()
    rate = (
        target_fraction
        * epochs
        * source_sizes.agg(F.sum("size")).scalar()
        / col("size")
    )
    return weighted_sources.select("source", "rows", rate.alias("rate"))


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add each rate's Poisson CDF as a ``cumulative`` array starting at ``fewest`` copies.

    The CDF covers ten standard deviations on each side of the mean; the remaining tails are below
    the resolution of a 53-bit uniform sample. Probabilities are computed from the ratios of
    consecutive terms to avoid underflow at large rates.
    """
    rate, count = col("rate"), col("count")
    half_width = 10 * sqrt(rate) + 15
    min_copies = greatest(floor(rate - half_width), lit(0))
    cumulative_window = Window.partitionBy("source").orderBy(count)
    log_ratio = when(count > min_copies, log(rate / count)).otherwise(0.0)
    return (
        rates.withColumn(
            "count", explode(sequence(min_copies, ceil(rate + half_width)))
        )
        .withColumn("mass", exp(F.sum(log_ratio).over(cumulative_window)))
        .withColumn("mass", F.sum("mass").over(cumulative_window))
        .withColumn(
            "share", col("mass") / F.max("mass").over(Window.partitionBy("source"))
        )
        .groupBy(*rates.columns)
        .agg(
            F.min(count).alias("fewest"),
            sort_array(collect_list("share")).alias("cumulative"),
        )
    )


def _explode_copies(sampled: DataFrame, max_rate: float) -> DataFrame:
    copy_index = col("copy")
    last_index = col("copies") - 1
    blocks = sampled.withColumn(
        "copy", explode(sequence(lit(0), last_index, lit(COPIES_PER_TASK)))
    )
    if max_rate > COPIES_PER_TASK:
        is_high_rate = col("rate") > COPIES_PER_TASK
        repartitioned = blocks.filter(is_high_rate).repartition("shuffle_key", "copy")
        blocks = blocks.filter(~is_high_rate).union(repartitioned)
    copy_indices = sequence(
        copy_index, least(copy_index + (COPIES_PER_TASK - 1), last_index)
    )
    return blocks.withColumn("copy", explode(copy_indices))
