"""Sum per-word model weights for each text, for any vocabulary size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, explode_outer

from newsloom.operators.groups import find_skewed_keys, salted_join

BROADCAST_BYTES = 32 * 2**20

# Estimated broadcast size of one word, excluding its weights.
_WORD_BYTES = 80


class WordWeights:
    """A table of ``word``, its ``articles`` count and an array of ``width`` integer ``weights``.

    The most frequent words are broadcast, up to a size limit, so most weights are summed map-side.
    The remaining words use a shuffle join and contribute to the totals in the same way.
    """

    def __init__(self, words: DataFrame, width: int):
        self._width = width
        max_broadcast_rows = BROADCAST_BYTES // (_WORD_BYTES + 8 * width)
        doc_freq = col("articles")
        top_freqs = (
            words.select(doc_freq)
            .orderBy(doc_freq.desc())
            .limit(max_broadcast_rows + 1)
        )
        num_rows, cutoff = top_freqs.agg(count("*"), F.min(doc_freq)).first()
        self._common, self._rare = words, None
        if num_rows > max_broadcast_rows:
            self._common = words.filter(doc_freq > cutoff)
            self._rare = words.filter(doc_freq <= cutoff)
            self._popular = find_skewed_keys(self._rare.select("word", doc_freq))

    def totals(self, df: DataFrame, *key: str) -> DataFrame:
        """Sum the weights of ``words`` into a ``totals`` array per ``key``; nulls if none match."""
        words = df.select(*key, explode_outer("words").alias("word"))
        weighted = words.join(broadcast(self._common.drop("articles")), "word", "left")
        if self._rare is not None:
            unmatched = weighted.filter(col("weights").isNull()).drop("weights")
            rare_matches = salted_join(
                unmatched, self._rare, "word", key, self._popular, "inner"
            )
            weighted = weighted.unionByName(rare_matches.drop("articles"))
        sums = [F.sum(col("weights")[i]) for i in range(self._width)]
        return weighted.groupBy(*key).agg(array(*sums).alias("totals"))
