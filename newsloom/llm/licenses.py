"""Finding license wordings by diagonal voting, with built-in functions only.

A word k-gram that a document shares with a template votes for a diagonal: its position in the
document minus its position in the template. A verbatim copy puts all its votes on one diagonal;
inserted or deleted words move the following votes to a neighbouring one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from newsloom.llm.documents import (
    document_key,
    plain_words,
    text_or_empty,
    join_document_results,
)

# Templates of up to this many words in all are broadcast. More are joined by a shuffle.
BROADCAST_WORDS = 300_000

# In that shuffle, the occurrences of a k-gram are shared among this many tasks.
_SALTS = 64


def scan_licenses(
    docs: DataFrame, templates: DataFrame, gram_words: int = 3, max_drift: int = 8
) -> DataFrame:
    """Add ``licenses``: every span that matches a template, in the order of the text.

    ``templates`` has a ``label``, a ``text`` and a ``min_score``. Words are compared without
    punctuation and with A to Z lower-cased. A span has ``first_word`` and ``last_word``, from 0,
    the ``label``, and a ``score``: the words that agree in order, in runs of at least
    ``gram_words``, as a share of the template or of the span, whichever is longer. So a
    ``min_score`` of 1 finds exactly the verbatim occurrences, overlapping ones too. Lower ones
    bridge insertions and deletions of up to ``max_drift`` words each.

    Null and empty texts get an empty list. Repeated rows get the same list, and ids may be null
    or shared. Templates without words or label are ignored, repeated ones count once, and a null
    ``min_score`` means 1. An empty table gives no rows. A column ``licenses`` is replaced.
    """
    votes = _collect_diagonal_votes(docs, templates, gram_words)
    spans = _verify_bands(_merge_diagonals(votes, max_drift))
    listed = spans.groupBy("doc").agg(sort_array(collect_set("span")).alias("spans"))
    return join_document_results(
        docs,
        document_key(),
        listed,
        lambda found: {"licenses": coalesce(found["spans"], array())},
    )


def _collect_diagonal_votes(
    docs: DataFrame, templates: DataFrame, gram_words: int
) -> DataFrame:
    """Per ``doc``, ``template`` and ``diagonal``, the template ``places`` that vote for it."""
    length = size("words")
    template = struct(
        xxhash64("words").alias("id"),
        "label",
        coalesce(col("min_score").cast("double"), lit(1.0)).alias("min_score"),
        length.alias("length"),
        least(length, lit(gram_words)).alias("width"),
    )
    usable = (
        templates.select(
            "label", "min_score", plain_words(text_or_empty()).alias("words")
        )
        .filter(col("label").isNotNull() & (length > 0))
        .select(template.alias("template"), "words")
    )
    widths, total = usable.agg(collect_set("template.width"), F.sum(length)).first()
    widths = sorted(widths) or [gram_words]

    width = col("template.width")
    gram = F.slice(
        array(*[col("ahead")[step] for step in _ngram_column_names(gram_words)]),
        1,
        width,
    )
    positions = (
        usable.select("template", _explode_ngrams(gram_words).alias("place", "ahead"))
        .filter(col("place") + width <= col("template.length"))
        .select(
            "template", "place", gram.alias("expected"), xxhash64(gram).alias("hash")
        )
    )
    hashes = [
        xxhash64(*[col("ahead")[step] for step in _ngram_column_names(n)])
        for n in widths
    ]
    grams = (
        docs.select(document_key(), plain_words(text_or_empty()).alias("words"))
        .select("doc", _explode_ngrams(gram_words).alias("at", "ahead"))
        .withColumn("hash", explode(array(*hashes)))
    )
    if (total or 0) <= BROADCAST_WORDS:
        matches = grams.join(broadcast(positions), "hash")
    else:
        copied = positions.withColumn("salt", explode(lit(list(range(_SALTS)))))
        salted = grams.withColumn("salt", pmod(F.hash("doc"), lit(_SALTS)))
        matches = salted.join(copied, ["hash", "salt"])

    # Equal hashes only suggest a vote; it counts if the words themselves are equal.
    place = when(gram == col("expected"), col("place"))
    diagonal = (col("at") - col("place")).alias("diagonal")
    return matches.groupBy("doc", "template", diagonal).agg(
        collect_set(place).alias("places")
    )


def _ngram_column_names(count: int) -> list[str]:
    return [f"word{step}" for step in range(count)]


def _explode_ngrams(count: int) -> Column:
    """A row for each position in ``words``, with the ``count`` words from there; null past them."""
    shifted = [
        F.slice("words", step + 1, size("words")).alias(name)
        for step, name in enumerate(_ngram_column_names(count))
    ]
    return posexplode(arrays_zip(*shifted))


def _merge_diagonals(votes: DataFrame, max_drift: int) -> DataFrame:
    """Merge neighbouring diagonals, and sort the ``votes`` of each band along the document."""
    spare_words = floor(col("template.length") * (1 - col("template.min_score")))
    in_order = Window.partitionBy("doc", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(in_order)
    located = transform(
        "places",
        lambda place: struct(
            (place + col("diagonal")).alias("at"), place.alias("place")
        ),
    )
    return (
        votes.withColumn("opens", gap > least(spare_words, lit(max_drift)))
        .withColumn("band", count_if("opens").over(in_order))
        .groupBy("doc", "template", "band")
        .agg(sort_array(flatten(collect_list(located))).alias("votes"))
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """The ``span`` of each band in which enough words agree in the template's order."""
    width = col("template.width")

    def chain(words: Column, at: Column, place: Column) -> Column:
        return struct(words.alias("words"), at.alias("at"), place.alias("place"))

    def extended(so_far: Column, vote: Column) -> Column:
        new_words = least(
            width, vote["at"] - so_far["at"], vote["place"] - so_far["place"]
        )
        longer = chain(so_far["words"] + new_words, vote["at"], vote["place"])
        return when(new_words > 0, longer).otherwise(so_far)

    def as_span(whole: Column) -> Column:
        first = get("votes", 0)["at"]
        last = whole["at"] + width - 1
        score = whole["words"] / greatest("template.length", last - first + 1)
        return struct(
            first.alias("first_word"),
            last.alias("last_word"),
            col("template.label").alias("label"),
            score.alias("score"),
        )

    span = aggregate("votes", chain(lit(0), -width, -width), extended, as_span)
    return bands.withColumn("span", span).filter(
        (size("votes") > 0) & (col("span.score") >= col("template.min_score"))
    )
