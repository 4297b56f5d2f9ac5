"""Mixing sources to target weights.

Each source gets a word budget. Its documents stand in a hash-random order; the
mix takes them from the front until the budget is reached, after whole epochs if
the budget is above the source's size. Ranges of that order are sorted and
summed apart, and the sums of the ranges before are added, so no task holds a
source. Only the cut of each source is kept: a second read of the documents
compares each with its source's cut, and no text is shuffled.

Defined results: a null source is a source of its own; empty and null texts
have size 0 and give 0 words; fully equal rows stand at one place of the order
and share what the mix takes there.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickboard.llm.other_columns import keeping_other_columns
from tickboard.llm.running_totals import with_running_totals
from tickboard.llm.staging import staged
from tickboard.llm.texts import SPACES, n_spaced_words

RANGE_ROWS = 200_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_epochs: float) -> DataFrame:
    """``sizes`` (source, source_size, ...) with ``target``: the words to take from each source.

    ``share`` times all words is dealt out by weight: sources in code point order, null
    last, weigh ``weights``, repeating. No source gets over ``most_epochs`` times its size;
    what is above goes to the others by weight. Sources are filled up in the order in which
    they reach their limit, which gives the level for the rest. One row per source.
    """
    everyone = Window.partitionBy()
    earlier = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    levels = (
        sizes.withColumn("weight", F.get(F.array(*[F.lit(w) for w in weights]), place % len(weights)))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("full_words", F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
        .withColumn("level", (F.sum("source_size").over(everyone) * F.lit(float(share)) - F.col("full_words")) / F.col("open_weight"))
    )
    level = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everyone)
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return levels.select(*sizes.columns, target.alias("target"))


def mix_order(seed: int) -> Column:
    """The place of a document in its source's hash-random order."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def source_cuts(docs: DataFrame, weights: tuple[int, ...], share: float, most_epochs: float, seed: int) -> DataFrame:
    """One row per source: source_size, target, whole ``epochs``, and the cut of the last one.

    Documents before ``cut_at`` give all their words once more; those at it give ``cut_words``.
    """
    places = staged(
        docs.select("source", mix_order(seed).alias("place"), n_spaced_words(F.col("text")).alias("size"))
        .groupBy("source", "place")
        .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("copies")),
        "mix-places",
    )
    sizes = places.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_places"))
    targets = source_targets(sizes, weights, share, most_epochs)
    goals = (
        targets.withColumn("epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
        .withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))
        .withColumn("n_ranges", F.ceil(F.col("n_places") / RANGE_ROWS))
        .withColumnRenamed("source", "source_of")
    )
    goals = staged(goals, "mix-goals")
    same = F.col("source").eqNullSafe(F.col("source_of"))
    share_of_order = (F.col("place") / F.lit(2.0**64)) + 0.5
    ranged = places.join(goals.select("source_of", "n_ranges"), same).select(
        *places.columns, F.least(F.floor(share_of_order * F.col("n_ranges")), F.col("n_ranges") - 1).alias("order_range")
    )
    summed = with_running_totals(ranged, ["source"], "order_range", ["place"], {"words_before": "size"})
    at_cut = (
        summed.join(goals.select("source_of", "rest"), same)
        .where((F.col("words_before") <= F.col("rest")) & (F.col("words_before") + F.col("size") > F.col("rest")))
        .groupBy(F.col("source").alias("cut_source"))
        .agg(
            F.min("place").alias("cut_at"),
            F.min_by(F.floor((F.col("rest") - F.col("words_before")) / F.col("copies")), "place").alias("cut_words"),
        )
    )
    return goals.join(at_cut, F.col("source_of").eqNullSafe(F.col("cut_source")), "left").select(
        "source_of", "source_size", "target", "epochs", "cut_at", "cut_words"
    )


@keeping_other_columns(("doc_id", "text", "source"), ("size", "source_size", "target", "taken"))
def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most_epochs: float = 2.0, seed: int = 7
) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with size, source_size, target and ``taken``.

    ``taken`` counts the words that the mix takes of the document over all epochs. The
    document at the cut of its source gives only the words up to the exact budget. Columns
    of ``docs`` under those names are replaced.
    """
    added = ["size", "source_size", "target", "taken"]
    own = [c for c in docs.columns if c not in added]
    cuts = staged(source_cuts(docs, weights, share, most_epochs, seed), "mix-cuts")
    sized = docs.select(*own, n_spaced_words(F.col("text")).alias("size"), mix_order(seed).alias("_place"))
    last_epoch = (
        F.when(F.col("_place") < F.col("cut_at"), F.col("size"))
        .when(F.col("_place") == F.col("cut_at"), F.least("size", "cut_words"))
        .otherwise(0)
    )
    taken = (F.col("epochs") * F.col("size") + last_epoch).cast("long")
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("source_of"))).select(
        *own, "size", "source_size", "target", taken.alias("taken")
    )


@keeping_other_columns(("text", "n_chars", "size", "taken"))
def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The documents of the mix: one row per epoch; the one at the cut of its source gives its first ``taken`` words.

    Texts without words give no row. ``n_chars``, where there is one, follows the text.
    """
    size, words = F.col("size"), F.col("_words")
    whole = F.floor(F.col("taken") / F.greatest(size, F.lit(1)))
    parts = F.concat(F.array_repeat(size, whole.cast("int")), F.array(F.col("taken") - whole * size))
    each = mixed.withColumn("_words", F.explode(parts)).where(words > 0)
    inner = F.ltrim(F.col("text"), F.lit(SPACES))
    rest = F.element_at(F.split(inner, r"[\x20\x09-\x0D]+", words + 1), -1)
    start = F.rtrim(F.left(inner, F.length(inner) - F.length(rest)), F.lit(SPACES))
    cut = each.withColumn("text", F.when(words == size, F.col("text")).otherwise(start)).drop("_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in mixed.columns else cut
