"""Benchmark passages in training texts, by a positional inverted index.

The index holds postings of the training corpus: term, document and word
position. Only terms that the benchmark needs are in it: of every window of
``window`` words its two rarest, counted over the whole corpus. Lists of the same
item are shifted by the term's place in it and intersected: where the two rare
terms of a window meet at one shift, the window may stand there, and its words
are compared with the document's. The same postings also tell where an item's
rare terms stand close together though words between them have changed.

Everything is Spark SQL. A word is a run of letters, digits or characters
outside ASCII; only the case of A-Z is ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.llm.joins import broadcast_if_small
from tabsmith.workspace import ensure_checkpoint_dir

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null."""
    lower = F.translate(text.cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _NO_WORD), "")


def rare_windows(items: DataFrame, docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """The different windows of each item, and the terms to look them up by.

    Windows have ``item_id``, ``start`` and ``both``, the places of the two terms
    that the corpus has least often as bits (place modulo 64). Terms have
    ``item_id``, ``place``, ``term`` and ``bit``. Of windows with the same words
    the first is taken, so an item that repeats itself has few.
    """
    placed = items.select("item_id", F.posexplode(words(F.col("text"))).alias("place", "term")).withColumn("bit", F.expr("shiftleft(1L, place % 64)")).checkpoint()
    wanted = placed.select("term").distinct()
    counts = docs.select(F.explode(words(F.col("text"))).alias("term")).join(broadcast_if_small(wanted), "term", "left_semi").groupBy("term").count()
    counted = placed.join(counts, "term", "left").withColumn("rarity", F.struct(F.coalesce("count", F.lit(0)).alias("n"), "place", "bit"))
    size = F.count("*").over(Window.partitionBy("item_id"))
    own = Window.partitionBy("item_id").orderBy("place").rowsBetween(0, window - 1)
    ranked = counted.select(
        "item_id", "place", size.alias("size"), F.slice(F.array_sort(F.collect_list("rarity").over(own)), 1, 2).alias("rarest"), F.collect_list("term").over(own).alias("words")
    )
    # Windows begin at each place from which the item has words enough; a shorter item is one window.
    begun = ranked.where(F.col("place") <= F.greatest(F.col("size") - window, F.lit(0)))
    first = begun.groupBy("item_id", "words").agg(F.min(F.struct("place", "rarest")).alias("first")).select("item_id", "first.*").checkpoint()
    terms = first.select("item_id", F.explode("rarest.place").alias("place")).distinct().join(placed, ["item_id", "place"]).checkpoint()
    both = F.aggregate("rarest", F.lit(0).cast("long"), lambda bits, term: bits.bitwiseOR(term["bit"]))
    return first.select("item_id", F.col("place").alias("start"), both.alias("both")), terms


def build_postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term``, ``doc`` and ``position`` of every occurrence of ``terms`` in ``docs``, stored for repeated use."""
    words_of = docs.select("doc", F.posexplode(words(F.col("text"))).alias("position", "term"))
    return words_of.join(broadcast_if_small(terms.select("term").distinct()), "term", "left_semi").select("term", "doc", "position").checkpoint()


def shifted(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc``, ``item_id`` and ``shift``, each posting's position less its term's place in the item, with that place and its bit."""
    return postings.join(broadcast_if_small(terms), "term").select("doc", "item_id", (F.col("position") - F.col("place")).alias("shift"), "place", "bit")


def proximity_matches(postings: DataFrame, terms: DataFrame, slack: int = 5, share: float = 0.5) -> DataFrame:
    """``doc``, ``item_id`` and ``n_near`` where an item's rare terms stand close together in the item's order.

    Up to ``slack`` words may have been added or lost between them. ``n_near`` is
    the largest number of different terms within that slack; at least two and
    ``share`` of the item's must be there.
    """
    total = terms.groupBy("item_id").agg(F.count("*").alias("n_terms"))
    at = shifted(postings, terms)
    # Two rows of bands, half a band apart, so that shifts within the slack share one.
    banded = at.withColumn("band", F.explode(F.array(F.floor(F.col("shift") / (2 * slack)) * 2, F.floor((F.col("shift") + slack) / (2 * slack)) * 2 + 1)))
    near = banded.groupBy("doc", "item_id", "band").agg(F.count_distinct("place").alias("n"))
    best = near.where("n >= 2").groupBy("doc", "item_id").agg(F.max("n").alias("n_near")).join(broadcast_if_small(total), "item_id")
    return best.where(F.col("n_near") >= share * F.col("n_terms")).select("doc", "item_id", "n_near")


def phrase_matches(postings: DataFrame, terms: DataFrame, windows: DataFrame, phrases: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """``doc``, ``item_ids`` and ``n_hit`` of every document with a window of an item."""
    sizes = phrases.select("item_id", F.size("item").alias("size"))
    # A window's two terms are less than 64 places apart, so they have a bit each.
    meet = shifted(postings, terms).groupBy("doc", "item_id", "shift").agg(F.bit_or("bit").alias("met"))
    meet = meet.join(broadcast_if_small(sizes), "item_id").where((F.bit_count("met") >= 2) | (F.col("size") == 1))
    items = phrases.join(windows.groupBy("item_id").agg(F.collect_list(F.struct("start", "both")).alias("windows")), "item_id")
    possible = meet.groupBy("doc", "item_id").agg(F.collect_list(F.struct("shift", "met")).alias("places")).join(items, "item_id")
    possible = possible.groupBy("doc").agg(F.collect_list(F.struct("name", "item", "windows", "places")).alias("possible")).checkpoint()
    texts = docs.join(broadcast_if_small(possible.select("doc")), "doc", "left_semi").dropDuplicates(["doc"]).select("doc", words(F.col("text")).alias("words"))

    def begins(item: Column, place: Column) -> Column:
        """Where in the document windows of ``item`` begin that stand at one shift."""
        def stands(w: Column) -> Column:
            at = place["shift"] + w["start"]
            same = F.slice("words", F.greatest(at, F.lit(0)) + 1, window) == F.slice(item["item"], w["start"] + 1, window)
            # A short item ends before a whole window of the document does.
            short = F.slice("words", F.greatest(at, F.lit(0)) + 1, F.size(item["item"])) == item["item"]
            return (place["met"].bitwiseAND(w["both"]) == w["both"]) & (at >= 0) & F.when(F.size(item["item"]) < window, short).otherwise(same)

        return F.transform(F.filter(item["windows"], stands), lambda w: place["shift"] + w["start"])

    def hits(item: Column) -> Column:
        """Positions of the document's words inside windows of ``item``."""
        starts = F.array_distinct(F.flatten(F.transform(item["places"], lambda place: begins(item, place))))
        last = F.least(F.size(item["item"]), F.lit(window)) - 1
        return F.array_distinct(F.flatten(F.transform(starts, lambda start: F.sequence(start, start + last))))

    found = F.filter(F.transform("possible", lambda item: F.struct(item["name"].alias("name"), hits(item).alias("at"))), lambda item: F.size(item["at"]) > 0)
    matched = texts.join(possible, "doc").select("doc", found.alias("found")).where(F.size("found") > 0)
    return matched.select(
        "doc",
        F.array_sort(F.array_distinct("found.name")).alias("item_ids"),
        F.size(F.array_distinct(F.flatten("found.at"))).cast("long").alias("n_hit"),
    )


def mark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """All rows and columns of ``docs`` with ``item_ids``, ``n_hit`` and ``near_ids``.

    A window is ``window`` consecutive words of an item, or a shorter item whole.
    ``item_ids`` are the ids of the items with a window in the text, in order, as
    text, and ``n_hit`` counts the text's words inside any window found there.
    ``near_ids`` are items whose rare terms stand there close together, whether or
    not a whole window does. A null text has no words and null items are left out;
    every row is searched, those without a ``doc_id`` or with a repeated one too.
    Columns with the names of the three are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Rows are the same document if they share id and text.
    kept = docs.drop("item_ids", "n_hit", "near_ids")
    doc = "doc" + "_" * max(map(len, kept.columns))  # a name that no other column has
    keyed = kept.withColumn(doc, F.struct("doc_id", F.xxhash64("text").alias("text")))
    texts = keyed.where("text is not null").select(F.col(doc).alias("doc"), "text")
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    # Items of one id are told apart by their text until the end.
    items = items.distinct().withColumn("name", F.col("item_id")).withColumn("item_id", F.xxhash64("item_id", "text")).checkpoint()
    phrases = items.select("item_id", "name", words(F.col("text")).alias("item"))

    windows, terms = rare_windows(items, texts, window)
    postings = build_postings(texts, terms)
    found = phrase_matches(postings, terms, windows, phrases, texts, window)
    near = proximity_matches(postings, terms).join(broadcast_if_small(items.select("item_id", "name")), "item_id")
    near = near.groupBy("doc").agg(F.array_sort(F.collect_set("name")).alias("near_ids"))
    marks = found.join(near, "doc", "full_outer").withColumnRenamed("doc", doc).checkpoint()
    none = F.array().cast("array<string>")
    return keyed.join(broadcast_if_small(marks), doc, "left").select(
        *kept.columns, F.coalesce("item_ids", none).alias("item_ids"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("near_ids", none).alias("near_ids")
    )
