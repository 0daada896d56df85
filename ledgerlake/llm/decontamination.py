"""Benchmark passages inside training documents, found through a positional index.

The index holds, for every benchmark word, its places in the documents. A benchmark
item can only occur where its rarest words stand at the right distance from each
other, so the places of those words, each moved back by the word's offset in the
item, are intersected first; the few alignments left are compared word by word.
Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

# Words are runs of letters, digits and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_words(text: Column) -> Column:
    """The words of a text, with an empty string before the first and after the last."""
    return F.split(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), BETWEEN_WORDS)


def small_letters(word: Column) -> Column:
    """A-Z as a-z, other letters as they are."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, _CAPITALS, _CAPITALS.lower()))


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """(item, item_id, place, word, n_words): every word of the distinct items, from place 1."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "text"))
    words = items.select("item", "item_id", F.size(split_words(F.col("text"))) - 2,
                         F.posexplode(split_words(F.col("text"))).alias("place", "word")).toDF(
        "item", "item_id", "n_words", "place", "word")
    return words.where("word <> ''").withColumn("word", small_letters(F.col("word")))


def positional_index(documents: DataFrame, words: DataFrame) -> DataFrame:
    """(term, doc_id, place): where the documents have the words of ``words``.

    Places count from 1. The empty term marks the place before the first and the one
    after the last word, so that every document's length is in the index too.
    """
    empty = documents.sparkSession.createDataFrame([("",)], "word string")
    terms = stored(words.select("word").union(empty).distinct().select(F.xxhash64("word").alias("term")), "terms")
    places = documents.select("doc_id", F.posexplode(split_words(F.col("text"))).alias("place", "word"))
    places = places.select(F.xxhash64(small_letters(F.col("word"))).alias("term"), "doc_id", "place")
    return stored(places.join(terms, "term"), "index")


def _rare_words(words: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """For every window of an item, its two rarest words: distinct (item, place, term, needed).

    A window with a word that no document has cannot occur and asks for nothing.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    rated = words.withColumn("term", F.xxhash64("word")).join(counts, "term", "left")
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term")
    rarest = F.slice(F.array_sort(F.collect_list(order).over(ahead)), 1, 2)
    full = F.col("place") <= F.greatest(F.col("n_words") - window, F.lit(0)) + 1
    seeds = rated.select("item", "n_words", "place", rarest.alias("rare")).where(full).where("rare[0].n > 0")
    return seeds.select("item", F.least("n_words", F.lit(2)).alias("needed"), F.explode("rare").alias("rare")).select(
        "item", "needed", "rare.place", "rare.term").distinct()


def alignments(words: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """(doc_id, item, shift): where an item's rare words stand in a document as in the item,
    ``shift`` words further on."""
    rare = stored(_rare_words(words, index, window), "rare").withColumnRenamed("place", "offset")
    lists = index.join(rare, "term").select("doc_id", "item", (F.col("place") - F.col("offset")).alias("shift"), "needed")
    met = lists.groupBy("doc_id", "item", "shift").agg(F.count("*").alias("n"), F.max("needed").alias("needed"))
    return met.where("n >= needed").select("doc_id", "item", "shift")


def phrase_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: n_words, hits (places of words inside a matched window) and item_ids.

    A window is ``window`` consecutive words of an item, or all words of a shorter one;
    an item without words matches nothing. Null texts have no words. Items without an
    id count as hits but are not listed. doc_id must be unique.
    """
    words = stored(benchmark_words(benchmark), "benchmark")
    index = positional_index(documents, words)
    lengths = index.where(F.col("term") == F.xxhash64(F.lit(""))).groupBy("doc_id").agg(
        (F.max("place") - 1).cast("long").alias("n_words"))
    items = words.groupBy("item").agg(
        F.first("item_id").alias("item_id"),
        F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]).alias("words"))
    found = alignments(words, index, window).join(items, "item").groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "shift", "words")).alias("found"))
    texts = documents.select("doc_id", "text").join(stored(found, "alignments"), "doc_id")
    texts = texts.select("doc_id", "found", F.transform(split_words(F.col("text")), small_letters).alias("own"))

    def aligned(x: Column) -> Column:
        same = F.transform(x["words"], lambda w, i: F.coalesce(F.get("own", x["shift"] + i + 1) == w, F.lit(False)))
        return F.struct(x["item_id"].alias("item_id"), x["shift"].alias("shift"), same.alias("same"),
                        F.least(F.size(same), F.lit(window)).alias("size"))

    def matched(x: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(x["same"]) - x["size"] + 1),
                          lambda s: F.forall(F.slice(x["same"], s, x["size"]), lambda hit: hit))
        hits = F.flatten(F.transform(starts, lambda s: F.sequence(x["shift"] + s, x["shift"] + s + x["size"] - 1)))
        return F.struct(x["item_id"].alias("item_id"), F.array_distinct(hits).alias("hits"))

    texts = texts.select("doc_id", F.transform("found", aligned).alias("found"))
    texts = texts.select("doc_id", F.filter(F.transform("found", matched), lambda x: F.size(x["hits"]) > 0).alias("found"))
    hits = texts.select(
        "doc_id", F.array_distinct(F.flatten(F.col("found.hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.array_compact(F.col("found.item_id")))).alias("item_ids"))
    none = F.array().cast("array<int>"), F.array().cast("array<string>")
    return lengths.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("hits", none[0]).alias("hits"), F.coalesce("item_ids", none[1]).alias("item_ids"))


def proximity_matches(documents: DataFrame, benchmark: DataFrame, terms: int = 4, span: int = 20) -> DataFrame:
    """(doc_id, item_id, place): the ``terms`` rarest words of an item, in any order, within
    ``span`` words that end at ``place``. Items with fewer different words need all of them.
    """
    words = stored(benchmark_words(benchmark), "benchmark")
    index = positional_index(documents, words)
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    rated = words.select("item", "item_id", F.xxhash64("word").alias("term")).distinct().join(counts, "term", "left")
    by_item = Window.partitionBy("item")
    rare = rated.withColumn("rank", F.row_number().over(by_item.orderBy(F.coalesce("n", F.lit(0)), "term"))).where(
        F.col("rank") <= terms).withColumn("needed", F.count("*").over(by_item))
    near = Window.partitionBy("doc_id", "item").orderBy("place").rangeBetween(1 - span, 0)
    met = index.join(stored(rare.select("item", "item_id", "term", "needed"), "rare"), "term")
    met = met.withColumn("different", F.size(F.collect_set("term").over(near)))
    return met.where("different = needed").select("doc_id", "item_id", "place").distinct()
