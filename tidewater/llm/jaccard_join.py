"""Link documents whose sets of word n-grams are similar, with a size-aware heavy-light join.

Equal sets are one set from the start. For the others, three facts bound the search; none of them
loses a link.

1. Two similar sets share several of their smallest hashes. Only these are counted across the
   corpus, and a set that shares too few with any other is out. That removes most documents. Of the
   rest all n-grams are counted, and most of a set's must occur elsewhere; a passage that many
   documents have in common is not enough.
2. What a small set still shares is enumerated as fixed-size subsets (pairs of n-grams), which few
   unrelated documents have in common. For large sets that would be too many subsets; they scan the
   inverted lists of single n-grams instead. The boundary is the size at which the estimated cost
   of both together is lowest.
3. Documents that share a key are not all paired. Each is compared with one document of its group
   first; later comparisons leave out those already known to be connected.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.llm import texts as tx

STAR_ROUNDS = 2


def _least_overlap(n, percent: int):
    """Fewest elements that a set of size ``n`` shares with a similar one."""
    return -(-n * percent // 100)


def _common(n):
    """Smallest hashes that two similar sets of size ``n`` share at least."""
    return n // 20 + 2


def gram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, ascending, end to end, and the bounds of each text.

    A text with fewer words is one n-gram; a text without words has none.
    """
    b = tx.as_bytes(texts)
    b.data = tx.ASCII_LOWER[b.data]
    starts, ends, text = b.words()
    hashes = tx.span_hashes(b.data, starts, ends)
    grams, first = tx.gram_hashes(hashes, text, words)
    of = text[first]
    counts = np.bincount(text, minlength=len(b))
    for n in range(1, words):
        short, at = tx.gram_hashes(hashes, text, n)
        whole = counts[text[at]] == n
        grams, of = np.r_[grams, short[whole]], np.r_[of, text[at[whole]]]
    grams = grams.view(np.int64)
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    new = np.r_[True, (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])] if len(of) else np.zeros(0, bool)
    return grams[new], np.r_[0, np.cumsum(np.bincount(of[new], minlength=len(b)))]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int64()))


def _profiles(text: Column, words: int, percent: int) -> Column:
    """Struct of a text's set: its hash, its size and as many of its smallest n-grams as can matter."""
    kind = pa.struct([("set", pa.int64()), ("size", pa.int32()), ("low", pa.list_(pa.int64()))])

    def profile(run: pa.Array) -> pa.Array:
        grams, bounds = gram_sets(run, words)
        size = np.diff(bounds)
        total = np.r_[np.uint64(0), np.cumsum(tx.mix(grams.view(np.uint64)))]
        name = tx.mix(total[bounds[1:]] - total[bounds[:-1]] + size.astype(np.uint64)).view(np.int64)
        low = np.minimum(size, size - _least_overlap(size, percent) + _common(size))
        low[100 * size < percent * (size + 1)] = 0  # too small to be similar to any other set
        kept = np.arange(len(grams)) - np.repeat(bounds[:-1], size) < np.repeat(low, size)
        return pa.StructArray.from_arrays([pa.array(name), pa.array(size, pa.int32()), _lists(grams[kept], np.r_[0, np.cumsum(low)])], fields=list(kind))

    def profiles(texts: pa.Array) -> pa.Array:
        return tx.in_runs(profile, texts, kind)

    return tx.computed(profiles, "struct<set:bigint,size:int,low:array<bigint>>", text)


def _whole_sets(text: Column, words: int) -> Column:
    def sets(texts: pa.Array) -> pa.Array:
        return tx.in_runs(lambda run: _lists(*gram_sets(run, words)), texts, pa.list_(pa.int64()))

    return tx.computed(sets, "array<bigint>", text)


def connected(links: DataFrame) -> DataFrame:
    """Stage table of ``set`` and ``root``, the smallest member of each connected group of links ``a``, ``b``."""
    both = workspace.checkpoint(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = workspace.checkpoint(both.groupBy(F.col("a").alias("set")).agg(F.least(F.min("b"), F.first("a")).alias("root")).withColumn("old", F.col("root")))
    while True:
        known = roots.select("set", "root")
        near = both.join(known, both.b == known.set).groupBy(F.col("a").alias("set")).agg(F.min("root").alias("near"))
        step = known.join(near, "set").select("set", F.least("root", "near").alias("next"), "root")
        far = known.select(F.col("set").alias("next"), F.col("root").alias("far"))
        step = workspace.checkpoint(step.join(far, "next", "left").select("set", F.least("next", "far").alias("root"), F.col("root").alias("old")))
        workspace.discard(roots)
        roots = step
        if roots.filter("root != old").isEmpty():
            workspace.discard(both)
            return roots


def _boundary(sets: DataFrame) -> int:
    """Size from which scanning lists is cheaper than enumerating pairs of n-grams."""
    pairs = F.size("rare") * (F.size("rare") - 1) / 2
    scanned = F.aggregate("rare", F.lit(0.0), lambda total, x: total + x.df)
    step = F.floor(4 * F.log2("size")).cast("int")
    rows = sets.groupBy(step.alias("step")).agg(F.sum(pairs).alias("pairs"), F.sum(scanned).alias("scanned")).orderBy("step").collect()
    costs = [(sum(r["pairs"] for r in rows[:i]) + sum(r["scanned"] for r in rows[i:]), i) for i in range(len(rows) + 1)]
    best = min(costs)[1]
    return int(2 ** (rows[best]["step"] / 4)) if best < len(rows) else 1 << 30


def _shared(grams: DataFrame) -> DataFrame:
    """The rows whose n-gram is in more than one set, with the number of sets as ``df``.

    Each n-gram is shuffled once. The most frequent one has no more rows than there are sets.
    """
    return grams.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("token"))).filter("df > 1")


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """Keys of each set, such that any two similar sets have one in common."""
    x = _boundary(sets)
    light = sets.filter(F.col("size") < x).select("set", "size", "shared", F.explode(F.flatten(F.transform(
        F.col("rare"), lambda a, i: F.transform(F.slice("rare", i + 2, F.size("rare")), lambda b: F.xxhash64(a.token, b.token))))).alias("key"))
    # A small set can be similar to a large one near the boundary, so it is in the lists as well.
    heavy = sets.filter(100 * F.col("size").cast("long") >= x * percent).select("set", "size", "shared", F.explode(F.expr("slice(rare, 1, greatest(size(rare) - 1, 1)).token")).alias("key"))
    return light.union(heavy)


def _similar(pairs: DataFrame, lows: DataFrame, wholes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar."""
    side = lambda table, name, column: table.select(F.col("set").alias(name), F.col(column).alias(f"{column}_{name}"), *([F.col("size").alias(f"n_{name}")] if column == "low" else []))
    needed = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    cut = F.least(F.element_at("low_a", -1), F.element_at("low_b", -1))
    above = lambda name: F.col(f"n_{name}") - F.size(F.filter(f"low_{name}", lambda g: g <= cut))
    close = (pairs.join(side(lows, "a", "low"), "a").join(side(lows, "b", "low"), "b")
             .filter(F.size(F.array_intersect("low_a", "low_b")) + F.least(above("a"), above("b")) >= needed)
             .select("a", "b", "n_a", "n_b"))
    both = F.size(F.array_intersect("whole_a", "whole_b"))
    return (close.join(side(wholes, "a", "whole"), "a").join(side(wholes, "b", "whole"), "b")
            .filter(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"))


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: the key, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``words``-word n-grams have at least ``percent``
    percent of their union in common; A-Z count as lower case. ``component_id`` is the smallest key
    that links lead to. A text without words, or null, has 0 n-grams and is linked with nothing.
    Repeated rows are linked with each other; keys may be null or stand for several texts. Sets, and
    rows by key and text, are told apart by 64-bit hashes. ``percent`` must
    be over 50, since the search relies on two n-grams in common.
    """
    if not 50 < percent <= 100:
        raise ValueError(f"percent must be over 50 and at most 100, not {percent}")
    profile, row = F.col("p"), F.xxhash64(key, text).alias("row")
    profiles = workspace.checkpoint(
        docs.select(F.col(key).alias("id"), row, _profiles(F.col(text), words, percent).alias("p")).select("id", "row", profile.set.alias("set"), profile.size.alias("size"), profile.low.alias("low")))
    lows = workspace.checkpoint(profiles.filter(F.size("low") > 0).groupBy("set", "size").agg(F.first("low").alias("low"), F.min("row").alias("row")))
    members = workspace.checkpoint(profiles.select("id", "set", "size"))
    workspace.discard(profiles)

    # Sets that share too little with the rest of the corpus go, first by their smallest n-grams, then by all.
    least = F.expr(f"cast(ceil({percent} * size / 100) as int)")
    common = F.least(F.floor(least / 20) + 2, least)
    grams = lows.select("set", "size", F.explode("low").alias("token"))
    likely = _shared(grams).groupBy("set", "size").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= common)
    wanted = likely.select("set").join(lows, "set").select("row", F.col("set").alias("wanted"))
    texts = docs.select(row, F.col(text).alias("text"))
    wholes = workspace.checkpoint(texts.join(wanted, "row").select(F.col("wanted").alias("set"), _whole_sets(F.col("text"), words).alias("whole")).dropDuplicates(["set"]))
    grams = wholes.select("set", F.size("whole").alias("size"), F.explode("whole").alias("token"))
    sets = workspace.checkpoint(
        _shared(grams).groupBy("set", "size").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("rare"))
        .withColumn("least", least).filter(F.size("rare") >= F.col("least"))
        .select("set", "size", F.size("rare").alias("shared"), F.expr("slice(rare, 1, size(rare) - least + 2)").alias("rare")))

    keyed = _keys(sets, percent)
    # Copies share thousands of keys. Of those with the same members, one says as much as all.
    groups = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set")).alias("members")).filter("n > 1")
              .groupBy("n", "members").agg(F.min("key").alias("key")).select("key"))
    keyed = workspace.checkpoint(keyed.join(groups, "key").select("key", "set", "size", "shared"))
    workspace.discard(sets)

    tests, links, roots = [], [], workspace.checkpoint(keyed.select("set").distinct().withColumn("root", F.col("set")))
    for turn in range(STAR_ROUNDS + 1):
        placed = keyed.join(roots.select("set", "root"), "set", "left").withColumn("root", F.coalesce("root", "set"))
        # First the set with the fewest n-grams of its own: edited copies are closest to their original.
        own = (F.col("size") - F.col("shared")) / F.col("size") if turn == 0 else F.lit(0.0)
        of = placed.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.mode("root").alias("main"),
                                       F.min_by(F.struct("set", "size", "shared", "root"), F.struct(own, F.xxhash64("set", F.lit(turn)))).alias("hub")).filter("lo != hi")
        open_ = placed.join(of, "key").withColumn("own", F.struct("size", "shared"))
        # No two sets have more in common than either shares with the whole corpus.
        fits = lambda x, y: (100 + percent) * F.least(x.shared, y.shared) >= percent * (x.size + y.size)
        if turn < STAR_ROUNDS:
            pairs = open_.filter((F.col("root") != F.col("hub.root")) & fits(F.col("own"), F.col("hub"))).select(F.col("set").alias("x"), F.col("hub.set").alias("y"))
        else:
            # The rest: all that is outside the main connected part of a group, against the group.
            one = open_.filter("root != main").select("key", F.col("set").alias("x"), F.col("root").alias("root_x"), F.col("own").alias("own_x"))
            other = open_.select("key", F.col("set").alias("y"), F.col("root").alias("root_y"), F.col("own").alias("own_y"))
            pairs = one.join(other, "key").filter((F.col("root_x") != F.col("root_y")) & fits(F.col("own_x"), F.col("own_y"))).select("x", "y")
        pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        tested = reduce(DataFrame.union, tests) if tests else None
        tests.append(workspace.checkpoint(pairs.join(tested, ["a", "b"], "left_anti") if tests else pairs))
        links.append(workspace.checkpoint(_similar(tests[-1], lows, wholes, percent)))
        workspace.discard(roots)
        roots = connected(reduce(DataFrame.union, links))
    workspace.discard(lows, wholes, keyed, *tests, *links)

    named = members.join(roots.select("set", "root"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    first = named.filter("size > 0").groupBy("root").agg(F.min("id").alias("first"))
    return named.join(first, "root", "left").select(
        F.col("id").alias(key), F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id"))
