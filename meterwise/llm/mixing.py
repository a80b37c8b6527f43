"""Mixes sources to target weights by drawing documents in Pareto order."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.arrays import slices, text_bytes, word_spans
from meterwise.llm.storage import stored

#: The drawing order has classes, each with at most one in this many of a source's documents on average.
#: Only those from where a source is nearly full are sorted.
CLASSES = 4096
#: Documents of a source that are gone through one by one at a time, and the rest of their class.
AT_A_TIME = 4096


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 42,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """How many copies of each document a mix takes, so that sources come near their targets.

    A document's size is its number of words, separated by ASCII white space; null texts have none.
    Sources in the order of their code points, null last, get the ``weights`` in turn and share the
    size of the whole corpus by them. No target exceeds ``most_copies`` times its source's size;
    the excess is shared by the others.

    Long documents show how texts hang together, so they have better chances than short ones: within
    a source, the copies that a document is due grow with the binary digits of its size, up to
    ``most_copies`` (:func:`copies_due`). The whole part is certain. The fraction is the chance of one
    more: documents are ranked by random odds divided by the odds of that chance, and each is taken if
    its size fits what the source still lacks then; those that don't fit are passed over. The last
    place goes to the document whose size fits the rest best, so short ones gain a little there. The
    random odds are a hash of the id, so
    reruns agree, and repeated rows share their draw.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``due``, ``copies`` and
    ``taken`` (words, repeats counted), one row per input row. Other columns are left out.
    """
    rows = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        F.col(text).cast("string").alias("text"),
    )
    sized = stored(rows.mapInArrow(_sized, "doc_id long, source string, size long"), "mixing")
    targets = stored(source_targets(sized, weights, most_copies), "mixing")
    shares = stored(copies_due(sized, targets, most_copies), "mixing")
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    chance = F.col("due") - F.floor("due")
    odds = draw / (1 - draw) * (1 - chance) / chance
    ranked = stored(
        sized.join(shares, sized["source"].eqNullSafe(shares["of"]) & (_digits() == shares["digits"]))
        .withColumn("place", F.when(chance > 0, odds))
        # A step in the logarithm of the odds holds at most a quarter of its width of all draws.
        .withColumn("class", F.when(chance > 0, F.floor(F.log(odds) * (CLASSES / 4))))
        .select("doc_id", "source", "size", "number", "source_size", "target", "due", "place", "class"),
        "mixing",
    )
    taken, lacking = _first_places(ranked)
    fits = F.abs(F.col("size") - F.col("rest"))
    last = (
        taken.where("not taken and place is not null").join(lacking, taken["number"] == lacking["lacks"])
        .where(fits < F.col("rest"))
        .groupBy("number")
        .agg(F.min(F.struct(fits.alias("fits"), "place", "doc_id")).alias("best"))
        .select(F.col("number").alias("fills"), F.col("best.doc_id").alias("filler"), F.col("best.place").alias("at"))
    )
    copies = F.floor("due") + (F.col("taken") | F.col("fills").isNotNull()).cast("long")
    return (
        taken.join(
            last,
            (taken["number"] == last["fills"]) & taken["doc_id"].eqNullSafe(last["filler"])
            & (taken["place"] == last["at"]) & ~taken["taken"],
            "left",
        )
        .withColumn("copies", copies)
        .select("doc_id", "source", "size", "source_size", "target", "due", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def source_targets(sized: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """A row per source: its name ``of``, ``number``, ``source_size`` and ``target``.

    Sources that reach their limit are those with the least limit per weight. In that order, each is
    full if what is left for it and all after it gives it at least its limit.
    """
    sources = sized.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("of").asc_nulls_last())) - 1
    choice = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    limit = (F.col("source_size") * most_copies).alias("limit")
    sources = sources.withColumn("number", number).withColumn("weight", choice).select("*", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(after)
    sources = sources.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
    shared = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "number", "level"))).over(everything)
    return sources.withColumn("shared", shared["level"]).select(
        "of",
        "number",
        "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("shared") * F.col("weight")).cast("double").alias("target"),
    )


def _digits() -> Column:
    """Binary digits of a document's size."""
    return F.length(F.bin("size"))


def copies_due(sized: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """The rows of :func:`source_targets` for each number of binary ``digits`` of sizes, with the copies ``due``.

    These are in proportion to the digits, but at most ``most_copies``; what the longest documents
    can't take is shared by the others. All sizes times their copies add up to the target.
    """
    words = sized.groupBy(F.col("source").alias("named"), _digits().alias("digits")).agg(F.sum("size").alias("words"))
    order = Window.partitionBy("number").orderBy(F.desc("digits"))
    longer, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.col("target") - most_copies * F.coalesce(F.sum("words").over(longer), F.lit(0))
    weight = F.sum(F.col("words") * F.col("digits")).over(rest)
    # Where all documents are due as often as they may, rounding must not leave some a little short.
    full = F.col("level") * F.col("digits") >= most_copies * (1 - 1e-9)
    shared = F.max(F.when(~full, F.struct("digits", "level"))).over(Window.partitionBy("number"))["level"]
    return (
        words.join(targets, words["named"].eqNullSafe(targets["of"]))
        .withColumn("level", F.when(weight > 0, wanted / weight).otherwise(0.0))
        .withColumn("due", F.when(full, F.lit(float(most_copies))).otherwise(shared * F.col("digits")))
        .select("of", "number", "source_size", "target", "digits", "due")
    )


def _first_places(ranked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mark the documents that are drawn, and say what each source lacks then.

    Sizes are summed by class first. Classes that fit a source as a whole are taken without sorting,
    except for documents larger than all it lacks. From the first class that doesn't fit, documents are gone
    through one by one, until the source lacks less than any document left has.
    """
    certain = ranked.groupBy("number").agg((F.first("target") - F.sum(F.floor("due") * F.col("size"))).alias("wanted"))
    wanted = stored(certain.select(F.col("number").alias("wants"), "wanted"), "mixing")
    able = ranked.join(wanted, ranked["number"] == wanted["wants"]).where("class is not null and size <= wanted")
    order = Window.partitionBy("number").orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        able.groupBy("number", "class").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
        .withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
        .where(F.col("before") + F.col("words") > F.col("wanted"))
        .groupBy("number")
        .agg(F.min(F.struct("class", "before", "wanted")).alias("end"))
    )
    state = stored(
        ends.select(F.col("number").alias("of"), F.col("end.class").alias("start"), (F.col("end.wanted") - F.col("end.before")).alias("lacks")),
        "mixing",
    )
    first = state.select(F.col("of").alias("ending"), F.col("start").alias("end_class"))
    steps, drawn = [], []
    while True:
        fitting = _comes_nearer()
        fits = ranked.join(state, ranked["number"] == state["of"]).where((F.col("class") >= F.col("start")) & fitting)
        reach = (
            fits.groupBy("number", "class").count()
            .withColumn("earlier", F.coalesce(F.sum("count").over(order), F.lit(0)))
            .where(F.col("earlier") < AT_A_TIME)
            .groupBy(F.col("number").alias("reaching"))
            .agg(F.max("class").alias("stop"))
        )
        step = stored(state.join(reach, state["of"] == reach["reaching"]).drop("reaching"), "mixing")
        if step.isEmpty():
            break
        near = ranked.join(step, ranked["number"] == step["of"]).where(F.col("class").between(F.col("start"), F.col("stop")) & fitting)
        schema = near.select(*ranked.columns, F.lit(True).alias("taken"), "lacks").schema
        done = stored(near.groupBy("number").applyInArrow(_what_fits, schema), "mixing")
        left = done.groupBy(F.col("number").alias("left_of")).agg(F.min("lacks").alias("left"))
        state = stored(
            step.join(left, step["of"] == left["left_of"]).select("of", (F.col("stop") + 1).alias("start"), F.col("left").alias("lacks")), "mixing"
        )
        steps.append(step)
        drawn.append(done.drop("lacks"))
    others = ranked
    for step in steps:
        seen = (others["number"] == step["of"]) & F.col("class").between(F.col("start"), F.col("stop"))
        others = others.join(step, seen & _comes_nearer(), "left_anti")
    early = F.col("class").isNotNull() & (F.col("end_class").isNull() | (F.col("class") < F.col("end_class")))
    others = (
        others.join(wanted, others["number"] == wanted["wants"])
        .join(first, others["number"] == first["ending"], "left")
        .withColumn("taken", F.coalesce(early & (F.col("size") <= F.col("wanted")), F.lit(False)))
        .select(*ranked.columns, "taken")
    )
    taken = stored(reduce(DataFrame.unionByName, drawn, others).drop("class"), "mixing")
    got = taken.groupBy("number").agg(
        (F.first("target") - F.sum((F.floor("due") + F.col("taken").cast("long")) * F.col("size"))).alias("rest")
    )
    return taken, got.select(F.col("number").alias("lacks"), "rest")


def _comes_nearer() -> Column:
    """Whether a document brings its source nearer to its target, perhaps beyond it."""
    return (F.col("size") > 0) & (F.col("size") < 2 * F.col("lacks"))


def _what_fits(table: pa.Table) -> pa.Table:
    """Go through documents of one source by place, and take each that fits what is lacking then.

    If something is lacking in the end, the draw may instead stop earlier and add one document more,
    where that comes nearest to the target. ``lacks`` is what is lacking after all of them.
    """
    table = table.sort_by([(name, "ascending") for name in ("place", "doc_id", "size")])
    sizes, lacking = table["size"].to_numpy(), table["lacks"][0].as_py()
    taken, stops = np.zeros(len(sizes), bool), [(0, lacking)]
    for at, size in enumerate(sizes.tolist()):
        if size <= lacking:
            taken[at] = True
            lacking -= size
            stops.append((at + 1, lacking))
    best = (lacking, len(sizes), None, lacking)
    for stop, lacked in reversed(stops if lacking > 0 else []):
        off = np.abs(sizes - lacked)
        off[:stop][taken[:stop]] = np.inf
        last = int(off.argmin())
        if off[last] < best[0]:
            best = (off[last], stop, last, lacked - sizes[last])
    _, stop, last, lacking = best
    taken[stop:] = False
    if last is not None:
        taken[last] = True
    names = ["doc_id", "source", "size", "number", "source_size", "target", "due", "place", "class"]
    lacks = pa.array(np.full(len(sizes), lacking, np.float64))
    return table.select(names).append_column("taken", pa.array(taken)).append_column("lacks", lacks)


def _sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in slices(batch.column("text"), 4 << 20):
            rows = batch.slice(first, last - first)
            data, offsets = text_bytes(rows.column("text"))
            words = np.bincount(word_spans(data, offsets)[2], minlength=len(rows))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("source"), pa.array(words.astype(np.int64))],
                ["doc_id", "source", "size"],
            )
