"""Document fingerprints as invertible Bloom lookup tables of paragraph digests.

A sketch is a table of cells. Each paragraph digest is added to three cells;
a cell holds the number of its digests and their exclusive-or. Subtracting the
sketches of two versions leaves only the digests in which they differ. A cell
left with one digest gives that digest away; removing it from its other cells
lays open more of them, until all differing digests are recovered. If some stay
hidden, there were too many for the table, and a larger one is tried.

Everything here is an expression on columns: cells are kept as sorted arrays of
the non-empty ones, so the work grows with the paragraphs and not with the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import carried, column, written

#: A line, cut after a sentence end once a piece has 80 characters.
PARAGRAPH = r"[^\n]{80,}?[.!?]+(?=\s)|[^\n]+"
#: Pieces with more characters than this are cut further, and words with more than that count as several.
LONG, LONG_WORD = 200, 40
CHECK_BITS = 24
CHECK = (1 << CHECK_BITS) - 1
TABLES = 3
#: Cells per table of the stored sketch.
SIZE = 16
#: With more filled cells than this, a difference of stored sketches has too many digests to be peeled.
FULL = 40
#: So many sketches are tried for a pair of versions; that all get stuck has a chance of less than 1 in 10^100.
TRIES = 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def until(done: Callable[[Column], Column], times: int, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Apply ``step`` to a state and the numbers from 1 to ``times`` in turn; it leaves a state that is ``done`` as it is.

    A loop copies its state at every turn. As most states are done after the
    first, the other turns are a loop of their own, which those don't enter.
    """
    turns = F.array(F.array(F.lit(1)), F.sequence(F.lit(2), F.lit(times)))
    return F.aggregate(turns, start, lambda state, some: F.when(done(state), state).otherwise(F.aggregate(some, state, step)))


def check_of(digest: Column) -> Column:
    return F.xxhash64(F.shiftrightunsigned(digest, CHECK_BITS)).bitwiseAND(F.lit(CHECK))


def joined_by_content(parts: Column, reach: int) -> Column:
    """Join strings to pieces that end where their content says so, about ``2 * reach`` strings each.

    A piece ends at a string if the hash of it and the two before is the
    smallest among ``reach`` neighbours on either side. So an edit moves only
    the ends near it, and few pieces are much longer or shorter than others.
    Where equal strings follow each other, a piece ends after ``8 * reach``.
    """
    size = F.size(parts)
    hashes = F.transform(parts, lambda _, i: F.xxhash64(F.slice(parts, F.greatest(i - 1, F.lit(1)), 3)))

    def is_smallest(h: Column, i: Column, all_hashes: Column) -> Column:
        start = F.greatest(i - (reach - 1), F.lit(1))
        # Two comparisons rule out most places before the neighbourhood is copied.
        lowest = F.coalesce(F.get(all_hashes, i - 1) > h, F.lit(True)) & F.coalesce(F.get(all_hashes, i + 1) >= h, F.lit(True))
        return lowest & let(F.slice(all_hashes, start, 2 * reach + 1), lambda near: F.array_position(near, F.array_min(near)) == i + 2 - start)

    def starts(all_hashes: Column) -> Column:
        ends = F.transform(all_hashes, lambda h, i: F.when((i + 1 < size) & is_smallest(h, i, all_hashes), i + 1))
        return F.concat(F.array(F.lit(0)), F.filter(ends, lambda e: e.isNotNull()))

    def bounded(first: Column) -> Column:
        every = F.transform(first, lambda s, i: F.sequence(s, F.coalesce(F.get(first, i + 1), size) - 1, F.lit(8 * reach)))
        return F.flatten(every)

    def pieces(first: Column) -> Column:
        return F.transform(first, lambda s, i: F.array_join(F.slice(parts, s + 1, F.coalesce(F.get(first, i + 1), size) - s), ""))

    return let(hashes, lambda h: let(starts(h), lambda s: let(bounded(s), pieces)))


def cut_by_content(piece: Column) -> Column:
    """Cut a piece after words that the content chooses, so that unchanged parts are cut alike.

    Where no white space parts the words, sequences of characters take their place.
    """
    words = F.split(piece, r"(?<=\s)(?=.)")

    def cut_word(word: Column) -> Column:
        return F.when(F.length(word) > LONG_WORD, let(F.split(word, "(?<=.)(?=.)"), lambda c: joined_by_content(c, 4))).otherwise(F.array(word))

    parts = F.when(piece.rlike(rf"\S{{{LONG_WORD}}}"), F.flatten(F.transform(words, cut_word))).otherwise(words)
    return let(parts, lambda p: joined_by_content(p, 6))


def paragraph_digests(text: Column) -> Column:
    """Distinct paragraph digests of a text; null and empty texts have none.

    Long pieces without a line or sentence end count as several paragraphs.

    The lowest 24 bits of a digest are a hash of the others, by which a cell
    holding one digest is told from one holding a mixture.
    """
    def digest(paragraph: Column) -> Column:
        high = F.shiftleft(F.xxhash64(F.trim(paragraph)), CHECK_BITS)
        return high.bitwiseOR(check_of(high))

    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    short = F.transform(pieces, lambda p: F.when(F.length(p) > LONG, cut_by_content(p)).otherwise(F.array(p)))
    return F.array_distinct(F.transform(F.flatten(short), digest))


def entries(digests: Column, sign: Column | int, size: Column | int, seed: Column | int = 0) -> Column:
    """What the digests add to a sketch of ``size`` cells per table: (cell, n, digest). ``seed`` picks the cells."""
    size, sign = F.lit(size), F.lit(sign)

    def of(digest: Column) -> Column:
        return F.array(
            *[
                F.struct(
                    (F.xxhash64(digest, F.lit(seed) * TABLES + t).bitwiseAND(size - 1) * TABLES + t).cast("long").alias("cell"),
                    sign.cast("int").alias("n"),
                    digest.alias("digest"),
                )
                for t in range(TABLES)
            ]
        )

    return F.flatten(F.transform(digests, of))


def cells(added: Column) -> Column:
    """Sum up entries by cell, leaving out cells that come to nothing."""

    def sum_up(sorted_entries: Column, starts: Column) -> Column:
        def cell(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(starts, i + 1), F.size(sorted_entries))
            first, second = F.get(sorted_entries, start), F.get(sorted_entries, start + 1)
            same = F.slice(sorted_entries, start + 1, end - start)

            def summed(n: Column, digest: Column) -> Column:
                return F.struct(first["cell"].alias("cell"), n.alias("n"), digest.alias("digest"))

            # Most cells have one or two entries, which need no loop.
            return (
                F.when(end - start == 1, first)
                .when(end - start == 2, summed(first["n"] + second["n"], first["digest"].bitwiseXOR(second["digest"])))
                .otherwise(
                    summed(
                        F.aggregate(same, F.lit(0), lambda a, e: a + e["n"]),
                        F.aggregate(same, F.lit(0).cast("long"), lambda a, e: a.bitwiseXOR(e["digest"])),
                    )
                )
            )

        return F.filter(F.transform(starts, cell), lambda c: (c["n"] != 0) | (c["digest"] != 0))

    def first_of_cell(s: Column) -> Column:
        places = F.transform(s, lambda e, i: F.when((i == 0) | (F.get(s, i - 1)["cell"] != e["cell"]), i))
        return F.filter(places, lambda i: i.isNotNull())

    return let(F.sort_array(added), lambda s: let(first_of_cell(s), lambda starts: sum_up(s, starts)))


def peel(difference: Column, size: Column | int, seed: Column | int = 0) -> Column:
    """Recover the digests of a subtracted sketch: (cells left over, found (n, digest)).

    Every round removes all digests that lie alone in a cell; ``n`` is 1 for
    those of the first version and -1 for those of the second. Each digest lies
    in one cell of the first table. So when the digests found add up to the
    cells of that table, in number and exclusive-or, nothing is left over.
    """

    def total(counted: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("digest"))
        return F.aggregate(
            counted, start, lambda a, e: F.struct((a["n"] + e["n"]).alias("n"), a["digest"].bitwiseXOR(e["digest"]).alias("digest"))
        )

    def are_all(found: Column, left: Column) -> Column:
        return total(found) == total(F.filter(left, lambda c: c["cell"] % TABLES == 0))

    def alone(left: Column) -> Column:
        def of_version(n: int) -> Column:
            single = F.filter(left, lambda c: (c["n"] == n) & (check_of(c["digest"]) == c["digest"].bitwiseAND(F.lit(CHECK))))
            # Plain numbers are told apart by hashing; structs would be compared each with each.
            digests = F.array_distinct(F.transform(single, lambda c: c["digest"]))
            return F.transform(digests, lambda d: F.struct(F.lit(n).alias("n"), d.alias("digest")))

        return F.concat(of_version(1), of_version(-1))

    def removal(found: Column) -> Column:
        return F.flatten(F.transform(found, lambda f: entries(F.array(f["digest"]), -f["n"], size, seed)))

    def one_round(state: Column, _: Column) -> Column:
        def remove(found: Column) -> Column:
            return F.when(F.size(found) == 0, state).otherwise(
                F.struct(
                    F.when(are_all(found, state["left"]), F.slice(state["left"], 1, 0))
                    .otherwise(cells(F.concat(state["left"], removal(found))))
                    .alias("left"),
                    F.concat(state["found"], found).alias("found"),
                )
            )

        return F.when(F.size(state["left"]) == 0, state).otherwise(let(alone(state["left"]), remove))

    start = F.struct(difference.alias("left"), F.array().cast("array<struct<n:int,digest:bigint>>").alias("found"))

    return until(lambda state: F.size(state["left"]) == 0, 40, start, one_round)


def sketch(digests: Column) -> Column:
    """The stored sketch of a version: its non-empty cells."""
    return cells(entries(digests, 1, SIZE))


def subtract(first: Column, second: Column) -> Column:
    """The cells of the first sketch less those of the second."""
    negative = F.transform(second, lambda c: F.struct(c["cell"].alias("cell"), (-c["n"]).alias("n"), c["digest"].alias("digest")))
    return cells(F.concat(first, negative))


def recover_difference(first: Column, second: Column, first_sketch: Column, second_sketch: Column) -> Column:
    """The digests in which two versions differ, as (n, digest).

    Peels the difference of the stored sketches, unless so many cells are
    filled that they can't hold single digests. If that recovers not all, a
    sketch with several cells for each digest of both versions is peeled, and
    as often as that gets stuck, which one pair in a million does, another one
    with other cells.
    """
    several = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.lit(SIZE), 4 * (F.size(first) + F.size(second)))))).cast("long")

    def found_in(difference: Column, size: Column | int, seed: Column | int) -> Column:
        return let(peel(difference, size, seed), lambda p: F.when(F.size(p["left"]) == 0, p["found"]))

    def attempt(found: Column, seed: Column) -> Column:
        def at(size: Column) -> Column:
            return let(cells(F.concat(entries(first, 1, size, seed), entries(second, -1, size, seed))), lambda d: found_in(d, size, seed))

        return F.when(found.isNotNull(), found).otherwise(let(several, at))

    stored = let(subtract(first_sketch, second_sketch), lambda d: F.when(F.size(d) <= FULL, found_in(d, SIZE, 0)))
    return until(lambda found: found.isNotNull(), TRIES, stored, attempt)


def likeness(first: Column, second: Column, first_sketch: Column, second_sketch: Column) -> Column:
    """Share of common paragraphs among all paragraphs of two versions, 0 to 1, from digests and sketches.

    Two versions without paragraphs are alike (1).
    """
    both = F.size(first) + F.size(second)
    differing = F.size(recover_difference(first, second, first_sketch, second_sketch))
    return F.when(both == 0, F.lit(1.0)).otherwise((both - differing) / (both + differing)).cast("double")


def fingerprint(text: Column, stored: Column) -> Column:
    """The stored sketch as text: a digest of the whole text, then cell, count and digest of each cell."""
    as_text = F.transform(stored, lambda c: F.concat_ws(".", F.hex(c["cell"]), F.hex(c["n"]), F.hex(c["digest"])))
    return F.concat_ws(" ", F.hex(F.xxhash64(F.coalesce(text, F.lit("")))), F.array_join(as_text, " "))


#: The columns that :func:`with_followers` adds.
MADE = ["digests", "head", "next_digests"]


def with_followers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``digests``, and ``head`` and ``next_digests`` from the next document by ascending id.

    ``digests`` holds the paragraph digests of the document itself.
    ``head`` holds the first quarter as many characters of the next text as
    this text has (or all of it), ``next_digests`` its paragraph digests; after
    the last document comes the first. Ids are sorted within ranges, and the
    first id of each range links it to the range before, so no task sorts them
    all. Of documents that share an id, the smallest head stands for all.
    Documents without an id have no neighbours: both columns are null.
    """
    ids = docs.where(column(doc_id).isNotNull()).groupBy(column(doc_id).alias("_id"))
    ids = ids.agg(F.max(F.coalesce(F.length(column(text)), F.lit(0))).alias("_chars"))
    ids = written(ids.repartitionByRange("_id").withColumn("_range", F.spark_partition_id()), "ordered_ids")
    last = ids.groupBy("_range").agg(F.max(F.struct("_id", "_chars")).alias("_last"))
    before = last.select(
        "_range",
        F.coalesce(
            F.lag("_last").over(Window.orderBy("_range")), F.max("_last").over(Window.partitionBy(F.lit(0)))
        ).alias("_before"),
    )
    previous = F.lag(F.struct("_id", "_chars")).over(Window.partitionBy("_range").orderBy("_id"))
    links = ids.withColumn("_previous", previous).join(F.broadcast(before), "_range")
    links = links.select(F.col("_id").alias("_next"), F.coalesce("_previous", "_before").alias("_previous"))
    # Digests are worked out before the documents are shuffled, so once for both joins.
    docs = docs.select(*[column(c) for c in carried(docs, None, MADE)], paragraph_digests(column(text)).alias("digests"))
    with_id = docs.where(column(doc_id).isNotNull())
    heads = (
        with_id.join(links, column(doc_id) == F.col("_next"))
        .select(
            F.col("_previous._id").alias("_id"),
            F.struct(
                F.left(F.coalesce(column(text), F.lit("")), F.floor(F.col("_previous._chars") / 4)).alias("head"),
                F.col("digests").alias("next_digests"),
            ).alias("_follower"),
        )
        .groupBy("_id")
        .agg(F.min("_follower").alias("_follower"))
    )
    # Both joins read the same shuffled documents.
    joined = with_id.join(heads, column(doc_id) == F.col("_id"), "left").drop("_id")
    without_id = docs.where(column(doc_id).isNull())
    joined = joined.unionByName(without_id, allowMissingColumns=True)
    return joined.select(
        *[column(c) for c in carried(docs, None, MADE)], "digests", "_follower.head", "_follower.next_digests"
    )
