"""Near-duplicate lines by a segment-partition edit join.

A line within ``edits`` edits of another leaves at least one of that line's
edits + 1 segments intact.  The edits before and after it tell how far it can
have moved, counted from the nearer end of the line.  Each line therefore has
keys of its segments, and further ones of its substrings that may be a moved
segment of another line.  Lengths are taken in steps, so that few lines need
keys for more than one length.  Lines that share a key are verified.  The
allowed edits of a pair grow with its shorter line's length, by bands of lengths.

Keys that many lines share, such as those of one form letter, would make all of
these meet.  Such lines are parted by further keys that a changed word alters
but the allowed edits can't.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.llm.components import components
from leadline.llm.shared import stored
from leadline.llm.texts import let

#: Least lengths in characters and the edits allowed from there on.
BANDS = ((10, 1), (30, 2))

#: Lines with the same key from which on comparing all of them costs more than telling them apart by further keys.
CROWD = 8


def segment_keys(lines: DataFrame, bands: Sequence[tuple[int, int]]) -> DataFrame:
    """Keys of ``lines`` (line_hash, line, length): two within the edits of ``bands`` share one that is ``own`` to either.

    A line's own keys are those of its segments.  The others are those of its
    substrings that may be a segment of a line up to ``edits`` shorter.
    """
    tries = [(low, high, max(edits, low // 4), edits, shorter, i, moved)
             for low, high, edits in _ranges(bands) for shorter in (False, True) for i in range(edits + 1)
             for moved in range(-min(i, edits - i), min(i, edits - i) + 1)]
    names = "low", "high", "step", "edits", "shorter", "i", "moved"
    tried = lines.select("*", F.inline(F.array(*(
        F.struct(*(F.lit(value).alias(name) for name, value in zip(names, t, strict=True))) for t in tries)))).where(
        "length >= low and length < high + edits")
    # Lengths count in steps; those of lines up to ``edits`` shorter fall into the same step or the one before.
    nearest, least = "least(length, high - 1) - low", "greatest(length - edits, low) - low"
    placed = tried.where(f"not shorter or ({least}) div step < ({nearest}) div step").withColumn(
        "size", F.expr(f"cast(low + if(shorter, {least}, {nearest}) div step * step as int)"))
    cut = placed.withColumns({"start": F.expr("cast(size * i div (edits + 1) as int)"),
                              "end": F.expr("cast(size * (i + 1) div (edits + 1) as int)")})
    place = F.expr("start + moved + if(i > edits - i, length - size, 0) + 1")
    text = F.substring("line", place, F.col("end") - F.col("start"))
    return cut.select("line_hash", "length", F.xxhash64("size", "i", text).alias("key"),
                      F.expr("not shorter and moved = 0 and length < high").alias("own"))


def _pair(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"), F.least(F.char_length(a), F.char_length(b)).alias("shorter"))


def _without_shared_start(pair: Column) -> Column:
    """Both strings of a ``_pair`` from the first character in which they differ, found by halving steps."""
    def cut(s: Column) -> Column:
        steps = F.filter(F.array(*(F.lit(1 << k) for k in range(30, -1, -1))), lambda step: step <= s["shorter"])
        same = lambda n, step: (n + step <= s["shorter"]) & (
            F.substring(s["a"], n + 1, step) == F.substring(s["b"], n + 1, step))
        shared = F.aggregate(steps, F.lit(0), lambda n, step: F.when(same(n, step), n + step).otherwise(n))
        rest = lambda side, n: F.substring(s[side], n + 1, F.char_length(s[side]))
        return let(shared, lambda n: F.struct(rest("a", n).alias("a"), rest("b", n).alias("b")))

    return let(pair, cut)


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether the edit distance of two strings is at most ``edits``, by a banded bit-parallel automaton.

    It reads what is left without the strings' shared start and end.  Mask e has
    a bit for each diagonal of the band on which the prefixes read so far lie
    within e edits.  Each character of ``b`` moves all diagonals at once, until
    none is left.
    """
    width = 2 * edits + 1
    band = (1 << width) - 1
    shift = lambda x, by: (F.shiftleft(x, by) if by > 0 else F.shiftright(x, -by)).bitwiseAND(F.lit(band))

    def run(s: Column) -> Column:
        start = F.array(*(F.lit(sum(1 << (edits + o) for o in range(e + 1))) for e in range(edits + 1)))

        def step(masks: Column, j: Column) -> Column:
            char = F.get(s["b"], j)
            equal = sum((F.when(F.get(s["a"], j + o - edits) == char, 1 << o).otherwise(0) for o in range(1, width)),
                        F.when(F.get(s["a"], j - edits) == char, 1).otherwise(0))

            def moved(eq: Column) -> Column:
                made: list[Column] = []
                for e in range(edits + 1):
                    now = F.get(masks, F.lit(e)).bitwiseAND(eq)
                    if e:
                        was = F.get(masks, F.lit(e - 1))
                        now = now.bitwiseOR(was).bitwiseOR(shift(was, -1)).bitwiseOR(shift(made[-1], 1))
                    made.append(now)
                return F.array(*made)

            return F.when(F.get(masks, F.lit(edits)) == 0, masks).otherwise(let(equal, moved))

        masks = F.aggregate(F.sequence(F.lit(0), F.size(s["b"]) - 1), start, step)
        end = F.size(s["a"]) - F.size(s["b"]) + edits
        return let(masks, lambda m: F.bit_get(F.get(m, F.lit(edits)), end)) == 1

    def compared(s: Column) -> Column:
        either_empty = (F.char_length(s["a"]) == 0) | (F.char_length(s["b"]) == 0)
        return either_empty | let(F.struct(F.split(s["a"], "").alias("a"), F.split(s["b"], "").alias("b")), run)

    near = F.abs(F.char_length(a) - F.char_length(b)) <= edits
    middle = let(_without_shared_start(_pair(a, b)),
                 lambda s: _without_shared_start(_pair(F.reverse(s["a"]), F.reverse(s["b"]))))
    return near & let(middle, compared)


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a visible character, without outer white space."""
    trimmed = F.transform(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")))
    return docs.select("doc_id", F.posexplode(trimmed).alias("line_no", "line")).where("line != ''").withColumn(
        "line_hash", F.xxhash64("line"))


def kept_keys(line: Column, edits: int) -> Column:
    """Keys of which two lines within ``edits`` edits share one, while lines that differ in a word rarely do.

    Replaced characters alone leave all others in place: taking every
    (2 edits + 1)-th character parts a line into texts of which at most ``edits``
    change.  With a character put in or taken out, at most 2 edits - 1 different
    ones come or go: of the texts that each class of characters forms, the
    others stay.  A key holds as many texts as are sure to stay.
    """

    def keys(parts: int, changed: int, kind: Column, part: Callable[[int], Column]) -> Column:
        texts = F.array(*(F.xxhash64(part(i)) for i in range(parts)))
        kept = ", ".join(f"array{chosen}" for chosen in combinations(range(parts), parts - changed))
        return let(texts, lambda t: F.transform(
            F.expr(f"array({kept})"), lambda chosen: F.xxhash64(kind, chosen, F.transform(chosen, lambda i: F.get(t, i)))))

    def both(chars: Column) -> Column:
        places, classes = 2 * edits + 1, 2 * edits + 4
        return F.concat(
            keys(places, edits, F.size(chars),
                 lambda k: F.filter(chars, lambda _, i: i % places == k)),
            keys(classes, 2 * edits - 1, F.lit(-1),
                 lambda k: F.filter(chars, lambda char: F.ascii(char) % classes == k)))

    return let(F.split(line, ""), both)


def _near(bands: Sequence[tuple[int, int]]) -> Column:
    """Whether line_a and line_b lie within the edits that ``bands`` allow the shorter one."""
    near, shorter = F.lit(False), F.least(F.char_length("line_a"), F.char_length("line_b"))
    for low, edits in bands:
        near = F.when(shorter >= low, within_edits(F.col("line_a"), F.col("line_b"), edits)).otherwise(near)
    return near


def _with_texts(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    one, other = (lines.select(F.col("line_hash").alias(c), F.col("line").alias(f"line_{c}")) for c in "ab")
    return pairs.join(one, "a").join(other, "b")


def _ranges(bands: Sequence[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Least length, length of the next band and edits of each band."""
    ends = [low for low, _ in bands[1:]] + [1 << 30]
    return [(low, high, edits) for (low, edits), high in zip(bands, ends, strict=True)]


def crowded_links(lines: DataFrame, bands: Sequence[tuple[int, int]], near: Column) -> DataFrame:
    """Links a, b that connect all near ones among many ``lines`` with a long text in common.

    ``near`` tells whether line_a and line_b are.

    The lines of a key are compared with its smallest one.  Only those that are
    not near it are compared with the key's others, so lines that are all alike
    but for a number cost one comparison each.
    """
    length = F.char_length("line")
    keyed = reduce(DataFrame.unionByName, (
        lines.where((length >= low) & (length < high + edits)).select(
            F.col("line_hash").alias("a"), F.explode(kept_keys(F.col("line"), edits)).alias("key"), F.lit(low).alias("low"))
        for low, high, edits in _ranges(bands)))
    keyed = stored(keyed, "line-keys")
    groups = keyed.groupBy("low", "key").agg(F.min("a").alias("b"), F.max("a").alias("most")).where("b != most")
    shared = stored(keyed.join(groups.drop("most"), ["low", "key"]), "shared-line-keys")
    first = stored(_with_texts(shared.select("a", "b").where("a != b").distinct(), lines).where(near).select(
        "a", "b"), "first-line-links")
    apart = shared.where("a != b").join(first, ["a", "b"], "left_anti")
    others = shared.where("a != b").select("low", "key", F.col("a").alias("other"))
    rest = apart.join(others, ["low", "key"]).where("a != other").select(
        F.least("a", "other").alias("a"), F.greatest("a", "other").alias("b")).distinct()
    return first.unionByName(_with_texts(rest, lines).where(near).select("a", "b"))


def _likely(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose 64-bit hash in ``column`` is not among ``wanted``.

    Only the hashes' last 26 bits are compared: 20 of them name a row of a table
    and 6 a bit in it.  That table is small enough for every task at any size, so
    what is left out needs no shuffle, and with millions of hashes most is.
    """
    row = F.shiftright(column, 6).bitwiseAND(F.lit((1 << 20) - 1)).cast("int")
    bit = F.col(column).bitwiseAND(F.lit(63)).cast("int")
    table = wanted.select(row.alias("row"), bit.alias("bit")).groupBy("row").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    return rows.withColumn("row", row).join(F.broadcast(table), "row").where(F.bit_get("bits", bit) == 1).drop("row", "bits")


def near_lines(docs: DataFrame, bands: Sequence[tuple[int, int]], crowd: int = CROWD) -> DataFrame:
    """Links a, b that connect the hashes of different lines within the edits that ``bands`` allow the shorter one.

    Lines that meet at a key of more than ``crowd`` lines are not compared pair
    by pair but linked by ``crowded_links``.  Few keys are shared, so these are
    found first, and only their lines are kept.
    """
    lines = _lines(docs).select("line_hash", "line", F.char_length("line").alias("length")).where(
        F.col("length") >= bands[0][0])
    keyed = segment_keys(lines, bands)
    shared = stored(keyed.groupBy("key").agg(
        F.min("line_hash").alias("least"), F.max("line_hash").alias("most"), F.max("own").alias("own")).where(
        "own and least != most").select("key"), "shared-segments")
    met = stored(_likely(keyed, shared, "key").join(shared, "key").groupBy("key", "line_hash", "length").agg(F.max("own").alias("own")), "met-lines")
    texts = stored(_likely(lines, met, "line_hash").groupBy("line_hash").agg(F.max("line").alias("line")).join(
        met.select("line_hash").distinct(), "line_hash", "left_semi"), "met-texts")
    crowded = met.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd).select("key")
    sparse = met.join(crowded, "key", "left_anti")
    one, other = (sparse.select("key", F.col("line_hash").alias(c), F.col("length").alias(f"length_{c}"), F.col("own").alias(
        f"own_{c}")) for c in "ab")
    pairs = one.join(other, "key").where("a < b and (own_a or own_b)").where(
        F.abs(F.col("length_a") - F.col("length_b")) <= max(edits for _, edits in bands)).select("a", "b").distinct()
    near = _near(bands)
    among = texts.join(met.join(crowded, "key", "left_semi").select("line_hash").distinct(), "line_hash", "left_semi")
    return _with_texts(pairs, texts).where(near).select("a", "b").unionByName(crowded_links(among, bands, near))


def line_classes(docs: DataFrame, bands: Sequence[tuple[int, int]] = BANDS) -> DataFrame:
    """For every line of every document, its class of near-equal lines and whether it stays.

    ``docs`` needs doc_id and text; other columns are ignored.  ``bands`` has
    least lengths, ascending, and the edits within which lines are linked from
    there on; the shorter line of a pair counts.  Lines below the first band are
    linked only when equal, as one edit turns them into others.  Result: doc_id,
    line_no (from 0), class_id, n_places (lines of the class) and kept, true for
    the class's first line by doc_id and line_no.  Lines without visible
    characters, as in NULL and empty texts, are left out.  Repeated rows of the
    first document keep their first lines alike; lines without a doc_id come
    before others.  Lines are told apart by 64-bit hashes.
    """
    roots = components(near_lines(docs, bands))
    lines = _lines(docs).select("doc_id", "line_no", "line_hash")
    sizes = lines.groupBy("line_hash").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n"))
    placed = sizes.join(roots, sizes["line_hash"] == roots["node"], "left").select(
        "line_hash", "first", "n", F.coalesce("root", "line_hash").alias("class_id"))
    classes = placed.groupBy("class_id").agg(F.min("first").alias("first"), F.sum("n").alias("n_places"))
    known = placed.select("line_hash", "class_id").join(classes, "class_id")
    return lines.join(known, "line_hash").select(
        "doc_id", "line_no", "class_id", "n_places",
        F.struct("doc_id", "line_no").eqNullSafe(F.col("first")).alias("kept"))
