"""Text statistics, fixed quality rules and robust multivariate outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.llm.outliers import robust_distances
from leadline.llm.shared import stored
from leadline.llm.texts import let, split_words

#: Words in a window whose repetition counts, and characters counted as symbols.
WINDOW = 5
SYMBOLS = "#*$%&|<>"


def _covered_words(positions: Column) -> Column:
    """Words covered by windows that start at the sorted ``positions``."""
    return let(positions, lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1), p + WINDOW) - p)),
        F.lit(0), lambda total, n: total + n))


def _repeated_windows(windows: Column) -> Column:
    """Sorted positions of the hashes in ``windows`` that occur more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(placed, lambda s: F.sort_array(F.transform(
        F.filter(F.transform(s, lambda x, j: F.struct(
            x["i"].alias("i"),
            (x["h"].eqNullSafe(F.get(s, j - 1)["h"]) | x["h"].eqNullSafe(F.get(s, j + 1)["h"])).alias("again"))),
            lambda x: x["again"]),
        lambda x: x["i"])))


def _repeat_words(words: Column) -> Column:
    """Words inside windows of five that occur at least twice in the text, first ones included."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    repeated = let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), _covered_words(_repeated_windows(w))).otherwise(0))
    return F.when(F.size(words) > WINDOW, repeated).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of counts of one text: words, their characters, symbols, lines, repeated lines and words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_words = let(split_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeat_words(w).cast("long").alias("n_repeat_words")))
    by_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return let(F.struct(by_words.alias("w"), by_lines.alias("l")), lambda s: F.struct(
        s["w"]["n_words"].alias("n_words"),
        F.char_length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, "[^" + SYMBOLS + "]+", "")).cast("long").alias("n_symbols"),
        s["l"]["n_lines"].alias("n_lines"),
        s["l"]["n_dup_lines"].alias("n_dup_lines"),
        s["w"]["n_repeat_words"].alias("n_repeat_words")))


#: Least standard deviations of the four statistics below, in their order.
FLOORS = [0.02, 0.25, 0.1, 0.1]
#: Widens the covariance of the closest 75 % of four normal values to that of all.
WIDEN = 1.485


def _vector() -> dict[str, Column]:
    """Transformed statistics that hardly depend on a text's length.

    Fifty words of five letters without symbols or repeats are added to each
    text, so that a short one needs stronger evidence to stand out.
    """
    words = F.col("n_words") + 50
    return {
        "word_length": F.log((F.col("word_chars") + 250) / words),
        "symbol_rate": F.log1p(50 * F.col("n_symbols") / words),
        "line_repeats": F.col("n_dup_lines") / (F.col("n_lines") + 5),
        "word_repeats": F.col("n_repeat_words") / words,
    }


def judge_documents(docs: DataFrame, max_distance: float = 7.0, min_group: int = 30) -> DataFrame:
    """Text statistics of every document and whether it is kept.

    ``docs`` needs doc_id, text, lang and source; other columns are ignored.
    A document fails the fixed rules with fewer than ten words or with more
    than a fifth of its words in repeated five-word windows.  Of the others,
    those whose statistics lie further than ``max_distance`` from their
    language and source's robust centre go too.  Groups whose estimate rests on
    fewer than ``min_group`` documents are judged by their language's, and where
    that is as small, by the whole corpus's.  A NULL text has no words; NULL
    languages or sources form a group; repeated rows are judged alike, one
    result row each.
    ``text_hash`` tells rows of one doc_id with different texts apart.
    """
    counted = docs.select(
        "doc_id", "lang", "source", F.xxhash64("text").alias("text_hash"), text_statistics(F.col("text")).alias("s")
    ).select("doc_id", "lang", "source", "text_hash", "s.*").withColumns(_vector()).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    rows = stored(counted, "text-statistics")
    judged = robust_distances(rows, ["lang", "source"], list(_vector()), FLOORS, WIDEN, min_group)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
