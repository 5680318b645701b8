"""Per-document text measurements as Spark SQL expressions.

Words are maximal runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. A NULL text has no words and measures 0
everywhere. Everything runs inside one task per document, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankline.llm.frames import others

WORD = "[^\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]+"

#: Fields of the struct that add_text_stats adds, all of type long.
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals"]


def words_of(text: str) -> Column:
    """The words of a text column that holds no NULL, as an array of strings."""
    return F.array_remove(F.split(text, "[ \\t-\\r]+", -1), "")


def _removed(text: str, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def add_text_stats(df: DataFrame, text: str = "text") -> DataFrame:
    """The input's columns plus one struct column ``stats`` with the fields of STATS (an input column of that name goes).

    ``word_chars`` counts code points in words, ``n_symbols`` the characters of
    ``#*$%&|<>``, ``n_marks`` exclamation marks and ``n_capitals`` the characters
    in runs of three or more capitals. ``n_dup_lines`` counts lines with a word
    that equal an earlier line of the document.

    ``n_repeat_words`` counts the words covered by 3-word windows that occur at
    least twice in the document. Each window becomes one long: a hash, with the
    low bits replaced by its position (as many bits as the document's length
    needs, which leaves 49 hash bits for 20,000 words and 55 for 500). Sorted,
    equal windows are neighbours; each of them covers the words up to the next
    one, three at most. A document of n words costs n log n.
    """
    own = others(df, "stats")
    step = df.select(*own, F.coalesce(F.col(text), F.lit("")).alias("__t"))
    step = step.withColumn("__w", words_of("__t")).withColumn("__b", F.expr("cast(ceil(log2(size(__w) + 1)) as int)"))
    step = step.withColumn("__g", F.expr(
        "sort_array(transform(slice(__w, 1, greatest(size(__w) - 2, 0)),"
        " (w, i) -> shiftleft(xxhash64(w, __w[i + 1], __w[i + 2]), __b) | i))"))
    step = step.withColumn("__same", F.expr(
        "if(size(__g) < 2, array(), filter(sequence(0, greatest(size(__g) - 2, 0)),"
        " i -> shiftrightunsigned(__g[i] ^ __g[i + 1], __b) = 0))"))
    step = step.withColumn("__p", F.expr(
        "sort_array(array_union(transform(__same, i -> __g[i] & (shiftleft(1L, __b) - 1)),"
        " transform(__same, i -> __g[i + 1] & (shiftleft(1L, __b) - 1))))"))
    step = step.withColumn("__lines", F.expr("filter(split(__t, '\\n', -1), l -> l rlike '[^ \\\\t-\\\\r]')"))
    stats = {
        "n_words": F.size("__w"),
        "word_chars": F.length(F.array_join("__w", "")),
        "n_symbols": _removed("__t", SYMBOLS),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": F.expr(
            "aggregate(transform(__p, (p, i) -> least(3L, coalesce(get(__p, i + 1) - p, 3L))), 0L, (a, x) -> a + x)"),
        "n_lines": F.size("__lines"),
        "n_marks": F.length("__t") - F.length(F.replace(F.col("__t"), F.lit("!"), F.lit(""))),
        "n_capitals": _removed("__t", "\\p{Lu}{3,}"),
    }
    packed = F.struct(*[stats[k].cast("long").alias(k) for k in STATS])
    return step.select(*own, packed.alias("stats"))
