"""Line-first quality rules.

Each line is judged on its own: does it read like a sentence, is it navigation, is it
boilerplate. Lines that fail are taken out, and a document that loses too much of its
text with them is rejected. Some whole-text counts reject very short and very repetitive
documents at once. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"  # what parts words
SYMBOLS = "#*$%&|<>"
#: Phrases of web page furniture, in lower case.
BOILERPLATE = ["all rights reserved", "cookie policy", "enable javascript", "javascript is disabled", "privacy policy",
               "terms of service", "terms of use", "log in to", "sign up for", "subscribe to our", "skip to content",
               "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados", "lorem ipsum"]
MARKS = r"[#*$%&|<>!=_~^{}\[\]\\]"  # rare in prose
BOILERPLATE_CHARS = 300  # the most characters of such a line for each phrase
CLOSING = "\"'”’»)]"  # may stand behind a full stop
SEPARATORS = 3  # the fewest in a line of navigation
SEPARATOR_CHARS = 100  # the most characters of such a line for each separator
MAX_LOST = 0.2  # share of a document's word characters that may go with its lines


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _replace_each(text: Column, characters: str, by: str) -> Column:
    # one byte search for each character: several times faster than translate() on long texts
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(_replace_each(text, SPACES[1:], " "), " "), "")


def solid(text: Column) -> Column:
    """The text without white space."""
    return _replace_each(text, SPACES, "")


def duplicate_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the text."""
    return _bind(F.filter(F.split(text, "\n"), lambda line: solid(line) != ""), lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(text: Column, width: int = 5) -> Column:
    """How many words lie in windows of ``width`` words that the text holds twice or more.

    Windows are told apart by 64-bit hashes. Only texts with a repeat pay for the sort
    that finds the places.
    """
    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _bind(ranked, lambda r: _bind(repeats(r), span))

    def repeats(r: Column) -> Column:
        same = lambda i, j: F.get(r, i)["h"].eqNullSafe(F.get(r, j)["h"])
        twice = F.filter(F.transform(r, lambda x, i: F.when(same(i, i - 1) | same(i, i + 1), x["i"])), lambda i: i.isNotNull())
        return F.sort_array(twice)

    def span(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(places, i + 1) - p, F.lit(width))))
        return F.aggregate(reach, F.lit(0), lambda a, x: a + x)

    def hashes(w: Column) -> Column:
        starts = F.slice(w, 1, F.size(w) - (width - 1))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, width))))

    def count(w: Column) -> Column:
        found = _bind(hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
        return F.when(F.size(w) > width, found).otherwise(0)

    return _bind(words(text), count)


def good_line(line: Column) -> Column:
    """Whether a line reads as prose: the punctuation, navigation and boilerplate rules."""
    ends_well = F.right(F.rtrim(line, F.lit(SPACES + CLOSING)), F.lit(1)).rlike("[.!?:;…。！？]")
    calm = F.regexp_count(line, F.lit(MARKS)) * 10 <= F.length(line)
    dense = F.greatest(F.length(line), F.lit(SEPARATORS * SEPARATOR_CHARS))
    navigation = F.regexp_count(line, F.lit("[|»›·•]")) * SEPARATOR_CHARS >= dense
    phrases = F.regexp_count(line, F.lit(r"(?i)\b(?:" + "|".join(BOILERPLATE) + r")\b"))
    boilerplate = phrases * BOILERPLATE_CHARS > F.length(line)
    return ends_well & calm & ~navigation & ~boilerplate


def clean_lines(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """``docs`` (with ``text``) plus the base counts, ``clean_text``, ``lost`` and ``kept``.

    Lines without a word stay as they are. A null text has no words: it counts as an
    empty one, fails the base rules and keeps a null ``clean_text``. Existing columns
    with the names added here are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.withColumns({
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": F.length(solid(text)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_replace_each(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": duplicate_lines(text).cast("long"),
        "n_repeat_words": repeated_words(text).cast("long"),
        "clean_text": F.array_join(F.filter(F.split("text", "\n"), lambda x: (solid(x) == "") | good_line(x)), "\n"),
    })
    left = F.coalesce(F.length(solid(F.col("clean_text"))), F.lit(0))
    judged = counted.withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "lost": F.coalesce(1 - left / F.nullif(F.col("word_chars"), F.lit(0)), F.lit(0.0)),
    })
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the line-first rules for every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return clean_lines(docs).drop("text", "clean_text")
