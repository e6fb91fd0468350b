"""Spelling variants of words: rare words one edit away from a much more common one.

Every word is marked with an end sign and turned round once for each of its
characters, so that the character comes last (a permuterm index). Without that
last character, the rotation says all that surrounds it. Two words that differ
by one replaced character share such a prefix, and a word that lacks the
character has the prefix itself as a rotation. So all rotations are sorted,
and neighbours stand together in groups no larger than the alphabet. A scan of
each group gives every word in it the number of its neighbours and the most
common one; no pairs are listed.

A deleted character out of a run of equal ones gives the same word whichever
it was. Only the last of each run counts, so that no two words meet twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from invrecon.operators.ordering import ordinal
from invrecon.session import saved

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LENGTH = 7              # code points of a word
MIN_COUNT = 2               # occurrences of a word
RATIO = 10                  # how many times as common a word's standard form must be
END = "$"
PLAIN_LENGTH = 64           # longer prefixes are compared by their SHA-256

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_occurrences(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the whole texts, A to Z in lower case.

    Null and empty texts have none; repeated rows count each time.
    """
    runs = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def _rotations(words: DataFrame) -> DataFrame:
    """Two kinds of rows for every word, with ``prefix``, the word's ``id`` and ``n``.

    ``edited`` rows stand for one character each, which the prefix leaves out;
    ``last`` says whether another character follows it. The others hold the
    whole word, for words with one character more.
    """
    word, at, size = F.col("word"), F.col("at"), F.length("word")
    edited = at > 0
    turned = F.when(edited, F.concat(F.substring(word, at + 1, size), F.lit(END), F.substring(word, F.lit(1), at - 1))) \
        .otherwise(F.concat(F.substring(word, 1 - at, size), F.lit(END), F.substring(word, F.lit(1), -at)))
    follows = F.substring(word, at + 1, F.lit(1))
    places = words.select("id", "n", "word", F.explode(F.sequence(-size, size)).alias("at"))
    return places.select("id", "n", F.when(size > PLAIN_LENGTH, F.sha2(turned, 256)).otherwise(turned)
                         .alias("prefix"), edited.alias("edited"),
                         (edited & (F.substring(word, at, F.lit(1)) != follows)).alias("last"))


def _neighbours(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` (``n`` and negated id) of every word that has a neighbour."""
    group = Window.partitionBy("prefix").orderBy(F.desc("edited"), F.desc("n"), "id")
    whole_group = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    me = F.struct("n", (-F.col("id")).alias("minus_id"))
    edited, last = F.col("edited"), F.col("last")

    def best(condition: Column) -> Column:
        return F.max(F.when(condition, me)).over(whole_group)

    scanned = _rotations(words).select(
        "id", "edited", "last", me.alias("me"),
        F.count_if(edited).over(whole_group).alias("replaced"), F.count_if(last).over(whole_group).alias("longer"),
        best(edited).alias("top"), F.lead(F.when(edited, me)).over(group).alias("next"),
        best(last).alias("top_longer"), best(~edited).alias("shorter"))
    # A group's most common word has the one after it as its own most common neighbour.
    replaced = F.when(F.col("top") == F.col("me"), F.col("next")).otherwise(F.col("top"))
    shorter = F.when(last, F.col("shorter"))
    return scanned.select(
        "id", F.when(edited, F.col("replaced") - 1 + shorter.isNotNull().cast("long")).otherwise(F.col("longer"))
        .alias("near"), F.when(edited, F.greatest(replaced, shorter)).otherwise(F.col("top_longer")).alias("best")) \
        .where("near > 0").groupBy("id").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``, the last word that is reached from it by following ``id`` to ``form``."""
    found = forms.select("id", F.col("form").alias("root"))
    onward = forms.select(F.col("id").alias("root"), F.col("form").alias("further"))
    # Each form is RATIO times as common as the word before it, so that few steps reach the last one.
    while not found.join(onward, "root", "left_semi").isEmpty():
        found = saved(found.join(onward, "root", "left").select(
            "id", F.coalesce("further", "root").alias("root")), "roots")
    return found


def spelling_variants(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """Every word with the more common word it is most likely a variant of.

    ``occurrences`` has a row with ``word`` for each time a word occurs; words
    that are null, or have fewer than ``min_length`` code points or
    ``min_count`` occurrences, are left out. Returns

    * ``word`` and ``n``, its occurrences; ``n_near``, how many words are one
      inserted, deleted or replaced code point away,
    * ``form`` and ``form_n``: the most common of those (of equally common ones
      the first in code-point order), if it is at least ``ratio`` times as common;
      else null,
    * ``root``: where following the forms ends; the word itself if it has none.

    Time grows with the square of a single word's length, which tells only on
    runs of many thousand letters.
    """
    if ratio < 2:
        raise ValueError("a word's form must be more common than the word")
    counted = (occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= min_count))
    words = saved(ordinal(saved(counted, "counted_words"), ["word"], "id"), "words")
    near = saved(_neighbours(words), "near_words")
    forms = saved(near.select("id", (-F.col("best.minus_id")).alias("form"), F.col("best.n").alias("form_n"))
                  .join(words.select("id", "n"), "id").where(F.col("form_n") >= ratio * F.col("n"))
                  .select("id", "form", "form_n"), "forms")
    name = lambda column: words.select(F.col("id").alias(column), F.col("word").alias(f"{column}_word"))
    named = (forms.join(_roots(forms), "id").join(name("form"), "form").join(name("root"), "root")
             .select("id", "form_word", "form_n", "root_word"))
    return (words.join(near.select("id", "n_near"), "id", "left").join(named, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
