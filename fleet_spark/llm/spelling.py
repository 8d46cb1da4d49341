"""Spelling variants: each word of a corpus with the far more frequent word that it is one letter away from.

Comparing all words with each other is out of the question, so words meet through the parts that an edit leaves alone
(asymmetric q-chunks). A word is cut into two chunks and each of them in half. One inserted, deleted or replaced letter
touches one of the four pieces only; a word contributes, for each piece, the rest of it. The other word contributes the
positional grams in which such a rest can survive: those before the piece at the same place, and those after it shifted by
the difference in length, which is one at most. Words that share a rest are then compared letter by letter.

Three quarters of a word have to agree before a pair is looked at, so even very common beginnings and endings form small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_spark.operators.ranking import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
PIECES = 4


def word_counts(df: DataFrame, text: str = "text", shortest: int = 6, rarest: int = 5) -> DataFrame:
    """``word`` and ``n``: runs of letters with A-Z as a-z, of at least ``shortest`` letters, that occur ``rarest`` times or more."""
    runs = df.select(F.explode(F.regexp_extract_all(F.col(text).cast("string"), F.lit(LETTERS), F.lit(0))).alias("run"))
    counted = runs.where(F.char_length("run") >= shortest).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    folded = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return counted.groupBy(folded.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def _rests(shift: Column) -> Column:
    """For each piece of a word of ``length`` + ``shift`` letters: a hash of what this word would share with it outside that piece."""
    size = F.char_length("word") + shift
    edge = lambda i: F.floor(size * i / PIECES).cast("int")
    rest = lambda i: F.concat(F.substring("word", F.lit(1), edge(i)), F.right(F.col("word"), size - edge(i + 1)))
    return F.array(*[F.xxhash64(size, F.lit(i), rest(i)) for i in range(PIECES)])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for every two of ``words`` (``word``, ``n``) that are one letter apart, in both orders.

    Words need at least ``PIECES`` letters. A pair has one row in each order.
    """
    chunks = words.select("word", F.explode(_rests(F.lit(0))).alias("rest"))
    grams = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.concat(*[_rests(F.lit(d)) for d in (-1, 0, 1)])).alias("rest"))
    met = chunks.join(grams, "rest").where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    return met.select("word", "other", "other_n").distinct()


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Per word: ``form``, its most frequent near word if that is ``times`` as frequent or more, and ``root``, where forms lead.

    ``words`` has unique ``word`` and ``n``. Ties go to the first word by code point. ``n_near`` counts near words and
    ``form_n`` is the form's ``n``. A word without a form is its own root.
    """
    words = materialize(words)
    best = F.min(F.struct(-F.col("other_n"), "other"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    common = -F.col("best")["col1"] >= times * F.col("n")
    found = materialize(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best")["other"]).alias("form"), F.when(common, -F.col("best")["col1"]).alias("form_n"),
    ))
    # counts grow at least ``times``-fold with every form, so ways are short, and each round doubles the part that is known
    ways = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = materialize(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return found.join(ways.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), F.col("n").cast("long"), "n_near", F.col("form_n").cast("long")
    )
