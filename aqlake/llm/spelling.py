"""Group the spelling variants of a corpus: words that one letter tells apart.

Comparing all words with each other is out of the question, so words meet on parts of
them. In each comparison one word gives its two halves as chunks, and the other all its
substrings of a chunk's length, with their places. One edit touches one half only, so the
other half is a substring of the other word: in the same place if it comes before the edit,
and moved by the difference in length, which is one at most, if it comes after. Words that
meet are then compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqlake.llm.frames import settle

LETTERS = r"[A-Za-zÀ-ÿ]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5, text_col: str = "text") -> DataFrame:
    """Words of the whole texts and how often each occurs: ``word, n``. Null texts have none."""
    words = docs.select(F.explode(F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of different words that one inserted, deleted or replaced letter makes equal: ``word, near``, both ways round.

    ``words`` has each ``word`` once; words of fewer than two letters find no partners.
    """
    half = lambda length: F.floor(length / 2).cast("int")
    length = F.length("word")
    # Number, place and text of both chunks; a chunk only meets words of one given length.
    chunks = words.select("word", F.explode(F.array(
        F.struct(F.lit(0).alias("chunk"), F.substring("word", F.lit(1), half(length)).alias("part")),
        F.struct(F.lit(1).alias("chunk"), F.substring("word", half(length) + 1, length).alias("part")))).alias("c")) \
        .select("word", length.alias("length"), "c.*").where("length > 1")

    partner = F.explode(F.sequence(length - 1, length + 1)).alias("length")  # of the word that gives the chunks
    grams = words.select(F.col("word").alias("near"), partner).where("length > 1").withColumn("chunk", F.explode(F.array(F.lit(0), F.lit(1))))
    own, half_way = F.length("near"), half(F.col("length"))
    size = F.when(F.col("chunk") == 0, half_way).otherwise(F.col("length") - half_way)
    # Of all places only the one where this chunk would stand is kept before anything is shuffled.
    due = F.when(F.col("chunk") == 0, F.lit(0)).otherwise(half_way + own - F.col("length"))
    grams = grams.withColumn("place", F.explode(F.filter(F.sequence(F.lit(0), F.greatest(own - size, F.lit(0))), lambda at: at == due))) \
        .select("near", "length", "chunk", F.substring("near", F.col("place") + 1, size).alias("part"))

    met = chunks.join(grams, ["length", "chunk", "part"]).where(F.levenshtein("word", "near", 1) == 1)
    # Two words may share both halves, when a letter is put in between; the first half counts then.
    again = (F.col("chunk") == 1) & F.startswith("near", F.substring("word", F.lit(1), half(length)))
    return met.where(~again).select("word", "near")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The likely right form of each word: ``word, form, root, n, n_near, form_n``.

    ``words`` has ``word, n``, each word once. A word's form is the most frequent word one
    letter away (ties: the first in code-point order), if that is at least ``times`` as
    frequent, else null. Forms have forms of their own; the last one is the ``root``, which
    is the word itself if it has no form. ``n_near`` counts all words one letter away.
    """
    words = settle(words.select("word", "n"))
    partners = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    found = partners.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("top"))
    form_n = -F.col("top.order")
    forms = settle(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(form_n >= times * F.col("n"), F.struct(F.col("top.near").alias("form"), form_n.alias("form_n"))).alias("f"))
        .select("word", "n", "n_near", "f.form", "f.form_n"))
    # Counts grow along a chain of forms, so it ends. Each round doubles the part of it that is known.
    roots = settle(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = settle(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
