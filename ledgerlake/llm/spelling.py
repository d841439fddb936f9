"""Groups words with their likely spelling variants: words that are one edit apart.

A word is cut into grams of variable length. One edit affects at most one of them, so two near
words agree in all others: these make up an index entry, the beginning and the end of the word around
the affected gram. A word has one entry for each gram that may be affected. Entries shared by more
than `LIST_WORDS` words are too frequent to be useful; the dictionary of such entries tells which
affected grams to cut in two, each half being affected in turn, until the lists are short. Words that
share an entry are compared.

Words of n letters are near to words of n - 1, n or n + 1, so each word has entries as the
shorter and as the longer one of a pair. Grams are placed by the shorter length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.sources.staging import staged

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
LIST_WORDS = 32
TIMES_AS_FREQUENT = 2  # a word's form is so much more frequent than the word
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of letters in each text, with doc_id; only A to Z are lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", CAPITALS, SMALL))


def _split(entries: DataFrame) -> DataFrame:
    """Each entry's affected gram cut in two, of which one is affected and the other is not."""
    gram = F.col("shorter") - F.col("head") - F.col("tail")
    half = F.floor(gram / 2).cast("int")
    parts = F.array(F.struct((F.col("head") + half).alias("head"), F.col("tail")),
                    F.struct(F.col("head"), (F.col("tail") + gram - half).alias("tail")))
    cut = entries.withColumn("part", F.explode(parts)).select("word", "n", "shorter", "part.*")
    same = F.xxhash64("shorter", "head", "tail", F.left("word", F.col("head")), F.right("word", F.col("tail")))
    return cut.withColumn("entry", same)


def near_pairs(words: DataFrame, least_letters: int = 2) -> DataFrame:
    """Each pair of words (distinct `word`, with `n`) that are one edit apart, once.

    Returns word, n, other and other_n, in either order. All words have `least_letters` or more.
    """
    length = F.length("word")
    entries = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter")).where(F.col("shorter") >= least_letters)
    entries, lists = entries.withColumns({"head": F.lit(0), "tail": F.lit(0)}), []
    while not entries.isEmpty():
        level = staged(_split(entries), "word-entries")
        can_split = F.col("shorter") - F.col("head") - F.col("tail") > 1
        frequent = staged(level.where(can_split).groupBy("entry").count().where(F.col("count") > LIST_WORDS).select("entry"), "frequent-entries")
        lists.append(level.join(frequent, "entry", "left_anti"))
        entries = level.join(frequent, "entry", "left_semi")

    found = words.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n")).where("false")
    for entry_list in lists:
        one = entry_list.where(length == F.col("shorter")).select("entry", "word", "n")
        other = entry_list.select("entry", F.col("word").alias("other"), F.col("n").alias("other_n"))
        once = (F.length("other") > length) | (F.col("other") > F.col("word"))
        pairs = one.join(other, "entry").where(once & (F.levenshtein("word", "other", 1) == 1)).drop("entry")
        found = found.union(pairs)
    return found.distinct()


def spelling_variants(occurrences: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row for each frequent word: word, form, root, n, n_near and form_n.

    `occurrences` has a row with `word` for each time that it occurs; nulls are skipped. Words need
    `least_letters` (2 or more) code points and `least_count` occurrences (n). n_near counts the words one edit
    away. The most frequent of them is the word's form if it occurs at least twice as often; of
    several, the first in code point order. root is where the forms lead to: the word itself if it
    has none.
    """
    if least_letters < 2:
        raise ValueError("single letters are all one edit apart")
    words = staged(occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= least_count), "words")
    pairs = near_pairs(words, least_letters)
    pairs = pairs.union(pairs.select("other", "other_n", "word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.rank") >= TIMES_AS_FREQUENT * F.col("n"), F.struct(F.col("best.other").alias("form"), (-F.col("best.rank")).alias("form_n")))
    found = staged(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), form.alias("up"))
                   .select("word", "n", "n_near", "up.*"), "forms")

    # each step doubles the distance; a form is twice as frequent, so ways are short
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = staged(roots, "roots")
        further = roots.toDF("root", "next")
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
