"""Quality rules by how far a document's histograms lie from those of its language.

Two histograms describe a text: its characters by class, and its words by the language's most common ones.
The reference of a language is the mean over all its documents, each counted once. The Jensen-Shannon
distance (base 2, from 0 to 1) between a document and its reference must stay within a limit; texts too
short for a histogram to settle are not judged by it. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sealwright.llm.staging import box, quoted, store, unboxed

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
CLASSES = [r"\p{Lu}", r"\p{N}", r"[.,;:!?'\"()\-]", r"[^\p{L}\p{N}.,;:!?'\"()\-]"]  # besides small letters and spaces
COMMON_WORDS, WORD_CHARS = 16, 5
WINDOW = 8


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` added.

    A line counts as repeated if it has a word and equals an earlier one; a word counts as repeated if it
    lies in a run of 8 words that occurs at least twice in the text (found by a 64-bit hash of the run).
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashed = (docs.withColumn("words", words_of(F.col(text))).withColumn("n_words", F.size("words").cast("long"))
              .withColumn("_lines", lines)
              .withColumn("_codes", F.transform("words", lambda w: F.xxhash64(w))))
    joined = lambda column, step: F.transform(column, lambda h, i: F.xxhash64(h, F.get(column, i + step)))
    first = lambda column, width: F.slice(column, 1, F.greatest(F.lit(0), F.size("_codes") - width + 1))
    runs = hashed.withColumn("_pairs", joined("_codes", 1)).withColumn("_fours", joined("_pairs", 2))
    some = F.size(F.array_distinct(first("_fours", 4))) < F.size("_codes") - 3  # else no longer run repeats either
    runs = runs.withColumn("_runs", F.when(some, first(joined("_fours", 4), WINDOW)))
    repeated = F.size(F.array_distinct("_runs")) < F.size("_runs")
    ranked = runs.withColumn("_ranked", F.when(repeated, F.array_sort(F.transform(
        "_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    at = lambda i: F.get("_ranked", i)["h"]
    places = ranked.withColumn("_places", F.array_sort(F.transform(
        F.filter("_ranked", lambda r, i: F.coalesce(r["h"] == at(i - 1), F.lit(False)) | F.coalesce(r["h"] == at(i + 1), F.lit(False))),
        lambda r: r["i"])))
    covered = F.aggregate("_places", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")))["n"]
    return places.withColumns({
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count(value, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_lines", "_codes", "_pairs", "_fours", "_runs", "_ranked", "_places")


def class_shares(docs: DataFrame, text: str, chars: Column, out: str) -> DataFrame:
    """Adds ``out``: the share of each character class among the characters of words, small letters last."""
    rest = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D\p{Ll}]+", "")
    counts = [F.regexp_count("_rest", F.lit(c)) / F.col("_chars") for c in CLASSES]
    return docs.withColumns({"_rest": rest, "_chars": F.greatest(chars, F.lit(1))}).withColumn(
        out, F.array(*counts, F.greatest(F.lit(0.0), 1 - F.length("_rest") / F.col("_chars")))).drop("_rest", "_chars")


def common_shares(docs: DataFrame, words: str, common: str, out: str) -> DataFrame:
    """Adds ``out``: the share of each common word among the words, all others last."""
    short = F.filter(words, lambda w: F.length(w) <= WORD_CHARS)
    found = docs.withColumn("_hits", F.filter(F.transform(short, lambda w: F.array_position(common, F.lower(w))), lambda i: i > 0))
    total = F.greatest(F.size(words), F.lit(1))
    each = F.transform(common, lambda c, i: F.size(F.filter("_hits", lambda h: h == i + 1)) / total)
    return found.withColumn(out, F.concat(each, F.array(1 - F.size("_hits") / total))).drop("_hits")


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms that each sum to one."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2))


def language_references(docs: DataFrame, text: str, name: Column) -> DataFrame:
    """``name``, ``common`` (its most frequent short words, in order), ``ref_words`` and ``ref_classes``."""
    texts = docs.select(name.alias("name"), F.col(text).alias("text"), words_of(F.col(text)).alias("words")).where(F.size("words") > 0)
    shares = class_shares(texts, "text", F.length(F.array_join("words", "")), "c").select("name", F.size("words").alias("n"), "c")
    means = shares.groupBy("name").agg(F.sum("n").alias("total"), F.array(*(F.avg(F.col("c")[i]) for i in range(len(CLASSES) + 1))).alias("ref_classes"))
    counts = (texts.select("name", F.explode("words").alias("word")).where(F.length("word") <= WORD_CHARS)
              .groupBy("name", F.lower("word").alias("word")).count())
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("count"), "word"))
    common = (counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).groupBy("name")
              .agg(F.array_sort(F.collect_list(F.struct("rank", "word", "count"))).alias("top")))
    nothing = F.array().cast("array<struct<rank:int,word:string,count:bigint>>")
    share = F.transform("top", lambda t: t["count"] / F.col("total"))
    return means.join(common, "name", "left").withColumn("top", F.coalesce("top", nothing)).select(
        "name", "ref_classes", F.transform("top", lambda t: t["word"]).alias("common"),
        F.concat(share, F.array(1 - F.aggregate(share, F.lit(0.0), lambda s, x: s + x))).alias("ref_words"))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", class_limit: float = 0.35, word_limit: float = 0.4,
          class_words: int = 20, common_words: int = 50) -> DataFrame:
    """``docs`` with the counts of ``text_counts`` and ``class_distance``, ``word_distance``, ``diverges`` added.

    A document diverges if its character classes are further than ``class_limit`` from its language, given
    ``class_words`` words, or its common words further than ``word_limit``, given ``common_words``. The
    documents without a language are compared with each other. Null and empty texts
    have no words and never diverge. Columns of the same names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "diverges"]
    columns = [c for c in docs.columns if c in (text, lang) or c not in added]
    named = box(docs.select(*map(quoted, columns)), text, lang=lang).withColumn("lang", F.coalesce(F.col("lang"), F.lit("")))
    references = store(language_references(named, "text", F.col("lang")))
    # Without a hint: Spark broadcasts the stored references only if their files are small.
    joined = text_counts(named, "text").join(references.withColumnRenamed("name", "lang"), "lang", "left")
    shares = common_shares(class_shares(joined, "text", F.col("word_chars"), "_classes"), "words", "common", "_common")
    near = shares.withColumns({"class_distance": distance(F.col("_classes"), F.col("ref_classes")),
                               "word_distance": distance(F.col("_common"), F.col("ref_words"))})
    far = ((F.col("n_words") >= class_words) & (F.col("class_distance") > class_limit)
           | (F.col("n_words") >= common_words) & (F.col("word_distance") > word_limit))
    return near.withColumn("diverges", F.coalesce(far, F.lit(False))).select(*unboxed(columns, text), *added)
