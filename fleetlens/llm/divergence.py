"""Quality rules that compare a document's character classes and common words
with what is usual in each language.

Every document gets two histograms: of its characters by class, and of its words
over a list of common words (all others share one bin).  The references are the
same histograms summed over all documents of a language.  A document passes if
its Jensen-Shannon distance to one language is small in both.  The fewer words a
document has, the more their shares vary, so short ones may lie further off.

Words are separated by ASCII white space.  Null and empty texts have no words
and fail the base rules.  Without any labelled document there is no reference,
and the base rules decide alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved

#: Frequent words of English, German, French and Spanish.
COMMON_WORDS = """
the of and to in is it that for was on are as with be by at or from this a he not but have an they you were which
der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie
de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec aux sa son
el los y del se las por con no su para al lo como más o pero sus le ha me si sin sobre este ya entre cuando todo
""".split()

#: Letters a to z and white space are counted together by removing them; the classes here are counted in what is left.
SPACE = r"[\x20\x09-\x0D]"
PLAIN = r"[a-z\x20\x09-\x0D]+"
CLASSES = {"upper": r"\p{Lu}+", "beyond_ascii": r"[^\x00-\x7F&&[^\p{Lu}]]+", "digit": "[0-9]+", "symbol": "[#*$%&|<>]+"}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Largest distances (0 to 1) at which a document still passes.
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.28
#: In documents with fewer words the limit for common words grows with the fourth root of what they lack.
WORDS_FOR_STEADY_SHARES = 100


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def measured(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "lang")) -> DataFrame:
    """The columns ``keep`` and, for every document, its counts and histograms.

    ``n_repeat_words`` counts words inside windows of three words that occur twice or more in the text.
    Only texts with such windows sort their hashes by position, so the work stays in proportion to the length."""
    read = docs.select(*keep, F.coalesce(text, F.lit("")).alias("__text"))
    read = read.withColumn("__words", F.array_remove(F.split("__text", f"{SPACE}+"), ""))
    word = F.col("__words")
    hashed = F.transform(word, lambda w, i: F.xxhash64(w, F.get(word, i + 1), F.get(word, i + 2)))
    lines = F.filter(F.split("__text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    written = [*COMMON_WORDS, *(w.capitalize() for w in COMMON_WORDS)]
    read = read.select(
        *keep,
        F.length("__text").alias("n_chars"),
        F.regexp_replace("__text", PLAIN, "").alias("__rest"),
        F.size(word).alias("n_words"),
        F.length(F.array_join(word, "")).alias("word_chars"),
        lines.alias("__lines"),
        F.slice(hashed, 1, F.greatest(F.lit(0), F.size(word) - 2)).alias("__windows"),
        F.sort_array(F.transform(F.filter(word, lambda w: w.isin(written)), lambda w: F.lower(w))).alias("__common"),
    )
    window, common, rest = F.col("__windows"), F.col("__common"), F.col("__rest")
    repeats = F.size(F.array_distinct(window)) < F.size(window)
    placed = F.sort_array(F.transform(window, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    counts = {name: F.length(rest) - _length_without(rest, pattern) for name, pattern in CLASSES.items()}
    read = read.select(
        *keep,
        "n_chars",
        "n_words",
        "word_chars",
        F.length(rest).alias("n_rest"),
        *[each.alias(f"n_{name}") for name, each in counts.items()],
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).alias("n_dup_lines"),
        F.when(repeats, placed).alias("__placed"),
        F.transform(F.array_distinct(common), lambda w: F.struct(w.alias("word"), F.array_position(common, w).alias("first"))).alias("__runs"),
        F.size(common).alias("n_common"),
    )
    placed, runs = F.col("__placed"), F.col("__runs")
    repeated = F.filter(
        placed, lambda w, k: (w["h"] == F.get(placed, k + 1)["h"]) | (w["h"] == F.get(placed, k - 1)["h"])
    )
    following = lambda k: F.coalesce(F.get(runs, k + 1)["first"], F.col("n_common") + 1)
    spaces = F.col("n_chars") - F.col("word_chars")
    others = sum((F.col(f"n_{name}") for name in CLASSES), F.lit(0))
    classes = [F.col("n_chars") - F.col("n_rest") - spaces, spaces, *[F.col(f"n_{name}") for name in CLASSES], F.col("n_rest") - others]
    read = read.select(
        *keep,
        *[F.col(name).cast("long").alias(name) for name in ("n_words", "word_chars")],
        F.col("n_symbol").cast("long").alias("n_symbols"),
        F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
        F.array(*[c.cast("long") for c in classes]).alias("classes"),
        F.transform(runs, lambda r, k: F.struct(r["word"].alias("word"), (following(k) - r["first"]).alias("n"))).alias("common"),
        F.when(placed.isNotNull(), F.sort_array(F.transform(repeated, lambda w: w["i"]))).alias("__at"),
    )
    # A window adds the words that the window before it doesn't hold.
    at = F.col("__at")
    added = F.transform(at, lambda p, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), p - F.get(at, k - 1))))
    total = F.coalesce(F.aggregate(added, F.lit(0), lambda a, b: a + b), F.lit(0))
    return read.withColumn("n_repeat_words", total.cast("long")).drop("__at")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def references(measures: DataFrame, label: str = "lang") -> list[tuple[list[float], dict[str, float]]]:
    """Shares of character classes and of common words, for each language, over all documents that pass the base rules."""
    known = measures.where(F.col(label).isNotNull() & ~base_failed())
    width = len(CLASSES) + 3
    sums = [F.sum(F.col("classes")[k]).alias(f"c{k}") for k in range(width)]
    totals = known.groupBy(label).agg(F.sum("n_words").alias("words"), *sums).collect()
    found = known.select(label, F.explode("common").alias("each")).groupBy(label, "each.word").agg(F.sum("each.n").alias("n"))
    shares: dict[object, dict[str, float]] = {r[0]: {} for r in totals}
    words = {r[0]: r["words"] for r in totals}
    for language, word, n in found.collect():
        shares[language][word] = n / words[language]
    return [([r[f"c{k}"] / sum(r[2:]) for k in range(width)], shares[r[0]]) for r in totals]


def _terms(p: Column, q: Column) -> Column:
    """What a bin with p > 0 adds to twice the divergence, less the q that it would add with p = 0."""
    both = p + q
    return p * F.log2(2 * p / both) + F.when(q > 0, q * F.log2(2 * q / both)).otherwise(0.0) - q


def class_distance(shares: list[float]) -> Column:
    total = F.aggregate("classes", F.lit(0).cast("long"), lambda a, b: a + b)
    bins = [F.when(F.col("classes")[k] > 0, _terms(F.col("classes")[k] / total, F.lit(q))).otherwise(0.0) for k, q in enumerate(shares)]
    return F.sqrt(F.greatest(F.lit(0.0), (1 + sum(bins[1:], bins[0])) / 2))


def word_distance(shares: dict[str, float]) -> Column:
    usual = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]) if shares else F.lit(None).cast("map<string,double>")
    others = F.col("n_words") - F.aggregate("common", F.lit(0).cast("long"), lambda a, r: a + r["n"])
    share = lambda word: F.coalesce(F.element_at(usual, word), F.lit(0.0))
    pairs = F.transform("common", lambda r: F.struct((r["n"] / F.col("n_words")).alias("p"), share(r["word"]).alias("q")))
    summed = F.aggregate(pairs, F.lit(0.0), lambda a, r: a + _terms(r["p"], r["q"]))
    rest = F.when(others > 0, _terms(others / F.col("n_words"), F.lit(1 - sum(shares.values())))).otherwise(0.0)
    return F.sqrt(F.greatest(F.lit(0.0), (1 + summed + rest) / 2))


def max_word_distance() -> Column:
    lack = F.greatest(F.lit(1.0), WORDS_FOR_STEADY_SHARES / F.col("n_words"))
    return MAX_WORD_DISTANCE * F.pow(lack, F.lit(0.25))


def judged(docs: DataFrame, label: str = "lang", min_words: int = MIN_WORDS) -> DataFrame:
    """Counts, base_failed, the distances to the nearest language and ``kept`` for every document."""
    measures = saved(measured(docs, keep=("doc_id", label)), "measures")
    distances, each = [], []
    for k, (classes, words) in enumerate(references(measures, label)):
        distances += [class_distance(classes).alias(f"__class{k}"), word_distance(words).alias(f"__word{k}")]
        by_class, by_word = F.col(f"__class{k}"), F.col(f"__word{k}")
        excess = F.greatest(by_class / MAX_CLASS_DISTANCE, by_word / max_word_distance())
        each.append(F.struct(excess.alias("excess"), by_class.alias("class_distance"), by_word.alias("word_distance")))
    # A projection of their own, so that each distance is worked out once.
    measures = measures.select("*", *distances)
    unknown = F.lit(None).cast("struct<excess:double,class_distance:double,word_distance:double>")
    nearest = F.array_min(F.array(*each)) if each else unknown
    enough = F.col("n_words") >= min_words
    with_distance = measures.withColumn("nearest", F.when(enough, nearest)).withColumn("base_failed", base_failed())
    usual = F.coalesce(F.col("nearest")["excess"] <= 1, F.lit(True))
    return with_distance.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & usual).alias("kept"),
        F.col("nearest")["class_distance"].alias("class_distance"),
        F.col("nearest")["word_distance"].alias("word_distance"),
    )
