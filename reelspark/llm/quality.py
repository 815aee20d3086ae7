"""Quality rules: a table of thresholds compiled into Spark projections.

Every metric is a built-in Spark expression over one document, so the rules run
in a single pass without a shuffle and without user functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"

# Frequent function words of these languages: English, French, German and Spanish.
STOP_LANGUAGES = ["en", "fr", "de", "es"]
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "it", "that", "with", "for", "was", "on", "be", "this", "by", "are",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "pour", "par", "sur", "dans", "en", "elle", "au",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "von", "zu", "mit", "den", "auf", "für", "sie", "im",
    "el", "los", "las", "del", "y", "una", "por", "con", "para", "se", "no", "al", "su", "lo",
]

# A document passes when every metric lies within its bounds; None leaves a side open.
THRESHOLDS = {
    "n_words": (50, None),
    "repeat_ratio": (None, 0.5),
    "mean_word_length": (2, 14),
    "symbol_ratio": (None, 0.1),
    "stop_word_ratio": (0.01, None),
    "dup_line_ratio": (None, 0.5),
}


def text_words(text: Column) -> Column:
    """Maximal runs of characters other than the space and U+0009 to U+000D; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS, -1), lambda w: w != "")


def _repeat_words(windows: Column, ordered: Column) -> Column:
    """Words covered by three-word windows that occur at least twice, from windows sorted by hash."""
    places = F.filter(ordered, lambda w, i: (w["hash"] == F.get(ordered, i - 1)["hash"]) | (w["hash"] == F.get(ordered, i + 1)["hash"]))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.array().cast("array<int>")).otherwise(
        F.sort_array(F.transform(places, lambda w: w["place"])))


def quality_metrics(docs: DataFrame) -> DataFrame:
    """Add ``metrics``, a struct of counts and ratios of each whole text, to the documents.

    Counts: ``n_words``, ``word_chars`` (characters within words), ``n_symbols``
    (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in three-word windows that occur
    twice or more in the text) and ``n_stop_words``.
    """
    text = F.coalesce("text", F.lit(""))
    own = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")]
    words, lines = F.col("words"), F.col("lines")
    step = docs.select(
        *own, text_words(F.col("text")).alias("words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    starts = F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    step = step.select(
        "doc", "n_symbols", F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
        F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))).alias("windows"))
    twice = F.size(F.array_distinct("windows")) < F.size("windows")
    step = step.withColumn("ordered", F.when(twice, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))))
    step = step.withColumn("places", _repeat_words(F.col("windows"), F.col("ordered"))).drop("windows", "ordered")
    places = F.col("places")
    covered = F.aggregate(
        F.transform(places, lambda p, i: F.coalesce(F.least(F.get(places, i + 1) - p, F.lit(3)), F.lit(3))), F.lit(0), lambda a, b: a + b)
    step = step.withColumn("n_repeat_words", covered)
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    metrics = F.struct(
        *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words")],
        ratio("n_repeat_words", "n_words").alias("repeat_ratio"), ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_symbols", "n_words").alias("symbol_ratio"), ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"))
    # inline keeps a later filter on the metrics from being evaluated a second time below this projection.
    return step.select("doc", F.inline(F.array(F.struct(metrics.alias("metrics"))))).select("doc.*", "metrics")


def judge(docs: DataFrame, thresholds: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Add ``metrics``, ``failed`` (the names of all rules a document breaks) and ``kept``.

    ``docs`` needs ``text``; every column and row stays, except that columns named
    like the three added ones are replaced. A null or empty text has no words and
    so breaks the rule on length. Each row is judged by itself. Where ``docs`` has a
    ``lang``, the rule on stop words spares texts in languages whose words it lacks.
    """
    checks = []
    spared = ~F.lower(F.substring_index(F.regexp_replace("lang", "_", "-"), "-", 1)).isin(STOP_LANGUAGES) if "lang" in docs.columns else F.lit(False)
    for name, (low, high) in (thresholds or THRESHOLDS).items():
        value = F.col("metrics")[name]
        broken = (value < low if low is not None else F.lit(False)) | (value > high if high is not None else F.lit(False))
        if name == "stop_word_ratio":
            broken &= ~F.coalesce(spared, F.lit(False))
        checks.append(F.when(broken, F.lit(name)))
    judged = quality_metrics(docs.drop("metrics", "failed", "kept")).withColumn("failed", F.array_compact(F.array(*checks)))
    return judged.withColumn("kept", F.size("failed") == 0)
