"""Quality rules: repetition counts, and how far a text's make-up lies from that of its language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import checkpoint_root
from orderflow.sources.tables import read_table

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Ten of the most frequent words of each language with a reference of its own.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "on"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del"),
}

# Shorter texts are not judged by their make-up: their histograms say little.
MIN_JUDGED_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.26
# References of more languages are joined as the sizes suggest, not broadcast.
BROADCAST_LANGUAGES = 10_000

_SPACE = r"[\x20\x09-\x0D]+"
_SPACE_CHARS = "\x20\x09\x0a\x0b\x0c\x0d"
_SYMBOLS = r"[#*$%&|<>]+"


def _without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def _repeated_words(windows: Column, n: Column) -> Column:
    """Words inside windows whose hash occurs twice or more.

    The low bits of each hash make room for the window's position, so that sorting
    plain numbers brings equal windows together with their positions.
    """
    room = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(n, F.lit(2))))).cast("long")
    placed = F.sort_array(F.transform(windows, lambda w, i: w - F.pmod(w, room) + i))

    def repeated(ordered: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a - F.pmod(a, room) == b - F.pmod(b, room), F.lit(False))

        twice = F.filter(ordered, lambda w, i: same(w, F.get(ordered, i + 1)) | same(w, F.get(ordered, i - 1)))
        return F.sort_array(F.transform(twice, lambda w: F.pmod(w, room)))

    def covered(starts: Column) -> Column:
        steps = F.zip_with(starts, F.slice(starts, F.lit(2), F.size(starts)),
                           lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS).cast("long")))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    once = F.transform(F.array(placed), repeated)
    return F.transform(once, covered)[0]


def text_counts(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, language (empty if null), word and repetition counts, and the two histograms of the text."""
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("language"),
        text.alias("text"),
        F.filter(F.split(text, _SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE_CHARS)) != "").alias("lines"),
    )
    listed = sorted({w for words in COMMON_WORDS.values() for w in words})
    hashed = split.select(
        "doc_id", "language", "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter(F.transform("words", F.lower), lambda w: w.isin(*listed)).alias("common"),
    )
    n = F.col("n_words")
    windows = F.when(
        n >= WINDOW_WORDS,
        F.transform(F.sequence(F.lit(0), (n - WINDOW_WORDS).cast("int")),
                    lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW_WORDS)))),
    ).otherwise(F.array().cast("array<bigint>"))
    windowed = hashed.withColumn("windows", windows).drop("hashes")
    length = F.length("text").cast("long")
    letters, upper = length - _without(F.col("text"), r"\p{L}+"), length - _without(F.col("text"), r"\p{Lu}+")
    digits, symbols = length - _without(F.col("text"), r"\p{Nd}+"), length - _without(F.col("text"), _SYMBOLS)
    counted = windowed.select(
        "doc_id", "language", "n_words", "word_chars", "n_dup_lines",
        symbols.alias("n_symbols"), letters.alias("letters"), upper.alias("upper"), digits.alias("digits"),
        length.alias("length"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0).cast("long"))
        .otherwise(_repeated_words(F.col("windows"), n)).alias("n_repeat_words"),
        _common_counts().alias("common"),
    )
    marks = F.col("word_chars") - F.col("letters") - F.col("digits") - F.col("n_symbols")
    return counted.select(
        "doc_id", "language", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array(F.col("upper"), F.col("letters") - F.col("upper"), "digits", "n_symbols", marks,
                F.col("length") - F.col("word_chars")).alias("characters"),
        F.concat("common", F.array(
            F.col("n_words") - F.aggregate("common", F.lit(0).cast("long"), lambda a, b: a + b))).alias("common"),
    )


def _common_counts() -> Column:
    """How often each common word of the row's language occurs; of another language, nothing."""
    def occurrences(word: str) -> Column:
        return F.size(F.filter("common", lambda w: w == word)).cast("long")

    counts = F.array().cast("array<bigint>")
    for language, words in COMMON_WORDS.items():
        own = F.array(*map(occurrences, words))
        counts = F.when(F.col("language") == language, own).otherwise(counts)
    return counts


def language_references(counts: DataFrame) -> DataFrame:
    """Summed histograms of all texts of each language, and of those without one."""
    bins = len(next(iter(COMMON_WORDS.values()))) + 1
    return counts.groupBy("language").agg(
        F.array(*(F.sum(F.col("characters")[i]) for i in range(6))).alias("usual_characters"),
        F.array(*(F.coalesce(F.sum(F.get("common", F.lit(i))), F.lit(0)) for i in range(bins))).alias("usual_common"),
    )


def jensen_shannon(counts: str, usual: str) -> Column:
    """Jensen-Shannon distance (0 to 1) between two histograms; 0 if either is empty."""
    def total(name: str) -> Column:
        return F.aggregate(name, F.lit(0.0), lambda a, b: a + b)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    n, m = total(counts), total(usual)
    terms = F.zip_with(counts, usual, lambda a, b: part(a / n, b / m) + part(b / m, a / n))
    divergence = F.aggregate(terms, F.lit(0.0), lambda a, b: a + F.coalesce(b, F.lit(0.0))) / 2
    return F.when((n > 0) & (m > 0), F.sqrt(F.greatest(divergence, F.lit(0.0)))).otherwise(0.0)


def judge_quality(documents: DataFrame) -> DataFrame:
    """Counts, distances and verdict for every row of ``documents`` (doc_id, text, lang).

    A text fails the base rules with fewer than ten words, or with over a fifth of
    its words in five-word windows that occur twice or more. Otherwise it is kept
    unless it has at least MIN_JUDGED_WORDS words and its character classes or its
    common words lie too far from those of all texts in its language. Languages
    without a word list are judged by characters alone, and so are texts without a
    language, which share one reference. A null or empty text has no words and fails.
    """
    checkpoint_root(documents.sparkSession)
    counts = text_counts(documents).checkpoint()
    references = language_references(counts).checkpoint()
    if references.count() <= BROADCAST_LANGUAGES:
        references = F.broadcast(references)
    judged = counts.join(references, "language").select(
        "*",
        jensen_shannon("characters", "usual_characters").alias("character_distance"),
        F.when(F.col("language").isin(*COMMON_WORDS), jensen_shannon("common", "usual_common")).otherwise(
            0.0).alias("word_distance"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    unusual = (F.col("n_words") >= MIN_JUDGED_WORDS) & (
        (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~unusual).alias("kept"), "character_distance", "word_distance",
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdicts of every document of the table ``documents``."""
    return judge_quality(read_table(spark, folder, "documents"))
