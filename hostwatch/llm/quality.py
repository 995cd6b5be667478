"""Quality rules whose cutoffs provably reject few good documents."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.session import run_folder
from hostwatch.sources.tables import read_table

# White space between words, as a character class.
_BLANK = r"[\x20\x09-\x0D]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# At most this share of good documents may be rejected, wrongly certified at most this often over all strata.
MAX_FALSE_REJECTION, RISK = 0.05, 0.05
# The loosest and the strictest cutoff of each share; levels between them are tried in turn.
RULES = {"symbol_share": (1.0, 0.1), "mark_share": (1.0, 0.1), "dup_line_share": (0.9, 0.3), "repeat_share": (0.5, 0.2)}
LEVELS = 10


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once for a row, also where ``use`` names it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""
    last = F.size(words) - 2
    windows = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)))

    def covered(rows: Column) -> Column:
        # Equal windows are neighbours once sorted; their places cover the repeated words.
        twice = F.filter(rows, lambda x, i: (x["hash"] == F.get(rows, i - 1)["hash"]) | (x["hash"] == F.get(rows, i + 1)["hash"]))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    def counted(hashes: Column) -> Column:
        rows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_once(rows, covered))

    return F.when(last < 2, 0).otherwise(_once(windows, counted)).cast("long")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a struct ``measures`` with what the rules look at; null texts have no words.

    The columns of ``docs`` stay; one that is named ``measures`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blank = F.regexp_replace(text, f"{_BLANK}+", " ")
    words = F.filter(F.split(blank, " "), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, _BLANK, "")) > 0)
    counted = {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.replace(blank, F.lit(" "), F.lit(""))).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_marks": (F.length(text) - F.length(F.translate(text, "!?", ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": _once(words, _repeat_words),
    }
    return docs.withColumn("measures", F.struct(*[c.alias(name) for name, c in counted.items()]))


def base_failed() -> Column:
    """Too short, or mostly repeated phrases."""
    m = F.col("measures")
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def strictness() -> Column:
    """The first level at which some rule rejects a document, or one more than there are."""
    m = F.col("measures")
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    shares = {"symbol_share": m["n_symbols"] / words, "mark_share": m["n_marks"] / words, "dup_line_share": m["n_dup_lines"] / lines, "repeat_share": m["n_repeat_words"] / words}
    levels = []
    for name, (loose, strict) in RULES.items():
        # Level k rejects what is above loose + (strict - loose) * (k - 1) / (LEVELS - 1).
        level = F.floor((loose - shares[name]) / (loose - strict) * (LEVELS - 1)) + 2
        levels.append(F.greatest(F.lit(1), F.least(level, F.lit(LEVELS + 1))))
    return F.least(*levels).cast("int")


def _log_gamma(x: Column) -> Column:
    """Stirling's series, moved up by eight, where it is exact to eleven digits."""
    y = x + 8
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - sum((F.log(x + i) for i in range(1, 8)), F.log(x))


def binomial_tail(errors: Column, trials: Column, rate: float) -> Column:
    """The chance of ``errors`` or fewer among ``trials`` at ``rate``: the exact binomial bound.

    Terms are added from the largest down. What lies below the last of them
    is bounded by a geometric series, so the result is never too small.
    Where errors exceed the expected number it is 1.
    """
    n, k = trials.cast("double"), errors.cast("double")
    top = _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log1p(-rate)
    start = F.struct(F.exp(top).alias("term"), F.exp(top).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] * (k - i) * (1 - rate) / ((n - k + i + 1) * rate)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    steps = F.slice(F.sequence(F.lit(0), F.least(k, F.lit(5000.0)).cast("int")), F.lit(1), F.least(k, F.lit(5000.0)).cast("int"))
    ratio = k * (1 - rate) / ((n - k + 1) * rate)
    summed = F.aggregate(steps, start, add, lambda acc: acc["total"] + F.when(k > 5000, acc["term"] * ratio / (1 - ratio)).otherwise(0.0))
    return F.when(k >= n * rate, 1.0).otherwise(F.least(F.lit(1.0), summed))


def certify(measured: DataFrame, labels: DataFrame, id_col: str, stratum: Column, label_id: str = "doc_id", quality_col: str = "quality") -> DataFrame:
    """The strictest level that is safe in each stratum, as ``stratum`` and ``safe_level``.

    Levels are nested, so they are tested from the loosest on and the first
    failure ends the test, which needs no correction for their number; the
    risk is shared among the strata. A level passes if so few good labelled
    documents as it rejects would be this unlikely at a false rejection
    rate of ``MAX_FALSE_REJECTION``. A stratum with too few labels gets
    level 0, which rejects nothing.
    """
    good = labels.where(F.col(quality_col) == 1).select(F.col(label_id).alias("labelled")).distinct()
    judged = (measured.where(~base_failed()).select(F.col(id_col).alias("labelled"), stratum.alias("stratum"), strictness().alias("level"))
              .join(good, "labelled").groupBy("stratum", "level").count())
    trials = judged.groupBy("stratum").agg(F.sum("count").alias("trials"), F.map_from_entries(F.collect_list(F.struct("level", "count"))).alias("at"))
    strata = trials.agg(F.count("*").alias("strata"))
    tried = (trials.crossJoin(F.broadcast(strata)).select("*", F.explode(F.sequence(F.lit(1), F.lit(LEVELS))).alias("level")))
    rejected = F.aggregate(F.sequence(F.lit(1), F.col("level")), F.lit(0).cast("long"), lambda total, i: total + F.coalesce(F.try_element_at("at", i), F.lit(0)))
    tested = tried.select("stratum", "level", (binomial_tail(rejected, F.col("trials"), MAX_FALSE_REJECTION) <= RISK / F.col("strata")).alias("safe"))
    return tested.groupBy("stratum").agg((F.coalesce(F.min(F.when(~F.col("safe"), F.col("level"))), F.lit(LEVELS + 1)) - 1).alias("safe_level"))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """All rows and columns of ``docs``, with ``measures``, ``base_failed`` and ``kept``.

    A document is rejected if it fails the base rule, or if a rule rejects
    it at the level certified for its stratum. Documents without a stratum
    form one of their own. The measured rows are written to the shared work
    folder once, and cutoffs are chosen over all labelled ones.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "quality")
    measure(docs, text_col).write.parquet(folder)
    measured = spark.read.parquet(folder)
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit(""))
    safe = {r["stratum"]: r["safe_level"] for r in certify(measured, labels, id_col, stratum).collect()}
    level = F.lit(0)
    for name, value in sorted(safe.items()):
        level = F.when(stratum == name, value).otherwise(level)
    return measured.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & (strictness() > level)})


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each of ``documents`` and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    judged = judge(docs, read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *[F.col(f"measures.{name}") for name in MEASURES], "base_failed", "kept")
