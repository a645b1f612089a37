"""Quality rules for documents, with verdicts on their hosts.

Each document is measured and held against a few rules. Failures are counted
for each host (the ``source`` column), and each host's failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to them, so that a host
with three documents isn't judged like one with three million. A document goes
if it fails a base rule. Otherwise the host's shrunk rate is the chance, before
reading, that a document is junk, and each failed rule raises the odds by how far
the document is over the limit: a slight failure counts on a bad host only, a
gross one on any usual host. Documents that pass every rule stay, whatever their
host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.stored import stored, without
from churnlake.plans.inputs import load

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
RUN = 3
#: A rule failed by x times its limit multiplies the odds of junk by x to this power. Where 18 % of a host's
#: documents fail, 1.7 times the limit is enough; where 1 % do, it takes 4.7 times.
STEEPNESS = 3


def measured(documents: DataFrame) -> DataFrame:
    """Word and line statistics of each text: one row for each document, null texts have no words.

    Words in repeated runs are counted within the row: the hashes of all runs are
    sorted with their places, equal neighbours are repeats, and the places of
    repeats, sorted again, add up to the words that they cover.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = documents.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), lines.alias("lines"))
    runs = split.select(
        "doc_id", "source", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(F.transform("words", lambda word, at: F.xxhash64(
            word, F.get("words", at + 1), F.get("words", at + 2))),
            F.lit(1), F.greatest(F.size("words") - (RUN - 1), F.lit(0))).alias("runs"))
    some_repeat = F.size(F.array_distinct("runs")) < F.size("runs")
    names = ["doc_id", "source", "text_hash", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    placed = runs.select(*names, F.when(some_repeat, F.sort_array(F.transform(
        "runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))).alias("sorted"))
    repeats = placed.select(*names, F.sort_array(F.transform(F.filter(
        "sorted", lambda one, at: (one["run"] == F.get("sorted", at + 1)["run"])
        | ((at > 0) & (one["run"] == F.get("sorted", F.greatest(at - 1, F.lit(0)))["run"]))),
        lambda one: one["at"])).alias("repeats"))
    # Each repeated run covers its words up to where the next repeated run begins.
    covered = F.aggregate(
        "repeats", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda so_far, at: F.struct(
            (so_far["words"] + at + RUN - F.greatest(so_far["end"], at)).alias("words"), (at + RUN).alias("end")),
        lambda total: total["words"].cast("long"))
    return repeats.select(*names, F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))


def _rules() -> list[tuple[Column, Column]]:
    """Whether a measured document fails each rule, and how many times over the limit it is.

    The rules: symbols, word length, repeated lines, repeated runs of words. Long texts
    repeat some lines by nature, so the excess of lines is their share over 30 %.
    """
    def times(part: Column, limit: Column) -> Column:
        return F.try_divide(part.cast("double"), limit.cast("double"))

    words, chars = F.col("n_words"), F.col("word_chars")
    return [
        (10 * F.col("n_symbols") > words, times(10 * F.col("n_symbols"), words)),
        ((chars < 3 * words) | (chars > 12 * words), F.greatest(times(3 * words, chars), times(chars, 12 * words))),
        (F.col("n_dup_lines") >= 5, times(10 * F.col("n_dup_lines"), 3 * F.col("n_lines"))),
        (5 * F.col("n_repeat_words") > words, times(5 * F.col("n_repeat_words"), words)),
    ]


def rule_failures() -> Column:
    """How many rules a measured document fails."""
    return sum((failed.cast("int") for failed, _ in _rules()), F.lit(0))


def rule_evidence() -> Column:
    """What the failed rules multiply the odds of junk by: 1 without a failure, never less."""
    evidence = F.lit(1.0)
    for failed, excess in _rules():
        evidence *= F.when(failed, F.pow(F.greatest(excess, F.lit(1.0)), F.lit(STEEPNESS))).otherwise(1.0)
    return evidence


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure rate of each host, shrunk by a beta prior with the mean and spread of all hosts' rates.

    ``judged`` has ``source`` and boolean ``failed``; null hosts are one host. The prior
    follows from the first two moments of the rates; where all hosts are alike it
    is worth as many documents as an average host has.
    """
    hosts = judged.groupBy("source").agg(F.count("*").alias("n"), F.count_if("failed").alias("bad"))
    rate = F.col("bad") / F.col("n")
    moments = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg("n").alias("usual")).first()
    mean, usual = moments["mean"] or 0.0, moments["usual"] or 1.0
    strength = min(usual, max(1.0, mean * (1 - mean) / moments["spread"] - 1)) if moments["spread"] else usual
    return hosts.select(F.col("source").alias("host"),
                        ((F.col("bad") + mean * strength) / (F.col("n") + strength)).alias("host_rate"))


def quality_verdicts(documents: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """Measures and verdict of each document: ``base_failed``, ``failures``, ``host_rate`` and ``kept``.

    Documents need ``doc_id``, ``text`` and ``source``. Repeated rows are judged alike,
    one result for each. Above ``max_host_rate`` any failed rule is enough to go; below,
    it takes failures that raise the chance of junk above it.
    """
    judged = stored(documents.sparkSession, measured(documents).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("failures", rule_failures()).withColumn("evidence", rule_evidence()), "quality")
    rates = host_rates(judged.select("source", (F.col("base_failed") | (F.col("failures") > 0)).alias("failed")))
    odds = F.col("host_rate") * F.col("evidence")
    junk = (F.col("failures") > 0) & (odds > max_host_rate * (odds + 1 - F.col("host_rate")))
    return (judged.join(rates, judged["source"].eqNullSafe(rates["host"])).drop("host")
            .withColumn("kept", ~F.col("base_failed") & ~junk))


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, columns unchanged."""
    return without(documents, quality_verdicts(documents).filter(~F.col("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether to keep it."""
    return quality_verdicts(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failures", "host_rate")
