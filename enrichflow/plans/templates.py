"""Message templates learned from log texts, variable words included.

Numbers are masked first, which leaves far fewer distinct texts than lines.  Then, in rounds, a
word counts as variable if many texts differ in nothing but the words at that place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.operators.enrich import stored_side
from enrichflow.plans.logs import distinct_lines
from enrichflow.session import work_dir
from enrichflow.sources.query import materialize
from enrichflow.sources.tables import read_table

#: Stands for any characters, also none.
ANY = "<*>"
#: A variable part may take up to so many words.
LONGEST_SPAN = 3
_NUMBER = r"-?[0-9]+(?:[-.:,][0-9]+)*"


def _joined(words: Column) -> Column:
    """A template from its words; neighbouring variable ones become one."""
    return F.regexp_replace(F.array_join(words, " "), r"<\*>(?: <\*>)+", ANY)


def masked(text: Column | str) -> Column:
    """The text with numbers, and gaps left by repeated blanks, as variable parts."""
    words = F.split(F.regexp_replace(text, _NUMBER, ANY), " ")
    return _joined(F.transform(words, lambda w: F.when(w == "", ANY).otherwise(w)))


def learn_templates(texts: DataFrame, least_texts: int = 10, rounds: int = 10) -> DataFrame:
    """``(pattern, template)`` for every distinct :func:`masked` text of column ``text``.

    A word is variable if at least ``least_texts`` different texts agree in all others, of which one must
    be left.  Texts with several variable words settle within a few ``rounds``.  Neither the order
    nor the number of equal rows matters; null texts are ignored.
    """
    found = stored_side(texts.where("text is not null").select(masked("text").alias("pattern")).distinct().withColumn("template", F.col("pattern")))
    for _ in range(rounds):
        words = found.select("template").distinct().select("template", F.split("template", " ").alias("words"))
        spans = words.select("template", "words", F.posexplode("words").alias("at", "word")).select(
            "*", F.explode(F.sequence(F.col("at"), F.least(F.col("at") + LONGEST_SPAN, F.size("words")) - 1)).alias("to"))
        inside = lambda i: (i >= F.col("at")) & (i <= F.col("to"))
        spans = spans.select("template", "at", "to", "word", _joined(F.transform("words", lambda w, i: F.when(inside(i), ANY).otherwise(w))).alias("rest"))
        varied = spans.where((F.col("at") == F.col("to")) & ~F.col("word").contains(ANY)).groupBy("rest").agg(F.count(F.lit(1)).alias("texts")).where(
            (F.col("texts") >= least_texts) & F.replace("rest", F.lit(ANY), F.lit("")).rlike(r"\p{L}"))
        # A name of several words varies where names of one word do.
        places = spans.where("rest <> template").join(varied, "rest").groupBy("template").agg(
            F.flatten(F.collect_set(F.sequence("at", "to"))).alias("variable"))
        changes = stored_side(places.select("template", _joined(F.transform(
            F.split("template", " "), lambda w, i: F.when(F.array_contains("variable", i), ANY).otherwise(w))).alias("next")))
        if changes.isEmpty():
            break
        found = stored_side(found.join(changes, "template", "left").select("pattern", F.coalesce("next", "template").alias("template")))
    return found


def learned_log_templates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The template of each distinct log line with a message, learned from the first lines of all messages.

    The quotes around names in messages are taken off first.  Templates are saved with their line
    counts under ``out_dir`` (by default a folder of this run).
    """
    lines = distinct_lines(read_table(spark, data_dir, "job_logs").where("message is not null"), ["message"])
    texts = lines.select("insert_id", F.translate(F.substring_index("message", "\n", 1), "«»", "").alias("text"))
    found = texts.withColumn("pattern", masked("text")).join(learn_templates(texts), "pattern").select("insert_id", "template")
    folder = out_dir or work_dir(spark, "log_templates")
    found = materialize(found, f"{folder}/lines")
    found.groupBy("template").agg(F.count(F.lit(1)).alias("lines")).write.parquet(f"{folder}/templates")
    return found
