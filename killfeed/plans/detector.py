"""Learned kill-line detector, to catch format drift.

A logistic regression learns, from the stream's own lines, what the kill
grammar accepts: its labels are the grammar's verdicts. Lines the model
scores as kills but the grammar rejects are flagged; when the game changes
its message format, such lines stand out before kills go missing silently.

Training is Spark ML (tokens and token pairs hashed into a sparse vector,
then logistic regression), so features and model fitting stay distributed.
One fifth of the lines, chosen by a hash of their position, is held out to
measure accuracy.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lines import split_lines
from ..operators.parse import is_kill_line
from ..session import materialize
from ..sources import tables
from ..sources.envelopes import accepted_content

FEATURES = 1 << 16
FLAG_AT = 0.5
# Tokens: runs of word characters, and every other non-space character alone.
TOKEN_PATTERN = r"\w+|[^\w\s]"


# Two names in bold, as on every kill line: a rejected line like this may be a kill in a new format.
KILL_LIKE = r"\*\*[^*]+\*\*.*\*\*[^*]+\*\*"


def labelled_lines(records: DataFrame) -> DataFrame:
    lines = split_lines(accepted_content(records))
    key = F.xxhash64("topic_partition", "record_offset", "line_no")
    return lines.select(
        "topic_partition", "record_offset", "msg_id", "line_no", "line",
        is_kill_line(F.col("line")).alias("grammar_kill"),
        # Digits differ on every line (times, ids); their shape is what matters.
        F.regexp_replace(F.lower("line"), r"[0-9]", "0").alias("text"),
        (F.pmod(key, F.lit(5)) == 0).alias("held_out"),
    ).withColumn("label", F.col("grammar_kill").cast("double"))


def line_features() -> PipelineModel:
    return PipelineModel(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=False),
        NGram(n=2, inputCol="tokens", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(tokens, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES),
    ])


def score_lines(records: DataFrame) -> DataFrame:
    """Every line of the records with its kill probability.

    Kill-like lines that the grammar rejects are not learned from: taken as
    examples of other talk, they would teach the model to reject just the
    lines it is there to find.

    Learning reads the lines several times, so the records are decoded, matched
    against the grammar and cut into tokens once, and the work folder keeps the result.
    """
    data = materialize(line_features().transform(labelled_lines(records)).drop("text", "tokens", "pairs", "terms"), "lines")
    doubtful = ~F.col("grammar_kill") & F.col("line").rlike(KILL_LIKE)
    known = data.where(~F.col("held_out") & ~doubtful)
    if known.select("label").distinct().count() < 2:
        return data.withColumn("kill_probability", F.col("label"))
    model = LogisticRegression(maxIter=50, regParam=1e-3, featuresCol="features", labelCol="label").fit(known)
    return model.transform(data).select(
        "topic_partition", "record_offset", "msg_id", "line_no", "line", "grammar_kill", "held_out",
        F.get(vector_to_array(F.col("probability")), 1).alias("kill_probability"),
    )


def kill_line_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Lines scored by the learned detector; ``flagged`` marks kill-like lines the grammar misses."""
    return score_lines(tables.feed_records(spark, folder)).select(
        "topic_partition", "record_offset", "msg_id", "line_no", "line", "grammar_kill", "kill_probability",
        ((F.col("kill_probability") >= FLAG_AT) & ~F.col("grammar_kill")).alias("flagged"),
    )
