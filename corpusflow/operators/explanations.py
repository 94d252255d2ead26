"""Why a text got its class: what each of its words adds for that class against the runner-up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.text import word_tokens
from corpusflow.operators.naive_bayes import NAIVE_BAYES_REQUEST_PROBS_CTE_SQL, NaiveBayesModel


def explain_request_classes(model: NaiveBayesModel, requests: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """One row per request and distinct vocabulary word: ``occurrences`` and ``weight``.

    Positive weights speak for ``predicted_label``, negative ones for ``runner_up``.  With the
    difference of the two priors they add up to the lead of the predicted class.
    """
    classes = range(model.num_classes)
    words = requests.select("request_id", F.explode(word_tokens("input_text", stop_words)).alias("word"))
    counted = words.groupBy("request_id", "word").agg(F.count(F.lit(1)).alias("occurrences")).join(
        F.broadcast(model.word_loglik), "word")
    request = Window.partitionBy("request_id")
    score = lambda c: F.col("prior")[c] + F.sum(F.col("occurrences") * F.col("ll")[c]).over(request)
    order = F.array_sort(F.array(*[F.struct((-score(c)).alias("cost"), F.lit(c).alias("label")) for c in classes]))
    ranked = counted.crossJoin(F.broadcast(model.priors)).withColumn("order", order)
    first, second = F.col("order")[0]["label"], F.col("order")[1]["label"]
    lead = F.element_at("ll", first + 1) - F.element_at("ll", second + 1)
    return ranked.select("request_id", "word", "occurrences", (F.col("occurrences") * lead).alias("weight"),
                         first.alias("predicted_label"), second.alias("runner_up"))


# --- DuckDB statement of the same result (model trained on all raw_records) ---

EXPLAIN_REQUEST_CLASSES_SQL = "WITH " + NAIVE_BAYES_REQUEST_PROBS_CTE_SQL + r""",
o AS (SELECT DISTINCT request_id, list_sort([{'cost': -a0, 'c': 0}, {'cost': -a1, 'c': 1}, {'cost': -a2, 'c': 2}]) AS o FROM sc),
w AS (SELECT request_id, word, count(*) AS occurrences, any_value([l0, l1, l2]) AS l FROM ro JOIN ll USING (word) GROUP BY 1, 2)
SELECT request_id, word, occurrences, occurrences * (l[o[1].c + 1] - l[o[2].c + 1]) AS weight,
       o[1].c AS predicted_label, o[2].c AS runner_up
FROM w JOIN o USING (request_id)
"""
