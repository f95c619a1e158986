"""Model cards: training histories, summaries and metric comparisons.

A card is a JSON document per model with its spec, type, alphabet size, input shape, optional
``hyper_params.completed_epochs``, an ``accuracy`` list of ``[step, value]`` and a ``metrics``
list of ``[step, {name: value}]``.  Histories are unpacked into long tables keyed by list
position, because resumed runs repeat steps and the last position is not the highest step.
NaN is kept as NaN when unpacked and treated like null wherever validity matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CARD_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("spec", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("alphabet_size", T.IntegerType()),
    T.StructField("input", T.ArrayType(T.LongType())),
    T.StructField("hyper_params", T.StructType([T.StructField("completed_epochs", T.IntegerType())])),
    T.StructField("accuracy", T.ArrayType(T.ArrayType(T.DoubleType()))),
    # Entries mix a number and an object, so each entry is kept as raw JSON texts.
    T.StructField("metrics", T.ArrayType(T.ArrayType(T.StringType()))),
])

METRIC_VALUES = T.MapType(T.StringType(), T.DoubleType())


def parse_cards(model_cards: DataFrame) -> DataFrame:
    """model_cards(model, card) -> (model, c: struct) with the card JSON parsed."""
    return model_cards.select("model", F.from_json("card", CARD_SCHEMA, {"allowNonNumericNumbers": "true"}).alias("c"))


def valid(value) -> F.Column:
    return value.isNotNull() & ~F.isnan(value)


def accuracy_history(cards: DataFrame) -> DataFrame:
    """(model, pos, step, value) for every accuracy entry."""
    return (cards.select("model", F.posexplode("c.accuracy").alias("pos", "entry"))
            .select("model", F.col("pos").cast("int").alias("pos"),
                    F.col("entry")[0].cast("long").alias("step"), F.col("entry")[1].alias("value")))


def metric_history(cards: DataFrame) -> DataFrame:
    """(model, metric, pos, step, value) for every metric name present in every entry."""
    entries = (cards.select("model", F.posexplode("c.metrics").alias("pos", "entry"))
               .select("model", F.col("pos").cast("int").alias("pos"),
                       F.col("entry")[0].cast("double").cast("long").alias("step"),
                       F.from_json(F.col("entry")[1], METRIC_VALUES,
                                   {"allowNonNumericNumbers": "true"}).alias("values")))
    return (entries.select("model", "pos", "step", F.explode("values").alias("metric", "value"))
            .select("model", "metric", "pos", "step", "value"))


def read_model_history(model_cards: DataFrame) -> DataFrame:
    """Long table of all histories: series 'accuracy' or the metric name, by list position."""
    cards = parse_cards(model_cards)
    acc = accuracy_history(cards).select("model", F.lit("accuracy").alias("series"), "pos", "step", "value")
    met = metric_history(cards).select("model", F.col("metric").alias("series"), "pos", "step", "value")
    return acc.unionByName(met)


def last_accuracy(model_cards: DataFrame) -> DataFrame:
    """(model, last_accuracy): the accuracy value at the last list position of each card."""
    cards = parse_cards(model_cards)
    last = F.try_element_at("c.accuracy", F.lit(-1))[1]
    return cards.select("model", F.when(valid(last), last).alias("last_accuracy"))


def model_summary(model_cards: DataFrame) -> DataFrame:
    """Per model: spec, type, alphabet size, epochs, best and last accuracy, input shape."""
    cards = parse_cards(model_cards)
    acc_values = F.transform("c.accuracy", lambda e: e[1])
    valid_values = F.filter(acc_values, lambda v: v.isNotNull() & ~F.isnan(v))
    n_points = F.coalesce(F.size("c.accuracy"), F.lit(0))
    return cards.select(
        "model",
        F.col("c.spec").alias("spec"),
        F.col("c.model_type").alias("model_type"),
        F.col("c.alphabet_size").alias("alphabet_size"),
        F.coalesce(F.col("c.hyper_params.completed_epochs"), F.lit(0)).alias("completed_epochs"),
        F.when(n_points > 0, F.array_max(valid_values)).alias("best_accuracy"),
        F.when((n_points > 0) & valid(F.try_element_at("c.accuracy", F.lit(-1))[1]),
               F.try_element_at("c.accuracy", F.lit(-1))[1]).alias("last_accuracy"),
        F.array_join(F.transform("c.input", lambda v: v.cast("string")), "x").alias("input_shape"),
        n_points.cast("int").alias("n_points"))


def training_curves(model_cards: DataFrame) -> DataFrame:
    """Metric histories, without metrics that never have a valid value for that model."""
    history = metric_history(parse_cards(model_cards))
    useful = (history.groupBy("model", "metric")
              .agg(F.count_if(valid(F.col("value"))).alias("n_valid"))
              .filter(F.col("n_valid") > 0)
              .select("model", "metric"))
    return (history.join(useful, ["model", "metric"], "left_semi")
            .withColumn("value", F.when(valid(F.col("value")), F.col("value")))
            .select("model", "metric", "pos", "step", "value"))


def compare_training_metrics(model_cards: DataFrame) -> DataFrame:
    """Union of metric histories, keeping metric names present for every model with a history."""
    cards = parse_cards(model_cards)
    history = metric_history(cards)
    n_models = cards.filter(F.size("c.metrics") > 0).agg(F.count_distinct("model")).scalar()
    shared = (history.groupBy("metric").agg(F.count_distinct("model").alias("n_with"))
              .filter(F.col("n_with") == n_models)
              .select("metric"))
    return (history.join(shared, "metric", "left_semi")
            .withColumn("value", F.when(valid(F.col("value")), F.col("value")))
            .select("model", "metric", "pos", "step", "value"))
