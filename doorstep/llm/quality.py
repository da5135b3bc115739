"""Document quality scoring with a sparse ensemble of interpretable rules over text statistics."""

from pyspark.sql import Column, DataFrame

from doorstep.llm.rules import RuleEnsemble, fit_rules
from doorstep.llm.text_statistics import STATISTICS, text_statistics


def fit_quality(sample: DataFrame) -> RuleEnsemble:
    """Fit a quality classifier on the output of `labels.sample_training_data`.

    Text statistics are computed in Spark, so the texts themselves are never collected to the driver.
    A single-class sample biases every score towards that class; an empty sample gives every text a score of 0.5.
    """
    features = sample.select(
        "turn", "label", text_statistics("text").alias("statistics")
    )
    table = features.select("turn", "label", "statistics.*").toArrow().sort_by("turn")
    return fit_rules(
        {name: table[name].to_numpy() for name in STATISTICS}, table["label"].to_numpy()
    )


def quality_score(model: RuleEnsemble, text: Column | str) -> Column:
    """Return the probability that a text is high quality. Texts are scored in full, regardless of length.

    Null text is treated as empty, with all statistics 0. The score is deterministic and depends only on
    the text column.
    """
    return model.probability(text_statistics(text))
