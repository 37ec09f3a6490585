"""Predict a device's risk class from the words in its term and technical name.

The model is naive Bayes, stored as a table with one row per word to support any vocabulary size.
A product family has many near-identical codes under one registration, so each family is weighted
as a single observation to keep large families from dominating. Sums use fixed-point arithmetic,
which makes the result independent of row order.
"""

import math

from pyspark.sql import DataFrame

from codeledger.frames import summarize
from codeledger.functions.text import is_one_of, literal, literal_array, word_set
from codeledger.model import CODE_KEY_COLUMNS, KEY_COLUMNS, SHUFFLE_KEY_COLUMNS
from codeledger.operators.joins import join_lookup
from codeledger.operators.makers import REGISTRATION
from codeledger.sources.scratch import materialize

RISK_CLASSES = ("I", "II", "III", "IV")
# Hold out entire families, selected by the last digit of their registration number.
HOLDOUT_CONDITION = "right(registro_anvisa, 1) IN ('0', '5')"

# Smoothing strength: a word must occur in more families than this to outweigh the class priors.
_PRIOR_FAMILIES = 2
_FIXED_POINT_SCALE = 1_000_000


def predict_risk_classes(
    devices: DataFrame, terms: DataFrame, holdout_condition: str = HOLDOUT_CONDITION
) -> DataFrame:
    """Predict risk classes for the devices in one snapshot that lack a valid class or are held out.

    For evaluation, holdout rows include their ``true_class``, and ``commonest_class`` provides
    the majority-class baseline.
    """
    features = devices.join(
        terms.selectExpr(*KEY_COLUMNS, "termo"), SHUFFLE_KEY_COLUMNS, "left"
    ).selectExpr(
        *CODE_KEY_COLUMNS,
        f"IF({is_one_of('classe_risco', RISK_CLASSES)}, classe_risco, NULL) AS true_class",
        f"true_class IS NOT NULL AND coalesce({holdout_condition}, false) AS held_out",
        f"coalesce({REGISTRATION}, concat('code ', codigo)) AS family",
        f"""{word_set("concat_ws(' ', termo, nome_tecnico)")} AS words""",
    )
    features = materialize(features, "devices")
    is_training = "true_class IS NOT NULL AND NOT held_out"
    training_df = features.filter(is_training)
    inference_df = features.filter(f"NOT ({is_training})")
    passthrough_cols = [*CODE_KEY_COLUMNS, "held_out", "true_class"]

    class_counts = training_df.selectExpr(
        *(f"count_if(true_class = '{c}')" for c in RISK_CLASSES)
    ).first()
    if not sum(class_counts):
        null_predictions = [
            f"{literal(None)} AS {name}"
            for name in ("predicted_class", "commonest_class")
        ]
        return inference_df.selectExpr(
            *passthrough_cols, *null_predictions, "double(NULL) AS confidence"
        )

    priors = [
        (count + 0.5) / (sum(class_counts) + 0.5 * len(class_counts))
        for count in class_counts
    ]
    tokens = inference_df.selectExpr(*passthrough_cols, "explode_outer(words) AS word")
    log_scores = ", ".join(
        f"double({math.log(prior)!r}) + coalesce(sum(weights[{i}]), 0) / {_FIXED_POINT_SCALE}"
        for i, prior in enumerate(priors)
    )
    scored = summarize(
        join_lookup(
            tokens, _compute_word_weights(training_df, priors), ["word"], "left"
        ),
        passthrough_cols,
        f"array({log_scores}) AS scores",
    )
    argmax_expr = "int(array_position(scores, array_max(scores)))"
    return scored.selectExpr(
        *passthrough_cols,
        f"element_at({literal_array(RISK_CLASSES)}, {argmax_expr}) AS predicted_class",
        f"'{RISK_CLASSES[priors.index(max(priors))]}' AS commonest_class",
        "1 / aggregate(scores, 0D, (sum, s) -> sum + exp(s - array_max(scores))) AS confidence",
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout size, model accuracy and baseline accuracy."""
    return predictions.filter("held_out").selectExpr(
        "count(*) AS n_held_out",
        "avg(int(predicted_class <=> true_class)) AS accuracy",
        "avg(int(commonest_class <=> true_class)) AS baseline",
    )


def _compute_word_weights(training_df: DataFrame, priors: list[float]) -> DataFrame:
    """Compute the smoothed log lift over the class prior for each word and class."""
    family_votes = summarize(
        training_df.selectExpr("family", "true_class", "explode(words) AS word"),
        ["word", "family"],
        *(
            f"count_if(true_class = '{risk_class}') * {_FIXED_POINT_SCALE} DIV count(*) AS vote_{i}"
            for i, risk_class in enumerate(RISK_CLASSES)
        ),
    )
    lifts = (
        f"(sum(vote_{i}) / double({_FIXED_POINT_SCALE * prior!r}) + {_PRIOR_FAMILIES})"
        f" / (count(*) + {_PRIOR_FAMILIES})"
        for i, prior in enumerate(priors)
    )
    weights = ", ".join(f"bigint({_FIXED_POINT_SCALE} * ln({lift}))" for lift in lifts)
    return summarize(family_votes, ["word"], f"array({weights}) AS weights")
