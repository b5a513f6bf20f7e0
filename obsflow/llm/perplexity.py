"""Per-language perplexity filtering with a language model trained on trusted text."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.batches import join_results
from obsflow.llm.language_model import LanguageModel, log_probabilities
from obsflow.operators.skew import salted_join
from obsflow.storage.scratch import materialise

# Thresholds are quantised to this many steps per unit of natural log perplexity.
_GRID_STEPS = 4096


def filter_by_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    in_model: Column | bool = False,
    quantile: float = 0.9,
    language_quantiles: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add each document's ``perplexity``, its language's ``threshold``, and a ``kept`` flag.

    The threshold is the ``quantile`` of perplexity within each ``lang``, rounded up to a fine grid.
    ``language_quantiles`` overrides the quantile per language. Ties at the threshold are all kept.
    ``in_model`` flags the model's training documents, so that scores aren't biased in their favour.

    Null or empty text is scored on the end-of-text prediction alone. Documents with a null language
    form their own group. Rows with duplicate ids are scored together, and rows with a null id get
    nulls and aren't kept. If the model was trained on no text, every perplexity is 1.
    """
    keys = {
        "doc_id": F.col("doc_id"),
        "language": F.array(F.col("lang").cast("string")),
    }
    mean_nll = -F.col("log_probability") / F.col("n_predictions")
    scored = docs.select(*(key.alias(name) for name, key in keys.items())).distinct()
    scored = scored.join(log_probabilities(docs, model, in_model), "doc_id").select(
        *keys,
        F.exp(mean_nll).alias("perplexity"),
        F.ceil(mean_nll * _GRID_STEPS).alias("step"),
    )
    scored = materialise(scored, "perplexities")

    cutoff = _quantile_step(quantile)
    for language, override in (language_quantiles or {}).items():
        cutoff = F.when(
            F.col("language")[0] == language, _quantile_step(override)
        ).otherwise(cutoff)
    cutoffs = scored.groupBy("language").agg(cutoff.alias("cut"))

    results = salted_join(scored, cutoffs, ["language"], ["doc_id"]).select(
        *keys,
        "perplexity",
        F.exp(F.col("cut") / _GRID_STEPS).alias("threshold"),
        (F.col("step") <= F.col("cut")).alias("kept"),
    )
    return join_results(docs, results, **keys).withColumn(
        "kept", F.coalesce("kept", F.lit(False))
    )


def _quantile_step(quantile: float) -> Column:
    """Build an exact quantile aggregate. The grid bounds how many per-step counts tasks merge."""
    return F.expr(f"percentile_disc({float(quantile)}D) WITHIN GROUP (ORDER BY step)")
