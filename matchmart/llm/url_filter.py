"""URL filtering with allow/block rules, falling back to a trained classifier."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.sources.scratch import materialize_with_metrics, scratch_path

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL has no ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fit_url_model(
    labelled: DataFrame, n_features: int = 1 << 16, reg_param: float = 2e-4
) -> PipelineModel | None:
    """Fit a logistic regression that predicts ``blocked`` from hashed character n-grams of ``url``.

    Rows with a null URL or label are ignored. Return ``None`` unless both classes are present.
    """
    examples, metrics = materialize_with_metrics(
        labelled.dropna(subset=["url", "blocked"]).select(
            _char_ngrams(*parse_host_and_path(F.col("url"))),
            F.col("blocked").cast("double").alias("label"),
        ),
        both_labels="min(label) < max(label)",
    )
    if not metrics["both_labels"]:
        return None
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=n_features, binary=True
    )
    classifier = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
    )
    # Save and reload: a freshly fitted model references the session and can't be sent to executors.
    model_path = scratch_path(labelled.sparkSession, "url-model")
    Pipeline(stages=[hashing_tf, classifier]).fit(examples).save(model_path)
    return PipelineModel.load(model_path)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: PipelineModel | None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    a page is blocked when its predicted probability exceeds ``threshold``. Without a model, the
    probability is 0.

    A null URL, or one without ``://``, is scored with an empty host and path. Each input row
    produces one output row in a single scan, so empty input produces empty output.
    """
    parsed = pages.select("page_id", *parse_host_and_path(F.col("url"))).toDF(
        "page_id", "host", "path"
    )
    host, path = F.col("host"), F.col("path")
    score = F.lit(0.0)
    if model:
        parsed = model.transform(parsed.select("*", _char_ngrams(host, path)))
        score = vector_to_array(F.col("probability"))[1]

    rule_matches = (
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    longest_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    scored = parsed.withColumns({"ruling": longest_match, "block_score": score})
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return scored.select(
        "page_id",
        host,
        path,
        F.col("ruling")[0].alias("rule"),
        F.coalesce(F.col("ruling")[1], model_verdict).alias("verdict"),
        "block_score",
    )


def _char_ngrams(host: Column, path: Column) -> Column:
    """Return overlapping character n-grams of the host and path, including boundary markers.

    Path n-grams are prefixed with ``?`` to distinguish them from host n-grams.
    """

    def extract_ngrams(text: Column) -> Column:
        patterns = (F.lit(f"(?s)(?=(.{{{size}}}))") for size in _NGRAM_SIZES)
        return F.concat(
            *(F.regexp_extract_all(text, pattern, 1) for pattern in patterns)
        )

    host_ngrams = extract_ngrams(F.concat(F.lit("."), host, F.lit(".")))
    path_ngrams = extract_ngrams(F.concat(F.lower(path), F.lit("/")))
    prefixed_path_ngrams = F.transform(
        path_ngrams, lambda ngram: F.concat(F.lit("?"), ngram)
    )
    return F.concat(host_ngrams, prefixed_path_ngrams).alias("grams")
