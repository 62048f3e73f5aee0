"""Detect and redact PII by classifying high-recall candidates with gradient-boosted trees.

Generators propose overlapping spans (`pii_candidates`). A GBT classifier scores their format and context features,
isotonic regression calibrates the scores into probabilities, and a per-kind threshold selects the spans to redact.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_set,
    create_map,
    desc,
    exists,
    inline,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from topictables.llm.documents import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    sanitize_text,
    unpack_with_text,
)
from topictables.llm.pii_candidates import CANDIDATE_TYPE, KINDS, propose
from topictables.llm.spans import redact_spans
from topictables.plans.workspace import checkpoint_dataframe

MAX_TRAINING_ROWS = 20_000
MIN_PRECISION = 0.98

_TRAINING_PARTITIONS = 2


@dataclass(frozen=True)
class PiiDetector:
    """A fitted GBT classifier, its calibration model, and per-kind probability thresholds for redaction."""

    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel
    thresholds: dict[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row as a `doc` struct with its PII `spans`: `kind`, `start`, `end`, `is_base` and `probability`.

        Offsets are in code points, and spans are sorted by start, then in `KINDS` order. Well-formed email
        and IPv4 addresses, card numbers and international phone numbers are base spans and are always
        included. Other candidates are included if they meet their threshold and are not nested in another span.

        Null and empty texts have no spans, and long texts are never truncated. Null ids and duplicate
        rows are processed like any other. Empty input returns no rows, and other columns are preserved.
        """
        candidates = self.calibration.transform(
            _score_candidates(self.trees, _extract_candidates(select_keyed_texts(docs)))
        )
        threshold = create_map(
            *(lit(item) for entry in self.thresholds.items() for item in entry)
        )[col("kind")]
        selected = candidates.where(col("is_base") | (col("probability") >= threshold))
        rank = array_position(lit(KINDS), col("kind")).alias("rank")
        span = struct("start", rank, "end", "kind", "is_base", "probability")
        sorted_spans = transform(
            array_sort(collect_set(span)), lambda x: x.dropFields("rank")
        )
        spans = (
            _drop_nested_spans(selected.drop("features"))
            .groupBy(*ROW_KEY)
            .agg(sorted_spans.alias("spans"))
        )
        return join_results(docs, spans).select(
            "doc", coalesce("spans", array()).alias("spans")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span with `[kind]`, preserving all rows and columns. Null texts stay null."""
        return unpack_with_text(
            self.find(docs), redact_spans(sanitize_text("doc.text"), col("spans"))
        )


def fit_detector(
    examples: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    min_precision: float = MIN_PRECISION,
) -> PiiDetector:
    """Train a detector on `text` and ground-truth `spans`, e.g. from `pii_examples.generate_synthetic_examples`.

    At most `max_rows` candidates are sampled by hash. Candidates from a third of the texts are held out
    to calibrate the scores and select, per kind, the lowest threshold of at least 0.5 that achieves
    `min_precision`. If none does, that kind gets an infinite threshold, which no candidate meets.
    """
    texts = examples.select(
        sanitize_text().alias("text"), "spans", xxhash64(sanitize_text()).alias("draw")
    )
    candidate_span = struct("kind", "start", "end")
    is_positive = exists(
        "spans", lambda span: struct(span.kind, span.start, span.end) == candidate_span
    )
    labelled = (
        _extract_candidates(texts)
        .withColumn("label", coalesce(is_positive, lit(False)).cast("double"))
        .drop("spans")
    )
    sample = labelled.orderBy("draw", "start", "end", "kind").limit(max_rows)
    sample = checkpoint_dataframe(sample.repartition(_TRAINING_PARTITIONS))
    is_held_out = pmod("draw", lit(3)) == 0

    classifier = GBTClassifier(
        maxIter=12, maxDepth=6, stepSize=0.4, minInstancesPerNode=3, seed=1
    )
    classifier = classifier.fit(sample.where(~is_held_out))
    held_out = _score_candidates(classifier, sample.where(is_held_out))
    calibration = IsotonicRegression(
        featuresCol="score", predictionCol="probability"
    ).fit(held_out)
    return PiiDetector(
        classifier,
        calibration,
        _select_thresholds(calibration.transform(held_out), min_precision),
    )


def _extract_candidates(texts: DataFrame) -> DataFrame:
    candidate_array = arrow_udf(propose, ArrayType(from_arrow_type(CANDIDATE_TYPE)))(
        "text"
    )
    candidates = texts.select(
        *(name for name in texts.columns if name != "text"), inline(candidate_array)
    )
    return candidates.withColumn("features", array_to_vector(col("features")))


def _score_candidates(
    classifier: GBTClassificationModel, candidates: DataFrame
) -> DataFrame:
    return classifier.transform(candidates).select(
        *candidates.columns, vector_to_array("probability")[1].alias("score")
    )


def _select_thresholds(held_out: DataFrame, min_precision: float) -> dict[str, float]:
    precision = avg("label").over(
        Window.partitionBy("kind").orderBy(desc("probability"))
    )
    precision_curve = (
        held_out.where("probability >= 0.5")
        .coalesce(1)
        .withColumn("precision", precision)
    )
    min_threshold = F.min(
        when(col("precision") >= min_precision, col("probability")).otherwise(math.inf)
    )
    thresholds = precision_curve.groupBy("kind").agg(
        when(min_threshold == F.min("probability"), 0.5).otherwise(min_threshold)
    )
    return dict.fromkeys(KINDS, math.inf) | dict(thresholds.collect())


def _drop_nested_spans(spans: DataFrame) -> DataFrame:
    """Drop spans contained in another span. Base spans are always kept."""
    sort_order = ["start", desc("end"), desc("is_base"), desc("score"), "kind"]
    span_window = Window.partitionBy(*ROW_KEY).orderBy(*sort_order)
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("reached", zeroifnull(max_previous_end)).where(
        "is_base OR `end` > reached"
    )
