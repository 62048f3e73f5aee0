"""Helpers for text spans: arrays of structs with a `kind` and `start` and `end` offsets in code points."""

from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat_ws,
    size,
    transform,
    when,
)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a `[kind]` placeholder, merging overlaps. Return null if there are no spans."""
    return arrow_udf(_redact_batch, "string")(when(size(spans) > 0, text), spans)


def _redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def redact_text(text: str, spans: list[dict]) -> str:
        parts, position = [], 0
        for span in sorted(spans, key=itemgetter("start")):
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind']}]"]
            position = max(position, span["end"])
        return "".join([*parts, text[position:]])

    rows = zip(texts, span_lists.to_pylist(), strict=True)
    return pa.array(
        [redact_text(text.as_py(), spans) if spans else None for text, spans in rows],
        pa.string(),
    )
