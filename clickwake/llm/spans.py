"""Removal of byte ranges from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    when,
)

from clickwake.llm.rows import document_key, pack_row_struct, unpack_row_struct

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_ARROW_REMOVAL_TYPE = pa.struct(
    {
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
    }
)


def remove_spans(
    docs: DataFrame, spans: DataFrame, id_column: str, text: str, min_run: int = 1
) -> DataFrame:
    """Remove the byte ranges ``(key, start, end)`` from the documents, joining on :func:`document_key`.

    Adjacent or overlapping ranges are merged, and merged ranges shorter than ``min_run`` bytes are not removed. Adds
    ``removed`` (the removed ranges, end exclusive), ``kept_bytes`` (exactly the remaining bytes) and ``kept_text``
    (those bytes decoded, dropping partial UTF-8 characters at range boundaries; null for a null text).
    """

    @arrow_udf(f"removed {_SPANS_SCHEMA}, kept_bytes binary, kept_text string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            (
                _cut(data.as_py(), doc_spans.values, min_run)
                if doc_spans.is_valid
                else None
            )
            for data, doc_spans in zip(texts, spans, strict=True)
        ]
        return pa.array(results, _ARROW_REMOVAL_TYPE)

    spans_by_doc = spans.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    df = pack_row_struct(docs, key=document_key(id_column, text)).join(
        spans_by_doc, "key", "left"
    )
    original_text = col("row")[text]
    df = df.withColumn(
        "cut",
        remove_spans_udf(
            when(col("spans").isNotNull(), original_text.cast("binary")), "spans"
        ),
    )
    return unpack_row_struct(
        df,
        coalesce("cut.removed", array().cast(_SPANS_SCHEMA)).alias("removed"),
        coalesce("cut.kept_bytes", original_text.cast("binary"), lit(b"")).alias(
            "kept_bytes"
        ),
        coalesce("cut.kept_text", original_text).alias("kept_text"),
    )


def _cut(data: bytes, spans: pa.StructArray, min_run: int) -> dict | None:
    # With starts and ends sorted independently, coverage has a gap exactly where a start exceeds the previous end.
    starts, ends = (np.sort(spans.field(name).to_numpy()) for name in ("start", "end"))
    gaps = starts[1:] > ends[:-1]
    starts, ends = starts[np.append(True, gaps)], ends[np.append(gaps, True)]
    meets_min_length = ends - starts >= min_run
    if not meets_min_length.any():
        return None
    starts, ends = starts[meets_min_length].tolist(), ends[meets_min_length].tolist()
    kept_bytes = b"".join(
        data[start:end]
        for start, end in zip([0, *ends], [*starts, len(data)], strict=True)
    )
    removed_spans = list(zip(starts, ends, strict=True))
    return {
        "removed": removed_spans,
        "kept_bytes": kept_bytes,
        "kept_text": kept_bytes.decode(errors="ignore"),
    }
