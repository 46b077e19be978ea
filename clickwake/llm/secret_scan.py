"""Secret detection with three regex patterns, plus a conditional random field (CRF) for the credentials they miss.

The CRF assigns each token a BIO (begin, inside, outside) tag based on its shape, its neighbours and the document type
(:mod:`secret_features`). Scanning takes a single pass over the texts and needs no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)

from clickwake.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF
from clickwake.llm.rows import (
    pack_row_struct,
    collect_training_sample,
    unpack_row_struct,
)
from clickwake.llm.secret_examples import Example, generate_synthetic_examples
from clickwake.llm.secret_features import FEATURE_COUNT, tokenize
from clickwake.llm.slabs import TextBuffer, per_text, to_arrow_strings

# Regex for each rule-based kind of secret. The ``value`` group captures the part to redact.
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
    "access": r"(?P<value>AKIA[A-Z0-9]{12,})",
    "hex": r"(?P<value>[0-9a-f]{32,})",
}
MIN_VALUE_LENGTH = 8
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)

_SCAN_SCHEMA = "secrets array<struct<kind: string, start: int, end: int, value_start: int>>, redacted string"
_ARROW_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value_start": pa.int32(),
    }
)
_ARROW_SCAN_TYPE = pa.struct(
    {"secrets": pa.list_(_ARROW_SECRET_TYPE), "redacted": pa.string()}
)

SecretSpan = tuple[str, int, int, int]


def fit_tagger(examples: Iterable[Example]) -> LinearChainCRF:
    """Fit the CRF on texts labelled with the code point ranges of their secrets."""
    texts, secret_ranges, offsets = [], [], [0]
    for text, spans in examples:
        secret_ranges += [
            [offsets[-1] + len(text[:boundary].encode()) for boundary in span]
            for span in spans
        ]
        texts.append(text.encode())
        offsets.append(offsets[-1] + len(texts[-1]))
    tokens = tokenize(
        TextBuffer(0, np.frombuffer(b"".join(texts), np.uint8), np.array(offsets))
    )
    tags = np.full(len(tokens.starts), OUTSIDE)
    for start, end in secret_ranges:
        first_token = np.searchsorted(tokens.ends, start, "right")
        tags[first_token : np.searchsorted(tokens.starts, end)] = INSIDE
        tags[first_token] = BEGIN
    return LinearChainCRF.fit(
        np.array(tokens.features), tags, tokens.per_text, FEATURE_COUNT
    )


def train_secret_tagger(
    docs: DataFrame,
    text: str = "text",
    max_passages: int = 500,
    passage_length: int = 300,
    made_up: int = 2500,
) -> LinearChainCRF:
    """Train a tagger for a corpus that has no labelled secrets.

    Negative examples come from a deterministic sample of at most ``max_passages`` passages of ``passage_length``
    characters, excluding any that match a regex pattern. ``made_up`` is the number of synthetic examples, which embed
    random credentials and hard negatives in words from those passages. Falls back to built-in prose when there are no
    usable passages, e.g. for an empty table.
    """
    start = (
        pmod(
            xxhash64(text), greatest(F.length(text) - passage_length, lit(0)) + 1
        ).cast("int")
        + 1
    )
    passages = docs.select(
        explode(array(substring(text, start, passage_length))).alias("passage")
    )
    sample = collect_training_sample(
        passages.filter("passage != ''"), docs.count(), max_passages
    )
    negatives = [
        passage
        for (passage,) in sample
        if not any(_find_pattern_matches(passage, kind) for kind in PATTERNS)
    ]
    return fit_tagger(
        [
            *((passage, ()) for passage in negatives),
            *generate_synthetic_examples(made_up, negatives),
        ]
    )


def scan_secrets(
    docs: DataFrame,
    tagger: LinearChainCRF,
    text: str = "text",
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Scan each full text and add ``secrets`` and ``redacted_text``, replacing any input columns with those names.

    Each secret has a ``kind`` and the code point offsets ``start``, ``end`` (exclusive) and ``value_start``. Each
    pattern yields leftmost, non-overlapping matches, and the tagger adds spans not fully covered by them. Values must
    have at least :data:`MIN_VALUE_LENGTH` characters. Secrets are sorted by start, with ties in :data:`KINDS` order.
    Redaction replaces each group of overlapping values with one placeholder.

    Null and empty texts have no secrets and are left unchanged. Rows are scanned independently, regardless of
    duplicates or other columns. Empty input produces empty output.
    """
    scanned = pack_row_struct(
        docs,
        scan=per_text(
            lambda buffer: _scan_buffer(buffer, tagger, placeholder), _SCAN_SCHEMA, text
        ),
    )
    return unpack_row_struct(
        scanned,
        "scan.secrets",
        coalesce("scan.redacted", col("row")[text]).alias("redacted_text"),
    )


def _scan_buffer(
    buffer: TextBuffer, tagger: LinearChainCRF, placeholder: str
) -> pa.Array:
    predictions = _predict_secret_ranges(buffer, tagger)
    # Prefilter with Arrow's fast regex kernel, so Python only extracts offsets from the few texts that match.
    texts = to_arrow_strings(buffer.data, np.diff(buffer.offsets))
    kinds_by_row = defaultdict(list)
    for kind, pattern in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            kinds_by_row[row].append(kind)

    results: list[tuple[list[SecretSpan], str | None]] = [([], None)] * len(buffer)
    for row in kinds_by_row.keys() | predictions.keys():
        data = texts[row].as_py()
        text = data.decode(errors="replace")
        secrets = [
            secret
            for kind in kinds_by_row[row]
            for secret in _find_pattern_matches(text, kind)
        ]
        secrets += _find_unmatched_spans(
            _to_code_point_offsets(data, predictions[row]), secrets, len(text)
        )
        secrets.sort(key=lambda secret: (secret[1], KINDS.index(secret[0])))
        results[row] = secrets, (
            _redact_text(text, secrets, placeholder) if secrets else None
        )
    return pa.array(results, _ARROW_SCAN_TYPE)


def _find_pattern_matches(text: str, kind: str) -> list[SecretSpan]:
    matches = re.finditer(PATTERNS[kind], text, re.ASCII)
    return [
        (kind, *match.span(), match.start("value"))
        for match in matches
        if len(match["value"]) >= MIN_VALUE_LENGTH
    ]


def _predict_secret_ranges(
    buffer: TextBuffer, tagger: LinearChainCRF
) -> defaultdict[int, list[int]]:
    """Return the predicted secrets for each row as alternating start and end byte offsets."""
    tokens = tokenize(buffer)
    tags = tagger.decode(tagger.scores(tokens.features), tokens.per_text)
    secret_tokens = np.flatnonzero(tags != OUTSIDE)
    boundaries, previous = defaultdict(list), None
    for token, row in zip(
        secret_tokens.tolist(),
        buffer.rows_of(tokens.starts[secret_tokens]).tolist(),
        strict=True,
    ):
        start = tokens.starts[token] - buffer.offsets[row]
        end = tokens.ends[token] - buffer.offsets[row]
        if tags[token] == INSIDE and previous == (token - 1, row):
            boundaries[row][-1] = end
        else:
            boundaries[row] += [start, end]
        previous = token, row
    return boundaries


def _to_code_point_offsets(data: bytes, offsets: Sequence[int]) -> list[int]:
    return list(
        accumulate(
            len(data[start:end].decode(errors="replace"))
            for start, end in pairwise([0, *offsets])
        )
    )


def _find_unmatched_spans(
    boundaries: Sequence[int], matches: Sequence[SecretSpan], length: int
) -> Iterator[SecretSpan]:
    matched = np.zeros(length, bool)
    for _, start, end, _ in matches:
        matched[start:end] = True
    spans = zip(boundaries[::2], boundaries[1::2], strict=True)
    return (
        (TAGGED, start, end, start)
        for start, end in spans
        if end - start >= MIN_VALUE_LENGTH and not matched[start:end].all()
    )


def _redact_text(text: str, secrets: Sequence[SecretSpan], placeholder: str) -> str:
    parts, position = [], 0
    for start, end in sorted((value_start, end) for _, _, end, value_start in secrets):
        if start >= position:
            parts += [text[position:start], placeholder]
        position = max(position, end)
    return "".join([*parts, text[position:]])
