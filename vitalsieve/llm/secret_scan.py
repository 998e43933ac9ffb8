"""Detect and redact credentials, including in nested URL, Unicode, base64 and compressed layers.

Every layer produced by ``decoding.decode_layers`` is scanned like the original text, and findings
are mapped back to the source characters that encode them. Rows are scanned independently, without
a shuffle. Null or empty text produces no findings.

To keep a decompression bomb from stalling a task, decoded output is limited to ``max_expansion``
times the text length plus 16 MiB. Content beyond that limit is not assumed to be clean: its entire
span is reported as ``unscanned`` and redacted like a secret.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vitalsieve.llm.batches import sanitize_text, text_udf
from vitalsieve.llm.decoding import Span, decode_layers
from vitalsieve.llm.rows import pack_rows, unpack_rows, unpack_with_text
from vitalsieve.llm.words import replace_spans

UNSCANNED = "unscanned"
MAX_EXPANSION = 32
_BASE_BUDGET = 16 << 20


class Detector(NamedTuple):
    """A regex detector for one kind of secret, captured by ``group`` in ``pattern``.

    With ``whole_match``, the reported span covers the entire match, such as the variable name in an
    assignment as well as its value. ``min_length`` always applies to the capture group only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the spans of secrets among the leftmost non-overlapping matches."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


GENERIC_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
)
DETECTORS = (
    *GENERIC_DETECTORS,
    # Also match encrypted keys, which have header lines, and truncated keys with no end marker.
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:\r?\n[\w-]+: [^\r\n]*){0,8}+"
        r"(?:[\w\s+/=]*+-----END [A-Z ]*-----|(?:\s++[A-Za-z0-9+/=]{40,})+)",
    ),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]++\.[\w-]{16,}"),
    Detector("repository_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Detector("url_password", r"://[^\s/:@]+:([^\s/:@]+)@", group=1),
)

_FINDING_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("encodings", pa.list_(pa.string())),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("secrets", pa.list_(_FINDING_TYPE)), ("clean_text", pa.string())]
)


def find_secrets(
    docs_df: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_expansion: int = MAX_EXPANSION,
) -> DataFrame:
    """Scan ``text`` with ``detectors`` and add or replace a ``secrets`` column of findings.

    Each finding has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and the
    ``encodings`` applied to it, outermost first. Findings are sorted by start, then detector
    order, then end. The secret values themselves are not included in the findings.
    """
    return unpack_rows(
        _scan_documents(docs_df, detectors, max_expansion, None),
        {"secrets": "scan.secrets"},
    )


def redact_secrets(
    docs_df: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    marker: str = "[redacted]",
    max_expansion: int = MAX_EXPANSION,
) -> DataFrame:
    """Replace each secret with ``marker``. Documents without secrets are returned unchanged."""
    return unpack_with_text(
        _scan_documents(docs_df, detectors, max_expansion, marker),
        col("scan.clean_text"),
    )


def _scan_documents(
    docs_df: DataFrame,
    detectors: Sequence[Detector],
    max_expansion: int,
    marker: str | None,
) -> DataFrame:
    scan_udf = text_udf(
        partial(_scan_batch, tuple(detectors), max_expansion, marker), _SCAN_RESULT_TYPE
    )
    return pack_rows(docs_df, scan=scan_udf(sanitize_text("text")))


def _scan_batch(
    detectors: Sequence[Detector],
    max_expansion: int,
    marker: str | None,
    texts: pa.Array,
) -> pa.Array:
    results = []
    for text in texts.to_pylist():
        findings = _scan_text(text, detectors, _BASE_BUDGET + max_expansion * len(text))
        spans = [(start, end) for _, start, end, _ in findings]
        should_redact = spans and marker is not None
        results.append(
            (findings, replace_spans(text, spans, marker) if should_redact else None)
        )
    return pa.array(results, _SCAN_RESULT_TYPE)


def _scan_text(text: str, detectors: Sequence[Detector], budget: int) -> list[tuple]:
    """Return deduplicated findings, keeping the shortest encoding chain for each."""
    kinds = [*(detector.kind for detector in detectors), UNSCANNED]
    findings = {}
    for layer in decode_layers(text, budget):
        if layer.text is None:
            spans = [(len(detectors), (0, 0))]
        else:
            spans = [
                (kind_idx, span)
                for kind_idx, detector in enumerate(detectors)
                for span in detector.spans(layer.text)
            ]
        for kind_idx, span in spans:
            (start, end), encodings = layer.locate(*span)
            findings.setdefault(
                (start, kind_idx, end), (kinds[kind_idx], start, end, encodings)
            )
    return [findings[key] for key in sorted(findings)]
