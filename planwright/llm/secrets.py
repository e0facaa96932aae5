"""Detect secrets and classify them as live credentials or examples based on ownership.

Regex detectors find candidates. Distinct repositories and owners are then counted per value hash across
the corpus. A value shared by many owners is assumed to come from documentation, whereas a value with a
single owner is probably real, however often it appears. Identical texts are attributed to the owner of
the lowest `doc_id`, so duplicating a document does not turn its credentials into examples. Raw values
never leave the task that finds them.

Null or empty texts have no findings. Null counts as one owner, and as one repository per owner. Ids may be null
or duplicated: each row gets the findings for its own text, and duplicate rows add no repositories or owners.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    named_struct,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from planwright.llm.batches import Columns, map_chunks, map_texts
from planwright.llm.storage import MaterializedFrame
from planwright.operators.joins import skew_join

LIVE = "live"
EXAMPLE = "example"
UNLIKELY = "unlikely"


class Detector(NamedTuple):
    """A regex whose `value` group (or full match, if absent) is a candidate when at least `min_length` characters long.

    Every candidate is reported. Those from a `base` detector are flagged so they can be counted separately.
    """

    kind: str
    pattern: str
    min_length: int = 0
    base: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}", base=True),
    Detector("hex", r"[0-9a-f]{16,}", base=True),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?P<value>[A-Za-z0-9+/=\s]{40,})-----END",
    ),
    Detector(
        "web_token",
        r"\beyJ[A-Za-z0-9_-]{8,500}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_|hf_)[A-Za-z0-9_-]{20,}",
    ),
    Detector("url_password", r"://[^\s:/@]{1,64}:(?P<value>[^\s:/@]{8,})@"),
    Detector("bearer", r"(?i)\bbearer (?P<value>[A-Za-z0-9+/_.=-]{20,})"),
)

# Common placeholders used instead of real credentials.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|change_?me|placeholder|redacted|your[_-]|x{6}", re.IGNORECASE
)
MIN_BITS_PER_CHARACTER = 2.5

_CANDIDATE_SCHEMA = "start int, detector int, end int, value_start int, value_end int, value_hash binary, plausible boolean"


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash` and `findings`, with findings sorted by start, then `DETECTORS` order.

    Each finding has a `kind`, the code point offsets of the match and its value (end-exclusive), the number of
    repositories and owners containing the value, and a `verdict`: `EXAMPLE` with at least `example_owners`
    owners, otherwise `LIVE` if the value looks randomly generated and `UNLIKELY` if it does not.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        xxhash64("text").alias("text_hash"),
        xxhash64(owner).alias("owner"),
        xxhash64(repository).alias("repository"),
    )
    schema = f"doc_id long, text_hash long, owner long, repository long, candidates array<struct<{_CANDIDATE_SCHEMA}>>"
    scanned = MaterializedFrame(
        map_chunks(texts, _extract_candidates, schema)
    ).rows.withColumn("document", _document_key())
    candidates = scanned.select("document", "owner", "repository", inline("candidates"))
    repo_counts = candidates.groupBy("value_hash").agg(
        count_distinct("owner", "repository").alias("n_repositories")
    )
    dedup_order = struct(isnull("document.doc_id"), "document.doc_id", "owner")
    ownership_counts = (
        candidates.groupBy("value_hash", "document.text_hash")
        .agg(min_by("owner", dedup_order).alias("owner"))
        .groupBy("value_hash")
        .agg(count_distinct("owner").alias("n_owners"))
        .join(repo_counts, "value_hash")
    )
    verdict = (
        when(col("n_owners") >= example_owners, EXAMPLE)
        .when(col("plausible"), LIVE)
        .otherwise(UNLIKELY)
    )
    finding = struct(
        "start",
        "detector",
        "end",
        "kind",
        "base",
        "value_start",
        "value_end",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    findings_by_doc = (
        skew_join(
            candidates.drop("owner", "repository").distinct(),
            ownership_counts,
            "value_hash",
        )
        .withColumn(
            "kind", lit([detector.kind for detector in DETECTORS])[col("detector")]
        )
        .withColumn(
            "base", lit([detector.base for detector in DETECTORS])[col("detector")]
        )
        .withColumn("verdict", verdict)
        .groupBy("document")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    joined = skew_join(scanned.select("document"), findings_by_doc, "document", "left")
    return joined.select("document.*", coalesce("findings", array()).alias("findings"))


def redact_secrets(
    docs: DataFrame, scanned: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace every value that `scan_secrets` classified as live with `mask`. Overlapping values share one mask.

    Only the texts that match a detector are joined with the findings, so most of the corpus is never shuffled.
    """
    live_findings = F.filter("findings", lambda finding: finding["verdict"] == LIVE)
    spans = transform(
        live_findings,
        lambda finding: array(finding["value_start"], finding["value_end"]),
    )
    spans_by_doc = scanned.filter(size(live_findings) > 0).select(
        _document_key(), sort_array(spans).alias("spans")
    )
    flagged_docs = docs.select(
        struct("*").alias("row"),
        map_texts(docs, _matches_any_detector, "boolean").alias("suspect"),
    )
    text = col("row.text")
    candidate_docs = flagged_docs.filter("suspect").select(
        "row", _document_key("row.doc_id", xxhash64(text))
    )

    def make_accumulator(output: Column, end: Column) -> Column:
        return struct(output.alias("done"), end.alias("end"))

    def mask_span(acc: Column, span: Column) -> Column:
        text_before = substring(text, acc["end"] + 1, span[0] - acc["end"])
        output = when(span[0] < acc["end"], acc["done"]).otherwise(
            concat(acc["done"], text_before, lit(mask))
        )
        return make_accumulator(output, greatest(acc["end"], span[1]))

    def append_tail(acc: Column) -> Column:
        return concat(acc["done"], substr(text, acc["end"] + 1))

    redacted_text = coalesce(
        aggregate("spans", make_accumulator(lit(""), lit(0)), mask_span, append_tail),
        text,
    )
    joined = skew_join(candidate_docs, spans_by_doc.distinct(), "document", "left")
    redacted_docs = joined.select(
        col("row").withField("text", redacted_text).alias("row")
    )
    return (
        flagged_docs.filter(~col("suspect"))
        .select("row.*")
        .union(redacted_docs.select("row.*"))
    )


def is_plausible_secret(value: str) -> bool:
    """Return whether `value` has enough Shannon entropy to be a real credential and is not a placeholder."""
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    return entropy >= MIN_BITS_PER_CHARACTER and not _PLACEHOLDER_PATTERN.search(value)


def _document_key(
    doc_id: str = "doc_id", text_hash: Column | str = "text_hash"
) -> Column:
    """Build a composite join key that distinguishes documents even when ids are null or duplicated."""
    key = named_struct(
        lit("doc_id"), col(doc_id).cast("bigint"), lit("text_hash"), text_hash
    )
    return key.alias("document")


def _matches_any_detector(texts: pa.Array) -> np.ndarray:
    """Return a boolean mask of the texts that match any detector, checking all patterns in one pass."""
    combined_pattern = "|".join(
        f"(?:{detector.pattern.replace('?P<value>', '?:')})" for detector in DETECTORS
    )
    return pc.match_substring_regex(texts, combined_pattern).to_numpy(
        zero_copy_only=False
    )


def _extract_candidates(chunk: pa.RecordBatch) -> Columns:
    """Prefilter texts with Arrow's linear-time regex engine, then extract candidates from those that match."""
    candidates = [[] for _ in range(len(chunk))]
    for detector_index, detector in enumerate(DETECTORS):
        has_match = pc.match_substring_regex(chunk["text"], detector.pattern).to_numpy(
            zero_copy_only=False
        )
        for row_index in np.flatnonzero(has_match):
            candidates[row_index] += _iter_candidates(
                chunk["text"][row_index].as_py(), detector_index
            )
    return dict(zip(chunk.schema.names, chunk.columns), candidates=candidates)


def _iter_candidates(text: str, detector_index: int) -> Iterator[tuple]:
    detector = DETECTORS[detector_index]
    pattern = re.compile(detector.pattern, re.ASCII)
    value_group = pattern.groupindex.get("value", 0)
    for match in pattern.finditer(text):
        value = match[value_group]
        if len(value) >= detector.min_length:
            value_hash = hashlib.sha256(value.encode()).digest()
            # An all-digit match with no secret keyword is more likely an account or serial number.
            is_plausible = is_plausible_secret(value) and not match[0].isdigit()
            yield match.start(), detector_index, match.end(), *match.span(
                value_group
            ), value_hash, is_plausible
