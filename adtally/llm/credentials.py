"""Detect and redact secrets in text using pattern matching and proximity.

Some secrets are recognizable by format alone. Many other strings are ambiguous: a username, forty
random letters, an address. Credentials have several components, so when an identifier or endpoint
appears near a possible secret, all of them are reported. Only built-in Spark functions are used,
and only match offsets are shuffled, never texts or secrets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.support import frames
from adtally.llm.support.scratch import store

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A detection rule that finds leftmost, non-overlapping matches of a Java regex.

    `pattern` must never match an empty string. A match is dropped if its capture `group` is shorter
    than `least_chars`. The reported span is the whole match. Matches of a `weak` detector are only
    reported near a match with a complementary role.
    """

    kind: str
    role: str
    pattern: str
    weak: bool = False
    group: int = 0
    least_chars: int = 0


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_chars=6,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
    Detector(
        "account",
        IDENTIFIER,
        r"(?i)(?<![a-z0-9])(?:user(?:_?name|_?id)?|login|uid|(?:client|account|app|key)_?s?id)"
        rf"{_ASSIGNMENT_PATTERN}[A-Za-z0-9_.@-]{{3,}}",
        weak=True,
    ),
    Detector(
        "passcode",
        SECRET,
        r"(?i)(?<![a-z0-9])(?:pwd|pass(?:word|wd|phrase)?|pin|auth|key)"
        rf"""{_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
        weak=True,
    ),
    Detector(
        "opaque",
        SECRET,
        r"(?<![\w+/-])(?=[\w+/-]{20})"
        r"(?=[\w+/-]*[0-9])(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]+={0,2}",
        weak=True,
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"""(?i)(?<![a-z0-9])(?:[a-z][a-z0-9+]{{1,15}}+://|(?:host|server|endpoint){_ASSIGNMENT_PATTERN})"""
        r"""[^\s"'<>,;/?#]{3,}""",
        weak=True,
    ),
)

# A scope ends at a blank line or a config file section header.
SCOPE_BREAK = r"\n[ \t\r]*+(?:\n|\[[^\]\n]{1,80}\])"


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 200,
    scope_break: str = SCOPE_BREAK,
) -> DataFrame:
    """Return the `doc_id` and `findings` for each row of `docs` (doc_id, text).

    A finding has [`start`, `end`) code point offsets, a `kind`, a `role`, a `weak` flag, and the
    roles of the matches it is `linked_to`. Findings are sorted by start, then by detector order.
    Two matches are linked if exactly one is a secret, they start in the same scope, and they are at
    most `reach` characters apart. Weak matches are dropped if they are unlinked or contained in a
    strong match.

    Null and empty texts have no findings. Rows are scanned independently, so rows with null or
    duplicate ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    return _detect_secrets(docs, detectors, reach, scope_break).select(
        "doc.doc_id", "findings"
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[redacted]",
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 200,
    scope_break: str = SCOPE_BREAK,
) -> DataFrame:
    """Replace each `scan_secrets` finding with `mask`, preserving all rows and columns of `docs`.

    Overlapping or adjacent findings share one mask. Null texts and texts without findings are
    unchanged.
    """
    findings = _detect_secrets(docs, detectors, reach, scope_break).select(
        "doc", F.inline("findings")
    )
    spans = store(frames.merge_spans(findings, "doc"), "secrets")
    spans = frames.broadcast_if_small(spans, F.size("spans"))
    joined, spans_col = frames.attach(docs, frames.doc_key(), spans, "left")
    chunks_col = frames.temp_column_name()
    chunked = joined.withColumn(
        chunks_col, F.when(F.isnotnull(spans_col), frames.chunk_text(F.col("text")))
    )
    masked = F.array_join(
        frames.text_outside_spans(F.col(chunks_col), F.col(spans_col).spans), mask
    )
    return chunked.withColumn("text", F.nvl2(spans_col, masked, "text")).drop(
        spans_col, chunks_col
    )


def _detect_secrets(
    docs: DataFrame, detectors: Sequence[Detector], reach: int, scope_break: str
) -> DataFrame:
    if reach < 1:
        raise ValueError("the reach is at least one character")
    all_detectors = [*detectors, Detector("scope", "scope", scope_break)]
    scanned_docs = store(_match_lengths(docs, all_detectors), "matches")
    matches = store(_explode_matches(scanned_docs, detectors), "parts")
    linked = matches.join(
        _join_nearby_matches(matches, reach), ["row", "start", "detector"], "left"
    )
    finding = F.struct(
        "start",
        "detector",
        "end",
        "kind",
        "role",
        "weak",
        F.coalesce("linked_to", F.array().cast("array<string>")).alias("linked_to"),
    )
    findings_by_row = (
        linked.where(~F.col("weak") | F.col("linked_to").isNotNull())
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
        .withColumn(
            "findings", F.transform("findings", lambda x: x.dropFields("detector"))
        )
    )
    empty_findings = F.array().cast(
        findings_by_row.schema["findings"].dataType.simpleString()
    )
    findings = F.coalesce("findings", empty_findings).alias("findings")
    return scanned_docs.join(findings_by_row, "row", "left").select("doc", findings)


def _match_lengths(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Assign each text a `row` id and compute the length of every match and its preceding gap.

    Spark can extract matches but not their offsets, so those are derived by summing these lengths.
    """
    texts = docs.select(
        frames.doc_key().alias("doc"), frames.text_or_empty().alias("text")
    )
    match_cols = [f"found_{i}" for i in range(len(detectors))]
    extract_exprs = (
        F.regexp_extract_all("text", F.lit(detector.pattern), 0)
        for detector in detectors
    )
    extracted = texts.withColumns(dict(zip(match_cols, extract_exprs)))

    def measure_matches(match_col: str, detector: Detector) -> Column:
        captures = F.regexp_extract_all("text", F.lit(detector.pattern), detector.group)
        segments = F.arrays_zip(
            F.slice(F.split("text", detector.pattern), 1, F.size(match_col)).alias(
                "gap"
            ),
            F.col(match_col).alias("match"),
            (captures if detector.group else F.col(match_col)).alias("checked"),
        )

        def measure_segment(segment: Column) -> Column:
            return F.struct(
                F.length(segment.gap).alias("gap"),
                F.length(segment.match).alias("length"),
                (F.length(segment.checked) >= detector.least_chars).alias("passes"),
            )

        return F.when(F.size(match_col) > 0, F.transform(segments, measure_segment))

    matches = F.array(*map(measure_matches, match_cols, detectors)).alias("matches")
    return extracted.select(
        F.monotonically_increasing_id().alias("row"), "doc", matches
    )


def _explode_matches(
    scanned_docs: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return one row per valid match, with its offsets, scope and detector fields."""

    def get_detector_field(name: str) -> Column:
        """Look up a field of the match's detector; null for scope breaks, which are indexed last."""
        values = F.lit([getattr(detector, name) for detector in detectors])
        return F.get(values, F.col("detector")).alias(name)

    matches = scanned_docs.select(
        "row", F.posexplode("matches").alias("detector", "matches")
    ).select("row", "detector", F.posexplode("matches").alias("number", "match"))
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(
        Window.partitionBy("row", "detector").orderBy("number")
    )
    match_spans = (
        matches.repartition("row")
        .withColumn("end", end)
        .where("match.passes")
        .select(
            "row",
            "detector",
            (F.col("end") - F.col("match.length")).alias("start"),
            "end",
            *map(get_detector_field, ("kind", "role", "weak")),
        )
    )
    running_window = Window.partitionBy("row").orderBy("start")
    strong_end = F.max(F.when(~F.col("weak"), F.col("end"))).over(running_window)
    return (
        match_spans.withColumn(
            "scope", F.count_if(F.col("kind").isNull()).over(running_window)
        )
        .withColumn("inside_strong", F.col("end") <= F.zeroifnull(strong_end))
        .where(F.col("kind").isNotNull() & ~(F.col("weak") & F.col("inside_strong")))
        .drop("inside_strong")
    )


def _join_nearby_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Collect the roles of complementary matches within `reach`, using a binned interval join.

    Each match is extended by `reach` and assigned to every bin of that width it touches, so it
    always covers one of the bin's two boundaries. For a given role and boundary, the interval that
    extends furthest into the bin overlaps everything the others do. Joining only that interval
    avoids quadratic growth: a list of a thousand keys yields thousands of rows, not a million.
    """
    extended_end = F.col("end") + reach
    binned = matches.withColumn("until", extended_end).withColumn(
        "cell",
        F.explode(
            F.sequence(F.floor(F.col("start") / reach), F.floor(extended_end / reach))
        ),
    )
    starts_in_bin = F.col("start") > F.col("cell") * reach
    extent = F.when(starts_in_bin, -F.col("start")).otherwise(F.col("until"))
    join_keys = ["row", "scope", "cell"]
    representatives = binned.groupBy(
        *join_keys, F.col("role").alias("other_role"), starts_in_bin
    ).agg(F.max_by(F.struct("start", "until"), extent).alias("other"))
    overlaps = (F.col("other.start") <= F.col("until")) & (
        F.col("start") <= F.col("other.until")
    )
    is_complementary = (F.col("role") == SECRET) != (F.col("other_role") == SECRET)
    return (
        binned.join(representatives, join_keys)
        .where(overlaps & is_complementary)
        .groupBy("row", "start", "detector")
        .agg(F.sort_array(F.collect_set("other_role")).alias("linked_to"))
    )
