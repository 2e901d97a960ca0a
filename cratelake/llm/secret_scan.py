"""Detect and redact credentials using only built-in Spark functions.

Three regex patterns detect known secret formats. In addition, every long run of key characters is
a candidate, and is reported as a secret unless the randomness tests reject it as ordinary text. A
candidate that matches no encoding, such as a path with both slashes and hyphens, is split and its
long parts are tested separately.

A corpus has billions of candidates, so the Benjamini-Hochberg procedure controls the false
discovery rate (FDR): the expected fraction of rejected candidates that are actually random. Test
power increases with length, so each encoding and length bucket is a separate test family. This
stops a large number of long words from shifting the threshold for keys in other families.

The corpus is scanned twice. The first scan shuffles only a histogram of p-values, and the second
needs no shuffle.
"""

from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratelake.llm.expressions import let, prefix_scan
from cratelake.llm.randomness import infer_encoding, randomness_p_value

# Maps each kind to (regex, trailing capture group that holds the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = [*PATTERNS, "random"]

# Shorter strings give the tests too little evidence and have too little entropy to be keys.
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"

# Patterns for splitting a candidate that matches no encoding. A key may contain either symbol pair
# ("+/" or "_-"), so the candidate is split on all four symbols and on each pair separately. An
# alphanumeric part joined only to plain words is extracted without those words.
ALPHANUMERIC_PART_PATTERN = r"[A-Za-z0-9]{20,}+"
SYMBOL_PART_PATTERNS = [
    rf"(?<![A-Za-z0-9{symbols}])"
    rf"(?!(?:[a-z]{{3,19}}[{symbols}])*+{ALPHANUMERIC_PART_PATTERN}(?:[{symbols}][a-z]{{3,19}})*+"
    rf"(?![A-Za-z0-9{symbols}]))"
    rf"[A-Za-z0-9{symbols}]{{20,}}"
    for symbols in ("+/", "_-")
]

# P-values are rounded up to a log-scale grid with this many levels per halving, down to MIN_P_VALUE.
LEVELS_PER_HALVING = 8
MIN_P_VALUE = 2.0**-64

# Text is split into chunks of this many code points for redaction.
PIECE_LENGTH = 256


def scan_secrets(
    documents: DataFrame, false_discovery_rate: float = 0.01, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` array of spans: ``kind``, ``start`` and exclusive ``end`` in code points.

    The kinds are ``assign`` (a value assigned to a password, secret, token or API key), ``access``
    (a cloud access key ID), ``hex`` (a long hexadecimal string) and ``random`` (a string that
    passed the randomness tests). Spans may overlap and are sorted by start, then by kind in that
    order. Each also has ``match_start``, the start of the full regex match, which for ``assign``
    is the start of the variable name.

    Null and empty texts have no secrets, and long texts are not truncated. Every row, including
    duplicates, is scanned and counts towards the FDR thresholds. An existing ``secrets`` column
    is overwritten.
    """
    return documents.withColumn(
        "secrets", _find_secrets(documents, text, false_discovery_rate)
    )


def redact_secrets(
    documents: DataFrame,
    marker: str = "[REDACTED]",
    false_discovery_rate: float = 0.01,
    text: str = "text",
) -> DataFrame:
    """Replace each contiguous range covered by ``scan_secrets`` spans with a single ``marker``.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """
    secrets = _find_secrets(documents, text, false_discovery_rate)

    def redact(spans: Column) -> Column:
        redacted = F.array_join(_text_between(F.col(text), spans), marker)
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col(text))

    return documents.withColumn(text, let(secrets, redact))


def compute_fdr_thresholds(
    documents: DataFrame, fdr: float, text: str = "text"
) -> dict[str, int]:
    """Return the p-value level at or above which each family's candidates count as ordinary text.

    The threshold is the largest grid p-value p such that at least a fraction p / ``fdr`` of the
    family has a p-value of p or less. Families without one are omitted. There are fewer than 500
    families, each with at most 513 levels.
    """
    if not 0 < fdr < 1:
        raise ValueError(
            f"The false-discovery rate must lie between 0 and 1, not {fdr}."
        )
    tokens = documents.select(
        F.explode_outer(_find_candidates(F.col(text))["match"]).alias("token")
    )
    histogram = (
        tokens.dropna()
        .select(F.inline(F.array(_test_randomness(F.col("token")))))
        .filter(F.col("family").isNotNull())
        .groupBy("family", "level")
        .count()
    )
    family_window = Window.partitionBy("family")
    cdf = F.sum("count").over(family_window.orderBy(F.desc("level"))) / F.sum(
        "count"
    ).over(family_window)
    p_value = F.pow(0.5, F.col("level") / LEVELS_PER_HALVING)
    significant_levels = histogram.withColumn("bar", fdr * cdf).filter(
        p_value <= F.col("bar")
    )
    return dict(significant_levels.groupBy("family").agg(F.min("level")).collect())


def _find_secrets(documents: DataFrame, text: str, fdr: float) -> Column:
    thresholds = compute_fdr_thresholds(documents, fdr, text)
    threshold_map = F.map_from_arrays(
        F.lit(list(thresholds)).cast("array<string>"),
        F.lit(list(thresholds.values())).cast("array<long>"),
    )

    def is_random(candidate: Column) -> Column:
        def passes_threshold(result: Column) -> Column:
            below_threshold = result["level"] < F.try_element_at(
                threshold_map, result["family"]
            )
            return F.coalesce(below_threshold, result["family"].isNotNull())

        return let(_test_randomness(candidate["match"]), passes_threshold)

    content = F.coalesce(text, F.lit(""))
    regex_spans = [
        _pattern_spans(content, kind_id, *rule)
        for kind_id, rule in enumerate(PATTERNS.values())
    ]
    random_matches = _drop_nested_matches(
        F.filter(_find_candidates(content), is_random)
    )
    random_spans = F.transform(
        random_matches, lambda m: _span(KINDS.index("random"), m, m["match"])
    )
    spans = F.concat(*regex_spans, random_spans)
    return F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            F.lit(KINDS)[span["kind"]].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "match_start")),
        ),
    )


def _test_randomness(token: Column) -> Column:
    """Return a token's test ``family`` (null if no encoding matches) and p-value ``level``."""

    def build_result(encoding: Column) -> Column:
        length_bucket = F.floor(2 * F.log2(F.length(token))).cast("string")
        p_value = F.greatest(randomness_p_value(token, encoding), F.lit(MIN_P_VALUE))
        return F.struct(
            F.concat(encoding, F.lit("/"), length_bucket).alias("family"),
            F.floor(-LEVELS_PER_HALVING * F.log2(p_value)).alias("level"),
        )

    return let(infer_encoding(token), build_result)


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _locate_matches(text: Column, pattern: str) -> Column:
    """Return each leftmost, non-overlapping ``match`` of ``pattern`` with its ``end`` offset.

    Spark does not return offsets with the matches, so they are derived from the lengths of the
    matches and the gaps between them.
    """

    def to_struct(match: Column, end: Column) -> Column:
        return F.struct(match.alias("match"), end.alias("end"))

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        with_offsets = F.zip_with(matches, prefix_scan(lengths, add), to_struct)
        return F.when(F.size(matches) > 0, with_offsets).otherwise(F.array())

    return let(_extract_matches(text, pattern), add_offsets)


def _start(match: Column) -> Column:
    return match["end"] - F.length(match["match"])


def _find_candidates(text: Column) -> Column:
    """Return candidate tokens with their offsets, splitting any that match no encoding."""

    def split_if_needed(candidate: Column) -> Column:
        parts = F.concat(
            *(
                _locate_matches(candidate["match"], pattern)
                for pattern in (ALPHANUMERIC_PART_PATTERN, *SYMBOL_PART_PATTERNS)
            )
        )

        def shift_parts(offset: Column) -> Column:
            return F.transform(
                parts, lambda part: part.withField("end", offset + part["end"])
            )

        has_encoding = infer_encoding(candidate["match"]).isNotNull()
        return F.when(has_encoding, F.array(candidate)).otherwise(
            let(_start(candidate), shift_parts)
        )

    return F.flatten(
        F.transform(_locate_matches(text, CANDIDATE_PATTERN), split_if_needed)
    )


def _drop_nested_matches(matches: Column) -> Column:
    """Drop matches that are fully contained in another match."""

    def compare_outer_first(left: Column, right: Column) -> Column:
        start_diff = _start(left) - _start(right)
        return F.when(start_diff == 0, right["end"] - left["end"]).otherwise(start_diff)

    def keep_outermost(sorted_matches: Column) -> Column:
        max_ends = F.concat(
            F.array(F.lit(0)), prefix_scan(sorted_matches["end"], F.greatest)
        )
        return let(
            max_ends,
            lambda ends: F.filter(sorted_matches, lambda m, i: m["end"] > ends[i]),
        )

    return let(F.array_sort(matches, compare_outer_first), keep_outermost)


def _span(kind_id: int, match: Column, secret: Column) -> Column:
    """Build the span for ``secret``, which must be a suffix of the matched text."""
    return F.struct(
        (match["end"] - F.length(secret)).alias("start"),
        F.lit(kind_id).alias("kind"),
        match["end"].alias("end"),
        _start(match).alias("match_start"),
    )


def _pattern_spans(
    text: Column, kind_id: int, pattern: str, group: int, min_length: int
) -> Column:
    """Return spans for secrets matched by ``pattern`` with at least ``min_length`` characters."""

    def to_span(match: Column) -> Column:
        def span_if_long_enough(secret: Column) -> Column:
            return F.when(F.length(secret) >= min_length, _span(kind_id, match, secret))

        match_text = match["match"]
        return let(
            F.regexp_extract(match_text, pattern, group) if group else match_text,
            span_if_long_enough,
        )

    return F.filter(F.transform(_locate_matches(text, pattern), to_span), F.isnotnull)


def _text_between(text: Column, spans: Column) -> Column:
    """Return the text before, between and after the ranges covered by the sorted ``spans``."""
    starts = F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))
    ends = F.concat(spans["start"], F.array(F.length(F.make_valid_utf8(text))))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end - start).alias("size")),
    )
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap["size"] > 0) | (i == 0) | (i == F.size(spans))
    )

    def extract_gap(chunks: Column, gap: Column) -> Column:
        first_chunk = (gap["start"] / PIECE_LENGTH).cast("int")
        offset = gap["start"] % PIECE_LENGTH
        gap_chunks = F.slice(
            chunks, first_chunk + 1, (gap["size"] / PIECE_LENGTH).cast("int") + 2
        )
        return F.substring(F.array_join(gap_chunks, ""), offset + 1, gap["size"])

    # substring would rescan the text from the start for every gap; chunks allow random access.
    text_chunks = _extract_matches(text, f"(?s).{{1,{PIECE_LENGTH}}}")
    return let(
        text_chunks,
        lambda chunks: F.transform(valid_gaps, lambda gap: extract_gap(chunks, gap)),
    )
