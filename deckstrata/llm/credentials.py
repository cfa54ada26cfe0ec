"""Detect secrets and related credential components using only DataFrame functions.

Strong patterns are reliable on their own. Weak patterns, such as a username, host or random-looking
token, are common in ordinary text. A weak candidate is reported only if an interval join finds a
complementary component nearby in the same scope: a secret pairs with an identifier or an endpoint,
and vice versa. A blank line or a ``[section]`` heading starts a new scope.

The texts are scanned once. The scan outputs only match lengths, never the matched values.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckstrata.functions.names import column
from deckstrata.llm.columns import text_or_empty
from deckstrata.sources.scratch import store


class SecretPattern(NamedTuple):
    """A regex ending in its only capture group: a value of at least ``min_value`` characters."""

    name: str
    role: str
    pattern: str
    min_value: int = 1


_ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_REGEX = r"""([^\s"',;]+)"""
_KEY_CHAR_REGEX = "[A-Za-z0-9+/_-]"

STRONG_PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}([A-Za-z0-9+/_.=-]+)",
        min_value=6,
    ),
    SecretPattern("access", "identifier", "(AKIA[A-Z0-9]{16,})"),
    SecretPattern("hex", "secret", "([0-9a-f]{24,})"),
)

WEAK_PATTERNS = (
    SecretPattern(
        "random",
        "secret",
        rf"(?<![A-Za-z0-9+/_.-])(?={_KEY_CHAR_REGEX}{{20}})(?={_KEY_CHAR_REGEX}*?[0-9])"
        rf"(?={_KEY_CHAR_REGEX}*?[A-Z])(?={_KEY_CHAR_REGEX}*?[a-z])({_KEY_CHAR_REGEX}++=*)",
    ),
    SecretPattern(
        "passcode",
        "secret",
        rf"(?i)(?<![a-z])p(?:ass(?:word|wd|phrase)?|wd|in){_ASSIGNMENT_REGEX}{_VALUE_REGEX}",
    ),
    SecretPattern("url_password", "secret", r"://[^\s:/@]*+:([^\s/@]++)(?=@)"),
    SecretPattern(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(?:(?:user|account)(?:_?name|_?id)?|login|uid|(?:client|app)_?id){_ASSIGNMENT_REGEX}"
        + _VALUE_REGEX,
    ),
    SecretPattern(
        "endpoint",
        "endpoint",
        rf"(?i)(?<![a-z0-9])(?:[a-z][a-z0-9]*+://(?:[^\s/@]*+@)?|(?:host(?:name)?|server){_ASSIGNMENT_REGEX}"
        r"(?![a-z0-9]++://)|(?=(?:\d{1,3}\.){3}\d{1,3}:\d))([a-z0-9.-]*[a-z0-9](?::\d+)?)",
    ),
)

_SCOPE_BREAK = SecretPattern(
    "break", "break", r"(\n[ \t\r]*+(?=\n|\[[^\]\n]++\][ \t\r]*+\n))"
)
_ALL_PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS, _SCOPE_BREAK)


def find_secrets(
    docs: DataFrame,
    reach: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per input row, with spans sorted by start, then pattern order.

    A span has ``kind``, ``role``, ``start``, ``end`` (code points, end exclusive), ``value_start``
    (where redaction should begin) and ``is_linked`` (a complementary component is within ``reach``
    characters). Matches of the same pattern are leftmost and non-overlapping. Weak secrets that
    overlap a strong secret are dropped.

    Null and empty texts have no spans. Rows are processed independently, even with null or
    duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    if reach < 1:
        raise ValueError("the reach must be at least one character")
    primary_patterns = [
        kind
        for kind in _ALL_PATTERNS
        if kind in STRONG_PATTERNS or kind.role == "secret"
    ]
    context_patterns = [kind for kind in _ALL_PATTERNS if kind not in primary_patterns]
    # Context patterns only matter near a secret, so they can be skipped for most texts.
    all_matches = F.when(
        F.size("marks") > 0, F.concat("marks", *map(_match_lengths, context_patterns))
    )
    scanned_df = store(
        docs.select(
            column(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
        )
        .withColumn("marks", F.concat(*map(_match_lengths, primary_patterns)))
        .select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            all_matches.alias("marks"),
        )
    ).rows

    candidates_df = store(_locate_candidates(scanned_df)).rows
    span = F.struct(
        _pattern_attribute("name").alias("kind"),
        _pattern_attribute("role").alias("role"),
        "start",
        "end",
        "value_start",
        F.isnotnull("is_linked").alias("is_linked"),
    )
    spans_df = (
        candidates_df.join(
            _filter_paired_parts(candidates_df, reach).hint("merge"),
            ["row", "kind", "start"],
            "left",
        )
        .filter("is_strong OR is_linked")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "kind", span.alias("span"))).alias("all"))
        .withColumn("all", F.sort_array("all"))
    )
    return scanned_df.join(spans_df.hint("merge"), "row", "left").select(
        "doc_id", F.coalesce("all.span", F.array()).alias("spans")
    )


def _match_lengths(kind: SecretPattern) -> Column:
    """Return the lengths of each match in ``text``, its captured value and the preceding gap."""
    pattern = F.lit(kind.pattern)
    segments = F.arrays_zip(
        F.split("text", kind.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, 1).alias("value"),
    )

    def measure_segment(segment: Column, index: Column) -> Column:
        lengths = (
            F.length(segment[name]).alias(name) for name in ("gap", "match", "value")
        )
        return F.struct(
            F.lit(_ALL_PATTERNS.index(kind)).alias("kind"),
            index.alias("number"),
            *lengths,
        )

    return F.when(
        F.rlike("text", pattern), F.transform(segments, measure_segment)
    ).otherwise(F.array())


def _pattern_attribute(field: str) -> Column:
    return F.get(F.lit([getattr(kind, field) for kind in _ALL_PATTERNS]), "kind")


def _locate_candidates(scanned_df: DataFrame) -> DataFrame:
    """Return one row per candidate with its offsets and ``scope``, using per-document windows."""
    pattern_window = Window.partitionBy("row", "kind").orderBy("number")
    doc_window = Window.partitionBy("row")
    asc_window = doc_window.orderBy("start")
    desc_window = doc_window.orderBy(F.desc("start"))
    is_strong_secret = F.col("is_strong") & F.col("is_secret")
    prev_strong_end = F.max(F.when(is_strong_secret, F.col("end"))).over(asc_window)
    next_strong_start = F.min(F.when(is_strong_secret, F.col("start"))).over(
        desc_window
    )
    is_break = _pattern_attribute("role") == _SCOPE_BREAK.role
    return (
        scanned_df.select("row", F.inline("marks"))
        .filter("match IS NOT NULL")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("match")).over(pattern_window))
        .filter(F.col("value") >= _pattern_attribute("min_value"))
        .select(
            "row",
            "kind",
            "end",
            (F.col("end") - F.col("match")).alias("start"),
            (F.col("end") - F.col("value")).alias("value_start"),
            (F.col("kind") < len(STRONG_PATTERNS)).alias("is_strong"),
            (_pattern_attribute("role") == "secret").alias("is_secret"),
        )
        .withColumn("scope", F.count_if(is_break).over(asc_window))
        .withColumn(
            "is_covered",
            (prev_strong_end > F.col("start")) | (next_strong_start < F.col("end")),
        )
        .filter(
            ~is_break & F.expr("is_strong OR NOT is_secret OR is_covered IS NOT TRUE")
        )
    )


def _filter_paired_parts(candidates_df: DataFrame, reach: int) -> DataFrame:
    """Return the candidates that have a complementary component within ``reach`` characters.

    Both sides of the interval join are assigned to bins of width ``reach``, so each candidate is
    compared only with nearby ones, regardless of how many the scope contains.
    """

    def explode_bins(margin: int) -> Column:
        lower_bound = F.col("start") - margin
        upper_bound = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(lower_bound / reach), F.floor(upper_bound / reach))
        ).alias("cell")

    binned_df = candidates_df.select("*", explode_bins(reach))
    complements_df = candidates_df.select(
        "row",
        "scope",
        (~F.col("is_secret")).alias("is_secret"),
        (F.col("start") - reach).alias("reach_start"),
        (F.col("end") + reach).alias("reach_end"),
        explode_bins(0),
    )
    return (
        binned_df.join(
            complements_df.hint("merge"), ["row", "scope", "cell", "is_secret"]
        )
        .filter("start <= reach_end AND end >= reach_start")
        .select("row", "kind", "start", F.lit(True).alias("is_linked"))
        .distinct()
    )
