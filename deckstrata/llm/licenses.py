"""License notice detection with MinHash LSH over sliding windows, using only DataFrame functions.

Each text is split into short windows of word shingles with 50% overlap. Templates are split into
pieces short enough to fit entirely inside a window at any offset. Templates that share a MinHash
band with a window become candidates, and each candidate is verified by computing its exact shingle
containment in the surrounding passage.

If a passage contains a template, the Jaccard similarity between one of its windows and one of the
template's pieces has a known lower bound. That bound determines how many bands the template needs
to reach the target recall. Bands have two hashes if the signature is long enough, and one
otherwise (based on Zhu, Nargesian, Pu and Miller, "LSH Ensemble", 2016).

Candidate retrieval and verification both run in the scan stage, so no text is shuffled.
"""

import random
from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckstrata.functions.names import column
from deckstrata.llm.license_templates import TEMPLATES, Template
from deckstrata.sources.records import records_to_df

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
STRIDE = WINDOW_SHINGLES // 2
PIECE_SHINGLES = WINDOW_SHINGLES - STRIDE + 1

# Templates are broadcast, and the index has about one row per character.
MAX_TEMPLATE_CHARS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 0.001,
    hash_pairs: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and detected license.

    The columns are ``doc_id``, ``license``, ``terms``, ``containment`` (the fraction of a
    template's distinct shingles found in one passage) and ``near_word`` (the approximate word
    offset of the match). Matching ignores case, punctuation and line breaks. If similar templates
    match the same passage, such as the headers of two license versions, only the best match is
    kept, including ties.

    The false negative rate for a passage at ``min_containment`` is at most ``miss_probability``.
    Raises ``ValueError`` if ``hash_pairs`` is too small to guarantee this for a template.

    Null texts and texts shorter than three words never match. Rows with the same id, including
    null, are treated as one document. Other columns are ignored. Empty input gives an empty result.
    """
    templates_df = _build_templates_df(docs.sparkSession, templates)
    band_index = _build_band_index(
        templates_df, min_containment, miss_probability, hash_pairs
    )

    last = F.size("words") - SHINGLE_WORDS
    windows = docs.select(
        column(id_column).alias("doc_id"), _tokenize(column(text_column)).alias("words")
    ).select(
        "*",
        F.explode(F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(STRIDE)))).alias(
            "first"
        ),
        last.alias("last"),
    )
    template_shingles = templates_df.select(
        "template",
        F.size("words").alias("length"),
        _shingles(F.col("words")).alias("wanted"),
    )
    candidates = (
        _band_keys(windows, hash_pairs)
        .join(F.broadcast(band_index), "key")
        .join(F.broadcast(template_shingles), "template")
    )

    # Pad the passage on both sides to allow for the window offset and for inserted words.
    start = F.col("first") - F.col("piece_start")
    pad = WINDOW_SHINGLES + F.ceil(F.col("length") * (1 - min_containment)).cast("int")
    passage = F.slice(
        "words", F.greatest(start - pad, F.lit(0)) + 1, F.col("length") + 2 * pad
    )
    containment = F.size(F.array_intersect("wanted", _shingles(passage))) / F.size(
        "wanted"
    )
    matches = (
        candidates.select(
            "doc_id", "template", containment.alias("share"), start.alias("start")
        )
        .groupBy("doc_id", "template")
        .agg(
            F.expr("max(share) AS containment"),
            F.expr("min_by(start, (-share, start)) AS start"),
        )
        .filter(F.col("containment") >= min_containment)
        .join(F.broadcast(templates_df), "template")
    )
    return _keep_best_per_passage(matches)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column) -> Column:
    """Return the distinct shingle strings, using a regex because a lambda would disable codegen."""
    pattern = rf"(?<!\S)(?=(\S+(?: \S+){{{SHINGLE_WORDS - 1}}}))"
    return F.array_distinct(
        F.regexp_extract_all(F.array_join(words, " "), F.lit(pattern), 1)
    )


def _build_templates_df(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Build a DataFrame of ``template`` (a numeric id), ``license``, ``terms`` and ``words``."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    records = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    schema = "template int, license string, terms string, text string"
    df = records_to_df(spark, records, schema)
    return df.withColumn("words", _tokenize(F.col("text"))).drop("text")


def _build_band_index(
    templates: DataFrame,
    min_containment: float,
    miss_probability: float,
    hash_pairs: int,
) -> DataFrame:
    """Return ``key``, ``template`` and ``piece_start`` for the bands each piece requires."""
    n_shingles = F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1))
    count = F.ceil(n_shingles / PIECE_SHINGLES)
    pieces = templates.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), count - 1))
    ).withColumns(
        {
            "first": (F.col("piece") * n_shingles / count).cast("int"),
            "last": ((F.col("piece") + 1) * n_shingles / count).cast("int") - 1,
        }
    )
    # If a given fraction of the template matches, at least that fraction of some piece matches.
    size = F.col("last") - F.col("first") + 1
    min_overlap = F.ceil(F.round(size * min_containment, 9))
    min_jaccard = min_overlap / (WINDOW_SHINGLES + size - min_overlap)
    n_singles, n_pairs = (
        F.ceil(log(miss_probability) / F.log(1 - min_jaccard**band_rows))
        for band_rows in (1, 2)
    )

    is_too_short = (n_singles > 2 * hash_pairs) | (F.size("words") < SHINGLE_WORDS)
    if row := pieces.filter(is_too_short).first():
        raise ValueError(
            f"{hash_pairs} hash pairs cannot reliably find '{' '.join(row.words)}'"
        )
    is_pair = F.col("part") == 2
    is_needed = F.when(
        n_pairs <= hash_pairs, is_pair & (F.col("pair") < n_pairs)
    ).otherwise(~is_pair & (2 * F.col("pair") + F.col("part") < n_singles))
    bands = _band_keys(pieces, hash_pairs).filter(is_needed)
    return bands.select("key", "template", F.col("first").alias("piece_start"))


def _band_keys(windows: DataFrame, hash_pairs: int) -> DataFrame:
    """Compute MinHash band keys for the window at shingle ``first``, truncated at ``last``.

    Each ``pair`` of hash functions produces three rows, each with a ``key``: ``part`` 0 and 1 are
    the single-hash bands, and 2 is the band that combines both. Pairs are exploded into rows
    rather than columns to keep the generated code small enough for the JVM to compile.
    """
    shingle_cols = [f"shingle_{i}" for i in range(WINDOW_SHINGLES)]
    starts = [F.least(F.col("first") + i, "last") for i in range(WINDOW_SHINGLES)]
    shingle_hashes = [
        F.xxhash64(*(F.get("words", start + i) for i in range(SHINGLE_WORDS))).alias(
            name
        )
        for name, start in zip(shingle_cols, starts)
    ]
    seed_cols = ("seed_a", "seed_b")
    rng = random.Random(0)
    hash_params = [
        F.struct(
            F.lit(pair).alias("pair"),
            *(
                F.lit(rng.getrandbits(63)).cast("long").alias(seed)
                for seed in seed_cols
            ),
        )
        for pair in range(hash_pairs)
    ]
    minhash_a, minhash_b = (
        F.least(
            *(F.xxhash64(F.col(name).bitwiseXOR(F.col(seed))) for name in shingle_cols)
        )
        for seed in seed_cols
    )
    return (
        # Emit the shingles from a generator so they are hashed once, not once per pair.
        windows.select("*", F.inline(F.array(F.struct(*shingle_hashes))))
        .select("*", F.inline(F.array(*hash_params)))
        .withColumns({"a": minhash_a, "b": minhash_b})
        .select(
            "*",
            F.posexplode(F.array("a", "b", F.xxhash64("a", "b"))).alias("part", "key"),
        )
    )


def _keep_best_per_passage(matches: DataFrame) -> DataFrame:
    """Drop a match if a template of similar length has higher containment at a nearby offset.

    A document has at most one match per template, which bounds the window partition size.
    """
    current = F.struct("containment", "start", F.size("words").alias("length"))

    def is_better(other: Column) -> Column:
        is_similar_length = F.abs(other.length - current.length) <= current.length / 4
        is_nearby = F.abs(other.start - current.start) <= WINDOW_SHINGLES
        return is_similar_length & is_nearby & (other.containment > current.containment)

    return (
        matches.withColumn(
            "rivals", F.collect_list(current).over(Window.partitionBy("doc_id"))
        )
        .filter(~F.exists("rivals", is_better))
        .groupBy("doc_id", "license", "terms")
        .agg(
            F.max("containment").alias("containment"),
            F.expr("greatest(min_by(start, (-containment, start)), 0) AS near_word"),
        )
    )
