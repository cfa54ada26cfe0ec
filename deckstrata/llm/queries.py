"""Queries that run each operator on a full table, with the signature ``(spark, data_dir)``.

``data_dir`` holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstrata.llm.credentials import STRONG_PATTERNS, find_secrets
from deckstrata.llm.decontamination import detect_leaks
from deckstrata.llm.exact_dedup import find_exact_duplicates
from deckstrata.llm.extraction import fit_extractor
from deckstrata.llm.language import fit_language_model
from deckstrata.llm.licenses import scan_licenses
from deckstrata.llm.mixing import Mix, plan_mix, assign_cyclic_weights
from deckstrata.llm.near_dedup import find_near_duplicates
from deckstrata.llm.odd_sketch import Similarity
from deckstrata.llm.quality import fit_quality_model
from deckstrata.llm.toxicity import fit_toxicity_model
from deckstrata.operators.skew import repartition_for_parallelism

PREDICTED = "int(score >= 0.3) AS predicted"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents, repartitioned so expensive work uses all cores even with one row group."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, "documents"), "doc_id"
    )


def plan_training_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus size with cyclic weights 3, 1, 2 and at most two epochs."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), budget_share=1.5, max_epochs=2
    )


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read benchmark items as ``question`` and ``answer`` (the last line of a multiline text)."""
    last_line = F.substring_index("text", "\n", -1)
    answer = F.when(last_line != F.col("text"), last_line)
    question = F.left("text", F.length("text") - F.zeroifnull(F.length(answer)))
    items = read_table(spark, data_dir, "benchmark")
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(read_table(spark, data_dir, "documents")).usage()


EXACT_DEDUP_SQL = """
    SELECT doc_id,
           max(doc_id) OVER copies AS keep_id,
           count(*) OVER copies AS group_size,
           row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return scan_licenses(read_documents(spark, data_dir))


NEAR_DEDUP_SQL = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest(
            [concat_ws(' ', words[n], words[n + 1], words[n + 2])
             FOR n IN generate_series(1, greatest(len(words) - 2, 1))]
        ) AS shingle
        FROM worded WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
    ), links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM (shingles JOIN sizes USING (doc_id)) a
        JOIN (shingles JOIN sizes USING (doc_id)) b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM sizes
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its near-duplicate group (Jaccard >= 0.85 on three-word shingles)."""
    similarity = Similarity(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_documents(spark, data_dir), similarity)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains."""
    docs = read_documents(spark, data_dir)
    return detect_leaks(docs, read_benchmark_items(spark, data_dir)).selectExpr(
        "document.doc_id",
        "size(leaks) > 0 AS contaminated",
        "leaks.item_id AS item_ids",
        "array_max(leaks.score) AS score",
        "array_max(leaks.question_overlap) AS question_overlap",
        "array_max(leaks.answer_overlap) AS answer_overlap",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    prediction = fit_language_model(docs.filter(~held_out)).predict(F.col("text"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.family"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the documents from training.

    ``predicted`` uses a fixed threshold, while ``flagged`` uses a per-language threshold.
    """
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        model.score(F.col("text")).alias("score"),
        model.threshold(F.col("lang")).alias("threshold"),
    ).selectExpr(
        "doc_id",
        "held_out",
        "score",
        PREDICTED,
        "threshold",
        "score >= threshold AS flagged",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    text = fit_extractor(pages).main_text(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = model.score(F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.selectExpr("*", PREDICTED)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a hash of the high-confidence ones."""
    strong_kinds = [pattern.name for pattern in STRONG_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, given ``of`` folds. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
