"""Small corpora. All their texts are made up for the tests."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.tables import make_df

SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their own columns, or for their results.
CONFLICTING_COLUMN_NAMES = (
    "key name row size score label digest salt rank rest words node document leaks copies kept "
    "first_id weight draw _piece _block odd.name"
).split()

SYLLABLES = "ba be di do fu ga ka li lo ma mi ne no pa ra ri sa su ta to vi ze".split()


def generate_text(seed: int, words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Words that two seeds hardly ever share three in a row."""
    random = Random(seed)
    drawn = (random.choices(syllables, k=random.randint(2, 4)) for _ in range(words))
    return " ".join(map("".join, drawn))


def replace_random_words(text: str, changes: int, seed: int) -> str:
    """The text with some of its words replaced."""
    words, random = text.split(), Random(seed)
    for place in random.sample(range(len(words)), changes):
        words[place] = f"x{seed}y{place}"
    return " ".join(words)


def documents(rows: Iterable[Sequence]) -> DataFrame:
    """Documents from their first columns; the others are null."""
    return make_df(SCHEMA, *((*row, None, None, None)[:4] for row in rows))


def make_docs_df(texts: Iterable[str | None]) -> DataFrame:
    """Documents with their place in the list as id."""
    return documents(enumerate(texts))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """The documents with many extra columns, among them a map, which cannot be sorted or hashed."""
    extras = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return docs.select("*", *extras, F.create_map(F.lit("a"), F.lit(1)).alias("meta"))


def apply_to_texts(function, texts: Sequence[str | None]) -> list:
    """The values of a column function for some texts, in their order."""
    rows = make_docs_df(texts).select("doc_id", function(F.col("text"))).collect()
    return [value for _, value in sorted(rows, key=lambda row: row.doc_id)]
