"""Extract the main text of web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, weighted by token kind. An article is a long span
of words with a few low-cost tags, so one linear scan for the maximum-sum span finds it.

The weights are learned from labelled pages: those that mark their content with ``<article>`` or
``<main>``. Each page yields two training examples, with and without the content marker. The first
trains the marker's weight, and the second trains the model for pages that have no marker.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import column
from deckstrata.llm.html_tokens import (
    BLOCK_BREAK,
    CONTAINERS,
    BOILERPLATE,
    Page,
    Token,
    parse,
)
from deckstrata.llm.sampling import SampleLimits, sample_labelled_texts
from deckstrata.llm.tasks import make_text_udf
from deckstrata.sources.scratch import store

# Penalty, measured in words, for a tag that never occurs in content.
TAG_COST = 10.0

# Pseudocount, in tokens, given to the prior when estimating weights.
PRIOR_TOKENS = 2

MAX_EPOCHS = 8
STEP_FACTOR = 1.2


class Feature(NamedTuple):
    """A token kind and its ``place``: inside or outside the content marker, or on an unmarked page."""

    place: str
    kind: str


@dataclass(frozen=True)
class Extractor:
    """Main text extractor with learned weights. Unseen features use a prior from their HTML role."""

    weights: Mapping[Feature, float] = field(default_factory=dict)

    def main_text(self, html: Column) -> Column:
        """Return the blocks of the highest-scoring span in page order, separated by blank lines.

        Character references are decoded, and whitespace within a block is collapsed to one space.
        Boilerplate inside the span is removed. Null, empty and wordless pages return an empty
        string. Ties go to the earliest, shortest span.
        """
        return make_text_udf(
            lambda pages: [self.extract(page) for page in pages], "string"
        )(html)

    def extract(self, html: str) -> str:
        """Extract the main text of a single page."""
        page = parse(html)
        span = self.region(page)
        text = "".join(token.text for token in page.tokens[span.start : span.stop])
        return "\n\n".join(
            filter(None, (" ".join(b.split()) for b in text.split(BLOCK_BREAK)))
        )

    def region(self, page: Page) -> range:
        """Return the highest-scoring token span, expanded to block boundaries."""
        scores = [
            self.weight(f) * token.count
            for f, token in zip(_extract_features(page), page.tokens)
        ]
        return _align_to_blocks(page.tokens, max_score_span(scores))

    def weight(self, feature: Feature) -> float:
        """Return the score of a single tag or word."""
        return self.weights.get(feature) or _feature_weight(
            feature, _prior_content_share(feature)
        )


def max_score_span(scores: Sequence[float]) -> range:
    """Return the contiguous range with the highest sum, which is empty if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = range(start, position + 1)
            best_sum = running_sum
    return best_span


def fit_extractor(
    pages: DataFrame,
    sample: SampleLimits = SampleLimits(rows=500, chars=20_000_000),
    id_column: str = "page_id",
    html_column: str = "html",
) -> Extractor:
    """Fit on a bounded ``sample`` of pages with a content marker; use priors if there are none."""
    marked_pages = pages.filter(column(html_column).rlike(r"(?i)<(article|main)\b"))
    labels = store(
        marked_pages.select(column(id_column), F.lit(True).alias("is_marked"))
    ).rows
    examples = sample_labelled_texts(
        pages, labels, "is_marked", sample, id_column, html_column
    )
    training_set = []
    for page in (parse(example.text) for example in examples):
        if text_indices := [
            i for i in page.marked or () if _is_text_token(page.tokens[i])
        ]:
            content = _align_to_blocks(
                page.tokens, range(text_indices[0], text_indices[-1] + 1)
            )
            training_set += [(page, content), (_remove_content_mark(page), content)]
    return _train_perceptron(_estimate_weights(training_set), training_set)


def _estimate_weights(
    training_set: Sequence[tuple[Page, range]],
) -> dict[Feature, float]:
    """Estimate each feature's weight from the smoothed fraction of its tokens that are content."""
    total_counts, content_counts = Counter(), Counter()
    for page, content in training_set:
        total_counts += _count_features(page, range(len(page.tokens)))
        content_counts += _count_features(page, content)
    return {
        feature: _feature_weight(
            feature,
            (content_counts[feature] + PRIOR_TOKENS * _prior_content_share(feature))
            / (count + PRIOR_TOKENS),
        )
        for feature, count in total_counts.items()
    }


def _train_perceptron(
    weights: dict[Feature, float], training_set: Sequence[tuple[Page, range]]
) -> Extractor:
    """Train a structured perceptron, using multiplicative updates so weights never change sign."""
    model = Extractor(weights)
    best_weights = dict(weights)
    min_errors = len(training_set) + 1
    for _ in range(MAX_EPOCHS):
        mispredicted = [
            (page, content)
            for page, content in training_set
            if model.region(page) != content
        ]
        if len(mispredicted) < min_errors:
            best_weights = dict(weights)
            min_errors = len(mispredicted)
        if not mispredicted:
            break
        for page, content in mispredicted:
            count_deltas = _count_features(page, content)
            count_deltas.subtract(_count_features(page, model.region(page)))
            for feature, delta in count_deltas.items():
                if delta:
                    scale_up = (delta > 0) == (weights[feature] > 0)
                    weights[feature] *= STEP_FACTOR if scale_up else 1 / STEP_FACTOR
    return Extractor(best_weights)


def _feature_weight(feature: Feature, content_share: float) -> float:
    return (
        -TAG_COST * (1 - content_share)
        if feature.kind.startswith("<")
        else content_share
    )


def _prior_content_share(feature: Feature) -> float:
    """Return the prior probability that a token is content, based on its element's role."""
    if feature.place != "unmarked":
        return 0.999 if feature.place == "inside" else 0.001
    if not feature.kind.startswith("<"):
        return 0.05 if feature.kind == "a" else 0.9
    if feature.kind == BOILERPLATE:
        return 0.8
    return 0.5 if feature.kind.strip("</>") in CONTAINERS else 0.98


def _extract_features(page: Page) -> list[Feature]:
    if page.marked is None:
        return [Feature("unmarked", token.kind) for token in page.tokens]
    return [
        Feature("inside" if i in page.marked else "outside", token.kind)
        for i, token in enumerate(page.tokens)
    ]


def _count_features(page: Page, span: range) -> Counter[Feature]:
    features = _extract_features(page)
    counts = Counter()
    for i in span:
        counts[features[i]] += page.tokens[i].count
    return counts


def _remove_content_mark(page: Page) -> Page:
    replacements = {
        "<article>": "<div>",
        "</article>": "</div>",
        "<main>": "<div>",
        "</main>": "</div>",
    }
    tokens = [
        token._replace(kind=replacements.get(token.kind, token.kind))
        for token in page.tokens
    ]
    return Page(tokens, marked=None)


def _is_text_token(token: Token) -> bool:
    return token.count > 0 and not token.kind.startswith("<")


def _align_to_blocks(tokens: Sequence[Token], span: range) -> range:
    if not span:
        return span
    start, stop = span.start, span.stop
    while start > 0 and tokens[start - 1].text != BLOCK_BREAK:
        start -= 1
    while stop < len(tokens) and tokens[stop].text != BLOCK_BREAK:
        stop += 1
    return range(start, stop)
