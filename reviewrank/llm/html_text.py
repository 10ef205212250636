"""Extract the main text of web pages using tag-path ratios (based on Wu et al., 2013).

An article's blocks share a few tag paths with long, punctuated text, while menus and teasers
spread short text over many. Scoring paths rather than blocks keeps a two-word paragraph when its
siblings are prose. Class names only weight the scores, so strong text ratios can override them.
"""

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.html_blocks import (
    HEADING_TAGS,
    NAMED_WEIGHT,
    Block,
    BlockParser,
    TagPath,
)
from reviewrank.llm.words import map_texts
from reviewrank.operators.joins import repartition_if_small

_PUNCTUATION = re.compile("[.,;:!?…。，、！？؟،।]")

# Elements that provide structure within a text. All other elements are treated as containers.
_TEXT_TAGS = HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

# Fraction of a score retained each time it propagates into or out of a container.
_DECAY = 0.25

# Score multipliers for paths inside ``article`` or ``main``, and for siblings of a headline.
_CONTENT_BONUS, _HEADED_BONUS = 8.0, 3.0

# Keeps the nearest headline if it is within two decay steps of its article.
_HEADLINE_BONUS = _DECAY**-2

# Minimum lengths to treat a block as prose (not a label) and a path as an article (not an ad).
_PROSE_CHARS, _ARTICLE_CHARS = 80, 240

# A path with a lower fraction of non-link text is treated as a link list, regardless of position.
_MIN_NON_LINK_RATIO = 0.3


def extract_main_text(pages: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for every page, in one pass without a shuffle.

    ``text`` joins the content blocks in page order, with character references decoded and single
    spaces between words and blocks. It is empty for null or empty ``html`` and for pages with only
    boilerplate. Tied paths are all kept. Each row is processed independently and in full, whatever
    its id or length. Other columns are ignored, and an empty input returns no rows.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html or "", threshold) for html in batch.to_pylist()]
        )

    partitioned = repartition_if_small(
        pages.select("page_id", "url", "html"), "page_id"
    )
    texts = partitioned.select(
        "page_id",
        "url",
        map_texts(extract_batch, F.col("html"), "string").alias("text"),
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_page_text(html: str, threshold: float = 0.8) -> str:
    """Return the text of blocks whose path scores at least ``threshold`` times the best score."""
    page = BlockParser(html)
    blocks = page.blocks
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    non_link_ratios = {
        path: _non_link_ratio(path_blocks)
        for path, path_blocks in blocks_by_path.items()
    }
    h1_parents = {path.parent for path in blocks_by_path if path.tag == "h1"}
    teasers = {
        path.parent
        for path, path_blocks in blocks_by_path.items()
        if path.tag in HEADING_TAGS
        and len(path_blocks) > 1
        and non_link_ratios[path] < _MIN_NON_LINK_RATIO
    }
    fused_scores = {
        path: _fused_text_score(path_blocks)
        * non_link_ratios[path]
        * _markup_prior(path, h1_parents, teasers)
        for path, path_blocks in blocks_by_path.items()
        if _is_content_candidate(path, path_blocks)
    }
    if not any(fused_scores.values()):
        return ""
    smoothed_scores = _smooth_scores(fused_scores, blocks_by_path, page, h1_parents)
    min_score = threshold * max(fused_scores.values())
    candidates = {path for path in blocks_by_path if smoothed_scores[path] >= min_score}
    selected = {
        path
        for path in candidates
        if non_link_ratios[path] >= _MIN_NON_LINK_RATIO or path.tag == "h1"
    }
    containers = {path.parent for path in selected}
    selected |= {
        path
        for path in candidates
        if path.tag in HEADING_TAGS and path.parent in containers
    }
    return " ".join(block.text for block in blocks if block.path in selected)


def _is_content_candidate(path: TagPath, blocks: list[Block]) -> bool:
    """Return whether a path is eligible as main content.

    A path named as boilerplate must be long or inside ``article`` or ``main``, so that it is not
    selected just because the page has no other candidates.
    """
    is_long = sum(len(block.text) for block in blocks) >= _ARTICLE_CHARS
    return path.weight > NAMED_WEIGHT or path.in_content or is_long


def _markup_prior(
    path: TagPath, h1_parents: set[TagPath], teasers: set[TagPath]
) -> float:
    """What the markup says for a path. Teasers, under linked headings, only look like articles."""
    has_headline = path.parent in h1_parents
    in_content = path.in_content and (has_headline or path.parent not in teasers)
    return path.weight * _CONTENT_BONUS**in_content * _HEADED_BONUS**has_headline


def _non_link_ratio(blocks: list[Block]) -> float:
    """Return the fraction of a path's text that is outside links."""
    non_link_chars = sum(len(block.text) * (1 - block.link_share) for block in blocks)
    return non_link_chars / sum(len(block.text) for block in blocks)


def _fused_text_score(blocks: list[Block]) -> float:
    """Return the geometric mean of text length and punctuation count, in total and per block."""
    n_chars = sum(len(block.text) for block in blocks)
    n_punctuation = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    text_ratio = n_chars / len(blocks)
    punctuation_ratio = n_punctuation / len(blocks)
    return (n_chars * n_punctuation * text_ratio * punctuation_ratio) ** 0.25


def _text_ratio(blocks: list[Block]) -> float:
    return sum(len(block.text) * (1 - block.link_share) for block in blocks) / len(
        blocks
    )


def _smooth_scores(
    fused_scores: dict,
    blocks_by_path: dict,
    page: BlockParser,
    h1_parents: set[TagPath],
) -> dict[TagPath, float]:
    """Propagate path scores up the tree and back down, decaying them at container boundaries."""
    block_paths = [block.path for block in page.blocks]
    best_path = max(fused_scores, key=fused_scores.get)
    before, after = (
        paths[: paths.index(best_path)] for paths in (block_paths, block_paths[::-1])
    )
    scores = defaultdict(float, fused_scores)
    # Track each subtree's highest text ratio and whether it starts before the best path ends.
    ratios = defaultdict(
        float,
        {
            path: _text_ratio(path_blocks)
            for path, path_blocks in blocks_by_path.items()
        },
    )
    early_paths = set(block_paths[: len(block_paths) - len(after)])
    for path in reversed(page.paths[1:]):
        is_body_text = path.tag in _TEXT_TAGS or len(blocks_by_path.get(path, ())) > 1
        in_article = path.parent.in_article and path.tag != "article"
        in_article |= path.parent in h1_parents and path.parent.tag in (
            "div",
            "main",
            "section",
        )
        factor = 1 if is_body_text or in_article else _DECAY
        scores[path.parent] = max(scores[path.parent], factor * scores[path])
        ratios[path.parent] = max(ratios[path.parent], ratios[path])
        if path in early_paths:
            early_paths.add(path.parent)
    for path in page.paths[1:]:
        factor = _inheritance_factor(
            path, ratios[path], ratios[best_path], path in early_paths
        )
        scores[path] = max(scores[path], factor * scores[path.parent])

    # Headings that occur only between the best path's blocks are its subheadings.
    for path in blocks_by_path.keys() - {*before, *after}:
        if (
            path.tag in HEADING_TAGS
            and path.weight >= best_path.weight
            and not path.parent.has_class
        ):
            scores[path] = fused_scores[best_path]
    # Break ties between equally close headlines in favour of the last one before the article.
    headlines = (path for path in [*reversed(before), *after] if path.tag == "h1")
    scores[max(headlines, key=scores.get, default=None)] *= _HEADLINE_BONUS
    return scores


def _inheritance_factor(
    path: TagPath, ratio: float, best_ratio: float, is_early: bool
) -> float:
    """Return the fraction of its parent's score that an element inherits.

    A separate container inherits little unless its text ratio is similar to the article's. That
    exception excludes divs and lists after the article's end, since reader comments are prose too.
    """
    if path.own_weight < _DECAY or path.tag == "article":
        return min(path.own_weight, _DECAY)
    if path.tag == "div":
        is_separate = path.has_class or path.has_id or not path.in_article
    else:
        is_separate = (
            path.has_class and not is_early and path.tag in ("ol", "p", "section", "ul")
        )
    if is_early or not is_separate:
        similarity = ratio / min(best_ratio, _PROSE_CHARS)
    else:
        similarity = (
            (path.tag in ("p", "section")) * ratio / max(best_ratio / 2, _PROSE_CHARS)
        )
    return (path.own_weight * _DECAY**is_separate) ** max(1 - similarity, 0)
