"""Tokenize HTML, including malformed HTML, into a flat sequence of tags and text in linear time.

Each token has a feature that encodes its class and zone. The zone is derived from the enclosing
elements: article, main content, boilerplate, boilerplate nested in the article, or unmarked.
Tokens inside an element with a boilerplate hint have a second feature, used to evaluate that hint.
It encodes the token class, the hint and any content marker between that element and the token.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container
from typing import NamedTuple

import numpy as np

from tillwatch.llm.html_hints import (
    APART,
    ARTICLE_MARK,
    BULK_MARK,
    HINTS,
    MARKS,
    UNMARKED,
    classify_element,
)

PLAIN, MAIN, ARTICLE, BESIDE_ARTICLE, FURNITURE, INSET = ZONES = range(6)

# Token classes: the tag classes come first, followed by a matching class for the text inside each.
INLINE, LINK, PARAGRAPH, HEADING, ITEM, CONTAINER = TAG_CLASSES = range(6)
N_CLASSES = 2 * len(TAG_CLASSES)
N_FEATURES = (len(ZONES) + len(HINTS) * len(MARKS)) * N_CLASSES

# HTML elements by class. Unlisted elements are inline. Every class except INLINE and LINK ends a text block.
_ELEMENTS_BY_CLASS = {
    LINK: "a",
    PARAGRAPH: "p br blockquote pre figcaption caption address summary",
    HEADING: "h1 h2 h3 h4 h5 h6",
    ITEM: "li dt dd td th tr",
    CONTAINER: "html body main article section div center header footer nav aside form fieldset "
    "menu dialog details figure hgroup hr ul ol dl table thead tbody tfoot",
}
_CLASS_BY_ELEMENT = {
    name: tag_class
    for tag_class, names in _ELEMENTS_BY_CLASS.items()
    for name in names.split()
}
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|template|iframe)(?![^\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*+([0-9]{0,8})[0-9]*(?<=[0-9]{9})")


class Page(NamedTuple):
    """A tokenized page: each token's feature, word count (1 for a tag) and text (None for a tag).

    ``suspects`` holds the positive id of the innermost enclosing boilerplate candidate (an element
    with a hint), and ``evidence`` holds the token's hint feature. Both are 0 outside any candidate.
    """

    features: np.ndarray
    sizes: np.ndarray
    texts: list[str | None]
    suspects: np.ndarray
    evidence: np.ndarray


class _ElementContext(NamedTuple):
    """The context that tokens inherit from their enclosing elements."""

    zone: int = PLAIN
    suspect: int = 0
    hint: int | None = None
    mark: int = UNMARKED

    def within(
        self, element: str, attributes: str, element_id: int, is_cleared: bool
    ) -> _ElementContext:
        hint, mark = classify_element(element, attributes, self.zone in (ARTICLE, MAIN))
        if hint is not None and not is_cleared:
            return _ElementContext(
                INSET if self.zone in (ARTICLE, INSET) else FURNITURE,
                element_id,
                hint,
                mark,
            )
        if (
            element in ("article", "main")
            or mark
            and (is_cleared or self.zone in (PLAIN, MAIN))
        ):
            return _ElementContext(
                ARTICLE if mark == ARTICLE_MARK or self.zone == ARTICLE else MAIN
            )
        return self._replace(mark=mark) if mark > self.mark else self

    def token(self, token_class: int, size: int, text: str | None) -> tuple:
        row = len(ZONES) + self.hint * len(MARKS) + self.mark if self.suspect else 0
        return (
            self.zone * N_CLASSES + token_class,
            size,
            self.suspect,
            row and row * N_CLASSES + token_class,
            text,
        )


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#{match[1] or 0}", text)
    )


def parse_page(markup: str, cleared_ids: Container[int] = ()) -> Page:
    """Tokenize HTML, skipping scripts, styles and comments. An end tag also closes any open descendants.

    Boilerplate hints are ignored for the candidates in ``cleared_ids``.
    """
    tokens = []
    stack = [("", _ElementContext(), CONTAINER)]
    open_counts: Counter[str] = Counter()
    parts = _MARKUP_PATTERN.split(markup)
    for i in range(0, len(parts), 5):
        _, context, parent_class = stack[-1]
        if text := _decode_entities(parts[i]):
            tokens.append(
                context.token(len(TAG_CLASSES) + parent_class, len(text.split()), text)
            )
        if i + 3 >= len(parts) or parts[i + 3] is None:
            continue
        is_end_tag = parts[i + 2]
        name = parts[i + 3].lower()
        attributes = parts[i + 4]
        tag_class = _CLASS_BY_ELEMENT.get(name, INLINE)
        # A new paragraph, item or link implicitly closes the previous one.
        if open_counts[name] and (
            is_end_tag
            or name in ("p", "a")
            or tag_class == ITEM
            and stack[-1][0] == name
        ):
            closed_name = None
            while closed_name != name:
                closed_name, context, _ = stack.pop()
                open_counts[closed_name] -= 1
        if (
            not is_end_tag
            and name not in _VOID_ELEMENTS
            and not attributes.endswith(("/", "/ "))
        ):
            _, context, parent_class = stack[-1]
            should_classify = (
                attributes or tag_class in (INLINE, CONTAINER)
            ) and name not in ("html", "body")
            if should_classify and context.hint != APART:
                context = context.within(name, attributes, i + 1, i + 1 in cleared_ids)
            stack.append(
                (
                    name,
                    context,
                    (
                        parent_class
                        if tag_class == INLINE or parent_class == LINK
                        else tag_class
                    ),
                )
            )
            open_counts[name] += 1
        tokens.append(context.token(tag_class, 1, None))

    *numeric_fields, texts = zip(*tokens, strict=True) if tokens else [()] * 5
    features, sizes, candidate_ids, evidence = np.array(numeric_fields, np.int64)
    evidence = _mark_dominant_candidate(
        evidence, sizes * (features % N_CLASSES >= len(TAG_CLASSES)), candidate_ids
    )
    return Page(
        _mark_text_outside_article(features, sizes),
        sizes,
        list(texts),
        candidate_ids,
        evidence,
    )


def _mark_dominant_candidate(
    evidence: np.ndarray, word_counts: np.ndarray, candidate_ids: np.ndarray
) -> np.ndarray:
    """Mark the candidate with the most words, if it has more than the text outside all candidates."""
    largest_id = np.bincount(candidate_ids, word_counts, 1).argmax()
    is_unmarked = (evidence // N_CLASSES - len(ZONES)) % len(MARKS) == UNMARKED
    return evidence + BULK_MARK * N_CLASSES * (
        (candidate_ids > 0) & (candidate_ids == largest_id) & is_unmarked
    )


def _mark_text_outside_article(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Reassign PLAIN and MAIN tokens to BESIDE_ARTICLE if the page has a substantial ARTICLE zone."""
    zones, classes = np.divmod(features, N_CLASSES)
    words_per_zone = np.bincount(
        zones, sizes * (classes >= len(TAG_CLASSES)), len(ZONES)
    )
    if 3 * words_per_zone[ARTICLE] <= words_per_zone[PLAIN] + words_per_zone[MAIN]:
        return features
    return np.where(zones <= MAIN, BESIDE_ARTICLE * N_CLASSES + classes, features)


def extract_text(page: Page, start: int, end: int) -> str:
    """Return the text in a token range, one block per line, excluding boilerplate."""
    blocks: list[list[str]] = [[]]
    for feature, text in zip(
        page.features[start:end].tolist(), page.texts[start:end], strict=True
    ):
        zone, token_class = divmod(feature, N_CLASSES)
        if text is None:
            if token_class >= PARAGRAPH and blocks[-1]:
                blocks.append([])
        elif zone < FURNITURE:
            blocks[-1].append(text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
