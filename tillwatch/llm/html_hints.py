"""Infer boilerplate and main-content hints from an HTML element's tag and attributes.

A hint never keeps or drops an element by itself. It only selects the weights used to score its tokens.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Boilerplate hints, strongest first: the element is inherently separate from the content, has a clear
# boilerplate name, is a form, or has an ambiguous name like "market-share" that only contains a keyword.
APART, NAMED, FORM, VAGUE = HINTS = range(4)

# Content marks, weakest first: none, the highest word count on the page, a main name, an article name.
UNMARKED, BULK_MARK, MAIN_MARK, ARTICLE_MARK = MARKS = range(4)

_BOILERPLATE_ELEMENTS = frozenset(
    "nav aside footer menu dialog button select label svg".split()
)

# Keywords in class, id and role values: words that indicate boilerplate whenever they end a name,
# ambiguous words that also have everyday meanings, layout-only words, and words that indicate content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary
    contentinfo footer masthead modal nav navbar newsletter pager pagination popup promo sidebar
    subscribe toolbar widget widgets""".split()
)
_AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    """banner consent cookie cookies menu navigation notice related replies share sharing social
    sponsor sponsored""".split()
)
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container form icons inline inner item
    left link links list outer page panel posts primary right secondary section signup site slot stories
    text top unit wrap wrapper""".split()
)
_ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
_MAIN_WORDS = frozenset("content main".split())

# Comments and teasers may be marked up as articles themselves.
_ARTICLE_CONTAINER_WORDS = frozenset("comment comments related replies".split())

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none")
# Modifier classes such as has-sidebar or tag-social describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")


class ElementHint(NamedTuple):
    hint: int | None
    mark: int


def _infer_hint_from_name(
    words: list[str], boilerplate_words: frozenset[str]
) -> int | None:
    significant_words = [word for word in words if word not in _LAYOUT_WORDS]
    non_boilerplate_words = (
        set(significant_words) - boilerplate_words - _AMBIGUOUS_BOILERPLATE_WORDS
    )
    if len(non_boilerplate_words) == len(set(significant_words)):
        return None
    is_unambiguous = (
        non_boilerplate_words <= _ARTICLE_WORDS | _MAIN_WORDS
        or significant_words[-1] in boilerplate_words
    )
    if not is_unambiguous or significant_words[0] == "content":
        return VAGUE
    return NAMED if _ARTICLE_CONTAINER_WORDS.isdisjoint(significant_words) else APART


def classify_element(tag: str, attributes: str, within_content: bool) -> ElementHint:
    """Return an element's strongest hint and mark. A header counts as boilerplate only outside the content."""
    attr_values = {
        name: "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    boilerplate_words = (
        _BOILERPLATE_WORDS if within_content else _BOILERPLATE_WORDS | {"header"}
    )
    names = _MODIFIER_CLASS_PATTERN.sub(
        "",
        " ".join(
            attr_values.get(name, "") for name in ("class", "id", "role", "itemprop")
        ),
    )
    hints = [FORM] if tag == "form" else []
    candidate_words = set()
    for name in [tag, *names.split()]:
        words = re.findall("[a-z]+", name)
        is_article_header = "header" in words and not _ARTICLE_WORDS.isdisjoint(words)
        hint = (
            None
            if is_article_header
            else _infer_hint_from_name(words, boilerplate_words)
        )
        if hint is None:
            candidate_words.update(words)
        else:
            hints.append(hint)
    if (
        tag in _BOILERPLATE_ELEMENTS
        or "hidden" in attr_values
        or _DISPLAY_NONE_PATTERN.search(attr_values.get("style", ""))
    ):
        hints.append(APART)
    mark = (
        ARTICLE_MARK
        if candidate_words & _ARTICLE_WORDS
        else MAIN_MARK if candidate_words & _MAIN_WORDS else UNMARKED
    )
    return ElementHint(min(hints, default=None), mark)
