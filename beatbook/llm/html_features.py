"""Block features for the extraction model: ancestor tags and attributes, text statistics, and transition types."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

from beatbook.llm.html_blocks import BLOCK_TAGS, HEADING_TAGS, Block, Element

# Keywords in id, class and role attributes, grouped by the page region they usually indicate.
REGION_KEYWORDS = {
    "menu": r"nav\w*|\w*nav|\w*menu\w*|breadcrumbs?|crumbs?|pagination|pager|toolbar|topbar|links",
    "header": r"header|head|hdr|masthead|banner|logo|brand|branding|top",
    "footer": r"\w*footer|foot|ftr|copyright|legal|contentinfo|colophon|imprint|bottom",
    "sidebar": r"side\w*|aside|widgets?|related|rail|complementary|recommend\w*|popular|trending|teasers?|more",
    "notice": r"cookie\w*|consent|gdpr|notice|notification|alert|modal|popup|dialog|overlay|paywall|disclaimer",
    "advert": r"ads?|adv|advert\w*|adsense|adsbygoogle|ad(?:slot|box|unit)|sponsor\w*|promo\w*",
    "form": r"newsletter|subscri\w+|signup|login|search|form|share|sharing|social|tags|byline|meta",
    "comment": r"comments?|comment(?:list|form|box)|cmts?|reply|replies|respond|responses?|discussion|disqus|thread",
    "content": r"article\w*|\w*content|entry|post|story|main|prose",
}
LANDMARK_TAGS = frozenset(
    "article aside dialog footer form header main menu nav".split()
)
TEXT_TAGS = HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
N_TRANSITION_TYPES = 5

ElementHints = dict[Element, frozenset[str]]

_REGION_PATTERN = re.compile(
    "|".join(
        f"(?P<{region}>{keywords})" for region, keywords in REGION_KEYWORDS.items()
    )
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NOTICE_PATTERN = re.compile(
    "©|[Cc]ookie|[Ss]ubscribe|[Aa]dvertisement|[Ss]ponsored|rights reserved"
)
_CONTAINER_TAGS = BLOCK_TAGS - TEXT_TAGS
_CONTENT_HINTS = frozenset(["article", "main", ".content"])


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        if element.names or element.tag in BLOCK_TAGS:
            yield element
        element = element.parent


def _get_element_hints(element: Element) -> frozenset[str]:
    """Return the element's landmark tag, if any, and the dot-prefixed regions implied by its id, class and role."""
    has_names = element.names and element.tag not in ("html", "body")
    words = (
        _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", element.names))
        if has_names
        else ()
    )
    regions = {
        f".{match.lastgroup}"
        for word in words
        if (match := _REGION_PATTERN.fullmatch(word.lower()))
    }
    hints = LANDMARK_TAGS & {element.tag} | regions
    return hints - _CONTENT_HINTS or hints


def _find_densest_element(
    blocks: Sequence[Block], dom_paths: Sequence[list[Element]], marks: ElementHints
) -> Element:
    """Find the container whose own paragraphs have the most non-link text, weighted in favour of content hints."""
    scores = Counter()
    for block, ancestors in zip(blocks, dom_paths, strict=True):
        hints = frozenset().union(*map(marks.get, ancestors))
        hint_weight = (
            0.01
            if hints - _CONTENT_HINTS
            else 20 if "article" in hints else 4 if hints else 1
        )
        block_score = len(block.text) * (1 - block.link_share) * hint_weight
        containers = (
            element for element in ancestors if element.tag in _CONTAINER_TAGS
        )
        for decay, container in zip((1, 0.6), containers):
            scores[container] += decay * block_score
    return scores.most_common(1)[0][0]


def _find_headline(blocks: Sequence[Block], densest: Element) -> int | None:
    """Return the index of the last ``h1`` before the end of ``densest``, falling back to the first ``h2``."""
    tags = [block.tag for block in blocks[: densest.end_block]]
    if "h1" in tags:
        return len(tags) - 1 - tags[::-1].index("h1")
    return tags.index("h2") if "h2" in tags else None


def _classify_transition(
    marks: ElementHints, earlier: list[Element], later: list[Element]
) -> int:
    """Classify adjacent blocks: 1 for siblings, 2 if close in the DOM, 3 if distant, 4 at a boilerplate boundary."""
    crossed_elements = set(earlier) ^ set(later)
    if any(marks[element] - _CONTENT_HINTS for element in crossed_elements):
        return 4
    return 1 if len(crossed_elements) <= 2 else 2 if len(crossed_elements) <= 4 else 3


def _place(block_index: int, scope: Element | None, n_blocks: int | None = None) -> str:
    """Return a block's position relative to ``scope``.

    A scope that spans all ``n_blocks`` is a weak signal, so it gets a separate value.
    """
    if scope is None:
        return "without"
    if scope.end_block - scope.first_block == n_blocks:
        return "in page-wide"
    return (
        "inside"
        if scope.holds(block_index)
        else "before" if block_index < scope.first_block else "after"
    )


def extract_block_features(blocks: Sequence[Block]) -> tuple[list[set[str]], list[int]]:
    """Return each block's features and its transition type from the previous block (0 for the first block)."""
    if not blocks:
        return [], []
    dom_paths = [list(_iter_ancestors(block.element)) for block in blocks]
    marks = {
        element: _get_element_hints(element) for element in set().union(*dom_paths)
    }
    densest = _find_densest_element(blocks, dom_paths, marks)
    headline_idx = _find_headline(blocks, densest)
    densest_path = list(_iter_ancestors(densest))
    headline_wrappers = [
        element
        for element in densest_path
        if headline_idx is not None and element.holds(headline_idx)
    ]
    page_wrappers = [
        element
        for element in densest_path
        if element.end_block - element.first_block == len(blocks) > 5
    ]
    # Drop boilerplate hints on wrappers of the whole page, or of the headline and main text, as they are misleading.
    for element in headline_wrappers + page_wrappers:
        marks[element] &= _CONTENT_HINTS
    # Candidate main text boundaries: the nearest ancestor with a content hint, and the nearest containing the headline.
    scopes = {
        "content": next(
            (element for element in densest_path if marks[element] & _CONTENT_HINTS),
            None,
        ),
        "headline": next(iter(headline_wrappers), None),
    }

    features = []
    for i, (block, ancestors) in enumerate(zip(blocks, dom_paths, strict=True)):
        ancestor_hints = [
            marks[element] for element in ancestors if marks[element]
        ] or [{"none"}]
        position = _place(i, densest)
        tag = "h2" if block.tag in HEADING_TAGS - {"h1"} else block.tag
        hints = frozenset().union(*ancestor_hints)
        features.append(
            {
                f"paragraph of densest {densest in ancestors[:2]}",
                f"only block {len(blocks) == 1}",
                f"tag {tag}",
                f"{position} densest",
                f"{position} densest, tag {tag}",
                f"in content {bool(hints & _CONTENT_HINTS)}, tag {tag}",
                f"only in content {hints <= _CONTENT_HINTS}",
                f"in a side part {any(marks[element] - _CONTENT_HINTS for element in ancestors)}",
                *(
                    f"{_place(i, scope, len(blocks))} scope of {name}"
                    for name, scope in scopes.items()
                ),
                *(f"in {hint}" for hint in hints),
                *(f"nearest {hint}" for hint in ancestor_hints[0]),
                f"length {min(max(len(block.text).bit_length(), 4), 9)}",
                f"links {round(3 * block.link_share)}",
                f"ends a sentence {block.text[-1] in '.!?。'}",
                f"notice words {len(block.text) < 300 and bool(_NOTICE_PATTERN.search(block.text))}",
            }
        )
    return features, [
        0,
        *map(partial(_classify_transition, marks), dom_paths, dom_paths[1:]),
    ]
