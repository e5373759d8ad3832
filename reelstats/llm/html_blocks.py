"""Extract a page's article blocks, removing boilerplate first by markup, then by site template."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable
from itertools import accumulate, compress
from typing import NamedTuple

from reelstats.llm.html_outline import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    STRUCTURE_TAGS,
    Element,
    Outline,
    Role,
)


class Subtree(NamedTuple):
    """The hash of an element and its descendants, which span the blocks `[first, end)`."""

    hash: int
    first: int
    end: int


class PageText(NamedTuple):
    """A page's content after markup-based filtering, and whether it is in an article element.

    If the markup does not identify the content, `containers` lists the container elements, hashed
    by style and in post-order, and `headlines` lists the block indices of the `h1` elements.
    """

    blocks: list[str]
    subtrees: list[Subtree]
    has_article: bool
    containers: list[Subtree]
    headlines: list[int]


def read_page(html: str) -> PageText:
    """Parse a page and select candidate article blocks using only its own markup."""
    outline = Outline(html)
    keep_mask, content_role = _select_content_blocks(outline)
    has_article = content_role is Role.ARTICLE
    kept_offsets = list(accumulate(keep_mask, initial=0))
    page = PageText(list(compress(outline.blocks, keep_mask)), [], has_article, [], [])
    for element in outline.elements:
        first = kept_offsets[element.first]
        end = kept_offsets[element.end]
        if first == end:
            continue
        # An article's repeated headings, items and cells are structural: drop only with a parent.
        if not (has_article and element.name in STRUCTURE_TAGS):
            page.subtrees.append(
                Subtree(int.from_bytes(element.digest, signed=True), first, end)
            )
        if content_role is None and element.name in CONTAINER_TAGS:
            page.containers.append(Subtree(element.style, first, end))
        if content_role is None and element.name == "h1":
            page.headlines.append(first)
    return page


def extract_article_blocks(
    page: PageText, template: Collection[int]
) -> tuple[list[str], int]:
    """Remove `template` subtrees; return the article blocks and the number of template blocks."""
    template_subtrees = [tree for tree in page.subtrees if tree.hash in template]
    template_mask = _build_coverage_mask(len(page.blocks), template_subtrees)
    sizes = [
        0 if is_template else len(block)
        for block, is_template in zip(page.blocks, template_mask, strict=True)
    ]
    body_indices = (
        _find_article_body(page, sizes) if page.containers else range(len(sizes))
    )
    return [page.blocks[i] for i in body_indices if sizes[i]], sum(template_mask)


def _select_content_blocks(outline: Outline) -> tuple[list[bool], Role | None]:
    """Return a mask of the blocks to keep and the role that identifies them as content, if any."""
    sizes = [len(block) for block in outline.blocks]
    elements = defaultdict(list)
    for element in outline.elements:
        elements[element.name].append(element)

    def build_mask(*kinds: Role | str) -> list[bool]:
        return _build_coverage_mask(
            len(sizes), (element for kind in kinds for element in elements[kind])
        )

    headline_mask = build_mask("h1")
    heading_mask = build_mask(*HEADING_TAGS)
    _select_main_article(elements["article"], headline_mask, heading_mask)
    for element in outline.elements:
        elements[element.role].append(element)

    # A form or layout class may wrap the whole article; detect this from its headline and size.
    prefix_sums = [
        0,
        *accumulate(
            size * (not excluded)
            for size, excluded in zip(sizes, build_mask(Role.FURNITURE))
        ),
    ]
    elements[Role.FURNITURE] += [
        element
        for element in elements[Role.LIKELY_FURNITURE]
        if not (
            element.wraps and 2 * _sum_in_span(prefix_sums, element) > prefix_sums[-1]
        )
    ]
    boilerplate_mask = build_mask(Role.FURNITURE)
    header_mask = build_mask(Role.HEADER)
    prose_sizes = [
        size * (not (excluded or in_header or mostly_links))
        for size, excluded, in_header, mostly_links in zip(
            sizes, boilerplate_mask, header_mask, outline.mostly_links
        )
    ]

    for role in (Role.ARTICLE, Role.MAIN, Role.LIKELY_CONTENT):
        content_mask = [
            in_role and not excluded
            for in_role, excluded in zip(build_mask(role), boilerplate_mask)
        ]
        has_headline = any(compress(headline_mask, content_mask))
        is_explicit = has_headline and role is not Role.LIKELY_CONTENT
        if is_explicit or 2 * sum(compress(prose_sizes, content_mask)) > sum(
            prose_sizes
        ):
            break
    else:
        return [size > 0 for size in prose_sizes], None

    def should_keep(index: int) -> bool:
        if not content_mask[index]:
            return headline_mask[index] and not has_headline and prose_sizes[index] > 0
        if header_mask[index]:
            return heading_mask[index]
        return role is Role.ARTICLE or heading_mask[index] or prose_sizes[index] > 0

    return [should_keep(index) for index in range(len(sizes))], role


def _select_main_article(
    articles: list[Element], headline_mask: list[bool], heading_mask: list[bool]
) -> None:
    """If any article has a headline and body text, mark those without a headline as boilerplate.

    Such articles are assumed to be teasers or comments.
    """
    headline_sums = [0, *accumulate(headline_mask)]
    text_sums = [0, *accumulate(not x for x in heading_mask)]
    if any(
        _sum_in_span(headline_sums, article) and _sum_in_span(text_sums, article)
        for article in articles
    ):
        for article in articles:
            article.role = (
                Role.ARTICLE if _sum_in_span(headline_sums, article) else Role.FURNITURE
            )


def _find_article_body(page: PageText, sizes: list[int]) -> range:
    """Find an unmarked article among what differs from page to page, such as comments and teasers.

    It is the first container after the headline that holds, outside inner containers, at least half
    as much text as any does. It begins at the headline and runs on through neighbours of its style.
    A page without a headline stays whole, unless that gives several blocks with most of its text.
    """
    prefix_sums = list(accumulate(sizes, initial=0))
    headline = next((i for i in page.headlines if sizes[i]), None)
    stack: list[Subtree] = []
    candidates: list[tuple[Subtree, int]] = []
    siblings: dict[Subtree, list[Subtree]] = {}
    for container in [*page.containers, Subtree(0, 0, len(sizes))]:
        children = []
        while stack and stack[-1].first >= container.first:
            children.append(stack.pop())
        stack.append(container)
        siblings |= dict.fromkeys(children, children)
        total_size, *child_sizes = (
            _sum_in_span(prefix_sums, tree) for tree in [container, *children]
        )
        if headline is None or container.end > headline + 1:
            candidates.append((container, total_size - sum(child_sizes)))
    if not candidates:
        return range(len(sizes))

    max_size = max(direct_size for _, direct_size in candidates)
    large_containers = [
        container
        for container, direct_size in candidates
        if 2 * direct_size >= max_size
    ]
    body = min(
        large_containers, key=lambda container: (container.first, -container.end)
    )
    sections = [tree for tree in siblings.get(body, [body]) if tree.hash == body.hash]
    first = min(tree.first for tree in sections)
    end = max(tree.end for tree in sections)
    if headline is not None:
        return range(min(first, headline), end)
    is_dominant = (
        end - first > 1
        and 2 * (prefix_sums[end] - prefix_sums[first]) > prefix_sums[-1]
    )
    return range(first, end) if is_dominant else range(len(sizes))


def _sum_in_span(prefix_sums: list[int], span: Element | Subtree) -> int:
    return prefix_sums[span.end] - prefix_sums[span.first]


def _build_coverage_mask(
    num_blocks: int, spans: Iterable[Element | Subtree]
) -> list[bool]:
    deltas = [0] * (num_blocks + 1)
    for span in spans:
        deltas[span.first] += 1
        deltas[span.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]
