"""Separate a page's article from its site template by diffing against neighbouring pages.

Lines in the longest common subsequence (LCS) with a neighbour are treated as template. Diffing
cannot detect boilerplate that changes on every page, such as adverts and comments, or any on a
single-page site. Markup hints are therefore used too, and one block is chosen as the article body.
Unless that block is an ``<article>`` or ``<main>``, page-specific prose outside it is also kept.
"""

import re
import zlib
from collections.abc import Sequence
from itertools import accumulate

import numpy as np

from foldwise.llm.html_lines import HEADING_TAGS, Block, Line, ParsedPage

_PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre"}
_BOILERPLATE_ROLE = -1
# A neighbour with the same headings is a duplicate if less than this fraction of the text differs.
DUPLICATE_PAGE_THRESHOLD = 0.2
# Minimum fraction of a page's unique text in a body chosen by <article>, headline or size alone.
ARTICLE_SHARE = 0.3
HEADLINE_SHARE = 0.5
BULK_SHARE = 0.9
# A line with at least this many non-link characters counts as prose, regardless of its tag.
PROSE_CHARACTERS = 60
# Phrases typical of site notices and calls to action.
_BOILERPLATE_NOTICE = re.compile(
    r"\b(subscribe|newsletter|sign up|follow us|share this|cookies|advertisement|read more)\b",
    re.I,
)


def hash_lines(page: ParsedPage) -> list[int]:
    """Hash the title and each line. Neighbours need only these hashes to diff against the page."""
    texts = (page.title, *(line.text for line in page.lines))
    return [zlib.crc32(text.encode()) - (1 << 31) for text in texts]


def _lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    right_array = np.array(right)
    for line in left:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_array == line)), out=row[1:]
        )
    return row


def _hirschberg_align(
    indices: list[int], left: list[int], right: list[int]
) -> list[int]:
    right_iter = iter(right)
    if all(line in right_iter for line in left):
        return indices
    if len(left) == 1 or not right:
        return []
    mid = len(left) // 2
    head, tail = left[:mid], left[mid:]
    split = np.argmax(
        _lcs_lengths(head, right) + _lcs_lengths(tail[::-1], right[::-1])[::-1]
    )
    head_matches = _hirschberg_align(indices[:mid], head, right[:split])
    return head_matches + _hirschberg_align(indices[mid:], tail, right[split:])


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of an LCS, using Hirschberg's linear-space algorithm."""
    common = set(left).intersection(right)
    indices = [idx for idx, line in enumerate(left) if line in common]
    return _hirschberg_align(
        indices, [left[i] for i in indices], [line for line in right if line in common]
    )


def _find_content_lines(page: ParsedPage) -> list[int]:
    """Return the indices of lines outside boilerplate blocks.

    In a header outside an article, only ``<h1>`` lines are kept, and not if another heading comes
    next, as they are then the site name. Markup hints are ignored on a wrapper that contains an
    ``<h1>`` and most of the text.
    """
    cumulative_chars = [0, *accumulate(line.unlinked for line in page.lines)]
    cumulative_h1s = [0, *accumulate(line.block.tag == "h1" for line in page.lines)]
    block_flags: dict[Block | None, tuple[bool, bool, bool]] = {
        None: (False, False, False)
    }
    for block in page.blocks:
        in_boilerplate, in_header, in_article = block_flags[block.parent]
        n_chars = cumulative_chars[block.end] - cumulative_chars[block.first]
        if not (
            cumulative_h1s[block.end] > cumulative_h1s[block.first]
            and 2 * n_chars > cumulative_chars[-1]
        ):
            in_boilerplate |= block.is_furniture
            in_header |= block.is_header and not in_article
        block_flags[block] = (
            in_boilerplate,
            in_header,
            in_article or block.tag == "article",
        )
    content_indices, precedes_heading = [], False
    for idx, (_, _, block) in reversed(list(enumerate(page.lines))):
        in_boilerplate, in_header, _ = block_flags[block]
        if not in_boilerplate and not in_header:
            precedes_heading = block.tag in HEADING_TAGS
        if not in_boilerplate and (
            not in_header or block.tag == "h1" and not precedes_heading
        ):
            content_indices.append(idx)
    return content_indices[::-1]


def _encode_roles(page: ParsedPage, content_indices: list[int]) -> list[int]:
    roles = [int(bool(page.title)), *[_BOILERPLATE_ROLE] * len(page.lines)]
    for idx in content_indices:
        line = page.lines[idx]
        roles[idx + 1] = 2 * line.unlinked + (line.block.tag in HEADING_TAGS)
    return roles


def encode_line_roles(page: ParsedPage) -> list[int]:
    """Encode a role per ``hash_lines`` entry, for detecting duplicate pages without the markup.

    A role is twice the non-link length, plus 1 for a title or heading; or -1 for boilerplate.
    """
    return _encode_roles(page, _find_content_lines(page))


def _is_duplicate_page(roles: Sequence[int], shared_indices: set[int]) -> bool:
    """Check whether a neighbour has the same article, and so cannot help identify the template."""
    content_roles = {
        idx: role for idx, role in enumerate(roles[1:]) if role != _BOILERPLATE_ROLE
    }
    unmatched_roles = [
        role for idx, role in content_roles.items() if idx not in shared_indices
    ]
    if not unmatched_roles:
        return True
    has_heading = roles[0] or any(role % 2 for role in content_roles.values())
    if (
        not has_heading
        or -1 not in shared_indices
        or any(role % 2 for role in unmatched_roles)
    ):
        return False
    total_chars = sum(role // 2 for role in content_roles.values())
    return (
        sum(role // 2 for role in unmatched_roles)
        < DUPLICATE_PAGE_THRESHOLD * total_chars
    )


def has_same_article(
    hashes: Sequence[int], roles: Sequence[int], other_hashes: Sequence[int]
) -> bool:
    """Check whether the page with ``other_hashes`` has the article of the page with ``hashes``."""
    # Fast path: most pages differ even when line order is ignored, and need no alignment.
    other_hash_set = set(other_hashes)
    if not _is_duplicate_page(
        roles, {i - 1 for i, line in enumerate(hashes) if line in other_hash_set}
    ):
        return False
    return _is_duplicate_page(
        roles, {i - 1 for i in longest_common_subsequence(hashes, other_hashes)}
    )


def _find_article_block(page: ParsedPage, unique_indices: list[int]) -> Block:
    """Find the block that contains the article, based on the lines unique to this page."""
    weights = [0] * len(page.lines)
    for idx in unique_indices:
        weights[idx] = page.lines[idx].unlinked
    prefix_sums = [0, *accumulate(weights)]

    def get_weight(block: Block) -> int:
        return prefix_sums[block.end] - prefix_sums[block.first]

    h1_indices = [idx for idx in unique_indices if page.lines[idx].block.tag == "h1"]
    articles = [
        block for block in page.blocks if block.tag == "article" and get_weight(block)
    ]
    articles_with_h1 = [
        b for b in articles if any(b.first <= idx < b.end - 1 for idx in h1_indices[:2])
    ]
    if candidates := articles_with_h1 or [
        b for b in articles if get_weight(b) >= ARTICLE_SHARE * prefix_sums[-1]
    ]:
        return max(candidates, key=get_weight)

    def has_enough_text(block: Block, min_fraction: float) -> bool:
        return (
            get_weight(block) >= min_fraction * prefix_sums[-1]
            and block.end - block.first > 1
        )

    if headlines := [
        idx for idx in h1_indices if 2 * prefix_sums[idx] <= prefix_sums[-1]
    ]:
        block = page.lines[headlines[-1]].block
        while block.parent and not has_enough_text(block, HEADLINE_SHARE):
            block = block.parent
        return block
    large_blocks = (
        b
        for b in reversed(page.blocks)
        if b.tag not in _PROSE_TAGS and has_enough_text(b, BULK_SHARE)
    )
    return next(large_blocks, page.blocks[0]) if prefix_sums[-1] else page.blocks[0]


def _is_link_heavy(line: Line) -> bool:
    return 5 * line.unlinked < len(line.text)


def _find_prose_outside_body(
    page: ParsedPage, unique_indices: list[int], body: Block
) -> list[int]:
    """Find page-specific prose lines outside the body, skipping likely boilerplate elements."""
    is_suspect: dict[Block | None, bool] = {None: False}
    for block in page.blocks:
        contains_body = block.first <= body.first and body.end <= block.end
        looks_unrelated = block.is_suspect or block.tag == "article"
        is_suspect[block] = (
            is_suspect[block.parent] or looks_unrelated and not contains_body
        )

    def is_prose(line: Line) -> bool:
        looks_like_prose = (
            line.block.tag in _PROSE_TAGS or line.unlinked >= PROSE_CHARACTERS
        )
        return (
            looks_like_prose and not _is_link_heavy(line) and not is_suspect[line.block]
        )

    outside_indices = [
        idx for idx in unique_indices if not body.first <= idx < body.end
    ]
    sections = {
        page.lines[idx].block.parent
        for idx in outside_indices
        if is_prose(page.lines[idx])
    }
    # A section with prose keeps its lists and captions too, unless it overlaps the body.
    sections = {
        section
        for section in sections
        if section and (section.end <= body.first or section.first >= body.end)
    }
    is_in_section: dict[Block | None, bool] = {None: False}
    for block in page.blocks:
        is_in_section[block] = (
            is_in_section[block.parent] or block in sections
        ) and not is_suspect[block]
    return [
        i
        for i in outside_indices
        if is_prose(page.lines[i]) or is_in_section[page.lines[i].block]
    ]


def extract_article_lines(
    page: ParsedPage, neighbours: Sequence[Sequence[int]]
) -> tuple[list[str], int]:
    """Return the article's lines and the number of lines dropped as shared with neighbours.

    Two articles may quote the same sentence, so a shared line is kept if it appears among the
    page's unique lines and at least one neighbour lacks it. Ordinary prose in an ``<article>`` is
    kept even if all neighbours have it, unless it looks like a site notice.
    """
    hashes = hash_lines(page)
    content_indices = _find_content_lines(page)
    alignments = [
        {i - 1 for i in longest_common_subsequence(hashes, other_hashes)}
        for other_hashes in neighbours
    ]
    roles = _encode_roles(page, content_indices)
    alignments = [
        alignment
        for alignment in alignments
        if not _is_duplicate_page(roles, alignment)
    ]
    shared_indices = set().union(*alignments) - {-1}
    partially_shared = (
        shared_indices - set.intersection(*alignments) if alignments else set()
    )
    unique_indices = [idx for idx in content_indices if idx not in shared_indices]
    body = _find_article_block(page, unique_indices)
    has_shared_outside_body = any(
        not body.first <= idx < body.end for idx in shared_indices
    )

    def get_style(block: Block) -> tuple:
        return block.parent, block.tag, block.classes

    content_styles = {get_style(page.lines[idx].block) for idx in unique_indices}
    text_indices = [
        idx for idx in unique_indices if not _is_link_heavy(page.lines[idx])
    ] or [len(page.lines)]

    def is_navigation(idx: int) -> bool:
        """Check whether a line is a bare link before the text, or after it and outside any body."""
        line = page.lines[idx]
        if (
            body.tag == "article"
            or not _is_link_heavy(line)
            or text_indices[0] < idx < text_indices[-1]
        ):
            return False
        return (
            body.tag in ("", "body")
            or idx < text_indices[0]
            and line.block.tag not in _PROSE_TAGS
        )

    def is_article_line(idx: int) -> bool:
        text, _, block = line = page.lines[idx]
        if idx not in shared_indices:
            return not is_navigation(idx)
        if _is_link_heavy(line) and block.tag not in _PROSE_TAGS:
            return False
        if body.tag == "article" and (
            idx in partially_shared or not _BOILERPLATE_NOTICE.search(text)
        ):
            is_plain_prose = (
                block.tag in _PROSE_TAGS and not block.classes and block.parent is body
            )
            return (
                is_plain_prose
                or block.tag == "h1"
                or get_style(block) in content_styles
            )
        return (
            has_shared_outside_body
            and idx in partially_shared
            and (block.tag == "h1" or get_style(block) in content_styles)
        )

    article_indices = [
        idx
        for idx in content_indices
        if body.first <= idx < body.end and is_article_line(idx)
    ]
    if body.tag not in ("article", "main"):
        article_indices = sorted(
            article_indices + _find_prose_outside_body(page, unique_indices, body)
        )
    return [page.lines[idx].text for idx in article_indices], len(
        shared_indices.difference(article_indices)
    )
