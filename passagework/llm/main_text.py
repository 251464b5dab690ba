"""Select a page's main content from the blocks that are not repeated across its host.

Repetition cannot identify reader comments, teasers or rotating ads, which are as unique as the
article. Unique blocks are therefore classified by their markup, weighed against their text length:
a name that suggests boilerplate is overridden when the page has no other main content.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby

from passagework.llm.html_blocks import Block, Page, BoilerplateHint

# Score multiplier for each of these signals: having a title, being marked up as an article, and
# not being suspected boilerplate.
_WEIGHT_FACTOR = 2


def select_main_blocks(page: Page, is_repeated: Sequence[bool]) -> list[int]:
    """Return the indexes of the main content blocks.

    A fully repeated page or titled article is a duplicate rather than a template, so it is kept.
    """
    blocks = page.blocks
    visible = {i: block for i, block in enumerate(blocks) if not block.is_furniture}
    content = {
        i: block for i, block in visible.items() if not is_repeated[i]
    } or visible
    if not _has_title(content.values()):
        titled_articles = {
            block.article for block in visible.values() if block.tag == "h1"
        }
        duplicate_articles = (
            titled_articles
            - {0}
            - {block.article for block in content.values() if not block.suspect}
        )
        content = {
            i: block
            for i, block in visible.items()
            if i in content or block.article in duplicate_articles
        }

    wrapper_ids = _find_content_wrappers(page, content.values())
    for block_pool in content, visible:
        if candidates := {
            i: block for i, block in block_pool.items() if block.suspect in wrapper_ids
        }:
            return _select_best_section(blocks, candidates)
    return []


def _has_title(blocks: Iterable[Block]) -> bool:
    return any(block.tag == "h1" for block in blocks)


def _score_blocks(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks) * (
        _WEIGHT_FACTOR if _has_title(blocks) else 1
    )


def _find_content_wrappers(page: Page, content: Iterable[Block]) -> set[int]:
    """Return the ids of suspected boilerplate elements that actually wrap the main content.

    The wrapped text must outscore all unflagged text. Id 0 (unflagged) is always included.
    """
    blocks_by_suspect = defaultdict(list)
    for block in content:
        blocks_by_suspect[block.suspect].append(block)
    unflagged = blocks_by_suspect.pop(0, [])
    empty_articles = page.plain_articles - {block.article for block in page.blocks}
    if _has_title(block for block in unflagged if block.article) or empty_articles:
        return {0}
    has_main_content = _has_title(unflagged) or any(
        block.article for block in unflagged
    )

    def is_candidate(suspect_id: int) -> bool:
        max_hint = (
            BoilerplateHint.HINTED
            if has_main_content and not _has_title(blocks_by_suspect[suspect_id])
            else BoilerplateHint.NAMED
        )
        return page.suspects[suspect_id].suspicion <= max_hint

    candidate_ids = list(filter(is_candidate, blocks_by_suspect)) or (
        [] if unflagged else blocks_by_suspect
    )
    wrapper_id = max(
        candidate_ids,
        key=lambda suspect_id: _score_blocks(blocks_by_suspect[suspect_id]),
        default=0,
    )
    wrapper_ids = {0}
    if wrapper_id and _score_blocks(
        blocks_by_suspect[wrapper_id]
    ) > _WEIGHT_FACTOR * _score_blocks(unflagged):
        while wrapper_id:
            wrapper_ids.add(wrapper_id)
            wrapper_id = page.suspects[wrapper_id].parent
    return wrapper_ids


def _select_best_section(
    blocks: list[Block], candidates: dict[int, Block]
) -> list[int]:
    """Select the top-scoring article and any with similar scores, or else the non-article text."""
    articles = defaultdict(list)
    for block in candidates.values():
        articles[block.article].append(block)
    in_main = any(block.in_main for block in articles.pop(0, []))
    non_article = [
        i
        for i, block in candidates.items()
        if not block.article and block.in_main == in_main
    ]
    scores = {
        article_id: _WEIGHT_FACTOR * _score_blocks(article_blocks)
        for article_id, article_blocks in articles.items()
    }
    best_score = max(scores.values(), default=0)
    if non_article:
        body = _find_longest_sibling_run(blocks, set(non_article))
        title = [i for i in non_article if blocks[i].tag == "h1" and i <= body[-1]][-1:]
        is_candidate = title or not any(map(_has_title, articles.values()))
        if (
            is_candidate
            and _score_blocks([blocks[i] for i in {*title, *body}]) > best_score
        ):
            section = (
                _find_enclosing_range(blocks, [*title, *body])
                if title and not in_main
                else candidates
            )
            return [i for i in non_article if i in section]
    return [
        i
        for i, block in candidates.items()
        if _WEIGHT_FACTOR * scores.get(block.article, 0) > best_score
    ]


def _find_longest_sibling_run(
    blocks: list[Block], candidate_indexes: set[int]
) -> list[int]:
    """Return the ``candidate_indexes`` in the run of adjacent siblings with most candidate text."""
    runs = [[min(candidate_indexes)]]
    for _, (first, *others) in groupby(
        range(1, len(blocks)), lambda i: blocks[i].joint
    ):
        runs.append([i for i in (first - 1, first, *others) if i in candidate_indexes])
    return max(runs, key=lambda run: sum(len(blocks[i].text) for i in run))


def _find_enclosing_range(blocks: list[Block], indexes: list[int]) -> range:
    """Return the block range of the lowest common ancestor of the blocks at ``indexes``.

    If ``indexes`` refers to a single block, the range covers all blocks.
    """
    first, last = min(indexes), max(indexes)
    depth = min((block.joint for block in blocks[first + 1 : last + 1]), default=0)
    boundaries = [
        0,
        *(i for i, block in enumerate(blocks) if block.joint < depth),
        len(blocks),
    ]
    return range(
        max(i for i in boundaries if i <= first),
        min(i for i in boundaries if i > first),
    )
