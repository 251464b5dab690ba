"""Parse an HTML page into text blocks, tolerating malformed markup."""

import html
import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg template"
    " video".split()
)
# These elements are implicitly closed by the start tag of their next sibling.
_SIBLING_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
}

# Matches a raw text element, any other tag, a comment, or a declaration.
_MARKUP = re.compile(
    r"<(?:(script|style|title|textarea|noscript|iframe)(?=[\s/>])"
    r"(?:[^>]*+(?<=/)>|.*?(?:</\1[^>]*+>?|\Z))"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_BOILERPLATE_ROLES = {
    "alert",
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "navigation",
}
_COMMENTS_HEADING = re.compile(
    r"(?i)[\d ]*(readers?'? )?comments[\d ():]*|\d+ (responses?|repl(y|ies)):?"
    r"|(responses|replies) \(\d+\)"
)
# Eight digits already exceed the Unicode range, and Python refuses to parse thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Keywords in class names and ids, without a trailing "s". Strong words indicate boilerplate. Weak
# words do so only at the end of a name or when all its other words are also listed here:
# "related-posts", but not "related-work".
_STRONG_BOILERPLATE_WORDS = set(
    "ad advert advertisement advertising breadcrumb comment consent cookie disqus footer masthead"
    " modal nav navbar navigation newsletter pagination popup promo sidebar sponsor sponsored"
    " subscribe widget".split()
)
_WEAK_BOILERPLATE_WORDS = set(
    "banner header menu notice related replie reply share social".split()
)
_LAYOUT_WORDS = set(
    "area article bar block bottom box button container content entry form global icon inner item"
    " left link list main media page panel post primary right section site slot storie tool top"
    " wrap wrapper".split()
)
_COMMENT_WORDS = {"comment", "disqus", "replie", "reply"}
# A name with one of these prefixes describes the element's content or context.
_MODIFIER_WORDS = {"category", "has", "no", "tag", "topic", "with", "without"}


class Block(NamedTuple):
    """A text block and the metadata derived from its markup.

    ``joint`` is the depth of the lowest common ancestor of this block and the previous one.
    ``suspect`` is the id of the innermost enclosing boilerplate candidate, and ``article`` is the
    id of the outermost enclosing article. Each is 0 if there is none.
    """

    tag: str
    text: str
    joint: int
    is_furniture: bool
    suspect: int
    article: int
    in_main: bool


class BoilerplateHint(IntEnum):
    """Evidence of boilerplate: a tag or partial name match, a full match, or a comment section."""

    NONE = 0
    HINTED = 1
    NAMED = 2
    COMMENTS = 3


class BoilerplateCandidate(NamedTuple):
    """An element that looks like boilerplate but could also be a wrapper for the whole page."""

    parent: int
    suspicion: BoilerplateHint


class _Element(NamedTuple):
    """Parser state within an open element. ``is_muted`` marks boilerplate inside a paragraph."""

    name: str
    is_furniture: bool = False
    suspect: int = 0
    article: int = 0
    in_main: bool = False
    is_muted: bool = False
    title_suspect: int = 0


class _ElementFlags(NamedTuple):
    is_furniture: bool
    is_article: bool
    is_main: bool
    suspicion: BoilerplateHint


@lru_cache(maxsize=4096)
def _classify_element(name: str, attributes: str) -> _ElementFlags:
    attrs = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    role = attrs.get("role")
    hint = BoilerplateHint(name in ("form", "header"))
    for key in "class", "id":
        for identifier in attrs.get(key, "").split():
            # Ids often derive from headings and inline names from the topic, so require a full match.
            hint = max(
                hint,
                _get_boilerplate_hint(
                    identifier, key == "id" or name not in _BLOCK_TAGS
                ),
            )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return _ElementFlags(
        is_furniture=is_hidden
        or name in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES,
        is_article=name == "article" or attrs.get("itemprop") == "articlebody",
        is_main="main" in (name, role),
        suspicion=BoilerplateHint.NONE if name in ("html", "body") else hint,
    )


def _get_boilerplate_hint(identifier: str, require_full_match: bool) -> BoilerplateHint:
    first, *rest = re.findall("[a-z]+", identifier) or [""]
    words = {word.removesuffix("s") for word in (first, *rest)} - _LAYOUT_WORDS
    is_full_match = (
        bool(words) and words <= _STRONG_BOILERPLATE_WORDS | _WEAK_BOILERPLATE_WORDS
    )
    is_partial_match = not require_full_match and (
        words & _STRONG_BOILERPLATE_WORDS or _WEAK_BOILERPLATE_WORDS & {*rest[-1:]}
    )
    if first in _MODIFIER_WORDS or not (is_full_match or is_partial_match):
        return BoilerplateHint.NONE
    if words & _COMMENT_WORDS:
        return BoilerplateHint.COMMENTS
    return BoilerplateHint.NAMED if is_full_match else BoilerplateHint.HINTED


class Page:
    """An HTML page parsed into text ``blocks`` and boilerplate candidates (``suspects``).

    ``plain_articles`` holds the ids of articles outside of known or candidate boilerplate.
    Character references are decoded and whitespace is collapsed. Scripts, styles, comments, and
    inline controls produce no text. Parsing time is linear in the page size.
    """

    def __init__(self, markup: str | None):
        self.blocks: list[Block] = []
        self.suspects = [BoilerplateCandidate(0, BoilerplateHint.NONE)]
        self.plain_articles = set()
        self._open = [_Element("body")]
        self._open_names = Counter()
        self._parts: list[str] = []
        self._link_chars = self._joint = self._articles = 0
        self._place = self._open[0]

        parts = _MARKUP.split(markup or "")
        for text, _, is_end_tag, name, attributes in batched(parts[:-1], 5):
            if text:
                self._text(text)
            if is_end_tag:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
        self._text(parts[-1])
        self._end_block()

    def outline(self) -> str:
        """Serialize each block as one line: its start tag, its text and an end tag."""
        return "\n".join(f"<{block.tag}> {block.text} </>" for block in self.blocks)

    def _text(self, text: str) -> None:
        if self._open[-1].is_muted:
            return
        if not self._parts:
            self._place = self._open[-1]
        self._parts.append(html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)))
        if self._open_names["a"]:
            self._link_chars += len(" ".join(self._parts[-1].split()))

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            if name != "br":
                self._end("p")
            if self._open[-1].name in _SIBLING_TAGS.get(name, ()):
                self._end(self._open[-1].name)
        if name not in _VOID_TAGS and (
            name in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            self._open.append(self._element(name, _classify_element(name, attributes)))
            self._open_names[name] += 1

    def _element(self, name: str, flags: _ElementFlags) -> _Element:
        (
            _,
            is_boilerplate,
            candidate_id,
            article_id,
            in_main,
            skip_text,
            title_candidate_id,
        ) = self._open[-1]
        if flags.is_main:
            candidate_id, in_main = 0, True
        elif name == "h1" and (article_id or in_main):
            candidate_id = title_candidate_id
        elif flags.suspicion:
            candidate_id = self._new_suspect(candidate_id, flags.suspicion)
            skip_text = True
        if flags.is_article or flags.is_main:
            title_candidate_id = candidate_id
        if flags.is_article and not article_id:
            article_id = self._articles = self._articles + 1
            if not (candidate_id or is_boilerplate):
                self.plain_articles.add(article_id)
        skip_text = name not in _BLOCK_TAGS and (skip_text or flags.is_furniture)
        is_boilerplate |= flags.is_furniture
        return _Element(
            name,
            is_boilerplate,
            candidate_id,
            article_id,
            in_main,
            skip_text,
            title_candidate_id,
        )

    def _new_suspect(self, parent_id: int, hint: BoilerplateHint) -> int:
        self.suspects.append(
            BoilerplateCandidate(
                parent_id, max(hint, self.suspects[parent_id].suspicion)
            )
        )
        return len(self.suspects) - 1

    def _end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
        while self._open_names[name]:
            closed_tag = self._open.pop().name
            self._open_names[closed_tag] -= 1
            if closed_tag == name:
                break
        self._joint = min(self._joint, len(self._open))

    def _end_block(self) -> None:
        if not self._parts:
            return
        container = self._place
        text = " ".join("".join(self._parts).split())
        tag = "h1" if self._open_names["h1"] else container.name
        is_link_dense = (
            not container.article
            and tag != "h1"
            and 3 * self._link_chars > 2 * len(text)
        )
        if tag in ("h2", "h3", "h4") and _COMMENTS_HEADING.fullmatch(text):
            candidate_id = self._new_suspect(
                container.suspect, BoilerplateHint.COMMENTS
            )
            self._open[-2:] = [
                element._replace(suspect=candidate_id) for element in self._open[-2:]
            ]
            container = self._open[-1]
        if text:
            metadata = (
                container.is_furniture or is_link_dense,
                container.suspect,
                container.article,
                container.in_main,
            )
            self.blocks.append(Block(tag, text, self._joint, *metadata))
            self._joint = len(self._open)
        self._parts, self._link_chars = [], 0
