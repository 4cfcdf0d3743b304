"""Main-text extraction from web pages using two-pass, rule-based block classification (based on Pomikálek, 2011).

The first pass classifies each block by its text alone: link density, length and stop-word density. The second gives each
undecided block the label of its nearest decided neighbours. Where those disagree, as at either end of an article, markup
breaks the tie: a paragraph is kept if it shares a container or an article with good paragraphs.

Reader comments and notices look like good prose, so elements whose tag, role, id or class marks them as boilerplate are
excluded between the passes, except for the element that holds the main content. If all long blocks lack stop words, the
page is assumed to be in an unsupported language. A page with no good block falls back to its best candidates as anchors.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from html.parser import HTMLParser
from itertools import accumulate, count, dropwhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.batches import add_computed_columns, text_or_empty

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i if in is it its not of on or she that the their
    they this to was we were which will with would you
    als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit nach nicht sich sie
    sind und von war wie wird zu
    à au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas plus pour que qui se son sont sur un
    une
    al como con del el las lo los más no o para pero por su sus una y""".split()
)
# HTML tags grouped by their role in text extraction.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Body-text elements and the elements that only group them.
FLOW_TAGS = HEADING_TAGS | {
    "blockquote",
    "dd",
    "dl",
    "dt",
    "li",
    "ol",
    "p",
    "pre",
    "ul",
}
# The id or class of these elements often names their topic, e.g. "market-share".
CONTENT_TAGS = HEADING_TAGS | {"article", "p", "section"}
# Keywords in a role, id or class that mark an element as boilerplate. The three sets cover unrelated content,
# layout components (whose names are also used for whole-page wrappers), and qualifiers of the other two.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies disqus newsletter notice pagination promo related replies reply
    sponsor sponsored subscribe""".split()
)
LAYOUT_NAMES = frozenset(
    "banner dialog footer masthead menu modal nav navbar navigation popup share sidebar social".split()
)
QUALIFIERS = frozenset(
    """area articles bar block bottom box buttons container form left links list main page post posts right section
    site stories text thread title top user widget wrap wrapper""".split()
)
# Weight multiplier for text inside an article or main element, and again for text outside any boilerplate element.
BENEFIT_OF_DOUBT = 4
# Classes such as "has-sidebar" and "tag-cookies" describe the page, not the element.
DESCRIPTIVE_NAME = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
LEGAL_NOTICE = re.compile("©|all rights reserved", re.IGNORECASE)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# If a page is truncated inside a tag or comment, the incomplete markup is dropped, as in a browser.
OPEN_MARKUP = re.compile(r"<[A-Za-z/!?]")
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class BlockLabel(Enum):
    """Classification of a block. FAIR, SHORT and POOR (too few stop words) are undecided until the second pass."""

    GOOD, BAD, FAIR, SHORT, POOR = range(5)


@dataclass(frozen=True, eq=False)
class Furniture:
    """An element marked as boilerplate. If ``is_layout`` is set, it may still be a wrapper around the article."""

    outer: "Furniture | None"
    is_layout: bool


class ElementContext(NamedTuple):
    """Context from a text's enclosing elements. ``container``, ``article`` and ``main`` are element numbers, or 0."""

    tag: str = ""
    block_tag: str = ""
    container: int = 0
    article: int = 0
    main: int = 0
    furniture: Furniture | None = None
    is_unseen: bool = False
    is_inline_furniture: bool = False


class Block(NamedTuple):
    text: str
    link_density: float
    place: ElementContext

    @property
    def is_title(self) -> bool:
        return self.place.block_tag == "h1"

    @property
    def marked_region(self) -> int:
        return self.place.article or self.place.main


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds. Lengths are in characters; densities are fractions of characters or words."""

    short_length: int = 70
    long_length: int = 200
    fair_stop_density: float = 0.1
    good_stop_density: float = 0.2
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS

    def main_text(self, html: str) -> str:
        blocks = _BlockParser.of(html)
        labels = _mark_boilerplate(blocks, list(map(self._judge, blocks)))
        if BlockLabel.GOOD not in labels:
            labels = self._with_anchors(blocks, labels)
        return "\n".join(
            block.text
            for block, label in zip(blocks, _propagate_labels(blocks, labels))
            if label is BlockLabel.GOOD
        )

    def _judge(self, block: Block) -> BlockLabel:
        if block.link_density > self.max_link_density:
            # A title often links to its own page.
            return BlockLabel.POOR if block.is_title else BlockLabel.BAD
        if len(block.text) < self.long_length and LEGAL_NOTICE.search(block.text):
            return BlockLabel.POOR
        if len(block.text) < self.short_length:
            return BlockLabel.SHORT
        words = block.text.lower().split()
        stop_density = sum(
            word.strip(".,;:!?") in self.stop_words for word in words
        ) / len(words)
        if (
            stop_density >= self.good_stop_density
            and len(block.text) >= self.long_length
        ):
            return BlockLabel.GOOD
        return (
            BlockLabel.FAIR
            if stop_density >= self.fair_stop_density
            else BlockLabel.POOR
        )

    def _with_anchors(
        self, blocks: Sequence[Block], labels: Sequence[BlockLabel]
    ) -> list[BlockLabel]:
        """Relabel a page that has no GOOD block, promoting its most likely content blocks to GOOD."""
        lenient_rules = replace(self, fair_stop_density=0, good_stop_density=0)
        lenient_labels = [
            label if label is BlockLabel.BAD else lenient_rules._judge(block)
            for block, label in zip(blocks, labels)
        ]
        if {
            label
            for label, lenient_label in zip(labels, lenient_labels)
            if lenient_label is BlockLabel.GOOD
        } == {BlockLabel.POOR}:
            return lenient_labels
        eligible = [i for i, label in enumerate(labels) if label is not BlockLabel.BAD]
        candidates = (
            [i for i in eligible if blocks[i].place.article]
            or [
                i
                for i in dropwhile(lambda i: not blocks[i].is_title, eligible)
                if lenient_labels[i] is not BlockLabel.POOR
            ]
            or [i for i in eligible if labels[i] is BlockLabel.FAIR]
            or [i for i in eligible if blocks[i].place.main]
        )
        anchors = {i for i in candidates if labels[i] is BlockLabel.FAIR} or candidates[
            :1
        ]
        return [
            BlockLabel.GOOD if i in anchors else label for i, label in enumerate(labels)
        ]


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the main-content blocks of the full ``html``, one per line in page order.

    Character references are decoded, and whitespace within a block is collapsed. Malformed markup is parsed on a
    best-effort basis. A null or empty page, or one with no main text, yields an empty string. Rows are processed
    independently with no shuffle, so extra columns, duplicate rows and empty input need no special handling.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        return {"text": [rules.main_text(html) for html in html_batch.to_pylist()]}

    return add_computed_columns(
        pages, text_or_empty("html"), extract_batch, "text string"
    )


def _mark_boilerplate(
    blocks: Sequence[Block], labels: Sequence[BlockLabel]
) -> list[BlockLabel]:
    """Label blocks in boilerplate elements BAD, exempting the element with the main content and its ancestors."""
    eligible_blocks = [
        block for block, label in zip(blocks, labels) if label is not BlockLabel.BAD
    ]
    elements_with_title = {
        block.place.furniture for block in eligible_blocks if block.is_title
    }
    weights = Counter()
    for block in eligible_blocks:
        if (
            (element := block.place.furniture) is None
            or element.is_layout
            or element in elements_with_title
        ):
            weights[element] += len(block.text) * BENEFIT_OF_DOUBT ** (
                bool(block.marked_region) + (element is None)
            )
    element = max(weights, key=weights.get, default=None)
    content_elements = {None}
    while element:
        content_elements.add(element)
        element = element.outer
    return [
        label if block.place.furniture in content_elements else BlockLabel.BAD
        for block, label in zip(blocks, labels)
    ]


def _propagate_labels(
    blocks: Sequence[Block], labels: Sequence[BlockLabel]
) -> list[BlockLabel]:
    """Resolve undecided blocks from their neighbours (second pass). Each rule sees the labels set by earlier rules."""
    content_regions = {
        block.marked_region
        for block, label in zip(blocks, labels)
        if label in (BlockLabel.GOOD, BlockLabel.FAIR)
    } - {0}

    def resolve_by_markup(
        block: Block,
        label: BlockLabel,
        prev_good: Block | None,
        next_good: Block | None,
    ) -> BlockLabel:
        neighbours = (
            []
            if block.place.block_tag in HEADING_TAGS or LEGAL_NOTICE.search(block.text)
            else [prev_good, next_good]
        )
        if block.marked_region in content_regions or any(
            other and _are_siblings(block.place, other.place) for other in neighbours
        ):
            return BlockLabel.GOOD
        return BlockLabel.BAD if label is BlockLabel.POOR else label

    def resolve_fair(
        block: Block,
        label: BlockLabel,
        prev_good: Block | None,
        next_good: Block | None,
    ) -> BlockLabel:
        return (
            label
            if label is not BlockLabel.FAIR
            else BlockLabel.GOOD if prev_good or next_good else BlockLabel.BAD
        )

    def resolve_heading(
        block: Block,
        label: BlockLabel,
        prev_good: Block | None,
        next_good: Block | None,
    ) -> BlockLabel:
        return (
            BlockLabel.GOOD
            if next_good and block.place.block_tag in HEADING_TAGS
            else label
        )

    def resolve_short(
        block: Block,
        label: BlockLabel,
        prev_good: Block | None,
        next_good: Block | None,
    ) -> BlockLabel:
        return BlockLabel.GOOD if prev_good and next_good else BlockLabel.BAD

    for rule in (resolve_by_markup, resolve_fair, resolve_heading, resolve_short):
        entries = zip(blocks, labels, *_find_good_neighbours(blocks, labels))
        labels = [
            (
                label
                if label in (BlockLabel.GOOD, BlockLabel.BAD)
                else rule(block, label, *neighbours)
            )
            for block, label, *neighbours in entries
        ]
    return labels


def _are_siblings(left: ElementContext, right: ElementContext) -> bool:
    return (
        left.container == right.container
        and left.block_tag in FLOW_TAGS
        and right.block_tag in FLOW_TAGS
    )


def _find_good_neighbours(
    blocks: Sequence[Block], labels: Sequence[BlockLabel]
) -> tuple[Iterator, Iterator]:
    """Return iterators over each block's previous and next decided neighbour, or a falsy value if it is not GOOD.

    An article starts at its title, so labels do not propagate backwards past the title.
    """

    def fill_forward(
        last_good: Block | None, labelled_block: tuple[Block, BlockLabel]
    ) -> Block | None:
        return (
            labelled_block[0]
            if labelled_block[1] is BlockLabel.GOOD
            else None if labelled_block[1] is BlockLabel.BAD else last_good
        )

    def fill_backward(
        last_good: Block | None, labelled_block: tuple[Block, BlockLabel]
    ) -> Block | None:
        return (
            None
            if labelled_block[0].is_title
            else fill_forward(last_good, labelled_block)
        )

    labelled_blocks = list(zip(blocks, labels))
    return accumulate(labelled_blocks, fill_forward, initial=()), reversed(
        list(accumulate(labelled_blocks[:0:-1], fill_backward, initial=()))
    )


def _detect_boilerplate(
    tag: str, attributes: dict, parent: ElementContext
) -> Furniture | None:
    """Return a ``Furniture`` if the element's tag, role, id or class marks it as boilerplate, otherwise None."""
    if tag in BOILERPLATE_TAGS:
        return Furniture(parent.furniture, is_layout=False)
    layout_names = LAYOUT_NAMES if parent.article else LAYOUT_NAMES | {"header"}
    keywords = BOILERPLATE_NAMES | layout_names
    matches = set()
    for attribute in ("role", "id", "class"):
        may_be_topical = tag in CONTENT_TAGS or attribute == "id" and parent.article
        for name in DESCRIPTIVE_NAME.sub("", attributes.get(attribute) or "").split():
            words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
            if not may_be_topical or words - QUALIFIERS <= keywords:
                matches |= words & keywords
    # Per the HTML standard, a nested article is a comment on the enclosing article.
    if matches or tag == "form" or tag == ("article" if parent.article else "header"):
        return Furniture(parent.furniture, is_layout=matches <= layout_names)
    return None


def _build_child_context(
    parent: ElementContext, tag: str, attributes: dict, element_number: int
) -> ElementContext:
    """Build the context of a newly opened element from its parent's context."""
    tag_and_role = (tag, attributes.get("role"))
    style = attributes.get("style") or ""
    if (
        parent.is_unseen
        or tag in NON_CONTENT_TAGS
        or "hidden" in attributes
        or style
        and HIDDEN_STYLE.search(style)
    ):
        return parent._replace(tag=tag, is_unseen=True)
    if "main" in tag_and_role or tag in ("html", "body"):
        return ElementContext(
            tag,
            tag,
            element_number,
            parent.article,
            element_number if "main" in tag_and_role else 0,
        )
    is_plain = tag not in BOILERPLATE_TAGS | {
        "article",
        "form",
        "header",
    } and attributes.keys() <= {"href"}
    boilerplate = None if is_plain else _detect_boilerplate(tag, attributes, parent)
    is_block = tag in BLOCK_TAGS
    return ElementContext(
        tag,
        tag if is_block else parent.block_tag,
        element_number if is_block and tag not in FLOW_TAGS else parent.container,
        element_number if "article" in tag_and_role else parent.article,
        parent.main,
        boilerplate or parent.furniture,
        is_inline_furniture=not is_block
        and (boilerplate is not None or parent.is_inline_furniture),
    )


class _BlockParser(HTMLParser):
    """Splits a page into text blocks at block-level elements and double line breaks."""

    @classmethod
    def of(cls, html: str) -> list[Block]:
        parser = cls()
        parser.feed(OVERLONG_REFERENCE.sub(r"&#\1", html))
        if not OPEN_MARKUP.match(parser.rawdata):
            parser.close()
        parser._end_block()
        return parser.blocks

    def __init__(self):
        super().__init__()
        self.blocks = []
        self.parts = []
        self.link_chars = 0
        self.after_break = False
        self.stack = [ElementContext()]
        self.open = Counter()
        self.numbers = count(1)
        self.place = None

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS or tag == "br" and self.after_break:
            self._end_block()
        elif tag == "br":
            self.parts.append(" ")
            self.after_break = True
        if tag in BLOCK_TAGS:
            self._close("p")
        if (
            tag == "a"
            or tag == self.stack[-1].tag
            and tag in ("dd", "dt", "li", "td", "th")
        ):
            self._close(tag)
        if tag not in VOID_TAGS:
            self.stack.append(
                _build_child_context(
                    self.stack[-1], tag, dict(attrs), next(self.numbers)
                )
            )
            self.open[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def parse_marked_section(self, i, report=1):
        """Treat ``<![`` as the start of a comment, as browsers do; Python's parser may fail on it."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data):
        context = self.stack[-1]
        if context.is_unseen or context.is_inline_furniture:
            return
        if data.strip():
            if not self.place:
                self.parts, self.link_chars, self.place = [], 0, context
            self.link_chars += len(" ".join(data.split())) if self.open["a"] else 0
            self.after_break = False
        self.parts.append(data)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        n_open = self.open[tag]
        while n_open and self.open[tag] == n_open:
            self.open[self.stack.pop().tag] -= 1

    def _end_block(self) -> None:
        if self.place:
            text = " ".join("".join(self.parts).split())
            self.blocks.append(Block(text, self.link_chars / len(text), self.place))
        self.parts, self.place, self.after_break = [], None, False
