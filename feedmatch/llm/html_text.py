"""Main text of web pages, by classifying flat blocks of text.

A page is cut at its block elements. Each block is described by its number of
words and share of linked words, the same of the blocks before and after it, and
whether it stands in page furniture (menus, adverts, comments and the like) or in
an article. A decision tree, trained on the small table below, tells text from
boilerplate.

Defined cases: a NULL or empty page has an empty text; pages without markup are one
block; pages of any length and nesting are read whole; repeated rows are all read; an empty table gives an empty result; extra
columns don't matter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.common import prepare_workers, read_input

FEATURES = ("words", "linked", "words_before", "linked_before", "words_after", "linked_after", "furniture", "article")

#: Blocks of invented pages: the features in order, then 1 for text and 0 for boilerplate.
LABELLED_BLOCKS = (
    # Articles that are marked as such: headline, long and short paragraphs, lists, a last line.
    (8, 0.0, 5, 1.0, 60, 0.0, 0, 1, 1), (60, 0.0, 8, 0.0, 90, 0.1, 0, 1, 1), (3, 0.0, 90, 0.0, 70, 0.0, 0, 1, 1),
    (1, 0.0, 40, 0.0, 25, 0.0, 0, 1, 1), (12, 0.3, 40, 0.0, 15, 0.2, 0, 1, 1), (4, 0.0, 120, 0.0, 9, 0.0, 1, 1, 0),
    (150, 0.05, 3, 0.0, 2, 0.0, 0, 1, 1), (5, 0.0, 1, 1.0, 0, 0.0, 0, 1, 1), (2, 0.5, 30, 0.0, 45, 0.0, 0, 1, 1),
    (6, 1.0, 0, 0.0, 60, 0.0, 0, 1, 1), (8, 1.0, 2, 1.0, 75, 0.0, 0, 1, 1), (9, 1.0, 1, 0.0, 45, 0.1, 0, 1, 1),  # linked headlines
    (6, 1.0, 80, 0.0, 5, 1.0, 0, 1, 0), (5, 1.0, 6, 1.0, 7, 1.0, 0, 1, 0), (7, 1.0, 5, 1.0, 0, 0.0, 0, 1, 0),
    (14, 0.0, 60, 0.0, 0, 0.0, 0, 1, 1), (30, 0.0, 55, 0.0, 3, 1.0, 0, 1, 1), (5, 0.0, 40, 0.0, 2, 1.0, 0, 1, 1),  # last lines
    (2, 0.0, 1, 1.0, 60, 0.0, 0, 1, 1), (3, 0.0, 2, 1.0, 80, 0.0, 0, 1, 1), (1, 0.0, 3, 1.0, 50, 0.0, 0, 1, 1),  # short headlines
    (3, 0.0, 70, 0.0, 4, 0.0, 0, 1, 1), (9, 0.0, 25, 0.0, 6, 1.0, 0, 0, 1), (11, 0.0, 44, 0.0, 1, 1.0, 0, 0, 1),
    # The same in plain containers.
    (45, 0.0, 6, 0.0, 70, 0.0, 0, 0, 1), (70, 0.1, 45, 0.0, 30, 0.0, 0, 0, 1), (30, 0.0, 70, 0.0, 4, 1.0, 0, 0, 1),
    (7, 0.0, 2, 1.0, 50, 0.0, 0, 0, 1), (9, 0.0, 1, 1.0, 65, 0.0, 0, 0, 1), (4, 0.0, 55, 0.0, 40, 0.0, 0, 0, 1),
    (2, 0.0, 35, 0.0, 38, 0.0, 0, 0, 1), (18, 0.0, 35, 0.0, 22, 0.0, 0, 0, 1), (25, 0.2, 9, 0.0, 3, 0.0, 0, 0, 1),
    (200, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (16, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (5, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    # Menus, link lists and short leftovers outside of any marked element.
    (1, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (2, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0), (3, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0),
    (1, 1.0, 2, 1.0, 8, 0.0, 0, 0, 0), (9, 0.9, 50, 0.0, 10, 1.0, 0, 0, 0), (12, 1.0, 9, 1.0, 11, 1.0, 0, 0, 0),
    (3, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0), (2, 0.0, 4, 1.0, 3, 1.0, 0, 0, 0), (25, 0.8, 3, 0.0, 4, 1.0, 0, 0, 0),
    (1, 1.0, 2, 1.0, 60, 0.0, 0, 0, 0), (2, 1.0, 1, 1.0, 90, 0.0, 0, 0, 0), (3, 1.0, 2, 1.0, 45, 0.1, 0, 0, 0),  # before the text
    # Furniture: menus, adverts, notices, forms, comments (often as long as text), footers.
    (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0), (6, 0.0, 1, 1.0, 8, 0.0, 1, 0, 0), (40, 0.0, 1, 1.0, 9, 0.0, 1, 0, 0),
    (12, 0.1, 60, 0.0, 0, 0.0, 1, 0, 0), (55, 0.0, 3, 0.0, 48, 0.0, 1, 0, 0), (48, 0.0, 55, 0.0, 3, 0.0, 1, 0, 0),
    (80, 0.0, 4, 0.0, 90, 0.0, 1, 1, 0), (22, 0.0, 70, 0.0, 0, 0.0, 1, 1, 0), (3, 0.0, 90, 0.0, 4, 0.0, 1, 0, 0),
    (35, 0.0, 2, 1.0, 60, 0.0, 1, 0, 0), (5, 1.0, 0, 0.0, 75, 0.0, 1, 1, 0), (14, 0.0, 6, 1.0, 50, 0.0, 1, 0, 0),
    (66, 0.0, 70, 0.0, 45, 0.0, 1, 1, 0), (8, 0.0, 30, 0.0, 40, 0.0, 1, 0, 0), (3, 1.0, 1, 1.0, 90, 0.1, 1, 0, 0),
    (15, 0.4, 20, 0.0, 2, 1.0, 1, 0, 0), (9, 0.0, 0, 0.0, 7, 0.0, 1, 0, 0), (120, 0.0, 90, 0.0, 80, 0.0, 1, 0, 0),
)

#: Markup to skip. Scripts and styles without an end tag last to the end of the page, as in browsers.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|(?P<gone><(?P<code>script|style)(?=[\s/>]).*?(?:</(?P=code)\s*>|\Z)|<(?:svg|math)(?:\s[^>]*)?/>"
    r"|<(?P<other>noscript|template|svg|math|iframe|textarea|select|title)(?=[\s/>]).*?</(?P=other)\s*>)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+[^>]*)>|<[!?][^>]*>", re.S | re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article aside body button dialog div fieldset figure footer form header main menu nav ol section "
                        "table td ul".split())
_FURNITURE = frozenset("aside button dialog fieldset footer form menu nav".split())
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright disclaimer footer gdpr login menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Words that say where or how furniture stands, as in "site-footer"; with any other word a name means something else.
_PLACES = frozenset("area bar block bottom box container global inner left links list main outer page panel post primary right "
                    "secondary section site slot top wrap wrapper".split())
#: Elements that some sites put around the whole page; they are furniture only if most of its text is elsewhere.
_WRAPPERS = frozenset("fieldset form".split())
_WRAPPER_NAMES = frozenset("banner search toolbar widget".split())


def _furniture_words(attributes: str) -> set[str]:
    """The words of each class, id or role that names furniture as a whole."""
    found = set()
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = {w for w in re.split("[_-]+", name) if w}
            if words <= _FURNITURE_NAMES | _PLACES:
                found |= words & _FURNITURE_NAMES
    return found


def blocks_of(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Flat blocks in page order: text, words, linked words, and whether they stand in furniture or an article."""
    blocks, parts, linked, in_link, at = [], [], 0, False, 0
    wrappers: list[list[int]] = [[-1, 0]]  # each with the one around it, and its words outside of links
    # Open elements: name, in furniture, in an article, innermost wrapper.
    stack, count = [("", False, False, 0)], Counter()

    def close():
        nonlocal parts, linked
        words = unescape("".join(parts)).split()
        if words:
            _, furniture, article, wrapper = stack[-1]
            blocks.append((" ".join(words), len(words), min(linked, len(words)), furniture, article, wrapper))
            wrappers[wrapper][1] += len(words) - blocks[-1][2]
        parts, linked = [], 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at:token.start()]
            parts.append(piece)
            linked += len(unescape(piece).split()) if in_link else 0
        at = token.end()
        name = (token["name"] or "").lower()
        if name in _INLINE:
            in_link = not token["end"] if name == "a" else in_link
            continue
        if not name or name == "br":
            parts.append(" " if name or token["gone"] else "")
            continue
        close()
        if name not in _CONTAINERS:
            continue
        in_link = False
        if token["end"]:
            while count[name]:
                ended = stack.pop()[0]
                count[ended] -= 1
                if ended == name:
                    break
        elif not token["rest"].endswith("/"):
            _, furniture, article, wrapper = stack[-1]
            named = _furniture_words(token["rest"]) if name not in ("body", "main") else set()
            # An article's own header holds its headline; a page's header doesn't.
            if (name in _FURNITURE - _WRAPPERS) or (name == "header" and not article) or named - _WRAPPER_NAMES:
                furniture = True
            elif name in _WRAPPERS or named:
                wrappers.append([wrapper, 0])
                wrapper = len(wrappers) - 1
            stack.append((name, furniture, article or name in ("article", "main"), wrapper))
            count[name] += 1
    parts.append(page[at:])
    close()
    for around, words in reversed(wrappers[1:]):  # inner ones come after outer ones
        wrappers[around][1] += words
    small = [False]
    for around, words in wrappers[1:]:
        small.append(small[around] or 2 * words <= wrappers[0][1])
    return [(text, words, links, furniture or small[wrapper], article) for text, words, links, furniture, article, wrapper in blocks]


def train_tree(rows=LABELLED_BLOCKS, depth: int = 6):
    """A decision tree (feature, bound, below, above) with labels as leaves, split by Gini impurity."""
    labels = [r[-1] for r in rows]
    if depth == 0 or len(set(labels)) == 1:
        return round(sum(labels) / len(labels))

    def impurity(part) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return 2 * len(part) * share * (1 - share)

    splits = []
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            bound = (low + high) / 2
            below, above = [r for r in rows if r[feature] < bound], [r for r in rows if r[feature] >= bound]
            splits.append((impurity(below) + impurity(above), feature, bound, below, above))
    if not splits:
        return round(sum(labels) / len(labels))
    _, feature, bound, below, above = min(splits, key=lambda s: s[:3])
    return feature, bound, train_tree(below, depth - 1), train_tree(above, depth - 1)


def is_text(tree, features: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, bound, below, above = tree
        tree = below if features[feature] < bound else above
    return bool(tree)


def main_text(page: str | None, tree) -> str:
    """The page's blocks of text, one a line."""
    blocks = blocks_of(page or "")
    sizes = [(0, 0.0), *((words, links / words) for _, words, links, _, _ in blocks), (0, 0.0)]
    return "\n".join(text for i, (text, _, _, furniture, article) in enumerate(blocks)
                     if is_text(tree, (*sizes[i + 1], *sizes[i], *sizes[i + 2], int(furniture), int(article))))


def extract_text(pages: DataFrame, html: str = "html", key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``url`` and the main ``text`` of every page."""
    prepare_workers(pages.sparkSession)
    tree = train_tree()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["key", "url", "text"])

    return pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), html).mapInArrow(
        run, "key long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_text(read_input(spark, folder, "pages")).select(
        F.col("key").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
