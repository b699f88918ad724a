"""Main text of web pages, by two passes over their text blocks.

Elements that never hold the article (menus, footers, forms, adverts, comments)
go with all they contain. The first pass labels each remaining block by length,
link density and, where links are many, stop-word density; blocks that stay open,
mostly short ones, then take the label of the nearest decided block.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ticketscope.llm.tables import read

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it not of on or that the this to was were which with you
aber als auch auf aus bei das dem den der die ein eine er es für im in ist mit nicht sich sie und von war wie zu
au aux avec ce dans de des du elle en est et il la le les mais ne pas pour que qui sur un une
al como con del el ella las lo los más no para pero por se son su una y
""".split())

#: Elements without article text, whatever they hold.
DROPPED = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object select svg template".split())
#: Elements that begin and end a block.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose end tag may be missing: the next block ends them.
OPEN_ENDED = frozenset("p li dt dd td th tr".split())
#: Words in a class, id or role that mark what isn't the article.
MARKED = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay
|side-?bar|menu|nav\w*|breadcrumbs?|footer|masthead|comments?|disqus|repl(?:y|ies)|respond|share|sharing|social|related|recommended
|newsletter|subscri\w*|signup|login|search|pagination|pager|complementary|contentinfo)(?=$|[\s_-])""", re.X | re.I)

#: Names that say how a page is laid out or filed, not what the element holds.
STATE = re.compile(r"(?:^|(?<=\s))(?:(?:has|no|with|without|category|tag)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled|on|off))(?=\s|$)", re.I)
#: Words that mark an article element as a reader's comment.
COMMENT = re.compile(r"(?:^|[\s_-])(?:comments?|repl(?:y|ies)|respond)(?=$|[\s_-])", re.I)

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>
|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.X | re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


@dataclass
class Block:
    """text: with single spaces; linked: characters inside links; inside: whether an article or main element holds it; heading: h1 to h6."""

    text: str
    linked: int
    inside: bool
    heading: bool = False


def _names(attributes: str) -> str:
    """An element's classes, id and role without those of STATE."""
    return STATE.sub("", " ".join(a or b or c for _, a, b, c in _NAMED.findall(attributes))) if attributes else ""


def blocks(page: str) -> list[Block]:
    """The page's text blocks outside dropped elements, in order.

    Names don't drop the page's first article element, nor what holds it;
    comments don't count as articles.
    """
    out: list[Block] = []
    parts: list[tuple[str, bool]] = []
    skipped, depth, link, articles, at = "", 0, False, 0, 0
    by_name, seen, holders = -1, False, set()  # token that began an element dropped by name; whether an article came or main ended; tokens that hold it

    def close(heading: bool = False) -> None:
        text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
        if text:
            linked = len(" ".join(html.unescape("".join(t for t, own in parts if own)).split()))
            out.append(Block(text, linked, articles > 0, heading))
        parts.clear()

    tokens, k = list(_TOKEN.finditer(page)), -1
    while (k := k + 1) < len(tokens):
        m = tokens[k]
        if not skipped and m.start() > at:
            parts.append((page[at:m.start()], link))
        at = m.end()
        if m[3] is None:
            continue
        tag, ends = m[3].lower(), bool(m[2])
        if skipped:
            if by_name >= 0 and not seen and not ends and tag in ("article", "main") and not COMMENT.search(_names(m[4])):
                holders.add(by_name)
                k, skipped, at = by_name - 1, "", tokens[by_name].start()
                continue
            if tag == skipped:
                depth += -1 if ends else 1
            elif skipped in OPEN_ENDED and tag in BLOCKS:
                depth = 0
            if depth > 0 and not (skipped in OPEN_ENDED and tag == skipped and not ends):
                continue
            skipped = ""
            if ends:
                continue
        if tag in BLOCKS:
            close(ends and tag in ("h1", "h2", "h3", "h4", "h5", "h6"))
            link = False
        elif tag == "br":
            parts.append((" ", link))
        elif tag == "a":
            link = not ends
        if not ends and tag not in VOID:
            names = _names(m[4])
            first = k in holders or tag == "article" and not seen and not COMMENT.search(names)
            always = tag in DROPPED or tag == "header" and not articles or tag not in ("html", "body", "main") and m[4] and _HIDDEN.search(m[4])
            if always or tag not in ("html", "body", "main") and not first and names and MARKED.search(names):
                if not m[4].endswith("/"):
                    skipped, depth, by_name = tag, 1, -1 if always else k
                continue
        if tag in ("article", "main"):
            articles = max(0, articles + (-1 if ends else 1))
            seen = seen or tag == "article" or ends
    if not skipped:
        parts.append((page[at:], link))
        close()
    return out


def main_text(page: str | None, least_length: int = 70, most_linked: float = 0.33, least_stop_words: float = 0.15) -> str:
    """The article's blocks joined by empty lines; "" if there are none.

    Long blocks with few links are wanted in any language. Blocks with more links
    aren't, but for sentences full of links, which stop words tell from lists:
    these stay open while under twice as much is linked. On a page with an article
    or main element, blocks outside it are decided as not wanted; inside, a single
    block of links, such as a linked heading, stays open too. There an open heading
    follows the next decided block, and other open blocks stay next to a wanted one.
    Open blocks stay if no block is wanted for certain.
    """
    found = blocks(page or "")
    has_article = any(b.inside for b in found)
    labels: list[bool | None] = []
    links = [b.inside and b.linked > most_linked * len(b.text) for b in found]
    for k, b in enumerate(found):
        words = b.text.lower().split()
        dense = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= least_stop_words * len(words)
        long = len(b.text) >= least_length
        if has_article and not b.inside:
            labels.append(False)
        elif b.linked > most_linked * len(b.text):
            prose = long and dense and b.linked <= 2 * most_linked * len(b.text)
            single = b.inside and not any(links[max(0, k - 1):k] + links[k + 1:k + 2])
            labels.append(None if single or prose else False)
        else:
            labels.append(True if long else None)
    decided = [k for k, label in enumerate(labels) if label is not None and found[k].inside == has_article] if True in labels else []
    kept, after = [], 0
    for k, b in enumerate(found):
        while after < len(decided) and decided[after] < k:
            after += 1
        label = labels[k]
        if label is None:
            near = [decided[j] for j in (after - 1, after) if 0 <= j < len(decided)]
            if b.inside:
                label = not near or (labels[near[-1]] if b.heading else any(labels[j] for j in near))
            else:
                label = max(((-abs(j - k), labels[j]) for j in near), default=(0, True))[1]
        if label:
            kept.append(b.text)
    return "\n\n".join(kept)


def extracted(page: str | Column) -> Column:
    """A column with the main text of a column of HTML; null pages give ""."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return (read(spark, folder, "pages").select("page_id", "url", extracted("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
