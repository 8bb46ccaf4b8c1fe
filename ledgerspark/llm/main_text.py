"""Extract the main text of web pages.

Markup decides where it can: an ``article`` or ``main`` element holds the main
text, and menus, forms, notices and the like inside it are left out by their
tags and class names. A page without such an element has only the other pages
of its host to be told from: all runs of words that a second page of the host
has too, beside another text of its own, are its template. They are found by sorting the suffixes of the pages'
word streams; suffixes that agree in their first words lie together.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is never main text.
LEFT_OUT = frozenset("aside button dialog footer form head menu nav select".split())
#: Elements inside a line whose content isn't shown as text.
UNSEEN = frozenset("object svg template".split())
#: Elements whose content isn't markup or isn't shown; only their own closing tag ends them.
RAW = frozenset("iframe noscript script style textarea title".split())
#: A comment, a declaration, or a tag with its name and attributes; as in browsers, one that isn't closed takes all that follows.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+"[^"]*+(?:"|\Z)|=\s*+'[^']*+(?:'|\Z)|=)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
                  re.DOTALL)
_NAMED = re.compile(r"""(?:^|[\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Class names, ids and roles of what isn't main text, as whole words between hyphens, underscores or spaces.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|"
    r"disclaimer|footer|masthead|menu|nav|navbar|navigation|newsletter|notices?|popup|promos?|promoted|promotions?|related|share|"
    r"sharing|sidebar|signup|social|sponsors?|sponsored|subscribe|widget)(?:$|[\s_-])", re.IGNORECASE)
#: A heading's names say what its section is about, not what it is for.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MAIN = r"(?i)<(article|main)[\s>/]"
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: So many words that a second page of the host has too are taken for its template.
TEMPLATE_WORDS = 8


def _first_ended(open_tags: list[tuple[str, bool, bool]], opened: Counter, name: str, closing: bool) -> int:
    """The place of the first open element that a tag ends; their number if it ends none.

    A closing tag inside a block doesn't end what was opened around it, unless
    it is a block's own. A paragraph also ends where a block begins, and a list
    item where the next one does.
    """
    first = len(open_tags)
    if not (opened[name] if closing else name in BLOCKS and (opened["p"] or name == "li" and opened["li"])):
        return first
    for place in range(len(open_tags) - 1, -1, -1):
        own = open_tags[place][0]
        if closing and own == name:
            return place
        if not closing and (own == "p" or own == name == "li"):
            first = place
        elif own in BLOCKS or own in LEFT_OUT:
            if not closing or name not in BLOCKS and name not in LEFT_OUT:
                break
    return first


def blocks(page: str, main_only: bool) -> list[str]:
    """The page's blocks of text in order, white space made single, references decoded, furniture left out."""
    out: list[str] = []
    own: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []  # name, inside furniture, inside the main element
    opened: Counter = Counter()  # how many of each name
    left_out, inside, at = False, not main_only, 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(own)).split())
        if text:
            out.append(text)
        own.clear()

    while tag := _TAG.search(page, at):
        if inside and not left_out:
            own.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in RAW and not tag[1]:
            end_tag = re.compile(rf"</{name}(?=[\s/>]|\Z)", re.IGNORECASE).search(page, at)
            at = end_tag.start() if end_tag else len(page)
            own.append(" ")
            continue
        if name in BLOCKS or name in LEFT_OUT:
            close_block()
        elif name == "br":
            own.append(" ")
        if not name or name in _VOID:
            continue
        end = _first_ended(open_tags, opened, name, bool(tag[1]))
        if end < len(open_tags):
            opened.subtract(own_name for own_name, *_ in open_tags[end:])
            del open_tags[end:]
            left_out, inside = open_tags[-1][1:] if open_tags else (False, not main_only)
        if tag[1]:
            continue
        if not tag[3].endswith("/"):
            names = " ".join(a or b or c for _, a, b, c in _NAMED.findall(tag[3])) if tag[3] and name not in HEADINGS else ""
            is_main = name in ("article", "main")
            left_out = left_out or name in LEFT_OUT or name in UNSEEN or name == "header" and not inside or bool(
                names and not is_main and _FURNITURE.search(names))
            inside = inside or is_main
            open_tags.append((name, left_out, inside))
            opened[name] += 1
    if inside and not left_out:
        own.append(page[at:])
    close_block()
    return out


def _by_markup(pages: DataFrame) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n\n".join(blocks(page or "", True)) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.mapInArrow(extract, "page_id long, url string, text string")


def _by_host(pages: DataFrame, length: int) -> DataFrame:
    """Blocks of the pages without the runs of words that two pages of a host have beside different texts of their own."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(page or "", False) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.string()))],
                                             ["page_id", "url", "blocks"])

    cut_pages = (pages.mapInArrow(cut, "page_id long, url string, blocks array<string>")
                 .withColumn("page", F.xxhash64("blocks"))
                 .withColumn("host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/:?#]*)", 1))))
    # Copies of a page count once.
    words = (cut_pages.select("host", "page", "blocks").dropDuplicates(["host", "page"])
             .select("host", "page", F.posexplode("blocks").alias("block", "text")).withColumn("words", F.split("text", " ")))
    # A suffix of a block stands for its first words; a shorter block has one suffix, itself.
    last = F.greatest(F.size("words") - length, F.lit(0))
    suffixes = (words.select("host", "page", "block", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
                .select("host", "page", "block", "at", F.xxhash64(F.slice("words", F.col("at") + 1, length)).alias("head")))

    def without(shared: DataFrame) -> DataFrame:
        """Per page the text that these runs leave; pages without any don't occur."""
        template = (suffixes.join(shared, ["host", "head"]).groupBy("host", "page", "block")
                    .agg(F.sort_array(F.collect_set("at")).alias("template")))
        covered = F.exists("template", lambda at: (at <= F.col("i")) & (F.col("i") < at + length))
        left = (words.join(template, ["host", "page", "block"], "left")
                .select("host", "page", "block", F.posexplode("words").alias("i", "word"), "template")
                .where(F.col("template").isNull() | ~covered)
                .groupBy("host", "page", "block").agg(F.sort_array(F.collect_list(F.struct("i", "word"))).alias("kept"))
                .groupBy("host", "page").agg(F.sort_array(F.collect_list(F.struct("block", "kept"))).alias("kept")))
        text = F.array_join(F.transform("kept", lambda b: F.array_join(F.transform(b["kept"], lambda w: w["word"]), " ")), "\n\n")
        return left.select("host", "page", text.alias("text"))

    def on_two(rows: DataFrame, by: str) -> DataFrame:
        """Runs that occur with two values of a column."""
        return rows.groupBy("host", "head").agg(F.min(by).alias("a"), F.max(by).alias("b")).where("a != b").select("host", "head")

    # Two views of one article have it in common too, but at most one of them has a text besides what they share.
    own = without(on_two(suffixes, "page")).select("host", "page", F.xxhash64("text").alias("own"))
    texts = without(on_two(suffixes.join(own, ["host", "page"]), "own"))
    return cut_pages.join(texts, ["host", "page"], "left").select("page_id", "url", F.coalesce("text", F.lit("")).alias("text"))


def main_text(pages: DataFrame, template_words: int = TEMPLATE_WORDS) -> DataFrame:
    """Per row of ``pages``: page_id, url, text and its number of characters.

    Blocks are joined by an empty line. A null or empty page, or one without
    main text, has an empty text. Copies of a page, and views of it that add
    nothing of their own, are no template of one another. Other columns are
    left aside.
    """
    rows = pages.select("page_id", "url", "html")
    marked = F.coalesce(F.col("html").rlike(_MAIN), F.lit(False))
    return (_by_markup(rows.where(marked)).union(_by_host(rows.where(~marked), template_words))
            .withColumn("n_chars", F.char_length("text").cast("long")))
