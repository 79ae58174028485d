"""Filing documents: business-section extraction, request preparation and outside results.

Extraction reads each document's markup with the standard library's tolerant
HTML parser inside ``mapInPandas`` (documents may hold unclosed tags or bare
'&'); selection, de-duplication and joins around it are Spark operations.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope import vocab
from ledgerscope.functions.columns import parse_amount_text, whole_json
from ledgerscope.operators.keyed import latest_by_key, small_or_shuffled, without_stored
from ledgerscope.sources.archives import UNREADABLE, member_pieces
from ledgerscope.workspace import materialize, ship_package_to_workers, spread_for_parsing


class _Complete(Exception):
    """Nothing that follows in the document can change the section."""


class SectionReader(HTMLParser):
    """Collects the text between two titles while a document streams by, and keeps nothing else.

    The start is the last matching title before the first later end title. The
    text is that of the title's following siblings, up to the end title or to
    the end of their parent. Each sibling gives one part, its text nodes
    stripped and joined by newlines, and the parts are joined by newlines, so
    an empty sibling leaves an empty line. Unclosed tags end with the element
    around them; end tags without a start are ignored. Titles count in the
    order in which they end, should one hold others.
    """

    RCDATA_CONTENT_ELEMENTS = ()  # newer parsers read titles as plain text, but these may hold tags

    def __init__(self, start_titles=vocab.SECTION_START_TITLES, end_titles=vocab.SECTION_END_TITLES):
        super().__init__(convert_charrefs=True)
        self.start_titles, self.end_titles = start_titles, end_titles
        self.complete = False
        self._open: list[str] = []
        self._data: list[str] = []
        self._titles: list[tuple[int, list[str]]] = []  # depth and text of open ones
        self._started = self._ended = False
        self._depth: int | None = None  # of the start title's parent, while that is open
        self._parts: list[list[str]] = []

    def feed(self, data: str) -> None:
        """Read on. Once the section is complete, more data changes nothing."""
        if not self.complete:
            try:
                super().feed(data)
            except _Complete:
                self.complete = True

    def section(self) -> str | None:
        """The text after all data was fed, or None without a start title or without text."""
        try:
            if not self.complete:
                self.close()
                self._end_text()
                while self._open:
                    self._end_element()
        except _Complete:
            pass
        self.complete = True
        return "\n".join("\n".join(part) for part in self._parts) or None

    def handle_starttag(self, tag, attrs):
        self._end_text()
        self._begin_part()
        self._open.append(tag)
        if tag == "title":
            self._titles.append((len(self._open), []))

    def handle_startendtag(self, tag, attrs):
        self._end_text()
        self._begin_part()

    def handle_endtag(self, tag):
        self._end_text()
        if tag in self._open:
            while self._end_element() != tag:
                pass

    def handle_data(self, data):
        self._data.append(data)

    def handle_comment(self, data):
        self._end_text()

    handle_decl = handle_pi = unknown_decl = handle_comment

    def _begin_part(self) -> None:
        if len(self._open) == self._depth:
            self._parts.append([])

    def _end_text(self) -> None:
        text = "".join(self._data)
        self._data.clear()
        if text:
            self._begin_part()
            if self._depth is not None and text.strip():
                self._parts[-1].append(text.strip())
            for _, own in self._titles:
                own.append(text)

    def _end_element(self) -> str:
        tag = self._open.pop()
        if self._titles and self._titles[-1][0] > len(self._open):
            self._end_title("".join(self._titles.pop()[1]))
        if self._depth is not None and len(self._open) < self._depth:
            self._depth = None
        if self._ended and self._depth is None:
            raise _Complete
        return tag

    def _end_title(self, text: str) -> None:
        if self._ended:
            return
        if any(t in text for t in self.start_titles):
            self._started, self._depth, self._parts = True, len(self._open), []
        elif self._started and any(t in text for t in self.end_titles):
            self._ended = True
            if len(self._open) == self._depth:
                self._parts.pop()  # the end title itself
                self._depth = None


def business_section(markup: str, start_titles=vocab.SECTION_START_TITLES, end_titles=vocab.SECTION_END_TITLES) -> str | None:
    """Text after the business-description title up to the financial-matters title (see :class:`SectionReader`)."""
    reader = SectionReader(start_titles, end_titles)
    reader.feed(markup)
    return reader.section()


#: Encodings of filing documents, in the order in which they are tried.
_ENCODINGS = (("utf-8", "strict"), ("cp949", "strict"), ("utf-8", "replace"))


def _section_of(payload: bytes, member: str) -> str | None:
    """The section of one member of an archive, which is decompressed piece by piece."""
    for encoding, errors in _ENCODINGS:
        decoder, reader = codecs.getincrementaldecoder(encoding)(errors), SectionReader()
        try:
            for piece in member_pieces(payload, member):
                # What follows the section is only decompressed, to know that the member is whole.
                if not reader.complete:
                    reader.feed(decoder.decode(piece))
            if not reader.complete:
                reader.feed(decoder.decode(b"", final=True))
            return reader.section()
        except UnicodeDecodeError:
            continue


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for rcept_no, fetched_at, payload in zip(pdf["rcept_no"], pdf["fetched_at"], pdf["payload"]):
            try:
                rows.append((rcept_no, fetched_at, _section_of(payload, f"{rcept_no}.xml")))
            except UNREADABLE:
                continue
        yield pd.DataFrame(rows, columns=["rcept_no", "fetched_at", "business_content_txt"])


def extract_sections(archives: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """Business-description text per filing not yet holding a section; no text gives no row.

    The text comes from the main document (member '<rcept_no>.xml') of the
    filing's latest download that has a readable one. Archives of filings in
    ``done`` are not opened, and of the others only that member is. Texts are
    written where they are read; only receipt numbers and times are shuffled to
    find repeated downloads, whose older texts are then left out.
    """
    spark = archives.sparkSession
    ship_package_to_workers(spark)
    rows = archives.select("rcept_no", "fetched_at", "payload").filter(F.col("rcept_no").isNotNull())
    if done is not None:
        rows = without_stored(rows, done, ["rcept_no"])
    kind = "rcept_no string, fetched_at timestamp, business_content_txt string"
    read = spread_for_parsing(rows).mapInPandas(_read_batches, kind).withColumn("_row", F.monotonically_increasing_id())
    read = materialize(read, "section_texts")
    order = F.struct("fetched_at", "_digest", "_row")
    keys = read.select("rcept_no", "fetched_at", F.xxhash64("business_content_txt").alias("_digest"), "_row")
    latest = keys.groupBy("rcept_no").agg(F.max_by("_row", order).alias("_latest"), F.count("*").alias("_downloads"))
    repeated = keys.join(latest.filter("_downloads > 1"), "rcept_no").filter("_row <> _latest").select("_row")
    found = read.join(small_or_shuffled(materialize(repeated, "older_downloads")), "_row", "left_anti")
    return found.filter("business_content_txt is not null").select("rcept_no", "business_content_txt")


def _keyword_offset(text: str = "business_content_txt", keywords=vocab.BACKLOG_KEYWORDS):
    hits = [F.when(F.instr(F.col(text), k) > 0, F.instr(F.col(text), k)) for k in keywords]
    return F.least(*hits) - F.lit(1)


def mentions_backlog(text: str = "business_content_txt"):
    cond = None
    for k in vocab.BACKLOG_KEYWORDS:
        c = F.col(text).contains(k)
        cond = c if cond is None else (cond | c)
    return cond


def section_stats(sections: DataFrame) -> DataFrame:
    """Per section its length in characters and the backlog keywords it holds."""
    text = F.col("business_content_txt")
    keywords = F.filter(F.lit(vocab.BACKLOG_KEYWORDS), lambda k: text.contains(k))
    return sections.select("rcept_no", F.length(text).alias("text_length"), keywords.alias("keywords"))


def keyword_context(docs: DataFrame, before: int = 500, length: int = 4000, fallback: int = 3000) -> DataFrame:
    """A window of ``length`` characters starting ``before`` characters ahead of the first keyword."""
    p = _keyword_offset()
    start = F.when(p.isNotNull(), F.greatest(p - F.lit(before), F.lit(0))).otherwise(F.lit(0))
    with_start = docs.withColumn("start", start.cast("int"))
    ctx = F.when(
        p.isNotNull(), F.expr(f"substring(business_content_txt, start + 1, {length})")
    ).otherwise(F.substring("business_content_txt", 1, fallback))
    return with_start.select("rcept_no", "start", ctx.alias("context"))


def section_changes(sections: DataFrame, filings: DataFrame) -> DataFrame:
    """What each section says anew, and no longer, against the company's previous filing that has one.

    Lines are stripped, and repeated or empty ones don't count.
    """
    lines = F.transform(F.split("business_content_txt", r"\R"), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+\z", ""))
    dated = filings.filter(F.col("corp_code").isNotNull()).select("rcept_no", "corp_code", "rcept_dt")
    rows = sections.join(dated, "rcept_no").select(
        "rcept_no", "corp_code", "rcept_dt", F.array_distinct(F.filter(lines, lambda x: x != "")).alias("lines")
    )
    before = F.lag(F.struct("rcept_no", "lines")).over(Window.partitionBy("corp_code").orderBy("rcept_dt", "rcept_no"))
    return rows.withColumn("before", before).filter("before is not null").select(
        "rcept_no", "corp_code", F.col("before.rcept_no").alias("previous_rcept_no"),
        F.array_except("lines", "before.lines").alias("added_lines"), F.array_except("before.lines", "lines").alias("removed_lines"),
        F.size(F.array_intersect("lines", "before.lines")).alias("kept_lines"),
    )


SUMMARY_FIELDS = ["business_summary", "product_mix", "investment_point", "risk_factor"]


def _summary(text: Column) -> Column:
    kinds = dict.fromkeys(SUMMARY_FIELDS, "string") | {"product_mix": "array<struct<product:string,ratio:string>>"}
    return whole_json(text, ",".join(f"{name}:{kind}" for name, kind in kinds.items()))


def load_summaries(results: DataFrame) -> DataFrame:
    """Latest analyst summary per filing, flagged when it is a JSON object with all four fields."""
    latest = latest_by_key(results.select("rcept_no", "summary_json", "produced_at"), ["rcept_no"],
                           ["produced_at", "summary_json"])
    keys = F.json_object_keys("summary_json")
    v = _summary(F.col("summary_json"))
    is_object = v.isNotNull() & (F.schema_of_variant(v).startswith("OBJECT"))
    has_all = F.lit(True)
    for f in SUMMARY_FIELDS:
        has_all = has_all & F.array_contains(keys, f)
    parsed = F.coalesce(is_object & has_all, F.lit(False))
    return latest.select("rcept_no", "summary_json", parsed.alias("parsed"), F.col("produced_at").alias("updated_at"))


def load_backlog(results: DataFrame) -> DataFrame:
    """Latest order-backlog amounts per company and year (numbers or numeric text)."""
    latest = latest_by_key(
        results.select("corp_code", "bsns_year", "rcept_no", "result_json", "produced_at"),
        ["corp_code", "bsns_year"],
        ["produced_at", "rcept_no"],
    )
    v = whole_json(F.col("result_json"), "total:string,completed:string,backlog:string")

    def field(name: str):
        return parse_amount_text(F.try_variant_get(v, f"$.{name}", "string"))

    return latest.select(
        "corp_code", "bsns_year", "rcept_no",
        field("total").alias("total_order_amt"),
        field("completed").alias("completed_amt"),
        field("backlog").alias("backlog_amt"),
        F.col("produced_at").alias("updated_at"),
    )


def product_mix(results: DataFrame) -> DataFrame:
    """Each filing's latest summary expanded into product shares (ratio / filing total)."""
    latest = latest_by_key(results.select("rcept_no", "summary_json", "produced_at"), ["rcept_no"],
                           ["produced_at", "summary_json"])
    v = _summary(F.col("summary_json"))
    items = F.try_variant_get(v, "$.product_mix", "array<variant>")
    objects = latest.filter(F.schema_of_variant(v).startswith("OBJECT"))
    exploded = objects.select("rcept_no", F.posexplode(items).alias("pos", "_item"))
    raw = F.try_variant_get(F.col("_item"), "$.ratio", "string")
    text = F.trim(F.regexp_replace(raw, "%", ""))
    # A comma is no part of a number here: "1,5" is one and a half in some countries and an error in others.
    ratio = F.when(raw.isNull(), F.lit(0.0)).when(~text.contains(","), parse_amount_text(text))
    rows = exploded.select(
        "rcept_no",
        F.col("pos").cast("int"),
        F.try_variant_get(F.col("_item"), "$.product", "string").alias("product"),
        ratio.alias("ratio"),
    ).filter(F.col("ratio").isNotNull())
    totals = rows.groupBy("rcept_no").agg(F.sum("ratio").alias("_total"))
    return rows.join(totals, "rcept_no").select(
        "rcept_no", "pos", "product", "ratio",
        F.when(F.col("_total") != 0, F.col("ratio") / F.col("_total")).alias("share"),
    )
