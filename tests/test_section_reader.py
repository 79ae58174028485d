"""The streaming section reader against a search in the whole tree. All markup is made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import random
import zipfile
from html.parser import HTMLParser

from ledgerscope.operators import documents
from ledgerscope.operators.documents import SectionReader, business_section
from ledgerscope.tables import SCHEMAS

START, END = "II. 사업의 내용", "III. 재무에 관한 사항"


class Tree(HTMLParser):
    """The whole document as nested lists: tag, parent, children."""

    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = [None, None, []]
        self.titles = []
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        self.at = self.at[2][-1]
        if tag == "title":
            self.titles.append(self.at)

    def handle_startendtag(self, tag, attrs):
        self.in_text = False
        self.at[2].append([tag, self.at, []])

    def handle_endtag(self, tag):
        self.in_text = False
        node = self.at
        while node and node[0] != tag:
            node = node[1]
        self.at = node[1] if node else self.at

    def handle_comment(self, data):
        self.in_text = False

    handle_pi = handle_comment

    def handle_data(self, data):
        if self.in_text:
            self.at[2][-1] += data
        else:
            self.at[2].append(data)
        self.in_text = True


def texts(node):
    return [node] if isinstance(node, str) else [t for child in node[2] for t in texts(child)]


def from_tree(markup):
    tree = Tree()
    tree.feed(markup)
    tree.close()
    start = end = None
    for title in tree.titles:
        text = "".join(texts(title))
        if START in text:
            start = title
        elif start and END in text:
            end = title
            break
    if not start:
        return None
    siblings, parts = start[1][2], []
    for sibling in siblings[next(i for i, s in enumerate(siblings) if s is start) + 1 :]:
        if sibling is end:
            break
        parts.append("\n".join(t.strip() for t in texts(sibling) if t.strip()))
    return "\n".join(parts) or None


def made_up_markup(r):
    pieces = ["<S>", "</S>", "<P>", "</P>", "<BR/>", " \n", "text & more", "a &amp; b", " < ", "</X>", "<TITLE>other</TITLE>",
              f"<TITLE>{START}</TITLE>", f"<TITLE>1<B>{START}</B></TITLE>", f"<TITLE> {END} </TITLE>"]
    odd = ["</TITLE>", "<TITLE/>", "<!-- note -->", "<TITLE></TITLE>", "&", "<?x?>"]
    return "".join(r.choice(odd if r.random() < 0.1 else pieces) for _ in range(r.randrange(4, 30)))


def test_streamed_sections_equal_those_of_the_tree():
    r = random.Random(1)
    found = 0
    for _ in range(20_000):
        markup = made_up_markup(r)
        want = from_tree(markup)
        assert business_section(markup) == want, markup
        found += want is not None
        reader, at = SectionReader(), 0
        while at < len(markup):
            step = r.randrange(1, 9)
            reader.feed(markup[at : at + step])
            at += step
        assert reader.section() == want, markup
    assert found > 3000


def test_an_unclosed_title_ends_with_its_parent():
    assert business_section(f"<D><S><TITLE>{START}<P>lost</P></S><P>b</P><TITLE>{END}</TITLE></D>") is None
    assert business_section(f"<D><TITLE>I. <TITLE>{START}</TITLE><P>a</P><TITLE>{END}</TITLE></D>") == "a"


def test_nothing_is_kept_after_the_end_title():
    reader = SectionReader()
    reader.feed(f"<D><TITLE>{START}</TITLE><P>text</P><TITLE>{END}</TITLE>")
    assert reader.complete
    reader.feed("<P>" + "x" * 100_000)
    assert not reader.rawdata.endswith("x") and reader.section() == "text"


def _zip(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return out.getvalue()


def test_only_the_latest_readable_main_documents_are_read(spark, monkeypatch):
    doc = lambda text: f"<D><TITLE>{START}</TITLE><P>{text}</P><TITLE>{END}</TITLE></D>"
    day = lambda n: dt.datetime(2026, 1, n)
    other = _zip({"x.xml": "A" * 50, "1.xml": doc("second")})
    at = other.index(b"x.xml") + 5
    rows = [
        ("1", _zip({"1.xml": doc("first")}), day(1)),
        ("1", other[:at] + b"\xff" * 3 + other[at + 3 :], day(2)),  # another member is damaged
        ("1", _zip({"1.xml": doc("third")})[:-30], day(3)),
        ("2", _zip({"2.xml": doc("수주").encode("cp949")}), day(1)), ("2", _zip({"2.xml": doc("수주").encode("cp949")}), day(1)),
        ("3", _zip({"3.xml": doc("old")}), day(1)), ("3", _zip({"3.xml": "<D>no section</D>"}), day(2)),
        ("4", _zip({"4.xml": doc("done before")}), day(1)), ("5", None, day(1)), ("6", _zip({"7.xml": doc("not its own")}), day(1)),
    ]
    landed = spark.createDataFrame([(n, 200, "application/zip", p, t) for n, p, t in rows], SCHEMAS["doc_archives"])
    done = spark.createDataFrame([("4",), ("9",)], "rcept_no string")
    found = documents.extract_sections(landed, done)
    assert sorted(tuple(r) for r in found.collect()) == [("1", "second"), ("2", "수주")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange" in line]
    assert moved and not any("hashpartitioning" in line or "business_content_txt" in line for line in moved)
