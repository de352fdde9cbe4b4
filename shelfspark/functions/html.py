"""Breadcrumb extraction from stored bookseller pages.

A bookseller page carries its category path as a ``<ul>`` whose class list
contains the word ``path``. The list can hold nested elements, entities and
comments, so it is read with the standard library's HTML tokenizer in an
Arrow-batched pandas UDF. The UDF only sees pages that pass a cheap JVM-side
pre-filter (``has_path_list_candidate``), so throttle and empty pages never
leave the JVM.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Links to subject pages inside a breadcrumb start with this path.
SUBJECT_HREF_PREFIX = "/search/books/subject/"

BREADCRUMB_TYPE = T.StructType([
    T.StructField("has_list", T.BooleanType()),
    T.StructField("nodes", T.ArrayType(T.StringType())),
    T.StructField("subjects", T.ArrayType(T.StringType())),
    T.StructField("subject_ids", T.ArrayType(T.LongType())),
])


class _ListClosed(Exception):
    """The breadcrumb has been read; the rest of the page need not be."""


class _BreadcrumbParser(HTMLParser):
    """Collects the text nodes and subject links of the first path list."""

    def __init__(self, list_class: str, href_prefix: str):
        super().__init__(convert_charrefs=True)
        self.list_class = list_class
        self.href_prefix = href_prefix
        self.state = "before"          # before -> inside -> done
        self.depth = 0                 # open <ul> elements inside the list
        self.nodes: list[str] = []
        self.subjects: list[str] = []
        self.subject_ids: list[int | None] = []
        self.link_text: list[str] | None = None
        self.text: list[str] = []      # parts of the text node being read

    def _end_text(self):
        """Markup ends a text node; the tokenizer may have split it before, as at a bare ``<``."""
        if self.text:
            node = "".join(self.text)
            self.text = []
            self.nodes.append(node)
            if self.link_text is not None:
                self.link_text.append(node)

    def handle_comment(self, data):
        self._end_text()

    def handle_decl(self, decl):
        self._end_text()

    def handle_starttag(self, tag, attrs):
        self._end_text()
        if self.state == "before":
            if tag == "ul":
                classes = (dict(attrs).get("class") or "").split()
                if self.list_class in classes:
                    self.state = "inside"
                    self.depth = 1
            return
        if self.state != "inside":
            return
        if tag == "ul":
            self.depth += 1
        elif tag == "a":
            href = dict(attrs).get("href") or ""
            if href.startswith(self.href_prefix):
                rest = href[len(self.href_prefix):]
                self.subject_ids.append(int(rest) if rest.isascii() and rest.isdigit() else None)
                self.link_text = []

    def handle_endtag(self, tag):
        self._end_text()
        if self.state != "inside":
            return
        if tag == "ul":
            self.depth -= 1
            if self.depth == 0:
                self._close_link()
                self.state = "done"
                raise _ListClosed
        elif tag == "a":
            self._close_link()

    def _close_link(self):
        if self.link_text is not None:
            self.subjects.append("".join(self.link_text))
            self.link_text = None

    def handle_data(self, data):
        if self.state == "inside":
            self.text.append(data)


def parse_breadcrumb(html: str | None, list_class: str = "path",
                     href_prefix: str = SUBJECT_HREF_PREFIX) -> dict:
    """Text nodes and subject links of the first ``<ul>`` of class ``list_class``."""
    if html is None:
        return {"has_list": False, "nodes": None, "subjects": None, "subject_ids": None}
    parser = _BreadcrumbParser(list_class, href_prefix)
    try:
        parser.feed(html)
        parser.close()
        parser._end_text()
    except _ListClosed:
        pass
    if parser.state == "before":
        return {"has_list": False, "nodes": None, "subjects": None, "subject_ids": None}
    parser._close_link()
    return {"has_list": True, "nodes": parser.nodes, "subjects": parser.subjects,
            "subject_ids": parser.subject_ids}


def breadcrumb_udf(list_class: str = "path", href_prefix: str = SUBJECT_HREF_PREFIX):
    """A pandas UDF mapping an HTML column to ``BREADCRUMB_TYPE``."""

    @F.pandas_udf(BREADCRUMB_TYPE)
    def _parse(html: pd.Series) -> pd.DataFrame:
        rows = [parse_breadcrumb(h, list_class, href_prefix) for h in html]
        return pd.DataFrame(rows, columns=["has_list", "nodes", "subjects", "subject_ids"])

    return _parse


def has_path_list_candidate(html: str | Column, list_class: str = "path") -> Column:
    """Cheap necessary condition for a ``<ul>`` of the given class."""
    html = F.col(html) if isinstance(html, str) else html
    lowered = F.lower(html)
    return lowered.contains("<ul") & html.contains(list_class)
