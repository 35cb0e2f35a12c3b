"""Extracting listing cards from stored search-result pages.

Parsing nested HTML with entities is not expressible with Spark's string
functions, so each page goes through a small stdlib ``html.parser`` helper
inside ``mapInArrow`` (Arrow batches, one pass per partition).  Everything
around it (the fetch date, splitting good cards from quarantined ones, the
union with other sources) stays in Spark.

A card is an ``<a>`` whose class list holds the exact token ``carListing``;
look-alike classes such as ``carListingBanner`` do not count.  Links cannot
nest, so a card that is never closed ends where the next one begins.  A card that
lacks a required element, or whose element text does not have the expected
shape, is quarantined with the first failing field instead of aborting the
page.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.functions.columns import utc_date

# Card class token and the (tag, class) of each field inside a card.
CARD_CLASS = "carListing"
FIELD_SELECTORS = {
    "price": ("span", "carListingPrice--advertisedPrice"),
    "mileage": ("span", "carListing--mileage"),
    "title": ("h3", "carListing--title"),
    "model": ("strong", "mmv"),
    "variant": ("span", "variant"),
    "location": ("div", "carListing--location"),
}
# Required elements, in the order a missing one is reported.
REQUIRED_FIELDS = ["title", "model", "variant", "mileage", "location"]
# Elements without a closing tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

PAGES_AT_ONCE = 64

_DIGITS = re.compile(r"\d+")

# The parser runs in Python workers; shipping this module's code with the task
# means executors need nothing but pyarrow and the standard library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CARD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("card_no", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("odometer", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("car_model", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("suburb", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("missing", T.StringType()),
    ]
)


class _CardCollector(HTMLParser):
    """Collects, per card, the text of the first element matching each field selector."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cards: list[dict[str, str]] = []
        self._stack: list[str] = []
        self._card_depth: int | None = None
        self._open: dict[str, int] = {}
        self._texts: dict[str, list[str]] = {}

    def handle_starttag(self, tag, attrs):
        classes = set()
        for name, value in attrs:
            if name == "class" and value:
                classes.update(value.split())
        if tag in VOID_TAGS:
            return
        starts_card = tag == "a" and CARD_CLASS in classes
        if starts_card and self._card_depth is not None:
            del self._stack[self._card_depth - 1:]
            self._finish_card()
        self._stack.append(tag)
        depth = len(self._stack)
        if self._card_depth is None:
            if starts_card:
                self._card_depth = depth
            return
        for field, (want_tag, want_class) in FIELD_SELECTORS.items():
            if tag == want_tag and want_class in classes and field not in self._texts:
                self._texts[field] = []
                self._open[field] = depth

    def handle_startendtag(self, tag, attrs):
        if tag not in VOID_TAGS:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in VOID_TAGS or tag not in self._stack:
            return
        while self._stack:
            depth = len(self._stack)
            closed = self._stack.pop()
            for field, open_depth in list(self._open.items()):
                if open_depth == depth:
                    del self._open[field]
            if depth == self._card_depth:
                self._finish_card()
            if closed == tag:
                break

    def handle_data(self, data):
        for field in self._open:
            self._texts[field].append(data)

    def close(self):
        super().close()
        if self._card_depth is not None:
            self._finish_card()

    def _finish_card(self):
        self.cards.append({k: "".join(v) for k, v in self._texts.items()})
        self._card_depth = None
        self._open, self._texts = {}, {}


def parse_card(texts: dict[str, str]) -> tuple[dict, str | None]:
    """Turn one card's element texts into raw listing fields, or name the first bad field."""
    for field in REQUIRED_FIELDS:
        if field not in texts:
            return {}, field
    digits = _DIGITS.search(texts["title"])
    if digits is None:
        return {}, "title"
    model_parts = texts["model"].split(" ", 1)
    if len(model_parts) < 2:
        return {}, "model"
    location = texts["location"]
    if ", " not in location:
        return {}, "location"
    suburb, rest = location.split(", ", 1)
    state_tokens = rest.split()
    if not state_tokens:
        return {}, "location"
    return {
        "price": texts.get("price"),
        "odometer": texts["mileage"],
        "year": digits.group(0),
        "car_model": model_parts[1],
        "type": texts["variant"],
        "suburb": suburb,
        "state": state_tokens[0],
    }, None


def extract_cards(html: str) -> list[tuple[dict, str | None]]:
    """Parse one page into (fields, missing) per card, in page order."""
    collector = _CardCollector()
    collector.feed(html or "")
    collector.close()
    return [parse_card(texts) for texts in collector.cards]


def _extract_batches(batches):
    """Cards of ``PAGES_AT_ONCE`` pages at a time, so that a worker never holds those of a whole batch."""
    columns = [f.name for f in CARD_SCHEMA.fields]
    types = [pa.int64(), pa.int32(), *[pa.string()] * (len(columns) - 2)]
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            rows = [
                {**fields, "page_id": page["page_id"], "card_no": card_no, "date": page["date"], "missing": missing}
                for page in batch.slice(at, PAGES_AT_ONCE).to_pylist()
                for card_no, (fields, missing) in enumerate(extract_cards(page["html"]), start=1)
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(columns, types))))


def page_cards(pages: DataFrame) -> DataFrame:
    """Every card of every page, with ``missing`` naming the first bad field (NULL when the card is good).

    The scrape date is the UTC date of ``fetched_at``.
    """
    prepared = pages.select(
        "page_id", F.date_format(utc_date("fetched_at"), "yyyy-MM-dd").alias("date"), "html"
    )
    return prepared.mapInArrow(_extract_batches, CARD_SCHEMA)


def extract_page_cards(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raw listing rows, quarantined cards) from stored result pages."""
    return split_cards(page_cards(pages))


def split_cards(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raw listing rows, quarantined cards) from parsed cards."""
    good = cards.filter(F.col("missing").isNull()).drop("missing")
    bad = cards.filter(F.col("missing").isNotNull()).select("page_id", "card_no", "date", F.col("missing").alias("reason"))
    return good, bad
