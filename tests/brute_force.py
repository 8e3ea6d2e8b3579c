"""Brute-force reference parsers for the order feed and price pages, using the standard library."""

import json
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tests.comparing import DuckDBOracle, read_rows
from tests.odd_rows import create_arrow_table
from tillhouse.jobs.shop import DEFAULT_RUN
from tillhouse.schemas import DATABASE_EXTRACTS, ORDER_SCHEMA
from tillhouse.storage.warehouse import JobRun


@dataclass
class JsonNumber:
    """A JSON number that preserves its source text."""

    text: str

    @property
    def is_integer(self) -> bool:
        return re.fullmatch(r"-?\d+", self.text) is not None


def parse_json_object(body: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            body or "",
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def collect_feed_records(responses: list[dict]) -> list[dict]:
    """Collect each pull's records in page order, stopping once ``has_next`` is not true."""
    valid_pages = {}
    for response in sorted(responses, key=lambda r: r["response_id"]):
        page = parse_json_object(response["body"])
        if response["http_status"] == 200 and page is not None:
            valid_pages.setdefault((response["pull_id"], response["page_no"]), page)
    records, completed_pulls = [], set()
    for (pull_id, _), page in sorted(valid_pages.items()):
        if pull_id not in completed_pulls and isinstance(page.get("data"), list):
            records += [record for record in page["data"] if isinstance(record, dict)]
        if page.get("has_next") is not True:
            completed_pulls.add(pull_id)
    return records


def parse_feed_orders(responses: list[dict]) -> list[dict]:
    def cast_value(value: object, data_type: str) -> object:
        if not isinstance(value, JsonNumber):
            return value if data_type == "string" and isinstance(value, str) else None
        if data_type == "string":
            return value.text
        fits_int64 = value.is_integer and -(2**63) <= int(value.text) < 2**63
        return int(value.text) if fits_int64 else None

    records = collect_feed_records(responses)
    return [
        {
            name: cast_value(record.get(name), data_type)
            for name, data_type in ORDER_SCHEMA.items()
        }
        for record in records
    ]


@dataclass
class Node:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def elements(self, *tags: str) -> list["Node"]:
        return [
            n
            for n in self.walk()
            if isinstance(n, Node) and (not tags or n.tag in tags)
        ]

    def text(self, separator: str = " ") -> str:
        return separator.join(
            n.strip() for n in self.walk() if isinstance(n, str) and n.strip()
        )


class TreeBuilder(HTMLParser):
    VOID = {"br", "img", "meta", "hr", "input", "link"}

    def __init__(self, html: str | None):
        super().__init__()
        self.path = [Node("")]
        self.in_text = False
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs})
        self.path[-1].children.append(node)
        self.path += [] if tag in self.VOID else [node]
        self.in_text = False

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        self.path = self.path[: depths[-1]] if depths else self.path
        self.in_text = False

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        parent = self.path[-1]
        if parent.tag not in ("script", "style"):
            parent.children.append(
                parent.children.pop() + data if self.in_text else data
            )
            self.in_text = True


def parse_html(html: str | None) -> Node:
    return TreeBuilder(html).path[0]


def find_prices(text: str) -> list[str]:
    return [
        match[0]
        for match in re.finditer(r"[0-9]{1,3}([.,][0-9]{3})*[.,][0-9]{2}", text)
    ]


def first_price(text: str) -> float | None:
    price_text = next(iter(find_prices(text)), "")
    if "," in price_text:
        price_text = price_text.translate({ord("."): None, ord(","): "."})
    return float(price_text) if price_text.count(".") == 1 else None


def stock(text: str) -> str | None:
    if re.search("indispon|esgotad|sem estoque", text.lower()):
        return "indisponivel"
    return "em_estoque" if re.search("em estoque|dispon", text.lower()) else None


def _build_offer(name: str, store: str | None, category: str | None, text: str) -> dict:
    values = (name, store, category, first_price(text), stock(text))
    return dict(
        zip(("product_name", "store", "category", "price", "stock_status"), values)
    )


def _build_element_offer(node: Node, name: str) -> dict:
    categories = [
        n.text("")
        for n in node.elements()
        if "cat" in n.attributes.get("class", "").lower()
    ]
    return _build_offer(
        name,
        node.attributes.get("data-store"),
        (categories or [""])[0] or None,
        node.text(),
    )


def extract_offers_by_strategy(html: str | None) -> dict[str, list[dict]]:
    """Return a page's offers keyed by extraction strategy, in priority order."""
    root = parse_html(html)
    product_nodes = [
        (n, n.attributes.get("data-product", "").strip()) for n in root.elements()
    ]
    rows = [
        [cell.text() for cell in row.elements("td", "th")]
        for table in root.elements("table")
        for row in table.elements("tr")
    ]
    card_offers = []
    for node in root.elements("div", "li", "article"):
        headings = [
            n.text("") for n in node.elements("h1", "h2", "h3", "h4", "span", "strong")
        ]
        titles = [
            node.attributes.get("title"),
            node.attributes.get("data-product"),
            *headings[:1],
        ]
        if any(titles) and len(find_prices(node.text())) == 1:
            card_offers.append(_build_element_offer(node, next(filter(None, titles))))
    table_offers = [
        _build_offer(*(cells + [None] * 3)[:3], " ".join(cells)) for cells in rows
    ]
    return {
        "attributes": [
            _build_element_offer(node, name) for node, name in product_nodes if name
        ],
        "tables": [offer for offer in table_offers if offer["price"] is not None],
        "cards": [offer for offer in card_offers if offer["price"] is not None],
    }


def extract_first_matching_offers(html: str | None) -> tuple[str | None, list[dict]]:
    return next(
        (
            (strategy, offers)
            for strategy, offers in extract_offers_by_strategy(html).items()
            if offers
        ),
        (None, []),
    )


def expected_load(data_dir: str, table: str, run: JobRun = DEFAULT_RUN) -> list[dict]:
    """Return the expected rows of a raw table's daily load."""
    if table == "raw_orders":
        rows = parse_feed_orders(read_rows(data_dir, "order_feed_pages"))
    elif table == "raw_competitor_prices":
        pages = read_rows(data_dir, "price_pages")
        rows = [
            offer
            for page in pages
            for offer in extract_first_matching_offers(page["html"])[1]
        ]
    else:
        rows = read_rows(data_dir, DATABASE_EXTRACTS[table])
    return [row | {"ingestion_date": run.date, "run_id": run.id} for row in rows]


def expected_raw_table(
    data_dir: str, table: str, run: JobRun = DEFAULT_RUN
) -> list[dict]:
    """Return the expected raw table after the daily load overwrites its ingestion date."""
    retained_rows = [
        row for row in read_rows(data_dir, table) if row["ingestion_date"] != run.date
    ]
    return retained_rows + expected_load(data_dir, table, run)


def duckdb_after_ingest(
    data_dir: str, tables: tuple[str, ...], run: JobRun = DEFAULT_RUN
) -> DuckDBOracle:
    """Return a DuckDB oracle over ``data_dir`` with ``tables`` in their post-ingestion state."""
    return DuckDBOracle(
        data_dir,
        {
            name: create_arrow_table(name, expected_raw_table(data_dir, name, run))
            for name in tables
        },
    )
