"""Extract offers from saved competitor pages, whose layout varies between fetches.

``markup`` flattens each page once. The three extraction strategies are array expressions over
the flattened page, so extraction takes a single pass with no shuffle.

When end tags are missing, nesting depth grows with page length. Prices, stock phrases and tags are
therefore indexed once per page and looked up for each element by binary search. Element text is
only concatenated for the fields returned in an offer.
"""

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.functions.arrays import (
    count_below,
    take_in_range,
    let,
    find_indexes,
    span,
)
from tillhouse.functions.offers import (
    IN_STOCK,
    OUT_OF_STOCK,
    MAX_STOCK_WORDS_LENGTH,
    first_price,
    may_end_in_partial_stock_phrase,
    price_count,
    stock_status,
)
from tillhouse.functions.text import empty_to_null, trim_whitespace
from tillhouse.schemas import OFFER_SCHEMA
from tillhouse.session import built_once, ensure_parallelism
from tillhouse.sources import markup

# Pickle the module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)

# Candidate tags for table cells, cards and card titles, and the CSS class pattern for categories.
CELL_TAGS = ("td", "th")
CARD_TAGS = ("div", "li", "article")
TITLE_TAGS = ("h1", "h2", "h3", "h4", "span", "strong")
CATEGORY_CLASS = "(?i)cat"


def flatten_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page's HTML into ``pieces`` (text fragments) and ``elements`` columns."""
    flatten_udf = F.arrow_udf(markup.flatten_all, from_arrow_type(markup.DOCUMENT_TYPE))
    # Marked non-deterministic only to stop the optimizer from duplicating the call in filters.
    document = flatten_udf.asNondeterministic()("html")
    return (
        ensure_parallelism(pages_df)
        .withColumn("_document", document)
        .select(*pages_df.columns, "_document.*")
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _element_text(element: Column, separator: str = " ") -> Column:
    return F.array_join(
        span("pieces", element.first_piece, element.piece_count), separator
    )


def _descendant_range(element: Column) -> tuple[Column, Column]:
    return element.position + 1, element.position + 1 + element.descendants


def _first_descendant_text(element: Column, positions: Column) -> Column:
    """Return the text of the first descendant in ``positions``, or null if missing or empty."""
    first_position = F.get(take_in_range(positions, *_descendant_range(element), 1), 0)
    return let(
        F.get("elements", first_position),
        lambda e: F.when(e.piece_count > 0, _element_text(e, "")),
    )


def _boundary_text(first_piece: Column, last_piece: Column) -> dict[str, Column]:
    length = F.lit(MAX_STOCK_WORDS_LENGTH)
    return {"head": F.left(first_piece, length), "tail": F.right(last_piece, length)}


def _match_positions(parts_col: str) -> Column:
    """Return the positions of prices, out-of-stock and in-stock phrases in space-joined parts.

    Each part has a ``prices`` count, first ``price``, ``stock``, ``head`` and ``tail``. A stock
    phrase can span adjacent parts, so parts get even positions and their boundaries get odd ones.
    """

    def get_part_and_boundary_status(part: Column, i: Column) -> Column:
        boundary = F.concat(part.tail, F.lit(" "), F.get(parts_col, i + 1).head)
        return F.array(
            part.stock,
            F.when(may_end_in_partial_stock_phrase(part.tail), stock_status(boundary)),
        )

    return let(
        F.flatten(F.transform(parts_col, get_part_and_boundary_status)),
        lambda statuses: F.array(
            F.transform(
                find_indexes(parts_col, lambda part: part.prices > 0), lambda i: i * 2
            ),
            find_indexes(statuses, lambda status: status == OUT_OF_STOCK),
            find_indexes(statuses, lambda status: status == IN_STOCK),
        ),
    )


def _extract_price_and_stock(
    ranges: Column, parts_col: str, positions_col: str
) -> Column:
    """Add the ``prices`` count (0, 1 or more), first ``price`` and ``stock`` to each part range."""

    def summarize_matches(part_range: Column, matches: Column) -> Column:
        first_priced_part = F.get(parts_col, F.shiftright(F.get(matches[0], 0), 1))
        has_out_of_stock = F.size(matches[1]) > 0
        has_in_stock = F.size(matches[2]) > 0
        return _struct(
            **{name: part_range[name] for name in ("element", "start", "stop")},
            prices=F.greatest(F.size(matches[0]), first_priced_part.prices),
            price=first_priced_part.price,
            stock=F.when(has_out_of_stock, OUT_OF_STOCK).when(has_in_stock, IN_STOCK),
        )

    def search_range(part_range: Column, positions_by_type: Column) -> Column:
        matches = F.transform(
            positions_by_type,
            lambda positions: take_in_range(
                positions, part_range.start * 2, part_range.stop * 2 - 1, 2
            ),
        )
        return let(
            matches, lambda bound_matches: summarize_matches(part_range, bound_matches)
        )

    return let(
        F.col(positions_col),
        lambda positions_by_type: F.transform(
            ranges, lambda r: search_range(r, positions_by_type)
        ),
    )


def _with_descendant_range(element: Column, positions: Column) -> Column:
    """Return a struct of the element and the index range of its descendants in ``positions``."""
    start, stop = (
        count_below(positions, bound) for bound in _descendant_range(element)
    )
    return _struct(element=element, start=start, stop=stop)


@built_once
def _extraction_steps() -> dict[str, Column]:
    """Return the ordered steps deriving a flattened page's ``readings``, ``cells`` and ``rows``."""

    def piece_to_part(piece: Column) -> Column:
        def build_part(price_count: Column) -> Column:
            price = F.when(price_count > 0, first_price(piece))
            stock = stock_status(piece)
            return _struct(
                prices=price_count,
                price=price,
                stock=stock,
                **_boundary_text(piece, piece),
            )

        return let(price_count(piece), build_part)

    def with_piece_range(element: Column) -> Column:
        stop = element.first_piece + element.piece_count
        return _struct(element=element, start=element.first_piece, stop=stop)

    def cell_to_part(cell: Column) -> Column:
        boundary_indexes = (
            F.when(cell.start < cell.stop, i) for i in (cell.start, cell.stop - 1)
        )
        fields = {name: cell[name] for name in ("element", "prices", "price", "stock")}
        return _struct(
            **fields, **_boundary_text(*(F.get("pieces", i) for i in boundary_indexes))
        )

    candidates = F.filter(
        "elements", lambda e: e.tag.isin(*CELL_TAGS, *CARD_TAGS) | (e.product != "")
    )
    cells = F.filter(
        "readings", lambda candidate: candidate.element.tag.isin(*CELL_TAGS)
    )
    rows = F.filter("elements", lambda element: element.tag == "tr")
    return {
        "parts": F.transform("pieces", piece_to_part),
        "marks": _match_positions("parts"),
        "readings": _extract_price_and_stock(
            F.transform(candidates, with_piece_range), "parts", "marks"
        ),
        "cells": F.transform(cells, cell_to_part),
        "cell_marks": _match_positions("cells"),
        "row_cells": let(
            F.col("cells.element.position"),
            lambda positions: F.transform(
                rows, lambda r: _with_descendant_range(r, positions)
            ),
        ),
        "rows": _extract_price_and_stock(F.col("row_cells"), "cells", "cell_marks"),
    }


def _with_price_and_stock(pages_df: DataFrame) -> DataFrame:
    df = flatten_pages(pages_df)
    for name, expr in _extraction_steps().items():
        df = df.withColumn(name, expr)
    return df


def _build_offer(
    name: Column, store: Column, category: Column, candidate: Column
) -> Column:
    return _struct(
        **dict(
            zip(OFFER_SCHEMA, (name, store, category, candidate.price, candidate.stock))
        )
    )


def _element_offers(candidates: Column, get_name: Callable[[Column], Column]) -> Column:
    def to_offer(candidate: Column, category_positions: Column) -> Column:
        category = _first_descendant_text(candidate.element, category_positions)
        return _build_offer(
            get_name(candidate.element), candidate.element.store, category, candidate
        )

    return let(
        find_indexes(
            "elements", lambda element: element.css_class.rlike(CATEGORY_CLASS)
        ),
        lambda category_positions: F.transform(
            candidates, lambda candidate: to_offer(candidate, category_positions)
        ),
    )


@built_once
def offers_by_attributes() -> Column:
    """One offer per element that names a product in ``data-product``, with or without a price."""
    products = F.filter(
        "readings", lambda candidate: trim_whitespace(candidate.element.product) != ""
    )
    return _element_offers(products, lambda element: trim_whitespace(element.product))


@built_once
def offers_by_tables() -> Column:
    """Extract one offer per priced table row, mapping its first cells to product, store, category.

    A row's text includes all of its descendant cells. Rows of a nested table are emitted once per
    enclosing table.
    """

    def group_rows_by_table(rows: Column) -> Column:
        tables = F.filter("elements", lambda element: element.tag == "table")
        ranges = let(
            rows.element.position,
            lambda positions: F.transform(
                tables, lambda t: _with_descendant_range(t, positions)
            ),
        )
        return F.transform(
            ranges,
            lambda row_range: span(
                rows, row_range.start, row_range.stop - row_range.start
            ),
        )

    def to_offer(row: Column) -> Column:
        leading_cells = span(
            "cells", row.start, F.least(row.stop - row.start, F.lit(3))
        )
        cell_texts = F.transform(
            leading_cells, lambda cell: _element_text(cell.element)
        )
        return let(
            cell_texts,
            lambda texts: _build_offer(*(F.get(texts, i) for i in range(3)), row),
        )

    priced_rows = F.filter("rows", lambda row: F.isnotnull(row.price))
    return F.transform(F.flatten(let(priced_rows, group_rows_by_table)), to_offer)


@built_once
def offers_by_cards() -> Column:
    """Extract one offer per generic container that has a title and exactly one price."""

    def get_title(card: Column, heading_positions: Column) -> Column:
        heading = _first_descendant_text(card, heading_positions)
        return F.coalesce(
            empty_to_null(card.title), empty_to_null(card.product), heading
        )

    def is_card(candidate: Column) -> Column:
        return (
            candidate.element.tag.isin(*CARD_TAGS)
            & (candidate.prices == 1)
            & F.isnotnull(candidate.price)
        )

    offers = let(
        find_indexes("elements", lambda element: element.tag.isin(*TITLE_TAGS)),
        lambda positions: _element_offers(
            F.filter("readings", is_card), lambda card: get_title(card, positions)
        ),
    )
    return F.filter(offers, lambda offer: F.isnotnull(offer.product_name))


# In fallback order, from strictest to most permissive.
STRATEGIES = {
    "attributes": offers_by_attributes,
    "tables": offers_by_tables,
    "cards": offers_by_cards,
}


def extract_offers_with_strategy(strategy: str, pages_df: DataFrame) -> DataFrame:
    """Extract offers from every page with a single strategy, numbering them within each page."""
    exploded_offers = F.posexplode(STRATEGIES[strategy]()).alias("index", "offer")
    offers_df = _with_price_and_stock(pages_df).select("page_id", exploded_offers)
    return offers_df.selectExpr("page_id", "index + 1 AS offer_no", "offer.*")


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Add each page's ``offers`` and the first ``strategy`` that finds any (null if none does).

    Each strategy runs only on pages where the previous ones found no offers. ``html`` is retained
    only for unparsed pages, since only those are quarantined.
    """
    attempts_df = _with_price_and_stock(pages_df)
    is_unparsed = F.lit(True)
    for name, strategy in STRATEGIES.items():
        attempts_df = attempts_df.withColumn(name, F.when(is_unparsed, strategy()))
        is_unparsed = F.array_size(name) == 0
    matched_strategy = F.coalesce(
        *(F.when(F.array_size(name) > 0, name) for name in STRATEGIES)
    )
    result_cols = {
        "html": F.when(is_unparsed, F.col("html")),
        "strategy": matched_strategy,
        "offers": F.coalesce(*reversed(STRATEGIES)),
    }
    # ``inline`` blocks predicate pushdown, which would repeat the extraction for every element.
    parsed_df = attempts_df.select(
        *pages_df.drop("html").columns, F.inline(F.array(_struct(**result_cols)))
    )
    return parsed_df.select(*pages_df.columns, "strategy", "offers")


def explode_offers(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the offers from ``parse_pages`` into rows of the raw competitor prices table."""
    return parsed_df.select(F.inline("offers"), *passthrough_cols).select(
        *OFFER_SCHEMA, *passthrough_cols
    )


def get_unparsed_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages from ``parse_pages`` that no strategy could parse, with their HTML."""
    return parsed_df.where("strategy IS NULL").drop("strategy", "offers")


def extract_page_texts(pages_df: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and full visible ``text``."""
    return flatten_pages(pages_df).select(
        "page_id", "url", F.array_join("pieces", " ").alias("text")
    )


def scan_page_prices(pages_df: DataFrame) -> DataFrame:
    """Return the price count, first price and stock status of each page's text, ignoring layout."""
    return extract_page_texts(pages_df).select(
        "page_id",
        price_count("text").cast("bigint").alias("price_matches"),
        first_price("text").alias("first_price"),
        stock_status("text").alias("stock_status"),
    )
