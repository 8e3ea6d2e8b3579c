import re
import statistics
import time
from collections import defaultdict
from operator import itemgetter

import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, read_rows, collect_rows
from tests.odd_rows import PAGES, create_df
from tillhouse.jobs import ingest, pages, quality, streams
from tillhouse.jobs.catalogue import JOBS
from tillhouse.schemas import PRICE_PAGE_SCHEMA
from tillhouse.sources import markup
from tillhouse.sources.folder import folder_reader
from tillhouse.sources.pages import STRATEGIES, explode_offers, parse_pages


def brute_force_parse_pages(folder):
    """Yield each page with its host, extraction strategy and offers."""
    for page in read_rows(folder, "price_pages"):
        strategy, offers = brute_force.extract_first_matching_offers(page["html"])
        host_match = re.search("://([^/?#]*)", page["url"])
        yield page | {
            "host": host_match and host_match[1].lower(),
            "strategy": strategy,
            "offers": offers,
        }


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_strategy_matches_dom_traversal(spark, data_dir, strategy):
    expected = [
        {"page_id": page["page_id"], "offer_no": offer_no} | offer
        for page in read_rows(data_dir, "price_pages")
        for offer_no, offer in enumerate(
            brute_force.extract_offers_by_strategy(page["html"])[strategy], 1
        )
    ]
    assert expected
    assert_same_rows(JOBS[f"extract_offers_{strategy}"](spark, data_dir), expected)


def test_price_scan(spark, data_dir):
    page_rows = read_rows(data_dir, "price_pages")
    texts = {
        page["page_id"]: brute_force.parse_html(page["html"]).text()
        for page in page_rows
    }
    expected = [
        {
            "page_id": page_id,
            "price_matches": len(brute_force.find_prices(text)),
            "first_price": brute_force.first_price(text),
            "stock_status": brute_force.stock(text),
        }
        for page_id, text in texts.items()
    ]
    assert_same_rows(pages.page_price_scan(spark, data_dir), expected)


def test_ingest_uses_first_matching_strategy_per_page(spark, data_dir):
    ingested_df = ingest.ingest_competitor_prices(spark, data_dir)
    assert_same_rows(
        ingested_df, brute_force.expected_raw_table(data_dir, "raw_competitor_prices")
    )


def test_parse_outcomes(spark, data_dir):
    expected = [
        {
            "page_id": page["page_id"],
            "url": url,
            "strategy": page["strategy"],
            "offers": len(page["offers"]),
            "priced_offers": sum(
                offer["price"] is not None for offer in page["offers"]
            ),
            "attempt": attempt,
            "needs_alert": not any(fetch["strategy"] for fetch in fetches),
        }
        for url, fetches in group_rows(
            brute_force_parse_pages(data_dir), lambda p: p["url"]
        ).items()
        for attempt, page in enumerate(
            sorted(fetches, key=itemgetter("fetched_at", "page_id")), 1
        )
    ]
    assert_same_rows(pages.page_parse_outcomes(spark, data_dir), expected)


def test_layout_drift(spark, data_dir):
    parsed_pages = list(brute_force_parse_pages(data_dir))
    expected = []
    for (host, strategy), group in group_rows(
        parsed_pages, lambda p: (p["host"], p["strategy"])
    ).items():
        offers = [offer for page in group for offer in page["offers"]]
        expected.append(
            {
                "host": host,
                "strategy": strategy or "none",
                "page_count": len(group),
                "page_share": len(group)
                / sum(page["host"] == host for page in parsed_pages),
                "offers": len(offers),
                "with_price": sum(offer["price"] is not None for offer in offers),
                "with_category": sum(bool(offer["category"]) for offer in offers),
                "with_stock": sum(bool(offer["stock_status"]) for offer in offers),
            }
        )
    assert_same_rows(pages.site_layout_drift(spark, data_dir), expected)


def test_stream_aggregates_ten_minute_windows(spark, data_dir):
    def get_window_and_host(page):
        ts = page["fetched_at"]
        return (
            ts.replace(minute=ts.minute // 10 * 10, second=0, microsecond=0),
            page["host"],
        )

    expected = []
    for (start, host), group in group_rows(
        brute_force_parse_pages(data_dir), get_window_and_host
    ).items():
        offers = [offer for page in group for offer in page["offers"]]
        prices = [offer["price"] for offer in offers if offer["price"] is not None]
        expected.append(
            {
                "window_start": start,
                "host": host,
                "page_count": len(group),
                "unreadable_pages": sum(not page["offers"] for page in group),
                "offers": len(offers),
                "avg_price": statistics.fmean(prices) if prices else None,
            }
        )
    assert_same_rows(streams.stream_price_pages(spark, data_dir), expected)


def test_misread_page_prices(spark, data_dir):
    amounts_by_host = defaultdict(list)
    for page in brute_force_parse_pages(data_dir):
        text = brute_force.parse_html(page["html"]).text()
        amounts_by_host[page["host"]] += re.findall(
            r"\d+(?:[.,]\d\d\d)*[.,]\d\d(?!\d)", text
        )

    def is_misread(amount):
        integer_part = re.sub("[.,]", "", amount[:-3])
        return brute_force.first_price(amount) != float(f"{integer_part}.{amount[-2:]}")

    expected = [
        {
            "host": host,
            "amounts": len(amounts),
            "misread_amounts": sum(map(is_misread, amounts)),
            "example": min(filter(is_misread, amounts), default=None),
        }
        for host, amounts in amounts_by_host.items()
        if amounts
    ]
    assert any(row["example"] for row in expected)
    assert_same_rows(quality.dq_misread_page_prices(spark, data_dir), expected)


def test_reads_html_files_with_invalid_encoding(spark, tmp_path):
    folder = tmp_path / "price_pages" / "site"
    html_pages = list(filter(None, PAGES))
    folder.mkdir(parents=True)
    for index, html in enumerate(html_pages):
        # Deliberately prepend a byte that is invalid in UTF-8.
        (folder / f"{index}.html").write_bytes(b"\xff" + html.encode())
    pages_df = folder_reader(spark, str(tmp_path))("price_pages")
    assert pages_df.dtypes == list(PRICE_PAGE_SCHEMA.items())
    expected = [
        offer
        for html in html_pages
        for offer in brute_force.extract_first_matching_offers(html)[1]
    ]
    assert_same_rows(explode_offers(parse_pages(pages_df)), expected)


def test_parses_large_page_without_truncation(spark):
    card_template = '<div data-product="p{}"><b class="cat">c</b>{},50</div>'
    html = "".join(card_template.format(n, n % 900) for n in range(30_000))
    (page,) = collect_rows(
        parse_pages(create_df(spark, "price_pages", [{"page_id": 1, "html": html}]))
    )
    assert [offer["price"] for offer in page["offers"]] == [
        n % 900 + 0.5 for n in range(30_000)
    ]


def extract_offers_within_time_limit(spark, html):
    start_time = time.monotonic()
    offers = collect_rows(
        explode_offers(parse_pages(create_df(spark, "price_pages", [{"html": html}])))
    )
    assert time.monotonic() - start_time < 30
    return [tuple(offer.values()) for offer in offers]


def test_parses_all_rows_of_long_table_without_end_tags(spark):
    cells = [text for n in range(600) for text in (f"p{n}", "s", "c", f"{n},50")]
    rows = (
        "<tr><td>" + "<td>".join(cells[start : start + 4])
        for start in range(0, 2400, 4)
    )
    expected = [
        (*(" ".join(cells[4 * n + column :]) for column in range(3)), n + 0.5, None)
        for n in range(600)
    ]
    assert (
        extract_offers_within_time_limit(spark, "<table>" + "".join(rows)) == expected
    )


def test_parses_cards_and_products_without_end_tags_at_any_depth(spark):
    cards = "".join(f"<li><h3>p{n}</h3>{n % 900},50" for n in range(20_000))
    assert extract_offers_within_time_limit(spark, cards) == [
        ("p19999", None, None, 199.5, None)
    ]
    products = "".join(f"<p data-product=p{n}>{n % 900},50" for n in range(20_000))
    expected = [
        (f"p{n}", None, "c", n % 900 + 0.5, "indisponivel") for n in range(20_000)
    ]
    assert (
        extract_offers_within_time_limit(spark, products + "<b class=cat>c</b>esgotado")
        == expected
    )


# Synthetic examples of malformed markup.
@pytest.mark.parametrize(
    ("html", "pieces"),
    [
        ("a<![bogus]>b<?php c ?>d</ x>e", ["a", "b", "d", "e"]),
        ("a<!-- never closed <b>x</b>", ["a"]),
        ('a<div class="cut', ["a"]),
        ("a<SCRIPT>1 </b> 2</script >b<style>never closed", ["a", "b"]),
        ("<scripted>a</scripted>", ["a"]),
        ("&#" + "9" * 5000 + ";", ["&#" + "9" * 5000 + ";"]),
        ("<a " * 50_000, []),
    ],
    ids=[
        "declarations",
        "comment",
        "cut-tag",
        "code",
        "tag-prefix",
        "entity",
        "endless-tag",
    ],
)
def test_malformed_markup_does_not_raise(html, pieces):
    assert markup.flatten(html)[0] == pieces
