"""Builders for small made-up captures (invented markup, names and ids, for tests only)."""

from __future__ import annotations

import datetime as dt

from docketframe import schemas

BASE = "https://www.regs.example.org"
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def capture(capture_id, url, html, listing_id=None, page_no=None, attempt=1, minutes=0, docket="D-1", status=200):
    at = T0 + dt.timedelta(minutes=minutes)
    return (capture_id, docket, url, listing_id, page_no, attempt, status, html, at, at + dt.timedelta(seconds=5))


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.CAPTURES)


def li(label: str, value: str) -> str:
    return f'<li><label>{label}</label><p class="mb-0">{value}</p></li>'


def detail_page(tracking="trk-1", title="Detail", agency="Office", body="<p>a</p><p>b &amp; c</p>", details=None,
                submitter=None, blocks="") -> str:
    details = details if details is not None else li("Document Subtype", "Public Comment") + li("Received Date", "Mar 5, 2024") + li("Posted Date", "Mar 6, 2024")
    sub = "" if submitter is None else f'<div id="tab-submitter-info"><ul>{submitter}</ul></div>'
    return (
        '<html><head><script>var x = "</p>";</script></head><body><main id="mainContent">'
        f'<h1 class="document-title"> {title} </h1><div class="agency-name">{agency}</div>'
        f'<div class="card-block"><h2>Tracking Number</h2><p class="mb-0">{tracking}</p></div>'
        f'<div id="tab-document-details"><ul>{details}</ul></div>{sub}'
        f'<div class="px-2"> {body} </div>{blocks}</main></body></html>'
    )


def card(cid: str, title: str = "Comment", agency: str = "CWPA", posted: str = "Mar 1, 2024", href: str | None = None,
         drop: str = "") -> str:
    href = href if href is not None else f"/comment/{cid}"
    items = {"agency": f"<li><strong>Agency</strong> {agency}</li>", "posted": f"<li><strong>Posted</strong> {posted}</li>",
             "id": f"<li><strong>ID</strong> {cid}</li>"}
    body = "".join(v for k, v in items.items() if k != drop)
    anchor = "" if drop == "anchor" else (f"<a>{title}</a>" if drop == "href" else f'<a href="{href}">{title}</a>')
    return f'<div class="card card-type-comment"><h3 class="card-title">{anchor}</h3><ul>{body}</ul></div>'


def listing_page(cards: list[str], total: str | None = "of 10 results", page: int = 1, next_button: bool = True) -> str:
    banner = "" if total is None else f'<div class="pagination-container"><p>Showing page {page}\n {total}</p></div>'
    button = '<button aria-label="Go to next page" disabled>Next</button>' if next_button else ""
    return f'<html><body>{banner}<main id="mainContent">{"".join(cards)}</main>{button}</body></html>'
