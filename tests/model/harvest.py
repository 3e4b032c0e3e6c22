"""Expected results of the queries over listing pages."""

import re
from collections import Counter
from datetime import timedelta
from hashlib import sha256
from operator import itemgetter
from urllib.parse import quote_plus, urljoin, urlsplit

from tests.model.dataset import group_by_key, capture_sort_key
from tests.model.pages import BASE_URL, head, item_id, page


def search_url(location, year, rpp):
    location = location.strip()
    if " " in location and "/" not in location:
        location = "/".join(location.split())
    url = f"{BASE_URL}simple-search?location={quote_plus(location)}&query=&rpp={rpp}"
    year_filter = (
        f"&filtername=dateIssued&filtertype=equals&filterquery={year}&doSearch=Leita"
    )
    return url + "&sort_by=score&order=desc" + ("" if year is None else year_filter)


def increment_page_offset(url, rpp):
    next_url, n_replaced = re.subn(
        "(?<=[?&]start=)-?[0-9]+", lambda match: str(int(match[0]) + rpp), url, count=1
    )
    before, marker, after = url.partition("&filtername=")
    return next_url if n_replaced else f"{before}&start={rpp}{marker}{after}"


def _follow_pagination(histories, url, rpp, paginate=True):
    """Return the captures visited by a search and the next URL to fetch, if any."""
    visited = {}
    while url in histories and url not in visited:
        visited[url] = histories[url][0]
        parsed = page(visited[url]["html"])
        offset_url = (
            increment_page_offset(url, rpp) if len(parsed.results) >= rpp else None
        )
        url = (parsed.next_url or offset_url) if paginate else None
    return list(visited.values()), None if url in histories else url


def _run_searches(data):
    histories = data.histories("listing_pages", str)
    for _, search in sorted(data.by("searches", "search_id").items()):
        rpp = 25 if search["rpp"] is None else search["rpp"]
        location_url = search["location"] and search_url(
            search["location"], search["year"], rpp
        )
        start_url = search["url"] or location_url or None
        yield search, *_follow_pagination(
            histories, start_url, rpp, search["paginate"] is not False
        )


def _extract_listing_rows(captures):
    return [
        capture | row for capture in captures for row in page(capture["html"]).results
    ]


def _insert_new_theses(thesis, rows):
    for row in rows:
        if row["id"] is not None:
            thesis.setdefault(row["id"], row | {"is_new": True})
    return [{"is_new": False} | row for row in thesis.values()]


def extract_listing_rows(data):
    return _extract_listing_rows(data.captures("listing_pages"))


def extract_next_links(data):
    return [
        c | {"next_url": page(c["html"]).next_url}
        for c in data.captures("listing_pages")
    ]


def resolve_links(data):
    for capture in data.captures("listing_pages"):
        for pos, link in enumerate(page(capture["html"]).root.links):
            url = urljoin(BASE_URL, link.attrs["href"])
            handle = urlsplit(url).path.partition("/handle/")[2] or None
            yield capture | {
                "pos": pos,
                "href": link.attrs["href"],
                "url": url,
                "handle": handle,
            }


def walk_listing_pages(data):
    for search, captures, _ in _run_searches(data):
        for page_no, capture in enumerate(captures):
            yield search | capture | {
                "page_no": page_no,
                "n_rows": len(_extract_listing_rows([capture])),
            }


def index_listing_pages(data):
    n_searches = Counter(
        capture["url"] for _, captures, _ in _run_searches(data) for capture in captures
    )
    for url, (first_capture, *_) in data.histories("listing_pages", str).items():
        ids = [row["id"] for row in _extract_listing_rows([first_capture])]
        yield first_capture | {
            "n_rows": len(ids),
            "item_ids": [item for item in ids if item is not None],
            "next_url": page(first_capture["html"]).next_url,
            "n_searches": n_searches[url],
        }


def plan_page_fetches(data):
    available = (
        data.by("thesis_metadata", "thesis_id")
        | data.first_pages()
        | data.cached_pages()
    )
    pending_urls = {
        "listing": [url for _, _, url in _run_searches(data) if url],
        "item": [
            f"{BASE_URL}handle/99901/{item}"
            for item in data.by("thesis", "id").keys() - available
        ],
    }
    for kind, urls in pending_urls.items():
        url_to_key = {"listing": str, "item": item_id}[kind]
        attempts = group_by_key(
            (url_to_key(c["url"]), c["fetched_at"])
            for c in data.captures(f"{kind}_pages")
        )
        for url, n_waiting in Counter(urls).items():
            attempt_times = attempts[url_to_key(url)]
            failure_stats = {
                "n_failed": len(attempt_times),
                "last_failed_at": max(attempt_times, default=None),
            }
            yield {"kind": kind, "url": url, "n_waiting": n_waiting, **failure_stats}


def serve_from_url_store(data):
    kinds, store = ("item", "listing"), {}
    requests = [
        c | {"kind": kind} for kind in kinds for c in data.captures(f"{kind}_pages")
    ]
    for request in sorted(requests, key=itemgetter("fetched_at", "kind", "page_id")):
        key = f"{sha256(request['url'].encode()).hexdigest()}.html"
        outcome = "hit" if key in store else "stored" if request["html"] else "failed"
        if outcome == "stored":
            store[key] = request["html"].encode()
        payload = store.get(key)
        digest = payload and sha256(payload).hexdigest()
        payload_stats = {"n_bytes": payload and len(payload), "sha256": digest}
        yield request | payload_stats | {"store_key": key, "outcome": outcome}


def ingest_listing_pages(data):
    return _insert_new_theses(data.by("thesis", "id"), extract_listing_rows(data))


stream_listing_ingest = ingest_listing_pages


def harvest_searches(data):
    return _insert_new_theses(
        data.by("thesis", "id"), _extract_listing_rows(walk_listing_pages(data))
    )


def _swept(data):
    histories = data.histories("listing_pages", str)
    for name, collection in sorted(data.by("collections", "name").items()):
        for year in range(2010, 2027) if collection["location"] else ():
            yield name, year, _follow_pagination(
                histories, search_url(collection["location"], year, 25), 25
            )[0]


def sweep(data):
    """Harvest each collection by year and return the `thesis` rows by id and per-search counts."""
    thesis, search_stats = data.by("thesis", "id"), []
    for name, year, captures in _swept(data):
        rows = _extract_listing_rows(captures)
        ids = [row["id"] for row in rows]
        new_rows = {row["id"]: row for row in reversed(rows) if row["id"] not in thesis}
        new_rows.pop(None, None)
        thesis |= new_rows
        counts = {
            "n_rows": len(ids),
            "n_rejected": ids.count(None),
            "n_added": len(new_rows),
        }
        search_stats.append(
            {"name": name, "year": year, "n_pages": len(captures), **counts}
        )
    return thesis, search_stats


def harvest_collections(data):
    return sweep(data)[1]


def reconcile_harvest(data):
    collections_by_id = group_by_key(
        (row["id"], name)
        for name, _, captures in _swept(data)
        for row in _extract_listing_rows(captures)
    )
    thesis = data.by("thesis", "id")
    metadata = data.by("thesis_metadata", "thesis_id")
    pages = data.first_pages() | data.cached_pages()
    for item in {*collections_by_id, *thesis, *metadata} - {None}:
        degree = metadata.get(item, {}).get("degree_level")
        exclusion_checks = {
            "not_stored": item not in thesis,
            "no_page": item not in metadata and item not in pages,
            "not_loaded": item not in metadata,
            "no_date": thesis.get(item, {}).get("date_accepted") is None,
            "no_degree": degree is None,
            "other_degree": degree not in ("bachelor", "master"),
        }
        stage = next(filter(exclusion_checks.get, exclusion_checks), "counted")
        yield {
            "thesis_id": item,
            "listed_in": sorted(set(collections_by_id[item])),
            "stage": stage,
        }


def listing_drift(data):
    stored = data.by("thesis", "id")
    latest = {
        row["id"]: row
        for row in sorted(extract_listing_rows(data), key=capture_sort_key)
    }
    for key in stored.keys() & latest.keys():
        for field in ("date_accepted", "title", "authors"):
            old, new = (
                source[key][field] and str(source[key][field])
                for source in (stored, latest)
            )
            if old != new:
                yield {
                    "id": key,
                    "field": field,
                    "stored_value": old,
                    "listed_value": new,
                }


def stream_listing_to_page_lag(data):
    histories = data.histories("item_pages")
    newest_first = sorted(
        extract_listing_rows(data), key=capture_sort_key, reverse=True
    )
    first_listed_at = {
        row["id"]: row["fetched_at"] for row in newest_first if row["id"] is not None
    }
    for item, start in first_listed_at.items():
        fetch_times = (capture["fetched_at"] for capture in histories.get(item, []))
        end = head(
            time
            for time in fetch_times
            if start <= time <= start + timedelta(hours=168)
        )
        lag = end and (end - start) // timedelta(seconds=1)
        yield {
            "thesis_id": item,
            "listed_at": start,
            "captured_at": end,
            "lag_seconds": lag,
        }
