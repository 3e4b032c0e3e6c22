"""SQL expressions for resolving links and for building and parsing item and search URLs."""

from urllib.parse import urlsplit

from repocatalog.functions.sql import Sql, extract, extract_number, let, matches, quote
from repocatalog.functions.text import WHITESPACE_RUN, trim_whitespace
from repocatalog.site_profile import Site

_ALL_DIGITS = r"^[0-9]+\z"
_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*:"
_URL_PARTS = rf"(?s)^((?:{_SCHEME})?(?://[^/?#]*)?)([^?#]*)(.*)"
_START_PARAM_PARTS = r"(?s)^(.*?[?&]start=)(-?[0-9]+)(.*)"
_FILTER_PARAM_PARTS = r"(?s)^(.*?)(&filtername=.*|\z)"


def resolve_url(href: Sql, site: Site) -> Sql:
    """Resolve an href against the site's home URL, per RFC 3986."""
    base = urlsplit(site.home_url)
    prefix = f"""CASE
        WHEN startswith({href}, '//') THEN {quote(base.scheme + ":")}
        WHEN startswith({href}, '/') THEN {quote(base.scheme + "://" + base.netloc)}
        WHEN {matches(href, "^" + _SCHEME)} THEN ''
        ELSE {quote(site.home_url)} END"""
    origin, path, suffix = (extract("whole", _URL_PARTS, group) for group in (1, 2, 3))
    has_dots = f"contains(whole, '/.') AND startswith({path}, '/')"
    resolved = f"if({has_dots}, concat({origin}, {_remove_dot_segments(path)}, {suffix}), whole)"
    return let("whole", f"concat({prefix}, {href})", resolved)


def _remove_dot_segments(path: Sql) -> Sql:
    trailing_dots = quote(r"/\.\.?\z")
    segments = f"split(substr(regexp_replace({path}, {trailing_dots}, '$0/'), 2), '/')"
    return f"""aggregate({segments}, CAST(array() AS array<string>),
        (kept, segment) -> CASE segment
            WHEN '.' THEN kept
            WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
            ELSE array_append(kept, segment) END,
        kept -> '/' || array_join(kept, '/'))"""


def handle(url: Sql) -> Sql:
    """Extract the URL path after the first `/handle/`, or null if it is missing or empty."""
    return f"nullif({extract(extract(url, _URL_PARTS, 2), '(?s)/handle/(.*)')}, '')"


def item_id(url: Sql) -> Sql:
    """Extract the trailing ID from a URL ending in `/handle/<digits>/<digits>`, otherwise null."""
    return extract_number(url, r"/handle/[0-9]+/([0-9]+)\z")


def listed_item_id(url: Sql) -> Sql:
    """Extract a search result's item ID: the last segment of its handle URL, if all digits."""
    last_segment = f"substring_index({url}, '/', -1)"
    is_id = f"contains({url}, '/handle/') AND {matches(last_segment, _ALL_DIGITS)}"
    return f"if({is_id}, try_cast({last_segment} AS bigint), NULL)"


def item_url(thesis_id: Sql, site: Site) -> Sql:
    """Build the canonical URL of an item."""
    prefix = f"{site.home_url}handle/{site.handle_prefix}/"
    return f"concat({quote(prefix)}, CAST({thesis_id} AS string))"


def store_key(url: Sql, suffix: str = ".html") -> Sql:
    """Build the page store key for a URL from its SHA-256 hash and a suffix."""
    return f"concat(sha2({url}, 256), {quote(suffix)})"


def page_file_name(thesis_id: Sql) -> Sql:
    """Build the page cache file name for an item."""
    return f"concat(CAST({thesis_id} AS string), '.html')"


def parse_page_file_id(file_name: Sql) -> Sql:
    """Parse the item ID from a cache file name. Non-canonical names like `07.html` yield null."""
    return extract_number(file_name, r"^(0|[1-9][0-9]*)\.html\z")


def normalize_collection_handle(location: Sql) -> Sql:
    """Trim a collection handle and convert the space-separated form `123 45` to `123/45`."""
    trimmed = trim_whitespace(location)
    replaced = f"regexp_replace({trimmed}, {quote(WHITESPACE_RUN)}, '/')"
    return f"if(contains({trimmed}, ' ') AND NOT contains({trimmed}, '/'), {replaced}, {trimmed})"


def form_encode(text: Sql) -> Sql:
    """URL-encode a query parameter, leaving only ASCII letters, digits and `_.-~` unescaped."""
    return f"replace(replace(url_encode({text}), '*', '%2A'), '%7E', '~')"


def search_url(location: Sql, year: Sql, page_size: Sql, site: Site) -> Sql:
    """Build the URL of a collection's first result page, filtered by `year` unless it is null."""
    year_filter = (
        f"concat('&filtername=dateIssued&filtertype=equals&filterquery=', {year}, "
        "'&doSearch=Leita')"
    )
    return f"""concat(
        {quote(site.home_url)}, 'simple-search?location=',
        {form_encode(normalize_collection_handle(location))},
        '&query=&rpp=', {page_size}, '&sort_by=score&order=desc', coalesce({year_filter}, ''))"""


def extract_offset(url: Sql) -> Sql:
    """Extract the pagination offset from the `start` parameter, defaulting to 0."""
    return f"coalesce({extract_number(url, _START_PARAM_PARTS, 2)}, 0)"


def strip_offset(url: Sql) -> Sql:
    """Build an offset-free key for all pages of a search. It is stable under `next_offset_url`."""
    return f"translate(regexp_replace({url}, '[?&]start=-?[0-9]+', ''), '?', '&')"


def next_offset_url(url: Sql, page_size: Sql) -> Sql:
    """Build the URL of the next result page by advancing `start` by `page_size`."""
    head = extract(url, _START_PARAM_PARTS, 1)
    tail = extract(url, _START_PARAM_PARTS, 3)
    start_incremented = f"concat({head}, try_add({extract_number(url, _START_PARAM_PARTS, 2)}, {page_size}), {tail})"
    query = extract(url, _FILTER_PARAM_PARTS, 1)
    year_filter = extract(url, _FILTER_PARAM_PARTS, 2)
    start_inserted = f"concat({query}, '&start=', {page_size}, {year_filter})"
    return (
        f"if({matches(url, _START_PARAM_PARTS)}, {start_incremented}, {start_inserted})"
    )
