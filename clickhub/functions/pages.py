"""Parse and classify request URLs and referers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
    when,
)

from clickhub.functions.text import ascii_lower, has_value

SITE_HOST = "shop.example"
HOME_PAGE = "/"
SEARCH_PAGE = "/search"
CART_PAGE = "/cart"
CHECKOUT_PAGE = "/checkout"
CONFIRMATION_PAGE = "/checkout/done"
ASSET_PREFIX = "/static/"
ITEM_PREFIX = "/item/"


def extract_page(request: Column | str) -> Column:
    """Return the request path without its query string."""
    return substring_index(request, "?", 1)


def extract_section(page: Column | str) -> Column:
    """Return the first path segment, e.g. ``/item`` for ``/item/7``."""
    return substring_index(page, "/", 2)


def is_asset(page: Column) -> Column:
    """Check whether the path is a static asset, such as a script, stylesheet or image."""
    return page.startswith(ASSET_PREFIX)


def is_item(page: Column) -> Column:
    """Check whether the path is an item detail page."""
    return page.rlike(rf"\A{ITEM_PREFIX}\d+\z")


def is_confirmation(request: Column | str) -> Column:
    """Check whether the request is for the order confirmation page."""
    return extract_page(request) == CONFIRMATION_PAGE


def query_parameter(request: Column | str, name: str) -> Column:
    """Return a URL-decoded query parameter: empty if absent, or the raw value if decoding fails."""
    value = regexp_extract(request, rf"[?&]{name}=([^&]*)", 1)
    return coalesce(try_url_decode(value), value)


def traffic_source(referer: Column, site_host: str = SITE_HOST) -> Column:
    """Return the lowercase referring host, or ``direct``, ``internal`` or ``other``."""
    url = replace(referer, lit('"'))
    host = ascii_lower(regexp_extract(url, r"\A(?i:https?)://([^/:?#]*)", 1))
    return (
        when(~has_value(url), "direct")
        .when(host == site_host, "internal")
        .when(host != "", host)
        .otherwise("other")
    )
