"""Parse the browser, operating system and device class from a readable user agent string.

User agents have the format ``Product/version (platform; details) Engine/version``. Major browsers
all identify as ``Mozilla``, so they are detected by regex. Other clients are identified by their
product and platform tokens and need no dedicated pattern.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, initcap, lit, nullif, regexp_extract, when

UNKNOWN = "unknown"

# Patterns for common browsers, operating systems and devices. The first match wins.
BROWSER_PATTERNS = {
    "Edge": r"\bEdg(?:e|A|iOS)?/",
    "Opera": r"\b(?:OPR|Opera)/",
    "Chrome": r"\b(?:Chrome|CriOS)/",
    "Firefox": r"\b(?:Firefox|FxiOS)/",
    "Safari": r"\bSafari/",
    "Internet Explorer": r"\bMSIE |\bTrident/",
}
OS_PATTERNS = {
    "Windows": r"\bWindows\b",
    "Android": r"\bAndroid\b",
    "iOS": r"\b(?:iPhone|iPad)\b",
    "ChromeOS": r"\bCrOS\b",
    "macOS": r"\bMac OS X\b",
    "Linux": r"\bLinux\b",
}
DEVICE_PATTERNS = {
    # Exclude Cubot, which is a phone brand.
    "robot": r"(?i)(?<!\bcu)bot\b|crawl|spider|https?://",
    "tablet": r"\b(?:Tablet|iPad)\b|\bAndroid\b(?!.*\bMobile\b)",
    "mobile": r"\b(?:Mobile|iPhone)\b",
    "desktop": r"\([A-Za-z]",
    "script": r'\A"?[\w.-]+/',
}


def _first_matching_label(agent: Column, patterns: dict[str, str]) -> Column:
    return coalesce(
        *[when(agent.rlike(pattern), label) for label, pattern in patterns.items()]
    )


def _extract_group(agent: Column, pattern: str) -> Column:
    return nullif(regexp_extract(agent, pattern, 1), lit(""))


def browser_family(agent: Column) -> Column:
    product = initcap(_extract_group(agent, r'\A"?([A-Za-z][\w.-]*)/'))
    return coalesce(
        _first_matching_label(agent, BROWSER_PATTERNS), product, lit(UNKNOWN)
    )


def operating_system(agent: Column) -> Column:
    versioned_platform = _extract_group(agent, r"\((\p{L}+) \w*\d")
    return coalesce(
        _first_matching_label(agent, OS_PATTERNS), versioned_platform, lit(UNKNOWN)
    )


def device_class(agent: Column) -> Column:
    """Classify the device as robot, tablet, mobile, desktop, script (no platform) or unknown."""
    return coalesce(_first_matching_label(agent, DEVICE_PATTERNS), lit(UNKNOWN))
