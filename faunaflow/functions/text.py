"""Extract IDs and names from URLs and file paths."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_to_long(text: Column | str) -> Column:
    """Parse a string of ASCII digits as a long, returning null for other text or on overflow."""
    return _extract_long(text, r"\A([0-9]+)\z")


def id_from_url(url: Column | str, resource: str) -> Column:
    """Extract the ID from a URL ending in ``/<resource>/<digits>`` (trailing slash optional)."""
    return _extract_long(url, rf"/{re.escape(resource)}/([0-9]+)/?\z")


def file_name(path: Column | str) -> Column:
    """Return the text after the last slash, or the whole path if it has none."""
    return F.substring_index(path, "/", -1)


def json_file_stem(path: Column | str) -> Column:
    """Return the file name without its ``.json`` extension, or null if it lacks that extension."""
    name = file_name(path)
    return F.when(name.endswith(".json"), F.left(name, F.length(name) - len(".json")))


def _extract_long(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1).try_cast("long")
