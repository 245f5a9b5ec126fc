"""URL parsing and canonicalization. A null URL, or one without ``://``, has empty components."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.llm.columns import to_valid_text

# Captures the host, path and query.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_PORT_PATTERN = re.compile(r":[0-9]*\Z")
_PERCENT_ESCAPE_PATTERN = re.compile("%[0-9A-Fa-f]{2}")
_UNRESERVED_CHARS = frozenset(string.ascii_letters + string.digits + "-._~")


def url_host(url: Column | str) -> Column:
    """Extract the host: the text after the first ``://`` up to a ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return F.translate(
        F.regexp_extract(to_valid_text(url), _URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path: the text after the host up to a ``?`` or ``#``."""
    return F.regexp_extract(to_valid_text(url), _URL_PARTS_PATTERN, 2)


def canonical_url(url: str) -> str:
    """Return the normalized host, path and query, so that equivalent URLs compare equal (RFC 3986, section 6.2).

    The scheme, user info, port, fragment and trailing dots on the host are dropped. Percent-encoded unreserved
    characters are decoded. The path has its ``.``, ``..`` and empty segments resolved and always begins with a slash.
    """
    parts = re.search(_URL_PARTS_PATTERN, url)
    if not parts:
        return ""
    authority, path, query = (
        _PERCENT_ESCAPE_PATTERN.sub(_normalise_percent_escape, part)
        for part in parts.groups()
    )
    host = _PORT_PATTERN.sub("", authority.rpartition("@")[2]).rstrip(".").lower()
    segments: list[str] = []
    for segment in path.split("/"):
        if segment == "..":
            del segments[-1:]
        elif segment not in ("", "."):
            segments.append(segment)
    if not segments or path.endswith(("/", "/.", "/..")):
        segments.append("")
    return "/".join([host, *segments]) + query


def _normalise_percent_escape(escape: re.Match) -> str:
    character = chr(int(escape[0][1:], 16))
    return character if character in _UNRESERVED_CHARS else escape[0].upper()
