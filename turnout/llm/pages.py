"""Extract hostnames and visible text from web pages."""

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML elements that introduce a line break.
_BLOCK_ELEMENTS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th title tr ul"
)

_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style)\b.*?(?:</\1\s*>|\Z))", re.I | re.S
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCK_ELEMENTS.replace(' ', '|')})\b[^<>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*>")
# No code point needs this many digits, and Python rejects integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")
_HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname without user info, port or trailing dot, or null if absent."""
    return F.nullif(
        F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(".")), F.lit("")
    )


def _html_to_text(html: str) -> str:
    text = _TAG.sub("", _BLOCK_TAG.sub("\n", _HIDDEN.sub("", html)))
    text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
    return "\n".join(filter(None, map(str.strip, text.split("\n"))))


def extract_visible_text(html: Column) -> Column:
    """Strip markup, scripts and blank lines from HTML, putting each block element on its own line.

    Preserves source line breaks, tolerates unclosed tags and returns null for null input.
    """

    def extract(pages: pa.Array) -> pa.Array:
        texts = (
            _html_to_text(page.as_py()) if page.is_valid else None for page in pages
        )
        return pa.array(texts, pa.string())

    return F.arrow_udf(extract, "string")(F.make_valid_utf8(html))
