"""HTML entity decoding for the helpers that parse markup in Python."""

import html
import re

# Python rejects int conversion of strings with thousands of digits. Truncating is safe because eight significant
# digits already exceed the Unicode range.
_LONG_NUMERIC_ENTITY_RE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


def unescape(text: str) -> str:
    """Decode HTML character references as browsers do. Code points outside the Unicode range become U+FFFD."""
    return (
        html.unescape(_LONG_NUMERIC_ENTITY_RE.sub(r"&#0\1", text))
        if "&" in text
        else text
    )
