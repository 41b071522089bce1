"""Preview image or player of a web page, from its meta tags.

A small per-page helper, run inside Spark tasks over Arrow batches.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import unquote


class _MetaTags(HTMLParser):
    """Collects the attributes of every ``<meta>`` tag in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags: list[dict[str, str]] = []

    def handle_starttag(self, tag, attrs):
        if tag == "meta":
            # Repeated attributes: the last one wins; a bare attribute is ''.
            self.tags.append({k: ("" if v is None else v) for k, v in attrs})


def page_preview(html_text: str | None) -> tuple[str, str] | None:
    """``(preview_url, kind)`` of a page, or None.

    The first ``twitter:player`` tag wins, else the first ``twitter:image``
    (``card``), else the last tag whose name or property is ``og:image`` in
    any case.  Values are stripped and percent-decoded.  A page where any
    ``og:image`` tag, or the chosen card or player tag, lacks ``content`` has
    no preview, and neither does a blank ``og:image``.
    """
    if not html_text or "<meta" not in html_text.lower():
        return None
    parser = _MetaTags()
    try:
        parser.feed(html_text)
        parser.close()
    except Exception:
        return None
    player = next((t for t in parser.tags if t.get("name") == "twitter:player"), None)
    card = next((t for t in parser.tags if t.get("name") == "twitter:image"), None)
    og = None
    for tag in parser.tags:
        if "og:image" in (tag.get("name", "").lower(), tag.get("property", "").lower()):
            if "content" not in tag:
                return None
            og = tag["content"].strip()
    for chosen, kind in ((player, "player"), (card, "card")):
        if chosen is not None:
            if "content" not in chosen:
                return None
            return unquote(chosen["content"].strip()), kind
    if og:
        return unquote(og), "og"
    return None
