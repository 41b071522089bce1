"""Expected text and times of polled posts, one row at a time."""

from __future__ import annotations

import html
from datetime import datetime

import pyarrow.parquet as pq


def load_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def parse_time(text):
    if text is None:
        return None
    try:
        t = datetime.strptime(text, "%a %b %d %H:%M:%S +0000 %Y")
    except ValueError:
        return None
    return t


def clean(row: dict) -> dict:
    quote, original = row["quoted_status"], row["retweeted_status"] or row
    decoded = [text and html.unescape(text) for text in (original["full_text"], quote and quote["full_text"])]
    return {"text_unescaped": decoded[0], "quote_unescaped": decoded[1], "created": parse_time(row["created_at"])}
