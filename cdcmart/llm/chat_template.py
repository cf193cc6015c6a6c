"""Column expressions for the ChatML template, where a turn is `<|im_start|>role\\ntext<|im_end|>\\n`.

Message text cannot be mistaken for a special token, because escaped text never contains `<|`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    floor,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

from cdcmart.functions.columns import ColumnOrName, alias_columns
from cdcmart.llm.frames import evaluate_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_PAGE_CHARS = 1024


def escape(text: ColumnOrName) -> Column:
    """Escape special tokens by adding a backslash between any `<` and `|` separated by zero or more backslashes."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: ColumnOrName) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_turn_header(role: ColumnOrName) -> Column:
    """Build the header that precedes a turn's text. The role is URL-encoded so it cannot end the line or the turn."""
    return concat(lit(TURN_START), url_encode(role), lit("\n"))


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse a formatted conversation into an array of turns, each with its original `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return struct(
            *alias_columns(role=role, text=unescape(substr(turn, length(header) + 2)))
        )

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_text(formatted: ColumnOrName, loss_mask: ColumnOrName) -> Column:
    """Extract the spans of a loss mask, unescape them and concatenate them without a separator.

    Spark locates a code point by scanning from the start of the string, so the text is split into fixed-size pages
    and each span is extracted from only the pages it overlaps.
    """

    def extract_spans(pages: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first_page, last_page = (
                floor(offset / _PAGE_CHARS).cast("int")
                for offset in (span.start, span.start + span.length)
            )
            page_text = array_join(
                transform(
                    sequence(first_page, last_page), lambda page: get(pages, page)
                ),
                "",
            )
            return unescape(
                substr(page_text, span.start % _PAGE_CHARS + 1, span.length)
            )

        return array_join(transform(loss_mask, extract_span), "")

    return evaluate_once(
        regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0),
        extract_spans,
    )
