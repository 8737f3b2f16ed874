"""Watchlist matching on message text.

Two different tests are in use, and both are kept on purpose:

* The averaging job counts a *mention* when a symbol occurs anywhere in the
  raw message as a case-sensitive substring, so ``ARC`` matches inside
  ``ARCO`` or a user name, and ``vrdx`` does not match ``VRDX``.
* The intake's *track filter* keeps a tweet when a symbol occurs in its text as
  a whole term, ignoring case (Unicode case folding), with no letter, digit
  or underscore directly before or after it.
"""

from __future__ import annotations

import json
import re
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that may not touch a tracked term: letters, digits, underscore.
_TERM_CHAR = r"[\p{L}\p{N}_]"

# Up to so many symbols are written out as one expression each; code generated for more would not compile.
WRITTEN_OUT = 500


def mentioned_symbols(value: Column, symbols: list[str]) -> Column:
    """Array of the watchlist entries found in ``value``; one element per watchlist row.

    A list of usual size is written out as one substring search per row, which
    stays inside generated code. For a longer list it is the message that is
    taken apart, and its pieces are looked up in a hash table of the symbols.
    """
    if not symbols:
        return F.array().cast("array<string>")
    if len(symbols) > WRITTEN_OUT:
        return _looked_up_symbols(value, symbols)
    hits = [F.when(F.instr(value, F.lit(s)) > 0, F.lit(s)) for s in symbols]
    return F.array_compact(F.array(*hits))


def _looked_up_symbols(value: Column, symbols: list[str]) -> Column:
    """The same for a list of any length, at a cost that hardly depends on it.

    Pieces are as long as symbols are and made of the characters that symbols have, which leaves few.
    """
    characters = "".join(f"\\x{{{ord(c):x}}}" for c in sorted(set("".join(symbols)))) or "a"
    pieces = F.array_distinct(F.concat(*[
        F.regexp_extract_all(value, F.lit(f"(?=([{characters}]{{{n}}}))"), 1) for n in sorted({len(s) for s in symbols})]))
    # The hash table is one literal: a symbol stands in the slot of its CRC-32, as often as it is listed.
    slots: list[list[str]] = [[] for _ in symbols]
    for s in symbols:
        slots[zlib.crc32(s.encode()) % len(slots)].append(s)
    table = F.from_json(F.lit(json.dumps(slots)), "array<array<string>>")

    def listed(piece: Column) -> Column:
        slot = F.get(table, (F.crc32(piece.cast("binary")) % len(slots)).cast("int"))
        return F.filter(slot, lambda s: (s == piece) & F.contains(value, s))

    return F.coalesce(F.flatten(F.transform(pieces, listed)), F.array().cast("array<string>"))


def track_pattern(symbols: list[str]) -> str:
    """Java regex matching any symbol as a whole term, case-insensitively."""
    terms = "|".join(re.escape(s) for s in sorted(set(symbols), key=lambda s: (-len(s), s)))
    return f"(?iu)(?<!{_TERM_CHAR})(?:{terms})(?!{_TERM_CHAR})"


def matches_track_terms(text: Column, symbols: list[str]) -> Column:
    """True when ``text`` mentions any symbol as a whole term, ignoring case."""
    if not symbols:
        return F.lit(False)
    return F.coalesce(text.rlike(track_pattern(symbols)), F.lit(False))
