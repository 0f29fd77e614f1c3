"""The kill-line grammar.

A kill line reads ``:crossed_swords: `HH:MM` <emoji> `[Clan]`**Killer** matou
<emoji> `[Clan]`**Victim**``. Two dialects exist: the lenient one (default)
allows a missing time and any number of emoji before each player; the strict
one needs the time and exactly one emoji before each player.

The patterns are written in Python regex notation, as the grammar is defined,
and translated for Java's regex engine so that Spark matches exactly what the
Python engine would: ``\\s`` is every Unicode white space character including
U+001C-U+001F, ``\\d`` is any Unicode decimal digit and ``.`` is any character.
The leftmost match on a line counts; lazy groups take the shortest text that
lets the line match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lenient kill-line grammar (groups: time, killer clan, killer, victim clan, victim).
LENIENT_PATTERN = (
    r":crossed_swords:\s+(?:`(\d{2}:\d{2})`\s+)?(?:<[^>]+>\s+)*`\[(.+?)\]`\*\*(.+?)\*\*"
    r"\s+matou\s+(?:<[^>]+>\s+)*`\[(.+?)\]`\*\*(.+?)\*\*"
)

# Strict kill-line grammar (same groups; the time is required).
STRICT_PATTERN = (
    r":crossed_swords:\s+`(\d{2}:\d{2})`\s+<[^>]+>\s+`\[(.+?)\]`\*\*(.+?)\*\*"
    r"\s+matou\s+<[^>]+>\s+`\[(.+?)\]`\*\*(.+?)\*\*"
)

# Literals every kill line contains; a cheap test before the regex runs.
REQUIRED_LITERALS = (":crossed_swords:", "matou")

# Group order in both patterns.
GROUPS = ("time", "killer_clan", "killer", "victim_clan", "victim")


def to_java(pattern: str) -> str:
    """Java form of a Python pattern with Python's Unicode classes.

    ``(?U)`` gives Unicode ``\\s``/``\\d``, ``(?s)`` lets ``.`` match any
    character, and U+001C-U+001F are added to ``\\s`` (Python counts them as
    white space, Java's Unicode class does not).
    """
    return "(?Us)" + pattern.replace(r"\s", r"[\s\x1c-\x1f]")


def might_be_kill(line: Column) -> Column:
    """Necessary condition for a match, evaluated before any regex."""
    cond = None
    for lit in REQUIRED_LITERALS:
        c = F.instr(line, lit) > 0
        cond = c if cond is None else (cond & c)
    return cond


# Joins the five groups inside one replacement; lines holding it take the slow path.
_SEP = "\u0001"


def kill_fields(line: Column, pattern: str) -> dict[str, Column]:
    """Expressions for the matched text and the five groups of ``pattern`` on ``line``.

    ``match`` is the empty string when the line is not a kill; an unmatched
    optional time group is also the empty string.
    """
    java = to_java(pattern)
    return {"match": F.regexp_extract(line, java, 0), **groups_of_match(F.regexp_extract(line, java, 0), pattern)}


def groups_of_match(match: Column, pattern: str) -> dict[str, Column]:
    """The five groups, read from the matched text alone.

    Matching the pattern anchored to the matched text takes the same path as
    the search did, so the groups are the same. One replacement yields all
    five at once; text containing the separator falls back to one extraction
    per group.
    """
    anchored = "\\A(?:" + to_java(pattern) + ")\\z"
    replacement = _SEP.join(f"${i}" for i in range(1, len(GROUPS) + 1))
    fast = F.split(F.regexp_replace(match, anchored, replacement), _SEP, -1)
    slow = F.array(*[F.regexp_extract(match, anchored, i) for i in range(1, len(GROUPS) + 1)])
    parts = F.when(F.instr(match, _SEP) > 0, slow).otherwise(fast)
    return {name: parts[i] for i, name in enumerate(GROUPS)}
