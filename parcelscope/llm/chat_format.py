"""Recover the turns of chat transcripts and render them in one canonical form.

A transcript is plain text in which speakers are marked in one way or another, or not at
all. A hidden Markov model reads it line by line: its states say who speaks and whether the
line opens a turn; what it sees are speaker markers and plain features of the line. The
likeliest sequence of states, by Viterbi's algorithm, gives the turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame

from parcelscope.llm.texts import pieces, strings

ROLES = ("system", "user", "assistant")
NAMES = {"system": ("system", "instructions?", "context"),
         "user": ("user", "human", "question", "q", "customer", "prompter", "you", "me"),
         "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "model", "chatbot", "gpt")}
_MARKERS = {role: re.compile(
    rf"\s*(?:(?:[#*>\[(<|]|\*\*)*\s*(?:im_start\|?>?\s*)?)(?:{'|'.join(names)})\s*(?:[\])>|*]*\s*[:>]|[\])|>]+)\s*(?:\*\*)?\s*", re.IGNORECASE)
    for role, names in NAMES.items()}
_PLAIN = re.compile(r"\s*(?:<\|(?:im_end|end|eot_id)\|>|---+|===+)\s*")

# States: a role's opening line and its further lines.
STATES = tuple((role, opens) for role in ROLES for opens in (True, False))


def marker(line: str) -> tuple[str, int] | None:
    """The role that a line's opening marker names, and where the marker ends."""
    for role, form in _MARKERS.items():
        if m := form.match(line):
            return role, m.end()
    return None


def _seen(line: str, state: tuple[str, bool], after_blank: bool) -> float:
    """ln of the chance of a line's marker and features in a state."""
    role, opens = state
    found = marker(line)
    if found:
        total = log(0.97 if found[0] == role else 0.01) if opens else log(0.002)
    else:
        total = log(0.05) if opens else log(0.95)
        if opens and after_blank:
            total += log(4)
    if line.rstrip().endswith("?"):
        total += log({"user": 0.4, "assistant": 0.15, "system": 0.05}[role])
    if role == "system" and re.match(r"\s*(You are|Your task|Follow)\b", line):
        total += log(6)
    return total


def _moves(old: tuple[str, bool], new: tuple[str, bool]) -> float:
    if not new[1]:
        return log(0.6) if old[0] == new[0] else float("-inf")
    if new[0] == "system":
        return log(0.004)
    return log({("user", "assistant"): 0.38, ("assistant", "user"): 0.38, ("system", "user"): 0.36,
                ("system", "assistant"): 0.03}.get((old[0], new[0]), 0.012))


_START = {"system": log(0.2), "user": log(0.7), "assistant": log(0.1)}
_MOVES = [[_moves(a, b) for a in STATES] for b in STATES]


def parse_transcript(text: str) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn, in order. Blank lines at a turn's ends and lines that
    only part turns are dropped; a marker is cut off where it opens a turn. A text without
    any marker is the user's first turn, or more where blank lines and questions say so."""
    lines = text.split("\n")
    use = [(i, x) for i, x in enumerate(lines) if x.strip() and not _PLAIN.fullmatch(x)]
    if not use:
        return []
    scores, back = [], []
    for k, (i, line) in enumerate(use):
        blank = i > 0 and not lines[i - 1].strip()
        seen = [_seen(line, s, blank) for s in STATES]
        if not k:
            scores = [_START[r] + x if opens else float("-inf") for (r, opens), x in zip(STATES, seen, strict=True)]
            continue
        best = [max(range(len(STATES)), key=lambda a, b=b: scores[a] + _MOVES[b][a]) for b in range(len(STATES))]
        scores = [scores[a] + _MOVES[b][a] + seen[b] for b, a in enumerate(best)]
        back.append(best)
    path = [max(range(len(STATES)), key=scores.__getitem__)]
    for best in reversed(back):
        path.append(best[path[-1]])
    turns: list[tuple[str, list[str]]] = []
    last = 0
    for (i, line), state in zip(use, reversed(path), strict=True):
        role, opens = STATES[state]
        if opens:
            found = marker(line)
            turns.append((role, [line[found[1]:] if found else line]))
        else:
            turns[-1][1].extend(x for x in lines[last + 1:i] if not x.strip())
            turns[-1][1].append(line)
        last = i
    return [(role, "\n".join(part).strip()) for role, part in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """Canonical form: ``<|role|>``, a line break, the text and ``<|end|>`` for each turn."""
    return "\n".join(f"<|{role}|>\n{text}<|end|>" for role, text in turns)


def format_chats(transcripts: DataFrame) -> DataFrame:
    """``(conv_id, turns, formatted)`` for every row of ``transcripts (conv_id, text)``.

    ``turns`` are structs of ``role`` and ``text``. A null, empty or blank transcript has no
    turns and an empty form."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in pieces(batches):
            turns = [parse_transcript(x) for x in strings(batch)]
            told = [[{"role": r, "text": t} for r, t in x] for x in turns]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(told, kind), pa.array(map(render, turns), pa.string())],
                                             ["conv_id", "turns", "formatted"])

    rows = transcripts.select("conv_id", "text")
    return rows.mapInArrow(run, f"conv_id {dict(rows.dtypes)['conv_id']}, turns array<struct<role string, text string>>, formatted string")
