"""Plain Python versions of what the operators compute, one text or table at a time."""

from __future__ import annotations

import collections
import hashlib
import itertools
import re

WORD = re.compile("[^\x20\x09-\x0D]+")


def quality_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD.findall(text)
    runs = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def unrepeated_words(texts: dict[int, str], line_words: int, min_words: int) -> dict[int, list[str]]:
    """What is left of each text without the lines and passages that stand earlier."""
    seen, left = {}, {}
    for i, text in sorted(texts.items()):
        words, lines = WORD.findall(text), [tuple(found) for line in text.split("\n") if (found := WORD.findall(line))]
        bounds = [0, *itertools.accumulate(map(len, lines))]
        passages = [(a, a + min_words, tuple(words[a:a + min_words])) for a in range(len(words) - min_words + 1)]
        for k, a in enumerate(bounds):
            last = next((m for m in range(k + 1, len(bounds)) if bounds[m] - a >= line_words), None)
            if last:
                passages.append((a, bounds[last], ("lines", *lines[k:last])))
        gone = set()
        for a, b, content in sorted(passages, key=lambda p: p[:2]):
            first, end = seen.setdefault(content, (i, b))
            gone.update(range(max(a, end) if first == i else a, b))
        left[i] = [word for k, word in enumerate(words) if k not in gone]
    return left


def known_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """(start, rank, end) of assigned values, access keys and hexadecimal runs."""
    text = text or ""
    assign = r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])|(?:[Pp][Aa][Ss][Ss][Ww][Dd])|(?:[Ss][Ee][Cc][Rr][Ee][Tt])|(?:[Tt][Oo][Kk][Ee][Nn])|(?:[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def conversation_digest(turns: list[tuple]) -> tuple[int, str, int, str]:
    """Turn count, digest of turns, learned characters and their digest for (turn, role, text) rows in order."""
    rows = [(role or "", text or "") for _, role, text in turns]
    learned = "".join(text for role, text in rows if role == "assistant")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(rows), sha("".join(f"{r}\n{t}\n" for r, t in rows)), len(learned), sha(learned)
