"""Repair of one conversation by a search over all edits, cheapest and then
least in the alphabet first."""

import hashlib
import heapq
import re

WORD = re.compile(r"[^\x20\x09-\x0D]")
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        signs = WORD.findall(text)
        again = (role, text) in seen
        seen.add((role, text))
        found.append("blank" if not signs else "duplicate" if again else "truncated" if signs[-1] not in ".!?" else None)
    return found


def repair(turns):
    """``(cost, audit, lines)`` for ``(turn, role, text)`` rows in order."""
    found = faults(turns)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, said, lines = heapq.heappop(heap)
        if at == len(turns) and said in ("", "a"):
            return cost, audit, lines
        if (at, said) in done:
            continue
        done.add((at, said))

        def push(more, edit, step, who, line=()):
            heapq.heappush(heap, (cost + more, audit + edit, at + step, who, lines + line))

        speakers = [r for r in ("user", "assistant") if r[0] in FOLLOWS[said]]
        for role in speakers:
            push(5, "I", 0, role[0], (f"{role}:",))
        if at < len(turns):
            _, own, text = turns[at]
            push(2, "D", 1, said)
            if found[at] not in ("blank", "duplicate"):
                late = 5 * (found[at] == "truncated")
                if own[:1] and own[0] in FOLLOWS[said]:
                    push(late, "K", 1, own[0], (f"{own}:{text}",))
                for role in speakers:
                    push(late + 1, "R", 1, role[0], (f"{role}:{text}",))


def report(turns):
    """The columns of the library's report after ``conv_id``, for rows in any order."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    cost, audit, lines = repair(turns)
    found, numbers = faults(turns), {t for t, _, _ in turns if t is not None}
    speakers = [role[:1] for _, role, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(found.count(kind) for kind in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:])),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
