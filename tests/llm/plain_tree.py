"""The tree of conversation beginnings in plain Python, to compare with."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict


def nodes(turns):
    """Nodes of {conversation: [(role, text), ...]} as rows."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(turns):
        path = tuple(turns[c])
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[:d - 1]].add(path[:d])
        ends[path].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[b] for b in below)
    return sorted(((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
                    hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members), key=repr)
