"""A plain-Python statement of the allocation rules, for checking the Spark
jobs on small random inputs. Requests are (seq, person, item) tuples."""

from __future__ import annotations

from collections import Counter, defaultdict


def award(requests, rule="compat"):
    length = Counter(p for _, p, _ in requests)
    demand = Counter(i for _, _, i in requests)
    rows = defaultdict(list)
    for s, p, i in sorted(requests):
        rows[i].append((s, p))
    out = {}
    for item, rs in rows.items():
        if rule == "compat":
            first_len = length[rs[0][1]]
            beaters = [(s, p) for s, p in rs if length[p] < first_len]
            winner = beaters[-1][1] if beaters else rs[0][1]
        else:
            winner = min(rs, key=lambda sp: (length[sp[1]], sp[0]))[1]
        seq = min(s for s, p in rs if p == winner)
        out[item] = (seq, winner, item, demand[item])
    return list(out.values())


def cap(awards, limit, room=None):
    by_person = defaultdict(list)
    for a in awards:
        by_person[a[1]].append(a)
    kept = []
    for person, rows in by_person.items():
        rows.sort(key=lambda a: (a[3], -a[0]))
        n = limit if room is None else min(limit, room[person])
        kept += rows[:n]
    return [(s, p, i) for s, p, i, _ in kept]


def allocate(requests, limit=3, rule="compat"):
    return cap(award(requests, rule), limit)


def refill(requests, limit=3):
    result = [(s, p, i, 1) for s, p, i in allocate(requests, limit)]
    pool = list(requests)
    rnd = 1
    while True:
        sold = {i for _, _, i, _ in result}
        held = Counter(p for _, p, _, _ in result)
        pool = [r for r in pool if r[2] not in sold and held[r[1]] < limit]
        if not pool:
            return result
        rnd += 1
        room = {p: limit - held[p] for _, p, _ in pool}
        result += [(s, p, i, rnd) for s, p, i in cap(award(pool), limit, room)]


def max_matching(requests, limit=3):
    """Size of the largest allocation, by augmenting paths."""
    edges = defaultdict(set)
    for _, p, i in requests:
        edges[p].add(i)
    owner = {}
    held = defaultdict(set)

    def grow(person, seen):
        for item in sorted(edges[person]):
            if item in seen:
                continue
            seen.add(item)
            if item not in owner or grow(owner[item], seen):
                if item in owner:
                    held[owner[item]].discard(item)
                owner[item] = person
                held[person].add(item)
                return True
        return False

    for person in sorted(edges):
        for _ in range(limit):
            if not grow(person, set()):
                break
    return len(owner)
