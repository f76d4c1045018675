"""Plain Python reference implementations of the order-dependent rules and graph algorithms, kept easy to verify."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise


def bursts(logins: list[tuple], within_s: int, min_fails: int) -> list[tuple]:
    """Return failed-login bursts as ``(user, first, last, fails)`` from ``(user, ip, event_type, epoch_s)`` tuples."""
    candidates = []
    for user in {login[0] for login in logins}:
        current_burst: list[int] = []
        for epoch_s, resets_burst in sorted(
            (epoch_s, event_type != "fail")
            for login_user, _, event_type, epoch_s in logins
            if login_user == user
        ):
            if current_burst and epoch_s > current_burst[0] + within_s:
                candidates.append((user, current_burst))
                current_burst = []
            current_burst = [] if resets_burst else [*current_burst, epoch_s]
        candidates.append((user, current_burst))
    return [
        (user, fails[0], fails[-1], len(fails))
        for user, fails in candidates
        if len(fails) >= min_fails
    ]


def one_to_one(
    payments: list[tuple], receipts: list[tuple], tolerance_s: int
) -> list[tuple]:
    """Reconcile ``(tx_id, order_id, epoch_s)`` payments one-to-one with ``(tx_id, channel, epoch_s)`` receipts."""

    def sort_by_time(entries: list[tuple]) -> list[tuple]:
        return sorted(entries, key=lambda entry: (entry[2], entry[1] is None, entry[1]))

    unmatched_receipts = defaultdict(list)
    for receipt in sort_by_time(receipts):
        unmatched_receipts[receipt[0]].append(receipt)
    outcomes = []
    for tx_id, order_id, epoch_s in sort_by_time(payments):
        matched_receipt = next(
            (
                receipt
                for receipt in unmatched_receipts[tx_id]
                if abs(receipt[2] - epoch_s) <= tolerance_s
            ),
            None,
        )
        if matched_receipt:
            unmatched_receipts[tx_id].remove(matched_receipt)
            outcomes.append((tx_id, order_id, epoch_s, *matched_receipt[1:], "matched"))
        else:
            outcomes.append((tx_id, order_id, epoch_s, None, None, "unmatched_pay"))
    for remaining in unmatched_receipts.values():
        outcomes += [
            (tx_id, None, None, channel, epoch_s, "unmatched_receipt")
            for tx_id, channel, epoch_s in remaining
        ]
    return outcomes


def window_counts(events: list[tuple], size_s: int, slide_s: int) -> Counter:
    """Count ``(key, epoch_s)`` events per ``(window_end, key)``."""
    return Counter(
        (start + size_s, key)
        for key, epoch_s in events
        for start in range(epoch_s // slide_s * slide_s, epoch_s - size_s, -slide_s)
    )


def rankings(counts: Counter, top_n: int) -> list[tuple]:
    """Return each window's top keys as ``(window_end, key, count, rank)`` from :func:`window_counts` output."""
    leaderboards = defaultdict(list)
    for (end, key), count in counts.items():
        leaderboards[end].append((-count, key))
    return [
        (end, key, -count, rank)
        for end, leaderboard in leaderboards.items()
        for rank, (count, key) in enumerate(sorted(leaderboard)[:top_n], start=1)
    ]


def co_occurring_pairs(
    events: list[tuple], within_s: int, min_shared_keys: int
) -> list[tuple]:
    """Return co-occurring actors as ``(a, b, key_count)`` from ``(actor, key, epoch_s)`` events."""
    co_occurrences = {
        (a[0], b[0], a[1])
        for a, b in combinations(sorted(events), 2)
        if a[0] != b[0] and a[1] == b[1] and abs(a[2] - b[2]) <= within_s
    }
    return [
        (*pair, key_count)
        for pair, key_count in Counter(entry[:2] for entry in co_occurrences).items()
        if key_count >= min_shared_keys
    ]


def neighbours(memberships: list[tuple]) -> dict[int, set[int]]:
    """Build an adjacency map from ``(node, group)`` tuples, linking nodes that share a group."""
    groups = defaultdict(set)
    adjacency = defaultdict(set)
    for node, group in memberships:
        groups[group].add(node)
    for node, group in memberships:
        adjacency[node] |= groups[group]
    return dict(adjacency)


def distances(adjacency: dict[int, set[int]], source: int) -> dict[int, int]:
    """Return the hop count from ``source`` to every reachable node, using breadth-first search."""
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def page_rank(requests: list[tuple]) -> dict[str, float]:
    """Compute PageRank scores from ``(ip, epoch_s, url)`` requests."""
    out_links = {url: [] for _, _, url in requests}
    for (ip, epoch_s, url), (next_ip, next_epoch_s, next_url) in pairwise(
        sorted(requests)
    ):
        if ip == next_ip and url != next_url and next_epoch_s - epoch_s <= 1800:
            out_links[url].append(next_url)
    scores = dict.fromkeys(out_links, 1 / len(out_links))
    for _ in range(20):
        dangling_mass = sum(scores[url] for url in out_links if not out_links[url])
        contributions = dict.fromkeys(out_links, dangling_mass / len(out_links))
        for url, targets in out_links.items():
            for target in targets:
                contributions[target] += scores[url] / len(targets)
        scores = {
            url: 0.15 / len(out_links) + 0.85 * contribution
            for url, contribution in contributions.items()
        }
    return scores
