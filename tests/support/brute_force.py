"""Reference implementations of the service's rate-limiting rules, kept simple to verify."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from fractions import Fraction
from itertools import count

from tests.support.made_up import Request

LIMITS = {"global": (50, 1000), "identify": (1, 5000)}


def group_by_key(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def build_request_queues(
    requests: Iterable[Request],
) -> dict[tuple[str, str], list[Request]]:
    """Group admitted requests by quota type and client, in processing order."""
    admitted = [
        request
        for request in requests
        if request.request_key in LIMITS
        and (
            request.expires_at_ms is None
            or request.expires_at_ms + 5000 >= request.arrival_ms
        )
    ]
    admitted.sort(key=lambda request: (request.arrival_ms, request.request_id))
    return group_by_key(
        admitted, lambda request: (request.request_key, request.client_id)
    )


def grants(requests: Iterable[Request]) -> list[tuple[int, int]]:
    """Return sorted ``(request_id, grant_ms)`` pairs under the default rate limits."""
    pairs = []
    for (quota_type, _), queue in build_request_queues(requests).items():
        grant_times = sliding_log(
            [request.arrival_ms for request in queue], *LIMITS[quota_type]
        )
        pairs += zip((request.request_id for request in queue), grant_times)
    return sorted(pairs)


def sliding_log(arrivals: list[int], burst: int, period: int) -> list[int]:
    grant_times: list[int] = []
    for arrival in arrivals:
        lower_bounds = [arrival, *grant_times[-1:]]
        if len(grant_times) >= burst:
            lower_bounds.append(grant_times[-burst] + period)
        grant_times.append(max(lower_bounds))
    return grant_times


def simulate_load_shedding(
    requests: list[tuple[int, int | None]], burst: int, period: int
) -> list[int | None]:
    """Return the grant time for each ``(arrival, deadline)``, or None if it misses the deadline."""
    grant_times: list[int] = []
    outcomes = []
    for arrival, deadline in requests:
        time = (
            max(arrival, grant_times[-burst] + period)
            if len(grant_times) >= burst
            else arrival
        )
        meets_deadline = deadline is None or time <= deadline
        grant_times += [time] * meets_deadline
        outcomes.append(time if meets_deadline else None)
    return outcomes


def fixed_window(arrivals: list[int], burst: int, period: int) -> list[int]:
    grant_times: list[int] = []
    window_start, window_count = None, 0
    for arrival in arrivals:
        time = max([arrival, *grant_times[-1:]])
        if window_start is None or time >= window_start + period:
            window_start, window_count = time, 0
        elif window_count == burst:
            time = window_start = window_start + period
            window_count = 0
        window_count += 1
        grant_times.append(time)
    return grant_times


def token_bucket(arrivals: list[int], burst: int, period: int) -> list[int]:
    grant_times: list[int] = []
    rate = Fraction(burst, period)
    tokens = Fraction(burst)
    now = arrivals[0]
    for arrival in arrivals:
        time = max(arrival, now + max(1 - tokens, 0) / rate)
        tokens = min(tokens + (time - now) * rate, burst) - 1
        now = time
        grant_times.append(int(time))
    return grant_times


def compute_waits(arrivals: list[int], grant_times: list[int]) -> list[int]:
    return [grant - arrival for arrival, grant in zip(arrivals, grant_times)]


def find_minimal_burst(
    arrivals: list[int], period: int, max_wait: int
) -> tuple[int, int]:
    """Return the smallest burst that satisfies ``max_wait`` and the resulting longest wait."""
    for burst in count(1):
        longest_wait = max(
            compute_waits(arrivals, sliding_log(arrivals, burst, period))
        )
        if longest_wait <= max_wait:
            return burst, longest_wait
