"""A small dataset covering the edge cases that the jobs must handle.

All data, including the malformed archive lines, is synthetic.
"""

import math
import random

# 2024-01-01 00:00:00 UTC, when the live feed begins.
START_TIMESTAMP = 1_704_067_200
HOUR, DAY, MICROS = 3600, 86_400, 1_000_000

MOVIES = [
    (1, "Paper Harbour, The (1994)", "Farce|Saga"),
    (2, "Echo (1984) (1956)", "Saga"),
    (3, "Tight(1999)", "Saga|Saga|Quest"),
    (4, "No Year", "Quest||Farce"),
    (5, None, None),
    (6, "", ""),
    (7, "Twin (2001)", " Farce|farce"),
    (8, "Twin (2001)", "|"),
    (9, "Wide (１９９９)", "Féerie"),
    (10, "Glued(1970) then spaced (1980)", "Heist"),
    (11, "Two\nlines (1961) (1962)", "Heist|Quest"),
    (12, "", "𝔸rt|￮"),
    (-13, "Below Zero (2030)", "Saga"),
    (5_000_000_014, "Span (1990-1995) (19999)", "Quest"),
    (15, "Never Rated (1955)", "Puppetry"),
    (16, "Only Unrated Rows (1957)", "Farce"),
]
UNLISTED_ITEM_ID = 99
RATED_ITEMS = [*(movie[0] for movie in MOVIES[:14]), UNLISTED_ITEM_ID]
USERS = [*range(1, 44), -7, 2**63 - 1]

EDGE_CASE_RATING_LINES = [
    *(
        "",
        "   ",
        "\t",
        "user::item::stars::time",
        "1::2::3",
        "1::2::3::4::5",
        "1,2,3,4",
    ),
    *(
        " 1 :: 2 :: 3.5 :: 4 ",
        "001::002::04.50::-5",
        "1:::2::3::4",
        "::2::3::4",
        '"1"::2::3::4',
    ),
    *(
        "1::2::NA::4",
        "1::2::3,5::4",
        "1::2::４::4",
        "1::2::3.::4",
        "1::2::.5::4",
        "+1::2::3::4",
    ),
    *(
        "1::2::0::4",
        "1::2::5.5::4",
        "1::2::-1::4",
        "1::2::3.25::4",
        "1::2::3::4.25",
        "1::2::3::",
    ),
    *(
        "1\t::2::3::4",
        "1::2::3::4 ",
        "1::2::1e0::4",
        f"{'9' * 19}::2::3::4",
        "~#" * 1500,
    ),
    f"{'9' * 18}::777::0.5::0",
]
EDGE_CASE_MOVIE_LINES = [
    *(
        "",
        "  ",
        "20",
        "21::Short",
        "22::A::B::C",
        " 23 ::Padded (1999)::Saga",
        "m24::Bad::Saga",
    ),
    *(
        "::No id::Saga",
        "1::Another entry (2005)::Quest",
        "01::Zero first::Heist",
        "25:::Colon::",
    ),
]


def tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for all input tables."""
    rng = random.Random(7)
    ratings = _ratings(rng, 900, USERS, RATED_ITEMS)
    ratings += [(100 + n, 1, 4.0, START_TIMESTAMP - n * DAY) for n in range(40)]
    ratings += [(1, 1, 5.0, START_TIMESTAMP - DAY)] * 150
    ratings += [(2, 16, None, 5), (3, 16, math.nan, None), (500, 1, None, 0)]
    probe = (
        _ratings(rng, 200, [*USERS, 600, 601], [*RATED_ITEMS, 15, 16, 98])
        + ratings[::40]
    )
    feed = _generate_rating_feed(rng, ratings)
    rating_lines = [
        "::".join(map(str, row)) for row in ratings
    ] + EDGE_CASE_RATING_LINES * 2
    movie_lines = [
        f"{i}::{t or ''}::{g or ''}".replace("\n", " ") for i, t, g in MOVIES
    ]
    return {
        "ratings": ratings,
        "movies": MOVIES,
        "probe_ratings": probe + probe[:10],
        "rating_feed": feed,
        "score_requests": _requests(rng, feed),
        "movie_changes": _generate_movie_changes(rng),
        "rating_lines": [(f"r{rng.randrange(3)}.dat", line) for line in rating_lines],
        "movie_lines": [
            (f"m{rng.randrange(2)}.dat", line)
            for line in (movie_lines + EDGE_CASE_MOVIE_LINES) * 2
        ],
    }


def _random_rating(rng: random.Random) -> float | None:
    return rng.choices([rng.randint(1, 10) / 2, 4.0, None, math.nan], [60, 34, 3, 3])[0]


def _ratings(
    rng: random.Random, n_rows: int, users: list[int], items: list[int]
) -> list[tuple]:
    year_start = START_TIMESTAMP - 365 * DAY
    return [
        (
            rng.choice(users),
            rng.choice(items),
            _random_rating(rng),
            rng.choice(
                [
                    None,
                    0,
                    year_start,
                    year_start - 1,
                    *[START_TIMESTAMP - rng.randrange(10**8)] * 12,
                ]
            ),
        )
        for _ in range(n_rows)
    ]


def _generate_rating_feed(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    events = []
    for event_id in range(240):
        user = rng.choice([1, 1, 2, 3, 700])
        item = rng.choice([*RATED_ITEMS, 15, 98])
        rated_at = (
            START_TIMESTAMP
            + rng.choice([0, 1, 8]) * DAY
            + rng.randrange(8) * 1800
            + event_id % 2
        )
        delay = rng.choice([0, 5, HOUR, DAY, 3 * DAY]) * MICROS + rng.choice([0, 0, 1])
        withdrawn = rng.random() < 0.1
        rating = None if withdrawn and event_id % 2 else _random_rating(rng)
        received_at = rated_at * MICROS + delay
        events.append((event_id, user, item, rating, rated_at, withdrawn, received_at))
    # Replayed events with the same user, movie and timestamp as a historical rating.
    for event_id, (user, item, _, rated_at) in enumerate(ratings[900:906], start=1000):
        events.append(
            (
                event_id,
                user,
                item,
                1.0,
                rated_at,
                event_id % 2 == 0,
                START_TIMESTAMP * MICROS,
            )
        )
    events += rng.sample(events, 30)
    rng.shuffle(events)
    return events


def _requests(rng: random.Random, feed: list[tuple]) -> list[tuple]:
    requests = [
        (
            rng.choice([user] * 8 + [None, 800]),
            item,
            ts - rng.choice([-1, 0, 60, HOUR, HOUR + 1]),
        )
        for _, user, item, _, ts, _, _ in feed[:160]
        if ts >= START_TIMESTAMP
    ]
    return [
        (request_id, *request)
        for request_id, request in enumerate(requests + requests[:5])
    ]


def _generate_movie_changes(rng: random.Random) -> list[tuple]:
    changes = []
    for change_id in range(24):
        removed = rng.random() < 0.3
        _, title, genres = (None, None, None) if removed else rng.choice(MOVIES)
        changed_at = (START_TIMESTAMP + rng.choice([0, 2, 9]) * DAY) * MICROS
        item = rng.choice([1, 2, 3, 5, 7, 40, 41, 42, UNLISTED_ITEM_ID])
        changes.append((change_id, item, title, genres, removed, changed_at))
    return changes
