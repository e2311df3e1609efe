"""Edge-case input tables. All text is synthetic, and malformed values are intentional."""

import itertools
import random

from tests.builders import (
    EPOCH,
    LEXICON,
    NAN,
    STOP_WORDS,
    alert,
    comment,
    fetched_post,
    message,
    reply,
    snapshot,
    submission,
)
from tonewatch.schemas import ALERT_TOPICS, COMMENTS, COMPOUND, SUBMISSIONS

FRAGMENTS = [
    *"good GOOD great bad BAD idiot sick plain vague very slightly not never but BUT".split(),
    *"the a is don't cats cat 42 PARTY RRTT R#T @ann @ #tag :) **good** a_b $4.50 it's".split(),
    *[
        "http://x.example/a",
        "http",
        "www.x.example",
        '<a href="',
        "http '",
        "|----------|",
    ],
    *["café", "добро", "好", "👍", "👩‍💻", "3️⃣", "क्‍ष", '"', "\\", ",", "!"],
]
SEPARATORS = [" "] * 12 + [
    "",
    "  ",
    "\r\n",
    *"\n\r\t\x00\x01\x0b\x1c\x85\xa0\u2028\ufeff",
]
SPECIAL_TEXTS = [None, "", " ", "NA", "null", "👍", "BAD IDIOT", "not not bad " * 400]
COMMUNITIES = ["AskTheLantern"] * 4 + [
    "gigglewick",
    "cats",
    "Cats",
    "cats ",
    "a/b=%",
    "",
    "猫" * 99,
]
AUTHORS = ["ann", "Ann", "bo", "", None]

INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    '"text"',
    '[{"id": "x", "timestamp": 1}]',
    '{"id": "x", "timestamp": 1',
    '{"id": "x", "timestamp": 1} trailing',
    '{"id": "x", "timestamp": 1},{"id": "y", "timestamp": 2}',
    "{'id': 'x', 'timestamp': 1}",
]
EDGE_CASE_PAYLOADS = [
    "{}",
    '{"id": null, "timestamp": 1}',
    '{"ID": "x", "timestamp": 1}',
    '{"id": "x", "timestamp": "12"}',
    '{"id": "x", "timestamp": 2147483648}',
    f'{{"id": 7, "timestamp": {EPOCH}, "body": {{"a": [1, true]}}, "upvotes": 2.5, "over_18": 1}}',
    f' {{"id": "a", "id": "b", "timestamp": {EPOCH}, "upvotes": 1, "upvotes": "x"}}\n',
    f'{{"id": "x", "timestamp": {EPOCH}, "comments": "no list", "upvote_ratio": "0.5"}}',
    f'{{"id": "y", "timestamp": {EPOCH}, "comments": [1, null, ["bad"]], "upvote_ratio": 1}}',
    '{"id": "early", "timestamp": -86401, "subreddit": "cats", "body": "bad"}',
    '{"id": "far", "timestamp": 2147483647, "subreddit": "cats", "upvotes": 2147483647}',
]


def random_edge_case_text(rng: random.Random) -> str | None:
    """Return a random concatenation of edge-case fragments, or one of ``SPECIAL_TEXTS``."""
    if rng.random() < 0.15:
        return rng.choice(SPECIAL_TEXTS)
    return "".join(
        rng.choice(FRAGMENTS) + rng.choice(SEPARATORS)
        for _ in range(rng.randrange(1, 15))
    )


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows, keyed by table name."""
    rng = random.Random(1)
    return {
        "comment_messages": _generate_comments(rng)
        + _generate_invalid_messages(f"{COMMENTS.topic_prefix}AskTheLantern"),
        "submission_messages": _generate_submissions(rng)
        + _generate_invalid_messages(f"{SUBMISSIONS.topic_prefix}cats"),
        "alert_messages": _generate_alerts(rng)
        + _generate_invalid_messages(ALERT_TOPICS[0]),
        "classifier_replies": _generate_replies(rng),
        "api_comments": _generate_fetched_posts(rng),
        "api_submissions": _generate_fetched_posts(rng),
        "community_snapshots": _generate_snapshots(rng),
        "toxicity_corpus": _corpus(rng, [0, 0, 0, 1, 1, 2, None]),
        "sentiment_corpus": _corpus(
            rng, [-1.0, -1e-300, -0.0, 0.0, 0.5, 1.0, NAN, None]
        ),
        "lexicon": LEXICON,
        "stop_words": STOP_WORDS,
        "communities": [
            {"subreddit": "AskTheLantern", "panel_group": "general"},
            {"subreddit": "cats", "panel_group": "countries"},
            {"subreddit": "silent", "panel_group": "general"},
            {"subreddit": "gigglewick", "panel_group": None},
        ],
    }


def _random_send_time(rng: random.Random) -> float:
    return rng.choice(
        [0, 119.999999, 120, 120.000001, 180, 240, 3600, 86400, 86400.000001, 90000]
    )


def _random_post_fields(rng: random.Random) -> dict:
    return {
        "id": rng.choice(["hot", f"p{rng.randrange(40)}", f"P{rng.randrange(40)}"]),
        "timestamp": EPOCH + rng.choice([0, 0, 0, 65, -1]),
        "subreddit": rng.choice([*COMMUNITIES, None]),
        "author": rng.choice(AUTHORS),
        "upvotes": rng.choice([-5, 0, 2147483647, None]),
        "sent": _random_send_time(rng),
    }


def _texts(rng: random.Random) -> list[str | None]:
    return [random_edge_case_text(rng) for _ in range(rng.randrange(5))]


def _generate_comments(rng: random.Random) -> list[dict]:
    return [
        comment(number, random_edge_case_text(rng), **_random_post_fields(rng))
        for number in range(300)
    ]


def _generate_submissions(rng: random.Random) -> list[dict]:
    comment_lists = [None, [None], *(_texts(rng) for _ in range(150))]
    return [
        submission(
            number, texts, title=random_edge_case_text(rng), **_random_post_fields(rng)
        )
        for number, texts in enumerate(comment_lists)
    ]


def _generate_alerts(rng: random.Random) -> list[dict]:
    def random_alert_fields() -> dict:
        return {
            **_random_post_fields(rng),
            "body": random_edge_case_text(rng),
            COMPOUND: rng.choice([-1, -0.5, None, "low"]),
        }

    return [
        alert(number, rng.choice(ALERT_TOPICS), **random_alert_fields())
        for number in range(150)
    ]


def _generate_invalid_messages(topic: str) -> list[dict]:
    message_ids = itertools.count(1000)
    valid_payload = comment(0)["payload"]
    wrong_topic_messages = [
        message(next(message_ids), name, valid_payload)
        for name in (topic.lower(), f" {topic}", "")
    ]
    return wrong_topic_messages + [
        message(next(message_ids), topic, payload)
        for payload in INVALID_PAYLOADS + EDGE_CASE_PAYLOADS
    ]


def _generate_replies(rng: random.Random) -> list[dict]:
    toxic, non_toxic = (
        {"label": label, "score": 0.5} for label in ("LABEL_1", "LABEL_0")
    )
    score_variants = [
        *(None, [], [None], [[]], [[], [toxic]], [[toxic, None]]),
        *(
            [[toxic, {**non_toxic, "score": score}]]
            for score in (None, NAN, 0.1, 0.5, 0.9)
        ),
        *([[non_toxic, toxic]], [[{**toxic, "label": None}]], [[toxic], [non_toxic]]),
    ]
    replies = [
        reply(number, replied=_random_send_time(rng), scores=rng.choice(score_variants))
        for number in range(20, 320)
    ]
    return replies + replies[:30]


def _generate_fetched_posts(rng: random.Random) -> list[dict]:
    parent_ids = {
        "self": "t1_self",
        "x": "t1_y",
        "y": "t1_x",
        "z": "t1_y",
        "none": None,
        "0": "t3_s",
    }
    for number in range(1, 90):
        parent_candidates = [f"t1_{number - 1}"] * 12 + [
            f"t1_{rng.randrange(number)}",
            "t1_0",
        ]
        parent_ids[str(number)] = rng.choice(
            [*parent_candidates, "t3_other", "t1_missing"]
        )

    def random_author() -> dict | None:
        return rng.choice(
            [{"name": name} for name in AUTHORS] + [{"name": "cy"}] * 9 + [None]
        )

    def build_post_version(post_id: str, fetch_time: float) -> dict:
        embedded_comments = [
            {"author": random_author(), "body": text} for text in _texts(rng)
        ]
        return fetched_post(
            post_id,
            fetch_time,
            author=random_author(),
            subreddit=rng.choice(
                [{"display_name": name} for name in COMMUNITIES] + [None]
            ),
            body=random_edge_case_text(rng),
            title=random_edge_case_text(rng),
            parent_id=parent_ids[post_id],
            edited=rng.choice([None, EPOCH + 0.5, float(EPOCH)]),
            score=rng.choice([None, -3, 7]),
            ups=rng.choice([None, 0, 7]),
            num_comments=rng.choice([None, 0, 1, 2, 3, 9]),
            comments=rng.choice([None, [None], *[embedded_comments] * 8]),
        )

    fetch_times = [0, 179.5, 180, 3599, 3600, 90000]
    post_versions = [
        build_post_version(post_id, t)
        for post_id in parent_ids
        for t in rng.sample(fetch_times, rng.randint(1, 3))
    ]
    return post_versions + post_versions[:15]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    metric_values = [-0.5, -0.25, -0.25, -0.0, 0.0, 79.5, 80.0, 200.0, NAN, None]
    return [
        snapshot(community, 1200 * step, rng.choice(metric_values))
        for community in sorted(set(COMMUNITIES))
        for step in rng.sample(range(30), 24)
    ]


def _corpus(rng: random.Random, labels: list) -> list[dict]:
    row_ids = rng.sample(range(-500, 5000), 250)
    return [
        {
            "row_id": row_id,
            "comment": random_edge_case_text(rng),
            "label": rng.choice(labels),
        }
        for row_id in row_ids
    ]
