"""Row-by-row Python reference implementations for results that cannot be expressed in SQL."""

import ast
import json
import warnings
from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache

import regex

START_TIMESTAMP = datetime(2021, 6, 26)
POST_COLUMNS = (
    "id created_at date tweet user_id user_id_str username nlikes nretweets".split()
)
PUBLISHED_COLUMNS = [*POST_COLUMNS, "lang"]


def select_columns(row: dict, *columns: str) -> tuple:
    return tuple(row[name] for name in columns)


def nulls_first_key(*values: object) -> tuple:
    return tuple((value is not None, value) for value in values)


def number(text: str | None) -> int | None:
    return (
        int(text)
        if text and text.isascii() and text.isdigit() and int(text) < 2**63
        else None
    )


@cache
def time_of(date: str | None) -> datetime | None:
    try:
        timestamp = datetime.strptime(date or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if str(timestamp) == date else None


@cache
def search_terms(text: str | None) -> set[str]:
    return set(regex.findall(r"[#@]?[\p{L}\p{N}_]+", (text or "").lower()))


def matches(keyword: str, tweet: str | None) -> bool:
    return bool(search_terms(keyword)) and search_terms(keyword) <= search_terms(tweet)


def tokenize(text: str) -> list[str]:
    raw_tokens = regex.split(r"[ \t\n\v\f\r]", text.lower())
    return [
        token
        for raw_token in raw_tokens
        if (token := "".join(filter(str.isalpha, raw_token)))
    ]


def lemmatize_posts(tables: dict, posts: list[dict]) -> list[list[str]]:
    lemmas = {row["form"]: row["lemma"] for row in tables["lemmas"]}
    return [
        [lemmas.get(token, token) for token in tokenize(post["tweet"] or "")]
        for post in posts
    ]


def extract_content_words(tables: dict, posts: list[dict]) -> list[list[str]]:
    stop_words = {row["word"] for row in tables["stop_words"]}
    return [
        [word for word in words if word not in stop_words]
        for words in lemmatize_posts(tables, posts)
    ]


def ngrams(words: list[str], n: int) -> list[str]:
    return ["_".join(words[start : start + n]) for start in range(len(words) - n + 1)]


def classify_sentiment(text: str, polarity_terms: list[dict]) -> str:
    lexicon = {row["term"]: row for row in polarity_terms}
    score, sign = 0, 1
    for token in tokenize(text):
        entry = lexicon.get(token, {"polarity": 0, "negator": False})
        score = score + sign * entry["polarity"]
        sign = -1 if entry["negator"] else 1
    return "positive" if score > 0 else "negative" if score < 0 else "neutral"


def parse_json_object(text: str) -> dict | None:
    try:
        # int() rejects NaN and Infinity, which the json module would otherwise accept.
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_record(text: str) -> dict | None:
    if (record := parse_json_object(text)) is not None:
        return record
    try:
        with warnings.catch_warnings(action="ignore"):
            record = ast.literal_eval(text)
            has_call = any(
                isinstance(node, ast.Call) for node in ast.walk(ast.parse(text.strip()))
            )
    except (ValueError, SyntaxError, TypeError):
        return None
    return record if isinstance(record, dict) and not has_call else None


def as_text(value: object) -> str | None:
    return str(value) if type(value) in (str, int) else None


def decode_envelope(payload: bytes | None, field_name: str) -> tuple[str, dict]:
    try:
        text = (parse_json_object((payload or b"").decode()) or {}).get(field_name)
    except UnicodeDecodeError:
        text = None
    if not isinstance(text, str):
        return "bad_envelope", {}
    record = parse_record(text)
    return ("bad_record", {}) if record is None else ("ok", record)


def is_blank(text: str) -> bool:
    return bool(regex.fullmatch(r"\p{White_Space}*", text))


def decode_request(message: dict) -> dict:
    status, record = decode_envelope(message["payload"], "content")
    keyword = record.get("search_str")
    if status == "ok":
        status = (
            "no_keyword"
            if not isinstance(keyword, str)
            else "blank" if is_blank(keyword) else "ok"
        )
    return message | {"status": status, "keyword": keyword if status == "ok" else None}


def decode_post(message: dict) -> dict:
    status, record = decode_envelope(message["payload"], "line")
    return (
        message
        | {"status": status}
        | {name: as_text(record.get(name)) for name in PUBLISHED_COLUMNS}
    )


def get_valid_requests(tables: dict) -> list[dict]:
    return [
        row
        for row in map(decode_request, tables["request_messages"])
        if row["status"] == "ok"
    ]


def get_published_posts(tables: dict) -> list[dict]:
    return [
        row
        for row in map(decode_post, tables["post_messages"])
        if row["status"] == "ok"
    ]


def rejects(decoded: list[dict]) -> list[tuple]:
    return [
        select_columns(row, "msg_id", "sent_at", "status", "payload")
        for row in decoded
        if row["status"] != "ok"
    ]


def get_registered_keywords(tables: dict) -> set[str]:
    return {row["keyword"] for row in tables["keyword_registry"]}


def get_first_request_times(tables: dict) -> dict[str, datetime]:
    latest_first = sorted(
        get_valid_requests(tables), key=lambda row: row["sent_at"], reverse=True
    )
    return {row["keyword"]: row["sent_at"] for row in latest_first}


def new_keywords(tables: dict) -> dict[str, datetime]:
    registered = get_registered_keywords(tables)
    return {
        keyword: sent_at
        for keyword, sent_at in get_first_request_times(tables).items()
        if keyword not in registered
    }


def get_candidate_posts(
    keyword: str, posts: list[dict], since: datetime = START_TIMESTAMP
) -> list[dict]:
    valid_posts = (
        post for post in posts if post["lang"] == "pt" and time_of(post["date"])
    )
    return [
        post
        for post in valid_posts
        if time_of(post["date"]) >= since and matches(keyword, post["tweet"])
    ]


def simulate_poller(
    keyword: str,
    posts: list[dict],
    cursor: datetime = START_TIMESTAMP,
    started: datetime = datetime.min,
) -> list[tuple]:
    """Replay one keyword's polls in time order and return the delivered posts."""
    posts_by_poll, delivered = defaultdict(list), []
    for post in get_candidate_posts(keyword, posts, cursor):
        posts_by_poll[max(post["polled_at"], started)].append(post)
    for polled_at in sorted(posts_by_poll):
        new_posts = [
            post for post in posts_by_poll[polled_at] if time_of(post["date"]) >= cursor
        ]
        delivered += [
            (keyword, *select_columns(post, "id", "date", "tweet"), polled_at)
            for post in new_posts
        ]
        cursor = max(
            (time_of(post["date"]) + timedelta(seconds=1) for post in new_posts),
            default=cursor,
        )
    return delivered


def get_accepted_lines(tables: dict) -> list[dict]:
    accepted = []
    for line in tables["scrape_lines"]:
        record = parse_json_object(line["raw_line"]) or {}
        post = {name: as_text(record.get(name)) for name in POST_COLUMNS}
        if all(
            value is not None
            for name, value in post.items()
            if name not in ("id", "tweet")
        ):
            accepted.append(post | {"polled_at": line["polled_at"]})
    return accepted
