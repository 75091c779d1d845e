"""Explicit schema definitions. The library never infers a schema from data."""

POST_COLUMNS = (
    "id",
    "created_at",
    "date",
    "tweet",
    "user_id",
    "user_id_str",
    "username",
    "nlikes",
    "nretweets",
)
OPTIONAL_POST_COLUMNS = ("id", "tweet")
PUBLISHED_COLUMNS = (*POST_COLUMNS, "lang")

POST_SCHEMA = ", ".join(f"{name} string" for name in POST_COLUMNS)
PUBLISHED_POST_SCHEMA = f"{POST_SCHEMA}, lang string"
POLLED_POST_SCHEMA = f"{PUBLISHED_POST_SCHEMA}, polled_at timestamp"
DELIVERY_SCHEMA = (
    "keyword string, id string, date string, tweet string, delivered_at timestamp"
)
MESSAGE_SCHEMA = "msg_id bigint, sent_at timestamp, payload binary"
REJECTED_MESSAGE_SCHEMA = (
    "msg_id bigint, sent_at timestamp, reason string, payload binary"
)

TABLE_SCHEMAS = {
    "posts": POLLED_POST_SCHEMA,
    "scrape_lines": "line_id bigint, polled_at timestamp, raw_line string",
    "request_messages": MESSAGE_SCHEMA,
    "post_messages": MESSAGE_SCHEMA,
    "keyword_registry": "keyword string",
    "keyword_cursors": "keyword string, since timestamp",
    "labeled_posts": (
        "label_id bigint, id string, tweet string, annotations"
        " array<struct<annotator_type string, first_char int, last_char int, result string>>"
    ),
    "tagged_words": "sentence_id bigint, word_no int, word string, tag string",
    "lemmas": "form string, lemma string",
    "stop_words": "word string, lang string",
    "polarity_terms": "term string, polarity int, negator boolean",
}
