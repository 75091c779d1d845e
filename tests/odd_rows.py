"""Awkward rows for the input tables. All texts, accounts and broken messages are made up for the tests."""

import json
from datetime import datetime, timedelta

NOON = datetime(2021, 6, 26, 12)


def make_post(
    tweet: str | None = "oi",
    posted: float = 0,
    polled: float = 300,
    **overrides: object,
) -> dict:
    """Build a Portuguese post. ``posted`` and ``polled`` are offsets in seconds from ``NOON``."""
    date = str(NOON + timedelta(seconds=posted))
    defaults = {
        "id": "1",
        "created_at": f"{date} UTC",
        "date": date,
        "tweet": tweet,
        "user_id": "7",
        "user_id_str": "7",
    }
    defaults |= {"username": "Ana", "nlikes": "1", "nretweets": "0", "lang": "pt"}
    return defaults | {"polled_at": NOON + timedelta(seconds=polled)} | overrides


def encode_envelope(envelope_key: str, record: str) -> bytes:
    return json.dumps({envelope_key: record}).encode()


def make_message(msg_id: int, sent_offset: float, payload: bytes | None) -> dict:
    return {
        "msg_id": msg_id,
        "sent_at": NOON + timedelta(seconds=sent_offset),
        "payload": payload,
    }


def make_request(msg_id: int, sent_offset: float, keyword: str) -> dict:
    return make_message(
        msg_id, sent_offset, encode_envelope("content", repr({"search_str": keyword}))
    )


TEXTS = [
    None,
    "",
    " ",
    "null",
    "\\N",
    '""',
    '"',
    "ends in a backslash \\",
    '\\" , | " \'',
    "#starts like a comment",
    "one\rtwo\r\nthree\n\n\nfour\r",
    "\n",
    "\ufeffmarked",
    "nul\x00inside",
    "\x00",
    "vertical\x0btab form\x0cfeed unit\x1fseparator next\x85line no\xa0break line\u2028separator",
    "İSTANBUL ΟΔΟΣ STRAẞE #ΟΔΟΣ",
    "a𝐀b 𐐀𐐁 😀😀😀😀 한국어 ٣² #𐐀",
    "ação ac\u0327a\u0303o #ação #ac\u0327a\u0303o",
    "RT @ana: Câmera #Top10! ART @bob_1 me@mail.example @x",
    "RT\xa0@ana_b http://x.example/a bit.ly/b bitXly/c [link] like a link",
    "##odd #odd#even # @odd odd_1",
    "oddnot oddgood, oddnot oddnot oddgood; oddgood oddbad oddbarely oddgood",
    "oddcats oddcat oddjoined odd pair oddspaced oddgone",
    "#odd " + "palavra longa " * 2000 + "#even fim",
    " ".join(f"#spam{n}" for n in range(60)),
    " ".join(f"#spam{n}" for n in range(30, 90)),
]
DATES = [
    None,
    "",
    "2021-06-31 00:00:00",
    "2021-06-26 24:00:00",
    "2021-06-26 12:00:60",
    "2021-6-26 12:00:00",
]
DATES += [
    " 2021-06-26 12:00:00",
    "2021-06-26 12:00:00\n",
    "2021-06-26T12:00:00",
    "1969-12-31 23:59:59",
]
DATES += [
    "2021-06-25 23:59:59",
    "2021-06-26 00:00:00",
    "2021-06-26 00:04:59",
    "2021-06-26 00:05:00",
]
DATES += [
    "2021-06-27 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "1899-12-31 00:00:00",
]
NUMBERS = [
    None,
    "",
    "007",
    "-1",
    "+1",
    " 1",
    "1\n",
    "3.0",
    "1.2K",
    "٣",
    "9223372036854775808",
]

POSTS = [
    *(make_post(text, n, id=str(100 + n)) for n, text in enumerate(TEXTS)),
    *(
        make_post("#odd #Varulo21 dated", date=date, id=str(200 + n))
        for n, date in enumerate(DATES)
    ),
    *(
        make_post("#odd #Varulo21 counted", id=number, nlikes=number, user_id=number)
        for number in NUMBERS
    ),
    *(
        make_post("#odd the o el", lang=lang, id="300")
        for lang in (None, "", "PT", "und", "en", "es")
    ),
    *[make_post("#even #odd copy @Ana @bob_1", 50, 600, id="301")] * 120,
    make_post("#even far ahead", date="9999-12-30 23:59:59", polled=900_000, id="302"),
    make_post("#even just in time", 0, 86_400, id="303"),
    make_post("#even just too late", 0, 86_400.000001, id="304"),
    make_post(
        "#odd @ana unsigned",
        username=None,
        user_id_str=None,
        created_at=None,
        id="9223372036854775807",
    ),
]

# Record templates, with NAME as a placeholder for the field under test.
RECORDS = [
    "{'NAME': '#odd'}",
    "{'NAME': '#Even #odd'}",
    '{"NAME": "copy"}',
    "{'NAME': \"it's\", 'geo': None, 'seen': [True, {'a': [[[]]]}], 'at': (1, 2.5e3),}",
    " {  'NAME' : 'a' 'b' }\n",
    r"{'NAME': 'a\xa0b\U000e0067\N{BULLET}\101\/\d'}",
    r'{"NAME": "\ud83d\ude00 a\/b \u0000"}',
    "{'NAME': 'first', 'NAME': 'last'}",
    '{"NAME": "first", "NAME": null}',
    "{'NAME': 12345678901234567890123}",
    "{'NAME': 0x10}",
    '{"NAME": -0}',
    "{'NAME': 3.0}",
    "{'NAME': True}",
    "{'NAME': ['a']}",
    "{'NAME': b'a'}",
    "{'NAME': ''}",
    "{'NAME': ' \u3000'}",
    r"{'NAME': '\x1f'}",
    "{'other': {'NAME': 'nested'}, 1: 2}",
    "{}",
    "{'NAME': 'a', 'geo': nan}",
    '{"NAME": "a", "geo": NaN}',
    "{'NAME': 'a', 'geo': null}",
    "{'NAME': 'a', 'geo': set()}",
    "{'NAME': 'a', 'n': 007}",
    "{'NAME': print('a')}",
    "{'NAME': 'a'} trailing",
    "{'NAME': 'a'}, 'b': 1}",
    "{'NAME': 'a',",
    "{'NAME': 'a', '_unclosed': 'b'}",
    "{'NAME': 'a",
    "[{'NAME': 'a'}]",
    "{'NAME'}",
    "null",
    "",
]


def make_payloads(envelope_key: str, field: str) -> list[bytes | None]:
    """Return each of ``RECORDS`` in a valid envelope, plus edge-case envelopes based on a valid record."""
    valid = encode_envelope(envelope_key, repr({field: "#odd"}))
    return [
        *(
            encode_envelope(envelope_key, record.replace("NAME", field))
            for record in RECORDS
        ),
        *(
            None,
            b"",
            valid[:-1],
            valid + b"x",
            valid + valid,
            b"[" + valid + b"]",
            b" " + valid + b"\n",
        ),
        b"\xef\xbb\xbf" + valid,
        valid.replace(b"#", b"\xff"),
        valid.replace(envelope_key.encode(), envelope_key.upper().encode()),
        f'{{"{envelope_key}": 1, "more": [], '.encode() + valid[1:],
        json.dumps({envelope_key: {field: "#odd"}}).encode(),
        repr({envelope_key: "{}"}).encode(),
    ]


def _to_published_post(row: dict) -> dict:
    return {name: value for name, value in row.items() if name != "polled_at"}


def _make_numbered_messages(payloads: list) -> list[dict]:
    return [
        make_message(-1 - n, n // 2 * 0.25, payload)
        for n, payload in enumerate(payloads)
    ]


_VALID_LINE = json.dumps(_to_published_post(make_post(id="400")))
LINES = [
    *(json.dumps(_to_published_post(row)) for row in POSTS[:80]),
    *(
        _VALID_LINE[:-1] + f', "nlikes": {value}}}'
        for value in ("12345678901234567890", "3.0", "true", "null", "[1]", "NaN")
    ),
    *(
        "",
        " ",
        "{}",
        _VALID_LINE[:-1],
        _VALID_LINE + _VALID_LINE,
        f"[{_VALID_LINE}]",
        f" {_VALID_LINE}\r",
        _VALID_LINE.replace('"', "'"),
    ),
]

EDGE_CASE_ROWS = {
    "posts": POSTS,
    "scrape_lines": [
        (-1 - n, NOON + timedelta(seconds=300 * (n % 3)), line)
        for n, line in enumerate(LINES)
    ],
    "request_messages": _make_numbered_messages(make_payloads("content", "search_str")),
    "post_messages": _make_numbered_messages(
        make_payloads("line", "tweet")
        + make_payloads("line", "id")
        + [encode_envelope("line", repr(_to_published_post(row))) for row in POSTS]
    ),
    "keyword_registry": [
        (keyword,)
        for keyword in (
            "#odd",
            "#odd",
            "#ODD ",
            "#even",
            "odd",
            "fim #odd #odd",
            "",
            "#",
            "#οδος",
            "#ação",
        )
    ],
    "keyword_cursors": [
        ("#odd", NOON),
        ("#odd", NOON - timedelta(days=9)),
        ("#ODD ", datetime(1960, 1, 1)),
        ("#even", NOON + timedelta(seconds=49.5)),
        ("copy", NOON),
    ],
    "labeled_posts": [
        (-1, "0301", "oddgood", [{"result": "positive"}, {"result": "negative"}]),
        (-2, "301", "oddgood", [{"result": "negative"}]),
        (-3, "300", None, [{"result": "neutral"}]),
        (-4, "302", "", [None, {"result": "positive"}]),
        (-5, None, "oddbad", []),
        (-6, "", "oddbad", None),
        (-7, "1.2K", "", [{"result": "neutral"}]),
    ],
    "tagged_words": [
        (-1, 1, "Odd", "JJ"),
        (-1, 2, "odd", "NNS"),
        (-1, 50_000, "pair", None),
        (-5, 2**31 - 1, "", "NN"),
    ],
    "lemmas": [
        ("oddcats", "oddcat"),
        ("oddcat", "oddkitten"),
        ("oddjoined", "odd_pair"),
        ("oddspaced", "two words"),
        ("oddgone", ""),
    ],
    "stop_words": [
        ("oddkitten", "en"),
        ("oddkitten", "en"),
        ("odd", "und"),
        ("odd", ""),
    ],
    "polarity_terms": [
        ("oddgood", 2, False),
        ("oddbad", -2, False),
        ("oddnot", 0, True),
        ("oddbarely", -1, True),
    ],
}
