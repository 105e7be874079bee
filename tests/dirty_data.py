"""Small, deliberately corrupted test tables. All keys, comments and lines are synthetic.

The data includes hot keys, duplicates, nulls, ties, negative and 64-bit ids, and characters beyond U+FFFF.
"""

import random
from datetime import datetime, timedelta

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HARD_SPACE = "\N{NO-BREAK SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"
USERS = [
    "guest",
    "",
    " guest",
    "Guest",
    "007",
    "7",
    "ｚ",
    "𠮷",
    "o'hara",
    *(f"reader{n}" for n in range(50)),
]
BOOKS = [1, -5, 0, 2**63 - 1, -(2**63), 2**40, *range(100, 440)]
POSITIVE_WORDS = ["精彩", "喜欢", "值得一读", "温暖", "Superb"]
NEGATIVE_WORDS = ["无聊", "失望", "不好看", "乏味", "DULL"]
FILLER_WORDS = [
    "情节",
    "人物",
    "结局",
    "很",
    "的",
    "入门",
    "𠮷𠀋",
    "Café",
    "мир",
    "42",
    "a",
    "x_y",
    "e\N{COMBINING ACUTE ACCENT}",
]
SEPARATORS = ["", "", "", "，", " ", "\t", WIDE_SPACE, "😀", "\r\n", "##*##", ","]
STARS = ["5", "5", "5", "4", "3", "2", "1", "5.0", " 5", "５", ""]
MALFORMED_RATING_LINES = [
    "",
    ",",
    ",,",
    "user,book,rating",
    "solo,100",
    "only_rejected,100,4.0",
    "u,b100,4",
    "u，100，4",
    "u,100,2147483648",
    "u,9223372036854775808,1",
    "u,100,５",
    f"u,100,4{LINE_SEPARATOR}",
    '"u,jr",100,4',
]
EDGE_CASE_RATING_LINES = [
    "u, +0100\t,\t-1 ",
    "u,100,+04,extra,,",
    ",100,10",
    "u,000000000000000000000101,0",
]
EDGE_CASE_COMMENT_LINES = [
    "",
    "##*##",
    "u##*##100",
    "u##*##100##*##",
    "u##*##x##*##5##*##精彩",
    "u##*##100##*##5##*##",
    "u##*##100##*##*##5###*##好看##*##失望",
    f"{WIDE_SPACE} u##*## 100 ##*##5##*##喜欢 {HARD_SPACE}",
]


class _RandomDataGenerator(random.Random):
    def nullable(self, value):
        return None if self.random() < 0.03 else value

    def user(self) -> str:
        return "guest" if self.random() < 0.33 else self.choice(USERS)

    def book(self) -> int:
        return 1 if self.random() < 0.2 else self.choice(BOOKS)

    def time(self) -> datetime:
        start = (
            datetime(2024, 8, 18)
            if self.random() < 0.9
            else datetime(2024, 3, 9, 14, 30)
        )
        return start + timedelta(
            hours=12 * self.randrange(50),
            microseconds=self.choice([0, 0, 0, 1, 1_500_000]),
        )

    def body(self, stars: str | None) -> str:
        sentiment_words = (
            POSITIVE_WORDS
            if stars in ("5", "4") or (stars is None and self.random() < 0.5)
            else NEGATIVE_WORDS
        )
        rare_words = [chr(0x4E00 + self.randrange(60)) for _ in range(4)]
        words = self.choices(
            sentiment_words + FILLER_WORDS + rare_words, k=self.choice([0, 1, 4, 8, 20])
        )
        return "".join(word + self.choice(SEPARATORS) for word in words)

    def features(self) -> list[float]:
        return [self.randrange(-2, 3) / 4 for _ in range(10)]


def _generate_comment_line(rng: _RandomDataGenerator, kind: str) -> str:
    stars = rng.choice(STARS) if kind == "rated" else None
    fields = [rng.user(), str(rng.book()), stars, rng.body(stars).replace("\r\n", " ")]
    return "##*##".join(field for field in fields if field is not None)


def _generate_stored_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def generate_key() -> tuple:
        return rng.nullable(rng.user()), rng.nullable(rng.book())

    ratings = [
        (
            n,
            *generate_key(),
            rng.nullable(rng.choice([1, 2, 3, 4, 4, 5, 5, 5, -1, 10])),
            rng.nullable(rng.time()),
        )
        for n in range(-10, 3000)
    ]
    stars = [rng.choice(STARS) if rng.random() < 0.6 else None for _ in range(400)]
    comments = [
        (
            n - 20,
            *generate_key(),
            s,
            rng.nullable(rng.body(s)),
            rng.nullable(rng.time()),
        )
        for n, s in enumerate(stars)
    ]
    comments += [(1000 + n, *comment[1:]) for n, comment in enumerate(comments[:30])]
    comments += [
        (2000 + n, "guest", 1, None, body * 3000, rng.time())
        for n, body in enumerate(["精彩", "无聊", "𠮷一", "a𐐀"])
    ]
    request_users = [*USERS, None, "nobody", *["guest"] * 20]
    requests = [(n, rng.choice(request_users), rng.time()) for n in range(90)]
    return {
        "book_ratings": rng.sample(
            ratings + ratings[:100] + ratings[:1] * 200, len(ratings) + 300
        ),
        "book_comments": comments,
        "user_requests": requests + requests[:10],
    }


def _generate_line_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    rating_lines = [
        f"{rng.user()},{rng.book()},{rng.randint(1, 5)}" for _ in range(900)
    ]
    rating_lines = [line for line in rating_lines if not line.startswith("reader1")]
    rating_lines += MALFORMED_RATING_LINES + EDGE_CASE_RATING_LINES + rating_lines[:20]
    comment_lines = [
        (kind, line)
        for kind in ("rated", "unrated")
        for line in [_generate_comment_line(rng, kind) for _ in range(120)]
        + EDGE_CASE_COMMENT_LINES * 2
    ]
    tags = [
        "novel",
        "novel",
        "Novel",
        " novel ",
        "",
        "诗",
        "情节",
        "𠮷",
        "ｚ",
        "\tessay",
    ]
    catalog = [
        ",".join([str(book), f"Title {book}", *rng.choices(tags, k=rng.randrange(7))])
        for book in BOOKS[:-10]
    ]
    catalog += [
        "id,title",
        "",
        "100",
        " 101 ,,",
        "9999,Never rated,novel",
        "1.5,Half a book",
    ]
    vocabulary = [
        f"('{term.lower()}', {n})"
        for n, term in enumerate(
            POSITIVE_WORDS + NEGATIVE_WORDS + FILLER_WORDS + POSITIVE_WORDS[:1]
        )
    ]
    vocabulary += [
        "",
        WIDE_SPACE,
        "()",
        "好看",
        " ('值得', 2)",
        '("it\'s", 2)',
        "('', 7)",
        *[""] * 1000,
        "('一读', 1)",
    ]
    return {
        "rating_lines": rng.sample(
            [(n, f"r{n // 300}.txt", line) for n, line in enumerate(rating_lines)],
            len(rating_lines),
        ),
        "comment_lines": [
            (n, f"{kind} {n % 3}.txt", kind, line)
            for n, (kind, line) in enumerate(comment_lines)
        ],
        "catalog_lines": list(enumerate(catalog))[::-1],
        "vocabulary_lines": [(3 * n, line) for n, line in enumerate(vocabulary)][::-1],
    }


def _generate_model_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    duplicate_vector = rng.features()
    edge_case_vectors = [[0.0] * 10, *[duplicate_vector] * 14]
    words = [
        *POSITIVE_WORDS,
        *NEGATIVE_WORDS,
        *FILLER_WORDS,
        "值得",
        "一读",
        "好看",
        "不好",
        "不",
        "一丁",
        "丁丂",
        "一丁丂七",
    ]
    return {
        "user_factors": [
            (
                7 * n + 2**33,
                user,
                edge_case_vectors[n - 20] if 20 <= n < 35 else rng.features(),
            )
            for n, user in enumerate(USERS[:-8])
        ],
        "item_factors": [
            (book, edge_case_vectors[n - 20] if 20 <= n < 35 else rng.features())
            for n, book in enumerate(BOOKS[:-20])
        ],
        "blocked_terms": [
            ("情节",),
            ("情节",),
            (None,),
            ("",),
            (" 人物",),
            ("SUPERB",),
        ],
        "lexicon": [
            (word, rng.choice([10, 10, 500]), rng.choice([None, 2.0, 3.5, 9.25]))
            for word in words
        ],
        "sentiment_terms": [
            *((term.lower(), rng.randrange(5), 40) for term in POSITIVE_WORDS),
            *((term.lower(), 30, rng.randrange(5)) for term in NEGATIVE_WORDS),
            ("情节", 0, 0),
        ],
    }


def generate_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    return {
        **_generate_stored_tables(rng),
        **_generate_line_tables(rng),
        **_generate_model_tables(rng),
    }
