"""Small synthetic tables with injected signals and edge-case rows.

All names, reports and log lines are synthetic, and some are deliberately malformed. The
``TRUE_...`` mappings hold ground-truth labels for all rows, including labels masked in the tables.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

import numpy as np

NAN, INF = math.nan, math.inf
ID_OFFSET = 10**10


def _generate_search_tables():
    rng = random.Random(1)
    sessions, pages, clicks = [], [], []
    for session in range(ID_OFFSET, ID_OFFSET + 150):
        day = rng.choice([*range(1, 31), 29, 30, None])
        sessions += [(session, day, rng.choice([1, 1, 1, 2, 3, 4, None]))] * (
            session % 13 % 3
        )
        for page in range(rng.randrange(4)):
            query = rng.choice([7, 7, 7, 8, 9, session, None])
            urls = [10 * (query or 0) + rank for rank in range(6)]
            impressions = [(url, rng.choice([url // 2] * 5 + [None])) for url in urls]
            edge_case_results = [
                None,
                [],
                [(None, 1), None, *impressions, (urls[2], 5)],
            ]
            results = rng.choice([impressions] * 5 + edge_case_results)
            record_type = "T" if (day or 0) > 27 and rng.random() < 0.6 else "Q"
            pages += [
                (session, page, record_type, page, query, "1,2", results)
            ] * rng.choice([1, 1, 2])
            for _ in range(rng.randrange(4) * (record_type == "Q")):
                click = (
                    session,
                    rng.choice([5, None]),
                    page,
                    rng.choice([*urls, 1, None]),
                )
                clicks += [click] * rng.choice([1, 1, 2])
        clicks += [(session, 1, 99, 70)] * (session % 9 == 0)
    return sessions, pages, clicks


SESSIONS, PAGES, CLICKS = _generate_search_tables()

EDGE_CASE_LINES = [
    "",
    "# a comment",
    "5\tM\t29",
    "5\tm\t29\t1",
    " \x0b5\tM\t29\t1\textra\r\n",
    "5\tM\t29\t2",
    "5\t0\tT\t0\t7\t\t70,35\t72,36\t74,37\t72,9",
    "5\t0\tT\t0\t8\t1\t80,1",
    "5\t0\tQ\t1\t7\t1\t70,35",
    "5\t0\tT\t1\t7\t1\t70,35\t71,35",
    "5\t0\tT\t2\t7\tno results",
    "5\t0\tT\t3\t7\t",
    "5\t0\tT\t4\t7\t1\t70,35\t71",
    "5\t0\tT\t5\t7\t1\t70,35\t\t71,35",
    "5\t9\tC\t1\t70\tmore\nfields",
    "5\t9\tC\t1\t-70",
    "5\t9\tC\t1\t٧٠",
    "5\t9\tC\t1\t1234567890123456789",
    "5\t9\tC\t1\t123456789012345678",
    "5\t 9\tC\t1\t70",
    "6\t0\tT\t0\t7\t1\t70,35\t71,35",
    "007\tM\t99999999999\t3",
    "7\t0\tT\t0\t7\t1" + "".join(f"\t{url},1" for url in range(3000)),
]


def _generate_log_lines():
    lines = [
        f"{session + ID_OFFSET}\tM\t{day}\t{user}" for session, day, user in SESSIONS
    ]
    for session, time, record_type, page, query, terms, results in PAGES:
        result_fields = "".join(
            f"\t{result[0]},{result[1] or 0}" for result in results or [] if result
        )
        lines.append(
            f"{session + ID_OFFSET}\t{time}\t{record_type}\t{page}\t{query}\t{terms}{result_fields}"
        )
    lines += [
        f"{session + ID_OFFSET}\t3\tC\t{page}\t{url}"
        for session, _, page, url in CLICKS
    ]
    random.Random(2).shuffle(lines)
    return [(ID_OFFSET + 3 * i, line) for i, line in enumerate(EDGE_CASE_LINES + lines)]


LOG = _generate_log_lines()

EDGE_CASE_NAMES = [
    None,
    "",
    " , Mr. ",
    "Nocomma Mr. Ann",
    "Roe, Mr Bo",
    "\tRoe\x0c, Mrs. A. B, Mr. C",
]
EDGE_CASE_NAMES += ["R\xf6e, Dona. X", "Ro\N{COMBINING DIAERESIS}e, Mlle. Y"]
EDGE_CASE_NAMES += ["Poe, Capt. Z", 'Poe, Dr. "Q"', "L" * 1500]


def _generate_passengers():
    rng, rows, ground_truth = random.Random(3), [], {}
    for i in range(603):
        is_woman = rng.random() < 0.4
        pclass = rng.randint(1, 3)
        ground_truth[ID_OFFSET + 7 * i] = int(
            rng.random() < (1.04 if is_woman else 0.13) - pclass / 25
        )
        surname = rng.choice(["Common", f"Rare{rng.randrange(150)}", f"Own{i}"])
        name = f"{surname}, {rng.choice(['Mrs', 'Miss']) if is_woman else 'Mr'}. Given"
        rows.append(
            (
                ID_OFFSET + 7 * i,
                rng.choice([ground_truth[ID_OFFSET + 7 * i]] * 7 + [None, None, 2]),
                9 if i == 50 else pclass,
                EDGE_CASE_NAMES[i] if i < len(EDGE_CASE_NAMES) else name,
                rng.choice(
                    ["female" if is_woman else "male"] * 40 + ["Male", "", None]
                ),
                rng.choice([rng.randint(1, 140) / 2] * 8 + [None, NAN, INF]),
                rng.randrange(3),
                rng.randrange(2),
                rng.choice(
                    [rng.uniform(5, 120) / pclass] * 9 + [0.0, 10.0, None, NAN, -INF]
                ),
                rng.choice([None, "", "", "C85", "G D210", "T", "b4", "F E46"]),
                rng.choice(["S", "S", "S", "C", "Q", "s", "", None]),
            )
        )
    tickets = ["A 1", "a 1", "A 1 ", "～", "\U0001f6a2", "", None]
    return [
        (*row[:8], rng.choice([*tickets, str(row[0])]), *row[8:]) for row in rows
    ], ground_truth


PASSENGERS, TRUE_SURVIVAL = _generate_passengers()

TAG_WORDS = {
    "trash": "litter bin",
    "tree": "limb trunk",
    "pothole": "crater rut",
    "snow": "ice",
}
TAG_CODES = [
    ("NA", 0, None),
    ("trash", 1, 1),
    ("bench", 5, 2),
    ("signs", 7, 2),
    ("odor", 9, 3),
]
TAG_CODES += [("tree", 2, 4), ("pothole", 3, 4), ("snow", 4, None), ("heat", 8, 5)]
EDGE_CASE_TEXTS = [None, "", "CAF\xc9 caf\xe9 Cafe\N{COMBINING ACUTE ACCENT}"]
EDGE_CASE_TEXTS += ["a\xa0b\x0bc\td\r\ne", '"quoted", \\ x_1']
EDGE_CASE_TEXTS += ["道路 ﬁx ½ \U0001f6a7", "the to a", "word " * 4000 + "lastword"]
BOUNDARY_TIMESTAMPS = [
    datetime(2013, 10, 1) + timedelta(microseconds=offset) for offset in (-1, 0, 1)
]
BOUNDARY_TIMESTAMPS += [
    datetime(2013, 3, 10, 2, 30),
    datetime(2012, 11, 4, 1, 30),
    datetime(2013, 8, 12),
]
BOUNDARY_TIMESTAMPS += [
    datetime(2013, 4, 29, 23, 51, 37),
    datetime(2013, 4, 29, 23, 51, 38),
]


def _generate_issues():
    rng, rows, ground_truth = random.Random(4), [], {}
    cities = [(41.88, -87.63), (41.31, -72.92), (37.8, -122.27), (37.54, -77.43)]
    for i in range(701):
        city, age_days = rng.randrange(4), rng.uniform(30, 600)
        source = rng.choice(
            ["remote_api_created"] * 5 + ["web", "iphone", "NA", "Web", None]
        )
        tag = rng.choice([*TAG_WORDS] * 9 + ["signs", "odor", "heat", "Tree", ""])
        created_at = datetime(2013, 10, 1) - timedelta(days=age_days)
        engagement = (
            2.5 * (source != "remote_api_created") + age_days / 600 + 0.3 * city
        )
        views = round(math.expm1(max(0, engagement + rng.gauss(0, 0.2))))
        ground_truth[ID_OFFSET + 3 * i] = counts = (
            1 + city,
            int(engagement > 3),
            views,
        )
        coordinates = [degrees + rng.gauss(0, 0.02) for degrees in cities[city]]
        text = (
            f"The {TAG_WORDS.get(tag, 'thing')} near {rng.randrange(150)} Main Street"
        )
        rows.append(
            (
                ID_OFFSET + 3 * i,
                *rng.choice(
                    [coordinates] * 90 + [(None, 1.0), (NAN, -INF), (0.0, 0.0)]
                ),
                rng.choice(["Please fix", "Still here", None]),
                EDGE_CASE_TEXTS[i] if i < len(EDGE_CASE_TEXTS) else text,
                *rng.choice(
                    [counts] * 12 + [(None,) * 3] * 2 + [(1, None, 4), (1, 0, -1)]
                ),
                source,
                BOUNDARY_TIMESTAMPS[i] if i < len(BOUNDARY_TIMESTAMPS) else created_at,
                rng.choice([tag] * 6 + ["NA", None]),
            )
        )
    return rows, ground_truth


ISSUES, TRUE_COUNTS = _generate_issues()


def _generate_vectors():
    rng = np.random.default_rng(5)
    classes = (rng.random(520) < 0.4).astype(int)
    latent = rng.normal(size=(520, 6))
    latent[:, :2] += 2.2 * classes[:, None]
    values = (
        latent @ rng.normal(size=(6, 40)) + 0.3 * rng.normal(size=(520, 40))
    ).round(3)
    values[100:130], classes[100:130] = values[100], classes[100]
    values[7] = 0
    labels = [rng.choice([int(c)] * 4 + [None, None, -1]) for c in classes]
    rows = [
        (ID_OFFSET + 2 * n, labels[n], vector)
        for n, vector in enumerate(values.tolist())
    ]
    invalid_vectors = [
        [],
        [1.0] * 39,
        [1.0] * 41,
        *([1.0] * 39 + [invalid] for invalid in (None, NAN, INF)),
    ]
    ground_truth = {row[0]: int(c) for row, c in zip(rows, classes, strict=True)}
    return (
        rows,
        [(i, 1, vector) for i, vector in enumerate(invalid_vectors)],
        ground_truth,
    )


GOOD_VECTORS, BROKEN_VECTORS, TRUE_CLASSES = _generate_vectors()


def _generate_loans():
    rng = np.random.default_rng(6)
    values = rng.normal(size=(604, 40))
    losses = 10 * (values[:, 0] > 0) + 4 * values[:, 1] + rng.normal(size=604)
    values[rng.random(values.shape) < 0.02] = NAN
    values[:, 33] *= 1e19
    values[:, 34] = 2e7 + (4 * values[:, 34]).round()
    values[:, 36], values[:, 37], values[:, 38], values[5, 6] = (
        0.1,
        NAN,
        values[:, 2],
        INF,
    )
    observed_losses = [rng.choice([float(loss)] * 6 + [None, NAN]) for loss in losses]
    features = [
        [None if n % 2 and x != x else x for x in row] for n, row in enumerate(values)
    ]
    rows = [
        (ID_OFFSET + n, *features[n], observed_losses[n])
        for n in rng.permutation(604).tolist()
    ]
    return rows, dict(enumerate(losses, ID_OFFSET))


LOANS, TRUE_LOSSES = _generate_loans()


def to_csv_line(*fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


WHEN = "2013-03-10 02:30:00"
LONG_MULTILINE_TEXT = "two\nlines " + '"x' * 9000
FEEDS = {
    "passengers_train": [
        "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked",
        '1,0,3,"Roe, Mr. Al ""Bo""",male,22,1,0,A/5 \\,7.25,,S',
        ' 2 , 1 ,"1", padded ,"", +.5e1 ,0,0,"""",5.,C85,',
        '"PassengerId",cut',
        "3,2,3,N,male,22,1,0,T,7,,S",
        "4,0,3,N,male,NaN,1,0,T,7,,S",
        "5,0,3,N,male,1e999,1,0,T,7,,S",
        "6,0,3,N,male,22d,1,0,T,7,,S",
        '7,0,3,N"x,male,22,1,0,T,7,,S',
        '8,0,3,"N"x,male,22,1,0,T,7,,S',
        '9,0,3,"open,male,22,1,0,T,7,,S',
        "10,0,3,N,male,22,1,0,T,7,,S,",
        "11,0,1234567890,N,male,22,1,0,T,7,,S",
        "",
    ],
    "passengers_test": ["12,3,N,male,,1,0,T,,,S"] * 2 + ["13,0,3,N,m,1,1,0,T,7,,S"],
    "issues_train": [
        "id,latitude,longitude,summary,description,votes,comments,views,source,created_time,tag",
        to_csv_line(
            ID_OFFSET,
            41.5,
            -87,
            'A "b", c\\',
            LONG_MULTILINE_TEXT,
            1,
            -1,
            "",
            "NA",
            WHEN,
            "",
        ),
        to_csv_line(5, "", "", "first", "", 1, 2, 3, "web", WHEN, "tree"),
        to_csv_line(5, " 1e1 ", "", " second ", "", " 4 ", 5, 6, "web", WHEN, "tree"),
        to_csv_line(6, 1, 1, "s", "d", 1, 2, 3, "web", "2013-02-30 00:00:00", "tree"),
        to_csv_line(6, 1, 1, "s", "d", 1, 2, 3, "web", "2013-02-03 24:00:00", "tree"),
        to_csv_line(6, 1, 1, "s", "d", 1, 2, 3, "web", "2013-02-03 23:59:60", "tree"),
        to_csv_line(6, 1, 1, "s", "d", 1, 2, 3, "web", "2013-2-3 01:00:00", "tree"),
        to_csv_line(6, 1, 1, "s", "d", "1.0", 2, 3, "web", WHEN, "tree"),
        to_csv_line(6, 1, 1, "s", "too\nshort"),
        f'20,1,1,"never closed,d,1,2,3,web,{WHEN},tree',
        to_csv_line(21, 1, 1, "s", "after an open quote", 1, 2, 3, "web", WHEN, "tree"),
        f'22,1,1,6" hole,d,1,2,3,web,{WHEN},tree',
        f'23,1,1,"bad"tail,d,1,2,3,web,{WHEN},tree',
        to_csv_line(
            24, 1, 1, "a\r\nb", "\nends with a break\n", 1, 2, 3, "web", WHEN, "tree"
        ),
        to_csv_line(7, 1, 1, "s", "d", 1, 2, 3, "web", WHEN, "tree"),
    ],
    "issues_test": [f"7,2,2,again,,,{WHEN},NA", "8,2,2,,,,,"],
    "vectors_train": [
        " 1 " + ",-1.5e-2 " * 40,
        "2" + ",1" * 40,
        "0" + ",1" * 39,
        "0" + ", .5" * 40,
    ],
    "vectors_test": [
        "3" + ",3" * 39,
        "",
        "1e999" + ",3" * 39,
        "inf" + ",3" * 39,
        "3" + ",3" * 39,
    ],
    "loans": [
        "id, whole ,mixed,huge,word,none,,id",
        "1,+5,1,1234567890123456789,3,NA,1,1",
        "id, whole ,mixed,huge,word,none,,id",
        "2, -7 ,2.5e1,1,NaN,,2,2",
        "3,NA,,NA,,NA,3,3",
        "4,too,few",
    ],
}
CSV_RECORDS = [
    (ID_OFFSET + 5 * i, feed, text)
    for i, (feed, text) in enumerate(
        (f, t) for f, texts in FEEDS.items() for t in texts
    )
]


def _generate_class_scores():
    rng, rows = random.Random(7), []
    for case_id in range(ID_OFFSET, ID_OFFSET + 160):
        label = rng.choice([0, 0, 1, 1, None, None, 3])
        for model in (
            "forest",
            "kernel",
            "logistic",
            "knn",
            "naive_bayes",
            "Forest",
            "a/b ",
        ):
            p1 = rng.choice(
                [rng.random(), 0.5, 0.99, 0.95, 0.0, 1.0] if case_id % 7 else [0.97]
            )
            probabilities = rng.choice(
                [(1 - p1, p1)] * 25 + [(None, p1), (0.2, NAN), (-0.1, 1.1)]
            )
            rows += [(case_id, model, case_id % 3 - 1, label, *probabilities)] * (
                rng.random() < 0.97
            )
    rows += [
        (1, "only_ones", 1, 1, 0.3, 0.7),
        (2, "", 1, 0, 1.0, -0.0),
        (3, "", 1, 0, 1.0, 0.0),
    ]
    return rows


def _generate_forecasts():
    rng, rows = random.Random(8), []
    for case_id in range(ID_OFFSET, ID_OFFSET + 80):
        fold = rng.choice([0, 1, 2, None])
        for target in ("views", "votes", "comments", "Views", "all"):
            actual = rng.choice([0, 0, 1, 5, 2**31 - 1, -1, None])
            for model in ("forest", "linear"):
                forecast = rng.choice([rng.uniform(-1, 3)] * 5 + [0.05, None, NAN, INF])
                rows.append((case_id, model, target, fold, actual, forecast))
    return [
        *rows,
        (1, "single", "views", 4, 2, 1.0),
        (2, "silent", "other", 4, None, None),
    ]


TABLES = {
    "search_sessions": SESSIONS,
    "search_pages": PAGES,
    "search_clicks": CLICKS,
    "search_log": LOG,
    "passengers": PASSENGERS,
    "issues": ISSUES,
    "tag_codes": TAG_CODES,
    "dense_vectors": GOOD_VECTORS[::-1] + BROKEN_VECTORS,
    "loans": LOANS,
    "csv_records": CSV_RECORDS[::-1],
    "class_scores": _generate_class_scores(),
    "count_forecasts": _generate_forecasts(),
}
