"""A small test archive consisting mostly of edge cases.

All data, including the malformed lines, is synthetic. Each table is a directory of three Parquet
files, so streaming tests can read it in multiple micro-batches.
"""

from datetime import datetime, timedelta, timezone
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)

TERMS = [
    "kova",
    "drim",
    "",
    "null",
    "£5m",
    "zün",
    "the",
    "kova",
    None,
    "Upper",
    "a\x0bb",
    "lone",
]
TERMS += [
    "two words",
    "never",
    "poni",
    "hop",
    "the",
    *(f"w{number}" for number in range(25)),
]
STOP_WORDS = ["the", "the", None, "DRIM", "zün ", "og"]
TOKENS = [
    *(
        "kova KOVA kova, ko/q/igva ko/Q/igva /-/ig //x/ig/ig drim the The og NULL £5M ZÜN".split()
    ),
    *("Upper unlisted ponies hopping, 🙂".split()),
    *("a\x0bb", "c\xa0d"),
    *(f"w{number}" for number in range(25)),
]
PATHS = [
    *(
        "trade/1.txt",
        "wire/trade/1.b.txt",
        "trade/2",
        "Trade/2.txt",
        "arena/a b+c%20d.txt",
    ),
    *(
        "arena/live.txt",
        "misc/9.txt",
        "misc/é.txt",
        "_ignore/3.txt",
        "_ignore/trade/4.txt",
    ),
    *("trade/.5.txt", "trade/_6.txt", ".old/arena/7.txt", "a_b/c.d/8.txt"),
]
DOC_KEYS = [
    "trade.1",
    "trade.2",
    "arena.a b+c%20d",
    "arena.live",
    "trade.1",
    None,
    "",
    ".x",
]
DOC_KEYS += [
    "misc.9 ",
    "nodot",
    *(f"{('trade', 'arena', 'Stage')[n % 3]}.s{n}" for n in range(50)),
]

MALFORMED_LINES = [
    *(
        None,
        "",
        " \t",
        " 1 2\t3",
        "1",
        "1 2",
        "1\t2",
        "1 2\tx",
        "x 2\t3",
        "1 NULL\t3",
        "1 2\tnull",
    ),
    *(
        "null 2\t3",
        "1 2\t1.5",
        "1,2,3",
        "1\xa02\t3",
        "1 2\t٣",
        "1 2\t3\x01",
        "1\t\t2 3",
        "1\t 2 3",
    ),
    *(
        "9223372036854775808\t2 3",
        "1\t9223372036854775808 3",
        "1\t2 -9223372036854775809",
    ),
    *("1 2\t3 ", "1 2\t1,5", "1 2\t1.5E", "1 2\tNaN", "1 2\t1f", "1 2\t.", "+\t2 3"),
]
EDGE_CASE_LINES = [
    *(
        "+1\t+02 +003",
        "-1\t-2 -3",
        "1\t2\x0b3\fextra",
        "2\tnull 2147483647",
        "2\t3 2147483647",
    ),
    *(
        "9223372036854775807\t-9223372036854775808 0",
        "0000000000000000000000007\t2   1 ",
    ),
]


def write_edge_case_archive(output_dir):
    rng = Random(7)

    def make_text():
        tokens = rng.choices(TOKENS, k=rng.randrange(12))
        return "".join(
            token + rng.choice([" ", " ", "\t", "\f", "  "]) for token in tokens
        )

    def make_article_line(path, line_no):
        written_at = START_TIME + timedelta(
            hours=rng.choice([-1, 0, 23, 24, 170, 200, 700])
        )
        delay = timedelta(
            hours=rng.choice([-1, 1, 24, 24]), microseconds=rng.randrange(2)
        )
        line = rng.choice([None, "", *[make_text()] * 8])
        return (
            path,
            line_no,
            line,
            rng.choice([None, *[written_at] * 9]),
            written_at + delay,
        )

    def make_file_change(change_id):
        path = rng.choice([*PATHS[::2], "trade/new.txt", "gone/1.txt"])
        body = rng.choice(
            [
                None,
                "",
                "\n",
                f"{make_text()}\r\n\r{make_text()}\n",
                f"{make_text()}\n{make_text()}",
            ]
        )
        changed_at = START_TIME + timedelta(days=rng.randrange(3))
        return change_id, path, rng.random() < 0.3, body, changed_at

    def make_serialized_lines(template, *values):
        doc_ids = ["null", 11, 12, 13, 14, 15]
        valid_lines = [
            template.format(
                rng.randrange(1, 40), rng.choice(doc_ids), rng.choice(values)
            )
            for _ in range(90)
        ]
        return list(
            zip(
                range(1, 1000, 3),
                valid_lines + MALFORMED_LINES + EDGE_CASE_LINES + valid_lines[:9],
            )
        )

    lines = [
        make_article_line(path, line_no)
        for path in PATHS
        for line_no in range(1, 24, 2)
    ]
    lines += [
        ("void/1.txt", 1, None, START_TIME, START_TIME),
        ("rare/1.txt", 1, "lone", START_TIME, START_TIME),
    ]
    lines += (
        rng.choices(lines[:-1], k=15)
        + [("arena/live.txt", 99, "w1 w2", START_TIME, START_TIME)] * 90
    )

    cells = [(1, doc_id, 1) for doc_id in [-7, *range(1, 64), 2**40]]
    for doc_id in [-7, *range(3, 61), 2**40]:
        term_ids = rng.choices(range(2 + doc_id % 3, 45, 3), k=rng.randrange(1, 7))
        cells += [(term_id, doc_id, rng.randrange(1, 4)) for term_id in term_ids]
    cells += [
        (term_id, 60 + freq, freq) for term_id in (50, 51, 2**33) for freq in (1, 2, 3)
    ]
    cells += [(60, 5, 1), (61, 6, 2), (62, None, 3)] + [(2, None, 1)] * 140

    changes = [make_file_change(change_id) for change_id in range(1, 30)]
    searches = [
        None,
        "",
        "the og",
        "kova KOVA",
        "w1\tw2",
        "w1 w2",
        "w3 unlisted w4 drim",
        "/-/ig",
    ]
    weight_lines = make_serialized_lines(
        "{} {}\t{}", "0.1", "4.5E-4", "-2", "0", "+.5", "5.", "1e+2", "1.00000006"
    )
    tables = {
        "article_lines": ("path line_no text written_at loaded_at", lines),
        "stop_words": ("line_no term", enumerate(STOP_WORDS, 1)),
        "term_dictionary": ("line_no term", enumerate(TERMS, 1)),
        "doc_dictionary": ("line_no doc_key", [*enumerate(DOC_KEYS, 1), (90, None)]),
        "matrix_cells": ("term_id doc_id freq", cells),
        "count_lines": ("line_id line", make_serialized_lines("{} {}\t{}", 1, 1, 2)),
        "pruned_lines": ("line_id line", make_serialized_lines("{}\t{} {}", 1, 2, 7)),
        "weight_lines": (
            "line_id kind line",
            [
                (line_id, rng.choice(["tf", "idf"]), line)
                for line_id, line in weight_lines
            ],
        ),
        "total_lines": (
            "line_id run_name line",
            [
                (line_id, f"run-{line_id % 4}", line)
                for line_id, line in make_serialized_lines("{0}\t{2}", 1, 5)
            ],
        ),
        "file_changes": (
            "change_id path deleted text changed_at",
            changes + changes[::4],
        ),
        "saved_searches": ("search_id text", enumerate(searches, 1)),
        "documents": (
            "doc_id text lang",
            [
                (
                    n,
                    rng.choice([None, " ", f"de {make_text()}\nkova"]),
                    ("en", None)[n % 2],
                )
                for n in range(60)
            ],
        ),
    }
    for name, (columns, rows) in tables.items():
        rows = list(rows)
        rng.shuffle(rows)
        table = pa.table(list(map(list, zip(*rows))), columns.split())
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = table.take(list(range(part, len(rows), 3)))
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
