"""Generate a small synthetic warehouse and response log covering edge cases.

Keys can be null, orphaned or duplicated, and are not in chronological order. Labels can be null,
empty or near-duplicates. Amounts come from a small set of simple values so that zeros, ties and
exact threshold values are common. The data is skewed, with one account and one URL each holding a
third of their table's rows, and the HTML is deliberately malformed.
"""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from swingwatch.sources.schemas import FACT_TABLE, FACT_FOREIGN_KEYS, RESPONSES_TABLE
from tests.support.tables import (
    LISTS_BASE_URL,
    STATS_BASE_URL,
    make_date_dimension,
    parse_utc,
    write_tables,
)

PARENTS = [
    "Acme",
    "Acme",
    "acme",
    "Acme ",
    " Acme",
    None,
    "",
    'Ü, "Ltd"',
    "Ü",
    "𐐅x",
    "ｚ",
]
PRODUCTS = [
    *(
        "Group Health",
        "Group Health",
        "Claim Settlement (PPN)",
        "Medicare Pricing Solutions",
    ),
    *("Dental", "Workers Comp", "dental", "Workers Comp ", "Vision", None),
]
ELIGIBILITIES = ["Eligible"] * 12 + ["eligible", "Eligible ", "Ineligible", None]
AMOUNTS = [
    None,
    "0",
    "-100",
    "50",
    "100",
    "100",
    "100",
    "125",
    "300",
    "0.01",
    "98765432.10",
]
NAMES = [
    *(
        "Ada",
        "ada",
        "Adam",
        "Ad",
        "Ida",
        "Emmy",
        "Emmy  N",
        "Emmy N",
        "Émile",
        "Émile",
    ),
    *("𐐅𐐬", "𐐅𐐫", "ｚ", "100% ?#", "d'Al", "A", "", "Carl", "Karl", "Kurt", "x" * 300),
]
VIEW_COUNT_TEXTS = [
    "0",
    "0",
    "4",
    "5",
    "5",
    "1,000",
    " 1,2,5,0\n",
    "+7",
    "-1",
    "-3",
    "n/a",
    "",
    "9" * 20,
]
LIST_ITEM_TEMPLATES = [
    "<li>{}</li>",
    "<li>{}\n",
    "<LI class=x>&nbsp;{}\t</LI>",
    "<li title='a > b'><b>{}</i></b>\n \n</li>",
    "<li>{}<script>'<li>no</li>'</script><!-- <li>no</li> --></li>",
    "<li>\r\n{}<br>\n<ul><li/></ul></li></span>",
]
VIEW_LINK_TEMPLATES = [
    *['<a href="?range=latest-60&amp;x">{}</a>'] * 6,
    "<A HREF=/latest&#45;60><b>{}</b></A><a href='latest-60'>8</a>",
    "<td><a href href='latest-60'>{}</td>9",
    '<a href="latest-60">{}</a><a name="end">',
    '<a href="LATEST-60">{}</a>',
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all twelve tables and return the output directory path."""
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        {**_generate_star_tables(rng), RESPONSES_TABLE: _generate_responses(rng)},
    )


def _generate_star_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def maybe_null(value, keep_prob=0.97):
        return value if rng.random() < keep_prob else None

    date_rows = make_date_dimension()
    date_keys = dict(
        zip(
            (row[1] for row in date_rows), rng.sample(range(1000, 9000), len(date_rows))
        )
    )
    tables = dict.fromkeys(
        FACT_FOREIGN_KEYS, [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "unused")]
    )
    tables |= {
        "dim_date": [
            (date_keys[row[1]], *map(maybe_null, row[1:])) for row in date_rows
        ],
        "dim_client": [(key, "account", name) for key, name in enumerate(PARENTS)]
        + [(1, "copy", "Acme"), (2, "moved", "Zenith"), (5, "named", "Zenith")],
        "dim_provider": [(key, None) for key in [1, 2, 3, 4, 4, 5, 5, 5]],
        "dim_product": list(enumerate(PRODUCTS)),
        "dim_claim_eligible": list(enumerate(ELIGIBILITIES)),
    }
    facts = []
    for claim_id in rng.sample(range(-(10**6), 10**7), 2500):
        received_date = date(2024, 6, 30) - timedelta(
            rng.randrange(rng.choice([40, 140, 600]))
        )
        foreign_keys = {key: rng.randint(1, 4) for key in FACT_FOREIGN_KEYS.values()}
        foreign_keys["dimdatereceivedkey"] = date_keys[received_date]
        for table in ("dim_client", "dim_product", "dim_claim_eligible"):
            foreign_keys[FACT_FOREIGN_KEYS[table]] = rng.choice(tables[table])[0]
        if rng.random() < 1 / 3:
            foreign_keys |= {"dimclientkey": 0, "dimproviderkey": 1, "dimproductkey": 4}
        load_delays = rng.sample(
            [0, 0.5, 24, 48, 168, 169, 240, 1500, -24], rng.choice([1] * 8 + [2, 3])
        )
        for delay in load_delays:
            dirty_keys = [
                maybe_null(key, 0.995) if rng.random() < 0.995 else 999
                for key in foreign_keys.values()
            ]
            amount = rng.choice(AMOUNTS)
            count = rng.choice([1, 1, 1, 2, 9, 0, -1, None])
            loaded_at = parse_utc(received_date.isoformat()) + timedelta(hours=delay)
            row = claim_id, *dirty_keys, count, amount and Decimal(amount), loaded_at
            facts += [row] * rng.choice([1] * 9 + [3])
    rng.shuffle(facts)
    return {**tables, FACT_TABLE: facts}


def _generate_responses(rng: random.Random) -> list[tuple]:
    list_urls = [
        f"{LISTS_BASE_URL}{site}/{page}.html"
        for site in "ab"
        for page in ["index", *range(9)]
    ]
    names = NAMES + [f"Name {n}" for n in range(40)]
    stats_urls = [STATS_BASE_URL + name for name in names if rng.random() < 0.9]
    other_urls = [
        "HTTPS://Go.Example.NET?x",
        "no address",
        "https://go.example.net/y#z",
        "://",
    ]
    urls = list_urls + stats_urls + other_urls

    def generate_body(url: str) -> str | None:
        links = "".join(
            f'<a href="{href}">x</a>'
            for href in rng.choices(list_urls + urls[::4], k=3)
        )
        if rng.random() < 0.05:
            return None
        if url in list_urls:
            return links + "".join(
                rng.choice(LIST_ITEM_TEMPLATES).format(rng.choice(names))
                for _ in range(14)
            )
        return links + rng.choice(VIEW_LINK_TEMPLATES).format(
            rng.choice(VIEW_COUNT_TEXTS)
        )

    outcomes = [(200, "text/html", None)] * 20 + [
        *(
            (200, "TEXT/HTML; charset=utf-8", None),
            (200, "application/xhtml+xml", None),
        ),
        *((200, "text/xml", None), (200, None, None), (None, "text/html", None)),
        *((200, "text/html", "reset"), (None, None, "timeout"), (301, None, "reset")),
        *((404, "text/html", None), (429, "text/html", None), (503, None, None)),
        *(
            (301, "text/html", None),
            (302, None, None),
            (308, None, None),
            (304, None, None),
        ),
    ]
    fetched_urls = rng.choices(urls, k=260) + [stats_urls[0]] * 130
    rows = []
    for response_id, url in zip(
        rng.sample(range(-50, 5000), len(fetched_urls)), fetched_urls
    ):
        status, content_type, error = rng.choice(outcomes)
        redirect_url = (
            rng.choice([*stats_urls, *other_urls, None, "nowhere"])
            if status != 200
            else None
        )
        fetched_at = parse_utc("2024-04-30") + timedelta(
            hours=rng.randrange(12) * 6, minutes=rng.randrange(2)
        )
        row = (
            response_id,
            url,
            status,
            content_type,
            generate_body(url),
            error,
            redirect_url,
            fetched_at,
        )
        rows += [row] * rng.choice([1] * 6 + [2])
    rng.shuffle(rows)
    return rows
